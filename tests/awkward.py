"""Small synthetic tables covering the edge cases that the schemas allow.

Values are drawn from short lists, so ties, duplicates and updates are common. Timestamps fall on and around
the boundaries used by reports, and span New York's spring daylight saving transition. Some response bodies
are intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from citytide.schemas import (
    AIR_KEY,
    AIR_MEASURES,
    FORECAST_KEY,
    POPULATION_KEY,
    WEATHER_KEY,
)
from tests import samples

AREAS = ["가람솔역"] * 4 + [
    "Pier",
    "pier",
    "R&D *~+ 단지",
    "Hill",
    "Lost",
    "Padded",
    "Nowhere",
    "",
]
DISTRICTS = ["가람솔구"] * 3 + ["North", "South", "Cellless", "North ", ""]
CELLS = [(1, 1), (1, 1), (2, -3), (9, 9)]
LEVELS = ["low", "normal", "busy", "busy", "crowded", "crowded", "BUSY", "busy ", None]
MEASURES = [
    "0",
    "7",
    "12",
    "12.5",
    "31",
    "48",
    "007",
    "999",
    "-",
    " 5",
    "5\n",
    "1e2",
    "5.",
    "٣",
    "",
    None,
]
CATEGORIES = ["T1H", "T1H", "RN1", "RN1", "REH", "PTY", "WSD", "t1h"]
TITLES = [
    "Opera",
    "opera",
    "Ｏｐｅｒａ",
    " Opera\t",
    "NONE",
    "Zoo",
    "Fair 🎭",
    "Fair ～",
    "",
    None,
]
DAYS = [datetime(2024, 1, day) for day in (11, 12, 13, 14, 14, 15)] + [
    datetime(2024, 3, 10)
]
BOUNDS = [
    *(samples.format_midnight(day) for day in (1, 11, 12, 13, 14, 14, 15)),
    "2024-01-14 15:00:00.000000",
    "2024-03-10 02:30:00.0",
    "2099-12-31 00:00:00.0",
]
INVALID_BOUNDS = [
    "2024-01-13",
    "2024-02-30 00:00:00.0",
    "2024-1-12 00:00:00.0",
    "",
    "TBD",
    None,
]
EDGE_CASE_COORDINATES = [
    ["37.5", "127.0"],
    ["37.50", "127.0"],
    ["0", "127.0"],
    ["95", "127"],
    ["3e1", "127"],
    [None, "127"],
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>busy</html>",
    '{"response":',
    "[]",
    "7",
    "null",
    "{}",
    "{} {}",
    "{'a':1}",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "x",
    " 1",
    "1\n",
    "+1",
    "1.",
    "2147483648",
    -3,
    2.5,
    True,
    "2024-01-15 24:00",
    "가" * 400,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(on_hour_probability: float = 0.6) -> datetime:
        hour = choice(DAYS) + timedelta(
            hours=choice([0, 1, 2, 3, 4, 9, 15, 21, 22, 23, 23])
        )
        offsets = [
            timedelta(minutes=30),
            timedelta(minutes=59, seconds=59),
            timedelta(seconds=1),
        ]
        return hour if rng.random() < on_hour_probability else hour + choice(offsets)

    def make_date_time_fields(prefix: str) -> dict:
        measured_at = random_timestamp(0.8)
        return {
            f"{prefix}_date": measured_at.date(),
            f"{prefix}_time": f"{measured_at:%H:%M:%S}",
        }

    def make_table_rows(count: int, key: tuple[str, ...], make_row) -> list[dict]:
        """Generate rows. Those sharing a key and load time are exact duplicates, as a load writes one value per key."""
        rows = [
            {
                **make_row(),
                "created_date": random_timestamp()
                + timedelta(microseconds=choice([0, 1])),
            }
            for _ in range(count)
        ]
        unique_rows = list(
            {
                tuple(row[name] for name in (*key, "created_date")): row for row in rows
            }.values()
        )
        return unique_rows + rng.sample(unique_rows, count // 10)

    def random_population() -> int | None:
        return choice([0, 0, 100, 100, 150, 200, 901, 2_147_483_647, None])

    def make_population_row() -> dict:
        return {
            "conn_time": random_timestamp()
            + timedelta(microseconds=choice([0, 0, 0, 1])),
            "area_name": choice(AREAS),
            "area_congest": choice(LEVELS),
            "area_congest_msg": choice(["calm", None]),
            "area_population_min": random_population(),
            "area_population_max": random_population(),
            "male_rate": choice([0.0, 40.5, 100.0, 100.5, -1.0, None]),
        }

    def make_forecast_row() -> dict:
        return {
            "conn_time": random_timestamp(),
            "area_name": choice(AREAS),
            "fcst_yn": choice(["Y", "N", None]),
            "fcst_time": choice(
                [
                    random_timestamp(),
                    random_timestamp(),
                    random_timestamp() + timedelta(microseconds=5),
                    None,
                ]
            ),
            "fcst_congest_level": choice(LEVELS),
            "min_predict_population": random_population(),
            "max_predict_population": random_population(),
        }

    def make_air_row() -> dict:
        measures = {name: choice(MEASURES + MEASURES[:8]) for name in AIR_MEASURES}
        key_fields = {**make_date_time_fields("msr"), "msrstename": choice(DISTRICTS)}
        return {
            **key_fields,
            "grade": choice(["good", "bad", "bad", "very bad", "it's ", None]),
            **measures,
        }

    def make_weather_row() -> dict:
        value = choice([0.0, 0.0, 0.00025, 1.5, 1.5, -7.0, 899.9, 900.0, -900.0, None])
        cell = dict(zip(("nx", "ny"), choice(CELLS)))
        return {
            **make_date_time_fields("base"),
            **cell,
            "category": choice(CATEGORIES),
            "obsr_value": value,
        }

    def make_event_row() -> dict:
        coordinates = [
            f"{37.5 + rng.random() / 50:.7f}",
            f"{127 + rng.random() / 50:.7f}",
        ]
        lot, lat = choice(
            [coordinates, coordinates, coordinates[::-1], choice(EDGE_CASE_COORDINATES)]
        )
        return {
            "codename": choice(["dance", "film", None]),
            "guname": choice([*DISTRICTS, None]),
            "title": choice([choice(TITLES), f"Show {rng.randrange(30)}"]),
            "place": choice(["Hall", "Hall", "Hall", None]),
            "org_link": choice(
                [f"https://org.example/{rng.randrange(40)}", "", "", None]
            ),
            "strtdate": choice(BOUNDS[:5] * 3 + BOUNDS + INVALID_BOUNDS),
            "end_date": choice(BOUNDS[4:] * 3 + BOUNDS + INVALID_BOUNDS),
            "lot": lot,
            "lat": lat,
            "is_free": choice(["free", "paid", None]),
            "hmpg_addr": choice(
                [f"https://list.example/{rng.randrange(150)}"] * 6 + ["", None]
            ),
            "created_date": random_timestamp(),
        }

    def maybe_corrupt(record: dict) -> object:
        field, draw = choice(list(record)), rng.random()
        if draw < 0.04:
            return {**record, field: choice(EDGE_CASE_VALUES)}
        if draw < 0.05:
            return {key: value for key, value in record.items() if key != field}
        return choice([None, 5, "text", []]) if draw < 0.06 else record

    def make_crowd_record() -> dict:
        forecast_times = (
            f"{random_timestamp():%Y-%m-%d %H:%M}" for _ in range(rng.randrange(3))
        )
        steps = [
            maybe_corrupt(samples.forecast_step(FCST_TIME=forecast_time))
            for forecast_time in forecast_times
        ]
        return samples.crowd_record(
            PPLTN_TIME=f"{random_timestamp():%Y-%m-%d %H:%M}",
            AREA_NM=choice(AREAS),
            AREA_CONGEST_LVL=choice(LEVELS[:4]),
            AREA_PPLTN_MAX=choice(["200", 200, "0200", "-5"]),
            MALE_PPLTN_RATE=choice(["40.5", "40.50", 40.5]),
            FCST_YN=choice("YYYyN"),
            FCST_PPLTN=choice([steps] * 18 + [None, "none"]),
        )

    def make_air_record() -> dict:
        fields = {
            "MSRSTENAME": choice(DISTRICTS[:-1]),
            "PM25": choice([*MEASURES, 0]),
            "GRADE": choice(["good", ""]),
        }
        return samples.air_record(MSRDATE=f"{random_timestamp():%Y%m%d%H%M}", **fields)

    def make_weather_record() -> dict:
        (nx, ny), measured_at = choice(CELLS), random_timestamp(1)
        time_fields = {
            "baseDate": f"{measured_at:%Y%m%d}",
            "baseTime": f"{measured_at:%H%M}",
        }
        value = choice(["0", "1.5", -2.25, "-999"])
        return samples.weather_record(
            **time_fields, category=choice(CATEGORIES), nx=nx, ny=ny, obsrValue=value
        )

    def make_warning_record() -> dict:
        issued_at = choice(
            [
                202401140900,
                "202401140900",
                "202401130000",
                "202403100230",
                "202401142460",
                "soon",
            ]
        )
        return samples.warning_record(
            title=choice(["Gale", "Frost", "It's \\ icy"]), tmFc=issued_at
        )

    def make_event_record() -> dict:
        return samples.event_record(
            STRTDATE=choice(BOUNDS[:7]),
            END_DATE=choice(BOUNDS[3:]),
            GUNAME=choice(DISTRICTS),
            TITLE=choice(TITLES[:-1]),
            HMPG_ADDR=choice(["a", "b", "c", ""]),
        )

    def make_responses(feed: str, make_record, record_limit: int) -> list[dict]:
        rows = []
        for index in range(70):
            body = samples.body(
                feed,
                [
                    maybe_corrupt(make_record())
                    for _ in range(rng.randrange(record_limit))
                ],
            )
            corrupt_bodies = [
                body[:-1],
                body + "}",
                *(samples.body(feed, payload) for payload in ("", {}, None)),
            ]
            rows.append(
                samples.response(
                    index,
                    (
                        choice(MALFORMED_BODIES + corrupt_bodies)
                        if rng.random() < 0.1
                        else body
                    ),
                    random_timestamp(),
                    run_id=index // 5,
                    city=choice(["Aston", "별빛시", ""]),
                    stn_id=choice([400, 401, 402, 999]),
                    status=choice([200] * 40 + [500, None]),
                )
            )
        rng.shuffle(rows)
        return rows

    district_by_area = {
        "가람솔역": "가람솔구",
        "Pier": "North",
        "R&D *~+ 단지": "North",
        "": "South",
        "Hill": "Cellless",
    }
    grid = [
        ("가람솔구", 1, 1, "별빛시"),
        ("North", 1, 1, "별빛시"),
        ("South", 2, -3, "Aston"),
        ("Cellless", 2, None, "Aston"),
    ]
    event_rows = [make_event_row() for _ in range(120)]
    return {
        "area_district": [
            {"area_name": area, "guname": district}
            for area, district in {
                **district_by_area,
                "Padded": "North ",
                "Nowhere": None,
            }.items()
        ],
        "district_grid": [
            {"region": region, "nx": nx, "ny": ny, "stn_id": 400 + index, "city": city}
            for index, (region, nx, ny, city) in enumerate(grid)
        ],
        "population": make_table_rows(900, POPULATION_KEY, make_population_row),
        "forecast": make_table_rows(1500, FORECAST_KEY, make_forecast_row),
        "air_history": make_table_rows(500, AIR_KEY, make_air_row),
        "weather": make_table_rows(2000, WEATHER_KEY, make_weather_row),
        "cultural_event": event_rows + event_rows[:10],
        "crowd_responses": make_responses("crowd", make_crowd_record, 8),
        "air_responses": make_responses("air", make_air_record, 6),
        "weather_responses": make_responses("weather", make_weather_record, 6),
        "warning_responses": make_responses("warning", make_warning_record, 3),
        "event_responses": make_responses("event", make_event_record, 5),
    }
