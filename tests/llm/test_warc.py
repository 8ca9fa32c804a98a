"""Test writing and reading WARC archives. All pages, hosts and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from citytide.llm import jobs
from citytide.llm.warc import read_warc, write_warc
from citytide.llm.warc_records import CorruptArchiveError, encode_record, read_records
from citytide.llm.warc_source import (
    HEADER_COLUMNS,
    RECORD_COLUMNS,
    WarcSource,
    build_schema_ddl,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    get_executed_plan,
    generate_text,
    table,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS_SCHEMA = build_schema_ddl(HEADER_COLUMNS)
RECORDS_SCHEMA = build_schema_ddl(RECORD_COLUMNS)

# A handwritten record with a folded header and a content block that looks like another record.
NESTED_WARC_RECORD = b"WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
HANDWRITTEN_WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length: 35\r\n\r\n"
    + NESTED_WARC_RECORD
    + b"\r\n\r\n"
)


def record(
    kind: str,
    uri: str | None,
    block: bytes = b"text",
    compress: bool = True,
    **headers: str,
) -> bytes:
    return encode_record(
        {"WARC-Type": kind, "WARC-Target-URI": uri, **headers}, block, compress
    )


def read(path, filters=(), schema: str = RECORDS_SCHEMA, **options) -> list[dict]:
    """Call the data source reader as Spark would: push down filters, then read each partition."""
    reader = WarcSource({"path": str(path), "pushFilters": "true", **options}).reader(
        StructType.fromDDL(schema)
    )
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_duplicate_payloads_are_stored_once_under_max_page_id(strained, tmp_path):
    long_html = generate_text("page", 60_000)
    pages = [
        (1, "https://a.example/", "<p>é🎭</p>", 7),
        (7, None, "<p>é🎭</p>", None),
        (7, None, "<p>é🎭</p>", None),
        (None, "https://b.example/", "<p>é🎭</p>", 7),
        (
            2,
            "https://c.example/\r\nWARC-Type: revisit",
            NESTED_WARC_RECORD.decode(),
            None,
        ),
        (3, "", None, 4),
        (4, "https://d.example/", "", None),
        *(
            (n, "https://hot.example/", long_html, None if n == 19 else 19)
            for n in range(10, 20)
        ),
    ]
    pages_df = add_conflicting_columns(
        table(strained, PAGE_SCHEMA, [page[:3] for page in pages]), "payload", "sha1"
    )
    pages_df.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, url, html, original_id) -> tuple:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    assert_same_rows(
        jobs.archived_pages(strained, str(tmp_path), str(tmp_path / "out")),
        [build_expected_row(*p) for p in pages],
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    assert archive_bytes.count(long_html.encode()) == 1
    headers = [fields for fields, _ in read_records(io.BytesIO(archive_bytes))]
    response_ids = {
        fields["warc-record-id"]
        for fields in headers
        if fields["warc-type"] == "response"
    }
    assert {
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    } < response_ids


def test_small_payloads_are_not_deduplicated_and_filters_are_pushed_down(
    spark, tmp_path
):
    pages = [
        (n, f"https://{n}.example/", html)
        for n, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    noon = datetime(2024, 1, 15, 12, tzinfo=UTC)
    write_warc(
        table(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(tmp_path),
        noon,
        4,
        compress=False,
        maxFileBytes=1,
    )
    assert len(list(tmp_path.glob("*.warc"))) == 4

    filtered_df = read_warc(
        spark,
        str(tmp_path),
        "record_type = 'response' AND target_uri > 'https://0.example/'",
    )
    date = "2024-01-15T12:00:00Z"
    assert_same_rows(
        filtered_df.select("date", "payload"), [(date, b"abc"), (date, b"abcd")]
    )
    assert re.findall(r"Filter (\(.*)", get_executed_plan(filtered_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]


@pytest.mark.parametrize(("where", "ids"), [(None, "0123"), ("page_id != '1'", "023")])
def test_filters_do_not_leak_between_queries(spark, tmp_path, where, ids):
    write_warc(
        table(spark, PAGE_SCHEMA, [(n, None, "same") for n in range(4)]).coalesce(1),
        str(tmp_path),
    )
    records_df = read_warc(spark, str(tmp_path), where, ["page_id", "record_type"])
    responses_df = records_df.filter("record_type = 'response'")
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert_same_rows(responses_df, [("3", "response")])
    for df in (records_df, responses_df.union(revisits_df)):
        assert_same_rows(df.select("page_id"), [(page_id,) for page_id in ids])


def test_filter_on_arbitrary_header_skips_payloads_of_non_matching_records(
    spark, tmp_path
):
    record_to_corrupt = record(
        "response",
        None,
        generate_text("damaged", 2000).encode(),
        **{"WARC-IP-Address": "192.0.2.1"},
    )
    valid_record = record("response", None, **{"WARC-IP-Address": "192.0.2.2"})
    (tmp_path / "a.warc.gz").write_bytes(
        record_to_corrupt[:-8] + bytes(8) + valid_record
    )
    filtered_df = read_warc(
        spark,
        str(tmp_path),
        "warc_ip_address LIKE '%.2'",
        ["warc_ip_address", "absent", "payload"],
    )
    assert_same_rows(filtered_df, [("192.0.2.2", None, b"text")])


def test_headers_are_parsed_without_reading_entire_gzip_member():
    stream = io.BytesIO(
        record("resource", None, generate_text("large", 50_000).encode())
    )
    headers, _ = next(read_records(stream))
    assert (
        headers["warc-type"] == "resource"
        and stream.tell() < len(stream.getvalue()) / 50
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


@pytest.mark.parametrize(
    "content",
    [
        HANDWRITTEN_WARC_RECORD * 2,
        gzip.compress(HANDWRITTEN_WARC_RECORD * 2),
        gzip.compress(HANDWRITTEN_WARC_RECORD) * 2,
        record("skipped", None) + gzip.compress(HANDWRITTEN_WARC_RECORD),
    ],
    ids=["plain", "one member", "a member each", "mixed members"],
)
def test_reads_third_party_archives_and_skips_unread_blocks(content):
    records = read_records(io.BytesIO(content))
    next(records)
    headers, read_block = next(records)
    assert (headers["note"], read_block(), list(records)) == (
        "two lines",
        NESTED_WARC_RECORD,
        [],
    )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (ds.In(("record_type",), ("request", "warcinfo")), ["warcinfo", "request"]),
        (ds.StringStartsWith(("target_uri",), "https"), ["response"]),
        (ds.Not(ds.StringContains(("target_uri",), "b.")), ["request"]),
        (ds.Not(ds.In(("record_type",), ("request", None))), []),
        (
            ds.Not(ds.EqualNullSafe(("target_uri",), "http://a.example")),
            ["warcinfo", "response"],
        ),
        (ds.IsNull(("target_uri",)), ["warcinfo"]),
        (ds.GreaterThan(("content_length",), 4), ["response"]),
    ],
)
def test_pushed_filters_apply_sql_null_semantics_to_missing_headers(
    spark, tmp_path, condition, kinds
):
    records = (
        record("warcinfo", None),
        record("request", "http://a.example"),
        record("response", "https://b.example", b"longer"),
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    assert [row["record_type"] for row in read(tmp_path, [condition])] == kinds


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    member = record("request", None, generate_text("damaged", 2000).encode())
    (tmp_path / "a.warc.gz").write_bytes(
        member[:-8] + bytes(8) + record("response", None)
    )
    assert [
        row["payload"]
        for row in read(tmp_path, [ds.EqualTo(("record_type",), "response")])
    ] == [b"text"]
    assert len(read(tmp_path, schema=HEADERS_SCHEMA)) == 2
    with pytest.raises(zlib.error):
        read(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        HANDWRITTEN_WARC_RECORD[:-20],
        record("response", None)[:-3],
        b"<html>\r\n\r\n",
        record("response", None, **{"WARC-Payload-Digest": "sha1:A"}),
    ],
    ids=["cut off", "cut-off member", "no archive", "wrong digest"],
)
def test_corrupt_archive_raises(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError):
        read(tmp_path / "a.warc", verifyDigests="true")


def test_files_are_bin_packed_by_size_and_incomplete_files_are_skipped(spark, tmp_path):
    for name, size in {
        "big.warc": 300,
        "a.warc": 60,
        "b.warc.gz": 40,
        "c.warc": 30,
        "lost.warc.gz.open": 10,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    options = {"path": str(tmp_path), "maxPartitionBytes": "100", "pushFilters": "true"}
    reader = WarcSource(options).reader(StructType.fromDDL(HEADERS_SCHEMA))
    partition_files = [
        [path.rsplit("/", 1)[1] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert partition_files == [["big.warc"], ["a.warc", "b.warc.gz"], ["c.warc"]]
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters([payload_filter, ds.IsNotNull(("date",))]) == [
        payload_filter
    ]


def test_round_trip_succeeds_while_another_session_is_active(spark, tmp_path):
    pages_df = table(spark, PAGE_SCHEMA, [(1, "https://a.example/", "<p>")])
    spark.newSession().createDataFrame([(1,)])
    write_warc(pages_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path), "record_type = 'response'").count() == 1
