"""Test overlap detection against a brute-force sliding-window search. The benchmark is synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from citytide.llm import decontamination
from citytide.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", num_words))
    for item_id, num_words in enumerate([40, 25, 14, 13, 12, 8, 7])
]


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items).coalesce(2)


def verdicts(rows) -> list[tuple]:
    return [
        (
            r.doc_id,
            r.contaminated,
            r.n_overlap_words,
            r.min_substitutions,
            tuple(r.item_ids),
        )
        for r in rows
    ]


def expected(text: str, items: list[tuple]) -> tuple:
    words = re.findall(r"\w+", text.casefold())
    best_matches = {}
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", item_text.casefold())
        length = min(len(item_words), 13)
        for start in range(len(words) - length + 1) if length >= 8 else ():
            for offset in range(len(item_words) - length + 1):
                distance = sum(
                    words[start + i] != item_words[offset + i] for i in range(length)
                )
                if distance <= (2 if length == 13 else 1):
                    best_matches[start, length] = min(
                        best_matches.get((start, length), (99, 0)), (distance, item_id)
                    )
    overlap_positions = {
        start + i for start, length in best_matches for i in range(length)
    }
    min_distance = min(
        (distance for distance, _ in best_matches.values()), default=None
    )
    return (
        bool(best_matches),
        len(overlap_positions),
        min_distance,
        tuple(sorted({item_id for _, item_id in best_matches.values()})),
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(20, 3, 5),
        OverlapConfig(8, 0, 2),
        OverlapConfig(5, 2, 2),
    ],
)
def test_every_substitution_pattern_is_excluded_by_some_mask(overlap):
    for length in range(overlap.min_words, overlap.window + 1):
        masks = [set(mask) for mask in overlap.masks(length)]
        for substituted_positions in combinations(
            range(length), length * overlap.substitutions // overlap.window
        ):
            assert any(
                mask and mask.isdisjoint(substituted_positions) for mask in masks
            )


@pytest.mark.parametrize(
    "filter_bits", [2**29, 64], ids=["roomy filter", "saturated filter"]
)
def test_overlaps_match_brute_force(strained, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MOST_BITS", filter_bits)
    rng, rows = random.Random(3), []
    items = [
        *BENCHMARK_ITEMS,
        (20, BENCHMARK_ITEMS[1][1]),
        (21, "other " + BENCHMARK_ITEMS[2][1].split(" ", 1)[1]),
    ]
    for doc_id in range(80):
        leaked_words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 3]) :]
        for position in rng.sample(range(len(leaked_words)), rng.randrange(4)):
            leaked_words[position] = "swapped"
        parts = [
            generate_text(doc_id, rng.randrange(4)),
            rng.choice([" ", ", ", "\n", "-"]).join(leaked_words).upper(),
        ]
        rows.append(
            (doc_id, " ".join([*parts, generate_text(-doc_id, rng.randrange(4))]))
        )
    expected_rows = [(doc_id, *expected(text, items)) for doc_id, text in rows]
    result_df = find_contamination(
        documents(strained, rows), benchmark(strained, items)
    )
    assert_same_rows(verdicts(result_df.collect()), expected_rows)
    assert {row[3] for row in expected_rows} == {None, 0, 1, 2}


def test_handles_edge_case_rows_in_both_tables(spark):
    leaked_text = BENCHMARK_ITEMS[3][1]
    leaked_words = BENCHMARK_ITEMS[3][1].split()
    split_passage_rows = [
        (50, " ".join(leaked_words[:6])),
        (51, " ".join(leaked_words[6:])),
    ]
    contaminated_rows = [
        (None, leaked_text),
        (3, leaked_text),
        (3, leaked_text),
        (60, f"{generate_text('long', 70_000)} {leaked_text}"),
    ]
    benchmark_df = add_conflicting_columns(
        benchmark(
            spark,
            [
                BENCHMARK_ITEMS[3],
                BENCHMARK_ITEMS[3],
                (7, None),
                (8, ""),
                (None, BENCHMARK_ITEMS[0][1]),
            ],
        )
    )
    input_df = add_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *split_passage_rows,
                *contaminated_rows,
                (61, BENCHMARK_ITEMS[0][1]),
            ],
            1,
        ),
        "item_ids",
    )
    actual = find_contamination(input_df, benchmark_df).collect()
    expected_clean = [
        (doc_id, False, 0, None, ())
        for doc_id, _ in [*EDGE_CASE_ROWS, *split_passage_rows]
    ]
    assert_same_rows(
        verdicts(actual),
        [
            *expected_clean,
            *((doc_id, True, 13, 0, (3,)) for doc_id, _ in contaminated_rows),
            (61, True, 40, 0, ()),
        ],
    )
    assert_conflicting_columns_preserved(actual)

    filtered_df = drop_contaminated(input_df, benchmark_df)
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, *split_passage_rows]
    )
    assert filtered_df.columns == input_df.columns


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_handles_many_to_many_matches_on_shared_template(strained):
    template = generate_text("template", 6) + " {} " + generate_text("rest", 7)
    items = [(item_id, template.format(f"name{item_id}")) for item_id in range(300)]
    texts = [
        template.format("name7"),
        template.format("stranger"),
        generate_text("clean", 14),
    ]
    expected_results = [expected(text, items) for text in texts]
    docs = documents(strained, [(doc_id, texts[doc_id % 3]) for doc_id in range(900)])
    result_df = find_contamination(docs, benchmark(strained, items))
    assert_same_rows(
        verdicts(result_df.collect()),
        [(doc_id, *expected_results[doc_id % 3]) for doc_id in range(900)],
    )
