"""Test quality counts against a Python reference, and thresholds per language and source. All text is synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from citytide.llm import quality
from citytide.llm.quality import QualityPolicy, QualityRule
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

SYMBOLS_ONLY_POLICY = QualityPolicy(
    rules=(QualityRule("symbols", "n_symbols", "n_words", least_spread=0.01),),
    min_documents=10,
)


def compute_expected_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(lines),
        base_failed,
    )


def make_text_with_symbols(seed: object, n_symbols: int) -> str:
    return generate_text(seed, 100) + "#" * n_symbols


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \n", "<é>", "\r\n"], k=size))
        for size in range(60)
    ]
    half_repeated = (
        f"{generate_text(1, 25)} x {generate_text(1, 25)} {generate_text(2, 49)}"
    )
    boundary_texts = [
        "a a a",
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.rsplit(" ", 1)[0],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*random_texts, *boundary_texts, "to and fro\n" * 20_000], 100),
    ]
    metrics_df = quality.measure(
        add_conflicting_columns(documents(spark, rows), "n_words", "lines")
    )
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        metrics_df.select("doc_id", *quality.COUNT_COLUMNS, "base_failed"), expected
    )
    assert [compute_expected_counts(text)[-1] for text in boundary_texts[2:]] == [
        True,
        False,
        False,
        True,
    ]
    assert "Python" not in get_executed_plan(
        metrics_df
    ) and "Exchange" not in get_executed_plan(metrics_df)


def test_thresholds_fall_back_from_source_to_language_to_corpus(strained):
    prose_rows = [
        (n, make_text_with_symbols(n, n % 2), "en", "news") for n in range(100)
    ]
    code_rows = [
        (n, make_text_with_symbols(n, 40 + n % 5), None, None) for n in range(100, 112)
    ]
    probe_text = make_text_with_symbols("probe", 42)
    groups = {
        200: ("en", "news"),
        201: (None, None),
        202: (None, "rare"),
        203: ("xx", "rare"),
    }
    rows = [
        *prose_rows,
        *code_rows,
        *((doc_id, probe_text, *group) for doc_id, group in groups.items()),
        (204, None, "yy", None),
    ]
    actual = quality.evaluate_quality(
        documents(strained, rows), SYMBOLS_ONLY_POLICY
    ).collect()
    assert len(actual) == len(rows)
    rejected = {row.doc_id: row.failed_rules for row in actual if not row.kept}
    assert rejected == {200: ["symbols"], 203: ["symbols"], 204: []}


def test_merged_sketches_match_full_dataset_thresholds_within_tolerance(spark):
    symbol_counts = [n**2 % 97 for n in range(150)]
    metrics_df = quality.measure(
        documents(
            spark,
            [
                (n, make_text_with_symbols(n, count))
                for n, count in enumerate(symbol_counts)
            ],
        )
    )
    sketches = [
        quality.build_quantile_sketch(
            metrics_df.filter(f"doc_id {op} 40"), SYMBOLS_ONLY_POLICY
        )
        for op in ("<", ">=")
    ]
    (merged,) = quality.compute_thresholds(
        sketches[0].union(sketches[1]), SYMBOLS_ONLY_POLICY
    ).collect()
    assert [merged] == quality.compute_thresholds(
        quality.build_quantile_sketch(metrics_df, SYMBOLS_ONLY_POLICY),
        SYMBOLS_ONLY_POLICY,
    ).collect()
    low, high = (
        sorted(symbol_counts)[math.ceil(quantile * 150) - 1] / 100
        for quantile in SYMBOLS_ONLY_POLICY.usual
    )
    assert merged.limits["symbols"].most == pytest.approx(
        high + 3 * (high - low), rel=0.015
    )


def test_filter_preserves_clean_rows_even_when_id_matches_rejected_row(spark):
    repeated_line = generate_text("twice", 9)
    clean_rows = [(n, generate_text(n, 60 + n)) for n in range(30)]
    clean_rows += [
        (None, generate_text("n", 80)),
        (30, f"{repeated_line}\n{generate_text(3, 60)}\n{repeated_line}"),
    ]
    low_quality_rows = [
        (0, make_text_with_symbols(0, 70)),
        (None, ""),
        (40, generate_text(40, 60).replace(" ", "xxxxxxxxx ")),
        (41, generate_text(4, 99) + "\nmenu" * 30),
    ]
    input_df = add_conflicting_columns(
        documents(spark, [*clean_rows, clean_rows[1], *low_quality_rows]), "kept"
    )
    filtered_df = quality.drop_low_quality(input_df)
    actual = filtered_df.collect()
    assert_same_rows([row[:2] for row in actual], [*clean_rows, clean_rows[1]])
    assert_conflicting_columns_preserved(actual)
    assert filtered_df.columns == input_df.columns


def test_empty_input_returns_no_rows(spark):
    assert rows_of(quality.evaluate_quality(documents(spark, []))) == []
