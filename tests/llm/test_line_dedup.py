"""Test line deduplication against a brute-force pairwise edit distance comparison."""

from __future__ import annotations

import random

import pytest

from citytide.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact_removed", "n_near_removed")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def expected(rows: list[tuple], max_edits: int, min_length: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line in seen:
                n_exact += 1
            elif line.strip() and any(
                min(len(line), len(seen_line)) >= min_length
                and is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        result.append(
            (doc_id, "\n".join(retained_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return result


def edited(line: str, rng: random.Random) -> str:
    position = rng.choice(
        [
            0,
            len(line),
            len(line) // 2,
            rng.randrange(len(line) + 1),
            rng.randrange(len(line) + 1),
        ]
    )
    return (
        line[:position]
        + rng.choice(["", "a", "é", "🎭", " "])
        + line[position + rng.randrange(2) :]
    )


@pytest.mark.parametrize(
    ("edits", "least", "longest"), [(1, 1, 70), (2, 5, 14), (0, 1, 10)]
)
def test_dedup_matches_brute_force(strained, edits, least, longest):
    rng, lines = random.Random(edits), ["", " ", "", " "]
    for _ in range(120):
        line = "".join(rng.choices("aab é", k=rng.randint(1, longest)))
        lines += [
            line,
            edited(line, rng),
            edited(edited(line, rng), rng),
            edited(edited(line, rng), rng),
        ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    rng.shuffle(rows)
    expected_rows = expected(rows, edits, least)
    assert_same_rows(
        dedup_lines(documents(strained, rows), edits, least).select(*RESULT_COLUMNS),
        expected_rows,
    )
    assert any(row[3] for row in expected_rows) and any(
        row[4] for row in expected_rows
    ) == bool(edits)


def test_handles_edge_case_rows(spark):
    long_line = generate_text("long", 15_000)
    line = "a line of twenty-odd characters"
    repeated_line = generate_text("twice", 9)
    cases = [
        ((1, None), (None, 0, 0, 0)),
        ((2, ""), ("", 1, 0, 0)),
        (
            (3, f"{long_line}\n\n{line}\nYes."),
            (f"{long_line}\n\n{line}\nYes.", 4, 0, 0),
        ),
        (
            (4, f"{long_line[:777]}!{long_line[777:]}\n\nYes.\nYes!"),
            ("\nYes!", 4, 1, 1),
        ),
        ((5, f"{line}s\n{line}ss\n{line}ssss"), (f"{line}ssss", 3, 0, 2)),
        ((None, f"{line}\nmine"), ("mine", 2, 1, 0)),
        *[((6, f"{repeated_line}\n{repeated_line}"), (repeated_line, 2, 1, 0))] * 2,
        ((6, "the same id"), ("the same id", 1, 0, 0)),
    ]
    input_df = add_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "n_lines", "exact"
    )
    actual = dedup_lines(input_df).collect()
    assert_same_rows(
        [tuple(row[name] for name in RESULT_COLUMNS) for row in actual],
        [(row[0], *expected_values) for row, expected_values in cases],
    )
    assert_conflicting_columns_preserved(actual)


def test_filter_drops_only_documents_emptied_by_dedup(spark):
    input_df = documents(
        spark,
        [(1, "one\ntwo"), (2, "two\n \none"), (3, "two\nthree"), (4, " "), (5, None)],
    )
    filtered_df = drop_repeated_lines(input_df, max_edits=0)
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [(1, "one\ntwo"), (3, "three"), (4, " "), (5, None)],
    )
    assert filtered_df.columns == input_df.columns


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
