"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from citytide.llm import simhash
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]


def collect_fingerprint_links(
    spark, fingerprints: Iterable[int], max_distance: int
) -> list[tuple]:
    return rows_of(
        simhash.find_fingerprint_edges(
            table(spark, "fingerprint long", [(value,) for value in fingerprints]),
            max_distance,
        )
    )


@pytest.mark.parametrize("most", [0, 1, 2, 3, 4])
def test_isolated_pairs_are_linked_only_within_max_distance(spark, most):
    rng, fingerprints = random.Random(most), set()
    bit_flips = [
        rng.sample(range(64), rng.randint(1, most + 1))
        for _ in range(300 if most < 4 else 30)
    ]
    for bits in [
        *bit_flips,
        [63],
        [0],
        [0, 63],
        [31, 32, 63],
        [61, 62, 63],
        [0, 31, 32],
    ]:
        value = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(value),
            to_signed_int64(value ^ sum(1 << bit for bit in bits)),
        }
    assert_same_rows(
        collect_fingerprint_links(spark, fingerprints, most),
        find_near_duplicate_pairs(fingerprints, most),
    )


def test_dense_cluster_is_connected_with_fewer_edges_than_near_duplicate_pairs(spark):
    rng = random.Random(1)
    fingerprints = {
        to_signed_int64(
            sum(1 << bit for bit in rng.sample(range(3, 64, 5), rng.randrange(5)))
        )
        for _ in range(900)
    }
    edges = collect_fingerprint_links(spark, fingerprints, 3)
    pairs = find_near_duplicate_pairs(fingerprints, 3)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert set(edges) < set(pairs)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge cases, duplicates and a chain of one-word edits whose endpoints are only transitively connected."""
    words = generate_text("drift", 400).split()
    edit_chain = []
    for step in range(40):
        words[step * 10] = f"changed{step}"
        edit_chain.append((1000 - step, " ".join(words)))
    duplicates = [(doc_id, generate_text("copy", 60)) for doc_id in (None, 52, 51, 51)]
    return [
        *EDGE_CASE_ROWS,
        *edit_chain,
        *duplicates,
        (50, generate_text("copy", 60).replace("a", "A")),
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert any(
        distance(*pair) > 3
        for group in groups.values()
        for pair in combinations(group, 2)
    )

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(value), groups[value])
        for doc_id, value in doc_fingerprints
    ]


def test_groups_match_brute_force_reference(strained, rows, expected):
    groups_df = simhash.near_duplicate_groups(
        add_conflicting_columns(documents(strained, rows), "component_id")
    )
    assert_same_rows(groups_df, [row[:3] for row in expected])


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    input_df = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    actual = deduplicated_df.collect()
    assert_same_rows(
        [(row.doc_id,) for row in actual],
        [(min_doc_id,) for min_doc_id, _ in {row[2:] for row in expected}],
    )
    assert_conflicting_columns_preserved(actual)
    assert deduplicated_df.columns == input_df.columns


def test_fingerprint_counts_shingles_across_multiple_blocks():
    assert simhash.fingerprint(b"to and fro " * 40_000) == to_signed_int64(
        reference_simhash("to and fro to and")
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
