"""Near-duplicate document detection with SimHash (Charikar, STOC 2002) and a meet-in-the-middle search.

Two fingerprints within Hamming distance ``max_distance`` have a midpoint within half that distance of each. Every
distinct fingerprint therefore emits its Hamming ball (all variants within half the distance), the variants are
shuffled, and fingerprints that collide on a variant are linked. Variants are 64 bits wide, so unrelated documents
do not start colliding as the corpus grows, and the number of fingerprints per variant is bounded by the ball size.

For an odd distance, one of the two fingerprints must flip one extra bit. These are the *boundary variants*.
"""

from __future__ import annotations

from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citytide.llm.documents import (
    document_key,
    listed,
    unique_column_name,
    exclude_keys,
    text_or_empty,
)
from citytide.llm.tasks import make_scalar_udf
from citytide.operators.components import with_connected_component
from citytide.operators.joins import lookup
from citytide.operators.shaping import union_all
from citytide.operators.sizing import default_task_count
from citytide.session import releasing_shuffles
from citytide.storage import materialize, materialize_with_cleanup

_BITS, _SEED = 64, 42
_SHINGLE_BATCH_SIZE = 50_000
_BALL_ROWS_PER_TASK = 1_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` as a signed integer, or 0 if it has no words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A to Z are lower-cased, and
    words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words yields one shorter shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(np.array(batch, ">u8").view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, num_passes: int = 3
) -> DataFrame:
    """Return edges ``a``, ``b`` that transitively connect all distinct fingerprints within ``max_distance``.

    Any fingerprint that collides on a variant is within range of every fingerprint whose ball contains it. Each is
    therefore linked only to the smallest of those (the hub), which avoids all-pairs edges in a large cluster.
    Each pass shuffles only its own subset of the variants, so increasing ``num_passes`` lowers peak disk usage.
    """
    if max_distance < 0 or num_passes < 1:
        raise ValueError(
            "max_distance cannot be negative, and it takes at least one pass"
        )
    radius = max_distance // 2
    bit_flips = [
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(_BITS), n_bits)
    ]
    num_partitions = max(
        default_task_count(fingerprints),
        fingerprints.count() * len(bit_flips) // num_passes // _BALL_ROWS_PER_TASK,
    )
    # Repartition explicitly: the input is tiny compared with the exploded output, so its size is a poor guide.
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )

    def partition_variants(with_masks: DataFrame, pass_index: int) -> DataFrame:
        variants = with_masks.select(
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "flip"
        )
        pass_variants = variants.filter(
            F.bit_count("variant") % num_passes == pass_index
        ).repartition(num_partitions, "variant")
        return pass_variants.select(
            "variant", F.col("variant").bitwiseXOR(F.col("flip")).alias("fingerprint")
        )

    def find_edges_for_pass(pass_index: int) -> DataFrame:
        ball_variants = partition_variants(
            repartitioned.withColumn("flip", _explode_flip_masks(bit_flips)), pass_index
        )
        hubs = (
            ball_variants.groupBy("variant")
            .agg(F.min("fingerprint").alias("hub"))
            .hint("shuffle_hash")
        )
        matches = ball_variants.join(hubs, "variant")
        if max_distance % 2:
            matches = matches.unionByName(
                partition_variants(
                    _boundary_variants(repartitioned, radius + 1), pass_index
                ).join(hubs, "variant")
            )
        candidate_pairs = matches.filter(F.col("fingerprint") != F.col("hub"))
        candidate_pairs = candidate_pairs.select(
            F.least("fingerprint", "hub").alias("a"),
            F.greatest("fingerprint", "hub").alias("b"),
        )
        edges = candidate_pairs.distinct().filter(
            F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
        )
        return materialize(edges, "links")

    return union_all(map(find_edges_for_pass, range(num_passes))).distinct()


def _boundary_variants(fingerprints: DataFrame, n_bits: int) -> DataFrame:
    """Generate the flip masks of ``n_bits`` bits needed to match fingerprints at distance ``2 * n_bits - 1``.

    A quarter of all such masks is enough. At least ``n_bits`` of the differing bits lie in the same half of the
    64-bit word, and the lowest of those is set in exactly one of the two fingerprints, which flips the extra bit.
    """
    halves = range(_BITS // 2), range(_BITS // 2, _BITS)
    with_masks = fingerprints.withColumn(
        "flip",
        _explode_flip_masks(
            [bits for half in halves for bits in combinations(half, n_bits)]
        ),
    )
    mask = F.col("flip")
    lowest_set_bit = F.when(F.bit_count(mask) == 1, mask).otherwise(
        mask.bitwiseAND(-mask)
    )
    return with_masks.filter(F.col("fingerprint").bitwiseAND(lowest_set_bit) != 0)


def _explode_flip_masks(bit_flips: list[tuple[int, ...]]) -> Column:
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    return F.explode(F.lit(masks))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and the key of its group's representative (``first``)."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    simhash_udf = make_scalar_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = docs.select(
        document_key().alias("key"),
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    with releasing_shuffles(docs.sparkSession):
        doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
        groups = materialize_with_cleanup(
            lambda: _find_group_representatives(doc_fingerprints, max_distance),
            "groups",
        )
    return lookup(doc_fingerprints, groups, ["fingerprint"])


def _find_group_representatives(
    doc_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    vertices = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct",
    )
    components = materialize(
        with_connected_component(
            vertices, "fingerprint", find_fingerprint_edges(vertices, max_distance)
        ),
        "linked",
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    return lookup(components.drop("first"), representatives, ["component"]).drop(
        "component"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are hashed without truncation. Null texts and texts with no words have fingerprint zero, which is matched
    like any other. Duplicate rows are each returned. A row with a null id can connect other rows, but
    ``component_id`` is null only if no member has an id. Columns other than ``doc_id`` and ``text`` are ignored,
    and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, unchanged, per group of :func:`near_duplicate_groups`: the one with the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by their values, regardless of row order.
    """
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", "first")
        .count()
    )
    is_representative = F.col("key") == F.col("first")
    duplicate_keys = key_counts.filter(
        ~is_representative | (F.col("count") > 1)
    ).select("key", is_representative.alias("first"))
    duplicate_keys = materialize(duplicate_keys, "surplus")
    key = document_key()
    # A representative with multiple rows is excluded along with the duplicates, then one of its rows is added back.
    repeated_representatives = listed(
        docs, key, materialize(duplicate_keys.filter("first"), "repeated")
    )
    return exclude_keys(docs, key, duplicate_keys).union(
        _deduplicate_by_key(repeated_representatives, key)
    )


def _deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    sort_key_col = unique_column_name()
    row_number_col = unique_column_name()
    with_sort_key = docs.withColumn(
        sort_key_col, F.to_json(F.struct("*").dropFields("text"))
    )
    ranked = with_sort_key.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key).orderBy(sort_key_col)),
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(sort_key_col, row_number_col)
