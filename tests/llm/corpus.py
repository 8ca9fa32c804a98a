"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "found",
    "words",
    "line",
    "variant",
    "fingerprint",
    "count",
    "_slice",
    "a.b",
    "the map",
)

_SYLLABLES = "ba ne ti ro su ka mi lo ver the an é ß qui".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


# Null, empty, whitespace-only, non-ASCII, whitespace-free and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  Two   WORDS \n\n",
    "İstanbul ΟΔΟΣ 가람솔 🎭 é \x00\x1f  it's 2024!",
    "a" * 3000,
    generate_text("long", 30_000),
]

# One row per edge-case text, followed by a null id, a duplicate row, and a duplicate id with different text.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id at all"),
    (3, "x"),
    (3, "another text"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return table(spark, schema, full_rows).coalesce(partitions)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow, so that no Python task appears in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the :data:`CONFLICTING_COLUMNS`, plus a wrongly typed column for each name in ``output_columns``."""
    extra_columns = {
        name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)
    }
    return df.withColumns(
        {**extra_columns, "the map": F.create_map(F.lit(1), F.lit(2))}
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(
        row[name] == ({1: 2} if name == "the map" else name)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
