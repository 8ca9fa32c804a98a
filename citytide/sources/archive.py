"""Archive responses as JSON Lines files partitioned by day, for exchange and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import extract_date
from citytide.schemas import DATE, TABLES, TEXT, to_struct_type


def save_responses(responses: DataFrame, folder: str) -> None:
    """Write a landing table to ``folder``, which must not exist yet."""
    # Cast to string to preserve the microseconds that Spark's JSON timestamp format would drop.
    archive_df = responses.withColumns(
        {
            "fetch_day": extract_date("fetched_at"),
            "fetched_at": F.col("fetched_at").cast(TEXT),
        }
    )
    archive_df.hint("rebalance", "fetch_day").write.partitionBy("fetch_day").json(
        folder, ignoreNullFields=False
    )


def read_saved_responses(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read archived responses for the landing table ``table``, including the ``fetch_day`` partition column.

    A malformed line fails the read instead of producing a row of nulls.
    """
    schema = to_struct_type({**TABLES[table], "fetched_at": TEXT, "fetch_day": DATE})
    archive_df = spark.read.json(folder, schema, mode="FAILFAST")
    return archive_df.withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )
