"""Readers for tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytide.operators.sizing import estimate_size_bytes
from citytide.schemas import TABLES, Columns, to_struct_type
from citytide.storage import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def get_total_table_bytes(
    spark: SparkSession, data_dir: str, *names: str | None
) -> int:
    """Return the total file size of the named tables in bytes, skipping any that do not exist."""
    existing_tables = [
        name for name in names if name and has_table(spark, data_dir, name)
    ]
    return sum(
        estimate_size_bytes(read_table(spark, data_dir, name))
        for name in existing_tables
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Columns | None = None
) -> DataFrame:
    """Read a table with its declared schema. Skipping schema inference means planning reads no Parquet footers."""
    columns = columns or TABLES[name]
    return (
        spark.read.schema(to_struct_type(columns))
        .parquet(table_path(data_dir, name))
        .select(*columns)
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(to_struct_type(TABLES[name])).option(
        "recursiveFileLookup", "true"
    )
    # By default Spark skips files over a week older than the newest it has seen; late files must still be read.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. This glob matches the table whether it is a file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
