"""Write tables to a SQL database over JDBC.

Tasks write to a staging table in parallel. A single transaction then copies the rows into the target, so readers
never see a partial write and the target keeps its indexes and grants. A task retried after committing would
duplicate its rows, so the staged row count is validated before the copy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from citytide.schemas import TEXT
from citytide.storage import Folder, is_local, materialized, create_scratch_folder

URL_SETTING = "spark.citytide.jdbc.url"

_STAGING_ATTEMPTS = 3
_READING = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# Some databases cannot compare unbounded text, so string columns used as a replacement key get this type.
_COMPARABLE_TEXT = "VARCHAR(500)"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties such as ``user``, and the maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def default_database(spark: SparkSession, fresh: bool = False) -> Database:
    """Return the database configured on the session, falling back to embedded Derby in local mode.

    The embedded database is in-memory and shared by the session. With ``fresh``, a new one is created in
    scratch space instead.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    # Prevent Derby from leaving a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    location = (
        f"{urlsplit(Folder(spark, create_scratch_folder(spark, 'database')).uri).path}/db"
        if fresh
        else "memory:citytide"
    )
    # Derby cannot compare unbounded text columns, so disable predicate pushdown.
    return Database(
        f"jdbc:derby:{location};create=true", {"pushDownPredicate": "false"}
    )


def create_database_table(
    template_df: DataFrame, database: Database, table: str, scope: str | None = None
) -> None:
    """Create ``table`` with the schema of ``template_df`` if it does not exist."""
    if not re.fullmatch(r"\w+(\.\w+)?", table, re.ASCII):
        raise ValueError(f"not a table name: {table!r}")
    is_text = scope and template_df.schema[scope].dataType == TEXT
    type_options = (
        {"createTableColumnTypes": f"{scope} {_COMPARABLE_TEXT}"} if is_text else {}
    )
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in template_df.schema
    ]
    empty_df = template_df.sparkSession.range(0).select(*null_columns)
    empty_df.write.jdbc(
        database.url, table, "append", {**type_options, **database.properties}
    )


def replace_database_table(
    rows: DataFrame, database: Database, table: str, scope: str | None = None
) -> None:
    """Overwrite ``table`` with ``rows``, creating it if needed.

    If ``scope`` names a non-null key column, only existing rows whose key appears in ``rows`` are replaced.
    """
    spark = rows.sparkSession
    with _staged(rows, database, table, scope) as staging_table:
        delete_sql = f"DELETE FROM {table}"
        if scope:
            quoted_key = _quote_identifier(spark, database, scope)
            _execute_in_transaction(
                spark,
                database,
                f"CREATE INDEX scope_{uuid.uuid4().hex[:12]} ON {staging_table} ({quoted_key})",
            )
            delete_sql += f" WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE s.{quoted_key} = {table}.{quoted_key})"
        _execute_in_transaction(
            spark,
            database,
            delete_sql,
            _build_insert_from_staging(rows, database, staging_table, table),
        )


def append_database_rows(
    rows: DataFrame, database: Database, table: str, once_by: str | None = None
) -> None:
    """Append ``rows`` to ``table``, creating it if needed.

    ``once_by`` names a numeric idempotency key. It is not written to ``table`` but recorded in ``<table>_loaded``
    in the same transaction. Rows whose key is already recorded are skipped, so a batch can be retried safely.
    """
    spark = rows.sparkSession
    if not once_by:
        with _staged(rows, database, table) as staging_table:
            _execute_in_transaction(
                spark,
                database,
                _build_insert_from_staging(rows, database, staging_table, table),
            )
        return
    keys_table = f"{table}_loaded"
    create_database_table(rows.select(once_by), database, keys_table)
    new_df = rows.join(
        read_database_table(spark, database, keys_table, once_by), once_by, "left_anti"
    )
    data_df = new_df.drop(once_by)
    keys_df = new_df.select(once_by).distinct()
    with _staged(data_df, database, table) as staging_table, _staged(
        keys_df, database, keys_table
    ) as keys_staging_table:
        inserts = _build_insert_from_staging(
            data_df, database, staging_table, table
        ), _build_insert_from_staging(keys_df, database, keys_staging_table, keys_table)
        _execute_in_transaction(spark, database, *inserts)


@contextmanager
def _staged(
    rows: DataFrame, database: Database, table: str, scope: str | None = None
) -> Iterator[str]:
    """Yield the name of a unique staging table holding exactly ``rows``, which may be derived from ``table``."""
    spark = rows.sparkSession
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
    create_database_table(rows, database, table, scope)
    create_database_table(rows, database, staging_table, scope)
    try:
        with materialized(rows, "staged") as materialized_df:
            expected_count = materialized_df.count()
            for _ in range(_STAGING_ATTEMPTS):
                _append(materialized_df, database, staging_table)
                if (
                    count_database_rows(spark, database, staging_table)
                    == expected_count
                ):
                    break
                _execute_in_transaction(spark, database, f"DELETE FROM {staging_table}")
            else:
                raise RuntimeError(
                    f"could not stage exactly {expected_count} rows for {table}"
                )
        yield staging_table
    finally:
        _execute_in_transaction(spark, database, f"DROP TABLE {staging_table}")


def _build_insert_from_staging(
    rows: DataFrame, database: Database, staging_table: str, table: str
) -> str:
    columns = ", ".join(
        _quote_identifier(rows.sparkSession, database, name) for name in rows.columns
    )
    return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str,
    span: tuple | None = None,
) -> DataFrame:
    """Read ``table`` in parallel, range-partitioned on the temporal or numeric column ``split_by``.

    ``span`` is an inclusive (start, end) pair of dates or timestamps, pushed down to the database as a filter.
    """
    quoted_column = _quote_identifier(spark, database, split_by)
    if span and None not in span:
        table = f"(SELECT * FROM {table} WHERE {quoted_column} BETWEEN '{span[0]}' AND '{span[1]}') spanned"
    low, high = (
        _create_jdbc_reader(
            spark,
            database,
            f"(SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {table}) t",
        )
        .load()
        .first()
    )
    options = {**_READING, **database.properties}
    if low == high:
        return spark.read.jdbc(database.url, table, properties=options)
    # Spark's built-in JDBC partitioning does not support TIMESTAMP_NTZ columns.
    bounds = sorted(
        {
            low + (high - low) * i // database.connections
            for i in range(database.connections)
        }
    )
    bound_literals = [
        str(bound) if isinstance(bound, int) else f"'{bound}'" for bound in bounds
    ]
    range_predicates = [
        f"{quoted_column} >= {start} AND {quoted_column} < {end}"
        for start, end in pairwise(bound_literals)
    ]
    last_predicate = (
        f"{quoted_column} >= {bound_literals[-1]} OR {quoted_column} IS NULL"
    )
    return spark.read.jdbc(
        database.url,
        table,
        predicates=[*range_predicates, last_predicate],
        properties=options,
    )


def _quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    """Quote a column name using Spark's JDBC dialect for the database."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(column)


def _create_jdbc_reader(
    spark: SparkSession, database: Database, source: str
) -> DataFrameReader:
    options = {**_READING, **database.properties}
    return spark.read.format("jdbc").options(
        url=database.url, dbtable=source, **options
    )


def count_database_rows(spark: SparkSession, database: Database, table: str) -> int:
    count_df = _create_jdbc_reader(
        spark, database, f"(SELECT COUNT(*) AS n FROM {table}) t"
    ).load()
    return count_df.select(F.col("n").cast("long")).first()[0]


def _append(rows: DataFrame, database: Database, table: str) -> None:
    options = {
        "batchsize": "10000",
        "numPartitions": str(database.connections),
        **database.properties,
    }
    rows.write.jdbc(database.url, table, "append", options)


@contextmanager
def _open_connection(spark: SparkSession, database: Database) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield connection
    finally:
        connection.close()


def _execute_in_transaction(
    spark: SparkSession, database: Database, *statements: str
) -> None:
    with _open_connection(spark, database) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
