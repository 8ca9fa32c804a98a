"""Read WARC archives, and write web pages to them with payload deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.llm.tasks import configure_executors
from citytide.llm.warc_source import RECORD_COLUMNS, WarcSource, build_schema_ddl
from citytide.operators.joins import lookup
from citytide.storage import Folder, materialize

# Custom headers that link a record to its source row and give the size of the payload a revisit record omits.
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

# From the WARC standard: the revisit profile for identical payloads, and the Base32 alphabet used in digests.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source and make ``spark`` the current thread's active session."""
    configure_executors(spark)
    # Spark resolves Python data sources in the active session, regardless of which session reads or writes.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Sequence[str] = RECORD_COLUMNS,
    **options: object,
) -> DataFrame:
    """Read the records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    Predicates on header columns in ``where`` are pushed down to the reader, which skips non-matching blocks.
    Later filters run in Spark, so the result can be reused across queries. Spark does not prune columns for Python
    data sources, so list the required ``columns`` here, including those used in ``where``. Any header can be
    selected by writing its name with underscores. Blocks are decoded only if ``payload`` is selected.

    Missing headers are null, a folder without archives returns no rows, and a corrupt file raises an error.
    """
    register_warc(spark)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    max_partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            max_partition_bytes
        )
    )
    options = {
        "maxPartitionBytes": max_partition_bytes,
        **options,
        "pushFilters": where is not None,
    }
    records = spark.read.load(
        Folder(spark, path).uri, WarcSource.name(), build_schema_ddl(columns), **options
    )
    # The non-deterministic filter is a pushdown barrier for later filters, so only ``where`` reaches the reader.
    return (
        records
        if where is None
        else records.filter(where).filter(F.spark_partition_id() >= 0)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    **options: object,
) -> None:
    """Append one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a folder shared by all executors.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is a ``response`` and
    its duplicates are ``revisit`` records that refer to it. Records are dated ``captured_at``, which defaults to now.

    Null HTML is written as an empty payload, and pages have no size limit. A null id or URL omits that header, and
    a null id ranks lowest. Rows tied for the highest id are all responses; exact duplicates share a record id.
    Other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    register_warc(spark)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    # Group by digest rather than payload, and join back only the digests that have duplicates.
    by_digest = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicate_digests = materialize(
        originals.filter(F.col("copies") > 1).drop("copies"), "originals"
    )
    records = _build_records(
        lookup(hashed_pages, duplicate_digests, ["sha1"]),
        (captured_at or datetime.now(UTC)).astimezone(UTC),
    )
    records.write.format(WarcSource.name()).options(**options).mode("append").save(
        Folder(spark, folder).uri
    )


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    page_id = F.col("page_id")
    original = F.col("original")
    payload_length = F.length("payload")
    is_revisit = original.isNotNull() & ~page_id.eqNullSafe(original["page_id"])
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.struct("page_id", "url")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        PAGE_ID: page_id,
        ORIGINAL_PAGE_ID: F.when(is_revisit, original["page_id"]),
        PAYLOAD_LENGTH: payload_length,
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers = F.format_string(http_template, payload_length).cast("binary")
    map_args = (
        arg
        for name, value in headers.items()
        for arg in (F.lit(name), value.cast("string"))
    )
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, F.col("payload"))
    )
    return pages.select(F.create_map(*map_args).alias("headers"), block.alias("block"))


def _record_id(page: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without looking it up."""
    digest = F.md5(F.concat(F.to_json(page), F.col("sha1")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to Base32, ten hex digits to eight at a time, remapping the 0-V alphabet of ``conv``."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, position, 10), 16, 32), 8, "0")
        for position in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET
    )
