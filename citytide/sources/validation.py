"""Parsing and validation of landed responses.

:func:`check_responses` adds the parsed ``records`` and a rejection ``reason``, which is null for a valid
response. The policies below can also reject valid responses when their run failed or returned no records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from citytide.functions.payloads import (
    parse_json_object,
    is_valid_parse,
    is_json_object,
    get_nested_field,
    keep_number_spelling,
    build_nested_schema,
)
from citytide.functions.text import exceeds_byte_width
from citytide.operators.joins import lookup
from citytide.operators.shaping import with_columns_evaluated_once
from citytide.operators.sizing import ensure_parallelism
from citytide.schemas import TEXT, to_struct_type
from citytide.sources.layouts import Field, Layout, merge_layouts, runs_when_fetched
from citytide.storage import cached, materialize

RUN_KEY = ("city", "run_id")

# Record-level errors in priority order. A response is rejected with the first that applies to any of its records.
RECORD_ERRORS = ("missing_field", "bad_time", "bad_number", "too_wide")


class InvalidResponses(ValueError):
    """Raised when a batch that must be fully valid contains invalid responses."""


def read_envelopes(landing: DataFrame, layout: Layout) -> DataFrame:
    """Add ``records`` and an envelope-level ``reason`` (status, not_json or no_path) without validating the records.

    Every field is read as a string. A body that matches the schema is parsed once; any other is parsed
    again with a looser schema to distinguish malformed JSON from JSON with the wrong structure.
    """
    record_schema = _record_schema(layout.all_fields)
    path = layout.record_path(landing.sparkSession)
    is_status_ok = F.col("status").eqNullSafe(200)
    body = F.when(is_status_ok, keep_number_spelling("body"))

    typed, loose = F.col("_typed"), F.col("_loose")
    is_typed_valid = is_valid_parse(typed)
    is_loose_valid = is_valid_parse(loose)
    parsed_df = (
        ensure_parallelism(landing, "response_id")
        .withColumn(
            "_typed",
            parse_json_object(
                body, build_nested_schema(path, ArrayType(record_schema))
            ),
        )
        .withColumn(
            "_loose",
            F.when(
                ~is_typed_valid,
                parse_json_object(body, build_nested_schema(path, ArrayType(TEXT))),
            ),
        )
    )
    typed_records = get_nested_field(typed, path)
    fallback_records = F.transform(
        get_nested_field(loose, path), lambda text: F.from_json(text, record_schema)
    )
    reason = (
        F.when(~is_status_ok, "status")
        .when(
            is_typed_valid,
            F.when(typed_records.isNull() & F.lit(not layout.path_optional), "no_path"),
        )
        .when(
            ~is_loose_valid,
            F.when(is_json_object("body"), "no_path").otherwise("not_json"),
        )
    )
    records = F.when(is_typed_valid, typed_records).when(
        is_loose_valid, fallback_records
    )
    return with_columns_evaluated_once(parsed_df, records=records, reason=reason).drop(
        "_typed", "_loose"
    )


def check_responses(landing: DataFrame, layout: Layout) -> DataFrame:
    """Parse and validate responses, adding ``records`` and ``reason``. ``body`` is kept for invalid responses only."""
    checked = with_columns_evaluated_once(
        read_envelopes(landing, layout), reason=get_rejection_reason(layout)
    )
    return checked.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


@contextmanager
def checked_together(
    landing: DataFrame, same_records: Sequence[Layout]
) -> Iterator[dict[Layout, DataFrame]]:
    """Yield the :func:`check_responses` result for each layout, from a single parse cached until the block exits."""
    reason_columns = {
        layout: f"_reason_{index}" for index, layout in enumerate(same_records)
    }
    reason_exprs = {
        name: get_rejection_reason(layout) for layout, name in reason_columns.items()
    }
    parsed_df = with_columns_evaluated_once(
        read_envelopes(landing, merge_layouts(same_records)), **reason_exprs
    )

    def project_to_layout(layout: Layout) -> DataFrame:
        def select_layout_fields(record: Column) -> Column:
            fields = [
                record[field.name].alias(field.name) for field in layout.all_fields
            ]
            return F.when(record.isNotNull(), F.struct(*fields))

        layout_df = cached_df.withColumns(
            {
                "records": F.transform("records", select_layout_fields),
                "reason": F.col(reason_columns[layout]),
            }
        )
        return layout_df.withColumn(
            "body", F.when(F.col("reason").isNotNull(), F.col("body"))
        ).drop(*reason_exprs)

    with cached(
        parsed_df.withColumn(
            "body", F.when(F.coalesce(*reason_exprs).isNotNull(), F.col("body"))
        )
    ) as cached_df:
        # Populate the cache eagerly; otherwise concurrent jobs would each miss it and repeat the parse.
        cached_df.count()
        yield {layout: project_to_layout(layout) for layout in reason_columns}


def get_rejection_reason(layout: Layout) -> Column:
    """Return the rejection reason for :func:`read_envelopes` output: the envelope error if any, else a record error."""

    def get_error_index(record: Column) -> Column:
        unconditional_index = _record_error_index(
            record, layout.fields, layout.empty_is_null
        )
        if not layout.conditional:
            return unconditional_index
        conditional_index = _record_error_index(
            record, layout.conditional, layout.empty_is_null
        )
        return F.least(
            unconditional_index, F.when(layout.condition(record), conditional_index)
        )

    return F.coalesce(
        "reason",
        F.get(
            F.lit(list(RECORD_ERRORS)),
            F.array_min(F.transform("records", get_error_index)),
        ),
    )


def require_valid(checked: DataFrame) -> DataFrame:
    """Policy: raise :class:`InvalidResponses` unless every response is valid.

    This runs a separate action, because Spark may optimise away an error raised inside a query plan.
    """
    error_counts = (
        checked.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .count()
        .orderBy("reason")
        .collect()
    )
    if error_counts:
        raise InvalidResponses(
            ", ".join(f"{count} x {reason}" for reason, count in error_counts)
        )
    return checked


def skip_bad_responses(checked: DataFrame) -> DataFrame:
    """Policy: skip each invalid response entirely, without affecting other responses."""
    return checked


def stop_run_at_first_bad(checked: DataFrame) -> DataFrame:
    """Policy: load a run in request order until its first invalid response. Reject later ones as ``run_stopped``."""
    first_invalid_df = (
        checked.filter(F.col("reason").isNotNull())
        .groupBy(*RUN_KEY)
        .agg(F.min("response_id").alias("_stop"))
    )
    stopped_reason = F.when(F.col("response_id") > F.col("_stop"), "run_stopped")
    return (
        _join_failed_runs(checked, first_invalid_df)
        .withColumn("reason", F.coalesce("reason", stopped_reason))
        .drop("_stop")
    )


def summarise_runs(checked: DataFrame) -> DataFrame:
    """Return each run's first and last fetch time, whether any response is invalid, and whether any has records."""
    return checked.groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("polled_at"),
        F.max(F.col("reason").isNotNull()).alias("failed"),
        F.max((F.array_size("records") > 0).eqNullSafe(True)).alias("has_records"),
    )


def fail_whole_run(checked: DataFrame, need_records: bool = False) -> DataFrame:
    """Policy: if any response is invalid, reject the rest of its run as ``run_failed``.

    With ``need_records``, also reject the responses of a run that has no records as ``empty``.
    """
    run_reason = F.when(F.col("failed"), "run_failed").when(
        ~F.col("has_records") & F.lit(need_records), "empty"
    )
    failed_runs_df = (
        summarise_runs(checked)
        .select(*RUN_KEY, run_reason.alias("_lost"))
        .filter(F.col("_lost").isNotNull())
    )
    return (
        _join_failed_runs(checked, failed_runs_df)
        .withColumn("reason", F.coalesce("reason", "_lost"))
        .drop("_lost")
    )


def _join_failed_runs(checked: DataFrame, failed_runs_df: DataFrame) -> DataFrame:
    """Join the failed runs, materializing them first so their size is known and a small set avoids a shuffle."""
    return lookup(
        checked,
        materialize(failed_runs_df, "verdicts"),
        RUN_KEY,
        identity=["response_id"],
    )


def need_running_event(checked: DataFrame) -> DataFrame:
    """Policy: reject an event response as ``empty`` if none of its events is active at fetch time."""
    empty_reason = F.when(~F.exists("records", runs_when_fetched), "empty")
    return checked.withColumn("reason", F.coalesce("reason", empty_reason))


def _record_schema(fields: Sequence[Field]) -> StructType:
    return to_struct_type(
        {
            field.name: ArrayType(_record_schema(field.items)) if field.items else TEXT
            for field in fields
        }
    )


def _record_error_index(
    record: Column, fields: Sequence[Field], empty_is_null: bool
) -> Column:
    """Return the index in ``RECORD_ERRORS`` of the record's highest-priority error, or null if it is valid."""
    error_conditions: dict[str, list[Column]] = {error: [] for error in RECORD_ERRORS}
    nested_indexes = []
    for field in fields:
        value = (
            F.nullif(record[field.name], F.lit(""))
            if empty_is_null
            else record[field.name]
        )
        if not field.optional:
            error_conditions["missing_field"].append(value.isNull())
        if field.format:
            error_conditions[field.format.reason].append(
                value.isNotNull() & field.format.read(value).isNull()
            )
        if field.width:
            error_conditions["too_wide"].append(exceeds_byte_width(value, field.width))
        if field.items:
            nested_indexes.append(
                _first_item_error_index(value, field.items, empty_is_null)
            )
    top_level_index = F.coalesce(
        *[
            F.when(reduce(or_, conditions), index)
            for index, conditions in enumerate(error_conditions.values())
            if conditions
        ]
    )
    return (
        F.least(top_level_index, *nested_indexes) if nested_indexes else top_level_index
    )


def _first_item_error_index(
    items: Column, fields: Sequence[Field], empty_is_null: bool
) -> Column:
    return F.array_min(
        F.transform(
            items, lambda item: _record_error_index(item, fields, empty_is_null)
        )
    )
