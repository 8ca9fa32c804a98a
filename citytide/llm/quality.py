"""Document quality rules with adaptive thresholds per language and source. No Python UDFs are used.

Each metric is summarised in a DDSketch (Masson, Rim and Lee, VLDB 2019), a histogram with geometrically growing
bucket widths. Sketches merge by adding counts, so they can be combined within tasks, across sources and across
crawls, and the thresholds never depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytide.llm.arrays import bind_once
from citytide.llm.documents import (
    WORD_PATTERN,
    document_key,
    exclude_keys,
    text_or_empty,
)
from citytide.operators.joins import lookup
from citytide.storage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
GROUP = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Ratio between a bucket's upper and lower bounds, which limits the relative error of any quantile to 1%.
_BUCKET_GROWTH = 1.02
_ZERO_BUCKET = -(2**31)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio ``count / per``. High outliers fail, as do low outliers if ``two_sided``.

    ``least_spread`` is a floor on the group's interquantile range. Without it, a source whose documents almost
    never contain symbols would have every document with a symbol rejected. ``padding`` is a smoothing term added
    to the denominator, so that one duplicate line in three scores lower than a hundred in three hundred.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False
    padding: int = 0

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, F.col(self.per) + self.padding)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the settings used to derive their thresholds.

    A document passes a rule if it is within ``reach`` interquantile ranges of its group's ``usual`` quantiles.
    A group with fewer than ``min_documents`` falls back to the merged sketch of its language, then of the corpus.
    Documents that are too short or too repetitive always fail and are excluded from the sketches.
    """

    rules: Sequence[QualityRule] = (
        QualityRule(
            "word_length", "word_chars", "n_words", least_spread=0.25, two_sided=True
        ),
        QualityRule("symbols", "n_symbols", "n_words", least_spread=0.025),
        QualityRule(
            "duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1, padding=10
        ),
        QualityRule(
            "repeated_words", "n_repeat_words", "n_words", least_spread=0.1, padding=100
        ),
    )
    usual: tuple[float, float] = (0.15, 0.85)
    reach: float = 3.0
    min_documents: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50


def measure(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Return one metrics row per input row: its key, id, group, :data:`COUNT_COLUMNS` and ``base_failed``."""
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        document_key(*GROUP).alias("key"),
        "doc_id",
        *GROUP,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(words, _count_repeated_words),
        "n_lines": F.size(lines),
    }
    metrics = tokenized.withColumns(count_exprs).select(
        "key", "doc_id", *GROUP, *(F.col(name).cast("long") for name in COUNT_COLUMNS)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < policy.min_words) | is_repetitive
    )


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes equal n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start, width))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            text = ngram["text"]
            return (text == F.get(ngrams, index - 1)["text"]) | (
                text == F.get(ngrams, index + 1)["text"]
            )

        starts = F.filter(ngrams, is_repeated)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda start: F.sequence(start, start + width - 1)
                    )
                )
            )
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), build_ngram)
    )
    return F.when(
        F.size(words) > width, bind_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def build_quantile_sketch(
    metrics: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Count ``documents`` per group, ``rule`` and ``bucket``. Sketches can be merged with a union."""

    def build_bucket_entry(rule: QualityRule) -> Column:
        bucket = F.coalesce(
            F.ceil(F.log(_BUCKET_GROWTH, rule.value)), F.lit(_ZERO_BUCKET)
        )
        return F.struct(F.lit(rule.name).alias("rule"), bucket.alias("bucket"))

    entries = metrics.filter(~F.col("base_failed")).select(
        *GROUP, F.inline(F.array(*map(build_bucket_entry, policy.rules)))
    )
    return entries.groupBy(*GROUP, "rule", "bucket").agg(
        F.count("*").alias("documents")
    )


def compute_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each group's ``limits``: a map from rule name to its lower (``least``) and upper (``most``) bounds."""
    sketches = materialize(sketches, "sketches")
    merged = (
        sketches.withColumn("scope", _explode_scopes())
        .groupBy("scope", "rule", "bucket")
        .agg(F.sum("documents").alias("documents"))
    )
    # Each window partition holds one sketch, which has at most a few thousand buckets regardless of document count.
    sketch_window = Window.partitionBy("scope", "rule")
    cumulative = merged.withColumns(
        {
            "rank": F.sum("documents").over(sketch_window.orderBy("bucket")),
            "total": F.sum("documents").over(sketch_window),
        }
    )
    bucket_value = 2 * F.pow(F.lit(_BUCKET_GROWTH), "bucket") / (_BUCKET_GROWTH + 1)
    low, high = (
        F.min(F.when(F.col("rank") >= quantile * F.col("total"), bucket_value))
        for quantile in policy.usual
    )
    min_spread = F.coalesce(
        *(
            F.when(F.col("rule") == rule.name, rule.least_spread)
            for rule in policy.rules
        )
    )
    margin = policy.reach * F.greatest(high - low, min_spread)
    bounds = F.struct((low - margin).alias("least"), (high + margin).alias("most"))
    thresholds_by_scope = (
        cumulative.groupBy("scope", "rule")
        .agg(bounds.alias("limit"), F.max("total").alias("total"))
        .filter((F.col("total") >= policy.min_documents) | (F.col("scope.depth") == 0))
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "limit"))).alias(
                "limits"
            )
        )
    )
    group_scopes = (
        sketches.select(*GROUP).distinct().withColumn("scope", _explode_scopes())
    )
    candidate_thresholds = lookup(
        group_scopes, materialize(thresholds_by_scope, "limits"), ["scope"], "inner"
    )
    return candidate_thresholds.groupBy(*GROUP).agg(
        F.max_by("limits", "scope.depth").alias("limits")
    )


def _explode_scopes() -> Column:
    """Explode into one row per rollup level: corpus, language, and language and source."""

    def build_scope(depth: int) -> Column:
        group_values = F.array(*(F.col(name).cast("string") for name in GROUP))
        return F.struct(
            F.lit(depth).alias("depth"), F.slice(group_values, 1, depth).alias("names")
        )

    return F.explode(F.array(*map(build_scope, range(len(GROUP) + 1))))


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    previous_sketch: DataFrame | None = None,
) -> DataFrame:
    """Return the output of :func:`measure` with each document's ``failed_rules`` and a ``kept`` flag.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. ``previous_sketch``
    is a stored result of :func:`build_quantile_sketch` to merge in. Texts are read once, without truncation. A null
    or empty text has no words and fails. A null language or source forms its own group, and null ids pass through.
    Duplicate rows are each counted and returned. Thresholds are inclusive. Empty input produces empty output.
    """
    metrics = materialize(measure(docs, policy), "measures")
    sketches = build_quantile_sketch(metrics, policy)
    thresholds = compute_thresholds(
        sketches if previous_sketch is None else sketches.unionByName(previous_sketch),
        policy,
    )
    group_key = F.struct(*GROUP).alias("group")
    joined = lookup(
        metrics.select("*", group_key),
        materialize(thresholds.select(group_key, "limits"), "limits"),
        ["group"],
    )

    def rule_name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        is_too_low = (rule.value < bounds["least"]) & F.lit(rule.two_sided)
        return F.when((rule.value > bounds["most"]) | is_too_low, rule.name)

    evaluated = joined.withColumn(
        "failed_rules",
        F.array_compact(F.array(*map(rule_name_if_failed, policy.rules))),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).drop("group", "limits")


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all columns unchanged."""
    rejected_keys = (
        evaluate_quality(docs, policy).filter(~F.col("kept")).select("key").distinct()
    )
    return exclude_keys(
        docs, document_key(*GROUP), materialize(rejected_keys, "rejected")
    )
