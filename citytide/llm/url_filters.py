"""Point-in-time matching of captured URLs against the blocklists and allowlists in effect at fetch time.

Each list is a change log of dated entries. An entry is valid until the next one for the same list and pattern.
A pattern is a host, which also matches its subdomains, with an optional path, which also matches its subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytide.llm.documents import attach_results
from citytide.operators.joins import salted_join
from citytide.operators.sequences import with_next
from citytide.storage import materialize

# Entry actions in ascending order of priority. The highest priority wins a tie.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and userinfo, the host, an optional port, and the path without query or fragment.
_URL_REGEX = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def _parts(url: Column) -> dict[str, Column]:
    """Parse a URL into lowercase host ``labels`` and percent-decoded path ``segments``."""
    host, path = (
        F.regexp_extract(F.btrim(url, F.lit(" \t\r\n")), _URL_REGEX, group)
        for group in (1, 2)
    )
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return {
        "labels": F.array_remove(F.split(F.lower(host), r"\."), ""),
        "segments": F.array_remove(F.split(decoded_path, "/"), ""),
    }


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _action_priority(action: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, ACTIONS)), action)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``list_name``, ``pattern``, ``action``, ``dated_at``) to validity intervals.

    An interval runs from ``valid_from`` to ``valid_until``, which is exclusive and null for current entries.
    Entries without a host, a date or one of the :data:`ACTIONS` are dropped. A null list name is its own list.
    """
    pattern_parts = _parts(F.col("pattern"))
    action = F.col("action")
    valid_entries = entries.filter(
        (F.size(pattern_parts["labels"]) > 0)
        & F.col("dated_at").isNotNull()
        & action.isin(*ACTIONS)
    )
    entry_key = F.struct(
        "list_name", _build_pattern(**pattern_parts).alias("pattern")
    ).alias("subject")
    changes = valid_entries.groupBy(
        entry_key, F.col("dated_at").cast("timestamp_ntz").alias("valid_from")
    ).agg(F.max_by(action, _action_priority(action)).alias("action"))
    with_next_change = with_next(changes, ["subject"], "valid_from", name="next")
    return with_next_change.filter(action != "remove").select(
        "subject.*",
        "action",
        "valid_from",
        F.col("next.valid_from").alias("valid_until"),
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, period_days: int = 30
) -> DataFrame:
    """Add a ``blocked`` flag and the winning entry's ``list_name``, ``pattern`` and ``valid_from`` to each capture.

    Among the entries that match ``url`` and are active at ``fetched_at``, the longest host wins, then the longest
    path. Ties go to block over allow, then the later entry, then the greater list name. The join key is the
    pattern and a time bucket of ``period_days``, so a capture is compared only with entries in its own bucket,
    and the join is salted to handle skewed hosts.

    A capture with no matching entry, or with a null URL or fetch time, is not blocked and has null entry columns.
    URLs have no length limit. Duplicate rows are preserved, an empty list blocks nothing, and empty input gives
    empty output. Other columns pass through, except that those sharing a name with an output column are overwritten.
    """
    fetched_at = F.col("fetched_at").cast("timestamp_ntz")
    capture_key = F.struct("url", fetched_at.alias("fetched_at"))
    distinct_captures = (
        captures.select(capture_key.alias("key"))
        .distinct()
        .select("key", "key.*")
        .dropna(subset=["url", "fetched_at"])
    )
    pattern_depths = {
        name: F.size(part) for name, part in _parts(F.col("pattern")).items()
    }
    pattern_depths["segments"] = F.regexp_count("pattern", F.lit("/"))
    intervals = materialize(
        build_validity_intervals(entries).withColumns(pattern_depths), "intervals"
    )

    def to_period(timestamp: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(timestamp)) / period_days)

    # Clamp intervals, including open-ended ones, to the periods the captures span before exploding them.
    min_period, max_period = (
        F.lit(bound or 0)
        for bound in captures.agg(
            F.min(to_period(fetched_at)), F.max(to_period(fetched_at))
        ).first()
    )
    valid_from = F.col("valid_from")
    valid_until = F.col("valid_until")
    start_period = F.greatest(to_period(valid_from), min_period)
    end_period = F.least(to_period(valid_until), max_period)
    intervals_by_period = intervals.withColumn(
        "period",
        F.explode(
            F.when(start_period <= end_period, F.sequence(start_period, end_period))
        ),
    )

    candidates = _generate_candidate_patterns(distinct_captures, intervals).withColumn(
        "period", to_period(F.col("key.fetched_at"))
    )
    is_active = (valid_from <= F.col("key.fetched_at")) & (
        valid_until.isNull() | (F.col("key.fetched_at") < valid_until)
    )
    matches = salted_join(
        candidates, intervals_by_period, ["pattern", "period"], "inner", is_active
    )
    precedence = F.struct(
        "labels",
        "segments",
        _action_priority(F.col("action")),
        "valid_from",
        "list_name",
    )
    winning_entry = F.max_by(
        F.struct("action", "list_name", "pattern", "valid_from"), precedence
    )
    best_matches = (
        matches.groupBy("key")
        .agg(winning_entry.alias("entry"))
        .select("key", "entry.*")
    )

    def build_output_columns(entry: Column) -> dict[str, Column]:
        entry_columns = {
            name: entry[name] for name in ("list_name", "pattern", "valid_from")
        }
        return {"blocked": entry["action"].eqNullSafe("block"), **entry_columns}

    return attach_results(captures, capture_key, best_matches, build_output_columns)


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Explode each URL into every ``pattern`` that would match it, up to the maximum host and path depth of any entry."""
    max_labels, max_segments = (
        F.lit(n or 0) for n in intervals.agg(F.max("labels"), F.max("segments")).first()
    )
    labels = F.col("labels")
    segments = F.col("segments")
    parsed = captures.withColumns(_parts(F.col("url")))
    hosts = parsed.withColumn(
        "n_labels", F.explode(F.sequence(F.lit(0), F.least(F.size(labels), max_labels)))
    )
    paths = hosts.filter(F.col("n_labels") > 0).withColumn(
        "n_segments",
        F.explode(F.sequence(F.lit(0), F.least(F.size(segments), max_segments))),
    )
    host_suffix = F.slice(
        labels, F.size(labels) - F.col("n_labels") + 1, F.col("n_labels")
    )
    return paths.select(
        "key",
        _build_pattern(host_suffix, F.slice(segments, 1, F.col("n_segments"))).alias(
            "pattern"
        ),
    )
