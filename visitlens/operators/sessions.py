"""Session roll-up: one row per `session_id` from the action log.

Sessions arrive already labelled; nothing is sessionised by inactivity gap. All outputs of a
roll-up come from one `groupBy("session_id")`, which Spark runs as a partial (map-side)
aggregation followed by one shuffle of per-session partial states, so a hot session never
ships its raw rows to one task. Rows with a null `session_id` form one group of their own.

The time column is parsed once in a projection below the aggregate, so every aggregate reads
the same typed value, and a null or unreadable time fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.timeparse import date_or_null, parse_action_time
from visitlens.schemas import SESSION_COLUMNS


def _keyword_set(c="search_keyword"):
    # Distinct non-empty keywords in binary order; exact values (case, spaces, Unicode form).
    return F.array_sort(F.collect_set(F.nullif(F.col(c), F.lit(""))))


def _category_set(c="click_category_id"):
    # Distinct non-null clicked category ids, ascending; 0 is a real id.
    return F.array_sort(F.collect_set(F.col(c)))


def _seconds_between(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)).cast("long")


def session_rollup(actions: DataFrame) -> DataFrame:
    """One row per session: owner, keywords, categories, duration, action count, start.

    `user_id` is the smallest non-null id among the session's rows; `step_length` counts
    every row, repeats included; `visit_length` is whole seconds from the earliest to the
    latest action.
    """
    typed = actions.select(
        "session_id",
        "user_id",
        "search_keyword",
        "click_category_id",
        parse_action_time("action_time").alias("t"),
    )
    rolled = typed.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        _keyword_set().alias("search_keywords"),
        _category_set().alias("click_category_ids"),
        # Counting the times, none of which is null, keeps their check in plans that read only this.
        F.count("t").alias("step_length"),
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
    )
    return rolled.withColumn("visit_length", _seconds_between("start_time", "end_time")).select(
        SESSION_COLUMNS
    )


def session_keywords(actions: DataFrame) -> DataFrame:
    """Distinct non-empty search keywords of each session, ascending in binary order."""
    return actions.groupBy("session_id").agg(_keyword_set().alias("search_keywords"))


def session_categories(actions: DataFrame) -> DataFrame:
    """Distinct clicked category ids of each session, ascending; nulls ignored, 0 kept."""
    return actions.groupBy("session_id").agg(_category_set().alias("click_category_ids"))


def session_duration(actions: DataFrame) -> DataFrame:
    """Start time and length in seconds of each session (earliest to latest action)."""
    typed = actions.select("session_id", parse_action_time("action_time").alias("t"))
    return (
        typed.groupBy("session_id")
        .agg(F.min("t").alias("start_time"), F.max("t").alias("end_time"))
        .select(
            "session_id",
            "start_time",
            _seconds_between("start_time", "end_time").alias("visit_length"),
        )
    )


# Day partials: the roll-up state of one session on one landing day. Merging the partials of
# any set of days gives exactly the roll-up of those days' rows, because every output is a
# min, max, count or set union. Reports over several date ranges, per-day reports and
# incremental session tables all build on this one aggregation.
PARTIAL_COLUMNS = [
    "session_id",
    "day",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "step_length",
    "start_time",
    "end_time",
]


def session_day_partials(actions: DataFrame) -> DataFrame:
    """Per (session, landing day) roll-up state; `day` is the landing date typed."""
    typed = actions.select(
        "session_id",
        date_or_null("date").alias("day"),
        "user_id",
        "search_keyword",
        "click_category_id",
        parse_action_time("action_time").alias("t"),
    )
    return session_states(typed, ["day"])


def session_states(typed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Roll-up state of each session (and `keys`) over actions whose typed time is `t`."""
    return typed.groupBy("session_id", *(keys or [])).agg(
        F.min("user_id").alias("user_id"),
        _keyword_set().alias("search_keywords"),
        _category_set().alias("click_category_ids"),
        F.count(F.lit(1)).alias("step_length"),
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
    )


def merge_partials(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge roll-up states into session rows, grouped by `keys` + `session_id`.

    Accepts day partials or session rows that still carry `end_time`.
    """
    keys = list(keys or [])
    merged = partials.groupBy(*keys, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("search_keywords")))).alias(
            "search_keywords"
        ),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("click_category_ids")))).alias(
            "click_category_ids"
        ),
        F.sum("step_length").cast("long").alias("step_length"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
    return merged.withColumn("visit_length", _seconds_between("start_time", "end_time"))


def finish_sessions(merged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Project merged states to the session row layout (keeping any grouping keys)."""
    return merged.select(*(keys or []), *SESSION_COLUMNS)
