"""Data-quality and audit operators over the action log and the profile table.

They explain where the session report loses or multiplies sessions: rows that would fail or
skew it, sessions carrying several users, users stored twice, and sessions split by a
date-limited report. Each is one or two partial aggregations; no raw group is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.timeparse import date_or_null, try_parse_action_time
from visitlens.schemas import ACTION_COLUMNS, USER_COLUMNS

QUALITY_CHECKS = [
    "null_date",
    "null_user_id",
    "null_session_id",
    "bad_action_time",
    "late_landing",
    "repeated_row",
    "no_profile",
]


def _stack(one_row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn a one-row frame of counters into one (name, count) row per counter."""
    return one_row.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias(key), F.col(n).cast("long").alias(value)) for n in names]
            )
        )
    )


def _row_hash(columns: list[str]) -> Column:
    """SHA-256 of a row's values; equal only for rows equal in all `columns`, nulls equal."""

    def part(name: str) -> Column:
        # With its length before it, a value cannot run into the next.
        value = F.col(name).cast("string").cast("binary")
        length = F.octet_length(value).cast("string").cast("binary")
        return F.coalesce(F.concat(length, F.lit(b":"), value), F.lit(b"-"))

    return F.unhex(F.sha2(F.concat(*[part(c) for c in columns]), 256))


def action_quality_report(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of the action log failing each check, always all seven checks.

    Row-level checks share one aggregation. `repeated_row` counts copies beyond the first
    of rows equal in all twelve columns, nulls equal. Nearly every row is a group of its own, so
    rows are grouped by their hash: a task holds 32 bytes a row and not its texts.
    `no_profile` first reduces the log to one count per user id, so the anti join with the
    profiles shuffles at most one row per user, however skewed the log is.
    """
    t = try_parse_action_time("action_time")
    d = date_or_null("date")
    row_checks = actions.agg(
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("session_id").isNull()).alias("null_session_id"),
        F.count_if(t.isNull()).alias("bad_action_time"),
        F.count_if(
            F.coalesce(d.isNotNull() & t.isNotNull() & (F.to_date(t) != d), F.lit(False))
        ).alias("late_landing"),
    )
    repeated = (
        actions.groupBy(_row_hash(ACTION_COLUMNS).alias("row_hash"))
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_row"))
    )
    per_user = actions.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    no_profile = per_user.join(known, "user_id", "left_anti").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("no_profile")
    )
    parts = [
        _stack(row_checks, QUALITY_CHECKS[:5], "check_name", "failing_rows"),
        _stack(repeated, ["repeated_row"], "check_name", "failing_rows"),
        _stack(no_profile, ["no_profile"], "check_name", "failing_rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multi_user_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose rows carry at least two distinct non-null user ids.

    `owner_user_id` is the smallest id, the one the session report attributes the session
    to; `step_length` counts all the session's rows.
    """
    per_session = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.array_sort(F.collect_set("user_id")).alias("user_ids"),
            F.count(F.lit(1)).alias("step_length"),
        )
    )
    return per_session.where(F.size("user_ids") >= 2).select(
        "session_id",
        "user_ids",
        F.col("user_ids")[0].alias("owner_user_id"),
        "step_length",
    )


def duplicate_user_profiles(users: DataFrame) -> DataFrame:
    """User ids stored in two or more profile rows, with how many rows differ.

    Distinct rows are counted by grouping on all seven columns (nulls equal) first, so the
    second aggregation sees one row per distinct profile.
    """
    distinct_rows = users.where(F.col("user_id").isNotNull()).groupBy(*USER_COLUMNS).count()
    per_user = distinct_rows.groupBy("user_id").agg(
        F.sum("count").cast("long").alias("profile_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_profiles"),
    )
    return per_user.where(F.col("profile_rows") >= 2).select(
        "user_id",
        "profile_rows",
        "distinct_profiles",
        (F.col("distinct_profiles") > 1).alias("conflicting"),
    )


def cross_day_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose rows land on two or more distinct dates."""
    per_session = (
        actions.where(F.col("session_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("dates"),
            F.count(F.lit(1)).alias("actions"),
        )
    )
    return per_session.where(F.col("dates") >= 2).select(
        "session_id",
        date_or_null("first_date").alias("first_date"),
        date_or_null("last_date").alias("last_date"),
        F.col("dates").cast("long"),
        F.col("actions").cast("long"),
    )


def user_session_summary(sessions: DataFrame) -> DataFrame:
    """Per owning user: sessions, actions, total duration, first and last session start."""
    return (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("step_length").cast("long").alias("actions"),
            F.sum("visit_length").cast("long").alias("total_visit_length"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def city_session_stats(enriched: DataFrame) -> DataFrame:
    """Per exact city value (null is one group): sessions, total duration and actions,
    and how many sessions lasted 0 seconds."""
    return enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("visit_length").cast("long").alias("total_visit_length"),
        F.sum("step_length").cast("long").alias("total_step_length"),
        F.count_if(F.col("visit_length") == 0).alias("zero_length_sessions"),
    )
