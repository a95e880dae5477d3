"""How users come and go: sessions cut by inactivity, and retention by first day.

Both use the action times alone, so they also serve logs whose session labels or landing dates are
missing or wrong. Rows without a user or a readable time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.ratios import half_up_ratio
from visitlens.functions.timeparse import epoch_seconds, try_parse_action_time


def inactivity_sessions(actions: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's actions, cut wherever the user paused for more than `gap` seconds.

    Actions within one block of gap + 1 seconds can't be cut apart. Blocks are therefore summed up before
    the shuffle, and only they are put in order, so a user with a large part of the log has no more rows
    to order than the log has blocks. Logged session ids are counted from distinct ids per session.
    """
    if gap < 0:
        raise ValueError("gap must not be negative")
    typed = actions.select("user_id", "session_id", try_parse_action_time("action_time").alias("t"))
    second = epoch_seconds("t")
    parts = (
        typed.where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
        .groupBy("user_id", (second - F.pmod(second, F.lit(gap + 1))).alias("block"), "session_id")
        .agg(F.count("*").alias("rows"), F.min("t").alias("first"), F.max("t").alias("last"))
    )
    in_order = Window.partitionBy("user_id").orderBy("block")
    pause = epoch_seconds("first") - epoch_seconds("previous")
    starts = (
        parts.groupBy("user_id", "block")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("previous", F.lag("last").over(in_order))
        .withColumn("start", F.when(F.col("previous").isNull() | (pause > gap), F.col("first")))
        .select("user_id", "block", F.last("start", ignorenulls=True).over(in_order).alias("start_time"))
    )
    return (
        parts.join(starts, ["user_id", "block"])
        .groupBy("user_id", "start_time", "session_id")
        .agg(F.sum("rows").alias("rows"), F.max("last").alias("last"))
        .groupBy("user_id", "start_time")
        .agg(
            (epoch_seconds(F.max("last")) - epoch_seconds("start_time")).alias("visit_length"),
            F.sum("rows").alias("step_length"),
            F.count("session_id").alias("logged_sessions"),
        )
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first active day and number of days after it: how many of the users were active again.

    The log is shuffled once, as one set of days per user, merged before the shuffle.
    """
    active = actions.select("user_id", try_parse_action_time("action_time").cast("date").alias("day"))
    users = (
        active.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set("day").alias("days"))
    )
    at_start = F.when(F.col("days_after") == 0, F.col("active_users"))
    return (
        users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", F.max(at_start).over(Window.partitionBy("cohort_day")))
        .withColumn("retention", half_up_ratio(F.col("active_users"), F.col("cohort_users")))
        .select("cohort_day", "days_after", "cohort_users", "active_users", "retention")
    )
