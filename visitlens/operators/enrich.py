"""Joining sessions to user profiles.

An inner equi-join on `user_id`: a session with a null or unknown user is dropped and a user
stored k times yields k rows. No join hint is forced. Catalyst broadcasts the profile side
only when its estimated size is under `spark.sql.autoBroadcastJoinThreshold` (a checked
bound), otherwise it runs a sort-merge join; adaptive execution can still switch to a
broadcast once the filtered profile side is measured, and splits a skewed user (such as a
crawler account owning many sessions) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.schemas import ENRICHED_COLUMNS, PROFILE_COLUMNS, SESSION_COLUMNS


def profiles(users: DataFrame) -> DataFrame:
    """The profile columns the session filters use, keyed by `user_id`."""
    return users.select("user_id", *PROFILE_COLUMNS)


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Attach age, profession, city and sex to every session with a matching profile."""
    keys = [c for c in sessions.columns if c not in SESSION_COLUMNS]
    joined = sessions.join(profiles(users), "user_id", "inner")
    return joined.select(*keys, *ENRICHED_COLUMNS)


def unmatched_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions the profile join drops, with the reason: `null_user` or `no_profile`.

    `no_profile` is a left anti join against the distinct profile ids, so duplicate
    profiles never multiply rows and nothing but the ids is shuffled.
    """
    null_user = sessions.where(F.col("user_id").isNull()).withColumn(
        "reason", F.lit("null_user")
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    no_profile = (
        sessions.where(F.col("user_id").isNotNull())
        .join(known, "user_id", "left_anti")
        .withColumn("reason", F.lit("no_profile"))
    )
    cols = ["session_id", "user_id", "reason", "step_length", "visit_length"]
    return null_user.select(cols).unionByName(no_profile.select(cols))


def with_profile_as_of(rows: DataFrame, changes: DataFrame, at: str) -> DataFrame:
    """Adds to each row the profile that its `user_id` had at the time in column `at`; nulls where there was none.

    `changes` holds whole profiles as saved at `updated_at`; of several saved at once the greatest
    change_id counts. Each change becomes the span until its user's next one, so a row meets one span.
    """
    saved = (
        changes.where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("user_id", "updated_at")
        .agg(F.max(F.struct("change_id", *PROFILE_COLUMNS)).alias("profile"))
        .select("user_id", "updated_at", "profile.*")
    )
    following = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    spans = saved.withColumn("_until", following).withColumnRenamed("user_id", "_user")
    time = F.col(at)
    held = (F.col("user_id") == F.col("_user")) & (time >= F.col("updated_at")) & (F.col("_until").isNull() | (time < F.col("_until")))
    return rows.join(spans, held, "left").drop("_user", "_until")


def session_profile_as_of(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Each session with the profile that its user had when it started; nulls where there was none."""
    values = ["change_id", "updated_at", *PROFILE_COLUMNS]
    profiled = with_profile_as_of(sessions, changes, "start_time")
    return profiled.select("session_id", "user_id", "start_time", "visit_length", "step_length", *values)
