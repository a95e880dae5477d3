"""Session sampling stratified by the clock hour a session starts in.

A sample of `n` sessions is spread over the start hours in proportion to each hour's
number of sessions, so busy hours keep their weight. Shares are whole numbers by the
largest-remainder rule on exact integer arithmetic: every hour first gets
`floor(n * sessions_h / total)`, and the sessions still missing go one each to the hours
with the largest remainders (ties by hour). The allocation always sums to `min(n, total)`.

Within an hour, sessions are ordered by a seeded 64-bit hash of their id, which is a
uniform pseudo-random order that is the same on every run and under any partitioning.
The per-hour `row_number` is first cut at the constant `n`, which Spark plans as a group
limit before the exchange, so an hour holding a third of all sessions sends at most `n`
rows per task; the exact per-hour share is applied after that small merge. The draw needs
only each session's start, so it runs on a lean roll-up, and the full session rows
(keyword and category sets) are built for the chosen sessions alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.timeparse import date_hour_text, parse_action_time
from visitlens.operators.sessions import session_rollup
from visitlens.schemas import SESSION_COLUMNS


def hour_allocation(sessions: DataFrame, n: int) -> DataFrame:
    """Per start hour (`date_hour`): its session count and its share of an `n` sample,
    from a frame with one row per session and its `start_time`.

    The frame has one row per distinct start hour (bounded by the log's time span, about
    8,800 rows a year), so the global ranking of remainders runs over hours, not sessions,
    and the frame is small enough to broadcast.
    """
    if n <= 0:
        raise ValueError("the sample size must be positive")
    per_hour = sessions.groupBy(
        date_hour_text("start_time").alias("date_hour")
    ).agg(F.count(F.lit(1)).alias("sessions"))
    everything = Window.partitionBy()
    total = F.sum("sessions").over(everything)
    target = F.least(F.lit(n).cast("long"), total)
    scaled = target * F.col("sessions")
    remainder = F.pmod(scaled, total)
    with_base = per_hour.select(
        "date_hour",
        "sessions",
        # scaled - remainder is a multiple of total, so the quotient is exact (n * sessions
        # stays far below 2^53 for any realistic sample size).
        ((scaled - remainder) / total).cast("long").alias("_base"),
        remainder.alias("_remainder"),
        target.alias("_target"),
    )
    leftover = F.col("_target") - F.sum("_base").over(everything)
    by_remainder = Window.orderBy(F.col("_remainder").desc(), F.col("date_hour").asc())
    return with_base.select(
        "date_hour",
        F.col("sessions").cast("long"),
        (
            F.col("_base")
            + F.when(F.row_number().over(by_remainder) <= leftover, F.lit(1)).otherwise(F.lit(0))
        )
        .cast("long")
        .alias("sample_size"),
    )


def session_starts(actions: DataFrame) -> DataFrame:
    """`session_id` and `start_time` of every session (a lean roll-up: one timestamp of
    state per session); a null or unreadable action time fails the job."""
    return (
        actions.select("session_id", parse_action_time("action_time").alias("t"))
        .groupBy("session_id")
        .agg(F.min("t").alias("start_time"))
    )


def hourly_session_sample(actions: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """`min(n, total)` whole session rows of the log, spread over start hours by
    `hour_allocation`.

    The choice inside an hour is the sessions with the smallest `xxhash64(seed,
    session_id)` (ties by id), so the same seed gives the same sample. The draw runs on
    the lean `session_starts`; only the at most `n` chosen ids are then broadcast as a
    semi join on the log, so the full roll-up (keyword and category sets) reads the
    chosen sessions' actions only.
    """
    if n <= 0:
        raise ValueError("the sample size must be positive")
    starts = session_starts(actions)
    keyed = starts.withColumn(
        "date_hour", date_hour_text("start_time")
    ).withColumn("_draw", F.xxhash64(F.lit(int(seed)), F.col("session_id")))
    in_hour = Window.partitionBy("date_hour").orderBy(
        F.col("_draw").asc(), F.col("session_id").asc_nulls_last()
    )
    # A constant cut first: it is planned as a per-task group limit before the shuffle.
    drawn = keyed.withColumn("_pick", F.row_number().over(in_hour)).where(
        F.col("_pick") <= F.lit(int(n))
    )
    shares = F.broadcast(hour_allocation(starts, n).select("date_hour", "sample_size"))
    chosen = (
        drawn.join(shares, "date_hour", "inner")
        .where(F.col("_pick") <= F.col("sample_size"))
        .select(F.col("session_id").alias("_chosen"))
    )
    # At most n ids: a proven bound for the broadcast. Null-safe, as the rows without a
    # session id form one session. A session's row depends on its own actions only, so
    # the log is cut to the chosen sessions' actions before the full roll-up.
    picked_actions = actions.join(
        F.broadcast(chosen), actions["session_id"].eqNullSafe(F.col("_chosen")), "left_semi"
    )
    return session_rollup(picked_actions).select(
        date_hour_text("start_time").alias("date_hour"), *SESSION_COLUMNS
    )
