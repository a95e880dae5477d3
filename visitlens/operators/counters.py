"""Session counters, histograms and report ratios.

The 16 counters (session count, 9 duration buckets, 6 action-count buckets) are conditional
counts in one aggregation. Without grouping keys Spark computes them as partial aggregates in
every task and merges the partials in a single tiny final step, so the result is the same
under any partitioning or row order and no session row is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.buckets import bucket_counters, in_range
from visitlens.functions.ratios import half_up_ratio
from visitlens.runtime import application_memo
from visitlens.schemas import (
    RATIO_COLUMNS,
    STEP_COUNTER_COLUMNS,
    STEP_LENGTH_BUCKETS,
    VISIT_COUNTER_COLUMNS,
    VISIT_LENGTH_BUCKETS,
)


def session_counters(
    sessions: DataFrame, keys: list[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Session count and the 15 bucket counts, globally or per `keys` group; with `where`,
    only rows meeting it are counted (groups still appear, with zeros)."""
    if where is None:
        counters = application_memo("bucket_counters", bucket_counters)
    else:
        counters = bucket_counters(where=where)
    if keys:
        return sessions.groupBy(*keys).agg(*counters)
    return sessions.agg(*counters)


def ratio_columns(total: Column | None = None) -> list[Column]:
    """The 15 report ratios from counter columns: bucket / session_count, half-up, 2 places."""
    if total is None:
        return application_memo("ratio_columns", lambda: ratio_columns(F.col("session_count")))
    return [
        half_up_ratio(F.col(c), total).alias(f"{c}_ratio")
        for c in VISIT_COUNTER_COLUMNS + STEP_COUNTER_COLUMNS
    ]


def session_ratios(counters: DataFrame, taskid: int | Column) -> DataFrame:
    """The report row: task id, session count and the 15 ratios (null when the count is 0)."""
    taskid_col = taskid if isinstance(taskid, Column) else F.lit(int(taskid))
    return counters.select(
        taskid_col.cast("long").alias("taskid"),
        F.col("session_count").cast("long").alias("session_count"),
        *ratio_columns(),
    )


def _histogram(sessions: DataFrame, column: str, buckets) -> DataFrame:
    counts = sessions.agg(
        *[
            F.count_if(F.coalesce(in_range(F.col(column), lo, hi), F.lit(False))).alias(label)
            for label, lo, hi in buckets
        ]
    )
    labels = [label for label, _, _ in buckets]
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("bucket"), F.col(label).alias("sessions"))
                    for label in labels
                ]
            )
        )
    )
    return stacked.select("bucket", F.col("sessions").cast("long"))


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Nine rows, one per duration bucket, zero counts included; 0 s is in no bucket."""
    return _histogram(sessions, "visit_length", VISIT_LENGTH_BUCKETS)


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Six rows, one per action-count bucket; the counts sum to the number of sessions."""
    return _histogram(sessions, "step_length", STEP_LENGTH_BUCKETS)


__all__ = [
    "RATIO_COLUMNS",
    "ratio_columns",
    "session_counters",
    "session_ratios",
    "step_length_histogram",
    "visit_length_histogram",
]
