"""Bucket-membership expressions for the duration and action-count histograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.schemas import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS


def in_range(c: Column, lo: int, hi: int | None) -> Column:
    """`lo <= c <= hi`, or `c >= lo` when `hi` is None (inclusive integer ranges)."""
    return c >= F.lit(lo) if hi is None else c.between(F.lit(lo), F.lit(hi))


def bucket_counters(
    visit_length: Column | None = None,
    step_length: Column | None = None,
    where: Column | None = None,
) -> list[Column]:
    """The report's 16 counters as aggregate expressions: session count, 9 + 6 buckets.

    `where` restricts every counter to the rows it holds for, so several reports can share
    one aggregation. Each counter is a plain conditional count, which Spark combines
    map-side (partial aggregation) before any exchange.
    """
    visit_length = F.col("visit_length") if visit_length is None else visit_length
    step_length = F.col("step_length") if step_length is None else step_length

    def count_if(cond: Column) -> Column:
        if where is not None:
            cond = where & cond
        return F.count_if(F.coalesce(cond, F.lit(False)))

    out = [count_if(F.lit(True)).alias("session_count")]
    out += [
        count_if(in_range(visit_length, lo, hi)).alias(f"visit_length_{label}")
        for label, lo, hi in VISIT_LENGTH_BUCKETS
    ]
    out += [
        count_if(in_range(step_length, lo, hi)).alias(f"step_length_{label}")
        for label, lo, hi in STEP_LENGTH_BUCKETS
    ]
    return out
