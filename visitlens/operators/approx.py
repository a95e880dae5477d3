"""Approximate aggregates: bounded-memory sketches for cheap answers over the whole log.

* Distinct users per day: HyperLogLog++ (`approx_count_distinct`), whose per-task state is a
  few kilobytes regardless of how many users a day has.
* Duration quantiles per day: sessions are counted per length first, so at most one row per
  second of a session's possible length is ranked.
* Frequent keywords: a mergeable Misra-Gries summary. Each task summarises its partition
  with at most `capacity` counters (vectorised with pandas over Arrow batches); summaries
  are merged by summing per keyword, which keeps the error of every estimate within
  N / (capacity + 1) of the true count, N being the number of searches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.sessions import session_rollup
from visitlens.runtime import ensure_checkpoint_dir


def approx_daily_users(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null users per non-null landing day (relative error `rsd`)."""
    return (
        actions.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate"))
    )


def approx_visit_length_quantiles(actions: DataFrame) -> DataFrame:
    """Per session start day: the number of sessions and the p50, p90 and p99 of `visit_length`.

    Each quantile is the shortest length that at least that share of the day's sessions don't exceed.
    """
    day = Window.partitionBy("day")
    ranked = (
        session_rollup(actions)
        .groupBy(F.to_date("start_time").alias("day"), "visit_length")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("sessions", F.sum("n").over(day))
        .withColumn("up_to", F.sum("n").over(day.orderBy("visit_length")))
    )

    def quantile(percent: int):
        reached = F.col("up_to") * 100 >= F.col("sessions") * percent
        return F.min(F.when(reached, F.col("visit_length"))).alias(f"p{percent}")

    return ranked.groupBy("day").agg(
        F.first("sessions").alias("sessions"), quantile(50), quantile(90), quantile(99)
    )


def _misra_gries(capacity: int):
    """A partition function keeping at most `capacity` keyword counters (Misra-Gries)."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            kw = batch["keyword"]
            total += len(kw)
            counts = counts.add(kw.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                # Subtract the (capacity+1)-th largest count from all; keep what stays > 0.
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame(
            {
                "keyword": counts.index.astype(object),
                "estimate": counts.values.astype("int64"),
                "searches": 0,
            }
        )
        total_row = pd.DataFrame({"keyword": [None], "estimate": [0], "searches": [total]})
        yield pd.concat([out, total_row], ignore_index=True)

    return summarise


def approx_top_keywords(
    actions: DataFrame, share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Keywords searched in at least `share` of all searches, with estimated counts.

    One pass over the log: per-task Misra-Gries summaries of `ceil(1/error)` counters are
    summed per keyword together with the exact number of searches N. Every estimate is at
    most the true count and at most `error * N` below it, so reporting estimates of at least
    `(share - error) * N` returns every keyword at `share` and none below `share - 2 error`.
    """
    capacity = int(round(1.0 / error))
    searches = actions.where(
        F.col("search_keyword").isNotNull() & (F.col("search_keyword") != "")
    ).select(F.col("search_keyword").alias("keyword"))
    summaries = searches.mapInPandas(
        _misra_gries(capacity), "keyword string, estimate long, searches long"
    )
    # The merged summary (at most `capacity` rows per task) is checkpointed in the shared
    # checkpoint folder: the total below is a scalar subquery over it, and without the
    # checkpoint both it and the final filter would scan the log and run the summaries.
    ensure_checkpoint_dir(actions.sparkSession)
    merged = (
        summaries.groupBy("keyword")
        .agg(F.sum("estimate").alias("estimate"), F.sum("searches").alias("searches"))
        .checkpoint()
    )
    total = merged.where(F.col("keyword").isNull()).agg(F.sum("searches")).scalar()
    return merged.where(
        F.col("keyword").isNotNull()
        & (F.col("estimate") >= F.lit(share - error) * total)
    ).select("keyword", F.col("estimate").cast("long").alias("searches_estimate"))
