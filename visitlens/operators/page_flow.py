"""Page-flow conversion for page tasks.

A page task names a target flow of pages p1, p2, ..., pn and a date range. Within each
session of that range, actions with a page are ordered by action time (then page id, to break
ties deterministically) and every consecutive pair of pages is a transition. For each
consecutive pair (pi, pi+1) of the flow, the conversion rate is the number of pi -> pi+1
transitions divided by the number of visits to pi, rounded half-up to two decimals.

The order is never built over a whole session in one task, so one huge session (or the
group of rows without a session id) cannot overload a task:

1. Rows with the same session, time and page are collapsed into one key with a count `n`
   (a partial aggregation, so repeats are combined before any shuffle). A key contributes
   `n` visits and `n - 1` transitions from its page to itself.
2. Keys are ordered inside (session, clock hour) chunks by a window; `lead` gives each key's
   successor inside its chunk. A chunk holds at most one key per second and page, so its
   size is bounded by the page catalogue, not by the number of rows.
3. Each chunk's first and last page are then ordered per session, one row per non-empty hour,
   to add the transition from the last page of a chunk to the first page of the next one.

Only counts for flow pages and flow pairs survive to the final, partial-then-global sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.ratios import half_up_ratio
from visitlens.functions.timeparse import parse_action_time
from visitlens.operators.actions import filter_date_range
from visitlens.operators.criteria import Criteria


def page_transitions(actions: DataFrame) -> DataFrame:
    """Every consecutive page pair of every session as weighted rows.

    Columns: `from_page`, `to_page` (null for the last key of a chunk, matching no pair),
    `transitions` (how many times the pair occurs) and `visits` (visits to `from_page` that
    the row stands for). Summing `transitions` per (from, to) gives the exact pair counts of
    the per-session order, and summing `visits` per `from_page` the visits.
    """
    keyed = (
        actions.where(F.col("page_id").isNotNull())
        .select("session_id", "page_id", parse_action_time("action_time").alias("t"))
        .groupBy("session_id", "t", "page_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("chunk", F.date_trunc("HOUR", F.col("t")))
    )
    in_chunk = Window.partitionBy("session_id", "chunk").orderBy("t", "page_id")
    steps = keyed.select(
        "session_id",
        "chunk",
        "page_id",
        "n",
        F.lead("page_id").over(in_chunk).alias("next_page"),
        F.row_number().over(in_chunk).alias("pos"),
    )
    inner = steps.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("page_id").alias("from_page"),
                    F.col("page_id").alias("to_page"),
                    (F.col("n") - 1).alias("transitions"),
                    F.col("n").alias("visits"),
                ),
                F.struct(
                    F.col("page_id").alias("from_page"),
                    F.col("next_page").alias("to_page"),
                    F.lit(1).cast("long").alias("transitions"),
                    F.lit(0).cast("long").alias("visits"),
                ),
            )
        )
    )
    edges = (
        steps.where((F.col("pos") == 1) | F.col("next_page").isNull())
        .groupBy("session_id", "chunk")
        .agg(
            F.min(F.when(F.col("pos") == 1, F.col("page_id"))).alias("first_page"),
            F.min(F.when(F.col("next_page").isNull(), F.col("page_id"))).alias("last_page"),
        )
    )
    across = Window.partitionBy("session_id").orderBy("chunk")
    boundary = edges.select(
        F.col("last_page").alias("from_page"),
        F.lead("first_page").over(across).alias("to_page"),
        F.lit(1).cast("long").alias("transitions"),
        F.lit(0).cast("long").alias("visits"),
    ).where(F.col("to_page").isNotNull())
    return inner.unionByName(boundary)


def page_flow_report(actions: DataFrame, c: Criteria, taskid: int) -> DataFrame:
    """One row per consecutive pair of the task's target flow with its conversion rate."""
    flow = list(c.target_page_flow or [])
    pairs = list(zip(flow, flow[1:]))
    spark = actions.sparkSession
    schema = (
        "taskid long, step int, from_page long, to_page long, "
        "from_page_visits long, transitions long, conversion_rate double"
    )
    if not pairs:
        return spark.createDataFrame([], schema)
    steps = page_transitions(filter_date_range(actions, c.start_date, c.end_date))
    wanted_pages = sorted(set(flow))
    pair_keys = [f"{a}_{b}" for a, b in pairs]
    fp, tp = F.col("from_page"), F.col("to_page")
    counted = steps.where(fp.isin(wanted_pages)).agg(
        *[
            F.coalesce(F.sum(F.when(fp == F.lit(p), F.col("visits"))), F.lit(0)).alias(f"visits_{p}")
            for p in wanted_pages
        ],
        *[
            F.coalesce(
                F.sum(F.when((fp == F.lit(a)) & (tp == F.lit(b)), F.col("transitions"))), F.lit(0)
            ).alias(f"pair_{a}_{b}")
            for a, b in dict.fromkeys(pairs)  # a flow may take a step twice
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(a).cast("long").alias("from_page"),
                F.lit(b).cast("long").alias("to_page"),
                F.col(f"visits_{a}").cast("long").alias("from_page_visits"),
                F.col(f"pair_{key}").cast("long").alias("transitions"),
            )
            for i, ((a, b), key) in enumerate(zip(pairs, pair_keys))
        ]
    )
    out = counted.select(F.inline(rows))
    return out.select(
        F.lit(int(taskid)).cast("long").alias("taskid"),
        "step",
        "from_page",
        "to_page",
        "from_page_visits",
        "transitions",
        half_up_ratio(F.col("transitions"), F.col("from_page_visits")).alias("conversion_rate"),
    )
