"""Activity counts over the action log: per clock hour, per product category, per keyword.

All of them are partial aggregations that shuffle one small state per key and task. Counts
of distinct sessions per key are computed from distinct (key, session) pairs, which spreads
a hot key over many tasks instead of collecting its sessions in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.lists import distinct_integers
from visitlens.functions.timeparse import date_hour_text, parse_action_time, try_parse_action_time


def with_date_hour(actions: DataFrame) -> DataFrame:
    """Adds `date_hour` (`yyyy-MM-dd_HH` of the action time); bad times fail the job."""
    return actions.withColumn(
        "date_hour", date_hour_text(parse_action_time("action_time"))
    )


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Actions, distinct sessions and distinct users per clock hour of action time."""
    return (
        with_date_hour(actions)
        .groupBy("date_hour")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
        )
        .select(
            "date_hour",
            F.col("actions").cast("long"),
            F.col("sessions").cast("long"),
            F.col("users").cast("long"),
        )
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category id over the whole log, in one pass.

    Each row contributes (category, kind) events: its click, and each distinct id of its
    order and payment lists. The events are exploded inside the scan's stage and counted
    with map-side partial aggregation, so one small row per (task, category) is shuffled.
    """
    event = "struct<categoryid:bigint,kind:int>"

    def events(ids: Column, kind: int) -> Column:
        return F.coalesce(
            F.transform(ids, lambda x: F.struct(x.alias("categoryid"), F.lit(kind).alias("kind"))),
            F.array().cast(f"array<{event}>"),
        )

    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("categoryid"), F.lit(0).alias("kind"))),
    ).otherwise(F.array().cast(f"array<{event}>"))
    all_events = F.concat(
        click.cast(f"array<{event}>"),
        events(distinct_integers(F.col("order_category_ids")), 1).cast(f"array<{event}>"),
        events(distinct_integers(F.col("pay_category_ids")), 2).cast(f"array<{event}>"),
    )
    exploded = actions.select(F.inline(all_events))
    return exploded.groupBy("categoryid").agg(
        F.count_if(F.col("kind") == 0).alias("click_count"),
        F.count_if(F.col("kind") == 1).alias("order_count"),
        F.count_if(F.col("kind") == 2).alias("pay_count"),
    )


def ranked(df: DataFrame, order: list[Column], k: int, rank_type: str = "int") -> DataFrame:
    """Top `k` rows in `order` with a 1-based `rank` column. Spark plans the sort and limit
    as a per-task top-k followed by a merge of at most k rows per task."""
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast(rank_type))


def category_top10(counts: DataFrame, k: int = 10) -> DataFrame:
    """Categories ranked by clicks, then orders, then payments (descending), then id."""
    order = [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("categoryid").asc(),
    ]
    return ranked(counts, order, k).select(
        "rank", "categoryid", "click_count", "order_count", "pay_count"
    )


def top_sessions_per_category(
    actions: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """The `k` sessions with the most clicks on each category of a ranked category frame.

    `categories` holds `rank` and `categoryid`, at most a handful of rows (the output of
    `category_top10`, bounded by its limit), so it is broadcast. Clicks are counted per
    (category, session) with map-side partial aggregation; the per-category `row_number`
    filter is planned as a group limit that keeps at most `k` rows per category in every
    task before the exchange, so a hot category never sends all its sessions to one task.
    Ties go to the smaller session id; the unlabelled (null-id) group is one session, last
    among equals.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    top = F.broadcast(
        categories.select("categoryid", F.col("rank").alias("category_rank"))
    )
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("categoryid"), "session_id"
    )
    per_session = (
        clicks.join(top, "categoryid", "inner")
        .groupBy("category_rank", "categoryid", "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("categoryid").orderBy(
        F.col("clicks").desc(), F.col("session_id").asc_nulls_last()
    )
    return (
        per_session.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("category_rank").cast("int"),
            "categoryid",
            F.col("rank").cast("int"),
            "session_id",
            F.col("clicks").cast("long"),
        )
    )


def sessions_per_category(actions: DataFrame) -> DataFrame:
    """Number of sessions (the null-id group counts as one) that clicked each category."""
    pairs = (
        actions.where(F.col("click_category_id").isNotNull())
        .select("session_id", F.col("click_category_id").alias("categoryid"))
        .distinct()
    )
    return pairs.groupBy("categoryid").agg(F.count(F.lit(1)).alias("sessions"))


def keyword_sessions(actions: DataFrame) -> DataFrame:
    """Number of sessions that searched each exact non-empty keyword."""
    pairs = (
        actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
        .select("session_id", F.col("search_keyword").alias("keyword"))
        .distinct()
    )
    return pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("sessions"))


def top_search_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """The k keywords searched in the most sessions; ties by keyword in binary order."""
    order = [F.col("sessions").desc(), F.col("keyword").asc()]
    return ranked(keyword_sessions(actions), order, k).select("rank", "keyword", "sessions")


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked category: the sessions that clicked it, those of them that then ordered it, and those
    that then paid for it.

    An order counts from the session's first click on the category on, a payment from the first such
    order on; steps within one second are in order. Rows without a session or a readable time are left out.
    """
    typed = actions.where(F.col("session_id").isNotNull()).withColumn("t", try_parse_action_time("action_time"))

    def step_events(ids: Column, kind: int) -> Column:
        found = F.transform(ids, lambda x: F.struct(x.alias("categoryid"), F.lit(kind).alias("step")))
        return F.coalesce(found, F.array().cast("array<struct<categoryid:bigint,step:int>>"))

    events = F.concat(
        step_events(F.array_compact(F.array("click_category_id")), 0),
        step_events(distinct_integers(F.col("order_category_ids")), 1),
        step_events(distinct_integers(F.col("pay_category_ids")), 2),
    )
    together = Window.partitionBy("session_id", "categoryid")
    step, t = F.col("step"), F.col("t")
    return (
        typed.where(t.isNotNull())
        .select("session_id", "t", F.inline(events))
        .withColumn("clicked", F.min(F.when(step == 0, t)).over(together))
        .where(F.col("clicked").isNotNull())
        .withColumn("ordered", F.min(F.when((step == 1) & (t >= F.col("clicked")), t)).over(together))
        .groupBy("session_id", "categoryid")
        .agg(F.max("ordered").alias("ordered"), F.max(F.when((step == 2) & (t >= F.col("ordered")), t)).alias("paid"))
        .groupBy("categoryid")
        .agg(
            F.count("*").alias("clicked_sessions"),
            F.count("ordered").alias("ordered_sessions"),
            F.count("paid").alias("paid_sessions"),
        )
    )


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders that list both, and each of them.

    Every row that lists a product is an order. Pairs are made within the row's list and counted before
    the shuffle, so no product's orders ever meet in one task.
    """
    orders = actions.select(F.array_sort(distinct_integers(F.col("order_product_ids"))).alias("ids"))
    single = orders.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    ids = F.col("ids")
    after = lambda a, at: F.transform(F.slice(ids, at + 2, F.size(ids)), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    pairs = orders.where(F.size(ids) > 1).select(F.inline(F.flatten(F.transform(ids, after))))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_both"))
        .join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b")
    )
