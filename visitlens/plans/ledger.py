"""The ledger of ordered products, built from the raw log and the raw feed.

`write_ledger` first sums the rows of both up per session and second, in one pass; everything else reads that
narrower table. Each table is replaced as a whole, so a stopped run can be repeated, and running it again
on the same input gives the same ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.lists import distinct_integers
from visitlens.functions.timeparse import date_hour_text, try_parse_action_time
from visitlens.operators.enrich import with_profile_as_of
from visitlens.schemas import PROFILE_COLUMNS
from visitlens.sources.feed import accepted_actions, feed_rejects

LEDGER_COLUMNS = ["session_id", "product_id", "user_id", "ordered_at", "paid_at", "search_keyword", "change_id", *PROFILE_COLUMNS]


def session_seconds(actions: DataFrame) -> DataFrame:
    """One row per session and second with actions: smallest user, greatest keyword, products ordered and paid for.

    Rows without a session or a readable time are left out; repeated rows make no difference.
    """

    def products(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(distinct_integers(F.col(column)))))

    typed = actions.withColumn("t", try_parse_action_time("action_time"))
    return (
        typed.where(F.col("session_id").isNotNull() & F.col("t").isNotNull())
        .groupBy("session_id", "t")
        .agg(
            F.min("user_id").alias("user_id"),
            F.max(F.nullif("search_keyword", F.lit(""))).alias("search_keyword"),
            products("order_product_ids").alias("ordered"),
            products("pay_product_ids").alias("paid"),
        )
    )


def keywords_before_orders(seconds: DataFrame) -> DataFrame:
    """For each session and second with an order, the session's latest keyword up to then.

    Rows are put in order within a clock hour, and the hours' last keywords across hours, so that a session
    with a large part of the log is not ordered in one task.
    """
    marked = seconds.where(F.col("search_keyword").isNotNull() | (F.size("ordered") > 0)).withColumn("hour", date_hour_text("t"))
    in_hour = Window.partitionBy("session_id", "hour").orderBy("t")
    earlier_hours = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    searched_at = F.when(F.col("search_keyword").isNotNull(), F.col("t"))
    carried = (
        marked.groupBy("session_id", "hour")
        .agg(F.max_by("search_keyword", searched_at).alias("last"))
        .select("session_id", "hour", F.last("last", ignorenulls=True).over(earlier_hours).alias("carried"))
    )
    return (
        marked.withColumn("latest", F.last("search_keyword", ignorenulls=True).over(in_hour))
        .where(F.size("ordered") > 0)
        .join(carried, ["session_id", "hour"])
        .select("session_id", F.col("t").alias("ordered_at"), F.coalesce("latest", "carried").alias("search_keyword"))
    )


def ordered_products(seconds: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per session and product that it ordered: its first order, the first payment from then on, the
    latest search before the order, and the profile that the session's smallest user id had then."""
    keys = ["session_id", "product_id"]
    orders = seconds.select("session_id", "t", F.explode("ordered").alias("product_id")).groupBy(keys).agg(F.min("t").alias("ordered_at"))
    payments = seconds.select("session_id", F.col("t").alias("paid_at"), F.explode("paid").alias("product_id"))
    paid = orders.join(payments, keys).where("paid_at >= ordered_at").groupBy(keys).agg(F.min("paid_at").alias("paid_at"))
    users = seconds.groupBy("session_id").agg(F.min("user_id").alias("user_id"))
    placed = (
        orders.join(paid, keys, "left")
        .join(keywords_before_orders(seconds), ["session_id", "ordered_at"])
        .join(users, "session_id")
    )
    return with_profile_as_of(placed, changes, "ordered_at").select(LEDGER_COLUMNS)


def write_ledger(actions: DataFrame, messages: DataFrame, changes: DataFrame, root: str) -> None:
    """Write `<root>/ledger`, and the rejected messages with offset and reason to `<root>/quarantine`."""
    columns = ["session_id", "user_id", "action_time", "search_keyword", "order_product_ids", "pay_product_ids"]
    feed_rejects(messages).write.mode("overwrite").parquet(f"{root}/quarantine")
    seconds = session_seconds(actions.select(columns).union(accepted_actions(messages).select(columns)))
    seconds.write.mode("overwrite").parquet(f"{root}/session_seconds")
    seconds = actions.sparkSession.read.schema(seconds.schema).parquet(f"{root}/session_seconds")
    ordered_products(seconds, changes).write.mode("overwrite").parquet(f"{root}/ledger")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/ledger").select(LEDGER_COLUMNS)
