"""Accounts that act faster than people do, flagged while the feed arrives.

An account's load at one of its actions is the number of its actions in the `window` seconds up to and
including that one. An account is flagged once a load exceeds `limit`.

Each micro-batch stores its actions as counts per account and second. Loads are computed anew only for blocks of
`window` seconds that the batch adds to, from the counts of such a block and the one before, so an account with a
large part of the feed is spread over its blocks. An action that arrives days late changes its own two blocks only.
More actions can only raise a load, so the results of all batches merge into the earliest time and the greatest load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.timeparse import epoch_seconds, from_epoch_seconds, try_parse_action_time
from visitlens.sources.sinks import read_partitioned
from visitlens.streaming.feed_jobs import accepted_messages, new_rows, run_query

_FLAGGED = "user_id bigint, flagged_at timestamp_ntz, peak_actions bigint"
_COUNTS = "user_id bigint, second bigint, actions bigint, batch_id bigint"


def _loads(counts: DataFrame, added: DataFrame, window: int) -> DataFrame:
    """The load of each account at each second with actions, in all blocks that `added` can change."""
    block = F.floor(F.col("second") / window)
    both = F.explode(F.array(block, block + 1)).alias("block")  # a block's loads reach back into the one before
    changed = added.select("user_id", both).distinct()
    seconds = counts.select("user_id", "second", "actions", both).join(changed, ["user_id", "block"], "left_semi")
    seconds = seconds.groupBy("user_id", "block", "second").agg(F.sum("actions").alias("actions"))
    reach = Window.partitionBy("user_id", "block").orderBy("second").rangeBetween(1 - window, 0)
    return seconds.withColumn("load", F.sum("actions").over(reach)).where(F.col("block") == block)


def start_crawler_accounts(
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    window: int = 300,
    limit: int = 60,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table of flagged accounts at `table_path` current as feed messages arrive.

    Actions without a user are left out. The counts and the messages seen so far are part of the query's progress
    and lie in its checkpoint folder. A batch replayed after a stop replaces its own rows and no others.
    """
    if window < 1:
        raise ValueError("window must be at least one second")
    second = epoch_seconds(try_parse_action_time("action_time")).alias("second")
    acted = accepted_messages(feed).where(F.col("user_id").isNotNull()).select("payload_hash", "user_id", second)
    seen_path = f"{checkpoint_path.rstrip('/')}/seen_messages"
    counts_path = f"{checkpoint_path.rstrip('/')}/action_counts"

    def write_flagged(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        acts = new_rows(batch, ["payload_hash"], "second", seen_path, batch_id)
        counted = acts.groupBy("user_id", "second").agg(F.count("*").alias("actions"))
        counted.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")
        counts = spark.read.schema(_COUNTS).parquet(counts_path).where(F.col("batch_id") <= batch_id)
        added = counts.where(F.col("batch_id") == batch_id)
        first, last = added.agg(F.min("second"), F.max("second")).first()
        if first is None:
            return
        # Files of other times are skipped by their statistics.
        near = counts.where(F.col("second").between(first - 2 * window, last + 2 * window))
        flagged = (
            _loads(near, added, window)
            .where(F.col("load") > limit)
            .groupBy("user_id")
            .agg(from_epoch_seconds(F.min("second")).alias("flagged_at"), F.max("load").alias("peak_actions"))
        )
        flagged.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    writer = acted.writeStream.foreachBatch(write_flagged).option("checkpointLocation", checkpoint_path).outputMode("append")
    return run_query(writer, available_now)


def read_crawler_accounts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per flagged account: when it was first too fast, and its greatest load."""
    schema = spark.createDataFrame([], _FLAGGED + ", batch_id bigint").schema
    return (
        read_partitioned(spark, table_path, schema)
        .groupBy("user_id")
        .agg(F.min("flagged_at").alias("flagged_at"), F.max("peak_actions").alias("peak_actions"))
    )
