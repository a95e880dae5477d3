"""Structured Streaming jobs over the raw action feed.

Source: any streaming DataFrame with the feed's columns (`feed_offset`, `feed_partition`,
`arrival_time`, `msg_key`, `payload`), such as Kafka records mapped to those names or a
folder of Parquet files read with `feed_file_stream`. Progress lives in each query's
checkpoint folder, so a stopped query restarts where it left off.

* `start_ingest`: validates messages, quarantines rejects with offset and reason, drops
  resent duplicates and appends the actions to the action table, exactly once across
  restarts. Each micro-batch writes its own `batch_id=N` partition with overwrite, so a
  batch replayed after a failure replaces its earlier attempt instead of adding to it; a
  payload already stored by an earlier batch is dropped with an anti join on its hash.
* `start_session_rollup`: sessions of the accepted, de-duplicated actions (late ones included).
  Each micro-batch stores what it adds to its sessions in a folder of its own, and reading merges
  the batches.
* `start_hourly_counts`: actions, sessions and users per clock hour of action time. Each
  micro-batch stores what it adds to its hours, and reading sums the batches.
* `start_session_report`: one task's report row, rewritten after every micro-batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.timeparse import date_hour_text, epoch_seconds, from_epoch_seconds, parse_action_time
from visitlens.operators.actions import date_range_predicate
from visitlens.operators.counters import session_counters, session_ratios
from visitlens.operators.criteria import Criteria
from visitlens.operators.enrich import profiles
from visitlens.operators.filters import profile_predicate
from visitlens.operators.sessions import finish_sessions, merge_partials, session_states
from visitlens.schemas import (
    FEED_SCHEMA,
    REPORT_COLUMNS,
    SESSION_STATE_SCHEMA,
)
from visitlens.sources.feed import FEED_ROW_COLUMNS, action_rows_from_payload, classify
from visitlens.sources.sinks import overwrite_partitions, path_exists, read_partitioned

_HOURLY_COUNTS = ["actions", "sessions", "users"]


def feed_file_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The feed as a stream of Parquet files arriving in `folder`. With None, a micro-batch takes
    all files that have arrived, and its tasks share them."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_query(query_writer, trigger_once: bool) -> StreamingQuery:
    """Start a query; with `trigger_once` it ends when it has read all that has arrived."""
    if trigger_once:
        query_writer = query_writer.trigger(availableNow=True)
    return query_writer.start()


# --- ingest ---------------------------------------------------------------------------------


def start_ingest(
    feed: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the exactly-once ingest of the feed into `table_path`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Both outputs read the classified batch; keep it (memory, then disk) so the source is
        # read and the payloads parsed once. A lost executor recomputes its part from the
        # batch's source offsets.
        classified = classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = classified.where(F.col("reason").isNotNull()).select(
                "feed_offset",
                "feed_partition",
                "reason",
                "payload",
                F.lit(batch_id).alias("batch_id"),
            )
            overwrite_partitions(rejects, quarantine_path, ["batch_id"])

            accepted = classified.where(F.col("reason").isNull())
            kept = accepted.groupBy("payload").agg(F.min("feed_offset").alias("feed_offset"))
            kept = kept.withColumn("payload_hash", F.sha2("payload", 256))
            if path_exists(spark, table_path):
                earlier = (
                    spark.read.parquet(table_path)
                    .where(F.col("batch_id") < F.lit(batch_id))
                    .select("payload_hash")
                )
                kept = kept.join(earlier, "payload_hash", "left_anti")
            rows = action_rows_from_payload(kept).select(
                *FEED_ROW_COLUMNS, "payload_hash", F.lit(batch_id).alias("batch_id")
            )
            # The batch reads earlier partitions of the table it writes; a reliable
            # checkpoint cuts that lineage before the overwrite.
            overwrite_partitions(rows.checkpoint(eager=True), table_path, ["batch_id"])
        finally:
            classified.unpersist()

    writer = (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return run_query(writer, available_now)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The action table written by the ingest stream (feed offset + twelve columns)."""
    return spark.read.parquet(table_path).select(*FEED_ROW_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select(
        "feed_offset", "feed_partition", "reason", "payload"
    )


# --- accepted actions as a stream -----------------------------------------------------------


def accepted_action_stream(feed: DataFrame) -> DataFrame:
    """Accepted feed actions, resent copies dropped, with the twelve action columns, for queries that
    go on from a stream. The jobs here store what they have seen in files instead (`new_rows`). The state
    store keeps the SHA-256 of each payload, as the ingest does, not its text."""
    payload_hash = F.unhex(F.sha2("payload", 256)).alias("payload_hash")
    classified = classify(feed).where(F.col("reason").isNull()).select("payload", payload_hash)
    unique = classified.dropDuplicates(["payload_hash"]).select("payload")
    return action_rows_from_payload(unique)


def accepted_messages(feed: DataFrame) -> DataFrame:
    """Accepted feed messages as action rows with the SHA-256 of their payload, resent copies included."""
    payload_hash = F.unhex(F.sha2("payload", 256)).alias("payload_hash")
    accepted = classify(feed).where(F.col("reason").isNull()).select("payload", payload_hash)
    return action_rows_from_payload(accepted)


def new_rows(rows: DataFrame, keys: list[str], time: str, seen_path: str, batch_id: int) -> DataFrame:
    """The distinct rows of a micro-batch whose `keys` came in no earlier batch.

    Rows equal in `keys` must be equal in all columns. Each batch's rows are kept in a folder of their
    own under `seen_path`, so a batch replayed after a stop meets the same earlier ones. Rows that came
    before can only equal those of the same `time`, a number or text, so files of other times are
    skipped by their statistics.
    """
    folder = seen_path.rstrip("/")
    rows.distinct().write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    schema = T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])
    seen = rows.sparkSession.read.schema(schema).parquet(folder)
    own = seen.where(F.col("batch_id") == batch_id).drop("batch_id")
    first, last = own.agg(F.min(time), F.max(time)).first()
    earlier = seen.where((F.col("batch_id") < batch_id) & F.col(time).between(first, last))
    return own.join(earlier.select(keys), keys, "left_anti")


def start_session_rollup(
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the session table at `table_path` current as feed actions arrive. The messages seen so far
    are part of the query's progress and lie in its checkpoint folder."""
    actions = accepted_messages(feed).select(
        "payload_hash",
        epoch_seconds(parse_action_time("action_time")).alias("second"),
        "session_id",
        "user_id",
        "search_keyword",
        "click_category_id",
    )
    seen_path = f"{checkpoint_path.rstrip('/')}/seen_messages"

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        added = new_rows(batch, ["payload_hash"], "second", seen_path, batch_id)
        states = session_states(added.withColumn("t", from_epoch_seconds("second")))
        # A batch replayed after a stop replaces its own rows and no others.
        states.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    writer = (
        actions.writeStream.foreachBatch(write_changed)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return run_query(writer, available_now)


def read_streamed_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per session over all batches."""
    return finish_sessions(merge_partials(read_partitioned(spark, table_path, SESSION_STATE_SCHEMA)))


def start_hourly_counts(
    feed: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Actions, distinct sessions and distinct users per clock hour of action time, late
    arrivals included (hours are by action time, not arrival time).

    Everything counted in an hour, be it an action, a session or a user, is counted by the batch that
    brings it first. What each hour has counted is part of the query's progress and lies in its
    checkpoint folder.
    """

    def counted(column: str, value: Column) -> Column:
        return F.struct(F.lit(column).alias("counts_as"), value.cast("binary").alias("value"))

    kinds = F.array(
        counted("actions", F.col("payload_hash")),
        counted("sessions", F.col("session_id")),
        counted("users", F.col("user_id").cast("string")),
    )
    date_hour = date_hour_text(parse_action_time("action_time")).alias("date_hour")
    things = accepted_messages(feed).select(date_hour, F.inline(kinds)).where(F.col("value").isNotNull())
    seen_path = f"{checkpoint_path.rstrip('/')}/counted"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        added = new_rows(batch, batch.columns, "date_hour", seen_path, batch_id)
        counts = [F.count_if(F.col("counts_as") == c).alias(c) for c in _HOURLY_COUNTS]
        hourly = added.groupBy("date_hour").agg(*counts)
        hourly.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    writer = (
        things.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return run_query(writer, available_now)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per clock hour over all batches."""
    longs = [T.StructField(c, T.LongType()) for c in _HOURLY_COUNTS]
    schema = T.StructType([T.StructField("date_hour", T.StringType()), *longs])
    added = read_partitioned(spark, table_path, schema)
    return added.groupBy("date_hour").agg(*[F.sum(c).alias(c) for c in _HOURLY_COUNTS])


def start_session_report(
    feed: DataFrame,
    users: DataFrame,
    criteria: Criteria,
    taskid: int,
    report_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one task's report row current over the feed and a fixed profile table. The messages seen so
    far and what each batch adds to its sessions lie in the checkpoint folder."""

    def hit(column: str, wanted: list | None) -> Column:
        """Whether an action meets a criterion; without the criterion all do."""
        found = F.col(column).isin(wanted) if wanted else F.lit(wanted is None)
        return F.coalesce(found, F.lit(False))

    keywords = None if criteria.keywords is None else list(criteria.keywords)
    categories = None if criteria.category_ids is None else [int(x) for x in criteria.category_ids]
    actions = (
        accepted_messages(feed)
        .where(date_range_predicate(criteria.start_date, criteria.end_date))
        .select(
            "payload_hash",
            epoch_seconds(parse_action_time("action_time")).alias("second"),
            "session_id",
            "user_id",
            hit("search_keyword", keywords).alias("kw_hit"),
            hit("click_category_id", categories).alias("cat_hit"),
        )
    )
    keep = profile_predicate(criteria) & F.col("kw_hit") & F.col("cat_hit")
    profile_rows = profiles(users)
    seen_path = f"{checkpoint_path.rstrip('/')}/seen_messages"
    sessions_path = f"{checkpoint_path.rstrip('/')}/sessions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        added = new_rows(batch, ["payload_hash"], "second", seen_path, batch_id)
        same = [F.min("user_id").alias("user_id"), F.bool_or("kw_hit").alias("kw_hit"), F.bool_or("cat_hit").alias("cat_hit")]
        states = added.groupBy("session_id").agg(
            *same,
            F.count(F.lit(1)).alias("step_length"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        states.write.mode("overwrite").parquet(f"{sessions_path}/batch_id={batch_id}")
        schema = T.StructType([*states.schema.fields, T.StructField("batch_id", T.LongType())])
        stored = batch.sparkSession.read.schema(schema).parquet(sessions_path)
        sessions = stored.where(F.col("batch_id") <= batch_id).groupBy("session_id").agg(
            *same,
            F.sum("step_length").alias("step_length"),
            (F.max("last") - F.min("first")).alias("visit_length"),
        )
        kept = sessions.join(profile_rows, "user_id", "inner").where(F.coalesce(keep, F.lit(False)))
        report = session_ratios(session_counters(kept), taskid).select(REPORT_COLUMNS)
        report.write.mode("overwrite").parquet(report_path)

    writer = (
        actions.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return run_query(writer, available_now)
