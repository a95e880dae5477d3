"""A warehouse's regular run: from the raw log and feed to reports on every open task.

`load_log` keeps one action log, partitioned by landing date. `report_open_tasks` reports all session
tasks that have no finish time and records what became of each. Both may be stopped at any point and run
again. A run writes its outcomes and its report rows into folders with its own number, which a second try
replaces; the new version of the task table comes last. Its arrival is what ends the run, so no report is
lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.functions.timeparse import date_or_null, try_parse_action_time
from visitlens.plans.report import decode_session_tasks, reports_for_tasks
from visitlens.plans.tables import read_action_days
from visitlens.schemas import ACTION_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA, TASK_SCHEMA
from visitlens.sources import feed as feed_source
from visitlens.sources.sinks import path_exists, read_partitioned

_RUN = T.StructField("run", T.IntegerType())
OUTCOME_SCHEMA = T.StructType([REPORT_SCHEMA["taskid"], T.StructField("task_status", T.StringType()), *REPORT_SCHEMA.fields[1:]])


def load_log(actions: DataFrame, messages: DataFrame, root: str) -> None:
    """Write the log of `actions` and the feed's accepted `messages` to `<root>/log`, one partition per
    landing date, and the rejected messages with their reasons to `<root>/quarantine`.

    Rows without a landing date are left out, repeats stay. A log that is complete is left as it is.
    """
    spark = actions.sparkSession
    if path_exists(spark, f"{root}/log/_SUCCESS"):
        return
    feed_source.feed_rejects(messages).write.mode("overwrite").parquet(f"{root}/quarantine")
    both = actions.select(ACTION_COLUMNS).union(feed_source.accepted_actions(messages).select(ACTION_COLUMNS))
    dated = both.where(F.col("date").isNotNull()).hint("rebalance", "date")
    dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(f"{root}/log")


def _runs(spark: SparkSession, root: str) -> int:
    """How many versions of the task table are complete."""
    number = 0
    while path_exists(spark, f"{root}/tasks/run={number}/_SUCCESS"):
        number += 1
    return number


def start_tasks(tasks: DataFrame, root: str) -> None:
    """Make `tasks` the first version of the warehouse's task table, unless it has one."""
    if not _runs(tasks.sparkSession, root):
        tasks.write.mode("overwrite").parquet(f"{root}/tasks/run=0")


def read_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The task table as the last complete run left it."""
    return spark.read.schema(TASK_SCHEMA).parquet(f"{root}/tasks/run={_runs(spark, root) - 1}")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of all complete runs."""
    rows = read_partitioned(spark, f"{root}/reports", T.StructType([*REPORT_SCHEMA.fields, _RUN]))
    return rows.where(F.col("run") < _runs(spark, root)).select(REPORT_COLUMNS)


def _unreadable_days(log: DataFrame) -> set[dt.date]:
    """Landing days with an action whose time is null or unreadable; at most one row per day."""
    bad = log.where(try_parse_action_time("action_time").isNull())
    return {row["day"] for row in bad.select(date_or_null("date").alias("day")).distinct().collect() if row["day"]}


def report_open_tasks(spark: SparkSession, users: DataFrame, root: str, now: str) -> DataFrame:
    """Report every open session task over the warehouse's log, and return one row per task.

    A task whose criteria are malformed, or whose date range holds an action without a readable time, is
    `failed` and has no figures; the others are `finished` and their rows join the report table. The task
    table gets the status and `now` as the finish time. Without open tasks nothing is written.
    """
    run, tasks = _runs(spark, root), read_tasks(spark, root)
    open_tasks = tasks.where("task_type = 'session' and finish_time is null")
    decoded = [row.asDict() for row in decode_session_tasks(open_tasks).collect()]
    if not decoded:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    log = read_action_days(spark, f"{root}/log")
    unreadable = _unreadable_days(log)

    def can_run(task: dict) -> bool:
        low, high = task["start_date"], task["end_date"] or dt.date.max
        return task["valid"] and not any(low <= day <= high for day in unreadable)

    ready = [task for task in decoded if can_run(task)]
    reports_for_tasks(spark, log, users, ready).coalesce(1).write.mode("overwrite").parquet(f"{root}/reports/run={run}")
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports/run={run}")

    statuses = [(task["task_id"], "finished" if can_run(task) else "failed") for task in decoded]
    outcomes = spark.createDataFrame(statuses, "taskid long, task_status string").join(reports, "taskid", "left")
    outcomes.select(OUTCOME_SCHEMA.names).coalesce(1).write.mode("overwrite").parquet(f"{root}/outcomes/run={run}")
    outcomes = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{root}/outcomes/run={run}")

    new = outcomes.select(F.col("taskid").alias("task_id"), F.col("task_status").alias("_status"))
    done = F.col("_status").isNotNull() & F.col("finish_time").isNull()
    updated = tasks.join(new, "task_id", "left").withColumns(
        {"finish_time": F.when(done, F.lit(now)).otherwise(F.col("finish_time")),
         "task_status": F.when(done, F.col("_status")).otherwise(F.col("task_status"))}
    )
    updated.select(TASK_SCHEMA.names).coalesce(1).write.mode("overwrite").parquet(f"{root}/tasks/run={run}")
    return outcomes
