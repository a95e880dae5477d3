"""Materialised and incrementally maintained tables.

* `materialize_sessions`: the session table of a whole log, partitioned by start day.
* `load_action_days`: a date-partitioned copy of the log where reloading a day replaces
  that day only (dynamic partition overwrite, so reloads are idempotent).
* `upsert_session_days`: a session table kept current as landing days arrive. It stores each
  session's roll-up state per landing day; loading a day replaces that day's folder and touches
  no other, and reading merges the days, so a session spanning days has one row covering all.
* `report_tasks_resumable`: reports every valid session task into a report table
  partitioned by task id; tasks already committed are skipped on restart, and a task's
  partition is written atomically, so each task is reported exactly once.
* `upsert_profiles`: a one-row-per-user profile table. Each version is stored in its own folder, and
  reading takes each user's newest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators.sessions import (
    finish_sessions,
    merge_partials,
    session_day_partials,
    session_rollup,
)
from visitlens.plans.report import reports_for_tasks, valid_session_tasks
from visitlens.schemas import (
    ACTION_COLUMNS,
    ACTION_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SESSION_COLUMNS,
    SESSION_SCHEMA,
    SESSION_STATE_SCHEMA,
    USER_COLUMNS,
    USER_SCHEMA,
)
from visitlens.sources.sinks import overwrite_partitions, path_exists, read_partitioned


def materialize_sessions(actions: DataFrame, path: str) -> None:
    """Write the session table of `actions` to `path`, partitioned by `start_day`.

    A null or unreadable action time fails the job before any file is committed.
    """
    sessions = session_rollup(actions).withColumn("start_day", F.to_date("start_time"))
    # One day's sessions go to one task, or to several if they are many, not to a file in every task.
    sessions = sessions.hint("rebalance", "start_day")
    sessions.write.mode("errorifexists").partitionBy("start_day").parquet(path)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SESSION_SCHEMA.fields + [T.StructField("start_day", T.DateType())])
    return read_partitioned(spark, path, schema, SESSION_COLUMNS)


def _as_day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def load_action_days(actions: DataFrame, path: str, days: Iterable) -> None:
    """Load landing days one after another into a table partitioned by `date`.

    Each load replaces that day's partition with the day's rows (stored repeats kept), also
    with none if the day has no rows any more, and leaves other days untouched.
    """
    for day in days:
        text = _as_day(day).isoformat()
        rows = actions.where(F.col("date") == F.lit(text))
        day_columns = [c for c in ACTION_COLUMNS if c != "date"]
        rows.select(day_columns).write.mode("overwrite").parquet(f"{path}/date={text}")


def read_action_days(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, ACTION_SCHEMA, ACTION_COLUMNS)


_PARTIAL_SCHEMA = T.StructType(SESSION_STATE_SCHEMA.fields + [T.StructField("day", T.DateType())])


def upsert_session_day(spark: SparkSession, actions: DataFrame, table_path: str, day) -> None:
    """Merge one landing day's actions into the session table at `table_path`.

    Idempotent: running the same day again, or again after a stop at any point, leaves the
    same table. Sessions that a corrected day no longer holds leave the table with it.
    """
    text = _as_day(day).isoformat()
    partials = session_day_partials(actions.where(F.col("date") == F.lit(text)))
    partials.drop("day").write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/day={text}")


def upsert_session_days(
    spark: SparkSession, actions: DataFrame, table_path: str, days: Iterable
) -> None:
    for day in days:
        upsert_session_day(spark, actions, table_path, day)


def read_session_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per session over all landing days loaded so far."""
    return finish_sessions(merge_partials(read_partitioned(spark, table_path, _PARTIAL_SCHEMA)))


_RESUMABLE_SCHEMA = T.StructType(REPORT_SCHEMA.fields)


def reported_task_ids(spark: SparkSession, table_path: str) -> set[int]:
    """Task ids with a committed row in a resumable report table."""
    if not path_exists(spark, table_path):
        return set()
    ids = read_partitioned(spark, table_path, _RESUMABLE_SCHEMA).select("taskid").distinct()
    return {int(r["taskid"]) for r in ids.collect()}


def report_tasks_resumable(
    spark: SparkSession,
    actions: DataFrame,
    users: DataFrame,
    tasks: DataFrame,
    table_path: str,
    batch_size: int = 8,
    max_batches: int | None = None,
) -> int:
    """Report the valid session tasks not yet in the table, `batch_size` tasks per pass.

    Each batch shares one pass over the log and commits its rows into per-task partitions;
    a stop loses at most the uncommitted batch, and a restart skips committed tasks. Returns
    the number of batches run (`max_batches` stops early, as an interruption would).
    """
    done = reported_task_ids(spark, table_path)
    pending = [r for r in valid_session_tasks(tasks) if int(r["task_id"]) not in done]
    pending.sort(key=lambda r: int(r["task_id"]))
    runs = 0
    for i in range(0, len(pending), batch_size):
        if max_batches is not None and runs >= max_batches:
            break
        batch = pending[i : i + batch_size]
        rows = reports_for_tasks(spark, actions, users, batch)
        overwrite_partitions(rows.select(REPORT_COLUMNS), table_path, ["taskid"])
        runs += 1
    return runs


def read_resumable_reports(spark: SparkSession, table_path: str) -> DataFrame:
    return read_partitioned(spark, table_path, _RESUMABLE_SCHEMA, REPORT_COLUMNS)


_PROFILE_TABLE_SCHEMA = T.StructType(
    USER_SCHEMA.fields + [T.StructField("version", T.LongType())]
)
_PROFILE_VALUES = [c for c in USER_COLUMNS if c != "user_id"]


def upsert_profiles(spark: SparkSession, updates: DataFrame, table_path: str, version: int) -> None:
    """Merge profile rows into a one-row-per-user table; `version` orders the updates.

    Per user the row of the highest version wins; rows of the same version are resolved
    deterministically (the greatest row in column order). Only the version's own folder is
    written, so running an update again, also after a stop, gives the same table and never
    touches profiles that came earlier.
    """
    one_each = (
        updates.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct(*_PROFILE_VALUES)).alias("profile"))
        .select("user_id", "profile.*")
    )
    one_each.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/version={int(version)}")


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest profile of every user."""
    stored = read_partitioned(spark, table_path, _PROFILE_TABLE_SCHEMA)
    newest = stored.groupBy("user_id").agg(
        F.max_by(F.struct(*_PROFILE_VALUES), "version").alias("profile")
    )
    return newest.select("user_id", "profile.*").select(USER_COLUMNS)
