"""Erase users from stored tables on request, and account for what was removed.

Only what holds rows of these users is rewritten: the log's partitions one by one, and other tables as a
whole. The rows that stay are first written below the request's own folder, together with the account.
Once that manifest is complete, they replace the stored files. Stopped at any point, the same request can
be run again: it begins anew before the manifest is complete, and repeats only the replacement after it.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.schemas import ACTION_SCHEMA
from visitlens.sources.sinks import path_exists

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("date", T.StringType()),  # landing day, for the log alone
        T.StructField("rows_erased", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("position", T.LongType()),
    ]
)


def store_log(actions: DataFrame, path: str) -> None:
    """Write an action log partitioned by landing date; rows without one have a partition too."""
    actions.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACTION_SCHEMA).parquet(path).select(ACTION_SCHEMA.names)


def _requested(spark: SparkSession, user_ids: Iterable[int]) -> DataFrame:
    """The users' ids, which come from the caller's memory. Every task gets them all, so stored rows are
    neither shuffled nor sorted to find or drop those of the users."""
    return F.broadcast(spark.createDataFrame([(int(i),) for i in set(user_ids)], "user_id long"))


def _affected(stored: DataFrame, ids: DataFrame, table: str, by_date: bool) -> DataFrame:
    """Each folder of `stored` with rows of the users, its landing day, and how many rows those are."""
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    day = F.col("date") if by_date else F.lit(None).cast("string")
    rows = stored.select("user_id", day.alias("date"), folder.alias("folder")).join(ids, "user_id", "left_semi")
    return rows.groupBy("folder", "date").agg(F.count("*").alias("rows_erased")).select(F.lit(table).alias("table"), "date", "rows_erased", "folder")


def _prepare(spark: SparkSession, ids: DataFrame, log: str, tables: dict[str, str], request: str) -> None:
    """Write what stays of every affected folder, then the account that lists them all."""
    affected = _affected(spark.read.schema(ACTION_SCHEMA).parquet(log), ids, "log", by_date=True)
    for name, path in tables.items():
        affected = affected.union(_affected(spark.read.parquet(path), ids, name, by_date=False))
    folders = sorted(affected.collect(), key=lambda row: row["folder"])  # one row per partition
    for position, row in enumerate(folders):
        kept = spark.read.parquet(unquote(row["folder"])).join(ids, "user_id", "left_anti")
        kept.write.mode("overwrite").parquet(f"{request}/kept/{position}")
    account = [(*row, position) for position, row in enumerate(folders)]
    spark.createDataFrame(account, ACCOUNT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{request}/account")


def erase_users(spark: SparkSession, user_ids: Iterable[int], log: str, tables: dict[str, str], request: str) -> None:
    """Remove every row of the users from the log at `log` and from `tables` (name to path).

    `request` is a folder for this request alone; running it again after it ended changes nothing. Ids
    without rows are no error, and rows without a user id stay. Rows of one session that belong to others
    stay as well.
    """
    if path_exists(spark, f"{request}/done/_SUCCESS"):
        return
    ids = _requested(spark, user_ids)
    if not path_exists(spark, f"{request}/account/_SUCCESS"):
        _prepare(spark, ids, log, tables, request)
    account = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{request}/account")
    for row in account.collect():  # one row per partition
        kept = spark.read.parquet(f"{request}/kept/{row['position']}")
        kept.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(unquote(row["folder"]))
    account.select("table", "date", "rows_erased").coalesce(1).write.mode("overwrite").parquet(f"{request}/done")


def read_account(spark: SparkSession, request: str) -> DataFrame:
    """How many rows a finished request erased: per landing day of the log, and per other table."""
    return spark.read.schema("table string, date string, rows_erased long").parquet(f"{request}/done")
