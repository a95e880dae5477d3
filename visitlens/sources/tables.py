"""Readers for the project's tables, binding columns by name against fixed schemas.

A source is either a catalog table name (`db.table` or a temporary view) or a path that Spark
can read as Parquet. The stored schema is checked before any work: a missing column, or one
whose stored type cannot be read as the stated type without loss, raises at once. Extra
columns are dropped, so Parquet column pruning still applies downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.schemas import (
    ACTION_SCHEMA,
    FEED_SCHEMA,
    PROFILE_CHANGE_SCHEMA,
    TASK_SCHEMA,
    USER_SCHEMA,
)


class SchemaMismatch(ValueError):
    """A stored table lacks a column, or holds it in a type that cannot be read as stated."""


# Stored types that may be read as the stated type without losing information.
_WIDENING = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    # Spark reads the folder names of a log partitioned by day as dates.
    T.StringType: (T.StringType, T.DateType),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType),
}


def _readable_as(stored: T.DataType, wanted: T.DataType) -> bool:
    allowed = _WIDENING.get(type(wanted))
    if allowed is None:
        return stored == wanted
    return isinstance(stored, allowed)


def load(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """A DataFrame for a catalog table name, a Parquet path, or an existing DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source)
    return spark.read.parquet(source)


def bind(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select `schema`'s columns by name, in its order, cast to its types.

    Raises `SchemaMismatch` before any data is read when a column is missing or stored in a
    type that cannot be read as the stated one.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name)
            if stored[f.name] == f.dataType
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def scan_actions(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The action log with its twelve columns, bound by name; values unchanged."""
    return bind(load(spark, source), ACTION_SCHEMA, "user_visit_action")


def scan_users(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The user profile dimension with its seven columns, bound by name; values unchanged."""
    return bind(load(spark, source), USER_SCHEMA, "user_info")


def scan_profile_changes(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Every saved version of the user profiles, with its time."""
    return bind(load(spark, source), PROFILE_CHANGE_SCHEMA, "profile_change")


def scan_tasks(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The task control table with its eight columns."""
    return bind(load(spark, source), TASK_SCHEMA, "task")


def scan_feed(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The raw action feed: offset, partition, arrival time, key and JSON payload."""
    return bind(load(spark, source), FEED_SCHEMA, "action_feed")
