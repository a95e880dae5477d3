"""Writers: the append-only report table and partition-replacing table writes.

Writes go through Spark's file commit protocol: a failed job commits no data files, so a
reader never sees a partial write. Partition replacement uses dynamic partition overwrite,
which replaces exactly the partitions present in the written data and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visitlens.schemas import REPORT_COLUMNS, REPORT_SCHEMA


def append_report(report: DataFrame, path: str) -> None:
    """Append report rows to the report table in its fixed 17-column order.

    Re-running a task appends another row; nothing is replaced or merged.
    """
    report.select(REPORT_COLUMNS).write.mode("append").parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report table, columns in report order."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(REPORT_COLUMNS)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None
) -> DataFrame:
    """Read a partitioned table with an explicit schema, so partition values keep their
    declared types (a `date` text column stays text). A missing table reads as empty."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.select(columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
