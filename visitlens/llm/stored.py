"""Tables that a job writes for itself between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitlens.runtime import work_dir


class Scratch:
    """Tables that are written below the shared checkpoint folder and read back.

    As `checkpoint()`, writing cuts the lineage and survives lost executors. But a checkpoint keeps the size
    that Spark had guessed for it, and after some rounds of joins the guess is a number of millions of
    digits. A written table has its true size, by which Spark chooses how to join it.
    """

    def __init__(self, frame: DataFrame, purpose: str) -> None:
        self.spark, self.folder, self.tables = frame.sparkSession, work_dir(frame.sparkSession, purpose), 0

    def store(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.tables}"
        self.tables += 1
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def keep_only(self, frame: DataFrame) -> DataFrame:
        """Store one last table and delete the others, which nothing else may read any more."""
        kept, path = self.store(frame), self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for number in range(self.tables - 1):
            files.delete(path(f"{self.folder}/{number}"), True)
        return kept
