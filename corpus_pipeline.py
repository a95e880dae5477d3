"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes the session, the documents that the step before kept, and
the folder of tables, and returns documents with the same columns; the last returns their packed pieces.
`run` applies them all and writes each result, so that a later step reads it instead of redoing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import contamination, jobs, near_duplicates, repeated_lines, toxicity
from visitlens.llm.arrow import in_small_batches
from visitlens.runtime import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the lexicon learned from `labels` finds toxic. Null and empty texts have
    nothing in them and stay."""
    lexicon = jobs.train_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), lexicon) < jobs.TOXIC_FROM)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of runs of lines, and the documents of which nothing else is left. Null and empty
    texts stay."""
    cleaned = repeated_lines.without_repeated_lines(in_small_batches(docs))
    changed = F.col(cleaned.columns[-1]).isNotNull()
    cleaned = cleaned.where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies, so also one empty text; null texts all stay."""
    return near_duplicates.one_of_each(in_small_batches(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold half of a benchmark item or more. Null and empty texts stay."""
    named = docs.select(repeated_lines.document_key().alias("doc_id"), "text")
    leaks = contamination.find_leaks(named, jobs.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["doc_id"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens. A null or empty text is one end token."""
    return jobs.pack_documents(in_small_batches(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; the results of each stay in a new folder under the shared
    checkpoint folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
