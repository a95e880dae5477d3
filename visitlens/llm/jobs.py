"""Runnable jobs over a folder of tables: each applies one operator to its whole table.

Every job takes `(spark, tables)`, where `tables` is the folder that holds `documents.parquet` and,
where needed, `labels.parquet` and `benchmark.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    backoff_model,
    compression,
    contamination,
    grammar,
    likelihood_ratio,
    near_duplicates,
    packing,
    prefix_trie,
    repeated_lines,
    resampling,
    sharding,
    signature_trees,
    toxicity,
)
from visitlens.llm.arrow import in_small_batches
from visitlens.llm.calibration import training_sample
from visitlens.runtime import ensure_checkpoint_dir, work_dir

#: Labelled documents that the toxicity lexicon and the quality dictionaries are fitted on.
LEXICON_DOCUMENTS, CURVE_DOCUMENTS, DICTIONARY_DOCUMENTS = 20_000, 4_000, 8_000
TOXIC_FROM = 0.7
SEQUENCE_TOKENS, END_ID = 1024, 2
SHARDS = 40
#: Conversations of a family of five share up to eight of its first one's turns.
FAMILY, MOST_SHARED = 5, 8


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return in_small_batches(spark.read.parquet(f"{tables}/{name}.parquet"))


def id_remainder(divisor: int) -> Column:
    """A reproducible split of documents: the CRC-32 of the id's digits modulo `divisor`."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(divisor))


def _labelled(frame: DataFrame, label: str) -> tuple[list[str | None], list[int]]:
    rows = sorted(frame.toPandas().itertuples(index=False), key=lambda row: (row.doc_id, row.text or ""))
    return [row.text for row in rows], [int(getattr(row, label)) for row in rows]


def train_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon and score curve that `labels` (doc_id, toxic) teach."""
    lexicon = toxicity.learn_lexicon(training_sample(documents, labels, "toxic", LEXICON_DOCUMENTS).drop("doc_id"))
    return toxicity.calibrate(lexicon, *_labelled(training_sample(documents, labels, "toxic", CURVE_DOCUMENTS), "toxic"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out of training."""
    documents, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    lexicon = train_toxicity(documents, labels.where(id_remainder(3) != 1))
    score = toxicity.toxicity_score(F.col("text"), lexicon)
    return documents.select("doc_id", (id_remainder(3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out of training."""
    documents, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    sample = training_sample(documents, labels.where(id_remainder(3) != 1), "quality", DICTIONARY_DOCUMENTS)
    classifier = compression.train(*_labelled(sample, "quality"))
    score = compression.quality_score(F.col("text"), classifier)
    return documents.select("doc_id", (id_remainder(3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal documents over 40 shards by id, and show where each would be with one shard more."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return sharding.with_slots(rows, order=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece, with its place."""
    return pack_documents(table(spark, tables, "documents"), tokenizer)


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(documents, path, END_ID, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS, packing.tasks_for(documents))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document with the class of copies and near copies that it belongs to."""
    return near_duplicates.duplicate_classes(table(spark, tables, "documents")).select("doc_id", "class_id")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the item and the share they hold."""
    found = contamination.find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("tiles"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or line, already has."""
    cleaned = repeated_lines.without_repeated_lines(table(spark, tables, "documents"))
    return cleaned.select("doc_id", "text", F.coalesce(F.size(cleaned.columns[-1]), F.lit(0)).alias("lines_removed"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by plain counts and by its likeness to documents labelled as good."""
    documents = table(spark, tables, "documents")
    trusted = table(spark, tables, "labels").where("quality = 1")
    judged = likelihood_ratio.judge(documents, likelihood_ratio.bucket_ratios(documents, trusted))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def compressed_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' tokens to compressed files, read them back, and describe each document."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents, files = table(spark, tables, "documents"), work_dir(spark, "tokens")
    grammar.write_tokens(documents, path, END_ID, files)
    return grammar.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of them."""
    documents = table(spark, tables, "documents").select("doc_id", "text", (id_remainder(7) != 2).alias("learn"))
    scores = backoff_model.learn_and_score(spark, documents, work_dir(spark, "backoff-model"))
    return scores.select(
        "doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def conversation_openings(spark: SparkSession, tables: str) -> DataFrame:
    """Conversations that continue shared openings, as a trie: one row per opening, with the conversations
    that begin so and the bytes that sharing their turns saves."""
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    shared = F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)
    turns = prefix_trie.numbered_turns(table(spark, tables, "conversations"))
    trie = prefix_trie.prefix_trie(prefix_trie.with_shared_openings(turns, family, shared, MOST_SHARED))
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def documents_by_shared_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the component of documents that share nine tenths of their three-word phrases."""
    return signature_trees.similarity_components(table(spark, tables, "documents"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Weigh every document by how much its words are those of the benchmark, and draw a tenth of them."""
    return resampling.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
