"""Repeated runs of lines, found in a suffix array over the documents' line ids.

Every line is a suffix: the lines from there to the end of its document. Prefix doubling orders all
suffixes by their first 1, 2, 4, ... lines: a suffix's rank for twice the depth is the rank of its pair
(own rank, rank of the suffix that many lines below). Suffixes of one rank form an interval of the
array with that many common lines. An interval for any depth between is named by two overlapping ranks.

A run counts as repeated from `least_words` words on. Doubling goes on as long as some suffix needs
more lines for those words; deeper order can't change what repeats. Around each repeated stretch the
intervals of the shortest sufficient runs, from its first and up to its last line, cover exactly the
maximal run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.arrow import slices

LEAST_WORDS = 8

_RUNS = "array<struct<start:int,depth:int>>"


def _shortest_runs(words: np.ndarray, least: int) -> list[dict[str, int]]:
    """The runs of lines with `least` words that begin or end at a line and lose them without it."""
    total = np.concatenate(([0], np.cumsum(words)))
    start = np.arange(len(words))
    stop = np.searchsorted(total, total[:-1] + least)
    begin = np.searchsorted(total, total[1:] - least, "right") - 1
    down, up = (stop <= len(words)) & (words > 0), (begin >= 0) & (words > 0)
    runs = np.unique(
        np.concatenate([np.column_stack([start, stop])[down], np.column_stack([begin, start + 1])[up]]), axis=0
    )
    return [{"start": a, "depth": b - a} for a, b in runs.tolist()]


def unused_name(frame: DataFrame, name: str) -> str:
    """`name`, with as many underscores before it as it takes to be no column of `frame`."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Names a row by its id and text; rows that repeat both are one document."""
    return F.xxhash64("doc_id", "text")


def repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every later copy of a run of lines with `least_words` words or more, as doc_id, `document` (see
    `document_key`), `start` (line number from 0) and `depth` (lines).

    The first copy is the one in the document with the smallest id, and there the topmost. Lines end at
    "\\n" and are equal if all characters are. Texts that are null or empty have no runs.
    """

    def words_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [_shortest_runs(np.array([len(line.split()) for line in text.split("\n")]), least_words) for text in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("depth", pa.int32())]))
            yield pa.record_batch([batch.column("doc_id"), batch.column("document"), pa.array(runs, kind)], names=["doc_id", "document", "runs"])

    texts = documents.where(F.length("text") > 0).select("doc_id", document_key().alias("document"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    runs = (
        texts.mapInArrow(words_by_line, f"doc_id {id_type}, document long, runs {_RUNS}")
        .select("doc_id", "document", F.explode("runs").alias("run"))
        .select("doc_id", "document", "run.*")
        .distinct()
        .checkpoint()
    )
    lines = texts.select("document", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    ranks = lines.select("document", "line", F.xxhash64("content").alias("rank")).distinct()
    depth, deepest = 1, runs.agg(F.max("depth")).first()[0] or 0
    found = None
    while depth <= deepest:
        ranks = _still_repeated(ranks).checkpoint()
        due = runs.where((F.col("depth") >= depth) & (F.col("depth") < 2 * depth))
        later = _later_copies(due, ranks, depth)
        found = later if found is None else found.union(later)
        depth *= 2
        if depth <= deepest:
            ranks = _doubled(ranks, depth // 2)
    return runs.limit(0) if found is None else found


def _still_repeated(ranks: DataFrame) -> DataFrame:
    """The suffixes that share their rank; what stands alone here does so at any greater depth."""
    shared = ranks.groupBy("rank").count().where("count > 1").select("rank")
    return ranks.join(shared, "rank", "left_semi")


def _doubled(ranks: DataFrame, depth: int) -> DataFrame:
    """Ranks by the first 2 * depth lines: the order of the pairs of ranks by the first `depth`."""
    below = ranks.select("document", (F.col("line") - depth).alias("line"), F.col("rank").alias("below"))
    pairs = ranks.join(below, ["document", "line"])
    order = pairs.groupBy("rank", "below").count().where("count > 1").orderBy("rank", "below")
    named = order.select("rank", "below", F.monotonically_increasing_id().alias("deeper"))
    return pairs.join(named, ["rank", "below"]).select("document", "line", F.col("deeper").alias("rank"))


def _later_copies(runs: DataFrame, ranks: DataFrame, depth: int) -> DataFrame:
    """Of runs of depth to 2 * depth - 1 lines, those with an earlier copy. The interval of a run has
    two names: the rank at its first line, and at the line from which `depth` lines reach its end."""
    head = ranks.select("document", F.col("line").alias("start"), F.col("rank").alias("head"))
    tail = ranks.select("document", F.col("line").alias("_last"), F.col("rank").alias("tail"))
    named = runs.join(head, ["document", "start"])
    if depth > 1:
        named = named.withColumn("_last", F.col("start") + F.col("depth") - depth).join(tail, ["document", "_last"])
    else:
        named = named.withColumn("tail", F.lit(0).cast("long"))
    place = F.struct("doc_id", "document", "start")
    first = named.groupBy("depth", "head", "tail").agg(F.min(place).alias("first"))
    return named.join(first, ["depth", "head", "tail"]).where(place != F.col("first")).select("doc_id", "document", "start", "depth")


def without_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents, with all their columns, and their texts without the later copies of runs.

    One more column, the last, holds the numbers of the deleted lines, or null. It is `_lines_removed`,
    with underscores before it if the documents have that already. A text that loses all its lines becomes
    empty; every row stays.
    """
    numbers, key = (unused_name(documents, name) for name in ("_lines_removed", "_document"))
    runs = repeated_runs(documents, least_words).select("document", F.explode(F.sequence("start", F.col("start") + F.col("depth") - 1)).alias("line"))
    removed = runs.groupBy("document").agg(F.sort_array(F.collect_set("line")).alias(numbers))

    @F.pandas_udf("string")
    def rest(text: pd.Series, removed: pd.Series) -> pd.Series:
        def keep(content: str | None, gone: np.ndarray | None) -> str | None:
            if content is None:
                return None
            gone = set(gone.tolist())
            return "\n".join(line for number, line in enumerate(content.split("\n")) if number not in gone)

        return pd.Series([keep(*pair) for pair in zip(text, removed)], dtype=object)

    marked = documents.withColumn(key, document_key()).join(removed.withColumnRenamed("document", key), key, "left")
    touched = F.when(F.col(numbers).isNotNull(), F.col("text"))  # others needn't go to Python
    return marked.withColumn("text", F.coalesce(rest(touched, numbers), "text")).select(*documents.columns, numbers)
