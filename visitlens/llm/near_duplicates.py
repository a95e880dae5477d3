"""Classes of near-duplicate documents by DartMinHash (Christiani, 2020).

A document is a weighted set: its runs of five words, each as heavy as often as it occurs. Darts fall
at random but fixed places into the region of each element; the earliest dart to hit each coordinate is
the signature there. Two documents agree at a coordinate with the probability of their weighted
similarity. Documents that agree in a whole band of coordinates are compared word for word, and the
pairs that are similar enough are joined into classes.

Each bucket first compares its members with the first of them, not with each other, so work follows the
number of documents, also for a group of copies that holds a third of them: its buckets mostly have the same
first member. Documents that share much boilerplate fill large buckets, in which two near copies may both
differ from the first. So where a bucket's members are not all linked yet, they meet again in an exact join,
which makes no row for a pair that isn't similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from visitlens.llm.arrow import give_memory_back, ragged_arange, slices
from visitlens.llm.components import connected_components
from visitlens.llm.signature_trees import Likeness, frequency_levels, signed, similar_links
from visitlens.llm.words import PLAIN_WORDS, hash_shingles, hash_words, mix

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: At a similarity of 0.8, 24 bands of 4 miss a pair once in 300,000.
BANDS, BAND_ROWS = 24, 4
_RANK_BITS = 40
#: The cumulated chances of 0, 1, 2, ... darts in a region of unit area, on the scale of 64-bit integers.
_DART_COUNTS = np.minimum(np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 14)])) * 2.0**64, 2.0**64 - 2048).astype(np.uint64)


def weighted_elements(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each occurrence of each shingle as an element of its own, its document, and whether it is the
    first: a shingle that occurs three times has the elements 1 to 3 of its weight. Takes up to 16,384
    documents."""
    document = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    ordered = np.sort(document << np.uint64(50) | shingles >> np.uint64(14))
    new = np.diff(ordered, prepend=~ordered[:1]) != 0
    occurrence = np.arange(len(ordered)) - np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    shingle = ordered & np.uint64((1 << 50) - 1)
    return mix(shingle + mix(occurrence.astype(np.uint64))), (ordered >> np.uint64(50)).astype(np.int64), occurrence == 0


def dart_signatures(elements: np.ndarray, document: np.ndarray, documents: int, size: int) -> np.ndarray:
    """The earliest dart at each of `size` coordinates of each document; 0 where none fell.

    Regions are squares of unit weight and unit time. A document looks at the darts up to the time by
    which its weight has caught about size * (ln(size) + 3), so nearly all coordinates are hit.
    """
    weight = np.bincount(document, minlength=documents)
    until = size * (np.log(size) + 3) / np.maximum(weight, 1)
    spans = np.ceil(until).astype(np.int64)[document]
    time = ragged_arange(spans)
    region = mix(np.repeat(elements, spans) + time.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    darts = np.searchsorted(_DART_COUNTS, region, "right")
    dart = mix(np.repeat(region, darts) + ragged_arange(darts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(1))
    owner, time = np.repeat(np.repeat(document, spans), darts), np.repeat(time, darts)
    instant = (time.astype(np.uint64) << np.uint64(28)) + (dart >> np.uint64(36))
    early = instant < (until * 2.0**28).astype(np.uint64)[owner]
    coordinate = (dart[early] & np.uint64(0xFFFFFFFF)) % np.uint64(size)
    place = owner[early].astype(np.uint64) * np.uint64(size) + coordinate
    hits = np.sort(place << np.uint64(_RANK_BITS) | instant[early])
    at = (hits >> np.uint64(_RANK_BITS)).astype(np.int64)
    first = np.diff(at, prepend=-1) != 0
    signatures = np.zeros(documents * size, np.uint64)
    signatures[at[first]] = (hits[first] & np.uint64((1 << _RANK_BITS) - 1)) + np.uint64(1)
    return signatures.reshape(documents, size)


def band_keys(texts: pa.Array, bands: int = BANDS, rows: int = BAND_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and bucket keys, one for each band in which all coordinates were hit.

    A text that repeats runs of words also has the buckets of their first occurrences alone, where it
    meets texts that have the same runs in other numbers.
    """
    words, offsets = hash_words(texts, PLAIN_WORDS)
    elements, document, first = weighted_elements(*hash_shingles(words, offsets, SHINGLE_WORDS))
    if not len(elements):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    repeating = np.unique(document[~first])
    once = first & np.isin(document, repeating)
    elements = np.concatenate([elements, elements[once]])
    document = np.concatenate([document, len(texts) + np.searchsorted(repeating, document[once])])
    owner = np.concatenate([np.arange(len(texts)), repeating])
    grid = dart_signatures(elements, document, len(owner), bands * rows).reshape(len(owner), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), grid.shape[:2])
    for row in range(rows):
        keys = mix(keys * np.uint64(31) + grid[:, :, row])
    row, bucket = np.nonzero((grid != 0).all(axis=2))
    return owner[row], keys[row, bucket].view(np.int64)


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The share of five-word runs that each pair of texts has in common, counted once or as often
    as they occur, whichever is greater. Texts without words have nothing in common."""
    sides = []
    for texts in (left, right):
        words, offsets = hash_words(texts, PLAIN_WORDS)
        shingles, bounds = hash_shingles(words, offsets, SHINGLE_WORDS)
        sides.append((shingles, bounds))
    found = np.zeros(len(left))
    for pair in range(len(left)):
        a, b = (np.unique(shingles[bounds[pair] : bounds[pair + 1]], return_counts=True) for shingles, bounds in sides)
        _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
        common, weight = len(at_a), np.minimum(a[1][at_a], b[1][at_b]).sum()
        if common:
            found[pair] = max(common / (len(a[0]) + len(b[0]) - common), weight / (a[1].sum() + b[1].sum() - weight))
    return found


def similar_among(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs `a`, `b` whose texts are at least 0.8 similar."""
    nodes = candidates.select(F.col("a").alias("node")).union(candidates.select("b")).distinct()
    wanted = texts.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")).checkpoint()

    @F.pandas_udf(DoubleType())
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        found = pd.Series(similarities(pa.array(left, pa.string()), pa.array(right, pa.string())))
        give_memory_back()
        return found

    return (
        candidates.join(wanted.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
        .join(wanted.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
        .where(similarity("left", "right") >= SIMILARITY)
        .select("a", "b")
    )


def similar_pairs(texts: DataFrame) -> DataFrame:
    """Links `a`, `b` that join all different texts which share a bucket and are at least 0.8 similar,
    directly or through others.

    `texts` has `node` (a hash of the text) and `text`; copies may repeat.
    """

    def throw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20, rows=1024):  # each document has hundreds of darts
            text, keys = band_keys(batch.column("text"))
            yield pa.record_batch([pa.array(keys), batch.column("node").take(pa.array(text))], names=["bucket", "node"])

    buckets = texts.mapInArrow(throw, "bucket long, node long").checkpoint()
    chosen = (
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("b"), F.max("node").alias("high"))
        .where("b != high")
        .select("bucket", "b")
    )
    compared = buckets.join(chosen, "bucket").where("node != b").checkpoint()
    candidates = compared.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct().checkpoint()
    roots = connected_components(similar_among(candidates, texts).checkpoint())
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))

    rest = compared.select("bucket", "node").join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    unsettled = rest.join(mixed, "bucket", "left_semi").select("node", F.col("root").alias("component")).distinct().checkpoint()
    if unsettled.isEmpty():
        return links
    again = texts.dropDuplicates(["node"]).join(unsettled, "node").select("node", "component", "text").checkpoint()
    like = Likeness(SHINGLE_WORDS, round(100 * SIMILARITY), PLAIN_WORDS, repeats=True)
    return links.union(similar_links(again, signed(again, like, frequency_levels(again, like)), like))


def _with_roots(documents: DataFrame) -> DataFrame:
    """doc_id, `node` (a hash of the text) and `root`, the smallest node that copies and near copies
    link to it; both are null for a null text."""
    nodes = documents.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"), "text")
    roots = connected_components(similar_pairs(nodes.where("node is not null").select("node", "text")))
    placed = nodes.select("doc_id", "node").join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    return placed.checkpoint()


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, `node` (a hash of its text) and class_id, the smallest doc_id
    among the documents that are linked to it by copies and near copies.

    Equal texts always share a class, empty ones included. A null text is in a class of its own
    (`node` is null), also where its doc_id repeats.
    """
    placed = _with_roots(documents)
    classes = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(classes, "root", "left").select("doc_id", "node", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without copies and near copies: of each class the one with the smallest doc_id
    stays, with all its columns. Rows with null texts all stay."""
    placed = _with_roots(documents).where("node is not null")
    first = placed.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("kept")).select("kept.*")
    same = [documents["doc_id"].eqNullSafe(first["doc_id"]), F.xxhash64(documents["text"]) == first["node"]]
    kept = documents.where(F.col("text").isNotNull()).join(first, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).union(documents.where(F.col("text").isNull()))
