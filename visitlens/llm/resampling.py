"""Importance resampling towards a target distribution (Xie et al., 2023).

Words and runs of words are hashed into buckets. A bucket gains weight where the target uses it more than
the corpus does, a document's weight is the sum of its features' gains, and the documents with the
highest weight plus Gumbel noise are drawn: a sample without replacement by importance.

Texts are read by an Aho-Corasick automaton. Its dictionary holds the distinct words of the texts at
hand, each between two delimiters, and each carries its CRC-32 and length as payload. The checksum of a run
of words is composed from the payloads of its words, so no text is put together to be hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.arrow import slices, text_bytes
from visitlens.llm.ordered import in_order

BUCKETS, LONGEST_RUN, LEAST_WORDS, PERCENT, SEED = 10_000, 1, 20, 10, 2024
#: Text that shares one dictionary.
SLICE_BYTES, SLICE_ROWS = 16 << 20, 65_536

#: Lower-case letters, digits and all bytes beyond ASCII stay; everything else is a delimiter.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_POLYNOMIAL = 0xEDB88320


def _after_zeros(count: int) -> np.ndarray:
    """What each of 32 bits of a CRC-32 turns into when `count` zero bytes follow."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8 * count):
        bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return bits


class CrcComposer:
    """CRC-32 of joined texts from their checksums and the later one's length."""

    def __init__(self) -> None:
        self.doubled = [_after_zeros(1)]

    def _shift(self, checksums: np.ndarray, table: np.ndarray) -> np.ndarray:
        shifted = np.zeros_like(checksums)
        for bit in range(32):
            shifted ^= np.where(checksums >> np.uint32(bit) & np.uint32(1), table[bit], np.uint32(0))
        return shifted

    def join(self, first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
        shifted, power = first, 0
        while (second_length >> power).any():
            if power == len(self.doubled):
                self.doubled.append(self._shift(self.doubled[-1], self.doubled[-1]))
            shifted = np.where(second_length >> power & 1, self._shift(shifted, self.doubled[power]), shifted)
            power += 1
        return shifted ^ second


def word_payloads(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length in bytes of every word in reading order, and each text's offsets into them."""
    data, bounds = text_bytes(texts)
    folded = data.tobytes().translate(_FOLDED)
    pieces = [folded[a:b] for a, b in zip(bounds, bounds[1:])]
    dictionary = ahocorasick.Automaton()
    for word in set().union(*(piece.split() for piece in pieces)):
        dictionary.add_word(f" {word.decode()} ", zlib.crc32(word) << 31 | len(word))
    if not len(dictionary):
        return np.empty(0, np.uint32), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    dictionary.make_automaton()
    found, offsets = [], [0]
    for piece in pieces:
        found += [payload for _, payload in dictionary.iter(f" {piece.decode()} ")]
        offsets.append(len(found))
    payload = np.array(found, np.int64)
    return (payload >> 31).astype(np.uint32), payload & 0x7FFFFFFF, np.array(offsets)


def feature_buckets(
    words: tuple[np.ndarray, np.ndarray, np.ndarray], composer: CrcComposer, longest: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """The text number and bucket of all runs of 1 to `longest` adjacent words, joined by a space."""
    checksum, length, offsets = words
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    space, one = np.full(len(text), zlib.crc32(b" "), np.uint32), np.ones(len(text), np.int64)
    owners, found, run = [text], [checksum % np.uint32(buckets)], checksum
    for size in range(2, longest + 1):
        fits = len(text) - size + 1
        if fits <= 0:
            break
        later = slice(size - 1, None)
        run = composer.join(composer.join(run[:fits], space[:fits], one[:fits]), checksum[later], length[later])
        inside = text[:fits] == text[later]
        owners.append(text[:fits][inside])
        found.append((run % np.uint32(buckets))[inside])
    return np.concatenate(owners), np.concatenate(found).astype(np.int64)


def bucketed(texts: DataFrame, key: str, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """`key`, the number of words, and the buckets of all features as 32-bit or, if they fit, 16-bit
    integers, for each row of `texts`. Written to the checkpoint folder, so each text is read once."""
    width = _width(buckets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer = CrcComposer()
        for batch in slices(batches, SLICE_BYTES, SLICE_ROWS):
            words = word_payloads(batch.column("text"))
            text, found = feature_buckets(words, composer, longest, buckets)
            found = found[np.argsort(text, kind="stable")] if longest > 1 else found
            ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=batch.num_rows))))
            packed = found.astype(width)
            features = pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.record_batch([batch.column(key), pa.array(np.diff(words[2])), features], names=[key, "words", "features"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(read, f"`{key}` {kind}, words long, features binary").checkpoint()


def _width(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def _features(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows, one after another, and the number of each row's."""
    packed = batch.column("features")
    found = np.frombuffer(b"".join(packed.to_pylist()), _width(buckets))
    return found, np.asarray(pc.binary_length(packed), np.int64) // found.itemsize


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of `bucketed` texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_features(batch, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "count"])

    counted = texts.select("features").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    counts = np.zeros(buckets, np.int64)
    for bucket, number in counted.collect():  # at most one row per bucket
        counts[bucket] = number
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down. One
    feature more in each bucket smooths both distributions."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = ((int(b) + 1) * (s + buckets) / ((int(a) + 1) * (t + buckets)) for a, b in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def gumbel_noise(seed: int) -> Column:
    """1000 times a standard Gumbel variate, rounded down, drawn from the document's id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(4294967296.0))))


def resample(
    documents: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and `rank`, its place in the draw or null.

    `percent` of the documents with at least `least_words` words are drawn, rounded down. Equal scores go
    to the smaller doc_id, and repeated ids in any order. Null, empty and wordless texts have no features
    and weight 0. An empty target makes the commoner words of the corpus lose weight.
    """
    features = bucketed(documents, "doc_id", longest, buckets)
    wanted = bucketed(target.select(F.lit(0).alias("item"), "text"), "item", longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = _features(batch, buckets)
            sums = np.concatenate(([0], np.cumsum(gains[found])))
            ends = np.cumsum(counts)
            columns = [batch.column("doc_id"), batch.column("words"), pa.array(counts), pa.array(sums[ends] - sums[ends - counts])]
            yield pa.record_batch(columns, names=["doc_id", "words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)).withColumn("_open", F.col("words") >= least_words)
    placed = in_order(scored, None, [F.desc("_open"), F.desc("score"), F.asc("doc_id")])
    drawn = placed.where("_open").count() * percent // 100
    rank = F.when(F.col("_open") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
