"""Benchmark passages inside documents, found by greedy string tiling (Wise, 1993).

Runs of words that a document shares with a benchmark item become tiles, longest first, and no word
of either text belongs to two tiles. The share of the item that its tiles cover tells how much of it
the document gives away, in whatever order its passages stand.

Seeds come from a join of short runs of words, by their Karp-Rabin fingerprints. The benchmark is
read in blocks of bounded size, and each block meets all documents where they are read: neither side
is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from visitlens.llm.arrow import slices
from visitlens.llm.words import LOOSE_WORDS, hash_shingles, hash_words

#: Text of the benchmark that a task holds at a time.
BLOCK_BYTES = 16 << 20

Tile = tuple[int, int, int]


def tile(positions: np.ndarray, item_positions: np.ndarray, length: int, shortest: int) -> list[Tile]:
    """Tiles (start in the document, start in the item, words), longest first, from the places where
    runs of `shortest` words agree. `length` is the item's."""
    order = np.lexsort((positions, positions - item_positions))
    at, item_at = positions[order], item_positions[order]
    follows = (np.diff(at) == 1) & (np.diff(item_at) == 1)  # seeds in a row are one longer match
    heads = np.flatnonzero(np.concatenate(([True], ~follows)))
    sizes = np.diff(np.append(heads, len(at))) + shortest - 1
    matches = [(-int(n), int(i), int(j)) for n, i, j in zip(sizes, at[heads], item_at[heads])]
    heapq.heapify(matches)
    taken, item_taken, tiles = set(), bytearray(length), []
    while matches:
        size, start, item_start = heapq.heappop(matches)
        free = [not item_taken[item_start + k] and start + k not in taken for k in range(-size)]
        if all(free):
            tiles.append((start, item_start, -size))
            taken.update(range(start, start - size))
            item_taken[item_start : item_start - size] = b"\1" * -size
            if all(item_taken):
                break
            continue
        begin = None
        for k, open_word in enumerate([*free, False]):  # what earlier tiles left of the match
            if open_word and begin is None:
                begin = k
            elif not open_word and begin is not None:
                if k - begin >= shortest:
                    heapq.heappush(matches, (begin - k, start + begin, item_start + begin))
                begin = None
    return tiles


class SeedIndex:
    """The runs of `shortest` words of some benchmark items, by fingerprint."""

    def __init__(self, items: pa.Array, shortest: int) -> None:
        words, offsets = hash_words(items, LOOSE_WORDS)
        self.shortest, self.lengths = shortest, np.diff(offsets)
        seeds, bounds = hash_shingles(words, offsets, shortest)
        item = np.repeat(np.arange(len(items)), np.diff(bounds))
        known = self.lengths[item] >= shortest
        place = np.arange(len(seeds)) - bounds[:-1][item]
        order = np.argsort(seeds[known], kind="stable")
        self.seeds, self.item, self.place = seeds[known][order], item[known][order], place[known][order]
        self.bits = np.uint64(max(16, 4 + int(len(self.seeds)).bit_length()))
        self.maybe = np.zeros(1 << int(self.bits), bool)  # rules out nearly all words of a document
        self.maybe[self.seeds >> (np.uint64(64) - self.bits)] = True

    def covered(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Text number, item number, covered share and tiles of each pair that reaches `least`."""
        words, offsets = hash_words(texts, LOOSE_WORDS)
        seeds, bounds = hash_shingles(words, offsets, self.shortest)
        at = np.flatnonzero(self.maybe[seeds >> (np.uint64(64) - self.bits)])
        low, high = np.searchsorted(self.seeds, seeds[at]), np.searchsorted(self.seeds, seeds[at], "right")
        at, low, high = at[high > low], low[high > low], high[high > low]
        if not len(at):
            return
        text = np.searchsorted(bounds, at, "right") - 1
        edges = np.flatnonzero(np.diff(text, prepend=-1, append=len(bounds)))
        for a, b in zip(edges, edges[1:]):
            counts = high[a:b] - low[a:b]
            ends = np.cumsum(counts)
            hit = np.arange(ends[-1]) + np.repeat(low[a:b] - (ends - counts), counts)
            position = np.repeat(at[a:b] - bounds[text[a]], counts)
            order = np.argsort(self.item[hit], kind="stable")
            items, place, position = self.item[hit][order], self.place[hit][order], position[order]
            turns = np.flatnonzero(np.diff(items, prepend=-1, append=len(self.lengths)))
            for c, d in zip(turns, turns[1:]):
                length = int(self.lengths[items[c]])
                reach = len(np.unique(place[c:d]))  # the tiles cover no more than the seeds do
                if min(length, reach * self.shortest) < least * length:
                    continue
                tiles = tile(position[c:d], place[c:d], length, self.shortest)
                share = sum(n for _, _, n in tiles) / length
                if share >= least:
                    yield int(text[a]), int(items[c]), share, tiles


def find_leaks(documents: DataFrame, benchmark: DataFrame, shortest: int = 5, least: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words at least the share `least` stands in
    the document, in runs of `shortest` words or more.

    `documents` has doc_id and text, `benchmark` item_id and text. Case and ASCII punctuation don't
    matter. Returns doc_id, item_id, coverage, and the tiles (word positions in both texts, and
    words). Null or empty texts, and items of fewer than `shortest` words, match nothing. Repeated
    rows of either table give repeated pairs.
    """
    items = benchmark.select("item_id", F.lower("text").alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    spans = ArrayType(StructType([StructField(n, IntegerType()) for n in ("document_word", "item_word", "words")]))
    schema = StructType(
        [documents.select("doc_id").schema[0], items.schema[0], StructField("coverage", DoubleType()), StructField("tiles", spans)]
    )
    texts = documents.select("doc_id", F.lower("text").alias("text"))

    def against(number: int) -> DataFrame:
        held = items.where(block == number).toArrow()
        passages, item_ids = held.column("text").combine_chunks(), held.column("item_id").combine_chunks()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(passages, shortest)
            for batch in slices(batches):
                found = list(index.covered(batch.column("text"), least))
                if found:
                    text, item, share, tiles = zip(*found)
                    named = [[dict(zip(("document_word", "item_word", "words"), t)) for t in group] for group in tiles]
                    types = pa.list_(pa.struct([(n, pa.int32()) for n in ("document_word", "item_word", "words")]))
                    yield pa.record_batch(
                        [batch.column("doc_id").take(pa.array(text)), item_ids.take(pa.array(item)), pa.array(share), pa.array(named, types)],
                        names=["doc_id", "item_id", "coverage", "tiles"],
                    )

        return texts.mapInArrow(search, schema)

    return reduce(DataFrame.union, (against(number) for number in range(blocks)))
