"""Token files compressed by Re-Pair (Larsson and Moffat, 1999), with random access to documents.

Documents are written in ascending order of their ids. Each shard holds a few megabytes of text and its
own grammar: frequent pairs of symbols are replaced by new symbols, again and again. Pairs never span two
documents. A shard stores its rules, how many tokens each rule stands for, and where each document
begins, so one document can be decoded without the others.

The files are Parquet, one row per shard, so any Spark reader finds and prunes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.arrow import ragged_arange, slices
from visitlens.llm.subwords import Subwords

#: New symbols follow the vocabulary's ids. 16,000 of them and a vocabulary of 49,408 fit 16 bits.
FIRST_RULE, MOST_RULES, ROUNDS, LEAST_COUNT = 49_408, 16_000, 8, 16

SHARD_SCHEMA = (
    "part int, shard int, tokens long, doc_ids array<long>, doc_tokens array<int>, doc_symbols array<int>, "
    "rules binary, rule_tokens binary, symbols binary"
)


@dataclass(frozen=True)
class Grammar:
    """Rules (pairs of symbols; rule i has the symbol FIRST_RULE + i) and the sequence they leave."""

    rules: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """How many tokens each rule stands for."""
        found = np.ones(len(self.rules), np.int64)
        inner = self.rules.astype(np.int64) - FIRST_RULE
        for at, (left, right) in enumerate(inner.tolist()):
            found[at] = (found[left] if left >= 0 else 1) + (found[right] if right >= 0 else 1)
        return found


_CELL_BITS = 18
_NO_PAIR = np.uint64(0xFFFFFFFFFFFFFFFF)


def _cell(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CELL_BITS)).astype(np.int32)


def _frequent_pairs(pairs: np.ndarray, cell: np.ndarray, most: int) -> np.ndarray:
    """The commonest pairs, most frequent first. A count by hash `cell` spares the sort the rare ones."""
    ordered = np.sort(pairs[(np.bincount(cell, minlength=1 << _CELL_BITS) >= LEAST_COUNT)[cell]])
    head = np.flatnonzero(np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(head, len(ordered)))
    order = np.argsort(-counts, kind="stable")[:most]
    found = ordered[head[order[counts[order] >= LEAST_COUNT]]]
    return found[found != _NO_PAIR]


def compress(tokens: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Replace frequent pairs in `tokens`, whose texts begin at `bounds` (which ends with the length).

    Each round replaces many pairs at once. Where two overlap, the more frequent wins, and in a row of
    equal ones every second; what is left waits for the next round.
    """
    symbols, rules, count = tokens.astype(np.uint32), [], 0
    for turn in range(ROUNDS if len(tokens) else 0):
        pairs = symbols[:-1].astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= symbols[1:]
        ends = bounds[1:-1] - 1
        pairs[ends[ends >= 0]] = _NO_PAIR  # a text's last symbol begins no pair
        cell = _cell(pairs)
        chosen = _frequent_pairs(pairs, cell, (MOST_RULES - count) // (ROUNDS - turn))
        if not len(chosen):
            break
        none = len(chosen)
        by_cell = np.full(1 << _CELL_BITS, none, np.int32)
        by_cell[_cell(chosen[::-1])] = np.arange(none - 1, -1, -1)  # the most frequent pair of a cell
        rank = by_cell[cell]
        known = np.flatnonzero(rank < none)
        known = known[chosen[rank[known]] == pairs[known]]
        strength = np.full(len(symbols) + 2, 2 * none, np.int32)
        strength[known + 1] = 2 * rank[known] + (known & 1)
        own = strength[1:-1]
        wins = (own < strength[:-2]) & (own < strength[2:])
        replaced = np.flatnonzero(wins)
        rules.append(np.column_stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)]).astype(np.uint32))
        symbols[replaced] = FIRST_RULE + count + (own[replaced] >> 1)
        kept = np.ones(len(symbols), bool)
        kept[replaced + 1] = False
        bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
        symbols, count = symbols[kept], count + none
    return Grammar(np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), symbols, bounds)


def expand(rules: np.ndarray, rule_tokens: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The tokens that a sequence of symbols stands for."""
    starts = np.concatenate(([0], np.cumsum(rule_tokens))).astype(np.int64)
    table = np.empty(FIRST_RULE + starts[-1], np.uint32)
    table[:FIRST_RULE] = np.arange(FIRST_RULE)
    begin = np.concatenate((np.arange(FIRST_RULE), FIRST_RULE + starts[:-1]))
    size = np.concatenate((np.ones(FIRST_RULE, np.int64), rule_tokens.astype(np.int64)))
    for rule, (left, right) in enumerate(rules.tolist()):  # a rule only refers to earlier ones
        at = FIRST_RULE + int(starts[rule])
        middle = at + int(size[left])
        table[at:middle] = table[begin[left] : begin[left] + size[left]]
        table[middle : middle + size[right]] = table[begin[right] : begin[right] + size[right]]
    counts = size[symbols]
    return table[np.repeat(begin[symbols], counts) + ragged_arange(counts)]


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text, each followed by `end_id`, into compressed files at `path`.

    `tokenizer` is the path of a tokenizers JSON file with at most 49,408 ids. A null text counts as
    empty. Rows that repeat a doc_id stand next to each other.
    """
    vocabulary = Subwords.load(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, part = vocabulary.encoder(), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        for shard, batch in enumerate(slices(batches)):
            encoded = [ids_of(text or "") + end for text in batch.column("text").to_pylist()]
            sizes = np.array([len(ids) // 4 for ids in encoded])
            grammar = compress(np.frombuffer(b"".join(encoded), "<u4"), np.concatenate(([0], np.cumsum(sizes))))
            values = [
                part, shard, int(sizes.sum()), batch.column("doc_id").to_pylist(), sizes.tolist(), np.diff(grammar.bounds).tolist(),
                grammar.rules.astype("<u2").tobytes(), grammar.lengths().astype("<u4").tobytes(), grammar.symbols.astype("<u2").tobytes(),
            ]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 3]
            names = ["part", "shard", "tokens", "doc_ids", "doc_tokens", "doc_symbols", "rules", "rule_tokens", "symbols"]
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip(values, types)], names=names)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at `path`: doc_id, start (tokens of all documents before it), n_tokens, and the
    ids as little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # one row per task that wrote
    part_starts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    within = shards.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
    starts = within.join(part_starts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u2").reshape(-1, 2)
                tokens = expand(rules, np.frombuffer(row["rule_tokens"], "<u4"), np.frombuffer(row["symbols"], "<u2"))
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                data = tokens.astype("<u4").tobytes()
                texts = [data[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return shards.join(starts, ["part", "shard"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def decode_document(shard: dict, number: int) -> np.ndarray:
    """The tokens of one document of a shard's row, from its own symbols alone."""
    bounds = np.concatenate(([0], np.cumsum(shard["doc_symbols"])))
    symbols = np.frombuffer(shard["symbols"], "<u2")[bounds[number] : bounds[number + 1]]
    return expand(np.frombuffer(shard["rules"], "<u2").reshape(-1, 2), np.frombuffer(shard["rule_tokens"], "<u4"), symbols)
