"""A Katz backoff language model (Katz, 1987) of word pairs, learned from and applied to whole corpora.

A word has the probability of its Good-Turing discounted count after the word before it. What discounting
frees is shared among the words never seen there, in proportion to their own discounted counts; the
backoff weight of each context makes that sum to one exactly.

Documents are handled in chunks. A chunk sends each of its distinct words and pairs once, as a 64-bit hash
with its count, to the part of the model that the hash belongs to, and gets the corpus-wide count back in
the same order. So a frequent word costs one entry per chunk, all parts are alike in size, and no task
needs the whole model. The parts stay as tables below the given folder:

* `counts/kind=model`: per order (1: words, 2: pairs) and part, the sorted hashes and their counts;
* `weights/kind=model`: per part, the sorted hashes of contexts and their backoff weights.

`unpack` reads their binary columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.arrow import slices
from visitlens.llm.words import WHITE_SPACE, Alphabet, hash_words, mix

DISCOUNTED = 5
#: What each context keeps for new words beside what discounting frees, in tokens: a context whose
#: followers are all frequent frees nothing.
SPARE = 0.05
CHUNK_BYTES, CHUNK_DOCUMENTS, PART_TOKENS = 32 << 20, 10_000, 1_000_000
_WORDS = Alphabet.of(WHITE_SPACE, fold_case=True)
_END = np.uint64(0x5BD1E995A4F3C2B7)
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_CHUNKS = "chunk long, doc_ids array<long>, learn array<boolean>, n_tokens long, data array<binary>"
_QUESTIONS = "chunk long, size int, part int, data array<binary>"
_ANSWERS = "kind string, chunk long, size int, part int, data array<binary>, met array<long>"
_SUMS = "kind string, chunk long, part int, doc_ids array<long>, data array<binary>"
_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers with their bytes of equal rank side by side, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts of one order, from how many entries were met 1, 2, ... times."""

    factors: np.ndarray

    @staticmethod
    def of(met: list[int]) -> Discounts:
        """Where too few counts are known for Katz's formula to give a factor between 0 and 1, it is that
        of absolute discounting by one half."""
        common = (DISCOUNTED + 1) * met[DISCOUNTED] / met[0] if met[0] else 1.0
        factors = np.ones(DISCOUNTED + 2)
        for r in range(1, DISCOUNTED + 1):
            ratio = (r + 1) * met[r] / (r * met[r - 1]) if met[r - 1] else 0.0
            factor = (ratio - common) / (1 - common) if common < 1 else 0.0
            factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
        return Discounts(factors)

    def left(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


@dataclass(frozen=True)
class Totals:
    """The few numbers about the whole corpus that every task needs."""

    tokens: int
    types: int
    unseen: float
    words: Discounts
    pairs: Discounts

    @staticmethod
    def of(tokens: int, types: int, words: list[int], pairs: list[int]) -> Totals:
        """What discounting words frees goes to unknown words, as if there were as many as words met once."""
        discounts, once = Discounts.of(words), np.arange(1, DISCOUNTED + 1)
        freed = float((np.array(words[:DISCOUNTED]) * (once - discounts.left(once))).sum())
        return Totals(tokens, types, (freed or SPARE) / max(tokens, 1) / max(words[0], 1), discounts, Discounts.of(pairs))

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.words.left(counts) / max(self.tokens, 1), self.unseen)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each chunk's distinct words from the most frequent down, and write its texts as numbers."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches, CHUNK_BYTES, CHUNK_DOCUMENTS)):
        words, bounds = hash_words(batch.column("text"), _WORDS)
        words = np.insert(words, bounds[1:], _END)
        vocabulary, ids, counts = np.unique(words, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        data = [pack(rank[ids]), pack(vocabulary[order]), pack(np.diff(bounds) + 1)]
        yield _batch(_CHUNKS, [(first + number, batch.column("doc_id").to_pylist(), batch.column("learn").to_pylist(), len(words), data)])


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
             "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


@dataclass(frozen=True)
class _Texts:
    """A chunk's tokens as numbers of its words, and its pairs as numbers of its sorted distinct pairs."""

    words: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    follows: np.ndarray
    pairs: np.ndarray
    pair_of: np.ndarray

    @staticmethod
    def of(data: list[bytes]) -> _Texts:
        ids, words, lengths = unpack(data[0], np.uint32), unpack(data[1], np.uint64), unpack(data[2], np.int64)
        follows = np.ones(len(ids), bool)
        follows[np.cumsum(lengths) - lengths] = False
        at = np.flatnonzero(follows)
        pairs, pair_of = np.unique(mix(words[ids[at - 1]] * _PAIR + words[ids[at]]), return_inverse=True)
        return _Texts(words, lengths, ids, at, pairs, pair_of)


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The model part of each stretch of sorted hashes; parts divide the range of hashes evenly."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts), append=np.uint64(parts)))
    for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
        yield int(part[start]), slice(start, end)


def _questions(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = _Texts.of(batch.column("data")[row].as_py())
                learn = np.repeat(np.array(batch.column("learn")[row].as_py(), bool), texts.lengths)
                order = np.argsort(texts.words)
                n_words = np.bincount(texts.ids[learn], minlength=len(texts.words))[order]
                n_pairs = np.bincount(texts.pair_of[learn[texts.follows]], minlength=len(texts.pairs))
                for size, keys, counts in ((1, texts.words[order], n_words), (2, texts.pairs, n_pairs)):
                    yield _batch(_QUESTIONS, [
                        (batch.column("chunk")[row].as_py(), size, part, [pack_sorted(keys[cut]), pack(counts[cut])])
                        for part, cut in _by_part(keys, parts)
                    ])

    return ask


def _count(key: tuple, table: pa.Table) -> pa.Table:
    """Add up one part's counts. Each chunk gets those of its keys, doubled, plus one where it is the
    one to account for the key in its context's backoff weight."""
    data = table.column("data").to_pylist()
    keys = [unpack_sorted(row[0]) for row in data]
    distinct, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(number, np.concatenate([unpack(row[1], np.int64) for row in data])).astype(np.int64)
    answers = totals[number] * 2
    answers[first] += 1
    size, part = (value.as_py() for value in key)
    ends = np.cumsum([len(k) for k in keys])
    rows = [("answer", chunk, size, part, [pack(a)], None) for chunk, a in zip(table.column("chunk").to_pylist(), np.split(answers, ends[:-1]))]
    known = totals > 0
    met = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    rows.append(("model", None, size, part, [pack_sorted(distinct[known]), pack(totals[known])], [*met.tolist(), int(known.sum()), int(totals.sum())]))
    return pa.Table.from_batches([_batch(_ANSWERS, rows)])


def _in_order(answers: pa.Table, dtype: type, size: int | None = None) -> np.ndarray:
    rows = [r for r in answers.to_pylist() if size is None or r["size"] == size]
    found = [unpack(r["data"][0], dtype) for r in sorted(rows, key=lambda r: r["part"])]
    return np.concatenate(found) if found else np.empty(0, dtype)


def _evaluate(totals: Totals, parts: int):
    """Score a chunk's tokens but for the backoff weights; say what it adds to contexts' weights and which
    weights it needs."""

    def evaluate(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        texts = _Texts.of(row["data"])
        n = np.empty(len(texts.words), np.int64)
        n[np.argsort(texts.words)] = _in_order(answers, np.int64, 1) >> 1
        answered = _in_order(answers, np.int64, 2)
        n_pair, own = answered >> 1, (answered & 1).astype(bool)
        p = totals.word_probability(n)
        before, after = texts.ids[texts.follows - 1], texts.ids[texts.follows]

        log10_p = np.log10(p)[texts.ids]
        seen = n_pair[texts.pair_of] > 0
        at = texts.follows[seen]
        log10_p[at] = np.log10(totals.pairs.left(n_pair)[texts.pair_of[seen]] / (n[before[seen]] + SPARE))
        starts = np.cumsum(texts.lengths) - texts.lengths
        base = np.log10((n + 1) / (totals.tokens + totals.types + 1))[texts.ids]
        document = np.repeat(np.arange(len(starts)), texts.lengths)

        backs_off = ~seen & (n[before] > 0)
        needed, need = np.unique(texts.words[before[backs_off]], return_inverse=True)
        results = [np.add.reduceat((n > 0)[texts.ids].astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(log10_p, starts)]
        data = [pack(v) for v in (texts.lengths, *results, document[texts.follows[backs_off]], need)]
        rows = [("documents", row["chunk"], None, row["doc_ids"], data)]

        one = np.empty(len(texts.pairs), np.int64)
        one[texts.pair_of] = np.arange(len(texts.pair_of))  # any place where the pair stands
        one, count = one[own & (n_pair > 0)], n_pair[own & (n_pair > 0)]
        freed = np.bincount(before[one], (count - totals.pairs.left(count)), minlength=len(n))
        low = np.bincount(before[one], p[after[one]], minlength=len(n))
        given = np.flatnonzero(low)
        given = given[np.argsort(texts.words[given])]
        keys = texts.words[given]
        for part, cut in _by_part(keys, parts):
            mine = given[cut]
            rows.append(("given", row["chunk"], part, None, [pack_sorted(keys[cut]), pack(freed[mine].astype(np.float32)), pack(low[mine].astype(np.float32)), pack(n[mine])]))
        rows += [("needed", row["chunk"], part, None, [pack_sorted(needed[cut])]) for part, cut in _by_part(needed, parts)]
        return pa.Table.from_batches([_batch(_SUMS, rows)])

    return evaluate


def _weigh(key: tuple, table: pa.Table) -> pa.Table:
    """The backoff weights of one part's contexts, and those that each chunk needs."""
    rows, part = table.select(["kind", "chunk", "data"]).to_pylist(), key[0].as_py()
    given = [r["data"] for r in rows if r["kind"] == "given"]
    contexts, number = np.unique(np.concatenate([unpack_sorted(d[0]) for d in given] or [np.empty(0, np.uint64)]), return_inverse=True)
    total = np.zeros(len(contexts))
    freed, low = (np.bincount(number, np.concatenate([unpack(d[i], np.float32) for d in given] or [total]), minlength=len(contexts)) for i in (1, 2))
    if given:
        total[number] = np.concatenate([unpack(d[3], np.int64) for d in given])
    weights = (freed + SPARE) / (total + SPARE) / np.maximum(1 - low, 1e-9)
    out = [("model", None, part, None, [pack_sorted(contexts), pack(weights)])]
    for r in rows:
        if r["kind"] == "needed":
            found = weights[np.searchsorted(contexts, unpack_sorted(r["data"][0]))]
            out.append(("answer", r["chunk"], part, None, [pack(np.log10(found))]))
    return pa.Table.from_batches([_batch(_SUMS, out)])


def _finish(totals: Totals):
    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        kinds = (np.int64, np.int64, np.float64, np.float64, np.int64, np.int64)
        lengths, known, base, score, document, need = (unpack(d, kind) for d, kind in zip(row["data"], kinds))
        if len(need):
            score = score + np.bincount(document, _in_order(answers, np.float64)[need], minlength=len(score))
        tokens = np.full(len(lengths), totals.tokens)
        columns = [pa.array(row["doc_ids"], pa.int64()), *map(pa.array, (lengths, known, tokens, base, score))]
        return pa.Table.from_arrays(columns, names=[field.split(" ")[0] for field in _SCORES.split(", ")])

    return finish


def learn_and_score(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Learn the model from the `documents` (doc_id, text, learn) whose `learn` is true, write it below
    `path`, and score the whole text of every document.

    Words are what white space separates, lower-cased in A-Z; an end follows each text and counts as a
    token, so a null or empty text is an end alone. Each row gives one row, also where ids repeat or are
    null: n_tokens, n_known (tokens met in training), train_tokens, `score` (log10 probability), and for
    comparison `base_score`, that under add-one counts of single words.
    """

    def saved(rows: DataFrame, name: str, *by: str) -> DataFrame:
        rows.write.option("compression", "zstd").partitionBy(*by).parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    chunks = saved(documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")).mapInArrow(_chunks, _CHUNKS), "chunks")
    parts = 1 + (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_TOKENS
    questions = chunks.select("chunk", "learn", "data").mapInArrow(_questions(parts), _QUESTIONS)
    counts = saved(questions.groupBy("size", "part").applyInArrow(_count, _ANSWERS), "counts", "kind")
    met = {1: [0] * (DISCOUNTED + 3), 2: [0] * (DISCOUNTED + 3)}
    sums = [F.sum(F.col("met")[i]) for i in range(DISCOUNTED + 3)]
    for size, *numbers in counts.where("kind = 'model'").groupBy("size").agg(*sums).collect():
        met[size] = numbers
    totals = Totals.of(met[1][-1], met[1][-2], met[1][:-2], met[2][:-2])

    answers = counts.where("kind = 'answer'").select("chunk", "size", "part", "data")
    evaluated = chunks.select("chunk", "doc_ids", "data").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_evaluate(totals, parts), _SUMS)
    evaluated = saved(evaluated, "evaluated", "kind")
    weights = saved(evaluated.where("kind != 'documents'").groupBy("part").applyInArrow(_weigh, _SUMS), "weights", "kind")
    needed = weights.where("kind = 'answer'").select("chunk", "part", "data")
    scored = evaluated.where("kind = 'documents'").select("chunk", "doc_ids", "data")
    return scored.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(_finish(totals), _SCORES)
