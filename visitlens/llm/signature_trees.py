"""An exact Jaccard join of documents on runs of words, by signature trees.

A leaf of a tree is a document's set of runs; a node above holds the union of its children's hashed
bitmaps and the range of their sizes. Two trees are walked together from the top. A pair of nodes is
left alone if no sets below them can have enough in common: bitmaps bound the overlap from above, and
sizes what is needed. Pairs of leaves that remain are compared exactly.

Which sets get into a tree together is settled first, without loss. Two sets with a similarity of at least
t differ in few elements for their size. Deal all elements into more parts than that by a hash, and some part
is the same in both. So sets that share no part need no comparison, and those that do, directly or through
others, form a family. Where sets have much in common without being similar, their rarest elements serve
instead of parts, and fewer meet. Families stand next to each other in blocks of bounded size, one tree each.

The links join all similar documents into components; pairs that are in one component already are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.arrow import ragged_arange, slices
from visitlens.llm.components import connected_components
from visitlens.llm.ordered import in_order
from visitlens.llm.words import WHITE_SPACE, Alphabet, hash_shingles, hash_words, mix

#: Sets in a block, and children of a node.
BLOCK_SETS, FAN_OUT = 1024, 8


@dataclass(frozen=True)
class Likeness:
    """What counts as similar: sets of runs of `run_words` words that are `percent` percent alike or more.

    With `repeats`, a text that repeats runs has a second set, in which a run that occurs three times is three
    elements instead of one. Such sets are compared with each other only.
    """

    run_words: int = 3
    percent: int = 90
    words: Alphabet = Alphabet.of(WHITE_SPACE, fold_case=True)
    repeats: bool = False

    def sets_of(self, texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
        """Text numbers and their sets, as sorted hashes. A text of fewer words, but one, has one run of all
        of them."""
        runs, bounds = hash_shingles(*hash_words(texts, self.words), self.run_words)
        owners, sets = [], []
        for text, (start, end) in enumerate(zip(bounds, bounds[1:])):
            distinct, counts = np.unique(runs[start:end], return_counts=True)
            owners.append(text)
            sets.append(distinct)
            if self.repeats and len(distinct) < end - start:
                owners.append(text)
                sets.append(np.sort(mix(np.repeat(distinct, counts) + mix(ragged_arange(counts).astype(np.uint64) + np.uint64(1)))))
        return pa.array(owners, pa.int64()), sets


def _bands() -> list[int]:
    """First sizes of ranges of set sizes, each half as wide again as the last."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, first[-1] * 3 // 2))
    return first


_BANDS = np.array(_bands())
_LEVEL_BITS = 18
_LEVEL_SHIFT = np.uint64(64 - _LEVEL_BITS)


def part_keys(runs: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity is `percent` or more.

    A set is dealt into parts for its own range of sizes and for that of its largest possible partner. In
    few parts an empty one may be all that two sets share, so a set with an empty part is dealt again.
    From 64 parts on, the chance of that is under 1 in 10^25.
    """
    keys = []
    own, partner = np.searchsorted(_BANDS, [len(runs), len(runs) * 100 // percent], "right") - 1
    for band in range(own, partner + 1):
        parts = 2 * (int(_BANDS[band + 1]) - 1) * (100 - percent) // (100 + percent) + 1
        for deal in count():
            dealt = mix(runs + np.uint64(0x9E3779B97F4A7C15 * (64 * deal + band + 1) & (1 << 64) - 1))
            part = (dealt % np.uint64(parts)).astype(np.int64)
            sums, filled = np.zeros(parts, np.uint64), np.zeros(parts, bool)
            np.add.at(sums, part, mix(dealt))
            filled[part] = True
            names = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40 | deal << 32)
            keys.append(mix(sums + mix(names))[filled])
            if parts >= 64 or filled.all():
                break
    return np.concatenate(keys).view(np.int64)


def rarest(runs: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity is `percent` or more: the elements that
    come first in one order of all elements, as many as can be missing in the partner and one more.

    The order goes by `frequency_levels`, so elements that many texts have come last and rarely are keys.
    """
    first = np.lexsort((runs, levels[runs >> _LEVEL_SHIFT]))[: len(runs) * (100 - percent) // 100 + 1]
    return runs[first].view(np.int64)


def frequency_levels(texts: DataFrame, like: Likeness) -> np.ndarray:
    """How frequent elements are, on a logarithmic scale, for each of 2^18 ranges of their hashes.

    Ranges hold many elements, so levels tell only which ones stand out. As an order that is enough, and its
    size doesn't grow with the texts.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _LEVEL_BITS, np.int64)
        for batch in slices(batches, 1 << 20, 1024):
            for elements in like.sets_of(batch.column("text"))[1]:
                np.add.at(counts, (elements >> _LEVEL_SHIFT).astype(np.int64), 1)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["range", "n"])

    totals = texts.select("text").mapInArrow(tally, "range long, n long").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << _LEVEL_BITS, np.uint8)
    levels[np.asarray(totals.column("range"))] = np.minimum(4 * np.log2(np.asarray(totals.column("n"))), 255)
    return levels


class SignatureTree:
    """Bitmaps and size ranges over sets, level by level from the leaves up."""

    def __init__(self, sets: Sequence[np.ndarray], bits: int) -> None:
        sizes = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        bit = np.concatenate(sets) >> np.uint64(65 - bits.bit_length())
        owner = np.repeat(np.arange(len(sets)), sizes)
        np.bitwise_or.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
        excess = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)  # runs that share a bit with another
        self.levels = [(maps, sizes, sizes, excess)]
        while len(self.levels) < 2 or len(maps) > 1:
            low, high, excess = self.levels[-1][1:]
            at = np.arange(0, len(maps), FAN_OUT)
            maps = np.bitwise_or.reduceat(maps, at)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(excess, at)))


def _may_link(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set under node i of level `a` can be similar enough to one under node j of level `b`."""
    (maps_a, low_a, high_a, excess_a), (maps_b, low_b, high_b, excess_b) = a, b
    fits = (percent * low_a[i] <= 100 * high_b[j]) & (percent * low_b[j] <= 100 * high_a[i])
    at, chunk = np.flatnonzero(fits), max(1, (1 << 21) // maps_a.shape[1])
    shared = np.zeros(len(i), np.int64)
    for part in np.split(at, range(chunk, len(at), chunk)):
        shared[part] = np.bitwise_count(maps_a[i[part]] & maps_b[j[part]]).sum(1, dtype=np.int64)
    most = shared + np.minimum(excess_a[i], excess_b[j])
    return fits & ((100 + percent) * most >= percent * (low_a[i] + low_b[j]))


def _children(i: np.ndarray, j: np.ndarray, count_i: int, count_j: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the pairs of nodes; within one tree, each pair once."""
    step = np.arange(FAN_OUT)
    i, j = np.broadcast_arrays((i[:, None] * FAN_OUT + step)[:, :, None], (j[:, None] * FAN_OUT + step)[:, None, :])
    inside = (i < count_i) & (j < count_j) & ((i <= j) if same else True)
    return i[inside], j[inside]


def similar_sets(left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None, component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of `left` and `right`, or within `left` if that is None, directly
    or through others. `component` says what is joined already, of left before right, as are the links."""
    same, sets = right is None, [*left, *(right or [])]
    bits = 1 << max(9, (4 * max(map(len, sets))).bit_length())
    a = SignatureTree(left, bits)
    b = a if same else SignatureTree(right, bits)
    while len(a.levels) != len(b.levels):
        lower = min(a, b, key=lambda tree: len(tree.levels))
        lower.levels.append(lower.levels[-1])
    i = j = np.zeros(1, np.int64)
    for level in range(len(a.levels) - 1, 0, -1):
        possible = _may_link(a.levels[level], b.levels[level], i, j, percent)
        i, j = i[possible], j[possible]
        if level > 1:
            i, j = _children(i, j, len(a.levels[level - 1][0]), len(b.levels[level - 1][0]), same)

    shift, component, links = 0 if same else len(left), component.copy(), []
    for above_i, above_j in zip(i, j):
        x = component[above_i * FAN_OUT : min((above_i + 1) * FAN_OUT, len(left))]
        y = component[shift + above_j * FAN_OUT : shift + min((above_j + 1) * FAN_OUT, len(b.levels[0][0]))]
        if (x == x[0]).all() and (y == x[0]).all():
            continue
        p, q = _children(np.array([above_i]), np.array([above_j]), len(left), len(b.levels[0][0]), same)
        apart = component[p] != component[shift + q]
        p, q = p[apart], q[apart]
        possible = _may_link(a.levels[0], b.levels[0], p, q, percent)
        for p, q in zip(p[possible].tolist(), (shift + q[possible]).tolist()):
            if component[p] != component[q]:
                at = np.minimum(np.searchsorted(sets[q], sets[p]), len(sets[q]) - 1)
                common = int((sets[q][at] == sets[p]).sum())
                if 100 * common >= percent * (len(sets[p]) + len(sets[q]) - common):
                    links.append((p, q))
                    component[component == component[q]] = component[p]
    return links


def _families(signatures: DataFrame) -> DataFrame:
    """`node` and `family` of all sets that share a part with one of another component, directly or through
    others."""
    keys = signatures.select("node", "component", F.explode("keys").alias("key"))
    ends = F.min("component").alias("low"), F.max("component").alias("high")
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), *ends).where("low != high").select("key", "b")
    edges = keys.join(shared, "key").where("node != b").select(F.col("node").alias("a"), "b").distinct().checkpoint()
    return connected_components(edges).withColumnRenamed("root", "family")


def _links(sets: DataFrame, keys: Sequence[str], percent: int) -> DataFrame:
    """Links within each group of rows by `keys`: between the sets of side 0 and 1, or within side 0 if
    there is no other."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("place", "ascending")])
        runs = table.column("runs").combine_chunks()
        values, ends = np.asarray(runs.flatten()).view(np.uint64), np.concatenate(([0], np.cumsum(np.asarray(runs.value_lengths()))))
        found = [values[a:b] for a, b in zip(ends, ends[1:])]
        first = int((np.asarray(table.column("side")) == 0).sum())
        links = similar_sets(found[:first], found[first:] or None, np.asarray(table.column("component")), percent)
        node = np.asarray(table.column("node"))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    return sets.select(*keys, "side", "place", "node", "component", "runs").groupBy(*keys).applyInArrow(join, "a long, b long").checkpoint()


def _joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with the component that the links put them into, beside the one they had."""
    roots = connected_components(links.union(sets.select("node", "component")))
    return sets.drop("component").join(roots, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")


def _links_across(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """`links` and those between blocks of families that fill more than one. Neighbouring blocks come
    first; most others hold nothing but one component by then, and needn't meet."""
    span = sets.groupBy("family").agg((F.max("block") - F.min("block")).alias("span")).where("span > 0").checkpoint()
    for neighbours in (True, False):
        wide = span if neighbours else span.where("span > 1")
        if wide.isEmpty():
            break
        joined = _joined(sets.join(wide, "family", "left_semi"), links).checkpoint()
        size = F.size("runs")
        blocks = joined.groupBy("family", "block").agg(
            F.min(size).alias("small"), F.max(size).alias("large"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        sides = [blocks.select("family", *[F.col(c).alias(f"{c}_{n}") for c in blocks.columns[1:]]) for n in "ij"]
        fits = f"{percent} * small_j <= 100 * large_i and {percent} * small_i <= 100 * large_j and (low_i != high_j or low_j != high_i)"
        apart = "block_j = block_i + 1" if neighbours else "block_j > block_i + 1"
        pairs = sides[0].join(sides[1], "family").where(apart).where(fits).select("family", "block_i", "block_j")
        rows = [
            joined.join(pairs.withColumn("block", F.col(f"block_{n}")), ["family", "block"]).withColumn("side", F.lit(side))
            for side, n in enumerate("ij")
        ]
        links = links.union(_links(rows[0].unionByName(rows[1]), ["family", "block_i", "block_j"], percent)).checkpoint()
    return links


def signed(texts: DataFrame, like: Likeness, levels: np.ndarray | None = None) -> DataFrame:
    """A row for each set of each text: all columns but `text`, with `size` of the set and `keys`, of which
    similar sets share one.

    With `frequency_levels`, which take a pass of their own, keys are the `rarest` elements. That pays where
    texts have much in common without being similar.
    """
    kept = [c for c in texts.columns if c != "text"]
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)

    def keys_of(runs: np.ndarray) -> np.ndarray:
        return part_keys(runs, like.percent) if levels is None else rarest(runs, like.percent, levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20, 1024):
            owners, sets = like.sets_of(batch.column("text"))
            keys = pa.array([keys_of(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
            sizes = pa.array([len(s) for s in sets])
            yield pa.record_batch([*(batch.column(c).take(owners) for c in kept), sizes, keys], names=[*kept, "size", "keys"])

    return texts.mapInArrow(sign, f"{schema}, size long, keys array<long>").checkpoint()


def possibly_among(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """`texts` without most of those whose `node` is not in `nodes`, and with all others.

    Each node sets one of 2^26 bits. Their table is broadcast, so no text is shuffled, and never exceeds 2^20 rows.
    """
    word, bit = F.shiftrightunsigned("node", 44).alias("_word"), "cast(node & 63 as int)"
    bits = nodes.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    return texts.withColumn("_word", word).join(F.broadcast(bits), "_word").where(f"bit_get(_bits, {bit}) = 1").select(texts.columns)


def similar_links(texts: DataFrame, signatures: DataFrame, like: Likeness, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Links `a`, `b` that join all similar texts of different components, directly or through others.

    `texts` has `node` (a hash of the text) and `text`, and `signatures` what `signed` makes of them, with
    the `component` that a node is known to be in (the node itself if none).
    """

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20, 1024):
            owners, sets = like.sets_of(batch.column("text"))
            runs = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("node").take(owners), pa.array([len(s) for s in sets]), runs], names=["node", "size", "runs"])

    families = _families(signatures)
    sizes = signatures.select("node", "component", "size").distinct().join(families, "node")
    placed = in_order(sizes, None, [F.asc("family"), F.asc("size"), F.asc("node")])
    wanted = possibly_among(texts.select("node", "text"), families).join(families.select("node"), "node").groupBy("node").agg(F.first("text").alias("text"))
    sets = wanted.mapInArrow(sets_of, "node long, size long, runs array<long>").join(placed, ["node", "size"])
    block = F.floor(F.col("place") / block_sets).alias("block")
    sets = sets.select("node", "family", "place", block, "runs", "component").checkpoint()
    return _links_across(sets, _links(sets.withColumn("side", F.lit(0)), ["block"], like.percent), like.percent)


def similarity_components(documents: DataFrame, like: Likeness = Likeness(), block_sets: int = BLOCK_SETS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of words, lower-cased in A-Z; a shorter text has all its words
    as one run. Documents link when their sets are similar enough, and component_id is the smallest doc_id
    that links lead to. Null, empty and wordless texts have no runs and link with nothing, not even each
    other. Other columns are ignored.
    """
    named = documents.select("doc_id", F.xxhash64("text").alias("node"), "text")
    signatures = signed(named, like)
    roots = connected_components(similar_links(named, signatures.withColumn("component", F.col("node")), like, block_sets))
    rows = signatures.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("node")).alias("node"))
    rows = rows.join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")).checkpoint()
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
