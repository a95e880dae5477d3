"""The conversation trie, the similarity join and importance resampling against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitlens.llm import prefix_trie, resampling, signature_trees
from visitlens.llm.components import connected_components
from visitlens.llm.ordered import in_order
from visitlens.llm.tree_totals import totals_in_memory

LOWER = {i: i + 32 for i in range(65, 91)}
EMPTY = hashlib.sha256(b"").hexdigest()


# --- order and totals ------------------------------------------------------------------------------


def test_a_group_over_many_tasks_is_numbered_without_gaps(spark):
    rng = random.Random(5)
    rows = [(group, rng.getrandbits(62)) for group in [1] * 3 + [2] * 900 + [3] * 2 + [4] * 300 for _ in range(1)]
    rng.shuffle(rows)
    got = in_order(spark.createDataFrame(rows, "g long, x long").withColumn("own", F.col("x")), F.col("g"), [F.asc("own")], xors=["x"])
    expected = set()
    for group in (1, 2, 3, 4):
        chained = 0
        for place, value in enumerate(sorted(x for g, x in rows if g == group)):
            chained ^= value
            expected.add((group, value, place, chained))
    assert {(r["g"], r["own"], r["place"], r["x"]) for r in got.collect()} == expected


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_centroid_totals_equal_plain_sums(shape):
    rng, count = np.random.default_rng(3), 400
    up = np.array([-1] + [{"chain": i - 1, "star": 0, "random": int(rng.integers(0, i))}[shape] for i in range(1, count)])
    up[count // 2] = -1  # a second tree
    depth, values = np.zeros(count, np.int64), rng.integers(-9, 9, (count, 2))
    for i in range(count):
        depth[i] = 0 if up[i] < 0 else depth[up[i]] + 1
    size, expected = np.ones(count, np.int64), values.copy()
    for i in range(count - 1, 0, -1):
        if up[i] >= 0:
            size[up[i]] += size[i]
            expected[up[i]] += expected[i]
    assert (totals_in_memory(up, depth, size, values) == expected).all()


# --- conversations ---------------------------------------------------------------------------------


def trie_by_hand(rows, family, shared):
    turns = defaultdict(list)
    for conversation, turn, role, text in rows:
        if conversation is not None:
            turns[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    whole = {c: turns.get(family(c), [])[: shared(c)] + own[shared(c) :] for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, found in whole.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in children[node])
    result = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], digest))
    return result


def trie_rows(spark, rows, task_nodes=prefix_trie.TASK_NODES):
    # Made-up chat turns, with a column whose name the operator uses itself.
    table = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, node int")
    c = F.col("conv_id")
    turns = prefix_trie.with_shared_openings(prefix_trie.numbered_turns(table), c - c % 5, F.crc32(c.cast("string")) % 9, 8)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return {tuple(row) for row in prefix_trie.prefix_trie(turns, task_nodes).select(columns).collect()}


@pytest.mark.parametrize("task_nodes", [1, 30, 20_000])
def test_trie_equals_one_built_by_hand(spark, task_nodes):
    rng = random.Random(11)
    rows = [(c, t, rng.choice("ua"), rng.choice(["hi", "é", "no"])) for c in range(40) if c != 10 for t in range(rng.randrange(1, 6))]
    rows += [(50 + i, t, "u", "same") for i in range(30) for t in range(2)]  # many that are alike
    rows += [(7, t, "u", f"long {t}") for t in range(100, 160)]
    rows += [(3, None, None, None), (3, None, "u", ""), (4, 0, "u", "hi"), (4, 0, "u", "hi"), (None, 1, "u", "nobody's")]
    by_hand = trie_by_hand(rows, lambda c: c - c % 5, lambda c: zlib.crc32(str(c).encode()) % 9)
    assert trie_rows(spark, rows, task_nodes) == by_hand


def test_no_conversations_give_no_openings(spark):
    assert trie_rows(spark, []) == set()


def test_members_are_digested_over_ranges_of_ids(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_AT_A_TIME", 3)
    ids = [*range(-4, 20), 1000]
    rows = [(i, 0, "u", "x") for i in ids]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = prefix_trie.numbered_turns(table).withColumn("length", F.lit(1).cast("long"))
    digests = {r["depth"]: r["ends_sha256"] for r in prefix_trie.prefix_trie(turns).collect()}
    assert digests == {0: EMPTY, 1: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()}


# --- similar documents -----------------------------------------------------------------------------


def components_by_hand(texts, percent=90):
    sets = {}
    for i, text in enumerate(texts):
        words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = dict.fromkeys(sets)
    for i in sets:
        linked = {root[j] for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])}
        root[i] = min(linked, default=i)
        root |= {j: root[i] for j in range(i) if root[j] in linked}
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block_sets", [8, 1024])
def test_components_equal_brute_force(documents, block_sets):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = [None, "", " \n ", "one", "ONE", "one two", "one two three", "One two three", "one two three four", "İ ß", "i ß"]
    for length in (12, 13, 21, 40, 90, 200):
        base = [word() for _ in range(length)]
        for copy in range(12):
            changed = list(base)
            for _ in range(copy % 4):
                changed[rng.randrange(length)] = word()
            texts.append("\t".join(changed))
    texts += [" ".join(f"x{i}" for i in range(30_000)), " ".join(f"x{i}" for i in range(2_000, 31_000))]
    got = signature_trees.similarity_components(documents(*texts), block_sets=block_sets)
    assert {tuple(row) for row in got.collect()} == components_by_hand(texts)


def test_similar_sets_always_share_a_part():
    rng = np.random.default_rng(1)
    for size in (9, 10, 11, 13, 19, 20, 40, 77, 300, 1500):
        for _ in range(60):
            base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            removed = int(rng.integers(0, len(base) // 10 + 1))  # the most that leaves nine tenths in common
            kept = rng.permutation(base)[removed:]
            assert len(np.intersect1d(signature_trees.part_keys(base, 90), signature_trees.part_keys(np.sort(kept), 90)))


def test_similar_sets_always_share_a_rarest_element():
    rng = np.random.default_rng(4)
    levels = rng.integers(0, 3, 1 << 18, dtype=np.uint8)  # many elements are equally frequent
    for size in (1, 2, 4, 5, 6, 9, 10, 40, 77, 300, 1500):
        for _ in range(60):
            base = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            removed = int(rng.integers(0, len(base) // 5 + 1))  # the most that leaves four fifths in common
            kept = np.sort(rng.permutation(base)[removed:])
            assert len(np.intersect1d(signature_trees.rarest(base, 80, levels), signature_trees.rarest(kept, 80, levels)))


@pytest.mark.parametrize("task_links", [0, 40, 1 << 20])
def test_components_are_the_same_in_one_task_and_in_many(spark, task_links):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(300, 300), (None, 7), (7, None)]
    links += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    root = {node: node for link in links if None not in link and link[0] != link[1] for node in link}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"), task_links).collect()
    assert sorted((r["node"], r["root"]) for r in got) == sorted(root.items())
    assert connected_components(spark.createDataFrame([], "a long, b long"), task_links).collect() == []


def test_texts_without_similar_ones_are_left_out_unshuffled(spark):
    texts = spark.range(20_000).selectExpr("xxhash64(id) as node", "string(id) as text", "id")
    nodes = texts.where("id % 100 = 0").select("node")
    found = signature_trees.possibly_among(texts.select("node", "text"), nodes)
    kept = {int(row["text"]) for row in found.collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 250


def test_no_documents_give_no_components(documents):
    assert signature_trees.similarity_components(documents()).collect() == []


# --- resampling ------------------------------------------------------------------------------------


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(documents, longest):
    rng = random.Random(8)
    prose = [" ".join(rng.choice(["Lamp", "the", "a-b", "été", "x9", "of"]) for _ in range(rng.randrange(70))) for _ in range(80)]
    texts = [None, "", "!?", "\x00a\x7fb", "word " * 30_000, *prose, *prose[:5]]
    target = ["lamp of the été", None, "x9"]
    got = resampling.resample(documents(*texts), documents(*target), longest=longest)

    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER).encode())
        runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run) % 10_000 for run in runs]

    corpus, wanted = [features(t) for t in texts], [features(t) for t in target]
    s, t = ([0] * 10_000 for _ in range(2))
    for counts, side in ((s, corpus), (t, wanted)):
        for _, found in side:
            for bucket in found:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    scores = {}
    for i, (words, found) in enumerate(corpus):
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket] for bucket in found)
        scores[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))))
    able = sorted((i for i, (words, _) in enumerate(corpus) if words >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[: len(able) // 10], 1)}
    assert {tuple(row) for row in got.collect()} == {(i, *score, ranks.get(i)) for i, score in scores.items()}


def test_checksums_of_joined_texts_are_composed():
    parts = [b"a", b"", "é".encode() * 300, b"word"]
    pairs = [(a, b) for a in parts for b in parts]
    first, second = (np.array([zlib.crc32(pair[i]) for pair in pairs], np.uint32) for i in (0, 1))
    joined = resampling.CrcComposer().join(first, second, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_words_are_read_between_delimiters():
    texts = pa.array(["the bathe THE", None, "", "he"])
    checksums, lengths, offsets = resampling.word_payloads(texts)
    assert checksums.tolist() == [zlib.crc32(w) for w in (b"the", b"bathe", b"the", b"he")]
    assert lengths.tolist() == [3, 5, 3, 2] and offsets.tolist() == [0, 3, 3, 3, 4]


def test_no_documents_and_no_target(documents):
    assert resampling.resample(documents(), documents()).collect() == []
    assert [r["weight"] for r in resampling.resample(documents("a b"), documents()).collect()] != [0]
