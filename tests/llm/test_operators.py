"""The training-data operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visitlens.llm import (
    backoff_model, compression, contamination, grammar, jobs, likelihood_ratio, near_duplicates, packing, repeated_lines, sharding, toxicity,
)
from visitlens.llm.arrow import slices
from visitlens.llm.subwords import Subwords

ODD = [None, "", " ", "\n\n", "one", "one", "tab\tand  spaces\n", "é ü 日本 🙂", "a b " * 3000]
VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def prose(seed, words=60, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("rows", [1, 3, 100])
def test_slices_hold_all_rows_within_their_limits(rows):
    texts = [None, "", "abc", "d" * 50, "ef", None, "g", "hij", "k" * 9, ""] * 3
    given = [pa.record_batch([pa.array(texts[at : at + rows], pa.string())], names=["text"]) for at in range(0, len(texts), rows)]
    found = [s.column("text").to_pylist() for s in slices([given[0].slice(0, 0), *given], size=10, rows=4)]
    assert [t for part in found for t in part] == texts and found == [
        s.column("text").to_pylist() for s in slices([pa.record_batch([pa.array(texts)], names=["text"])], size=10, rows=4)
    ]
    assert all(len(part) <= 4 and (len(part) == 1 or sum(len(t or "") for t in part) <= 10) for part in found)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_by_word_ids_equal_those_of_the_whole_text(name):
    from tokenizers import Tokenizer

    whole, encode = Tokenizer.from_file(vocabulary(name)), Subwords.load(vocabulary(name)).encoder()
    whole.encode_special_tokens = True
    draw = random.Random(1)
    parts = ["a", "Bc", "é", "İ", " ", " ", "\n", "\t", ".", ",", "'s", "12", "-", " ", "́", "<|endoftext|>"]
    for text in [*(t or "" for t in ODD), *("".join(draw.choices(parts, k=12)) for _ in range(3000))]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_rules_equal_plain_counts(documents):
    texts = [*ODD, prose(1), prose(2, 30) + "\n" + prose(2, 30), "x # y\nx # y\n\nz|" + prose(3)]
    docs = documents(*texts)
    for row in likelihood_ratio.judge(docs, likelihood_ratio.bucket_ratios(docs, docs.where("doc_id = 9"))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert row.kept is not None and not (row.kept and row.base_failed)


def test_growing_moves_keys_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64)
    for shards in (1, 7, 40):
        old, new = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        moved = old != new
        assert (new[moved] == shards).all() and abs(moved.mean() - 1 / (shards + 1)) < 0.01
        assert np.bincount(old, minlength=shards).min() > 0.8 * len(keys) / shards


def test_slots_are_gapless(documents):
    docs = documents(*["same"] * 50, *ODD, ids=[1] * 50 + [None] * len(ODD))
    rows = sharding.with_slots(docs.select("doc_id", sharding.shard_of(F.col("doc_id"), 3).alias("shard"))).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == 50 + len(ODD) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_places_every_token_once(documents):
    path, texts = vocabulary(VOCABULARIES[0]), [*ODD, *(prose(i, 40 * i) for i in range(30))]
    pieces = packing.token_pieces(documents(*texts), path, 2, 128)
    encode, found, room = Subwords.load(path).encoder(), defaultdict(bytes), defaultdict(list)
    for row in sorted(packing.pack(pieces, 128, 2).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(found[row.doc_id]) // 4 and (row.piece == 0 or row.length == 128)
        found[row.doc_id] += row.ids
        room[row.sequence_id].append((row.offset, row.length))
    assert all(found[i] == encode(t or "") + b"\2\0\0\0" for i, t in enumerate(texts))
    for places in room.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 128
    assert packing.pack(pieces.limit(0), 128, 2).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    sequence, _ = packing.best_fit_decreasing(lengths, 100)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(100 - length)
    assert sequence.max() + 1 == len(rooms)


def test_near_duplicates_equal_brute_force(documents):
    texts = [*ODD]
    for group in range(12):
        base = prose(group, 200).split()
        texts.append(" ".join(base))
        for copy in range(1, 5):
            changed = list(base)
            for at in random.Random(copy).sample(range(200), copy * copy // 2):
                changed[at] = f"changed{at}"
            texts.append(" ".join(changed))
    sets = [{tuple((t or "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} - {()} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if texts[a] is not None and texts[a] == texts[b] or sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(*texts)).collect()}
    assert [got[i] for i in range(len(texts))] == root
    kept = near_duplicates.one_of_each(documents(*texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns[1] == "text"


def test_near_copies_among_documents_that_share_boilerplate(documents):
    shared, texts = prose(0, 300), []
    for pair in range(200):
        own = prose(pair + 1, 100).split()
        texts += [" ".join([shared, *own]), " ".join([shared, *own[:90], *prose(pair + 1000, 10).split()])]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(*texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_near_copies_in_a_crowd_of_similar_documents(documents):
    shared, texts = prose(0, 900), []
    for pair in range(250):
        own = prose(pair + 1, 160).split()
        texts += [" ".join([shared, *own]), " ".join([shared, *own[:100], *prose(pair + 1000, 60).split()])]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(*texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_a_text_is_a_near_copy_of_its_own_repetition(documents):
    texts = [" ".join([prose(seed, 300)] * times) for seed in range(20) for times in (1, 3, 8)]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(*texts)).collect()}
    assert found == {i: i - i % 3 for i in range(len(texts))}


def test_different_texts_without_ids_or_with_equal_ids_all_stay(documents):
    texts = [prose(seed) for seed in range(6)]
    kept = near_duplicates.one_of_each(documents(*texts, texts[0], ids=[None, None, 5, 5, 7, 8, 9]))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_reordered_benchmark_passages_are_found(spark, documents):
    item, other = prose(1, 40).split(), prose(2, 40)
    docs = documents(*ODD, " ".join([*item[20:], "between", *item[:20]]).upper(), prose(3, 500) + " " + other, " ".join(item[:15]))
    bench = spark.createDataFrame([(7, " ".join(item)), (8, other), (9, "one"), (10, None), (11, "")], "item_id long, text string")
    found = contamination.find_leaks(docs, bench).orderBy("doc_id").collect()
    assert [(r.doc_id - len(ODD), r.item_id, r.coverage, len(r.tiles)) for r in found] == [(0, 7, 1.0, 2), (1, 8, 1.0, 1)]
    assert contamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_repeated_runs_equal_brute_force(documents):
    draw = random.Random(5)
    lines = ["a", "b c", "", "d e f g", "one two three four five six", "x y z"]
    texts = ["\n".join(draw.choices(lines, k=draw.randrange(1, 9))) for _ in range(40)] + [None, ""]
    split = [t.split("\n") if t else [] for t in texts]
    seen, gone = set(), defaultdict(set)
    for doc, content in enumerate(split):
        for start in range(len(content)):
            for stop in range(start + 1, len(content) + 1):
                run = tuple(content[start:stop])
                if sum(len(line.split()) for line in run) >= 8 and run[0] and run[-1]:
                    if run in seen:
                        gone[doc] |= set(range(start, stop))
                    seen.add(run)
    got = repeated_lines.without_repeated_lines(documents(*texts)).collect()
    assert {r.doc_id: set(r._lines_removed) for r in got if r._lines_removed} == gone and len(got) == len(texts)
    for row in got:
        rest = [line for i, line in enumerate(split[row.doc_id]) if i not in gone[row.doc_id]]
        assert (row.text or "") == "\n".join(rest)


def test_token_files_round_trip(spark, documents, tmp_path):
    path, texts = vocabulary(VOCABULARIES[1]), [*ODD, *(prose(i % 7, 400) for i in range(30))]
    grammar.write_tokens(documents(*texts), path, 2, str(tmp_path / "tokens"))
    encode, start = Subwords.load(path).encoder(), 0
    for row in grammar.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        assert row.ids == encode(texts[row.doc_id] or "") + b"\2\0\0\0" and row.start == start
        start += row.n_tokens
    shard = spark.read.parquet(str(tmp_path / "tokens")).where(F.array_contains("doc_ids", 20)).first().asDict()
    number = shard["doc_ids"].index(20)
    assert grammar.decode_document(shard, number).astype("<u4").tobytes() == encode(texts[20]) + b"\2\0\0\0"


def test_backoff_model_equals_brute_force(spark, documents, tmp_path, monkeypatch):
    texts = [*ODD, *(prose(i, 80, 40) for i in range(20)), "W1 w2 never w3 w1 w1", "w1 w2"]
    learn = [i % 4 != 1 and i < len(texts) - 2 for i in range(len(texts))]
    tokens = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    known = [t for t, learned in zip(tokens, learn) if learned]
    words, pairs = Counter(w for t in known for w in t), Counter(p for t in known for p in zip(t, t[1:]))
    left = []
    for counts in (words, pairs):
        met = Counter(counts.values())
        discounts = backoff_model.Discounts.of([met[r] for r in range(1, 7)])
        left.append(dict(zip(counts, discounts.left(np.array(list(counts.values()))))))
    total, once = sum(words.values()), sum(n == 1 for n in words.values())
    unseen = (total - sum(left[0].values())) / total / max(once, 1)
    single = {w: n / total for w, n in left[0].items()}
    assert math.isclose(sum(single.values()) + unseen * max(once, 1), 1)

    def after(context):
        """Probabilities of the words seen after `context`, and the weight of all others."""
        seen = {w: n / (words[context] + backoff_model.SPARE) for (c, w), n in left[1].items() if c == context}
        return seen, (1 - sum(seen.values())) / (1 - sum(single[w] for w in seen))

    docs = documents(*texts).repartition(3).withColumn("learn", F.array(*map(F.lit, learn))[F.col("doc_id").cast("int")])
    monkeypatch.setattr(backoff_model, "PART_TOKENS", 500)
    rows = backoff_model.learn_and_score(spark, docs, str(tmp_path / "model")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        text = tokens[row.doc_id]
        want = math.log10(single.get(text[0], unseen))
        for context, word in zip(text, text[1:]):
            seen, weight = after(context) if words[context] else ({}, 1.0)
            want += math.log10(seen.get(word) or weight * single.get(word, unseen))
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(w in words for w in text), total)
        assert math.isclose(row.score, want, rel_tol=1e-5) and math.isclose(row.base_score, base, rel_tol=1e-9)
    nothing = backoff_model.learn_and_score(spark, docs.limit(0), str(tmp_path / "empty"))
    assert nothing.count() == 0


def test_lexicon_sees_through_disguises_and_spares_phrases():
    lexicon = toxicity.Lexicon({"trash ": 5.0, "moron ": 5.0}, slope=1.0)
    found = lexicon.densities(["you m0r0n!", "a trаsh", "the trash can", "fine", "", None])  # the second has a Cyrillic letter
    assert (found > 0).tolist() == [True, True, False, False, False, False]


@pytest.mark.parametrize("job, label", [(jobs.document_toxicity, "toxic"), (jobs.document_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, data_dir, job, label):
    tables = str(data_dir / "sf0.1")
    known = job(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.95


def test_dictionaries_learn_from_all_parts_of_long_texts():
    def told(kind, seed, words):
        return prose(seed, words, 300).replace("w", kind)

    labels = [n // 2 % 2 for n in range(160)]
    texts = [prose(n, 2500) + " " + told("good" if label else "bad", n, 4000) for n, label in enumerate(labels)]
    classifier = compression.train(texts, labels)
    assert min(classifier.scores(told("good", n, 200) for n in range(900, 920))) > 0.5
    assert max(classifier.scores(told("bad", n, 200) for n in range(900, 920))) < 0.5


def test_pipeline_stages_take_odd_documents(spark, documents, data_dir):
    docs = documents(*ODD, *(prose(i, 80) for i in range(5)), prose(1, 80))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(data_dir / "sf0.01"))
        assert name == "packing" or kept.columns == docs.columns
        docs = kept.checkpoint()
        assert {r.doc_id for r in docs.select("doc_id").collect()} >= set(range(len(ODD), len(ODD) + 5)), name
