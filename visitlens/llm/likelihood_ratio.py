"""Quality rules for documents: plain counts, and how much a text reads like trusted text.

Words and pairs of adjacent words are hashed into a fixed number of buckets. Two multinomials over the
buckets are estimated, one from trusted documents and one from all documents. A text's score is its
log-likelihood ratio under the two, divided by its number of hashed terms. One threshold decides for
every document, so a rerun over the same tables decides alike.

Everything is a DataFrame expression. The statistics take one pass that adds up within tasks before it
exchanges at most one row per bucket and task; scoring takes another that exchanges nothing.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
#: The mean log-likelihood ratio per term from which a text is kept.
LEAST_RATIO = -0.06
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 50, 50, 3

#: Up to so many ids of trusted documents (16 MB) go to every executor; beyond that, texts and ids are shuffled.
BROADCAST_IDS = 2_000_000
#: Texts that a Bloom filter of the trusted ids rules out are then left out before the shuffle, not after it.
#: By default, Spark does that only from 10 GB of text on, and for up to 10 MB of ids.
TRIMMED_JOINS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
}

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda word: word != "")


def _bound(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, also where `use` refers to it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _terms(hashes: Column) -> Column:
    """The buckets of all words and of all pairs of adjacent words."""
    words = F.transform(hashes, lambda word: F.pmod(word, F.lit(BUCKETS)).cast("int"))
    pair = lambda word, at: F.pmod(F.xxhash64(word, F.get(hashes, at + 1)), F.lit(BUCKETS)).cast("int")
    return F.concat(words, F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), pair))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in reading order."""

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, at: w["hash"].eqNullSafe(F.get(ordered, at - 1)["hash"]) | w["hash"].eqNullSafe(F.get(ordered, at + 1)["hash"]),
        )
        places = F.array_sort(F.transform(twice, lambda w: w["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        step = lambda a, at: F.struct(
            (a["words"] + F.least(F.lit(WINDOW), at + WINDOW - a["end"])).alias("words"), (at + WINDOW).alias("end")
        )
        return F.aggregate(places, start, step)["words"]

    ordered = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_bound(ordered, covered))


def _with_hashes(documents: DataFrame, *columns: Column | str) -> DataFrame:
    words = documents.select(*columns, "text", words_of(F.col("text")).alias("_words"))
    return words.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))


def _bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    terms = _with_hashes(texts).select(F.explode(_terms(F.col("_hashes"))).alias("bucket"))
    return terms.groupBy("bucket").agg(F.count("*").alias(name))


def bucket_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log of its share in trusted text over its share in all text.

    `trusted` lists doc_id of the trusted documents. Shares are smoothed by one term a bucket. Without
    any trusted text all ratios are 0, which leaves the decision to the plain counts.
    """
    for name, limit in TRIMMED_JOINS.items():
        documents.sparkSession.conf.set(name, limit)
    texts, ids = documents.select("doc_id", "text"), trusted.select("doc_id")
    known = texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    both = _bucket_counts(texts, "all").join(_bucket_counts(known, "trusted"), "bucket", "left")
    counts = both.select("bucket", "all", F.coalesce("trusted", F.lit(0)).alias("trusted")).collect()  # at most one row per bucket
    total, known = sum(row["all"] for row in counts), sum(row["trusted"] for row in counts)
    ratios = [0.0] * BUCKETS
    if known:
        unseen = math.log((total + BUCKETS) / (known + BUCKETS))
        for row in counts:
            ratios[row["bucket"]] = math.log((row["trusted"] + 1) / (row["all"] + 1)) + unseen
    return ratios


def judge(documents: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per document with its counts, score and verdict.

    word_chars counts the code points in words, n_symbols the characters that markup and junk are rich
    in, n_dup_lines the lines with a word that equal an earlier line, and n_repeat_words the words in
    three-word windows that the text holds twice or more. A text with fewer than 50 words, or with more
    than half of them repeated, fails whatever its score. Null and empty texts have no words and fail.
    """
    ratio = F.from_json(F.lit(json.dumps([round(r, 5) for r in ratios])), "array<double>")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.col("_hashes")
    window = lambda word, at: F.xxhash64(word, F.get(hashes, at + 1), F.get(hashes, at + 2))
    counted = _with_hashes(documents, "doc_id").select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))), window).alias("_windows"),
        _terms(hashes).alias("_terms"),
    )
    found = F.aggregate("_terms", F.lit(0.0), lambda total, bucket: total + F.get(ratio, bucket))
    scored = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        _bound(F.col("_windows"), _repeated_words).cast("long").alias("n_repeat_words"),
        (found / F.greatest(F.size("_terms"), F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_ratio))
