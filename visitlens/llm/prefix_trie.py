"""A trie of conversations that begin alike, with what sharing their openings saves.

A node is a distinct sequence of first turns. Turns are named by two 64-bit hashes of role, text and place,
and a node by the exclusive or of its turns' hashes, which is a running total over a sorted table. So no
conversation and no group of like ones is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.ordered import in_order
from visitlens.llm.tree_totals import TASK_NODES, subtree_totals

#: Width of the ranges of conversation ids that are joined into one text at a time.
IDS_AT_A_TIME = 4096


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, `place` (from 0), two hashes of role and text, and the text's UTF-8 bytes.

    Turns stand in the order of `turn`, null first; repeated turn numbers are ordered by role and a hash of
    the text. A null role or text is empty, and rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"),
    )
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("a"), F.asc("b")]
    return in_order(turns, F.col("conv_id"), order).select("conv_id", "place", "a", "b", "bytes")


def with_shared_openings(turns: DataFrame, family: Column, shared: Column, most: int) -> DataFrame:
    """Give conversations the openings of others: conversation c gets the first `shared` turns of
    conversation `family` (fewer if it is shorter, none if it is absent), then its own turns after as many.

    `family` and `shared`, at most `most`, are expressions over conv_id. Returns conv_id, `place`, a, b,
    bytes as `numbered_turns` does, and `length`, the number of the conversation's turns. A conversation
    that is left without turns has one row with a null place.
    """
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("own"))
    donors = lengths.select(F.col("conv_id").alias("family"), F.col("own").alias("known"))
    plan = lengths.select("conv_id", "own", family.alias("family"), shared.cast("long").alias("shared")).join(donors, "family", "left")
    opening = F.least("shared", F.coalesce("known", F.lit(0)))
    plan = plan.withColumn("opening", opening).withColumn("length", F.col("opening") + F.greatest(F.col("own") - F.col("shared"), F.lit(0)))
    plan = plan.select("conv_id", "family", "shared", "opening", "length").checkpoint()

    given = turns.where(F.col("place") < most).withColumnRenamed("conv_id", "family")
    heads = plan.join(given, "family").where("place < shared").select("conv_id", "place", "a", "b", "bytes", "length")
    kept = turns.join(plan, "conv_id").where("place >= shared")
    tails = kept.select("conv_id", (F.col("place") - F.col("shared") + F.col("opening")).alias("place"), "a", "b", "bytes", "length")
    none = F.lit(None).cast("long")
    bare = plan.where("length = 0").select("conv_id", none.alias("place"), none.alias("a"), none.alias("b"), none.alias("bytes"), "length")
    return heads.union(tails).union(bare)


def _name(a: Column, b: Column) -> Column:
    return F.concat_ws("-", F.hex(a), F.hex(b))


def _digest_of_members(ends: DataFrame) -> DataFrame:
    """`node` and the SHA-256 of the comma-joined ids `conv_id` that end there, in ascending order.

    Ids are joined in ranges first, so a task holds one range of a node at a time, however many end there.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_A_TIME).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    placed = ranges.repartition("node").sortWithinPartitions("node", "range")
    return placed.select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    `turns` has conv_id, place (from 0 without gaps, or null for a conversation without turns), a, b, bytes
    and length. Returns node and parent_node (names), conv_id (its smallest member), depth (turns),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens
    (bytes of turns that members have in common with an earlier one, over its subtree) and ends_sha256.
    No turns give no rows.
    """
    placed = [F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b")]
    steps = turns.where("place is not null").select("conv_id", (F.col("place") + 1).alias("depth"), *placed, "bytes", "length")
    zero = F.lit(0).cast("long")
    tops = turns.where("place is null or place = 0").select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("bytes"), "length")
    rows = steps.union(tops).withColumns({"last_a": F.col("a"), "last_b": F.col("b")})
    chained = in_order(rows, F.col("conv_id"), [F.asc("depth")], xors=["a", "b"])
    above = _name(F.col("a").bitwiseXOR(F.col("last_a")), F.col("b").bitwiseXOR(F.col("last_b")))
    paths = chained.select(
        F.col("conv_id").alias("path"), "depth", _name(F.col("a"), F.col("b")).alias("node"),
        F.when(F.col("depth") > 0, above).alias("parent"), "bytes", "length",
    ).checkpoint()

    nodes = paths.groupBy("node").agg(
        F.min("path").alias("path"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.min("bytes").alias("bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("size"),
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}
    ).checkpoint()
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], task_nodes)
    ends = _digest_of_members(paths.where("depth = length").select("node", F.col("path").alias("conv_id")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("path").alias("parent_conv_id"))
    whole = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return whole.select(
        "node", F.col("parent").alias("parent_node"), F.col("path").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
