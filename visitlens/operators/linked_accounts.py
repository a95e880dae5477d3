"""Accounts that belong together because they act in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """One row per linked node: `node` and `root`, which is the same node for all that are connected.

    `links` has the columns `a` and `b`. Each round moves every node to that neighbour which comes first in
    a random order, and keeps the links between the nodes that are left. Each order serves two rounds. The
    first about halves even a chain of ascending ids, the second ends a star, whatever its size. Rounds are written below `folder`, so a
    lost executor repeats one round at most, and no part of the graph is gathered in one place.
    """
    spark = links.sparkSession
    edges = links.select("a", "b").where("a != b")
    rounds: list[DataFrame] = []

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{len(rounds)}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def placed(node: str):
        return F.struct(F.xxhash64(node, F.lit(len(rounds) // 2)).alias("place"), F.col(node).alias("node"))

    while True:
        both = edges.union(edges.select("b", "a"))
        first = F.least(placed("a"), F.col("neighbour"))["node"]
        moves = both.groupBy("a").agg(F.min(placed("b")).alias("neighbour")).select(F.col("a").alias("node"), first.alias("root"))
        moves = stored(moves, "moves")
        left = (
            edges.join(moves.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        edges = stored(left, "links")
        rounds.append(moves)
        if edges.isEmpty():
            break
    roots = rounds.pop()
    while rounds:  # where a node moved to may have moved on in later rounds
        later = roots.select(F.col("node").alias("via"), F.col("root").alias("end"))
        moved = rounds.pop().withColumnRenamed("root", "via").join(later, "via", "left")
        roots = moved.select("node", F.coalesce("end", "via").alias("root"))
    return roots


def linked_accounts(actions: DataFrame, folder: str) -> DataFrame:
    """Each account that shares a session with another, with its group: the smallest account that it is
    linked to, directly or through others. Intermediate tables are written below `folder`.

    Rows without a session or a user are left out. A session links its accounts to its smallest one, so
    a session of many accounts gives as many links as it has accounts, not one per pair.
    """
    pairs = actions.where("session_id is not null and user_id is not null").select("session_id", "user_id").distinct()
    smallest = F.min("user_id").alias("smallest")
    shared = pairs.groupBy("session_id").agg(smallest, F.max("user_id").alias("largest")).where("smallest != largest")
    members = pairs.join(shared, "session_id").groupBy("user_id", "smallest").agg(F.count("*").alias("sessions"))
    members.write.mode("overwrite").parquet(f"{folder}/members")
    members = actions.sparkSession.read.schema(members.schema).parquet(f"{folder}/members")

    roots = connected_components(members.select(F.col("user_id").alias("a"), F.col("smallest").alias("b")), folder)
    groups = roots.groupBy("root").agg(F.min("node").alias("group_id"), F.count("*").alias("group_accounts"))
    counted = members.groupBy(F.col("user_id").alias("node")).agg(F.sum("sessions").alias("shared_sessions"))
    return (
        roots.join(groups, "root")
        .join(counted, "node")
        .select(F.col("node").alias("user_id"), "group_id", "group_accounts", "shared_sessions")
    )
