"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.stored import Scratch

#: So many links fit one task with ease: they take it under 100 MB.
TASK_LINKS = 1 << 20


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of a graph in memory, ascending, and the smallest node of the component of each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def _in_one_task(links: DataFrame) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((2, 0), np.int64), *(np.stack([np.asarray(batch.column(c)) for c in "ab"]) for batch in batches)]
        yield pa.record_batch([pa.array(x) for x in smallest_linked(*np.concatenate(held, axis=1))], names=["node", "root"])

    return links.coalesce(1).mapInArrow(solve, "node long, root long")


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """The smallest node of the component of each linked node, as columns `node` and `root`.

    `links` has columns `a` and `b` of integers. Each round maps every node to its smallest neighbour and
    contracts the graph, until its links are so few (`task_links`) that one task can finish. Each round is
    written below the checkpoint folder; nothing is gathered on the driver. Nulls are ignored, and an empty
    graph gives no rows.
    """
    rounds, scratch = [], Scratch(links, "components")
    edges = scratch.store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
    while edges.count() > task_links:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        nearest = scratch.store(nearest)
        rounds.append(nearest)
        edges = scratch.store(
            edges.join(nearest.select(F.col("node").alias("a"), F.col("root").alias("from")), "a")
            .join(nearest.select(F.col("node").alias("b"), F.col("root").alias("to")), "b")
            .where(F.col("from") != F.col("to"))
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
            .distinct()
        )
    roots = _in_one_task(edges)
    while rounds:  # a node's root is that of the node it was contracted into
        higher = roots.select(F.col("node").alias("_via"), F.col("root").alias("_root"))
        lower = rounds.pop().withColumnRenamed("root", "_via")
        roots = lower.join(higher, "_via", "left").select("node", F.coalesce("_root", "_via").alias("root"))
    return scratch.keep_only(roots)
