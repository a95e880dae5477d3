"""Totals over the subtrees of a prefix forest, by centroid decomposition.

A component's centroid is the deepest node with half of the component's weight or more in its subtree.
Removing it leaves components of at most half the weight: the subtrees of its children, and what is above.
Its own total is the sum of its value and the totals of the components below it. That total also belongs
to every node on the path from the centroid to the component's top, where it is added. So a deep or
lopsided forest takes as many rounds as a flat one: the logarithm of its weight.

Components with too many nodes for one task are split by joins over the whole cluster. What is left is
shared out by component, and the same rounds go on inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.stored import Scratch

#: Nodes of a component that a task takes on at a time.
TASK_NODES = 20_000


def _tops(up: np.ndarray) -> np.ndarray:
    """The topmost node above each node."""
    top = np.where(up < 0, np.arange(len(up)), up)
    while not np.array_equal(further := top[top], top):
        top = further
    return top


def totals_in_memory(up: np.ndarray, depth: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree totals of each column of `values`. `up` is each node's parent, or -1; `size` is the weight
    of its subtree, to which every node adds some."""
    up, size, totals, added = up.copy(), size.copy(), np.zeros_like(values), np.zeros_like(values)
    alive = np.argsort(depth, kind="stable")
    while len(alive):
        top = _tops(up)
        heavy = alive[2 * size[alive] >= size[top[alive]]]
        center = np.full(len(up), -1)
        center[top[heavy]] = heavy  # those of a component form a path, and its deepest node comes last
        centers = center[center >= 0]
        cut = np.flatnonzero((up >= 0) & np.isin(up, centers))
        above_cut = up[cut]
        up[cut] = -1
        component = np.zeros_like(values)
        np.add.at(component, _tops(up)[alive], values[alive])
        found = np.zeros_like(values)
        found[centers] = values[centers]
        np.add.at(found, above_cut, component[cut])
        totals[centers] = found[centers] + added[centers]
        source, node = centers, up[centers]
        while len(node := node[(inside := node >= 0)]):  # all centroids' paths, one step up at a time
            source = source[inside]
            added[node] += found[source]
            size[node] -= size[source]
            node = up[node]
        up[centers] = -1
        alive = alive[~np.isin(alive, centers)]
    return totals


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about `rows` rows or more that end where a group of the sorted `column` ends."""
    held, count = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if count >= rows:
            last = held[-1].column(column)[-1]
            same = pc.equal(batch.column(column), last)
            end = same.index(pa.scalar(False)).as_py() if pc.any(pc.invert(same)).as_py() else batch.num_rows
            held.append(batch.slice(0, end))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, count, batch = [], 0, batch.slice(end)
            else:
                continue
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: Sequence[str], task_nodes: int = TASK_NODES) -> DataFrame:
    """`node` and the totals of the bigint columns `values` over its subtree, itself included.

    `nodes` has one row per node: node, parent (null at a top), depth, size (a weight that every node of
    the subtree adds to) and `path`, the id of some path from a top through the node. `paths` has the
    nodes of those paths as path, depth, node, parent.
    """
    state = nodes.select("node", "parent", "depth", "size", "path", *values, *[F.lit(0).cast("long").alias(f"_{v}") for v in values])
    state = state.withColumn("component", F.lit(""))
    steps = paths.select(F.col("path").alias("_path"), F.col("depth").alias("_depth"), F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    finished, small, scratch = [], [], Scratch(nodes, "centroids")
    while True:
        parts = state.groupBy("component").agg(F.count("*").alias("nodes"), F.max("size").alias("whole"))
        large = scratch.store(parts.where(F.col("nodes") > task_nodes).drop("nodes"))
        small.append(state.join(large, "component", "left_anti"))
        if large.isEmpty():
            break
        held = state.join(large, "component")
        place = F.struct("node", "depth", "path", "size")
        centers = held.where("2 * size >= whole").groupBy("component").agg(F.max_by(place, "depth").alias("center"))
        # Below the centroid stand the nodes whose own path runs through it, and above it those of its path.
        under = F.col("depth") > F.col("center.depth")
        looked = held.drop("whole").join(centers, "component").withColumns(
            {"_path": F.when(under, F.col("path")).otherwise(F.col("center.path")),
             "_depth": F.when(under, F.col("center.depth") + 1).otherwise(F.col("depth"))}
        )
        looked = looked.join(steps, ["_path", "_depth"]).withColumns(
            {"below": under & F.col("_parent").eqNullSafe(F.col("center.node")), "is_center": F.col("node") == F.col("center.node"),
             "above": (F.col("depth") < F.col("center.depth")) & (F.col("node") == F.col("_node"))}
        )
        looked = scratch.store(looked)
        sums = looked.where("below or is_center").groupBy("component").agg(*[F.sum(v).alias(f"found_{v}") for v in values])
        looked = looked.join(sums, "component")
        finished.append(looked.where("is_center").select("node", *[(F.col(f"found_{v}") + F.col(f"_{v}")).alias(v) for v in values]))
        added = [(F.col(f"_{v}") + F.when(F.col("above"), F.col(f"found_{v}")).otherwise(0)).alias(f"_{v}") for v in values]
        size = (F.col("size") - F.when(F.col("above"), F.col("center.size")).otherwise(0)).alias("size")
        component = F.when(F.col("below"), F.col("_node")).otherwise(F.col("component")).alias("component")
        state = scratch.store(looked.where("not is_center").select("node", "parent", "depth", size, "path", *values, *added, component))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "component", task_nodes):
            node, component = (table.column(c).combine_chunks() for c in ("node", "component"))
            up = np.asarray(pc.index_in(table.column("parent").combine_chunks(), node).fill_null(-1), np.int64)
            group = np.asarray(component.dictionary_encode().indices)
            up = np.where(group[up] == group, up, -1)  # a top's parent belongs to another component, if to any
            own, more = (np.column_stack([np.asarray(table.column(p + v)) for v in values]) for p in ("", "_"))
            totals = totals_in_memory(up, np.asarray(table.column("depth")), np.asarray(table.column("size")), own) + more
            yield pa.record_batch([node, *map(pa.array, np.ascontiguousarray(totals.T))], names=["node", *values])

    rest = small[0]
    for more in small[1:]:
        rest = rest.union(more)
    schema = "node string, " + ", ".join(f"{v} long" for v in values)
    totals = rest.repartition("component").sortWithinPartitions("component").mapInArrow(finish, schema)
    for more in finished:
        totals = totals.union(more)
    return scratch.keep_only(totals)
