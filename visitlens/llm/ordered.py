"""Positions and running totals over a sorted table, without gathering a group in one task.

Spark sorts the rows over all tasks. Each task numbers its own rows; what a group carries from one task
into the next is one row per task, and is added afterwards. A group may so hold any share of the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _scan(batches: Iterator[pa.RecordBatch], xors: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each group that this task sees, and chain its bits with exclusive or."""
    part, row, leading, group, place = TaskContext.get().partitionId(), 0, True, None, 0
    chained = dict.fromkeys(xors, np.int64(0))
    for batch in batches:
        count = batch.num_rows
        if not count:
            continue
        groups = np.asarray(batch.column("_group"))
        new = np.diff(groups, prepend=groups[:1]) != 0
        new[0] = group is not None and groups[0] != group
        starts = np.maximum.accumulate(np.where(new, np.arange(count), -1))
        carried = starts < 0  # rows of the group that the batch before ended with
        places = np.arange(count) - np.where(carried, -place, starts)
        columns = {"_part": np.full(count, part), "_row": row + np.arange(count), "_leading": carried & leading, "_place": places}
        for name in xors:
            values = np.asarray(batch.column(name))
            total = np.bitwise_xor.accumulate(values)
            columns[f"_{name}"] = total ^ np.where(carried, chained[name], (total ^ values)[np.maximum(starts, 0)])
            chained[name] = columns[f"_{name}"][-1]
        leading, group, place, row = leading and bool(carried.all()), groups[-1], int(places[-1]) + 1, row + count
        yield pa.record_batch([*batch.columns, *map(pa.array, columns.values())], names=[*batch.schema.names, *columns])


def in_order(frame: DataFrame, group: Column | None, order: Sequence[Column], xors: Sequence[str] = ()) -> DataFrame:
    """All rows and columns with `place`, a row's number from 0 in its group by `order`. Each column of
    `xors` (bigint, not null) is replaced by the exclusive or of its values up to the row.

    `group` is a bigint or null for one group of all rows. Rows that tie keep one of their possible
    orders, also if a task is repeated, as the result is written to the checkpoint folder.
    """
    named = frame.withColumn("_group", F.lit(0).cast("long") if group is None else group)
    kinds = "_part long, _row long, _leading boolean, _place long" + "".join(f", _{name} long" for name in xors)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in named.schema) + ", " + kinds
    scanned = named.orderBy("_group", *order).mapInArrow(lambda batches: _scan(batches, xors), schema).checkpoint()

    state = F.struct("_group", "_place", *[f"_{name}" for name in xors])
    parts = scanned.groupBy("_part").agg(F.min_by("_group", "_row").alias("first"), F.max_by(state, "_row").alias("last"))
    carries, group_before, carry = [], None, [0] * (1 + len(xors))
    for part, first, last in sorted(parts.collect(), key=lambda row: row["_part"]):  # one row per task
        if first == group_before:
            carries.append((part, *carry))
        ends = [last[1] + 1, *last[2:]]
        if last[0] == first == group_before:  # one group fills the whole part
            ends = [ends[0] + carry[0], *(a ^ b for a, b in zip(ends[1:], carry[1:]))]
        group_before, carry = last[0], ends
    kept = [c for c in frame.columns if c not in xors]
    if not carries:
        return scanned.select(*kept, F.col("_place").alias("place"), *[F.col(f"_{name}").alias(name) for name in xors])
    names = ["_before", *[f"_before_{name}" for name in xors]]
    before = frame.sparkSession.createDataFrame(carries, "_part long, " + ", ".join(f"{n} long" for n in names))
    joined = scanned.join(F.broadcast(before), "_part", "left")
    added = lambda column: F.when(F.col("_leading"), F.coalesce(F.col(column), F.lit(0))).otherwise(F.lit(0))
    chained = [F.col(f"_{name}").bitwiseXOR(added(f"_before_{name}")).alias(name) for name in xors]
    return joined.select(*kept, (F.col("_place") + added("_before")).alias("place"), *chained)
