"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends on its key and the number of shards alone. When shards are appended, a
row stays where it is or moves into a new shard, and only the share that the new shards are due
moves. No ring or assignment table is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

_MULTIPLIER, _SCALE = 2862933555777941757, float(1 << 31)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in 0..shards-1 of each unsigned 64-bit key."""
    state = keys.astype(np.uint64, copy=True)
    shard, leap = np.zeros(len(state), np.int64), np.zeros(len(state))
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = leap[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(_MULTIPLIER) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        leap[moving] = (shard[moving] + 1.0) * (_SCALE / draw)
        moving = moving[leap[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf(IntegerType())
    def assign(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str = "shard", order: tuple[str, ...] = ()) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as a new column `slot`.

    Rows are numbered within (shard, input partition), and each such group starts where the
    counts of those before it end, so no task holds a whole shard. `rows` is written to the
    checkpoint folder first: both passes must see the same partitions.
    """
    placed = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(shard, "_part")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(shard, "_part").orderBy(*(order or (shard,)))
    return (
        placed.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, [shard, "_part"])
        .withColumn("slot", F.col("_start") + F.col("_row"))
        .drop("_part", "_row", "_start")
    )
