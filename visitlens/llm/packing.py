"""Packing tokenised documents into sequences of a fixed length by best-fit decreasing.

Documents are tokenised where they are read; only those longer than a sequence are cut. Packing
then moves one small row per piece. Each task packs its share of the pieces, longest first, into
the open sequence with the tightest fitting room, which a segment tree over the remaining
capacities finds in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from visitlens.llm.arrow import slices
from visitlens.llm.subwords import Subwords

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
#: Documents packed by one task. More leave less room unused, but take more memory and time.
DOCUMENTS_PER_TASK = 100_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most `capacity` tokens.

    `tokenizer` is the path of a tokenizers JSON file, and `end_id` is appended to each document.
    A longer document is cut into full pieces; what is left over is its first piece. Returns
    doc_id, piece (from 0), start (the document's tokens before it), length, and the ids as
    little-endian unsigned 32-bit integers. A null text counts as empty: a piece of `end_id`.
    """
    vocabulary = Subwords.load(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches):
            ids, pieces, starts, lengths, data = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = encode(text or "") + end
                count = len(tokens) // 4
                at, stop = 0, count % capacity or capacity
                for piece in range(-(-count // capacity)):
                    ids.append(doc_id)
                    pieces.append(piece)
                    starts.append(at)
                    lengths.append(stop - at)
                    data.append(tokens[4 * at : 4 * stop])
                    at, stop = stop, stop + capacity
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


class OpenSequences:
    """Open sequences by remaining room, in a segment tree whose leaves are the capacities."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = self.leaves + room
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that holds `length`, and that room."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        room = node - self.leaves
        while node:
            self.open[node] -= 1
            node >>= 1
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ties in length keep their order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = OpenSequences(capacity), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        if length < 0 or length > capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {capacity}")
        found = tree.take(length) if length < capacity else None
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[at], offset[at] = found[0], capacity - found[1]
        if found[1] > length:
            tree.add(found[0], found[1] - length)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Place pieces (any columns with `length`) into sequences, adding `sequence_id` and `offset`.

    The pieces are dealt evenly over `tasks` tasks, whatever their keys. Sequence ids are unique,
    not gapless. An empty input gives an empty result; a piece longer than `capacity` raises.
    """
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = [frame for frame in frames if len(frame)]
        if share:
            rows = pd.concat(share, ignore_index=True)
            sequence, offset = best_fit_decreasing(rows["length"].to_numpy(np.int64), capacity)
            yield rows.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 40), offset=offset)

    return pieces.repartition(tasks).mapInPandas(place, schema)


def tasks_for(documents: DataFrame) -> int:
    """How many tasks share the packing: one for every `DOCUMENTS_PER_TASK` documents."""
    return -(-documents.count() // DOCUMENTS_PER_TASK) or 1
