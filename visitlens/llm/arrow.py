"""Helpers for operators that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES, SLICE_ROWS = 8 << 20, 8192
#: What Spark hands to Python at a time. Its own default of 10,000 rows makes buffers of whole texts, in the
#: executor and in each worker, that take more memory than the work itself.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same rows; from here on their session keeps to `BATCH_LIMITS`."""
    for name, limit in BATCH_LIMITS.items():
        documents.sparkSession.conf.set(name, limit)
    return documents


def give_memory_back() -> None:
    """Return what this worker has freed to the system. Spark keeps workers for later tasks, and what one
    holds without need is missing in the others and in the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Deal the rows of all batches into new ones of at most `rows` rows and about `size` bytes of text, or
    one longer text: a task's memory then follows its longest text, and its results don't depend on how
    many rows Spark puts into a batch."""
    held, held_bytes, held_rows = [], 0, 0
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column("text")).fill_null(0), dtype=np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = int(ends[start] - sizes[start])
            fits = int(np.searchsorted(ends, before + size - held_bytes, "right")) - start
            count = min(fits, rows - held_rows)
            if count > 0 or not held:
                count = max(count, 1)
                held.append(batch.slice(start, count))
                held_bytes, held_rows, start = held_bytes + int(ends[start + count - 1]) - before, held_rows + count, start + count
            if start < batch.num_rows:  # the next row doesn't fit
                yield pa.concat_batches(held)
                held, held_bytes, held_rows = [], 0, 0
    if held:
        yield pa.concat_batches(held)
    del held
    give_memory_back()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets of each text in it; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def ragged_arange(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of `counts`, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
