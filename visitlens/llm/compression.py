"""Text quality by compression: good and bad labelled text each give a Zstandard dictionary.

A text that compresses better with the dictionary of good text is likelier to be good. The
difference of the two compressed sizes, relative to the text's length, goes through a fitted
logistic curve. Texts are compressed in blocks, so every part of a long text counts alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from visitlens.llm.calibration import fit_logistic

BLOCK_BYTES = 2048
#: Blocks of each labelled text that a dictionary learns from.
SAMPLE_BLOCKS = 4
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Evens out the difference for texts of a few words.
SHORT_TEXT_BYTES = 64
#: Differences well beyond this say no more about a text than this does.
CLEAR_DIFFERENCE = 0.05


def _blocks(text: str | None) -> Iterator[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return (data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES))


def _sample_blocks(text: str | None) -> list[bytes]:
    """One block from each quarter of the text, at a place drawn by its content; all blocks of a short
    text. So no long text fills a dictionary by itself, and every part of it can count."""
    blocks = list(_blocks(text))
    if len(blocks) <= SAMPLE_BLOCKS:
        return blocks
    draw = zlib.crc32(b"".join(blocks))
    edges = [len(blocks) * part // SAMPLE_BLOCKS for part in range(SAMPLE_BLOCKS + 1)]
    return [blocks[a + draw % (b - a)] for a, b in zip(edges, edges[1:])]


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the curve that turns the difference in size into a probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: Iterable[str | None]) -> np.ndarray:
        """Bytes saved by the good dictionary over the bad one per byte of text, on a scale that
        levels off towards -1 and 1; 0 for no text."""
        import zstandard

        def compressor(data: bytes):
            content = zstandard.ZstdCompressionDict(data)
            content.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_checksum=False, write_content_size=False).compress

        good, bad = compressor(self.good), compressor(self.bad)
        found = []
        for text in texts:
            saved = size = 0
            for block in _blocks(text):
                saved += len(bad(block)) - len(good(block))
                size += len(block)
            found.append(saved / (size + SHORT_TEXT_BYTES))
        return np.tanh(np.array(found, float) / CLEAR_DIFFERENCE)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is good, from 0 to 1."""
        if not self.good:
            return np.array([0.5 for _ in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def train(texts: list[str | None], labels: list[int]) -> CompressionClassifier:
    """Build the dictionaries from half of the labelled texts and fit the curve on the others.

    With too little text of either kind for a dictionary, every score is one half.
    """
    import zstandard

    def dictionary(kind: int) -> bytes:
        samples = [block for text, label in zip(texts[::2], labels[::2]) if label == kind for block in _sample_blocks(text)]
        size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            return b""

    good, bad = dictionary(1), dictionary(0)
    if not good or not bad:
        return CompressionClassifier(b"", b"")
    raw = CompressionClassifier(good, bad)
    slope, offset = fit_logistic(raw.differences(texts[1::2]), np.array(labels[1::2], float))
    return CompressionClassifier(good, bad, slope, offset)


def quality_score(text: Column, classifier: CompressionClassifier) -> Column:
    """The score of each whole text as a double column, never null."""

    @F.pandas_udf(DoubleType())
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(classifier.scores(column))

    return score(text)
