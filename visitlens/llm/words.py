"""Vectorised 64-bit hashes of the words of many texts.

A word's hash is a polynomial over its bytes (a Karp-Rabin fingerprint modulo 2^64), so equal
words have equal hashes in every task. Shingle hashes combine those of adjacent words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from visitlens.llm.arrow import text_bytes

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly over all 64 bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each byte has in a hash."""

    values: np.ndarray

    @staticmethod
    def of(separators: bytes, fold_case: bool) -> Alphabet:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        values[np.frombuffer(separators, np.uint8)] = 0
        return Alphabet(values)


WHITE_SPACE = b" \t\n\v\f\r"
#: Words are what white space separates.
PLAIN_WORDS = Alphabet.of(WHITE_SPACE, fold_case=False)
#: Case and ASCII punctuation don't matter: any byte below 128 but a letter or digit separates.
LOOSE_WORDS = Alphabet.of(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def hash_words(texts: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and each text's offsets into them. Texts that are
    null, empty or all separators have no words."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = alphabet.values[data] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]  # a text's first word starts there, whatever stands before it
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    # Blocks of whole words bound the memory for the powers.
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK)))
    ends = np.append(starts, len(data))
    longest = int(max((ends[b] - ends[a] for a, b in zip(cuts, cuts[1:])), default=0))
    powers, inverses = _powers(_BASE, longest), _powers(_INVERSE, longest)
    for a, b in zip(cuts, cuts[1:]):
        low = ends[a]
        terms = alphabet.values[data[low : ends[b]]] * powers[: ends[b] - low]
        at = starts[a:b] - low
        hashes[a:b] = np.add.reduceat(terms, at) * inverses[at]
    return mix(hashes), np.searchsorted(starts, bounds)


def hash_shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` adjacent words of each text, and the offsets of each text. A
    text with fewer words, but at least one, has a single shingle of all of them."""
    counts = np.diff(offsets)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(kept)))
    at = np.repeat(offsets[:-1] - ends[:-1], kept) + np.arange(ends[-1])
    last = np.repeat(offsets[1:], kept)
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        position = at + step
        known = position < last
        word = np.where(known, words[np.minimum(position, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else total
        total = total * np.uint64(_BASE) + word
    return mix(total), ends
