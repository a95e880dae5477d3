"""Token ids of whole texts by the tokenizers library, with each distinct word encoded once.

Byte-pair encoding never merges across the boundary of a word, so a text's ids are those of its
words in a row. A worker keeps the ids of the words it has met, which spares the library most of
the work. `encode` gives exactly what the library gives for the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from struct import pack

import numpy as np

#: Words that a worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 400_000
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class _MixedSpacing(Exception):
    """A text in which white space is more than single spaces and line ends between words."""


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself where it is
    printable in Latin-1, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


class _Memo(dict):
    """Ids (as little-endian 32-bit bytes) by word; a word that is missing is encoded.

    With `spaced`, a word stands for itself with the space before it, unless it begins with a line
    end, which then takes the place of the space.
    """

    def __init__(self, tokenizer, spaced: bool) -> None:
        super().__init__()
        self.tokenizer, self.spaced = tokenizer, spaced
        self.line = self.whole("\n")
        self.marks = {mark: self.whole(mark) for mark in ".,"}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of letters only, which every supported vocabulary keeps together."""
        text = word if self.spaced else word.lower()
        shown = text if text.isascii() else text.encode().decode("latin-1").translate(_LETTERS)
        ids = [token.id for token in self.tokenizer.model.tokenize(_LETTERS[32] + shown if self.spaced else shown)]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if self.spaced and (word in ("", "\n") or word[-1].isspace() or word[0] == "\n" and word[1].isspace()):
            raise _MixedSpacing
        letters = word[:-1] if word[-1:] in self.marks else word
        if letters.isalpha() and max(letters) < "\u0130":  # composed letters with a simple lower case
            ids = self._letters(word) if letters == word else self[letters] + self.marks[word[-1]]
        else:
            ids = self.whole(" " + word if self.spaced and word[0] != "\n" else word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class Subwords:
    """A tokenizers vocabulary, read once where the job is planned and sent to the tasks."""

    definition: str

    @staticmethod
    def load(path: str) -> Subwords:
        return Subwords(Path(path).read_text(encoding="utf-8"))

    def encoder(self) -> Callable[[str], bytes]:
        """A function from a text to its ids as little-endian unsigned 32-bit integers. Strings of
        special tokens inside a text are ordinary text."""
        key = hash(self.definition)
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = _build(self.definition)
        return _ENCODERS[key]


#: A worker process serves many tasks; the words that it has met stay useful.
_ENCODERS: dict[int, Callable[[str], bytes]] = {}


def _build(definition: str) -> Callable[[str], bytes]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Without a normalizer, a byte-level vocabulary keeps a word's leading space with the word.
    spaced = json.loads(definition)["normalizer"] is None
    memo = _Memo(tokenizer, spaced)

    def encode(text: str) -> bytes:
        if not text:
            return b""
        if not spaced:
            return b"".join(map(memo.__getitem__, text.replace("\n", " ").split(" ")))
        try:  # the first word is one that follows a line end, without that line end
            words = ("\n" + text.replace("\n", " \n")).split(" ")
            return b"".join(map(memo.__getitem__, words))[len(memo.line) :]
        except _MixedSpacing:
            first, *words = _SAFE_CUT.split(text)
            if not words:
                return memo.whole(first)
            return memo.whole(first) + b"".join(map(memo.__getitem__, words[:-1])) + memo.whole(" " + words[-1])

    return encode
