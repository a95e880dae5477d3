"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters of other scripts and digits in place of letters
still match. One Aho-Corasick automaton finds all entries of the lexicon in a single pass over the
text. Matches inside an exception phrase don't count. The weights found are set against the
text's length, and a logistic curve turns that into a score from 0 to 1.

The lexicon is learned from labelled documents: words, and openings of words, that are far more
common in toxic documents than in others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from visitlens.llm.arrow import give_memory_back

#: Letters that look like the Latin letter given last.
LOOK_ALIKES = {
    "аα@4": "a", "вβ8": "b", "сς¢": "c", "ԁ": "d", "еεєё3€": "e", "ɡ": "g", "һн": "h", "іιїı1": "i",
    "јϳ": "j", "кκ": "k", "ӏ": "l", "мμ": "m", "пη": "n", "оοσ0ө": "o", "рρ": "p", "ԛ": "q", "г": "r",
    "ѕ5$": "s", "тτ7": "t", "υцս": "u", "νѵ": "v", "ѡω": "w", "хχ": "x", "уγ": "y", "ᴢ": "z",
}
#: Harmless phrases that hold words which are insults elsewhere.
HARMLESS = ("trash can", "trash bin", "trash bag", "class clown", "clown fish", "pathetic fallacy")
#: Fewest and most letters of a word's opening that can be an entry of its own.
OPENING = range(4, 9)

_FOLD = {ord(seen): latin for group, latin in LOOK_ALIKES.items() for seen in group}
_FOLD |= {ord(mark): " " for mark in "\t\n\v\f\r.,;:?\"'`()[]{}<>/\\*#%&=~^_-!|+"}


def fold(text: str) -> str:
    """Lower-case text with look-alikes and digit substitutions undone and marks as spaces."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries. An entry that ends in a space is a whole word, others open a word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = HARMLESS
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            phrase = f" {' '.join(fold(phrase).split())} "
            found.add_word(phrase, (len(phrase), 0.0))
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        if len(found):
            found.make_automaton()
        return found

    def densities(self, texts: Iterable[str | None]) -> np.ndarray:
        """Weight found for each square root of 100 letters: long texts need more matches than
        short ones, but not in proportion."""
        found = self.automaton()
        return np.array([_weigh(found, text) / math.sqrt(1 + len(text or "") / 100) for text in texts])

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """From 0 to 1. A null or empty text has nothing in it, and the score of such texts."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(self.densities(texts)) + self.offset, -30, 30)))


def _weigh(found, text: str | None) -> float:
    if not text or not len(found):
        return 0.0
    total, word, best, harmless = 0.0, -1, 0.0, []
    matches = [(end - length + 1, end, weight) for end, (length, weight) in found.iter(fold(text))]
    if not matches:
        return 0.0
    for start, end, weight in matches:
        if weight == 0.0:
            harmless.append((start, end))
    for start, end, weight in sorted(matches):
        if weight and not any(a <= start and end <= b for a, b in harmless):
            if start != word:  # of the entries that begin at one word, the heaviest counts
                total, word, best = total + best, start, 0.0
            best = max(best, weight)
    return total + best


def learn_lexicon(
    labelled: DataFrame, label: str = "toxic", least_share: float = 0.01, least_weight: float = 3.0, most_entries: int = 20_000
) -> Lexicon:
    """Learn entries and their weights from `text` and a 0/1 label.

    An entry's weight is the logarithm of how many times likelier it is in a toxic document. Entries
    in fewer than 5 toxic documents, or `least_share` of them, are left out: a few copies of one text
    don't make its words insults. Only the at most `most_entries` commonest reach the driver. Null
    labels are ignored; without labels of both kinds the lexicon is empty.
    """
    texts = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("y"), "text")
    totals = {row["y"]: row["n"] for row in texts.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    smallest, largest = OPENING.start, OPENING.stop

    @F.pandas_udf("array<string>")
    def candidates(column: pd.Series) -> pd.Series:
        def entries(text: str | None) -> list[str]:
            words = {word for word in fold(text or "").split() if len(word) > 2 and word.isalpha()}
            return [*{w[:n] for w in words for n in range(smallest, min(largest, len(w)))}, *(f"{w} " for w in words)]

        return pd.Series([entries(text) for text in column])

    weight = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("seen") - F.col("bad") + 0.5) / clean)
    found = (
        texts.select("y", F.explode(candidates("text")).alias("entry"))
        .groupBy("entry")
        .agg(F.sum("y").alias("bad"), F.count("*").alias("seen"))
        .where(F.col("bad") >= max(5, int(least_share * toxic)))
        .select("entry", "bad", weight.alias("weight"))
        .where(F.col("weight") >= least_weight)
        .orderBy(F.desc("bad"), "entry")
        .limit(most_entries)
        .collect()
    )
    return Lexicon(_most_telling({row["entry"]: (row["bad"], row["weight"]) for row in found}))


def _most_telling(entries: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Drop openings that owe most of their documents to one longer entry, then what an opening
    that is left covers."""
    longer: dict[str, int] = {}
    for entry, (count, _) in entries.items():
        longer[entry[:-1]] = max(longer.get(entry[:-1], 0), count)
    kept = {e: w for e, (count, w) in entries.items() if e.endswith(" ") or longer.get(e, 0) < 0.8 * count}
    return {e: w for e, w in kept.items() if not any(e[:n] in kept for n in range(OPENING.start, len(e)))}


def calibrate(lexicon: Lexicon, texts: list[str | None], labels: list[int]) -> Lexicon:
    """Fit the logistic curve to labelled texts by Newton's method, with a light ridge."""
    from visitlens.llm.calibration import fit_logistic

    slope, offset = fit_logistic(np.log1p(lexicon.densities(texts)), np.array(labels, float))
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, offset)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """The score of each text as a double column, never null."""

    @F.pandas_udf(DoubleType())
    def score(column: pd.Series) -> pd.Series:
        scores = pd.Series(lexicon.scores(column))
        give_memory_back()
        return scores

    return score(text)
