"""Number of SentencePiece tokens in texts, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word, and one pass over the
word's positions carries only the count so far and the last piece. A word has just one
sequence of pieces in which any two neighbours, merged by themselves, would stay as they
are; that is the sequence the library's merging ends with, so a piece is taken where it
stays apart from the one before it.

A word's count is the same everywhere, so each distinct word is counted once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.piece_model import SPACE, PieceModel, read_model

_KEPT_WORDS = 3_000_000


class PieceCounter:
    """Counts the tokens of texts under one model."""

    def __init__(self, model: PieceModel):
        self.scores = model.scores
        self.units_in = regex.compile(model.units).findall
        self.automaton = ahocorasick.Automaton()
        for piece in model.scores:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.units: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.words) > _KEPT_WORDS:
            self.words, self.units = {}, {}
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return sum(map(self._unit, self.units_in(SPACE + text.replace(" ", SPACE))))
        words = text.split(" ")
        known = self.words
        for word in set(words).difference(known):
            known[word] = sum(map(self._unit, self.units_in(SPACE + word)))
        return sum(map(known.__getitem__, words))

    def _unit(self, unit: str) -> int:
        found = self.units.get(unit)
        if found is None:
            # Pieces of white space have equal scores, which the pass over positions cannot order.
            found = sum(map(self._bytes, self._merged(unit))) if SPACE * 2 in unit else self._chain(unit)
            self.units[unit] = found
        return found

    def _bytes(self, piece: str) -> int:
        return 1 if piece in self.scores else len(piece.encode("utf-8", "surrogatepass"))

    def _chain(self, unit: str) -> int:
        """Pieces in the sequence whose neighbours all stay apart."""
        ends: list[list[str]] = [[] for _ in unit]
        for end, piece in self.automaton.iter(unit):
            ends[end].append(piece)
        last, counts = [""], [0]
        for end, char in enumerate(unit):
            for piece in ends[end]:
                before = last[end + 1 - len(piece)]
                if before is not None and self._stay_apart(before, piece):
                    last.append(piece)
                    counts.append(counts[end + 1 - len(piece)] + 1)
                    break
            else:
                # No piece ends here: an unknown character, next to which nothing merges.
                last.append("" if char not in self.scores else None)
                counts.append(counts[end] + self._bytes(char))
        return counts[-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        found = self.apart.get((left, right))
        if found is None:
            found = self.apart[left, right] = self._merged(left + right) == [p for p in (left, right) if p]
        return found

    def _merged(self, text: str) -> list[str]:
        """The text's pieces after merging, best pair first and of equals the leftmost."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            pairs = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in pairs if s is not None), default=None)
            if best is None:
                break
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


def count_tokens(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the number of tokens of each whole text, without start and end marks.

    NULL and empty texts have 0. Every executor must be able to open ``model_file``. An
    input column named ``n_tokens`` is replaced; all others stay.
    """
    kept = docs.drop("n_tokens")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(read_model(model_file))
        for batch in batches:
            yield batch.assign(n_tokens=[counter.count(t) for t in batch[text_column].fillna("")])

    return kept.mapInPandas(apply, kept.select("*", F.lit(0).cast("long").alias("n_tokens")).schema)
