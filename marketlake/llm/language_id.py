"""Language of texts, word by word, so that texts in several languages come out as spans.

A word's letters narrow the languages to those written in its script. Letter triples
learned from labelled texts score the word in each of them. A Viterbi pass over the
words finds the most likely sequence of languages, where every switch costs a
penalty; a single foreign word then stays part of its sentence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

#: First code points of letter blocks, each with its script; a block reaches to the next one.
SCRIPT_STARTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Indic"),
    (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]
_STARTS = np.array([s for s, _ in SCRIPT_STARTS])
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_CHARS_AT_ONCE = 1 << 20
_KEPT_WORDS = 200_000
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS


def _letter_triples(words: list[str]) -> np.ndarray:
    """Bucket of each letter with its neighbours, all words one after another; words begin and end at a space."""
    codes = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    at = np.flatnonzero(codes != ord(" "))
    mixed = ((codes[at - 1] << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _scripts(words: list[str]) -> np.ndarray:
    """Place in ``SCRIPT_STARTS`` of each word's first letter."""
    return np.searchsorted(_STARTS, [ord(w[0]) for w in words], side="right") - 1


def learn(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict:
    """Learns letter triples and scripts of each language from all labelled texts.

    Triples are counted in a fixed number of buckets, so the model stays small
    however many texts and letters there are. Without a labelled text that has a letter, the model has no languages.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        "text is not null and lang is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        waiting: dict[str, Counter] = {}

        def add(lang: str) -> None:
            if found := waiting.pop(lang):
                words, times = list(found), np.fromiter(found.values(), np.int64, len(found))
                own = counts.setdefault(lang, np.zeros(_BUCKETS + len(SCRIPT_STARTS)))
                own[:_BUCKETS] += np.bincount(_letter_triples(words), np.repeat(times, [len(w) for w in words]), _BUCKETS)
                own[_BUCKETS:] += np.bincount(_scripts(words), times, len(SCRIPT_STARTS))

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = waiting.setdefault(lang, Counter())
                words.update(_WORD.findall(text.lower()))
                if len(words) > _KEPT_WORDS:
                    add(lang)
        for lang in list(waiting):
            add(lang)
        for lang, own in counts.items():
            keys = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "key": keys, "n": own[keys].astype(np.int64)})

    # At most one row for each language and bucket.
    counted = labelled.mapInPandas(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((_BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[counted["key"].to_numpy(np.int64), np.searchsorted(languages, counted["lang"])] = counted["n"]
    triples = table[:_BUCKETS]
    totals = triples.sum(axis=0) + 0.1 * triples.any(axis=1).sum() + 1.0
    scripts: dict[str, np.ndarray] = {}
    for (_, script), n in zip(SCRIPT_STARTS, table[_BUCKETS:]):
        scripts[script] = scripts.get(script, 0.0) + n
    words = table[_BUCKETS:].sum(axis=0)
    return {
        "languages": languages, "triples": np.log((triples + 0.1) / totals).astype(np.float32),
        "scripts": {script: n >= 0.01 * words for script, n in scripts.items() if (n >= 0.01 * words).any()},
    }


class _WordScores:
    """Scores of words in each language; a word is scored when it is first seen."""

    def __init__(self, model: dict):
        self.table = model["triples"]
        self.scripts = model["scripts"]
        self.clear()

    def clear(self) -> None:
        self.row_of: dict[str, int] = {}
        self.scores = np.empty((0, self.table.shape[1]))

    def rows(self, words: list[str]) -> np.ndarray:
        """Row in ``scores`` of each word."""
        if new := list(set(words).difference(self.row_of)):
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            scores = np.add.reduceat(self.table[_letter_triples(new)], np.cumsum(sizes) - sizes, dtype=np.float64)
            written = _scripts(new)
            for k in np.unique(written):
                allowed = self.scripts.get(SCRIPT_STARTS[k][1])
                if allowed is not None:
                    at = written == k
                    scores[at] = np.where(allowed, scores[at], scores[at].min(axis=1, keepdims=True) - 10.0)
            first = len(self.row_of)
            self.row_of.update(zip(new, range(first, first + len(new))))
            self.scores = np.concatenate([self.scores, scores - scores.max(axis=1, keepdims=True)])
        return np.fromiter(map(self.row_of.__getitem__, words), np.int64, len(words))


def _best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word: the best path through each text, all texts a word further at a time.

    ``scores`` holds the words of the texts one after another; longer texts come first.
    """
    starts = np.cumsum(lengths) - lengths
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1), side="left")
    best = scores[starts].copy()
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(1, lengths[0]):
        n = active[step]
        at, before = starts[:n] + step, best[:n]
        top = before.argmax(axis=1)
        switched = before[np.arange(n), top][:, None] - penalty
        stays = before >= switched
        came_from[at] = np.where(stays, own, top[:, None])
        best[:n] = np.where(stays, before, switched) + scores[at]
    path = np.empty(len(scores), np.int16)
    now = best.argmax(axis=1).astype(np.int16)
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = now[:n]
        now[:n] = came_from[at, now[:n]]
    return path


def _spans(text: str, path: np.ndarray) -> list[tuple[int, int]]:
    """Code point ranges of the runs in ``path``, which has one entry for each word of ``text``."""
    firsts = {0, *(np.flatnonzero(np.diff(path)) + 1).tolist()}
    starts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i in firsts]
    return list(zip([0, *starts[1:]], [*starts[1:], len(text)]))


def identify(docs: DataFrame, model: dict, penalty: float = 12.0, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``spans`` (start, end, lang) to every row.

    ``lang_pred`` is the language with most letters, the alphabetically first of equals;
    ``score`` is its share of the letters times how much likelier it is than the next
    language. Texts that are NULL or have no letter, and all texts under a model that has learned
    nothing, get ``und``, score 0 and no spans. Whole texts are read. Input columns named
    like the new ones are replaced.
    """
    languages = model["languages"]
    kept = docs.drop("lang_pred", "score", "spans")

    def judge(texts: list[str], words: _WordScores) -> list[tuple]:
        if len(words.row_of) > _KEPT_WORDS:
            words.clear()
        found = [_WORD.findall(t) for t in texts]
        order = [i for i in sorted(range(len(texts)), key=lambda i: -len(found[i])) if found[i]]
        answers: list[tuple] = [(UNKNOWN, 0.0, [])] * len(texts)
        if not order or not languages:
            return answers
        flat = [w.lower() for i in order for w in found[i]]
        lengths = np.array([len(found[i]) for i in order])
        starts = np.cumsum(lengths) - lengths
        letters = np.fromiter(map(len, flat), np.int64, len(flat))
        rows = words.rows(flat)
        scores = words.scores[rows]
        path = _best_paths(scores, lengths, penalty)
        shares = np.stack([np.add.reduceat(letters * (path == k), starts) for k in range(len(languages))], axis=1)
        totals = np.add.reduceat(scores, starts)
        top = shares.argmax(axis=1)
        every = np.arange(len(order))
        own = totals[every, top]
        totals[every, top] = -np.inf
        lead = np.clip(own - totals.max(axis=1), -50, 50)
        score = shares[every, top] / shares.sum(axis=1) / (1 + np.exp(-lead))
        mixed = np.maximum.reduceat(path, starts) != np.minimum.reduceat(path, starts)
        for k, i in enumerate(order):
            spans = [{"start": 0, "end": len(texts[i]), "lang": languages[top[k]]}]
            if mixed[k]:
                own_path = path[starts[k]:starts[k] + lengths[k]]
                runs = own_path[np.concatenate([[0], np.flatnonzero(np.diff(own_path)) + 1])]
                spans = [{"start": s, "end": e, "lang": languages[r]} for (s, e), r in zip(_spans(texts[i], own_path), runs)]
            answers[i] = (languages[top[k]], float(score[k]), spans)
        return answers

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _WordScores(model)
        for batch in batches:
            texts = batch[text_column].fillna("").tolist()
            sizes = np.cumsum([len(t) for t in texts])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // _CHARS_AT_ONCE)) + 1).tolist(), len(texts)]
            answers = [a for i, j in zip(cuts, cuts[1:]) for a in judge(texts[i:j], words)]
            yield batch.assign(lang_pred=[a[0] for a in answers], score=[a[1] for a in answers], spans=[a[2] for a in answers])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.array().cast("array<struct<start:int,end:int,lang:string>>").alias("spans")).schema
    return kept.mapInPandas(apply, schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
