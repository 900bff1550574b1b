"""Ranked search: the documents that share most with each query, by weighted terms.

Every task holds the documents of its partition as impact lists, one per term, which fall
by what the term adds to a document's score. The Best Position Algorithm reads a query's
lists from the top, a stretch at a time. Each document met is looked up in all lists, and
every place seen that way is marked. No unseen document can score more than the sum of
the impacts at the ends of the lists' unbroken seen stretches; once this sum is below the
last of the best scores, the rest need not be read. The best of all tasks are then ranked
together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A-Z become lower-case, other ASCII characters but a-z and digits become spaces. All of a longer character's bytes stay.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_TERMS_AT_ONCE = 1 << 22


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII in UTF-8 text, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split() if text else []


def _postings(batches: Iterator[pa.RecordBatch], codes: dict[bytes, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of documents: ids, lengths in terms, and for known terms the term, the document and the number of times.

    Postings come in order of term and document.
    """
    ids, lengths, found = [], [], []

    def block() -> tuple[np.ndarray, ...]:
        owners = np.repeat(np.arange(len(found)), list(map(len, found)))
        terms = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
        known = terms >= 0
        keys, times = np.unique(terms[known] * len(found) + owners[known], return_counts=True)
        return np.array(ids, np.int64), np.array(lengths, np.int64), *np.divmod(keys, max(1, len(found))), times

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist()):
            terms = terms_of(text)
            if terms:
                ids.append(-1 if doc_id is None else doc_id)
                lengths.append(len(terms))
                found.append(np.fromiter(map(codes.get, terms, repeat(-1)), np.int32, len(terms)))
                held += len(terms)
            if held >= _TERMS_AT_ONCE:
                yield block()
                ids, lengths, found, held = [], [], [], 0
    if ids:
        yield block()


class ImpactLists:
    """Impacts of terms in a block of documents, to be read from the highest down or by document."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        """Takes postings in order of term and document; documents are numbered from 0."""
        self.n_docs, self.ends = n_docs, np.searchsorted(terms, np.arange(n_terms + 1))
        self.docs, self.impacts = docs, impacts
        order = np.lexsort((-impacts, terms))
        self.falling_docs, self.falling = docs[order], impacts[order]
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order)) - self.ends[terms]

    def best(self, terms: list[int], k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents, among them the ``k`` best whose score is above 0 and at least ``floor``."""
        spans = [(self.ends[t], self.ends[t + 1]) for t in terms if self.ends[t] < self.ends[t + 1]]
        seen = [np.zeros(stop - start + 1, bool) for start, stop in spans]
        unbroken = [0] * len(spans)
        met = np.zeros(self.n_docs, bool)
        scores, docs = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, 2 * k
        while spans:
            read = np.concatenate([self.falling_docs[min(start + depth, stop):min(start + depth + step, stop)] for start, stop in spans])
            new = np.unique(read[~met[read]])
            met[new] = True
            added, limit = np.zeros(len(new), np.int64), 0
            for i, (start, stop) in enumerate(spans):
                at = np.minimum(start + np.searchsorted(self.docs[start:stop], new), stop - 1)
                hit = self.docs[at] == new
                at = at[hit]
                added[hit] += self.impacts[at]
                seen[i][self.places[at]] = True
                # The mark after the last place is never set, so there is always a first unseen one.
                unbroken[i] += int(np.argmin(seen[i][unbroken[i]:]))
                if unbroken[i] < stop - start:
                    limit += int(self.falling[start + unbroken[i] - 1])
            scores, docs = np.concatenate([scores, added]), np.concatenate([docs, new])
            if len(scores) >= k:
                kth = np.partition(scores, -k)[-k]
                floor = max(floor, int(kth))
                scores, docs = scores[scores >= kth], docs[scores >= kth]
            # An unseen document with the same score could have a smaller id, so equality goes on.
            if limit == 0 or limit < floor:
                break
            depth, step = depth + step, 2 * step
        kept = (scores > 0) & (scores >= floor)
        return scores[kept], docs[kept]


def _statistics(docs: DataFrame, codes: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and in how many documents each known term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(len(codes), np.int64), 0, 0
        for ids, lengths, terms, _, _ in _postings(batches, codes):
            holding += np.bincount(terms, minlength=len(codes))
            n_docs, n_terms = n_docs + len(ids), n_terms + int(lengths.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()]), pa.array([n_docs, n_terms, *holding[held].tolist()])], ["term", "n"])

    rows = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    totals = dict(map(tuple, rows))
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(codes))], np.int64)


def _search(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents of each partition for each query: ``query, id, score``."""
    wanted = [sorted(set(terms_of(text))) for _, text in queries]
    codes = {term: i for i, term in enumerate(sorted({t for terms in wanted for t in terms}))}
    n_docs, n_terms, holding = _statistics(docs, codes)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)
    # Terms without weight add nothing.
    coded = [[codes[t] for t in terms if weights[codes[t]] > 0] for terms in wanted]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [np.empty((0, 2), np.int64)] * len(coded)
        for ids, lengths, terms, owners, times in _postings(batches, codes):
            size = 50 + (50 * lengths * n_docs) // n_terms
            impacts = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * size[owners]))
            lists = ImpactLists(terms, owners, impacts, len(codes), len(ids))
            for i, query_terms in enumerate(coded):
                floor = int(top[i][-1, 0]) if len(top[i]) == k else 0
                scores, found = lists.best(query_terms, k, floor)
                both = np.concatenate([top[i], np.stack([scores, ids[found]], axis=1)])
                top[i] = both[np.lexsort((both[:, 1], -both[:, 0]))[:k]]
        rows = np.concatenate([*top, np.empty((0, 2), np.int64)])
        query = np.repeat(np.arange(len(top)), list(map(len, top)))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query", "id", "score"])

    return docs.where("id is not null").mapInArrow(search, "query long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, block_bytes: int = 1 << 23, doc_id: str = "doc_id",
                     query_id: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``<query id>, rank, <doc id>, score``.

    A term adds to a document's score by how rare it is among the documents and by how often it
    stands there for the document's length. Only scores above 0 count; equal ones rank by
    ascending document id. Whole texts are read, and each row of ``queries`` is a query of its own, whatever
    its id. NULL texts and texts without terms find nothing and are not found. Documents
    without an id count in the statistics but are not returned. Ids of documents are integers from 0.

    Queries are sent to the tasks in blocks of about ``block_bytes``; every block reads all documents.
    """
    picked = docs.select(F.col(doc_id).cast("long").alias("id"), text_column)
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(text_column).cast("binary").alias("text")).where("text is not null")
    total = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    spark, id_type = docs.sparkSession, dict(asked.dtypes)["query_id"]
    results = []
    for block in range(blocks):
        own = [(r["query_id"], bytes(r["text"])) for r in asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        names = F.broadcast(spark.createDataFrame([(q, i) for i, (q, _) in enumerate(own)], f"query_id {id_type}, query long"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = _search(picked, own, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(ranked.join(names, "query").select(
            F.col("query_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
