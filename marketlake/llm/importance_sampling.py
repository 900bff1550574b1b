"""Drawing documents in proportion to how much they read like a target corpus.

Runs of words are hashed to buckets, and both corpora are counted by bucket. A document's
weight is the mean log ratio of the two distributions over its runs. Adding noise from a
Gumbel distribution to the weights and keeping the highest sums draws documents without
replacement, each in proportion to its importance.

Words are split, coded and looked up with Arrow's kernels, a batch of texts at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_batches import slices
from marketlake.sources.tables import materialize

#: Everything but digits, a-z and characters beyond ASCII parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _runs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the text that each run stands in, in order, and its CRC-32."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BETWEEN_WORDS)
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.not_equal(words, "")
    coded = words.filter(filled).dictionary_encode()
    rows, words = rows.filter(filled).to_numpy(), coded.indices.to_numpy()
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    sums = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    # A run is a shorter run and the word after it; equal pairs of the two are spelled once.
    runs = words
    yield rows, sums[runs]
    for width in range(2, longest + 1):
        follows = rows[width - 1:] == rows[:len(rows) - width + 1]
        pairs, runs_next = np.unique(runs[:len(follows)].astype(np.int64) * len(spelled) + words[width - 1:], return_inverse=True)
        shorter, last = np.divmod(pairs, max(1, len(spelled)))
        sums = np.array([zlib.crc32(b" " + spelled[w], s) for w, s in zip(last.tolist(), sums[shorter].tolist())], np.int64)
        runs = runs_next
        yield rows[:len(follows)][follows], sums[runs[follows]]


def bucket_counts(texts: DataFrame, buckets: int, longest: int, text_column: str = "text") -> np.ndarray:
    """How many runs of words fall in each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for start, length in slices(batch[0]):
                for _, sums in _runs(batch[0].slice(start, length), longest):
                    counts += np.bincount(sums % buckets, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to corpus in every bucket, one added to each count, in thousandths rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of words and of runs in each document, and the mean gain of its runs, rounded down (none: 0)."""
    table = pa.array(gains)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch[1]):
                part = batch[1].slice(start, length)
                n_words, n_runs, total = np.zeros((3, len(part)), np.int64)
                for width, (rows, sums) in enumerate(_runs(part, longest), 1):
                    if len(rows):
                        starts = np.flatnonzero(np.diff(rows, prepend=-1))
                        gained = table.take(pa.array(sums % len(gains))).to_numpy()
                        total[rows[starts]] += np.add.reduceat(gained, starts)
                        n_runs += np.bincount(rows, minlength=len(part))
                    if width == 1:
                        n_words = n_runs.copy()
                weights = total // np.maximum(n_runs, 1)
                yield pa.RecordBatch.from_arrays([batch[0].slice(start, length), *map(pa.array, (n_words, n_runs, weights))],
                                                 ["id", "n_words", "n_features", "weight"])

    picked = docs.select(F.col(id_column).alias("id"), text_column)
    return picked.mapInArrow(apply, f"id {dict(picked.dtypes)['id']}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 2, min_words: int = 20,
             seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words: ``<id>, n_features, weight, score, rank``.

    One row per input row. ``rank`` counts the drawn ones from 1, the highest ``score`` first and
    the smaller id first among equals; it is NULL for all others. The noise in ``score``
    follows from ``seed`` and the id alone (a NULL id counts as empty text), so a document keeps it
    whatever else is in the corpus. NULL and empty texts have no features and weight 0. Runs of up to
    ``longest`` words count. ``target`` needs only a text column; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text_column), bucket_counts(target, buckets, longest, text_column))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # Written first, as Spark reads rows twice to divide them into ranges.
    scored = materialize(weigh(docs, gains, longest, id_column, text_column).select(
        "id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= min_words).alias("fit")))
    # Ranges of the ranking, written once so that their limits hold for every later read.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("id")]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(scored.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), (F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1).alias("place")))
    sizes = ranges.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("fit").alias("fit")).orderBy("range").collect()
    drawn = percent * sum(r["fit"] for r in sizes) // 100
    before = dict(zip((r["range"] for r in sizes), accumulate((r["rows"] for r in sizes), initial=0)))
    # One row for each range.
    offsets = F.broadcast(docs.sparkSession.createDataFrame(list(before.items()), "range int, before long"))
    rank = F.col("before") + F.col("place")
    return ranges.join(offsets, "range").select(
        F.col("id").alias(id_column), "n_features", "weight", "score", F.when(F.col("fit") & (rank <= drawn), rank).alias("rank"))
