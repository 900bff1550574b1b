"""How likely whole texts are under a language model learned from a corpus.

All words of the training texts are counted. A small recurrent network predicts each word
from those before it: one of the frequent words, or a kind of other words, within which
the counts decide. So every text has a probability, whatever its words.

Tasks train the network on their own texts, round by round, each from the mean of what all
tasks reached in the round before. Later rounds are longer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.recurrent_model import Adam, Network, Shape, even_lanes, lanes
from marketlake.llm.text_batches import slices
from marketlake.sources.tables import materialize, scratch_path

#: Stands for the end of a text among the words; no word holds a space.
END = b" "
_COUNTED_AT_ONCE = 500_000
_TOKENS_AT_ONCE = 1 << 22
_LONGEST_SHARED_WORD = 64
_MOST_LANES, _SHORTEST_LANE = 256, 1024


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` for every distinct word of one text column, and for the ends of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch[0].cast(pa.binary()).to_pylist():
                counts.update(words_of(text))
                counts[END] += 1
                if len(counts) > _COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, the commonest first after the end, and sums over all words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    #: Counts of each kind of words that the network doesn't know, 0.1 more for each word and for all unseen ones together.
    kinds: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, shape: Shape, shared_words: int) -> Vocabulary:
        """Takes at most about ``shared_words`` words, all that are more frequent than some limit."""
        own = F.col("word") != F.lit(END)
        kind = F.expr(f"cast(conv(hex(substring(word, -1, 1)), 16, 10) as int) % {shape.kinds}")
        # One row for each sixteenth of a doubling in frequency, and kind.
        level = F.floor(16 * F.log2("n")).cast("int")
        short = F.length("word") <= _LONGEST_SHARED_WORD
        rows = counts.groupBy(level.alias("level"), F.when(own, kind).alias("kind")).agg(
            F.count("*").alias("words"), F.count_if(short).alias("short"), F.sum("n").alias("n")).collect()
        held, limit = 0, 0
        for at in sorted({r["level"] for r in rows}, reverse=True):
            held += sum(r["short"] for r in rows if r["level"] == at)
            if held > shared_words:
                limit = at + 1
                break
        ranked = sorted(counts.where(own & short & (level >= limit)).collect(), key=lambda r: (-r["n"], r["word"]))
        ends = sum(r["n"] for r in rows if r["kind"] is None)
        kinds = np.full(shape.kinds, 0.1)
        for r in rows:
            if r["kind"] is not None:
                kinds[r["kind"]] += r["n"] + 0.1 * r["words"]
        for r in ranked[:shape.words - 1]:
            kinds[r["word"][-1] % shape.kinds] -= r["n"] + 0.1
        return cls([END, *(bytes(r["word"]) for r in ranked)], np.array([ends, *(r["n"] for r in ranked)], np.int64),
                   sum(r["n"] for r in rows), sum(r["words"] for r in rows), np.maximum(kinds, 0.1))

    def network_counts(self, shape: Shape) -> np.ndarray:
        """How often the network's words and kinds occur."""
        known = self.counts[:shape.words]
        return np.concatenate([known, np.zeros(shape.words - len(known)), self.kinds])


def _encode(docs: DataFrame, vocabulary: Vocabulary, shape: Shape) -> DataFrame:
    """Texts as the network's numbers, sums over their frequent words, and their other words."""
    logs = np.log10(vocabulary.counts + 0.1)
    places = np.arange(len(vocabulary.words))
    kinds = np.array([w[-1] % shape.kinds for w in vocabulary.words])
    numbers = np.where(places < shape.words, places, shape.words + kinds).astype(np.uint16)
    kind_logs = np.log10(vocabulary.kinds)
    words, ended = vocabulary.words, vocabulary.counts[0] > 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = {w: i for i, w in enumerate(words)}.get
        for batch in batches:
            for start, length in slices(batch["text"]):
                rows = batch.slice(start, length)
                texts = [[*words_of(t), END] for t in rows["text"].cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                firsts = np.cumsum(sizes) - sizes
                codes = np.fromiter(map(find, chain.from_iterable(texts), repeat(-1)), np.int64, sizes.sum())
                unknown = codes < 0
                owners = np.repeat(np.arange(len(texts)), sizes)[unknown]
                rare = [texts[i][j] for i, j in zip(owners.tolist(), (np.flatnonzero(unknown) - firsts[owners]).tolist())]
                coded = numbers[codes]
                coded[unknown] = shape.words + np.fromiter((w[-1] % shape.kinds for w in rare), np.uint16, len(rare))
                own = np.where(unknown, 0.0, logs[codes])
                other = coded >= shape.words
                inside = np.where(other, own - kind_logs[np.where(other, coded.astype(np.int64) - shape.words, 0)], 0.0)
                known = np.add.reduceat(~unknown, firsts, dtype=np.int64) - (not ended)
                ends = np.concatenate([firsts, [len(codes)]])
                data = pa.py_buffer(coded.tobytes())
                coded_texts = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((2 * ends).astype(np.int32)), data])
                rare_ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["held_out"], rows["key"], *map(pa.array, (sizes, known, np.add.reduceat(own, firsts), np.add.reduceat(inside, firsts))),
                     coded_texts, pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(rare, pa.binary()))],
                    ["id", "held_out", "key", "n_tokens", "n_known", "count_sum", "kind_sum", "coded", "rare"])

    return docs.select("id", "held_out", "key", "text").mapInArrow(
        encode, f"id {dict(docs.dtypes)['id']}, held_out boolean, key long, n_tokens long, n_known long, count_sum double, kind_sum double, coded binary, rare array<binary>")


def _in_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in portions: the rows, their order in the lanes and sizes in it, all words, and the lanes' lengths."""
    held, size = [], 0

    def portion():
        rows = pa.Table.from_batches(held)
        texts = [np.frombuffer(t, np.uint16) for t in rows["coded"].to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        dealt = lanes(sizes, min(_MOST_LANES, 1 + int(sizes.sum()) // _SHORTEST_LANE))
        order = list(chain.from_iterable(dealt))
        return rows, order, sizes[order], np.concatenate([texts[i] for i in order]).astype(np.int64), np.array([sizes[d].sum() for d in dealt])

    for batch in batches:
        if len(batch):
            held.append(batch)
            size += batch["coded"].nbytes // 2
        if size >= _TOKENS_AT_ONCE:
            yield portion()
            held, size = [], 0
    if held:
        yield portion()


def train_network(coded: DataFrame, shape: Shape, start: np.ndarray, rounds: int = 5, rate: float = 0.01) -> np.ndarray:
    """Parameters after every text in ``coded`` has been read once; the first round reads the fewest, the last half of them."""
    share = F.pmod(F.xxhash64("key"), F.lit(1 << (rounds - 1)))
    flat = start
    for number in range(rounds):
        now = share == 0 if number == 0 else (share >= 1 << (number - 1)) & (share < 1 << number)

        def train(batches: Iterator[pa.RecordBatch], flat=flat, rate=rate / (1 + number / 2)) -> Iterator[pa.RecordBatch]:
            network, optimiser, read = Network(shape, flat.copy()), Adam(shape.size, rate), 0
            for _, _, _, words, lengths in _in_lanes(batches):
                # A text cut between lanes loses its state there, and no lane runs on alone.
                network.train(words, even_lanes(len(words), len(lengths)), optimiser)
                read += len(words)
            if read:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(shape.size)), pa.array(network.flat.astype(float) * read), pa.array(np.full(shape.size, float(read)))],
                    ["place", "value", "weight"])

        mean = (coded.where(now).select("coded").mapInArrow(train, "place long, value double, weight double")
                .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas())
        if len(mean):
            flat = np.empty(shape.size, np.float32)
            flat[mean["place"]] = mean["value"]
    return flat


def _score(coded: DataFrame, shape: Shape, flat: np.ndarray) -> DataFrame:
    """Adds ``network_sum``, the log10 probability of the words and kinds of each text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(shape, flat)
        for rows, order, sizes, words, lengths in _in_lanes(batches):
            sums = np.empty(len(order))
            sums[order] = np.add.reduceat(network.score(words, lengths).astype(float), np.cumsum(sizes) - sizes) / math.log(10)
            yield from rows.drop_columns("coded").append_column("network_sum", pa.array(sums)).to_batches()

    kept = coded.drop("rare")
    return kept.mapInArrow(score, kept.drop("coded").withColumn("network_sum", F.lit(0.0)).schema)


def score_documents(docs: DataFrame, held_out: Column, shape: Shape = Shape(), rounds: int = 5, shared_words: int = 200_000,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under models of those that are not ``held_out``.

    Returns ``<id>, held_out, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.
    Tokens are the words and one end; NULL and empty texts have only the end. ``n_known`` counts
    those that the training texts hold. ``base_score`` takes each token by its count alone,
    0.1 added; ``score`` is the network's. A NULL in ``held_out`` counts as false. Without training texts, both scores
    rest on the smoothing alone. Other columns are ignored.

    The ``shared_words`` most frequent words are sent to every task; the others meet their counts in a join.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    counts = materialize(count_words(rows.where("not held_out").select("text")))
    vocabulary = Vocabulary.of(counts, shape, shared_words)
    path = scratch_path(spark, "coded-texts")
    _encode(rows.withColumn("key", F.monotonically_increasing_id()), vocabulary, shape).write.parquet(path)
    coded = spark.read.parquet(path)
    flat = train_network(coded.where("not held_out"), shape, shape.start(vocabulary.network_counts(shape)), rounds)
    rare = (
        coded.select("key", F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("key").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_sum"), F.count("n").alias("rare_known"))
    )
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    each = math.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1))
    return _score(coded, shape, flat).join(rare, "key", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("count_sum") + rare_sum - F.col("n_tokens") * each).alias("base_score"),
        (F.col("network_sum") + F.col("kind_sum") + rare_sum).alias("score"))
