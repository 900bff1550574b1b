"""Find training documents that contain benchmark passages, a few words changed or not.

Every window of words is hashed under fixed masks that leave out some positions, so a
changed word at such a position does not change the hash. Documents and benchmark
items that share a hash are laid over each other at that place and compared word by
word; what counts is the share of equal words where the two texts overlap.

All of it is DataFrame code. A document's hashes exist only within its own task: the
benchmark's few hashes go to the documents, not the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import materialize

#: Masks over eight words; each leaves out other positions, so that no single changed word breaks all of them.
MASKS = ["11101100", "10011011", "01110101"]

#: Benchmark hashes up to this number (24 bytes each) are sent to every executor.
BROADCAST_HASHES = 4_000_000


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(words: str) -> Column:
    """(hash, place) of every window of the hashed words in column ``words``, once for each mask."""
    width = len(MASKS[0])
    places = F.sequence(F.lit(0), F.size(words) - width)

    def hashes(place: Column) -> Column:
        return F.struct(place.alias("place"), *[
            F.xxhash64(F.lit(i), *[F.get(words, place + k) for k in range(width) if mask[k] == "1"]).alias(f"h{i}")
            for i, mask in enumerate(MASKS)
        ])

    return F.when(F.size(words) >= width, F.transform(places, hashes))


def _exploded(rows: DataFrame, id_name: str, place_name: str) -> DataFrame:
    hashed = rows.select(id_name, F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"))
    seeds = hashed.select(id_name, F.explode(_seeds("hashed")).alias("s")).select(id_name, "s.*")
    each = ", ".join(f"h{i}" for i in range(len(MASKS)))
    return seeds.selectExpr(id_name, f"place as {place_name}", f"explode(array({each})) as hash")


def find_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, window: int = 13,
                      id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage: ``<id>, item_id, words, similarity``.

    One row for each document and item of which some ``window`` consecutive words, or the whole
    item where that is shorter (eight words at least), are equal to at least ``similarity``.
    ``words`` counts the equal words of the whole overlap, ``similarity`` is the share in the best
    window. NULL and empty texts
    hold nothing and rows with a NULL id are not returned; repeated rows count once; other columns
    are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    items = materialize(
        benchmark.select(F.col(item_column).alias("item"), text_words(F.col(item_text_column)).alias("words"))
        .where("item is not null").distinct())
    item_seeds = materialize(_exploded(items, "item", "item_place").distinct())
    if item_seeds.count() <= BROADCAST_HASHES:
        item_seeds = F.broadcast(item_seeds)
    doc_words = texts.select("id", text_words(F.col("text")).alias("words"))
    # Where the item would start in the document if the two were laid over each other at the shared hash.
    hits = materialize(
        _exploded(doc_words, "id", "place").join(item_seeds, "hash")
        .select("id", "item", (F.col("place") - F.col("item_place")).alias("start")).distinct())
    aligned = (
        hits.join(items.withColumnRenamed("words", "item_words"), "item")
        .join(texts.join(hits.select("id").distinct(), "id", "left_semi").select("id", text_words(F.col("text")).alias("words")), "id")
        .withColumn("first", F.greatest(F.col("start"), F.lit(0)))
        .withColumn("words_over", F.least(F.size("words"), F.col("start") + F.size("item_words")) - F.col("first"))
    )
    equal = F.zip_with(
        F.expr("slice(words, first + 1, words_over)"), F.expr("slice(item_words, first - start + 1, words_over)"),
        lambda a, b: F.when(a == b, 1).otherwise(0))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda so_far, same: so_far + same)
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("equal") - F.col("width") + 1), lambda i: total(F.slice("equal", i, F.col("width")))))
    return (
        aligned.withColumn("width", F.least(F.lit(window), F.size("item_words"))).where("words_over >= width")
        .select("id", "item", "width", equal.alias("equal"))
        .select("id", "item", total(F.col("equal")).alias("words"), (best / F.col("width")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("id", "item").agg(F.max("words").alias("words"), F.max("similarity").alias("similarity"))
        .select(F.col("id").alias(id_column), F.col("item").alias("item_id"), "words", "similarity")
    )
