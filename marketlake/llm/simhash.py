"""Near-duplicate texts by 64-bit SimHash fingerprints, compared exactly.

Texts whose fingerprints differ in a few bits are near copies. Equal fingerprints
are folded into one first. The others are laid out in tiles by how many bits are set
in each quarter of the fingerprint: flipping one bit changes one of these four
counts by one, so two tiles whose counts differ by more than the radius hold no
pair and are skipped. The remaining tile pairs are compared in full with
exclusive-or and bit counts, which finds every pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components, star_links
from marketlake.sources.tables import materialize

_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles.

    A-Z is lower-cased, words are separated by ASCII white space, and each run of
    ``words`` words is hashed with XXH64, repeats included. A bit is set if it is set in
    more than half of the hashes. A shorter text is one shingle; a text without words
    gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    width, digest = min(words, len(parts)), xxhash.xxh64_digest
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(width))))
    counts = np.zeros(64, np.int64)
    while block := b"".join([digest(s, seed) for s in itertools.islice(shingles, _BLOCK)]):
        counts += np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(parts) - width + 1).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and its ``fingerprint`` as a signed long."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return picked.mapInPandas(apply, f"id {dict(picked.dtypes)['id']}, fingerprint long").withColumnRenamed("id", id_column)


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of the four counts within ``radius``, one of each pair of opposites."""
    near = range(-radius, radius + 1)
    return [d for d in itertools.product(near, repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]


def _compare(radius: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for prints, ids, other_prints, other_ids in zip(batch["prints"], batch["ids"], batch["other_prints"], batch["other_ids"]):
                # Unsigned, as numpy counts the bits of absolute values.
                prints, other_prints = np.array(prints).view(np.uint64), np.array(other_prints).view(np.uint64)
                for i in range(0, len(prints), 1024):
                    differing = np.bitwise_count(prints[i:i + 1024, None] ^ other_prints[None, :])
                    left, right = np.nonzero(differing <= radius)
                    left, right = ids[i:i + 1024][left], other_ids[right]
                    if (apart := left != right).any():
                        found.append(np.stack(star_links(left[apart], right[apart]), axis=1))
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return compare


def near_fingerprints(prints: DataFrame, radius: int = 3, tile_rows: int = 2048) -> DataFrame:
    """Links ``a, b`` that join all ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has a distinct ``fingerprint`` and a distinct ``id`` in every row. Groups of
    close fingerprints come linked to their smallest member instead of pairwise.
    """
    quarter = lambda k: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF))
    counted = prints.withColumn("cell", F.array(*[quarter(k) for k in range(4)]))
    # At most 17^4 cells; a full cell is dealt to several tiles.
    cells = counted.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    tiles = materialize(
        counted.join(cells, "cell").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int"))
        .groupBy("cell", "tile").agg(F.collect_list(F.struct("fingerprint", "id")).alias("rows"))
        .select("cell", "tile", F.col("rows.fingerprint").alias("prints"), F.col("rows.id").alias("ids"))
    )
    steps = F.array(*[F.array(*[F.lit(x) for x in step]) for step in _steps(radius)])
    others = tiles.select(F.col("cell").alias("other_cell"), F.col("tile").alias("other_tile"),
                          F.col("prints").alias("other_prints"), F.col("ids").alias("other_ids"))
    pairs = (
        tiles.withColumn("step", F.explode(steps))
        .withColumn("other_cell", F.zip_with("cell", "step", lambda a, b: a + b))
        .join(others, "other_cell")
        .where((F.col("cell") != F.col("other_cell")) | (F.col("tile") <= F.col("other_tile")))
    )
    return pairs.select("prints", "ids", "other_prints", "other_ids").mapInPandas(_compare(radius), "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Groups of near copies: ``<id>, fingerprint, component_id``, one row per input row.

    ``fingerprint`` is 16 lower-case hexadecimal digits. ``component_id`` is the smallest id
    reachable through fingerprints at most ``radius`` bits apart, the row's own id
    included. NULL and empty texts have fingerprint zero and are linked like others.
    Ids are integers; rows with a NULL id only lend their group a link, and if a whole
    group has none its ``component_id`` is NULL. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs.select(id_column, text_column), words, id_column, text_column)
                         .withColumnRenamed(id_column, "id"))
    # Whatever the number of copies, one row per fingerprint goes on.
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    linked = connected_components(near_fingerprints(distinct.where("id is not null"), radius))
    groups = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
