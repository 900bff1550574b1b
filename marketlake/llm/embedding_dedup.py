"""Near-duplicate embeddings by binary codes from iterative quantisation.

A rotation learned from a sample turns vectors into codes whose bits are balanced, so
close vectors get close codes. The codes are cut into slices and each slice has a
table, where a code meets all that differ from it in at most one bit of the slice. So
two codes meet unless every slice differs in two bits or more, which also finds close
vectors among ones that all point in a similar direction. The original vectors then
decide by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components, star_links
from marketlake.sources.tables import materialize


def learn_rotation(vectors: np.ndarray, bits: int = 64, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection that spread ``vectors`` evenly over binary codes.

    The main axes of the vectors are rotated step by step towards the corners of the
    cube that they are rounded to. There are at most as many bits as dimensions.
    """
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    reduced = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _code(mean: np.ndarray, projection: np.ndarray, slices: int, width: int):
    """Adds the slices of each vector's code."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bits = (np.stack(batch["unit"].to_numpy()) - mean) @ projection >= 0
                bits = np.pad(bits, ((0, 0), (0, slices * width - bits.shape[1])))
                keys = bits.reshape(len(batch), slices, width) @ (1 << np.arange(width))
                yield batch.assign(code=list(keys.astype(np.int32)))

    return code


def _meet(cosine: float):
    """Compares the vectors of one tile pair of a table; links found by an earlier table are left to it.

    Visitors, from entries one bit away, are compared with the entry's own vectors only.
    """

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        slice_number, first, second = key[0], int(key[-2]), int(key[-1])
        ids, copies, visits = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["visits"].to_numpy(bool)
        units, codes, tile = np.stack(rows["unit"].to_numpy()), np.stack(rows["code"].to_numpy()), rows["tile"].to_numpy()
        sides = [(np.flatnonzero((tile == first) & ~visits), np.flatnonzero(tile == second))]
        if first != second:
            sides.append((np.flatnonzero((tile == first) & visits), np.flatnonzero((tile == second) & ~visits)))
        links, found_left, found_right = np.zeros(len(rows), np.int64), [], []
        for some, right in ((left[i:i + 512], right) for left, right in sides for i in range(0, len(left), 512)):
            a, b = np.nonzero(units[some] @ units[right].T >= cosine)
            a, b = some[a], right[b]
            once = (a < b) | visits[b] if first == second else np.ones(len(a), bool)
            a, b = a[once], b[once]
            differing = codes[a, :slice_number] ^ codes[b, :slice_number]
            new = (differing & (differing - 1) != 0).all(axis=1)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            found_left.append(ids[a])
            found_right.append(ids[b])
        low, high = star_links(np.concatenate([np.empty(0, np.int64), *found_left]), np.concatenate([np.empty(0, np.int64), *found_right]))
        linked = np.flatnonzero(links)
        return pd.DataFrame({
            "id": np.concatenate([ids[linked], low]), "n_links": np.concatenate([links[linked], np.zeros(len(low), np.int64)]),
            "near": pd.array([*[None] * len(linked), *high.tolist()], "Int64"),
        })

    return meet


def near_vectors(vectors: DataFrame, cosine: float = 0.93, sample: int = 10_000, bits: int = 64, slices: int = 8,
                 tile_rows: int = 2000, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """Links between vectors of one label with at least ``cosine``: ``<id>, n_links, component_id, kept``.

    One row per input row. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id reachable by links and ``kept`` marks the row with that id. The codes are learned
    from about ``sample`` vectors; every vector is indexed. Pairs whose codes differ in fewer than
    twice ``slices`` bits are always found, others with high probability; no pair below ``cosine`` is ever linked.
    Equal vectors are folded into one first, so copies cost nothing. Vectors that are NULL, zero or
    hold NULL or non-finite components, and those with a NULL label or id, link with nothing. All others
    must have one length; vectors of another length than most link only with their copies. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.col(label_column).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Scaled by the largest component before squaring, so that no finite vector over- or underflows.
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = rows.where(usable).withColumn("largest", largest).withColumn("scaled", F.expr("transform(vector, x -> x / largest + 0.0D)"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    units = scaled.withColumn("length", length).select("id", "label", F.expr("transform(scaled, x -> x / length)").alias("unit")).withColumn(
        "same", F.struct(F.xxhash64(F.lit(0), "label", "unit"), F.xxhash64(F.lit(1), "label", "unit")))
    units = materialize(units)
    distinct = units.groupBy("same").agg(
        F.min(F.struct("id", "label", "unit")).alias("one"), F.count("*").alias("copies")).select("one.*", "copies", "same")
    # A bounded sample, by a hash of the id, with one row per distinct vector.
    picked = [np.array(r.unit) for r in distinct.orderBy(F.xxhash64("id"), "id").select("unit").limit(sample).collect()]
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not picked:
        return _named(alone, id_column)
    sizes = np.array([len(v) for v in picked])
    size = int(np.bincount(sizes).argmax())
    bits = min(bits, size)
    mean, projection = learn_rotation(np.stack([v for v in picked if len(v) == size]), bits)
    width = -(-bits // slices)
    coded = materialize(
        distinct.where(F.size("unit") == size).select("id", "label", "unit", "copies")
        .mapInPandas(_code(mean, projection, slices, width),
                     f"id long, label {dict(distinct.dtypes)['label']}, unit array<double>, copies long, code array<int>"))
    # Of two keys one bit apart, the one with the bit set visits the other, so they meet once.
    near = F.expr(f"transform(filter(sequence(0, {width - 1}), b -> (own >> b) % 2 = 1), b -> struct(own - (1 << b) as key, true as visits))")
    places = (
        coded.select("id", "label", "unit", "copies", "code", F.posexplode("code").alias("slice", "own"))
        .withColumn("entry", F.explode(F.concat(F.array(F.struct(F.col("own").alias("key"), F.lit(False).alias("visits"))), near)))
        .select("id", "label", "unit", "copies", "code", "slice", "entry.*")
    )
    # A crowded table entry is cut into tiles and every pair of tiles is compared by itself.
    crowds = places.groupBy("label", "slice", "key").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"), F.count("*").alias("entries"), F.min("visits").alias("only_visits"))
    # Entries without a pair to compare are left out.
    crowds = crowds.where("entries > 1 and not only_visits").drop("entries", "only_visits")
    tiled = places.join(crowds, ["label", "slice", "key"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    pairs = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "id", "unit", "copies", "code", "visits", "tile", "slice", "label", "key",
        F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
    met = materialize(pairs.groupBy("slice", "label", "key", "first", "second").applyInPandas(_meet(cosine), "id long, n_links long, near long"))
    components = connected_components(met.where("near is not null").select("id", "near"))
    counts = met.where("near is null").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = (
        distinct.select("id", "copies", "same").join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = units.join(groups, "same").select("id", "n_links", "component_id")
    return _named(linked.union(alone), id_column)


def _named(groups: DataFrame, id_column: str) -> DataFrame:
    return groups.select(F.col("id").alias(id_column), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
