"""Split a corpus into contiguous shards of nearly equal bytes.

Documents are put in id order. The byte total of every partition is enough to know
where each partition starts in the whole corpus, so each task can place its own
documents by a running sum, and the corpus is cut at equal byte targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import materialize


def _place(before: dict[int, tuple[int, int]], total: int, shards: int):
    """Adds each document's row number in the corpus and its shard; ``before`` holds each partition's start."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = None
        for batch in batches:
            if len(batch) == 0:
                continue
            if start is None:
                start, row = before[int(batch["part"].iloc[0])]
            ends = start + batch["size"].cumsum()
            # A document belongs to the shard in which its middle byte falls; Python integers cannot overflow.
            middles = (2 * ends - batch["size"]).astype(object)
            shard = (middles * shards // (2 * total)).astype("int32")
            yield batch.assign(row=range(row, row + len(batch)), shard=shard).drop(columns="part")
            start, row = int(ends.iloc[-1]), row + len(batch)

    return place


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Puts every document in one of ``shards`` shards: ``<id>, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 bytes of the text plus 1 for a separator; a NULL text counts
    as empty. Shards follow each other in id order and their sizes differ by about
    one document. ``slot`` counts from 0 within each shard. NULL ids come first, and
    repeated rows each get a slot. With fewer documents than shards some stay empty;
    an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    ordered = materialize(
        docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("crc"))
        .repartitionByRange("id", "crc", "size").sortWithinPartitions("id", "crc", "size")
    ).withColumn("part", F.spark_partition_id())
    # One row per partition, whatever the number of documents.
    totals = sorted(ordered.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    before, total, rows = {}, 0, 0
    for part, size, count in totals:
        before[part] = (total, rows)
        total, rows = total + size, rows + count
    placed = ordered.mapInPandas(_place(before, total, shards), f"id {dict(ordered.dtypes)['id']}, size long, crc long, row long, shard int")
    first_rows = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first_rows), "shard").select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("row") - F.col("first_row")).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes ``docs`` as Parquet with one folder ``shard=N`` per shard, rows in slot order. Ids must be unique."""
    places = assign_shards(docs, shards, id_column, text_column).select(id_column, "shard", "slot")
    docs.drop("shard", "slot").join(places, id_column).repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot").write.partitionBy("shard").parquet(path)
