"""Silver once more, in the order of its assets, for looking up one asset's history.

Silver is filed by hour, so one asset's quotes are spread over all of its files. This copy
holds the same rows sorted by asset. Parquet keeps the smallest and largest id of each row
group, and a Bloom filter of its ids, so a lookup skips nearly all other assets' data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from marketlake.sources.silver import read_silver
from marketlake.sources.tables import scratch_path, table_path
from marketlake.sources.versions import current_folder, publish_version


def store_by_asset(silver: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Replaces the copy at ``path`` by all rows of ``silver``, in one step at the end.

    Files are cut by asset and time, so an asset with very many quotes has several files to itself.
    """
    spark = silver.sparkSession
    order = ["id", "ingest_date", "ingest_hour", "ingest_ts_utc"]
    rows = silver.repartitionByRange(*order).sortWithinPartitions(*order)
    publish_version(spark, path, lambda folder: (
        rows.write.option("parquet.block.size", row_group_bytes).option("parquet.bloom.filter.enabled#id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true").parquet(folder)))


def read_asset(spark: SparkSession, path: str, asset_id: str) -> DataFrame:
    """Every stored quote of one asset, all columns unchanged; ids compare exactly."""
    return spark.read.schema(SILVER_SCHEMA).parquet(current_folder(spark, path)).where(F.col("id") == F.lit(asset_id)).select(*SILVER_COLUMNS)


def asset_history(spark: SparkSession, tables_dir: str, asset_id: str = "stablemark", path: str | None = None) -> DataFrame:
    """Stores the lake's Silver by asset and looks one asset up in it."""
    path = path or scratch_path(spark, "silver-by-asset")
    store_by_asset(read_silver(spark, table_path(tables_dir, "silver_quotes")), path)
    return read_asset(spark, path, asset_id)
