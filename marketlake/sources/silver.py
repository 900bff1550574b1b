"""Silver: typed quote rows in Parquet, partitioned by ingest_date and ingest_hour.

Silver is always read with the declared schema, so partition values stay the
exact folder text ('7' and '07' remain different partitions) and absent
columns read as NULL. Writes replace only the hour partitions present in the
written rows (dynamic partition overwrite), which makes reloading an hour
idempotent and leaves every other hour untouched. Jobs that rewrite the whole
history publish it as a new version; every function here works on the current one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import PARTITION_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from marketlake.sources.gold import cluster_by_partition
from marketlake.sources.versions import current_folder


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Reads Silver history with text partition keys, columns in Silver order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(current_folder(spark, path)).select(*SILVER_COLUMNS)


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in the files themselves (no declared schema applied).

    A store without files lacks no column.
    """
    try:
        return spark.read.parquet(current_folder(spark, path)).columns
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return SILVER_COLUMNS


def read_silver_if_any(spark: SparkSession, path: str) -> DataFrame:
    """Silver, or no rows where nothing has been written yet."""
    try:
        return read_silver(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], SILVER_SCHEMA).select(*SILVER_COLUMNS)


def write_silver_hours(silver: DataFrame, path: str, one_file_per_hour: bool = False) -> None:
    """Replaces the Silver partitions present in ``silver``; others stay as they are.

    Rows are grouped by hour partition before the write so that each task
    writes few hour folders. By default the grouping is an adaptive rebalance:
    small hours share a writer, and an hour far larger than the advisory
    partition size is split across several writers (several files), so one
    busy hour never lands in a single task. ``one_file_per_hour`` hashes every
    hour to exactly one writer instead, for compaction. Writing no rows
    changes nothing.
    """
    rows = silver.select(*SILVER_COLUMNS)
    if one_file_per_hour:
        rows = cluster_by_partition(rows, PARTITION_COLUMNS)
    else:
        rows = rows.hint("rebalance", *PARTITION_COLUMNS)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(current_folder(silver.sparkSession, path))
    )
