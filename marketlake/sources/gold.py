"""Gold sinks. Each Gold table is fully replaced on every refresh.

Hourly Gold is partitioned by ingest_date and the integer hour (folders such as
``ingest_hour=7``), daily Gold by ingest_date, and the latest snapshot is one
unpartitioned file with rows in ascending id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_partition(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash rows on the output partition keys so each partition is written by one task.

    The task count is fixed to the session's shuffle parallelism, which keeps
    every writer busy instead of letting adaptive execution merge the tiny
    Gold shuffle into a single task that writes every folder in turn.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *[F.col(k) for k in keys])


def _replace_partitioned(df: DataFrame, path: str, keys: list[str]) -> None:
    (
        cluster_by_partition(df, keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path.rstrip("/"))
    )


def write_hourly_gold(hourly: DataFrame, path: str) -> None:
    _replace_partitioned(hourly, path, ["ingest_date", "ingest_hour"])


def write_daily_gold(daily: DataFrame, path: str) -> None:
    _replace_partitioned(daily, path, ["ingest_date"])


def write_snapshot_file(snapshot: DataFrame, path: str) -> None:
    """One Parquet file sorted by id; the snapshot holds one row per asset."""
    snapshot.repartition(1).sortWithinPartitions("id").write.mode("overwrite").parquet(path.rstrip("/"))
