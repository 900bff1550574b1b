"""Session settings the lake's jobs are designed for.

The jobs themselves never change session settings; they only rely on
adaptive query execution being on (Spark's default). These helpers collect the
settings a deployment would pass at submit time, sized from the input volume.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def lake_conf(input_bytes: int | None = None, cores: int = 8, target_partition_mib: int = 256) -> dict[str, str]:
    """Spark settings for the lake, with shuffle parallelism sized from the input volume.

    Shuffle partitions are chosen so one partition holds about
    ``target_partition_mib`` of input (at least two waves of ``cores``); AQE then
    coalesces small partitions and splits skewed ones at run time.
    """
    if input_bytes:
        partitions = max(2 * cores, math.ceil(input_bytes / (target_partition_mib * MIB)))
    else:
        partitions = 2 * cores
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mib * MIB),
        "spark.sql.files.maxPartitionBytes": str(target_partition_mib * MIB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.parquet.compression.codec": "snappy",
    }


def lake_session(app_name: str = "marketlake", master: str | None = None, input_bytes: int | None = None,
                 cores: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :func:`lake_conf` applied (and any ``extra`` settings)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**lake_conf(input_bytes, cores), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
