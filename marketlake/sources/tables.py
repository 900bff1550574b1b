"""Access to the lake's tables stored as Parquet under one folder.

A lake folder holds one Parquet table per dataset (``silver_quotes``,
``bronze_objects``, ``responses``, ``watchlists``, ``hour_triggers``). Jobs take
that folder as an argument and read only the columns and rows they need, which
Spark pushes down into the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of a lake folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; one below the warehouse is used only when none is set."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def writer_uri(spark: SparkSession, path: str) -> str:
    """``path`` as the full URI that file writers on the executors need.

    A path without a scheme belongs to the cluster's default file system, as in
    Spark's own readers. Hadoop's names for S3 become the writers' ``s3://``.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return arrow_uri(hadoop_path.getFileSystem(conf).makeQualified(hadoop_path).toString())


def arrow_uri(uri: str) -> str:
    """A Hadoop URI in the spelling of Arrow's file systems."""
    scheme, colon, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme == "file":
        return f"file:///{rest.lstrip('/')}"
    return scheme + colon + rest


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Used where a side-effecting or expensive step must run exactly once: the
    result is read back from reliable storage, so a lost executor never
    recomputes it, and no later plan can be served an older cached copy.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for job output.

    Jobs that are asked to run without an explicit output location write there,
    so intermediate tables live on storage every executor can reach.
    """
    return f"{_checkpoint_root(spark)}/marketlake/{label}-{uuid.uuid4().hex[:12]}"
