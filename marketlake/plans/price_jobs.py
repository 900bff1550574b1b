"""Jobs on price history: cleaning downloaded charts, and summaries of Silver's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.outliers import judge_points, usable_points
from marketlake.operators.price_summaries import hourly_price_summaries, trailing_price_quantiles
from marketlake.schemas import PARTITION_COLUMNS
from marketlake.sources.silver import read_silver
from marketlake.sources.tables import materialize, read_table, scratch_path, table_path

SUMMARY_SCHEMA = "id STRING, vs_currency STRING, samples BIGINT, prices BINARY, ingest_date STRING, ingest_hour STRING"


def clean_price_history(points: DataFrame, clean_path: str) -> DataFrame:
    """Replaces the history at ``clean_path`` by the usable points without outliers; returns the outliers."""
    judged = materialize(judge_points(usable_points(points)))
    judged.where("not is_outlier").drop("median_price", "is_outlier").write.mode("overwrite").parquet(clean_path)
    return judged.where("is_outlier").drop("is_outlier")


def outlier_quotes(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Bad prints in the lake's downloaded price history, with the median price around each."""
    return clean_price_history(read_table(spark, tables_dir, "price_points"), clean_path or scratch_path(spark, "price-history"))


def summarise_prices(silver: DataFrame, summaries_path: str) -> None:
    """Stores the price summaries of Silver hours; each hour in ``silver`` replaces its own summaries only."""
    (
        hourly_price_summaries(silver).repartition(*PARTITION_COLUMNS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(summaries_path)
    )


def read_price_summaries(spark: SparkSession, summaries_path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summaries_path)


def range_price_quantiles(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Price quantiles of every trailing week, from stored summaries of Silver's hours alone."""
    summaries_path = summaries_path or scratch_path(spark, "price-summaries")
    summarise_prices(read_silver(spark, table_path(tables_dir, "silver_quotes")), summaries_path)
    return trailing_price_quantiles(read_price_summaries(spark, summaries_path))
