"""Small summaries of Silver hours that add up to price quantiles over any range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timeparse import DATE_PATTERN

#: Size of the quantile sketches; ranks are off by about 0.4% of the prices.
SKETCH_SIZE = 800


def hourly_price_summaries(silver: DataFrame) -> DataFrame:
    """One row per Silver partition, asset and currency: ``samples`` and a sketch of the finite prices."""
    price, date = F.col("current_price"), F.col("ingest_date")
    finite = (price > float("-inf")) & (price < float("inf"))
    rows = silver.where(finite & date.rlike(DATE_PATTERN) & date.try_cast("date").isNotNull() & F.col("id").isNotNull() & F.col("vs_currency").isNotNull())
    return rows.groupBy("id", "vs_currency", "ingest_date", "ingest_hour").agg(
        F.count("*").alias("samples"), F.kll_sketch_agg_double("current_price", SKETCH_SIZE).alias("prices"))


def _quantiles(prices: Column) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(prices, F.lit(q / 100)).alias(f"p{q:02d}") for q in (5, 50, 95)]


def price_quantiles_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``id, vs_currency, samples, p05, p50, p95`` over a range of days, both included."""
    merged = summaries.where(F.col("ingest_date").between(first_day, last_day)).groupBy("id", "vs_currency").agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select("id", "vs_currency", "samples", *_quantiles(F.col("prices")))


def distinct_assets_between(summaries: DataFrame, first_day: str, last_day: str) -> int:
    """About how many assets have a price in a range of days, within 2% as a rule."""
    return summaries.where(F.col("ingest_date").between(first_day, last_day)).agg(F.approx_count_distinct("id", 0.01)).first()[0]


def trailing_price_quantiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Quantiles of the ``days`` days that end with each day on which an asset has a price."""
    daily = summaries.groupBy("id", "vs_currency", F.to_date("ingest_date").alias("day")).agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("prices").alias("prices"))
    ending = daily.withColumn("to_date", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = ending.groupBy("id", "vs_currency", "to_date").agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("prices").alias("prices"), F.max("day").alias("last"))
    return merged.where(F.col("last") == F.col("to_date")).select("id", "vs_currency", "to_date", "samples", *_quantiles(F.col("prices")))
