"""Trading venues compared by their turnover in US dollars."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import parse_iso_timestamp, utc_date_text
from marketlake.operators.indices import silver_in_usd


def dollar_prices(silver: DataFrame) -> DataFrame:
    """``asset_id, at, price``: usable dollar prices of quotes with a readable time of their own."""
    quotes = silver_in_usd(silver).where("price_usd > 0 and price_usd < double('infinity')")
    return quotes.select(F.col("id").alias("asset_id"), parse_iso_timestamp("ingest_ts_utc").alias("at"), F.col("price_usd").alias("price")).where(
        "asset_id is not null and at is not null")


def priced_reports(reports: DataFrame, prices: DataFrame) -> DataFrame:
    """Reports with ``price``, the asset's latest at or before ``reported_at``, the largest of several at one time.

    Reports and prices of one asset meet day by day. What an asset was last worth before a day
    comes from a series with one row per day, so no task needs an asset's whole history.
    """
    rows = reports.withColumn("at", F.col("reported_at")).unionByName(
        prices.withColumn("is_price", F.lit(True)), allowMissingColumns=True).withColumn("day", utc_date_text("at"))
    days = rows.groupBy("asset_id", "day").agg(F.max(F.expr("if(is_price, struct(at, price), null)")).alias("last"))
    earlier = Window.partitionBy("asset_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("asset_id", "day", F.last("last.price", ignorenulls=True).over(earlier).alias("carried"))
    # At one time prices come before reports, the largest last.
    so_far = Window.partitionBy("asset_id", "day").orderBy("at", F.col("is_price").isNull(), "price").rowsBetween(Window.unboundedPreceding, 0)
    met = rows.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("is_price is null")
    return met.join(carried, ["asset_id", "day"]).withColumn("price", F.coalesce("price", "carried")).drop("carried", "is_price", "at")


def venue_turnover(pair_volumes: DataFrame, silver: DataFrame) -> DataFrame:
    """Each venue's turnover in US dollars per UTC day, and its share of all venues' turnover that day.

    A report covers 24 hours, so a pair's reports of one day are averaged before pairs are
    added up. Copies of a report count once; reports without a usable volume are left out.
    """
    usable = pair_volumes.where("volume_24h >= 0 and volume_24h < double('infinity')").dropDuplicates(["report_id"])
    reports = usable.select("reported_at", "venue", "asset_id", F.translate("quote_currency", ascii_uppercase, ascii_lowercase).alias("currency"), "volume_24h")
    pairs = priced_reports(reports, dollar_prices(silver)).groupBy("venue", "day", "asset_id", "currency").agg(
        F.avg(F.col("volume_24h") * F.col("price")).alias("value"), F.count("*").alias("reports"), F.count_if(F.col("price").isNull()).alias("unpriced"))
    venues = pairs.groupBy("venue", "day").agg(
        F.sum("value").alias("turnover_usd"), F.sum("reports").alias("reports"), F.sum("unpriced").alias("unpriced"))
    total = F.sum("turnover_usd").over(Window.partitionBy("day"))
    return venues.select(
        "venue", F.to_date("day").alias("day"), "turnover_usd", F.try_divide("turnover_usd", total).alias("share"), "reports", "unpriced")
