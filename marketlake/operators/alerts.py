"""Alerts on sharp price moves within minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import format_utc, parse_iso_timestamp

ALERT_COLUMNS = ["id", "vs_currency", "quote_ts", "price", "low", "high"]


def utc_hour_of(ts: Column | str) -> Column:
    """The UTC hour of an instant as sortable text."""
    return format_utc(ts, "yyyy-MM-dd'T'HH")


def timed_prices(silver: DataFrame) -> DataFrame:
    """``id, vs_currency, quote_ts, price``: one usable price for each quote, the largest of several at one time.

    Quotes need a non-empty id, a currency, a finite positive price and a readable time of their own.
    """
    price = F.col("current_price")
    rows = silver.where((F.col("id") != "") & F.col("vs_currency").isNotNull() & (price > 0) & (price < float("inf"))).select(
        "id", "vs_currency", parse_iso_timestamp("ingest_ts_utc").alias("quote_ts"), price.alias("price"))
    return rows.where("quote_ts is not null").groupBy("id", "vs_currency", "quote_ts").agg(F.max("price").alias("price"))


def price_alerts(prices: DataFrame, minutes: int = 15, percent: float = 1.0) -> DataFrame:
    """Prices at least ``percent`` above the lowest or below the highest of the last ``minutes``, their own included.

    ``minutes`` is at most 60. Each hour of an asset is looked at by itself, together with the last ``minutes`` of
    the hour before, so that no task needs an asset's whole history.
    """
    if not 0 < minutes <= 60:
        raise ValueError("minutes must be from 1 to 60")
    span = minutes * 60_000_000
    micros, hour = F.unix_micros("quote_ts"), F.lit(3_600_000_000)
    own, last = F.floor(micros / hour), F.floor((micros + span) / hour)
    spread = prices.withColumns({"micros": micros, "own": own}).withColumn("hour", F.explode(F.sequence(own, last)))
    before = Window.partitionBy("id", "vs_currency", "hour").orderBy("micros").rangeBetween(-span, 0)
    return (
        spread.withColumns({"low": F.min("price").over(before), "high": F.max("price").over(before)})
        .where((F.col("hour") == F.col("own"))
               & ((F.col("price") >= F.col("low") * (1 + percent / 100)) | (F.col("price") <= F.col("high") * (1 - percent / 100))))
        .select(*ALERT_COLUMNS)
    )
