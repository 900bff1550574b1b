"""Quotes made comparable: amounts in US dollars, and watchlists followed as indices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import partition_hour_start
from marketlake.operators.gold import with_event_time


def silver_in_usd(silver: DataFrame) -> DataFrame:
    """Every Silver row with its amounts in US dollars, at the rates that the quotes themselves imply.

    An asset quoted in dollars and in another currency in the same hour implies a rate; the
    median over the hour's assets counts. An hour without one takes that of the latest earlier
    hour. Before the first, or where currency or hour cannot be read, rate and amounts are NULL.
    """
    rows = silver.withColumn("__currency", F.translate("vs_currency", ascii_uppercase, ascii_lowercase)).withColumn(
        "__hour", partition_hour_start("ingest_date", "ingest_hour"))
    price = F.expr("if(id <> '' and current_price > 0 and current_price < double('infinity'), current_price, null)")
    means = rows.where("__hour is not null and __currency is not null").groupBy("id", "__currency", "__hour").agg(F.avg(price).alias("price"))
    in_usd = F.max(F.expr("if(__currency = 'usd', price, null)")).over(Window.partitionBy("id", "__hour"))
    # One row per currency and hour, so a currency's hours are a short series.
    hours = means.withColumn("in_usd", in_usd).where("__currency <> 'usd'").groupBy("__currency", "__hour").agg(
        F.median(F.col("price") / F.col("in_usd")).alias("rate"))
    rates = hours.select("__currency", "__hour", F.last("rate", ignorenulls=True).over(
        Window.partitionBy("__currency").orderBy("__hour")).alias("__rate"))
    rated = rows.join(rates, ["__currency", "__hour"], "left").withColumn("usd_rate", F.expr("if(__currency = 'usd', 1.0D, __rate)"))
    return rated.select(
        "ingest_ts_utc", "ingest_date", "ingest_hour", "vs_currency", "id", "symbol", "usd_rate",
        (F.col("current_price") / F.col("usd_rate")).alias("price_usd"),
        (F.col("market_cap") / F.col("usd_rate")).alias("market_cap_usd"),
        (F.col("total_volume") / F.col("usd_rate")).alias("total_volume_usd"),
    )


def watchlist_index(watchlists: DataFrame, silver: DataFrame) -> DataFrame:
    """Each watchlist as an index weighted by market cap, 100 on its first day with a quote.

    From one day to the next the level moves by the mean price change of the members known
    the day before, weighted by their market caps of that day. A member without quotes on a
    day keeps its last close, so it adds no change. Only days on which an asset was quoted are
    therefore joined with the lists; sums over them give the members and caps carried on.
    """
    usable = "{0} > 0 and {0} < double('infinity')"
    asset = Window.partitionBy("id", "vs_currency").orderBy("ingest_date")
    closes = (
        with_event_time(silver)
        .where(F.expr(usable.format("current_price")) & F.expr(usable.format("market_cap")) & F.col("event_ts").isNotNull())
        .groupBy("id", "vs_currency", "ingest_date").agg(F.max(F.struct("event_ts", "current_price", "market_cap")).alias("close"))
        .select("id", "vs_currency", "ingest_date", "close.current_price", "close.market_cap")
        .withColumn("price_before", F.lag("current_price").over(asset)).withColumn("cap_before", F.lag("market_cap").over(asset))
    )
    members = watchlists.select("watchlist_id", "vs_currency", F.col("asset_id").alias("id")).distinct()
    days = members.join(closes, ["id", "vs_currency"]).groupBy("watchlist_id", "vs_currency", "ingest_date").agg(
        F.count_if(F.col("cap_before").isNull()).alias("joined"),
        F.sum("market_cap").alias("cap"),
        F.coalesce(F.sum("cap_before"), F.lit(0.0)).alias("replaced"),
        F.coalesce(F.sum(F.expr("cap_before * (current_price / price_before)")), F.lit(0.0)).alias("moved"),
    )
    by_day = Window.partitionBy("watchlist_id", "vs_currency").orderBy("ingest_date")
    held_before = F.sum(F.col("cap") - F.col("replaced")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    change = (F.col("held_before") - F.col("replaced") + F.col("moved")) / F.col("held_before")
    return days.withColumn("held_before", held_before).withColumn("growth", F.coalesce(F.ln(change), F.lit(0.0))).select(
        "watchlist_id", "vs_currency", "ingest_date",
        F.sum("joined").over(by_day).alias("members"),
        (100 * F.exp(F.sum("growth").over(by_day))).alias("index_level"),
    )
