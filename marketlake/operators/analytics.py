"""Market analytics over Silver and Gold: OHLC, changes, rolling means, closes,
volatility, quantiles, EMA, forecasts, as-of prices and return correlations.

Per-asset series are first reduced with partial aggregates (per asset and hour
or day), so windows ordered in time only ever see one row per bucket: a hot
asset that carries a large share of all quotes is collapsed on the map side
before anything is grouped by asset.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timeparse import (
    hour_bucket_start,
    parse_iso_timestamp,
    partition_hour_value,
    utc_date_text,
    utc_hour_text,
)
from marketlake.sources.tables import materialize
from marketlake.operators.gold import (
    TIE_BREAK_COLUMNS,
    daily_aggregates,
    hourly_aggregates,
    latest_snapshot,
    newest_per_key,
    with_event_time,
)

HOUR_MICROS = 3_600_000_000


def _valid_price(c: str = "current_price") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def hourly_rows(silver: DataFrame) -> DataFrame:
    """Silver rows usable for hourly Gold: id, symbol, date and integer hour all present."""
    rows = silver.withColumn("ingest_hour_text", F.col("ingest_hour")).withColumn(
        "ingest_hour", partition_hour_value("ingest_hour")
    )
    return rows.where(
        F.col("id").isNotNull() & F.col("symbol").isNotNull()
        & F.col("ingest_date").isNotNull() & F.col("ingest_hour").isNotNull()
    )


def hourly_ohlc(silver: DataFrame) -> DataFrame:
    """Open, high, low, close and sample count of each asset's price per hour.

    Open is the price at the earliest event time (smallest price among ties),
    close the price at the latest (largest price among ties).
    """
    rows = with_event_time(hourly_rows(silver)).where(_valid_price() & F.col("event_ts").isNotNull())
    keys = ["id", "symbol", "ingest_date", "ingest_hour"]
    return rows.groupBy(*keys).agg(
        F.min(F.struct("event_ts", "current_price")).alias("__first"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max(F.struct("event_ts", "current_price")).alias("__last"),
        F.count(F.lit(1)).alias("samples"),
    ).select(
        *keys,
        F.col("__first.current_price").alias("open"),
        "high",
        "low",
        F.col("__last.current_price").alias("close"),
        "samples",
    )


def _change_columns(prev: str = "prev_avg_price") -> list[Column]:
    change = F.col("avg_price") - F.col(prev)
    pct = F.when(F.col(prev).isNull() | (F.col(prev) == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * change / F.col(prev)
    )
    return [change.alias("change"), pct.alias("change_pct")]


def hourly_price_change(silver: DataFrame) -> DataFrame:
    """Hourly mean price against the asset's previous hour with data."""
    hourly = hourly_aggregates(silver)
    w = Window.partitionBy("id", "symbol").orderBy("ingest_date", "ingest_hour")
    bucket = F.unix_micros(hour_bucket_start("ingest_date", "ingest_hour"))
    with_prev = (
        hourly.withColumn("__bucket", bucket)
        .withColumn("prev_avg_price", F.lag("avg_price").over(w))
        .withColumn("__prev_bucket", F.lag("__bucket").over(w))
        .withColumn("__has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    )
    hours_between = F.when(
        F.col("__has_prev"), F.floor((F.col("__bucket") - F.col("__prev_bucket")) / F.lit(HOUR_MICROS))
    ).cast("long")
    return with_prev.select(
        "id", "symbol", "ingest_date", "ingest_hour", "avg_price", "prev_avg_price",
        hours_between.alias("hours_between"), *_change_columns(),
    )


def daily_price_change(silver: DataFrame) -> DataFrame:
    """Daily mean price against the asset's previous day with data."""
    daily = daily_aggregates(silver)
    w = Window.partitionBy("id", "symbol").orderBy("ingest_date")
    with_prev = daily.withColumn("prev_avg_price", F.lag("avg_price").over(w)).withColumn(
        "__prev_date", F.lag("ingest_date").over(w)
    )
    days = F.datediff(F.col("ingest_date").try_cast("date"), F.col("__prev_date").try_cast("date")).cast("long")
    return with_prev.select(
        "id", "symbol", "ingest_date", "avg_price", "prev_avg_price",
        days.alias("days_between"), *_change_columns(),
    )


def rolling_24h_avg_price(silver: DataFrame) -> DataFrame:
    """Mean price over each asset's bucket and the 23 hours before it, at every hour with data."""
    rows = hourly_rows(silver).where(_valid_price())
    day_start = F.concat(F.col("ingest_date"), F.lit("T00:00:00+00:00")).try_cast("timestamp")
    bucket_hour = F.floor(F.unix_micros(day_start) / F.lit(HOUR_MICROS)) + F.col("ingest_hour")
    per_hour = (
        rows.withColumn("__b", bucket_hour)
        .where(F.col("__b").isNotNull())
        .groupBy("id", "symbol", "ingest_date", "ingest_hour", "__b")
        .agg(F.sum("current_price").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy("id", "symbol").orderBy("__b").rangeBetween(-23, 0)
    return per_hour.select(
        "id", "symbol", "ingest_date", "ingest_hour",
        (F.sum("__sum").over(w) / F.sum("__n").over(w)).alias("avg_24h"),
        F.sum("__n").over(w).cast("long").alias("rows_24h"),
    )


def daily_close_rows(silver: DataFrame) -> DataFrame:
    """Each asset's last whole Silver row of every stored day."""
    timed = with_event_time(silver).where(F.col("id").isNotNull())
    newest = newest_per_key(timed, ["id", "ingest_date"], [F.col("event_ts").desc_nulls_last()], TIE_BREAK_COLUMNS)
    return newest.where(F.col("event_ts").isNotNull())


def daily_close_snapshot(silver: DataFrame) -> DataFrame:
    """Each asset's last Silver quote of every day."""
    return daily_close_rows(silver).select(
        "id", "ingest_date", "symbol", "vs_currency", "ingest_ts_utc",
        "current_price", "market_cap", "market_cap_rank", "total_volume",
    )


def daily_rank_changes(silver: DataFrame) -> DataFrame:
    """Day-over-day change of each asset's market-cap rank at its daily close."""
    closes = daily_close_rows(silver).select("id", "ingest_date", "market_cap_rank")
    w = Window.partitionBy("id").orderBy("ingest_date")
    prev = F.lag("market_cap_rank").over(w)
    return closes.select(
        "id", "ingest_date", "market_cap_rank", prev.alias("prev_rank"),
        (prev - F.col("market_cap_rank")).cast("int").alias("rank_change"),
    )


def _daily_price_rows(silver: DataFrame) -> DataFrame:
    return silver.where(
        F.col("id").isNotNull() & F.col("symbol").isNotNull() & F.col("ingest_date").isNotNull() & _valid_price()
    )


def daily_price_volatility(silver: DataFrame) -> DataFrame:
    """Sample standard deviation and relative range of each asset's price per day."""
    agg = _daily_price_rows(silver).groupBy("id", "symbol", "ingest_date").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("current_price").alias("mean_price"),
        F.stddev_samp("current_price").alias("stddev_price"),
        F.max("current_price").alias("__max"),
        F.min("current_price").alias("__min"),
    )
    range_pct = F.when(F.col("mean_price") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("__max") - F.col("__min")) / F.col("mean_price")
    )
    return agg.select(
        "id", "symbol", "ingest_date", "samples", "mean_price",
        F.when(F.col("samples") > 1, F.col("stddev_price")).alias("stddev_price"),
        range_pct.alias("range_pct"),
    )


def approx_daily_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each asset's price per day.

    Uses Spark's mergeable quantile sketch, whose rank error is at most
    ``samples / accuracy`` positions.
    """
    agg = _daily_price_rows(silver).groupBy("id", "symbol", "ingest_date").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("current_price", [0.5, 0.95], accuracy).alias("__q"),
    )
    return agg.select(
        "id", "symbol", "ingest_date", "samples",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"),
    )


def approx_distinct_assets_per_hour(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct-id estimate per stored partition."""
    return silver.groupBy("ingest_date", "ingest_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("approx_assets"),
    )


EMA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ingest_date", T.StringType()),
        T.StructField("ingest_hour", T.IntegerType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("ema", T.DoubleType()),
    ]
)


def _ema_of_series(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ingest_date", "ingest_hour"], kind="mergesort")
        pdf = pdf.assign(ema=pdf["avg_price"].ewm(alpha=alpha, adjust=False).mean())
        return pdf[["id", "symbol", "ingest_date", "ingest_hour", "avg_price", "ema"]]

    return run


def hourly_price_ema(silver: DataFrame, span: int = 24) -> DataFrame:
    """Exponential moving average of each asset's hourly mean price, alpha = 2 / (span + 1).

    The recursion runs per (id, symbol) over the hourly Gold series, which has
    at most one row per hour, in an Arrow-batched pandas function.
    """
    alpha = 2.0 / (span + 1)
    hourly = hourly_aggregates(silver).where(F.col("avg_price").isNotNull() & ~F.isnan("avg_price"))
    series = hourly.select("id", "symbol", "ingest_date", "ingest_hour", "avg_price")
    return series.groupBy("id", "symbol").applyInPandas(_ema_of_series(alpha), EMA_SCHEMA)


FORECAST_SCHEMA = (
    "id string, vs_currency string, last_ingest_date string, last_ingest_hour int, last_avg_price double, "
    "forecast_price double, history_hours long, backtest_mape double, naive_mape double"
)
#: Weights of the newest hour in the moving averages to choose from; 1 is "same as last hour".
FORECAST_WEIGHTS = (1.0, 0.5, 0.2, 0.1, 0.05)


def holt_one_step(values: np.ndarray, alpha: float, beta: float) -> tuple[np.ndarray, float]:
    """Holt's linear trend: one-step-ahead predictions for each point and the next forecast.

    The level starts at the second value and the trend at the first
    difference, so ``predictions[i]`` (from index 2 on) is made only from the
    values before ``i``; earlier points have no prediction (NaN).
    """
    n = len(values)
    predictions = np.full(n, np.nan)
    if n == 0:
        return predictions, float("nan")
    if n == 1:
        return predictions, float(values[0])
    level, trend = values[1], values[1] - values[0]
    for i in range(2, n):
        predictions[i] = level + trend
        new_level = alpha * values[i] + (1.0 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1.0 - beta) * trend
        level = new_level
    return predictions, float(level + trend)


def _mape(actual: np.ndarray, predicted: np.ndarray) -> float:
    mask = ~np.isnan(predicted) & (actual != 0)
    if not mask.any():
        return float("nan")
    return float(np.mean(np.abs((actual[mask] - predicted[mask]) / actual[mask])) * 100.0)


def _forecast_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["ingest_date", "ingest_hour"], kind="mergesort")
    prices = pdf["avg_price"]
    values = prices.to_numpy(dtype="float64")
    options = []
    for weight in FORECAST_WEIGHTS:
        level = prices.ewm(alpha=weight, adjust=False).mean().to_numpy()
        options.append((np.concatenate([[np.nan], level[:-1]]), float(level[-1])))
    options.append(holt_one_step(values, alpha=0.5, beta=0.1))
    half = len(values) // 2
    errors = [_mape(values[2:half], predicted[2:half]) for predicted, _ in options]
    predicted, ahead = options[0 if np.isnan(errors).any() else int(np.argmin(errors))]
    last = pdf.iloc[-1]
    return pd.DataFrame({
        "id": [last["id"]],
        "vs_currency": [last["vs_currency"]],
        "last_ingest_date": [last["ingest_date"]],
        "last_ingest_hour": [int(last["ingest_hour"])],
        "last_avg_price": [values[-1]],
        "forecast_price": [ahead],
        "history_hours": [len(values)],
        "backtest_mape": [_mape(values[half:], predicted[half:])],
        "naive_mape": [_mape(values[half:], options[0][0][half:])],
    })


def hourly_price_forecast(silver: DataFrame) -> DataFrame:
    """Next-hour mean price of each asset in each quote currency, from its hourly means.

    For every series the earlier half of its hours chooses between "same as last hour",
    moving averages and a linear trend. ``backtest_mape`` is the choice's mean error in
    percent over the later half, beside that of "same as last hour" (``naive_mape``).
    """
    hour = ["id", "vs_currency", "ingest_date", F.col("ingest_hour").try_cast("int").alias("ingest_hour")]
    series = (
        silver.where("id is not null and current_price is not null and not isnan(current_price)")
        .groupBy(*hour).agg(F.avg("current_price").alias("avg_price"))
        .where(hour_bucket_start("ingest_date", "ingest_hour").isNotNull())
    )
    found = series.groupBy("id", "vs_currency").applyInPandas(_forecast_series, FORECAST_SCHEMA)
    start = hour_bucket_start("last_ingest_date", "last_ingest_hour") + F.expr("INTERVAL 1 HOUR")
    return found.withColumn("forecast_hour_start", start)


def snapshot_top_market_cap(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest assets by market cap per quote currency, from latest rows per currency."""
    latest = latest_snapshot(silver, keys=("id", "vs_currency"))
    latest = latest.where(F.col("market_cap").isNotNull() & ~F.isnan("market_cap"))
    w = Window.partitionBy("vs_currency").orderBy(F.col("market_cap").desc(), F.col("id").asc())
    ranked = latest.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= n)
    return ranked.select(
        "vs_currency", F.col("rank_no").cast("int").alias("rank_no"), "id", "symbol",
        "current_price", "market_cap", "ingest_ts_utc",
    )


def stale_assets(silver: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Assets whose latest quote is over ``max_age_hours`` older than the newest quote anywhere."""
    timed = with_event_time(silver).where(F.col("event_ts").isNotNull())
    # One row per asset, checkpointed so Silver is scanned once for both the
    # per-asset times and the newest time overall.
    last = materialize(timed.groupBy("id").agg(F.max("event_ts").alias("last_seen")))
    newest = last.agg(F.max("last_seen")).first()[0]
    if newest is None:
        return last.where(F.lit(False)).select("id", "last_seen", F.lit(None).cast("double").alias("hours_stale"))
    newest_col = F.lit(newest).cast("timestamp")
    age_micros = F.unix_micros(newest_col) - F.unix_micros(F.col("last_seen"))
    return last.where(F.col("last_seen") < newest_col - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")).select(
        "id", "last_seen", (age_micros / F.lit(float(HOUR_MICROS))).alias("hours_stale")
    )


def asset_lifetime(silver: DataFrame) -> DataFrame:
    """Per asset: first and last quote time, rows, active days and currencies."""
    timed = with_event_time(silver)
    return timed.groupBy("id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingest_date").alias("days"),
        F.array_sort(F.collect_set("vs_currency")).alias("currencies"),
    )


def asset_symbol_history(silver: DataFrame) -> DataFrame:
    """Symbols carried by assets that have had two or more, with their time spans and names."""
    timed = with_event_time(silver).where(
        F.col("id").isNotNull() & F.col("symbol").isNotNull() & F.col("event_ts").isNotNull()
    )
    per_symbol = timed.groupBy("id", "symbol").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )
    symbols = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return per_symbol.withColumn("__symbols", symbols).where(F.col("__symbols") >= 2).drop("__symbols")


def mixed_currency_groups(silver: DataFrame) -> DataFrame:
    """Hourly Gold groups whose rows are quoted in two or more currencies."""
    rows = hourly_rows(silver)
    grouped = rows.groupBy("id", "symbol", "ingest_date", "ingest_hour").agg(
        F.array_sort(F.collect_set("vs_currency")).alias("currencies"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.size("currencies") >= 2)


def asof_prices_at_triggers(silver: DataFrame, triggers: DataFrame) -> DataFrame:
    """For each scheduler fire, every asset's latest known price at or before the fire.

    An as-of join with one scan of Silver, no cross join and no per-asset sort
    of raw rows:

    1. each quote finds its place among the fire times of its own UTC hour: how
       many of them came before it (a join with one row per hour, so that no
       quote is repeated for the fires of its hour);
    2. one partial aggregate keeps the best quote per asset, hour and place;
       this collapses a hot asset on the map side;
    3. these become running bests per asset; each holds for the fire times from
       its own place up to that of the asset's next one, in whichever hour;
    4. the fires of those times take the running best as their answer.

    Ties on time go to the larger price, then the greater currency.
    """
    quote = F.struct("quote_ts", "current_price", "vs_currency")
    fires = triggers.select("trigger_id", "fired_at").distinct()
    fire_hour = F.floor(F.unix_micros("fired_at") / F.lit(HOUR_MICROS))
    times = triggers.groupBy(fire_hour.alias("hour_no")).agg(F.array_sort(F.collect_set("fired_at")).alias("times"))
    last_fire_hour = triggers.select(F.max(fire_hour)).scalar()
    quotes = (
        silver.where(F.col("id").isNotNull() & _valid_price())
        .withColumn("quote_ts", parse_iso_timestamp("ingest_ts_utc"))
        .where(F.col("quote_ts").isNotNull())
        .withColumn("hour_no", F.floor(F.unix_micros("quote_ts") / F.lit(HOUR_MICROS)))
        .select("id", "hour_no", "quote_ts", "current_price", "vs_currency")
    )
    earlier = F.size(F.filter("times", lambda t: t < F.col("quote_ts")))
    bests = (
        quotes.join(times, "hour_no", "left").withColumn("place", F.when(F.col("times").isNull(), 0).otherwise(earlier))
        .groupBy("id", "hour_no", "place").agg(F.max(quote).alias("best"))
    )
    w = Window.partitionBy("id").orderBy("hour_no", "place")
    running = bests.select(
        "id", "hour_no", "place",
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best"),
        F.lead("hour_no").over(w).alias("next_hour"), F.lead("place").over(w).alias("next_place"),
    )
    upto = F.least("next_hour", last_fire_hour)
    spans = running.where(upto >= F.col("hour_no")).withColumn("in_hour", F.explode(F.sequence("hour_no", upto)))
    first = F.when(F.col("in_hour") == F.col("hour_no"), F.col("place")).otherwise(0)
    stop = F.when(F.col("in_hour") == F.col("next_hour"), F.col("next_place")).otherwise(F.size("times"))
    best = (
        spans.join(times.withColumnRenamed("hour_no", "in_hour"), "in_hour")
        .select("id", "best", F.explode(F.slice("times", first + 1, stop - first)).alias("fired_at"))
        .join(fires, "fired_at")
    )
    age = F.floor((F.unix_micros("fired_at") - F.unix_micros(F.col("best.quote_ts"))) / F.lit(1_000_000))
    return best.select(
        "trigger_id", "id", "fired_at",
        F.col("best.quote_ts").alias("quote_ts"),
        F.col("best.current_price").alias("current_price"),
        F.col("best.vs_currency").alias("vs_currency"),
        age.cast("long").alias("age_seconds"),
    )


PAIR_SUMS_SCHEMA = "id_a string, id_b string, n long, sa double, sb double, saa double, sbb double, sab double"
#: A task holds the returns of two blocks of assets over one span of hours.
HOURS_PER_SPAN = 10_000


def _pair_sums(key: tuple, returns: pd.DataFrame) -> pd.DataFrame:
    """Sums over shared hours for each pair of assets, one from either block, as matrix products."""
    returns = returns[returns["r"].notna()]
    hours, _ = pd.factorize(returns["bucket"])
    columns, ids = pd.factorize(returns["id"], sort=True)
    block = np.zeros(len(ids), "int64")
    block[columns] = returns["block"]
    present, x = np.zeros((2, hours.max(initial=-1) + 1, len(ids)))
    present[hours, columns] = 1.0
    x[hours, columns] = returns["r"]
    n, sums, squares, products = present.T @ present, x.T @ present, (x * x).T @ present, x.T @ x
    wanted = (block[:, None] != block) == (key[0] != key[1])
    a, b = np.nonzero(np.triu(wanted & (n > 0), k=1))
    ids = np.asarray(ids, dtype=object)
    return pd.DataFrame({
        "id_a": ids[a], "id_b": ids[b], "n": n[a, b].astype("int64"), "sa": sums[a, b], "sb": sums[b, a],
        "saa": squares[a, b], "sbb": squares[b, a], "sab": products[a, b],
    })


def hourly_log_returns(silver: DataFrame, currency: str = "usd") -> DataFrame:
    """Per asset and UTC hour bucket: ln of the mean price over the previous bucket's."""
    rows = silver.withColumn("ingest_hour", partition_hour_value("ingest_hour")).where(
        F.col("id").isNotNull() & F.col("ingest_date").isNotNull() & F.col("ingest_hour").isNotNull()
        & (F.col("vs_currency") == F.lit(currency)) & (F.col("current_price") > 0) & ~F.isnan("current_price")
    )
    day_start = F.concat(F.col("ingest_date"), F.lit("T00:00:00+00:00")).try_cast("timestamp")
    bucket = F.floor(F.unix_micros(day_start) / F.lit(HOUR_MICROS)) + F.col("ingest_hour")
    prices = (
        rows.withColumn("bucket", bucket)
        .where(F.col("bucket").isNotNull())
        .groupBy("id", "bucket")
        .agg(F.avg("current_price").alias("p"))
    )
    # Each asset's hourly series is at most one row per hour, so the previous
    # bucket comes from a window over that short series, not from a self-join.
    w = Window.partitionBy("id").orderBy("bucket")
    with_prev = prices.withColumn("__prev_bucket", F.lag("bucket").over(w)).withColumn("__p_prev", F.lag("p").over(w))
    return with_prev.where(F.col("__prev_bucket") == F.col("bucket") - 1).select(
        "id", "bucket", F.log(F.col("p") / F.col("__p_prev")).alias("r")
    )


def hourly_return_correlation(silver: DataFrame, min_buckets: int = 24, assets_per_block: int = 200) -> DataFrame:
    """Pearson correlation of every asset pair's hourly log returns in US dollars.

    Pairs use the hours in which both assets have a return. Assets are dealt into blocks of
    about ``assets_per_block``, and each pair of blocks is one task for every span of hours,
    so memory stays the same for any number of assets and hours.
    """
    returns = materialize(hourly_log_returns(silver))
    blocks = max(1, -(-returns.agg(F.count_distinct("id")).first()[0] // assets_per_block))
    dealt = returns.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    tasks = [F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
             F.floor(F.col("bucket") / HOURS_PER_SPAN).alias("span")]
    stats = dealt.groupBy(*tasks).applyInPandas(_pair_sums, PAIR_SUMS_SCHEMA)
    sums = stats.groupBy("id_a", "id_b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
    var_a = F.col("n") * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = F.col("n") * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = F.col("n") * F.col("sab") - F.col("sa") * F.col("sb")
    # The sums of a series that never changes leave a rounding error instead of zero.
    moves = (var_a > 1e-12 * F.col("n") * F.col("saa")) & (var_b > 1e-12 * F.col("n") * F.col("sbb"))
    corr = F.when(moves, cov / F.sqrt(var_a * var_b))
    return sums.where(F.col("n") >= min_buckets).select(
        "id_a", "id_b", F.col("n").cast("long").alias("n"), corr.alias("corr")
    )


def hourly_vwap(silver: DataFrame) -> DataFrame:
    """Volume-weighted mean price of each asset per hour and quote currency.

    Each sampled price is weighted by the quote's reported trading volume;
    rows lacking a usable price or a positive volume carry no weight. Rows
    are kept as in hourly Gold (id, symbol, date and integer hour present).
    """
    rows = hourly_rows(silver).where(
        _valid_price() & F.col("total_volume").isNotNull() & ~F.isnan("total_volume") & (F.col("total_volume") > 0)
    )
    agg = rows.groupBy("id", "symbol", "vs_currency", "ingest_date", "ingest_hour").agg(
        F.sum(F.col("current_price") * F.col("total_volume")).alias("__pv"),
        F.sum("total_volume").alias("volume"),
        F.count(F.lit(1)).alias("samples"),
    )
    return agg.select(
        "id", "symbol", "vs_currency", "ingest_date", "ingest_hour",
        (F.col("__pv") / F.col("volume")).alias("vwap"), "volume", "samples",
    )


def currency_cross_check(silver: DataFrame, base: str = "usd", tolerance_pct: float = 10.0) -> DataFrame:
    """Implied exchange rates of each asset against the market rate of its hour.

    For every asset quoted in the ``base`` currency and in another currency in
    the same UTC hour, the ratio of its mean prices is the rate that asset
    implies; the median of those ratios over all assets of the hour is the
    market rate. An asset far from the market rate points at a quote filed
    under the wrong currency. Symbols are pooled; currencies compare exactly.
    """
    keys = ["id", "ingest_date", "ingest_hour"]
    rows = silver.withColumn("ingest_hour", partition_hour_value("ingest_hour")).where(
        F.col("id").isNotNull() & F.col("ingest_date").isNotNull() & F.col("ingest_hour").isNotNull()
        & F.col("vs_currency").isNotNull() & (F.col("current_price") > 0) & ~F.isnan("current_price")
    )
    means = rows.groupBy(*keys, "vs_currency").agg(F.avg("current_price").alias("price"))
    # Windows over an asset's few currencies in one hour, then over one hour's
    # assets in one currency, replace the self-join and the join back.
    per_asset_hour = Window.partitionBy(*keys)
    base_price = F.max(F.when(F.col("vs_currency") == F.lit(base), F.col("price"))).over(per_asset_hour)
    implied = (
        means.withColumn("__base", base_price)
        .where((F.col("vs_currency") != F.lit(base)) & F.col("__base").isNotNull())
        .select(*keys, F.col("vs_currency").alias("currency"), (F.col("price") / F.col("__base")).alias("implied_rate"))
    )
    per_hour_currency = Window.partitionBy("ingest_date", "ingest_hour", "currency")
    market = implied.withColumn("market_rate", F.median("implied_rate").over(per_hour_currency)).withColumn(
        "assets", F.count(F.lit(1)).over(per_hour_currency)
    )
    deviation = F.lit(100.0) * (F.col("implied_rate") / F.col("market_rate") - F.lit(1.0))
    return market.select(
        "id", "ingest_date", "ingest_hour", "currency", "implied_rate", "market_rate", "assets",
        deviation.alias("deviation_pct"), (F.abs(deviation) > F.lit(tolerance_pct)).alias("suspect"),
    )


def snapshot_history(silver: DataFrame) -> DataFrame:
    """Each asset's latest daily close as of every day, for point-in-time joins.

    For every day from an asset's first stored day with a close to the last
    stored day in Silver, the row is the asset's close of the latest stored day
    at or before it; ``days_carried`` says how many days that close is old.
    Closes are one row per asset and day, so each asset's series is short;
    each close is spread over the days up to the asset's next close with a
    sequence, without joining assets to a calendar.
    """
    closes = daily_close_rows(silver).withColumn("close_day", F.col("ingest_date").try_cast("date")).where(
        F.col("close_day").isNotNull()
    )
    last_day = silver.select(F.max(F.col("ingest_date").try_cast("date"))).scalar()
    w = Window.partitionBy("id").orderBy("close_day")
    until = F.coalesce(F.date_sub(F.lead("close_day").over(w), 1), last_day)
    spread = closes.withColumn("__until", until).where(F.col("__until") >= F.col("close_day"))
    days = spread.withColumn("as_of_date", F.explode(F.sequence("close_day", "__until", F.expr("INTERVAL 1 DAY"))))
    return days.select(
        "as_of_date",
        "id",
        F.col("ingest_date").alias("close_date"),
        F.datediff("as_of_date", "close_day").cast("int").alias("days_carried"),
        "symbol",
        "vs_currency",
        "ingest_ts_utc",
        "current_price",
        "market_cap",
        "market_cap_rank",
    )


def hourly_volume_profile(reports: DataFrame) -> DataFrame:
    """Share of each asset's reported 24-hour volume by quote currency per UTC hour.

    Repeated deliveries count once and reports without a finite volume of at least 0 not at all.
    Each report already covers 24 hours, so a venue's reports within an hour are averaged, then venues are added
    up. The share is NULL where the asset has no volume in the hour.
    """
    usable = reports.where((F.col("volume_24h") >= 0) & (F.col("volume_24h") < float("inf"))).select(
        "report_id", F.col("asset_id").alias("id"), "venue", "volume_24h",
        F.translate("quote_currency", ascii_uppercase, ascii_lowercase).alias("quote_currency"),
        utc_date_text("reported_at").alias("ingest_date"), utc_hour_text("reported_at").cast("int").alias("ingest_hour"),
    ).distinct()
    keys = ["id", "ingest_date", "ingest_hour", "quote_currency"]
    volumes = usable.groupBy(*keys, "venue").agg(F.avg("volume_24h").alias("volume")).groupBy(*keys).agg(F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("id", "ingest_date", "ingest_hour"))
    return volumes.withColumn("share", F.col("volume") / F.nullif(total, F.lit(0.0)))
