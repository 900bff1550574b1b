"""Read-only reports over a lake folder: each takes (spark, tables_dir) and
returns a DataFrame, reading only the tables and columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analytics, flatten, gold, gold_versions, indices, ingest, outages, quality, timing, venues
from marketlake.schemas import SILVER_SCHEMA
from marketlake.sources.tables import read_table, table_path


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes with the declared schema (partition keys as text)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(table_path(tables_dir, "silver_quotes"))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_objects")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlists")


def hour_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hour_triggers")


# Bronze element reports
def explode_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per asset element of every Bronze file, envelope repeated; empty files give one placeholder row."""
    return flatten.explode_assets(bronze(spark, tables_dir))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Bronze element's measures converted from text to DOUBLE (rank to INT), junk to NULL."""
    return flatten.lenient_cast_elements(bronze(spark, tables_dir))


def top_by_market_cap(spark: SparkSession, tables_dir: str, n: int = 250) -> DataFrame:
    """The n largest elements by market cap in each Bronze file, as the API's first page would hold."""
    return ingest.top_by_market_cap(bronze(spark, tables_dir), n)


# Captured responses
def dedupe_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses with repeated deliveries removed, one row per response_id."""
    return ingest.dedupe_responses(responses(spark, tables_dir))


def failed_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures that land nothing in Bronze, with reason 'http_error' or 'invalid_body'."""
    return ingest.failed_captures(responses(spark, tables_dir))


def ingest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landing capture: Bronze location, poll id, ids requested and items returned."""
    return ingest.ingest_receipts(responses(spark, tables_dir))


def body_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys carried by response elements, with JSON-null and string counts and whether Silver keeps them."""
    return ingest.body_field_inventory(responses(spark, tables_dir))


# Silver views and Gold variants
def filter_watchlist(spark: SparkSession, tables_dir: str, watchlist_id: int = 1) -> DataFrame:
    """Silver quotes of one watchlist's assets in that watchlist's quote currency."""
    return ingest.filter_watchlist(silver(spark, tables_dir), watchlists(spark, tables_dir), watchlist_id)


def hourly_aggregates_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly Gold with the quote currency as an extra key."""
    return gold.hourly_aggregates(silver(spark, tables_dir), extra_keys=("vs_currency",))


def latest_snapshot_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest whole Silver row per asset and quote currency."""
    return gold.latest_snapshot(silver(spark, tables_dir), keys=("id", "vs_currency"))


def watchlist_hourly_aggregates(spark: SparkSession, tables_dir: str, watchlist_id: int = 1) -> DataFrame:
    """Hourly Gold restricted to one watchlist's assets in its currency."""
    return gold.hourly_aggregates(filter_watchlist(spark, tables_dir, watchlist_id))


def resolve_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Silver row's event time (parsed text, else partition hour) and whether the fallback was used."""
    return timing.resolve_event_time(silver(spark, tables_dir))


def previous_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scheduler fire with the UTC date and hour before it."""
    return timing.previous_hour(hour_triggers(spark, tables_dir))


# Analytics
def hourly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close of each asset's sampled price per hour."""
    return analytics.hourly_ohlc(silver(spark, tables_dir))


def hourly_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted mean price of each asset per hour."""
    return analytics.hourly_vwap(silver(spark, tables_dir))


def currency_cross_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's implied exchange rate per hour against the hour's market-wide median rate."""
    return analytics.currency_cross_check(silver(spark, tables_dir))


def hourly_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean price against the asset's previous hour with data."""
    return analytics.hourly_price_change(silver(spark, tables_dir))


def daily_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean price against the asset's previous day with data."""
    return analytics.daily_price_change(silver(spark, tables_dir))


def rolling_24h_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour mean price of each asset at every hour it has data."""
    return analytics.rolling_24h_avg_price(silver(spark, tables_dir))


def daily_close_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's last Silver quote of every day."""
    return analytics.daily_close_snapshot(silver(spark, tables_dir))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's latest daily close as of every day up to the last stored day."""
    return analytics.snapshot_history(silver(spark, tables_dir))


def daily_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day movement of each asset's market-cap rank at its daily close."""
    return analytics.daily_rank_changes(silver(spark, tables_dir))


def daily_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation and relative range of each asset's price per day."""
    return analytics.daily_price_volatility(silver(spark, tables_dir))


def approx_daily_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each asset's price per day."""
    return analytics.approx_daily_price_quantiles(silver(spark, tables_dir))


def approx_distinct_assets_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct assets per stored Silver partition."""
    return analytics.approx_distinct_assets_per_hour(silver(spark, tables_dir))


def hourly_price_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential moving average (span 24) of each asset's hourly mean price."""
    return analytics.hourly_price_ema(silver(spark, tables_dir))


def hourly_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour mean price per asset from its hourly series, with held-out error."""
    return analytics.hourly_price_forecast(silver(spark, tables_dir))


def snapshot_top_market_cap(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n largest assets by market cap per quote currency, from latest rows."""
    return analytics.snapshot_top_market_cap(silver(spark, tables_dir), n)


def stale_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets whose latest quote is over a day older than the newest quote anywhere."""
    return analytics.stale_assets(silver(spark, tables_dir))


def asset_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: first and last quote, rows, active days and currencies."""
    return analytics.asset_lifetime(silver(spark, tables_dir))


def asset_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols carried by assets that have had more than one, with time spans and names."""
    return analytics.asset_symbol_history(silver(spark, tables_dir))


def mixed_currency_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly Gold groups whose quotes mix currencies."""
    return analytics.mixed_currency_groups(silver(spark, tables_dir))


def asof_prices_at_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each scheduler fire, every asset's latest price at or before it."""
    return analytics.asof_prices_at_triggers(silver(spark, tables_dir), hour_triggers(spark, tables_dir))


def hourly_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of assets' hourly log returns in US dollars (pairs with 24+ shared hours)."""
    return analytics.hourly_return_correlation(silver(spark, tables_dir))


# Data quality
def quarantine_bad_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze files that yield no Silver row, with the reason."""
    return quality.quarantine_bad_envelopes(bronze(spark, tables_dir))


def duplicate_bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of Bronze files with identical content under different keys."""
    return quality.duplicate_bronze_objects(bronze(spark, tables_dir))


def missing_assets_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested asset ids each Bronze poll did not return."""
    return quality.missing_assets_per_poll(bronze(spark, tables_dir))


def bronze_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hours within Bronze's range that hold no file."""
    return quality.bronze_hour_gaps(bronze(spark, tables_dir))


def late_bronze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze files that landed after their hour had closed."""
    return quality.late_bronze_files(bronze(spark, tables_dir))


def polling_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps over ten minutes between consecutive polls of each polling stream."""
    return quality.polling_gaps(bronze(spark, tables_dir))


def misfiled_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose own time lies outside their hour partition."""
    return quality.misfiled_silver_rows(silver(spark, tables_dir))


def silver_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, Silver rows against the rows its Bronze files would give."""
    return quality.silver_bronze_reconciliation(silver(spark, tables_dir), bronze(spark, tables_dir))


def silver_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and Silver column: rows, NULLs, NaNs and empty strings."""
    return quality.silver_null_profile(silver(spark, tables_dir))


def gold_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether hourly Gold adds up to daily Gold for each daily group."""
    return quality.gold_rollup_check(silver(spark, tables_dir))


def price_outside_24h_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes priced outside the API's own 24-hour range."""
    return quality.price_outside_24h_range(silver(spark, tables_dir))


def silver_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver partition with rows, distinct assets and time range."""
    return quality.silver_partition_inventory(silver(spark, tables_dir))


def dedupe_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Silver row once, with its number of copies."""
    return quality.dedupe_silver(silver(spark, tables_dir))


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist and day: listed assets and those seen in Silver in the list's currency."""
    return quality.watchlist_coverage(silver(spark, tables_dir), watchlists(spark, tables_dir))


def hourly_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each asset's reported 24-hour volume by quote currency per hour."""
    return analytics.hourly_volume_profile(read_table(spark, tables_dir, "pair_volumes"))


def silver_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver quote in US dollars, at the rates that the quotes imply."""
    return indices.silver_in_usd(silver(spark, tables_dir))


def watchlist_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watchlist as a daily index weighted by market cap."""
    return indices.watchlist_index(read_table(spark, tables_dir, "watchlists"), silver(spark, tables_dir))


def venue_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every venue's daily turnover in US dollars and its share of the market."""
    return venues.venue_turnover(read_table(spark, tables_dir, "pair_volumes"), silver(spark, tables_dir))


def api_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of the API in the pollers' call log."""
    return outages.api_outages(read_table(spark, tables_dir, "api_calls"))


def hourly_gold_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of hourly Gold since its first publication, with the time it was valid."""
    return gold_versions.hourly_gold_versions(bronze(spark, tables_dir))
