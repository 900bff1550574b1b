"""DuckDB statements of what the lake's queries return, gathered by query name.

The statements live beside the operators they describe; this module only
maps query names to them.
"""

from __future__ import annotations

from marketlake.operators import reference_sql as r
from marketlake.plans import reference_sql as j


def oracle_queries() -> dict[str, str]:
    return {
        "hourly_aggregates_by_currency": r.HOURLY_AGGREGATES_BY_CURRENCY_SQL,
        "latest_snapshot_by_currency": r.LATEST_SNAPSHOT_BY_CURRENCY_SQL,
        "filter_watchlist": r.FILTER_WATCHLIST_SQL,
        "watchlist_hourly_aggregates": r.WATCHLIST_HOURLY_AGGREGATES_SQL,
        "resolve_event_time": r.RESOLVE_EVENT_TIME_SQL,
        "previous_hour": r.PREVIOUS_HOUR_SQL,
        "explode_assets": r.EXPLODE_ASSETS_SQL,
        "lenient_cast": r.LENIENT_CAST_SQL,
        "top_by_market_cap": r.TOP_BY_MARKET_CAP_SQL,
        "quarantine_bad_envelopes": r.QUARANTINE_BAD_ENVELOPES_SQL,
        "dedupe_responses": r.DEDUPE_RESPONSES_SQL,
        "failed_captures": r.FAILED_CAPTURES_SQL,
        "ingest_receipts": r.INGEST_RECEIPTS_SQL,
        "hourly_ohlc": r.HOURLY_OHLC_SQL,
        "hourly_vwap": r.HOURLY_VWAP_SQL,
        "hourly_volume_profile": r.HOURLY_VOLUME_PROFILE_SQL,
        "currency_cross_check": r.CURRENCY_CROSS_CHECK_SQL,
        "silver_in_usd": r.SILVER_IN_USD_SQL,
        "watchlist_index": r.WATCHLIST_INDEX_SQL,
        "snapshot_history": r.SNAPSHOT_HISTORY_SQL,
        "hourly_price_change": r.HOURLY_PRICE_CHANGE_SQL,
        "daily_price_change": r.DAILY_PRICE_CHANGE_SQL,
        "rolling_24h_avg_price": r.ROLLING_24H_AVG_PRICE_SQL,
        "daily_close_snapshot": r.DAILY_CLOSE_SNAPSHOT_SQL,
        "daily_rank_changes": r.DAILY_RANK_CHANGES_SQL,
        "daily_price_volatility": r.DAILY_PRICE_VOLATILITY_SQL,
        "snapshot_top_market_cap": r.SNAPSHOT_TOP_MARKET_CAP_SQL,
        "stale_assets": r.STALE_ASSETS_SQL,
        "asset_lifetime": r.ASSET_LIFETIME_SQL,
        "asset_symbol_history": r.ASSET_SYMBOL_HISTORY_SQL,
        "mixed_currency_groups": r.MIXED_CURRENCY_GROUPS_SQL,
        "asof_prices_at_triggers": r.ASOF_PRICES_AT_TRIGGERS_SQL,
        "hourly_return_correlation": r.HOURLY_RETURN_CORRELATION_SQL,
        "polling_gaps": r.POLLING_GAPS_SQL,
        "duplicate_bronze_objects": r.DUPLICATE_BRONZE_OBJECTS_SQL,
        "missing_assets_per_poll": r.MISSING_ASSETS_PER_POLL_SQL,
        "bronze_hour_gaps": r.BRONZE_HOUR_GAPS_SQL,
        "late_bronze_files": r.LATE_BRONZE_FILES_SQL,
        "misfiled_silver_rows": r.MISFILED_SILVER_ROWS_SQL,
        "silver_bronze_reconciliation": r.SILVER_BRONZE_RECONCILIATION_SQL,
        "silver_null_profile": r.SILVER_NULL_PROFILE_SQL,
        "gold_rollup_check": r.GOLD_ROLLUP_CHECK_SQL,
        "price_outside_24h_range": r.PRICE_OUTSIDE_24H_RANGE_SQL,
        "silver_partition_inventory": r.SILVER_PARTITION_INVENTORY_SQL,
        "dedupe_silver": r.DEDUPE_SILVER_SQL,
        "watchlist_coverage": r.WATCHLIST_COVERAGE_SQL,
        "gate_partitions": j.GATE_PARTITIONS_SQL,
        "hourly_orchestration": j.HOURLY_ORCHESTRATION_SQL,
        "catch_up_missed_hours": j.CATCH_UP_MISSED_HOURS_SQL,
        "market_at": j.MARKET_AT_SQL,
        "outlier_quotes": r.OUTLIER_QUOTES_SQL,
        "hourly_gold_versions": j.HOURLY_GOLD_VERSIONS_SQL,
        "asset_history": j.ASSET_HISTORY_SQL,
        "venue_turnover": r.VENUE_TURNOVER_SQL,
    }
