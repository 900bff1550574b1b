"""DuckDB statements of what the lake's jobs leave behind, over the lake tables as views."""

from __future__ import annotations

from marketlake.operators.reference_sql import (
    DAILY_AGGREGATES_SQL,
    HOURLY_AGGREGATES_SQL,
    LATEST_SNAPSHOT_SQL,
    element_measure_sql,
)
from marketlake.operators.sql_snippets import event_ts, hour_int, iso_ts, partition_start, utc
from marketlake.schemas import DOUBLE_MEASURES, SILVER_COLUMNS

_MEASURE_COLS = ", ".join(
    element_measure_sql(f) for f in ["current_price", "market_cap", "market_cap_rank"] + [m for m in DOUBLE_MEASURES if m not in ("current_price", "market_cap")]
)
_SILVER_ORDER = ", ".join(SILVER_COLUMNS)

# Bronze inventory flattened to Silver rows, partition values from each file's folder.
SILVER_BACKFILL_SQL = f"""
SELECT {_SILVER_ORDER} FROM (
  SELECT ingest_ts_utc, ingest_date, ingest_hour, source, endpoint, vs_currency,
         e.id AS id, e.symbol AS symbol, e.name AS name, {_MEASURE_COLS}
  FROM (SELECT *, unnest(data) AS e FROM bronze_objects WHERE len(data) > 0)
  WHERE e.id IS NOT NULL
)
"""

BRONZE_TO_SILVER_LATEST_HOUR_SQL = f"""
WITH hour AS (
  SELECT ingest_date AS d, ingest_hour AS h FROM bronze_objects WHERE {partition_start()} IS NOT NULL
  ORDER BY {partition_start()} DESC, ingest_hour DESC LIMIT 1
)
SELECT b.* FROM ({SILVER_BACKFILL_SQL}) b, hour WHERE b.ingest_date = hour.d AND b.ingest_hour = hour.h
"""

SILVER_HOUR_UPSERT_SQL = f"""
WITH new_rows AS ({SILVER_BACKFILL_SQL})
SELECT {_SILVER_ORDER} FROM silver_quotes s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.ingest_date = s.ingest_date AND n.ingest_hour = s.ingest_hour)
UNION ALL
SELECT * FROM new_rows
"""

INCREMENTAL_HOURLY_REFRESH_SQL = HOURLY_AGGREGATES_SQL.replace("FROM silver_quotes", f"FROM ({SILVER_HOUR_UPSERT_SQL})")

NORMALISE_HOUR_PARTITIONS_SQL = f"""
SELECT {_SILVER_ORDER.replace('ingest_hour,', "CASE WHEN TRY_CAST(ingest_hour AS INTEGER) BETWEEN 0 AND 23 THEN lpad(CAST(TRY_CAST(ingest_hour AS INTEGER) AS VARCHAR), 2, '0') ELSE ingest_hour END AS ingest_hour,", 1)}
FROM silver_quotes
"""

COMPACT_SILVER_SQL = f"SELECT {_SILVER_ORDER} FROM silver_quotes"

_SNAPSHOT_COLS = [c for c in SILVER_COLUMNS if c not in ("ingest_date", "ingest_hour")] + ["ingest_date", "ingest_hour"]
_AFTER_SNAPSHOT = LATEST_SNAPSHOT_SQL.replace("FROM silver_quotes", f"FROM ({SILVER_HOUR_UPSERT_SQL})")
_DIFFERS = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _SNAPSHOT_COLS if c != "id")

SNAPSHOT_CHANGES_SQL = f"""
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN b.id IS NULL THEN 'new' WHEN a.id IS NULL THEN 'removed' ELSE 'updated' END AS change,
       b.ingest_ts_utc AS before_ts, a.ingest_ts_utc AS after_ts, b.current_price AS before_price, a.current_price AS after_price
FROM ({LATEST_SNAPSHOT_SQL}) b FULL OUTER JOIN ({_AFTER_SNAPSHOT}) a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL OR {_DIFFERS}
"""

REFRESH_GOLD_SQL = f"""
SELECT 'hourly_aggregates' AS table_name, count(*) AS row_count FROM ({HOURLY_AGGREGATES_SQL})
UNION ALL SELECT 'daily_aggregates', count(*) FROM ({DAILY_AGGREGATES_SQL})
UNION ALL SELECT 'latest_snapshot', count(*) FROM ({LATEST_SNAPSHOT_SQL})
"""

REGISTER_LAKE_TABLES_SQL = f"""
SELECT 'silver' AS table_name, count(*) AS row_count, CAST(count(DISTINCT (ingest_date, ingest_hour)) AS BIGINT) AS partition_count FROM silver_quotes
UNION ALL SELECT 'hourly_aggregates', count(*), CAST(count(DISTINCT (ingest_date, ingest_hour)) AS BIGINT) FROM ({HOURLY_AGGREGATES_SQL})
UNION ALL SELECT 'daily_aggregates', count(*), CAST(count(DISTINCT ingest_date) AS BIGINT) FROM ({DAILY_AGGREGATES_SQL})
UNION ALL SELECT 'latest_snapshot', count(*), CAST(0 AS BIGINT) FROM ({LATEST_SNAPSHOT_SQL})
"""

REQUIRE_COLUMNS_SQL = """
WITH stored AS (SELECT list(column_name) AS cols FROM (DESCRIBE silver_quotes)),
jobs AS (
  SELECT 'hourly_aggregates' AS job, ['id', 'symbol', 'ingest_date', 'ingest_hour', 'current_price', 'total_volume', 'market_cap'] AS req
  UNION ALL SELECT 'daily_aggregates', ['id', 'symbol', 'ingest_date', 'current_price', 'total_volume', 'market_cap']
  UNION ALL SELECT 'latest_snapshot', ['id', 'ingest_ts_utc']
)
SELECT job, missing, len(missing) = 0 AS ok
FROM (SELECT job, coalesce(list_filter(req, lambda c: NOT list_contains(stored.cols, c)), []) AS missing FROM jobs, stored)
"""

_FIRE_TARGETS = f"""(SELECT trigger_id, fired_at,
       strftime({utc('fired_at')} - INTERVAL 1 HOUR, '%Y-%m-%d') AS ingest_date,
       strftime({utc('fired_at')} - INTERVAL 1 HOUR, '%H') AS ingest_hour FROM hour_triggers)"""
_PREFIX = "'raw/ingest_date=' || ingest_date || '/ingest_hour=' || ingest_hour || '/'"

GATE_PARTITIONS_SQL = f"""
SELECT ingest_date, ingest_hour,
       CASE WHEN present THEN 'started' ELSE 'skipped' END AS status,
       CASE WHEN present THEN NULL ELSE 'raw_partition_missing' END AS reason, {_PREFIX} AS prefix
FROM (SELECT DISTINCT t.ingest_date, t.ingest_hour,
             EXISTS (SELECT 1 FROM bronze_objects b WHERE b.ingest_date = t.ingest_date AND b.ingest_hour = t.ingest_hour) AS present
      FROM {_FIRE_TARGETS} t)
"""

_DECISIONS = f"""(SELECT t.*, EXISTS (SELECT 1 FROM bronze_objects b WHERE b.ingest_date = t.ingest_date
                  AND b.ingest_hour = t.ingest_hour AND b.landed_at <= t.fired_at) AS started
       FROM {_FIRE_TARGETS} t)"""

HOURLY_ORCHESTRATION_SQL = f"""
SELECT trigger_id, ingest_date, ingest_hour,
       CASE WHEN started THEN 'started' ELSE 'skipped' END AS status,
       CASE WHEN started THEN NULL ELSE 'raw_partition_missing' END AS reason, {_PREFIX} AS prefix
FROM {_DECISIONS}
"""

CATCH_UP_MISSED_HOURS_SQL = f"""
WITH loads AS (SELECT ingest_date, ingest_hour, max(fired_at) AS last_load FROM {_DECISIONS} WHERE started GROUP BY ALL),
per_hour AS (
  SELECT b.ingest_date, b.ingest_hour, count(*) AS files,
         count(*) FILTER (WHERE l.last_load IS NULL OR b.landed_at > l.last_load) AS late_files,
         bool_or(l.last_load IS NOT NULL) AS loaded
  FROM bronze_objects b LEFT JOIN loads l ON l.ingest_date = b.ingest_date AND l.ingest_hour = b.ingest_hour
  GROUP BY ALL
)
SELECT ingest_date, ingest_hour, CASE WHEN NOT loaded THEN 'never_loaded' ELSE 'late_files' END AS reason,
       CAST(files AS BIGINT) AS files, CAST(late_files AS BIGINT) AS late_files
FROM per_hour WHERE NOT loaded OR late_files > 0
"""

_FLATTEN_FILES = f"""
SELECT {_SILVER_ORDER} FROM (
  SELECT ingest_ts_utc, ingest_date, ingest_hour, source, endpoint, vs_currency,
         e.id AS id, e.symbol AS symbol, e.name AS name, {_MEASURE_COLS}
  FROM (SELECT *, unnest(data) AS e FROM files WHERE len(data) > 0)
  WHERE e.id IS NOT NULL
)
"""

# Silver left behind by replaying the hour triggers: each started hour holds the
# files that had landed by its last started fire.
HOURLY_ORCHESTRATION_SILVER_SQL = f"""
WITH loads AS (SELECT ingest_date, ingest_hour, max(fired_at) AS loaded_at FROM {_DECISIONS} WHERE started GROUP BY ALL),
files AS (SELECT b.* FROM bronze_objects b JOIN loads l USING (ingest_date, ingest_hour) WHERE b.landed_at <= l.loaded_at)
{_FLATTEN_FILES}
"""

# Silver left behind by the catch-up: every listed hour rebuilt from all of its files.
CATCH_UP_SILVER_SQL = f"""
WITH missed AS ({CATCH_UP_MISSED_HOURS_SQL}),
files AS (SELECT b.* FROM bronze_objects b WHERE EXISTS (
  SELECT 1 FROM missed m WHERE m.ingest_date = b.ingest_date AND m.ingest_hour = b.ingest_hour))
{_FLATTEN_FILES}
"""

# Every quote once, under the UTC hour of its own time, else under its two-digit partition hour.
REPAIR_SILVER_HISTORY_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT * REPLACE (
    strftime({utc(event_ts())}, '%Y-%m-%d') AS ingest_date, strftime({utc(event_ts())}, '%H') AS ingest_hour,
    translate(symbol, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS symbol,
    translate(vs_currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS vs_currency)
  FROM (SELECT {_SILVER_ORDER} FROM silver_quotes) WHERE {event_ts()} IS NOT NULL
)
"""


def _quotes_at(time: str) -> str:
    """Each pair's latest usable quote within 24 hours before a time."""
    return f"""(
  SELECT * FROM quotes WHERE ts BETWEEN {time} - INTERVAL 24 HOURS AND {time}
  QUALIFY row_number() OVER (PARTITION BY id, currency ORDER BY ts DESC, current_price DESC, market_cap DESC NULLS LAST) = 1)"""


# The market on 15 March 2026 at noon (UTC), beside the prices of the day before.
MARKET_AT_SQL = f"""
WITH quotes AS (
  SELECT id, translate(vs_currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS currency,
    {iso_ts('ingest_ts_utc')} AS ts, current_price, market_cap
  FROM silver_quotes
  WHERE vs_currency IS NOT NULL AND isfinite(current_price) AND current_price > 0 AND ingest_date BETWEEN '2026-03-13' AND '2026-03-16'
    AND regexp_full_match(ingest_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
)
SELECT n.id, n.currency AS vs_currency, n.ts AS quote_ts, n.current_price AS price, n.market_cap, b.current_price AS price_before,
  100 * (n.current_price / b.current_price - 1) AS change_pct
FROM {_quotes_at("TIMESTAMPTZ '2026-03-15 12:00:00+00:00'")} n
LEFT JOIN {_quotes_at("TIMESTAMPTZ '2026-03-14 12:00:00+00:00'")} b ON b.id = n.id AND b.currency = n.currency
"""

ASSET_HISTORY_SQL = "SELECT * FROM silver_quotes WHERE id = 'stablemark'"

HOURLY_GOLD_VERSIONS_SQL = f"""
WITH files AS (
  SELECT *, greatest(landed_at, {partition_start()} + INTERVAL 1 HOUR) AS published, {hour_int()} AS h
  FROM bronze_objects WHERE {partition_start()} IS NOT NULL AND len(data) > 0
), quotes AS (
  SELECT e.id AS id, e.symbol AS symbol, ingest_date, h, published, {_MEASURE_COLS} FROM (SELECT *, unnest(data) AS e FROM files)
  WHERE e.id IS NOT NULL AND e.symbol IS NOT NULL
), versions AS (
  SELECT DISTINCT id, symbol, ingest_date, h, published AS valid_from FROM quotes
)
SELECT id, symbol, ingest_date, h AS ingest_hour, valid_from,
       lead(valid_from) OVER (PARTITION BY id, symbol, ingest_date, h ORDER BY valid_from) AS valid_to,
       avg(current_price) AS avg_price, max(current_price) AS max_price, min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume, avg(market_cap) AS avg_market_cap, count(*) AS record_count
FROM versions JOIN quotes USING (id, symbol, ingest_date, h) WHERE published <= valid_from
GROUP BY id, symbol, ingest_date, h, valid_from
"""
