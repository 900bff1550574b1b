"""DuckDB statements of what the lake's read-only queries return.

Each constant restates one query over the lake tables registered as views
under their own names (silver_quotes, bronze_objects, responses, watchlists,
hour_triggers). Tests run the statement in DuckDB and compare its rows with
the Spark query's rows.
"""

from __future__ import annotations

from marketlake.operators.sql_snippets import (
    event_ts,
    hour_int,
    iso_ts,
    json_of,
    lenient_double,
    lenient_int,
    partition_start,
    utc,
    valid_json,
)
from marketlake.schemas import DOUBLE_MEASURES, ELEMENT_FIELDS, SILVER_COLUMNS

_H = hour_int()
_MEASURES = """avg(current_price) AS avg_price, max(current_price) AS max_price, min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume, avg(market_cap) AS avg_market_cap, count(*) AS record_count"""
_TIES = [
    "ingest_ts_utc", "ingest_date", "ingest_hour", "source", "endpoint", "vs_currency", "symbol", "name",
    "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_1h_in_currency", "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
]


def _tie_order(keys: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in _TIES if c not in keys)


HOURLY_AGGREGATES_SQL = f"""
SELECT id, symbol, ingest_date, {_H} AS ingest_hour, {_MEASURES}
FROM silver_quotes
WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL AND {_H} IS NOT NULL
GROUP BY id, symbol, ingest_date, {_H}
"""

DAILY_AGGREGATES_SQL = f"""
SELECT id, symbol, ingest_date, {_MEASURES}
FROM silver_quotes
WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL
GROUP BY id, symbol, ingest_date
"""

HOURLY_AGGREGATES_BY_CURRENCY_SQL = f"""
SELECT id, symbol, vs_currency, ingest_date, {_H} AS ingest_hour, {_MEASURES}
FROM silver_quotes
WHERE id IS NOT NULL AND symbol IS NOT NULL AND vs_currency IS NOT NULL AND ingest_date IS NOT NULL AND {_H} IS NOT NULL
GROUP BY id, symbol, vs_currency, ingest_date, {_H}
"""

WATCHLIST_MEMBERS = "(SELECT DISTINCT asset_id, vs_currency FROM watchlists WHERE watchlist_id = 1)"

FILTER_WATCHLIST_SQL = f"""
SELECT s.* FROM silver_quotes s
WHERE EXISTS (SELECT 1 FROM {WATCHLIST_MEMBERS} w WHERE w.asset_id = s.id AND w.vs_currency = s.vs_currency)
"""

WATCHLIST_HOURLY_AGGREGATES_SQL = f"""
SELECT id, symbol, ingest_date, {_H} AS ingest_hour, {_MEASURES}
FROM ({FILTER_WATCHLIST_SQL})
WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL AND {_H} IS NOT NULL
GROUP BY id, symbol, ingest_date, {_H}
"""


def _latest(keys: list[str]) -> str:
    data_cols = ", ".join(c for c in SILVER_COLUMNS if c not in ("ingest_date", "ingest_hour"))
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
SELECT {data_cols}, TRY_CAST(ingest_date AS DATE) AS ingest_date, {_H} AS ingest_hour
FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY ev DESC, {_tie_order(keys)}) AS rn
  FROM (SELECT *, {event_ts()} AS ev FROM silver_quotes)
  WHERE ev IS NOT NULL AND {not_null}
) WHERE rn = 1
"""


LATEST_SNAPSHOT_SQL = _latest(["id"])
LATEST_SNAPSHOT_BY_CURRENCY_SQL = _latest(["id", "vs_currency"])

RESOLVE_EVENT_TIME_SQL = f"""
SELECT ingest_ts_utc, ingest_date, ingest_hour, id,
       {utc(f"coalesce(p, f)")} AS event_ts,
       CASE WHEN p IS NOT NULL THEN false WHEN f IS NOT NULL THEN true END AS from_fallback
FROM (SELECT *, {iso_ts('ingest_ts_utc')} AS p, {partition_start()} AS f FROM silver_quotes)
"""

PREVIOUS_HOUR_SQL = f"""
SELECT trigger_id, strftime({utc('fired_at')} - INTERVAL 1 HOUR, '%Y-%m-%d') AS ingest_date,
       strftime({utc('fired_at')} - INTERVAL 1 HOUR, '%H') AS ingest_hour
FROM hour_triggers
"""

_ELEMENT_COLS = ", ".join(f"e.{f} AS {f}" for f in ELEMENT_FIELDS)
_NULL_ELEMENT_COLS = ", ".join(f"CAST(NULL AS VARCHAR) AS {f}" for f in ELEMENT_FIELDS)

EXPLODE_ASSETS_SQL = f"""
SELECT object_key, ingest_date, ingest_hour, ingest_ts_utc, vs_currency, CAST(pos AS INTEGER) AS pos, {_ELEMENT_COLS}
FROM (SELECT object_key, ingest_date, ingest_hour, ingest_ts_utc, vs_currency,
             generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS e
      FROM bronze_objects WHERE len(data) > 0)
UNION ALL
SELECT object_key, ingest_date, ingest_hour, ingest_ts_utc, vs_currency, CAST(NULL AS INTEGER) AS pos, {_NULL_ELEMENT_COLS}
FROM bronze_objects WHERE data IS NULL OR len(data) = 0
"""

_ELEMENTS = """(SELECT object_key, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS e
      FROM bronze_objects WHERE len(data) > 0)"""


def element_measure_sql(field: str) -> str:
    if field == "market_cap_rank":
        return f"{lenient_int('e.' + field)} AS {field}"
    return f"{lenient_double('e.' + field)} AS {field}"


LENIENT_CAST_SQL = f"""
SELECT object_key, CAST(pos AS INTEGER) AS pos,
       {', '.join(element_measure_sql(f) for f in ['current_price', 'market_cap', 'market_cap_rank'] + [m for m in DOUBLE_MEASURES if m not in ('current_price', 'market_cap')])}
FROM {_ELEMENTS}
"""

_TOP_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["market_cap", "id", "symbol", "name", "current_price", "market_cap_rank", "total_volume", "high_24h",
              "low_24h", "price_change_24h", "price_change_percentage_1h_in_currency",
              "price_change_percentage_24h_in_currency", "price_change_percentage_7d_in_currency"]
)

TOP_BY_MARKET_CAP_SQL = f"""
SELECT object_key, CAST(rank_in_poll AS INTEGER) AS rank_in_poll, id, symbol, current_price, market_cap
FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY {_TOP_ORDER}) AS rank_in_poll
  FROM (SELECT object_key, e.id AS id, e.symbol AS symbol, e.name AS name,
               {', '.join(element_measure_sql(f) for f in ['current_price', 'market_cap', 'market_cap_rank'] + [m for m in DOUBLE_MEASURES if m not in ('current_price', 'market_cap')])}
        FROM {_ELEMENTS} WHERE e.id IS NOT NULL)
) WHERE rank_in_poll <= 250
"""

QUARANTINE_BAD_ENVELOPES_SQL = """
SELECT object_key, ingest_date, ingest_hour, reason, CAST(coalesce(len(data), 0) AS INTEGER) AS elements
FROM (SELECT *, CASE WHEN corrupt_record IS NOT NULL THEN 'unreadable'
                     WHEN data IS NULL THEN 'not_a_list'
                     WHEN len(data) = 0 THEN 'empty'
                     WHEN len(list_filter(data, lambda x: x.id IS NOT NULL)) = 0 THEN 'no_ids' END AS reason
      FROM bronze_objects)
WHERE reason IS NOT NULL
"""

DEDUPE_RESPONSES_SQL = "SELECT DISTINCT response_id, fetched_at, base_url, vs_currency, requested_ids, http_status, body FROM responses"

FAILED_CAPTURES_SQL = f"""
SELECT DISTINCT response_id, fetched_at, http_status,
       CASE WHEN http_status >= 400 THEN 'http_error' ELSE 'invalid_body' END AS reason
FROM responses
WHERE http_status >= 400 OR NOT {valid_json()}
"""

INGEST_RECEIPTS_SQL = f"""
SELECT response_id, 'ok' AS status,
       'ingest_date=' || strftime({utc('fetched_at')}, '%Y-%m-%d') || '/ingest_hour=' || strftime({utc('fetched_at')}, '%H')
         || '/' || poll_id || '.json' AS location,
       poll_id,
       CAST(len(string_split(requested_ids, ',')) AS BIGINT) AS coins_requested,
       CASE WHEN json_type({json_of()}) = 'ARRAY' THEN CAST(json_array_length({json_of()}) AS BIGINT) END AS items_returned
FROM (SELECT DISTINCT *, 'markets_' || strftime({utc('fetched_at')}, '%Y%m%d_%H%M%S') || '_' || substr(md5(body), 1, 8) AS poll_id
      FROM responses)
WHERE http_status < 400 AND {valid_json()}
"""

_HOURLY_ROWS = f"""(SELECT *, {_H} AS hour_no FROM silver_quotes
   WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL AND {_H} IS NOT NULL)"""
_VALID_PRICE = "current_price IS NOT NULL AND NOT isnan(current_price)"

HOURLY_OHLC_SQL = f"""
SELECT id, symbol, ingest_date, hour_no AS ingest_hour,
       first(current_price ORDER BY ev ASC, current_price ASC) AS open,
       max(current_price) AS high, min(current_price) AS low,
       first(current_price ORDER BY ev DESC, current_price DESC) AS close,
       count(*) AS samples
FROM (SELECT *, {event_ts()} AS ev FROM {_HOURLY_ROWS} WHERE {_VALID_PRICE})
WHERE ev IS NOT NULL
GROUP BY id, symbol, ingest_date, hour_no
"""

_CHANGE = """avg_price - prev_avg_price AS change,
       CASE WHEN prev_avg_price IS NULL OR prev_avg_price = 0 THEN NULL
            ELSE 100.0 * (avg_price - prev_avg_price) / prev_avg_price END AS change_pct"""

HOURLY_PRICE_CHANGE_SQL = f"""
SELECT id, symbol, ingest_date, ingest_hour, avg_price, prev_avg_price,
       CASE WHEN has_prev THEN CAST(floor((epoch_us(b) - epoch_us(prev_b)) / 3600000000) AS BIGINT) END AS hours_between,
       {_CHANGE}
FROM (
  SELECT *, lag(avg_price) OVER w AS prev_avg_price, lag(b) OVER w AS prev_b, lag(1) OVER w IS NOT NULL AS has_prev
  FROM (SELECT *, {partition_start('ingest_date', 'CAST(ingest_hour AS VARCHAR)')} AS b FROM ({HOURLY_AGGREGATES_SQL}))
  WINDOW w AS (PARTITION BY id, symbol ORDER BY ingest_date, ingest_hour)
)
"""

DAILY_PRICE_CHANGE_SQL = f"""
SELECT id, symbol, ingest_date, avg_price, prev_avg_price,
       CAST(date_diff('day', TRY_CAST(prev_date AS DATE), TRY_CAST(ingest_date AS DATE)) AS BIGINT) AS days_between,
       {_CHANGE}
FROM (
  SELECT *, lag(avg_price) OVER w AS prev_avg_price, lag(ingest_date) OVER w AS prev_date
  FROM ({DAILY_AGGREGATES_SQL})
  WINDOW w AS (PARTITION BY id, symbol ORDER BY ingest_date)
)
"""

_DAY_HOUR_BUCKET = "floor(epoch_us(TRY_CAST(ingest_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)) / 3600000000) + hour_no"

ROLLING_24H_AVG_PRICE_SQL = f"""
SELECT id, symbol, ingest_date, ingest_hour,
       sum(s) OVER w / sum(n) OVER w AS avg_24h, CAST(sum(n) OVER w AS BIGINT) AS rows_24h
FROM (
  SELECT id, symbol, ingest_date, hour_no AS ingest_hour, {_DAY_HOUR_BUCKET} AS b, sum(current_price) AS s, count(*) AS n
  FROM {_HOURLY_ROWS} WHERE {_VALID_PRICE} AND {_DAY_HOUR_BUCKET} IS NOT NULL
  GROUP BY ALL
)
WINDOW w AS (PARTITION BY id, symbol ORDER BY b RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

_DAILY_CLOSE_ROWS = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ingest_date ORDER BY ev DESC, {_tie_order(['id', 'ingest_date'])}) AS rn
    FROM (SELECT *, {event_ts()} AS ev FROM silver_quotes) WHERE ev IS NOT NULL AND id IS NOT NULL
  ) WHERE rn = 1)"""

DAILY_CLOSE_SNAPSHOT_SQL = f"""
SELECT id, ingest_date, symbol, vs_currency, ingest_ts_utc, current_price, market_cap, market_cap_rank, total_volume
FROM {_DAILY_CLOSE_ROWS}
"""

DAILY_RANK_CHANGES_SQL = f"""
SELECT id, ingest_date, market_cap_rank, prev_rank, CAST(prev_rank - market_cap_rank AS INTEGER) AS rank_change
FROM (SELECT id, ingest_date, market_cap_rank,
             lag(market_cap_rank) OVER (PARTITION BY id ORDER BY ingest_date) AS prev_rank
      FROM {_DAILY_CLOSE_ROWS})
"""

DAILY_PRICE_VOLATILITY_SQL = f"""
SELECT id, symbol, ingest_date, count(*) AS samples, avg(current_price) AS mean_price,
       CASE WHEN count(*) > 1 THEN stddev_samp(current_price) END AS stddev_price,
       CASE WHEN avg(current_price) = 0 THEN NULL
            ELSE 100.0 * (max(current_price) - min(current_price)) / avg(current_price) END AS range_pct
FROM silver_quotes
WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL AND {_VALID_PRICE}
GROUP BY id, symbol, ingest_date
"""

SNAPSHOT_TOP_MARKET_CAP_SQL = f"""
SELECT vs_currency, CAST(rank_no AS INTEGER) AS rank_no, id, symbol, current_price, market_cap, ingest_ts_utc
FROM (SELECT *, row_number() OVER (PARTITION BY vs_currency ORDER BY market_cap DESC, id ASC) AS rank_no
      FROM ({LATEST_SNAPSHOT_BY_CURRENCY_SQL}) WHERE market_cap IS NOT NULL AND NOT isnan(market_cap))
WHERE rank_no <= 10
"""

STALE_ASSETS_SQL = f"""
WITH last AS (
  SELECT id, max(ev) AS last_seen FROM (SELECT id, {event_ts()} AS ev FROM silver_quotes) WHERE ev IS NOT NULL GROUP BY id
)
SELECT id, {utc('last_seen')} AS last_seen,
       (epoch_us((SELECT max(last_seen) FROM last)) - epoch_us(last_seen)) / 3600000000.0 AS hours_stale
FROM last
WHERE last_seen < (SELECT max(last_seen) FROM last) - INTERVAL 24 HOUR
"""

_SORTED_SET = "coalesce(list_sort(list(DISTINCT {0}) FILTER (WHERE {0} IS NOT NULL)), [])"

ASSET_LIFETIME_SQL = f"""
SELECT id, {utc('min(ev)')} AS first_seen, {utc('max(ev)')} AS last_seen, count(*) AS rows,
       count(DISTINCT ingest_date) AS days, {_SORTED_SET.format('vs_currency')} AS currencies
FROM (SELECT *, {event_ts()} AS ev FROM silver_quotes)
GROUP BY id
"""

ASSET_SYMBOL_HISTORY_SQL = f"""
SELECT id, symbol, first_seen, last_seen, rows, names FROM (
  SELECT id, symbol, {utc('min(ev)')} AS first_seen, {utc('max(ev)')} AS last_seen, count(*) AS rows,
         {_SORTED_SET.format('name')} AS names, count(*) OVER (PARTITION BY id) AS symbols
  FROM (SELECT *, {event_ts()} AS ev FROM silver_quotes)
  WHERE id IS NOT NULL AND symbol IS NOT NULL AND ev IS NOT NULL
  GROUP BY id, symbol
) WHERE symbols >= 2
"""

MIXED_CURRENCY_GROUPS_SQL = f"""
SELECT * FROM (
  SELECT id, symbol, ingest_date, hour_no AS ingest_hour, {_SORTED_SET.format('vs_currency')} AS currencies, count(*) AS rows
  FROM {_HOURLY_ROWS} GROUP BY id, symbol, ingest_date, hour_no
) WHERE len(currencies) >= 2
"""

ASOF_PRICES_AT_TRIGGERS_SQL = f"""
WITH q AS (
  SELECT id, {iso_ts('ingest_ts_utc')} AS qts, current_price, vs_currency FROM silver_quotes
  WHERE id IS NOT NULL AND {_VALID_PRICE} AND {iso_ts('ingest_ts_utc')} IS NOT NULL
), best AS (
  SELECT t.trigger_id, q.id, t.fired_at, max({{'qts': q.qts, 'p': q.current_price, 'c': q.vs_currency}}) AS b
  FROM hour_triggers t JOIN q ON q.qts <= t.fired_at
  GROUP BY t.trigger_id, q.id, t.fired_at
)
SELECT trigger_id, id, {utc('fired_at')} AS fired_at, {utc('b.qts')} AS quote_ts, b.p AS current_price, b.c AS vs_currency,
       CAST(floor((epoch_us(fired_at) - epoch_us(b.qts)) / 1000000) AS BIGINT) AS age_seconds
FROM best
"""

HOURLY_RETURN_CORRELATION_SQL = f"""
WITH p AS (
  SELECT id, floor(epoch_us(TRY_CAST(ingest_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)) / 3600000000) + {_H} AS b,
         avg(current_price) AS p
  FROM silver_quotes
  WHERE id IS NOT NULL AND vs_currency = 'usd' AND ingest_date IS NOT NULL AND {_H} IS NOT NULL
    AND current_price > 0 AND NOT isnan(current_price)
  GROUP BY ALL HAVING b IS NOT NULL
), r AS (
  SELECT p.id, p.b, ln(p.p / q.p) AS r FROM p JOIN p q ON q.id = p.id AND q.b = p.b - 1
)
SELECT a.id AS id_a, c.id AS id_b, count(*) AS n,
       CASE WHEN var_pop(a.r) > 0 AND var_pop(c.r) > 0 THEN corr(a.r, c.r) END AS corr
FROM r a JOIN r c ON a.b = c.b AND a.id < c.id
GROUP BY a.id, c.id HAVING count(*) >= 24
"""

POLLING_GAPS_SQL = f"""
SELECT vs_currency, requested_ids, {utc('gap_start')} AS gap_start, {utc('gap_end')} AS gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM (SELECT vs_currency, requested_ids, lag(t) OVER (PARTITION BY vs_currency, requested_ids ORDER BY t) AS gap_start, t AS gap_end
      FROM (SELECT vs_currency, requested_ids, {iso_ts('ingest_ts_utc')} AS t FROM bronze_objects) WHERE t IS NOT NULL)
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""

_BRONZE_CONTENT = (
    "ingest_date, ingest_hour, source, base_url, endpoint, ingest_ts_utc, vs_currency, "
    "requested_ids, http_status, item_count, data, corrupt_record"
)

DUPLICATE_BRONZE_OBJECTS_SQL = f"""
SELECT min(object_key) AS first_key, count(*) AS copies, list_sort(list(object_key)) AS keys,
       min(landed_at) AS first_landed_at
FROM bronze_objects GROUP BY {_BRONZE_CONTENT} HAVING count(*) >= 2
"""

MISSING_ASSETS_PER_POLL_SQL = """
SELECT object_key, ingest_date, ingest_hour, vs_currency, unnest(list_filter(requested, lambda x: NOT list_contains(returned, x))) AS missing_id
FROM (SELECT *, list_distinct(list_filter(string_split(requested_ids, ','), lambda x: x <> '')) AS requested,
             list_filter(list_transform(coalesce(data, []), lambda e: e.id), lambda x: x IS NOT NULL) AS returned
      FROM bronze_objects WHERE requested_ids IS NOT NULL)
"""

BRONZE_HOUR_GAPS_SQL = f"""
WITH present AS (SELECT DISTINCT {partition_start()} AS h FROM bronze_objects WHERE {partition_start()} IS NOT NULL),
every AS (SELECT unnest(generate_series((SELECT min(h) FROM present), (SELECT max(h) FROM present), INTERVAL 1 HOUR)) AS h)
SELECT strftime({utc('h')}, '%Y-%m-%d') AS ingest_date, strftime({utc('h')}, '%H') AS ingest_hour, {utc('h')} AS hour_start
FROM every WHERE h NOT IN (SELECT h FROM present)
"""

LATE_BRONZE_FILES_SQL = f"""
SELECT object_key, ingest_date, ingest_hour, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(e)) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT *, {partition_start()} + INTERVAL 1 HOUR AS e FROM bronze_objects) WHERE landed_at >= e
"""

MISFILED_SILVER_ROWS_SQL = f"""
SELECT ingest_date, ingest_hour, id, ingest_ts_utc, CAST(floor((epoch_us(ev) - epoch_us(st)) / 3600000000) AS BIGINT) AS offset_hours
FROM (SELECT *, {iso_ts('ingest_ts_utc')} AS ev, {partition_start()} AS st FROM silver_quotes)
WHERE ev IS NOT NULL AND st IS NOT NULL AND (ev < st OR ev >= st + INTERVAL 1 HOUR)
"""

SILVER_BRONZE_RECONCILIATION_SQL = """
SELECT ingest_date, ingest_hour, silver_rows, expected_rows,
       CASE WHEN silver_rows = expected_rows THEN 'match' WHEN silver_rows = 0 THEN 'missing_in_silver'
            WHEN expected_rows = 0 THEN 'no_bronze' ELSE 'mismatch' END AS status
FROM (
  SELECT coalesce(s.ingest_date, b.ingest_date) AS ingest_date, coalesce(s.ingest_hour, b.ingest_hour) AS ingest_hour,
         CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS expected_rows
  FROM (SELECT ingest_date, ingest_hour, count(*) AS n FROM silver_quotes GROUP BY ALL) s
  FULL OUTER JOIN (SELECT ingest_date, ingest_hour,
                          sum(coalesce(len(list_filter(data, lambda e: e.id IS NOT NULL)), 0)) AS n
                   FROM bronze_objects GROUP BY ALL) b
  ON s.ingest_date = b.ingest_date AND s.ingest_hour = b.ingest_hour
)
"""


def _null_profile() -> str:
    from marketlake.schemas import SILVER_SCHEMA

    parts = []
    for f in SILVER_SCHEMA.fields:
        if f.name == "ingest_date":
            continue
        kind = f.dataType.simpleString()
        nans = f"count(*) FILTER (WHERE isnan({f.name}))" if kind == "double" else "0"
        empties = f"count(*) FILTER (WHERE {f.name} = '')" if kind == "string" else "0"
        parts.append(
            f"SELECT ingest_date, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({empties} AS BIGINT) AS empties FROM silver_quotes GROUP BY ingest_date"
        )
    return "\nUNION ALL\n".join(parts)


SILVER_NULL_PROFILE_SQL = _null_profile()

GOLD_ROLLUP_CHECK_SQL = f"""
SELECT d.id, d.symbol, d.ingest_date, coalesce(h.hours, 0) AS hours, CAST(coalesce(h.hc, 0) AS BIGINT) AS hourly_count,
       d.record_count AS daily_count, coalesce(h.hc, 0) = d.record_count AS counts_ok,
       d.max_price IS NOT DISTINCT FROM h.hmax AS max_ok, d.min_price IS NOT DISTINCT FROM h.hmin AS min_ok
FROM ({DAILY_AGGREGATES_SQL}) d
LEFT JOIN (SELECT id, symbol, ingest_date, count(*) AS hours, sum(record_count) AS hc, max(max_price) AS hmax,
                  min(min_price) AS hmin FROM ({HOURLY_AGGREGATES_SQL}) GROUP BY ALL) h
ON h.id = d.id AND h.symbol = d.symbol AND h.ingest_date = d.ingest_date
"""

PRICE_OUTSIDE_24H_RANGE_SQL = """
SELECT ingest_date, ingest_hour, ingest_ts_utc, id, vs_currency, current_price, low_24h, high_24h,
       CASE WHEN current_price < low_24h THEN 'below' ELSE 'above' END AS side
FROM silver_quotes
WHERE current_price IS NOT NULL AND NOT isnan(current_price) AND low_24h IS NOT NULL AND NOT isnan(low_24h)
  AND high_24h IS NOT NULL AND NOT isnan(high_24h) AND (current_price < low_24h OR current_price > high_24h)
"""

SILVER_PARTITION_INVENTORY_SQL = f"""
SELECT ingest_date, ingest_hour, count(*) AS rows, count(DISTINCT id) AS assets,
       {utc(f"min({iso_ts('ingest_ts_utc')})")} AS first_ts, {utc(f"max({iso_ts('ingest_ts_utc')})")} AS last_ts
FROM silver_quotes GROUP BY ingest_date, ingest_hour
"""

DEDUPE_SILVER_SQL = f"SELECT {', '.join(SILVER_COLUMNS)}, count(*) AS copies FROM silver_quotes GROUP BY ALL"

WATCHLIST_COVERAGE_SQL = """
WITH members AS (SELECT DISTINCT watchlist_id, asset_id, vs_currency FROM watchlists),
listed AS (SELECT watchlist_id, count(*) AS listed FROM members GROUP BY watchlist_id),
days AS (SELECT DISTINCT ingest_date FROM silver_quotes),
seen AS (SELECT m.watchlist_id, s.ingest_date, count(DISTINCT m.asset_id) AS seen
         FROM members m JOIN (SELECT DISTINCT ingest_date, id, vs_currency FROM silver_quotes) s
           ON s.id = m.asset_id AND s.vs_currency = m.vs_currency GROUP BY ALL)
SELECT l.watchlist_id, d.ingest_date, l.listed, CAST(coalesce(s.seen, 0) AS BIGINT) AS seen,
       coalesce(s.seen, 0) / l.listed AS coverage
FROM listed l CROSS JOIN days d LEFT JOIN seen s ON s.watchlist_id = l.watchlist_id AND s.ingest_date = d.ingest_date
"""

HOURLY_VWAP_SQL = f"""
SELECT id, symbol, vs_currency, ingest_date, hour_no AS ingest_hour, sum(current_price * total_volume) / sum(total_volume) AS vwap,
       sum(total_volume) AS volume, count(*) AS samples
FROM {_HOURLY_ROWS}
WHERE {_VALID_PRICE} AND total_volume IS NOT NULL AND NOT isnan(total_volume) AND total_volume > 0
GROUP BY id, symbol, vs_currency, ingest_date, hour_no
"""

CURRENCY_CROSS_CHECK_SQL = f"""
WITH means AS (
  SELECT id, ingest_date, {_H} AS ingest_hour, vs_currency, avg(current_price) AS price
  FROM silver_quotes
  WHERE id IS NOT NULL AND ingest_date IS NOT NULL AND {_H} IS NOT NULL AND vs_currency IS NOT NULL
    AND current_price > 0 AND NOT isnan(current_price)
  GROUP BY ALL
), implied AS (
  SELECT q.id, q.ingest_date, q.ingest_hour, q.vs_currency AS currency, q.price / b.price AS implied_rate
  FROM means q JOIN means b ON b.id = q.id AND b.ingest_date = q.ingest_date AND b.ingest_hour = q.ingest_hour
  WHERE b.vs_currency = 'usd' AND q.vs_currency <> 'usd'
), market AS (
  SELECT ingest_date, ingest_hour, currency, median(implied_rate) AS market_rate, count(*) AS assets
  FROM implied GROUP BY ALL
)
SELECT i.id, i.ingest_date, i.ingest_hour, i.currency, i.implied_rate, m.market_rate, m.assets,
       100.0 * (i.implied_rate / m.market_rate - 1.0) AS deviation_pct,
       abs(100.0 * (i.implied_rate / m.market_rate - 1.0)) > 10.0 AS suspect
FROM implied i JOIN market m USING (ingest_date, ingest_hour, currency)
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH closes AS (
  SELECT *, TRY_CAST(ingest_date AS DATE) AS close_day FROM {_DAILY_CLOSE_ROWS} WHERE TRY_CAST(ingest_date AS DATE) IS NOT NULL
), last_day AS (
  SELECT max(TRY_CAST(ingest_date AS DATE)) AS hi FROM silver_quotes
), days AS (
  SELECT id, CAST(unnest(generate_series(min(close_day), (SELECT hi FROM last_day), INTERVAL 1 DAY)) AS DATE) AS as_of_date
  FROM closes GROUP BY id
)
SELECT d.as_of_date, d.id, c.ingest_date AS close_date, CAST(d.as_of_date - c.close_day AS INTEGER) AS days_carried,
       c.symbol, c.vs_currency, c.ingest_ts_utc, c.current_price, c.market_cap, c.market_cap_rank
FROM days d ASOF JOIN closes c ON d.id = c.id AND d.as_of_date >= c.close_day
"""

HOURLY_VOLUME_PROFILE_SQL = """
WITH reports AS (
  SELECT DISTINCT report_id, asset_id AS id, venue, volume_24h, translate(quote_currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS quote_currency,
         strftime(reported_at, '%Y-%m-%d') AS ingest_date, CAST(hour(reported_at) AS INT) AS ingest_hour
  FROM pair_volumes WHERE volume_24h >= 0 AND isfinite(volume_24h)
), venues AS (
  SELECT id, ingest_date, ingest_hour, quote_currency, venue, avg(volume_24h) AS volume FROM reports GROUP BY ALL
), volumes AS (
  SELECT id, ingest_date, ingest_hour, quote_currency, sum(volume) AS volume FROM venues GROUP BY ALL
)
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY id, ingest_date, ingest_hour), 0) AS share FROM volumes
"""

SILVER_IN_USD_SQL = f"""
WITH s AS (
  SELECT *, translate(vs_currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cur, {partition_start()} AS h
  FROM silver_quotes
), p AS (
  SELECT id, cur, h, avg(current_price) AS p FROM s
  WHERE id <> '' AND isfinite(current_price) AND current_price > 0 GROUP BY ALL
), rates AS (
  SELECT a.cur, a.h, median(a.p / u.p) AS rate FROM p a JOIN p u ON u.id = a.id AND u.h = a.h AND u.cur = 'usd' GROUP BY ALL
), rated AS (
  SELECT s.*, CASE WHEN s.cur = 'usd' THEN 1.0::DOUBLE ELSE rates.rate END AS usd_rate
  FROM s ASOF LEFT JOIN rates ON s.cur = rates.cur AND s.h >= rates.h
)
SELECT ingest_ts_utc, ingest_date, ingest_hour, vs_currency, id, symbol, usd_rate, current_price / usd_rate AS price_usd,
       market_cap / usd_rate AS market_cap_usd, total_volume / usd_rate AS total_volume_usd
FROM rated
"""

WATCHLIST_INDEX_SQL = f"""
WITH closes AS (
  SELECT id, vs_currency, ingest_date, current_price AS p, market_cap AS c FROM silver_quotes
  WHERE isfinite(current_price) AND current_price > 0 AND isfinite(market_cap) AND market_cap > 0 AND {event_ts()} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, vs_currency, ingest_date ORDER BY {event_ts()} DESC, p DESC, c DESC) = 1
), lists AS (
  SELECT DISTINCT watchlist_id, vs_currency, asset_id FROM watchlists
), days AS (
  SELECT DISTINCT l.watchlist_id, l.vs_currency, k.ingest_date
  FROM lists l JOIN closes k ON k.id = l.asset_id AND k.vs_currency = l.vs_currency
), wanted AS (
  SELECT watchlist_id, vs_currency, asset_id, ingest_date FROM days JOIN lists USING (watchlist_id, vs_currency)
), held AS (
  SELECT w.*, k.p, k.c FROM wanted w ASOF JOIN closes k
  ON w.asset_id = k.id AND w.vs_currency = k.vs_currency AND w.ingest_date >= k.ingest_date
), steps AS (
  SELECT *, lag(p) OVER w AS p0, lag(c) OVER w AS c0 FROM held
  WINDOW w AS (PARTITION BY watchlist_id, vs_currency, asset_id ORDER BY ingest_date)
), daily AS (
  SELECT watchlist_id, vs_currency, ingest_date, count(*) AS members, coalesce(sum(c0 * p / p0) / sum(c0), 1) AS growth
  FROM steps GROUP BY ALL
)
SELECT watchlist_id, vs_currency, ingest_date, members,
       100 * exp(sum(ln(growth)) OVER (PARTITION BY watchlist_id, vs_currency ORDER BY ingest_date)) AS index_level
FROM daily
"""

# Quotes 1% above the lowest or below the highest price of their last 15 minutes.
PRICE_ALERTS_SQL = f"""
WITH quotes AS (
  SELECT id, vs_currency, {iso_ts('ingest_ts_utc')} AS ts, max(current_price) AS price FROM silver_quotes
  WHERE id <> '' AND vs_currency IS NOT NULL AND isfinite(current_price) AND current_price > 0 GROUP BY ALL
), ranged AS (
  SELECT *, min(price) OVER w AS low, max(price) OVER w AS high FROM quotes WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY id, vs_currency ORDER BY ts RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW)
)
SELECT id, vs_currency, ts AS quote_ts, price, low, high FROM ranged WHERE price >= low * 1.01 OR price <= high * 0.99
"""

# Prices far from the median of the eleven around them, by their median difference from it.
OUTLIER_QUOTES_SQL = """
WITH points AS (
  SELECT DISTINCT point_id, observed_at, asset_id, price,
    translate(vs_currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS vs_currency
  FROM price_points WHERE isfinite(price) AND price > 0
), placed AS (
  SELECT *, list(price) OVER (series ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near, row_number() OVER series AS position,
    count(*) OVER (PARTITION BY asset_id, vs_currency) AS total
  FROM points WINDOW series AS (PARTITION BY asset_id, vs_currency ORDER BY observed_at, point_id)
), judged AS (
  SELECT *, list_median(near) AS median_price FROM placed WHERE position BETWEEN 6 AND total - 5
)
SELECT point_id, observed_at, asset_id, vs_currency, price, median_price FROM judged
WHERE abs(price - median_price) > 5 * list_median([abs(p - median_price) FOR p IN near])
  AND abs(price - median_price) > 0.01 * median_price
"""

API_OUTAGES_SQL = """
WITH calls AS (
  SELECT DISTINCT call_id, poller_id, called_at, http_status, coalesce(http_status >= 400, true) AS failed FROM api_calls
), numbered AS (
  SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY poller_id ORDER BY called_at, call_id ROWS UNBOUNDED PRECEDING) AS n,
         min(CASE WHEN NOT failed THEN called_at END) OVER (
           PARTITION BY poller_id ORDER BY called_at, call_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
  FROM calls
)
SELECT first(call_id ORDER BY called_at, call_id) AS first_call_id, poller_id, min(called_at) AS started_at, min(next_success) AS ended_at,
       count(*) AS failures, coalesce(list(DISTINCT http_status ORDER BY http_status) FILTER (http_status IS NOT NULL), []) AS statuses
FROM numbered WHERE failed GROUP BY poller_id, n
"""

VENUE_TURNOVER_SQL = f"""
WITH usd AS ({SILVER_IN_USD_SQL}), prices AS (
  SELECT id, {iso_ts('ingest_ts_utc')} AS ts, max(price_usd) AS price FROM usd
  WHERE isfinite(price_usd) AND price_usd > 0 GROUP BY ALL HAVING ts IS NOT NULL
), reports AS (
  SELECT DISTINCT report_id, reported_at, venue, asset_id, lower(quote_currency) AS currency, volume_24h FROM pair_volumes
  WHERE isfinite(volume_24h) AND volume_24h >= 0
), valued AS (
  SELECT r.*, (reported_at AT TIME ZONE 'UTC')::DATE AS day, volume_24h * price AS value
  FROM reports r ASOF LEFT JOIN prices p ON r.asset_id = p.id AND r.reported_at >= p.ts
), pairs AS (
  SELECT venue, day, avg(value) AS value, count(*) AS n, count(*) - count(value) AS unpriced FROM valued GROUP BY venue, day, asset_id, currency
), venues AS (
  SELECT venue, day, sum(value) AS turnover_usd, sum(n)::BIGINT AS reports, sum(unpriced)::BIGINT AS unpriced FROM pairs GROUP BY ALL
)
SELECT venue, day, turnover_usd, turnover_usd / nullif(sum(turnover_usd) OVER (PARTITION BY day), 0) AS share, reports, unpriced FROM venues
"""
