"""SQL table functions over Silver, for analysts who ask with a time of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.timeparse import parse_iso_timestamp
from marketlake.sources.silver import read_silver
from marketlake.sources.tables import table_path

# Days are compared as the text of UTC dates, like Silver's partitions, so that only those in range are read.
_UTC_DAY = "string(date_add(DATE'1970-01-01', int(floor(unix_micros(t) / 86400000000D)) {0:+d}))"

MARKET_AT_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION market_at(t TIMESTAMP)
RETURNS TABLE (id STRING, vs_currency STRING, quote_ts TIMESTAMP, price DOUBLE, market_cap DOUBLE, price_before DOUBLE, change_pct DOUBLE)
RETURN
SELECT id, currency, now.quote_ts, now.price, now.market_cap, before.price, 100 * (now.price / before.price - 1)
FROM (
  SELECT id, currency, max(near) AS now, max(earlier) AS before
  FROM (
    SELECT id, currency,
      CASE WHEN quote.quote_ts BETWEEN t - INTERVAL 24 HOURS AND t THEN quote END AS near,
      CASE WHEN quote.quote_ts BETWEEN t - INTERVAL 48 HOURS AND t - INTERVAL 24 HOURS THEN quote END AS earlier
    FROM timed_quotes
    WHERE ingest_date BETWEEN {_UTC_DAY.format(-2)} AND {_UTC_DAY.format(1)}
  )
  GROUP BY id, currency
)
WHERE now IS NOT NULL
"""


def register_market_functions(silver: DataFrame) -> None:
    """Makes ``market_at(time)`` available in SQL: every asset's quote as of a time, and its change over 24 hours.

    An asset's quote in a currency is its latest one within 24 hours before the time; of several at once, the one
    with the largest price, then market cap. Without a quote a day earlier, price_before and change_pct are NULL.
    Register again after Silver gets a new version.
    """
    price = silver["current_price"]
    usable = silver["vs_currency"].isNotNull() & silver["id"].isNotNull() & (price > 0) & (price < float("inf"))
    timed = silver.where(usable & silver["ingest_date"].rlike(r"^\d{4}-\d{2}-\d{2}$")).withColumn("quote_ts", parse_iso_timestamp("ingest_ts_utc"))
    timed.where("quote_ts is not null").selectExpr(
        "id", "translate(vs_currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS currency", "ingest_date",
        "struct(quote_ts, current_price AS price, market_cap) AS quote",
    ).createOrReplaceTempView("timed_quotes")
    silver.sparkSession.sql(MARKET_AT_FUNCTION)


def market_at(spark: SparkSession, tables_dir: str, time: str = "2026-03-15 12:00:00+00:00") -> DataFrame:
    """The lake's market as it stood at ``time``, asked for in SQL."""
    register_market_functions(read_silver(spark, table_path(tables_dir, "silver_quotes")))
    return spark.sql("SELECT * FROM market_at(CAST(:time AS TIMESTAMP))", args={"time": time})
