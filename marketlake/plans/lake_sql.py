"""Named tables over the lake's folders, and SQL over them.

Silver and the three Gold folders are registered as external Parquet tables in
the session catalog. Silver's partition keys are declared as text so that '07'
stays '07'; hourly Gold's hour is an integer. After every load the partitions
are recovered again so that newly written hours become visible to SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.versions import current_folder

SILVER_DDL = (
    "ingest_ts_utc STRING, source STRING, endpoint STRING, vs_currency STRING, id STRING, symbol STRING, "
    "name STRING, current_price DOUBLE, market_cap DOUBLE, market_cap_rank INT, total_volume DOUBLE, "
    "high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, price_change_percentage_1h_in_currency DOUBLE, "
    "price_change_percentage_24h_in_currency DOUBLE, price_change_percentage_7d_in_currency DOUBLE, "
    "ingest_date STRING, ingest_hour STRING"
)

GOLD_MEASURES_DDL = (
    "id STRING, symbol STRING, avg_price DOUBLE, max_price DOUBLE, min_price DOUBLE, "
    "avg_total_volume DOUBLE, avg_market_cap DOUBLE, record_count BIGINT"
)

SNAPSHOT_DDL = SILVER_DDL.replace("ingest_date STRING, ingest_hour STRING", "ingest_date DATE, ingest_hour INT")

# table name -> (column DDL, partition columns, folder below the Gold base or None for Silver)
LAKE_TABLES = {
    "silver": (SILVER_DDL, ["ingest_date", "ingest_hour"], None),
    "hourly_aggregates": (GOLD_MEASURES_DDL + ", ingest_date STRING, ingest_hour INT", ["ingest_date", "ingest_hour"], "hourly_aggregates"),
    "daily_aggregates": (GOLD_MEASURES_DDL + ", ingest_date STRING", ["ingest_date"], "daily_aggregates"),
    "latest_snapshot": (SNAPSHOT_DDL, [], "latest_snapshot"),
}


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, name: str, path: str, columns_ddl: str, partitions: list[str]) -> None:
    """(Re)creates an external Parquet table over ``path`` and recovers its partitions.

    Dropping an external table removes only its catalog entry, never its files. A managed
    table of that name holds its own data, so it is left alone and the call fails.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"table {name} is managed by the catalog; register under another name")
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE `{name}` ({columns_ddl}) USING parquet{partitioned} LOCATION '{_quote(path)}'")
    refresh_table(spark, name, bool(partitions))


def refresh_table(spark: SparkSession, name: str, partitioned: bool = True) -> None:
    """Makes partitions written since registration visible and drops cached file listings."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_lake_tables(spark: SparkSession, silver_path: str, gold_base: str) -> list[str]:
    """Registers silver (its current version), hourly_aggregates, daily_aggregates and latest_snapshot."""
    base = gold_base.rstrip("/")
    for name, (ddl, partitions, folder) in LAKE_TABLES.items():
        path = current_folder(spark, silver_path) if folder is None else f"{base}/{folder}"
        register_table(spark, name, path, ddl, partitions)
    return list(LAKE_TABLES)


def table_inventory(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and distinct partitions each registered table shows to SQL."""
    parts = []
    for name in names:
        partitions = LAKE_TABLES[name][1]
        distinct = f"count(DISTINCT {', '.join(partitions)})" if len(partitions) == 1 else (
            f"count(DISTINCT struct({', '.join(partitions)}))" if partitions else "0"
        )
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({distinct} AS BIGINT) AS partition_count "
            f"FROM `{name}`"
        )
    return spark.sql(" UNION ALL ".join(parts))


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Runs analyst SQL over the registered tables, with named parameters bound safely."""
    return spark.sql(sql, args=args or {})


# A daily market summary that analysts run over the lake: each asset's latest
# snapshot beside its most recent daily Gold row and the number of hours it was
# quoted that day.
DAILY_MARKET_SUMMARY_SQL = """
WITH last_day AS (
  SELECT id, symbol, max(ingest_date) AS ingest_date FROM daily_aggregates GROUP BY id, symbol
), hours AS (
  SELECT id, symbol, ingest_date, count(*) AS hours_quoted FROM hourly_aggregates GROUP BY id, symbol, ingest_date
)
SELECT s.id, s.symbol, s.vs_currency, s.current_price AS latest_price, s.market_cap AS latest_market_cap,
       d.ingest_date AS last_day, d.avg_price AS last_day_avg_price, d.record_count AS last_day_quotes,
       h.hours_quoted AS last_day_hours_quoted
FROM latest_snapshot s
LEFT JOIN last_day l ON l.id = s.id AND l.symbol = s.symbol
LEFT JOIN daily_aggregates d ON d.id = l.id AND d.symbol = l.symbol AND d.ingest_date = l.ingest_date
LEFT JOIN hours h ON h.id = d.id AND h.symbol = d.symbol AND h.ingest_date = d.ingest_date
WHERE coalesce(s.market_cap, 0) >= :min_market_cap
"""


def _sql_text(value) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")


def retire_table_partitions(spark: SparkSession, path: str, columns_ddl: str, partition_columns: list[str],
                            partitions: list[tuple]) -> None:
    """Empties the given partitions of the Parquet table at ``path``.

    A temporary external catalog entry over the folder lets Spark apply its own
    static-partition overwrite with no rows, which removes exactly those
    partitions' data; the entry is dropped afterwards (the folder stays).
    """
    if not partitions:
        return
    name = f"retire_{abs(hash((path, tuple(partitions)))) % 10**10}"
    register_table(spark, name, path, columns_ddl, partition_columns)
    schema = spark.table(name).schema
    data_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name not in partition_columns
    )
    try:
        for values in partitions:
            spec = ", ".join(f"{c} = '{_sql_text(v)}'" for c, v in zip(partition_columns, values))
            spark.sql(f"INSERT OVERWRITE TABLE `{name}` PARTITION ({spec}) SELECT {data_columns} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
