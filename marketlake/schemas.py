"""Declared schemas of the lake's layers.

Every layer is read with a declared schema so that a missing field becomes NULL
instead of changing the inferred type of a whole hour, and so that partition
values stay text ('07' is never turned into the integer 7).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of each asset element that Silver keeps, in Silver order.
ELEMENT_FIELDS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_1h_in_currency",
    "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
]

TEXT_ELEMENT_FIELDS = ["id", "symbol", "name"]

# Measures stored as DOUBLE in Silver (everything numeric except the rank).
DOUBLE_MEASURES = [
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_1h_in_currency",
    "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
]

# Element measures in Silver order, rank included.
ELEMENT_MEASURES = [f for f in ELEMENT_FIELDS if f not in TEXT_ELEMENT_FIELDS]

ELEMENT_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in ELEMENT_FIELDS])

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("ingest_ts_utc", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("requested_ids", T.StringType()),
        T.StructField("http_status", T.LongType()),
        T.StructField("item_count", T.LongType()),
        T.StructField("data", T.ArrayType(ELEMENT_STRUCT)),
        T.StructField("response_id", T.LongType()),
        T.StructField("corrupt_record", T.StringType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("ingest_ts_utc", T.StringType()),
        T.StructField("ingest_date", T.StringType()),
        T.StructField("ingest_hour", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("low_24h", T.DoubleType()),
        T.StructField("price_change_24h", T.DoubleType()),
        T.StructField("price_change_percentage_1h_in_currency", T.DoubleType()),
        T.StructField("price_change_percentage_24h_in_currency", T.DoubleType()),
        T.StructField("price_change_percentage_7d_in_currency", T.DoubleType()),
    ]
)

SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

PARTITION_COLUMNS = ["ingest_date", "ingest_hour"]

# Silver columns other than the partition keys, in stored order.
SILVER_DATA_COLUMNS = [c for c in SILVER_COLUMNS if c not in PARTITION_COLUMNS]

# Columns each Gold job needs from Silver, in the order they are reported.
REQUIRED_COLUMNS = {
    "hourly_aggregates": [
        "id",
        "symbol",
        "ingest_date",
        "ingest_hour",
        "current_price",
        "total_volume",
        "market_cap",
    ],
    "daily_aggregates": [
        "id",
        "symbol",
        "ingest_date",
        "current_price",
        "total_volume",
        "market_cap",
    ],
    "latest_snapshot": ["id", "ingest_ts_utc"],
}

HOURLY_GOLD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ingest_date", T.StringType()),
        T.StructField("ingest_hour", T.IntegerType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("avg_total_volume", T.DoubleType()),
        T.StructField("avg_market_cap", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
    ]
)

DAILY_GOLD_SCHEMA = T.StructType(
    [f for f in HOURLY_GOLD_SCHEMA.fields if f.name != "ingest_hour"]
)

# The latest snapshot keeps every Silver column, with the partition keys typed
# and moved to the end, as a partition-discovering reader would return them.
SNAPSHOT_COLUMNS = SILVER_DATA_COLUMNS + ["ingest_date", "ingest_hour"]

SNAPSHOT_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
    + [T.StructField("ingest_date", T.DateType()), T.StructField("ingest_hour", T.IntegerType())]
)
