"""Hand-written Bronze files through Silver and Gold, and the storage behaviour of each write."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from marketlake.schemas import  SILVER_SCHEMA
from marketlake.sources.silver import write_silver_hours

# Bronze files made up for the test: (date, hour, file name, content). They cover
# quoted numbers, junk numbers, a NULL id, an extra field, an empty array, NULL
# data, a non-list error object, a truncated file, unreadable time text and a
# repeated asset in one file.
BRONZE_FILES = [
    ("2025-02-03", "07", "a.json", '{"ingest_ts_utc":"2025-02-03T07:00:01.250000+00:00","data":[{"id":"alpha","symbol":"a","name":"Alpha","current_price":10,"total_volume":100,"market_cap":1000},{"id":"beta","symbol":"b","current_price":"2.5","market_cap":50},{"id":null,"symbol":"x","current_price":9}]}'),
    ("2025-02-03", "07", "b.json", '{"ingest_ts_utc":"2025-02-03T07:05:00+00:00","data":[{"id":"alpha","symbol":"a","current_price":14,"total_volume":300,"market_cap":3000,"extra":true},{"id":"beta","symbol":"b","current_price":"n/a","total_volume":8,"market_cap":70},{"id":"gamma","current_price":1}]}'),
    ("2025-02-03", "07", "c.json", '{"ingest_ts_utc":"2025-02-03T07:10:00+00:00","data":[]}'),
    ("2025-02-03", "07", "d.json", '{"ingest_ts_utc":"2025-02-03T07:15:00+00:00","data":null}'),
    ("2025-02-03", "07", "e.json", '{"ingest_ts_utc":"2025-02-03T07:20:00+00:00","data":{"error":"rate limit"}}'),
    ("2025-02-03", "07", "f.json", '{"ingest_ts_utc":"2025-02-03T07:25:00+00:00","data":[{"id"'),
    ("2025-02-03", "08", "g.json", '{"ingest_ts_utc":"unknown","data":[{"id":"alpha","symbol":"a","current_price":18,"total_volume":500,"market_cap":5000}]}'),
    ("2025-02-04", "00", "h.json", '{"ingest_ts_utc":"2025-02-04T00:00:00Z","data":[{"id":"beta","symbol":"b","current_price":3},{"id":"beta","symbol":"b","current_price":4}]}'),
]

HOURS = [("2025-02-03", "07"), ("2025-02-03", "08"), ("2025-02-04", "00")]


@pytest.fixture()
def raw(tmp_path):
    base = tmp_path / "raw"
    for date, hour, name, content in BRONZE_FILES:
        folder = base / f"ingest_date={date}" / f"ingest_hour={hour}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content + "\n", encoding="utf-8")
    return str(base)


def _silver_with_mixed_hours(spark, path):
    rows = [
        ("2025-02-03T07:01:00Z", "2025-02-03", "07", "s", "e", "usd", "alpha", "a", "Alpha", 1.0) + (None,) * 9,
        ("2025-02-03T07:02:00Z", "2025-02-03", "7", "s", "e", "usd", "alpha", "a", "Alpha", 2.0) + (None,) * 9,
        ("2025-02-03T07:02:00Z", "2025-02-03", "7", "s", "e", "usd", "alpha", "a", "Alpha", 2.0) + (None,) * 9,
        ("2025-02-03T08:00:00Z", "2025-02-03", "08", "s", "e", "usd", "beta", "b", "Beta", 3.0) + (None,) * 9,
        ("2025-02-03T09:00:00Z", "2025-02-03", "9", "s", "e", "usd", "beta", "b", "Beta", 4.0) + (None,) * 9,
        ("junk", "2025-02-03", "x", "s", "e", "usd", "beta", "b", "Beta", 5.0) + (None,) * 9,
    ]
    write_silver_hours(spark.createDataFrame(rows, SILVER_SCHEMA), path)
    return len(rows)


def test_registering_spares_managed_tables_and_replaces_external_ones(spark, tmp_path):
    from marketlake.plans.lake_sql import register_table

    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    for _ in range(2):
        register_table(spark, "external_numbers", path, "id BIGINT", [])
    assert spark.table("external_numbers").count() == 3
    spark.range(5).write.mode("overwrite").saveAsTable("managed_numbers")
    with pytest.raises(ValueError):
        register_table(spark, "managed_numbers", path, "id BIGINT", [])
    assert spark.table("managed_numbers").count() == 5
    spark.sql("DROP TABLE managed_numbers")
    spark.sql("DROP TABLE external_numbers")
