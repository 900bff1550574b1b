"""Capture jobs: land captured API responses in Bronze and carry them to Gold.

Landing is append-only and idempotent: each envelope becomes one file named
after its deterministic poll id, and an existing file is never replaced, so
rerunning a capture or replaying a batch lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.ingest import DEFAULT_ENDPOINT, DEFAULT_SOURCE, capture_envelopes
from marketlake.plans.gold_jobs import build_hourly
from marketlake.plans.silver_jobs import backfill
from marketlake.sources.bronze import read_bronze_files, read_landed_envelopes, write_bronze_envelopes
from marketlake.sources.tables import read_table, scratch_path

ENVELOPE_COLUMNS = [
    "response_id", "source", "base_url", "endpoint", "ingest_ts_utc", "vs_currency", "requested_ids",
    "http_status", "item_count", "data", "ingest_date", "ingest_hour", "poll_id",
]


def land_responses(responses: DataFrame, raw_base: str, source: str = DEFAULT_SOURCE,
                   endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Lands every capture that should land; returns this run's file manifest."""
    return write_bronze_envelopes(capture_envelopes(responses, source, endpoint), raw_base)


def capture_to_bronze(spark: SparkSession, tables_dir: str, raw_base: str | None = None) -> DataFrame:
    """Lands the lake's captured responses in Bronze and returns the envelopes landed there."""
    raw_base = raw_base or scratch_path(spark, "bronze")
    land_responses(read_table(spark, tables_dir, "responses"), raw_base)
    return read_landed_envelopes(spark, raw_base).select(*ENVELOPE_COLUMNS)


def capture_to_gold_paths(spark: SparkSession, responses: DataFrame, lake_base: str) -> DataFrame:
    """Responses -> Bronze folders -> Silver partitions -> hourly Gold, each step written."""
    base = lake_base.rstrip("/")
    raw, silver, hourly = f"{base}/raw", f"{base}/silver", f"{base}/gold/hourly_aggregates"
    land_responses(responses, raw)
    backfill(read_bronze_files(spark, raw), silver)
    return build_hourly(spark, silver, hourly)


def capture_to_gold(spark: SparkSession, tables_dir: str, lake_base: str | None = None) -> DataFrame:
    """Runs the lake end to end on the captured responses and returns hourly Gold."""
    responses = read_table(spark, tables_dir, "responses")
    return capture_to_gold_paths(spark, responses, lake_base or scratch_path(spark, "lake"))

