"""Event-time resolution and scheduler hour selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timeparse import (
    parse_iso_timestamp,
    partition_hour_start,
    previous_hour_date,
    previous_hour_hour,
)


def resolve_event_time(silver: DataFrame) -> DataFrame:
    """Each Silver row with the time the snapshot orders it by, and where that came from."""
    parsed = parse_iso_timestamp("ingest_ts_utc")
    fallback = partition_hour_start("ingest_date", "ingest_hour")
    rows = silver.select("ingest_ts_utc", "ingest_date", "ingest_hour", "id", parsed.alias("__parsed"), fallback.alias("__fallback"))
    return rows.select(
        "ingest_ts_utc", "ingest_date", "ingest_hour", "id",
        F.coalesce("__parsed", "__fallback").alias("event_ts"),
        F.when(F.col("__parsed").isNotNull(), F.lit(False)).when(F.col("__fallback").isNotNull(), F.lit(True)).alias("from_fallback"),
    )


def previous_hour(triggers: DataFrame) -> DataFrame:
    """Each scheduler fire with the UTC date and two-digit hour of the hour before it."""
    return triggers.select(
        "trigger_id",
        previous_hour_date("fired_at").alias("ingest_date"),
        previous_hour_hour("fired_at").alias("ingest_hour"),
    )
