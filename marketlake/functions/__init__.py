"""Column-level helpers shared by every layer.

All helpers return ``pyspark.sql.Column`` expressions built from Spark's own
functions, so they stay inside whole-stage code generation and never call
Python per row.
"""
from marketlake.functions.timeparse import (
    event_time,
    format_utc,
    hour_bucket_start,
    iso_utc_text,
    parse_iso_timestamp,
    partition_hour_start,
    partition_hour_value,
    previous_hour_date,
    previous_hour_hour,
    utc_date_text,
    utc_hour_text,
    utc_wall_clock,
)

__all__ = [
    "event_time",
    "format_utc",
    "hour_bucket_start",
    "iso_utc_text",
    "parse_iso_timestamp",
    "partition_hour_start",
    "partition_hour_value",
    "previous_hour_date",
    "previous_hour_hour",
    "utc_date_text",
    "utc_hour_text",
    "utc_wall_clock",
]
