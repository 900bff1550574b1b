"""Repairing Silver history: every quote once, under its own hour, spelled alike."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timeparse import parse_iso_timestamp, partition_hour_start, utc_date_text, utc_hour_text
from marketlake.schemas import SILVER_COLUMNS


def _lower(column: str) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def has_an_hour() -> Column:
    """Whether a Silver row's own time or its partition says which hour it belongs to."""
    return F.coalesce(parse_iso_timestamp("ingest_ts_utc"), partition_hour_start("ingest_date", "ingest_hour")).isNotNull()


def repaired_quotes(silver: DataFrame) -> DataFrame:
    """Silver rows filed under the UTC hour of their own time, without repeated rows.

    A row whose time cannot be read keeps its partition, the hour in two digits; one
    without a valid partition either is left out. Symbols and currencies get lower-case letters.
    Rows that are then equal in every column are kept once, NULL equal to NULL and NaN to NaN.
    Repairing the result again changes nothing.
    """
    own_time = parse_iso_timestamp("ingest_ts_utc")
    hour = F.lpad(F.col("ingest_hour").try_cast("int").cast("string"), 2, "0")
    return (
        silver.where(has_an_hour())
        .withColumns({
            "ingest_date": F.coalesce(utc_date_text(own_time), F.col("ingest_date")),
            "ingest_hour": F.coalesce(utc_hour_text(own_time), hour),
            "symbol": _lower("symbol"),
            "vs_currency": _lower("vs_currency"),
        })
        .select(*SILVER_COLUMNS).distinct()
    )
