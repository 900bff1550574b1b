"""Scalar helpers: lenient casts, ISO-8601 parsing, partition fallbacks, UTC formatting."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.functions import (
    event_time,
    iso_utc_text,
    parse_iso_timestamp,
    previous_hour_date,
    previous_hour_hour,
)

UTC = dt.timezone.utc


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-02-03T04:05:06.123456+00:00", dt.datetime(2025, 2, 3, 4, 5, 6, 123456, tzinfo=UTC)),
        ("2025-02-03T04:05:06Z", dt.datetime(2025, 2, 3, 4, 5, 6, tzinfo=UTC)),
        ("2025-02-03T04:05:06+05:30", dt.datetime(2025, 2, 2, 22, 35, 6, tzinfo=UTC)),
        ("2025-02-03 04:05:06", dt.datetime(2025, 2, 3, 4, 5, 6, tzinfo=UTC)),
        ("2025-02-03Z", dt.datetime(2025, 2, 3, tzinfo=UTC)),
        ("2025-02-03", dt.datetime(2025, 2, 3, tzinfo=UTC)),
        ("unknown", None),
        ("", None),
        ("04:05:06", None),
        ("2025-02-30T00:00:00Z", None),
        (None, None),
    ],
)
def test_parse_iso_timestamp(spark, text, expected):
    got = _one(spark, text, parse_iso_timestamp("s"))
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected


@pytest.mark.parametrize(
    "text, date, hour, expected",
    [
        ("junk", "2025-02-03", "7", dt.datetime(2025, 2, 3, 7, tzinfo=UTC)),
        ("", "2025-02-03", "07", dt.datetime(2025, 2, 3, 7, tzinfo=UTC)),
        (None, "2025-02-03", "23", dt.datetime(2025, 2, 3, 23, tzinfo=UTC)),
        ("junk", "2025-02-03", "24", None),
        ("junk", "2025-02-03", None, None),
        ("junk", "not-a-date", "07", None),
    ],
)
def test_event_time_falls_back_to_partition_hour(spark, text, date, hour, expected):
    df = spark.createDataFrame([(text, date, hour)], "t string, d string, h string")
    got = df.select(event_time("t", "d", "h").alias("v")).first()["v"]
    assert (got.replace(tzinfo=UTC) if got else None) == expected


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, 10, tzinfo=UTC),), (dt.datetime(2024, 3, 10, 7, 30, 0, 5, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    exprs = [previous_hour_date("ts"), previous_hour_hour("ts"), iso_utc_text("ts")]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(*exprs).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
    first, second = results[0]
    assert tuple(first) == ("2024-12-31", "23", "2025-01-01T00:10:00+00:00")
    assert tuple(second) == ("2024-03-10", "06", "2024-03-10T07:30:00.000005+00:00")
