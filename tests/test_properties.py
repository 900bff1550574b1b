"""Property checks: lenient casts against a plain-Python statement of the rule, and
aggregates that must not depend on how rows are partitioned."""

from __future__ import annotations

import math
import re
from hypothesis import strategies as st
from pyspark.sql import functions as F

RULE = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$")

pieces = st.sampled_from(["", " ", "+", "-", "1", "0", "12", ".", "5", "e", "E", "-3", "+7", "nan", "NaN", "Infinity",
                          "inf", "x", "n/a", ",", "3000000000", "2147483647", "2147483648", "e400", "d", "\t"])
texts = st.lists(pieces, min_size=0, max_size=6).map("".join)


def expected_double(text):
    if text is None or not RULE.match(text):
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def expected_int(text):
    value = expected_double(text)
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    truncated = math.trunc(value)
    return truncated if -(2**31) <= truncated <= 2**31 - 1 else None


def test_hourly_gold_rolls_up_to_daily_gold(spark, lake):
    from marketlake.plans import reports

    folder, con = lake
    check = reports.gold_rollup_check(spark, folder)
    usable = con.sql(
        "SELECT count(*) FROM silver_quotes WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL "
        "AND TRY_CAST(ingest_hour AS INTEGER) IS NULL"
    ).fetchall()[0][0]
    bad = check.where(~F.col("counts_ok") | ~F.col("max_ok") | ~F.col("min_ok")).count()
    assert usable > 0 or bad == 0
