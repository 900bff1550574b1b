"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from marketlake.plans import oracle, reports
from tests.compare import assert_same_rows

READ_ONLY = sorted(name for name in oracle.oracle_queries() if hasattr(reports, name))


@pytest.mark.parametrize("name", READ_ONLY)
def test_report_matches_reference_sql(spark, lake, name):
    folder, con = lake
    df = getattr(reports, name)(spark, folder)
    assert_same_rows(df, con, oracle.oracle_queries()[name])
