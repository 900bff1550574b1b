"""Jobs that write the lake return the same rows as their DuckDB statements."""

from __future__ import annotations

import pytest

from marketlake.plans import  orchestration
from tests.compare import assert_same_rows


def test_schedule_replay_and_catch_up_write_the_expected_silver(spark, lake, tmp_path):
    from marketlake.plans import reference_sql
    from marketlake.sources.silver import read_silver

    folder, con = lake
    replay = str(tmp_path / "replay")
    orchestration.hourly_orchestration(spark, folder, replay).collect()
    assert_same_rows(read_silver(spark, replay), con, reference_sql.HOURLY_ORCHESTRATION_SILVER_SQL)
    caught = str(tmp_path / "caught")
    orchestration.catch_up_missed_hours(spark, folder, caught).collect()
    assert_same_rows(read_silver(spark, caught), con, reference_sql.CATCH_UP_SILVER_SQL)
