"""Physical plans: pruning and pushdown reach the scan, aggregates combine map-side,
snapshots limit per key before the shuffle, and no Python runs in the hot paths."""

from __future__ import annotations

import contextlib
import io
from marketlake.plans import reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_ranking_within_a_poll_needs_no_shuffle(spark, sf_small):
    plan = _plan(reports.top_by_market_cap(spark, sf_small))
    assert "Exchange" not in plan and "Python" not in plan


def test_watchlist_filter_broadcasts_the_small_side(spark, sf_small):
    plan = _plan(reports.filter_watchlist(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_fires_repeat_no_quotes_and_silver_is_read_once(spark, sf_small):
    plan = _plan(reports.asof_prices_at_triggers(spark, sf_small))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "current_price" in line]
    assert len(scans) == 1


def test_no_cross_products_anywhere(spark, sf_small):
    import inspect

    helpers = {"silver", "bronze", "responses", "watchlists", "hour_triggers"}
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name in helpers:
            continue
        plan = _plan(fn(spark, sf_small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_market_function_reads_only_the_days_around_its_time(spark, sf_tiny, tmp_path):
    from marketlake.plans.market_sql import register_market_functions
    from marketlake.sources.silver import read_silver, write_silver_hours
    from marketlake.sources.tables import table_path

    store = str(tmp_path / "silver")
    write_silver_hours(read_silver(spark, table_path(sf_tiny, "silver_quotes")), store)
    register_market_functions(read_silver(spark, store))
    for day, before, after in ("2026-03-15", "2026-03-13", "2026-03-16"), ("2026-03-09", "2026-03-07", "2026-03-10"):
        found = spark.sql(f"SELECT * FROM market_at(TIMESTAMP'{day} 12:00:00+00:00') WHERE vs_currency = 'usd'")
        pruned = next(line for line in _plan(found).splitlines() if line.startswith("PartitionFilters"))
        assert f">= {before})" in pruned and f"<= {after})" in pruned
        assert found.count() > 0
