"""Queries without an exact SQL statement: approximate answers, EMA recursion and forecasts,
checked against brute-force computations over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlake.operators import analytics
from marketlake.plans import reports


def _lake(lake):
    folder, con = lake
    return folder, con


def test_approx_distinct_within_five_percent(spark, lake):
    folder, con = _lake(lake)
    got = {(r.ingest_date, r.ingest_hour): (r.rows, r.approx_assets)
           for r in reports.approx_distinct_assets_per_hour(spark, folder).collect()}
    exact = {(d, h): (n, k) for d, h, n, k in con.sql(
        "SELECT ingest_date, ingest_hour, count(*), count(DISTINCT id) FROM silver_quotes GROUP BY ALL").fetchall()}
    assert got.keys() == exact.keys()
    for key, (rows, approx) in got.items():
        assert rows == exact[key][0]
        assert abs(approx - exact[key][1]) <= 0.05 * exact[key][1]


def test_approx_quantiles_sit_near_their_rank(spark, lake):
    folder, con = _lake(lake)
    got = {(r.id, r.symbol, r.ingest_date): r for r in reports.approx_daily_price_quantiles(spark, folder).collect()}
    prices = {}
    for i, s, d, p in con.sql(
        "SELECT id, symbol, ingest_date, current_price FROM silver_quotes WHERE id IS NOT NULL AND symbol IS NOT NULL "
        "AND ingest_date IS NOT NULL AND current_price IS NOT NULL AND NOT isnan(current_price)"
    ).fetchall():
        prices.setdefault((i, s, d), []).append(p)
    assert got.keys() == prices.keys()
    for key, values in prices.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.samples == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_ema_matches_recursion(spark, lake):
    folder, con = _lake(lake)
    got = {(r.id, r.symbol, r.ingest_date, r.ingest_hour): (r.avg_price, r.ema)
           for r in reports.hourly_price_ema(spark, folder).collect()}
    series = {}
    for i, s, d, h, a in con.sql(
        "SELECT id, symbol, ingest_date, TRY_CAST(ingest_hour AS INTEGER) h, avg(current_price) FROM silver_quotes "
        "WHERE id IS NOT NULL AND symbol IS NOT NULL AND ingest_date IS NOT NULL AND h IS NOT NULL "
        "GROUP BY ALL ORDER BY 1, 2, 3, 4"
    ).fetchall():
        if a is None or math.isnan(a):
            continue
        series.setdefault((i, s), []).append((d, h, a))
    alpha = 2 / 25
    expected = {}
    for (i, s), rows in series.items():
        ema = None
        for d, h, a in rows:
            ema = a if ema is None else alpha * a + (1 - alpha) * ema
            expected[(i, s, d, h)] = (a, ema)
    assert got.keys() == expected.keys()
    for key, (a, e) in expected.items():
        assert math.isclose(got[key][0], a, rel_tol=1e-9) and math.isclose(got[key][1], e, rel_tol=1e-9)


def test_holt_forecast_uses_only_past_values():
    values = np.array([1.0, 2.0, 3.0, 4.0, 5.0])
    predictions, nxt = analytics.holt_one_step(values, alpha=0.5, beta=0.1)
    assert math.isnan(predictions[0]) and math.isnan(predictions[1])
    for cut in range(2, len(values)):
        _, ahead = analytics.holt_one_step(values[:cut], alpha=0.5, beta=0.1)
        assert math.isclose(ahead, predictions[cut], rel_tol=1e-12)
    assert math.isclose(nxt, 6.0, rel_tol=1e-12)


def test_forecast_reports_held_out_error(spark, sf_small):
    rows = reports.hourly_price_forecast(spark, sf_small).collect()
    assert rows
    long_series = [r for r in rows if r.history_hours >= 48]
    assert long_series
    for r in long_series:
        assert r.backtest_mape is not None and r.backtest_mape >= 0
        assert r.forecast_price is not None and math.isfinite(r.forecast_price)
    assert np.median([r.backtest_mape for r in long_series]) <= np.median([r.naive_mape for r in long_series])


@pytest.mark.parametrize("n", [1, 2, 250])
def test_top_by_market_cap_keeps_at_most_n(spark, sf_small, n):
    df = reports.top_by_market_cap(spark, sf_small, n)
    assert df.groupBy("object_key").count().where(f"count > {n}").count() == 0


def test_correlations_do_not_depend_on_the_blocks(spark, lake):
    folder, _ = lake
    silver = reports.silver(spark, folder)

    def found(**options):
        rows = analytics.hourly_return_correlation(silver, min_buckets=3, **options).collect()
        assert len({(r["id_a"], r["id_b"]) for r in rows}) == len(rows)
        return {(r["id_a"], r["id_b"], r["n"]): r["corr"] for r in rows}

    whole, dealt = found(), found(assets_per_block=7)
    assert whole and whole.keys() == dealt.keys()
    assert all(c == pytest.approx(whole[k], abs=1e-6) for k, c in dealt.items() if c is not None and whole[k] is not None)
