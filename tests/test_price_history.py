"""Outliers in price history and quantiles from summaries; all prices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from marketlake.operators import outliers, price_summaries
from marketlake.plans import price_jobs
from marketlake.sources.silver import read_silver
from marketlake.sources.tables import table_path

SCHEMA = "point_id long, observed_at timestamp, asset_id string, vs_currency string, price double"


def series(prices, asset="a", first=0):
    start = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    return [(first + i, start + dt.timedelta(minutes=5 * i), asset, "USD" if i % 9 == 0 else "usd", p) for i, p in enumerate(prices)]


def test_spikes_are_found_and_lasting_moves_are_not(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    walk = [100 + rng.random() * 0.1 for _ in range(200)]
    walk[50], walk[51], walk[120], walk[2] = 1.0, 10_000.0, 103.0, 500.0
    walk[70] = float("nan")
    step = [100.0] * 40 + [150.0] * 40
    points = spark.createDataFrame(series(walk) + series(walk)[:60] + series(step, "b", 1000), SCHEMA)
    for points_per_task in 50_000, 7:
        monkeypatch.setattr(outliers, "_POINTS_PER_TASK", points_per_task)
        found = price_jobs.clean_price_history(points, str(tmp_path / "clean"))
        assert sorted(r.point_id for r in found.collect()) == [50, 51, 120]
        assert spark.read.parquet(str(tmp_path / "clean")).count() == 200 - 1 - 3 + 80


def test_quantiles_of_trailing_weeks_are_close(spark, lake, tmp_path):
    folder, _ = lake
    found = price_jobs.range_price_quantiles(spark, folder, str(tmp_path / "summaries")).collect()
    prices = defaultdict(list)
    for r in read_silver(spark, table_path(folder, "silver_quotes")).where("id is not null and vs_currency is not null").collect():
        if r.current_price is not None and math.isfinite(r.current_price):
            prices[r.id, r.vs_currency, dt.date.fromisoformat(r.ingest_date)].append(r.current_price)
    assert {(r.id, r.vs_currency, r.to_date) for r in found} == set(prices)
    for r in found:
        week = sorted(p for d in range(7) for p in prices.get((r.id, r.vs_currency, r.to_date - dt.timedelta(days=d)), []))
        assert r.samples == len(week)
        for q, value in (0.05, r.p05), (0.5, r.p50), (0.95, r.p95):
            places = [i for i, p in enumerate(week, 1) if p == value]
            assert places and min(abs(i - math.ceil(q * len(week))) for i in places) <= max(1, 0.02 * len(week))
    summaries = price_jobs.read_price_summaries(spark, str(tmp_path / "summaries"))
    days = sorted({day for _, _, day in prices})
    first, last = days[2], days[min(9, len(days) - 1)]
    assets = {i for i, _, day in prices if first <= day <= last}
    assert abs(price_summaries.distinct_assets_between(summaries, str(first), str(last)) - len(assets)) <= 0.05 * len(assets)
    total = sum(len(p) for (_, _, day), p in prices.items() if first <= day <= last)
    assert sum(r.samples for r in price_summaries.price_quantiles_between(summaries, str(first), str(last)).collect()) == total


def test_a_reloaded_hour_replaces_only_its_own_summaries(spark, sf_tiny, tmp_path):
    silver, path = read_silver(spark, table_path(sf_tiny, "silver_quotes")), str(tmp_path / "summaries")
    price_jobs.summarise_prices(silver, path)
    before = {(r.ingest_date, r.ingest_hour, r.id, r.vs_currency): r.samples for r in price_jobs.read_price_summaries(spark, path).collect()}
    day, hour = sorted({k[:2] for k in before})[3]
    own = silver.where(f"ingest_date = '{day}' and ingest_hour = '{hour}'")
    price_jobs.summarise_prices(own.union(own), path)
    after = {(r.ingest_date, r.ingest_hour, r.id, r.vs_currency): r.samples for r in price_jobs.read_price_summaries(spark, path).collect()}
    assert after == {k: n * (2 if k[:2] == (day, hour) else 1) for k, n in before.items()}
