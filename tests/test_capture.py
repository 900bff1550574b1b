"""Captured responses -> Bronze files -> Silver -> hourly Gold, against a plain-Python rebuild."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import json
import math
import os
import re
from collections import defaultdict

import pytest
from marketlake.plans import capture_jobs, reports
from marketlake.sources.tables import read_table

NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$")


def _landed(con):
    rows = con.sql("SELECT DISTINCT * FROM responses").fetchall()
    cols = con.sql("SELECT * FROM responses LIMIT 0").columns
    out = {}
    for row in rows:
        r = dict(zip(cols, row))
        if r["http_status"] >= 400 or r["body"] is None:
            continue
        try:
            parsed = json.loads(r["body"])
        except ValueError:
            continue
        out[r["response_id"]] = (r, parsed)
    return out


def test_capture_lands_one_named_file_per_valid_response(spark, lake, tmp_path):
    folder, con = lake
    raw = str(tmp_path / "raw")
    got = capture_jobs.capture_to_bronze(spark, folder, raw)
    expected = _landed(con)
    rows = {r.response_id: r for r in got.collect()}
    assert rows.keys() == expected.keys()
    for rid, (resp, parsed) in expected.items():
        row = rows[rid]
        ts = resp["fetched_at"].astimezone(dt.timezone.utc)
        digest = hashlib.md5(resp["body"].encode("utf-8")).hexdigest()[:8]
        assert row.poll_id == f"markets_{ts:%Y%m%d_%H%M%S}_{digest}"
        assert (row.ingest_date, row.ingest_hour) == (f"{ts:%Y-%m-%d}", f"{ts:%H}")
        assert json.dumps(json.loads(row.data), sort_keys=True) == json.dumps(parsed, sort_keys=True)
        assert row.item_count == (len(parsed) if isinstance(parsed, list) else None)
        assert os.path.isfile(f"{raw}/ingest_date={row.ingest_date}/ingest_hour={row.ingest_hour}/{row.poll_id}.json")
    files = glob.glob(f"{raw}/ingest_date=*/ingest_hour=*/*.json")
    assert len(files) == len(expected)
    again = capture_jobs.land_responses(read_table(spark, folder, "responses"), raw)
    assert again.where("written").count() == 0
    assert len(glob.glob(f"{raw}/ingest_date=*/ingest_hour=*/*.json")) == len(expected)


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v.strip())
    return None


def test_capture_to_gold_matches_python_rebuild(spark, lake, tmp_path):
    folder, con = lake
    got = {(r.id, r.symbol, r.ingest_date, r.ingest_hour): r
           for r in capture_jobs.capture_to_gold(spark, folder, str(tmp_path / "lake")).collect()}
    groups = defaultdict(list)
    for rid, (resp, parsed) in _landed(con).items():
        if not isinstance(parsed, list):
            continue
        ts = resp["fetched_at"].astimezone(dt.timezone.utc)
        for e in parsed:
            if not isinstance(e, dict) or e.get("id") is None or e.get("symbol") is None:
                continue
            key = (str(e["id"]), str(e["symbol"]), f"{ts:%Y-%m-%d}", ts.hour)
            groups[key].append((_num(e.get("current_price")), _num(e.get("total_volume")), _num(e.get("market_cap"))))
    assert got.keys() == groups.keys()

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return None if not xs else (math.nan if any(math.isnan(x) for x in xs) else sum(xs) / len(xs))

    for key, rows in groups.items():
        r = got[key]
        assert r.record_count == len(rows)
        for field, value in (("avg_price", mean([p for p, _, _ in rows])),
                             ("avg_total_volume", mean([v for _, v, _ in rows])),
                             ("avg_market_cap", mean([m for _, _, m in rows]))):
            actual = getattr(r, field)
            if value is None:
                assert actual is None
            elif math.isnan(value):
                assert math.isnan(actual)
            else:
                assert math.isclose(actual, value, rel_tol=1e-9)


def test_body_field_inventory_matches_python(spark, lake):
    folder, con = lake
    got = {r.field: (r.elements, r.null_values, r.string_values, r.kept)
           for r in reports.body_field_inventory(spark, folder).collect()}
    counts = defaultdict(lambda: [0, 0, 0])
    seen = set()
    for rid, body in con.sql("SELECT response_id, body FROM responses").fetchall():
        if rid in seen:
            continue
        seen.add(rid)
        try:
            parsed = json.loads(body) if body is not None else None
        except ValueError:
            continue
        if not isinstance(parsed, list):
            continue
        for e in parsed:
            if isinstance(e, dict):
                for k, v in e.items():
                    counts[k][0] += 1
                    counts[k][1] += v is None
                    counts[k][2] += isinstance(v, str)
    assert set(got) == set(counts)
    for k, (n, nulls, strings) in counts.items():
        assert got[k][:3] == (n, nulls, strings)


@pytest.mark.parametrize("status", [429, 500])
def test_failed_captures_name_http_errors(spark, lake, status):
    folder, con = lake
    failed = {r.response_id: r.reason for r in reports.failed_captures(spark, folder).collect()}
    for (rid,) in con.sql(f"SELECT DISTINCT response_id FROM responses WHERE http_status = {status}").fetchall():
        assert failed[rid] == "http_error"
