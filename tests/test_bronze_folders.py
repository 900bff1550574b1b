"""Jobs over Bronze folders on disk: odd elements, failed captures, late files. All files are made up for the test."""

import json
import os
from datetime import datetime, timezone

from marketlake.__main__ import run
from marketlake.plans import capture_jobs


def _land(raw, hour, name, data, landed):
    folder = raw / "ingest_date=2025-02-03" / f"ingest_hour={hour}"
    folder.mkdir(parents=True, exist_ok=True)
    file = folder / f"{name}.json"
    file.write_text(json.dumps({"source": "s", "vs_currency": "usd", "ingest_ts_utc": "2025-02-03T07:00:00Z", "data": data}))
    at = datetime.fromisoformat(landed).replace(tzinfo=timezone.utc).timestamp()
    os.utime(file, (at, at))


def test_failed_captures_give_empty_gold(spark, tmp_path):
    failed = spark.createDataFrame(
        [(1, datetime(2025, 2, 3, 7), "http://example.org", "usd", "coin", 500, "oops")],
        "response_id long, fetched_at timestamp, base_url string, vs_currency string, requested_ids string, http_status int, body string")
    assert capture_jobs.capture_to_gold_paths(spark, failed, str(tmp_path / "lake")).collect() == []
