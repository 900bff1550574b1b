"""Silver stored by asset: nothing is lost, and a lookup leaves other assets unread."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from marketlake.plans import asset_store, reference_sql
from marketlake.plans.reports import silver
from marketlake.sources.versions import current_folder
from tests.compare import assert_same_rows


def test_history_matches_reference_sql_and_the_copy_is_whole(spark, lake, tmp_path):
    folder, con = lake
    assert_same_rows(asset_store.asset_history(spark, folder, path=str(tmp_path / "s")), con, reference_sql.ASSET_HISTORY_SQL)
    assert_same_rows(spark.read.parquet(current_folder(spark, str(tmp_path / "s"))), con, "SELECT * FROM silver_quotes")
    for odd in ("", "stablemark ", "Stablemark", "no such asset"):
        found = asset_store.read_asset(spark, str(tmp_path / "s"), odd).count()
        assert found == con.execute("SELECT count(*) FROM silver_quotes WHERE id = ?", [odd]).fetchone()[0]


def test_a_lookup_skips_most_row_groups(spark, sf_small, tmp_path):
    rows = silver(spark, sf_small)
    path = str(tmp_path / "s")
    asset_store.store_by_asset(rows, path, row_group_bytes=1 << 15)
    asset_store.store_by_asset(rows, path, row_group_bytes=1 << 15)  # A second run replaces the first.
    assert asset_store.read_asset(spark, path, "stablemark").count() == rows.where("id = 'stablemark'").count() > 0
    groups = []
    for file in glob.glob(f"{current_folder(spark, path)}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.names.index("id")
        groups += [(g.column(column).statistics, g.num_rows) for g in map(meta.row_group, range(meta.num_row_groups))]
    for asset in [r.id for r in rows.where("id <> 'stablemark'").select("id").distinct().limit(20).collect()]:
        read = sum(n for s, n in groups if s.has_min_max and s.min <= asset <= s.max)
        assert read < 0.4 * sum(n for _, n in groups)
    plan = asset_store.read_asset(spark, path, "stablemark")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id,stablemark)" in plan
