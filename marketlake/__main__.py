"""Command-line entry for the lake's jobs, for use with spark-submit or python -m marketlake.

Subcommands:

    land RESPONSES RAW             land captured responses (Parquet) as Bronze files
    load-hour RAW SILVER DATE HOUR flatten one Bronze hour into its Silver partition
    load-previous-hour RAW SILVER  the same for the UTC hour before the current one
    catch-up RAW SILVER FIRES      reload hours that the fires (Parquet: trigger_id, fired_at) missed
    backfill RAW SILVER            flatten all Bronze; each hour replaces its partition
    refresh-gold SILVER GOLD       rebuild hourly, daily and snapshot Gold
    register SILVER GOLD           register the four tables in the session catalog
    stream-silver RAW SILVER CKPT  keep Silver current as Bronze files arrive
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description="Bronze -> Silver -> Gold jobs for market quotes")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land captured responses as Bronze files")
    land.add_argument("responses")
    land.add_argument("raw")
    hour = sub.add_parser("load-hour", help="load one Bronze hour into Silver")
    hour.add_argument("raw")
    hour.add_argument("silver")
    hour.add_argument("date")
    hour.add_argument("hour")
    previous = sub.add_parser("load-previous-hour", help="load the UTC hour before the current one into Silver")
    previous.add_argument("raw")
    previous.add_argument("silver")
    late = sub.add_parser("catch-up", help="reload the hours that the hourly loads missed or loaded too early")
    late.add_argument("raw")
    late.add_argument("silver")
    late.add_argument("fires")
    backfill = sub.add_parser("backfill", help="load every Bronze hour into Silver")
    backfill.add_argument("raw")
    backfill.add_argument("silver")
    gold = sub.add_parser("refresh-gold", help="rebuild the three Gold tables")
    gold.add_argument("silver")
    gold.add_argument("gold")
    register = sub.add_parser("register", help="register Silver and Gold as tables")
    register.add_argument("silver")
    register.add_argument("gold")
    stream = sub.add_parser("stream-silver", help="keep Silver current as Bronze files arrive")
    stream.add_argument("raw")
    stream.add_argument("silver")
    stream.add_argument("checkpoint")
    stream.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    return parser


def run(args: list[str], spark: SparkSession | None = None) -> dict:
    """Runs one subcommand and returns a small JSON-ready summary."""
    from marketlake.plans import capture_jobs, gold_jobs, lake_sql, orchestration, silver_jobs
    from marketlake.sources.bronze import read_bronze_files
    from marketlake.streaming import jobs

    opts = _parser().parse_args(args)
    spark = spark or SparkSession.builder.appName(f"marketlake-{opts.command}").getOrCreate()
    if opts.command == "land":
        manifest = capture_jobs.land_responses(spark.read.parquet(opts.responses), opts.raw)
        return {"landed": manifest.where("written").count()}
    if opts.command == "load-hour":
        return {"written": silver_jobs.bronze_to_silver(spark, opts.raw, opts.silver, opts.date, opts.hour)}
    if opts.command == "load-previous-hour":
        return {"written": silver_jobs.load_previous_hour(spark, opts.raw, opts.silver)}
    if opts.command == "catch-up":
        hours = orchestration.catch_up(spark.read.parquet(opts.fires), read_bronze_files(spark, opts.raw), opts.silver)
        return {"reloaded": [f"{h.ingest_date} {h.ingest_hour}" for h in hours.collect()]}
    if opts.command == "backfill":
        silver_jobs.backfill(read_bronze_files(spark, opts.raw), opts.silver)
        return {"done": True}
    if opts.command == "refresh-gold":
        return {r[0]: r[1] for r in gold_jobs.refresh_gold_paths(spark, opts.silver, opts.gold).collect()}
    if opts.command == "register":
        return {"tables": lake_sql.register_lake_tables(spark, opts.silver, opts.gold)}
    query = jobs.stream_bronze_to_silver(spark, opts.raw, opts.silver, opts.checkpoint, available_now=opts.available_now)
    query.awaitTermination()
    return {"stopped": True}


def main() -> None:
    print(json.dumps(run(sys.argv[1:])))


if __name__ == "__main__":
    main()
