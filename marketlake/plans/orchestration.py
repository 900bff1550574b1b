"""Scheduling decisions as table work: which Bronze hours to load, and when.

An hourly scheduler fires shortly after each hour and asks for the previous
UTC hour. These jobs replay those decisions over a table of fires: whether the
hour's Bronze folder had any file (the gate), which fires started a load, and
which hours were never loaded or were loaded before all their files landed.
Bronze is reduced to one row per folder hour before it meets the fires, so the
joins stay small however many files an hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timeparse import previous_hour_date, previous_hour_hour
from marketlake.operators.flatten import flatten_to_silver
from marketlake.sources.silver import read_silver_if_any, write_silver_hours
from marketlake.sources.tables import materialize, read_table, scratch_path

SKIP_REASON = "raw_partition_missing"


def _prefix() -> F.Column:
    return F.concat(F.lit("raw/ingest_date="), "ingest_date", F.lit("/ingest_hour="), "ingest_hour", F.lit("/"))


def fire_targets(triggers: DataFrame) -> DataFrame:
    """Each fire with the UTC date and two-digit hour before it."""
    return triggers.select(
        "trigger_id", "fired_at",
        previous_hour_date("fired_at").alias("ingest_date"),
        previous_hour_hour("fired_at").alias("ingest_hour"),
    )


def folder_hours(bronze: DataFrame) -> DataFrame:
    """One row per Bronze folder hour: files and the first and last landing times."""
    return bronze.groupBy("ingest_date", "ingest_hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("landed_at").alias("first_landed_at"),
    )


def gate_partitions(triggers: DataFrame, bronze: DataFrame) -> DataFrame:
    """For each distinct hour the scheduler asks for: 'started' if Bronze holds any file for it."""
    hours = fire_targets(triggers).select("ingest_date", "ingest_hour").distinct()
    present = folder_hours(bronze).select("ingest_date", "ingest_hour", F.lit(True).alias("__present"))
    joined = hours.join(present, on=["ingest_date", "ingest_hour"], how="left")
    started = F.coalesce(F.col("__present"), F.lit(False))
    return joined.select(
        "ingest_date", "ingest_hour",
        F.when(started, F.lit("started")).otherwise(F.lit("skipped")).alias("status"),
        F.when(~started, F.lit(SKIP_REASON)).alias("reason"),
        _prefix().alias("prefix"),
    )


def fire_decisions(triggers: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each fire: target hour and 'started' when a file of it had landed by the fire time."""
    targets = fire_targets(triggers)
    hours = folder_hours(bronze)
    joined = targets.join(hours, on=["ingest_date", "ingest_hour"], how="left")
    started = F.coalesce(F.col("first_landed_at") <= F.col("fired_at"), F.lit(False))
    return joined.select(
        "trigger_id", "fired_at", "ingest_date", "ingest_hour",
        F.when(started, F.lit("started")).otherwise(F.lit("skipped")).alias("status"),
        F.when(~started, F.lit(SKIP_REASON)).alias("reason"),
        _prefix().alias("prefix"),
    )


def run_hourly_schedule(triggers: DataFrame, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Replays every fire: started fires load their hour from the files landed by the fire time.

    Fires are applied in time order, so each hour ends holding what its last
    started fire loaded; that final state is written in one dynamic overwrite
    instead of one job per fire. Returns the per-fire decisions.
    """
    decisions = materialize(fire_decisions(triggers, bronze))
    last_load = (
        decisions.where(F.col("status") == "started")
        .groupBy("ingest_date", "ingest_hour")
        .agg(F.max("fired_at").alias("__loaded_at"))
    )
    files = bronze.join(last_load, on=["ingest_date", "ingest_hour"]).where(
        F.col("landed_at") <= F.col("__loaded_at")
    )
    rows = flatten_to_silver(files)
    if not rows.isEmpty():
        write_silver_hours(rows, silver_path)
    return decisions.select("trigger_id", "ingest_date", "ingest_hour", "status", "reason", "prefix")


def hourly_orchestration(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Replays the hour triggers against the Bronze inventory; one decision row per fire."""
    triggers = read_table(spark, tables_dir, "hour_triggers")
    bronze = read_table(spark, tables_dir, "bronze_objects")
    return run_hourly_schedule(triggers, bronze, silver_path or scratch_path(spark, "silver"))


def missed_hours(triggers: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bronze folder hours never loaded, or loaded before all their files had landed."""
    decisions = fire_decisions(triggers, bronze)
    loads = (
        decisions.where(F.col("status") == "started")
        .groupBy("ingest_date", "ingest_hour")
        .agg(F.max("fired_at").alias("__last_load"))
    )
    per_hour = bronze.join(loads, on=["ingest_date", "ingest_hour"], how="left").groupBy(
        "ingest_date", "ingest_hour"
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("__last_load").isNull() | (F.col("landed_at") > F.col("__last_load"))).alias("late_files"),
        F.max(F.col("__last_load").isNotNull()).alias("__loaded"),
    )
    reason = F.when(~F.col("__loaded"), F.lit("never_loaded")).when(F.col("late_files") > 0, F.lit("late_files"))
    return per_hour.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "ingest_date", "ingest_hour", "reason",
        F.col("files").cast("long").alias("files"), F.col("late_files").cast("long").alias("late_files"),
    )


def catch_up(triggers: DataFrame, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Reloads every missed hour from all of its files; returns the hours reloaded."""
    hours = materialize(missed_hours(triggers, bronze))
    files = bronze.join(hours.select("ingest_date", "ingest_hour"), on=["ingest_date", "ingest_hour"], how="left_semi")
    rows = flatten_to_silver(files)
    if not rows.isEmpty():
        write_silver_hours(rows, silver_path)
    return hours


def replay_and_catch_up(triggers: DataFrame, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Replays the schedule into an empty Silver folder, then catches up.

    One row per Bronze folder hour: its ``files``, the ``loads`` by fires, and the Silver rows
    it had before (``scheduled_rows``) and after (``final_rows``) the catch-up. ``bronze`` can be
    the files of a Bronze folder as ``read_bronze_files`` gives them.
    """
    hour = ["ingest_date", "ingest_hour"]

    def silver_rows(name: str) -> DataFrame:
        silver = read_silver_if_any(bronze.sparkSession, silver_path)
        return materialize(silver.groupBy(*hour).agg(F.count("*").alias(name)))

    fires = run_hourly_schedule(triggers, bronze, silver_path)
    loads = fires.where("status = 'started'").groupBy(*hour).agg(F.count("*").alias("loads"))
    scheduled = silver_rows("scheduled_rows")
    catch_up(triggers, bronze, silver_path)
    joined = bronze.groupBy(*hour).agg(F.count_distinct("object_key").alias("files"))
    for counts in (loads, scheduled, silver_rows("final_rows")):
        joined = joined.join(counts, hour, "left")
    return joined.fillna(0, ["loads", "scheduled_rows", "final_rows"])


def catch_up_missed_hours(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Finds and reloads the hours the hourly schedule missed, from the lake's tables."""
    triggers = read_table(spark, tables_dir, "hour_triggers")
    bronze = read_table(spark, tables_dir, "bronze_objects")
    return catch_up(triggers, bronze, silver_path or scratch_path(spark, "silver"))


def gate_partitions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate decision for every hour the triggers ask for."""
    return gate_partitions(read_table(spark, tables_dir, "hour_triggers"), read_table(spark, tables_dir, "bronze_objects"))

