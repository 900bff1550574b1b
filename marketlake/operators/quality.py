"""Data-quality and reconciliation reports over Bronze and Silver.

Reports reduce data before any shuffle: content comparisons group on a digest
of the content rather than the content itself, per-file checks use array
functions on each row (no shuffle at all), and per-partition checks are
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import (
    parse_iso_timestamp,
    partition_hour_start,
    utc_date_text,
    utc_hour_text,
)
from marketlake.operators.gold import daily_aggregates, hourly_aggregates
from marketlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA

HOUR_MICROS = 3_600_000_000
SECOND_MICROS = 1_000_000


def quarantine_bad_envelopes(bronze: DataFrame) -> DataFrame:
    """Bronze files that yield no Silver row, with the reason."""
    reason = (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("unreadable"))
        .when(F.col("data").isNull(), F.lit("not_a_list"))
        .when(F.array_size("data") == 0, F.lit("empty"))
        .when(F.forall("data", lambda e: e["id"].isNull()), F.lit("no_ids"))
    )
    return (
        bronze.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "object_key", "ingest_date", "ingest_hour", "reason",
            F.coalesce(F.array_size("data"), F.lit(0)).cast("int").alias("elements"),
        )
    )


BRONZE_CONTENT_COLUMNS = [
    "ingest_date", "ingest_hour", "source", "base_url", "endpoint", "ingest_ts_utc", "vs_currency",
    "requested_ids", "http_status", "item_count", "data", "corrupt_record",
]


def duplicate_bronze_objects(bronze: DataFrame) -> DataFrame:
    """Groups of Bronze files whose content (all but key and landing time) is identical.

    Files are grouped on a SHA-256 digest of their content rendered as JSON with
    NULLs kept, so only the digest, key and landing time are shuffled.
    """
    content = F.to_json(F.struct(*BRONZE_CONTENT_COLUMNS), {"ignoreNullFields": "false"})
    digests = bronze.select(F.sha2(content, 256).alias("__digest"), "object_key", "landed_at")
    groups = digests.groupBy("__digest").agg(
        F.min("object_key").alias("first_key"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("object_key")).alias("keys"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return groups.where(F.col("copies") >= 2).drop("__digest")


def missing_assets_per_poll(bronze: DataFrame) -> DataFrame:
    """Requested ids that each Bronze file's response did not return."""
    requested = F.array_distinct(F.filter(F.split(F.col("requested_ids"), ",", -1), lambda x: x != ""))
    returned = F.filter(F.transform(F.coalesce(F.col("data"), F.array()), lambda e: e["id"]), lambda x: x.isNotNull())
    files = bronze.where(F.col("requested_ids").isNotNull())
    return files.select(
        "object_key", "ingest_date", "ingest_hour", "vs_currency",
        F.explode(F.array_except(requested, returned)).alias("missing_id"),
    )


def bronze_hour_gaps(bronze: DataFrame) -> DataFrame:
    """UTC hours between the first and last Bronze folder hour that hold no file."""
    present = bronze.select(partition_hour_start("ingest_date", "ingest_hour").alias("hour_start")).where(
        F.col("hour_start").isNotNull()
    ).distinct()
    bounds = present.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    every = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return every.join(present, on="hour_start", how="left_anti").select(
        utc_date_text("hour_start").alias("ingest_date"),
        utc_hour_text("hour_start").alias("ingest_hour"),
        "hour_start",
    )


def late_bronze_files(bronze: DataFrame) -> DataFrame:
    """Bronze files that landed at or after the end of their folder hour."""
    hour_end = partition_hour_start("ingest_date", "ingest_hour") + F.expr("INTERVAL 1 HOUR")
    late = bronze.withColumn("__end", hour_end).where(F.col("landed_at") >= F.col("__end"))
    lateness = F.floor((F.unix_micros("landed_at") - F.unix_micros("__end")) / F.lit(SECOND_MICROS))
    return late.select(
        "object_key", "ingest_date", "ingest_hour", "landed_at", lateness.cast("long").alias("lateness_seconds")
    )


def polling_gaps(bronze: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Gaps longer than ``max_gap_minutes`` between consecutive polls of each stream.

    A stream is one (vs_currency, requested_ids) pair. Consecutive polls are
    found in two levels so that no stream is ever sorted whole in one task:
    within each (stream, UTC hour), and between each hour's last poll and the
    next non-empty hour's first poll.
    """
    stream = ["vs_currency", "requested_ids"]
    polls = (
        bronze.withColumn("poll_ts", parse_iso_timestamp("ingest_ts_utc"))
        .where(F.col("poll_ts").isNotNull())
        .withColumn("__hour", F.floor(F.unix_micros("poll_ts") / F.lit(HOUR_MICROS)))
        .select(*stream, "__hour", "poll_ts")
    )
    in_hour_w = Window.partitionBy(*stream, "__hour").orderBy("poll_ts")
    within = polls.select(*stream, F.lag("poll_ts").over(in_hour_w).alias("gap_start"), F.col("poll_ts").alias("gap_end"))
    hours = polls.groupBy(*stream, "__hour").agg(F.min("poll_ts").alias("__first"), F.max("poll_ts").alias("__last"))
    across_w = Window.partitionBy(*stream).orderBy("__hour")
    across = hours.select(*stream, F.lag("__last").over(across_w).alias("gap_start"), F.col("__first").alias("gap_end"))
    pairs = within.unionByName(across).where(F.col("gap_start").isNotNull())
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.where(gap > F.lit(max_gap_minutes * 60 * SECOND_MICROS)).select(
        *stream, "gap_start", "gap_end", F.floor(gap / F.lit(SECOND_MICROS)).cast("long").alias("gap_seconds")
    )


def misfiled_silver_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose own timestamp lies outside the hour partition they are filed in."""
    rows = silver.withColumn("__event", parse_iso_timestamp("ingest_ts_utc")).withColumn(
        "__start", partition_hour_start("ingest_date", "ingest_hour")
    )
    offset = F.unix_micros("__event") - F.unix_micros("__start")
    outside = (offset < 0) | (offset >= F.lit(HOUR_MICROS))
    return rows.where(F.col("__event").isNotNull() & F.col("__start").isNotNull() & outside).select(
        "ingest_date", "ingest_hour", "id", "ingest_ts_utc",
        F.floor(offset / F.lit(HOUR_MICROS)).cast("long").alias("offset_hours"),
    )


def silver_bronze_reconciliation(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per exact partition text, Silver rows against the rows its Bronze files would give."""
    keys = ["ingest_date", "ingest_hour"]
    expected = bronze.groupBy(*keys).agg(
        F.sum(F.coalesce(F.array_size(F.filter("data", lambda e: e["id"].isNotNull())), F.lit(0))).cast("long").alias("expected_rows")
    )
    held = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"))
    both = held.join(expected, on=keys, how="full_outer").select(
        *keys,
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce("expected_rows", F.lit(0)).cast("long").alias("expected_rows"),
    )
    status = (
        F.when(F.col("silver_rows") == F.col("expected_rows"), F.lit("match"))
        .when(F.col("silver_rows") == 0, F.lit("missing_in_silver"))
        .when(F.col("expected_rows") == 0, F.lit("no_bronze"))
        .otherwise(F.lit("mismatch"))
    )
    return both.withColumn("status", status)


def silver_null_profile(silver: DataFrame) -> DataFrame:
    """Per stored day and Silver column: rows, NULLs, NaNs and empty strings.

    One partial aggregate computes every count for every column in a single
    pass; the wide result is then turned into one row per column.
    """
    types = {f.name: f.dataType.simpleString() for f in SILVER_SCHEMA.fields}
    columns = [c for c in SILVER_COLUMNS if c != "ingest_date"]
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        nan = F.count_if(F.isnan(c)) if types[c] == "double" else F.lit(0).cast("long")
        aggs.append(nan.alias(f"{c}__nans"))
        empty = F.count_if(F.col(c) == "") if types[c] == "string" else F.lit(0).cast("long")
        aggs.append(empty.alias(f"{c}__empties"))
    wide = silver.groupBy("ingest_date").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__nans").alias("nans"),
                F.col(f"{c}__empties").alias("empties"),
            )
            for c in columns
        ]
    )
    long_form = wide.select("ingest_date", "rows", F.explode(entries).alias("e"))
    return long_form.select(
        "ingest_date", F.col("e.column_name").alias("column_name"), "rows",
        F.col("e.nulls").cast("long").alias("nulls"),
        F.col("e.nans").cast("long").alias("nans"),
        F.col("e.empties").cast("long").alias("empties"),
    )


def gold_rollup_check(silver: DataFrame) -> DataFrame:
    """Whether hourly Gold adds up to daily Gold for every daily group, both built from Silver."""
    return rollup_check(hourly_aggregates(silver), daily_aggregates(silver))


def rollup_check(hourly_gold: DataFrame, daily_gold: DataFrame) -> DataFrame:
    """Compares hourly with daily Gold (as built or as stored) for every daily group.

    Hourly rows are first reduced to one row per daily group, so the join is
    between two tables of the daily grain.
    """
    keys = ["id", "symbol", "ingest_date"]
    hourly = hourly_gold.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("record_count").alias("hourly_count"),
        F.max("max_price").alias("__hmax"),
        F.min("min_price").alias("__hmin"),
    )
    daily = daily_gold.select(*keys, F.col("record_count").alias("daily_count"), "max_price", "min_price")
    joined = daily.join(hourly, on=keys, how="left")
    return joined.select(
        *keys,
        F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
        F.coalesce("hourly_count", F.lit(0)).cast("long").alias("hourly_count"),
        "daily_count",
        (F.coalesce("hourly_count", F.lit(0)) == F.col("daily_count")).alias("counts_ok"),
        F.col("max_price").eqNullSafe(F.col("__hmax")).alias("max_ok"),
        F.col("min_price").eqNullSafe(F.col("__hmin")).alias("min_ok"),
    )


def price_outside_24h_range(silver: DataFrame) -> DataFrame:
    """Silver quotes whose price lies outside the API's own 24-hour low..high range."""
    usable = F.lit(True)
    for c in ("current_price", "low_24h", "high_24h"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    side = (
        F.when(F.col("current_price") < F.col("low_24h"), F.lit("below"))
        .when(F.col("current_price") > F.col("high_24h"), F.lit("above"))
    )
    return silver.where(usable).withColumn("side", side).where(F.col("side").isNotNull()).select(
        "ingest_date", "ingest_hour", "ingest_ts_utc", "id", "vs_currency",
        "current_price", "low_24h", "high_24h", "side",
    )


def silver_partition_inventory(silver: DataFrame) -> DataFrame:
    """Every stored Silver partition with rows, distinct assets and parsed time range."""
    ts = parse_iso_timestamp("ingest_ts_utc")
    return silver.groupBy("ingest_date", "ingest_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("assets"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def dedupe_silver(silver: DataFrame) -> DataFrame:
    """Each distinct Silver row once, with the number of times it occurs."""
    return silver.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def watchlist_coverage(silver: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per watchlist and stored day: listed assets, those seen in Silver in the list's currency."""
    members = watchlists.select("watchlist_id", F.col("asset_id").alias("id"), "vs_currency").distinct()
    listed = members.groupBy("watchlist_id").agg(F.count(F.lit(1)).alias("listed"))
    seen_rows = silver.select("ingest_date", "id", "vs_currency").distinct()
    seen = (
        seen_rows.join(members, on=["id", "vs_currency"])
        .groupBy("watchlist_id", "ingest_date")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    # Stored days are few, watchlists grow with users: the days travel as one array value to every list.
    days = seen_rows.select(F.array_sort(F.collect_set("ingest_date"))).scalar()
    grid = listed.withColumn("ingest_date", F.explode(days))
    out = grid.join(seen, on=["watchlist_id", "ingest_date"], how="left").select(
        "watchlist_id", "ingest_date", F.col("listed").cast("long").alias("listed"),
        F.coalesce("seen", F.lit(0)).cast("long").alias("seen"),
    )
    return out.withColumn("coverage", F.col("seen") / F.col("listed"))

