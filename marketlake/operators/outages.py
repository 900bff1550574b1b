"""Outages of an API, as its pollers saw them: runs of failed calls up to the next successful one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import utc_date_text


def call_day(ts: Column | str) -> Column:
    """The UTC day of a call as sortable text."""
    return utc_date_text(ts)


def daily_runs(calls: DataFrame) -> DataFrame:
    """Each poller's days cut into runs: a successful call, if the run has one, and the failed calls after it.

    A call fails without a status or with one of 400 or more; copies of a call count once.
    Runs that neither hold nor end an outage are left out, except a day's first. So a busy
    poller leaves a few rows a day, and days can be worked out apart from each other.
    """
    failed = F.expr("http_status is null or http_status >= 400")
    day = Window.partitionBy("poller_id", "call_day")
    calls = calls.select("call_id", "poller_id", "called_at", "http_status").dropDuplicates(["call_id"]).withColumns(
        {"call_day": call_day("called_at"), "failed": failed})
    runs = (
        calls.withColumn("run", F.count_if(~F.col("failed")).over(day.orderBy("called_at", "call_id")))
        .groupBy("poller_id", "call_day", "run").agg(
            F.min(F.expr("if(failed, null, called_at)")).alias("success_at"),
            F.min(F.expr("if(failed, struct(called_at, call_id), null)")).alias("first_failed"),
            F.count_if("failed").alias("failures"),
            F.collect_set(F.expr("if(failed, http_status, null)")).alias("statuses"))
    )
    before = F.lag("failures").over(day.orderBy("run"))
    return runs.withColumn("before", before).where("failures > 0 or before is null or before > 0").drop("before")


def join_runs(runs: DataFrame) -> DataFrame:
    """One row per outage from the runs of all days; failures that go on after midnight belong together."""
    poller = Window.partitionBy("poller_id")
    whole = (
        runs.withColumn("outage", F.count("success_at").over(poller.orderBy("call_day", "run")))
        .groupBy("poller_id", "outage").agg(
            F.min("success_at").alias("success_at"), F.min("first_failed").alias("first_failed"),
            F.sum("failures").alias("failures"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("statuses")))).alias("statuses"))
    )
    return whole.withColumn("ended_at", F.lead("success_at").over(poller.orderBy("outage"))).where("failures > 0").select(
        F.col("first_failed.call_id").alias("first_call_id"), "poller_id", F.col("first_failed.called_at").alias("started_at"),
        "ended_at", "failures", "statuses")


def api_outages(calls: DataFrame) -> DataFrame:
    """One row per outage: its first failed call, when calls succeeded again (NULL: not yet), and its failures."""
    return join_runs(daily_runs(calls))
