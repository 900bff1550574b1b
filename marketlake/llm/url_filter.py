"""Allow and block URLs by host and path rules, as a sorted sweep.

A rule such as ``example.org/es/`` fits its host and every subdomain, for paths
that start with the rule's path. With the labels of a host reversed
(``["org", "example", "www"]``), all hosts below a rule's host lie side by side in
sorted order, so each rule host is one interval and the intervals nest. One sweep
over rules and URLs in that order keeps the stack of rule hosts that are still
open; the longest fitting rule on the stack decides.

URLs are dealt to sweeps by a hash of the row, so a host that holds a third of all
pages is spread like any other. Every sweep gets its own copy of the rules, sorted
and spilled by Spark like other rows; nothing has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty for NULL or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """The verdict on every URL: ``<id>, host, path, rule, verdict``, one row per input row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. The rule with the
    longest text (host and path) wins, and of two equal texts the verdict that
    sorts last, so ``block`` beats ``allow``. URLs without a rule get ``default`` and a
    NULL ``rule``. Rules with a NULL host or path fit nothing. Repeated and NULL URLs
    are judged like others; further columns of ``pages`` play no part. All rules
    of one host travel together, so one host may have thousands of rules, not
    billions.
    """
    sweeps = sweeps or 3 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select(
        "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.pmod(F.xxhash64("id", "url"), F.lit(sweeps)).cast("int").alias("sweep"),
    )
    entry = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.col("verdict"), F.concat("host", "path").alias("rule"),
        F.col("path").alias("starts"),
    )
    rule_hosts = (
        rules.select(F.translate("host", _UPPER, _UPPER.lower()).alias("host"), "path", "verdict")
        .where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy("host").agg(F.collect_set(entry).alias("entries"))
        .withColumn("labels", _labels(F.col("host")))
    )
    depths = [r[0] for r in rule_hosts.select(F.size("labels")).distinct().collect()]  # at most the labels of a host
    node = F.struct("host", "entries")
    nothing = F.lit(None)
    swept = rule_hosts.select(
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"), "labels", F.lit(0).alias("is_url"),
        node.alias("node"), nothing.cast(urls.schema["id"].dataType).alias("id"),
        nothing.cast("string").alias("host"), nothing.cast("string").alias("path"),
    ).unionByName(
        urls.withColumn("labels", _labels(F.col("host"))).withColumn("is_url", F.lit(1)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("sweep").orderBy("labels", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    # One slot of the stack per depth: the last rule host of that depth. It is still open if the URL's host lies below.
    stack = [F.last(F.when(F.size("labels") == d, F.col("node")), ignorenulls=True).over(so_far) for d in sorted(depths)]
    empty = F.array().cast(rule_hosts.select(F.array(node)).schema[0].dataType)
    judged = swept.select("id", "host", "path", "is_url", (F.array(*stack) if stack else empty).alias("stack"))
    is_open = lambda s: (F.col("host") == s["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), s["host"]))
    fitting = F.filter(
        F.flatten(F.transform(F.filter("stack", is_open), lambda s: s["entries"])),
        lambda e: F.startswith(F.col("path"), e["starts"]),
    )
    return (
        judged.where("is_url = 1").withColumn("best", F.array_max(fitting))
        .select(
            F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
