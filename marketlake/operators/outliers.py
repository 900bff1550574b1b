"""Bad prints in price history: single prices far from those around them."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SERIES = ["asset_id", "vs_currency"]
_POINTS_PER_TASK = 50_000


def usable_points(points: DataFrame) -> DataFrame:
    """Each point once, with a finite positive price and its currency in lower case."""
    price = F.col("price")
    currency = F.translate("vs_currency", string.ascii_uppercase, string.ascii_lowercase)
    return points.where((price > 0) & (price < float("inf"))).select(
        "point_id", "observed_at", "asset_id", currency.alias("vs_currency"), "price").distinct()


def _in_order(points: DataFrame) -> DataFrame:
    """Adds each point's ``position`` in its series, from 1, and the series' length ``total``.

    Points are numbered within an hour first, so that no task sorts a whole series.
    """
    hourly = points.withColumn("hour", F.floor(F.unix_micros("observed_at") / F.lit(3_600_000_000)))
    numbered = hourly.withColumn("place", F.row_number().over(Window.partitionBy(*_SERIES, "hour").orderBy("observed_at", "point_id")))
    series = Window.partitionBy(*_SERIES)
    earlier = series.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy(*_SERIES, "hour").agg(F.count("*").alias("points")).select(
        *_SERIES, "hour", F.coalesce(F.sum("points").over(earlier), F.lit(0)).alias("before"), F.sum("points").over(series).alias("total"))
    return numbered.join(hours, [*_SERIES, "hour"]).withColumn("position", F.col("before") + F.col("place")).select(
        *points.columns, "position", "total")


def judge_points(points: DataFrame, around: int = 5, spreads: float = 5.0, share: float = 0.01) -> DataFrame:
    """Adds ``median_price`` and ``is_outlier`` to usable points.

    A point is judged with the ``around`` points before it and as many after it in its series; without them it
    has no median and is no outlier. It is one if it differs from the median of all these by more than ``spreads`` times their
    median difference from it and by more than ``share`` of it. A price that moves and stays
    there is none.
    """
    rows = _in_order(points)
    # Stretches of a series overlap by the points that the windows at their ends need.
    stretch = lambda position: F.floor(position / _POINTS_PER_TASK)
    position = F.col("position")
    spread = rows.withColumn("stretch", F.explode(F.sequence(stretch(position - around), stretch(position + around))))
    near = Window.partitionBy(*_SERIES, "stretch").orderBy("position").rowsBetween(-around, around)
    judged = (
        spread.withColumn("near", F.collect_list("price").over(near)).where(F.col("stretch") == stretch(position))
        .withColumn("median_price", F.when(position.between(around + 1, F.col("total") - around), F.sort_array("near")[around]))
        .withColumn("off", F.abs(F.col("price") - F.col("median_price")))
        .withColumn("usual", F.sort_array(F.transform("near", lambda p: F.abs(p - F.col("median_price"))))[around])
    )
    is_outlier = (F.col("off") > spreads * F.col("usual")) & (F.col("off") > share * F.col("median_price"))
    return judged.select(*points.columns, "median_price", F.coalesce(is_outlier, F.lit(False)).alias("is_outlier"))
