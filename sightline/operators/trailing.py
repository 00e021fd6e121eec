"""Activity over any range of days, from one small summary per day.

A summary holds the day's number of observations and sketches of its observers and taxa. Sketches of
several days unite to the sketch of them all, and a day that is united twice counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import midnight

SKETCHES = {"observers": "distinct_observers", "taxa": "distinct_taxa"}
SKETCH_SIZE = 12  # sketches have 2^12 registers: a standard error of 1.6 %, in at most 4 KB


def daily_summaries(observations: DataFrame) -> DataFrame:
    """One row per observed day of loaded observations: ``day``, ``n``, and sketches of the ``observers``
    and the identified ``taxa``."""
    rows = observations.select(midnight("observed_on").cast("date").alias("day"), "user_id", F.when(F.col("taxon_id") != 0, F.col("taxon_id")).alias("taxon_id"))
    sketch = lambda c: F.hll_sketch_agg(c, F.lit(SKETCH_SIZE))
    return rows.where("day is not null").groupBy("day").agg(F.count("*").alias("n"), sketch("user_id").alias("observers"), sketch("taxon_id").alias("taxa"))


def activity_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row: observations, and estimated observers and taxa, from day ``first`` to day ``last``."""
    estimates = (F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).alias(name) for c, name in SKETCHES.items())
    return summaries.where(F.col("day").between(first, last)).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_observations"), *estimates)


def trailing_activity(summaries: DataFrame, windows: Sequence[int] = (1, 7, 30, 365)) -> DataFrame:
    """Per day and window, the activity of the ``window_days`` days that end with it. Days without
    observations between the first and the last are included.

    Sketches are united for spans of 1, 2, 4, 8... days, each from two of the size before. Two of these
    that overlap make up any window, so a day's sketch is united a few times instead of once for each of
    the windows that it lies in. The table has a row per calendar day, whatever the number of observations.
    """
    days = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    table = days.join(summaries, "day", "left")
    in_order = Window.orderBy("day")

    def united(sketch: str, days_before: int) -> Column:
        earlier = F.lag(sketch, days_before).over(in_order)
        return F.coalesce(F.hll_union(sketch, earlier), sketch, earlier)

    results, span = [], 1
    for window in sorted(windows):
        while 2 * span <= window:
            table = table.withColumns({c: united(c, span) for c in SKETCHES})
            span *= 2
        count = F.coalesce(F.sum("n").over(in_order.rowsBetween(1 - window, 0)), F.lit(0)).alias("n_observations")
        estimates = (F.coalesce(F.hll_sketch_estimate(united(c, window - span) if window > span else F.col(c)), F.lit(0)).alias(name) for c, name in SKETCHES.items())
        results.append(f"last_{window}")
        table = table.withColumn(results[-1], F.struct(F.lit(window).alias("window_days"), count, *estimates))
    return table.select("day", F.explode(F.array(*results)).alias("last")).select("day", "last.*")
