"""What changed at the service after observations were loaded: additions, edits and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import instant
from sightline.operators.loads import last_per_key

COMPARED = ("taxon_id", "observed_on", "latitude", "longitude")


def covered_spans(fetched: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per observer, the spans of creation time that some fetch has covered: ``user_id`` and ``spans``.

    A fetch returns an observer's documents in order of creation, so whatever lies between the first and
    last loaded observation that it returned should have come as well. Spans that overlap are joined.
    """
    returned = fetched.select("observation_id", F.regexp_replace("source_file", "[^/]*$", "").alias("fetch"))
    created = loaded.where("user_id is not null").select("observation_id", "user_id", instant("created_at").alias("created"))
    spans = returned.join(created, "observation_id").groupBy("user_id", "fetch").agg(F.min("created").alias("first"), F.max("created").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (
        spans.where("first < last")
        .withColumn("begins", F.coalesce(F.col("first") >= reached, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return joined.groupBy("user_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def refetch_differences(fetched: DataFrame, loaded: DataFrame) -> DataFrame:
    """Observations that were added, edited or are missing at the service, compared with the loaded table.

    ``fetched`` holds flattened documents with ``fetched_at``, ``source_file`` and ``pos``; the last to arrive
    counts. ``edited_columns`` names what differs. A loaded observation is missing if no fetch returned
    it, although one returned older and newer ones of its observer.
    """
    fetched = fetched.where("observation_id is not null")
    arrival = ["fetched_at", "source_file", "pos"]
    latest = last_per_key(fetched.select("observation_id", "user_id", *COMPARED, *arrival), ["observation_id"], arrival)
    before = loaded.select("observation_id", F.struct(*COMPARED).alias("before"))
    edited = F.concat_ws(",", *(F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED))
    status = F.when(F.col("before").isNull(), "added").when(edited != "", "edited")
    present = latest.join(before, "observation_id", "left").select(
        "observation_id", "user_id", status.alias("status"), F.when(F.col("before").isNotNull(), edited).alias("edited_columns")
    )

    created = instant("created_at")
    within = F.exists("spans", lambda s: (s["first"] < created) & (created < s["last"]))
    absent = loaded.join(latest.select("observation_id"), "observation_id", "left_anti")
    missing = absent.join(covered_spans(fetched, loaded), "user_id").where(within).select(
        "observation_id", "user_id", F.lit("missing").alias("status"), F.lit(None).cast("string").alias("edited_columns")
    )
    return present.where("status is not null").unionByName(missing)
