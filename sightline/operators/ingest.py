"""Choosing what an ingest run lands: marks, documents newer than them, and the per-run cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import instant
from sightline.schemas import FETCH_LIMIT


def read_checkpoints(marks: DataFrame) -> DataFrame:
    """Latest instant per username among stored marks (``username``, ``last_created_at`` text with
    offset). Instants are compared, never texts; the result is a UTC timestamp."""
    return marks.groupBy("username").agg(F.max(instant("last_created_at")).alias("last_created_at"))


def filter_since(docs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Keep documents created at or after their requester's mark plus one second, and all
    documents of requesters without a mark (a null requester never matches a mark)."""
    marks = checkpoints.select(F.col("username").alias("_mark_user"), F.col("last_created_at").alias("_mark"))
    joined = docs.join(marks, F.col("username") == F.col("_mark_user"), "left")
    created = instant(F.col("doc.created_at"))
    keep = F.col("_mark").isNull() | (created >= F.col("_mark") + F.expr("INTERVAL 1 SECOND"))
    return joined.where(keep).drop("_mark_user", "_mark")


def cap_per_user(docs: DataFrame, limit: int = FETCH_LIMIT, salts: int = 64) -> DataFrame:
    """Keep, per requester (null usernames form one group), the documents whose rank by creation
    instant is at most ``limit``; rank is 1 plus the number of strictly older documents, so ties
    at the cut stay. Documents without a readable instant are never older than another, so stay.

    A document's rank is at most ``limit`` exactly when its instant is at most the requester's
    ``limit``-th smallest instant. That threshold is found in two steps: the ``limit`` smallest
    per requester and salt bucket (limited map-side before the shuffle), then per requester over
    those survivors only. No requester's documents are sorted in one task.
    """
    spark = docs.sparkSession
    threshold_conf = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(threshold_conf, "1000")) < limit:
        spark.conf.set(threshold_conf, str(limit))
    ts = docs.withColumn("_ts", instant(F.col("doc.created_at")))
    dated = ts.where(F.col("_ts").isNotNull()).select(
        "username", "_ts", F.pmod(F.xxhash64("source_file", "pos"), F.lit(salts)).alias("_salt")
    )
    w1 = Window.partitionBy("username", "_salt").orderBy("_ts")
    survivors = dated.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= limit)
    w2 = Window.partitionBy("username").orderBy("_ts")
    cut = (
        survivors.withColumn("_r", F.row_number().over(w2))
        .where(F.col("_r") == limit)
        .select(F.col("username").alias("_cut_user"), F.col("_ts").alias("_cut"))
    )
    joined = ts.join(cut, F.col("username").eqNullSafe(F.col("_cut_user")), "left")
    keep = F.col("_cut").isNull() | F.col("_ts").isNull() | (F.col("_ts") <= F.col("_cut"))
    return joined.where(keep).drop("_cut_user", "_cut", "_ts")


def high_water_mark(kept: DataFrame) -> DataFrame:
    """Greatest creation instant per requester among the kept documents, as a UTC timestamp."""
    return (
        kept.groupBy("username")
        .agg(F.max(instant(F.col("doc.created_at"))).alias("last_created_at"))
        .where(F.col("last_created_at").isNotNull())
    )


def batch_counts(observations: DataFrame, taxa: DataFrame, users: DataFrame) -> DataFrame:
    """Rows a run lands per raw table, in one row per table."""
    parts = [
        observations.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("observations").alias("table_name"), "n_rows"),
        taxa.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("taxa").alias("table_name"), "n_rows"),
        users.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("users").alias("table_name"), "n_rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
