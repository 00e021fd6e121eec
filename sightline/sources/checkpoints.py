"""Stored high-water marks: append-only CSV files of (username, last_created_at, reset).

Every run appends its new marks under its own batch id and never rewrites earlier ones. Readers
take, per username, the latest instant among the marks since its last reset, so an older mark left
behind changes nothing, while a full reload (whose marks are written as resets) can move a mark
back to an earlier instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.paths import path_exists

MARK_DDL = "username string, last_created_at string"
STORED_MARK_DDL = "username string, last_created_at string, reset boolean"


def write_checkpoints(marks: DataFrame, root: str, batch_id: str, reset: bool = False) -> str | None:
    """Append new marks (``username``, UTC ``last_created_at`` timestamp) as ISO-8601 text;
    ``reset`` makes them replace, not raise, the marks stored before."""
    if marks.isEmpty():
        return None
    path = f"{root.rstrip('/')}/checkpoints/batch_id={batch_id}"
    # The offset is written from the session time zone, so the text names the same instant
    # whatever zone the session runs in.
    text = F.date_format(F.col("last_created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    (
        marks.select("username", text.alias("last_created_at"), F.lit(reset).alias("reset"))
        .coalesce(1)
        .write.mode("errorifexists")
        .options(header="true", quote='"', escape='"')
        .csv(path)
    )
    return path


def stored_marks(spark: SparkSession, root: str) -> DataFrame:
    """Stored marks under ``root/checkpoints`` that are still in force: per username, those
    written at or after its last reset. Empty when none was ever written."""
    path = f"{root.rstrip('/')}/checkpoints"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MARK_DDL)
    rows = (
        spark.read.schema(STORED_MARK_DDL + ", batch_id string")
        .options(header="true", quote='"', escape='"')
        .csv(path)
    )
    resets = rows.where("reset").groupBy(F.col("username").alias("_u")).agg(F.max("batch_id").alias("_reset"))
    joined = rows.join(resets, F.col("username") == F.col("_u"), "left")
    return joined.where(F.col("_reset").isNull() | (F.col("batch_id") >= F.col("_reset"))).select(
        "username", "last_created_at"
    )


def has_reset(spark: SparkSession, root: str) -> DataFrame:
    """Usernames whose stored marks include a reset: older marks kept elsewhere no longer apply."""
    path = f"{root.rstrip('/')}/checkpoints"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "username string")
    rows = spark.read.schema(STORED_MARK_DDL + ", batch_id string").options(header="true", quote='"', escape='"').csv(path)
    return rows.where("reset").select("username").distinct()
