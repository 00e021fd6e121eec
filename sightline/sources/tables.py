"""Landed tables stored as Parquet under one folder, one ``<name>.parquet`` per table.

The folder holds the raw landed tables (``observations``, ``taxa``, ``observers``), the stored
high-water marks (``ingest_marks``) and the pages fetched but not yet ingested (``obs_pages``).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.attempts import chosen_attempts, write_attempt

LANDED_TABLES = ("observations", "taxa", "observers", "ingest_marks", "obs_pages")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the landing folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result as a session view (the staging models are views, not tables)."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write a mart in full as a new version under ``path`` and return it read back.

    Each rebuild adds a version folder and deletes nothing; the newest complete version
    (``latest_table``) replaces the earlier ones for every reader, so a rebuild from unchanged
    input yields identical rows.
    """
    attempt = write_attempt(df, f"{path.rstrip('/')}/version={time.time_ns():020d}")
    return df.sparkSession.read.parquet(attempt)


def latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest completely written version of a mart written by ``materialize_table``."""
    chosen = chosen_attempts(spark, path)
    return spark.read.parquet(chosen[max(chosen)])
