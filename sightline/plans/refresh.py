"""Rebuilding the marts, and the daily refresh that ingests, loads and rebuilds in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.ingest import IngestResult, ingest_incremental, latest_batch_id, next_batch_id
from sightline.plans.models import Models, build_models
from sightline.schemas import RAW_OBSERVATION_CSV, RAW_TAXON_CSV, RAW_USER_CSV
from sightline.sources.csv_batches import read_csv_batches
from sightline.sources.paths import path_exists
from sightline.sources.tables import materialize_table, materialize_view

MART_NAMES = ("dim_taxa", "dim_users", "fct_observations", "fct_observation_features")


def landed_csv_rows(spark: SparkSession, landing_root: str, table: str, ddl: str, like: DataFrame) -> DataFrame:
    """Landed CSV batches of one table aligned to the landed Parquet table ``like``."""
    path = f"{landing_root.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        return like.where(F.lit(False)).withColumn("line_no", F.struct(F.lit("").alias("file"), F.col("line_no").cast("bigint").alias("row")))
    rows = read_csv_batches(spark, landing_root, table, ddl)
    return rows.select(*[F.col(c).cast(like.schema[c].dataType).alias(c) if c != "line_no" else F.col(c) for c in like.columns])


def with_landed_batches(spark: SparkSession, landed: DataFrame, landing_root: str, table: str, ddl: str) -> DataFrame:
    """Rows of a landed Parquet table plus the CSV batches landed under ``landing_root``.

    Both carry ``batch_id``; ``line_no`` becomes a (file, row) pair so that positions compare
    within a batch whichever store it came from.
    """
    base = landed.withColumn("line_no", F.struct(F.lit("").alias("file"), F.col("line_no").cast("bigint").alias("row")))
    return base.unionByName(landed_csv_rows(spark, landing_root, table, ddl, landed))


def rebuild_marts(spark: SparkSession, models: Models, mart_root: str) -> dict[str, DataFrame]:
    """Expose the staging models as views and replace the four marts in full under ``mart_root``.
    Returns each mart read back from storage."""
    materialize_view(models.stg_observations, "stg_observations")
    materialize_view(models.stg_taxa, "stg_taxa")
    materialize_view(models.stg_users, "stg_users")
    root = mart_root.rstrip("/")
    return {
        "dim_taxa": materialize_table(models.dim_taxa, f"{root}/dim_taxa"),
        "dim_users": materialize_table(models.dim_users, f"{root}/dim_users"),
        "fct_observations": materialize_table(models.fct_observations, f"{root}/fct_observations"),
        "fct_observation_features": materialize_table(models.features(), f"{root}/fct_observation_features"),
    }


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_refresh(
    spark: SparkSession,
    pages: DataFrame,
    marks: DataFrame,
    observations: DataFrame,
    taxa: DataFrame,
    observers: DataFrame,
    work_root: str,
    run_at: dt.datetime | None = None,
) -> tuple[IngestResult, dict[str, DataFrame]]:
    """Ingest pending pages, load every landed batch (the given landed tables plus those written
    under ``work_root``), rebuild the models, and return the ingest result and the marts.

    Each step starts after the previous has finished; the rebuild runs even when nothing landed.
    """
    landing = f"{work_root.rstrip('/')}/landing"
    when = run_at or dt.datetime.now(dt.timezone.utc)
    last = latest_batch_id(observations, taxa, observers, *_landed_batch_ids(spark, landing))
    result = ingest_incremental(spark, pages, landing, next_batch_id(last, when), marks=marks)
    obs = with_landed_batches(spark, observations, landing, "observations", RAW_OBSERVATION_CSV)
    tax = with_landed_batches(spark, taxa, landing, "taxa", RAW_TAXON_CSV)
    users = with_landed_batches(spark, observers, landing, "users", RAW_USER_CSV)
    models = build_models(obs, tax, users)
    return result, rebuild_marts(spark, models, f"{work_root.rstrip('/')}/marts")


def _landed_batch_ids(spark: SparkSession, landing_root: str) -> list[DataFrame]:
    out = []
    for table, ddl in (("observations", RAW_OBSERVATION_CSV), ("taxa", RAW_TAXON_CSV), ("users", RAW_USER_CSV)):
        path = f"{landing_root.rstrip('/')}/{table}"
        if path_exists(spark, path):
            out.append(read_csv_batches(spark, landing_root, table, ddl).select("batch_id"))
    return out
