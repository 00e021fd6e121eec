"""Jobs over a landing folder, each a function of ``(spark, root)`` returning a DataFrame.

``root`` holds the landed tables as Parquet (``observations``, ``taxa``, ``observers``,
``ingest_marks``, ``obs_pages``). Jobs that write put their output in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import activity, explore, loads
from sightline.operators.features import (
    enrich_with_taxon,
    rolling_counts_30d as _rolling_30d,
    rolling_counts_31_rows as _rolling_31,
    taxon_flags as _taxon_flags,
)
from sightline.plans.models import models_from_landing
from sightline.session import new_run_dir
from sightline.sources.tables import materialize_table, scan_table

# The explorer's default observer and range.
DEFAULT_USERNAMES: tuple[str, ...] = ("fernwick_owl",)


# -- loads and models -------------------------------------------------------------------------


def load_raw_observations(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).raw_observations


def load_raw_taxa(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).raw_taxa


def load_raw_users(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).raw_users


def stg_observations(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).stg_observations


def stg_taxa(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).stg_taxa


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).stg_users


def dim_taxa(spark: SparkSession, root: str) -> DataFrame:
    """The taxon dimension, written as a table in full and read back."""
    out = new_run_dir(spark, "dim_taxa")
    return materialize_table(models_from_landing(spark, root).dim_taxa, f"{out}/dim_taxa")


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "dim_users")
    return materialize_table(models_from_landing(spark, root).dim_users, f"{out}/dim_users")


def fct_observations(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "fct_observations")
    return materialize_table(models_from_landing(spark, root).fct_observations, f"{out}/fct_observations")


# -- features ---------------------------------------------------------------------------------


def enrich_with_taxon_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_from_landing(spark, root)
    return enrich_with_taxon(m.stg_observations, m.dim_taxa)


def taxon_flags(spark: SparkSession, root: str) -> DataFrame:
    flagged = _taxon_flags(enrich_with_taxon_job(spark, root))
    return flagged.select(
        "observation_id", "iconic_taxon_name",
        "is_insecta", "is_aves", "is_plants", "is_fungi", "is_mammals", "is_reptiles", "is_amphibians",
    )


def rolling_counts_31_rows(spark: SparkSession, root: str) -> DataFrame:
    flagged = _taxon_flags(enrich_with_taxon_job(spark, root))
    return _rolling_31(flagged).select(
        "observation_id", "user_id", "observed_at", "rolling_insecta_30", "rolling_aves_30"
    )


def rolling_counts_30d(spark: SparkSession, root: str) -> DataFrame:
    flagged = _taxon_flags(enrich_with_taxon_job(spark, root))
    return _rolling_30d(flagged).select(
        "observation_id", "user_id", "observed_at", "rolling_obs_insecta_30d", "rolling_obs_aves_30d"
    )


def build_feature_mart(spark: SparkSession, root: str) -> DataFrame:
    return models_from_landing(spark, root).features()


# -- explorer ---------------------------------------------------------------------------------


def filter_user(spark: SparkSession, root: str, usernames: Sequence[str] | None = DEFAULT_USERNAMES) -> DataFrame:
    return explore.filter_user(models_from_landing(spark, root).raw_observations, usernames)


def filter_observed_between(spark: SparkSession, root: str, start=explore.DEFAULT_START, end=explore.DEFAULT_END) -> DataFrame:
    return explore.filter_observed_between(models_from_landing(spark, root).features(), start, end)


def attach_coordinates(spark: SparkSession, root: str) -> DataFrame:
    m = models_from_landing(spark, root)
    return explore.attach_coordinates(m.features(), m.fct_observations)


def restrict_to_user(spark: SparkSession, root: str, usernames: Sequence[str] = DEFAULT_USERNAMES) -> DataFrame:
    m = models_from_landing(spark, root)
    return explore.restrict_to_user(m.features(usernames), m.dim_users, usernames)


def explorer_slice(
    spark: SparkSession,
    root: str,
    start=explore.DEFAULT_START,
    end=explore.DEFAULT_END,
    usernames: Sequence[str] = DEFAULT_USERNAMES,
) -> DataFrame:
    """One or a few observers' feature rows with coordinates in a date range, newest first.

    Only the chosen observers' histories are featurised; their rolling counts still cover their
    whole history. Coordinates ride along from the same staged rows as the fact table.
    """
    m = models_from_landing(spark, root)
    feats = m.features(usernames, keep=("latitude", "longitude"))
    return explore.explorer_slice(feats, None, m.dim_users, start, end, usernames)


def explorer_slice_all_users(spark: SparkSession, root: str, start=explore.DEFAULT_START, end=explore.DEFAULT_END) -> DataFrame:
    m = models_from_landing(spark, root)
    feats = m.features(keep=("latitude", "longitude"))
    return explore.explorer_slice(feats, None, m.dim_users, start, end, None, ordered=False)


def refine_date_range(spark: SparkSession, root: str, a=None, b=None) -> DataFrame:
    return explore.order_newest_first(explore.refine_date_range(explorer_slice(spark, root), a, b))


def explorer_kpis(spark: SparkSession, root: str, taxon: str = explore.DEFAULT_TAXON, date_range=None) -> DataFrame:
    return explore.explorer_kpis(explorer_slice(spark, root), taxon, date_range)


def observed_range(spark: SparkSession, root: str) -> DataFrame:
    return explore.observed_range(explorer_slice(spark, root))


def total_observations(spark: SparkSession, root: str, date_range=None) -> DataFrame:
    a, b = date_range if date_range else (None, None)
    return explore.total_observations(explore.refine_date_range(explorer_slice(spark, root), a, b))


def taxon_count(spark: SparkSession, root: str, taxon: str = explore.DEFAULT_TAXON) -> DataFrame:
    return explore.taxon_count(explorer_slice(spark, root), taxon)


def completeness(spark: SparkSession, root: str) -> DataFrame:
    return explore.completeness(explorer_slice(spark, root))


def seasonal_average(spark: SparkSession, root: str) -> DataFrame:
    return explore.seasonal_average(explorer_slice(spark, root))


def taxon_share(spark: SparkSession, root: str) -> DataFrame:
    return explore.taxon_share(explorer_slice(spark, root))


def selected_taxon_share(spark: SparkSession, root: str, taxon: str = explore.DEFAULT_TAXON) -> DataFrame:
    return explore.selected_taxon_share(taxon_share(spark, root), taxon)


def list_usernames(spark: SparkSession, root: str) -> DataFrame:
    return explore.list_usernames(models_from_landing(spark, root).dim_users)


def kpis_by_user(spark: SparkSession, root: str, taxon: str = explore.DEFAULT_TAXON, date_range=None) -> DataFrame:
    return explore.explorer_kpis(explorer_slice_all_users(spark, root), taxon, date_range, by=["user_id"])


def seasonal_average_by_user(spark: SparkSession, root: str) -> DataFrame:
    return explore.seasonal_average(explorer_slice_all_users(spark, root), by=["user_id"])


def taxon_share_by_user(spark: SparkSession, root: str) -> DataFrame:
    return explore.taxon_share(explorer_slice_all_users(spark, root), by=["user_id"])


def approx_total_observations_by_user(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct observations per observer (relative error ``rsd``);
    its sketches merge map-side, so a heavy observer's ids are never gathered in one task."""
    raw = loads.load_raw_observations(scan_table(spark, root, "observations"), ["observation_id", "user_id"])
    return (
        raw.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.approx_count_distinct("observation_id", rsd).cast("bigint").alias("approx_observations"))
    )




def observer_life_list(spark: SparkSession, root: str) -> DataFrame:
    """Each observer's taxa with first and last sighting dates, over the loaded observations."""
    m = models_from_landing(spark, root)
    return activity.observer_life_list(m.stg_observations, m.dim_taxa)


def monthly_observer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per observer and month, observations, distinct taxa and the research-grade share."""
    graded = scan_table(spark, root, "observations").withColumn("quality_grade", F.get_json_object("raw_json", "$.quality_grade"))
    raw = loads.load_raw_observations(graded, ["observation_id", "user_id", "taxon_id", "observed_on", "quality_grade"])
    return activity.monthly_observer_activity(raw)


def observer_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per observer, the longest run of consecutive observed days and when it began."""
    return activity.observer_streaks(models_from_landing(spark, root).stg_observations)
