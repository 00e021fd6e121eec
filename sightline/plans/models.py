"""The model graph: landed tables -> loaded raw tables -> staging -> dimensions and facts.

Everything here is lazy; nothing is written until a caller materialises a mart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import loads, staging
from sightline.operators.explore import users_named
from sightline.operators.features import build_feature_mart
from sightline.session import materialize
from sightline.sources.tables import scan_table


@dataclass
class Models:
    raw_observations: DataFrame
    raw_taxa: DataFrame
    raw_users: DataFrame
    stg_observations: DataFrame
    stg_taxa: DataFrame
    stg_users: DataFrame
    dim_taxa: DataFrame
    dim_users: DataFrame
    fct_observations: DataFrame
    taxon_groups: DataFrame | None = None
    landed_observations: DataFrame | None = None

    def features(self, usernames: Sequence[str] | None = None, keep: Sequence[str] = (), exact_window: bool = False) -> DataFrame:
        """The feature mart, for all observers or only those with one of ``usernames``.

        Rolling counts are per observer over the whole history, so restricting observers before
        the window changes no value; it only skips the other observers' work.
        """
        stg = self.stg_observations
        if usernames is not None:
            # Observations can move between observers, so the latest arrival is chosen among all rows
            # of every observation that was ever theirs, and no others.
            ids = materialize(users_named(self.dim_users, usernames).select("user_id").distinct(), "chosen-users")
            rows = self.landed_observations
            if rows is None:  # staged rows from elsewhere: each observation has one observer
                return build_feature_mart(stg.join(ids, "user_id", "left_semi"), self._groups(), keep=keep, exact_window=exact_window)
            theirs = materialize(rows.join(ids, "user_id", "left_semi").select("observation_id").distinct(), "chosen-observations")
            stg = staged_observations(rows.join(theirs, "observation_id", "left_semi")).join(ids, "user_id", "left_semi")
        return build_feature_mart(stg, self._groups(), keep=keep, exact_window=exact_window)

    def _groups(self) -> DataFrame:
        return self.taxon_groups if self.taxon_groups is not None else self.dim_taxa


def staged_observations(observations: DataFrame) -> DataFrame:
    """Staged rows from landed ones. Only the columns that staging keeps are loaded, so the document
    text is never read."""
    columns = ["observation_id", "user_id", "taxon_id", "observed_on", "latitude", "longitude"]
    return staging.stg_observations(loads.load_raw_observations(observations, columns))


def build_models(observations: DataFrame, taxa: DataFrame, observers: DataFrame) -> Models:
    """Load the landed rows (latest arrival per key) and derive the staging models and marts."""
    raw_obs = loads.load_raw_observations(observations)
    raw_taxa = loads.load_raw_taxa(taxa)
    raw_users = loads.load_raw_users(observers)
    stg_obs = staged_observations(observations)
    groups = loads.last_per_key(
        taxa.select("taxon_id", "iconic_taxon_name", "batch_id", "line_no"), ["taxon_id"], loads.ARRIVAL_ORDER
    ).select(F.col("taxon_id").cast("bigint").alias("taxon_id"), "iconic_taxon_name")
    stg_taxa = staging.stg_taxa(raw_taxa)
    stg_users = staging.stg_users(raw_users)
    return Models(
        raw_observations=raw_obs,
        raw_taxa=raw_taxa,
        raw_users=raw_users,
        stg_observations=stg_obs,
        stg_taxa=stg_taxa,
        stg_users=stg_users,
        dim_taxa=staging.dim_taxa(stg_taxa),
        dim_users=staging.dim_users(stg_users),
        fct_observations=staging.fct_observations(stg_obs),
        taxon_groups=groups,
        landed_observations=observations,
    )


def landed_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three landed raw tables of a landing folder."""
    return (
        scan_table(spark, root, "observations"),
        scan_table(spark, root, "taxa"),
        scan_table(spark, root, "observers"),
    )


def models_from_landing(spark: SparkSession, root: str) -> Models:
    return build_models(*landed_tables(spark, root))

