"""Staging models and the marts that pass them through: typed, renamed, nothing filtered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import decimal_text_id, midnight
from sightline.schemas import STG_OBSERVATION_COLUMNS, STG_TAXON_COLUMNS, STG_USER_COLUMNS


def _as_id(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, T.StringType):
        return decimal_text_id(name).alias(name)
    return F.col(name).cast("bigint").alias(name)


def stg_observations(raw_observations: DataFrame) -> DataFrame:
    """Six typed columns per loaded observation; ``observed_on`` becomes midnight ``observed_at``."""
    return raw_observations.select(
        F.col("observation_id").cast("bigint").alias("observation_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        _as_id(raw_observations, "taxon_id"),
        midnight("observed_on").alias("observed_at"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def stg_taxa(raw_taxa: DataFrame) -> DataFrame:
    """Taxon id, name (as ``taxon_name``), rank and iconic group; the group id is dropped."""
    return raw_taxa.select(
        _as_id(raw_taxa, "taxon_id"),
        F.col("name").alias("taxon_name"),
        "rank",
        "iconic_taxon_name",
    )


def stg_users(raw_users: DataFrame) -> DataFrame:
    """User id and login (as ``username``); the icon address is dropped."""
    return raw_users.select(_as_id(raw_users, "user_id"), F.col("login").alias("username"))


def dim_taxa(staged_taxa: DataFrame) -> DataFrame:
    """Taxon dimension: the staged taxa as they are, without surrogate key or history."""
    return staged_taxa.select(*STG_TAXON_COLUMNS)


def dim_users(staged_users: DataFrame) -> DataFrame:
    """User dimension: the staged users as they are."""
    return staged_users.select(*STG_USER_COLUMNS)


def fct_observations(staged_observations: DataFrame) -> DataFrame:
    """Observation facts: ids, observed time and coordinates, without joins."""
    return staged_observations.select(*STG_OBSERVATION_COLUMNS)
