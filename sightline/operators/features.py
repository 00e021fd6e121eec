"""The observation feature mart: iconic taxon group, seven group flags and rolling counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.joins import left_join_spreading_null_keys
from sightline.operators.rolling import rolling_day_sums, rolling_row_sums, rolling_row_sums_window
from sightline.schemas import FEATURE_COLUMNS, ROLLING_PRECEDING, TAXON_FLAGS

ENRICHED_COLUMNS = ["observation_id", "user_id", "taxon_id", "observed_at", "iconic_taxon_name"]

def rolling_order() -> list:
    """The per-observer order of the rolling counts: observed time with undated rows last, then id.

    Ids are unique in the mart; the taxon breaks ties only for repeated ids, so that rows which
    tie on every key also carry the same flags and the counts do not depend on arrival order.
    """
    return [F.col("observed_at").asc_nulls_last(), F.col("observation_id").asc(), F.col("taxon_id").asc_nulls_first()]


def enrich_with_taxon(staged_observations: DataFrame, taxa_dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Left join to the taxon dimension for ``iconic_taxon_name``; unmatched rows stay.

    The dimension is broadcast while it is small; otherwise the join shuffles with unidentified
    rows spread over many partitions rather than gathered under the null key.
    """
    taxa = taxa_dim.select("taxon_id", "iconic_taxon_name")
    cols = ENRICHED_COLUMNS[:4] + list(keep)
    joined = left_join_spreading_null_keys(
        staged_observations.select(*cols), taxa, "taxon_id", ["iconic_taxon_name"], spread_by="observation_id"
    )
    return joined.select(*ENRICHED_COLUMNS, *keep)


def taxon_flags(df: DataFrame, flags: Sequence[tuple[str, str]] = TAXON_FLAGS) -> DataFrame:
    """Add one 0/1 column per (flag, iconic name); exact, case-sensitive match, never null."""
    return df.withColumns(
        {
            flag: F.when(F.col("iconic_taxon_name") == F.lit(name), 1).otherwise(0).cast("int")
            for flag, name in flags
        }
    )


def rolling_counts_31_rows(flagged: DataFrame, preceding: int = ROLLING_PRECEDING, exact_window: bool = False) -> DataFrame:
    """Add ``rolling_insecta_30`` and ``rolling_aves_30``: per observer, the row and the
    ``preceding`` rows before it by observed time (undated last), then id, whatever their dates."""
    fn = rolling_row_sums_window if exact_window else rolling_row_sums
    return fn(
        flagged,
        "user_id",
        rolling_order(),
        ["is_insecta", "is_aves"],
        ["rolling_insecta_30", "rolling_aves_30"],
        preceding=preceding,
    )


def rolling_counts_30d(flagged: DataFrame, days: int = 30) -> DataFrame:
    """Calendar rolling counts: this day and the ``days - 1`` before it, per observer."""
    return rolling_day_sums(
        flagged,
        "user_id",
        "observed_at",
        ["is_insecta", "is_aves"],
        ["rolling_obs_insecta_30d", "rolling_obs_aves_30d"],
        days=days,
    )


def build_feature_mart(
    staged_observations: DataFrame, taxa_dim: DataFrame, keep: Sequence[str] = (), exact_window: bool = False
) -> DataFrame:
    """The 14-column feature mart over each observer's whole history.

    ``keep`` carries extra staged columns (such as coordinates) alongside the mart columns, which
    lets the explorer skip re-joining the fact table built from the same staged rows.
    """
    enriched = enrich_with_taxon(staged_observations, taxa_dim, keep)
    flagged = taxon_flags(enriched)
    rolled = rolling_counts_31_rows(flagged, exact_window=exact_window)
    return rolled.select(*FEATURE_COLUMNS, *keep)
