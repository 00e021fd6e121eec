"""Results for use elsewhere: Darwin Core occurrences, and the explorer page's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import midnight
from sightline.operators import explore
from sightline.operators.joins import left_join_spreading_null_keys

OCCURRENCE_DDL = (
    "catalogNumber bigint, occurrenceID string, basisOfRecord string, eventDate date, scientificName string, "
    "taxonRank string, recordedBy string, decimalLatitude double, decimalLongitude double, "
    "coordinateUncertaintyInMeters bigint, identificationVerificationStatus string"
)


def occurrences(observations: DataFrame, taxa: DataFrame, users: DataFrame) -> DataFrame:
    """Loaded observations in Darwin Core terms, with ``reason``: why a row can't be shared, or null.

    ``observations`` carry the document's fields ``uri``, ``positional_accuracy`` and ``quality_grade``.
    """
    ranked = taxa.select("taxon_id", "name", "rank", F.lit(True).alias("known"))
    rows = left_join_spreading_null_keys(observations, ranked, "taxon_id", ["name", "rank", "known"], "observation_id")
    rows = left_join_spreading_null_keys(rows, users.select("user_id", "login"), "user_id", ["login"], "observation_id")
    day = midnight("observed_on").cast("date")
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.select(
        F.col("observation_id").alias("catalogNumber"),
        F.col("uri").alias("occurrenceID"),
        F.lit("HumanObservation").alias("basisOfRecord"),
        day.alias("eventDate"),
        F.col("name").alias("scientificName"),
        F.col("rank").alias("taxonRank"),
        F.col("login").alias("recordedBy"),
        F.when(both, F.col("latitude")).alias("decimalLatitude"),
        F.when(both, F.col("longitude")).alias("decimalLongitude"),
        F.col("positional_accuracy").alias("coordinateUncertaintyInMeters"),
        F.col("quality_grade").alias("identificationVerificationStatus"),
        F.when(day.isNull(), "no date").when(F.col("known").isNull(), "unknown taxon").alias("reason"),
    )


def explorer_figures(slice_rows: DataFrame) -> DataFrame:
    """Every figure of the explorer page per observer, one row per section and item; dates stand in
    ``day`` and numbers in ``value``. ``slice_rows`` is read several times."""

    def figure(section: str, item, value=None, day=None):
        value = F.lit(None) if value is None else value
        day = F.lit(None) if day is None else day
        parts = {"section": F.lit(section), "item": item, "value": value.cast("double"), "day": day.cast("date")}
        return F.struct(*[part.alias(name) for name, part in parts.items()])

    def listed(rows: DataFrame, *figures) -> DataFrame:
        return rows.select("user_id", F.inline(F.array(*figures)))

    by = ["user_id"]
    named = slice_rows.where(F.col("iconic_taxon_name").isNotNull())
    headline = listed(
        explore.explorer_kpis(slice_rows, by=by),
        figure("range", F.lit("min_date"), day=F.col("min_date")),
        figure("range", F.lit("max_date"), day=F.col("max_date")),
        figure("headline", F.lit("total_observations"), F.col("total_observations")),
        figure("headline", F.lit("completeness_pct"), F.col("completeness_pct")),
    )
    counts = named.groupBy("user_id", "iconic_taxon_name").agg(F.count("*").alias("n"))
    seasons = explore.seasonal_average(slice_rows, by=by)
    return (
        headline.union(listed(counts, figure("taxon_count", F.col("iconic_taxon_name"), F.col("n"))))
        .union(listed(explore.taxon_share(slice_rows, by=by), figure("taxon_share", F.col("taxon"), F.col("percentage"))))
        .union(
            listed(
                seasons,
                figure("seasonal_aves", F.col("month_day"), F.col("avg_rolling_aves_30"), F.col("date")),
                figure("seasonal_insecta", F.col("month_day"), F.col("avg_rolling_insecta_30"), F.col("date")),
            )
        )
    )
