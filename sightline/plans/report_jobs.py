"""Reports over whole landing folders, each a function of ``(spark, root)``: trends, places, changes
between batches, and results to share. Fields are taken from the document text before rows are
loaded, so the text itself is never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import activity, differences, documents, explore, history, loads, places, quality, sharing, targets, trailing
from sightline.operators.features import enrich_with_taxon
from sightline.operators.quality_history import quality_history as history_of_checks
from sightline.plans.ingest_jobs import rebuild_marts
from sightline.plans.models import landed_tables, models_from_landing
from sightline.session import materialize, new_run_dir
from sightline.sources.attempts import chosen_attempts
from sightline.sources.csv_batches import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from sightline.sources.tables import latest_table, materialize_table, scan_table


def yearly_group_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per observer and year, distinct taxa and the Shannon index over taxon groups."""
    m = models_from_landing(spark, root)
    return activity.yearly_group_diversity(enrich_with_taxon(m.stg_observations, m.taxon_groups))


def identifier_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per identifier and taxon group, how often others' observations carry the taxon they named."""
    rows = scan_table(spark, root, "observations").withColumn("identifications", activity.current_identifications("raw_json"))
    loaded = loads.load_raw_observations(rows, ["observation_id", "user_id", "taxon_id", "identifications"])
    return activity.identifier_agreement(loaded, models_from_landing(spark, root).taxon_groups)


def identification_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, observations that came back with another taxon."""
    return history.identification_changes(scan_table(spark, root, "observations"), models_from_landing(spark, root).taxon_groups)


def taxa_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every taxon, with the batches between which it held."""
    return history.taxa_history(scan_table(spark, root, "taxa"))


def refetch_differences(spark: SparkSession, root: str) -> DataFrame:
    """Observations that were added, edited or deleted at the service since they were loaded, which
    incremental runs never see."""
    parsed = documents.json_documents(documents.scan_pages(scan_table(spark, root, "obs_pages")))
    arrival = ("fetched_at", "source_file", "pos")
    fetched = materialize(documents.flatten_observations(parsed, keep=arrival).drop("raw_json"), "fetched-observations")
    loaded = loads.load_raw_observations(scan_table(spark, root, "observations"), ["observation_id", "user_id", "created_at", *differences.COMPARED])
    return differences.refetch_differences(fetched, materialize(loaded, "loaded-observations"))


def trailing_activity(spark: SparkSession, root: str) -> DataFrame:
    """Observations, observers and taxa of the last day, week, month and year, for every day."""
    loaded = loads.load_raw_observations(scan_table(spark, root, "observations"), ["observation_id", "user_id", "taxon_id", "observed_on"])
    return trailing.trailing_activity(materialize(trailing.daily_summaries(loaded), "daily-summaries"))


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """The failures of every declared data check after each batch, to find the batch that broke it."""
    return history_of_checks(*landed_tables(spark, root), quality.DECLARED_CHECKS)


def target_taxa(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """What each observer could look for next: taxa that others record in the same places."""
    rows = scan_table(spark, root, "observations").withColumn("places", places.listed_places("raw_json"))
    loaded = loads.load_raw_observations(rows, ["observation_id", "user_id", "taxon_id", "places"])
    return targets.target_taxa(loaded, models_from_landing(spark, root).raw_taxa, limit)


def place_checklists(spark: SparkSession, root: str) -> DataFrame:
    """Which taxa were observed in each place."""
    rows = scan_table(spark, root, "observations").withColumn("places", places.listed_places("raw_json"))
    loaded = loads.load_raw_observations(rows, ["observation_id", "user_id", "taxon_id", "observed_on", "places"])
    return places.place_checklists(loaded, models_from_landing(spark, root).raw_taxa)


def map_tiles(spark: SparkSession, root: str, max_zoom: int = 10) -> DataFrame:
    """Observations per map tile and taxon group, for every zoom up to ``max_zoom``."""
    m = models_from_landing(spark, root)
    located = enrich_with_taxon(m.stg_observations, m.taxon_groups, keep=("latitude", "longitude"))
    return places.map_tiles(located, max_zoom)


def occurrence_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the observations that can be shared as CSV to ``out/occurrences``, and the others with
    the reason to ``out/set_aside``; return the occurrences read back."""
    out = (out or new_run_dir(spark, "occurrences")).rstrip("/")
    fields = F.from_json("raw_json", "uri string, positional_accuracy bigint, quality_grade string")
    rows = scan_table(spark, root, "observations").withColumn("fields", fields).select("*", "fields.*")
    columns = ["observation_id", "user_id", "taxon_id", "observed_on", "latitude", "longitude"]
    loaded = loads.load_raw_observations(rows, [*columns, "uri", "positional_accuracy", "quality_grade"])
    m = models_from_landing(spark, root)
    described = materialize(sharing.occurrences(loaded, m.raw_taxa, m.raw_users), "described")
    described.where("reason is not null").select("catalogNumber", "reason").write.options(**CSV_WRITE_OPTIONS).csv(f"{out}/set_aside")
    described.where("reason is null").drop("reason").write.options(**CSV_WRITE_OPTIONS).csv(f"{out}/occurrences")
    return spark.read.schema(sharing.OCCURRENCE_DDL).options(**CSV_READ_OPTIONS).csv(f"{out}/occurrences")


def publish_explorer_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish the explorer page's figures for every observer from the marts stored in ``work``, where
    they replace those published before. Marts are built only if the folder has none."""
    work = (work or new_run_dir(spark, "explorer")).rstrip("/")
    if not chosen_attempts(spark, f"{work}/marts/fct_observation_features"):  # none is complete
        rebuild_marts(spark, root, work)
    features, facts, users = (
        latest_table(spark, f"{work}/marts/{name}") for name in ("fct_observation_features", "fct_observations", "dim_users")
    )
    rows = materialize(explore.explorer_slice(features, facts, users, ordered=False), "explorer-slice")
    return materialize_table(sharing.explorer_figures(rows), f"{work}/explorer_pages")
