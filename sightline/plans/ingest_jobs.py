"""Ingest, load, refresh, audit and check jobs over a landing folder, each ``(spark, root)``.

Jobs that land or rebuild write into a fresh run folder under ``spark.checkpoint.dir`` and return
what they read back from it; the landing folder itself is only read.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import decimal_text_id
from sightline.operators import audit, documents, ingest, loads, quality, staging
from sightline.plans import daily_runs, stored_marts
from sightline.plans import ingest as ingest_plan
from sightline.plans.models import models_from_landing
from sightline.plans.refresh import daily_refresh as _daily_refresh
from sightline.plans.incremental import refresh_feature_mart
from sightline.plans.refresh import landed_csv_rows, mart_row_counts, with_landed_batches
from sightline.plans.refresh import rebuild_marts as _rebuild_marts
from sightline.schemas import RAW_OBSERVATION_COLUMNS, RAW_OBSERVATION_CSV, RAW_TAXON_CSV, RAW_USER_CSV
from sightline.session import materialize, new_run_dir
from sightline.sources.csv_batches import batch_path, read_csv_batches, write_csv_batch as _write_csv_batch
from sightline.sources.checkpoints import stored_marks, write_checkpoints as _write_checkpoints
from sightline.sources.paths import path_exists
from sightline.sources.tables import materialize_table, scan_table



def _pages(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "obs_pages")


def _marks(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "ingest_marks")


def typed_raw_observations(rows: DataFrame) -> DataFrame:
    """Ten raw observation columns with their types, from text read back out of CSV."""
    typed = {
        "observation_id": F.col("observation_id").cast("bigint"),
        "taxon_id": decimal_text_id("taxon_id"),
        "latitude": F.col("latitude").cast("double"),
        "longitude": F.col("longitude").cast("double"),
        "user_id": F.col("user_id").cast("bigint"),
    }
    return rows.select(*[typed.get(c, F.col(c)).alias(c) for c in RAW_OBSERVATION_COLUMNS])


# -- pages and documents ----------------------------------------------------------------------


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    return documents.scan_pages(_pages(spark, root))


def flatten_observations(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_observations(documents.json_documents(scan_pages(spark, root)))


def extract_taxa(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_taxa(documents.json_documents(scan_pages(spark, root)))


def extract_users(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_users(documents.json_documents(scan_pages(spark, root)))


def validate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Failing elements, written to a quarantine folder and read back from it."""
    bad = documents.validate_documents(scan_pages(spark, root))
    out = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def read_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return ingest.read_checkpoints(_marks(spark, root))


def filter_since(spark: SparkSession, root: str) -> DataFrame:
    docs = documents.json_documents(scan_pages(spark, root))
    return ingest.filter_since(docs, read_checkpoints(spark, root)).select(*documents.SCANNED_COLUMNS)


def cap_per_user(spark: SparkSession, root: str, limit: int = ingest_plan.FETCH_LIMIT) -> DataFrame:
    docs = documents.json_documents(scan_pages(spark, root))
    since = ingest.filter_since(docs, read_checkpoints(spark, root))
    return ingest.cap_per_user(since, limit).select(*documents.SCANNED_COLUMNS)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    kept = ingest_plan.select_documents(_pages(spark, root), _marks(spark, root))
    return ingest.high_water_mark(kept)


def write_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Append each requester's newest document instant as a mark next to the stored marks, and
    return the marks as a reader sees them afterwards."""
    run = new_run_dir(spark, "marks")
    docs = documents.json_documents(scan_pages(spark, root))
    _write_checkpoints(ingest.high_water_mark(docs), run, "0001")
    combined = _marks(spark, root).select("username", "last_created_at").unionByName(stored_marks(spark, run))
    return ingest.read_checkpoints(combined)


def write_csv_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land the pages' documents as one observation batch and read it back."""
    run = new_run_dir(spark, "csv")
    rows = flatten_observations(spark, root)
    path = _write_csv_batch(rows, run, "observations", "0001")
    if path is None:
        return rows.where(F.lit(False))
    return typed_raw_observations(read_csv_batches(spark, run, "observations", RAW_OBSERVATION_CSV))


# -- ingest runs ------------------------------------------------------------------------------


def _landed_batch(spark: SparkSession, landing: str, batch_id: str) -> DataFrame:
    path = batch_path(landing, "observations", batch_id)
    if not path_exists(spark, path):
        return _empty_raw(spark)
    rows = read_csv_batches(spark, landing, "observations", RAW_OBSERVATION_CSV).where(F.col("batch_id") == batch_id)
    return typed_raw_observations(rows)


def _empty_raw(spark: SparkSession) -> DataFrame:
    ddl = (
        "observation_id bigint, created_at string, taxon_id bigint, taxon_name string, observed_on string, "
        "latitude double, longitude double, user_id bigint, username string, raw_json string"
    )
    return spark.createDataFrame([], ddl)


def _run_ingest(spark: SparkSession, root: str, initial: bool, commit_marks: bool = True, landing: str | None = None):
    landing = landing or f"{new_run_dir(spark, 'ingest')}/landing"
    last = ingest_plan.latest_batch_id(scan_table(spark, root, "observations"), scan_table(spark, root, "taxa"), scan_table(spark, root, "observers"))
    if path_exists(spark, f"{landing}/observations"):
        last = max(filter(None, [last, ingest_plan.latest_batch_id(read_csv_batches(spark, landing, "observations", RAW_OBSERVATION_CSV))]))
    batch_id = ingest_plan.next_batch_id(last, dt.datetime.now(dt.timezone.utc))
    result = ingest_plan.ingest_incremental(
        spark, _pages(spark, root), landing, batch_id, marks=_marks(spark, root), initial=initial, commit_marks=commit_marks
    )
    return landing, result


def ingest_incremental(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The rows that this run lands. On a lasting folder ``work``, runs go on from each other's marks."""
    landing, result = _run_ingest(spark, root, initial=False, landing=work and f"{work.rstrip('/')}/landing")
    return _landed_batch(spark, landing, result.batch_id)


def ingest_full_reload(spark: SparkSession, root: str) -> DataFrame:
    landing, result = _run_ingest(spark, root, initial=True)
    return _landed_batch(spark, landing, result.batch_id)


def ingest_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A run that lands its batches but stops before the marks, then a rerun that completes;
    both batches loaded together, latest arrival per observation."""
    landing, _ = _run_ingest(spark, root, initial=False, commit_marks=False)
    _run_ingest(spark, root, initial=False, landing=landing)
    loaded = ingest_plan.load_observations(spark, landing)
    return typed_raw_observations(loaded)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    landing, result = _run_ingest(spark, root, initial=False)
    tables = []
    for table, ddl in (("observations", RAW_OBSERVATION_CSV), ("taxa", RAW_TAXON_CSV), ("users", RAW_USER_CSV)):
        path = batch_path(landing, table, result.batch_id)
        if path_exists(spark, path):
            tables.append(read_csv_batches(spark, landing, table, ddl).where(F.col("batch_id") == result.batch_id))
        else:
            tables.append(spark.createDataFrame([], ddl))
    return ingest.batch_counts(*tables)


def daily_refresh(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest pending pages, load all landed batches, rebuild the marts; the feature mart.

    Batches, marks and marts lie in the folder ``work``. A run on the same folder goes on from there:
    it lands what is new since, and its marts replace the old ones for readers. Without a folder, the
    run starts over in one of its own.
    """
    work = work or new_run_dir(spark, "refresh")
    _, marts = _daily_refresh(
        spark,
        _pages(spark, root),
        _marks(spark, root),
        scan_table(spark, root, "observations"),
        scan_table(spark, root, "taxa"),
        scan_table(spark, root, "observers"),
        work,
    )
    return marts["fct_observation_features"]


def _started(spark: SparkSession, root: str, work: str | None, label: str):
    tables = [scan_table(spark, root, name) for name in ("observations", "taxa", "observers", "ingest_marks")]
    return daily_runs.start_store(spark, work or new_run_dir(spark, label), *tables)


def continued_daily_runs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """What each daily run landed for each requester, and the requester's mark after it.

    There is a run for every date on which pages were fetched. All state lies in the folder ``work``. With
    the same folder again, runs that are done stay as they are, and only those missing are made.
    """
    state = daily_runs.run_days(spark, _started(spark, root, work, "daily-runs"), _pages(spark, root))
    columns = "run_date date, username string, n_documents bigint, n_new_observations bigint, mark timestamp"
    if "run_reports" not in state.tables:
        return spark.createDataFrame([], columns)
    return state.read(spark, "run_reports").select(F.to_date("run").alias("run_date"), "username", "n_documents", "n_new_observations", "mark")


def mart_changes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The mart rows that one run over all fetched pages adds or changes."""
    before = _started(spark, root, work, "mart-changes")
    after = daily_runs.run_once(spark, before, "all pages", _pages(spark, root), ingest_plan.FETCH_LIMIT)
    return stored_marts.mart_changes(spark, before, after)


def rebuild_marts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Row counts of the rebuilt marts, which replace those in the folder ``work`` if one is given."""
    marts = _rebuild_marts(spark, models_from_landing(spark, root), f"{(work or new_run_dir(spark, 'marts')).rstrip('/')}/marts")
    return mart_row_counts(marts)


# -- checks and audits ------------------------------------------------------------------------


def quality_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    m = models_from_landing(spark, root)
    # Ten checks and the mart read the staged observations: load them once into the checkpoint
    # folder instead of repeating the latest-arrival aggregation for each.
    stg = materialize(m.stg_observations, "quality-stg")
    m = dataclasses.replace(m, stg_observations=stg, fct_observations=staging.fct_observations(stg))
    loaded_ids = loads.load_raw_observations(scan_table(spark, root, "observations"), ["observation_id"])
    return {
        "observations": loaded_ids,
        "taxa": m.raw_taxa,
        "users": m.raw_users,
        "stg_observations": m.stg_observations,
        "stg_taxa": m.stg_taxa,
        "stg_users": m.stg_users,
        "dim_taxa": m.dim_taxa,
        "dim_users": m.dim_users,
        "fct_observations": m.fct_observations,
        "fct_observation_features": m.features(),
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(quality_tables(spark, root), quality.DECLARED_CHECKS)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    stg = models_from_landing(spark, root).stg_observations
    return quality.check_not_null(stg, "taxon_id").select("observation_id", "user_id", "observed_at")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(scan_table(spark, root, "observations"), "observation_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(models_from_landing(spark, root).dim_taxa, "rank")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    m = models_from_landing(spark, root)
    return quality.check_relationships(m.stg_observations, "taxon_id", m.stg_taxa, "taxon_id").select(
        "observation_id", "taxon_id"
    )


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    feats = models_from_landing(spark, root).features()
    return quality.check_expression(feats, "rolling_insecta_30 >= 0 AND rolling_aves_30 >= 0").select(
        "observation_id", "rolling_insecta_30", "rolling_aves_30"
    )


def duplicate_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_landed_rows(
        {name: scan_table(spark, root, name) for name in ("observations", "taxa", "observers")}
    )


def users_touched_by_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.users_touched_by_late_rows(scan_table(spark, root, "observations"))


def checkpoint_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.checkpoint_audit(_marks(spark, root), scan_table(spark, root, "observations"))


def fetch_cap_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.fetch_cap_report(_pages(spark, root))


def skipped_unlanded_documents(spark: SparkSession, root: str) -> DataFrame:
    parsed = documents.parse_documents(scan_pages(spark, root))
    return audit.skipped_unlanded_documents(parsed, _marks(spark, root), scan_table(spark, root, "observations"))


def feature_mart_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart over the landed tables, ingest pending pages as a new batch, and refresh
    only the observers that batch touches; the result equals a rebuild over all landed rows."""
    work = new_run_dir(spark, "incremental")
    observations = scan_table(spark, root, "observations")
    taxa = scan_table(spark, root, "taxa")
    mart = materialize_table(models_from_landing(spark, root).features(), f"{work}/mart/v=000000000000")
    landing, result = _run_ingest(spark, root, initial=False, landing=f"{work}/landing")
    if not result.landed:
        return mart
    new_obs = landed_csv_rows(spark, landing, "observations", RAW_OBSERVATION_CSV, observations)
    new_taxa = landed_csv_rows(spark, landing, "taxa", RAW_TAXON_CSV, taxa)
    new_obs = new_obs.where(F.col("batch_id") == result.batch_id)
    new_taxa = new_taxa.where(F.col("batch_id") == result.batch_id)
    all_obs = with_landed_batches(spark, observations, landing, "observations", RAW_OBSERVATION_CSV)
    all_taxa = with_landed_batches(spark, taxa, landing, "taxa", RAW_TAXON_CSV)
    updated = refresh_feature_mart(mart, all_obs, all_taxa, new_obs, new_taxa)
    return materialize_table(updated, f"{work}/mart/v=000000000001")
