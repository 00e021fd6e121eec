"""Incremental ingest: landed API pages -> three raw CSV batches -> new high-water marks.

One run reads the stored marks, keeps each requester's documents created at or after its mark plus
one second (all of them on a full reload), caps each requester at the oldest 10,000, and lands the
observation, taxon and user batches under a new batch id. Only after all three are written does it
append the new marks, so a crash in between repeats the batch on the next run; the repeat lands
under a later batch id and loading keeps the latest arrival per key, so nothing is doubled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.documents import (
    arrival_order,
    extract_taxa,
    extract_users,
    flatten_observations,
    parse_documents,
    scan_pages,
    validate_documents,
)
from sightline.operators.ingest import cap_per_user, filter_since, high_water_mark, read_checkpoints
from sightline.schemas import FETCH_LIMIT, RAW_OBSERVATION_CSV, RAW_TAXON_CSV, RAW_USER_CSV
from sightline.session import materialize
from sightline.sources.checkpoints import has_reset, stored_marks, write_checkpoints
from sightline.sources.csv_batches import load_csv_batches, write_csv_batch


@dataclass
class IngestResult:
    landed: bool
    batch_id: str
    observations: int
    taxa: int
    users: int
    quarantined: int


def next_batch_id(last_batch_id: str | None, run_at: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss_NNNN``: the run stamp and the next sequence number, never sorting before
    ``last_batch_id``."""
    stamp = run_at.strftime("%Y%m%d_%H%M%S")
    seq = 1
    if last_batch_id:
        last_stamp, _, last_seq = last_batch_id.rpartition("_")
        seq = int(last_seq) + 1 if last_seq.isdigit() else 1
        if stamp <= last_stamp:
            stamp = last_stamp
    return f"{stamp}_{seq:04d}"


def latest_batch_id(*frames: DataFrame) -> str | None:
    """Greatest ``batch_id`` over the given landed tables (one small aggregate each)."""
    best = None
    for df in frames:
        row = df.agg(F.max("batch_id").alias("m")).first()
        if row and row["m"] and (best is None or row["m"] > best):
            best = row["m"]
    return best


def select_documents(
    pages: DataFrame, marks: DataFrame, initial: bool = False, limit: int = FETCH_LIMIT
) -> DataFrame:
    """The documents a run ingests: JSON objects, newer than their requester's mark unless
    ``initial``, capped per requester. Keeps the scan columns and the parsed ``doc``."""
    docs = parse_documents(scan_pages(pages)).where("is_object")
    if not initial:
        docs = filter_since(docs, read_checkpoints(marks))
    return cap_per_user(docs, limit)


def land_documents(kept: DataFrame, landing_root: str, batch_id: str, compression: str = "none") -> tuple[int, int]:
    """Write the observation, taxon and user batches of chosen documents; the numbers of taxa and users."""
    # Observations land in arrival order, so the load can tell repeats within a batch apart.
    in_order = kept.orderBy(*arrival_order())
    write_csv_batch(flatten_observations(in_order), landing_root, "observations", batch_id, compression=compression)
    taxa = extract_taxa(kept)
    users = extract_users(kept)
    counts = taxa.count(), users.count()
    write_csv_batch(taxa, landing_root, "taxa", batch_id, compression=compression)
    write_csv_batch(users, landing_root, "users", batch_id, compression=compression)
    return counts


def ingest_incremental(
    spark: SparkSession,
    pages: DataFrame,
    landing_root: str,
    batch_id: str,
    marks: DataFrame | None = None,
    initial: bool = False,
    limit: int = FETCH_LIMIT,
    commit_marks: bool = True,
) -> IngestResult:
    """Run one ingest over ``pages`` and land its batches under ``landing_root``.

    ``marks`` are the stored marks besides those under ``landing_root/checkpoints`` (for example a
    mark table kept elsewhere). Elements that are not JSON objects are written to
    ``landing_root/quarantine`` and the run continues with the rest. Returns whether anything landed.
    ``commit_marks=False`` stops before the marks, as a crash after landing would.
    """
    all_marks = stored_marks(spark, landing_root)
    if marks is not None:
        # Marks kept elsewhere predate this landing folder; a reset stored here overrides them.
        older = marks.select("username", "last_created_at").join(has_reset(spark, landing_root), "username", "left_anti")
        all_marks = all_marks.unionByName(older)

    # Only what the run keeps is written: elements that are not JSON objects, and the chosen
    # documents, which three writes and the marks read.
    broken = validate_documents(scan_pages(pages)).where(F.col("reason") == "invalid_json")
    broken = materialize(broken, "ingest-broken")
    quarantined = broken.count()
    if quarantined:
        broken.write.mode("errorifexists").parquet(f"{landing_root.rstrip('/')}/quarantine/batch_id={batch_id}")

    kept = materialize(select_documents(pages, all_marks, initial, limit), "ingest-kept")
    n_obs = kept.count()
    if n_obs == 0:
        return IngestResult(False, batch_id, 0, 0, 0, quarantined)

    n_taxa, n_users = land_documents(kept, landing_root, batch_id)
    if commit_marks:
        write_checkpoints(high_water_mark(kept), landing_root, batch_id, reset=initial)
    return IngestResult(True, batch_id, n_obs, n_taxa, n_users, quarantined)


def load_observations(spark: SparkSession, landing_root: str) -> DataFrame:
    return load_csv_batches(spark, landing_root, "observations", RAW_OBSERVATION_CSV, "observation_id")


def load_taxa(spark: SparkSession, landing_root: str) -> DataFrame:
    return load_csv_batches(spark, landing_root, "taxa", RAW_TAXON_CSV, "taxon_id")


def load_users(spark: SparkSession, landing_root: str) -> DataFrame:
    return load_csv_batches(spark, landing_root, "users", RAW_USER_CSV, "user_id")
