"""Daily runs that follow each other in one lasting folder.

The folder's snapshot holds the raw tables, the marks, the marts, what every run landed, and which runs
are done. A run lands its batch, loads it, refreshes the marts, and then publishes all of that at once.
A run that is done is never repeated. A run that stopped has published nothing: the next call starts it
anew under a later batch id, and the batch it left behind is not loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.documents import json_documents, scan_pages, validate_documents
from sightline.operators.ingest import cap_per_user, filter_since, high_water_mark, read_checkpoints
from sightline.plans.ingest import land_documents, latest_batch_id, next_batch_id
from sightline.plans.raw_store import RAW_TABLES, landed_batches, load_new_batches, load_rows
from sightline.plans.stored_marts import refresh_marts
from sightline.session import materialize
from sightline.sources.csv_batches import read_csv_batches
from sightline.sources.snapshots import Snapshot, latest_snapshot, publish


def start_store(spark: SparkSession, store: str, observations: DataFrame, taxa: DataFrame, observers: DataFrame, marks: DataFrame) -> Snapshot:
    """The folder's snapshot; the first one is made from what has landed elsewhere before."""
    state = latest_snapshot(spark, store)
    if state.number:
        return state
    for table, rows in (("observations", observations), ("taxa", taxa), ("users", observers)):
        state = load_rows(spark, state, table, rows)
    state = state.with_note("last_batch", latest_batch_id(observations, taxa, observers)).with_note("runs", {})
    state = state.with_table("marks", [state.write(read_checkpoints(marks), "marks")])
    return publish(spark, refresh_marts(spark, state))


def run_once(spark: SparkSession, state: Snapshot, run: str, pages: DataFrame, limit: int | None = None, run_at: dt.datetime | None = None) -> Snapshot:
    """The snapshot after the run named ``run`` over ``pages``, which is ``state`` if that run is done.

    It lands every document newer than its requester's mark, or the oldest ``limit`` for each requester.
    """
    if run in state.notes["runs"]:
        return state
    landing = f"{state.root}/landing"
    landed = [b for table in RAW_TABLES for b in landed_batches(spark, landing, table)]
    batch = next_batch_id(max([state.notes["last_batch"] or "", *landed]) or None, run_at or dt.datetime.now(dt.timezone.utc))

    scanned = scan_pages(pages)
    broken = validate_documents(scanned).where(F.col("reason") == "invalid_json")
    state = state.with_table("quarantine", [*state.tables.get("quarantine", []), state.write(broken.withColumn("run", F.lit(run)), "quarantine")])
    marks = state.read(spark, "marks")
    documents = filter_since(json_documents(scanned), marks)
    kept = materialize(documents if limit is None else cap_per_user(documents, limit), "run-documents")
    known = state.read(spark, "raw_observations").select(F.col("observation_id").alias("id")).distinct()
    new = kept.select("username", F.col("doc.id").alias("id")).distinct().join(known, "id", "left_anti")
    counts = kept.groupBy("username").agg(F.count("*").alias("n_documents"))
    counts = counts.join(new.groupBy("username").agg(F.count("id").alias("n_new_observations")), "username", "left")
    counts = materialize(counts, "run-counts")

    if not kept.isEmpty():
        land_documents(kept, landing, batch, compression="gzip")
        state = load_new_batches(spark, state, landing, only=batch)
        rows = {t: read_csv_batches(spark, landing, t, RAW_TABLES[t].csv, [b for b in landed_batches(spark, landing, t) if b == batch]) for t in ("observations", "taxa") if batch in landed_batches(spark, landing, t)}
        fresh = rows["observations"].select(F.col("observation_id").cast("bigint"), F.col("user_id").cast("bigint"))
        taxa = rows["taxa"] if "taxa" in rows else state.read(spark, "raw_taxa").limit(0)
        state = refresh_marts(spark, state, fresh, taxa)
        marks = marks.unionByName(high_water_mark(kept)).groupBy("username").agg(F.max("last_created_at").alias("last_created_at"))
        state = state.with_table("marks", [state.write(marks, "marks")])
        state = state.with_note("last_batch", batch)

    asked = pages.select("username").distinct().join(counts, "username", "left").join(state.read(spark, "marks"), "username", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    report = asked.select(F.lit(run).alias("run"), "username", zero("n_documents"), zero("n_new_observations"), F.col("last_created_at").alias("mark"))
    state = state.with_table("run_reports", [*state.tables.get("run_reports", []), state.write(report, "run_reports")])
    return publish(spark, state.with_note("runs", {**state.notes["runs"], run: batch}))


def run_days(spark: SparkSession, state: Snapshot, pages: DataFrame) -> Snapshot:
    """One run for each UTC date on which pages were fetched, in order, from where the last one ended."""
    day = F.date_format("fetched_at", "yyyy-MM-dd")
    for (date,) in pages.select(day).distinct().orderBy(day).collect():
        state = run_once(spark, state, date, pages.where(day == date))
    return state
