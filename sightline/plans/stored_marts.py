"""The four marts in a lasting folder, changed together and only where something changed.

Observation rows lie in buckets by observer and are sorted by date within a bucket. A refresh writes the
buckets of observers whose rows may differ and keeps the files of all others. One snapshot names all
files, so a reader never sees marts of different runs. A reader of a few observers opens their buckets
only, and the files' date ranges leave out other dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import explore, staging
from sightline.operators.features import build_feature_mart
from sightline.plans.incremental import touched_users, user_bucket
from sightline.plans.raw_store import stored_table
from sightline.schemas import FEATURE_COLUMNS, STG_OBSERVATION_COLUMNS
from sightline.session import materialize
from sightline.sources.paths import subfolders
from sightline.sources.snapshots import Snapshot

BUCKETS = 64
MART_KEYS = {"dim_taxa": "taxon_id", "dim_users": "user_id", "fct_observations": "observation_id", "fct_observation_features": "observation_id"}
BY_OBSERVER = {"fct_observations": STG_OBSERVATION_COLUMNS, "fct_observation_features": FEATURE_COLUMNS}


def _bucket_of(folder: str) -> int:
    return int(folder.rsplit("bucket=", 1)[1])


def refresh_marts(spark: SparkSession, state: Snapshot, new_observations: DataFrame | None = None, new_taxa: DataFrame | None = None, buckets: int = BUCKETS) -> Snapshot:
    """``state`` with marts that follow from its raw tables. With the rows that came in since the marts were
    written, only the buckets these touch are written. The first refresh sets the number of buckets."""
    state = state.with_note("buckets", state.notes.get("buckets", buckets))
    number = user_bucket(state.notes["buckets"])
    taxa = staging.dim_taxa(staging.stg_taxa(stored_table(spark, state, "taxa")))
    staged = staging.stg_observations(stored_table(spark, state, "observations", ["observation_id", "user_id", "taxon_id", "observed_on", "latitude", "longitude"]))
    touched = None
    if new_observations is not None and "fct_observation_features" in state.tables:
        users = touched_users(state.read(spark, "fct_observation_features"), new_observations, taxa, new_taxa)
        touched = [r[0] for r in users.select(number.alias("b")).distinct().collect()]  # as many as there are buckets, at most
        staged = staged.where(number.isin(touched))
    state = state.with_table("dim_taxa", [state.write(taxa, "dim_taxa")])
    state = state.with_table("dim_users", [state.write(staging.dim_users(staging.stg_users(stored_table(spark, state, "users"))), "dim_users")])
    if touched == []:
        return state
    rows = build_feature_mart(staged, taxa, keep=("latitude", "longitude")).withColumn("bucket", number)
    rows = materialize(rows, "mart-rows")
    for name, columns in BY_OBSERVER.items():
        # Ranges of bucket and date: a large bucket takes several files, each with dates of its own.
        ranged = rows.select("bucket", *columns).repartitionByRange("bucket", "observed_at", "observation_id").sortWithinPartitions("bucket", "observed_at")
        folder = state.write(ranged, name, ["bucket"])
        kept = [f for f in state.tables.get(name, []) if touched is not None and _bucket_of(f) not in touched]
        state = state.with_table(name, kept + [f"{folder}/{b}" for b in subfolders(spark, folder) if b.startswith("bucket=")])
    return state


def read_mart(spark: SparkSession, state: Snapshot, name: str, user_ids: Sequence[int] | None = None) -> DataFrame:
    """A stored mart; with ``user_ids``, only the rows of these observers, read from their buckets."""
    if user_ids is None or name not in BY_OBSERVER:
        return state.read(spark, name) if state.tables[name] else _no_rows(spark, name)
    wanted = spark.createDataFrame([(u,) for u in user_ids], "user_id bigint").select(user_bucket(state.notes["buckets"])).distinct()
    buckets = {r[0] for r in wanted.collect()}
    folders = [f for f in state.tables[name] if _bucket_of(f) in buckets]
    rows = spark.read.parquet(*folders) if folders else _no_rows(spark, name)
    return rows.where(F.col("user_id").isin(list(user_ids)))


def _no_rows(spark: SparkSession, name: str) -> DataFrame:
    kinds = {"observed_at": "timestamp_ntz", "latitude": "double", "longitude": "double", "iconic_taxon_name": "string"}
    return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'int' if c.startswith('is_') else 'bigint')}" for c in BY_OBSERVER[name]))


def stored_slice(spark: SparkSession, state: Snapshot, usernames: Sequence[str], start: dt.date | str = explore.DEFAULT_START, end: dt.date | str = explore.DEFAULT_END) -> DataFrame:
    """The explorer's slice for a few observers, from the stored marts."""
    users = read_mart(spark, state, "dim_users")
    ids = [r.user_id for r in explore.users_named(users, usernames).collect()]
    features, facts = (read_mart(spark, state, name, ids) for name in ("fct_observation_features", "fct_observations"))
    return explore.explorer_slice(features, facts, users, start, end, usernames)


def mart_changes(spark: SparkSession, before: Snapshot, after: Snapshot) -> DataFrame:
    """``table_name``, ``row_id`` and ``change`` (added or changed) of every mart row that differs between
    two snapshots. Files that both name are not read."""
    found = None
    for name, key in MART_KEYS.items():
        old, new = ([f for f in a.tables[name] if f not in b.tables[name]] for a, b in ((before, after), (after, before)))
        if not new:
            continue
        rows = spark.read.parquet(*new)
        then = spark.read.parquet(*old) if old else rows.limit(0)
        packed = lambda frame, side: frame.select(F.col(key).alias("row_id"), F.struct(*[c for c in rows.columns if c != key]).alias(side))
        both = packed(rows, "now").join(packed(then, "then").withColumn("known", F.lit(True)), "row_id", "left")
        change = F.when(F.col("known").isNull(), "added").when(~F.col("now").eqNullSafe(F.col("then")), "changed")
        part = both.select(F.lit(name).alias("table_name"), "row_id", change.alias("change")).where("change is not null")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], "table_name string, row_id bigint, change string")
