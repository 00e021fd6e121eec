"""The stored raw tables, loaded from landed batches, each batch once.

A stored table is a few layers. A load reads the batches that the snapshot doesn't list yet and adds one
layer with their latest row per key, so its cost follows the new batches and not the table. Readers take
each key's row from the latest batch. When there are too many layers, a load writes them as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import decimal_text_id
from sightline.operators import loads
from sightline.schemas import RAW_OBSERVATION_COLUMNS, RAW_OBSERVATION_CSV, RAW_TAXON_COLUMNS, RAW_TAXON_CSV, RAW_USER_COLUMNS, RAW_USER_CSV
from sightline.session import materialize
from sightline.sources.csv_batches import read_csv_batches
from sightline.sources.paths import subfolders
from sightline.sources.snapshots import Snapshot, latest_snapshot, publish

MOST_LAYERS = 8
TYPES = {"observation_id": "bigint", "user_id": "bigint", "iconic_taxon_id": "bigint", "latitude": "double", "longitude": "double"}


@dataclass(frozen=True)
class RawTable:
    key: str
    columns: list[str]
    csv: str


RAW_TABLES = {
    "observations": RawTable("observation_id", RAW_OBSERVATION_COLUMNS, RAW_OBSERVATION_CSV),
    "taxa": RawTable("taxon_id", RAW_TAXON_COLUMNS, RAW_TAXON_CSV),
    "users": RawTable("user_id", RAW_USER_COLUMNS, RAW_USER_CSV),
}


def _typed(column: str) -> Column:
    return (decimal_text_id(column) if column == "taxon_id" else F.col(column).cast(TYPES.get(column, "string"))).alias(column)


def layer_rows(rows: DataFrame, table: str) -> DataFrame:
    """Landed rows with their types and the place ``line_no`` in their batch."""
    return rows.select(*[_typed(c) for c in RAW_TABLES[table].columns], "batch_id", "line_no")


def _digest(table: str) -> Column:
    """A digest of all columns but the row's batch and place, in which null and empty text are equal."""
    same = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in RAW_TABLES[table].columns]
    return F.sha2(F.to_json(F.struct(*same)), 256).alias("digest")


def _compared(digest: Column | str) -> Column:
    """The first 16 bytes of a digest: enough to tell rows apart, and a quarter of its text."""
    return F.unhex(F.substring(digest, 1, 32)).alias("digest")


def stored_table(spark: SparkSession, state: Snapshot, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A stored raw table: one row per key, from its latest batch, with ``batch_id``."""
    spec = RAW_TABLES[table]
    wanted = list(columns or [*spec.columns, "batch_id"])
    rows = state.read(spark, f"raw_{table}")
    if len(state.tables[f"raw_{table}"]) == 1:
        return rows.select(*wanted)
    rows = rows.select(spec.key, *[c for c in {*wanted, "batch_id"} if c != spec.key])
    return loads.last_per_key(rows, [spec.key], ["batch_id"]).select(*wanted)


def _with_layer(spark: SparkSession, state: Snapshot, table: str, rows: DataFrame) -> Snapshot:
    name = f"raw_{table}"
    state = state.with_table(name, [*state.tables.get(name, []), state.write(rows.drop("line_no"), name)])
    if len(state.tables[name]) > MOST_LAYERS:
        whole = stored_table(spark, state, table, [*RAW_TABLES[table].columns, "batch_id", "digest"])
        state = state.with_table(name, [state.write(whole, name)])
    return state


def load_rows(spark: SparkSession, state: Snapshot, table: str, landed: DataFrame) -> Snapshot:
    """``state`` with the landed rows of one table loaded. Rows of a batch that is loaded already must not
    come again."""
    # Digests are made of the rows that are kept, so they don't move with all rows.
    latest = loads.last_per_key(layer_rows(landed, table), [RAW_TABLES[table].key], ["batch_id", "line_no"])
    return _with_layer(spark, state, table, latest.select("*", _digest(table)))


def add_rows(spark: SparkSession, state: Snapshot, table: str, landed: DataFrame) -> tuple[Snapshot, DataFrame]:
    """``load_rows``, and per batch how many keys were new, changed or unchanged."""
    key = RAW_TABLES[table].key
    # Digests are enough to compare batches, so whole rows move once, to find the latest of each key.
    digests = layer_rows(landed, table).select(key, "batch_id", "line_no", _compared(_digest(table)))
    once = materialize(loads.last_per_key(digests, [key, "batch_id"], ["line_no"]).drop("line_no"), f"landed-{table}")
    seen = once.withColumn("fresh", F.lit(True))
    if f"raw_{table}" in state.tables:
        known = stored_table(spark, state, table, [key, "batch_id", "digest"]).select(key, "batch_id", _compared("digest"))
        seen = seen.unionByName(known.join(once.select(key).distinct(), key, "left_semi").withColumn("fresh", F.lit(False)))
    before = F.lag("digest").over(Window.partitionBy(key).orderBy("batch_id"))
    compared = seen.withColumn("before", before).where("fresh")
    count = lambda condition, name: F.count_if(condition).alias(name)
    report = compared.groupBy(F.lit(table).alias("table_name"), "batch_id").agg(
        count(F.col("before").isNull(), "n_new"),
        count(F.col("before") != F.col("digest"), "n_changed"),
        count(F.col("before") == F.col("digest"), "n_unchanged"),
    )
    return load_rows(spark, state, table, landed), report


def landed_batches(spark: SparkSession, landing: str, table: str) -> list[str]:
    """Ids of a table's landed CSV batches, in order."""
    return [n.removeprefix("batch_id=") for n in subfolders(spark, f"{landing.rstrip('/')}/{table}") if n.startswith("batch_id=")]


def load_new_batches(spark: SparkSession, state: Snapshot, landing: str, tables: Sequence[str] = tuple(RAW_TABLES), only: str | None = None) -> Snapshot:
    """``state`` with every landed CSV batch that it doesn't list yet, or only with the one named, and with
    a report of them in its table ``loads``. Files of batches that are listed are not opened."""
    for table in tables:
        known = state.notes.get("batches", {}).get(table, [])
        fresh = [b for b in landed_batches(spark, landing, table) if b not in set(known) and only in (None, b)]
        if fresh:
            state, report = add_rows(spark, state, table, read_csv_batches(spark, landing, table, RAW_TABLES[table].csv, fresh))
            state = state.with_table("loads", [*state.tables.get("loads", []), state.write(report, "loads")])
            state = state.with_note("batches", {**state.notes.get("batches", {}), table: [*known, *fresh]})
    return state


def sync_raw_tables(spark: SparkSession, landing: str, store: str, tables: Sequence[str] = tuple(RAW_TABLES)) -> Snapshot:
    """Bring the raw tables in the folder ``store`` up to date with the batches landed under ``landing``.
    If there are no new ones, nothing is written."""
    state = latest_snapshot(spark, store)
    after = load_new_batches(spark, state, landing, tables)
    return state if after is state else publish(spark, after)


def load_report(spark: SparkSession, state: Snapshot) -> DataFrame:
    """Per table and batch, how many keys its load added, changed and left as they were."""
    if "loads" not in state.tables:
        return spark.createDataFrame([], "table_name string, batch_id string, n_new bigint, n_changed bigint, n_unchanged bigint")
    return state.read(spark, "loads")
