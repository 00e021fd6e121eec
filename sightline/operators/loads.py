"""Loading landed batches into the raw tables: one row per key, the last-arriving row winning.

Arrival order is ``batch_id`` (run stamp plus sequence, sorting in load order) and then the data
line within the batch file. The whole winning row is kept, nulls included, so values are never
mixed across arrivals, and a file loaded twice (rows equal in every column) counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import decimal_text_id

ARRIVAL_ORDER = ("batch_id", "line_no")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of landed batches by column name: repeats stay, to be resolved by the load."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the whole row that is greatest in ``order``.

    Planned as an aggregate of one struct maximum per key, so duplicates collapse in the map-side
    partial aggregation before the shuffle, and no key's rows need to meet in one sort. Ties in
    ``order`` fall to the remaining columns, which makes the choice deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c) for c in rest]
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


RAW_OBSERVATION_OUTPUT = [
    "observation_id", "created_at", "taxon_id", "taxon_name", "observed_on", "latitude", "longitude",
    "user_id", "username", "raw_json", "batch_id",
]


def load_raw_observations(observations: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw observations table: latest arrival per ``observation_id``, ``taxon_id`` as integer.

    ``columns`` narrows the output. Only those columns enter the per-key maximum, so the scan
    reads just them: the mart never reads the (large) document text. Rows equal in arrival
    position are copies, so narrowing never changes which row wins.
    """
    wanted = list(columns) if columns is not None else RAW_OBSERVATION_OUTPUT
    carried = [c for c in wanted if c not in ("observation_id", "batch_id")]
    loaded = last_per_key(
        observations.select("observation_id", *carried, "batch_id", "line_no"), ["observation_id"], ARRIVAL_ORDER
    )
    typed = {
        "taxon_id": decimal_text_id("taxon_id").alias("taxon_id"),
        "latitude": F.col("latitude").cast("double").alias("latitude"),
        "longitude": F.col("longitude").cast("double").alias("longitude"),
        "user_id": F.col("user_id").cast("bigint").alias("user_id"),
    }
    return loaded.select(*[typed.get(c, F.col(c)) for c in wanted])


def load_raw_taxa(taxa: DataFrame) -> DataFrame:
    """The raw taxa table: latest arrival per ``taxon_id``."""
    loaded = last_per_key(taxa, ["taxon_id"], ARRIVAL_ORDER)
    return loaded.select(
        F.col("taxon_id").cast("bigint").alias("taxon_id"),
        "name",
        "rank",
        F.col("iconic_taxon_id").cast("bigint").alias("iconic_taxon_id"),
        "iconic_taxon_name",
        "batch_id",
    )


def load_raw_users(observers: DataFrame) -> DataFrame:
    """The raw users table: latest arrival per ``user_id``."""
    loaded = last_per_key(observers, ["user_id"], ARRIVAL_ORDER)
    return loaded.select(
        F.col("user_id").cast("bigint").alias("user_id"), "login", "icon_url", "batch_id"
    )
