"""Where taxa are observed: checklists per place, and counts per web-map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import midnight

# Latitude at which the square Web Mercator map ends.
MERCATOR_LIMIT = 85.0511


def listed_places(raw_json: str):
    """The distinct integers in the document's ``place_ids``, quoted ones left out; null without a list."""
    ids = F.try_variant_get(F.try_parse_json(F.col(raw_json)), "$.place_ids", "array<variant>")
    whole = lambda i: F.when(F.schema_of_variant(i) == "BIGINT", F.try_variant_get(i, "$", "bigint"))
    return F.array_distinct(F.filter(F.transform(ids, whole), lambda i: i.isNotNull()))


def place_checklists(observations: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per place and taxon: observations, observers, and first and last observed date.

    ``observations`` are loaded rows with their list ``places``; unidentified ones are left out. Taxa
    of different rank stay apart.
    """
    seen = observations.where(F.col("taxon_id") != 0).select(
        F.explode("places").alias("place_id"), "taxon_id", "user_id", midnight("observed_on").cast("date").alias("day")
    )
    # One row per observer first, so that a place holding most observations is counted in parts.
    per_observer = seen.groupBy("place_id", "taxon_id", "user_id").agg(
        F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    listed = per_observer.groupBy("place_id", "taxon_id").agg(
        F.sum("n").alias("n_observations"),
        F.count("user_id").alias("n_observers"),
        F.min("first").alias("first_observed"),
        F.max("last").alias("last_observed"),
    )
    names = taxa.select("taxon_id", F.col("name").alias("taxon_name"))
    return listed.join(names, "taxon_id", "left").select(
        "place_id", "taxon_id", "taxon_name", "n_observations", "n_observers", "first_observed", "last_observed"
    )


def map_tiles(located: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Observations per Web Mercator tile and taxon group, at every zoom from 0 to ``max_zoom``.

    Rows are counted once, on the deepest tiles; a tile's number at a lower zoom is that of a deeper
    tile without its last bits. Rows without coordinates, or off the map, are on no tile.
    """
    n = F.lit(float(1 << max_zoom))
    latitude = F.radians("latitude")
    across = F.floor(n * (F.col("longitude") + 180) / 360)
    down = F.floor(n * (1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / F.pi()) / 2)
    on_map = F.col("longitude").between(-180, 180) & F.col("latitude").between(-MERCATOR_LIMIT, MERCATOR_LIMIT)
    deepest = (
        located.where(on_map)
        .select(F.least(across, n - 1).cast("int").alias("x"), down.cast("int").alias("y"), "iconic_taxon_name")
        .groupBy("x", "y", "iconic_taxon_name")
        .agg(F.count("*").alias("n"))
    )
    zooms = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    above = lambda c: F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c)
    tiles = zooms.select("zoom", above("x"), above("y"), "iconic_taxon_name", "n")
    return tiles.groupBy("zoom", "x", "y", "iconic_taxon_name").agg(F.sum("n").alias("n_observations"))
