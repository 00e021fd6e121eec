"""What changed between landed batches: versions of a taxon, and new identifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import decimal_text_id
from sightline.operators.joins import left_join_spreading_null_keys
from sightline.operators.loads import last_per_key


def taxa_history(taxa: DataFrame) -> DataFrame:
    """Every name, rank and group a taxon has had, with the batches from which and to which it held.

    A version is a run of successive batches that hold the taxon with equal values, so a return to
    earlier values begins a new one. The latest version has no ``valid_to``.
    """
    described = ["name", "rank", "iconic_taxon_name"]
    landed = taxa.select("taxon_id", *described, "batch_id", "line_no")
    once = last_per_key(landed, ["taxon_id", "batch_id"], ["line_no"])
    in_order = Window.partitionBy("taxon_id").orderBy("batch_id")
    values = F.struct(*described)
    begins = ~values.eqNullSafe(F.lag(values).over(in_order))
    return once.withColumn("begins", begins).where("begins").select(
        "taxon_id",
        F.row_number().over(in_order).alias("version"),
        F.col("name").alias("taxon_name"),
        "rank",
        "iconic_taxon_name",
        F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(in_order).alias("valid_to"),
    )


def identification_changes(observations: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per batch, observations whose taxon differs from that of their previous landed copy, with the
    old and new taxon's group. A null taxon differs from any id; a renamed taxon is no change."""
    last = F.max(F.struct("line_no", decimal_text_id("taxon_id").alias("taxon_id")))
    copies = observations.groupBy("batch_id", "observation_id").agg(last.alias("last"))
    copies = copies.select("batch_id", "observation_id", F.col("last.taxon_id").alias("new_taxon_id"))
    in_order = Window.partitionBy("observation_id").orderBy("batch_id")
    changed = (
        copies.withColumn("old_taxon_id", F.lag("new_taxon_id").over(in_order))
        .withColumn("copy", F.row_number().over(in_order))
        .where((F.col("copy") > 1) & ~F.col("old_taxon_id").eqNullSafe(F.col("new_taxon_id")))
        .select("batch_id", "observation_id", "old_taxon_id", "new_taxon_id")
    )
    for age in ("old", "new"):
        groups = taxa.select(
            F.col("taxon_id").alias(f"{age}_taxon_id"), F.col("iconic_taxon_name").alias(f"{age}_iconic_taxon_name")
        )
        changed = left_join_spreading_null_keys(
            changed, groups, f"{age}_taxon_id", [f"{age}_iconic_taxon_name"], spread_by="observation_id"
        )
    return changed
