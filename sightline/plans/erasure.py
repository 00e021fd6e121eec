"""Erasing observers who close their account from a whole landing folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import erasure
from sightline.plans.models import models_from_landing
from sightline.plans.refresh import rebuild_marts
from sightline.session import new_run_dir
from sightline.sources.tables import scan_table


def erase_observer(spark: SparkSession, root: str, user_ids: Sequence[int] = (731,), out: str | None = None) -> DataFrame:
    """Write the landing folder ``root`` to ``out`` without the data of ``user_ids``, and replace the four marts
    in ``out/marts``. Returns, per table, how many rows went, were edited, and are left; for pages, how
    many documents.

    Nothing is deleted: ``root`` and marts written earlier still hold the data, and are to be removed by
    their owner once ``out`` has taken their place. Erasing from ``out`` again changes nothing.
    """
    out = (out or new_run_dir(spark, "erased")).rstrip("/")
    user_ids = list(user_ids)
    if not user_ids:
        raise ValueError("no observer to erase")
    observations, observers, marks, pages = (scan_table(spark, root, name) for name in ("observations", "observers", "ingest_marks", "obs_pages"))
    names = erasure.names_of(observations, observers, user_ids)
    others = erasure.left_on_pages(pages, names, user_ids)
    cleaned = {
        "observations": erasure.erase_observations(observations, user_ids),
        "observers": observers.where(~erasure.chosen(F.col("user_id"), user_ids)),
        "ingest_marks": marks.join(names, "username", "left_anti").select(marks.columns),
        "obs_pages": erasure.edit_pages(others, user_ids),
        "taxa": scan_table(spark, root, "taxa"),
    }
    for name, rows in cleaned.items():
        rows.write.parquet(f"{out}/{name}.parquet")
    rebuild_marts(spark, models_from_landing(spark, out), f"{out}/marts")

    own = erasure.chosen(F.col("user_id"), user_ids) | erasure.chosen(erasure.owner(F.col("raw_json")), user_ids)
    has_theirs = lambda document: erasure.has_identification(document, user_ids).cast("int")
    rows, documents = F.lit(1), F.greatest(F.size("results"), F.lit(0))
    none = F.array().cast("array<string>")
    edited = F.aggregate(F.coalesce("results", none), F.lit(0), lambda n, document: n + has_theirs(document))
    numbers = [
        _number("observations", "edited", observations.where(~own), has_theirs(F.col("raw_json"))),
        _number("obs_pages", "edited", others, edited),
    ]
    for name, before in {"observations": observations, "observers": observers, "ingest_marks": marks, "obs_pages": pages}.items():
        size = documents if name == "obs_pages" else rows
        numbers += [_number(name, "before", before, size), _number(name, "left", scan_table(spark, out, name), size)]
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    return reduce(DataFrame.unionByName, numbers).groupBy("table_name").agg(
        (of("before") - of("left")).alias("n_removed"), of("edited").alias("n_edited"), of("left").alias("n_left")
    )


def _number(table: str, kind: str, rows: DataFrame, size: Column) -> DataFrame:
    return rows.agg(F.sum(size.cast("bigint")).alias("n")).select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "n")
