"""How the failures of the data checks developed from batch to batch.

No check is run again for every batch. Each loaded row has versions: one for every batch that brought
it, valid until the next such batch. A version that fails a check adds a failure when it begins and
takes it back when it ends, so one pass over the versions gives every batch's change, and a running sum
of the changes gives the failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import decimal_text_id, midnight
from sightline.operators.loads import last_per_key
from sightline.operators.quality import Check, row_condition
from sightline.session import materialize

# The landed table whose versions decide a checked table's rows. The feature mart has none: its rolling
# counts are numbers of rows, which no batch can make null or negative.
ORIGIN = {
    **dict.fromkeys(("observations", "stg_observations", "fct_observations"), "observations"),
    **dict.fromkeys(("taxa", "stg_taxa", "dim_taxa"), "taxa"),
    **dict.fromkeys(("users", "stg_users", "dim_users"), "users"),
}


def versions(landed: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """Each key's last row of every batch, with the next batch that brings the key as ``until``."""
    rows = last_per_key(landed.select(key, *columns, "batch_id", "line_no"), [key, "batch_id"], ["line_no"])
    return rows.withColumn("until", F.lead("batch_id").over(Window.partitionBy(key).orderBy("batch_id"))).drop("line_no")


def _changes(rows: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """``batch_id``, ``measure`` and ``change``: by how much each of ``failures``, numbers per version,
    rises or falls with a batch."""
    ends = F.array(F.struct(F.col("batch_id").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    numbers = [number.cast("bigint").alias(f"f{i}") for i, number in enumerate(failures.values())]
    each = rows.select(*numbers, F.inline(ends)).where("at is not null")
    sums = each.groupBy("at").agg(*[F.sum(F.col(f"f{i}") * F.col("sign")).alias(f"f{i}") for i in range(len(numbers))])
    long = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"f{i}").alias("change")) for i, name in enumerate(failures)])
    return sums.select(F.col("at").alias("batch_id"), F.inline(long))


def _orphan_changes(rows: DataFrame, column: str, parents: DataFrame, field: str, measure: str) -> DataFrame:
    """The changes of rows whose non-null ``column`` has no parent yet. Parents are never unloaded, so a
    version stops failing when it ends or when its parent first arrives."""
    # Versions of one parent and time are counted first, so that a common parent's rows never meet.
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key"), "batch_id", "until").agg(F.count("*").alias("n"))
    arrivals = parents.groupBy(F.col(field).alias("key")).agg(F.min("batch_id").alias("arrival"))
    waiting = counted.join(arrivals, "key", "left").where("arrival is null or arrival > batch_id")
    return _changes(waiting.withColumn("until", F.least("until", "arrival")), {measure: F.col("n")})


def quality_history(observations: DataFrame, taxa: DataFrame, observers: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Per batch and check, ``failures`` of the tables loaded from this and all earlier batches, and their
    ``change`` from the batch before.

    The three landed tables may hold repeated files. Loading keeps one row per key, so checks for
    unique keys never fail; they are listed with 0, as are those of the rolling counts. Empty tables
    give no rows.
    """
    seen = versions(observations, "observation_id", ["user_id", "taxon_id", "observed_on"]).select(
        "observation_id", "user_id", decimal_text_id("taxon_id").alias("taxon_id"), midnight("observed_on").alias("observed_at"), "batch_id", "until"
    )
    tables = {
        "observations": materialize(seen, "observation-versions"),
        "taxa": materialize(versions(taxa, "taxon_id", ["name", "rank"]).withColumnRenamed("name", "taxon_name"), "taxon-versions"),
        "users": materialize(versions(observers, "user_id"), "user-versions"),
    }
    measure = lambda c: f"{ORIGIN.get(c.table_name)} {c.check_name} {c.column_name}"
    by_row: dict[str, dict[str, Column]] = {}
    parts: dict[str, DataFrame] = {}
    for check in checks:
        origin, condition = ORIGIN.get(check.table_name), row_condition(check)
        if origin and condition is not None:
            by_row.setdefault(origin, {})[measure(check)] = condition
        elif check.parent and measure(check) not in parts:
            parent, field = check.parent
            parts[measure(check)] = _orphan_changes(tables[origin], check.column_name, tables[ORIGIN[parent]], field, measure(check))
    changes = [*parts.values(), *(_changes(tables[origin], failures) for origin, failures in by_row.items())]
    changed = changes[0]
    for more in changes[1:]:
        changed = changed.unionByName(more)

    batches = tables["observations"].select("batch_id").union(tables["taxa"].select("batch_id")).union(tables["users"].select("batch_id")).distinct()
    names = ("table_name", "check_name", "column_name")
    listed = F.array(*[F.struct(*[F.lit(getattr(c, n)).alias(n) for n in names], F.lit(measure(c)).alias("measure")) for c in checks])
    so_far = Window.partitionBy(*names).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        batches.select("batch_id", F.inline(listed))
        .join(changed, ["batch_id", "measure"], "left")
        .withColumn("change", F.coalesce("change", F.lit(0).cast("bigint")))
        .select("batch_id", *names, F.sum("change").over(so_far).alias("failures"), "change")
    )
