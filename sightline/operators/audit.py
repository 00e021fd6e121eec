"""Operational audits of the landing area: repeated files, late rows, marks and fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import instant, midnight
from sightline.operators.documents import arrival_order
from sightline.operators.ingest import read_checkpoints
from sightline.schemas import MAX_PAGES


def duplicate_landed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and batch, rows beyond the first in each group of rows equal in every column
    (nulls equal): the mark of a batch file loaded twice.

    Whole rows (with their long document texts) are only grouped where a 64-bit hash of the row
    repeats within its batch; every other row moves through the shuffle as a (batch, hash) pair.
    The final grouping compares the actual values, so hash collisions cannot create duplicates.
    """
    parts = []
    for name, df in tables.items():
        hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in df.columns]))
        repeated = (
            hashed.groupBy("batch_id", "_h").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("batch_id", "_h")
        )
        candidates = hashed.join(repeated, ["batch_id", "_h"], "left_semi").drop("_h")
        parts.append(
            candidates.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where("_n > 1")
            .groupBy("batch_id")
            .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows"))
            .select(F.lit(name).alias("table_name"), "batch_id", "extra_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def users_touched_by_late_rows(observations: DataFrame) -> DataFrame:
    """Per batch and observer, rows observed before the latest observed date of that observer's
    earlier batches: their arrival changes the observer's older rolling counts.

    The running maximum runs over one row per observer and batch, not over observations.
    """
    rows = observations.where(F.col("user_id").isNotNull()).select(
        "batch_id", "user_id", midnight("observed_on").cast("date").alias("_d")
    )
    per_batch = rows.groupBy("user_id", "batch_id").agg(F.max("_d").alias("_bmax"))
    w = Window.partitionBy("user_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select("user_id", "batch_id", F.max("_bmax").over(w).alias("_prior"))
    late = rows.join(prior, ["user_id", "batch_id"]).where(F.col("_d") < F.col("_prior"))
    return late.groupBy("batch_id", "user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_late"), F.min("_d").alias("earliest_observed_on")
    )


def checkpoint_audit(marks: DataFrame, observations: DataFrame) -> DataFrame:
    """Per username with a mark or landed rows: the stored mark (latest instant), the greatest
    mark text, the newest landed instant, and whether the mark is missing, behind, or differs
    from what a text maximum would pick."""
    stored = marks.groupBy("username").agg(
        F.max(instant("last_created_at")).alias("mark"), F.max("last_created_at").alias("text_mark")
    )
    landed = (
        observations.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.max(instant("created_at")).alias("landed_max"))
    )
    both = stored.join(landed, "username", "full_outer")
    status = (
        F.when(F.col("mark").isNull(), F.lit("missing"))
        .when(F.col("landed_max") > F.col("mark"), F.lit("behind"))
        .otherwise(F.lit("ok"))
    )
    differs = F.coalesce(~instant("text_mark").eqNullSafe(F.col("mark")), F.lit(False))
    return both.select(
        "username", "mark", "text_mark", "landed_max", status.alias("status"), differs.alias("text_differs")
    )


def fetch_cap_report(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per fetch (the folder of its page files): pages, documents, empty pages, and whether it
    stopped at the page cap with no empty page, leaving documents behind."""
    fetch = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    return (
        pages.groupBy(fetch.alias("fetch"))
        .agg(
            F.max("username").alias("username"),
            F.count(F.lit(1)).cast("bigint").alias("n_pages"),
            F.sum(F.size("results")).cast("bigint").alias("n_documents"),
            F.count_if(F.size("results") == 0).cast("bigint").alias("empty_pages"),
        )
        .withColumn("hit_cap", (F.col("n_pages") == max_pages) & (F.col("empty_pages") == 0))
    )


def skipped_unlanded_documents(parsed: DataFrame, marks: DataFrame, observations: DataFrame) -> DataFrame:
    """Documents an incremental ingest never lands: with a mark for their requester, created
    before mark plus one second in at least one copy, and absent from every landed batch.

    ``parsed`` is the scanned pages with ``doc`` and ``is_object``. Reported per distinct id with
    the text of its last-arriving copy and how many whole seconds that copy lies before the mark.
    """
    marks_now = read_checkpoints(marks).select(F.col("username").alias("_u"), F.col("last_created_at").alias("_mark"))
    docs = (
        parsed.where(F.col("is_object") & F.col("doc.id").isNotNull() & F.col("doc.created_at").isNotNull())
        .select(*arrival_order(), "username", F.col("doc.id").alias("observation_id"), F.col("doc.created_at").alias("created_at"))
        .join(marks_now, F.col("username") == F.col("_u"), "inner")
        .withColumn("_ts", instant("created_at"))
    )
    before = F.col("_ts") < F.col("_mark") + F.expr("INTERVAL 1 SECOND")
    order = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(arrival_order())])
    per_id = docs.groupBy("observation_id").agg(
        F.max(F.struct(order.alias("_order"), "username", "created_at", "_ts", "_mark")).alias("_last"),
        F.max(F.coalesce(before, F.lit(False))).alias("_any_before"),
    )
    landed_ids = observations.select("observation_id").distinct()
    skipped = per_id.where("_any_before").join(landed_ids, "observation_id", "left_anti")
    seconds = F.floor(
        (F.unix_micros(F.col("_last._mark")) - F.unix_micros(F.col("_last._ts"))) / F.lit(1_000_000)
    )
    return skipped.select(
        "observation_id",
        F.col("_last.username").alias("username"),
        F.col("_last.created_at").alias("created_at"),
        seconds.cast("bigint").alias("seconds_before_mark"),
    )
