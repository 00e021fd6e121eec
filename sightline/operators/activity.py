"""Per-observer activity summaries over whole histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observer_life_list(staged_observations: DataFrame, taxa_dim: DataFrame) -> DataFrame:
    """Per observer and identified taxon: first and last observed date and the number of
    observations, with the taxon's name and group. One grouped aggregation keyed by
    (observer, taxon), so partial aggregation keeps a heavy observer's rows spread out."""
    per_taxon = (
        staged_observations.where(F.col("user_id").isNotNull() & F.col("taxon_id").isNotNull())
        .groupBy("user_id", "taxon_id")
        .agg(
            F.to_date(F.min("observed_at")).alias("first_observed_on"),
            F.to_date(F.max("observed_at")).alias("last_observed_on"),
            F.count(F.lit(1)).cast("bigint").alias("n_observations"),
        )
    )
    names = taxa_dim.select("taxon_id", "taxon_name", "iconic_taxon_name")
    return per_taxon.join(names, "taxon_id", "left").select(
        "user_id", "taxon_id", "taxon_name", "iconic_taxon_name", "first_observed_on", "last_observed_on", "n_observations"
    )


def monthly_observer_activity(raw_observations: DataFrame) -> DataFrame:
    """Per observer and month of observation: observations, distinct identified taxa, and the
    share of research-grade ones."""
    rows = raw_observations.where(F.col("user_id").isNotNull() & F.col("observed_on").isNotNull() & (F.col("observed_on") != ""))
    month = F.date_format(F.to_date("observed_on"), "yyyy-MM")
    return (
        rows.groupBy("user_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_observations"),
            F.count_distinct("taxon_id").cast("bigint").alias("n_taxa"),
            (F.count_if(F.col("quality_grade") == "research") / F.count(F.lit(1)) * F.lit(100.0)).alias("research_grade_pct"),
        )
    )


def yearly_group_diversity(enriched: DataFrame) -> DataFrame:
    """Per observer and year: distinct taxa, and the Shannon index over iconic taxon groups.

    The index is 0 with one group and null with none. Rows are counted per taxon first, so a heavy
    observer's rows are summed where they lie.
    """
    rows = enriched.where(F.col("user_id").isNotNull() & F.col("observed_at").isNotNull())
    by = ["user_id", "year"]
    per_taxon = rows.groupBy("user_id", F.year("observed_at").alias("year"), "taxon_id", "iconic_taxon_name").agg(F.count("*").alias("n"))
    per_group = per_taxon.groupBy(*by, "iconic_taxon_name").agg(F.count_if(F.col("taxon_id") != 0).alias("taxa"), F.sum("n").alias("rows"))
    n = F.when(F.col("iconic_taxon_name").isNotNull(), F.col("rows"))
    index = F.ln(F.sum(n)) - F.sum(n * F.ln(n)) / F.sum(n)
    bounded = F.least(F.greatest(index, F.lit(0.0)), F.ln(F.count("iconic_taxon_name")))  # against rounding
    return per_group.groupBy(*by).agg(F.sum("taxa").alias("distinct_taxa"), F.when(F.sum(n) > 0, bounded).alias("diversity"))


def current_identifications(raw_json: str):
    """Who named which taxon on a document, from its identifications that still hold."""
    listed = F.from_json(
        raw_json, "identifications array<struct<current: boolean, taxon_id: bigint, user: struct<id: bigint>>>"
    )["identifications"]
    named = F.filter(listed, lambda i: i["current"] & i["taxon_id"].isNotNull() & i["user"]["id"].isNotNull())
    return F.transform(named, lambda i: F.struct(i["user"]["id"].alias("identifier_id"), i["taxon_id"].alias("taxon_id")))


def identifier_agreement(observations: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per identifier and group of the observation's taxon: identifications of other people's
    observations, and how many name exactly the observation's taxon.

    ``observations`` are loaded rows with their ``identifications``. Rows are counted per taxon before
    the groups are joined.
    """
    rows = observations.where(F.col("user_id").isNotNull() & (F.col("taxon_id") != 0))
    given = rows.select("user_id", "taxon_id", F.explode("identifications").alias("given"))
    others = given.where(F.col("given.identifier_id") != F.col("user_id"))
    per_taxon = others.groupBy(F.col("given.identifier_id").alias("identifier_id"), "taxon_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("given.taxon_id") == F.col("taxon_id")).alias("agreeing")
    )
    grouped = per_taxon.join(taxa.select("taxon_id", "iconic_taxon_name"), "taxon_id", "left")
    counts = grouped.groupBy("identifier_id", "iconic_taxon_name").agg(
        F.sum("n").alias("n_identifications"), F.sum("agreeing").alias("n_agreeing")
    )
    return counts.withColumn("agreement_pct", F.lit(100.0) * F.col("n_agreeing") / F.col("n_identifications"))


def observer_streaks(staged_observations: DataFrame) -> DataFrame:
    """Per observer: the longest run of consecutive calendar days with at least one observation,
    its first day, and the number of distinct observed days.

    Rows collapse to one per observer and day first, so the gaps-and-islands window per observer
    spans at most the days that observer was active, never their observations.
    """
    days = (
        staged_observations.where(F.col("user_id").isNotNull() & F.col("observed_at").isNotNull())
        .select("user_id", F.to_date("observed_at").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("day")
    # Consecutive days share day - row_number, which identifies each run.
    runs = days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("user_id", "_run").agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    best = per_run.groupBy("user_id").agg(
        F.max(F.struct(F.col("_len"), (-F.unix_date("_start")).alias("_neg_start"), F.col("_start"))).alias("_best"),
        F.sum("_len").cast("bigint").alias("active_days"),
    )
    return best.select(
        "user_id",
        F.col("_best._len").cast("bigint").alias("longest_streak_days"),
        F.col("_best._start").alias("streak_start"),
        "active_days",
    )
