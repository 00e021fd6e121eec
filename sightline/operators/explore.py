"""Explorer operators: the observer slice and the figures computed from it.

Every aggregate takes ``by``: with ``by=()`` it answers for one slice, and with ``by=["user_id"]``
for every observer at once in the same single aggregation, so nothing is looped over users.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import anchor_date, month_day, percent_label
from sightline.schemas import SLICE_COLUMNS

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)
DEFAULT_TAXON = "Aves"
# Cells per slice row in the completeness figure: the 16 slice columns and ``month_day``.
COMPLETENESS_COLUMNS = SLICE_COLUMNS + ["month_day"]


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _midnight(d: dt.date | str) -> Column:
    day = _as_date(d)
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def filter_user(df: DataFrame, usernames: Sequence[str] | None) -> DataFrame:
    """Rows whose ``username`` equals one of ``usernames`` exactly; ``None`` keeps everyone."""
    if usernames is None:
        return df
    return df.where(F.col("username").isin(list(usernames)))


def filter_observed_between(df: DataFrame, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Rows with ``start 00:00 <= observed_at <= end 00:00``: later times on the end day fall out."""
    return df.where(F.col("observed_at").between(_midnight(start), _midnight(end)))


def refine_date_range(df: DataFrame, a: dt.date | str | None = None, b: dt.date | str | None = None) -> DataFrame:
    """Keep rows whose observed date is within ``[a, b]``, the whole end day included; a no-op
    unless both ends are given."""
    if a is None or b is None:
        return df
    return df.where(_in_range(a, b))


def _in_range(a: dt.date | str | None, b: dt.date | str | None) -> Column:
    if a is None or b is None:
        return F.lit(True)
    return F.to_date("observed_at").between(F.lit(_as_date(a)), F.lit(_as_date(b)))


def attach_coordinates(features: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner join of feature rows to facts on observation and observer id, adding coordinates.
    A null ``user_id`` never matches."""
    coords = facts.select("observation_id", "user_id", "latitude", "longitude")
    return features.join(coords, ["observation_id", "user_id"], "inner").select(*SLICE_COLUMNS)


def users_named(users_dim: DataFrame, usernames: Sequence[str]) -> DataFrame:
    """The user dimension rows with one of ``usernames``; small, since it is bounded by the list."""
    return users_dim.where(F.col("username").isin(list(usernames))).select("user_id", "username")


def restrict_to_user(df: DataFrame, users_dim: DataFrame, usernames: Sequence[str] | None) -> DataFrame:
    """Keep feature rows once per user-dimension row of the same ``user_id`` whose username is
    chosen; ``None`` keeps rows whose user has any dimension row."""
    if usernames is None:
        ids = users_dim.select("user_id").where(F.col("user_id").isNotNull())
        return df.join(ids, "user_id", "left_semi").select(*df.columns)
    chosen = users_named(users_dim, usernames).select("user_id")
    return df.join(chosen, "user_id", "inner").select(*df.columns)


def order_newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("observed_at").desc(), F.col("observation_id").desc())


def explorer_slice(
    features: DataFrame,
    facts: DataFrame | None,
    users_dim: DataFrame,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    usernames: Sequence[str] | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Feature rows with coordinates for the chosen observers (``None``: all) in a date range.

    ``facts=None`` means ``features`` already carries the fact table's coordinates for the same
    staged rows, so only rows without an observer are dropped instead of re-joining.
    """
    rows = filter_observed_between(features, start, end)
    if facts is None:
        rows = rows.where(F.col("user_id").isNotNull()).select(*SLICE_COLUMNS)
    else:
        rows = attach_coordinates(rows, facts)
    rows = restrict_to_user(rows, users_dim, usernames)
    return order_newest_first(rows) if ordered else rows


def _null_cells(columns: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def explorer_kpis(
    slice_df: DataFrame,
    taxon: str = DEFAULT_TAXON,
    date_range: tuple[dt.date | str, dt.date | str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Observed range (before refinement), distinct observations, rows of ``taxon`` and
    completeness (after refinement), in one aggregation per group."""
    a, b = date_range if date_range else (None, None)
    keep = _in_range(a, b)
    rows = slice_df.withColumn("month_day", month_day("observed_at"))
    rows = rows.withColumn("_keep", keep).withColumn("_nulls", _null_cells(COMPLETENESS_COLUMNS))
    n_cols = len(COMPLETENESS_COLUMNS)
    kept = F.count_if(F.col("_keep"))
    out = rows.groupBy(*by).agg(
        F.to_date(F.min("observed_at")).alias("min_date"),
        F.to_date(F.max("observed_at")).alias("max_date"),
        F.count_distinct(F.when(F.col("_keep"), F.col("observation_id"))).cast("bigint").alias("total_observations"),
        F.count_if(F.col("_keep") & (F.col("iconic_taxon_name") == F.lit(taxon))).cast("bigint").alias("taxon_observations"),
        F.sum(F.when(F.col("_keep"), F.col("_nulls"))).alias("_null_cells"),
        kept.alias("_rows"),
    )
    completeness = F.when(
        F.col("_rows") > 0,
        (F.lit(1.0) - F.col("_null_cells") / (F.col("_rows") * F.lit(n_cols))) * F.lit(100.0),
    ).cast("double")
    return out.select(
        *by, "min_date", "max_date", "total_observations", "taxon_observations",
        completeness.alias("completeness_pct"),
    )


def observed_range(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Date of the least and greatest ``observed_at``; taken before any refinement."""
    return slice_df.groupBy(*by).agg(
        F.to_date(F.min("observed_at")).alias("min_date"),
        F.to_date(F.max("observed_at")).alias("max_date"),
    )


def total_observations(refined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact count of distinct non-null observation ids."""
    return refined.groupBy(*by).agg(
        F.count_distinct("observation_id").cast("bigint").alias("total_observations")
    )


def taxon_count(refined: DataFrame, taxon: str = DEFAULT_TAXON, by: Sequence[str] = ()) -> DataFrame:
    """Rows (not ids) whose iconic taxon equals ``taxon`` exactly."""
    return refined.groupBy(*by).agg(
        F.count_if(F.col("iconic_taxon_name") == F.lit(taxon)).cast("bigint").alias("taxon_observations")
    )


def completeness(refined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """100 x (1 - null cells / all cells) over the slice columns plus ``month_day``; null if empty."""
    rows = refined.withColumn("month_day", month_day("observed_at"))
    n_cols = len(COMPLETENESS_COLUMNS)
    agg = rows.groupBy(*by).agg(
        F.sum(_null_cells(COMPLETENESS_COLUMNS)).alias("_null_cells"), F.count(F.lit(1)).alias("_rows")
    )
    pct = F.when(
        F.col("_rows") > 0,
        (F.lit(1.0) - F.col("_null_cells") / (F.col("_rows") * F.lit(n_cols))) * F.lit(100.0),
    ).cast("double")
    return agg.select(*by, pct.alias("completeness_pct"))


def seasonal_average(refined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean rolling bird and insect counts per month-day across years, each row weighing once,
    with the month-day placed in the leap year 2000."""
    out = (
        refined.where(F.col("observed_at").isNotNull())
        .withColumn("month_day", month_day("observed_at"))
        .groupBy(*by, "month_day")
        .agg(
            F.avg("rolling_aves_30").alias("avg_rolling_aves_30"),
            F.avg("rolling_insecta_30").alias("avg_rolling_insecta_30"),
        )
        .withColumn("date", anchor_date("month_day"))
    )
    return out.orderBy(*by, "month_day") if not by else out


def taxon_share(refined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Percentage of rows per non-null iconic taxon; null names count in neither part."""
    counts = (
        refined.where(F.col("iconic_taxon_name").isNotNull())
        .groupBy(*by, F.col("iconic_taxon_name").alias("taxon"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = F.sum("_n").over(Window.partitionBy(*by)) if by else F.sum("_n").over(Window.partitionBy())
    out = counts.select(*by, "taxon", (F.col("_n") / total * F.lit(100.0)).alias("percentage"))
    return out.orderBy(F.col("percentage").desc(), F.col("taxon").asc()) if not by else out


def selected_taxon_share(shares: DataFrame, taxon: str = DEFAULT_TAXON) -> DataFrame:
    """The chosen taxon's share with its chart label (two decimals and %); no row if absent."""
    return shares.where(F.col("taxon") == F.lit(taxon)).select(
        "taxon", "percentage", percent_label("percentage").alias("label")
    )


def list_usernames(users_dim: DataFrame) -> DataFrame:
    """Distinct usernames in binary order, a null username last."""
    return users_dim.select("username").distinct().orderBy(F.col("username").asc_nulls_last())

