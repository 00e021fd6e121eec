"""Declarative data checks. Each check returns its failing rows (none means pass); the report
runs a list of checks and counts failures per check without raising."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.schemas import ACCEPTED_RANKS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = ACCEPTED_RANKS) -> DataFrame:
    """Non-null values of ``column`` outside ``values`` (exact comparison), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where("_parent_key IS NOT NULL").distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where ``predicate`` is false; an unknown (null) result passes."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


@dataclass(frozen=True)
class Check:
    table_name: str
    check_name: str
    column_name: str
    parent: tuple[str, str] | None = None  # (table, column) for relationships
    values: tuple[str, ...] | None = None  # accepted values
    predicate: str | None = None  # expression_is_true


def row_condition(check: Check):
    """The per-row failure condition of a check that needs no grouping or join, else None."""
    col = F.col(check.column_name)
    if check.check_name == "not_null":
        return col.isNull()
    if check.check_name == "accepted_values":
        return col.isNotNull() & ~col.isin(list(check.values or ()))
    if check.check_name == "expression_is_true":
        return ~F.coalesce(F.expr(check.predicate), F.lit(True))
    return None


def _labelled(check: Check, failures) -> DataFrame:
    return failures.select(
        F.lit(check.table_name).alias("table_name"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.column_name).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: its failure count and whether it passed. Never raises on failures.

    Row-level checks (not null, accepted values, expressions) of one table share a single
    aggregation pass; uniqueness groups by its column and relationships anti-join to the parent.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if row_condition(check) is not None:
            by_table.setdefault(check.table_name, []).append(check)
        elif check.check_name == "unique":
            n = check_unique(tables[check.table_name], check.column_name).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(_labelled(check, n))
        elif check.check_name == "relationships":
            ptable, pcol = check.parent
            orphans = check_relationships(tables[check.table_name], check.column_name, tables[ptable], pcol)
            parts.append(_labelled(check, orphans.agg(F.count(F.lit(1)).alias("failures"))))
        else:
            raise ValueError(f"unknown check {check.check_name}")
    for table, row_checks in by_table.items():
        counts = tables[table].agg(*[F.count_if(row_condition(c)).alias(f"_f{i}") for i, c in enumerate(row_checks)])
        rows = [
            counts.select(
                F.lit(c.table_name).alias("table_name"),
                F.lit(c.check_name).alias("check_name"),
                F.lit(c.column_name).alias("column_name"),
                F.col(f"_f{i}").cast("bigint").alias("failures"),
            )
            for i, c in enumerate(row_checks)
        ]
        parts.extend(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def _id_checks(table: str, column: str) -> list[Check]:
    return [Check(table, "not_null", column), Check(table, "unique", column)]


# The project's declared checks, with column names corrected to the columns the models produce.
DECLARED_CHECKS: list[Check] = [
    *_id_checks("observations", "observation_id"),
    *_id_checks("taxa", "taxon_id"),
    *_id_checks("users", "user_id"),
    *_id_checks("stg_observations", "observation_id"),
    Check("stg_observations", "not_null", "user_id"),
    Check("stg_observations", "relationships", "user_id", parent=("stg_users", "user_id")),
    Check("stg_observations", "not_null", "taxon_id"),
    Check("stg_observations", "relationships", "taxon_id", parent=("stg_taxa", "taxon_id")),
    *_id_checks("stg_taxa", "taxon_id"),
    *_id_checks("stg_users", "user_id"),
    *_id_checks("dim_taxa", "taxon_id"),
    Check("dim_taxa", "not_null", "taxon_name"),
    Check("dim_taxa", "accepted_values", "rank", values=tuple(ACCEPTED_RANKS)),
    *_id_checks("dim_users", "user_id"),
    *_id_checks("fct_observations", "observation_id"),
    Check("fct_observations", "relationships", "user_id", parent=("dim_users", "user_id")),
    Check("fct_observations", "relationships", "taxon_id", parent=("dim_taxa", "taxon_id")),
    Check("fct_observations", "not_null", "observed_at"),
    Check("fct_observation_features", "not_null", "rolling_insecta_30"),
    Check("fct_observation_features", "expression_is_true", "rolling_insecta_30", predicate="rolling_insecta_30 >= 0"),
    Check("fct_observation_features", "not_null", "rolling_aves_30"),
    Check("fct_observation_features", "expression_is_true", "rolling_aves_30", predicate="rolling_aves_30 >= 0"),
]
