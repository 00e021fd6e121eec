"""Removing an observer's data: their own records, and their opinions on other people's.

All conditions are column expressions over the document text. Only documents that mention a chosen id
are parsed, and only those that lose an identification are written anew; all other text stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def owner(document: Column) -> Column:
    """The id of the document's user; null if it is missing or can't be read."""
    return F.get_json_object(document, "$.user.id").try_cast("bigint")


def chosen(user_id: Column, user_ids: Sequence[int]) -> Column:
    return F.coalesce(user_id.isin(list(user_ids)), F.lit(False))


def _identified_by(entry: Column, user_ids: Sequence[int]) -> Column:
    return chosen(F.try_variant_get(entry, "$.user.id", "bigint"), user_ids)


def _identifications(document: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(document), "$.identifications", "array<variant>")


def has_identification(document: Column, user_ids: Sequence[int]) -> Column:
    """Whether one of ``user_ids`` has identified the document's observation."""
    mentioned = document.rlike(rf"(?<![0-9])({'|'.join(str(int(u)) for u in user_ids)})(?![0-9])")
    found = F.exists(_identifications(document), lambda entry: _identified_by(entry, user_ids))
    return F.when(mentioned, F.coalesce(found, F.lit(False))).otherwise(False)


def without_identifications(document: Column, user_ids: Sequence[int]) -> Column:
    """The document without identifications by ``user_ids``. All other fields keep their values, though not
    their order; a document that has none of these identifications keeps its text."""
    left = F.filter(_identifications(document), lambda entry: ~_identified_by(entry, user_ids))
    fields = F.try_parse_json(document).cast("map<string,variant>")
    edited = F.transform_values(fields, lambda name, value: F.when(name == "identifications", F.to_variant_object(left)).otherwise(value))
    return F.when(has_identification(document, user_ids), F.to_json(edited, {"ignoreNullFields": "false"})).otherwise(document)


def names_of(observations: DataFrame, observers: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """``username``: every name that the observers have ever had."""
    theirs = chosen(F.col("user_id"), user_ids)
    names = observers.where(theirs).select(F.col("login").alias("username")).union(observations.where(theirs).select("username"))
    return names.where("username is not null").distinct()


def erase_observations(observations: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Landed observations without those of ``user_ids`` and without their identifications."""
    theirs = chosen(F.col("user_id"), user_ids) | chosen(owner(F.col("raw_json")), user_ids)
    return observations.where(~theirs).withColumn("raw_json", without_identifications(F.col("raw_json"), user_ids))


def left_on_pages(pages: DataFrame, names: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Pages with the documents of other people only, not yet edited. On pages fetched for one of ``names``,
    documents without a readable user are taken for theirs. Such a page goes if nothing is left on it."""
    marked = pages.join(names.withColumn("named", F.lit(True)), "username", "left")
    named = F.coalesce("named", F.lit(False))
    theirs = lambda document: chosen(owner(document), user_ids) | (named & owner(document).isNull())
    left = marked.withColumn("results", F.filter("results", lambda document: ~theirs(document)))
    return left.where(~named | (F.size("results") > 0)).select(pages.columns)


def edit_pages(pages: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Pages whose documents have lost the identifications by ``user_ids``."""
    return pages.withColumn("results", F.transform("results", lambda document: without_identifications(document, user_ids)))
