"""Landed API pages to documents, and documents to the three raw tables.

A page row holds one fetch page (``source_file``, ``username``, ``page``, ``fetched_at``) and its
``results``: the documents' JSON texts. Arrival order is ``fetched_at``, then ``source_file``, then
the position within ``results``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import instant, is_json_object
from sightline.schemas import DOCUMENT_SCHEMA

SCANNED_COLUMNS = ["source_file", "username", "page", "pos", "fetched_at", "raw_json"]


def arrival_order() -> list[Column]:
    return [F.col("fetched_at"), F.col("source_file"), F.col("pos")]


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``results``, malformed text included, with its 0-based position."""
    return pages.select(
        "source_file",
        "username",
        "page",
        F.posexplode("results").alias("pos", "raw_json"),
        "fetched_at",
    ).select(*SCANNED_COLUMNS)


def parse_documents(scanned: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed fields) and ``is_object``; fields that do not match their type
    parse as null without losing the rest of the document."""
    return scanned.withColumn("is_object", is_json_object("raw_json")).withColumn(
        "doc", F.from_json("raw_json", DOCUMENT_SCHEMA)
    )


def json_documents(scanned: DataFrame) -> DataFrame:
    """The scanned elements that are JSON objects, parsed."""
    return parse_documents(scanned).where("is_object")


def flatten_observations(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ten raw observation columns per document, and the columns to ``keep``; latitude is coordinate 1
    and longitude coordinate 0, each null when the list is missing or too short."""
    coords = F.col("doc.geojson.coordinates")
    return parsed.select(
        F.col("doc.id").alias("observation_id"),
        F.col("doc.created_at").alias("created_at"),
        F.col("doc.taxon.id").alias("taxon_id"),
        F.col("doc.taxon.name").alias("taxon_name"),
        F.col("doc.observed_on").alias("observed_on"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 0).alias("longitude"),
        F.col("doc.user.id").alias("user_id"),
        F.col("doc.user.login").alias("username"),
        F.col("raw_json"),
        *keep,
    )


def _last_whole(parsed: DataFrame, key: Column, fields: list[tuple[str, Column]]) -> DataFrame:
    """Per key, the fields of the last-arriving document, never mixed across documents."""
    order = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(arrival_order())])
    packed = F.struct(order.alias("_order"), *[c.alias(n) for n, c in fields])
    return (
        parsed.where(key.isNotNull() & (key != 0))
        .groupBy(key.alias("_key"))
        .agg(F.max(packed).alias("_last"))
        .select(*[F.col(f"_last.{n}").alias(n) for n, _ in fields])
    )


def extract_taxa(parsed: DataFrame) -> DataFrame:
    """One row per taxon id other than null or 0, from the last document carrying it."""
    return _last_whole(
        parsed,
        F.col("doc.taxon.id"),
        [
            ("taxon_id", F.col("doc.taxon.id")),
            ("name", F.col("doc.taxon.name")),
            ("rank", F.col("doc.taxon.rank")),
            ("iconic_taxon_id", F.col("doc.taxon.iconic_taxon_id")),
            ("iconic_taxon_name", F.col("doc.taxon.iconic_taxon_name")),
        ],
    )


def extract_users(parsed: DataFrame) -> DataFrame:
    """One row per user id other than null or 0, from the last document carrying it."""
    return _last_whole(
        parsed,
        F.col("doc.user.id"),
        [
            ("user_id", F.col("doc.user.id")),
            ("login", F.col("doc.user.login")),
            ("icon_url", F.col("doc.user.icon_url")),
        ],
    )


def rejection_reason() -> Column:
    """Why a parsed element cannot be ingested, or null: ``invalid_json`` (not a JSON object),
    ``missing_id`` (id absent, null or not an integer), ``missing_created_at`` (absent, null or
    not ISO-8601 with an offset); the first that applies."""
    return (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("doc.id").isNull(), F.lit("missing_id"))
        .when(instant(F.col("doc.created_at")).isNull(), F.lit("missing_created_at"))
    )


def validate_documents(scanned: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Elements that cannot be ingested, with the first failing reason (see ``rejection_reason``)."""
    parsed = parsed if parsed is not None else parse_documents(scanned)
    return (
        parsed.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("source_file", "page", "pos", "reason", F.col("raw_json").alias("raw_text"))
    )
