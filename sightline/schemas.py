"""Schemas of the landed, loaded and modelled tables, and the value lists the models use."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed API page: the page counter and the documents' JSON texts.
PAGE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

# The document fields the ingest reads; everything else stays only in the raw text.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("observed_on", T.StringType()),
        T.StructField(
            "taxon",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("rank", T.StringType()),
                    T.StructField("iconic_taxon_id", T.LongType()),
                    T.StructField("iconic_taxon_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("login", T.StringType()),
                    T.StructField("icon_url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geojson", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])
        ),
    ]
)

RAW_OBSERVATION_COLUMNS = [
    "observation_id",
    "created_at",
    "taxon_id",
    "taxon_name",
    "observed_on",
    "latitude",
    "longitude",
    "user_id",
    "username",
    "raw_json",
]
RAW_TAXON_COLUMNS = ["taxon_id", "name", "rank", "iconic_taxon_id", "iconic_taxon_name"]
RAW_USER_COLUMNS = ["user_id", "login", "icon_url"]

# Landed CSV batches are read with every column as text, so ids written as "3.0" still load.
RAW_OBSERVATION_CSV = ", ".join(f"{c} string" for c in RAW_OBSERVATION_COLUMNS)
RAW_TAXON_CSV = ", ".join(f"{c} string" for c in RAW_TAXON_COLUMNS)
RAW_USER_CSV = ", ".join(f"{c} string" for c in RAW_USER_COLUMNS)

STG_OBSERVATION_COLUMNS = ["observation_id", "user_id", "taxon_id", "observed_at", "latitude", "longitude"]
STG_TAXON_COLUMNS = ["taxon_id", "taxon_name", "rank", "iconic_taxon_name"]
STG_USER_COLUMNS = ["user_id", "username"]

# The seven taxon-group flags of the feature mart: flag column and the exact iconic taxon name.
TAXON_FLAGS = [
    ("is_insecta", "Insecta"),
    ("is_aves", "Aves"),
    ("is_plants", "Plantae"),
    ("is_fungi", "Fungi"),
    ("is_mammals", "Mammalia"),
    ("is_reptiles", "Reptilia"),
    ("is_amphibians", "Amphibia"),
]

FEATURE_COLUMNS = (
    ["observation_id", "user_id", "taxon_id", "observed_at", "iconic_taxon_name"]
    + [flag for flag, _ in TAXON_FLAGS]
    + ["rolling_insecta_30", "rolling_aves_30"]
)
SLICE_COLUMNS = FEATURE_COLUMNS + ["latitude", "longitude"]

# Ranks the taxon dimension accepts: the seven Linnaean ranks.
ACCEPTED_RANKS = ["kingdom", "phylum", "class", "order", "family", "genus", "species"]

# Fetch limits per observer and run: 50 pages of 200 documents.
PAGE_SIZE = 200
MAX_PAGES = 50
FETCH_LIMIT = PAGE_SIZE * MAX_PAGES

# Rolling window of the feature mart: the row and the 30 rows before it.
ROLLING_PRECEDING = 30
