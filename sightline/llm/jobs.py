"""The corpus operators as jobs: functions of the session and the folder that holds the tables."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import collocations, jaccard_join, language, mixing, neighbours, packing, pseudonyms, quality, ranked_search, secrets, simhash, warc
from sightline.session import new_run_dir
from sightline.sources.tables import scan_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, from models that never saw the held-out third."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out")
    model = language.fit(docs.where(~held_out))
    return language.identify_languages(docs, model, [F.col("doc_id"), held_out])


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    return jaccard_join.jaccard_classes(docs).select("doc_id", "class_id", "links", "copies")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets as spans, with counts and a digest of the fixed patterns' spans."""
    return secrets.span_digest(scan_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mixed_sizes(scan_table(spark, root, "documents").select("doc_id", "source", "text"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens. ``tokenizers`` is the
    folder of tokenizer files, from the environment variable TOKENIZER_DIR unless given."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(scan_table(spark, root, "documents").select("doc_id", "text"), path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return neighbours.nearest_neighbours(scan_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from heuristic labellers alone."""
    return quality.score_quality(scan_table(spark, root, "documents"))


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, reads the archives back, and lists each page's record."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(scan_table(spark, root, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, keep_blocks=False))
    page = lambda field: F.regexp_extract(F.col(f"response.{field}"), r"^<urn:page:(-?\d+):", 1).try_cast("long")
    digest = F.substring_index("response.payload_digest", ":", -1).alias("payload_digest")
    return captures.select(page("record_id").alias("page_id"), "response.payload_bytes", digest, F.col("response.type").alias("record_type"), page("refers_to").alias("refers_to"))


def pseudonymous_documents(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Every document with its personal data replaced. ``secret`` keys the replacements; it comes from
    the environment variable PSEUDONYM_KEY unless given, and is otherwise new in every run."""
    secret = secret or os.environ.get("PSEUDONYM_KEY") or token_hex()
    return pseudonyms.pseudonymise(scan_table(spark, root, "documents").select("doc_id", "text"), secret)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases of two to four words that belong together most."""
    return collocations.collocations(scan_table(spark, root, "documents"))


def simhash_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and the smallest document that it is linked to."""
    return simhash.simhash_components(scan_table(spark, root, "documents"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return ranked_search.ranked_search(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))
