"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written. Documents that no language explains go, one document
of each group of near copies stays, secrets are masked, sources are mixed to their weights, and the
mix is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sightline.llm.jaccard_join import drop_similar
from sightline.llm.language import drop_rejected, fit
from sightline.llm.mixing import mix_sources
from sightline.llm.packing import pack_documents
from sightline.llm.secrets import redact_secrets
from sightline.session import materialize
from sightline.sources.tables import scan_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_rejected(docs, fit(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_similar(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
    ("pack", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents in the folder ``sf_dir``, with their token ids; ``token_sequences``
    joins them to whole sequences."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
