"""From raw documents to token ids: quality, near duplicates, personal data, mixture, encoding.

``run`` applies the stages in order to the table ``documents`` of a folder.  Each stage works on
what the one before it kept, written to shared storage in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comorbid.llm import bpe, mixing, near_duplicates, pii, quality
from comorbid.llm.common import read_table, stored
from comorbid.llm.jobs import domain_model

#: Token shares of the mixture.  Poor documents have left by then.
MIXTURE = {"good": 0.9, "toxic": 0.1}


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines of the others."""
    return quality.clean(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that domains reach their target shares; none is dropped."""
    return mixing.mix(docs, domain_model(spark, tables_dir, list(MIXTURE)), list(MIXTURE.values()), floor=1.0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), vocabulary)
    return encoded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", hide_personal_data),
    ("mixture", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
