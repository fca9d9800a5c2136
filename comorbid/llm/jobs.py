"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comorbid.llm import bpe, fingerprints, mixing, near_duplicates, pii, quality, repeats, sharding, token_files, urls
from comorbid.llm.common import read_table

SHARDS = 16
#: Follows each document in token files.
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt uniformly to shards whose row counts differ by one at most."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(documents, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether line-first cleaning keeps it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept", "lost")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document before and after half of it is replaced."""
    return fingerprints.edit_sensitivity(read_table(spark, tables_dir, "documents"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document's byte-level BPE ids, and of the bytes they decode to."""
    vocabulary = _tokenizer("byte_bpe_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary).select("doc_id", "ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document, read back from bit-packed token files."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_documents(files)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", fingerprints.as_hex(F.col("fp")).alias("fingerprint"), "component_id")


#: Token shares of the mixture.
MIXTURE = {"good": 0.80, "poor": 0.12, "toxic": 0.08}


def domain_model(spark: SparkSession, tables_dir: str, domains: list[str]) -> mixing.DomainModel:
    """Classifier of documents into ``domains``, fitted on the documents that ``labels`` covers."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))
    labelled = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(
        mixing.sample_labels(labels), "doc_id")
    return mixing.fit_domains(labelled, domains)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document appears in a mixture with the target shares."""
    documents = read_table(spark, tables_dir, "documents")
    return mixing.document_rates(documents, domain_model(spark, tables_dir, list(MIXTURE)), list(MIXTURE.values()))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document.

    The counts and ``base_sha256`` cover what the formats of the basic kinds find; ``spans`` also
    has keys and what context gives away.
    """
    found = pii.find_entities(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, (*pii.KINDS, pii.SECRET)))
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("rank"), s["first"].alias("first"), s["last"].alias("last"),
        s["kind"].alias("kind"), s["by_format"].alias("by_format"))))
    found = found.select("doc_id", ordered.alias("spans"))
    basic = F.filter("spans", lambda s: s["by_format"] & (s["rank"] <= len(pii.KINDS)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter(basic, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(basic), 256).alias("base_sha256"), listed("spans").alias("spans"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, those removed as repeated passages, and a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


#: Hosts and paths whose pages are wanted or not; the longest rule decides.
URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used, by rules and by what they say about similar URLs."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
