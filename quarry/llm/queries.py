"""The operators applied to a folder of tables, each as one query of (spark, data_dir).

``data_dir`` holds ``documents (doc_id, text, lang, source, n_chars)``,
``labels (doc_id, quality, toxic)`` and ``pages (page_id, url, html)`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (compression, exact_dedup, main_text, mixing, packing, personal_data, quality, sharding, simhash, syncmers,
                        urls)
from quarry.llm.text import filled

SHARDS = 16


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


URL_RULES = [
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 equally large shards, in uniformly random order.

    Documents are compared by size and checksum here, so only those travel with the id.
    """
    text = filled(F.col("text"))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with small sources lifted and large ones thinned, in random order."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it."""
    return syncmers.compare_with_edits(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, tokens given by checksum."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of the common kinds."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    common = ("email", "ip", "card", "phone")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count_of(kind) for kind in common],
                        F.sha2(personal_data.listed(F.filter("spans", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def judged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the rules on words, repeats and compression."""
    return compression.judge_texts(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def _held_out() -> Column:
    """A fixed quarter of the documents whose labels no model may learn."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> quality.AdditiveModel:
    """The quality classifier, learned from the labels that aren't held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    return quality.fit_quality(_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    score = quality.quality_score(F.col("text"), quality_model(spark, data_dir))
    return (_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int")))
