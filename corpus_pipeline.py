"""From raw documents to training sequences: filter, de-duplicate, mix and pack a corpus.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir),
where ``docs`` is what the step before returned, and all but the last return
documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, mixing, packing, quality, queries, simhash
from quarry.session import remove_stored, stored_path


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    return quality.keep_good_text(docs, queries.quality_model(spark, data_dir))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight and shuffle them."""
    return mixing.mix_sources(docs, mixing.source_rates(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, queries.default_tokenizer())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's result is stored for the next one and removed once that has
    stored its own; only what the last stage reads remains.
    """
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        path = stored_path(stage(spark, docs, data_dir))
        if before:
            remove_stored(spark, before)
        docs, before = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, data_dir)
