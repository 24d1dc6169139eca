"""Bring a saved index up to date without analyzing its unchanged passages again.

An update writes a small build beside the full one: postings, lengths and
texts of new and replaced passages, and the ids of passages that no longer
count.  Readers merge the two.  The lexicon, which every search reads
whole, is brought up to date by adding and subtracting counts.  Further
updates extend the small build, so an index never has more than two parts;
once the small part is no longer small, both are written into one full build,
again without analyzing any text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits
from quarry.functions.joins import broadcast_if_small
from quarry.operators.index import (TEXT_MAX_LEN, Index, analyzed_passages, bucket_count, collection_stats, doc_stats_from,
                                    docstore_from, index_settings, lexicon_from, new_build_dir, postings_from, read_index,
                                    write_bucketed, write_stats)
from quarry.session import remove_stored, stored_path

# An index is written anew when more than this share of its passages came or went since the full build.
COMPACT_ABOVE = 0.3

_MERGED = ("postings", "doc_stats", "docstore")


def base_of(spark: SparkSession, index: Index) -> str | None:
    """The full build that an updated index stands on; None if ``index`` is a full build itself."""
    return spark.read.parquet(f"{index.path}/stats").first()["base"]


def changed_lexicon(lexicon: DataFrame, gone: DataFrame, come: DataFrame) -> DataFrame:
    """``lexicon`` after the postings ``gone`` left and the postings ``come`` were added; terms of no passage have no row."""
    less = lexicon_from(gone).select("term", (-F.col("df")).alias("df"), (-F.col("cf")).alias("cf"))
    return (lexicon.select("term", "df", "cf").unionByName(less).unionByName(lexicon_from(come))
            .groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")).where(F.col("df") > 0))


def update_index(spark: SparkSession, index: Index, passages: DataFrame, withdrawn: DataFrame, index_root: str,
                 text_max_len: int = TEXT_MAX_LEN, source: str = "", compact_above: float = COMPACT_ABOVE,
                 limits: Limits = DEFAULT_LIMITS) -> Index:
    """The saved index after ``passages (docno, text)`` were added or replaced and ``withdrawn (docno)`` removed.

    Only ``passages`` are analyzed.  A passage that is in both tables stays,
    with its new text; withdrawn ids that the index doesn't hold are ignored, and
    applying the same changes again changes nothing.  The result is saved in a new build under
    ``index_root`` with the settings of a full build of ``source``, so
    ``build_or_load`` finds it; ``index`` itself stays as it was.
    """
    settings = index_settings(index.analyzer, text_max_len, source)
    build_dir = new_build_dir(index_root, settings)
    base = base_of(spark, index)
    fresh_path = stored_path(analyzed_passages(passages, index.analyzer))
    fresh = spark.read.parquet(fresh_path)
    changed_path = stored_path(fresh.select("docno").unionByName(withdrawn.select("docno")).distinct())
    changed = spark.read.parquet(changed_path)
    small = broadcast_if_small(changed, limits)

    fresh_tables = {"postings": postings_from(fresh, index.analyzer, limits), "doc_stats": doc_stats_from(fresh),
                    "docstore": docstore_from(fresh, text_max_len)}
    for name in _MERGED:
        new = fresh_tables[name]
        if base is not None:  # what earlier updates brought and this one doesn't touch
            new = new.unionByName(spark.read.parquet(f"{index.path}/{name}").join(small, "docno", "left_anti"))
        new.write.parquet(f"{build_dir}/{name}")
    removed = changed if base is None else changed.unionByName(spark.read.parquet(f"{index.path}/removed")).distinct()
    removed.write.parquet(f"{build_dir}/removed")

    gone = index.postings.join(small, "docno", "left_semi")
    come = spark.read.parquet(f"{build_dir}/postings").join(small, "docno", "left_semi")
    changed_lexicon(index.lexicon, gone, come).write.parquet(f"{build_dir}/lexicon")
    kept = index.doc_stats.join(small, "docno", "left_anti")
    stats = collection_stats(kept.unionByName(doc_stats_from(fresh)), spark.read.parquet(f"{build_dir}/lexicon"))
    write_stats(stats, build_dir, settings, None, base or index.path)
    for path in (fresh_path, changed_path):
        remove_stored(spark, path)

    updated = read_index(spark, build_dir, index.analyzer)
    moved = spark.read.parquet(f"{build_dir}/removed").count() + spark.read.parquet(f"{build_dir}/doc_stats").count()
    if moved > compact_above * max(1, updated.scalars()[0]):
        return compact_index(spark, updated, index_root, text_max_len, source)
    return updated


def compact_index(spark: SparkSession, index: Index, index_root: str, text_max_len: int = TEXT_MAX_LEN,
                  source: str = "") -> Index:
    """Write an updated index as one full build, from its tables alone."""
    settings = index_settings(index.analyzer, text_max_len, source)
    build_dir = new_build_dir(index_root, settings)
    n_buckets = bucket_count(spark, index.doc_stats)
    for name in ("docstore", "postings"):
        write_bucketed(getattr(index, name).repartition(n_buckets, "docno"), build_dir, name, n_buckets)
    index.doc_stats.write.parquet(f"{build_dir}/doc_stats")
    index.lexicon.sortWithinPartitions("term").write.parquet(f"{build_dir}/lexicon")
    write_stats(index.stats, build_dir, settings, n_buckets)
    return read_index(spark, build_dir, index.analyzer)
