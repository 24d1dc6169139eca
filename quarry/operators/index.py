"""The inverted index as five ordinary tables.

* ``postings``  (term, docno, tf, dl): document-partitioned - bucketed by
  docno and sorted by term within each bucket.  Every (query, passage)
  score is complete inside one bucket, so retrieval aggregates without a
  shuffle and only each bucket's best k per query crosses the network;
  the term order lets a scan for a few query terms skip row groups by
  their min/max statistics.  ``dl`` is carried along so scoring needs no
  document join.
* ``lexicon``   (term, df, cf)
* ``doc_stats`` (docno, dl), including passages with no kept term
* ``docstore``  (docno, text) with text cut to ``text_max_len`` characters,
  bucketed by docno like the postings, so a handful of docnos reads only
  their buckets
* ``stats``     one row: n_docs, n_tokens, n_terms, n_postings, avg_dl, plus
  the analysis settings the index was built with.

A saved index lives in its own build folder under the index root.  It
counts as complete only when all five tables were committed (``_SUCCESS``)
and its settings equal the requested ones; anything else is ignored and a
new build folder is written, so a reader never mixes an old partial index
with new tables, and nothing is deleted.

An updated index (see ``quarry.operators.index_update``) names an older build
as its ``base``.  Its postings, doc_stats and docstore hold only new and
replaced passages, ``removed`` lists the passages of the base that no longer
count, and both are merged when the index is read.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Analyzer, Limits
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small
from quarry.functions.text import kept_tokens
from quarry.operators.analysis import stem_map, unique_passages
from quarry.session import list_dirs, materialize, path_exists, remove_stored, work_root

TABLES = ("postings", "lexicon", "doc_stats", "docstore", "stats")
TEXT_MAX_LEN = 2048
# Version of the on-disk layout; part of the settings, so older layouts are rebuilt.
LAYOUT = "postings-and-docstore-bucketed-by-docno-v3"
# Passages per postings bucket (about 2-5 M postings, which one task counts in memory), and the most buckets an index gets.
PASSAGES_PER_BUCKET = 50_000
MAX_BUCKETS = 100_000
# A docno with more copies than this is de-duplicated before the passages are bucketed.
HOT_COPIES = 10_000
# Row groups of the term-sorted postings stay small, so a term filter skips most of a bucket.
POSTINGS_ROW_GROUP_BYTES = 32 * 1024 * 1024


@dataclass
class Index:
    """The five index tables plus the analyzer that produced them.

    ``buckets`` is the number of docno buckets of a saved index's postings
    (None for an index computed on the fly or merged from two builds).
    """

    postings: DataFrame
    lexicon: DataFrame
    doc_stats: DataFrame
    docstore: DataFrame
    stats: DataFrame
    analyzer: Analyzer
    path: str | None = None
    _scalars: tuple | None = None
    buckets: int | None = None

    def scalars(self) -> tuple[int, float]:
        """(N, avg_dl) from the one-row stats table, read once."""
        if self._scalars is None:
            row = self.stats.select("n_docs", "avg_dl").first()
            self._scalars = (int(row["n_docs"]), float(row["avg_dl"] or 0.0))
        return self._scalars


def analyzed_passages(passages: DataFrame, analyzer: Analyzer) -> DataFrame:
    """(docno, text, tokens): unique passages with their kept, unstemmed tokens."""
    return unique_passages(passages).select("docno", "text", kept_tokens("text", analyzer).alias("tokens"))


def postings_from(analyzed: DataFrame, analyzer: Analyzer, limits: Limits = DEFAULT_LIMITS,
                  n_buckets: int | None = None) -> DataFrame:
    """(term, docno, tf, dl) from analyzed passages.

    The input is already clustered by docno (one row per passage), so the
    per-passage term counts aggregate without another shuffle.  With a
    stemmer, raw terms are counted first, mapped through the distinct
    vocabulary's stem map and re-summed per (stem, docno).  ``n_buckets``
    brings the counts back to their docno bucket after that join, which a
    large vocabulary turns into a shuffle by term.
    """
    toks = analyzed.select("docno", F.size("tokens").alias("dl"), F.explode("tokens").alias("term"))
    counts = toks.groupBy("docno", "term", "dl").agg(F.count(F.lit(1)).alias("tf"))
    if analyzer.stemmer is not None:
        smap = materialize(stem_map(counts))
        hinted = broadcast_if_small(smap, limits)
        counts = counts.join(hinted, "term")
        if n_buckets is not None and hinted is smap:
            counts = counts.repartition(n_buckets, "docno")
        counts = (counts.groupBy("docno", F.col("stem").alias("term"), "dl")
                  .agg(F.sum("tf").alias("tf")))
    return counts.select("term", "docno", F.col("tf").cast("int").alias("tf"), F.col("dl").cast("int").alias("dl"))


def lexicon_from(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))


def doc_stats_from(analyzed: DataFrame) -> DataFrame:
    return analyzed.select("docno", F.size("tokens").cast("int").alias("dl"))


def docstore_from(passages_unique: DataFrame, text_max_len: int = TEXT_MAX_LEN) -> DataFrame:
    """(docno, text) with text cut to its first ``text_max_len`` code points; null stays null."""
    return passages_unique.select("docno", F.substring("text", 1, text_max_len).alias("text"))


def collection_stats(doc_stats: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row: passages, tokens, terms and postings, and the mean passage length.

    The two one-row aggregates are stacked and summed, not joined.
    """
    zero = F.lit(0).cast("long")
    d = doc_stats.select(F.lit(1).cast("long").alias("n_docs"), F.col("dl").cast("long").alias("n_tokens"),
                         zero.alias("n_terms"), zero.alias("n_postings"))
    t = lexicon.select(zero.alias("n_docs"), zero.alias("n_tokens"),
                       F.lit(1).cast("long").alias("n_terms"), F.col("df").cast("long").alias("n_postings"))
    agg = d.unionByName(t).agg(*[F.coalesce(F.sum(c), zero).alias(c)
                                 for c in ("n_docs", "n_tokens", "n_terms", "n_postings")])
    return agg.withColumn("avg_dl", F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs")))


def index_in_memory(passages: DataFrame, analyzer: Analyzer = Analyzer(),
                    text_max_len: int = TEXT_MAX_LEN, limits: Limits = DEFAULT_LIMITS) -> Index:
    """A lazily evaluated index over ``passages`` (nothing is written).

    Fine for one-off analysis; for repeated retrieval use ``build_or_load``.
    """
    analyzed = analyzed_passages(passages, analyzer)
    postings = postings_from(analyzed, analyzer, limits)
    lexicon = lexicon_from(postings)
    doc_stats = doc_stats_from(analyzed)
    docstore = docstore_from(unique_passages(passages), text_max_len)
    stats = collection_stats(doc_stats, lexicon)
    return Index(postings, lexicon, doc_stats, docstore, stats, analyzer)


def index_settings(analyzer: Analyzer, text_max_len: int, source: str = "") -> dict:
    return {"analyzer": analyzer.settings(), "text_max_len": text_max_len, "source": source, "layout": LAYOUT}


def _settings_json(settings: dict) -> str:
    return json.dumps(settings, sort_keys=True)


def bucket_count(spark: SparkSession, passages: DataFrame, passages_per_bucket: int = PASSAGES_PER_BUCKET,
                 max_buckets: int = MAX_BUCKETS) -> int:
    """Postings buckets for a corpus: one per ``passages_per_bucket`` passages, at least one per core.

    The passage count of a Parquet corpus comes from file footers, so this
    does not read the text.
    """
    n = passages.count()
    wanted = -(-n // passages_per_bucket)
    return int(max(1, min(max_buckets, max(wanted, spark.sparkContext.defaultParallelism))))


def most_copies(passages: DataFrame) -> int:
    """The largest number of rows sharing one docno; reads only the docno column."""
    row = passages.groupBy("docno").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("m")).first()
    return int(row["m"] or 0)


def register_bucketed(spark: SparkSession, folder: str, columns: str, sort: str, n_buckets: int) -> str:
    """Register a table bucketed by docno that was saved in ``folder`` in the session catalog; returns its name.

    The bucketing spec tells the planner how the files are partitioned, which
    lets scoring skip its shuffle and lets docno filters read only the
    matching buckets.  The catalog holds only metadata; the files stay in
    the index folder.
    """
    build_dir, table = folder.rstrip("/").rsplit("/", 1)
    name = bucketed_table_name(build_dir, table.split("-")[0])
    location = folder.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (docno) SORTED BY ({sort}) INTO {n_buckets} BUCKETS LOCATION '{location}'")
    return name


def bucketed_table_name(build_dir: str, table: str) -> str:
    return f"quarry_{table}_{hashlib.sha256(build_dir.encode('utf-8')).hexdigest()[:16]}"


def write_bucketed(df: DataFrame, build_dir: str, table: str, n_buckets: int) -> None:
    """Write the postings or the docstore of a build; ``df`` has ``n_buckets`` partitions by docno."""
    writer = df.write.format("parquet").bucketBy(n_buckets, "docno").option("path", f"{build_dir}/{table}")
    if table == "postings":
        writer = writer.sortBy("term", "docno").option("parquet.block.size", POSTINGS_ROW_GROUP_BYTES)
    else:
        writer = writer.sortBy("docno")
    writer.saveAsTable(bucketed_table_name(build_dir, table))


def write_index(spark: SparkSession, passages: DataFrame, build_dir: str, analyzer: Analyzer,
                text_max_len: int = TEXT_MAX_LEN, source: str = "",
                limits: Limits = DEFAULT_LIMITS, n_buckets: int | None = None) -> str:
    """Build all five tables into the new folder ``build_dir``; ``stats`` is written last.

    Passages are hash-partitioned by docno into as many partitions as
    postings buckets and de-duplicated in the same shuffle.  When one docno
    has very many copies they are first collapsed map-side, so no task
    receives them all.  The tokenized passages are stored once in the shared
    work folder, bucketed by docno, and removed after the build.  All tables
    are derived from that copy without another shuffle, so every write task
    produces exactly one bucket, and a lost executor costs only its tasks.
    """
    if path_exists(spark, build_dir):
        raise FileExistsError(f"{build_dir} already exists; an index build needs a new folder")
    n_buckets = n_buckets or bucket_count(spark, passages)
    docs = passages.select("docno", "text")
    if most_copies(passages) <= HOT_COPIES:
        # one shuffle of the text: bucketing and de-duplication share it
        docs = docs.repartition(n_buckets, "docno").dropDuplicates(["docno"])
    else:
        # a passage with very many copies: they collapse map-side first, so no
        # task receives them all, and the unique passages are then bucketed
        docs = docs.dropDuplicates(["docno"]).repartition(n_buckets, "docno")
    stored = f"{work_root(spark)}/stored/{uuid.uuid4().hex}"
    stored_table = bucketed_table_name(stored, "analyzed")
    (docs.select("docno", F.substring("text", 1, text_max_len).alias("text"), kept_tokens("text", analyzer).alias("tokens"))
     .write.format("parquet").bucketBy(n_buckets, "docno").sortBy("docno").option("path", stored).saveAsTable(stored_table))
    analyzed = spark.table(stored_table)
    try:
        # Docnos are unique by now: grouping by the bucket column only keeps the scan bucketed.
        write_bucketed(analyzed.select("docno", "text").dropDuplicates(["docno"]), build_dir, "docstore", n_buckets)
        doc_stats_from(analyzed).write.parquet(f"{build_dir}/doc_stats")
        write_bucketed(postings_from(analyzed, analyzer, limits, n_buckets), build_dir, "postings", n_buckets)
    finally:
        spark.sql(f"DROP TABLE {stored_table}")
        remove_stored(spark, stored)
    postings = spark.read.parquet(f"{build_dir}/postings")
    lexicon_from(postings).sortWithinPartitions("term").write.parquet(f"{build_dir}/lexicon")
    stats = collection_stats(spark.read.parquet(f"{build_dir}/doc_stats"),
                             spark.read.parquet(f"{build_dir}/lexicon"))
    write_stats(stats, build_dir, index_settings(analyzer, text_max_len, source), n_buckets)
    return build_dir


def write_stats(stats: DataFrame, build_dir: str, settings: dict, n_buckets: int | None, base: str | None = None) -> None:
    """Write the one row that makes a build complete, after all its other tables."""
    (stats.withColumn("settings", F.lit(_settings_json(settings)))
     .withColumn("built_at", F.lit(time.time()))
     .withColumn("postings_buckets", F.lit(n_buckets).cast("int"))
     .withColumn("base", F.lit(base).cast("string"))
     .coalesce(1).write.parquet(f"{build_dir}/stats"))


def read_index(spark: SparkSession, build_dir: str, analyzer: Analyzer) -> Index:
    t = {name: spark.read.parquet(f"{build_dir}/{name}") for name in ("lexicon", "doc_stats", "stats")}
    n_buckets, base = t["stats"].select("postings_buckets", "base").first()
    stats = t["stats"].select("n_docs", "n_tokens", "n_terms", "n_postings", "avg_dl")
    if base is not None:
        return _merged(spark, build_dir, read_index(spark, base, analyzer), t["lexicon"], stats)
    postings = spark.table(register_bucketed(spark, f"{build_dir}/postings", "term STRING, docno STRING, tf INT, dl INT",
                                             "term, docno", n_buckets))
    docstore = spark.table(register_bucketed(spark, f"{build_dir}/docstore", "docno STRING, text STRING", "docno", n_buckets))
    return Index(postings, t["lexicon"], t["doc_stats"], docstore, stats, analyzer, build_dir, buckets=n_buckets)


def _merged(spark: SparkSession, build_dir: str, base: Index, lexicon: DataFrame, stats: DataFrame) -> Index:
    """The index of an update: what is left of its base, and the passages that came since."""
    removed = broadcast_if_small(spark.read.parquet(f"{build_dir}/removed"))

    def merged(name: str) -> DataFrame:
        kept = getattr(base, name).join(removed, "docno", "left_anti")
        return kept.unionByName(spark.read.parquet(f"{build_dir}/{name}"))

    return Index(merged("postings"), lexicon, merged("doc_stats"), merged("docstore"), stats, base.analyzer, build_dir)


def is_complete(spark: SparkSession, build_dir: str, settings: dict) -> bool:
    """All five tables committed and built with exactly ``settings``; of an update, those of its base too."""
    if not _committed(spark, build_dir):
        return False
    row = spark.read.parquet(f"{build_dir}/stats").select("settings", "base").first()
    if row is None or row["settings"] != _settings_json(settings):
        return False
    return row["base"] is None or _committed(spark, row["base"])


def _committed(spark: SparkSession, build_dir: str) -> bool:
    return all(path_exists(spark, f"{build_dir}/{name}/_SUCCESS") for name in TABLES)


def find_complete(spark: SparkSession, index_root: str, settings: dict) -> str | None:
    """Newest complete build under ``index_root`` with equal settings, if any."""
    prefix = f"build-{_digest(settings)}-"
    best, best_t = None, -1.0
    for d in list_dirs(spark, index_root):
        if not d.rstrip("/").split("/")[-1].startswith(prefix):
            continue
        if is_complete(spark, d, settings):
            t = spark.read.parquet(f"{d}/stats").select("built_at").first()["built_at"]
            if t > best_t:
                best, best_t = d, t
    return best


def _digest(settings: dict) -> str:
    return hashlib.sha256(_settings_json(settings).encode("utf-8")).hexdigest()[:16]


def new_build_dir(index_root: str, settings: dict) -> str:
    return f"{index_root.rstrip('/')}/build-{_digest(settings)}-{uuid.uuid4().hex[:12]}"


def build_or_load(spark: SparkSession, passages: DataFrame, index_root: str,
                  analyzer: Analyzer = Analyzer(), text_max_len: int = TEXT_MAX_LEN,
                  source: str = "", limits: Limits = DEFAULT_LIMITS) -> tuple[Index, bool]:
    """Reuse a complete saved index with matching settings, else build a new one.

    ``source`` identifies the corpus (e.g. a fingerprint of its files) and is
    part of the settings, so a changed corpus is never served from an old
    index.  Returns ``(index, reused)``.
    """
    settings = index_settings(analyzer, text_max_len, source)
    found = find_complete(spark, index_root, settings)
    if found is not None:
        return read_index(spark, found, analyzer), True
    build_dir = new_build_dir(index_root, settings)
    write_index(spark, passages, build_dir, analyzer, text_max_len, source, limits)
    return read_index(spark, build_dir, analyzer), False


# ---------------------------------------------------------------- reference SQL (DuckDB)

# (term, docno, tf, dl) of every term occurring in a passage.
INDEX_POSTINGS_SQL = f"WITH {sq.INDEX_CTES}\nSELECT term, docno, tf, dl FROM postings"

# (term, df, cf) of every corpus term.
INDEX_LEXICON_SQL = f"WITH {sq.INDEX_CTES}\nSELECT term, df, cf FROM lexicon"

# (docno, dl) of every passage, 0 when nothing is kept.
INDEX_DOC_STATS_SQL = f"WITH {sq.INDEX_CTES}\nSELECT docno, dl FROM doc_stats"

# The one statistics row of the index.
COLLECTION_STATS_SQL = f"WITH {sq.INDEX_CTES}\nSELECT n_docs, n_tokens, n_terms, n_postings, avg_dl FROM stats"

# (docno, text cut to 2048 code points) of every passage.
INDEX_DOCSTORE_SQL = "SELECT docno, substring(any_value(text), 1, 2048) AS text FROM passages GROUP BY docno"
