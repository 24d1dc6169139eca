"""Explicit schemas and readers for the inputs.

Every reader selects and casts by column name with a declared schema, so a
wrong file fails loudly instead of being inferred.  Parquet is the native
format; ``fmt="csv"``, ``"json"`` and ``"tsv"`` read the same logical tables
from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import sql_fragments as sq
from quarry.sources import csv as csv_io
from quarry.functions.text import clean_query

CORPUS = T.StructType([
    T.StructField("docno", T.StringType()),
    T.StructField("text", T.StringType()),
])
TOPICS = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("query", T.StringType()),
])
QRELS = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("docno", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("iteration", T.StringType()),
])
RUN_ENTRIES = T.StructType([
    T.StructField("system", T.StringType()),
    T.StructField("qid", T.StringType()),
    T.StructField("docno", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])
RUN_SYSTEMS = T.StructType([
    T.StructField("system", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("first_stage", T.StringType()),
    T.StructField("expansion", T.StringType()),
    T.StructField("reranker", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])
PINNED_TOPICS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("qid", T.StringType()),
])
SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("mode", T.StringType()),
    T.StructField("qid", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])
# A ranked run with passage text, as saved to CSV.
RUN_WITH_TEXT = T.StructType([
    T.StructField("system", T.StringType()),
    T.StructField("qid", T.StringType()),
    T.StructField("docno", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

TABLE_SCHEMAS = {
    "passages": CORPUS,
    "topics": TOPICS,
    "qrels": QRELS,
    "run_entries": RUN_ENTRIES,
    "run_systems": RUN_SYSTEMS,
    "pinned_topics": PINNED_TOPICS,
    "search_requests": SEARCH_REQUESTS,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` as ``schema``: columns are selected by name and cast."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt in ("csv", "tsv"):
        as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
        df = csv_io.read_csv(spark, path, as_text, "\t" if fmt == "tsv" else ",")
    elif fmt == "json":
        df = spark.read.schema(schema).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the named input tables of ``data_dir`` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def corpus_scan(passages: DataFrame, n: int | None = None) -> DataFrame:
    """One (docno, text) row per distinct docno, text unchanged; optionally the n smallest docnos.

    Rows that share a docno are copies, so any one of them stands for all.
    """
    docs = passages.select("docno", "text").dropDuplicates(["docno"])
    if n is None:
        return docs
    if n <= 0:
        return docs.limit(0)
    return docs.orderBy("docno").limit(n)


def topics_scan(topics: DataFrame, n: int | None = None) -> DataFrame:
    """(qid, cleaned query) per topic; optionally the n smallest qids as strings."""
    out = topics.select("qid", clean_query("query").alias("query"))
    if n is None:
        return out
    if n <= 0:
        return out.limit(0)
    return out.orderBy("qid").limit(n)


def qrels_scan(qrels: DataFrame) -> DataFrame:
    """One (qid, docno, label) per judged pair, keeping the largest label of repeated pairs."""
    return qrels.groupBy("qid", "docno").agg(F.max("label").alias("label"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# One (docno, text) per distinct docno; copies share their text.
CORPUS_SCAN_SQL = "SELECT docno, any_value(text) AS text FROM passages GROUP BY docno"

# (qid, cleaned query) per topic.
TOPICS_SCAN_SQL = f"SELECT qid, {sq.clean('query')} AS query FROM topics"

# One (qid, docno) per judged pair with its largest label.
QRELS_SCAN_SQL = "SELECT qid, docno, max(label) AS label FROM qrels GROUP BY qid, docno"
