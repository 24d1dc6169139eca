"""The four retrieval pipelines and free-text search, composed from operators.

Every pipeline takes an ``Index`` and a topics frame (qid, query) with raw
query text, and returns a run (qid, query, docno, score, rank, text) where
``query`` is the cleaned text and ``text`` the stored, cut passage text.
Text is attached after the last cut, so no passage text travels through
the scoring shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Bm25Params, Limits, RerankParams, Rm3Params
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small, row_count
from quarry.functions.text import clean_query
from quarry.operators.analysis import query_terms
from quarry.operators.expansion import rm3_expand_query, rm3_feedback_terms, weights_to_terms
from quarry.operators.index import Index
from quarry.operators.rerank import rerank, rerank_runs
from quarry.operators.retrieval import attach_text, retrieve
from quarry.session import materialize

RUN_COLUMNS = ["qid", "query", "docno", "score", "rank", "text"]


def cleaned_topics(topics: DataFrame) -> DataFrame:
    return topics.select("qid", clean_query("query").alias("query"))


def attach_query_and_text(index: Index, run: DataFrame, topics: DataFrame, n_topics: int, k: int,
                          limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add the cleaned query and the stored text to a (qid, docno, score, rank) run."""
    q = broadcast_if_small(cleaned_topics(topics), limits)
    with_text = attach_text(run, index.docstore, n_topics * k, limits, from_index=True, buckets=index.buckets)
    return with_text.join(q, "qid").select(*RUN_COLUMNS)


def bm25_run(index: Index, topics: DataFrame, k: int = 1000, params: Bm25Params = Bm25Params(),
             limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(qid, docno, score, rank): BM25 top ``k`` per topic, without text."""
    return retrieve(index, query_terms(topics, index.analyzer), k, params, limits=limits)


def search_bm25(index: Index, topics: DataFrame, k: int = 1000, params: Bm25Params = Bm25Params(),
                limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """BM25 top ``k`` per topic with the cleaned query and the stored passage text."""
    n_topics = row_count(topics)
    return attach_query_and_text(index, bm25_run(index, topics, k, params, limits), topics, n_topics, k, limits)


def expanded_terms(index: Index, topics: DataFrame, first_pass: DataFrame | None = None,
                   rm3: Rm3Params = Rm3Params(), params: Bm25Params = Bm25Params(),
                   limits: Limits = DEFAULT_LIMITS) -> tuple[DataFrame, int]:
    """(RM3-expanded (qid, term, weight), an upper bound on its rows).

    ``first_pass`` may be an existing BM25 run; only its top ``fb_docs`` per
    topic are read, so a shallow first pass is enough.  The bound is the
    number of query terms plus ``fb_terms`` per topic, so sizing the second
    pass never executes the first one.
    """
    n_topics = row_count(topics)
    qt = query_terms(topics, index.analyzer)
    n_terms = row_count(qt)
    if first_pass is None:
        first_pass = retrieve(index, qt, rm3.fb_docs, params, limits=limits, terms_bound=n_terms)
    fb = rm3_feedback_terms(index, first_pass, rm3, n_queries=n_topics, limits=limits)
    return rm3_expand_query(qt, fb, rm3), n_terms + rm3.fb_terms * n_topics


def bm25_rm3_run(index: Index, topics: DataFrame, k: int = 1000, rm3: Rm3Params = Rm3Params(),
                 params: Bm25Params = Bm25Params(), first_pass: DataFrame | None = None,
                 limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(qid, docno, score, rank): BM25 with the expanded, weighted terms over the whole index."""
    expanded, bound = expanded_terms(index, topics, first_pass, rm3, params, limits)
    return retrieve(index, weights_to_terms(expanded), k, params, limits=limits, terms_bound=bound)


def search_bm25_rm3(index: Index, topics: DataFrame, k: int = 1000, rm3: Rm3Params = Rm3Params(),
                    params: Bm25Params = Bm25Params(), first_pass: DataFrame | None = None,
                    limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """BM25, RM3 expansion from the top passages, BM25 again; top ``k`` with text."""
    n_topics = row_count(topics)
    run = bm25_rm3_run(index, topics, k, rm3, params, first_pass, limits)
    return attach_query_and_text(index, run, topics, n_topics, k, limits)


def rerank_run(index: Index, run: DataFrame, topics: DataFrame, scorer,
               params: RerankParams = RerankParams(), limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Re-rank the top ``params.top_k`` rows per topic of a (qid, docno, score, rank) run.

    The model reads the run's own ``text`` where it has that column, else the stored text.
    """
    n_topics = row_count(topics)
    has_text = "text" in run.columns
    base = run.select("qid", "docno", "score", "rank", *["text"] * has_text)
    return rerank(base, cleaned_topics(topics), scorer, params, None if has_text else index.docstore,
                  n_topics * params.top_k, limits, from_index=True, buckets=index.buckets).select(*RUN_COLUMNS)


def search_bm25_rerank(index: Index, topics: DataFrame, scorer, k: int = 1000,
                       params: RerankParams = RerankParams(), bm25: Bm25Params = Bm25Params(),
                       limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Re-rank the top ``params.top_k`` BM25 passages per topic with ``scorer``."""
    first = bm25_run(index, topics, min(k, params.top_k), bm25, limits)
    return rerank_run(index, first, topics, scorer, params, limits)


def search_bm25_rm3_rerank(index: Index, topics: DataFrame, scorer, k: int = 1000,
                           params: RerankParams = RerankParams(), rm3: Rm3Params = Rm3Params(),
                           bm25: Bm25Params = Bm25Params(), limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Re-rank the top ``params.top_k`` BM25+RM3 passages per topic with ``scorer``."""
    first = bm25_rm3_run(index, topics, min(k, params.top_k), rm3, bm25, limits=limits)
    return rerank_run(index, first, topics, scorer, params, limits)


def method_runs(index: Index, topics: DataFrame, scorer, depth: int = 1000, rerank: RerankParams = RerankParams(),
                rm3: Rm3Params = Rm3Params(), limits: Limits = DEFAULT_LIMITS) -> dict[str, DataFrame]:
    """The rankings (qid, docno, score, rank) of all four methods, by name.

    BM25 and BM25+RM3 rank to ``depth`` and are stored: RM3 expands from the
    stored BM25 run, and each re-ranker reads the first ``rerank.top_k`` of its own.
    Passages that both rank for a topic are scored once, and the scores are stored.
    """
    bm25 = materialize(bm25_run(index, topics, depth, limits=limits))
    bm25_rm3 = materialize(bm25_rm3_run(index, topics, depth, rm3, first_pass=bm25, limits=limits))
    firsts = {"bm25_rerank": bm25, "bm25_rm3_rerank": bm25_rm3}
    reranked = materialize(rerank_runs(firsts, cleaned_topics(topics), scorer, rerank, index.docstore,
                                       row_count(topics) * rerank.top_k, limits, from_index=True, buckets=index.buckets))
    return {"bm25": bm25, "bm25_rm3": bm25_rm3,
            **{method: reranked.where(F.col("method") == method).drop("method") for method in firsts}}


def search_free_text(index: Index, spark, text: str, k: int = 1000, params: Bm25Params = Bm25Params(),
                     limits: Limits = DEFAULT_LIMITS, method: str = "bm25", scorer=None) -> DataFrame:
    """Top ``k`` for one raw string: (query, docno, score, rank, text).

    ``method`` is ``bm25``, ``bm25_rm3``, ``bm25_rerank`` or
    ``bm25_rm3_rerank``; the last two need a ``scorer`` and re-rank the first
    100 passages whatever ``k`` is.  Empty or punctuation-only text gives no
    rows and no error.
    """
    topics = spark.createDataFrame([("free_text", text)], "qid string, query string")
    if method == "bm25":
        run = search_bm25(index, topics, k, params, limits)
    elif method == "bm25_rm3":
        run = search_bm25_rm3(index, topics, k, params=params, limits=limits)
    elif method == "bm25_rerank":
        run = search_bm25_rerank(index, topics, scorer, bm25=params, limits=limits)
    elif method == "bm25_rm3_rerank":
        run = search_bm25_rm3_rerank(index, topics, scorer, bm25=params, limits=limits)
    else:
        raise ValueError(f"unknown method {method!r}")
    return run.where(F.col("rank") < k).drop("qid")


def with_system(run: DataFrame, system: str) -> DataFrame:
    return run.withColumn("system", F.lit(system))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DOCS_CTE = "docs_text AS (SELECT docno, substring(any_value(text), 1, 2048) AS text FROM passages GROUP BY docno)"

# BM25 top 1000 per topic with the cleaned query and stored text.
SEARCH_BM25_SQL = f"""
WITH {sq.INDEX_CTES}, {sq.query_term_ctes()}, {sq.bm25_ctes('ranked', 'qw', 1000)}, {_DOCS_CTE}
SELECT r.qid, q.query, r.docno, r.score, r.rank, d.text
FROM ranked r JOIN qclean q USING (qid) LEFT JOIN docs_text d USING (docno)"""

# BM25, RM3 from the top 10, BM25 again with the weighted terms; top 1000 with text.
SEARCH_BM25_RM3_SQL = f"""
WITH {sq.INDEX_CTES}, {sq.query_term_ctes()}, {sq.bm25_ctes('first_pass', 'qw', 10)},
{sq.rm3_ctes('first_pass')}, {sq.bm25_ctes('second_pass', 'wt2', 1000)}, {_DOCS_CTE}
SELECT r.qid, q.query, r.docno, r.score, r.rank, d.text
FROM second_pass r JOIN qclean q USING (qid) LEFT JOIN docs_text d USING (docno)"""
