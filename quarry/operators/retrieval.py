"""BM25 retrieval as a join of query terms against the postings.

Plan shape, for the usual case of a bounded topic batch:

1. query terms (qid, term, w) join the lexicon for ``df`` and get ``idf``;
2. that small table is broadcast to the postings scan, so postings are
   never shuffled and a popular term cannot skew a shuffle partition;
3. partial sums per (qid, docno) are combined map-side, then shuffled on
   (qid, docno) - evenly spread even when one query matches most passages;
4. the per-query top-k is a ``row_number`` window whose
   ``WindowGroupLimit`` keeps only k rows per query before the final
   shuffle on qid.

Large topic sets are scored in blocks of passages instead, which hand on only
the best rows of each query (see ``quarry.operators.scoring``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Bm25Params, Limits
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import row_count, maybe_broadcast
from quarry.operators.index import Index
from quarry.operators.scoring import best_passages
from quarry.session import materialize


def _weighted_terms(index: Index, terms: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., term, w, idf): terms found in the lexicon, with their idf."""
    n_docs, _ = index.scalars()
    lex = index.lexicon.select("term", "df")
    idf = F.log2((F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return terms.select(*keys, "term", "w").join(lex, "term").select(*keys, "term", "w", idf.alias("idf"))


def bm25_score(index: Index, terms: DataFrame, params: Bm25Params = Bm25Params(),
               keys: tuple[str, ...] = ("qid",), limits: Limits = DEFAULT_LIMITS,
               terms_bound: int | None = None, k: int | None = None) -> DataFrame:
    """(keys..., docno, score) for every passage sharing a term with the query; no cut.

    ``terms`` holds (keys..., term, w) with ``w`` the query-term weight
    already divided by the query's largest.  Scores are rounded to
    ``params.score_decimals``.  Negative idf (df > N/2) is kept.  With ``k``,
    rows that can't be among a query's best ``k`` may be missing.

    ``terms_bound`` is an upper bound on the rows of ``terms``; when absent
    the rows are counted (up to the broadcast limit).  Under the limit the
    query side is broadcast into the postings scan.  With at most
    ``limits.prune_terms`` query-term rows the terms are also listed in the
    scan's filter, which Parquet applies to the term-sorted row groups and
    pages of every bucket.  Above ``limits.scored_terms`` rows, or when these
    rows times the passages exceed ``limits.summed_pairs``, the queries are
    scored one after the other in blocks of passages (see ``best_passages``),
    so what a task holds does not grow with the number of pairs.
    """
    keys = list(keys)
    n_docs, avg_dl = index.scalars()
    bound = terms_bound if terms_bound is not None else row_count(terms)
    postings = index.postings.select("term", "docno", "tf", "dl")
    if bound <= limits.prune_terms:
        # few query terms: store them once and list them in the scan filter
        terms = materialize(terms)
        wanted = sorted({r["term"] for r in terms.select("term").collect()})
        postings = postings.where(F.col("term").isin(wanted))
    weighted = _weighted_terms(index, terms, keys)
    many = bound > limits.scored_terms or bound * n_docs > limits.summed_pairs
    if len(keys) == 1 and bound > limits.prune_terms and many:
        return _scores_in_blocks(index, postings, materialize(weighted), bound, params, keys[0], limits, k)
    return _scores(postings, maybe_broadcast(weighted, bound, limits), avg_dl, params, keys)


def _scores_in_blocks(index: Index, postings: DataFrame, weighted: DataFrame, bound: int, params: Bm25Params, key: str,
                      limits: Limits, k: int | None) -> DataFrame:
    """(key, docno, score) of the weighted query terms, by ``best_passages``."""
    n_docs, avg_dl = index.scalars()
    passage_part, query_part = _bm25_parts(avg_dl, params)
    wanted = maybe_broadcast(weighted.select("term").distinct(), bound, limits)
    parts = postings.join(wanted, "term", "left_semi").select("term", "docno", passage_part.alias("part"))
    queries = weighted.select(key, "term", (F.col("idf") * query_part).alias("factor"))
    return best_passages(parts, queries, key, int(n_docs * avg_dl), bound, k, params.score_decimals)


def _bm25_parts(avg_dl: float, params: Bm25Params) -> tuple[Column, Column]:
    """What a term's weight in the passage (tf, dl) and in the query (w) contribute to its BM25 score, besides idf."""
    k1, b, k3 = params.k1, params.b, params.k3
    tf = F.col("tf").cast("double")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / F.lit(avg_dl)) if avg_dl > 0 else F.lit(k1 * (1.0 - b))
    return F.lit(k1 + 1.0) * tf / (tf + norm), F.lit(k3 + 1.0) * F.col("w") / (F.lit(k3) + F.col("w"))


def _scores(postings: DataFrame, qt: DataFrame, avg_dl: float, params: Bm25Params, keys: list[str]) -> DataFrame:
    """(keys..., docno, score) of the weighted query terms ``qt`` against the postings."""
    passage_part, query_part = _bm25_parts(avg_dl, params)
    contrib = F.col("idf") * passage_part * query_part
    joined = postings.join(qt, "term")
    return (joined.groupBy(*keys, "docno")
            .agg(F.round(F.sum(contrib), params.score_decimals).alias("score")))


def topk(scored: DataFrame, k: int, keys: tuple[str, ...] = ("qid",), score_col: str = "score") -> DataFrame:
    """Best ``k`` rows per key by score desc (nulls last), docno asc; ``rank`` 0-based.

    The filter is on the ``row_number`` itself, so Spark plans a
    ``WindowGroupLimit`` that trims each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(score_col).desc_nulls_last(), F.col("docno").asc())
    return (scored.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k)
            .withColumn("rank", (F.col("_rn") - 1).cast("int"))
            .drop("_rn"))


def retrieve(index: Index, terms: DataFrame, k: int = 1000, params: Bm25Params = Bm25Params(),
             keys: tuple[str, ...] = ("qid",), limits: Limits = DEFAULT_LIMITS,
             terms_bound: int | None = None) -> DataFrame:
    """(keys..., docno, score, rank): BM25 top ``k`` per query."""
    return topk(bm25_score(index, terms, params, keys, limits, terms_bound, k), k, keys)


def attach_text(run: DataFrame, docstore: DataFrame, row_bound: int | None = None,
                limits: Limits = DEFAULT_LIMITS, from_index: bool = False,
                buckets: int | None = None) -> DataFrame:
    """Add the stored (cut) passage text to every run row; unknown docnos get null.

    ``row_bound`` is an upper bound on the run's rows (e.g. topics x depth).

    * ``from_index``: the run was retrieved from the index that owns
      ``docstore``, so every docno has a stored text.  Under the bound the
      run is broadcast and the docstore is streamed past it in an inner
      join: the run is computed once and the docstore is never shuffled.
      When the run has at most ``limits.prune_docs`` rows and at most half
      as many as the docstore has docno ``buckets``, its docnos also filter
      the docstore scan, which then reads only their buckets.
    * Otherwise both sides are shuffle-joined on docno; text is never broadcast.
    """
    small = row_bound is not None and row_bound <= limits.broadcast_rows
    if small and from_index:
        texts = docstore.select("docno", "text")
        if buckets is not None and row_bound <= min(limits.prune_docs, buckets // 2):
            # few rows: store the run once and list its docnos in the docstore scan, so a
            # docno-bucketed docstore reads only their buckets (grouping by the bucket
            # column, which needs no shuffle there, keeps the scan bucketed and pruned)
            run = materialize(run)
            texts = (texts.where(F.col("docno").isin(sorted({r["docno"] for r in run.select("docno").collect()})))
                     .dropDuplicates(["docno"]))
        return texts.join(F.broadcast(run), "docno")
    return run.join(docstore.select("docno", "text"), "docno", "left")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# (qid, docno, score) of every topic and passage sharing a term, uncut.
BM25_SCORE_SQL = f"""
WITH {sq.INDEX_CTES}, {sq.query_term_ctes()}, {sq.bm25_ctes('bm25', 'qw', None)}
SELECT qid, docno, score FROM bm25_all"""
