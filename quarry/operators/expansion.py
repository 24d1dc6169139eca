"""RM3 pseudo-relevance feedback over the postings.

The feedback passages of every query (at most queries x fb_docs rows) are
broadcast into one scan of the postings, which yields their terms with
``tf`` and ``dl`` without re-analyzing any text.  The relevance model,
the per-query term cut and the interpolation with the original query are
aggregations and windows partitioned by query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits, Rm3Params
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import row_count, maybe_broadcast
from quarry.operators.index import Index
from quarry.session import materialize


def relevance_model(index: Index, first_pass: DataFrame, params: Rm3Params = Rm3Params(),
                    keys: tuple[str, ...] = ("qid",), n_queries: int | None = None,
                    limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(keys..., term, rm): rm(t) = sum_d P(d) tf/dl over each query's feedback passages.

    Passages with rank < fb_docs get P(d) = softmax of their scores.  When
    the feedback passages are few - at most ``limits.prune_docs`` and at
    most half the docno buckets of a saved index, as for interactive
    searches or modest batches over a large corpus - the feedback table is
    stored once and its passage ids filter the postings, so only the
    buckets holding them are read.  Otherwise every bucket would be touched
    anyway and the postings are scanned in full.
    """
    keys = list(keys)
    by_q = Window.partitionBy(*keys)
    fb = (first_pass.where(F.col("rank") < params.fb_docs)
          .select(*keys, "docno", "score")
          .withColumn("_e", F.exp(F.col("score") - F.max("score").over(by_q)))
          .withColumn("p", F.col("_e") / F.sum("_e").over(by_q))
          .select(*keys, "docno", "p"))
    bound = (n_queries if n_queries is not None else limits.broadcast_rows + 1) * params.fb_docs
    postings = index.postings.select("term", "docno", "tf", "dl")
    if index.buckets is not None and bound <= min(limits.prune_docs, index.buckets // 2):
        fb = materialize(fb)
        docnos = [r["docno"] for r in fb.select("docno").distinct().collect()]
        postings = postings.where(F.col("docno").isin(docnos))
    fb = maybe_broadcast(fb, bound, limits)
    return (postings.join(fb, "docno").where(F.col("dl") > 0)
            .groupBy(*keys, "term")
            .agg(F.sum(F.col("p") * F.col("tf") / F.col("dl")).alias("rm")))


def rm3_feedback_terms(index: Index, first_pass: DataFrame, params: Rm3Params = Rm3Params(),
                       keys: tuple[str, ...] = ("qid",), n_queries: int | None = None,
                       limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(keys..., term, weight): the best ``fb_terms`` relevance-model terms per query.

    ``first_pass`` is a ranked run (keys..., docno, score, rank); the model
    is ``relevance_model`` over terms with min_df <= df <= max_df_ratio N;
    terms are kept by round(rm, rm_decimals) desc, term asc, and rescaled
    to sum to 1.  The model is small (feedback passages x their terms), so
    it is stored once and its distinct terms filter the lexicon scan: the
    lexicon is never shuffled.
    """
    keys = list(keys)
    n_docs, _ = index.scalars()
    rm = materialize(relevance_model(index, first_pass, params, tuple(keys), n_queries, limits))
    eligible = index.lexicon.where(
        (F.col("df") >= params.min_df) & (F.col("df") <= F.lit(params.max_df_ratio * n_docs))
    ).select("term")
    candidates = rm.select("term").distinct()
    if row_count(candidates) <= limits.broadcast_rows:
        eligible = F.broadcast(eligible.join(F.broadcast(candidates), "term", "left_semi"))
    rm = rm.join(eligible, "term")
    order = Window.partitionBy(*keys).orderBy(F.round("rm", params.rm_decimals).desc(), F.col("term").asc())
    kept = (rm.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= params.fb_terms).drop("_rn"))
    return kept.select(*keys, "term", (F.col("rm") / F.sum("rm").over(Window.partitionBy(*keys))).alias("weight"))


def rm3_expand_query(query_terms: DataFrame, feedback: DataFrame, params: Rm3Params = Rm3Params(),
                     keys: tuple[str, ...] = ("qid",)) -> DataFrame:
    """(keys..., term, weight): lambda qtf/sum(qtf) + (1 - lambda) fb(t) over both term sets.

    Zero weights are dropped.  A query without feedback terms keeps
    qtf/sum(qtf), so each query's weights sum to 1.  Both inputs are read
    once: they are stacked, summed per (query, term), and whether the
    query has feedback at all is a window over the query's rows.
    """
    keys = list(keys)
    lam = params.original_weight
    by_q = Window.partitionBy(*keys)
    orig = query_terms.select(*keys, "term", (F.col("qtf") / F.sum("qtf").over(by_q)).alias("q"),
                              F.lit(0.0).alias("f"), F.lit(False).alias("fb"))
    fbk = feedback.select(*keys, "term", F.lit(0.0).alias("q"), F.col("weight").alias("f"), F.lit(True).alias("fb"))
    both = (orig.unionByName(fbk).groupBy(*keys, "term")
            .agg(F.sum("q").alias("q"), F.sum("f").alias("f"), F.max("fb").alias("fb"))
            .withColumn("has_fb", F.max("fb").over(by_q)))
    weight = F.when(F.col("has_fb"), F.lit(lam) * F.col("q") + F.lit(1.0 - lam) * F.col("f")).otherwise(F.col("q"))
    return both.select(*keys, "term", weight.alias("weight")).where(F.col("weight") != 0)


def weights_to_terms(expanded: DataFrame, keys: tuple[str, ...] = ("qid",)) -> DataFrame:
    """(keys..., term, w) with w = weight / the query's largest weight, ready for ``bm25_score``."""
    by_q = Window.partitionBy(*keys)
    return expanded.select(*keys, "term", (F.col("weight") / F.max("weight").over(by_q)).alias("w"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RM3_CTES = f"""{sq.INDEX_CTES}, {sq.query_term_ctes()}, {sq.bm25_ctes('first_pass', 'qw', 10)},
{sq.rm3_ctes('first_pass')}"""

# (qid, term, weight) of the 10 best relevance-model terms of every topic.
RM3_FEEDBACK_TERMS_SQL = f"WITH {_RM3_CTES}\nSELECT qid, term, weight FROM fbterms"

# (qid, term, weight) of every topic's expanded query.
RM3_EXPAND_QUERY_SQL = f"WITH {_RM3_CTES}\nSELECT qid, term, weight FROM expanded"

# Second-pass BM25 top 1000 with the expanded, weighted terms.
BM25_WEIGHTED_SQL = f"""WITH {_RM3_CTES}, {sq.bm25_ctes('second_pass', 'wt2', 1000)}
SELECT qid, docno, score, rank FROM second_pass"""
