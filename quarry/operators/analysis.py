"""Text analysis as corpus-wide jobs: tokens, query terms and the stem vocabulary."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.config import DEFAULT_LIMITS, Analyzer, Limits
from quarry.functions.joins import broadcast_if_small
from quarry.functions import sql_fragments as sq
from quarry.functions.porter import porter_stem
from quarry.functions.text import clean_query, kept_tokens
from quarry.session import materialize


@F.pandas_udf(T.StringType())
def porter_stem_batch(terms: pd.Series) -> pd.Series:
    """Arrow-batched Porter stemming of a column of distinct terms."""
    return terms.map(porter_stem)


def stem_map(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, stem) for every distinct value of ``term_col``.

    Each distinct term crosses to Python once, however often it occurs.
    """
    return (terms.select(F.col(term_col).alias("term")).distinct()
            .select("term", porter_stem_batch("term").alias("stem")))


def apply_stems(df: DataFrame, analyzer: Analyzer, term_col: str = "term",
                limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Replace ``term_col`` by its Porter stem when the analyzer stems; otherwise unchanged.

    The stem map is broadcast when the vocabulary count is under the limit,
    else joined with a shuffle.
    """
    if analyzer.stemmer is None:
        return df
    smap = materialize(stem_map(df, term_col).withColumnRenamed("term", term_col))
    smap = broadcast_if_small(smap, limits)
    return (df.join(smap, term_col).drop(term_col).withColumnRenamed("stem", term_col))


def unique_passages(passages: DataFrame) -> DataFrame:
    """One row per docno: rows sharing a docno are copies of one passage."""
    return passages.select("docno", "text").dropDuplicates(["docno"])


def analyze_text(passages: DataFrame, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """(docno, position, term) for every kept token, position 0-based among kept tokens.

    Null text counts as empty; passages without a kept token give no rows.
    With a stemming analyzer the term is the stem.
    """
    docs = unique_passages(passages)
    out = docs.select("docno", F.posexplode(kept_tokens("text", analyzer)).alias("position", "term"))
    out = out.select("docno", F.col("position").cast("int").alias("position"), "term")
    return apply_stems(out, analyzer)


def query_terms(topics: DataFrame, analyzer: Analyzer = Analyzer(), query_col: str = "query",
                key_cols: tuple[str, ...] = ("qid",), clean: bool = True) -> DataFrame:
    """(key..., term, qtf, w): distinct terms of each query with their counts.

    ``w = qtf / max qtf`` of the query.  The query is cleaned first (unless
    ``clean`` is false).  Each query is one row, so counting happens inside
    the row: no shuffle.  Queries without a kept term give no rows.
    """
    q = clean_query(query_col) if clean else F.col(query_col)
    keys = [F.col(k) for k in key_cols]
    toks = topics.select(*keys, kept_tokens(q, analyzer).alias("toks"))
    if analyzer.stemmer is not None:
        # Stem token by token, then count stems: explode, map, regroup by row.
        exploded = toks.select(*keys, F.posexplode("toks").alias("pos", "term"))
        stemmed = apply_stems(exploded, analyzer)
        counts = stemmed.groupBy(*key_cols, "term").agg(F.count(F.lit(1)).cast("int").alias("qtf"))
        mx = counts.groupBy(*key_cols).agg(F.max("qtf").alias("mx"))
        return (counts.join(mx, list(key_cols))
                .select(*key_cols, "term", "qtf", (F.col("qtf") / F.col("mx")).alias("w")))
    counted = toks.select(
        *keys,
        F.transform(
            F.array_distinct("toks"),
            lambda t: F.struct(t.alias("term"),
                               F.size(F.filter("toks", lambda x: x == t)).alias("qtf")),
        ).alias("tc"),
    )
    counted = counted.withColumn("mx", F.array_max(F.transform("tc", lambda s: s["qtf"])))
    return counted.select(*key_cols, "mx", F.explode("tc").alias("tc")).select(
        *key_cols,
        F.col("tc.term").alias("term"),
        F.col("tc.qtf").cast("int").alias("qtf"),
        (F.col("tc.qtf") / F.col("mx")).alias("w"),
    )


def stem_vocabulary(passages: DataFrame, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """(term, stem, n_terms_merged) for every distinct unstemmed corpus term.

    ``n_terms_merged`` counts the distinct terms that share the stem.
    """
    base = Analyzer(tokenizer=analyzer.tokenizer, stopwords=analyzer.stopwords, stemmer=None,
                    max_token_chars=analyzer.max_token_chars, max_digits=analyzer.max_digits)
    docs = unique_passages(passages)
    terms = docs.select(F.explode(kept_tokens("text", base)).alias("term")).distinct()
    smap = terms.select("term", porter_stem_batch("term").alias("stem"))
    merged = smap.groupBy("stem").agg(F.count(F.lit(1)).alias("n_terms_merged"))
    return smap.join(merged, "stem").select("term", "stem", "n_terms_merged")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# (docno, position, term) of every kept token, position 0-based among kept tokens.
ANALYZE_TEXT_SQL = f"""
WITH docs AS (SELECT docno, any_value(text) AS text FROM passages GROUP BY docno),
toks AS (SELECT docno, {sq.kept_tokens('text')} AS t FROM docs)
SELECT docno, CAST(i AS INTEGER) AS position, t[i + 1] AS term
FROM (SELECT docno, t, unnest(range(len(t))) AS i FROM toks)"""

# (qid, term, qtf, w) of every topic.
QUERY_TERMS_SQL = f"""
WITH {sq.query_term_ctes()}
SELECT qid, term, qtf, w FROM qw"""
