"""Near copies of judged passages, and the relevance judgments that carry over to them.

Passages are compared by their sets of distinct terms.  Equal sets are
compared once, however many passages share them.  A set is described by
MinHash values grouped in bands; two sets become a candidate pair when all
values of a band agree, and every candidate is then checked on its whole
terms.  With 18 bands of 6 values, a pair of likeness 0.9 is missed about
once in a million times, and unrelated passages hardly ever meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.config import DEFAULT_LIMITS, Limits
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small, maybe_broadcast, row_count
from quarry.session import materialize

BANDS = 18
BAND_VALUES = 6
# 2 ** 64 divided by the golden ratio, an odd number that mixes bits well.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def term_sets(postings: DataFrame) -> DataFrame:
    """(docno, set_id, terms): the distinct terms of every passage, sorted and joined by spaces.

    Postings are bucketed by docno, so this needs no shuffle.
    """
    terms = F.concat_ws(" ", F.array_sort(F.collect_set("term")))
    return postings.groupBy("docno").agg(terms.alias("terms")).select("docno", F.md5("terms").alias("set_id"), "terms")


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(hashes: pd.Series) -> pd.Series:
    """One key for each band, from the hashes of a passage's distinct terms (at least one).

    Every seed mixes all hashes of a batch at once and takes the smallest of each passage.
    """
    values = np.concatenate(hashes.to_list()).astype(np.int64).view(np.uint64)
    starts = np.concatenate([[0], np.cumsum(hashes.map(len).to_numpy())[:-1]]).astype(np.int64)
    keys = np.empty((len(hashes), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(hashes), band, np.uint64)
        for value in range(BAND_VALUES):
            seed = np.array([band * BAND_VALUES + value + 1], np.uint64) * GOLDEN
            key = _mix(key ^ np.minimum.reduceat(_mix(values + seed), starts))
        keys[:, band] = key
    return pd.Series(list(keys.view(np.int64)))


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all others, modulo 2 ** 64."""
    values = values * GOLDEN
    values ^= values >> np.uint64(32)
    values *= GOLDEN
    return values ^ (values >> np.uint64(29))


def near_sets(sets: DataFrame, wanted: DataFrame, min_likeness: float, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(source, set_id, likeness) of each wanted set and every set at least ``min_likeness`` like it, itself included.

    ``sets`` (set_id, terms) holds every set once and ``wanted`` (set_id) some of
    them.  Likeness is terms in both over terms in either.
    """
    n_terms = F.size(F.split("terms", " "))
    hashes = F.transform(F.split("terms", " "), lambda term: F.xxhash64(term))
    keyed = materialize(sets.select("set_id", n_terms.alias("n"), band_keys(hashes).alias("keys")))
    other = keyed.select("set_id", "n", F.explode("keys").alias("key"))
    source = other.join(broadcast_if_small(wanted, limits), "set_id", "left_semi")
    source = source.select(F.col("set_id").alias("source"), F.col("n").alias("source_n"), "key")
    # The wanted side goes to every task where it is small, so a key that very many near copies share stays spread.
    source = maybe_broadcast(source, row_count(wanted) * BANDS, limits)
    alike_in_size = F.least("n", "source_n") >= F.lit(min_likeness) * F.greatest("n", "source_n")
    pairs = (other.join(source, "key").where(alike_in_size & (F.col("source") != F.col("set_id")))
             .select("source", "set_id").distinct())
    source_terms = materialize(sets.join(broadcast_if_small(wanted, limits), "set_id", "left_semi")
                               .select(F.col("set_id").alias("source"), F.col("terms").alias("source_terms")))
    both = F.size(F.array_intersect(F.split("terms", " "), F.split("source_terms", " ")))
    either = n_terms + F.size(F.split("source_terms", " ")) - both
    checked = (pairs.join(sets, "set_id").join(broadcast_if_small(source_terms, limits), "source")
               .select("source", "set_id", (both / either).alias("likeness"))
               .where(F.col("likeness") >= min_likeness))
    return checked.unionByName(wanted.select(F.col("set_id").alias("source"), "set_id", F.lit(1.0).alias("likeness")))


def carry_judgments(postings: DataFrame, qrels: DataFrame, min_likeness: float = 0.9,
                    limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(qid, docno, label, source_docno, likeness): judgments for unjudged near copies of judged passages.

    ``qrels`` has one label per (qid, docno).  A near copy takes the label of
    the most alike passage judged for the topic; ties go to the larger label,
    then the smaller docno.  Carried labels are not carried further.  Passages
    without terms have no copies, and judged docnos that are no passages
    carry nothing.
    """
    passages = materialize(term_sets(postings))
    members = passages.select("docno", "set_id")
    sets = materialize(passages.groupBy("set_id").agg(F.min("terms").alias("terms")))
    judged = materialize(members.join(broadcast_if_small(qrels, limits), "docno").select("qid", "docno", "label", "set_id"))
    near = near_sets(sets, materialize(judged.select("set_id").distinct()), min_likeness, limits)
    # For each topic, one judged passage stands for all with the same terms; then the best source of each set is kept.
    best = judged.groupBy("qid", F.col("set_id").alias("source")).agg(
        F.min(F.struct((-F.col("label")).alias("minus_label"), "docno")).alias("judgment"))
    carried = best.join(near, "source").groupBy("qid", "set_id").agg(
        F.min(F.struct((-F.col("likeness")).alias("minus_likeness"), "judgment")).alias("best"))
    carried = materialize(carried.select(
        "qid", "set_id", (-F.col("best.judgment.minus_label")).cast("int").alias("label"),
        F.col("best.judgment.docno").alias("source_docno"), (-F.col("best.minus_likeness")).alias("likeness")))
    return (members.join(broadcast_if_small(carried, limits), "set_id")
            .join(broadcast_if_small(qrels.select("qid", "docno"), limits), ["qid", "docno"], "left_anti")
            .select("qid", "docno", "label", "source_docno", "likeness"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Every pair of a judged and another passage is compared through their shared terms.
CARRY_JUDGMENTS_SQL = f"""
WITH {sq.INDEX_CTES}, {sq.QRELS_CTE},
sizes AS (SELECT docno, count(*) AS n FROM postings GROUP BY docno),
shared AS (
  SELECT a.docno AS source_docno, b.docno, count(*) AS n
  FROM postings a JOIN postings b ON a.term = b.term AND a.docno <> b.docno
  WHERE a.docno IN (SELECT docno FROM qr) GROUP BY a.docno, b.docno),
near AS (
  SELECT source_docno, s.docno, s.n / (x.n + y.n - s.n) AS likeness
  FROM shared s JOIN sizes x ON x.docno = source_docno JOIN sizes y ON y.docno = s.docno
  WHERE s.n / (x.n + y.n - s.n) >= 0.9),
ranked AS (
  SELECT q.qid, n.docno, q.label, n.source_docno, n.likeness,
         row_number() OVER (PARTITION BY q.qid, n.docno ORDER BY n.likeness DESC, q.label DESC, n.source_docno) AS i
  FROM qr q JOIN near n ON n.source_docno = q.docno)
SELECT qid, docno, CAST(label AS INTEGER) AS label, source_docno, likeness
FROM ranked ANTI JOIN qr USING (qid, docno) WHERE i = 1"""
