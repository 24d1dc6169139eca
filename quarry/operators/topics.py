"""Topic selection: seeded samples and the pinned topic list of the search page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits
from quarry.functions.joins import broadcast_if_small
from quarry.functions.ordering import with_global_position
from quarry.functions import sql_fragments as sq
from quarry.functions.text import clean_query


def sample_key(seed: int):
    """Lower-case hex md5 of ``seed:qid``: a per-topic pseudo-random key that any engine can recompute."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("qid")))


def sample_queries(topics: DataFrame, n: int | None = 1000, seed: int = 42) -> DataFrame:
    """(qid, query, position): the first ``n`` topics ordered by md5(seed:qid), then qid.

    Exactly ``n`` rows without replacement (all topics when there are
    fewer), the same for every run with the same seed.  ``query`` is cleaned.
    The order key is a hash, so the cut is a top-n (no global sort) when
    ``n`` is set.
    """
    keyed = topics.select("qid", clean_query("query").alias("query"), sample_key(seed).alias("_h"))
    if n is not None:
        if n <= 0:
            return keyed.select("qid", "query", F.lit(0).alias("position")).limit(0)
        keyed = keyed.orderBy("_h", "qid").limit(n)
        w = Window.orderBy("_h", "qid")
        return keyed.select("qid", "query", (F.row_number().over(w) - 1).cast("int").alias("position"))
    return with_global_position(keyed, ["_h", "qid"]).select("qid", "query", "position")


def pinned_queries(topics: DataFrame, pinned: DataFrame, n: int = 500,
                   limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(position, qid, query): pinned topics in pin order, then unpinned ones among the n smallest qids.

    Pins naming no topic are dropped; a topic appears once, so the list can
    exceed n.  ``query`` is cleaned.
    """
    t = topics.select("qid", clean_query("query").alias("query"))
    pins = pinned.select(F.col("position").alias("_pin"), "qid")
    pins = broadcast_if_small(pins, limits)
    pinned_rows = (t.join(pins, "qid")
                   .groupBy("qid", "query").agg(F.min("_pin").alias("_pin"))
                   .select("qid", "query", F.lit(0).alias("_grp"), F.col("_pin").cast("long").alias("_ord")))
    first_n = (t.orderBy("qid").limit(max(n, 0))
               .join(pins.select("qid"), "qid", "left_anti")
               .select("qid", "query", F.lit(1).alias("_grp"), F.lit(0).cast("long").alias("_ord")))
    both = pinned_rows.unionByName(first_n)
    w = Window.orderBy("_grp", "_ord", "qid")
    return both.select((F.row_number().over(w) - 1).cast("int").alias("position"), "qid", "query")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The 1000 topics with the smallest md5('42:' || qid), ties by qid, numbered from 0.
SAMPLE_QUERIES_SQL = f"""
SELECT qid, query, CAST(position AS INTEGER) AS position FROM (
  SELECT qid, {sq.clean('query')} AS query,
         row_number() OVER (ORDER BY md5('42:' || qid), qid) - 1 AS position
  FROM topics)
WHERE position < 1000"""

# Pinned topics in pin order, then the unpinned among the 500 smallest qids.
PINNED_QUERIES_SQL = f"""
WITH t AS (SELECT qid, {sq.clean('query')} AS query FROM topics),
pins AS (SELECT qid, min(position) AS pin FROM pinned_topics WHERE qid IN (SELECT qid FROM topics) GROUP BY qid),
first_n AS (SELECT qid FROM t ORDER BY qid LIMIT 500),
listed AS (
  SELECT qid, 0 AS grp, pin AS ord FROM pins
  UNION ALL SELECT qid, 1 AS grp, 0 AS ord FROM first_n WHERE qid NOT IN (SELECT qid FROM pins))
SELECT CAST(row_number() OVER (ORDER BY grp, ord, qid) - 1 AS INTEGER) AS position, qid, query
FROM listed JOIN t USING (qid)"""
