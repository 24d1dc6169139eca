"""Submitted rankings: validation, quarantine, renumbering and cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small
from quarry.functions.ordering import HOT_GROUP_ROWS, number_within_groups

RUN_KEY = ["system", "qid"]


def validate_run(entries: DataFrame, systems: DataFrame, topics: DataFrame,
                 limits: Limits = DEFAULT_LIMITS) -> tuple[DataFrame, DataFrame]:
    """Split run rows into (accepted, rejected); rejected rows carry a ``reason``.

    A row is rejected when its system is not registered (``unknown_system``)
    or its qid is not a topic (``unknown_topic``).  The registry and topic
    ids join as broadcast lookups when their counts are under the limit.
    """
    sys_ids = systems.select("system").distinct().withColumn("_sys_ok", F.lit(True))
    sys_ids = broadcast_if_small(sys_ids, limits)
    top_ids = topics.select("qid").distinct().withColumn("_top_ok", F.lit(True))
    top_ids = broadcast_if_small(top_ids, limits)
    tagged = entries.join(sys_ids, "system", "left").join(top_ids, "qid", "left")
    reason = (F.when(F.col("_sys_ok").isNull(), F.lit("unknown_system"))
              .when(F.col("_top_ok").isNull(), F.lit("unknown_topic")))
    tagged = tagged.withColumn("reason", reason)
    cols = entries.columns
    accepted = tagged.where(F.col("reason").isNull()).select(*cols)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return accepted, rejected


def normalize_run(entries: DataFrame, systems: DataFrame, topics: DataFrame,
                  limits: Limits = DEFAULT_LIMITS, hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """(clean rankings, rejected rows).

    Clean rankings hold one row per (system, qid, docno): the one with the
    smallest submitted rank, then the highest score (nulls last).  Ranks are
    renumbered 0.. per (system, qid) by submitted rank, score desc nulls
    last, docno; 1-based submissions become 0-based and gaps or repeats close.

    Ordinary rankings are hash-partitioned once on (system, qid), and the
    per-docno reduction and the renumbering window both reuse that
    partitioning.  A ranking with more than ``hot_rows`` rows is reduced and
    renumbered without gathering it in one task (see ``number_within_groups``).
    """
    accepted, rejected = validate_run(entries, systems, topics, limits)
    pick = F.min(F.struct(
        F.col("rank").alias("r"),
        F.col("score").isNull().alias("null_score"),
        (-F.col("score")).alias("neg_score"),
    ))

    def one_per_docno(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("system", "qid", "docno").agg(pick.alias("_k"))
                .select("system", "qid", "docno", F.col("_k.r").alias("sub_rank"),
                        (-F.col("_k.neg_score")).alias("score")))

    order = [F.col("sub_rank").asc(), F.col("score").desc_nulls_last(), F.col("docno").asc()]
    clean = number_within_groups(accepted, RUN_KEY, order, "rank", one_per_docno, hot_rows, limits)
    return clean.select("system", "qid", "docno", "score", "rank"), rejected


def topk_per_query(run: DataFrame, k: int = 1000, keys: tuple[str, ...] = ("system", "qid")) -> DataFrame:
    """Best ``k`` rows per ranking by score desc (nulls last), docno asc; rank renumbered from 0.

    The submitted rank is ignored.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc_nulls_last(), F.col("docno").asc())
    return (run.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .withColumn("rank", (F.col("_rn") - 1).cast("int")).drop("_rn"))


def cut(run: DataFrame, k: int) -> DataFrame:
    """Rows with rank < k (ranks are 0-based)."""
    return run.where(F.col("rank") < k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Validated, de-duplicated and renumbered rankings.
NORMALIZE_RUN_SQL = f"WITH {sq.RUN_CTES}\nSELECT system, qid, docno, score, rank FROM runs"

# Best 1000 of every ranking by score desc (nulls last), docno asc.
TOPK_PER_QUERY_SQL = f"""
WITH {sq.RUN_CTES}
SELECT * FROM (
  SELECT system, qid, docno, score,
         CAST(row_number() OVER (PARTITION BY system, qid ORDER BY score DESC NULLS LAST, docno) - 1 AS INTEGER)
           AS rank
  FROM runs)
WHERE rank < 1000"""

# Every ranking row with its stored passage text.
ATTACH_TEXT_SQL = f"""
WITH {sq.RUN_CTES},
docs AS (SELECT docno, any_value(text) AS text FROM passages GROUP BY docno)
SELECT r.system, r.qid, r.docno, r.score, r.rank, substring(d.text, 1, 2048) AS text
FROM runs r LEFT JOIN docs d USING (docno)"""
