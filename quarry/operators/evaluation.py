"""Per-topic effectiveness measures and their means.

Conventions: ``pos = rank + 1``; relevant means ``label >= min_label``;
unjudged passages are not relevant and have gain 0.  A topic is *judged*
when it has at least one qrels row.  Every (system, judged topic) pair gets
a value, 0 when the system did not rank the topic.

The run is cut to the deepest measured position before it meets the
judgments, and the judgments join as a broadcast lookup when their count
is under the limit, so the run itself is never shuffled for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, EvalParams, Limits
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small, row_count

MEASURES = EvalParams().measures
# Measures and depths that curves report.
CURVES = ("rr", "ndcg", "recall")
CURVE_DEPTHS = (1, 5, 10, 20, 50, 100)


def judged_topics(topics: DataFrame, qrels: DataFrame) -> DataFrame:
    """(qid) of topics that have at least one qrels row."""
    return topics.select("qid").join(qrels.select("qid").distinct(), "qid", "left_semi")


def system_grid(systems: list[str], topics: DataFrame) -> DataFrame:
    """(system, qid) for every listed system and every row of ``topics``.

    ``systems`` is the registry's list of names; each topic row fans out to it.
    """
    if not systems:
        return topics.select(F.lit(None).cast("string").alias("system"), "qid").limit(0)
    return topics.select(F.explode(F.array(*[F.lit(s) for s in systems])).alias("system"), "qid")


def registry_systems(systems: DataFrame) -> list[str]:
    """System names of a registry table, in position order: one short name for each system, however many there are."""
    return [r["system"] for r in systems.select("system", "position").orderBy("position", "system").collect()]


def _labelled(run: DataFrame, qrels: DataFrame, limits: Limits) -> DataFrame:
    """Run rows (system, qid, docno, pos) with their judged label (null when unjudged).

    The judgments join as a broadcast lookup under the size limit, so the
    run keeps its partitioning and is read once.
    """
    q = qrels.select("qid", "docno", "label")
    q = broadcast_if_small(q, limits)
    return (run.select("system", "qid", "docno", (F.col("rank") + 1).alias("pos"))
            .join(q, ["qid", "docno"], "left"))


def ideal_dcg(qrels: DataFrame, k: int) -> DataFrame:
    """(qid, idcg): DCG of the topic's judged gains sorted descending, cut at k."""
    w = Window.partitionBy("qid").orderBy(F.col("label").desc(), F.col("docno").asc())
    g = qrels.select("qid", "docno", F.greatest(F.col("label"), F.lit(0)).alias("label"))
    return (g.withColumn("i", F.row_number().over(w)).where(F.col("i") <= k)
            .groupBy("qid").agg(F.sum(F.col("label") / F.log2(F.col("i") + 1)).alias("idcg")))


def per_topic_measures(run: DataFrame, qrels: DataFrame, grid: DataFrame,
                       params: EvalParams = EvalParams(), limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """One wide row per (system, qid) of ``grid`` with every measure.

    Columns: system, qid, n_relevant, n_ranked, rr_at_k, ndcg_at_k,
    recall_at_k, relevant_at_k, first_relevant_rank (names use the k values
    of ``params``).  ``run`` is (system, qid, docno, rank); ``qrels`` is one
    (qid, docno, label) per pair.
    """
    ml = params.min_label
    lab = _labelled(run, qrels, limits)
    rel = F.col("label") >= ml
    pos = F.col("pos")
    gain = F.coalesce(F.greatest(F.col("label"), F.lit(0)), F.lit(0))
    # one pass over the whole ranking: the cut-off measures and the first relevant rank at any depth
    per = lab.groupBy("system", "qid").agg(
        F.min(F.when(rel & (pos <= params.rr_k), pos)).alias("_first10"),
        F.sum(F.when(pos <= params.ndcg_k, gain / F.log2(pos + 1))).alias("_dcg"),
        F.count_if(rel & (pos <= params.recall_k)).alias("_found"),
        F.count_if(rel & (pos <= params.rr_k)).alias("_rel_k"),
        F.min(F.when(rel, pos)).alias("_first_any"),
        F.count(F.lit(1)).alias("n_ranked"),
    )
    nrel = qrels.where(F.col("label") >= ml).groupBy("qid").agg(F.countDistinct("docno").alias("n_relevant"))
    idcg = ideal_dcg(qrels, params.ndcg_k)
    out = (grid.join(per, ["system", "qid"], "left")
           .join(nrel, "qid", "left")
           .join(idcg, "qid", "left"))
    n_relevant = F.coalesce("n_relevant", F.lit(0)).cast("long")
    rr = F.coalesce(F.lit(1.0) / F.col("_first10"), F.lit(0.0))
    ndcg = F.when(F.coalesce("idcg", F.lit(0.0)) > 0, F.coalesce("_dcg", F.lit(0.0)) / F.col("idcg")).otherwise(0.0)
    recall = F.when(n_relevant > 0, F.coalesce("_found", F.lit(0)) / n_relevant).otherwise(0.0)
    return out.select(
        "system", "qid",
        n_relevant.alias("n_relevant"),
        F.coalesce("n_ranked", F.lit(0)).cast("long").alias("n_ranked"),
        rr.cast("double").alias(f"rr_at_{params.rr_k}"),
        ndcg.cast("double").alias(f"ndcg_at_{params.ndcg_k}"),
        recall.cast("double").alias(f"recall_at_{params.recall_k}"),
        F.coalesce("_rel_k", F.lit(0)).cast("long").alias(f"relevant_at_{params.rr_k}"),
        F.coalesce("_first_any", F.lit(params.missing_rank)).cast("int").alias("first_relevant_rank"),
    )


def measure_column(wide: DataFrame, measure: str) -> DataFrame:
    """(system, qid, value) of one measure column of ``per_topic_measures``."""
    return wide.select("system", "qid", F.col(measure).alias("value"))


def long_measures(wide: DataFrame, measures=MEASURES) -> DataFrame:
    """(system, qid, measure, value): the wide table unpivoted."""
    return wide.unpivot(["system", "qid"], list(measures), "measure", "value")


def means(wide: DataFrame, measures=MEASURES) -> DataFrame:
    """(system, measure, value): mean over the judged topics of each system."""
    return long_measures(wide, measures).groupBy("system", "measure").agg(F.avg("value").alias("value"))


def experiment_table(wide: DataFrame, systems: DataFrame) -> DataFrame:
    """(system, position, n_topics, rr_at_10, ndcg_at_10, recall_at_100) per registered system."""
    agg = wide.groupBy("system").agg(
        F.count(F.lit(1)).alias("n_topics"),
        *[F.avg(m).alias(m) for m in MEASURES],
    )
    return (systems.select("system", "position").join(agg, "system", "left")
            .select("system", "position", F.coalesce("n_topics", F.lit(0)).cast("long").alias("n_topics"),
                    *MEASURES))


def cutoff_curves(run: DataFrame, qrels: DataFrame, judged: DataFrame, systems: DataFrame,
                  measures: tuple[str, ...] = CURVES, depths: tuple[int, ...] = CURVE_DEPTHS,
                  min_label: int = 1, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(system, measure, k, value): mean of ``rr``, ``ndcg`` or ``recall`` at each depth over the judged topics.

    All depths are measured in one pass over the ranking.  A topic that a
    system did not rank scores 0; without judged topics the values are null.
    """
    rel, gain, pos = F.col("label") >= min_label, F.greatest(F.col("label"), F.lit(0)), F.col("pos")
    per = _labelled(run.where(F.col("rank") < max(depths)), qrels, limits).where("label IS NOT NULL").groupBy("system", "qid").agg(
        F.min(F.when(rel, pos)).alias("first"),
        *[F.sum(F.when(pos <= k, gain / F.log2(pos + 1))).alias(f"dcg_{k}") for k in depths],
        *[F.count_if(rel & (pos <= k)).alias(f"found_{k}") for k in depths])
    place = Window.partitionBy("qid").orderBy(F.col("label").desc(), F.col("docno"))
    ideal = qrels.withColumn("i", F.row_number().over(place)).groupBy("qid").agg(
        F.count_if(rel).alias("n_relevant"),
        *[F.sum(F.when(F.col("i") <= k, gain / F.log2(F.col("i") + 1))).alias(f"ideal_{k}") for k in depths])
    value = {"rr": lambda k: F.when(F.col("first") <= k, 1 / F.col("first")),
             "ndcg": lambda k: F.when(F.col(f"ideal_{k}") > 0, F.col(f"dcg_{k}") / F.col(f"ideal_{k}")),
             "recall": lambda k: F.when(F.col("n_relevant") > 0, F.col(f"found_{k}") / F.col("n_relevant"))}
    # Topics that a system did not rank add nothing to its sum, but count in the mean.
    sums = per.join(judged, "qid", "left_semi").join(ideal, "qid").groupBy("system").agg(
        *[F.sum(F.coalesce(value[m](k), F.lit(0.0))).alias(f"{m}_{k}") for m in measures for k in depths])
    n_topics = row_count(judged)
    cells = [F.struct(F.lit(m).alias("measure"), F.lit(k).alias("k"),
                      (F.coalesce(f"{m}_{k}", F.lit(0.0)) / F.lit(n_topics or None)).cast("double").alias("value"))
             for m in measures for k in depths]
    return systems.select("system").join(sums, "system", "left").select("system", F.inline(F.array(*cells)))


def judgment_pool(run: DataFrame, qrels: DataFrame, k: int = 10) -> DataFrame:
    """(qid, docno, n_systems, best_position): pairs without any judgment that some system ranks in its top ``k``."""
    top = run.where(F.col("rank") < k).groupBy("qid", "docno").agg(
        F.countDistinct("system").alias("n_systems"), (F.min("rank") + 1).cast("int").alias("best_position"))
    return top.join(qrels.select("qid", "docno"), ["qid", "docno"], "left_anti")


def unjudged_at_k(run: DataFrame, qrels: DataFrame, judged: DataFrame, systems: DataFrame, k: int = 10,
                  limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """(system, n_rows, n_unjudged, share) over the top k of judged topics."""
    q = qrels.select("qid", "docno", F.lit(True).alias("_j"))
    q = broadcast_if_small(q, limits)
    jt = broadcast_if_small(judged, limits)
    top = run.where(F.col("rank") < k).join(jt, "qid", "left_semi").join(q, ["qid", "docno"], "left")
    agg = top.groupBy("system").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_if(F.col("_j").isNull()).alias("n_unjudged"))
    out = systems.select("system").join(agg, "system", "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("long")
    n_unj = F.coalesce("n_unjudged", F.lit(0)).cast("long")
    return out.select("system", n_rows.alias("n_rows"), n_unj.alias("n_unjudged"),
                      F.when(n_rows > 0, n_unj / n_rows).cast("double").alias("share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Every registered system against every judged topic, with all measures.
_EVAL_CTES = f"""{sq.RUN_CTES}, {sq.QRELS_CTE},
grid AS (
  SELECT s.system, j.qid
  FROM run_systems s CROSS JOIN (SELECT DISTINCT qid FROM topics WHERE qid IN (SELECT qid FROM qr)) j),
{sq.measure_ctes()}"""

RR_AT_K_SQL = f"WITH {_EVAL_CTES}\nSELECT system, qid, rr_at_10 AS value FROM wide"
NDCG_AT_K_SQL = f"WITH {_EVAL_CTES}\nSELECT system, qid, ndcg_at_10 AS value FROM wide"
RECALL_AT_K_SQL = f"WITH {_EVAL_CTES}\nSELECT system, qid, recall_at_100 AS value FROM wide"
RELEVANT_AT_K_SQL = f"WITH {_EVAL_CTES}\nSELECT system, qid, relevant_at_10 AS value FROM wide"

PER_QUERY_EVALUATION_SQL = f"""WITH {_EVAL_CTES}
SELECT system, qid, n_relevant, n_ranked, rr_at_10, ndcg_at_10, recall_at_100, relevant_at_10,
       first_relevant_rank
FROM wide"""

# Mean of each measure per registered system over the judged topics.
EXPERIMENT_SQL = f"""WITH {_EVAL_CTES}
SELECT s.system, s.position, count(w.qid) AS n_topics, avg(w.rr_at_10) AS rr_at_10,
       avg(w.ndcg_at_10) AS ndcg_at_10, avg(w.recall_at_100) AS recall_at_100
FROM run_systems s LEFT JOIN wide w USING (system)
GROUP BY s.system, s.position"""

# Share of unjudged passages in the top 10 of judged topics, per system.
UNJUDGED_AT_K_SQL = f"""
WITH {sq.RUN_CTES}, {sq.QRELS_CTE},
top AS (
  SELECT r.system, r.docno, q.qid IS NULL AS unjudged
  FROM runs r LEFT JOIN qr q USING (qid, docno)
  WHERE r.rank < 10 AND r.qid IN (SELECT qid FROM qr)),
agg AS (
  SELECT s.system, count(t.docno) AS n_rows, count(*) FILTER (WHERE t.unjudged) AS n_unjudged
  FROM run_systems s LEFT JOIN top t USING (system) GROUP BY s.system)
SELECT system, n_rows, n_unjudged, CASE WHEN n_rows > 0 THEN n_unjudged / n_rows END AS share FROM agg"""

# Means at six depths per registered system over the judged topics.
CUTOFF_CURVES_SQL = f"""
WITH {sq.RUN_CTES}, {sq.QRELS_CTE},
depths(k) AS (VALUES (1), (5), (10), (20), (50), (100)),
judged AS (SELECT DISTINCT qid FROM topics WHERE qid IN (SELECT qid FROM qr)),
found AS (
  SELECT s.system, j.qid, d.k, min(CASE WHEN q.label >= 1 THEN r.rank + 1 END) AS first,
         sum(greatest(q.label, 0) / log2(r.rank + 2)) AS dcg, count(*) FILTER (WHERE q.label >= 1) AS n
  FROM run_systems s CROSS JOIN judged j CROSS JOIN depths d
  LEFT JOIN runs r ON r.system = s.system AND r.qid = j.qid AND r.rank < d.k
  LEFT JOIN qr q ON q.qid = r.qid AND q.docno = r.docno
  GROUP BY s.system, j.qid, d.k),
ideal AS (
  SELECT qid, k, sum(greatest(label, 0) / log2(i + 1)) AS idcg
  FROM (SELECT qid, label, row_number() OVER (PARTITION BY qid ORDER BY label DESC) AS i FROM qr), depths
  WHERE i <= k GROUP BY qid, k),
nrel AS (SELECT qid, count(*) FILTER (WHERE label >= 1) AS n_relevant FROM qr GROUP BY qid),
means AS (
  SELECT system, k, avg(coalesce(1 / first, 0)) AS rr,
         avg(CASE WHEN idcg > 0 THEN coalesce(dcg, 0) / idcg ELSE 0 END) AS ndcg,
         avg(CASE WHEN n_relevant > 0 THEN n / n_relevant ELSE 0 END) AS recall
  FROM found JOIN ideal USING (qid, k) JOIN nrel USING (qid) GROUP BY system, k)
SELECT system, measure, k, value FROM means UNPIVOT (value FOR measure IN (rr, ndcg, recall))"""

# Unjudged top 10 passages of any system, with query and passage text.
JUDGMENT_POOL_SQL = f"""
WITH {sq.RUN_CTES}, {sq.QRELS_CTE},
docs AS (SELECT docno, substring(any_value(text), 1, 2048) AS text FROM passages GROUP BY docno),
pool AS (
  SELECT qid, docno, count(DISTINCT system) AS n_systems, CAST(min(rank) + 1 AS INTEGER) AS best_position
  FROM runs WHERE rank < 10 AND (qid, docno) NOT IN (SELECT (qid, docno) FROM qr) GROUP BY qid, docno)
SELECT p.qid, p.docno, n_systems, best_position, {sq.clean('t.query')} AS query, d.text
FROM pool p JOIN topics t USING (qid) LEFT JOIN docs d USING (docno)"""
