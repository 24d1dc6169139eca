"""Learned fusion: better than any single system, and blind to a topic's own judgments."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import evaluation, fusion

SYSTEMS = ["lexical", "dense", "noise"]


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up rankings: two systems that each find the relevant passage in half of the cases, and one that guesses."""
    rng, run, qrels = random.Random(21), [], []
    for t in range(120):
        docs = [f"t{t}d{i}" for i in range(30)]
        for system in SYSTEMS:
            order = rng.sample(docs, 25)
            if system != "noise" and rng.random() < 0.6:
                order = [docs[0], *[d for d in order if d != docs[0]]][:25]
            run += [(system, f"t{t}", d, rank) for rank, d in enumerate(order)]
        if t < 90:
            qrels += [(f"t{t}", docs[0], 2), (f"t{t}", docs[1], 0)]
    return (spark.createDataFrame(run, "system string, qid string, docno string, rank int").cache(),
            spark.createDataFrame(qrels, "qid string, docno string, label int"))


def test_fused_ranking_is_complete_and_better_than_any_system(spark, tables):
    run, qrels = tables
    fused = fusion.fuse_rankings(run, qrels, SYSTEMS)
    rows = fused.toPandas()
    assert len(rows) == run.select("qid", "docno").distinct().count() and rows.score.notna().all()
    for _, own in rows.sort_values("rank").groupby("qid"):
        assert own["rank"].tolist() == list(range(len(own)))
        assert sorted(zip(-own.score, own.docno)) == list(zip(-own.score, own.docno))
    every = run.unionByName(fused.select(F.lit("fused").alias("system"), "qid", "docno", "rank"))
    grid = evaluation.system_grid([*SYSTEMS, "fused"], qrels.select("qid").distinct())
    ndcg = {r[0]: r[1] for r in evaluation.per_topic_measures(every, qrels, grid).groupBy("system").agg(F.avg("ndcg_at_10")).collect()}
    assert ndcg["fused"] > max(ndcg[s] for s in SYSTEMS) + 0.05


def test_own_judgments_do_not_move_a_ranking(spark, tables):
    run, qrels = tables
    other = qrels.withColumn("label", F.when(F.col("qid") == "t7", 2 - F.col("label")).otherwise(F.col("label")))
    rankings = [{r["docno"]: r["rank"] for r in fusion.fuse_rankings(run, q, SYSTEMS).where("qid = 't7'").collect()} for q in (qrels, other)]
    assert rankings[0] == rankings[1]


def test_derivatives_equal_finite_differences(spark, tables):
    topics = fusion.training_topics(*tables, SYSTEMS).cache()
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(fusion.FOLDS, 9))
    at, nudge = fusion._derivatives(topics, weights), 1e-4
    for i in (0, 4, 8):
        moved = weights.copy()
        moved[:, i] += nudge
        for (loss, slope, curve), (loss2, slope2, _) in zip(at, fusion._derivatives(topics, moved)):
            assert (loss2 - loss) / nudge == pytest.approx(slope[i] + nudge / 2 * curve[i, i], rel=1e-3, abs=1e-3)
            assert (slope2 - slope) / nudge == pytest.approx(curve[i], rel=1e-2, abs=1e-2)


def test_without_judgments_ranks_are_fused_by_their_reciprocals(spark, tables):
    run, qrels = tables
    rows = fusion.fuse_rankings(run.where("qid = 't3'"), qrels.limit(0), SYSTEMS).collect()
    score = {}
    for r in run.where("qid = 't3'").collect():
        score[r["docno"]] = score.get(r["docno"], 0) + 20 / (r["rank"] + 20)
    assert {r["docno"]: r["score"] for r in rows} == pytest.approx(score)


def test_registries_of_any_size(spark):
    registry = spark.range(10_001).selectExpr("CONCAT('s', id) AS system", "CAST(id AS int) AS position")
    topics = spark.createDataFrame([("q1",), ("q2",)], "qid string")
    grid = evaluation.system_grid(evaluation.registry_systems(registry), topics)
    assert grid.count() == grid.distinct().count() == 20_002
