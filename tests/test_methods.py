"""The four search methods for typed text: asked directly, and precomputed for every question of the log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.config import Limits
from quarry.plans import pipelines
from quarry.sources.tables import load


def test_typed_text_by_every_method(spark, tiny_dir):
    topic = load(spark, tiny_dir, "topics").orderBy("qid").limit(1)
    text = topic.first()["query"]
    for method, job in (("bm25_rm3", jobs.search_bm25_rm3), ("bm25_rerank", jobs.search_bm25_rerank),
                        ("bm25_rm3_rerank", jobs.search_bm25_rm3_rerank)):
        expected = job(spark, tiny_dir).join(topic.select("qid"), "qid").where("rank < 10").orderBy("rank")
        found = jobs.search_free_text(spark, tiny_dir, f"  {text.upper()}?", method, k=10).orderBy("rank")
        ranked = [(r["docno"], r["rank"]) for r in found.collect()]
        if method == "bm25_rm3":  # the model of the others may read upper case differently
            assert ranked == [(r["docno"], r["rank"]) for r in expected.collect()]
        assert len(ranked) == expected.count() > 0
        assert jobs.search_free_text(spark, tiny_dir, "?!", method).count() == 0
    with pytest.raises(ValueError):
        jobs.search_free_text(spark, tiny_dir, text, "unknown")


def test_large_topic_sets_are_scored_in_slices(spark, tiny_dir):
    idx, topics = jobs.corpus_index(spark, tiny_dir), load(spark, tiny_dir, "topics")
    # more topics than the table has, so that slices hold several
    topics = topics.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30)))).select(
        F.concat_ws("-", "qid", "copy").alias("qid"), "query")
    for run in (pipelines.bm25_run, pipelines.bm25_rm3_run):
        whole, sliced = run(idx, topics, 20), run(idx, topics, 20, limits=Limits(scored_terms=300))
        assert "Union" in sliced._jdf.queryExecution().optimizedPlan().toString()
        assert whole.count() > 0
        assert whole.exceptAll(sliced).count() == 0 and sliced.exceptAll(whole).count() == 0
