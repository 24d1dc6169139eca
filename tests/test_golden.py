"""Hand-checked values on the seven-passage corpus: BM25, measures, RM3, re-ranking, tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from quarry.config import Analyzer, Rm3Params
from quarry.operators import topics as topic_ops
from quarry.operators.analysis import query_terms
from quarry.operators.expansion import rm3_expand_query, rm3_feedback_terms, weights_to_terms
from quarry.operators.index import index_in_memory
from quarry.operators.retrieval import retrieve
from quarry.plans import pipelines

APPROX = dict(abs=1e-6)


@pytest.fixture(scope="module")
def corpus(spark):
    passages = spark.createDataFrame(golden.PASSAGES, "docno string, text string")
    topics = spark.createDataFrame(golden.TOPICS, "qid string, query string")
    qrels = spark.createDataFrame(golden.QRELS, "qid string, docno string, label int, iteration string")
    return index_in_memory(passages, Analyzer()), topics, qrels


def by_topic(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["qid"], r["rank"])):
        out.setdefault(r["qid"], []).append((r["docno"], r["score"]))
    return out


def test_index_counts(corpus):
    idx, _, _ = corpus
    s = idx.stats.first()
    assert (s["n_docs"], s["n_tokens"], s["n_terms"], s["n_postings"]) == (7, 20, 10, 19)
    assert idx.doc_stats.where("docno = 'd7'").first()["dl"] == 0
    assert idx.postings.where("term = 'solar' AND docno = 'd2'").first()["tf"] == 2


def test_bm25_run(corpus):
    idx, topics, _ = corpus
    run = pipelines.search_bm25(idx, topics).collect()
    got = by_topic(run)
    assert set(got) == {"q1", "q2", "q3"}, "a topic with no indexed term yields no rows"
    for qid, expected in golden.BM25_RUN.items():
        assert [d for d, _ in got[qid]] == [d for d, _ in expected]
        assert [s for _, s in got[qid]] == pytest.approx([s for _, s in expected], **APPROX)
    assert all(r["query"] == dict(golden.TOPICS)[r["qid"]] for r in run)
    assert {r["docno"]: r["text"] for r in run} == {d: t for d, t in golden.PASSAGES if d != "d7"}


def test_rm3_weights_and_second_pass(corpus):
    idx, topics, _ = corpus
    rm3 = Rm3Params(fb_docs=2, fb_terms=3, min_df=1, max_df_ratio=1.0)
    q1 = topics.where("qid = 'q1'")
    qt = query_terms(q1, idx.analyzer)
    first = retrieve(idx, qt, rm3.fb_docs)
    expanded = rm3_expand_query(qt, rm3_feedback_terms(idx, first, rm3, n_queries=1), rm3)
    weights = {r["term"]: r["weight"] for r in expanded.collect()}
    assert weights == pytest.approx(golden.RM3_Q1_WEIGHTS, **APPROX)
    run = retrieve(idx, weights_to_terms(expanded), 1000).orderBy("rank").collect()
    assert [r["docno"] for r in run] == [d for d, _ in golden.RM3_Q1_RUN]
    assert [r["score"] for r in run] == pytest.approx([s for _, s in golden.RM3_Q1_RUN], **APPROX)


def test_sampling_order(corpus):
    _, topics, _ = corpus
    rows = topic_ops.sample_queries(topics, None, 42).orderBy("position").collect()
    assert [r["qid"] for r in rows] == golden.SAMPLE_ORDER
    assert [r["position"] for r in rows] == [0, 1, 2, 3]
    two = topic_ops.sample_queries(topics, 2, 42).orderBy("position").collect()
    assert [r["qid"] for r in two] == golden.SAMPLE_ORDER[:2]
    assert topic_ops.sample_queries(topics, 0, 42).count() == 0
