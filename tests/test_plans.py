"""Physical plans: the per-topic cut happens before the shuffle, scans are pruned, no Python in BM25."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.config import Analyzer, Limits
from quarry.functions.joins import broadcast_if_small
from quarry.operators import rerank
from quarry.operators.index import write_index
from quarry.plans import pipelines
from quarry.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bm25_plan(spark, tiny_dir):
    idx = jobs.corpus_index(spark, tiny_dir)
    run = pipelines.bm25_run(idx, load(spark, tiny_dir, "topics"))
    plan = _plan(run)
    assert "WindowGroupLimit" in plan, "top-k must trim each partition before the shuffle on qid"
    assert "BroadcastHashJoin" in plan, "query terms are broadcast into the postings scan"
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    formatted = spark._jvm.PythonSQLUtils.explainString(run._jdf.queryExecution(), "formatted")
    postings_scan = [ln for ln in formatted.splitlines() if "ReadSchema" in ln and "tf:" in ln]
    assert postings_scan and all("text" not in ln for ln in postings_scan), "postings scan reads only its columns"


def test_model_scoring_is_spread_by_the_number_of_pairs(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(rerank, "PAIRS_PER_TASK", 10)
    for job in (jobs.pair_score, jobs.rerank):
        scoring = [ln for ln in _plan(job(spark, tiny_dir)).splitlines() if "REPARTITION_BY_NUM" in ln and "hashpartitioning(qid" in ln]
        assert scoring and "docno" in scoring[0], job.__name__


def test_every_window_is_partitioned(spark, tiny_dir):
    for df in (jobs.search_bm25(spark, tiny_dir), jobs.normalize_run(spark, tiny_dir),
               jobs.search_bm25_rm3(spark, tiny_dir), jobs.per_query_evaluation(spark, tiny_dir)):
        for line in _plan(df).splitlines():
            if "Window [" in line and "WindowGroupLimit" not in line:
                first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
                assert " ASC" not in first and " DESC" not in first, "a window without partitions starts with its order"


@pytest.mark.parametrize("analyzer", [Analyzer.unicode(), Analyzer.english()], ids=["unicode", "english"])
def test_an_index_has_one_file_for_each_bucket(spark, tiny_dir, tmp_path, analyzer):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        write_index(spark, load(spark, tiny_dir, "passages"), str(tmp_path / "built"), analyzer,
                    limits=Limits(broadcast_rows=0), n_buckets=4)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for table in ("postings", "docstore"):
        assert len(list((tmp_path / "built" / table).glob("*.parquet"))) == 4


def test_long_texts_are_not_broadcast(spark):
    texts = spark.createDataFrame([("1", "a" * 100), ("2", None)], "qid string, query string")

    def hinted(limits):
        return "ResolvedHint" in broadcast_if_small(texts, limits)._jdf.queryExecution().analyzed().toString()

    assert hinted(Limits(broadcast_text_bytes=102))
    assert not hinted(Limits(broadcast_text_bytes=101))
    assert not hinted(Limits(broadcast_rows=1))


def test_feedback_reads_only_buckets_of_feedback_passages(spark, tiny_dir, tmp_path):
    from pyspark.sql import functions as F

    from quarry.config import Rm3Params
    from quarry.operators.analysis import query_terms
    from quarry.operators.expansion import relevance_model, rm3_feedback_terms
    from quarry.operators.index import build_or_load
    from quarry.operators.retrieval import retrieve

    passages = load(spark, tiny_dir, "passages")
    idx, _ = build_or_load(spark, passages, str(tmp_path / "index"))
    one = load(spark, tiny_dir, "topics").orderBy("qid").limit(1)
    rm3 = Rm3Params(fb_docs=2)
    assert idx.buckets >= 4
    qt = query_terms(one)
    model = relevance_model(idx, retrieve(idx, qt, rm3.fb_docs), rm3, n_queries=1)
    plan = spark._jvm.PythonSQLUtils.explainString(model._jdf.queryExecution(), "simple")
    selected = [ln.split("SelectedBucketsCount: ")[1].split(" ")[0] for ln in plan.splitlines()
                if "SelectedBucketsCount" in ln and "docno" in ln.split("DataFilters")[1][:200]]
    assert selected and int(selected[0]) <= 2
    fb = rm3_feedback_terms(idx, retrieve(idx, qt, rm3.fb_docs), rm3, n_queries=1)
    # the same terms as without pruning
    full = rm3_feedback_terms(idx, retrieve(idx, qt, rm3.fb_docs), rm3, n_queries=10 ** 9)
    assert sorted(fb.collect()) == sorted(full.collect())
    assert fb.agg(F.sum("weight")).first()[0] == pytest.approx(1.0)


def test_free_text_search_lists_its_terms_in_the_postings_scan(spark, tiny_dir):
    idx = jobs.corpus_index(spark, tiny_dir)
    one = spark.createDataFrame([("free_text", "What causes Solar wind?")], "qid string, query string")
    run = pipelines.bm25_run(idx, one)
    formatted = spark._jvm.PythonSQLUtils.explainString(run._jdf.queryExecution(), "formatted")
    scans = [ln for ln in formatted.splitlines() if ln.startswith("PushedFilters") and "term" in ln]
    assert any("In(term, [causes,solar,wind])" in ln for ln in scans), scans


def test_text_for_a_few_rows_reads_only_their_docstore_buckets(spark, tiny_dir, tmp_path):
    from quarry.operators.index import build_or_load
    from quarry.operators.retrieval import attach_text

    idx, _ = build_or_load(spark, load(spark, tiny_dir, "passages"), str(tmp_path / "index"))
    two = idx.doc_stats.orderBy("docno").limit(2).select("docno", (F.col("dl") * 1.0).alias("score"))
    with_text = attach_text(two, idx.docstore, row_bound=2, from_index=True, buckets=idx.buckets)
    plan = spark._jvm.PythonSQLUtils.explainString(with_text._jdf.queryExecution(), "simple")
    selected = [ln.split("SelectedBucketsCount: ")[1].split(" ")[0] for ln in plan.splitlines()
                if "SelectedBucketsCount" in ln and "docstore" in ln]
    assert selected and int(selected[0]) <= 2 < idx.buckets
    expected = {r["docno"]: r["text"] for r in idx.docstore.join(two, "docno", "left_semi").collect()}
    assert {r["docno"]: r["text"] for r in with_text.collect()} == expected and len(expected) == 2
