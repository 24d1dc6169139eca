"""Jobs that try several settings or read their own saved runs, on the small dirty tables."""

from __future__ import annotations

import gzip

import pytest

from quarry import jobs
from quarry.operators.rerank import term_overlap_scorer
from quarry.sources import tables


def test_demo_queries_follow_the_saved_runs(spark, data_root):
    data = f"{data_root}/odd"
    found = {r["qid"]: r for r in jobs.demo_query_analysis(spark, data, term_overlap_scorer()).collect()}
    base = jobs.search_bm25(spark, data).collect()
    relevant = {(r["qid"], r["docno"]) for r in jobs.qrels_scan(spark, data).where("label >= 1").collect()}
    assert set(found) == {r["qid"] for r in base} & {qid for qid, _ in relevant}
    for qid, row in found.items():
        ranks = [r["rank"] + 1 for r in base if r["qid"] == qid and (qid, r["docno"]) in relevant]
        assert row["bm25_rank"] == min(ranks, default=1000)
        assert row["reranked_rank"] <= 100 or row["reranked_rank"] == 1000
        assert row["bm25_rank"] <= 100 or row["reranked_rank"] == 1000
        assert row["demo_candidate"] == (row["bm25_rank"] >= 5 and row["reranked_rank"] <= 3)


def test_demo_queries_store_passage_text_only_in_compressed_files(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "output_dir", lambda spark, job: str(tmp_path / "out"))
    jobs.demo_query_analysis(spark, f"{data_root}/odd", term_overlap_scorer())
    assert "text" not in spark.read.parquet(str(tmp_path / "out/run_bm25")).columns
    for run in ("bm25", "bm25_rerank"):
        files = list((tmp_path / f"out/run_{run}_csv").glob("part-*"))
        assert files and all(f.name.endswith(".csv.gz") for f in files)
        assert gzip.open(files[0], "rt").readline().strip() == "qid,query,docno,score,rank,text"
