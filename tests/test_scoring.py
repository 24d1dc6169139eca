"""Scoring in blocks of passages: the same rows as one grouping, and little to shuffle however large the corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.config import Limits
from quarry.operators import retrieval
from quarry.operators.analysis import query_terms
from quarry.sources.tables import load

IN_BLOCKS = Limits(prune_terms=0, summed_pairs=0)


def _same(a, b) -> None:
    rows = [sorted(map(tuple, df.collect())) for df in (a, b)]
    assert rows[0] == rows[1] and rows[0]


def test_large_topic_sets_hand_on_only_their_best_rows(spark, tiny_dir):
    idx = jobs.corpus_index(spark, tiny_dir)
    terms = query_terms(load(spark, tiny_dir, "topics"), idx.analyzer)
    scored = retrieval.bm25_score(idx, terms, limits=IN_BLOCKS, k=2)
    assert "HashAggregate(keys=[qid" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.groupBy("qid").count().agg(F.max("count")).first()[0] == 2
