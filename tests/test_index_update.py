"""An updated index equals one that is built from scratch, and only changed passages are analyzed."""

from __future__ import annotations

import random

import pytest

from quarry.config import Analyzer
from quarry.operators import index_update
from quarry.operators.index import build_or_load, index_in_memory
from quarry.operators.index_update import base_of, compact_index, update_index
from quarry.plans.pipelines import search_bm25

PASSAGE = "docno string, text string"
PARTS = ("postings", "lexicon", "doc_stats", "docstore", "stats")
WORDS = "solar wind panel turbine storing stored store battery grid cost the of".split()


def table(spark, corpus):
    return spark.createDataFrame(list(corpus.items()), PASSAGE)


def assert_same(index, expected):
    for part in PARTS:
        a, b = getattr(index, part), getattr(expected, part)
        assert sorted(map(str, a.select(b.columns).collect())) == sorted(map(str, b.collect())), part


@pytest.fixture
def corpus():
    rng = random.Random(8)  # made-up passages, some empty
    texts = {f"d{i}": " ".join(rng.choices(WORDS, k=rng.randrange(12))) for i in range(120)}
    return texts | {"null": None, "only": "unique words here"}


@pytest.mark.parametrize("analyzer", [Analyzer(), Analyzer.english()], ids=["plain", "stemmed"])
def test_updates_equal_a_build_from_scratch(spark, tmp_path, corpus, monkeypatch, analyzer):
    analyzed = []
    analyze = index_update.analyzed_passages
    monkeypatch.setattr(index_update, "analyzed_passages", lambda df, a: analyzed.append(df.count()) or analyze(df, a))
    root = str(tmp_path)
    first, _ = build_or_load(spark, table(spark, corpus), root, analyzer, source="v1")
    changes = [({"d1": "solar solar sea", "new": "wind at sea", "null": "now with text"}, ["d2", "only", "unknown"]),
               ({"d1": None, "d2": "back again", "d3": "the"}, ["new"]),
               ({"d1": None, "d2": "back again", "d3": "the"}, ["new"])]  # the same changes again
    current = first
    for version, (upserts, withdrawn) in enumerate(changes, start=2):
        gone = spark.createDataFrame([(d,) for d in withdrawn], "docno string")
        current = update_index(spark, current, table(spark, upserts), gone, root, source=f"v{version}")
        corpus = {d: t for d, t in corpus.items() if d not in withdrawn} | upserts
        assert_same(current, index_in_memory(table(spark, corpus), analyzer))
        assert base_of(spark, current) == first.path
        assert analyzed[-1] == len(upserts)
    found, reused = build_or_load(spark, table(spark, corpus), root, analyzer, source="v4")
    assert reused and found.path.endswith(current.path.rsplit("/", 1)[-1])
    assert first.stats.first()["n_docs"] == 122  # the old index stays as it was

    full = compact_index(spark, current, root, source="v4")
    assert base_of(spark, full) is None and full.buckets
    assert_same(full, current)
    topics = spark.createDataFrame([("q", "wind at sea, stored"), ("r", "solar cost")], "qid string, query string")
    runs = [sorted(map(tuple, search_bm25(i, topics).collect())) for i in (current, full)]
    assert runs[0] == runs[1] != []


def test_large_changes_are_written_as_one_build(spark, tmp_path, corpus):
    root = str(tmp_path)
    first, _ = build_or_load(spark, table(spark, corpus), root)
    upserts = {f"d{i}": "solar again" for i in range(80)}
    none = spark.createDataFrame([], "docno string")
    updated = update_index(spark, first, table(spark, upserts), none, root, source="later")
    assert base_of(spark, updated) is None
    assert_same(updated, index_in_memory(table(spark, corpus | upserts)))
    emptied = update_index(spark, updated, spark.createDataFrame([], PASSAGE),
                           table(spark, corpus), root, source="empty")
    assert emptied.stats.first()["n_docs"] == 0 and emptied.lexicon.count() == 0
