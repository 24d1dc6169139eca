"""Results worked out by hand for a few rows."""

from __future__ import annotations
from quarry.operators.evaluation import unjudged_at_k
from quarry.operators.runs import normalize_run
from quarry.operators.topics import pinned_queries

RUN = "system string, qid string, docno string, rank int, score double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_submitted_ranks_are_closed_up_from_zero(spark):
    entries = spark.createDataFrame([
        ("s", "1", "a", 1, 9.0), ("s", "1", "a", 1, 9.0),  # ranks from 1; the first row twice
        ("s", "1", "c", 2, None), ("s", "1", "b", 2, 7.0),  # a shared rank: the row with a score goes first
        ("s", "1", "d", 7, 1.0), ("s", "1", "b", 8, 8.0),  # a gap, and a passage ranked again further down
        ("s", "9", "a", 0, 1.0), ("other", "1", "a", 0, 1.0)], RUN)
    systems = spark.createDataFrame([("s",)], "system string")
    topics = spark.createDataFrame([("1", "q")], "qid string, query string")
    clean, rejected = normalize_run(entries, systems, topics)
    assert [tuple(r) for r in clean.select("docno", "rank", "score").orderBy("rank").collect()] == [
        ("a", 0, 9.0), ("b", 1, 7.0), ("c", 2, None), ("d", 3, 1.0)]
    assert _rows(rejected.select("system", "qid", "reason")) == [
        ("other", "1", "unknown_system"), ("s", "9", "unknown_topic")]


def test_unjudged_hits_of_judged_topics(spark):
    run = spark.createDataFrame([("s", "1", "a", 0, 1.0), ("s", "1", "b", 1, 1.0), ("s", "1", "c", 2, 1.0),
                                 ("s", "2", "a", 0, 1.0)], RUN)
    qrels = spark.createDataFrame([("1", "a", 0)], "qid string, docno string, label int")
    systems = spark.createDataFrame([("s",), ("silent",)], "system string")
    found = unjudged_at_k(run, qrels, qrels.select("qid").distinct(), systems, k=2)
    assert _rows(found) == [("s", 2, 1, 0.5), ("silent", 0, 0, None)]


def test_pins_come_first_and_once(spark):
    topics = spark.createDataFrame([("1", "one?"), ("2", "two"), ("3", "three"), ("4", "four")], "qid string, query string")
    pins = spark.createDataFrame([(0, "3"), (1, "none"), (2, "1")], "position int, qid string")
    assert _rows(pinned_queries(topics, pins, n=2)) == [(0, "3", "three"), (1, "1", "one"), (2, "2", "two")]
