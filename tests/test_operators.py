"""Single-operator cases: cleaning, stemming, significance, CSV round trips, index reuse."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.config import Analyzer
from quarry.functions import ordering
from quarry.functions.porter import porter_stem
from quarry.functions.text import clean_query, kept_tokens
from quarry.operators.analysis import query_terms, stem_vocabulary
from quarry.operators.index import TABLES, bucket_count, build_or_load
from quarry.sources import csv as csv_io
from quarry.sources.tables import RUN_WITH_TEXT


@pytest.mark.parametrize("raw,cleaned", [
    ("what's  C++?", "what s C"),
    ("café_x² a-b", "café_x² a b"),
    ("?!", ""),
    ("  Leading\tand\ntrailing  ", "Leading and trailing"),
    ("", ""),
])
def test_clean_query_cases(spark, raw, cleaned):
    row = spark.createDataFrame([(raw,)], "q string").select(clean_query("q").alias("c")).first()
    assert row["c"] == cleaned


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aZ é_-?!. \t\n²東1'")), max_size=30))
def test_clean_query_is_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "q string").select(clean_query("q").alias("c"))
    once = df.first()["c"]
    twice = df.select(clean_query("c").alias("c")).first()["c"]
    assert once == twice
    assert once == once.strip() and "  " not in once


def test_stop_words_removed_one_by_one(spark):
    row = spark.createDataFrame([("The cat and THE cat, the end",)], "t string") \
        .select(kept_tokens("t", Analyzer()).alias("k")).first()
    assert row["k"] == ["cat", "cat", "end"]


def test_english_tokenizer_rules(spark):
    text = "Résumé abcdefghijklmnopqrstu 12345 x1234 booo Running"
    row = spark.createDataFrame([(text,)], "t string").select(kept_tokens("t", Analyzer.english()).alias("k")).first()
    # non-ASCII letters split tokens; > 20 chars, > 4 digits and three equal letters are dropped
    assert row["k"] == ["r", "sum", "x1234", "running"]


def test_query_terms_counts_and_weights(spark):
    topics = spark.createDataFrame([("q", "Wind wind, solar? The")], "qid string, query string")
    rows = {r["term"]: (r["qtf"], r["w"]) for r in query_terms(topics).collect()}
    assert rows == {"wind": (2, 1.0), "solar": (1, 0.5)}


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"),
    ("conditional", "condit"), ("rational", "ration"), ("valenci", "valenc"), ("digitizer", "digit"),
    ("conformabli", "conform"), ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"),
    ("analogousli", "analog"), ("vietnamization", "vietnam"), ("predication", "predic"),
    ("operator", "oper"), ("feudalism", "feudal"), ("decisiveness", "decis"), ("hopefulness", "hope"),
    ("callousness", "callous"), ("formaliti", "formal"), ("sensitiviti", "sensit"),
    ("sensibiliti", "sensibl"), ("triplicate", "triplic"), ("formative", "form"), ("formalize", "formal"),
    ("electriciti", "electr"), ("electrical", "electr"), ("hopeful", "hope"), ("goodness", "good"),
    ("revival", "reviv"), ("allowance", "allow"), ("inference", "infer"), ("airliner", "airlin"),
    ("gyroscopic", "gyroscop"), ("adjustable", "adjust"), ("defensible", "defens"), ("irritant", "irrit"),
    ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"), ("adoption", "adopt"),
    ("homologou", "homolog"), ("communism", "commun"), ("activate", "activ"), ("angulariti", "angular"),
    ("homologous", "homolog"), ("effective", "effect"), ("bowdlerize", "bowdler"), ("probate", "probat"),
    ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"),
    ("generalizations", "gener"), ("x2", "x2"), ("café", "café"),
])
def test_porter_examples(word, stem):
    assert porter_stem(word) == stem


def test_stem_vocabulary_merges(spark):
    passages = spark.createDataFrame(
        [("a", "connect connected"), ("b", "connecting connection Connections"), ("c", None)],
        "docno string, text string")
    rows = {r["term"]: (r["stem"], r["n_terms_merged"]) for r in stem_vocabulary(passages).collect()}
    assert rows == {t: ("connect", 5) for t in ("connect", "connected", "connecting", "connection", "connections")}


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # made-up ranking rows with awkward text for the test
    rows = [
        ("sys", "007", "0042", 1.5, 0, 'He said "hi", then left.\nNew line'),
        ("sys", "007", "0043", None, 1, None),
        ("sys", "008", "x", -0.25, 0, ""),
        ("sys", "008", "y", 2.0, 1, "  padded\ttab  "),
        ("sys", "008", "z", 3.0, 2, "crlf\r\nline, 東京 café"),
    ]
    df = spark.createDataFrame(rows, RUN_WITH_TEXT)
    path = str(tmp_path / "run")
    csv_io.write_csv(df, path)
    csv_io.write_csv(df, path, mode="overwrite")
    back = csv_io.read_csv(spark, path, RUN_WITH_TEXT)
    assert sorted(back.collect(), key=lambda r: r["docno"]) == sorted(df.collect(), key=lambda r: r["docno"])


def test_index_is_reused_and_partial_index_rebuilt(spark, tmp_path):
    from quarry.session import hadoop_fs

    passages = spark.createDataFrame([("a", "wind power"), ("b", "solar power"), ("b", "solar power")],
                                     "docno string, text string")
    root = str(tmp_path / "index")
    idx1, reused1 = build_or_load(spark, passages, root)
    assert not reused1
    stats = idx1.stats.first()
    assert (stats["n_docs"], stats["n_tokens"], stats["n_terms"]) == (2, 4, 3)
    idx2, reused2 = build_or_load(spark, passages, root)
    assert reused2 and idx2.path.removeprefix("file:") == idx1.path.removeprefix("file:")
    # other settings build a separate index
    idx3, reused3 = build_or_load(spark, passages, root, Analyzer.english())
    assert not reused3 and idx3.path != idx1.path
    # a build missing a committed table is never reused
    fs, p = hadoop_fs(spark, f"{idx1.path}/lexicon/_SUCCESS")
    fs.delete(p, False)
    idx4, reused4 = build_or_load(spark, passages, root)
    assert not reused4 and idx4.path.removeprefix("file:") not in (idx1.path, idx3.path.removeprefix("file:"))
    assert set(TABLES) == {"postings", "lexicon", "doc_stats", "docstore", "stats"}
    assert math.isclose(idx4.stats.first()["avg_dl"], 2.0)


def test_index_is_the_same_when_copies_are_collapsed_first(spark, tmp_path, monkeypatch):
    from quarry.operators import index as index_mod

    # made-up passages with many copies of one of them
    rows = [("hot", "solar wind solar")] * 40 + [("a", "wind power"), ("b", None), ("c", "The")]
    passages = spark.createDataFrame(rows, "docno string, text string")
    usual, _ = build_or_load(spark, passages, str(tmp_path / "usual"))
    monkeypatch.setattr(index_mod, "HOT_COPIES", 1)
    collapsed, _ = build_or_load(spark, passages, str(tmp_path / "collapsed"))
    for name in ("postings", "lexicon", "doc_stats", "docstore", "stats"):
        a, b = getattr(usual, name), getattr(collapsed, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert usual.stats.first()["n_docs"] == 4


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 4)
    rows = spark.range(10).coalesce(1)
    csv_io.write_csv(rows, str(tmp_path / "many"))
    csv_io.write_csv(rows, str(tmp_path / "one"), single_file=True)
    assert [len(list((tmp_path / name).glob("*.csv"))) for name in ("many", "one")] == [3, 1]
    assert sorted(csv_io.read_csv(spark, str(tmp_path / "many"), rows.schema).collect()) == rows.collect()


def test_a_bucket_of_the_index_is_small_enough_to_count_in_memory(spark):
    assert bucket_count(spark, spark.range(9_000_000)) >= 180


@pytest.mark.parametrize("fmt", ["csv", "tsv", "json"])
def test_tables_read_the_same_from_text_formats(spark, tmp_path, fmt):
    from quarry.sources.tables import TOPICS, read_table

    # made-up topics with an id that has leading zeros and text with a delimiter and a quote
    rows = [("007", 'what is "solar", really?'), ("10", "wind\tpower"), ("2", "")]
    df = spark.createDataFrame(rows, TOPICS)
    path = str(tmp_path / fmt)
    if fmt == "json":
        df.write.json(path)
    else:
        (df.write.option("header", True).option("escape", '"').option("emptyValue", '""')
         .option("sep", "\t" if fmt == "tsv" else ",").csv(path))
    back = read_table(spark, path, TOPICS, fmt)
    assert back.schema == TOPICS
    assert sorted(back.collect()) == sorted(df.collect())


def test_many_ranking_rows_are_numbered_in_pieces(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("id % 100 AS ranking", "id")
    monkeypatch.setattr(ordering, "TASK_ROWS", 20)
    numbered = ordering.number_within_groups(rows, ["ranking"], [F.col("id")])
    assert numbered.rdd.getNumPartitions() >= 50
    assert all(r["rank"] == r["id"] // 100 for r in numbered.collect())
