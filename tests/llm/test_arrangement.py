"""Sharding, mixing and URL verdicts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.config import Limits
from quarry.llm import mixing, sharding, urls
from quarry.llm.queries import URL_RULES


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = random.Random(0)
    good, bad, n = 700, 1300, 300
    draws = np.array([sharding.hypergeometric(rng, good, bad, n) for _ in range(20_000)])
    p, total = good / (good + bad), good + bad
    assert abs(draws.mean() - n * p) < 0.3
    assert abs(draws.var() / (n * p * (1 - p) * (total - n) / (total - 1)) - 1) < 0.05
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 0, 5, 3) == 0
    assert 0 < sharding.hypergeometric(rng, 10 ** 10, 10 ** 10, 10 ** 6) < 10 ** 6


def test_matrix_uses_all_rows_and_fills_all_shards():
    blocks = [5, 0, 17, 1000, 3]
    matrix = np.array(sharding.communication_matrix(blocks, 4, 1))
    assert matrix.sum(axis=1).tolist() == blocks
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_shards_are_gapless_and_equally_large(spark):
    df = spark.range(0, 1003, 1, 7).withColumn("slot", F.lit("mine")).union(spark.createDataFrame([(None, "x")] * 3, "id long, slot string"))
    for cell_rows in (20, 500_000):  # several cells in a shard, and one
        rows = sharding.shuffle_into_shards(df, 4, cell_rows=cell_rows).toPandas()
        assert sorted(rows.id.dropna()) == list(range(1003)) and len(rows) == 1006
        sizes = rows.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
        assert np.ptp(sizes["count"]) <= 1 and (sizes["min"] == 0).all()
        assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
        assert abs(rows.dropna()[["id", "shard"]].astype(float).corr().iloc[0, 1]) < 0.12
    assert sharding.shuffle_into_shards(df.limit(0), 4).count() == 0


def test_copies_follow_the_rates(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") < 12_000, "large").when(F.col("id") < 18_000, "small").alias("source"), F.lit(9).alias("copy"))
    weights = spark.createDataFrame([("large", 1.0), ("small", 3.0), (None, 1.0)], "source string, weight double")
    rates = mixing.source_rates(docs, weights=weights)
    mixed = mixing.mix_sources(docs, rates).toPandas()
    share = mixed.source.fillna("none").value_counts(normalize=True)
    assert abs(share["large"] - 0.2) < 0.02 and abs(share["small"] - 0.6) < 0.02 and abs(len(mixed) / 20_000 - 1) < 0.05
    assert (mixed.groupby("doc_id").copy.max() == mixed.groupby("doc_id").copies.first()).all()
    drawn = mixed[mixed.source == "small"].groupby("doc_id").size().reindex(range(12_000, 18_000), fill_value=0)
    assert abs(drawn.var() / drawn.mean() - 1) < 0.1  # as of a Poisson variable
    assert abs(np.corrcoef(mixed.doc_id, np.arange(len(mixed)))[0, 1]) < 0.05
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0


def test_rules_first_then_spelling(spark):
    rng = random.Random(4)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    rows = [f"http://{name('abcde')}.example.org/fr/{i}" for i in range(80)] + [f"http://{name('vwxyz')}.example.com/de/{i}" for i in range(80)]
    rows += [f"https://{name(letters)}.example.info/es/{i}" for letters in ("abcde", "vwxyz") for i in range(30)]
    odd = {"HTTP://News.Example.NET/en/A?q=/": ("news.example.net", "/en/A", "example.net/en/", "allow"),
           "x://example.net/en": ("example.net", "/en", "net/", "block"),
           "x://net": ("net", "", None, None), "no scheme.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
           "x://notexample.com/de/": ("notexample.com", "/de/", None, None), "x://a.net/#/b": ("a.net", "/", "net/", "block")}
    pages = spark.createDataFrame(list(enumerate([*rows, *odd])), "page_id long, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(rows) + len(odd)
    right = [got[i]["verdict"] == ("allow" if i < 190 else "block") for i in range(160, 220)]
    assert np.mean(right) > 0.9
    for i, (host, path, rule, verdict) in enumerate(odd.values(), start=len(rows)):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert verdict in (None, got[i]["verdict"])
    assert urls.judge_urls(pages.limit(0), URL_RULES).count() == 0


def spelled(addresses, address):
    """Log-likelihood of ``address`` under a Witten-Bell model of the pairs (address, n)."""
    follows = {}
    for text, n in addresses:
        for i, c in enumerate(text):
            for size in range(min(i, urls.ORDER) + 1):
                after = follows.setdefault(text[i - size:i], {})
                after[c] = after.get(c, 0) + n

    def chance(context, c):
        below = chance(context[1:], c) if context else 1 / urls.ALPHABET
        after = follows.get(context, {})
        return (after.get(c, 0) + len(after) * below) / (sum(after.values()) + len(after)) if after else below

    return sum(math.log(chance(address[max(0, i - urls.ORDER):i], c)) for i, c in enumerate(address))


def test_every_run_of_an_address_has_its_own_weight(spark):
    rng = random.Random(5)
    text = lambda letters: "".join(rng.choices(letters, k=rng.randrange(1, 40)))
    examples = {v: [(text(letters), rng.randrange(1, 4)) for _ in range(400)]
                for v, letters in (("allow", "abcdefghij/"), ("block", "fghijklmno/é"))}
    models = urls.fit_url_models(spark.createDataFrame(
        [(a, v, n) for v, rows in examples.items() for a, n in rows], "address string, verdict string, n long"))
    asked = {text("abcdefghijklmnopqrst/é") for _ in range(200)} | {"z", "zz"}
    addresses = spark.createDataFrame([(a,) for a in asked], "address string")
    expected = {a: (spelled(examples["allow"], a) - spelled(examples["block"], a)) / len(a) for a in asked}
    for limits in (urls.BROADCAST, Limits(broadcast_rows=0)):
        scores = {r["address"]: r["score"] for r in urls.score_urls(addresses, models, limits).collect()}
        assert scores == pytest.approx(expected)
