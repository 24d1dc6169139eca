"""Judgments carried to near copies, against a comparison of every pair of passages."""

from __future__ import annotations

import random

from quarry.config import Limits
from quarry.operators.index import index_in_memory
from quarry.operators.near_copies import carry_judgments

WORDS = [a + b + c for a in "bdfgklm" for b in ("ar", "el", "ion", "ut") for c in ("ba", "do", "ki", "pe", "su")]


def changed(words, rng, edits):
    """A made-up near copy: some words replaced, one repeated, all in another order."""
    words = list(words)
    for i in rng.sample(range(len(words)), edits):
        words[i] = rng.choice(WORDS)
    rng.shuffle(words)
    return [*words, words[0].upper()]


def made_up_corpus():
    rng = random.Random(5)
    texts = {}
    for family in range(25):
        base = rng.sample(WORDS, rng.choice([3, 9, 10, 19, 40, 60]))
        for copy in range(rng.choice([1, 3, 8])):
            texts[f"d{family}-{copy}"] = " ".join(changed(base, rng, min(copy % 5, len(base) // 5)))
    texts |= {"empty": "", "stop": "the of", "stop2": "of the", "null": None}
    docnos = sorted(texts)
    qrels = {(f"q{i % 7}", rng.choice(docnos)): rng.choice([0, 1, 2, 3]) for i in range(120)}
    qrels |= {("q1", "stop"): 2, ("q1", "not-a-passage"): 3}
    return texts, qrels


def all_pairs(texts, qrels, least):
    sets = {d: set((t or "").lower().split()) - {"the", "of"} for d, t in texts.items()}
    best = {}
    for (qid, source), label in qrels.items():
        for docno, terms in sets.items():
            judged = sets.get(source)
            if not judged or not terms or (qid, docno) in qrels:
                continue
            likeness = len(terms & judged) / len(terms | judged)
            if likeness >= least:
                found = (-likeness, -label, source)
                best[qid, docno] = min(best.get((qid, docno), found), found)
    return {(qid, docno, -label, source, -likeness) for (qid, docno), (likeness, label, source) in best.items()}


def test_equals_the_comparison_of_all_pairs(spark):
    texts, qrels = made_up_corpus()
    postings = index_in_memory(spark.createDataFrame(list(texts.items()), "docno string, text string")).postings
    judged = spark.createDataFrame([(*pair, label) for pair, label in qrels.items()], "qid string, docno string, label int")
    expected = all_pairs(texts, qrels, 0.9)
    assert len(expected) > 50 and len({row[4] for row in expected}) > 3
    for limits in (Limits(), Limits(broadcast_rows=0)):
        found = carry_judgments(postings, judged, 0.9, limits).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert carry_judgments(postings, judged.limit(0)).count() == 0
    assert carry_judgments(postings.limit(0), judged).count() == 0
