"""Queries without reference SQL, checked against plain-Python recomputations on the smallest tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry import jobs
from quarry.functions.porter import porter_stem
from quarry.functions.stopwords import ENGLISH_STOP_WORDS

STOP = set(ENGLISH_STOP_WORDS)


def _english_terms(text):
    out = []
    for tok in re.findall(r"[A-Za-z0-9]+", text or ""):
        tok = tok.lower()
        if len(tok) > 20 or sum(c.isdigit() for c in tok) > 4 or re.search(r"([a-z])\1\1", tok):
            continue
        if tok in STOP:
            continue
        out.append(porter_stem(tok))
    return out


def _bm25(docs, queries, k=1000, k1=1.2, b=0.75, k3=8.0):
    n = len(docs)
    avg = sum(len(t) for t in docs.values()) / n
    tfs = {d: Counter(t) for d, t in docs.items()}
    df = Counter(term for c in tfs.values() for term in c)
    out = {}
    for qid, terms in queries.items():
        qtf = Counter(terms)
        if not qtf:
            continue
        mx = max(qtf.values())
        scores = {}
        for d, c in tfs.items():
            s, hit = 0.0, False
            for t, q in qtf.items():
                if t in c:
                    hit = True
                    idf = math.log2((n - df[t] + 0.5) / (df[t] + 0.5))
                    w = q / mx
                    s += idf * (k1 + 1) * c[t] / (c[t] + k1 * (1 - b + b * len(docs[d]) / avg)) \
                        * (k3 + 1) * w / (k3 + w)
            if hit:
                scores[d] = round(s, 6)
        ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
        if ranked:
            out[qid] = ranked
    return out


def test_search_bm25_stemmed_matches_python(spark, tiny_dir):
    passages = pq.read_table(f"{tiny_dir}/passages.parquet").to_pylist()
    topics = pq.read_table(f"{tiny_dir}/topics.parquet").to_pylist()
    docs = {}
    for r in passages:
        docs.setdefault(r["docno"], _english_terms(r["text"]))
    # query cleaning only turns punctuation into spaces, which the ASCII tokenizer ignores anyway
    queries = {r["qid"]: _english_terms(r["query"]) for r in topics}
    expected = _bm25(docs, queries)
    got = {}
    for r in jobs.search_bm25_stemmed(spark, tiny_dir).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["docno"], r["score"]))
    assert set(got) == set(expected)
    for qid, ranked in expected.items():
        rows = sorted(got[qid])
        assert [d for _, d, _ in rows] == [d for d, _ in ranked]
        assert [s for _, _, s in rows] == pytest.approx([s for _, s in ranked], abs=1e-6)


def _standin(query, text):
    q = list(dict.fromkeys(re.findall(r"[^\W_]+", (query or "").lower())))
    toks = re.findall(r"[^\W_]+", (text or "")[:2048].lower())
    first = {}
    for i, t in enumerate(toks, start=1):
        first.setdefault(t, i)
    return round(sum(1 + 1 / first[t] for t in q if t in first), 6)


def test_rerank_matches_python(spark, tiny_dir):
    from quarry.operators.rerank import term_overlap_scorer

    cand = jobs.rerank_candidates(spark, tiny_dir).collect()
    by_q = {}
    for r in cand:
        by_q.setdefault(r["qid"], []).append((r["prev_rank"], r["docno"], _standin(r["query"], r["text"])))
    expected = {}
    for qid, rows in by_q.items():
        ordered = sorted(rows, key=lambda x: (-x[2], x[0]))
        expected[qid] = [(i, d, s) for i, (_, d, s) in enumerate(ordered)]
    got = {}
    for r in jobs.rerank(spark, tiny_dir, scorer=term_overlap_scorer()).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["docno"], r["score"]))
    assert set(got) == set(expected)
    for qid in expected:
        assert sorted(got[qid]) == [(i, d, pytest.approx(s, abs=1e-9)) for i, d, s in expected[qid]]


def test_batch_scorer_matches_column_scorer(spark, tiny_dir):
    from quarry.operators.rerank import pair_score, term_overlap_scorer

    pairs = jobs.rerank_candidates(spark, tiny_dir)
    a = pair_score(pairs, term_overlap_scorer("column"), out_col="s").select("qid", "docno", "s")
    b = pair_score(pairs, term_overlap_scorer("batch"), out_col="s").select("qid", "docno", "s")
    assert a.exceptAll(b).count() == 0 and a.count() == b.count() > 0
