"""Compression bands: counts against plain definitions, and which texts pass."""

from __future__ import annotations

import base64
import random
import re

import pytest

from quarry.llm import compression

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("etaoinshrdlucmfw", k=RNG.randrange(2, 9))) for _ in range(3000)]


def prose(n, rng=RNG):
    return " ".join(rng.choices(WORDS, weights=[1 / (i + 3) for i in range(len(WORDS))], k=n))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def judged(docs):
    return {r["doc_id"]: r for r in compression.judge_texts(docs).collect()}


def test_counts_equal_their_definitions(documents):
    rng = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\v", " ", " ", "é", "中", "#", "*", "a b c", "\r\n", "🙂"]
    texts = [None, "", " \n ", "x\nx\n x\nx", *("".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300))]
    got = judged(documents(texts))
    for i, text in enumerate(texts):
        counts = plain_counts(text)
        assert tuple(got[i])[1:6] == counts
        assert got[i]["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


@pytest.mark.parametrize("words", [60, 150, 600, 3000, 40_000])
def test_prose_passes_at_every_length(documents, words):
    assert all(r["kept"] for r in judged(documents([prose(words) for _ in range(20)])).values())


def test_repetitive_and_incompressible_texts_go(documents):
    noise = base64.b64encode(RNG.randbytes(60_000)).decode()
    page = prose(400)
    texts = {
        "one paragraph over and over": "\n".join([page] * 30),
        "numbered copies of a line": "\n".join(f"{i} the same offer is open until monday {i}" for i in range(400)),
        "encoded data in lines": "\n".join(noise[i:i + 76] for i in range(0, len(noise), 76)),
        "prose before a longer dump": prose(1000) + " " + " ".join(noise[i:i + 60] for i in range(0, 20_000, 60)),
    }
    got = judged(documents(list(texts.values())))
    assert [name for i, name in enumerate(texts) if got[i]["kept"]] == []


def test_repeated_rows_very_long_texts_and_no_rows(documents):
    docs = documents([(1, prose(500_000)), (2, "word " * 300_000), (3, None), (3, None)]).selectExpr("*", "1 AS ratio", "2 AS m")
    rows = compression.judge_texts(docs).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in rows) == [(1, True), (2, False), (3, False), (3, False)]
    assert compression.judge_texts(docs.limit(0)).count() == 0
