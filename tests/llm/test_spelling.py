"""Spelling variants compared with a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from quarry.llm import spelling


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, min_letters, min_count):
    lower = {i: i + 32 for i in range(65, 91)}
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= min_letters)
    n = {w: c for w, c in n.items() if c >= min_count}
    near = {w: set() for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def found(docs, **settings):
    rows = spelling.spelling_variants(docs, **settings).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {(r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


@pytest.mark.parametrize("cell_words", [7, 20_000])
def test_variants_equal_those_of_a_search_over_all_pairs(documents, cell_words):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcé", k=rng.randrange(2, 7))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(150)], k=40)) for _ in range(60)]
    texts += [None, "", "12 34", "ABCAB abcab ÀBCAB àbcab", "z" * 300, "z" * 299, ("z" * 299 + " ") * 3, texts[0], texts[0]]
    got = found(documents(texts), min_letters=3, min_count=1, cell_words=cell_words)
    assert got == expected(texts, 3, 1)


def test_words_follow_their_forms_to_the_last(documents):
    texts = ["color colour colours " + "colours colour " * 3 + "colours " * 12, "colour"]
    got = {w: (form, root) for w, form, root, *_ in found(documents(texts), min_count=1)}
    assert got == {"color": ("colour", "colours"), "colour": ("colours", "colours"), "colours": (None, "colours")}


def test_tables_without_words_give_no_rows(documents):
    assert found(documents([])) == found(documents([None, "", "a b", "rare words only"])) == set()


def test_the_driver_cuts_crowded_lengths_into_cells(documents):
    words = documents([f"{a}{b}{c}xy" for a in "abcdef" for b in "abcdef" for c in "abcdef"]).selectExpr("text AS word", "1L AS n")
    cells = spelling.cut_into_cells(words, 20)
    held = Counter(path for path, rows in cells.of(5, spelling.letter_counts([r["word"] for r in words.collect()]), False) for _ in rows)
    assert sum(held.values()) == 216 and max(held.values()) <= 20
