"""Packing: the pieces put together again are the documents, and no token is padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_those_of_the_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "PART_CHARS", 16)  # cut often
    tokenizer, encoder, rng = Tokenizer.from_file(vocabulary), packing.load_encoder(vocabulary), random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "a", "Word", "é", "中", "12", "'s", "'", ".", "***", "<|endoftext|>", "🙂"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(40)))
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + " " * 2_000_000 + "b", "x y " * 90_000 + " \n" * 100_000 + "<|endoftext|>"])
def test_white_space_of_any_length_is_encoded(vocabulary, text):
    expected = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(vocabulary).ids(text).tolist() == expected


@pytest.mark.parametrize("lengths", [[], [1], [2048], [5000, 1, 1], [300] * 40, list(range(1, 400)), [2047] * 9, [1] * 3000])
def test_every_token_has_one_place_and_every_window_is_full(lengths):
    pieces, sizes = packing.plan_windows(lengths)
    seen = [np.zeros(n, int) for n in lengths]
    windows = [np.zeros(s, int) for s in sizes]
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        seen[doc][start:start + length] += 1
        windows[sequence][offset:offset + length] += 1
    assert all((s == 1).all() for s in seen) and all((w == 1).all() for w in windows)
    assert all(s <= 2048 and s & (s - 1) == 0 for s in sizes)


def test_steps_cost_about_the_same():
    rng = random.Random(0)
    pieces, sizes = packing.plan_windows([rng.randrange(1, 6000) for _ in range(2000)])
    steps = packing.balance_steps(pieces, sizes, 1 << 17)
    tokens = np.bincount(steps, weights=sizes)
    assert len(tokens) > 20 and tokens.max() < 1.2 * tokens.min()


def test_packed_documents_can_be_put_together(documents, vocabulary):
    texts = [None, "", "a <|endoftext|> b", " " * 2_000_000, "word " * 5000, "a", *(f"text {i} " * i for i in range(60))]
    docs = documents(texts).repartition(3)
    rows = packing.pack_documents(docs, vocabulary, run_tokens=4096).toPandas()
    encoder = packing.load_encoder(vocabulary)
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("start")
        whole = encoder.ids(text or "").tobytes() + np.array([1], "<u4").tobytes()
        assert b"".join(own.ids) == whole and (own.doc_tokens == len(whole) // 4).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == own.sequence_length.iloc[0] and own.step_id.nunique() == 1
    # A document delivered twice is packed twice; an empty table gives nothing.
    assert packing.pack_documents(documents([(1, "a b"), (1, "a b"), (None, "c")]), vocabulary).count() >= 3
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
