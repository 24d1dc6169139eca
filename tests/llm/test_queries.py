"""The corpus queries on whole tables with nulls and repeated rows, against plain-Python versions of their columns."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import queries
from quarry.session import materialize


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(odd_dir):
    """(doc_id, text) of every row, null text as empty."""
    return [(i, t or "") for i, t in duckdb.sql(f"SELECT doc_id, text FROM '{odd_dir}/documents.parquet'").fetchall()]


def test_quality_scores(spark, odd_dir, docs):
    rows = queries.quality_scores(spark, odd_dir).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in docs)
    for r in rows:
        if r["doc_id"] is not None:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)
    label = dict(duckdb.sql(f"SELECT doc_id, quality FROM '{odd_dir}/labels.parquet' WHERE quality IS NOT NULL").fetchall())
    right = [r["predicted"] == label[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in label]
    assert len(right) > 30 and np.mean(right) > 0.95


def test_packed_sequences(spark, odd_dir, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    once = {i for i, n in Counter(i for i, _ in docs).items() if n == 1}
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in docs if i in once}
    covered = Counter()
    for r in queries.packed_sequences(spark, odd_dir).where("doc_id IS NOT NULL").collect():
        if r["doc_id"] in once:
            own = ids[r["doc_id"]]
            assert r["doc_tokens"] == len(own)
            assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
            covered[r["doc_id"]] += r["length"]
    assert covered == {i: len(t) for i, t in ids.items()}


def test_shards(spark, odd_dir, docs):
    rows = queries.shards(spark, odd_dir).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs)
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(16)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_personal_data_spans(spark, odd_dir, docs):
    def luhn(digits):
        return sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))) % 10 == 0

    def base(text):
        found = []
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                              ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c in "0123456789"]
                if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                    found.append(f"{kind}:{m.start()}:{m.end()}")
        return sha256(",".join(found).encode()).hexdigest()

    got = Counter((r["doc_id"], r["base_sha256"]) for r in queries.personal_data_spans(spark, odd_dir).collect())
    assert got == Counter((i, base(t)) for i, t in docs)


def test_pipeline_follows_documents_through_all_stages(spark, odd_dir):
    kept, sizes = spark.read.parquet(f"{odd_dir}/documents.parquet"), []
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, materialize(stage(spark, kept, odd_dir))
        assert kept.columns == columns, name
        assert kept.select("doc_id").exceptAll(before.select("doc_id")).isEmpty() or name == "source mixing"
        assert kept.join(before, "doc_id", "left_anti").where("doc_id IS NOT NULL").isEmpty(), name
        sizes.append(kept.count())
    assert sizes[0] > sizes[1] >= sizes[2] > 0
    packed = corpus_pipeline.run(spark, odd_dir)
    # Every copy of a document that was mixed in is packed whole.
    tokens = packed.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens"))
    copies = kept.groupBy("doc_id").agg(F.count("*").alias("count"), F.countDistinct(F.coalesce("text", F.lit(""))).alias("texts"))
    copies = copies.where("texts = 1")  # some ids were given to several documents
    assert tokens.join(copies, "doc_id").where("packed <> tokens * count").isEmpty()
    assert copies.where("doc_id IS NOT NULL").join(tokens, "doc_id", "left_anti").isEmpty()
