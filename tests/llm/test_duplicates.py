"""Exact and near duplicates against direct comparisons of all texts."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, simhash
from quarry.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = ["A b", "a B", "É", "é", None, "", " ", "long " * 50_000, "x", "X", "x", "İ", "i̇"]


def expected_exact(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)


def test_exact_duplicates(documents):
    got = exact_dedup.exact_duplicates(documents(TEXTS)).collect()
    assert sorted(map(tuple, got)) == expected_exact(enumerate(TEXTS))


def test_colliding_digests_never_merge_texts(documents):
    got = exact_dedup.exact_duplicates(documents(TEXTS), digest=lambda t: F.length(t) % 2).collect()
    assert sorted(map(tuple, got)) == expected_exact(enumerate(TEXTS))


def test_one_copy_of_each_text_stays_with_all_columns(documents):
    docs = documents([*enumerate(TEXTS), (8, "x"), (10, "x"), (10, "x"), (None, "only here"), (None, "only here"), (None, "x")])
    docs = docs.withColumn("keep_id", F.lit("mine")).withColumn("digest", F.lit(1))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], (r["text"] or "").translate(LOWER)) for r in kept.collect()]
    assert len(rows) == len({t for _, t in rows}) == len({(t or "").translate(LOWER) for t in TEXTS}) + 1
    assert (10, "x") in rows and (None, "only here") in rows


def test_no_documents(documents):
    none = documents(["x"]).limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates(documents):
    rng = random.Random(5)
    texts = [None, "", " \t", "One", "one", "one two", "a\u00a0b c d", "É a b c"]
    for _ in range(6):  # families of long texts in which one word changes
        words = [rng.choice(["red", "green", "blue", "grey"]) + str(rng.randrange(50)) for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts)).collect()}
    values = [plain_simhash(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i]["component_id"] for i in range(len(texts))] == components(values, 3)
    kept = simhash.drop_near_duplicates(documents(texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(components(values, 3)))


def test_large_shards_are_cut_without_losing_links(spark):
    rng = random.Random(1)
    near = [rng.getrandbits(64)]
    for _ in range(150):  # a chain and a cloud around it
        near.append(rng.choice(near) ^ sum(1 << b for b in rng.sample(range(64), 3)))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in near + [rng.getrandbits(63) for _ in range(50)]})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    shards = simhash._in_shards(table, 3, 4).groupBy("mask", "bits").agg(F.collect_set("fingerprint").alias("of")).collect()
    met = {frozenset(p) for s in shards for i, a in enumerate(s["of"]) for p in ((a, b) for b in s["of"][i + 1:])}
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                assert frozenset((a, b)) in met


def test_bk_trees_find_all_pairs_in_blocks_of_any_size():
    rng = np.random.default_rng(0)
    items = np.unique(rng.integers(0, 1 << 12, 400, dtype=np.uint64))
    groups = np.sort(rng.integers(0, 5, len(items)))
    expected = {(i, j) for i in range(len(items)) for j in range(i + 1, len(items))
                if groups[i] == groups[j] and int(items[i] ^ items[j]).bit_count() <= 3}
    for block in (16, 1 << 19):
        found = [(int(min(p)), int(max(p))) for a, b in simhash.BkForest(items, groups).links(3, block) for p in zip(a, b)]
        assert len(found) == len(set(found)) and set(found) == expected


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 3), (200, 200), (300, 299)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {299: 299, 300: 299}
