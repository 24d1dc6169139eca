"""The dataset manifest compared with a tree that is built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest

from quarry.llm import manifest

ROW = "doc_id long, source string, lang string, n_chars long, text string, root string, received_text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and for each leaf the siblings (before, after) on its way up."""
    paths, level, held = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = range(0, len(level), 3)
        for start in runs:
            run = level[start:start + 3]
            for k in range(len(run)):
                for i in held[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        held = [sum(held[s:s + 3], []) for s in runs]
        level = [digest(*level[s:s + 3]) for s in runs]
    return level[0], paths


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in order:
        own = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        trees.append((own, *tree([leaf(r[:5]) for r in own])))
    root, above = tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), up in zip(trees, above):
        for r, path in zip(own, paths):
            node = leaf([*r[:4], r[6]])
            for before, after in path + up:
                node = digest(before, node, after)
            out.append((r[0], leaf(r[:5]), subroot, root, digest(*[a + b for a, b in path + up]), node, node == root))
    return out


@pytest.mark.parametrize("block_levels", [2, 7])
def test_manifest_equals_a_tree_built_node_by_node(spark, block_levels):
    texts = [("line\nbreak", "linebreak"), ("plain", "plain"), (None, None), ("", ""), ("é中\n", "é中")]
    rows = [(i, ["a", "b", "ä", None, ""][min(i % 7, 4)], "en", i, texts[i % 5][0], "extra", texts[i % 5][1]) for i in range(97)]
    rows += [(500, "alone", None, None, "x", None, "x"), (None, "a", "en", 1, "no id", None, "no id"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, ROW).repartition(5)
    got = manifest.check_delivery(docs, {"text": "received_text"}, block_levels=block_levels)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)


def test_one_row_is_its_own_root_and_no_rows_have_none(documents):
    got = manifest.check_delivery(documents(["only"])).first()
    assert got["leaf"] == got["subroot"] == got["root"] == got["folded_root"] and got["verified"]
    assert got["proof_sha256"] == digest()
    assert manifest.check_delivery(documents([])).count() == 0


def test_any_changed_value_is_noticed(documents):
    docs = documents([f"text {i}" for i in range(20)]).selectExpr("*", "IF(doc_id = 7, NULL, lang) AS new_lang", "n_chars + IF(doc_id = 9, 1, 0) AS new_n")
    got = manifest.check_delivery(docs, {"lang": "new_lang", "n_chars": "new_n"}).collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == {7, 9}
