"""Fingerprints, personal data, page text and the quality model on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import main_text, personal_data, quality, syncmers


def test_selected_runs_depend_on_their_own_words_only(spark, documents):
    rng = random.Random(0)
    words = [f"w{rng.randrange(200)}" for _ in range(120)]
    passage = " ".join(words[40:80])
    rows = documents([" ".join(words), passage, "a b", "", None, "中文没有空格", " ".join(words)]).select(
        "doc_id", syncmers.anchors(F.col("text")).alias("a"), syncmers.fingerprint(F.col("text")).alias("s")).orderBy("doc_id").collect()
    whole, part = ({(a["position"], a["hash"]) for a in r["a"]} for r in rows[:2])
    assert {(p + 40, h) for p, h in part} == {(p, h) for p, h in whole if 40 <= p <= 80 - syncmers.K}
    assert 0.2 < len(whole) / len(words) < 0.8
    assert len(rows[2]["a"]) == 1 and rows[3]["a"] == rows[4]["a"] == [] and len(rows[5]["a"]) > 0
    assert rows[0]["s"] == rows[6]["s"] and len(rows[0]["s"]) == len(whole)
    # All entries of the passage but its last, which names an anchor outside it, are in the whole text, in the same order.
    inner = rows[1]["s"][:-1]
    assert any(rows[0]["s"][i:i + len(inner)] == inner for i in range(len(whole)))


def test_long_texts_show_small_changes_and_short_shared_passages(documents):
    rng = random.Random(3)
    one, other = ([f"w{rng.randrange(10**6)}" for _ in range(20_000)] for _ in range(2))
    changed = [f"new{i}" if i % 400 == 7 else w for i, w in enumerate(one)]
    shared = other[:9000] + one[500:550] + other[9050:]
    a, b, c = F.split("text", "#")[0], F.split("text", "#")[1], F.split("text", "#")[2]
    texts = documents(["#".join(" ".join(words) for words in (one, changed, shared))]).select(
        *[syncmers.fingerprint(t).alias(n) for n, t in (("a", a), ("b", b), ("c", c))])
    row = texts.select("a", "b", syncmers.likeness(F.col("a"), F.col("b")).alias("near_changed"),
                       syncmers.likeness(F.col("a"), F.col("c")).alias("near_shared")).first()
    assert row["a"] != row["b"] and 0.95 < row["near_changed"] < 1
    assert 0 < row["near_shared"] < 0.01


def test_likeness_depends_on_the_order_of_passages(documents):
    rng = random.Random(4)
    parts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(6)]
    a, b = F.split("text", "#")[0], F.split("text", "#")[1]
    for other, low, high in ((parts, 1, 1), (parts[3:] + parts[:3], 0.9, 0.999), (parts[::-1], 0.6, 0.97)):
        docs = documents([" ".join(parts) + "#" + " ".join(other)])
        assert low <= docs.select(syncmers.likeness(syncmers.fingerprint(a), syncmers.fingerprint(b))).first()[0] <= high


def test_rows_that_share_an_id_have_an_order(documents, monkeypatch):
    monkeypatch.setattr(syncmers, "FEWEST_RANGES", 5)
    rng = random.Random(6)
    rows = [(rng.choice([None, 1, 2, -3]), " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(40)))) for _ in range(60)]
    docs = documents(rows + rows[:3])
    expected = sorted(syncmers.compare_with_edits(docs.coalesce(1)).collect(), key=str)
    assert len(expected) == 63
    assert sorted(syncmers.compare_with_edits(docs.orderBy(F.rand(1)).repartition(7)).collect(), key=str) == expected


def test_each_text_is_edited_with_the_next_one(documents):
    rng = random.Random(1)
    texts = {i * 7 - 30: " ".join(f"w{rng.randrange(500)}é" for _ in range(rng.randrange(60))) for i in range(40)}
    got = {r["doc_id"]: r for r in syncmers.compare_with_edits(documents(list(texts.items()))).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        cut = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - cut] + texts[following][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(texts[i])
    long = [r for r in got.values() if r["n_chars"] > 100]
    assert all(r["near_edited"] > r["near_next"] for r in long)
    alone = syncmers.compare_with_edits(documents([(5, "one text of its own")])).first()
    assert alone["near_next"] == 1.0
    assert syncmers.compare_with_edits(documents([(5, "x")]).limit(0)).count() == 0
    assert syncmers.compare_with_edits(documents([(None, "a"), (None, None), (1, "b")])).count() == 3


# Patterns of the common kinds, searched in the whole text.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def searched(text):
    def valid(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_anchors_find_what_searching_the_whole_text_finds():
    # Made-up identifiers, whole and broken.
    parts = ["a", "@", ".", "1", "2", "23", "4111111111111111", " ", "-", "+", "(", "b.c", "@x.y", "255", "é", "1.2.3.4"]
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == searched(text)


def test_announced_identifiers(documents):
    # All values are made up for the test.
    texts = ['token = "1eb9c654e721b4f812088970"', "https://ann:pass1@host.example/x", "IBAN: DE89 3704 0044 0532 0130 00.",
             "the token of thanks = nothing", "no data, at 12:30", None, ""]
    rows = personal_data.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    found = [[(s["kind"], (texts[r["doc_id"]])[s["start"]:s["end"]]) for s in r["spans"]] for r in rows]
    assert found[0] == [("secret", "1eb9c654e721b4f812088970")]
    assert ("login", "ann:pass1") in found[1]
    assert ("iban", "DE89 3704 0044 0532 0130 00") in found[2]
    assert found[3:] == [[], [], [], []]


def test_account_ends_at_the_length_of_its_country():
    # Published sample accounts; the text around them is made up for the test.
    for account in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO9386011117947", "GB29 NWBK 6016 1331 9268 19"):
        for after in ("", ".", " BIC COBADEFFXXX", " 12 EUR", " A", "\n"):
            assert ("iban", 6, 6 + len(account)) in personal_data.find_spans(f"IBAN: {account}{after}")
        assert "iban" not in {s[0] for s in personal_data.find_spans(f"IBAN: {account}7")}
    assert "iban" not in {s[0] for s in personal_data.find_spans("IBAN: DE88370400440532013000 BIC")}


PAGE = """<html><head><title>x</title><script>var a = "</p>";</script></head><body><header><h1>Site name</h1></header>
<div id="cookie-notice">We use cookies, accept?</div><div class="menu"><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div>
<div id=wrap><div class="post"><h2>Title of it</h2><p>A first paragraph, with text &amp; more. It goes on.<p><b>Second   para&nbsp;graph</b>; has<br>text.</p>
<ul><li>item one<li>item two</ul></div><div class="sidebar"><p>Sidebar text, long enough to be, well, text. Really.</p></div>
<div class=comments><p>I, a reader, think: no!</p></div></div><form><label>Name</label></form><footer>&copy; me</footer></body></html>"""


def test_article_without_what_surrounds_it(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<article>Short</article>")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    text = "Title of it\n\nA first paragraph, with text & more. It goes on.\n\nSecond para graph; has text.\n\nitem one\n\nitem two"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("Short", 5)}


BODY = "".join(f"<p>Paragraph {i} of the text, with commas, and more. It goes on, and on.</p>" for i in range(40))


def test_title_lead_and_short_sections_belong_to_the_article():
    menu = "<nav><a href=a>One</a></nav>"
    for tag in ("article", "div"):
        got = main_text.main_text(f"<body>{menu}<{tag}><h1>Title</h1><p>Lead</p><div>{BODY}</div></{tag}></body>")
        assert got.startswith("Title\n\nLead\n\nParagraph 0") and "Paragraph 39" in got and "One" not in got
    short = "<section><p>A short section, with a sentence of its own. And one more, to end.</p></section>"
    got = main_text.main_text(f"<body>{menu}<div><section>{BODY}</section>{short}</div></body>")
    assert got.startswith("Paragraph 0") and got.endswith("to end.")


def test_element_with_most_of_the_content_is_not_beside_it():
    aside = "<div class=sidebar><p>Sidebar text, long enough to be, well, text.</p></div>"
    for start, end in (("<div class='content with-sidebar'>", "</div>"), ("<div class='post has-comments'>", "</div>"),
                       ("<form action=x>", "</form>")):
        got = main_text.main_text(f"<body>{start}<div>{BODY}</div>{aside}{end}<footer>Imprint</footer></body>")
        assert got.startswith("Paragraph 0") and got.endswith("on, and on.") and got.count("Paragraph") == 40


def test_head_without_end_tag():
    for start in ("<html><head><title>T</title>", "<html><head><meta charset=utf-8>", "<title>T</title>"):
        for body in (f"<body><article>{BODY}</article>", f"<div>{BODY}</div>"):
            got = main_text.main_text(start + body)
            assert got.startswith("Paragraph 0") and got.count("Paragraph") == 40
    assert main_text.main_text("<head>Just text, without any tags.").startswith("Just text")


def test_names_that_say_more_than_a_listed_word():
    section = "<section {}><p>Prices of shares rose, then fell.</p></section>"
    for name in ("id=share-prices", "id=social-policy", "class='notice-periods wide'", "class=ad-hoc-networks"):
        for tag in ("article", "div"):
            got = main_text.main_text(f"<body><{tag}><div>{BODY}</div>{section.format(name)}<div>{BODY}</div></{tag}></body>")
            assert "then fell" in got and got.count("Paragraph") == 80
    for name in ("class=share-buttons", "id=related", "class='comment-list'", "class=cookie-notice"):
        got = main_text.main_text(f"<body><article><div>{BODY}</div>{section.format(name)}</article></body>")
        assert "then fell" not in got and got.count("Paragraph") == 40


def test_page_without_article_element():
    menu = "<ul><li><a href=a>Home</a><li><a href=b>Products and services</a></ul>"
    for start, end in (("", ""), ("<div>", "</div>"), ("<div id=page><div>", "</div></div>")):
        got = main_text.main_text(f"<body>{start}{menu}<h1>Title</h1><p>Lead</p>{BODY}<h2>More</h2><div>{BODY}</div>{menu}"
                                  f"<div>&copy; 2024 Example Company</div>{end}</body>")
        assert got.startswith("Title\n\nLead\n\nParagraph 0") and "More" in got and got.endswith("on, and on.")
        assert got.count("Paragraph") == 80 and "Home" not in got and "Company" not in got


def test_deeply_nested_pages_take_little_time():
    for page in ("<div>" * 20_000 + BODY, "<div>Some text, here. " * 20_000, "<b>" * 20_000 + BODY, "<div><h1>t</h1>text, more. " * 8000,
                 "<article>" * 20_000 + BODY):
        before = time.process_time()
        assert main_text.main_text(page)
        assert time.process_time() - before < 10


def invented(rng, good):
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
    if not good:
        words = [w + "###" for w in words] if rng.random() < 0.5 else words[:3] * 40
    return " ".join(words) + "."


def test_quality_model_is_right_on_texts_it_has_not_seen(spark, documents):
    rng = random.Random(2)
    texts = [invented(rng, i % 4 != 0) for i in range(400)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 300)] + [(None, 1), (1, None), (9999, 0)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).where("doc_id >= 300").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 4 != 0) for r in scores]) > 0.97
    odd = documents([None, "", "\n", "é" * 100_000])
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(F.col("text"), model)).collect())
    assert quality.keep_good_text(docs, model).columns == docs.columns


def test_quality_model_without_labels_scores_all_texts_alike(spark, documents):
    docs = documents(["a b", "c"])
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()} == {0.5}
