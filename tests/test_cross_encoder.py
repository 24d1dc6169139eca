"""Re-ranking with the cross-encoder that is stored beside the passages."""

from __future__ import annotations

import numpy as np
import onnxruntime as ort
import pandas as pd
import pyarrow.parquet as pq
import tokenizers
from tokenizers import Tokenizer

from quarry import jobs
from quarry.functions.porter import porter_stem
from quarry.operators.rerank import BatchScorer, load_cross_encoder, pair_score
from quarry.plans import pipelines
from quarry.sources.tables import load


def test_scores_are_the_models(spark, tiny_dir):
    stored = pq.read_table(f"{tiny_dir}/reranker_model.parquet").to_pylist()[0]
    tokenizer, network = Tokenizer.from_str(stored["tokenizer"]), ort.InferenceSession(stored["onnx"])
    ranked = jobs.search_bm25_rerank(spark, tiny_dir).toPandas()
    assert len(ranked) > 100
    for row in ranked.sample(40, random_state=0).itertuples():  # each pair alone, without padding
        pair = tokenizer.encode(row.query, row.text or "")
        n = sum(pair.attention_mask)
        feed = {"input_ids": [pair.ids[:n]], "attention_mask": [pair.attention_mask[:n]], "token_type_ids": [pair.type_ids[:n]]}
        logit = network.run(None, {k: np.array(v, np.int64) for k, v in feed.items()})[0].ravel()[0]
        assert abs(row.score - logit) < 1e-9
    for _, own in ranked.sort_values("rank").groupby("qid"):
        assert own.score.is_monotonic_decreasing and own["rank"].tolist() == list(range(len(own)))


def test_a_model_batch_holds_texts_of_like_length(spark):
    # the score is the longest text of its batch, which all others are padded to
    scorer = BatchScorer(lambda: lambda q, t: np.full(len(t), t.str.len().max()))
    pairs = spark.createDataFrame([("q", "a" * (1 + i % 2 * 99)) for i in range(32)], "query string, text string").coalesce(1)
    assert all(len(r["text"]) == r["model_score"] for r in pair_score(pairs, scorer).collect())


def test_a_text_in_many_pairs_is_tokenized_once(tiny_dir, monkeypatch):
    stored = pq.read_table(f"{tiny_dir}/reranker_model.parquet").to_pylist()[0]
    encoded = []

    class Counting:
        def __init__(self, text):
            self.own = Tokenizer.from_str(text)

        from_str = from_file = classmethod(lambda cls, text: cls(text))

        def encode(self, *texts, **options):
            encoded.append(texts)
            return self.own.encode(*texts, **options)

        def __getattr__(self, name):
            return getattr(self.own, name)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    score = load_cross_encoder.__wrapped__(stored["onnx"], stored["tokenizer"], 512, 16)
    scores = score(pd.Series([f"query {i % 20}" for i in range(100)]), pd.Series([f"passage {i // 20}" for i in range(100)]))
    assert len(scores) == 100 and len(encoded) == 20 + 5


def test_special_tokens_are_looked_up_once(tiny_dir, monkeypatch):
    stored = pq.read_table(f"{tiny_dir}/reranker_model.parquet").to_pylist()[0]
    tokenizer, network = Tokenizer.from_str(stored["tokenizer"]), ort.InferenceSession(stored["onnx"])
    tokenizer.enable_truncation(max_length=64)
    joined = []

    class Counting:
        def __init__(self, text):
            self.own = Tokenizer.from_str(text)

        from_str = from_file = classmethod(lambda cls, text: cls(text))

        def post_process(self, *texts):
            joined.append(texts)
            return self.own.post_process(*texts)

        def __getattr__(self, name):
            return getattr(self.own, name)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    score = load_cross_encoder.__wrapped__(stored["onnx"], stored["tokenizer"], 64, 16)
    # an empty text and one that must be cut go through the tokenizer
    queries, passages = ["how long", "", *["what is it"] * 50, "why"], ["it is", "a word", *[f"word {i}" for i in range(50)], "word " * 200]
    scores = score(pd.Series(queries), pd.Series(passages))
    assert len(joined) <= 3
    for query, passage, found in zip(queries, passages, scores):
        pair = tokenizer.encode(query, passage)
        n = sum(pair.attention_mask)
        feed = {"input_ids": [pair.ids[:n]], "attention_mask": [pair.attention_mask[:n]], "token_type_ids": [pair.type_ids[:n]]}
        assert abs(found - network.run(None, {k: np.array(v, np.int64) for k, v in feed.items()})[0].ravel()[0]) < 1e-6


def test_a_score_does_not_depend_on_the_batch(tiny_dir):
    stored = pq.read_table(f"{tiny_dir}/reranker_model.parquet").to_pylist()[0]
    texts = pq.read_table(f"{tiny_dir}/passages.parquet")["text"].to_pandas().dropna()
    pairs = pd.DataFrame({"text": texts.to_list() * 8, "query": [f"how long does {i % 8}" for i in range(len(texts) * 8)]})
    score = load_cross_encoder(stored["onnx"], stored["tokenizer"], 512, 16)
    by_length = pairs.loc[pairs.text.str.len().sort_values().index]
    assert (pd.Series(score(by_length["query"], by_length.text), by_length.index).sort_index() == score(pairs["query"], pairs.text)).all()


def test_a_pair_in_two_rankings_is_scored_once(spark, tiny_dir):
    # every call gives other scores, so only a pair that is scored once has the same score in both rankings
    scorer = BatchScorer(lambda: lambda q, t: np.random.default_rng().random(len(t)))
    runs = pipelines.method_runs(jobs.corpus_index(spark, tiny_dir), load(spark, tiny_dir, "topics"), scorer)
    both = runs["bm25_rerank"].toPandas().merge(runs["bm25_rm3_rerank"].toPandas(), on=["qid", "docno"])
    assert len(both) > 10 and (both.score_x == both.score_y).all()


def test_a_long_run_of_y_is_stemmed():
    assert porter_stem("y" * 5000)
