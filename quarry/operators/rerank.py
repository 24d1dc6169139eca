"""Second-stage re-ranking with a pluggable pair scorer.

A scorer turns (query, passage) pairs into scores.  Two kinds exist:

* a *column scorer* builds a Spark expression from the two columns and
  stays inside whole-stage code generation;
* a *batch scorer* is a factory returning ``f(queries, passages) -> scores``
  on pandas Series.  It runs in an iterator pandas UDF: the factory is called
  once per Python worker (a model loads once, not per batch), and Arrow
  batches are cut into model batches of ``batch_size`` pairs.

``cross_encoder_scorer`` adapts an exported cross-encoder (ONNX model plus
tokenizer files) to the batch interface.  ``term_overlap_scorer`` is a
deterministic lexical stand-in with both a column and a batch form; it
exists to test the distributed path and says nothing about ranking quality.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits, RerankParams
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small
from quarry.functions.text import UNICODE_TOKEN

# Pairs that one task scores with a model, about: a model's time goes by pairs, not by bytes.
# Fewer pairs than that for every core are cut into smaller tasks, down to the second number.
PAIRS_PER_TASK = 5_000
FEWEST_PAIRS = 250
# Pairs among which those of one passage go to one task, about.
PAIRS_PER_SLICE = 2_000_000
# Texts whose tokens a Python worker keeps.
TOKENIZED_TEXTS = 1_000
# Decimals of a model's score.
SCORE_DECIMALS = 9

BatchFn = Callable[[pd.Series, pd.Series], np.ndarray]


@dataclass(frozen=True)
class ColumnScorer:
    """Scorer written as a Spark expression of (query, passage) columns."""

    build: Callable[[Column, Column], Column]
    name: str = "column"


@dataclass(frozen=True)
class BatchScorer:
    """Scorer run in Python on batches; ``factory()`` is called once per worker."""

    factory: Callable[[], BatchFn]
    name: str = "batch"


# ---------------------------------------------------------------- stand-in scorer

def _overlap_column(query: Column, passage: Column, max_chars: int = 2048) -> Column:
    """Sum over distinct query tokens found in the passage of 1 + 1/p (p: first 1-based position)."""
    q = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(query, F.lit(""))), F.lit(UNICODE_TOKEN), 0))
    p = F.regexp_extract_all(F.lower(F.substring(F.coalesce(passage, F.lit("")), 1, max_chars)),
                             F.lit(UNICODE_TOKEN), 0)
    score = F.aggregate(
        q, F.lit(0.0),
        lambda acc, t: acc + F.when(F.array_position(p, t) > 0,
                                    F.lit(1.0) + F.lit(1.0) / F.array_position(p, t)).otherwise(F.lit(0.0)),
    )
    return F.round(score, 6)


_TOKEN_RE = re.compile(r"[^\W_]+")


def _overlap_batch_factory(max_chars: int = 2048) -> Callable[[], BatchFn]:
    def factory() -> BatchFn:
        def score(queries: pd.Series, passages: pd.Series) -> np.ndarray:
            out = np.empty(len(queries), dtype="float64")
            for i, (q, t) in enumerate(zip(queries, passages)):
                q_toks = dict.fromkeys(_TOKEN_RE.findall((q or "").lower()))
                first: dict[str, int] = {}
                for pos, tok in enumerate(_TOKEN_RE.findall((t or "")[:max_chars].lower()), start=1):
                    first.setdefault(tok, pos)
                s = sum(1.0 + 1.0 / first[tok] for tok in q_toks if tok in first)
                out[i] = round(s, 6)
            return out
        return score
    return factory


def term_overlap_scorer(kind: str = "column", max_chars: int = 2048):
    """Deterministic lexical stand-in for a neural pair scorer.

    For each distinct query token found in the first ``max_chars``
    characters of the passage it adds ``1 + 1/p``, p the token's first
    1-based position; stop words are kept; rounded to 6 decimals.
    """
    if kind == "column":
        return ColumnScorer(lambda q, p: _overlap_column(q, p, max_chars), "term_overlap")
    if kind == "batch":
        return BatchScorer(_overlap_batch_factory(max_chars), "term_overlap")
    raise ValueError("kind must be 'column' or 'batch'")


# ---------------------------------------------------------------- cross-encoder adapter

def cross_encoder_scorer(model: str | bytes, tokenizer: str, max_length: int = 512, batch_size: int = 16) -> BatchScorer:
    """Cross-encoder in ONNX form with the tokenizer it was trained with.

    ``model`` is the network itself or the path of its file, which every
    executor can open; ``tokenizer`` is the content or the path of its
    ``tokenizer.json``.  Small models are best passed as they are: they then
    travel with the tasks.  Needs ``onnxruntime`` and ``tokenizers`` on the
    executors.  A Python worker loads a model once and runs it on one thread,
    since Spark already keeps every core busy.  Queries and passages are
    tokenized apart and then joined, so that a text in many pairs is tokenized
    once.  The score is the first output logit per pair, rounded to 9 decimals.
    """
    version = hashlib.sha256(model if isinstance(model, bytes) else model.encode()).hexdigest()
    return BatchScorer(partial(load_cross_encoder, model, tokenizer, max_length, batch_size), f"cross_encoder:{version[:12]}")


@dataclass(frozen=True)
class _PairFrame:
    """The special tokens before, between and after the two texts of a pair, and the type ids of all five parts."""

    ids: tuple[np.ndarray, np.ndarray, np.ndarray]
    special_types: tuple[np.ndarray, np.ndarray, np.ndarray]
    text_types: tuple[np.ndarray, np.ndarray]

    def types(self, n_first: int, n_second: int) -> list[np.ndarray]:
        before, between, after = self.special_types
        return [before, self.text_types[0][:n_first], between, self.text_types[1][:n_second], after]


def _pair_frame(tokenizer, first, second, max_length: int) -> _PairFrame | None:
    """What ``tokenizer`` puts around any two texts, seen from one pair; None if it does more than that.

    Token ids are joined faster by it than by the tokenizer.
    """
    pair = tokenizer.post_process(first, second)
    n, m, special = len(first.ids), len(second.ids), pair.special_tokens_mask
    if not n or not m or special.count(0) != n + m:
        return None
    a = special.index(0)
    b = special.index(0, a + n) if 0 in special[a + n:] else len(special)
    if pair.ids[a:a + n] != first.ids or pair.ids[b:b + m] != second.ids:
        return None
    ids, types = np.array(pair.ids, np.int64), np.array(pair.type_ids, np.int64)
    around = slice(0, a), slice(a + n, b), slice(b + m, None)
    return _PairFrame(tuple(ids[s] for s in around), tuple(types[s] for s in around),
                      (np.full(max_length, types[a]), np.full(max_length, types[b])))


@lru_cache(2)
def load_cross_encoder(model: str | bytes, tokenizer: str, max_length: int, batch_size: int) -> BatchFn:
    """The model as a function of queries and passages, kept from task to task of a Python worker."""
    import onnxruntime as ort
    from tokenizers import Tokenizer

    load = Tokenizer.from_str if tokenizer.lstrip().startswith("{") else Tokenizer.from_file
    single, pair = load(tokenizer), load(tokenizer)
    single.no_truncation()
    single.no_padding()
    pair.enable_truncation(max_length=max_length)
    pair.no_padding()
    options = ort.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    sess = ort.InferenceSession(model, options, providers=["CPUExecutionProvider"])
    # what the model reads besides the attention mask
    inputs = [name for name in ("input_ids", "token_type_ids") if name in {i.name for i in sess.get_inputs()}]

    @lru_cache(TOKENIZED_TEXTS)
    def query_tokens(text: str):
        tokens = single.encode(text, add_special_tokens=False)
        return tokens, np.array(tokens.ids, np.int64)

    @lru_cache(TOKENIZED_TEXTS)
    def passage_tokens(text: str):
        # the second text of a pair, which some tokenizers mark as such
        tokens = single.encode("", text, add_special_tokens=False)
        return tokens, np.array(tokens.ids, np.int64)

    frames = []  # one, seen from the first pair of two short texts

    def joined(query: str, passage: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids and type ids of a pair, each in consecutive pieces."""
        (q, q_ids), (p, p_ids) = query_tokens(query), passage_tokens(passage)
        if not frames and 0 < min(len(q_ids), len(p_ids)) and len(q_ids) + len(p_ids) <= max_length // 2:
            frames.append(_pair_frame(pair, q, p, max_length))
        frame = frames[0] if frames else None
        if frame is None or len(q_ids) + len(p_ids) + sum(map(len, frame.ids)) > max_length:
            tokens = pair.post_process(q, p)
            return [np.array(tokens.ids, np.int64)], [np.array(tokens.type_ids, np.int64)]
        before, between, after = frame.ids
        return [before, q_ids, between, p_ids, after], frame.types(len(q_ids), len(p_ids))

    def score(queries: pd.Series, passages: pd.Series) -> np.ndarray:
        out = []
        qs = [q or "" for q in queries]
        ps = [p or "" for p in passages]
        for s in range(0, len(qs), batch_size):
            pairs = [joined(q, p) for q, p in zip(qs[s:s + batch_size], ps[s:s + batch_size])]
            lengths = np.array([sum(map(len, ids)) for ids, _ in pairs])
            held = np.arange(lengths.max()) < lengths[:, None]
            feed = {"attention_mask": held.astype(np.int64)}
            for part, name in enumerate(("input_ids", "token_type_ids")[:len(inputs)]):
                feed[name] = np.zeros(held.shape, np.int64)
                feed[name][held] = np.concatenate([piece for tokens in pairs for piece in tokens[part]])
            logits = sess.run(None, feed)[0]
            out.append(np.asarray(logits, dtype="float64").reshape(len(pairs), -1)[:, 0])
        # padding changes the last digits, which would rank equal texts at random
        return np.round(np.concatenate(out), SCORE_DECIMALS) if out else np.empty(0, dtype="float64")

    return score


# ---------------------------------------------------------------- operators

def rerank_candidates(run: DataFrame, topics: DataFrame, docstore: DataFrame | None = None,
                      top_k: int = 100, row_bound: int | None = None,
                      limits: Limits = DEFAULT_LIMITS, from_index: bool = False,
                      buckets: int | None = None) -> DataFrame:
    """(qid, query, docno, text, prev_rank): the first ``top_k`` rows per query by rank.

    ``topics`` gives the query text the model sees (the cleaned original,
    never an expanded query).  A run qid missing from the topics raises.
    Text comes from the run's ``text`` column or, if given, the docstore
    (``from_index``: the run was retrieved from the docstore's index, so
    every docno has a stored text; see ``attach_text``).
    """
    w = Window.partitionBy("qid").orderBy(F.col("rank").asc(), F.col("docno").asc())
    cand = (run.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top_k).drop("_rn")
            .withColumnRenamed("rank", "prev_rank"))
    if docstore is not None:
        from quarry.operators.retrieval import attach_text
        cand = attach_text(cand.drop("text") if "text" in cand.columns else cand, docstore, row_bound, limits,
                           from_index, buckets)
    q = topics.select("qid", F.col("query").alias("_q"), F.lit(True).alias("_known"))
    q = broadcast_if_small(q, limits)
    cand = cand.drop("query").join(q, "qid", "left")
    query = F.when(F.col("_known"), F.col("_q")).otherwise(
        F.raise_error(F.concat(F.lit("run qid not in topics: "), F.col("qid"))))
    return cand.select("qid", query.alias("query"), "docno", "text", F.col("prev_rank").cast("int").alias("prev_rank"),
                       *[c for c in cand.columns if c not in ("qid", "_q", "_known", "docno", "text", "prev_rank", "query", "score")])


def pair_score(pairs: DataFrame, scorer, query_col: str = "query", text_col: str = "text",
               out_col: str = "model_score", batch_size: int = 16) -> DataFrame:
    """Add ``out_col`` = scorer(query, text) to every row."""
    if isinstance(scorer, ColumnScorer):
        return pairs.withColumn(out_col, scorer.build(F.col(query_col), F.col(text_col)))
    if not isinstance(scorer, BatchScorer):
        raise TypeError("scorer must be a ColumnScorer or a BatchScorer")
    factory = scorer.factory

    @F.pandas_udf("double")
    def _score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        fn = factory()
        for q, t in batches:
            # texts of like length share a model batch, so that little of it is padding; equal texts follow each other
            order = np.lexsort((t.factorize()[0], t.str.len().fillna(0).to_numpy()))
            scores = np.empty(len(q), dtype="float64")
            for s in range(0, len(q), batch_size):
                rows = order[s:s + batch_size]
                scores[rows] = fn(q.iloc[rows], t.iloc[rows])
            yield pd.Series(scores)

    return pairs.withColumn(out_col, _score(F.col(query_col), F.col(text_col)))


def spread_pairs(pairs: DataFrame, scorer, row_bound: int) -> DataFrame:
    """Deal pairs to tasks by their number where a model scores them: its work depends on that, not on bytes.

    ``row_bound`` is an upper bound on the pairs.  A passage's pairs meet in
    one task, which then tokenizes it once; of very many queries, in one task
    for each slice of the queries.  Scorers that are column expressions need no spreading.
    """
    if not isinstance(scorer, BatchScorer):
        return pairs
    n_slices = max(1, -(-row_bound // PAIRS_PER_SLICE))
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(-(-row_bound // PAIRS_PER_TASK), min(4 * cores, -(-row_bound // FEWEST_PAIRS)), 1)
    return (pairs.withColumn("qid_slice", F.pmod(F.xxhash64("qid"), F.lit(n_slices)))
            .repartition(n_tasks, "qid_slice", "docno").drop("qid_slice"))


def rerank(run: DataFrame, topics: DataFrame, scorer, params: RerankParams = RerankParams(),
           docstore: DataFrame | None = None, row_bound: int | None = None,
           limits: Limits = DEFAULT_LIMITS, from_index: bool = False, buckets: int | None = None) -> DataFrame:
    """Replace the first-stage score of the top ``top_k`` per query by the model score.

    Rows are re-sorted by the new score desc, ties keeping first-stage order
    (``prev_rank``), and renumbered from 0; rows past ``top_k`` are dropped.
    Output: (qid, query, docno, score, rank, text).
    """
    cand = rerank_candidates(run, topics, docstore, params.top_k, row_bound, limits, from_index, buckets)
    if row_bound is not None:
        cand = spread_pairs(cand, scorer, row_bound)
    scored = pair_score(cand, scorer, batch_size=params.batch_size)
    score = F.col("model_score")
    if params.score_decimals is not None:
        score = F.round(score, params.score_decimals)
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("prev_rank").asc())
    return (scored.withColumn("score", score.cast("double"))
            .withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
            .select("qid", "query", "docno", "score", "rank", "text"))


def rerank_runs(runs: dict[str, DataFrame], topics: DataFrame, scorer, params: RerankParams, docstore: DataFrame,
                row_bound: int, limits: Limits = DEFAULT_LIMITS, from_index: bool = False,
                buckets: int | None = None) -> DataFrame:
    """(method, qid, docno, score, rank): ``rerank`` of several rankings of the same topics, by name.

    A passage that several of them rank for a topic is scored once.
    ``row_bound`` is an upper bound on the rows of one re-ranked ranking.
    """
    cuts = [run.where(F.col("rank") < params.top_k).select(F.lit(method).alias("method"), "qid", "docno", "rank")
            for method, run in runs.items()]
    places = reduce(DataFrame.unionByName, cuts).groupBy("qid", "docno").agg(
        F.min("rank").alias("rank"), F.collect_list(F.struct("method", F.col("rank").alias("own_rank"))).alias("places"))
    pairs = rerank_candidates(places, topics, docstore, params.top_k * len(runs), row_bound * len(runs), limits, from_index, buckets)
    scored = pair_score(spread_pairs(pairs, scorer, row_bound * len(runs)), scorer, batch_size=params.batch_size)
    score = F.col("model_score")
    if params.score_decimals is not None:
        score = F.round(score, params.score_decimals)
    w = Window.partitionBy("method", "qid").orderBy(F.col("score").desc(), F.col("own_rank").asc())
    return (scored.select("qid", "docno", score.cast("double").alias("score"), F.inline("places"))
            .select("method", "qid", "docno", "score", (F.row_number().over(w) - 1).cast("int").alias("rank")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The first 100 rows of the baseline's ranking with the cleaned query and stored text.
RERANK_CANDIDATES_SQL = f"""
WITH {sq.RUN_CTES},
docs AS (SELECT docno, any_value(text) AS text FROM passages GROUP BY docno)
SELECT r.qid, {sq.clean('t.query')} AS query, r.docno, substring(d.text, 1, 2048) AS text, r.rank AS prev_rank
FROM runs r JOIN topics t USING (qid) LEFT JOIN docs d USING (docno)
WHERE r.system = 'bm25_base' AND r.rank < 100"""
