"""Learn to combine the rankings of several systems into one better ranking.

Every system that ranks a passage adds to its score, by an amount that
depends on the system and the rank.  The weights are learned from judged topics
with a listwise loss: the scores of a topic's passages, as probabilities, should
match how its relevance is spread over them.  Gradients and curvature are summed over
topics across the cluster, and the driver only solves a small system of equations.

Topics are dealt into folds by their id, and the topics of a fold are ranked with
weights learned from the other folds, so no topic is ranked by its own judgments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.joins import broadcast_if_small
from quarry.functions.ordering import number_within_groups
from quarry.session import materialize

FOLDS = 5
# A passage takes part in learning if a system ranks it above this; all passages are scored.
LEARN_DEPTH = 100
PASSES = 12
# Pull of all weights towards those of plain reciprocal-rank fusion, for few judged topics.
PRIOR = 0.5
# A system's part in a score falls with 1 / (rank + offset), steeply for a small offset.
OFFSETS = (1, 4, 20)


def _fold(folds: int) -> Column:
    return F.pmod(F.xxhash64("qid"), F.lit(folds)).cast("int")


def _prior(systems: int) -> np.ndarray:
    return np.tile([0.0, 0.0, float(OFFSETS[-1])], systems)


def training_topics(run: DataFrame, qrels: DataFrame, systems: list[str], folds: int = FOLDS, depth: int = LEARN_DEPTH) -> DataFrame:
    """(fold, ranks, gains): one row per judged topic that has a relevant passage among the first ``depth`` of a system.

    ``ranks`` holds each system's rank of each passage, one passage after another (-1 where it has none).
    """
    top = run.where((F.col("rank") < depth) & F.col("system").isin(systems)).join(
        broadcast_if_small(qrels.where("label > 0").select("qid").distinct()), "qid", "left_semi")
    by_system = [F.coalesce(F.min(F.when(F.col("system") == s, F.col("rank"))), F.lit(-1)).alias(f"r{i}") for i, s in enumerate(systems)]
    passages = (top.groupBy("qid", "docno").agg(*by_system).join(qrels.select("qid", "docno", "label"), ["qid", "docno"], "left")
                .select("qid", F.array(*[f"r{i}" for i in range(len(systems))]).alias("ranks"),
                        F.greatest(F.coalesce("label", F.lit(0)), F.lit(0)).cast("double").alias("gain")))
    return (passages.groupBy("qid").agg(F.collect_list(F.struct("ranks", "gain")).alias("p"))
            .select(_fold(folds).alias("fold"), F.flatten("p.ranks").alias("ranks"), F.col("p.gain").alias("gains"))
            .where(F.exists("gains", lambda g: g > 0)))


def _derivatives(topics: DataFrame, weights: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For each fold: loss, gradient and curvature at its ``weights``, over the topics of all other folds."""
    folds, width = weights.shape

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, slope, curve = np.zeros(folds), np.zeros((folds, width)), np.zeros((folds, width, width))
        for batch in batches:
            for own, ranks, gains in zip(batch["fold"], batch["ranks"], batch["gains"]):
                ranks, wanted = np.asarray(ranks).reshape(len(gains), -1, 1), np.asarray(gains) / np.sum(gains)
                x = np.where(ranks < 0, 0.0, 1.0 / (np.maximum(ranks, 0) + np.array(OFFSETS, float))).reshape(len(wanted), width)
                for f in range(folds):
                    if f == own:
                        continue
                    total = x @ weights[f]
                    total -= total.max()
                    p = np.exp(total)
                    loss[f] += np.log(p.sum()) - wanted @ total
                    p /= p.sum()
                    mean = p @ x
                    slope[f] += mean - wanted @ x
                    curve[f] += (x * p[:, None]).T @ x - np.outer(mean, mean)
        yield pd.DataFrame({"fold": range(folds), "sums": [np.r_[loss[f], slope[f], curve[f].ravel()] for f in range(folds)]})

    parts = topics.mapInPandas(summed, "fold int, sums array<double>")
    rows = (parts.select("fold", F.posexplode("sums").alias("i", "v")).groupBy("fold", "i").agg(F.sum("v").alias("v"))
            .groupBy("fold").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("s")).select("fold", F.col("s.v").alias("sums")).collect())
    found = {r["fold"]: np.array(r["sums"]) for r in rows}
    sums = [found.get(f, np.zeros(1 + width + width ** 2)) for f in range(folds)]
    return [(s[0], s[1:1 + width], s[1 + width:].reshape(width, width)) for s in sums]


def learn_weights(topics: DataFrame, systems: int, folds: int = FOLDS, passes: int = PASSES, prior: float = PRIOR) -> np.ndarray:
    """Weights of each fold (rows) for each system and offset, by Newton's method; without topics, those of the prior."""
    start = _prior(systems)
    weights = np.tile(start, (folds, 1))
    best, step = weights.copy(), np.zeros_like(weights)
    lowest = np.full(folds, np.inf)
    for _ in range(passes):
        for f, (loss, slope, curve) in enumerate(_derivatives(topics, weights)):
            away = weights[f] - start
            loss += prior / 2 * away @ away
            if loss <= lowest[f]:
                lowest[f], best[f] = loss, weights[f]
                step[f] = -np.linalg.solve(curve + prior * np.eye(len(start)), slope + prior * away)
            else:  # went too far
                step[f] /= 4
            weights[f] = best[f] + step[f]
        if np.abs(step).max() < 1e-3:
            break
    return best


def fuse_rankings(run: DataFrame, qrels: DataFrame, systems: list[str], folds: int = FOLDS) -> DataFrame:
    """(qid, docno, score, rank): every passage that any system ranks, best first.

    ``run`` is (system, qid, docno, rank) with one row per passage in each
    ranking, ``qrels`` one (qid, docno, label) per pair.  The driver solves
    equations with three unknowns for each system, so the registry should
    hold hundreds of systems at most; there is no bound on topics or passages.
    """
    topics = materialize(training_topics(run, qrels, systems, folds))
    learned = learn_weights(topics, len(systems), folds).reshape(folds, len(systems), len(OFFSETS))
    rows = [(f, s, *map(float, learned[f, i])) for f in range(folds) for i, s in enumerate(systems)]
    names = [f"w{i}" for i in range(len(OFFSETS))]
    weights = run.sparkSession.createDataFrame(rows, f"fold int, system string, {', '.join(f'{n} double' for n in names)}")
    part = sum((F.col(n) / (F.col("rank") + offset) for n, offset in zip(names, OFFSETS)), F.lit(0.0))
    scored = (run.select("system", "qid", "docno", "rank", _fold(folds).alias("fold"))
              .join(F.broadcast(weights), ["fold", "system"])  # folds x systems rows
              .groupBy("qid", "docno").agg(F.round(F.sum(part), 9).alias("score")))
    return number_within_groups(materialize(scored), ["qid"], [F.col("score").desc(), F.col("docno")]).select("qid", "docno", "score", "rank")
