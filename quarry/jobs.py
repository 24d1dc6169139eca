"""Runnable jobs: one function per named query, each taking (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``: passages,
topics, qrels, run_entries, run_systems, pinned_topics, search_requests and,
optionally, reranker_model.
Saved indexes, quarantine tables, CSV outputs and stream checkpoints go
under the shared folder named by ``spark.checkpoint.dir`` (see
``quarry.session.work_root``).  An index is built once per corpus and
analyzer and then reused by every job that searches that corpus.

Re-ranking jobs use the cross-encoder in the folder named by the
``spark.quarry.rerank.modelDir`` setting, else the one stored in the table
``reranker_model``, and failing both the lexical stand-in scorer (which
says nothing about neural ranking quality).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import Analyzer, EvalParams, RerankParams, Rm3Params
from quarry.functions import sql_fragments as sq
from quarry.functions import text as text_fn
from quarry.operators import analysis, diagnostics, evaluation, expansion, fusion, near_copies, proximity, retrieval, runs
from quarry.operators import significance
from quarry.operators import topics as topic_ops
from quarry.operators.index import Index, build_or_load
from quarry.operators.rerank import cross_encoder_scorer, pair_score as score_pairs, rerank as rerank_op
from quarry.operators.rerank import rerank_candidates as candidates_op, spread_pairs, term_overlap_scorer
from quarry.plans import experiments, pipelines
from quarry.session import fingerprint, hadoop_fs, path_exists, work_root
from quarry.sources import csv as csv_io
from quarry.sources import tables
from quarry.sources.tables import load, table_path
from quarry.streaming import requests as req
from quarry.streaming import sessions

BASELINE = "bm25_base"
RERANKED = "bm25_ce"
FAMILY_PARENTS = {"bm25_base": None, "bm25_rm3": "bm25_base", "bm25_ce": "bm25_base", "bm25_rm3_ce": "bm25_rm3"}


# ------------------------------------------------------------------ shared plumbing

def _key(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def index_root(spark: SparkSession, data_dir: str) -> str:
    return f"{work_root(spark)}/quarry/index/{_key(data_dir.rstrip('/'))}"


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{work_root(spark)}/quarry/out/{job}/{uuid.uuid4().hex[:12]}"


def corpus_index(spark: SparkSession, data_dir: str, analyzer: Analyzer = Analyzer()) -> Index:
    """The saved index of the passages in ``data_dir``, built on first use."""
    idx, _ = corpus_index_status(spark, data_dir, analyzer)
    return idx


def corpus_index_status(spark: SparkSession, data_dir: str, analyzer: Analyzer = Analyzer(),
                        root: str | None = None) -> tuple[Index, bool]:
    path = table_path(data_dir, "passages")
    return build_or_load(spark, load(spark, data_dir, "passages"), root or index_root(spark, data_dir),
                         analyzer, source=f"{path}|{fingerprint(spark, path)}")


def scorer_for(spark: SparkSession, data_dir: str | None = None):
    """The pair scorer for re-ranking.

    The session setting ``spark.quarry.rerank.modelDir`` names a folder with
    ``model.onnx`` and ``tokenizer.json``; otherwise the model stored in the
    table ``reranker_model`` of ``data_dir`` is used, and without one the
    lexical stand-in.
    """
    model_dir = spark.conf.get("spark.quarry.rerank.modelDir", None)
    if model_dir:
        return cross_encoder_scorer(f"{model_dir}/model.onnx", f"{model_dir}/tokenizer.json")
    if data_dir and path_exists(spark, table_path(data_dir, "reranker_model")):
        stored = spark.read.parquet(table_path(data_dir, "reranker_model")).orderBy("model_name").first()
        if stored:
            return cross_encoder_scorer(bytes(stored["onnx"]), stored["tokenizer"])
    return term_overlap_scorer("column")


def _topics(spark, data_dir):
    return load(spark, data_dir, "topics")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back (cuts the lineage)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def normalized_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rankings (system, qid, docno, score, rank) of the submitted runs."""
    clean, _ = runs.normalize_run(load(spark, data_dir, "run_entries"), load(spark, data_dir, "run_systems"),
                                  _topics(spark, data_dir))
    return clean


def _judged_grid(spark, data_dir, qrels):
    systems = evaluation.registry_systems(load(spark, data_dir, "run_systems"))
    judged = evaluation.judged_topics(_topics(spark, data_dir), qrels)
    return systems, evaluation.system_grid(systems, judged)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    _, grid = _judged_grid(spark, data_dir, qrels)
    return evaluation.per_topic_measures(normalized_runs(spark, data_dir), qrels, grid)


def _baseline(spark, data_dir) -> str:
    return evaluation.registry_systems(load(spark, data_dir, "run_systems"))[0]


# ------------------------------------------------------------------ scans and cleaning

def corpus_scan(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Unique (docno, text) passages."""
    return tables.corpus_scan(load(spark, data_dir, "passages"), n)


def topics_scan(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """(qid, cleaned query) per topic."""
    return tables.topics_scan(_topics(spark, data_dir), n)


def qrels_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (qid, docno, max label) per judged pair."""
    return tables.qrels_scan(load(spark, data_dir, "qrels"))


def clean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic with its cleaned text."""
    return _topics(spark, data_dir).select("qid", text_fn.clean_query("query").alias("query"))


def sample_queries(spark: SparkSession, data_dir: str, n: int | None = 1000, seed: int = 42) -> DataFrame:
    """Seeded sample of n topics with their place in the sample order."""
    return topic_ops.sample_queries(_topics(spark, data_dir), n, seed)


def pinned_queries(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The search page's topic list: pinned topics, then the first n unpinned ones."""
    return topic_ops.pinned_queries(_topics(spark, data_dir), load(spark, data_dir, "pinned_topics"), n)


# ------------------------------------------------------------------ analysis and index

def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens of every passage with their positions."""
    return analysis.analyze_text(load(spark, data_dir, "passages"))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stem of every distinct corpus term."""
    return analysis.stem_vocabulary(load(spark, data_dir, "passages"))


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms of every topic with counts and weights."""
    return analysis.query_terms(_topics(spark, data_dir))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or reuse) the saved index; returns its statistics row."""
    return corpus_index(spark, data_dir).stats


def index_build_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics row of the saved index, reused when complete and built with equal settings."""
    return corpus_index(spark, data_dir).stats


def index_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).postings.select("term", "docno", "tf", "dl")


def index_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).lexicon.select("term", "df", "cf")


def index_doc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).doc_stats.select("docno", "dl")


def index_collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).stats


def index_docstore(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).docstore.select("docno", "text")


# ------------------------------------------------------------------ retrieval

def bm25_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 score of every (topic, passage) sharing a term, uncut."""
    idx = corpus_index(spark, data_dir)
    return retrieval.bm25_score(idx, analysis.query_terms(_topics(spark, data_dir), idx.analyzer))


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 top 1000 with text for every topic."""
    return pipelines.search_bm25(corpus_index(spark, data_dir), _topics(spark, data_dir))


def search_bm25_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 top 1000 under the English analyzer with Porter stems."""
    return pipelines.search_bm25(corpus_index(spark, data_dir, Analyzer.english()), _topics(spark, data_dir))


def rm3_feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 10 relevance-model terms of every topic from its top 10 BM25 passages."""
    idx = corpus_index(spark, data_dir)
    t = _topics(spark, data_dir)
    first = pipelines.bm25_run(idx, t, Rm3Params().fb_docs)
    return expansion.rm3_feedback_terms(idx, first, n_queries=t.count())


def rm3_expand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """RM3-expanded term weights of every topic."""
    expanded, _ = pipelines.expanded_terms(corpus_index(spark, data_dir), _topics(spark, data_dir))
    return expanded


def bm25_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-pass BM25 over the whole index with the expanded weights; best 1000."""
    return pipelines.bm25_rm3_run(corpus_index(spark, data_dir), _topics(spark, data_dir))


def search_bm25_rm3(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 + RM3 top 1000 with text for every topic."""
    return pipelines.search_bm25_rm3(corpus_index(spark, data_dir), _topics(spark, data_dir))


def search_bm25_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 BM25 passages per topic, re-ranked."""
    return pipelines.search_bm25_rerank(corpus_index(spark, data_dir), _topics(spark, data_dir), scorer_for(spark, data_dir))


def search_bm25_rm3_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 BM25 + RM3 passages per topic, re-ranked."""
    return pipelines.search_bm25_rm3_rerank(corpus_index(spark, data_dir), _topics(spark, data_dir),
                                            scorer_for(spark, data_dir))


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 1000 passages per topic by BM25 and by how closely the query's neighbouring words stand together."""
    idx = corpus_index(spark, data_dir)
    positions = proximity.saved_positions(spark, idx, load(spark, data_dir, "passages"))
    return proximity.search_proximity(idx, positions, _topics(spark, data_dir))


def search_free_text(spark: SparkSession, data_dir: str, text: str | None = None, method: str = "bm25",
                     k: int = 1000) -> DataFrame:
    """Search the whole corpus for one raw string by any of the four methods (see ``pipelines.search_free_text``).

    Without ``text`` it searches with the whole text of the passage that has
    the smallest docno ("more like this passage").
    """
    idx = corpus_index(spark, data_dir)
    if text is None:
        row = tables.corpus_scan(load(spark, data_dir, "passages").where(F.col("text").isNotNull()), 1).first()
        text = row["text"] if row else ""
    scorer = scorer_for(spark, data_dir) if method in req.RERANKED else None
    return pipelines.search_free_text(idx, spark, text, k, method=method, scorer=scorer)


SEARCH_FREE_TEXT_SQL = f"""
WITH {sq.INDEX_CTES},
chosen AS (SELECT 'free_text' AS qid, text AS query FROM passages WHERE text IS NOT NULL ORDER BY docno LIMIT 1),
{sq.query_term_ctes('chosen')}, {sq.bm25_ctes('ranked', 'qw', 1000)},
docs_text AS (SELECT docno, substring(any_value(text), 1, 2048) AS text FROM passages GROUP BY docno)
SELECT q.query, r.docno, r.score, r.rank, d.text
FROM ranked r JOIN qclean q USING (qid) LEFT JOIN docs_text d USING (docno)"""


# ------------------------------------------------------------------ submitted runs

def normalize_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated rankings; rejected rows go to a quarantine table with a reason."""
    out = output_dir(spark, "normalize_run")
    clean, rejected = runs.normalize_run(load(spark, data_dir, "run_entries"), load(spark, data_dir, "run_systems"),
                                         _topics(spark, data_dir))
    rejected.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/rankings")
    return spark.read.parquet(f"{out}/rankings")


def topk_per_query(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Best k rows of every submitted ranking by score."""
    return runs.topk_per_query(normalized_runs(spark, data_dir), k)


def attach_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted rankings with the stored passage text."""
    idx = corpus_index(spark, data_dir)
    run = normalized_runs(spark, data_dir)
    return retrieval.attach_text(run, idx.docstore).select("system", "qid", "docno", "score", "rank", "text")


def run_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rankings with text, written as CSV (then replaced by a second write) and read back."""
    out = output_dir(spark, "run_csv_roundtrip")
    rows = _materialize(attach_text(spark, data_dir), f"{out}/rows")
    csv_io.write_csv(rows, f"{out}/run")
    csv_io.write_csv(rows, f"{out}/run", mode="overwrite")
    return csv_io.read_csv(spark, f"{out}/run", tables.RUN_WITH_TEXT)


def rerank_candidates(spark: SparkSession, data_dir: str, system: str = BASELINE, top_k: int = 100) -> DataFrame:
    """First 100 passages of a submitted ranking paired with the cleaned query and stored text."""
    idx = corpus_index(spark, data_dir)
    run = normalized_runs(spark, data_dir).where(F.col("system") == system)
    return candidates_op(run, pipelines.cleaned_topics(_topics(spark, data_dir)), idx.docstore, top_k).select(
        "qid", "query", "docno", "text", "prev_rank")


def pair_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of the baseline's top-100 (query, passage) pairs, computed in Python batches of 16."""
    pairs = rerank_candidates(spark, data_dir)
    scorer = scorer_for(spark, data_dir)
    if not hasattr(scorer, "factory"):
        scorer = term_overlap_scorer("batch")
    pairs = spread_pairs(pairs, scorer, _topics(spark, data_dir).count() * RerankParams().top_k)
    return score_pairs(pairs, scorer, out_col="score", batch_size=RerankParams().batch_size)


def rerank(spark: SparkSession, data_dir: str, system: str = BASELINE, scorer=None) -> DataFrame:
    """The baseline's submitted rankings re-ranked in their top 100, by ``scorer`` or the one of ``scorer_for``."""
    idx = corpus_index(spark, data_dir)
    run = normalized_runs(spark, data_dir).where(F.col("system") == system).select("qid", "docno", "score", "rank")
    return rerank_op(run, pipelines.cleaned_topics(_topics(spark, data_dir)), scorer or scorer_for(spark, data_dir),
                     RerankParams(), idx.docstore, _topics(spark, data_dir).count() * RerankParams().top_k)


# ------------------------------------------------------------------ measures

def rr_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.measure_column(_wide(spark, data_dir), "rr_at_10")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.measure_column(_wide(spark, data_dir), "ndcg_at_10")


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.measure_column(_wide(spark, data_dir), "recall_at_100")


def relevant_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.measure_column(_wide(spark, data_dir), "relevant_at_10")


def per_query_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per (system, judged topic)."""
    return _wide(spark, data_dir).select(
        "system", "qid", "n_relevant", "n_ranked", "rr_at_10", "ndcg_at_10", "recall_at_100",
        "relevant_at_10", "first_relevant_rank")


def experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measures of every registered system over the judged topics."""
    return evaluation.experiment_table(_wide(spark, data_dir), load(spark, data_dir, "run_systems"))


def learn_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking for every topic from those of all submitted systems, combined as the judgments of other topics suggest."""
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    return fusion.fuse_rankings(normalized_runs(spark, data_dir), qrels, evaluation.registry_systems(load(spark, data_dir, "run_systems")))


def carry_judgments(spark: SparkSession, data_dir: str, min_likeness: float = 0.9) -> DataFrame:
    """Relevance judgments for unjudged near copies of judged passages, so that returning the copy counts."""
    return near_copies.carry_judgments(corpus_index(spark, data_dir).postings,
                                       tables.qrels_scan(load(spark, data_dir, "qrels")), min_likeness)


def _diffs(spark, data_dir):
    wide = _wide(spark, data_dir)
    return significance.differences(evaluation.long_measures(wide), _baseline(spark, data_dir))


def wins_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance.wins_losses(_diffs(spark, data_dir))


def paired_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance.paired_ttest(_diffs(spark, data_dir))


def bonferroni(spark: SparkSession, data_dir: str) -> DataFrame:
    tests = significance.paired_ttest(_diffs(spark, data_dir))
    return significance.bonferroni(tests).select("system", "measure", "p_value", "p_corrected", "reject")


def unjudged_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    judged = evaluation.judged_topics(_topics(spark, data_dir), qrels)
    return evaluation.unjudged_at_k(normalized_runs(spark, data_dir), qrels, judged,
                                    load(spark, data_dir, "run_systems"), k)


def cutoff_curves(spark: SparkSession, data_dir: str, measures: tuple[str, ...] = evaluation.CURVES,
                  depths: tuple[int, ...] = evaluation.CURVE_DEPTHS) -> DataFrame:
    """Mean measures of every submitted system at several depths, to choose how deep to re-rank."""
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    return evaluation.cutoff_curves(normalized_runs(spark, data_dir), qrels,
                                    evaluation.judged_topics(_topics(spark, data_dir), qrels),
                                    load(spark, data_dir, "run_systems"), measures, depths)


def judgment_pool(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Passages to judge next: unjudged top ``k`` hits of any submitted system, with query and text."""
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    pool = evaluation.judgment_pool(normalized_runs(spark, data_dir), qrels, k)
    return (retrieval.attach_text(pool, corpus_index(spark, data_dir).docstore)
            .join(pipelines.cleaned_topics(_topics(spark, data_dir)), "qid")
            .select("qid", "docno", "n_systems", "best_position", "query", "text"))


def evaluate_submitted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means, wins, losses, t-test and Bonferroni decision of every system against the baseline."""
    out = output_dir(spark, "evaluate_submitted_runs")
    clean, rejected = runs.normalize_run(load(spark, data_dir, "run_entries"), load(spark, data_dir, "run_systems"),
                                         _topics(spark, data_dir))
    rejected.write.parquet(f"{out}/quarantine")
    clean = _materialize(clean, f"{out}/rankings")
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    systems, grid = _judged_grid(spark, data_dir, qrels)
    wide = evaluation.per_topic_measures(clean, qrels, grid)
    res = _materialize(experiments.compare(wide, systems[0]), f"{out}/evaluation")
    csv_io.write_csv(res, f"{out}/evaluation_csv", single_file=True)
    return res


# ------------------------------------------------------------------ diagnostics

def relevant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.relevant_sets(tables.qrels_scan(load(spark, data_dir, "qrels")))


def label_results(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    return diagnostics.label_results(normalized_runs(spark, data_dir), qrels, k).select(
        "system", "qid", "position", "docno", "score", "relevant")


def rank_movement(spark: SparkSession, data_dir: str, system: str = RERANKED, baseline: str = BASELINE,
                  k: int = 10) -> DataFrame:
    run = normalized_runs(spark, data_dir)
    return diagnostics.rank_movement(run.where(F.col("system") == system),
                                     run.where(F.col("system") == baseline), k).select(
        "qid", "docno", "rank", "baseline_rank", "movement")


def compare_systems(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top 10 of the four BM25-family systems with movement against their parents."""
    return diagnostics.compare_systems(normalized_runs(spark, data_dir), FAMILY_PARENTS, k)


def movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    compared = compare_systems(spark, data_dir)
    return diagnostics.movement_summary(compared, [s for s, p in FAMILY_PARENTS.items() if p is not None])


def first_relevant_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    systems = evaluation.registry_systems(load(spark, data_dir, "run_systems"))
    with_rel = _topics(spark, data_dir).select("qid").join(diagnostics.relevant_pairs(qrels), "qid", "left_semi")
    grid = evaluation.system_grid(systems, with_rel)
    return diagnostics.first_relevant_rank(normalized_runs(spark, data_dir), qrels, grid)


def _rank_analysis(spark, data_dir):
    run = normalized_runs(spark, data_dir)
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    return diagnostics.rank_analysis(run.where(F.col("system") == BASELINE), run.where(F.col("system") == RERANKED),
                                     qrels, _topics(spark, data_dir))


def rank_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per judged topic, first relevant rank before and after re-ranking; saved as CSV, best first."""
    out = output_dir(spark, "rank_analysis")
    res = _materialize(_rank_analysis(spark, data_dir), f"{out}/analysis")
    # a sorted write: part files follow the order, so no single task writes the whole report
    csv_io.write_csv(res.orderBy(F.col("improvement").desc(), F.col("qid")), f"{out}/analysis_csv")
    return res


def rescued_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 topics re-ranking lifted most from rank >= 5 to rank <= 3; saved as CSV."""
    out = output_dir(spark, "rescued_queries")
    res = diagnostics.rescued_queries(_rank_analysis(spark, data_dir))
    csv_io.write_csv(res, f"{out}/rescued_csv", single_file=True)
    return csv_io.read_csv(spark, f"{out}/rescued_csv", res.schema)


def improvement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.improvement_summary(_rank_analysis(spark, data_dir))


def pinned_topic_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 top 10 of each pinned topic with relevance flags, RR@10 and relevant count."""
    idx = corpus_index(spark, data_dir)
    t = _topics(spark, data_dir)
    pins = load(spark, data_dir, "pinned_topics").select(F.col("position").alias("pin_position"), "qid")
    pinned = t.join(F.broadcast(pins.select("qid").distinct()), "qid", "left_semi")
    run = pipelines.search_bm25(idx, pinned, k=10)
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))
    lab = diagnostics.label_results(run, qrels, 10)
    w = lab.groupBy("qid").agg(
        F.coalesce(F.min(F.when(F.col("relevant"), F.col("position"))), F.lit(None)).alias("_first"),
        F.count_if("relevant").alias("relevant_at_10"))
    pin_pos = pins.groupBy("qid").agg(F.min("pin_position").alias("pin_position"))
    return (lab.join(w, "qid").join(pin_pos, "qid")
            .select("pin_position", "qid", "position", "docno", "score", "relevant",
                    F.coalesce(F.lit(1.0) / F.col("_first"), F.lit(0.0)).alias("rr_at_10"),
                    F.col("relevant_at_10").cast("long").alias("relevant_at_10"), "text"))


PINNED_TOPIC_RESULTS_SQL = f"""
WITH {sq.INDEX_CTES}, {sq.query_term_ctes()}, {sq.bm25_ctes('ranked', 'qw', 10)}, {sq.QRELS_CTE},
pins AS (
  SELECT qid, min(position) AS pin_position FROM pinned_topics
  WHERE qid IN (SELECT qid FROM topics) GROUP BY qid),
docs_text AS (SELECT docno, substring(any_value(text), 1, 2048) AS text FROM passages GROUP BY docno),
shown AS (
  SELECT p.pin_position, r.qid, CAST(r.rank + 1 AS INTEGER) AS position, r.docno, r.score,
         coalesce(q.label >= 1, false) AS relevant, d.text
  FROM ranked r JOIN pins p USING (qid) LEFT JOIN qr q USING (qid, docno) LEFT JOIN docs_text d USING (docno)),
per_topic AS (
  SELECT qid, coalesce(1.0 / min(CASE WHEN relevant THEN position END), 0.0) AS rr_at_10,
         count(*) FILTER (WHERE relevant) AS relevant_at_10
  FROM shown GROUP BY qid)
SELECT pin_position, qid, position, docno, score, relevant, rr_at_10, relevant_at_10, text
FROM shown JOIN per_topic USING (qid)"""


# ------------------------------------------------------------------ experiments on the corpus

def _sampled(spark, data_dir, n=1000, seed=42):
    s = topic_ops.sample_queries(_topics(spark, data_dir), n, seed)
    return s.select("qid", "query")


def _experiment(spark: SparkSession, data_dir: str, job: str, systems: list[str],
                with_bonferroni: bool) -> DataFrame:
    out = output_dir(spark, job)
    idx = corpus_index(spark, data_dir)
    topics = _materialize(_sampled(spark, data_dir), f"{out}/topics")
    n_topics = topics.count()
    built: dict[str, DataFrame] = {}
    bm25 = _materialize(pipelines.search_bm25(idx, topics), f"{out}/run_bm25")
    built["bm25"] = bm25
    scorer = scorer_for(spark, data_dir)
    if "bm25_rm3" in systems or "bm25_rm3_rerank" in systems:
        rm3 = pipelines.bm25_rm3_run(idx, topics, first_pass=bm25.select("qid", "docno", "score", "rank"))
        built["bm25_rm3"] = _materialize(pipelines.attach_query_and_text(idx, rm3, topics, n_topics, 1000),
                                         f"{out}/run_bm25_rm3")
    if "bm25_rerank" in systems:
        built["bm25_rerank"] = _materialize(pipelines.rerank_run(idx, bm25, topics, scorer), f"{out}/run_bm25_rerank")
    if "bm25_rm3_rerank" in systems:
        built["bm25_rm3_rerank"] = _materialize(pipelines.rerank_run(idx, built["bm25_rm3"], topics, scorer),
                                                f"{out}/run_bm25_rm3_rerank")
    for name in systems:
        csv_io.write_csv(built[name], f"{out}/run_{name}_csv")
    qrels = experiments.restrict_qrels(load(spark, data_dir, "qrels"), topics)
    stacked = experiments.label_runs({name: built[name] for name in systems})
    wide = experiments.evaluate(stacked, qrels, topics, systems)
    res = _materialize(experiments.compare(wide, systems[0], with_bonferroni=with_bonferroni), f"{out}/evaluation")
    csv_io.write_csv(res, f"{out}/evaluation_csv", single_file=True)
    return res


def bm25_baseline_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean RR@10, nDCG@10 and R@100 of BM25 on 1000 sampled topics."""
    res = _experiment(spark, data_dir, "bm25_baseline_experiment", ["bm25"], False)
    return res.select("system", "measure", F.col("mean").alias("value"))


def rm3_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 against BM25 + RM3 on the sampled topics."""
    return _experiment(spark, data_dir, "rm3_experiment", ["bm25", "bm25_rm3"], False)


def rerank_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 against re-ranked BM25 on the sampled topics."""
    return _experiment(spark, data_dir, "rerank_experiment", ["bm25", "bm25_rerank"], False)


def full_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four systems on the sampled topics, with Bonferroni-corrected significance."""
    return _experiment(spark, data_dir, "full_experiment",
                       ["bm25", "bm25_rm3", "bm25_rerank", "bm25_rm3_rerank"], True)


def rm3_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of BM25 + RM3 under nine settings, over all judged topics."""
    return experiments.rm3_tuning(corpus_index(spark, data_dir), _topics(spark, data_dir),
                                  tables.qrels_scan(load(spark, data_dir, "qrels")))


def demo_query_analysis(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """How far re-ranking lifts the first relevant passage of each topic, from saved BM25 and re-ranked runs.

    ``demo_candidate`` marks topics that go from position 5 or worse to 3 or
    better.  Both runs (gzip) and the analysis, best improvement first, are saved as CSV.
    """
    out = output_dir(spark, "demo_query_analysis")
    idx, topics = corpus_index(spark, data_dir), _topics(spark, data_dir)
    ranked = _materialize(pipelines.bm25_run(idx, topics), f"{out}/run_bm25")
    bm25 = pipelines.attach_query_and_text(idx, ranked, topics, topics.count(), 1000)
    reranked = pipelines.rerank_run(idx, ranked, topics, scorer or scorer_for(spark, data_dir))
    saved = [csv_io.read_csv(spark, csv_io.write_csv(run, f"{out}/run_{name}_csv", compression="gzip"), run.schema)
             for name, run in (("bm25", bm25), ("bm25_rerank", reranked))]
    res = diagnostics.rank_analysis(*saved, tables.qrels_scan(load(spark, data_dir, "qrels")), diagnostics.run_topics(saved[0]))
    res = _materialize(res.withColumn("demo_candidate", (F.col("bm25_rank") >= 5) & (F.col("reranked_rank") <= 3)),
                       f"{out}/analysis")
    csv_io.write_csv(res.orderBy(F.col("improvement").desc(), F.col("qid")), f"{out}/analysis_csv")
    return res


# ------------------------------------------------------------------ the search page's request log

ANSWER_SCHEMA = "request_id long, rank int, docno string, score double"


def resolve_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without retries, resolved to method, depth, cleaned query and status."""
    out = output_dir(spark, "resolve_search_requests")
    resolved = req.resolve_requests(req.drop_retries(load(spark, data_dir, "search_requests")),
                                    _topics(spark, data_dir))
    resolved = _materialize(resolved, f"{out}/resolved")
    resolved.where(F.col("status") != "ok").write.parquet(f"{out}/quarantine")
    return resolved.select("request_id", "event_time", "mode", "method", "depth", "query", "status")


def _stream_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a stream keeps its answers and progress: one folder for each job, request log, corpus and topics.

    A call that failed is continued by the next one.  A log that is a folder
    grows by new files and goes on in the same place; a log that is a single
    file can only be replaced, and then starts anew.
    """
    log = table_path(data_dir, "search_requests")
    fs, p = hadoop_fs(spark, log)
    one_file = fs.exists(p) and fs.getFileStatus(p).isFile()
    read = [table_path(data_dir, name) for name in ("passages", "topics", "qrels")] + [log] * one_file
    sources = [log, *(f"{path}|{fingerprint(spark, path)}" for path in read)]
    return f"{work_root(spark)}/quarry/streams/{job}/{hashlib.sha256(repr(sources).encode()).hexdigest()[:16]}"


def _stream(spark, data_dir, job, answer, schema):
    """Answer what is new in the request log since the last call, and return all answers so far."""
    out = _stream_dir(spark, data_dir, job)
    stream = req.request_stream(spark, table_path(data_dir, "search_requests"))
    q = req.run_stream(stream, _topics(spark, data_dir), f"{out}/answers", f"{out}/checkpoint", answer)
    q.awaitTermination()
    return req.read_answers(spark, f"{out}/answers", schema)


def reworded_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: searches that reword the one before them in the same browser session."""
    out = _stream_dir(spark, data_dir, "reworded_searches")

    def stored() -> DataFrame | None:
        return spark.read.schema(sessions.ANSWERS).parquet(f"{out}/answers") if path_exists(spark, f"{out}/answers") else None

    stream = req.request_stream(spark, table_path(data_dir, "search_requests"))
    req.run_stream(stream, _topics(spark, data_dir), f"{out}/answers", f"{out}/checkpoint",
                   lambda batch: sessions.reworded(batch, stored()), partitions=("day", "batch_id")).awaitTermination()
    answers = stored()
    return sessions.latest_answers(spark.createDataFrame([], sessions.ANSWERS) if answers is None else answers)


def serve_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: top passages for every BM25 and BM25+RM3 request."""
    idx = corpus_index(spark, data_dir)
    return _stream(spark, data_dir, "serve_search_requests",
                   lambda b: req.answer_requests(idx, b, req.FIRST_STAGE), ANSWER_SCHEMA)


def judged_request_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: RR@10 and relevant count of what each judged BM25 request was shown."""
    idx = corpus_index(spark, data_dir)
    qrels = tables.qrels_scan(load(spark, data_dir, "qrels"))

    def answer(batch):
        judged = batch.where((F.col("mode") == "judged") & (F.col("status") == "ok") & (F.col("method") == "bm25"))
        return req.measure_judged(idx, judged, qrels)

    return _stream(spark, data_dir, "judged_request_measures", answer,
                   "request_id long, qid string, n_shown long, rr_at_10 double, relevant_at_10 long")


def rerank_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: re-ranked answers for every request asking for a re-ranking method."""
    idx = corpus_index(spark, data_dir)
    scorer = scorer_for(spark, data_dir)
    return _stream(spark, data_dir, "rerank_search_requests",
                   lambda b: req.answer_requests(idx, b, req.RERANKED, scorer), ANSWER_SCHEMA)


def compare_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: all four methods for every 'compare all' request, with movement against parents."""
    idx = corpus_index(spark, data_dir)
    scorer = scorer_for(spark, data_dir)
    return _stream(spark, data_dir, "compare_all_requests", lambda b: req.compare_all(idx, b, scorer),
                   "request_id long, method string, rank int, docno string, score double, "
                   "parent_rank int, movement string")


def answer_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best passages under each of the four methods for every distinct typed question of the request log."""
    requests = req.drop_retries(load(spark, data_dir, "search_requests").where(F.col("mode") == "free_text"))
    return req.answer_cache(corpus_index(spark, data_dir), req.resolve_requests(requests, _topics(spark, data_dir)),
                            scorer_for(spark, data_dir))
