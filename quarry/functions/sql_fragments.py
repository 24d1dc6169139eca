"""DuckDB SQL restating the library's definitions, used to check the Spark jobs.

The Spark code and these statements are written independently from the
same definitions: the analysis, the index tables, BM25, RM3, run
normalization and the evaluation measures.  Each query module composes its
reference SQL (a top-level ``*_SQL`` constant beside the job's code) from
the common table expressions built here.  The SQL reads the input tables
as views named after them: ``passages``, ``topics``, ``qrels``,
``run_entries``, ``run_systems``, ``pinned_topics`` and ``search_requests``.

Nothing here runs on Spark; the strings are only data for checks.
"""

from __future__ import annotations

from quarry.functions.stopwords import ENGLISH_STOP_WORDS

# Spark ML's 181-word English stop list as a DuckDB list literal.
STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# BM25 constants of the library's defaults: k1, b, k3.
K1, B, K3 = 1.2, 0.75, 8.0


def clean(expr: str) -> str:
    """Runs of characters other than Unicode letters, digits and '_' to one space, then trimmed."""
    return f"trim(regexp_replace({expr}, '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g'))"


def kept_tokens(expr: str) -> str:
    """Lower-cased maximal runs of Unicode letters and digits, stop words removed one by one."""
    return (f"list_filter(regexp_extract_all(lower(coalesce({expr}, '')), '[\\p{{L}}\\p{{N}}]+'), "
            f"lambda x: NOT list_contains({STOP_LIST}, x))")


# One row per docno (rows sharing a docno are copies), tokens, and the index tables.
INDEX_CTES = f"""
docs AS (SELECT docno, any_value(text) AS text FROM passages GROUP BY docno),
toks AS (SELECT docno, {kept_tokens('text')} AS t FROM docs),
doc_stats AS (SELECT docno, CAST(len(t) AS INTEGER) AS dl FROM toks),
postings AS (
  SELECT term, docno, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(dl) AS INTEGER) AS dl
  FROM (SELECT docno, len(t) AS dl, unnest(t) AS term FROM toks)
  GROUP BY term, docno),
lexicon AS (SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf FROM postings GROUP BY term),
stats AS (
  SELECT count(*) AS n_docs, CAST(sum(dl) AS BIGINT) AS n_tokens,
         (SELECT count(*) FROM lexicon) AS n_terms, (SELECT count(*) FROM postings) AS n_postings,
         sum(dl) / count(*) AS avg_dl
  FROM doc_stats)"""


def query_term_ctes(source: str = "topics", key: str = "qid", text: str = "query") -> str:
    """qclean (key, query), qterms (key, term, qtf) and qw (key, term, qtf, w) of a table of raw queries."""
    return f"""
qclean AS (SELECT {key} AS qid, {clean(text)} AS query FROM {source}),
qterms AS (
  SELECT qid, term, CAST(count(*) AS INTEGER) AS qtf
  FROM (SELECT qid, unnest({kept_tokens('query')}) AS term FROM qclean)
  GROUP BY qid, term),
qw AS (SELECT qid, term, qtf, qtf / max(qtf) OVER (PARTITION BY qid) AS w FROM qterms)"""


def bm25_ctes(name: str, weighted: str, k: int | None) -> str:
    """``name``: (qid, docno, score, rank) BM25 of the (qid, term, w) table ``weighted``.

    ``name``_all holds every scored pair; ``name`` keeps the best ``k`` per
    qid by score desc, docno asc (all when ``k`` is None), rank 0-based.
    """
    cut = "" if k is None else f"WHERE rank < {k}"
    return f"""
{name}_all AS (
  SELECT q.qid, p.docno,
         round(sum(log2(((SELECT n_docs FROM stats) - l.df + 0.5) / (l.df + 0.5))
                   * ({K1} + 1) * p.tf
                   / (p.tf + {K1} * (1 - {B} + {B} * p.dl / (SELECT avg_dl FROM stats)))
                   * ({K3} + 1) * q.w / ({K3} + q.w)), 6) + 0.0 AS score
  FROM {weighted} q JOIN postings p USING (term) JOIN lexicon l USING (term)
  GROUP BY q.qid, p.docno),
{name} AS (
  SELECT * FROM (
    SELECT qid, docno, score,
           CAST(row_number() OVER (PARTITION BY qid ORDER BY score DESC, docno) - 1 AS INTEGER) AS rank
    FROM {name}_all) {cut})"""


def rm3_ctes(first_pass: str, fb_docs: int = 10, fb_terms: int = 10, lam: float = 0.6,
             min_df: int = 2, max_df_ratio: float = 0.1) -> str:
    """fbterms (qid, term, weight), expanded (qid, term, weight) and wt2 (qid, term, w).

    Needs ``qterms`` and the index tables; ``first_pass`` is a ranked run.
    """
    return f"""
fbdocs AS (
  SELECT qid, docno, exp(score - max(score) OVER (PARTITION BY qid)) AS e
  FROM {first_pass} WHERE rank < {fb_docs}),
fbp AS (SELECT qid, docno, e / sum(e) OVER (PARTITION BY qid) AS p FROM fbdocs),
rm AS (
  SELECT f.qid, ps.term, sum(f.p * ps.tf / ps.dl) AS rm
  FROM fbp f JOIN postings ps USING (docno) JOIN lexicon l USING (term)
  WHERE l.df >= {min_df} AND l.df <= {max_df_ratio} * (SELECT n_docs FROM stats)
  GROUP BY f.qid, ps.term),
fbterms AS (
  SELECT qid, term, rm / sum(rm) OVER (PARTITION BY qid) AS weight
  FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(rm, 9) DESC, term) AS i FROM rm)
  WHERE i <= {fb_terms}),
mixed AS (
  SELECT qid, term, sum(q) AS q, sum(f) AS f FROM (
    SELECT qid, term, qtf / sum(qtf) OVER (PARTITION BY qid) AS q, 0.0 AS f FROM qterms
    UNION ALL SELECT qid, term, 0.0 AS q, weight AS f FROM fbterms)
  GROUP BY qid, term),
expanded AS (
  SELECT * FROM (
    SELECT qid, term,
           CASE WHEN qid IN (SELECT qid FROM fbterms) THEN {lam} * q + (1 - {lam}) * f ELSE q END AS weight
    FROM mixed)
  WHERE weight <> 0),
wt2 AS (SELECT qid, term, weight / max(weight) OVER (PARTITION BY qid) AS w FROM expanded)"""


# Submitted rankings validated and renumbered: runs (system, qid, docno, score, rank).
RUN_CTES = """
valid AS (
  SELECT DISTINCT * FROM run_entries
  WHERE system IN (SELECT system FROM run_systems) AND qid IN (SELECT qid FROM topics)),
onepair AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY system, qid, docno ORDER BY rank, score DESC NULLS LAST) AS i
    FROM valid)
  WHERE i = 1),
runs AS (
  SELECT system, qid, docno, score,
         CAST(row_number() OVER (PARTITION BY system, qid ORDER BY rank, score DESC NULLS LAST, docno) - 1
              AS INTEGER) AS rank
  FROM onepair)"""

# One max label per judged pair.
QRELS_CTE = """
qr AS (SELECT qid, docno, max(label) AS label FROM qrels GROUP BY qid, docno)"""


def measure_ctes(runs: str = "runs", grid: str = "grid", missing_rank: int = 1000) -> str:
    """wide (system, qid, n_relevant, n_ranked, rr_at_10, ndcg_at_10, recall_at_100, relevant_at_10,
    first_relevant_rank) for every (system, qid) of ``grid``; needs ``qr``."""
    return f"""
lab AS (
  SELECT r.system, r.qid, r.docno, r.rank + 1 AS pos, q.label
  FROM {runs} r LEFT JOIN qr q USING (qid, docno)),
m AS (
  SELECT system, qid,
         min(CASE WHEN label >= 1 AND pos <= 10 THEN pos END) AS first10,
         sum(CASE WHEN pos <= 10 THEN greatest(coalesce(label, 0), 0) / log2(pos + 1) END) AS dcg,
         count(*) FILTER (WHERE label >= 1 AND pos <= 100) AS found,
         count(*) FILTER (WHERE label >= 1 AND pos <= 10) AS rel10,
         min(CASE WHEN label >= 1 THEN pos END) AS first_any,
         count(*) AS n_ranked
  FROM lab GROUP BY system, qid),
idcg AS (
  SELECT qid, sum(g / log2(i + 1)) AS idcg
  FROM (SELECT qid, greatest(label, 0) AS g,
               row_number() OVER (PARTITION BY qid ORDER BY label DESC) AS i FROM qr)
  WHERE i <= 10 GROUP BY qid),
nrel AS (SELECT qid, count(*) AS n_relevant FROM qr WHERE label >= 1 GROUP BY qid),
wide AS (
  SELECT g.system, g.qid,
         CAST(coalesce(nrel.n_relevant, 0) AS BIGINT) AS n_relevant,
         CAST(coalesce(m.n_ranked, 0) AS BIGINT) AS n_ranked,
         coalesce(1.0 / m.first10, 0.0) AS rr_at_10,
         CASE WHEN coalesce(idcg.idcg, 0) > 0 THEN coalesce(m.dcg, 0) / idcg.idcg ELSE 0.0 END AS ndcg_at_10,
         CASE WHEN coalesce(nrel.n_relevant, 0) > 0 THEN coalesce(m.found, 0) / nrel.n_relevant ELSE 0.0 END
           AS recall_at_100,
         CAST(coalesce(m.rel10, 0) AS BIGINT) AS relevant_at_10,
         CAST(coalesce(m.first_any, {missing_rank}) AS INTEGER) AS first_relevant_rank
  FROM {grid} g LEFT JOIN m USING (system, qid) LEFT JOIN nrel USING (qid) LEFT JOIN idcg USING (qid))"""


def student_p(t: str, nu: str) -> str:
    """Two-sided Student-t p-value by the finite series for integer degrees of freedom ``nu``."""
    theta = f"atan(abs({t}) / sqrt({nu}))"
    series = (f"coalesce(list_sum(list_transform(list_filter(range(0, {nu} - 1), lambda j: j % 2 = {nu} % 2), "
              f"lambda j: exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) * pow(cos({theta}), j))), 0)")
    return (f"CASE WHEN {t} IS NOT NULL AND {nu} >= 1 THEN "
            f"1 - ({nu} % 2) * 2 * {theta} / pi() - sin({theta}) / sqrt(pi()) * {series} END")


def comparison_ctes(baseline: str, wide: str = "wide") -> str:
    """long, diffs and tests (system, measure, n, mean_diff, wins, losses, ties, t, p_value) against
    the system named by the SQL expression ``baseline``."""
    return f"""
long AS (
  SELECT system, qid, 'rr_at_10' AS measure, rr_at_10 AS value FROM {wide}
  UNION ALL SELECT system, qid, 'ndcg_at_10', ndcg_at_10 FROM {wide}
  UNION ALL SELECT system, qid, 'recall_at_100', recall_at_100 FROM {wide}),
diffs AS (
  SELECT o.system, o.measure, o.qid, round(o.value - b.value, 9) AS d
  FROM long o JOIN long b ON o.qid = b.qid AND o.measure = b.measure AND b.system = {baseline}
  WHERE o.system <> {baseline}),
agg AS (
  SELECT system, measure, count(d) AS n, avg(d) AS mean_diff, stddev_samp(d) AS sd,
         count(*) FILTER (WHERE d > 0) AS wins, count(*) FILTER (WHERE d < 0) AS losses,
         count(*) FILTER (WHERE d = 0) AS ties
  FROM diffs GROUP BY system, measure),
tt AS (SELECT *, CASE WHEN n >= 2 AND sd > 0 THEN mean_diff / (sd / sqrt(n)) END AS t FROM agg),
tests AS (SELECT *, {student_p('t', '(n - 1)')} AS p_value FROM tt)"""
