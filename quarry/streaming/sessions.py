"""Searches that reword the one before them in the same browser session, found as the request log arrives.

Requests can arrive in any order and very late, so a new request can come
between two that were already compared.  Every batch therefore compares its
requests with what is stored of their sessions around the same time, and
writes a new answer for each request whose predecessor it changed; the latest
answer counts.  A request is only compared with one sent at most ``GAP``
earlier, so stored requests are kept by day and only the days around the new
ones are read: older sessions cost nothing until a late request reopens them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Analyzer, Limits
from quarry.functions import sql_fragments as sq
from quarry.functions.joins import broadcast_if_small
from quarry.functions.text import kept_tokens
from quarry.session import materialize
from quarry.streaming.requests import RESOLVED_CTES

# A later search starts anew instead of rewording the last one.
GAP_MINUTES = 30
# Sessions are compared in pieces of this length, so that a very busy one isn't gathered in one task.
PIECE_MINUTES = 240

ANSWERS = ("request_id long, session_id string, event_time timestamp, query string, "
           "previous_request_id long, previous_query string, n_shared long, day date, batch_id long")


def _previous(requests: DataFrame, gap: int, piece: int) -> DataFrame:
    """``requests`` with ``before``: the request directly before each in its session, if at most ``gap`` minutes earlier."""
    minutes = F.unix_micros("event_time") / 60_000_000
    here = F.floor(minutes / piece)
    # The end of a piece is also the start of the next one, for its first requests.
    pieces = F.when(minutes % piece >= piece - gap, F.array(here, here + 1)).otherwise(F.array(here))
    order = Window.partitionBy("session_id", "piece").orderBy("event_time", "request_id")
    before = F.lag(F.struct("request_id", "event_time", "query", "is_new")).over(order)
    soon = F.unix_micros("event_time") - F.unix_micros("before.event_time") <= gap * 60_000_000
    return (requests.select("*", F.explode(pieces).alias("piece")).withColumn("before", before)
            .where(F.col("piece") == here).drop("piece").withColumn("before", F.when(soon, F.col("before"))))


def reworded(new: DataFrame, stored: DataFrame | None, analyzer: Analyzer = Analyzer(), gap: int = GAP_MINUTES,
             piece: int = PIECE_MINUTES, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Answers (columns ``ANSWERS`` but ``batch_id``) for resolved requests and for stored ones that they now precede.

    ``n_shared`` is null for a request that rewords nothing: its terms are
    the same as before, or none is shared, or there was no search shortly before.
    """
    if analyzer.stemmer is not None:
        raise ValueError("searches are compared by their unstemmed terms")
    fresh = materialize(new.where("status = 'ok'").select(
        "request_id", "session_id", "event_time", "query", F.lit(True).alias("is_new")))
    together = fresh
    if stored is not None:
        days = [r["day"] for r in fresh.select(F.explode(F.array(*[F.date_add(F.to_date("event_time"), d) for d in (-1, 0, 1)]))
                                               .alias("day")).distinct().collect()]
        sessions = broadcast_if_small(materialize(fresh.select("session_id").distinct()), limits)
        earlier = (stored.where(F.col("day").isin(days)).join(sessions, "session_id", "left_semi")
                   .join(fresh.select("request_id"), "request_id", "left_anti")
                   .dropDuplicates(["request_id"]))  # a request with several answers; its own columns are the same in all
        together = fresh.unionByName(earlier.select("request_id", "session_id", "event_time", "query", F.lit(False).alias("is_new")))
    # Terms are taken from the texts after the shuffle by session, which would carry them a second time.
    compared = _previous(together, gap, piece).where("is_new OR before.is_new").select(
        "*", *[F.array_distinct(kept_tokens(text, analyzer)).alias(name) for name, text in (("terms", "query"), ("before_terms", "before.query"))])
    shared = F.size(F.array_intersect("terms", "before_terms"))
    rewords = (shared > 0) & ((shared < F.size("terms")) | (shared < F.size("before_terms")))

    def if_reworded(value: Column) -> Column:
        return F.when(rewords, value)

    return compared.select(
        "request_id", "session_id", "event_time", "query", if_reworded(F.col("before.request_id")).alias("previous_request_id"),
        if_reworded(F.col("before.query")).alias("previous_query"), if_reworded(shared.cast("long")).alias("n_shared"),
        F.to_date("event_time").alias("day"))


def latest_answers(answers: DataFrame) -> DataFrame:
    """One row per request that rewords the one before it, by the last batch that compared it."""
    latest = answers.groupBy("request_id", "session_id").agg(
        F.max_by(F.struct("previous_request_id", "previous_query", "query", "n_shared"), "batch_id").alias("last"))
    return latest.where("last.n_shared IS NOT NULL").select(
        "session_id", "request_id", "last.previous_request_id", "last.previous_query", "last.query", "last.n_shared")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Each search that rewords the one before it in its session.
REWORDED_SEARCHES_SQL = f"""
WITH {RESOLVED_CTES},
ok AS (
  SELECT q.session_id, r.request_id, r.event_time, r.cleaned AS query, list_distinct({sq.kept_tokens('r.cleaned')}) AS t
  FROM resolved r JOIN req q USING (request_id) WHERE r.status = 'ok'),
paired AS (
  SELECT *, lag(request_id) OVER s AS previous_request_id, lag(query) OVER s AS previous_query, lag(t) OVER s AS pt,
         lag(event_time) OVER s AS previous_time
  FROM ok WINDOW s AS (PARTITION BY session_id ORDER BY event_time, request_id))
SELECT session_id, request_id, previous_request_id, previous_query, query, len(list_intersect(t, pt)) AS n_shared
FROM paired
WHERE event_time <= previous_time + INTERVAL {GAP_MINUTES} MINUTE AND len(list_intersect(t, pt)) > 0
  AND (len(list_intersect(t, pt)) < len(t) OR len(list_intersect(t, pt)) < len(pt))"""
