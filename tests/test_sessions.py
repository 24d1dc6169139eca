"""Reworded searches against a plain-Python pass over whole sessions, with requests arriving in any order."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

from quarry import jobs
from quarry.streaming import sessions

START = dt.datetime(2026, 5, 1, 22, 0, tzinfo=dt.timezone.utc)
# Made-up searches; "The" is a stop word.
QUERIES = ["solar panel", "Panel, solar?", "solar panel cost", "The solar panel", "wind farm", "wind", "?!", None, "cost of wind"]


def requests(rng, n, first_id=0, sessions=("a", "b", "busy", "busy")):
    out = []
    for i in range(first_id, first_id + n):
        sent = START + dt.timedelta(minutes=rng.choice([1, 7, 20, 31]) * rng.randrange(40), hours=rng.choice([0, 0, 5]))
        out.append({"request_id": i, "session_id": rng.choice(sessions), "event_time": sent, "received_at": sent, "mode": "free_text",
                    "qid": None, "query_text": rng.choice(QUERIES), "method": "bm25", "depth": None})
    return out


def write(rows, path):
    stamp = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("request_id", pa.int64()), ("session_id", pa.string()), ("event_time", stamp), ("received_at", stamp),
                        ("mode", pa.string()), ("qid", pa.string()), ("query_text", pa.string()), ("method", pa.string()), ("depth", pa.int32())])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def expected(rows):
    def terms(query):
        return {w for w in query.lower().replace(",", " ").replace("?", " ").split() if w not in ("the", "of")}

    last, found = {}, {}
    for r in sorted({r["request_id"]: r for r in rows}.values(), key=lambda r: (r["event_time"], r["request_id"])):
        if not r["query_text"] or r["query_text"] == "?!":
            continue
        p = last.get(r["session_id"])
        last[r["session_id"]] = r
        if p and r["event_time"] - p["event_time"] <= dt.timedelta(minutes=30):
            a, b = terms(p["query_text"]), terms(r["query_text"])
            if a & b and a != b:
                found[r["request_id"]] = (r["session_id"], p["request_id"], len(a & b))
    return found


def found(spark, data_dir):
    rows = jobs.reworded_searches(spark, str(data_dir)).collect()
    assert len({r["request_id"] for r in rows}) == len(rows)
    return {r["request_id"]: (r["session_id"], r["previous_request_id"], r["n_shared"]) for r in rows}


def test_late_requests_and_restarts_change_nothing(spark, tmp_path):
    spark.createDataFrame([("t", "solar")], "qid string, query string").write.parquet(str(tmp_path / "topics.parquet"))
    log = tmp_path / "search_requests.parquet"
    log.mkdir()
    rng = random.Random(12)
    rows = requests(rng, 400)
    rng.shuffle(rows)
    seen = []
    for part in range(3):  # each call reads what arrived since the last one, retries of old requests included
        arrived = rows[part * 140:(part + 1) * 140] + seen[:5]
        write(arrived, log / f"part-{part}.parquet")
        seen += arrived
        assert found(spark, tmp_path) == expected(seen) != {}
    assert found(spark, tmp_path) == expected(rows)


def test_replaced_log_is_read_again(spark, tmp_path):
    spark.createDataFrame([("t", "solar")], "qid string, query string").write.parquet(str(tmp_path / "topics.parquet"))
    for seed in (1, 2):
        rows = requests(random.Random(seed), 60 + seed, first_id=seed * 1000)
        write(rows, tmp_path / "search_requests.parquet")
        assert found(spark, tmp_path) == expected(rows) != {}


def test_terms_of_searches_are_not_stored(spark, tmp_path):
    write(requests(random.Random(4), 50), str(tmp_path / "search_requests.parquet"))
    log = spark.read.parquet(str(tmp_path / "search_requests.parquet")).selectExpr("*", "query_text AS query", "'ok' AS status")
    answers = sessions.reworded(log.where("query IS NOT NULL"), None)
    assert answers.columns == [c.split()[0] for c in sessions.ANSWERS.split(", ")][:-1] and "terms" not in answers.columns
