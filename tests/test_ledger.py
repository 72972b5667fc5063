import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from quarry.plans import ledger_sql as q
from quarry.sources.tables import SCHEMAS, Tables
from quarry.streaming import ledger as ledger_stream
from quarry.streaming import sessions
from conftest import assert_same_rows, duck


def _stage(spark, root, name, folder, parts):
    """Write the table as ``parts`` files in arrival order (the stream's input)."""
    df = Tables(spark, root).__getattr__(name).orderBy("received_at", "event_id").toPandas()
    chunks = np.array_split(np.arange(len(df)), parts)
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(chunks):
        part = spark.createDataFrame(df.iloc[idx], SCHEMAS[name]).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def _file_stream(spark, name, folder):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_ledger_stream_restart_equals_batch(spark, root, tmp_path):
    src = str(tmp_path / "landing")
    parts = _stage(spark, root, "ledger_txns", str(tmp_path / "staged"), 5)
    work = str(tmp_path / "work")
    os.makedirs(src)
    # first run sees three files, then the job stops
    for p in parts[:3]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    ledger_stream.run(_file_stream(spark, "ledger_txns", src), work)
    # restart with the rest of the files
    for p in parts[3:]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    handler = ledger_stream.run(_file_stream(spark, "ledger_txns", src), work)
    got = handler.latest_balances(spark).select("account_id", "balance", "accepted",
                                                "rejected")
    versions = [r.v for r in spark.read.parquet(f"{work}/meta").select("v").collect()]
    assert len(versions) >= 5
    assert_same_rows(got, q.STREAM_ACCOUNT_LEDGER_SQL, root)


def _simulate_sessions(root):
    """Direct replay of the session rules over the events in arrival order."""
    con = duck(root)
    bank = {}
    for role, qs in con.execute("SELECT lower(trim(role)), questions FROM job_roles").fetchall():
        bank[role] = [(x["answer_vec"], x["keyword_vecs"] or []) for x in (qs or [])]
    events = con.execute(
        "SELECT event_id, session_id, kind, ts, role, question_index, answer_vec "
        "FROM interview_events ORDER BY received_at, event_id").fetchall()
    seen, open_, out = set(), {}, {}
    for eid, sid, kind, ts, role, qi, vec in events:
        if (sid, eid) in seen:
            continue
        seen.add((sid, eid))
        if kind == "start" and sid not in open_:
            open_[sid] = (None if role is None else role.strip().lower(), {})
        elif sid not in open_:
            continue
        elif kind == "answer":
            r, ans = open_[sid]
            qs = bank.get(r, [])
            if qi is None or not 0 <= qi < len(qs):
                continue
            v = sessions.answer_value(vec, *qs[qi])
            if qi not in ans or (ts, eid) > ans[qi][:2]:
                ans[qi] = (ts, eid, v is not None and v >= 0.6)
        elif kind == "finish":
            r, ans = open_.pop(sid)
            passed = sum(1 for a in ans.values() if a[2])
            ratio = passed / max(len(bank.get(r, [])), 1)
            out[sid] = (sid, r, len(ans), passed, ratio, "pass" if ratio >= 0.6 else "fail")
    return sorted(out.values())


def test_session_stream_restart_equals_direct_replay(spark, root, tmp_path):
    src = str(tmp_path / "landing")
    parts = _stage(spark, root, "interview_events", str(tmp_path / "staged"), 4)
    os.makedirs(src)
    bank = sessions.bank_dictionary(sessions.normalized_bank(Tables(spark, root).job_roles))
    work = str(tmp_path / "work")
    for p in parts[:2]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    sessions.run(_file_stream(spark, "interview_events", src), bank, work)
    for p in parts[2:]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    out = sessions.run(_file_stream(spark, "interview_events", src), bank, work)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/outcomes").drop("batch")
                 .select("session_id", "role", "answered", "passed", "passed_ratio",
                         "outcome").collect())
    want = _simulate_sessions(root)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5] == w[5] and g[4] == pytest.approx(w[4])
    rejected = spark.read.parquet(f"{out}/rejections").count()
    assert rejected > 0


def test_session_ignores_events_delivered_again_after_it_closed():
    class Held:  # the part of Spark's group state that the handler uses
        exists, get, hasTimedOut, expires = False, None, False, None

        def update(self, value):
            self.exists, self.get = True, value

        def remove(self):
            self.exists, self.get = False, None

        def getCurrentWatermarkMs(self):
            return 0

        def setTimeoutTimestamp(self, at):
            self.expires = at

    # a made-up session without answers, delivered twice
    events = pd.DataFrame([(1, "start", "2024-01-01", "a"), (2, "finish", "2024-01-02", None)],
                          columns=["event_id", "kind", "received_at", "role"]).assign(
        ts="2024-01-01", question_index=None, answer_vec=None)
    handle, state = sessions.session_handler({"a": []}), Held()
    first, again = (next(handle(("s",), iter([events]), state)) for _ in range(2))
    assert first["record"].tolist() == ["outcome"] and again.empty
    assert state.get[:2] == (None, sessions.CLOSED)  # role and answers are gone
    assert state.expires == pd.Timestamp("2024-02-01").value // 10 ** 6
    state.hasTimedOut = True
    assert not list(handle(("s",), iter([]), state)) and not state.exists


def test_sessions_leave_no_state_behind(spark, tmp_path):
    # made-up sessions: one finished, one abandoned, one unknown, and much later another one
    def event(i, session, kind, day):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        return (i, session, kind, at, at, "a", None, None, None, None)

    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    days = [[event(1, "done", "start", 0), event(2, "done", "finish", 1), event(3, "left", "start", 1), event(4, "odd", "finish", 1)],
            [event(2, "done", "finish", 2), event(1, "done", "start", 2)],  # delivered again
            [event(5, "late", "start", 200)], [event(6, "late", "finish", 201)]]
    for i, rows in enumerate(days):
        spark.createDataFrame(rows, SCHEMAS["interview_events"]).coalesce(1).write.mode("append").parquet(src)
        query = (sessions.progress(_file_stream(spark, "interview_events", src), {"a": []}).writeStream
                 .foreachBatch(sessions.SessionSink(f"{work}/out")).option("checkpointLocation", f"{work}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        assert held == (3 if i < 2 else 1)
    out = spark.read.parquet(f"{work}/out/outcomes")
    assert sorted(r.session_id for r in out.collect()) == ["done", "late"]
