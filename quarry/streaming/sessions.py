"""Interview sessions followed as a stream with keyed state.

Events are grouped by ``session_id`` and handled by
``applyInPandasWithState`` in arrival order: ``start`` opens the session's
state with its role, each valid ``answer`` updates the latest answer per
question, and ``finish`` emits the outcome and removes role and answers.
Events of unknown (or closed) sessions and answers to questions outside the
role's bank are emitted as rejections instead.  State lives in the streaming
checkpoint, so a restarted query resumes with every open session intact.

What a session leaves behind are the ids of its events, so that one delivered
again can't open it anew.  They go ``KEEP_DAYS`` after the session's last
event, and so does all state of a session that was never finished; the state
therefore holds recent sessions only, however long the stream runs.

The question bank is a fixed dimension (a handful of roles); it is shipped
to the tasks as a small dictionary of model-answer and keyword vectors, and
each answer is scored inside the state function with NumPy.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.functions.text import norm_key

PASS_SCORE = 0.6
PASS_RATIO = 0.6
EPS = 1e-8
KEEP_DAYS = 30  # arrivals further behind the latest one than this are dropped
CLOSED = ""  # stands for the answers of a session that isn't open

OUTPUT = T.StructType([
    T.StructField("record", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("answered", T.IntegerType()),
    T.StructField("passed", T.IntegerType()), T.StructField("passed_ratio", T.DoubleType()),
    T.StructField("outcome", T.StringType()), T.StructField("event_id", T.LongType()),
    T.StructField("reason", T.StringType())])
STATE = T.StructType([T.StructField("role", T.StringType()),
                      T.StructField("answers", T.StringType()),
                      T.StructField("seen", T.StringType())])


def bank_dictionary(bank: DataFrame, max_roles: int = 1000) -> dict:
    """``{role: [(model_vec, keyword_vecs), ...]}`` from a question bank
    table; refuses a bank larger than ``max_roles`` roles, since it is
    shipped to every task."""
    n = bank.select("role").distinct().count()
    if n > max_roles:
        raise ValueError(f"question bank has {n} roles; at most {max_roles} can be shipped")
    out: dict[str, list] = {}
    for r in bank.orderBy("role", "question_index").collect():
        out.setdefault(r.role, []).append(
            (None if r.answer_vec is None else list(r.answer_vec),
             [list(k) for k in (r.keyword_vecs or [])]))
    return out


def _cos(u: np.ndarray, v: np.ndarray) -> float:
    return float(u @ v / (np.linalg.norm(u) * np.linalg.norm(v) + EPS))


def answer_value(vec, model_vec, keyword_vecs) -> float | None:
    """(cos to the model answer + mean cos to the keywords, 1 if none) / 2."""
    if vec is None or model_vec is None:
        return None
    a = np.asarray(vec, dtype="float64")
    m = _cos(a, np.asarray(model_vec, dtype="float64"))
    k = 1.0 if not keyword_vecs else float(np.mean(
        [_cos(a, np.asarray(kv, dtype="float64")) for kv in keyword_vecs]))
    return (m + k) / 2.0


def _row(**kw) -> dict:
    base = {f.name: None for f in OUTPUT.fields}
    base.update(kw)
    return base


def session_handler(bank: dict):
    def handle(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (session_id,) = key
        if state.hasTimedOut:
            state.remove()
            return
        events = pd.concat(list(pdfs), ignore_index=True).sort_values(
            ["received_at", "event_id"], kind="stable")
        if state.exists:
            role, answers_json, seen_json = state.get
            open_ = answers_json != CLOSED
            answers = json.loads(answers_json) if open_ else {}
            seen = set(json.loads(seen_json))
        else:
            role, answers, seen, open_ = None, {}, set(), False
        out = []
        for ev in events.itertuples(index=False):
            eid = int(ev.event_id)
            if eid in seen:
                continue
            seen.add(eid)
            kind = ev.kind
            if kind == "start" and not open_:
                role = None if ev.role is None else str(ev.role).strip().lower()
                answers, open_ = {}, True
            elif not open_:
                out.append(_row(record="rejected", session_id=session_id, event_id=eid,
                                reason="unknown_session"))
            elif kind == "answer":
                questions = bank.get(role, [])
                qi = ev.question_index
                if qi is None or pd.isna(qi) or not 0 <= int(qi) < len(questions):
                    out.append(_row(record="rejected", session_id=session_id, event_id=eid,
                                    reason="bad_index"))
                    continue
                model_vec, kws = questions[int(qi)]
                value = answer_value(None if ev.answer_vec is None else list(ev.answer_vec),
                                     model_vec, kws)
                ts = pd.Timestamp(ev.ts).isoformat()
                prev = answers.get(str(int(qi)))
                if prev is None or (ts, eid) > (prev[0], prev[1]):
                    answers[str(int(qi))] = [ts, eid, value is not None and value >= PASS_SCORE]
            elif kind == "finish":
                size = len(bank.get(role, []))
                passed = sum(1 for a in answers.values() if a[2])
                ratio = passed / max(size, 1)
                out.append(_row(record="outcome", session_id=session_id, role=role,
                                answered=len(answers), passed=passed, passed_ratio=ratio,
                                outcome="pass" if ratio >= PASS_RATIO else "fail"))
                open_, answers = False, {}
            else:  # a second start, or an unknown kind
                out.append(_row(record="rejected", session_id=session_id, event_id=eid,
                                reason="unexpected_event"))
        # a closed session keeps its event ids, so a late re-delivery can't reopen it
        state.update((role if open_ else None, json.dumps(answers) if open_ else CLOSED, json.dumps(sorted(seen))))
        last = int(pd.Timestamp(events["received_at"].max()).timestamp() * 1000)
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + KEEP_DAYS * 86_400_000)
        yield pd.DataFrame(out, columns=[f.name for f in OUTPUT.fields])
    return handle


def progress(events: DataFrame, bank: dict) -> DataFrame:
    """Outcome and rejection records of a (streaming) event table."""
    cols = ["event_id", "session_id", "kind", "ts", "received_at", "role",
            "question_index", "answer_vec"]
    arrived = F.col("received_at").cast("timestamp").alias("arrived")  # a watermark needs this type
    return (events.select(*cols, arrived).withWatermark("arrived", f"{KEEP_DAYS} days").groupBy("session_id")
            .applyInPandasWithState(session_handler(bank), OUTPUT, STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


class SessionSink:
    """``foreachBatch`` writer: outcomes and rejections go to two tables,
    one folder per batch id so a replayed batch overwrites itself."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("record") == "outcome")
         .select("session_id", "role", "answered", "passed", "passed_ratio", "outcome")
         .write.mode("overwrite").parquet(f"{self.out}/outcomes/batch={batch_id}"))
        (batch.where(F.col("record") == "rejected")
         .select("session_id", "event_id", "reason")
         .write.mode("overwrite").parquet(f"{self.out}/rejections/batch={batch_id}"))
        batch.unpersist()


def run(events: DataFrame, bank: dict, work_dir: str, trigger: dict | None = None) -> str:
    """Start (or resume) the session stream; returns the output folder."""
    work = work_dir.rstrip("/")
    query = (progress(events, bank).writeStream.foreachBatch(SessionSink(f"{work}/out"))
             .option("checkpointLocation", f"{work}/_checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return f"{work}/out"


def normalized_bank(roles: DataFrame) -> DataFrame:
    return (roles.select(norm_key(F.col("role")).alias("role"),
                         F.posexplode("questions").alias("question_index", "q"))
            .select("role", "question_index", F.col("q.answer_vec").alias("answer_vec"),
                    F.col("q.keyword_vecs").alias("keyword_vecs")))
