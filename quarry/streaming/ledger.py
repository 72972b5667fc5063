"""The account ledger as a restartable Structured Streaming job.

Events arrive in ``received_at`` order and are applied in event-time order
``(ts, event_id)``.  An event whose ``ts`` is more than ``lateness`` behind
the largest ``ts`` received before it is dropped.  That rule is decided per
event, not per micro-batch, so the final balances do not depend on where
batches start or where the job was stopped.

Each micro-batch runs as a ``foreachBatch`` step over versioned state tables
in the job's work folder (a shared file system on a cluster):

* ``accounts``: committed balance and status counts per account;
* ``buffer``: events not yet committed, those with ``ts`` within
  ``lateness`` of the largest ``ts`` received, since a later arrival may
  still sort before them;
* ``meta``: the largest ``ts`` received so far.

Version ``v`` is written from version ``v − 1`` only and ``meta`` is written
last, so re-running a batch after a failure overwrites the same version and
the streaming checkpoint resumes exactly where the last complete batch ended.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import ledger
from quarry.session import cut_lineage

LATENESS = dt.timedelta(hours=1)

ACCOUNT_STATE = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("balance", T.LongType()),
    T.StructField("accepted", T.LongType()), T.StructField("rejected", T.LongType())])
BUFFER_COLS = ["event_id", "account_id", "ts", "kind", "amount", "received_at"]


def _prev_max_udf(prefix: dict[int, object]):
    def run(batches):
        running, started = None, False
        for pdf in batches:
            if not started and len(pdf):
                # the range partition this task reads, recorded before the checkpoint
                seed = prefix.get(int(pdf["_pid"].iloc[0]))
                running = None if seed is None or pd.isna(seed) else pd.Timestamp(seed)
                started = True
            ts = pdf["ts"]
            before = ts.cummax().shift(1)
            if running is not None:
                before = before.fillna(running).clip(lower=running)
            out = pdf.drop(columns=["_pid"])
            out["_prev_max"] = before
            if len(ts):
                last = ts.max()
                running = last if running is None or pd.isna(running) else max(running, last)
            yield out
    return run


def with_largest_ts_before(events: DataFrame, seed) -> DataFrame:
    """Adds ``_prev_max``: the largest ``ts`` among events received earlier
    (by ``received_at``, then ``event_id``), or ``seed`` from earlier batches.

    A prefix scan without a single-task window: rows are range-partitioned by
    arrival and checkpointed, each partition's maximum is taken, the small
    table of partition maxima gives every partition its starting value, and
    one ``mapInPandas`` pass finishes the scan inside each partition.
    """
    spark = events.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(events.repartitionByRange(n, "received_at", "event_id")
                         .sortWithinPartitions("received_at", "event_id")
                         .withColumn("_pid", F.spark_partition_id()))
    maxima = (ranged.groupBy("_pid").agg(F.max("ts").alias("m"))
              .collect())  # one row per partition
    by_pid = {r["_pid"]: r.m for r in maxima}
    prefix, running = {}, seed
    for pid in sorted(by_pid):
        prefix[pid] = running
        m = by_pid.get(pid)
        if m is not None:
            running = m if running is None else max(running, m)
    schema = T.StructType([f for f in ranged.schema.fields if f.name != "_pid"] + [
        T.StructField("_prev_max", T.TimestampNTZType())])
    return ranged.mapInPandas(_prev_max_udf(prefix), schema=schema)


class LedgerStream:
    """``foreachBatch`` handler holding the state-table layout."""

    def __init__(self, work_dir: str, lateness: dt.timedelta = LATENESS):
        self.work = work_dir.rstrip("/")
        self.lateness = lateness

    def _path(self, table: str, version: int) -> str:
        return f"{self.work}/{table}/v={version}"

    def previous(self, spark: SparkSession, batch_id: int):
        """(version, largest ts) of the newest complete version before
        ``batch_id``, or (None, None)."""
        try:
            meta = spark.read.parquet(f"{self.work}/meta")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # starting afresh would reset every balance
            return None, None  # no version written yet
        row = (meta.where(F.col("v") < batch_id).orderBy(F.col("v").desc())
               .select("v", "max_ts").limit(1).first())
        return (None, None) if row is None else (row.v, row.max_ts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version, max_ts = self.previous(spark, batch_id)
        if version is None:
            accounts = spark.createDataFrame([], ACCOUNT_STATE)
            buffer = spark.createDataFrame([], batch.select(*BUFFER_COLS).schema)
        else:
            accounts = spark.read.parquet(self._path("accounts", version))
            buffer = spark.read.parquet(self._path("buffer", version))
        arrivals = ledger.first_arrivals(batch)
        scanned = with_largest_ts_before(arrivals, max_ts)
        late = F.col("ts") < F.col("_prev_max") - F.expr(
            f"INTERVAL {int(self.lateness.total_seconds())} SECONDS")
        fresh = (scanned.where(F.col("_prev_max").isNull() | ~late)
                 .join(buffer.select("event_id"), "event_id", "left_anti")
                 .select(*BUFFER_COLS))
        batch_max = arrivals.agg(F.max("ts")).first()[0]
        new_max = batch_max if max_ts is None else (
            max_ts if batch_max is None else max(max_ts, batch_max))
        pending = buffer.unionByName(fresh)
        horizon = None if new_max is None else new_max - self.lateness
        if horizon is None:
            commit, stay = pending.limit(0), pending
        else:
            cut = F.lit(horizon.isoformat(sep=" ")).cast("timestamp_ntz")
            commit = pending.where(F.col("ts") < cut)
            stay = pending.where(F.col("ts") >= cut)
        committed = ledger.final_balances(ledger.replay(commit, accounts))
        new_accounts = _merge_counts(accounts, committed, replace_balance=True)
        new_accounts.write.mode("overwrite").parquet(self._path("accounts", batch_id))
        stay.write.mode("overwrite").parquet(self._path("buffer", batch_id))
        settled = spark.read.parquet(self._path("accounts", batch_id))
        pending_view = ledger.final_balances(ledger.replay(
            spark.read.parquet(self._path("buffer", batch_id)), settled))
        view = _merge_counts(settled, pending_view, replace_balance=True)
        view.write.mode("overwrite").parquet(self._path("balances", batch_id))
        spark.createDataFrame([(batch_id, new_max)], "v long, max_ts timestamp_ntz") \
            .drop("v").write.mode("overwrite").parquet(self._path("meta", batch_id))

    def latest_balances(self, spark: SparkSession) -> DataFrame:
        meta = spark.read.parquet(f"{self.work}/meta")
        v = meta.agg(F.max("v")).first()[0]
        return spark.read.parquet(self._path("balances", v))


def _merge_counts(base: DataFrame, delta: DataFrame, replace_balance: bool) -> DataFrame:
    """Accounts of ``base`` updated by ``delta``: counts add up, the balance
    is the delta's where the account has new events."""
    d = delta.select("account_id", F.col("balance").alias("_b"),
                     F.col("accepted").alias("_a"), F.col("rejected").alias("_r"))
    j = base.join(d, "account_id", "full_outer")
    return j.select(
        "account_id",
        (F.coalesce("_b", "balance") if replace_balance else F.col("balance"))
        .cast("long").alias("balance"),
        (F.coalesce("accepted", F.lit(0)) + F.coalesce("_a", F.lit(0))).cast("long")
        .alias("accepted"),
        (F.coalesce("rejected", F.lit(0)) + F.coalesce("_r", F.lit(0))).cast("long")
        .alias("rejected"))


def run(source: DataFrame, work_dir: str, lateness: dt.timedelta = LATENESS,
        trigger: dict | None = None) -> LedgerStream:
    """Start (or resume) the stream over ``source`` and wait for it to drain
    the available input.  ``work_dir`` holds the streaming checkpoint and the
    state tables; reusing it resumes the job."""
    handler = LedgerStream(work_dir, lateness)
    query = (source.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/_checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return handler


def batch_equivalent(txns: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """What the stream computes, as one batch job: drop late arrivals by the
    same per-event rule, then replay in event-time order."""
    arrivals = ledger.first_arrivals(txns)
    scanned = with_largest_ts_before(arrivals, None)
    late = F.col("ts") < F.col("_prev_max") - F.expr(
        f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    kept = scanned.where(F.col("_prev_max").isNull() | ~late)
    return ledger.final_balances(ledger.replay(kept))
