"""Session construction and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder named
by ``spark.checkpoint.dir``; on a cluster that is a shared file system, so a
lost executor never takes intermediate results with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and its skew-join handling splits hot keys.  Time is UTC so
    that dates and timestamps never shift with the host zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session; the caller (cluster configuration or a test) must
    have set it.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
        # a local session has no cluster: its own disk is the shared folder
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result no longer depends on the executors that computed it, and both
    sides of a later join are plain scans, so adaptive execution can split a
    hot key.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df, spark: SparkSession | None = None):
    """Reliable checkpoint: materializes ``df`` in the shared folder.

    Iterative jobs (model search, clustering) call this so a lost executor
    recomputes from the written data, not from the whole lineage.
    """
    spark = spark or df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def spread_by(df: DataFrame, key: str | list[str], rows_per_partition: int = 500_000) -> DataFrame:
    """Hash-partition a table by one or more columns, about ``rows_per_partition`` rows each.

    Left alone, adaptive execution merges shuffle partitions until there is
    about one per core, so a task's hash maps and sort buffers grow with the
    table.  A fixed number is kept; a small table is left to adaptive execution.
    """
    keys = [key] if isinstance(key, str) else key
    want = -(-df.count() // rows_per_partition)
    if want <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(want, *keys)


def right_size(df, rows_per_partition: int = 200_000, least_rows: int = 15_000):
    """Coalesce a table to a partition for each core, and to more once they
    would hold over ``rows_per_partition`` rows.

    Iterative learners launch one job per pass over their input; on a small
    table most of a pass is task start-up, so partitions are not made smaller
    than about ``least_rows`` rows.
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    want = max(1, -(-n // rows_per_partition), min(cores, n // least_rows))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df
