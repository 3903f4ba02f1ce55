"""Session helpers: a local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Rows that a task is given where it has to hold them in memory.
ROWS_AT_ONCE = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks take about ``ROWS_AT_ONCE`` of the rows each."""
    return rows.count() // ROWS_AT_ONCE + 1


def dealt(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks, or as it is where the session's usual number of tasks is enough."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "storelens") -> SparkSession:
    """A local session with the settings the library expects: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="storelens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder, for one written table version."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored rows.

    Used for small intermediate results (one row per customer, product or
    day) that several later steps read: they are computed once instead of
    once per reader, and a lost executor re-reads them instead of recomputing
    the joins behind them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
