"""Session construction and the shared working folder.

Jobs that write files (format reports, shard folders, stream checkpoints,
stored sketches) put them below the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name storage every executor can reach; it is
read from the session and never replaced.  Only a local-mode session that has
no checkpoint folder gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, Arrow transfer on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the session's ``spark.checkpoint.dir``.  If it is unset and the
    session runs in local mode, a new scratch folder is created and registered
    as the checkpoint folder; on a cluster an unset value is an error, since a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CONF_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors")
    scratch = tempfile.mkdtemp(prefix="tidewater-")
    spark.conf.set(_CONF_KEY, scratch)
    sc.setCheckpointDir(scratch)
    return scratch


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one job's output."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
