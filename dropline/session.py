"""Session and scratch-space helpers.

Jobs that cut lineage or keep streaming progress need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session (one machine, so a local folder *is* shared) may fall back to a fresh temporary
folder when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Fallback folders chosen for local-mode applications that name no checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app: str = "dropline", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build a session with the settings these jobs are tuned for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpointed decision tables are deleted once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in local mode,
    a new temporary folder is created once per application and reused for the rest of the
    run (the setting itself cannot change after start-up).  On a cluster an unset value is
    an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by all executors")
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="dropline-")
        root = _LOCAL_ROOTS[sc.applicationId]
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
