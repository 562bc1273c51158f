"""Session helpers: building a local session and locating shared scratch storage.

On a cluster the session comes from the caller and ``spark.checkpoint.dir`` names a
shared folder; every stored stage and checkpoint of this library goes below it.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "panelkit", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the library expects: AQE on, UTC, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored stages.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session without
    it gets a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is invisible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_KEY} to a shared folder before running on a cluster")
        root = tempfile.mkdtemp(prefix="panelkit-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root (not created)."""
    return os.path.join(checkpoint_root(spark), *parts)
