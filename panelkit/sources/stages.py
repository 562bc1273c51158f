"""Stored stages: a job's intermediate tables written once and read back on reruns.

A stage lives at ``{checkpoint root}/stages/{name}/{fingerprint}``; the fingerprint
hashes the input files (path, size, modification time) and the stage's parameters, so
changed inputs get a new folder and stale stages are never read. A stage counts as
finished only when Spark's commit marker ``_SUCCESS`` exists, so a write stopped
half-way is recomputed. Writing a stage and reading it back also cuts the lineage.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import scratch_path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def finished_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Subfolders of ``path`` whose write finished (they hold Spark's ``_SUCCESS`` marker)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath)
                  if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def file_signature(spark: SparkSession, path: str) -> tuple[str, int, int]:
    fs, hpath = _fs_and_path(spark, path)
    status = fs.getFileStatus(hpath)
    return (path, int(status.getLen()), int(status.getModificationTime()))


def input_fingerprint(spark: SparkSession, inputs: Sequence[DataFrame | str], params: dict | None = None) -> str:
    """A short hash of the files behind ``inputs`` (DataFrames or fingerprints) and ``params``."""
    parts: list = []
    for item in inputs:
        if isinstance(item, str):
            parts.append(item)
        else:
            parts.append(sorted(file_signature(spark, f) for f in item.inputFiles()))
    parts.append(params or {})
    blob = json.dumps(parts, sort_keys=True, default=str).encode()
    return hashlib.sha256(blob).hexdigest()[:16]


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage_path(spark: SparkSession, name: str, fingerprint: str) -> str:
    return scratch_path(spark, "stages", name, fingerprint)


def stored_stage(spark: SparkSession, name: str, fingerprint: str, build: Callable[[], DataFrame],
                 partition_by: Sequence[str] | None = None) -> DataFrame:
    """Reads stage ``name`` for ``fingerprint`` if it was finished before; else builds and writes it."""
    path = stage_path(spark, name, fingerprint)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_stage(build(), path, partition_by)
    return spark.read.parquet(path)


def is_stored(spark: SparkSession, name: str, fingerprint: str) -> bool:
    return path_exists(spark, f"{stage_path(spark, name, fingerprint)}/_SUCCESS")


def save_stage(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Writes ``df`` to ``path`` and returns it read back (lineage cut)."""
    write_stage(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
