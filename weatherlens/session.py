"""Spark session settings and the shared scratch folder.

Every job in this package is a plain function over DataFrames; none of them
builds its own session. ``build_session`` is a convenience for scripts and
tests that want the settings the jobs are tuned for:

* session time zone UTC, so that anything rendered or cast through the
  session zone is stable (the jobs themselves avoid zone-dependent casts);
* adaptive query execution with partition coalescing and skew-join
  splitting, because one city can hold a large share of all readings;
* Arrow for the few pandas steps (HTTP fetches);
* checkpoint files cleaned by Spark when no longer referenced.

``scratch_dir`` names a folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) for lineage cuts and intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Let Spark delete the checkpoint files of stored intermediate results
    # once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = 128 * 1024 * 1024) -> int:
    """Partitions that keep each shuffle partition near ``partition_bytes``."""
    return max(1, -(-int(shuffle_bytes) // int(partition_bytes)))


def build_session(master: str | None = None, app_name: str = "weatherlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    ``shuffle_partitions`` is the partition count of the largest shuffle
    (see ``shuffle_partitions_for``); it becomes adaptive execution's
    initial count, and smaller stages are coalesced from it at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context or from ``spark.checkpoint.dir``. When
    neither is set and Spark runs in local mode, a private temporary folder
    is registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weatherlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can reach (for example on HDFS or object storage)")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_packages(spark: SparkSession, packages: tuple[str, ...] = ("weatherlens",)) -> None:
    """Make pure-Python packages importable by Python workers.

    Only needed when the package is not installed on the executors (for
    example when running from a source checkout): each package is zipped
    once per driver process and added with ``addPyFile``.
    """
    import importlib
    import os
    import zipfile

    for name in packages:
        if name in _SHIPPED:
            continue
        module = importlib.import_module(name)
        pkg_dir = os.path.dirname(os.path.abspath(module.__file__))
        base = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="weatherlens-ship-"), f"{name}.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
        spark.sparkContext.addPyFile(out)
        _SHIPPED.add(name)
