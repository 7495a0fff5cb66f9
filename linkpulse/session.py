"""Session settings the jobs rely on, and where they keep durable scratch data."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package expects.  All times are computed in UTC
# by the expressions themselves, but a UTC session makes displayed values
# and file-based time conversions agree with them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Rows go to Python in batches of this size, however long their texts are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str | None = None, app_name: str = "linkpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings of ``RECOMMENDED_CONF``.

    On a cluster, leave ``master`` unset so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, so
    it must be on storage every executor can reach (HDFS, S3, a shared mount).
    Only a session that runs in a single process may leave it unset; there the
    warehouse folder serves as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_linkpulse"
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that all executors share")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linkpulse-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the checkpoint folder only when ``spark.checkpoint.dir`` is unset.

    Meant for tests and local runs; a cluster names its own shared folder.
    ``spark.checkpoint.dir`` is a core setting that a running session cannot
    change, so the folder is given to the SparkContext, where
    ``checkpoint_root`` finds it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    os.makedirs(default, exist_ok=True)
    spark.sparkContext.setCheckpointDir(default)
    return spark.sparkContext.getCheckpointDir()
