"""Spark session settings and the shared working folder of a job.

Jobs that materialise intermediate stages or write outputs put them under the
folder that the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage, so a lost executor never takes a stage with it.
Only when the setting is absent (a laptop or a test) do we create a private
folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "tallyspark.workdir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tallyspark",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so joins switch to broadcast only after the small side has been
    measured at run time, skewed partitions are split and shuffle partitions are
    coalesced.  On a cluster, ``shuffle_partitions`` should be sized so that one
    partition of the largest shuffle fits comfortably in executor memory
    (roughly input bytes / 200 MB); AQE coalesces the excess away.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally if unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get(WORKDIR_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError(
                f"set spark.checkpoint.dir to a folder that all executors of {master} share; stages are written there"
            )
        root = tempfile.mkdtemp(prefix="tallyspark-")
        spark.conf.set(WORKDIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "tallyspark", job, uuid.uuid4().hex)
    return path
