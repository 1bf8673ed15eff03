"""Session helpers: a configured session for command-line runs, and the shared work folder.

Library operators never create, stop or reconfigure a session; callers own it. Jobs that must
write tables (layers, checkpoints, stream state) write under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for local runs; on a cluster these come from the deployment instead.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(cores: int = 8, app_name: str = "panelkit", **conf: str) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution and shuffle partitions sized to cores."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    settings = dict(LOCAL_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(cores)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` as configured for the session.

    When it is unset on a local master (tests, a laptop) a fresh local folder is created and
    registered as the checkpoint folder. On a cluster an unset value is an error: a folder on the
    driver's disk is not visible to executors and does not survive the driver.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="panelkit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
