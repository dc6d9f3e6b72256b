"""Session helpers: a sensible local session and the shared folder for tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "marketframe", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session tuned for small inputs.

    On a cluster, build the session with the cluster's own settings instead;
    nothing in the library depends on these values.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    Tables written by the jobs and streaming checkpoints live below it.  When
    the setting is absent and Spark runs in local mode, a fresh temporary folder
    is created and registered as the checkpoint folder; on a cluster the
    setting must be provided, because a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="marketframe-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set(CHECKPOINT_KEY, folder)
    except Exception:
        pass
    return folder
