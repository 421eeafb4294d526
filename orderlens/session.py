"""Session helpers: a local session for tests and tools, and the checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Uses ``spark.checkpoint.dir`` when the session has it (and makes it the
    context's checkpoint folder if that is not set yet), else the context's
    existing checkpoint folder.  Only when neither exists is a ``checkpoints``
    folder under the session's warehouse folder (shared storage on a
    cluster) used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if folder:
        if not current:
            sc.setCheckpointDir(folder)
        return folder
    if current:
        return current
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def local_session(app: str = "orderlens", cores: int | str = "*", scratch: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, adaptive execution, no UI).

    With ``scratch``, tables the jobs write go under it; checkpoints go to the
    ``spark.checkpoint.dir`` the environment names, or under ``scratch`` when
    it names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if scratch:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    spark = builder.getOrCreate()
    if scratch and not spark.conf.get(CHECKPOINT_CONF, None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return spark
