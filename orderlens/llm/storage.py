"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import checkpoint_dir

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 500
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for this run under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back, so a lost executor costs no earlier stage.

    What was shuffled for it is not needed again, so Spark deletes that as soon
    as the table is written instead of when memory is next cleaned.
    """
    spark = df.sparkSession
    folder, before = shared_folder(spark, name), spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.unset(CLEANUP_CONF) if before is None else spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(folder)


def text_session(df: DataFrame) -> SparkSession:
    """The table's session, with at most ``TEXTS_PER_BATCH`` rows in an Arrow batch.

    Spark's default of 10,000 rows suits numbers; with whole documents in
    them, such batches would take most of a worker's memory.
    """
    spark = df.sparkSession
    if not 0 < int(spark.conf.get(BATCH_CONF)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_CONF, TEXTS_PER_BATCH)
    return spark


def buckets(spark: SparkSession) -> int:
    """Buckets that work is dealt to: several for each shuffle partition, so a task holds a part of its share at a time."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
