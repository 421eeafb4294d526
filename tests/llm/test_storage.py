"""Intermediate tables leave nothing on disk but themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.llm.storage import CLEANUP_CONF, stored


def _shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that the session holds on disk."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (f.rsplit("/", 1)[-1] for f in blocks.mkString("\n").split("\n")) if name.startswith("shuffle_")}


def test_stored_table_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(CLEANUP_CONF)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "left-over-test")
    assert _shuffle_files(spark) <= before
    assert spark.conf.get(CLEANUP_CONF) == setting
    assert table.count() == 100 and table.agg(F.sum("count")).first()[0] == 10_000
