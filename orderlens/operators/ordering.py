"""Global ranks and running totals without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def running_total(df: DataFrame, order: list[Column], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... in ``order``), ``running`` (sum of ``value`` up to the row) and ``total``.

    The rows are range-partitioned on the order, so each partition holds a
    contiguous slice; ranks and sums are computed inside each slice, and the
    slices' counts and totals (one row per partition) give each slice its
    offset.  No task ever holds more than one slice.  ``order`` must be a
    total order (end it with a unique key).  The slices are checkpointed,
    since their borders come from a sample and both uses must see the same.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    in_slice = Window.partitionBy("_slice").orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(in_slice).alias("_local_rank"),
        F.sum(value).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_running"),
    )
    slices = local.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the offsets are as many rows as there are slices.
    offsets = slices.select(
        "_slice",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rank_offset"),
        F.sum("_sum").over(earlier).alias("_sum_offset"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"),
    )
    joined = local.join(F.broadcast(offsets), "_slice")
    return joined.select(
        *df.columns,
        (F.col("_local_rank") + F.col("_rank_offset")).cast("long").alias("rank"),
        (F.col("_local_running") + F.coalesce(F.col("_sum_offset"), F.lit(0))).alias("running"),
        "total",
    )


def with_grand_total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Add the sum of ``value`` over all rows as column ``name``, without gathering the rows.

    Each partition's partial sum is computed (one row per partition), the
    partials are added up, and the total is joined back by partition id, a
    broadcast of as many rows as there are partitions.  The input is first
    checkpointed to the session's checkpoint folder, so both uses see the
    same partitions even if a task is retried.
    """
    stable = df.checkpoint(eager=True)
    tagged = stable.withColumn("_part", F.spark_partition_id())
    partials = tagged.groupBy("_part").agg(F.sum(value).alias("_partial"))
    # One row per partition, so this broadcast is bounded by the partition count.
    totals = partials.select("_part", F.sum("_partial").over(Window.partitionBy()).alias(name))
    return tagged.join(F.broadcast(totals), "_part").drop("_part")
