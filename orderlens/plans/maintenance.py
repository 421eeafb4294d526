"""Keeping published tables right: all-at-once refreshes, corrections of loaded lines, and conformed labels.

A refresh is written into a snapshot folder of its own.  Readers find the
current snapshot through a small list of published ones, to which a finished
refresh adds one row, in one file, as its last step.  So readers see all old
outputs or all new ones, and those who began earlier finish on the snapshot
they opened, which stays in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, corrections
from orderlens.operators.reports import REPORT_NAMES
from orderlens.plans import refresh
from orderlens.schemas import STAR_TABLES
from orderlens.sources.tables import Star, write_star

OUTPUTS = [*STAR_TABLES, *REPORT_NAMES.values()]


def new_snapshot(root: str) -> str:
    """A folder for the next refresh, which no reader sees until it is published."""
    return f"{root}/snapshots/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, snapshot: str) -> None:
    """Make a complete snapshot the current one, in one step."""
    row = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(snapshot).alias("snapshot"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/published")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder of the last published snapshot; None before the first."""
    try:
        published = spark.read.schema("published_at timestamp, snapshot string").parquet(f"{root}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = published.orderBy(F.desc("published_at")).first()
    return last.snapshot if last else None


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six star tables and eight reports of the current snapshot, by name."""
    snapshot = current_snapshot(spark, root)
    return {name: spark.read.parquet(f"{snapshot}/{'star' if name in STAR_TABLES else 'reports'}/{name}") for name in OUTPUTS}


def publish_star(spark: SparkSession, star: Star, root: str) -> None:
    """Publish a loaded star and its reports."""
    snapshot = new_snapshot(root)
    write_star(star, f"{snapshot}/star")
    refresh.export_report_bundle(spark, refresh.read_built_star(spark, snapshot), snapshot)
    publish(spark, root, snapshot)


def publish_refresh(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Build star and reports from raw lines, and publish them when all are written.

    A refresh that stops earlier changes nothing for readers, and running it again starts afresh.
    """
    snapshot = new_snapshot(root)
    lines = refresh.run_clean(spark, raw, snapshot)
    refresh.build_star_schema(spark, lines, snapshot)
    refresh.export_report_bundle(spark, refresh.read_built_star(spark, snapshot), snapshot)
    publish(spark, root, snapshot)


def correct_loaded_lines(spark: SparkSession, raw: DataFrame, fact: DataFrame, root: str) -> DataFrame:
    """Correct the fact under ``root`` where lines were exported again with other amounts; returns the corrections.

    ``fact`` is the fact as loaded; on the first run it is copied to ``root/fact_orders``.
    Only the years with corrections are written again, and the replaced values
    are kept in ``root/history``.
    """
    target, history = f"{root}/fact_orders", f"{root}/history"
    fact.write.mode("ignore").partitionBy(refresh.FACT_PARTITION).parquet(target)
    found = corrections.loaded_line_corrections(raw, fact)
    run = f"{root}/corrections/{uuid.uuid4().hex}"
    found.write.parquet(run)
    found = spark.read.parquet(run)
    years = [r.order_year for r in found.select("order_year").distinct().collect()]
    if years:
        touched = fact.where(F.col("order_year").isin([y for y in years if y is not None]) | (F.col("order_year").isNull() & F.lit(None in years)))
        writer = corrections.corrected_fact(touched, found).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(refresh.FACT_PARTITION).parquet(target)
    out = found.select("row_id", "source_file", "line_no", *[f"{when}_{c}" for c in corrections.AMOUNTS for when in ("old", "new")])
    out.limit(0).write.mode("ignore").parquet(history)
    out.join(spark.read.schema(out.schema).parquet(history), ["row_id", "source_file", "line_no"], "left_anti").write.mode("append").parquet(history)
    return out


def conform_labels(spark: SparkSession, raw: DataFrame, star: Star, root: str) -> DataFrame:
    """Write the clean lines with lookup labels and, apart, those with a label that matches none; returns the spellings."""
    refresh.write_dataset(cleaning.clean_lines(raw), f"{root}/clean_lines")
    lines = spark.read.parquet(f"{root}/clean_lines")
    refresh.write_dataset(corrections.conformed_labels(lines, star), f"{root}/labels")
    labels = spark.read.parquet(f"{root}/labels")
    conformed = corrections.with_conformed_labels(lines, labels)
    refresh.write_dataset(conformed.where(F.size("unmatched") == 0).drop("unmatched"), f"{root}/conformed_lines")
    refresh.write_dataset(conformed.where(F.size("unmatched") > 0), f"{root}/unmatched_lines")
    return labels
