"""Streaming jobs over a landed table that is a folder of files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.schemas import EXPORT_FILES_SCHEMA, RAW_SCHEMA

#: Rows of each job's final table over the lines below.
CASES = {
    "streaming_daily_revenue_watermark": 13,
    "streaming_hourly_landing_volume": 1,
    "streaming_line_ingest": 40,
    "streaming_monthly_trend": 1,
}


@pytest.fixture(scope="module")
def folder(spark):
    """Forty made-up lines, two a day, in two files under ``order_lines.parquet``."""
    def made_up(schema, values):
        return [F.col(values[f.name]).cast(f.dataType).alias(f.name) if f.name in values else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]

    target = tempfile.mkdtemp(prefix="landing-folder-")
    lines = spark.range(40).select("id", F.lit("a.csv").alias("file"), F.lit(dt.datetime(2025, 2, 1)).alias("at"), F.concat(F.lit("1/"), F.floor(F.col("id") / 2) + 1, F.lit("/2025")).alias("day"))
    values = {"row_id": "id", "line_no": "id", "sales": "id", "source_file": "file", "ingested_at": "at", "order_date": "day"}
    lines.select(*made_up(RAW_SCHEMA, values)).repartition(2, "row_id").write.parquet(f"{target}/order_lines.parquet")
    lines.limit(1).select(*made_up(EXPORT_FILES_SCHEMA, {"source_file": "file", "source_system": "file"})).write.parquet(f"{target}/export_files.parquet")
    return target


@pytest.mark.parametrize("name", CASES)
def test_stream_reads_every_file_of_a_table_folder(spark, folder, name):
    found = getattr(tasks, name)(spark, folder)
    assert found.count() == CASES[name]
    if "lines" in found.columns:
        assert found.agg(F.sum("lines")).first()[0] == (26 if "daily" in name else 40)
