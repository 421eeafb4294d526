"""Only rows that may share a key or have copies are shuffled whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.operators.repeated import FEW, shared_keys, split_repeated
from orderlens.schemas import RAW_SCHEMA


@pytest.fixture(scope="module")
def raw(spark):
    """Thirty made-up lines, the first of which landed twice."""
    filled = {"row_id": F.col("id"), "line_no": F.col("id"), "customer_id": F.lit("C"), "order_date": F.lit("1/2/2025"), "sales": F.lit(-0.0), "source_file": F.lit("a.csv"), "ingested_at": F.lit(dt.datetime(2025, 2, 1))}
    lines = spark.range(30).select(*[filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    return lines.unionByName(lines.where("row_id = 0").withColumn("line_no", F.lit(99).cast("long")).withColumn("sales", F.lit(0.0)))


def test_many_repeats_give_the_same_lines(raw, monkeypatch):
    few = sorted(map(str, cleaning.clean_lines(raw).collect()))
    monkeypatch.setattr(cleaning, "split_repeated", lambda rows, columns: split_repeated(rows, columns, few=0))
    assert sorted(map(str, cleaning.clean_lines(raw).collect())) == few and len(few) == 30


def test_shared_keys_are_those_of_both_tables(spark, raw):
    for few in (0, FEW):
        assert [r.row_id for r in shared_keys(raw, spark.createDataFrame([(0,), (70,)], "row_id long"), "row_id", few).collect()] == [0]
