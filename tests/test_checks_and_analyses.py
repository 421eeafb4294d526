"""Profiling, integrity checks and analyses against their SQL twins."""

from __future__ import annotations

import pytest
from orderlens.operators import integrity, line_analysis


def test_attribute_history_does_not_depend_on_slices(spark, sf001):
    from orderlens.operators import cleaning
    from orderlens.sources.tables import read_order_lines

    lines = cleaning.clean_lines(read_order_lines(spark, sf001))
    one = sorted(tuple(r) for r in line_analysis.customer_attribute_history(lines, partitions=1).collect())
    many = sorted(tuple(r) for r in line_analysis.customer_attribute_history(lines, partitions=37).collect())
    assert one == many


def test_attribute_history_keeps_one_line_per_run(spark, monkeypatch):
    from datetime import date, datetime

    # Lines made up for the test: a customer who moves once, and returns.
    cities = ["Aden"] * 40 + ["Bern"] * 30 + ["Aden"] * 20
    lines = spark.createDataFrame(
        [("c", date(2024, 1, 1), (datetime(2024, 1, 1), "f", n), "Ann", "Home", city, None, None, None) for n, city in enumerate(cities)],
        "customer_id string, order_date date, position struct<ingested_at timestamp, source_file string, line_no bigint>, "
        "customer_name string, segment string, city string, state string, postal_code string, region string",
    )
    kept, checkpoint = [], type(lines).checkpoint

    def counted(self, *args):
        stored = checkpoint(self, *args)
        kept.append(stored.count())
        return stored

    monkeypatch.setattr(type(lines), "checkpoint", counted)
    found = line_analysis.customer_attribute_history(lines, partitions=1).orderBy("version").collect()
    assert [(r.version, r.city, r.lines) for r in found] == [(1, "Aden", 40), (2, "Bern", 30), (3, "Aden", 20)]
    # All later steps sort what is kept here, so it must not grow with the lines of a run.
    assert kept == [3]
