"""Lines that break a key, length or range rule are rejected with a reason, never lost."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import cleaning, integrity, star
from orderlens.operators.repeated import FEW, mark_repeated, shared_hashes
from orderlens.operators.star import build_star
from orderlens.plans import refresh
from orderlens.schemas import RAW_SCHEMA
from orderlens.sources.tables import read_order_lines

LANDED = dt.datetime(2025, 2, 1, 8, 0)


def _line(row_id, line_no, order_id="O-1", sales=10.0, product_id="P-1", name="Desk"):
    # Made-up export lines for the test.
    return (row_id, order_id, "1/5/2025", "1/7/2025", "Ground", "C-1", "Ana Lee", "Consumer", "Oslo", "ST",
            "01234", "West", product_id, "Furniture", "Tables", name, sales, 1, 0.0, 1.0,
            "export_1.csv", line_no, LANDED)


def test_long_keys_big_amounts_and_reused_ids(spark):
    rows = [
        _line(1, 2),
        _line(2, 3, order_id="O-" + "9" * 19),          # 21 characters
        _line(3, 4, sales=1e9),                          # does not fit decimal(10,2)
        _line(4, 5),
        _line(4, 6, name="Desk, oak"),                   # same row id, other values
        _line(1, 7),                                     # exact repeat of the first line
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    lines = cleaning.clean_lines(raw)
    build = build_star(lines)
    assert sorted(r.row_id for r in build.star.fact_orders.collect()) == [1, 4]
    rejected = {(r.row_id, r.line_no, r.reason) for r in build.rejected.collect()}
    assert rejected == {(2, 3, "too_long"), (3, 4, "out_of_range"), (4, 6, "duplicate_row_id")}
    assert build.star.fact_orders.count() + len(rejected) == lines.count() == 5
    audit = {r.outcome: r.lines for r in integrity.load_audit(lines).collect()}
    assert audit == {"exact_repeat": 1, "duplicate_row_id": 1, "too_long": 1, "out_of_range": 1, "loaded": 2}
    violations = {(r.row_id, r.column_name, r.reason, r.value) for r in integrity.column_constraint_violations(lines).collect()}
    assert violations == {(2, "order_id", "too_long", "O-" + "9" * 19), (3, "sales", "out_of_range", "1000000000.0")}
    conflicts = [tuple(r) for r in integrity.primary_key_conflicts(lines).collect()]
    assert conflicts == [(4, "export_1.csv", 6, "export_1.csv", 5)]
    dims = build.star.dim_product.collect()
    assert [(r.product_id, r.product_name) for r in dims] == [("P-1", "Desk")]


@pytest.fixture(scope="module")
def written_lines(spark, scratch):
    """Made-up lines without a row id, with a row id of their own, and of row ids that several hold."""
    long = "O-" + "9" * 19
    rows = [_line(None, 2), _line(None, 3, order_id=long), _line(5, 4, order_id=long), _line(5, 5), _line(5, 6, name="Lamp"),
            _line(6, 7, sales=1e9), _line(7, 8), _line(8, 9), _line(8, 9, name="Desk, oak"), _line(8, 10)]
    return refresh.write_dataset(cleaning.clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)), f"{scratch}/rejections")


@pytest.mark.parametrize("few", [0, FEW])
def test_rejections_with_odd_row_ids(written_lines, monkeypatch, few):
    monkeypatch.setattr(star, "mark_repeated", lambda *given: mark_repeated(*given, few=few))
    expected = [(5, 4, "too_long"), (5, 5, "duplicate_row_id"), (5, 6, "duplicate_row_id"), (6, 7, "out_of_range")]
    # Line 10 equals the first of the two lines at place 9 and so is not a line of its own.
    for shared in (None, shared_hashes(written_lines, ["row_id"])):
        assert sorted((r.row_id, r.line_no, r.reason) for r in star.rejected_lines(written_lines, shared).collect()) == expected
        audit = {r.outcome: r.lines for r in integrity.load_audit(written_lines, shared).collect()}
        assert audit == {"exact_repeat": 1, "duplicate_row_id": 4, "too_long": 1, "out_of_range": 1, "loaded": 3}


def test_lines_are_read_once_to_reject_them(written_lines):
    plan = star.rejected_lines(written_lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_first_labels_give_the_same_lookups(spark, sf0001):
    lines = cleaning.clean_lines(read_order_lines(spark, sf0001))
    labels = star.first_labels(lines)
    for build in (star.dim_region_build, star.dim_segment_build, star.dim_ship_mode_build):
        assert sorted(build(labels).collect()) == sorted(build(lines).collect())
