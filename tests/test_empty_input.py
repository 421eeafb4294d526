"""A landing with no lines: every job still runs, counts are zero and ratios null."""

from __future__ import annotations

from orderlens.operators import cleaning, integrity, reports
from orderlens.operators.star import build_star
from orderlens.sources.tables import Star, read_order_lines, read_star


def test_star_and_reports_of_no_lines(spark, sf0001):
    lines = cleaning.clean_lines(read_order_lines(spark, sf0001).limit(0))
    built = build_star(lines).star
    assert all(t.count() == 0 for t in built.tables().values())
    empty_fact = Star(**{**read_star(spark, sf0001).tables(), "fact_orders": built.fact_orders})
    for key, report in reports.REPORTS.items():
        assert report(empty_fact).count() == 0, key
    assert reports.discount_break_even(empty_fact).count() == 0
    assert integrity.table_row_counts(built).count() == 6
