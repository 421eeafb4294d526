"""The star reports against their SQL twins, on the loaded star tables."""

from __future__ import annotations

import pytest

from orderlens import tasks
from orderlens.operators import reports
from tests.oracle import assert_same

CASES = [
    ("regional_performance", reports.REGIONAL_PERFORMANCE_SQL),
    ("top_products", reports.TOP_PRODUCTS_SQL),
    ("category_margins", reports.CATEGORY_MARGINS_SQL),
    ("discount_impact", reports.DISCOUNT_IMPACT_SQL),
    ("monthly_trend", reports.MONTHLY_TREND_SQL),
    ("customer_segments", reports.CUSTOMER_SEGMENTS_SQL),
    ("shipping_analysis", reports.SHIPPING_ANALYSIS_SQL),
    ("loss_making_products", reports.LOSS_MAKING_PRODUCTS_SQL),
    ("category_weighted_margin", reports.CATEGORY_WEIGHTED_MARGIN_SQL),
    ("segment_revenue_share", reports.SEGMENT_REVENUE_SHARE_SQL),
    ("peak_quarter_by_year", reports.PEAK_QUARTER_BY_YEAR_SQL),
    ("discount_break_even", reports.DISCOUNT_BREAK_EVEN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(tasks, name)(spark, sf001), sf001, sql, ordered=True)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(tasks, name)(spark, odd), odd, sql, ordered=True)


def test_enriched_fact_lines_keeps_every_line(spark, sf001):
    assert_same(tasks.enriched_fact_lines(spark, sf001), sf001, reports.ENRICHED_FACT_LINES_SQL)
