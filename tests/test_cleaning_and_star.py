"""Cleaning, the star built from raw lines and the clean-line summaries, against their SQL twins."""

from __future__ import annotations

import pytest

from orderlens import tasks
from orderlens.operators import cleaning, star, summaries
from tests.oracle import assert_same

UNORDERED = [
    ("clean_order_lines", cleaning.CLEAN_ORDER_LINES_SQL),
    ("dim_region_build", star.DIM_REGION_BUILD_SQL),
    ("dim_segment_build", star.DIM_SEGMENT_BUILD_SQL),
    ("dim_ship_mode_build", star.DIM_SHIP_MODE_BUILD_SQL),
    ("dim_customer_build", star.DIM_CUSTOMER_BUILD_SQL),
    ("dim_product_build", star.DIM_PRODUCT_BUILD_SQL),
    ("fact_orders_build", star.FACT_ORDERS_BUILD_SQL),
]

ORDERED = [
    ("kpi_summary", summaries.KPI_SUMMARY_SQL),
    ("category_summary", summaries.CATEGORY_SUMMARY_SQL),
    ("region_summary", summaries.REGION_SUMMARY_SQL),
    ("discount_summary", summaries.DISCOUNT_SUMMARY_SQL),
    ("segment_summary", summaries.SEGMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_build_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(tasks, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_build_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(tasks, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_summary_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(tasks, name)(spark, sf001), sf001, sql, ordered=True)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_summary_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(tasks, name)(spark, odd), odd, sql, ordered=True)
