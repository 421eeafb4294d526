"""Revenue drivers, the discount cap and the dashboard cube: against SQL, and against lines worked out by hand.

The lines are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlens.operators import cube, decisions
from orderlens.schemas import STAR_SCHEMAS, STAR_TABLES
from orderlens.sources.tables import Star, read_star
from tests.oracle import assert_same

D = Decimal
CASES = {
    "drivers": (decisions.revenue_change_drivers, decisions.REVENUE_CHANGE_DRIVERS_SQL),
    "cap": (decisions.discount_cap_simulation, decisions.DISCOUNT_CAP_SIMULATION_SQL),
    "cube": (cube.dashboard_cube, cube.DASHBOARD_CUBE_SQL),
}


def star_of(spark, lines: list[dict], products: list[dict]) -> Star:
    rows = {"fact_orders": lines, "dim_product": products}
    table = lambda name: spark.createDataFrame([tuple(r.get(c) for c in STAR_SCHEMAS[name].names) for r in rows.get(name, [])], STAR_SCHEMAS[name])
    return Star(**{name: table(name) for name in STAR_TABLES})


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(read_star(spark, sf001)), sf001, sql)


@pytest.mark.parametrize("name", CASES)
def test_odd_tables_match_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(read_star(spark, odd)), odd, sql)


def test_drivers_by_hand(spark):
    line = lambda row, year, product, sales, quantity: {"row_id": row, "order_year": year, "product_id": product, "sales": D(sales), "quantity": quantity}
    lines = [line(1, 2021, "a", "100", 10), line(2, 2022, "a", "180", 15), line(3, 2021, "b", "40", 4), line(4, 2022, "c", "70", 7), line(5, 2022, "c", "9", 0), line(6, 2024, "a", "5", 1)]
    products = [{"product_id": p, "category": "Tools"} for p in "abc"]
    # a: 5 more units at 10.00 each, then 15 units at 2.00 more.
    assert [tuple(r) for r in decisions.revenue_change_drivers(star_of(spark, lines, products)).collect()] == [
        (2022, "Tools", D("140.00"), D("250.00"), 50.0, 30.0, D("70.00"), D("-40.00"))]


def test_cap_by_hand(spark):
    line = lambda row, discount, sales, profit: {"row_id": row, "product_id": "a", "discount": D(discount), "sales": D(sales), "profit": D(profit)}
    lines = [line(1, "0.20", "80", "10"), line(2, "0.50", "50", "-10"), line(3, "1.00", "0", "-5")]
    found = decisions.discount_cap_simulation(star_of(spark, lines, [{"product_id": "a", "category": "Tools", "sub_category": None}])).collect()
    # At half price the line brought 50; at a fifth off it brings 80, and a profit of 20 instead of a loss of 10.
    assert [tuple(r) for r in found] == [("Tools", None, 3, 1, D("130.00"), D("-5.00"), 160.0, 25.0, 150.0)]


def test_no_lines(spark):
    empty = star_of(spark, [], [])
    assert decisions.revenue_change_drivers(empty).collect() == []
    assert decisions.discount_cap_simulation(empty).collect() == []
    assert [tuple(r) for r in cube.dashboard_cube(empty).collect()] == [("", *[None] * 6, 0, None, None, 0, 0, 0)]


def test_cube_sorts_keys_by_cell_number(spark, monkeypatch):
    lines = [{"row_id": n, "order_year": 2020 + n % 2, "discount_band": None, "customer_id": f"c{n % 3}", "product_id": "a"} for n in range(12)]
    star, compared = star_of(spark, lines, []), []
    distinct = type(star.fact_orders).distinct
    monkeypatch.setattr(type(star.fact_orders), "distinct", lambda self: compared.append(self.columns) or distinct(self))
    found = {r.order_year: r.unique_customers for r in cube.dashboard_cube(star).collect() if r.grouped_by == "order_year"}
    assert found == {2020: 3, 2021: 3}
    # Six labels on every line would make tasks hold several times as much.
    assert compared and all(len(columns) <= 2 for columns in compared)


def test_cube_with_many_cells(spark, sf001, monkeypatch):
    monkeypatch.setattr(cube, "FEW_CELLS", 0)
    assert_same(cube.dashboard_cube(read_star(spark, sf001)), sf001, cube.DASHBOARD_CUBE_SQL)
