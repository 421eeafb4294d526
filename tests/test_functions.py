"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import (
    HALF_EVEN,
    HALF_UP,
    discount_band,
    exact_ratio,
    is_loss,
    normalize_name,
    normalize_name_column,
    parse_date,
    plain_number_text,
    profit_margin,
    utc_date,
)


def test_dates_accept_two_formats_and_only_real_days(spark):
    texts = ["1/15/2025", "01/05/2025", "2025-02-28", "2025-02-30", "13/45/2025", "2025-1-05",
             "1/1/20251", " 1/1/2025", "n/a", "00/00/0000", "2024-02-29", None, ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date(F.col("t"))).collect()]
    assert got == [dt.date(2025, 1, 15), dt.date(2025, 1, 5), dt.date(2025, 2, 28), None, None, None,
                   None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_margin_rounds_ties_to_even_and_guards_zero_sales(spark):
    rows = [(1.0, 800.0), (-10.0, 100.0), (5.0, 0.0), (None, 10.0), (-0.004, 1.005), (1.0, -0.0)]
    got = [r[0] for r in spark.createDataFrame(rows, "p double, s double").select(
        profit_margin(F.col("p"), F.col("s"))).collect()]
    assert got == [0.12, -10.0, None, None, -0.4, None]


def test_loss_flag_is_false_for_zero_and_missing_profit(spark):
    got = [r[0] for r in spark.createDataFrame([(-0.004,), (0.0,), (None,), (3.0,)], "p double").select(
        is_loss(F.col("p"))).collect()]
    assert got == [True, False, False, False]


def test_bands_are_closed_on_the_right(spark):
    values = [-0.05, -0.01, -0.005, 0.0, 0.1, 0.15, 0.2, 0.3, 0.333, 0.5, 0.51, 1.0, 1.01, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "d double").select(
        discount_band(F.col("d"))).collect()]
    assert got == [None, None, "No Discount", "No Discount", "1-10%", "11-20%", "11-20%", "21-30%", "31-50%",
                   "31-50%", "51%+", "51%+", None, None]


def test_exact_ratio_rounds_once(spark):
    rows = [(Decimal("1.25"), 1), (Decimal("-1.25"), 1), (Decimal("1.35"), 1), (Decimal("50.00"), 10001),
            (Decimal("23"), 80), (Decimal("1.00"), 0), (None, 2)]
    df = spark.createDataFrame(rows, "n decimal(10,2), d long")
    got = df.select(
        exact_ratio(F.col("n"), F.col("d"), 1, HALF_UP, scale=2),
        exact_ratio(F.col("n"), F.col("d"), 1, HALF_EVEN, scale=2),
        exact_ratio(F.col("n"), F.col("d"), 2, HALF_UP, factor=100, scale=2),
    ).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("1.3"), Decimal("1.2"), Decimal("125.00")),
        (Decimal("-1.3"), Decimal("-1.2"), Decimal("-125.00")),
        (Decimal("1.4"), Decimal("1.4"), Decimal("135.00")),
        (Decimal("0.0"), Decimal("0.0"), Decimal("0.50")),
        (Decimal("0.3"), Decimal("0.3"), Decimal("28.75")),
        (None, None, None),
        (None, None, None),
    ]


def test_header_normalisation_keeps_case_and_runs(spark):
    names = [" Order Date ", "Postal  Code", "Sub-Category", "Sub/Category", "Row_ID", "A/B-C"]
    want = ["Order_Date", "Postal__Code", "Sub_Category", "Sub_Category", "Row_ID", "A_B_C"]
    assert [normalize_name(n) for n in names] == want
    assert [normalize_name(normalize_name(n)) for n in names] == want
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(
        normalize_name_column(F.col("n"))).collect()]
    assert got == want


def test_number_text_and_utc_date(spark):
    df = spark.createDataFrame([(1e9, dt.datetime(2025, 1, 1, 23, 30))], "x double, t timestamp")
    row = df.select(plain_number_text(F.col("x")), utc_date(F.col("t"))).first()
    assert row[0] == "1000000000.0"
    assert row[1] == dt.date(2025, 1, 1)


def test_key_enforcement_splits_every_row(spark):
    from orderlens.operators.integrity import check_columns, enforce_foreign_key, enforce_primary_key

    # Made-up rows: key 1 three times, key 2 once, a null key, and a child with an unknown parent.
    rows = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "x"), (None, 4, "n")],
                                 "k int, pos int, v string")
    kept, rejected = enforce_primary_key(rows, "k", "pos")
    assert sorted((r.k or 0, r.pos) for r in kept.collect()) == [(0, 4), (1, 1), (2, 5)]
    assert sorted((r.k, r.pos) for r in rejected.collect()) == [(1, 2), (1, 3)]
    parents = spark.createDataFrame([(1,), (3,)], "k int")
    fk_kept, fk_rejected = enforce_foreign_key(rows, "k", parents)
    assert fk_kept.count() + fk_rejected.count() == rows.count()
    assert [r.k for r in fk_rejected.collect()] == [2]
    bad = check_columns(rows.withColumn("row_id", F.col("pos")), {"v": 0}, not_null=["k"])
    assert sorted((r.row_id, r.column_name, r.reason) for r in bad.collect())[:2] == [(1, "v", "too_long"), (2, "v", "too_long")]
    assert (4, "k", "null") in [(r.row_id, r.column_name, r.reason) for r in bad.collect()]


def test_column_renaming_refuses_collisions(spark):
    import pytest as _pytest

    from orderlens.functions.headers import normalize_columns

    df = spark.createDataFrame([(1, 2)], "`Order Date` int, `Ship-Date` int")
    assert normalize_columns(df).columns == ["Order_Date", "Ship_Date"]
    with _pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`A B` int, `A-B` int"))


def test_parse_dates_and_round_metric(spark):
    from orderlens.functions import parse_dates, round_metric

    df = spark.createDataFrame([("1/2/2025", "2025-02-30", "x")], "order_date string, ship_date string, other string")
    row = parse_dates(df).first()
    assert (row.order_date, row.ship_date, row.other) == (dt.date(2025, 1, 2), None, "x")
    d = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.355"),)], "v decimal(10,3)")
    got = [tuple(r) for r in d.select(round_metric(F.col("v"), 2, HALF_UP), round_metric(F.col("v"), 2, HALF_EVEN)).collect()]
    assert got == [(Decimal("2.35"), Decimal("2.34")), (Decimal("-2.36"), Decimal("-2.36"))]


def test_star_joins_keep_only_matched_lines(spark, sf0001):
    from orderlens.operators import reports
    from orderlens.sources.tables import read_star

    star = read_star(spark, sf0001)
    assert reports.with_product(star).count() == star.fact_orders.join(star.dim_product, "product_id", "left_semi").count()
    assert reports.with_ship_mode(star).select("ship_mode").distinct().count() <= star.dim_ship_mode.count()
    assert reports.with_region(star).where(F.col("region").isNull()).count() == 0
    assert reports.with_segment(star).count() <= star.fact_orders.count()
