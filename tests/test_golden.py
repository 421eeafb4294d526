"""A small export read from CSV, cleaned, loaded and reported, against values worked out by hand.

The ten lines are made up for the test: two copies of one line, a shared product name across
two ids, band edges, a loss rounded to 0.00 and a line shipped before it was ordered.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from orderlens.operators import cleaning, reports, summaries
from orderlens.operators.star import build_star
from orderlens.sources.files import read_clean_csv, read_orders_csv, write_clean_csv

EXPORT = """Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit
1,O-1,12/30/2020,1/3/2021,Standard Class,C-1,Zoé Lund,Consumer,Alder,ST1,01040,West,P-1,Technology,Copiers,"Copier 17"", grey",800,2,0,1
2,O-1,12/30/2020,1/3/2021,Standard Class,C-1,Zoé Lund,Consumer,Alder,ST1,01040,West,P-2,Furniture,Tables,Oak table,100,1,0.1,-10
2,O-1,12/30/2020,1/3/2021,Standard Class,C-1,Zoé Lund,Consumer,Alder,ST1,01040,West,P-2,Furniture,Tables,Oak table,100,1,0.1,-10
3,O-2,2/28/2020,3/1/2020,Express,C-1,Zoé Lund,Consumer,Birch,ST2,20500,East,P-2,Furniture,Tables,Ash table,200,2,0.2,-20
4,O-3,3/31/2021,3/31/2021,Express,C-2,Ren Ito,Corporate,Cedar,ST3,60601,Central,P-2,Furniture,Tables,Oak table,300,3,0.3,-30
5,O-4,4/1/2021,4/6/2021,Standard Class,C-2,Ren Ito,Corporate,Cedar,ST3,60601,Central,P-2,Furniture,Tables,Oak table,1.005,1,0.5,-0.004
6,O-5,7/4/2021,7/9/2021,Standard Class,C-3,Sam Roy,Home Office,Elm,ST4,30301,South,P-3,Furniture,Tables,Oak table,50,1,0.51,-40
7,O-5,7/4/2021,7/9/2021,Standard Class,C-3,Sam Roy,Home Office,Elm,ST4,30301,South,P-3,Furniture,Tables,Oak table,50,1,0.8,-60
8,O-6,10/1/2021,9/30/2021,Express,C-3,Sam Roy,Home Office,Elm,ST4,30301,South,P-3,Furniture,Tables,Oak table,20,1,1,-30
9,O-6,10/1/2021,10/2/2021,Express,C-3,Sam Roy,Home Office,Elm,ST4,30301,South,P-1,Technology,Copiers,"Copier 17"", grey",2.675,1,0.15,0
"""

D = Decimal


@pytest.fixture(scope="module")
def golden(spark, scratch):
    folder = os.path.join(scratch, "golden")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export.csv"), "w", encoding="latin-1") as fh:
        fh.write(EXPORT)
    raw = read_orders_csv(spark, [os.path.join(scratch, "missing.csv"), os.path.join(folder, "export.csv")])
    lines = cleaning.clean_lines(raw).cache()
    return raw, lines, build_star(lines).star


def _rows(df, columns=None):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_fact_lines(golden):
    _, _, star = golden
    got = _rows(star.fact_orders.orderBy("row_id"), ["row_id", "order_quarter", "order_day", "shipping_days",
                                                       "profit_margin", "is_loss", "discount_band", "sales", "profit"])
    assert got == [
        (1, "Q4", "Wednesday", 4, D("0.12"), 0, "No Discount", D("800.00"), D("1.00")),
        (2, "Q4", "Wednesday", 4, D("-10.00"), 1, "1-10%", D("100.00"), D("-10.00")),
        (3, "Q1", "Friday", 2, D("-10.00"), 1, "11-20%", D("200.00"), D("-20.00")),
        (4, "Q1", "Wednesday", 0, D("-10.00"), 1, "21-30%", D("300.00"), D("-30.00")),
        (5, "Q2", "Thursday", 5, D("-0.40"), 1, "31-50%", D("1.01"), D("0.00")),
        (6, "Q3", "Sunday", 5, D("-80.00"), 1, "51%+", D("50.00"), D("-40.00")),
        (7, "Q3", "Sunday", 5, D("-120.00"), 1, "51%+", D("50.00"), D("-60.00")),
        (8, "Q4", "Friday", -1, D("-150.00"), 1, "51%+", D("20.00"), D("-30.00")),
        (9, "Q4", "Friday", 1, D("0.00"), 0, "11-20%", D("2.68"), D("0.00")),
    ]


def test_text_survives_the_csv(golden):
    _, lines, star = golden
    assert _rows(star.dim_customer.where("customer_id = 'C-1'"), ["customer_name", "postal_code"]) == [("Zoé Lund", "01040")]
    assert _rows(star.dim_product.where("product_id = 'P-1'"), ["product_name"]) == [('Copier 17", grey',)]
    assert _rows(star.dim_product.where("product_id = 'P-2'"), ["product_name"]) == [("Oak table",)]


def test_headline_and_region_summaries(golden):
    _, lines, _ = golden
    assert _rows(summaries.kpi_summary(lines)) == [(9, D("1523.68"), D("-189.00"), D("-12.4"), 7, D("77.8"), D("2.8"), 3, 3)]
    assert _rows(summaries.region_summary(lines)) == [
        ("West", D("900.00"), D("-9.00"), 2, D("-4.94")),
        ("East", D("200.00"), D("-20.00"), 1, D("-10.00")),
        ("Central", D("301.00"), D("-30.00"), 2, D("-5.20")),
        ("South", D("122.68"), D("-130.00"), 4, D("-87.50")),
    ]


def test_regions_and_lookups_follow_first_appearance(golden):
    _, _, star = golden
    assert _rows(star.dim_region.orderBy("region_id"), ["region_id", "region"]) == [
        (1, "West"), (2, "East"), (3, "Central"), (4, "South")]


def test_reports(golden):
    _, _, star = golden
    assert _rows(reports.regional_performance(star)) == [
        ("West", 3, D("1100.00"), D("-29.00"), D("-6.63")),
        ("Central", 2, D("301.01"), D("-30.00"), D("-5.20")),
        ("South", 4, D("122.68"), D("-130.00"), D("-87.50")),
    ]
    assert _rows(reports.top_products(star), ["product_name", "category", "sub_category", "total_profit",
                                              "total_revenue", "times_ordered"]) == [
        ('Copier 17", grey', "Technology", "Copiers", D("1.00"), D("802.68"), 2),
        ("Oak table", "Furniture", "Tables", D("-60.00"), D("601.01"), 4),
        ("Oak table", "Furniture", "Tables", D("-130.00"), D("120.00"), 3),
    ]
    assert _rows(reports.category_margins(star)) == [
        ("Furniture", "Tables", D("721.01"), D("-190.00"), D("-26.35"), 7),
        ("Technology", "Copiers", D("802.68"), D("1.00"), D("0.12"), 0),
    ]
    assert _rows(reports.discount_impact(star)) == [
        ("No Discount", 1, D("0.0"), D("1.00"), D("1.00"), 0, D("0.0")),
        ("1-10%", 1, D("10.0"), D("-10.00"), D("-10.00"), 1, D("100.0")),
        ("11-20%", 2, D("17.5"), D("-10.00"), D("-20.00"), 1, D("50.0")),
        ("21-30%", 1, D("30.0"), D("-30.00"), D("-30.00"), 1, D("100.0")),
        ("31-50%", 1, D("50.0"), D("0.00"), D("0.00"), 1, D("100.0")),
        ("51%+", 3, D("77.0"), D("-43.33"), D("-130.00"), 3, D("100.0")),
    ]
    assert _rows(reports.monthly_trend(star)) == [
        (2020, 2, "Feb", D("200.00"), D("-20.00"), 1),
        (2020, 12, "Dec", D("900.00"), D("-9.00"), 2),
        (2021, 3, "Mar", D("300.00"), D("-30.00"), 1),
        (2021, 4, "Apr", D("1.01"), D("0.00"), 1),
        (2021, 7, "Jul", D("100.00"), D("-100.00"), 2),
        (2021, 10, "Oct", D("22.68"), D("-30.00"), 2),
    ]
    assert _rows(reports.customer_segments(star)) == [
        ("Consumer", 1, 3, D("1100.00"), D("-29.00"), D("366.67"), D("-2.64")),
        ("Corporate", 1, 2, D("301.01"), D("-30.00"), D("150.51"), D("-9.97")),
        ("Home Office", 1, 4, D("122.68"), D("-130.00"), D("30.67"), D("-105.97")),
    ]
    assert _rows(reports.shipping_analysis(star)) == [
        ("Express", 4, D("0.5"), D("522.68"), D("-80.00"), D("-42.50")),
        ("Standard Class", 5, D("4.6"), D("1001.01"), D("-109.00"), D("-42.06")),
    ]
    assert _rows(reports.loss_making_products(star), ["product_name", "category", "sub_category", "times_ordered",
                                                      "loss_count", "total_profit", "avg_discount_pct"]) == [
        ("Oak table", "Furniture", "Tables", 4, 4, D("-60.00"), D("27.5")),
    ]


def test_clean_csv_round_trip(spark, golden, scratch):
    _, lines, _ = golden
    path = os.path.join(scratch, "golden_clean_csv")
    clean = cleaning.clean_order_lines(golden[0])
    write_clean_csv(clean, path)
    assert sorted(_rows(read_clean_csv(spark, path))) == sorted(_rows(clean))


def test_missing_exports_are_named(spark, scratch):
    with pytest.raises(FileNotFoundError, match="nothing-here"):
        read_orders_csv(spark, [os.path.join(scratch, "nothing-here.csv")])
