"""Hand-over by CSV, stable slices, empty totals and forecasts."""

import dataclasses

from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import learning, ordering
from orderlens.sources.files import read_clean_csv, write_clean_csv
from orderlens.sources.tables import read_star


def test_csv_hand_over_changes_nothing(spark, sf0001, scratch):
    clean = tasks.clean_order_lines(spark, sf0001)
    back = tasks.clean_csv_handoff(spark, sf0001)
    assert back.dtypes == clean.dtypes
    assert sorted(back.collect(), key=str) == sorted(clean.collect(), key=str)
    # Made-up texts that CSV files easily change.
    odd = ["", None, " x ", "NA", "\\N", "\\\\N", "a\\", 'say "hi", é', "two\nlines", "a\r\nb", '"', "007", "\\"]
    rows = clean.limit(1).drop("city").crossJoin(spark.createDataFrame([(x,) for x in odd], "city string")).select(clean.columns)
    write_clean_csv(rows, f"{scratch}/odd-csv")
    assert sorted((r.city for r in read_clean_csv(spark, f"{scratch}/odd-csv").collect()), key=str) == sorted(odd, key=str)


def test_running_totals_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select(F.col("id"), F.xxhash64("id").alias("k"), F.lit(1).alias("v"))
        out = ordering.running_total(rows, [F.col("k"), F.col("id")], "v")
        assert out.where("rank != running or total != 300000").count() == 0
        assert out.select("rank").distinct().count() == 300_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_all_categories_are_forecast_for_the_same_months(spark, sf0001):
    found = learning.monthly_revenue_forecast(read_star(spark, sf0001)).collect()
    months = {(r.order_year, r.order_month) for r in found}
    assert len(months) == 3 and len(found) == 3 * len({r.category for r in found})
