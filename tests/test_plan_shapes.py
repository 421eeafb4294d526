"""Plans stay on the JVM and never pair rows blindly; results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import cleaning, reports
from orderlens.operators.merge import merge_star
from orderlens.sources.tables import Star, read_order_lines, read_star

READ_ONLY_JOBS = [
    name for name in dir(tasks)
    if not name.startswith("_") and callable(getattr(tasks, name))
    and getattr(getattr(tasks, name), "__module__", "") == "orderlens.tasks"
    and not name.startswith(("streaming_", "build_", "export_", "refresh_", "incremental_", "adhoc_"))
    and name not in ("product_copurchase_components", "approx_heavy_products")
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_blind_pairing(spark, sf0001, name):
    df = getattr(tasks, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_the_columns_used(spark, sf0001):
    plan = tasks.monthly_trend(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and all("customer_id" not in line for line in read_schema)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    loaded = read_star(spark, sf001)
    scattered = Star(**{**loaded.tables(), "fact_orders": loaded.fact_orders.repartition(13, "row_id")})
    single = Star(**{**loaded.tables(), "fact_orders": loaded.fact_orders.coalesce(1)})
    for key, report in reports.REPORTS.items():
        assert _rows(report(scattered)) == _rows(report(single)), key


def test_shared_rollups_give_the_same_reports(spark, sf001):
    loaded = read_star(spark, sf001)
    rollups, _ = reports.shared_rollups(loaded.fact_orders)
    for key, report in reports.REPORTS.items():
        assert [tuple(r) for r in report(loaded, rollups=rollups).collect()] == [tuple(r) for r in report(loaded).collect()], key


def test_reports_add_up_to_the_fact(spark, sf001):
    loaded = read_star(spark, sf001)
    fact = loaded.fact_orders
    total = fact.agg(F.sum("sales")).first()[0]
    assert reports.discount_impact(loaded).agg(F.sum(F.col("total_profit"))).first()[0] == fact.agg(F.sum("profit")).first()[0]
    assert reports.monthly_trend(loaded).agg(F.sum("monthly_revenue")).first()[0] == total
    with_product = fact.join(loaded.dim_product, "product_id", "left_semi").agg(F.sum("sales")).first()[0]
    assert reports.category_margins(loaded).agg(F.sum("total_revenue")).first()[0] == with_product
    with_mode = fact.join(loaded.dim_ship_mode, "ship_mode_id", "left_semi").agg(F.sum("sales")).first()[0]
    assert reports.shipping_analysis(loaded).agg(F.sum("total_revenue")).first()[0] == with_mode


def test_lines_are_not_shuffled_by_their_labels(spark, sf0001):
    lines = cleaning.line_copies(read_order_lines(spark, sf0001))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if there were so many lines that no size guessed from theirs is small
    try:
        added = merge_star(read_star(spark, sf0001), lines).added
        tables = [added.fact_orders, added.dim_customer, tasks.fact_orders_build(spark, sf0001), tasks.dim_customer_build(spark, sf0001)]
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in tables]
    finally:
        spark.conf.set(threshold, before)
    for plan in plans:
        assert "BroadcastHashJoin" in plan
        for label in ("ship_mode#", "segment#", "region#"):
            assert f"hashpartitioning({label}" not in plan, label
