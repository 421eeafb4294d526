"""Approximate answers within their error bounds; co-purchase families against a brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import approx
from orderlens.sources.tables import read_star


def test_distinct_customers_within_ten_percent(spark, sf001):
    got = tasks.approx_distinct_customers_by_month(spark, sf001)
    fact = read_star(spark, sf001).fact_orders.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
    exact = fact.groupBy("order_year", "order_month").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = got.join(exact, ["order_year", "order_month"]).collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert abs(r.approx_customers - r.exact) <= 0.1 * r.exact
        assert r.lines == r.n


def test_profit_quantiles_within_rank_error(spark, sf001):
    star = read_star(spark, sf001)
    q = tasks.approx_profit_quantiles(spark, sf001)
    values = star.fact_orders.join(star.dim_product.select("product_id", "sub_category"), "product_id")
    checked = values.join(q, values.sub_category.eqNullSafe(q.sub_category)).groupBy(q.sub_category).agg(
        F.first("n").alias("n"),
        F.count_if(F.col("profit") < F.col("p50")).alias("below50"),
        F.count_if(F.col("profit") > F.col("p50")).alias("above50"),
        F.count_if(F.col("profit") < F.col("p90")).alias("below90"),
        F.count_if(F.col("profit") > F.col("p90")).alias("above90"),
    ).collect()
    assert checked
    for r in checked:
        assert r.below50 <= 0.5 * r.n + 0.01 * r.n and r.above50 <= 0.5 * r.n + 0.01 * r.n
        assert r.below90 <= 0.9 * r.n + 0.01 * r.n and r.above90 <= 0.1 * r.n + 0.01 * r.n


def test_heavy_products_meet_their_thresholds(spark, sf001):
    fact = read_star(spark, sf001).fact_orders.where(F.col("product_id").isNotNull())
    n = fact.count()
    exact = {r.product_id: r[1] for r in fact.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in tasks.approx_heavy_products(spark, sf001).collect()}
    for pid, c in exact.items():
        if c >= 0.005 * n:
            assert pid in got
        if c < 0.004 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * n


def test_stratified_sample_sizes_and_reproducibility(spark, sf001):
    fact = read_star(spark, sf001).fact_orders
    sample = tasks.stratified_line_sample(spark, sf001)
    sizes = {r.discount_band: r[1] for r in fact.groupBy("discount_band").count().collect()}
    drawn = {r.discount_band: r[1] for r in sample.groupBy("discount_band").count().collect()}
    for band, n in sizes.items():
        k = drawn.get(band, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (band, n, k)
    assert sorted(sample.collect()) == sorted(approx.stratified_line_sample(fact.repartition(7)).collect())
    assert sample.select("row_id").distinct().count() == sample.count()
    assert sample.join(fact.select("row_id", "discount_band", "customer_id", "product_id", "sales", "profit"),
                       ["row_id", "discount_band", "customer_id", "product_id", "sales", "profit"], "left_anti").count() == 0


def test_copurchase_components_match_union_find(spark, sf001):
    fact = read_star(spark, sf001).fact_orders
    pairs = fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct().collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_order: dict[str, str] = {}
    for order, product in pairs:
        find(product)
        if order in first_in_order:
            a, b = find(first_in_order[order]), find(product)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_in_order[order] = product
    members: dict[str, list[str]] = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    want = sorted((p, min(ms), len(ms)) for ms in members.values() for p in ms)
    got = sorted(tuple(r) for r in tasks.product_copurchase_components(spark, sf001).collect())
    assert got == want


def test_pairs_are_exact_when_orders_are_split_into_chunks(spark, sf001):
    from orderlens.operators import graph

    fact = read_star(spark, sf001).fact_orders
    whole = sorted(tuple(r) for r in graph.product_pair_copurchase(fact, 3, chunk=10_000).collect())
    split = sorted(tuple(r) for r in graph.product_pair_copurchase(fact, 3, chunk=1).collect())
    assert whole == split and whole


def test_a_long_chain_of_orders_is_one_family(spark):
    from orderlens.operators import graph

    rng = random.Random(5)
    names = [f"P{i:05d}" for i in range(1001)]
    rng.shuffle(names)
    rows = [(f"O{i}", names[i + step]) for i in range(1000) for step in (0, 1)] + [("alone", "Z"), ("alone", "Z"), (None, "Y")]
    found = graph.product_copurchase_components(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert sorted(map(tuple, found)) == sorted([(n, "P00000", 1001) for n in names] + [("Z", "Z", 1)])
