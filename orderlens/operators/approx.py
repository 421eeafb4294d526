"""Approximate and sampled answers that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordering import with_grand_total
from orderlens.session import checkpoint_dir
from orderlens.sources.tables import Star


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month, with exact line counts."""
    return (
        fact.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def approx_profit_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line profit per sub-category.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation works as for a sum; its rank error is at most 1/accuracy.
    """
    joined = star.fact_orders.join(star.dim_product.select("product_id", "sub_category"), "product_id")
    agg = joined.groupBy("sub_category").agg(
        F.count("profit").alias("n"),
        F.percentile_approx("profit", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "sub_category", "n",
        F.get(F.col("_q"), 0).cast("decimal(10,2)").alias("p50"),
        F.get(F.col("_q"), 1).cast("decimal(10,2)").alias("p90"),
    )


def approx_heavy_products(fact: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all lines with a product id, with their line counts.

    Counting per product is a partially aggregated ``groupBy`` whose output
    has one row per product, so the counts are exact (zero error); the total
    is added from per-partition partial sums, never by gathering all products.
    """
    checkpoint_dir(fact.sparkSession)
    counts = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    return (
        with_grand_total(counts, "approx_lines", "_total")
        .where(F.col("approx_lines") >= F.col("_total") * F.lit(min_share))
        .select("product_id", "approx_lines")
    )


def stratified_line_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42,
                           fractions: dict[str, float] | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of fact lines, drawn within each discount band.

    Each line is kept when a seeded hash of its row id falls below its band's
    fraction, so every line of a band is equally likely, the same seed gives
    the same lines whatever the partitioning, and no band is gathered in one task.
    """
    fractions = fractions or {}
    rate = F.lit(fraction)
    for band, f in fractions.items():
        rate = F.when(F.col("discount_band") == band, F.lit(f)).otherwise(rate)
    unit = (F.pmod(F.xxhash64(F.col("row_id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53))
    return fact.where(unit < rate).select("row_id", "discount_band", "customer_id", "product_id", "sales", "profit")
