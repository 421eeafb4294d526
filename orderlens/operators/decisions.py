"""What drives revenue from year to year, and what a cap on discounts would have changed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import Star


def _double_sum(value: Column) -> Column:
    """Sum of doubles that does not depend on the order of rows: each counts to ten decimals."""
    return F.coalesce(F.sum(value.cast("decimal(38,10)")), F.lit(0)).cast("double")


def revenue_change_drivers(star: Star) -> DataFrame:
    """Each category's revenue change from the year before, split into volume, price, new and dropped products.

    The fact is reduced to one row per product and year first.  Each such row then counts
    twice, as its own year's and as the year before of the next, so both years of a product
    meet in one grouping and need no join of the years.
    """
    lines = star.fact_orders.where("order_year is not null and sales is not null and quantity > 0")
    sold = lines.groupBy("product_id", "order_year").agg(F.sum("sales").alias("r"), F.sum(F.col("quantity").cast("long")).alias("u"))
    known = sold.join(star.dim_product.select("product_id", "category"), "product_id")
    sides = F.explode(F.array(*[F.struct((F.col("order_year") + later).alias("year"), F.lit(later == 1).alias("prior")) for later in (0, 1)])).alias("side")
    placed = known.select("product_id", "category", "r", "u", sides)
    own, before = ~F.col("side.prior"), F.col("side.prior")
    pairs = placed.groupBy("side.year", "category", "product_id").agg(
        F.max(F.when(own, F.col("r"))).alias("r"), F.max(F.when(own, F.col("u"))).alias("u"),
        F.max(F.when(before, F.col("r"))).alias("r0"), F.max(F.when(before, F.col("u"))).alias("u0"),
    )
    r, u, r0, u0 = (F.col(c).cast("double") for c in ("r", "u", "r0", "u0"))
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")
    rows = pairs.groupBy(F.col("year").cast("int").alias("order_year"), "category").agg(
        amount(F.col("r0")).alias("prior_revenue"),
        amount(F.col("r")).alias("revenue"),
        F.round(_double_sum((u - u0) * (r0 / u0)), 6).alias("volume_effect"),
        F.round(_double_sum((r / u - r0 / u0) * u), 6).alias("price_effect"),
        amount(F.when(F.col("r0").isNull(), F.col("r"))).alias("new_products"),
        amount(F.when(F.col("r").isNull(), -F.col("r0"))).alias("dropped_products"),
    )
    # A year counts if it and the year before have sales; there are only a few years.
    years = known.select("order_year").distinct()
    both = years.join(years.select((F.col("order_year") + 1).alias("order_year")), "order_year", "left_semi")
    return rows.join(both, "order_year", "left_semi")


def discount_cap_simulation(star: Star, cap: str = "0.20") -> DataFrame:
    """Revenue and profit per sub-category as they were and with discounts capped.

    A capped line keeps its quantity and its list price.  Lines with the same
    discount change by the same factor, so exact sums per product and discount are
    enough, and the fact is never joined line by line.
    """
    limit = Decimal(cap)
    capped = F.coalesce((F.col("discount") > limit) & (F.col("discount") < 1) & F.col("sales").isNotNull() & F.col("profit").isNotNull(), F.lit(False))
    measures = [F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")]
    lines = star.fact_orders.select("product_id", capped.alias("capped"), F.when(capped, F.col("discount")).alias("discount"), F.lit(1).alias("lines"), "sales", "profit")
    sold = lines.groupBy("product_id", "capped", "discount").agg(*measures)
    groups = sold.join(star.dim_product.select("product_id", "category", "sub_category"), "product_id").groupBy("category", "sub_category", "capped", "discount").agg(*measures)
    sales = F.coalesce("sales", F.lit(0)).cast("double")
    new_sales = F.when(F.col("capped"), sales / (1 - F.col("discount").cast("double")) * (1 - float(limit))).otherwise(sales)
    profit = F.coalesce("profit", F.lit(0)).cast("double")
    changed = groups.select("*", new_sales.alias("new_sales"), (profit + new_sales - sales).alias("new_profit"))
    gained = _double_sum(F.when(F.col("capped"), F.col("new_profit") - profit))
    reached = _double_sum(F.when(F.col("capped"), F.col("new_profit")))
    return changed.groupBy("category", "sub_category").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("capped"), F.col("lines"))), F.lit(0).cast("long")).alias("capped_lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(20,2)").alias("profit"),
        _double_sum(F.col("new_sales")).alias("new_revenue"),
        _double_sum(F.col("new_profit")).alias("new_profit"),
        F.when(reached > 0, F.try_divide(100 * gained, reached)).alias("break_even_volume_loss_pct"),
    )


# DuckDB twins: the same figures line by line, with joins of the two years.

REVENUE_CHANGE_DRIVERS_SQL = """
WITH sold AS (
  SELECT f.order_year AS y, p.category, f.product_id, sum(f.sales) AS r, sum(f.quantity)::DOUBLE AS u
  FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.order_year IS NOT NULL AND f.sales IS NOT NULL AND f.quantity > 0
  GROUP BY ALL
),
pairs AS (
  SELECT coalesce(a.y, b.y + 1) AS y, CASE WHEN a.y IS NULL THEN b.category ELSE a.category END AS category,
         a.r, a.u, b.r AS r0, b.u AS u0, a.r::DOUBLE / a.u AS p, b.r::DOUBLE / b.u AS p0
  FROM sold a FULL JOIN sold b ON a.product_id = b.product_id AND a.y = b.y + 1
)
SELECT y AS order_year, category,
       coalesce(sum(r0), 0)::DECIMAL(20,2) AS prior_revenue, coalesce(sum(r), 0)::DECIMAL(20,2) AS revenue,
       round(coalesce(sum(((u - u0) * p0)::DECIMAL(38,10)), 0)::DOUBLE, 6) AS volume_effect,
       round(coalesce(sum(((p - p0) * u)::DECIMAL(38,10)), 0)::DOUBLE, 6) AS price_effect,
       coalesce(sum(r) FILTER (r0 IS NULL), 0)::DECIMAL(20,2) AS new_products,
       (-coalesce(sum(r0) FILTER (r IS NULL), 0))::DECIMAL(20,2) AS dropped_products
FROM pairs
WHERE y IN (SELECT y FROM sold) AND y - 1 IN (SELECT y FROM sold)
GROUP BY y, category
"""

DISCOUNT_CAP_SIMULATION_SQL = """
WITH lines AS (
  SELECT p.category, p.sub_category, f.sales, f.profit,
         coalesce(f.discount > 0.20 AND f.discount < 1 AND f.sales IS NOT NULL AND f.profit IS NOT NULL, false) AS capped,
         CASE WHEN capped THEN f.sales::DOUBLE / (1 - f.discount::DOUBLE) * 0.8 ELSE f.sales::DOUBLE END AS new_sales,
         CASE WHEN capped THEN f.profit::DOUBLE + new_sales - f.sales::DOUBLE ELSE f.profit::DOUBLE END AS new_profit
  FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
)
SELECT category, sub_category, count(*) AS lines, count(*) FILTER (capped) AS capped_lines,
       coalesce(sum(sales), 0)::DECIMAL(20,2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(20,2) AS profit,
       coalesce(sum(new_sales), 0) AS new_revenue, coalesce(sum(new_profit), 0) AS new_profit,
       CASE WHEN sum(new_profit) FILTER (capped) > 0
            THEN 100 * (sum(new_profit) FILTER (capped) - sum(profit) FILTER (capped)::DOUBLE) / sum(new_profit) FILTER (capped) END
         AS break_even_volume_loss_pct
FROM lines GROUP BY category, sub_category
"""
