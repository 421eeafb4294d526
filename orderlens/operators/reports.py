"""The business reports over the star schema.

Each report is one lazy plan.  Reports that join the fact to a dimension first
aggregate the fact at the dimension's key (customer, product or ship mode) and
only then join: the join sees one row per key instead of one per line, and the
partial aggregate absorbs hot keys (a bulk account or a best-selling product)
before any shuffle.  This is valid because every dimension key is unique.
Catalyst does not push aggregates below joins by itself.

Sums of the fact's decimals are exact; means and ratios are divided exactly and
rounded once, half away from zero, as SQL ``ROUND`` does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import HALF_UP, exact_ratio
from orderlens.functions.sqltext import sql_exact_mean, sql_exact_ratio
from orderlens.sources.tables import Star

MONEY = "decimal(20,2)"

# Export names of the eight reports, in report order.
REPORT_NAMES = {
    "regional_performance": "Regional_Performance",
    "top_products": "Top_Products",
    "category_margins": "Category_Margins",
    "discount_impact": "Discount_Impact",
    "monthly_trend": "Monthly_Trend",
    "customer_segments": "Customer_Segments",
    "shipping_analysis": "Shipping_Analysis",
    "loss_making_products": "Loss_Making_Products",
}


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _ratio_pct(profit: Column, revenue: Column) -> Column:
    """100 x profit / revenue from unrounded sums, two places; null when revenue is 0 or null."""
    return exact_ratio(profit, revenue, 2, HALF_UP, factor=100, scale=2)


def _rollup_measures() -> list[Column]:
    """Every per-key measure the reports use; unused ones are pruned by Catalyst."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("order_id").alias("n_orders"),
        F.sum("sales").alias("s_sales"),
        F.count("sales").alias("n_sales"),
        F.sum("profit").alias("s_profit"),
        F.count("profit").alias("n_profit"),
        F.sum("profit_margin").alias("s_margin"),
        F.count("profit_margin").alias("n_margin"),
        F.sum("is_loss").alias("s_loss"),
        F.sum("discount").alias("s_discount"),
        F.count("discount").alias("n_discount"),
        F.sum("shipping_days").alias("s_days"),
        F.count("shipping_days").alias("n_days"),
    ]


MONTH_KEYS = ["order_year", "order_month", "order_month_name"]
_ROLLUP_SETS = {
    "per_customer": ["customer_id"],
    "per_product": ["product_id"],
    "per_ship_mode": ["ship_mode_id"],
    "per_band": ["discount_band"],
    "per_month": MONTH_KEYS,
}
_ROLLUP_KEYS = ["customer_id", "product_id", "ship_mode_id", "discount_band", *MONTH_KEYS]
_NON_NULL_KEYS = {"per_customer": "customer_id", "per_product": "product_id", "per_ship_mode": "ship_mode_id"}


@dataclass(frozen=True)
class Rollups:
    """The fact's measures per customer, product, ship mode, discount band and month.

    Customer, product and ship-mode rollups leave out null keys (their joins
    would drop them); band and month rollups keep a null group.
    """

    per_customer: DataFrame
    per_product: DataFrame
    per_ship_mode: DataFrame
    per_band: DataFrame
    per_month: DataFrame


def fact_rollups(fact: DataFrame) -> Rollups:
    """Each rollup as its own lazy aggregate (a report then scans the fact once for what it needs)."""
    parts = {}
    for name, keys in _ROLLUP_SETS.items():
        rows = fact.where(F.col(_NON_NULL_KEYS[name]).isNotNull()) if name in _NON_NULL_KEYS else fact
        parts[name] = rows.groupBy(*keys).agg(*_rollup_measures())
    return Rollups(**parts)


def fact_measures(fact: DataFrame) -> DataFrame:
    """The measures of all five rollups from one pass over the fact (grouping sets).

    Its size is the number of customers, products, ship modes, bands and months, not of lines.
    """
    return fact.groupingSets([[F.col(k) for k in keys] for keys in _ROLLUP_SETS.values()], *_ROLLUP_KEYS).agg(
        F.grouping_id().alias("_set"), *_rollup_measures()
    )


def combined_measures(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The measures of two sets of lines taken together; each measure is a sum or a count, so no line is read again."""
    keys = ["_set", *_ROLLUP_KEYS]
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in earlier.schema if f.name not in keys]
    return earlier.unionByName(later).groupBy(*keys).agg(*sums)


def cut_rollups(measures: DataFrame) -> Rollups:
    """The five rollups that :func:`fact_measures` holds."""
    n = len(_ROLLUP_KEYS)
    parts = {}
    for name, keys in _ROLLUP_SETS.items():
        set_id = sum(1 << (n - 1 - i) for i, k in enumerate(_ROLLUP_KEYS) if k not in keys)
        rows = measures.where(F.col("_set") == set_id)
        if name in _NON_NULL_KEYS:
            rows = rows.where(F.col(_NON_NULL_KEYS[name]).isNotNull())
        parts[name] = rows.select(*keys, *[m for m in measures.columns if m[:2] in ("n_", "s_")])
    return Rollups(**parts)


def shared_rollups(fact: DataFrame) -> tuple[Rollups, DataFrame]:
    """All five rollups and the single aggregate they are cut from; persist that to read the fact only once."""
    measures = fact_measures(fact)
    return cut_rollups(measures), measures


def _customers_with(star: Star, label: str) -> DataFrame:
    """Customer ids with the text of their region or segment (inner joins drop null or unknown ids)."""
    lookup = star.dim_region if label == "region" else star.dim_segment
    key = f"{label}_id"
    return star.dim_customer.select("customer_id", key).join(lookup.select(key, label), key).select(
        "customer_id", label
    )


def regional_performance(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Lines, revenue, profit and mean line margin per customer region; most profitable first.

    A line's region is its customer's stored region, even when it shipped elsewhere.
    """
    joined = (rollups or fact_rollups(star.fact_orders)).per_customer.join(_customers_with(star, "region"), "customer_id")
    agg = joined.groupBy("region").agg(
        F.sum("n_orders").alias("total_orders"),
        _money(F.sum("s_sales")).alias("total_revenue"),
        _money(F.sum("s_profit")).alias("total_profit"),
        exact_ratio(F.sum("s_margin"), F.sum("n_margin"), 2, scale=2).alias("avg_profit_margin_pct"),
    )
    return agg.orderBy(F.col("total_profit").desc_nulls_last(), F.col("region").asc())


def top_products(star: Star, k: int = 10, rollups: Rollups | None = None) -> DataFrame:
    """The ``k`` products (by id, never name) with the highest total profit."""
    joined = (rollups or fact_rollups(star.fact_orders)).per_product.join(star.dim_product, "product_id")
    out = joined.select(
        "product_id", "product_name", "category", "sub_category",
        _money(F.col("s_profit")).alias("total_profit"),
        _money(F.col("s_sales")).alias("total_revenue"),
        F.col("n_orders").alias("times_ordered"),
    )
    return out.orderBy(F.col("total_profit").desc_nulls_last(), F.col("product_id").asc()).limit(k)


def category_margins(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Revenue, profit, revenue-weighted margin and loss lines per category and sub-category."""
    joined = (rollups or fact_rollups(star.fact_orders)).per_product.join(star.dim_product, "product_id")
    agg = joined.groupBy("category", "sub_category").agg(
        F.sum("s_sales").alias("_s"),
        F.sum("s_profit").alias("_p"),
        F.sum("s_loss").alias("loss_orders"),
    )
    out = agg.select(
        "category", "sub_category",
        _money(F.col("_s")).alias("total_revenue"),
        _money(F.col("_p")).alias("total_profit"),
        _ratio_pct(F.col("_p"), F.col("_s")).alias("profit_margin_pct"),
        F.col("loss_orders").cast("long").alias("loss_orders"),
    )
    return out.orderBy(
        F.col("profit_margin_pct").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("sub_category").asc_nulls_first(),
    )


def _band_report(per_band: DataFrame) -> DataFrame:
    return per_band.select(
        "discount_band",
        F.col("n_orders").alias("total_orders"),
        exact_ratio(F.col("s_discount"), F.col("n_discount"), 1, factor=100, scale=2).alias("avg_discount_pct"),
        exact_ratio(F.col("s_profit"), F.col("n_profit"), 2, scale=2).alias("avg_profit"),
        _money(F.col("s_profit")).alias("total_profit"),
        F.col("s_loss").cast("long").alias("loss_orders"),
        exact_ratio(F.col("s_loss"), F.col("n_rows"), 1, factor=100, scale=0).alias("loss_rate_pct"),
    )


def discount_impact(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Per stored discount band: lines, mean discount, mean and total profit, loss lines and rate."""
    out = _band_report((rollups or fact_rollups(star.fact_orders)).per_band)
    return out.orderBy(F.col("avg_discount_pct").asc_nulls_first(), F.col("discount_band").asc_nulls_first())


def monthly_trend(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Revenue, profit and line count per calendar month of order date, in time order."""
    out = (rollups or fact_rollups(star.fact_orders)).per_month.select(
        *MONTH_KEYS,
        _money(F.col("s_sales")).alias("monthly_revenue"),
        _money(F.col("s_profit")).alias("monthly_profit"),
        F.col("n_orders").alias("orders"),
    )
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in MONTH_KEYS])


def customer_segments(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Per segment: distinct customers, lines, revenue, profit, mean line value and weighted margin."""
    joined = (rollups or fact_rollups(star.fact_orders)).per_customer.join(_customers_with(star, "segment"), "customer_id")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("n_orders").alias("total_orders"),
        F.sum("s_sales").alias("_s"),
        F.sum("s_profit").alias("_p"),
        exact_ratio(F.sum("s_sales"), F.sum("n_sales"), 2, scale=2).alias("avg_order_value"),
    )
    out = agg.select(
        "segment", "unique_customers", "total_orders",
        _money(F.col("_s")).alias("total_revenue"),
        _money(F.col("_p")).alias("total_profit"),
        "avg_order_value",
        _ratio_pct(F.col("_p"), F.col("_s")).alias("profit_margin_pct"),
    )
    return out.orderBy(F.col("total_profit").desc_nulls_last(), F.col("segment").asc())


def shipping_analysis(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Per ship mode: lines, mean shipping days, revenue, profit and mean line margin; fastest first."""
    per_mode = (rollups or fact_rollups(star.fact_orders)).per_ship_mode
    joined = per_mode.join(star.dim_ship_mode.select("ship_mode_id", "ship_mode"), "ship_mode_id")
    agg = joined.groupBy("ship_mode").agg(
        F.sum("n_orders").alias("total_orders"),
        exact_ratio(F.sum("s_days"), F.sum("n_days"), 1, scale=0).alias("avg_shipping_days"),
        _money(F.sum("s_sales")).alias("total_revenue"),
        _money(F.sum("s_profit")).alias("total_profit"),
        exact_ratio(F.sum("s_margin"), F.sum("n_margin"), 2, scale=2).alias("avg_profit_margin_pct"),
    )
    return agg.orderBy(F.col("avg_shipping_days").asc_nulls_first(), F.col("ship_mode").asc())


def loss_making_products(star: Star, losses_above: int = 3, k: int = 15, rollups: Rollups | None = None
                         ) -> DataFrame:
    """The ``k`` lowest-profit products among those with more than ``losses_above`` loss lines."""
    per_product = (rollups or fact_rollups(star.fact_orders)).per_product.where(F.col("s_loss") > losses_above)
    joined = per_product.join(star.dim_product, "product_id")
    out = joined.select(
        "product_id", "product_name", "category", "sub_category",
        F.col("n_orders").alias("times_ordered"),
        F.col("s_loss").cast("long").alias("loss_count"),
        _money(F.col("s_profit")).alias("total_profit"),
        exact_ratio(F.col("s_discount"), F.col("n_discount"), 1, factor=100, scale=2).alias("avg_discount_pct"),
    )
    return out.orderBy(F.col("total_profit").asc_nulls_first(), F.col("product_id").asc()).limit(k)


def category_weighted_margin(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Revenue-weighted profit margin per product category."""
    joined = (rollups or fact_rollups(star.fact_orders)).per_product.join(star.dim_product, "product_id")
    agg = joined.groupBy("category").agg(F.sum("s_sales").alias("_s"), F.sum("s_profit").alias("_p"))
    out = agg.select(
        "category",
        _money(F.col("_s")).alias("total_revenue"),
        _money(F.col("_p")).alias("total_profit"),
        _ratio_pct(F.col("_p"), F.col("_s")).alias("profit_margin_pct"),
    )
    return out.orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("category").asc())


def segment_revenue_share(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """Each customer segment's share of total revenue, in percent.

    The total is a window over the aggregated segment rows (a handful), not over lines.
    """
    joined = (rollups or fact_rollups(star.fact_orders)).per_customer.join(_customers_with(star, "segment"), "customer_id")
    agg = joined.groupBy("segment").agg(F.sum("s_sales").alias("_s"))
    total = F.sum("_s").over(Window.partitionBy())
    out = agg.select(
        "segment",
        _money(F.col("_s")).alias("total_revenue"),
        exact_ratio(F.col("_s"), total, 2, factor=100, scale=2).alias("revenue_share_pct"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("segment").asc())


def peak_quarter_by_year(star: Star) -> DataFrame:
    """For each order year, the quarter(s) with the highest revenue; exact ties are all kept."""
    per_quarter = (
        star.fact_orders.where(F.col("order_year").isNotNull() & F.col("order_quarter").isNotNull())
        .groupBy("order_year", "order_quarter")
        .agg(_money(F.sum("sales")).alias("quarter_revenue"))
    )
    best = F.max("quarter_revenue").over(Window.partitionBy("order_year"))
    return (
        per_quarter.withColumn("_best", best)
        .where(F.col("quarter_revenue") == F.col("_best"))
        .select("order_year", "order_quarter", "quarter_revenue")
        .orderBy("order_year", "order_quarter")
    )


def discount_break_even(star: Star, rollups: Rollups | None = None) -> DataFrame:
    """The lowest discount band whose lines lose money in total; no row when none does."""
    bands = (rollups or fact_rollups(star.fact_orders)).per_band.where(F.col("discount_band").isNotNull())
    losing = _band_report(bands).where(F.col("total_profit") < 0)
    return (
        losing.select("discount_band", "avg_discount_pct", "total_profit", "loss_rate_pct")
        .orderBy(F.col("avg_discount_pct").asc_nulls_last(), F.col("discount_band").asc())
        .limit(1)
    )


def labelled_fact_lines(star: Star) -> DataFrame:
    """Every fact line with all its columns and its customer, segment, region, product and ship-mode labels.

    Customers are labelled first (a dimension-sized join), so the fact is
    joined once per dimension; left joins keep lines with null or unknown keys.
    """
    customers = (
        star.dim_customer.select("customer_id", "customer_name", "segment_id", "region_id")
        .join(star.dim_segment.select("segment_id", "segment"), "segment_id", "left")
        .join(star.dim_region.select("region_id", "region"), "region_id", "left")
        .select("customer_id", "customer_name", "segment", "region")
    )
    return (
        star.fact_orders.join(customers, "customer_id", "left")
        .join(star.dim_product, "product_id", "left")
        .join(star.dim_ship_mode.select("ship_mode_id", "ship_mode"), "ship_mode_id", "left")
    )


def enriched_fact_lines(star: Star) -> DataFrame:
    """Every fact line with its customer, segment, region, product and ship-mode labels."""
    lines = labelled_fact_lines(star)
    return lines.select(
        "row_id", "order_id", "order_date", "customer_id", "customer_name", "segment", "region",
        "product_id", "product_name", "category", "sub_category", "ship_mode",
        "sales", "profit", "profit_margin", "is_loss",
    )


def with_region(star: Star) -> DataFrame:
    """Fact lines with their customer's stored region (inner joins, as the reports use)."""
    return star.fact_orders.join(_customers_with(star, "region"), "customer_id")


def with_segment(star: Star) -> DataFrame:
    """Fact lines with their customer's segment (inner joins)."""
    return star.fact_orders.join(_customers_with(star, "segment"), "customer_id")


def with_product(star: Star) -> DataFrame:
    """Fact lines with their product's name, category and sub-category (inner join)."""
    return star.fact_orders.join(star.dim_product, "product_id")


def with_ship_mode(star: Star) -> DataFrame:
    """Fact lines with their ship-mode text (inner join)."""
    return star.fact_orders.join(star.dim_ship_mode.select("ship_mode_id", "ship_mode"), "ship_mode_id")


def run_sql(spark: SparkSession, star: Star, sql: str) -> DataFrame:
    """Run a SQL query over the six star tables, registered under their own names."""
    star.register_views()
    return spark.sql(sql)


REPORTS = {
    "regional_performance": regional_performance,
    "top_products": top_products,
    "category_margins": category_margins,
    "discount_impact": discount_impact,
    "monthly_trend": monthly_trend,
    "customer_segments": customer_segments,
    "shipping_analysis": shipping_analysis,
    "loss_making_products": loss_making_products,
}


# DuckDB twins of the reports, over the star tables registered under their names.

_M = "DECIMAL(20,2)"


def _pct_sql(profit: str, revenue: str) -> str:
    return sql_exact_ratio(profit, revenue, 2, factor=100, scale=2)


REGIONAL_PERFORMANCE_SQL = f"""
SELECT r.region, count(f.order_id)::BIGINT AS total_orders,
       sum(f.sales)::{_M} AS total_revenue, sum(f.profit)::{_M} AS total_profit,
       {sql_exact_mean('f.profit_margin', 2)} AS avg_profit_margin_pct
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_region r ON c.region_id = r.region_id
GROUP BY r.region
ORDER BY total_profit DESC NULLS LAST, r.region
"""

TOP_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.category, p.sub_category,
       sum(f.profit)::{_M} AS total_profit, sum(f.sales)::{_M} AS total_revenue,
       count(f.order_id)::BIGINT AS times_ordered
FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.sub_category
ORDER BY total_profit DESC NULLS LAST, p.product_id
LIMIT 10
"""

CATEGORY_MARGINS_SQL = f"""
SELECT p.category, p.sub_category, sum(f.sales)::{_M} AS total_revenue, sum(f.profit)::{_M} AS total_profit,
       {_pct_sql('sum(f.profit)', 'sum(f.sales)')} AS profit_margin_pct,
       sum(f.is_loss)::BIGINT AS loss_orders
FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category, p.sub_category
ORDER BY profit_margin_pct NULLS FIRST, p.category NULLS FIRST, p.sub_category NULLS FIRST
"""

_BAND_MEASURES_SQL = f"""
       count(order_id)::BIGINT AS total_orders,
       {sql_exact_mean('discount', 1, factor=100)} AS avg_discount_pct,
       {sql_exact_mean('profit', 2)} AS avg_profit,
       sum(profit)::{_M} AS total_profit,
       sum(is_loss)::BIGINT AS loss_orders,
       {sql_exact_ratio('sum(is_loss)', 'count(*)', 1, factor=100, scale=0)} AS loss_rate_pct
"""

DISCOUNT_IMPACT_SQL = f"""
SELECT discount_band, {_BAND_MEASURES_SQL}
FROM fact_orders
GROUP BY discount_band
ORDER BY avg_discount_pct NULLS FIRST, discount_band NULLS FIRST
"""

MONTHLY_TREND_SQL = f"""
SELECT order_year, order_month, order_month_name,
       sum(sales)::{_M} AS monthly_revenue, sum(profit)::{_M} AS monthly_profit,
       count(order_id)::BIGINT AS orders
FROM fact_orders
GROUP BY order_year, order_month, order_month_name
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST, order_month_name NULLS FIRST
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT s.segment, count(DISTINCT f.customer_id)::BIGINT AS unique_customers,
       count(f.order_id)::BIGINT AS total_orders,
       sum(f.sales)::{_M} AS total_revenue, sum(f.profit)::{_M} AS total_profit,
       {sql_exact_mean('f.sales', 2)} AS avg_order_value,
       {_pct_sql('sum(f.profit)', 'sum(f.sales)')} AS profit_margin_pct
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_segment s ON c.segment_id = s.segment_id
GROUP BY s.segment
ORDER BY total_profit DESC NULLS LAST, s.segment
"""

SHIPPING_ANALYSIS_SQL = f"""
SELECT sm.ship_mode, count(f.order_id)::BIGINT AS total_orders,
       {sql_exact_mean('f.shipping_days', 1, scale=0)} AS avg_shipping_days,
       sum(f.sales)::{_M} AS total_revenue, sum(f.profit)::{_M} AS total_profit,
       {sql_exact_mean('f.profit_margin', 2)} AS avg_profit_margin_pct
FROM fact_orders f JOIN dim_ship_mode sm ON f.ship_mode_id = sm.ship_mode_id
GROUP BY sm.ship_mode
ORDER BY avg_shipping_days NULLS FIRST, sm.ship_mode
"""

LOSS_MAKING_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.category, p.sub_category,
       count(f.order_id)::BIGINT AS times_ordered, sum(f.is_loss)::BIGINT AS loss_count,
       sum(f.profit)::{_M} AS total_profit,
       {sql_exact_mean('f.discount', 1, factor=100)} AS avg_discount_pct
FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.sub_category
HAVING sum(f.is_loss) > 3
ORDER BY total_profit NULLS FIRST, p.product_id
LIMIT 15
"""

CATEGORY_WEIGHTED_MARGIN_SQL = f"""
SELECT p.category, sum(f.sales)::{_M} AS total_revenue, sum(f.profit)::{_M} AS total_profit,
       {_pct_sql('sum(f.profit)', 'sum(f.sales)')} AS profit_margin_pct
FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
ORDER BY profit_margin_pct DESC NULLS LAST, p.category
"""

SEGMENT_REVENUE_SHARE_SQL = f"""
WITH seg AS (
  SELECT s.segment, sum(f.sales) AS rev
  FROM fact_orders f
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_segment s ON c.segment_id = s.segment_id
  GROUP BY s.segment
)
SELECT segment, rev::{_M} AS total_revenue,
       {sql_exact_ratio('rev', 'sum(rev) OVER ()', 2, factor=100, scale=2)} AS revenue_share_pct
FROM seg
ORDER BY total_revenue DESC NULLS LAST, segment
"""

PEAK_QUARTER_BY_YEAR_SQL = f"""
WITH q AS (
  SELECT order_year, order_quarter, sum(sales)::{_M} AS quarter_revenue
  FROM fact_orders
  WHERE order_year IS NOT NULL AND order_quarter IS NOT NULL
  GROUP BY order_year, order_quarter
)
SELECT order_year, order_quarter, quarter_revenue
FROM q
WHERE quarter_revenue = (SELECT max(q2.quarter_revenue) FROM q q2 WHERE q2.order_year = q.order_year)
ORDER BY order_year, order_quarter
"""

DISCOUNT_BREAK_EVEN_SQL = f"""
WITH b AS (
  SELECT discount_band, {_BAND_MEASURES_SQL}
  FROM fact_orders
  WHERE discount_band IS NOT NULL
  GROUP BY discount_band
)
SELECT discount_band, avg_discount_pct, total_profit, loss_rate_pct
FROM b
WHERE total_profit < 0
ORDER BY avg_discount_pct NULLS LAST, discount_band
LIMIT 1
"""

ENRICHED_FACT_LINES_SQL = """
SELECT f.row_id, f.order_id, f.order_date, f.customer_id, c.customer_name, s.segment, r.region,
       f.product_id, p.product_name, p.category, p.sub_category, sm.ship_mode,
       f.sales, f.profit, f.profit_margin, f.is_loss
FROM fact_orders f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_segment s ON c.segment_id = s.segment_id
LEFT JOIN dim_region r ON c.region_id = r.region_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_ship_mode sm ON f.ship_mode_id = sm.ship_mode_id
"""
