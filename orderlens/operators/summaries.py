"""Summaries over clean lines, before they are rounded to cents.

These use each line's own region, segment and category as written, and its
unrounded amounts (exact as ``decimal(24,4)``; amounts have at most four
decimals).  Results are rounded once, ties to even, and null group keys are
left out, as a NumPy/pandas summary of the same lines would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.rounding import HALF_EVEN, exact_amount, exact_mean, exact_ratio
from orderlens.functions.sqltext import sql_amount, sql_exact_mean, sql_exact_ratio
from orderlens.operators.cleaning import CLEAN_LINES_CTE
from orderlens.schemas import DISCOUNT_BANDS

MONEY = "decimal(20,2)"


def _sum4(c: str) -> Column:
    return F.sum(exact_amount(F.col(c)))


def _total(c: str) -> Column:
    """Exact sum of an unrounded amount, 0 when none, rounded once to cents with ties to even."""
    return F.bround(F.coalesce(_sum4(c), F.lit(0).cast("decimal(1,0)")), 2).cast(MONEY)


def _mean_margin() -> Column:
    return exact_mean(F.col("profit_margin").cast("decimal(30,2)"), 2, HALF_EVEN, scale=2)


def kpi_summary(lines: DataFrame) -> DataFrame:
    """One row of headline figures over the clean lines."""
    zero = F.lit(0).cast("decimal(1,0)")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("revenue"),
        _total("profit").alias("profit"),
        exact_ratio(F.coalesce(_sum4("profit"), zero), F.coalesce(_sum4("sales"), zero), 1, HALF_EVEN,
                    factor=100, scale=4).alias("margin_pct"),
        F.count_if(F.col("is_loss")).alias("loss_lines"),
        exact_ratio(F.count_if(F.col("is_loss")), F.count(F.lit(1)), 1, HALF_EVEN, factor=100,
                    scale=0).alias("loss_pct"),
        exact_mean(F.col("shipping_days"), 1, HALF_EVEN, scale=0).alias("avg_shipping_days"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    ).select(
        "lines", "revenue", "profit",
        F.col("margin_pct").cast("decimal(20,1)").alias("margin_pct"),
        "loss_lines",
        F.col("loss_pct").cast("decimal(20,1)").alias("loss_pct"),
        F.col("avg_shipping_days").cast("decimal(20,1)").alias("avg_shipping_days"),
        "customers", "products",
    )


def category_summary(lines: DataFrame) -> DataFrame:
    """Per category written on the lines: lines, revenue, profit and unweighted mean line margin."""
    agg = lines.where(F.col("category").isNotNull()).groupBy(F.col("category").alias("Category")).agg(
        F.count("order_id").alias("Orders"),
        _total("sales").alias("Revenue"),
        _total("profit").alias("Profit"),
        _mean_margin().alias("Profit_Margin"),
    )
    return agg.orderBy(F.col("Revenue").desc(), F.col("Category").asc())


def region_summary(lines: DataFrame) -> DataFrame:
    """Per ship-to region written on the lines: revenue, profit, lines and mean line margin."""
    agg = lines.where(F.col("region").isNotNull()).groupBy(F.col("region").alias("Region")).agg(
        _total("sales").alias("Revenue"),
        _total("profit").alias("Profit"),
        F.count("order_id").alias("Orders"),
        _mean_margin().alias("Profit_Margin"),
    )
    return agg.orderBy(F.col("Profit").desc(), F.col("Region").asc())


def discount_summary(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """All six discount bands in band order, empty ones included with zero counts."""
    bands = spark.createDataFrame(
        [(i, label) for i, (_, _, label) in enumerate(DISCOUNT_BANDS)], "band_order int, Discount_Band string"
    )
    agg = lines.where(F.col("discount_band").isNotNull()).groupBy(
        F.col("discount_band").alias("Discount_Band")
    ).agg(
        F.count("order_id").alias("Orders"),
        exact_mean(exact_amount(F.col("profit")), 2, HALF_EVEN, scale=4).alias("Avg_Profit"),
        F.count_if(F.col("is_loss")).alias("Loss_Orders"),
    )
    # At most one aggregated row per band label, so the broadcast side has six rows at most.
    joined = bands.join(F.broadcast(agg), "Discount_Band", "left")
    return joined.orderBy("band_order").select(
        "Discount_Band",
        F.coalesce(F.col("Orders"), F.lit(0).cast("long")).alias("Orders"),
        "Avg_Profit",
        F.coalesce(F.col("Loss_Orders"), F.lit(0).cast("long")).alias("Loss_Orders"),
    )


def segment_summary(lines: DataFrame) -> DataFrame:
    """Per segment written on the lines: revenue, profit, lines and mean line value."""
    agg = lines.where(F.col("segment").isNotNull()).groupBy(F.col("segment").alias("Segment")).agg(
        _total("sales").alias("Revenue"),
        _total("profit").alias("Profit"),
        F.count("order_id").alias("Orders"),
        exact_mean(exact_amount(F.col("sales")), 2, HALF_EVEN, scale=4).alias("Avg_Order_Val"),
    )
    return agg.orderBy(F.col("Revenue").desc(), F.col("Segment").asc())


# DuckDB twins of the summaries, over order_lines.

_A = sql_amount


def _total_sql(c: str) -> str:
    return sql_exact_ratio(f"coalesce(sum({_A(c)}), 0)", "1", 2, HALF_EVEN, scale=4)


_MARGIN_MEAN_SQL = sql_exact_mean("profit_margin::VARCHAR::DECIMAL(30,2)", 2, HALF_EVEN, scale=2)

KPI_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT count(*)::BIGINT AS lines,
       {_total_sql('sales')} AS revenue,
       {_total_sql('profit')} AS profit,
       {sql_exact_ratio(f"coalesce(sum({_A('profit')}), 0)", f"coalesce(sum({_A('sales')}), 0)", 1, HALF_EVEN, factor=100,
                        scale=4)} AS margin_pct,
       count(*) FILTER (WHERE is_loss)::BIGINT AS loss_lines,
       {sql_exact_ratio('count(*) FILTER (WHERE is_loss)', 'count(*)', 1, HALF_EVEN, factor=100, scale=0)} AS loss_pct,
       {sql_exact_mean('shipping_days', 1, HALF_EVEN, scale=0)} AS avg_shipping_days,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT product_id)::BIGINT AS products
FROM clean_lines
"""

CATEGORY_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT category AS Category, count(order_id)::BIGINT AS Orders,
       {_total_sql('sales')} AS Revenue, {_total_sql('profit')} AS Profit,
       {_MARGIN_MEAN_SQL} AS Profit_Margin
FROM clean_lines WHERE category IS NOT NULL
GROUP BY category
ORDER BY Revenue DESC, Category
"""

REGION_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT region AS Region, {_total_sql('sales')} AS Revenue, {_total_sql('profit')} AS Profit,
       count(order_id)::BIGINT AS Orders, {_MARGIN_MEAN_SQL} AS Profit_Margin
FROM clean_lines WHERE region IS NOT NULL
GROUP BY region
ORDER BY Profit DESC, Region
"""

DISCOUNT_SUMMARY_SQL = CLEAN_LINES_CTE + """,
bands(band_order, Discount_Band) AS (VALUES """ + ", ".join(
    f"({i}, '{label}')" for i, (_, _, label) in enumerate(DISCOUNT_BANDS)
) + f"""),
agg AS (
  SELECT discount_band, count(order_id)::BIGINT AS n,
         {sql_exact_mean(_A('profit'), 2, HALF_EVEN, scale=4)} AS avg_profit,
         count(*) FILTER (WHERE is_loss)::BIGINT AS losses
  FROM clean_lines WHERE discount_band IS NOT NULL GROUP BY discount_band
)
SELECT b.Discount_Band, coalesce(a.n, 0)::BIGINT AS Orders, a.avg_profit AS Avg_Profit,
       coalesce(a.losses, 0)::BIGINT AS Loss_Orders
FROM bands b LEFT JOIN agg a ON a.discount_band = b.Discount_Band
ORDER BY b.band_order
"""

SEGMENT_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT segment AS Segment, {_total_sql('sales')} AS Revenue, {_total_sql('profit')} AS Profit,
       count(order_id)::BIGINT AS Orders,
       {sql_exact_mean(_A('sales'), 2, HALF_EVEN, scale=4)} AS Avg_Order_Val
FROM clean_lines WHERE segment IS NOT NULL
GROUP BY segment
ORDER BY Revenue DESC, Segment
"""
