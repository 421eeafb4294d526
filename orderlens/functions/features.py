"""The nine columns derived from each clean line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import DISCOUNT_BANDS


def order_year(order_date: Column) -> Column:
    return F.year(order_date)


def order_month(order_date: Column) -> Column:
    return F.month(order_date)


def order_month_name(order_date: Column) -> Column:
    """Abbreviated English month name, ``Jan`` to ``Dec``."""
    return F.date_format(order_date, "MMM")


def order_quarter(order_date: Column) -> Column:
    """Calendar quarter as text, ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(order_date).cast("string"))


def order_day(order_date: Column) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(order_date, "EEEE")


def shipping_days(order_date: Column, ship_date: Column) -> Column:
    """Ship date minus order date in days; negative values are kept."""
    return F.datediff(ship_date, order_date)


def profit_margin(profit: Column, sales: Column) -> Column:
    """Line margin in percent, rounded to two places with ties to even.

    Computed in double arithmetic as ``rint(profit / sales * 100 * 100) / 100``;
    ``null`` when sales is zero or either amount is missing.
    """
    return F.rint(F.try_divide(profit, sales) * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)


def is_loss(profit: Column) -> Column:
    """True when profit is negative; false for zero and for a missing profit."""
    return F.coalesce(profit < F.lit(0.0), F.lit(False))


def discount_band(discount: Column, bands: list[tuple[float, float, str]] = DISCOUNT_BANDS) -> Column:
    """Label of the right-closed band holding the discount; ``null`` outside all bands."""
    expr = None
    for low, high, label in bands:
        cond = (discount > F.lit(low)) & (discount <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def add_features(df: DataFrame, order_date: str = "order_date", ship_date: str = "ship_date") -> DataFrame:
    """Append the nine derived columns to lines with parsed dates, in one projection."""
    od = F.col(order_date)
    return df.select(
        "*",
        order_year(od).alias("order_year"),
        order_month(od).alias("order_month"),
        order_month_name(od).alias("order_month_name"),
        order_quarter(od).alias("order_quarter"),
        order_day(od).alias("order_day"),
        shipping_days(od, F.col(ship_date)).alias("shipping_days"),
        profit_margin(F.col("profit"), F.col("sales")).alias("profit_margin"),
        is_loss(F.col("profit")).alias("is_loss"),
        discount_band(F.col("discount")).alias("discount_band"),
    )
