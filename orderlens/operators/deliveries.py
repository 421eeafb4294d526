"""What single deliveries change: months restated by late lines, and export files taken back.

A delivery is what landed in one UTC calendar month.  Only a row id's first
line counts, as everywhere, so a line belongs to the month of its earliest copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import HALF_UP, cents, exact_ratio
from orderlens.functions.sqltext import sql_cents, sql_exact_ratio
from orderlens.operators.cleaning import POSITION, line_copies
from orderlens.operators.repeated import sent_if_few, shared_keys
from orderlens.operators.star import FACT_CANDIDATES_CTE, rejection_reason, row_id_candidates, to_fact_types
from orderlens.schemas import FACT_COLUMNS

MONEY = "decimal(20,2)"


def landed_month(column: str = "ingested_at") -> Column:
    """First day of a timestamp's UTC month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))
    return F.trunc(day, "month")


def closed_month_restatement(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """How lines that landed after their order month had ended change that month's revenue and profit.

    ``lines`` are clean lines with position; those that a merge would add to
    ``fact`` count.  One row per order month and later month of landing.
    Lines are summed per pair of months before anything is compared, so the
    running totals go over a few rows per order month.
    """
    new = row_id_candidates(lines.join(shared_keys(lines, fact, "row_id"), "row_id", "left_anti")).where(rejection_reason().isNull() & F.col("order_date").isNotNull())
    amounts = [F.coalesce(F.sum(cents(F.col(c)).cast("decimal(10,2)")), F.lit(0)).cast(MONEY).alias(out) for c, out in (("sales", "added_revenue"), ("profit", "added_profit"))]
    added = new.groupBy(F.trunc("order_date", "month").alias("order_month"), landed_month(f"{POSITION}.ingested_at").alias("landed_month")).agg(F.count(F.lit(1)).alias("lines"), *amounts)
    loaded = fact.where("order_date is not null").groupBy(F.trunc("order_date", "month").alias("order_month")).agg(F.sum("sales").alias("loaded"))

    earlier = Window.partitionBy("order_month").orderBy("landed_month").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("loaded", F.lit(0)) + F.coalesce(F.sum("added_revenue").over(earlier), F.lit(0))
    restated = added.join(loaded, "order_month", "left").withColumn("revenue_before", before.cast(MONEY)).where("order_month < landed_month")
    return restated.select(
        "order_month", "landed_month", "lines", "added_revenue", "added_profit", "revenue_before",
        (F.col("revenue_before") + F.col("added_revenue")).cast(MONEY).alias("revenue_after"),
        exact_ratio(F.col("added_revenue"), F.col("revenue_before"), 2, HALF_UP, factor=100, scale=2).cast(MONEY).alias("change_pct"),
    )


def from_file(source_file: str | None) -> Column:
    """True for lines of the file."""
    return F.col("source_file").eqNullSafe(F.lit(source_file))


def withdrawal_changes(raw: DataFrame, source_file: str | None) -> DataFrame:
    """Fact rows that differ once an export file is left out, as if it had never landed.

    ``change`` is ``removed``, ``added`` (a line that could not be loaded no
    longer stands before it) or ``replaced``.  Only row ids that the file holds
    can change, so only their lines are compared.
    """
    touched = raw.join(sent_if_few(raw.where(from_file(source_file)).select("row_id").distinct()), "row_id", "left_semi")
    compared = [c for c in FACT_COLUMNS if c not in ("row_id", "ship_mode_id")] + ["ship_mode"]

    def fact(lines: DataFrame, name: str) -> DataFrame:
        fit = row_id_candidates(line_copies(lines)).where(rejection_reason().isNull())
        # Ids depend on which labels came first, so ship modes are compared by their text.
        return to_fact_types(fit.withColumn("ship_mode_id", F.lit(None)), "ship_mode").select("row_id", F.struct(*compared).alias(name))

    both = fact(touched, "old").join(fact(touched.where(~from_file(source_file)), "new"), "row_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced")
    return both.select("row_id", change.alias("change"), *[F.col(f"{when}.{c}").alias(f"{when}_{c}") for c in ("sales", "profit") for when in ("old", "new")])


# DuckDB twins.

CLOSED_MONTH_RESTATEMENT_SQL = FACT_CANDIDATES_CTE + f""",
added AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month,
         date_trunc('month', position.ingested_at AT TIME ZONE 'UTC')::DATE AS landed_month,
         count(*) AS lines,
         coalesce(sum({sql_cents('sales')}::DECIMAL(10,2)), 0)::DECIMAL(20,2) AS added_revenue,
         coalesce(sum({sql_cents('profit')}::DECIMAL(10,2)), 0)::DECIMAL(20,2) AS added_profit
  FROM checked
  WHERE reason IS NULL AND order_date IS NOT NULL AND row_id NOT IN (SELECT row_id FROM fact_orders)
  GROUP BY ALL
),
restated AS (
  SELECT a.*,
         (coalesce((SELECT sum(f.sales) FROM fact_orders f WHERE date_trunc('month', f.order_date)::DATE = a.order_month), 0)
          + coalesce((SELECT sum(e.added_revenue) FROM added e WHERE e.order_month = a.order_month AND e.landed_month < a.landed_month), 0)
         )::DECIMAL(20,2) AS revenue_before
  FROM added a
)
SELECT order_month, landed_month, lines, added_revenue, added_profit, revenue_before,
       (revenue_before + added_revenue)::DECIMAL(20,2) AS revenue_after,
       {sql_exact_ratio('added_revenue', 'revenue_before', 2, factor=100, scale=2)}::DECIMAL(20,2) AS change_pct
FROM restated WHERE order_month < landed_month
"""
