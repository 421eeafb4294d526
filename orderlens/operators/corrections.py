"""Corrections of loaded lines that were exported again, and labels that differ only in spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.features import discount_band, is_loss, profit_margin
from orderlens.functions.rounding import cents
from orderlens.operators.cleaning import CLEAN_LINES_CTE, COPIES, line_position
from orderlens.operators.star import amount_out_of_range
from orderlens.schemas import FACT_COLUMNS
from orderlens.sources.tables import Star

AMOUNTS = {"sales": "decimal(10,2)", "profit": "decimal(10,2)", "quantity": "int", "discount": "decimal(5,2)"}
KEYS = ["row_id", "order_id", "product_id"]
#: Lookups by the kind of label that they hold.
LABELS = {"region": ("dim_region", "region_id"), "segment": ("dim_segment", "segment_id"), "ship_mode": ("dim_ship_mode", "ship_mode_id")}


def loaded_line_corrections(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows whose latest export has other amounts, with the values before and after and the derived columns.

    The latest export of a row is the last landed line with the same row, order and
    product.  A missing amount corrects nothing, and a cent is rounding.
    """
    latest = Window.partitionBy(*KEYS).orderBy(F.desc("position"))
    fitting = raw.dropna(subset=KEYS).where(~amount_out_of_range()).select(*KEYS, *AMOUNTS, line_position().alias("position"))
    last = fitting.withColumn("rank", F.row_number().over(latest)).where("rank = 1")
    line = {c: F.col(c) if t == "int" else cents(F.col(c)).cast(t) for c, t in AMOUNTS.items()}
    lines = last.select(*KEYS, "position", *[v.alias(f"line_{c}") for c, v in line.items()], *[F.col(c).cast("double").alias(f"exact_{c}") for c in AMOUNTS])
    old = fact.select(*KEYS, "order_year", *[F.col(c).alias(f"old_{c}") for c in AMOUNTS])
    both = old.join(lines, KEYS).select("*", *[F.coalesce(f"line_{c}", f"old_{c}").alias(f"new_{c}") for c in AMOUNTS])

    def differs(c: str) -> Column:
        before, after = F.col(f"old_{c}"), F.col(f"new_{c}")
        far = F.abs(after - before) > 0.01 if c in ("sales", "profit") else after != before
        return after.isNotNull() & F.coalesce(far, F.lit(True))

    exact = {c: F.coalesce(f"exact_{c}", F.col(f"old_{c}").cast("double")) for c in AMOUNTS}
    return both.where(reduce(Column.__or__, map(differs, AMOUNTS))).select(
        "row_id", "order_year", "position.source_file", "position.line_no",
        *[f"{when}_{c}" for c in AMOUNTS for when in ("old", "new")],
        profit_margin(exact["profit"], exact["sales"]).try_cast("decimal(10,2)").alias("profit_margin"),
        is_loss(exact["profit"]).cast("tinyint").alias("is_loss"),
        discount_band(exact["discount"]).alias("discount_band"),
    )


def corrected_fact(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """The fact with the new amounts and derived columns of the corrected rows; all others stay as they are."""
    changed = {**{c: f"new_{c}" for c in AMOUNTS}, **{c: c for c in ("profit_margin", "is_loss", "discount_band")}}
    new = corrections.select("row_id", F.struct(*[F.col(v).alias(k) for k, v in changed.items()]).alias("new"))
    value = lambda c: F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
    return fact.join(new, "row_id", "left").select(*map(value, FACT_COLUMNS))


def _plain(label: Column) -> Column:
    """A label without case and outer white space; accents and inner white space count."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def conformed_labels(lines: DataFrame, star: Star) -> DataFrame:
    """Every spelling of a region, segment or ship mode with the lookup label that it stands for, and its lines."""
    spelled = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("raw_label")) for kind in LABELS])).alias("x")
    found = lines.select(spelled).where("x.raw_label is not null").groupBy("x.kind", "x.raw_label").agg(F.count(F.lit(1)).alias("lines"))
    lookups = [getattr(star, table).select(F.lit(kind).alias("kind"), F.col(key).alias("label_id"), F.col(kind).alias("label")) for kind, (table, key) in LABELS.items()]
    # Lookups hold a handful of labels, and spellings are counted before they are matched.
    known = reduce(DataFrame.unionByName, lookups).groupBy("kind", _plain(F.col("label")).alias("plain")).agg(F.min(F.struct("label_id", "label")).alias("match"))
    matched = found.withColumn("plain", _plain(F.col("raw_label"))).join(known, ["kind", "plain"], "left")
    return matched.select("kind", "raw_label", "match.label_id", "match.label", "lines")


def with_conformed_labels(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean lines with each label replaced by its lookup's; ``unmatched`` lists the kinds whose label has none."""
    out, unmatched = lines.drop(COPIES), []
    for kind in LABELS:
        own = labels.where(F.col("kind") == kind).select(F.col("raw_label").alias(kind), F.col("label").alias(f"{kind}_label"))
        out = out.join(own, kind, "left")
        unmatched.append(F.when(F.col(kind).isNotNull() & F.col(f"{kind}_label").isNull(), F.lit(kind)))
    columns = [F.coalesce(f"{c}_label", c).alias(c) if c in LABELS else F.col(c) for c in lines.columns if c != COPIES]
    return out.select(*columns, F.array_compact(F.array(*unmatched)).alias("unmatched"))


# DuckDB twins.

LOADED_LINE_CORRECTIONS_SQL = """
WITH lines AS (
  SELECT row_id, order_id, product_id, ingested_at, source_file, line_no, quantity,
         TRY_CAST(sales::VARCHAR AS DECIMAL(38,2)) AS s, TRY_CAST(profit::VARCHAR AS DECIMAL(38,2)) AS p, TRY_CAST(discount::VARCHAR AS DECIMAL(38,2)) AS d
  FROM order_lines
),
latest AS (
  SELECT * FROM lines
  WHERE coalesce(abs(s), 0) < 100000000 AND coalesce(abs(p), 0) < 100000000 AND coalesce(abs(d), 0) < 1000
  QUALIFY row_number() OVER (PARTITION BY row_id, order_id, product_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
),
compared AS (
  SELECT f.row_id, l.source_file, l.line_no,
         f.sales AS old_sales, coalesce(l.s, f.sales)::DECIMAL(10,2) AS new_sales,
         f.profit AS old_profit, coalesce(l.p, f.profit)::DECIMAL(10,2) AS new_profit,
         f.quantity AS old_quantity, coalesce(l.quantity, f.quantity) AS new_quantity,
         f.discount AS old_discount, coalesce(l.d, f.discount)::DECIMAL(5,2) AS new_discount
  FROM fact_orders f JOIN latest l ON f.row_id = l.row_id AND f.order_id = l.order_id AND f.product_id = l.product_id
)
SELECT * FROM compared
WHERE (old_sales IS NULL) <> (new_sales IS NULL) OR abs(new_sales - old_sales) > 0.01
   OR (old_profit IS NULL) <> (new_profit IS NULL) OR abs(new_profit - old_profit) > 0.01
   OR new_quantity IS DISTINCT FROM old_quantity OR new_discount IS DISTINCT FROM old_discount
"""

CONFORMED_LABELS_SQL = CLEAN_LINES_CTE + """,
spelled AS (
  SELECT 'region' AS kind, region AS raw_label FROM clean_lines
  UNION ALL SELECT 'segment', segment FROM clean_lines
  UNION ALL SELECT 'ship_mode', ship_mode FROM clean_lines
),
lookups AS (
  SELECT 'region' AS kind, region_id AS label_id, region AS label FROM dim_region
  UNION ALL SELECT 'segment', segment_id, segment FROM dim_segment
  UNION ALL SELECT 'ship_mode', ship_mode_id, ship_mode FROM dim_ship_mode
)
SELECT s.kind, s.raw_label, min(l.label_id) AS label_id, arg_min(l.label, l.label_id) AS label, any_value(s.lines) AS lines
FROM (SELECT kind, raw_label, count(*) AS lines FROM spelled WHERE raw_label IS NOT NULL GROUP BY ALL) s
LEFT JOIN lookups l ON s.kind = l.kind AND lower(trim(s.raw_label)) = lower(trim(l.label))
GROUP BY s.kind, s.raw_label
"""
