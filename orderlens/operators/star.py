"""Building the star schema from clean lines.

Three lookups number the distinct region, segment and ship-mode texts by the
position of their first line.  Customers and products take every attribute
from their first line.  The fact keeps, per ``row_id``, the first clean line
by position, unless its keys are too long or its amounts overflow the
warehouse decimals.  The functions take clean lines or, where only first
lines matter, raw rows cleaned one by one (see
:func:`orderlens.operators.cleaning.line_copies`): the first line of any key
is the same either way.

Every "first line" is ``row_number() == 1`` over the key ordered by
position.  Spark plans this with a partial group limit before the shuffle
(each map task keeps one row per key, after a code-generated sort) and a
final one after it, so a bulk customer or a hot ``row_id`` holding a large
share of the lines reaches the shuffle as at most one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import cents
from orderlens.functions.sqltext import sql_cents
from orderlens.operators.cleaning import CLEAN_LINES_CTE, POSITION
from orderlens.operators.repeated import FEW, mark_repeated, sent_if_few, shared_hashes, split_repeated
from orderlens.schemas import (
    CLEAN_COLUMNS,
    DEFAULT_COUNTRY,
    DISCOUNT_LIMIT,
    FACT_COLUMNS,
    FACT_KEY_COLUMNS,
    FACT_KEY_LIMIT,
    MONEY_LIMIT,
)
from orderlens.sources.tables import Star


def first_by_position(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key`` with ``columns`` taken from its earliest line."""
    earliest = Window.partitionBy(key).orderBy(POSITION)
    ranked = lines.where(F.col(key).isNotNull()).select(
        key, *columns, F.row_number().over(earliest).alias("_rank")
    )
    return ranked.where(F.col("_rank") == 1).select(key, *columns)


def lookup_dimension(lines: DataFrame, text: str, id_column: str) -> DataFrame:
    """Distinct non-null texts of a column, numbered 1, 2, ... by the position of their first line.

    The numbering window runs over the distinct texts only (a handful of
    labels), never over lines.
    """
    firsts = lines.where(F.col(text).isNotNull()).groupBy(text).agg(F.min(POSITION).alias("_first"))
    order = Window.orderBy("_first", text)
    return sent_if_few(firsts.select(F.row_number().over(order).cast("long").alias(id_column), text))


def first_labels(lines: DataFrame) -> DataFrame:
    """Each combination of region, segment and ship mode with its earliest position, computed once.

    The three lookups need no more of the lines than this.
    """
    return sent_if_few(lines.groupBy("region", "segment", "ship_mode").agg(F.min(POSITION).alias(POSITION)))


def dim_region_build(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Region lookup; ``country`` is a constant and never read from the data."""
    return lookup_dimension(lines, "region", "region_id").select(
        "region_id", "region", F.lit(country).alias("country")
    )


def dim_segment_build(lines: DataFrame) -> DataFrame:
    return lookup_dimension(lines, "segment", "segment_id")


def dim_ship_mode_build(lines: DataFrame) -> DataFrame:
    return lookup_dimension(lines, "ship_mode", "ship_mode_id")


def resolve_key(df: DataFrame, lookup: DataFrame, text: str, id_column: str) -> DataFrame:
    """Replace a label column by its lookup id (``null`` for a null or unknown label).

    Lookups read from files are broadcast by their size; one derived from lines
    should come through :func:`orderlens.operators.repeated.sent_if_few`, or all
    rows of ``df`` may be shuffled by their few labels.
    """
    return df.join(lookup.select(text, id_column), on=text, how="left")


def dim_customer_build(lines: DataFrame, segments: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per customer id with every attribute from the customer's first clean line."""
    first = first_by_position(
        lines, "customer_id", ["customer_name", "segment", "city", "state", "postal_code", "region"]
    )
    keyed = resolve_key(resolve_key(first, segments, "segment", "segment_id"), regions, "region", "region_id")
    return keyed.select("customer_id", "customer_name", "segment_id", "city", "state", "postal_code", "region_id")


def dim_product_build(lines: DataFrame) -> DataFrame:
    """One row per product id with name, category and sub-category from its first clean line."""
    return first_by_position(lines, "product_id", ["product_name", "category", "sub_category"])


def key_too_long(limit: int = FACT_KEY_LIMIT) -> Column:
    """True when order, customer or product id is longer than the key limit."""
    cond = F.lit(False)
    for c in FACT_KEY_COLUMNS:
        cond = cond | F.coalesce(F.length(c) > limit, F.lit(False))
    return cond


def amount_out_of_range() -> Column:
    """True when rounded sales or profit reaches 10^8 in magnitude, or rounded discount 1000."""
    cond = F.lit(False)
    for c, limit in (("sales", MONEY_LIMIT), ("profit", MONEY_LIMIT), ("discount", DISCOUNT_LIMIT)):
        rounded = cents(F.col(c))
        cond = cond | F.coalesce(F.abs(rounded) >= F.lit(limit), F.col(c).isNotNull() & rounded.isNull())
    return cond


def row_id_candidates(lines: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Per ``row_id``, its first line by position (all clean columns and the position).

    As a rule few row ids are on several lines, and only those lines are shuffled.
    ``shared`` are the shared hashes of the row ids, where they are known already.
    """
    columns = [*[c for c in CLEAN_COLUMNS if c != "row_id"], POSITION]
    single, repeated = split_repeated(lines.where(F.col("row_id").isNotNull()), ["row_id"], shared=shared)
    firsts = first_by_position(repeated, "row_id", columns)
    return firsts if single is None else single.select("row_id", *columns).unionByName(firsts)


def rejection_reason() -> Column:
    """Why a candidate line cannot be loaded into the fact, or ``null``."""
    return F.when(key_too_long(), F.lit("too_long")).when(amount_out_of_range(), F.lit("out_of_range"))


def to_fact_types(lines: DataFrame, *others: str) -> DataFrame:
    """Shape clean lines with a ``ship_mode_id`` into typed fact rows, with any ``others`` of their columns.

    Amounts are rounded half away from zero to cents; the margin, band and
    loss flag are carried from cleaning, never recomputed from rounded amounts.
    """
    return lines.select(
        "row_id", "order_id", "order_date", "ship_date",
        F.col("ship_mode_id").cast("long").alias("ship_mode_id"),
        "customer_id", "product_id",
        cents(F.col("sales")).cast("decimal(10,2)").alias("sales"),
        "quantity",
        cents(F.col("discount")).cast("decimal(5,2)").alias("discount"),
        cents(F.col("profit")).cast("decimal(10,2)").alias("profit"),
        F.col("profit_margin").try_cast("decimal(10,2)").alias("profit_margin"),
        "shipping_days", "order_year", "order_month", "order_month_name",
        "order_quarter", "order_day", "discount_band",
        F.when(F.col("is_loss"), F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("is_loss"),
        *others,
    )


def fact_orders_build(lines: DataFrame, ship_modes: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """The fact table: one typed row per loadable ``row_id``."""
    candidates = row_id_candidates(lines, shared).where(rejection_reason().isNull())
    keyed = resolve_key(candidates, ship_modes, "ship_mode", "ship_mode_id")
    return to_fact_types(keyed).select(*FACT_COLUMNS)


def rejected_lines(lines: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Clean lines that do not reach the fact, with their position and reason.

    ``duplicate_row_id`` for every line after the first holding a row id,
    ``too_long`` or ``out_of_range`` for a first line that breaks a limit.
    Only lines that may share their row id are compared with the first of it;
    any other line is the first of its row id.
    """
    loc = [
        F.col(f"{POSITION}.source_file").alias("source_file"),
        F.col(f"{POSITION}.line_no").alias("line_no"),
    ]
    lines = lines.where(F.col("row_id").isNotNull())
    marked = mark_repeated(lines, ["row_id"], shared_hashes(lines, ["row_id"]) if shared is None else shared)
    firsts = marked.where("_repeated").groupBy("row_id").agg(F.min(POSITION).alias("_first"), F.count(F.lit(1)).alias("_n"))
    several = sent_if_few(firsts.where("_n > 1").drop("_n"), FEW // 2)  # a position takes twice the room of a hash
    suspects = marked.where(F.col("_repeated") | rejection_reason().isNotNull()).join(several, "row_id", "left")
    reason = F.when(F.col(POSITION) != F.col("_first"), F.lit("duplicate_row_id")).otherwise(rejection_reason())
    return suspects.select(*CLEAN_COLUMNS, *loc, reason.alias("reason")).where(F.col("reason").isNotNull())


@dataclass(frozen=True)
class StarBuild:
    """A star built from clean lines, with the clean lines it rejected."""

    star: Star
    rejected: DataFrame


def build_star(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> StarBuild:
    """All six tables from clean lines (with position); dimensions see every clean line."""
    regions = dim_region_build(lines, country)
    segments = dim_segment_build(lines)
    ship_modes = dim_ship_mode_build(lines)
    star = Star(
        dim_region=regions,
        dim_segment=segments,
        dim_ship_mode=ship_modes,
        dim_customer=dim_customer_build(lines, segments, regions),
        dim_product=dim_product_build(lines),
        fact_orders=fact_orders_build(lines, ship_modes),
    )
    return StarBuild(star=star, rejected=rejected_lines(lines))


# DuckDB twins of the star builds, over order_lines, as extensions of the clean-lines expression.

def _lookup_sql(text: str, id_column: str) -> str:
    return f"""
  SELECT row_number() OVER (ORDER BY first_position, {text})::BIGINT AS {id_column}, {text}
  FROM (SELECT {text}, min(position) AS first_position FROM clean_lines WHERE {text} IS NOT NULL GROUP BY {text})
"""


_LOOKUPS_SQL = f""",
regions AS ({_lookup_sql('region', 'region_id')}),
segments AS ({_lookup_sql('segment', 'segment_id')}),
ship_modes AS ({_lookup_sql('ship_mode', 'ship_mode_id')})
"""

DIM_REGION_BUILD_SQL = CLEAN_LINES_CTE + _LOOKUPS_SQL + f"""
SELECT region_id, region, '{DEFAULT_COUNTRY}' AS country FROM regions
"""

DIM_SEGMENT_BUILD_SQL = CLEAN_LINES_CTE + _LOOKUPS_SQL + """
SELECT segment_id, segment FROM segments
"""

DIM_SHIP_MODE_BUILD_SQL = CLEAN_LINES_CTE + _LOOKUPS_SQL + """
SELECT ship_mode_id, ship_mode FROM ship_modes
"""

DIM_CUSTOMER_BUILD_SQL = CLEAN_LINES_CTE + _LOOKUPS_SQL + """,
firsts AS (
  SELECT customer_id,
         min({'p': position, 'customer_name': customer_name, 'segment': segment, 'city': city,
              'state': state, 'postal_code': postal_code, 'region': region}) AS f
  FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, f.customer_name AS customer_name, s.segment_id, f.city AS city, f.state AS state,
       f.postal_code AS postal_code, r.region_id
FROM firsts
LEFT JOIN segments s ON s.segment = f.segment
LEFT JOIN regions r ON r.region = f.region
"""

DIM_PRODUCT_BUILD_SQL = CLEAN_LINES_CTE + """,
firsts AS (
  SELECT product_id,
         min({'p': position, 'product_name': product_name, 'category': category, 'sub_category': sub_category}) AS f
  FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, f.product_name AS product_name, f.category AS category, f.sub_category AS sub_category
FROM firsts
"""

_CANDIDATE_FIELDS = [c for c in CLEAN_COLUMNS if c != "row_id"]

FACT_CANDIDATES_CTE = CLEAN_LINES_CTE + _LOOKUPS_SQL + """,
firsts AS (
  SELECT row_id, count(*) AS lines_with_id, sum(copies) AS rows_with_id,
         min({'p': position, """ + ", ".join(f"'{c}': {c}" for c in _CANDIDATE_FIELDS) + """}) AS f
  FROM clean_lines GROUP BY row_id
),
candidates AS (
  SELECT row_id, lines_with_id, rows_with_id, f.p AS position, """ + ", ".join(f"f.{c} AS {c}" for c in _CANDIDATE_FIELDS) + f"""
  FROM firsts
),
checked AS (
  SELECT *,
         CASE WHEN coalesce(length(order_id) > {FACT_KEY_LIMIT}, false) OR coalesce(length(customer_id) > {FACT_KEY_LIMIT}, false)
                   OR coalesce(length(product_id) > {FACT_KEY_LIMIT}, false) THEN 'too_long'
              WHEN coalesce(abs({sql_cents('sales')}) >= {MONEY_LIMIT}, false)
                   OR coalesce(abs({sql_cents('profit')}) >= {MONEY_LIMIT}, false)
                   OR coalesce(abs({sql_cents('discount')}) >= {DISCOUNT_LIMIT}, false) THEN 'out_of_range'
         END AS reason
  FROM candidates
)
"""

FACT_ORDERS_BUILD_SQL = FACT_CANDIDATES_CTE + f"""
SELECT c.row_id, c.order_id, c.order_date, c.ship_date, sm.ship_mode_id, c.customer_id, c.product_id,
       {sql_cents('c.sales')}::DECIMAL(10,2) AS sales, c.quantity,
       {sql_cents('c.discount')}::DECIMAL(5,2) AS discount,
       {sql_cents('c.profit')}::DECIMAL(10,2) AS profit,
       TRY_CAST(c.profit_margin::VARCHAR AS DECIMAL(10,2)) AS profit_margin,
       c.shipping_days, c.order_year, c.order_month, c.order_month_name, c.order_quarter, c.order_day,
       c.discount_band, (CASE WHEN c.is_loss THEN 1 ELSE 0 END)::TINYINT AS is_loss
FROM checked c LEFT JOIN ship_modes sm ON sm.ship_mode = c.ship_mode
WHERE c.reason IS NULL
"""
