"""From raw export lines to typed, de-duplicated clean lines.

A line is the twenty export columns; the landing columns only locate it.  An
exact repeat (equal in all twenty columns, nulls equal) is the same line, and
its position is the earliest ``(ingested_at, source_file, line_no)`` among its
copies.  Position defines "first" for every later step, because a DataFrame has
no file order of its own.

De-duplication is a ``groupBy`` on the twenty columns with ``min`` of the
position, for the lines that may have copies: a hash of each line tells which
these are, so all others stay where they are read.  The partial aggregate
collapses copies before the shuffle, so even a line repeated millions of times
costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_date
from orderlens.functions.features import add_features
from orderlens.operators.repeated import split_repeated
from orderlens.schemas import CLEAN_COLUMNS, EXPORT_COLUMNS

POSITION = "position"
COPIES = "copies"


def line_position() -> Column:
    """Sortable position of a landed line: ``(ingested_at, source_file, line_no)``."""
    return F.struct("ingested_at", "source_file", "line_no")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct export line with its earliest position and its number of copies."""
    # Grouping makes -0.0 and 0.0 one value; adding zero does so for lines that are not grouped.
    lines = raw.withColumns({c: F.col(c) + F.lit(0.0) for c in ("sales", "discount", "profit")})
    single, repeated = split_repeated(lines, EXPORT_COLUMNS)
    grouped = repeated.groupBy(*EXPORT_COLUMNS).agg(
        F.min(line_position()).alias(POSITION),
        F.count(F.lit(1)).alias(COPIES),
    )
    if single is None:
        return grouped
    return single.select(*EXPORT_COLUMNS, line_position().alias(POSITION), F.lit(1).cast("long").alias(COPIES)).unionByName(grouped)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Clean lines with the nine derived columns, plus ``position`` and ``copies``.

    Text stays exactly as read.  Dates are parsed from ``M/d/yyyy`` or
    ``yyyy-MM-dd`` text; anything else becomes ``null`` (see
    :func:`orderlens.operators.profiling.date_parse_quarantine` for the lines
    that lose a date this way).
    """
    lines = distinct_lines(raw)
    typed = lines.select(
        *[
            parse_date(F.col(c)).alias(c) if c in ("order_date", "ship_date") else F.col(c)
            for c in EXPORT_COLUMNS
        ],
        POSITION,
        COPIES,
    )
    featured = add_features(typed)
    return featured.select(*CLEAN_COLUMNS, POSITION, COPIES)


def line_copies(raw: DataFrame) -> DataFrame:
    """Every raw row cleaned on its own (no de-duplication), with its own ``position``.

    Copies of a line carry the same values, and a clean line's position is
    the earliest of its copies', so "the first line by position" for any key
    is the same over these rows as over de-duplicated clean lines.  Jobs that
    only pick first lines (lookups, dimensions, the fact) use this and skip
    the shuffle on all twenty columns; jobs that count lines must use
    :func:`clean_lines`.
    """
    typed = raw.select(
        *[
            parse_date(F.col(c)).alias(c) if c in ("order_date", "ship_date") else F.col(c)
            for c in EXPORT_COLUMNS
        ],
        line_position().alias(POSITION),
    )
    return add_features(typed).select(*CLEAN_COLUMNS, POSITION)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated clean lines: the twenty export columns and nine derived ones."""
    return clean_lines(raw).select(*CLEAN_COLUMNS)


def _sql_date(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({column}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END"
    )


_EXPORT_LIST = ", ".join(EXPORT_COLUMNS)

# DuckDB twin of clean_lines, as a common table expression named clean_lines
# (with position and copies) for the SQL twins of jobs over clean lines.
CLEAN_LINES_CTE = f"""
WITH grouped AS (
  SELECT {_EXPORT_LIST},
         min({{'ingested_at': ingested_at, 'source_file': source_file, 'line_no': line_no}}) AS position,
         count(*) AS copies
  FROM order_lines
  GROUP BY {_EXPORT_LIST}
),
typed AS (
  SELECT * REPLACE ({_sql_date('order_date')} AS order_date, {_sql_date('ship_date')} AS ship_date)
  FROM grouped
),
clean_lines AS (
  SELECT {_EXPORT_LIST},
         year(order_date)::INT AS order_year,
         month(order_date)::INT AS order_month,
         strftime(order_date, '%b') AS order_month_name,
         'Q' || quarter(order_date)::VARCHAR AS order_quarter,
         dayname(order_date) AS order_day,
         date_diff('day', order_date, ship_date)::INT AS shipping_days,
         CASE WHEN sales <> 0 THEN round_even(profit / sales * 100 * 100, 0) / 100 END AS profit_margin,
         coalesce(profit < 0, false) AS is_loss,
         CASE WHEN discount > -0.01 AND discount <= 0 THEN 'No Discount'
              WHEN discount > 0 AND discount <= 0.1 THEN '1-10%'
              WHEN discount > 0.1 AND discount <= 0.2 THEN '11-20%'
              WHEN discount > 0.2 AND discount <= 0.3 THEN '21-30%'
              WHEN discount > 0.3 AND discount <= 0.5 THEN '31-50%'
              WHEN discount > 0.5 AND discount <= 1 THEN '51%+' END AS discount_band,
         position, copies
  FROM typed
)
"""

CLEAN_ORDER_LINES_SQL = CLEAN_LINES_CTE + f"""
SELECT {", ".join(CLEAN_COLUMNS)} FROM clean_lines
"""
