"""Key, column and load checks of the star and of the lines loaded into it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import cents, plain_number_text
from orderlens.functions.sqltext import sql_cents
from orderlens.operators.cleaning import CLEAN_LINES_CTE, COPIES, POSITION
from orderlens.operators.repeated import split_repeated
from orderlens.operators.star import FACT_CANDIDATES_CTE, amount_out_of_range, key_too_long
from orderlens.schemas import DISCOUNT_LIMIT, EXPORT_COLUMNS, MONEY_LIMIT, STAR_TABLES, TEXT_LIMITS
from orderlens.sources.tables import Star

LOAD_OUTCOMES = ["exact_repeat", "duplicate_row_id", "too_long", "out_of_range", "loaded"]


def primary_key_conflicts(lines: DataFrame) -> DataFrame:
    """Clean lines rejected because an earlier clean line holds their row id, with the kept line.

    Row ids held by one line are dropped before the join, and the join is on
    a unique key per row id, so a hot row id is split by adaptive skew handling.
    """
    lines = split_repeated(lines.select("row_id", POSITION), ["row_id"])[1]
    shared = (
        lines.groupBy("row_id")
        .agg(F.min(POSITION).alias("_kept"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("row_id", "_kept")
    )
    return (
        lines.select("row_id", POSITION)
        .join(shared, "row_id")
        .where(F.col(POSITION) != F.col("_kept"))
        .select(
            "row_id",
            F.col(f"{POSITION}.source_file").alias("source_file"),
            F.col(f"{POSITION}.line_no").alias("line_no"),
            F.col("_kept.source_file").alias("kept_source_file"),
            F.col("_kept.line_no").alias("kept_line_no"),
        )
    )


def _violation(column: str, reason: str, value: Column, broken: Column) -> Column:
    return F.when(
        broken,
        F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"), value.alias("value")),
    )


def column_constraint_violations(lines: DataFrame) -> DataFrame:
    """Clean-line values that break a text length or decimal range of the warehouse tables."""
    cells = [
        _violation(c, "too_long", F.col(c), F.coalesce(F.length(c) > TEXT_LIMITS[c], F.lit(False)))
        for c in EXPORT_COLUMNS
        if c in TEXT_LIMITS
    ]
    for c, limit in (("sales", MONEY_LIMIT), ("discount", DISCOUNT_LIMIT), ("profit", MONEY_LIMIT)):
        rounded = cents(F.col(c))
        broken = F.coalesce(F.abs(rounded) >= F.lit(limit), F.col(c).isNotNull() & rounded.isNull())
        cells.append(_violation(c, "out_of_range", plain_number_text(F.col(c)), broken))
    return lines.select(
        F.col(f"{POSITION}.source_file").alias("source_file"),
        F.col(f"{POSITION}.line_no").alias("line_no"),
        "row_id",
        F.inline(F.filter(F.array(*cells), lambda cell: cell.isNotNull())),
    )


def load_audit(lines: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Raw lines counted by load outcome; all five outcomes always present.

    Lines that may share their row id are grouped to find the first; any other
    line stands for itself.  ``shared`` are the shared hashes of the row ids,
    where they are known already.
    """
    checked = ["order_id", "customer_id", "product_id", "sales", "profit", "discount"]
    single, repeated = split_repeated(lines.select("row_id", POSITION, COPIES, *checked), ["row_id"], shared=shared)
    per_id = repeated.groupBy("row_id").agg(
        F.min(F.struct(POSITION, *checked)).alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(COPIES).alias("_rows"),
    )
    first = per_id.select("_lines", "_rows", *[f"_first.{c}" for c in checked])
    if single is not None:
        first = first.unionByName(single.select(F.lit(1).cast("long").alias("_lines"), F.col(COPIES).alias("_rows"), *checked))
    too_long = key_too_long()
    totals = first.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if(too_long).alias("too_long"),
        F.count_if(~too_long & amount_out_of_range()).alias("out_of_range"),
    )
    counts = {
        "exact_repeat": F.col("rows") - F.col("lines"),
        "duplicate_row_id": F.col("lines") - F.col("ids"),
        "too_long": F.col("too_long"),
        "out_of_range": F.col("out_of_range"),
        "loaded": F.col("ids") - F.col("too_long") - F.col("out_of_range"),
    }
    outcomes = F.array(
        *[F.struct(F.lit(name).alias("outcome"), counts[name].cast("long").alias("lines")) for name in LOAD_OUTCOMES]
    )
    return totals.select(F.inline(outcomes))


def enforce_primary_key(df: DataFrame, key: str, order_by: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first per ``key`` by ``order_by`` (kept) and all later ones (rejected).

    A null key is a key like any other.  ``order_by`` must be unique within a key.  The first of each key comes
    from a partially aggregated ``min``, and rows are matched back on the key
    and its first value, so a hot key is spread by the second join column.
    """
    firsts = df.groupBy(F.col(key).alias("_key")).agg(F.min(order_by).alias("_first"))
    matched = df.join(firsts, df[key].eqNullSafe(firsts["_key"])).drop("_key")
    kept = matched.where(F.col(order_by) == F.col("_first")).drop("_first")
    rejected = matched.where(F.col(order_by) != F.col("_first")).drop("_first")
    return kept, rejected


def enforce_foreign_key(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is null or has a parent (kept) and the orphans (rejected)."""
    missing = orphans(child, key, parent, parent_key)
    kept = child.join(missing.select(key).distinct(), key, "left_anti")
    return kept, missing


def check_columns(df: DataFrame, limits: dict[str, int], not_null: list[str] = (),
                  ranges: dict[str, int] | None = None, row_key: str = "row_id") -> DataFrame:
    """Values breaking a ``NOT NULL``, a text length or a decimal range, one row per row and column.

    ``limits`` maps text columns to their length in characters; ``ranges``
    maps numeric columns to the magnitude their cent-rounded value must stay
    below.
    """
    cells = [_violation(c, "null", F.lit(None).cast("string"), F.col(c).isNull()) for c in not_null]
    cells += [
        _violation(c, "too_long", F.col(c).cast("string"), F.coalesce(F.length(c) > n, F.lit(False)))
        for c, n in limits.items()
    ]
    for c, limit in (ranges or {}).items():
        rounded = cents(F.col(c).cast("double"))
        broken = F.coalesce(F.abs(rounded) >= F.lit(limit), F.col(c).isNotNull() & rounded.isNull())
        cells.append(_violation(c, "out_of_range", F.col(c).cast("string"), broken))
    return df.select(row_key, F.inline(F.filter(F.array(*cells), lambda cell: cell.isNotNull())))


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null ``key`` has no parent row.

    The distinct child keys are checked first (a small, partially aggregated
    set), and only the missing ones are joined back to the child rows, so the
    full child table is never shuffled against the parent.
    """
    parent_key = parent_key or key
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    missing = keys.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    return child.join(missing, key, "left_semi")


def foreign_key_orphans(star: Star) -> DataFrame:
    """Every non-null foreign key of the fact or customer table without a parent row."""
    fact, customers = star.fact_orders, star.dim_customer

    def rows(child: DataFrame, table: str, row_key: Column, key: str, parent: DataFrame) -> DataFrame:
        return orphans(child, key, parent).select(
            F.lit(table).alias("table_name"),
            row_key.alias("row_key"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("value"),
        )

    parts = [
        rows(fact, "fact_orders", F.col("row_id").cast("string"), "customer_id", customers),
        rows(fact, "fact_orders", F.col("row_id").cast("string"), "product_id", star.dim_product),
        rows(fact, "fact_orders", F.col("row_id").cast("string"), "ship_mode_id", star.dim_ship_mode),
        rows(customers, "dim_customer", F.col("customer_id"), "segment_id", star.dim_segment),
        rows(customers, "dim_customer", F.col("customer_id"), "region_id", star.dim_region),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each of the six star tables; always six rows."""
    tables = star.tables()
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB twins of the checks.

PRIMARY_KEY_CONFLICTS_SQL = CLEAN_LINES_CTE + """,
r AS (SELECT row_id, position, min(position) OVER (PARTITION BY row_id) AS kept FROM clean_lines)
SELECT row_id, position.source_file AS source_file, position.line_no AS line_no,
       kept.source_file AS kept_source_file, kept.line_no AS kept_line_no
FROM r WHERE position <> kept
"""

_TEXT_VIOLATIONS_SQL = [
    f"SELECT position.source_file AS source_file, position.line_no AS line_no, row_id, '{c}' AS column_name, "
    f"'too_long' AS reason, {c} AS value FROM clean_lines WHERE length({c}) > {TEXT_LIMITS[c]}"
    for c in EXPORT_COLUMNS
    if c in TEXT_LIMITS
]
_RANGE_VIOLATIONS_SQL = [
    f"SELECT position.source_file, position.line_no, row_id, '{c}', 'out_of_range', {c}::VARCHAR FROM clean_lines "
    f"WHERE {c} IS NOT NULL AND coalesce(abs({sql_cents(c)}) >= {limit}, true)"
    for c, limit in (("sales", MONEY_LIMIT), ("discount", DISCOUNT_LIMIT), ("profit", MONEY_LIMIT))
]

COLUMN_CONSTRAINT_VIOLATIONS_SQL = CLEAN_LINES_CTE + "\nUNION ALL\n".join(_TEXT_VIOLATIONS_SQL + _RANGE_VIOLATIONS_SQL)

LOAD_AUDIT_SQL = FACT_CANDIDATES_CTE + """,
t AS (
  SELECT coalesce(sum(rows_with_id), 0) AS r, coalesce(sum(lines_with_id), 0) AS l, count(*) AS ids,
         count(*) FILTER (WHERE reason = 'too_long') AS tl, count(*) FILTER (WHERE reason = 'out_of_range') AS oor
  FROM checked
)
SELECT 'exact_repeat' AS outcome, (r - l)::BIGINT AS lines FROM t
UNION ALL SELECT 'duplicate_row_id', (l - ids)::BIGINT FROM t
UNION ALL SELECT 'too_long', tl::BIGINT FROM t
UNION ALL SELECT 'out_of_range', oor::BIGINT FROM t
UNION ALL SELECT 'loaded', (ids - tl - oor)::BIGINT FROM t
"""


def _orphan_sql(table: str, row_key: str, key: str, parent: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {row_key}::VARCHAR AS row_key, '{key}' AS column_name, {key}::VARCHAR AS value "
        f"FROM {table} t WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = t.{key})"
    )


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join([
    _orphan_sql("fact_orders", "row_id", "customer_id", "dim_customer"),
    _orphan_sql("fact_orders", "row_id", "product_id", "dim_product"),
    _orphan_sql("fact_orders", "row_id", "ship_mode_id", "dim_ship_mode"),
    _orphan_sql("dim_customer", "customer_id", "segment_id", "dim_segment"),
    _orphan_sql("dim_customer", "customer_id", "region_id", "dim_region"),
])

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}" for name in STAR_TABLES
)
