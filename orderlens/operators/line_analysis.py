"""Analyses of clean lines: where the line view and the star view of the data differ.

Per-entity questions are answered with two-level aggregates (first per entity
and value, then per entity), so a bulk customer or a popular product is
reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import cents, exact_amount
from orderlens.functions.sqltext import sql_amount, sql_cents, sql_exact_ratio
from orderlens.operators.cleaning import CLEAN_LINES_CTE, POSITION
from orderlens.session import checkpoint_dir

ATTRIBUTES = ["customer_name", "segment", "city", "state", "postal_code", "region"]


def customer_region_spread(lines: DataFrame) -> DataFrame:
    """Customers whose clean lines ship to two or more regions, with their first line's region."""
    per_region = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "region")
        .agg(F.min(POSITION).alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    per_customer = per_region.groupBy("customer_id").agg(
        F.count("region").alias("regions"),
        F.min(F.struct("_first", "region", "_n")).alias("_head"),
        F.sum("_n").alias("lines"),
    )
    return per_customer.where(F.col("regions") >= 2).select(
        "customer_id",
        "regions",
        F.col("_head.region").alias("first_region"),
        "lines",
        F.when(F.col("_head.region").isNotNull(), F.col("lines") - F.col("_head._n"))
        .otherwise(F.lit(0).cast("long"))
        .alias("lines_outside_first"),
    )


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids written with more than one name, category or sub-category."""
    variants = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_name", "category", "sub_category")
        .agg(F.min(POSITION).alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    per_product = variants.groupBy("product_id").agg(
        F.count_distinct("product_name").alias("names"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("sub_category").alias("sub_categories"),
        F.min(F.struct("_first", "product_name")).alias("_head"),
        F.sum("_n").alias("lines"),
    )
    return per_product.where(
        (F.col("names") > 1) | (F.col("categories") > 1) | (F.col("sub_categories") > 1)
    ).select(
        "product_id", "names", "categories", "sub_categories",
        F.col("_head.product_name").alias("first_name"), "lines",
    )


def new_dimension_members(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customers and products of the lines missing from the loaded dimensions, with first position."""

    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        members = (
            lines.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(POSITION).alias("_first"), F.count(F.lit(1)).alias("lines"))
        )
        absent = members.join(dim.select(key), key, "left_anti")
        return absent.select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("member_id"),
            F.col("_first.source_file").alias("first_source_file"),
            F.col("_first.line_no").alias("first_line_no"),
            "lines",
        )

    return missing("customer", "customer_id", customers).unionByName(missing("product", "product_id", products))


def cent_rounding_reconciliation(lines: DataFrame) -> DataFrame:
    """Totals of unrounded amounts against totals of amounts first rounded to cents."""
    sums = lines.agg(
        *[
            agg
            for m in ("sales", "profit")
            for agg in (
                F.sum(exact_amount(F.col(m))).alias(f"{m}_raw"),
                F.sum(cents(F.col(m))).alias(f"{m}_cents"),
                F.count(m).alias(f"{m}_n"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}_raw").cast("decimal(30,4)").alias("unrounded_total"),
                F.col(f"{m}_cents").cast("decimal(30,2)").alias("cent_total"),
                (F.col(f"{m}_cents") - F.col(f"{m}_raw")).cast("decimal(30,4)").alias("difference"),
                F.col(f"{m}_n").alias("lines"),
            )
            for m in ("sales", "profit")
        ]
    )
    return sums.select(F.inline(rows))


def state_performance(lines: DataFrame) -> DataFrame:
    """Revenue, profit, lines and customers per ship-to (region, state) as written on the lines."""
    return lines.groupBy("region", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum(exact_amount(F.col("sales"))), 2).cast("decimal(20,2)").alias("revenue"),
        F.round(F.sum(exact_amount(F.col("profit"))), 2).cast("decimal(20,2)").alias("profit"),
        F.count_distinct("customer_id").alias("customers"),
    )


def customer_attribute_history(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Versioned history of each customer's name, segment and place, with validity dates.

    A version is a maximal run of consecutive lines (by order date, then
    position) with equal attributes, nulls equal.  The lines are
    range-partitioned on (customer, order date, position), so every slice
    holds a contiguous stretch of the order and a bulk customer is spread over
    many slices.  Lines are sorted once, in windows inside (slice, customer),
    and only the first line of each run goes on from there.  The first run of
    a customer in a slice is compared with the customer's last run in the
    nearest earlier slice, taken from a table with one row per slice and
    customer, and may continue it.  Version numbers add each slice's run starts
    to the starts of the customer's earlier slices (again one row per slice and
    customer), and a version ends where the next one starts (an equi-join on
    the next number).
    """
    attrs = F.struct(*ATTRIBUTES)
    base = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", POSITION, attrs.alias("_a")
    )
    checkpoint_dir(lines.sparkSession)
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = base.repartitionByRange(n, "customer_id", "order_date", POSITION).withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", "customer_id").orderBy("order_date", POSITION)
    local = sliced.select(
        "_slice", "customer_id", "order_date", "_a",
        F.lag("_a").over(in_slice).alias("_prev"),
        F.row_number().over(in_slice).alias("_k"),
        F.count(F.lit(1)).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    # The slices' borders come from a sample: a checkpoint makes all uses see the same ones.
    heads = local.where((F.col("_k") == 1) | ~F.col("_a").eqNullSafe(F.col("_prev"))).drop("_prev").checkpoint()
    # One row per (slice, customer): the attributes of the customer's last run in that slice.
    tails = heads.groupBy("_slice", "customer_id").agg(F.max(F.struct("_k", "_a")).alias("_last"))
    by_slice = Window.partitionBy("customer_id").orderBy("_slice")
    carried = tails.select("_slice", "customer_id", F.lag("_last._a").over(by_slice).alias("_carried"))
    continues = (F.col("_k") == 1) & F.col("_carried").isNotNull() & F.col("_a").eqNullSafe(F.col("_carried"))
    starts = heads.join(carried, ["_slice", "customer_id"], "left").withColumn("_start", F.when(continues, 0).otherwise(1)).drop("_carried")
    per_slice = starts.groupBy("_slice", "customer_id").agg(F.sum("_start").alias("_starts"))
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice", "customer_id", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset")
    )
    in_order = Window.partitionBy("_slice", "customer_id").orderBy("_k")
    versioned = starts.join(offsets, ["_slice", "customer_id"]).select(
        "customer_id", "_slice", "_k", "order_date", "_a",
        (F.coalesce(F.lead("_k").over(in_order), F.col("_n") + 1) - F.col("_k")).alias("_lines"),
        (F.col("_offset") + F.sum("_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("int")
        .alias("version"),
    )
    runs = versioned.groupBy("customer_id", "version").agg(
        F.min(F.struct("_slice", "_k", "order_date", "_a")).alias("_head"),
        F.sum("_lines").alias("lines"),
    )
    runs = runs.select(
        "customer_id", "version",
        *[F.col(f"_head._a.{a}").alias(a) for a in ATTRIBUTES],
        F.col("_head.order_date").alias("valid_from"),
        "lines",
    )
    following = runs.select(
        "customer_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return runs.join(following, ["customer_id", "version"], "left").select(
        "customer_id", "version", *ATTRIBUTES, "valid_from", "valid_to", "lines"
    )


# DuckDB twins, written with per-customer windows (fine for a single-machine check).

CUSTOMER_REGION_SPREAD_SQL = CLEAN_LINES_CTE + """,
x AS (
  SELECT customer_id, region,
         first_value(region) OVER (PARTITION BY customer_id ORDER BY position) AS fr
  FROM clean_lines WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(DISTINCT region)::BIGINT AS regions, any_value(fr) AS first_region,
       count(*)::BIGINT AS lines,
       (CASE WHEN any_value(fr) IS NOT NULL THEN count(*) FILTER (WHERE region IS DISTINCT FROM fr) ELSE 0 END)::BIGINT
         AS lines_outside_first
FROM x GROUP BY customer_id HAVING count(DISTINCT region) >= 2
"""

PRODUCT_NAME_CONFLICTS_SQL = CLEAN_LINES_CTE + """,
x AS (
  SELECT product_id, count(DISTINCT product_name) AS names, count(DISTINCT category) AS categories,
         count(DISTINCT sub_category) AS sub_categories, min({'p': position, 'n': product_name}) AS head,
         count(*) AS lines
  FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, names::BIGINT AS names, categories::BIGINT AS categories, sub_categories::BIGINT AS sub_categories,
       head.n AS first_name, lines::BIGINT AS lines
FROM x WHERE names > 1 OR categories > 1 OR sub_categories > 1
"""

NEW_DIMENSION_MEMBERS_SQL = CLEAN_LINES_CTE + """,
c AS (SELECT customer_id AS id, min(position) AS p, count(*) AS n FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY 1),
p AS (SELECT product_id AS id, min(position) AS p, count(*) AS n FROM clean_lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT 'customer' AS kind, id AS member_id, p.source_file AS first_source_file, p.line_no AS first_line_no,
       n::BIGINT AS lines
FROM c WHERE id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL
SELECT 'product', id, p.source_file, p.line_no, n::BIGINT FROM p WHERE id NOT IN (SELECT product_id FROM dim_product)
"""

CENT_ROUNDING_RECONCILIATION_SQL = CLEAN_LINES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, sum({sql_amount(m)})::DECIMAL(30,4) AS unrounded_total, "
    f"sum({sql_cents(m)})::DECIMAL(30,2) AS cent_total, "
    f"(sum({sql_cents(m)}) - sum({sql_amount(m)}))::DECIMAL(30,4) AS difference, count({m})::BIGINT AS lines "
    f"FROM clean_lines"
    for m in ("sales", "profit")
)

STATE_PERFORMANCE_SQL = CLEAN_LINES_CTE + f"""
SELECT region, state, count(*)::BIGINT AS lines,
       {sql_exact_ratio(f"sum({sql_amount('sales')})", '1', 2, scale=4)} AS revenue,
       {sql_exact_ratio(f"sum({sql_amount('profit')})", '1', 2, scale=4)} AS profit,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM clean_lines GROUP BY region, state
"""

CUSTOMER_ATTRIBUTE_HISTORY_SQL = CLEAN_LINES_CTE + """,
x AS (
  SELECT customer_id, order_date, position,
         {'customer_name': customer_name, 'segment': segment, 'city': city, 'state': state,
          'postal_code': postal_code, 'region': region} AS a
  FROM clean_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
y AS (
  SELECT *, lag(a) OVER (PARTITION BY customer_id ORDER BY order_date, position) AS prev,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, position) AS k
  FROM x
),
z AS (
  SELECT *, sum(CASE WHEN k = 1 OR a IS DISTINCT FROM prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY order_date, position ROWS UNBOUNDED PRECEDING) AS version
  FROM y
),
v AS (
  SELECT customer_id, version, min({'d': order_date, 'p': position, 'a': a}) AS head, count(*) AS lines
  FROM z GROUP BY customer_id, version
)
SELECT customer_id, version::INT AS version, head.a.customer_name AS customer_name, head.a.segment AS segment,
       head.a.city AS city, head.a.state AS state, head.a.postal_code AS postal_code, head.a.region AS region,
       head.d AS valid_from, lead(head.d) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lines::BIGINT AS lines
FROM v
"""
