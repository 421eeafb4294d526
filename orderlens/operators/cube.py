"""The dashboard's figures for every combination of its filters, with exact distinct counts that add up.

Distinct customers of two cells cannot be added, but sets of customers can be
united.  Customers and products are numbered without gaps, so the set of a cell
is a bitmap.  Fact lines only go into the finest cells; all coarser cells come
from uniting theirs.  Finest cells are numbered, so that a line with its key is
two short values instead of six labels wherever lines are sorted or grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordering import running_total
from orderlens.operators.reports import labelled_fact_lines
from orderlens.session import checkpoint_dir
from orderlens.sources.tables import Star

DIMENSIONS = ["order_year", "region", "segment", "category", "ship_mode", "discount_band"]
#: The number column that each set of keys is built from, and the figure that it gives.
SETS = {"customer_id": "unique_customers", "product_id": "unique_products"}
#: Finest cells up to which their numbers are sent to every executor (some 300 bytes each there).
FEW_CELLS = 200_000


def _numbered(lines: DataFrame, key: str) -> DataFrame:
    """Each non-null key with a number from 1 on, without gaps."""
    keys = lines.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_one", F.lit(1))
    return running_total(keys, [F.asc(key)], "_one").select(key, F.col("rank").alias(f"{key}_number"))


def _sets(lines: DataFrame, cells: DataFrame, key: str) -> DataFrame:
    """The keys of every cell of the cube as bitmaps of 32,768 keys each; ``cells`` numbers the finest ones."""
    number = F.col(f"{key}_number")
    members = lines.select(*DIMENSIONS, key).where(F.col(key).isNotNull()).join(cells, DIMENSIONS).select("cell", key).distinct().join(_numbered(lines, key), key)
    found = members.groupBy("cell", F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("keys"))
    found = found.join(cells, "cell")
    # Half of the dimensions at a time, so a bitmap is copied 16 times and not 64.
    for half in (DIMENSIONS[:3], DIMENSIONS[3:]):
        others = ["bucket", *[d for d in DIMENSIONS if d not in half]]
        subsets = [[*others, *[d for i, d in enumerate(half) if mask >> i & 1]] for mask in range(8)]
        found = found.groupingSets(subsets, *others, *half).agg(F.bitmap_or_agg("keys").alias("keys")).checkpoint()
    return found.groupBy(*DIMENSIONS).agg(F.sum(F.bitmap_count("keys")).alias(SETS[key]))


def dashboard_cube(star: Star) -> DataFrame:
    """Lines, revenue, profit, losses, customers and products for all 64 subsets of the six filters.

    ``grouped_by`` names the filters of a row.  Filters outside it are null, and so
    is a filter whose value is missing on the lines; ``grouped_by`` tells them apart.
    The grand total has a row even without any line.
    """
    checkpoint_dir(star.fact_orders.sparkSession)
    # A struct holds each value, so a missing value (a struct with null) differs from no filter (null).
    wrapped = [F.struct(F.col(d).alias("value")).alias(d) for d in DIMENSIONS]
    lines = labelled_fact_lines(star).select(*wrapped, "customer_id", "product_id", "sales", "profit", "is_loss")
    figures = {
        "lines": F.count(F.lit(1)), "total_revenue": F.sum("sales"), "total_profit": F.sum("profit"),
        "loss_lines": F.coalesce(F.sum(F.col("is_loss").cast("long")), F.lit(0)),
    }
    finest = lines.groupBy(*DIMENSIONS).agg(*[v.alias(k) for k, v in figures.items()]).withColumn("cell", F.monotonically_increasing_id()).checkpoint()
    cells = finest.select("cell", *DIMENSIONS)
    cells = F.broadcast(cells) if cells.count() <= FEW_CELLS else cells
    totals = finest.cube(*DIMENSIONS).agg(*[F.sum(k).alias(k) for k in figures])
    nothing = lines.where("false").agg(*[F.first(d).alias(d) for d in DIMENSIONS], F.lit(0).cast("long").alias("lines"), F.lit(0).cast("long").alias("loss_lines"))
    parts = totals.unionByName(nothing, allowMissingColumns=True)
    for key in SETS:
        parts = parts.unionByName(_sets(lines, cells, key), allowMissingColumns=True)
    names = F.concat_ws(",", *[F.when(F.col(d).isNotNull(), F.lit(d)) for d in DIMENSIONS])
    money = lambda c: F.sum(c).cast("decimal(20,2)").alias(c)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c)
    rows = parts.groupBy(*DIMENSIONS).agg(count("lines"), money("total_revenue"), money("total_profit"), count("loss_lines"), *[count(c) for c in SETS.values()])
    return rows.select(names.alias("grouped_by"), *[F.col(d)["value"].alias(d) for d in DIMENSIONS], "lines", "total_revenue", "total_profit", "loss_lines", *SETS.values())


# DuckDB twin: a cube over the labelled lines with plain distinct counts.
DASHBOARD_CUBE_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)}) AS grouped_by,
       {", ".join(DIMENSIONS)},
       count(*) AS lines, sum(sales)::DECIMAL(20,2) AS total_revenue, sum(profit)::DECIMAL(20,2) AS total_profit,
       coalesce(sum(is_loss), 0)::BIGINT AS loss_lines,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM (
  SELECT f.*, r.region, s.segment, p.category, m.ship_mode
  FROM fact_orders f
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_region r ON c.region_id = r.region_id
  LEFT JOIN dim_segment s ON c.segment_id = s.segment_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_ship_mode m ON f.ship_mode_id = m.ship_mode_id
)
GROUP BY CUBE ({", ".join(DIMENSIONS)})
"""
