"""Products bought together: pair counts and co-purchase families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def _order_products(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def product_pair_copurchase(fact: DataFrame, min_orders: int = 3, chunk: int = 256) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders.

    A product in fewer than ``min_orders`` orders cannot be in such a pair, so
    those products (and orders left with one product) are dropped first.
    Each order's products are then split by hash into chunks of about
    ``chunk`` products (one chunk for an ordinary order), and pairs are
    formed by joining on (order, chunk i, chunk j) with i <= j: a very large
    order is spread over many join keys, each yielding at most ``chunk``
    squared pairs, instead of landing in one task.  Every pair of an order is
    still counted exactly once.
    """
    incidence = _order_products(fact)
    frequent = incidence.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")).where(
        F.col("_orders") >= min_orders
    )
    kept = incidence.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    chunked = kept.join(sizes, "order_id").select(
        "order_id", "product_id",
        F.ceil(F.col("_k") / F.lit(chunk)).cast("int").alias("_m"),
    ).withColumn("_c", F.pmod(F.xxhash64("product_id"), F.col("_m")).cast("int"))
    left = chunked.select(
        "order_id", F.col("product_id").alias("_a"), F.col("_c").alias("_i"),
        F.explode(F.sequence(F.col("_c"), F.col("_m") - 1)).alias("_j"),
    )
    right = chunked.select(
        "order_id", F.col("product_id").alias("_b"), F.col("_c").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_i"),
    )
    pairs = left.join(right, ["order_id", "_i", "_j"]).where(
        (F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b"))
    )
    return (
        pairs.select(F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is connected to, for every node with a link to another.

    Each round points every node, and its larger neighbours, at the smallest
    node next to it.  That roughly squares the distance covered, so a chain
    of a thousand links takes about a dozen rounds.  Rounds go on until the
    links no longer change.  They are checkpointed, which keeps the plan short.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select("b", "least")
        edges = smaller.union(least).toDF("a", "b").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def product_copurchase_components(fact: DataFrame) -> DataFrame:
    """Connected families of products linked through shared orders.

    Linking each product of an order to the order's smallest product connects
    the same products as linking all pairs would.
    """
    incidence = _order_products(fact)
    products = incidence.select("product_id").distinct()
    first = incidence.groupBy("order_id").agg(F.min("product_id").alias("first_id"))
    families = connected_components(incidence.join(first, "order_id"), "product_id", "first_id")
    labels = products.join(families, F.col("product_id") == F.col("node"), "left").select(
        "product_id", F.coalesce("component", "product_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")


# DuckDB twin of the pair count: a plain self-join of the distinct (order, product) rows.

PRODUCT_PAIR_COPURCHASE_SQL = """
WITH op AS (
  SELECT DISTINCT order_id, product_id FROM fact_orders WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 3
"""
