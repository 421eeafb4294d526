"""The star schema in an external relational database, over JDBC.

Credentials and URL come from the caller.  Dimensions are written before the
fact so foreign keys can be declared in the database; the fact is read back
in parallel slices of ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import STAR_SCHEMAS, STAR_TABLES
from orderlens.sources.tables import Star

# Column types of the warehouse tables, for the tables Spark creates.
COLUMN_TYPES = {
    "dim_region": "region VARCHAR(50), country VARCHAR(50)",
    "dim_segment": "segment VARCHAR(50)",
    "dim_ship_mode": "ship_mode VARCHAR(50)",
    "dim_customer": "customer_id VARCHAR(20), customer_name VARCHAR(100), city VARCHAR(100), "
    "state VARCHAR(100), postal_code VARCHAR(20)",
    "dim_product": "product_id VARCHAR(20), product_name VARCHAR(255), category VARCHAR(50), sub_category VARCHAR(50)",
    "fact_orders": "order_id VARCHAR(20), customer_id VARCHAR(20), product_id VARCHAR(20), "
    "order_month_name VARCHAR(10), order_quarter VARCHAR(5), order_day VARCHAR(15), discount_band VARCHAR(20)",
}


def write_star_jdbc(star: Star, url: str, properties: dict[str, str], mode: str = "overwrite",
                    batch_size: int = 10000, max_connections: int = 16) -> None:
    """Load the six tables, dimensions before the fact, each in parallel batched inserts.

    ``overwrite`` truncates existing tables (keeping their keys and indexes)
    instead of dropping them.  A failed load is recovered by running it again.
    """
    for name in STAR_TABLES:
        df = star.tables()[name]
        (
            df.coalesce(max_connections)
            .write.mode(mode)
            .option("batchsize", batch_size)
            .option("truncate", True)
            .option("createTableColumnTypes", COLUMN_TYPES[name])
            .jdbc(url, name, properties=properties)
        )


def read_star_jdbc(spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 16) -> Star:
    """Read the six tables; the fact in ``partitions`` parallel ranges of ``row_id``."""
    tables = {}
    for name in STAR_TABLES:
        if name == "fact_orders":
            bounds = spark.read.jdbc(
                url, "(SELECT MIN(row_id) AS lo, MAX(row_id) AS hi FROM fact_orders) b", properties=properties
            ).first()
            lo, hi = (bounds[0] or 0), (bounds[1] or 0)
            df = spark.read.jdbc(url, name, column="row_id", lowerBound=lo, upperBound=hi + 1,
                                 numPartitions=partitions, properties=properties)
        else:
            df = spark.read.jdbc(url, name, properties=properties)
        schema = STAR_SCHEMAS[name]
        tables[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Star(**tables)
