"""Parquet tables: the landed export lines, the file list and the star schema.

A folder of landed tables holds one Parquet dataset per table, named
``<table>.parquet``; a star written by :mod:`orderlens.plans.refresh` holds one
dataset per table named ``<table>``.  Both are read with declared schemas, so
columns bind by name and types never depend on inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import EXPORT_FILES_SCHEMA, RAW_SCHEMA, STAR_SCHEMAS, STAR_TABLES


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` of a folder, stored as ``<name>.parquet`` or, failing that, ``<name>``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    base = folder.rstrip("/")
    try:
        df = reader.parquet(f"{base}/{name}.parquet")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        df = reader.parquet(f"{base}/{name}")
    # Partition columns of a partitioned dataset come last; keep the declared order.
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines with their landing columns, bound by name to the declared schema."""
    return read_table(spark, folder, "order_lines", RAW_SCHEMA)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files", EXPORT_FILES_SCHEMA)


@dataclass(frozen=True)
class Star:
    """The six tables of the star schema."""

    dim_region: DataFrame
    dim_segment: DataFrame
    dim_ship_mode: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def register_views(self, prefix: str = "") -> None:
        """Register the six tables as temporary views under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def write_star(star: Star, folder: str, fact_partition: str | None = "order_year") -> None:
    """Replace the six tables under ``folder`` (one dataset per table; the fact partitioned by year).

    There is no transaction across tables: a failed write is recovered by
    writing again.  Never point ``folder`` at the star being read.
    """
    for name, df in star.tables().items():
        writer = df.write.mode("overwrite")
        if name == "fact_orders" and fact_partition:
            writer = writer.partitionBy(fact_partition)
        writer.parquet(f"{folder.rstrip('/')}/{name}")


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the six star tables of a folder with their declared schemas."""
    return Star(**{name: read_table(spark, folder, name, STAR_SCHEMAS[name]) for name in STAR_TABLES})
