"""Full-refresh jobs that write datasets, and the single raw-to-reports run.

Every output is a Parquet dataset overwritten as a whole, under a root folder
the caller names.  Each stage reads only what the previous stage wrote (the
clean lines, then the star), never the dataset it is writing, so a run that
stops part-way is recovered by running it again, and two runs on the same
input leave identical outputs.  Writing each stage is also what cuts the
lineage between stages: a lost executor costs at most the current stage.

Layout under the root::

    clean_lines/        clean lines with their first position and copy count
    quarantine/         raw lines whose date text is not a date
    profile/            row and column counts, nulls per column, exact repeats
    star/<table>/       the six star tables (fact partitioned by order_year)
    star_rejected/      clean lines kept out of the fact, with a reason
    load_audit/         raw lines counted by load outcome
    reports/<Name>/     the eight report datasets, in report row order
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, integrity, profiling, reports
from orderlens.operators.merge import merge_star, renumbered
from orderlens.operators.repeated import shared_hashes, shared_keys
from orderlens.operators.star import (
    dim_customer_build,
    dim_product_build,
    dim_region_build,
    dim_segment_build,
    dim_ship_mode_build,
    fact_orders_build,
    first_labels,
    rejected_lines,
)
from orderlens.schemas import CLEAN_COLUMNS, STAR_SCHEMAS, STAR_TABLES
from orderlens.sources.tables import Star, read_star

FACT_PARTITION = "order_year"


def output_root(spark: SparkSession, folder: str, job: str) -> str:
    """Where a job over ``folder`` writes by default: under the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    place = folder if "://" in folder else os.path.abspath(folder)
    tag = hashlib.sha1(place.encode()).hexdigest()[:10]
    return f"{warehouse}/orderlens/{os.path.basename(folder.rstrip('/'))}-{tag}/{job}"


def write_dataset(df: DataFrame, path: str, partition_by: str | None = None, single_file: bool = False,
                  fmt: str = "parquet") -> DataFrame:
    """Overwrite a dataset and return it as written.

    Counting the result reads the written files again (for Parquet, without
    any column values), so only those who need the number do.  ``single_file``
    keeps a small ordered result in row order.
    """
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode("overwrite").format(fmt)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
        reader = reader.option("header", True).option("escape", '"')
    if fmt == "parquet":
        reader = reader.schema(df.schema)  # a partitioned dataset without rows has no file that tells it
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return reader.load(path)


def _manifest(spark: SparkSession, name_column: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{name_column} string, row_count bigint")


def run_clean(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write the clean lines, profile them and quarantine bad dates; returns the clean lines as written.

    The raw table is read in full once, to build the clean lines.  The
    profile (row and column counts, nulls per column, exact repeats) comes
    from the written clean lines weighted by their copy counts, which is
    exact because copies are equal in every column.  Only the quarantine needs
    the raw date text: a clean line has no date where the raw one had none or
    where its text is quarantined.
    """
    lines = write_dataset(cleaning.clean_lines(raw), f"{root}/clean_lines")
    quarantine = write_dataset(profiling.date_parse_quarantine(raw), f"{root}/quarantine")
    write_dataset(profiling.raw_table_shape(lines, copies=cleaning.COPIES), f"{root}/profile/raw_table_shape",
                  single_file=True)
    write_dataset(profiling.repeats_of_lines(lines), f"{root}/profile/duplicate_line_count", single_file=True)
    unread = F.broadcast(quarantine.groupBy("column_name").agg(F.count(F.lit(1)).alias("unread")))  # two date columns at most
    nulls = profiling.null_counts(lines, copies=cleaning.COPIES).join(unread, "column_name", "left")
    nulls = nulls.withColumn("null_count", F.col("null_count") - F.coalesce("unread", F.lit(0)))
    write_dataset(profiling.nonzero_in_order(nulls), f"{root}/profile/null_profile", single_file=True)
    return lines


def read_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines written by :func:`run_clean`, without their lineage columns."""
    return spark.read.parquet(f"{root}/clean_lines").select(*CLEAN_COLUMNS)


def build_star_schema(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Full refresh of the six star tables from clean lines (with position).

    The three lookups are written first and read back, so customers and the
    fact resolve labels against exactly the ids that were stored.  What several
    tables need of the lines is computed once: the first positions of their
    labels, and which row ids may be on several lines.  Returns one row per
    table with the rows written.
    """
    star_root = f"{root}/star"
    stored = {}
    labels = first_labels(lines)
    stored["dim_region"] = write_dataset(dim_region_build(labels), f"{star_root}/dim_region", single_file=True)
    stored["dim_segment"] = write_dataset(dim_segment_build(labels), f"{star_root}/dim_segment", single_file=True)
    stored["dim_ship_mode"] = write_dataset(dim_ship_mode_build(labels), f"{star_root}/dim_ship_mode", single_file=True)
    stored["dim_customer"] = write_dataset(
        dim_customer_build(lines, stored["dim_segment"], stored["dim_region"]), f"{star_root}/dim_customer"
    )
    stored["dim_product"] = write_dataset(dim_product_build(lines), f"{star_root}/dim_product")
    shared = shared_hashes(lines, ["row_id"])
    stored["fact_orders"] = write_dataset(
        fact_orders_build(lines, stored["dim_ship_mode"], shared), f"{star_root}/fact_orders", FACT_PARTITION
    )
    write_dataset(rejected_lines(lines, shared), f"{root}/star_rejected")
    write_dataset(integrity.load_audit(lines, shared), f"{root}/load_audit", single_file=True)
    return _manifest(spark, "table_name", {name: stored[name].count() for name in STAR_TABLES})


def read_built_star(spark: SparkSession, root: str) -> Star:
    """The star written by :func:`build_star_schema`, with its declared column order."""
    tables = {}
    for name in STAR_TABLES:
        schema = STAR_SCHEMAS[name]
        tables[name] = spark.read.schema(schema).parquet(f"{root}/star/{name}").select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Star(**tables)


def export_report_bundle(spark: SparkSession, star: Star, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the eight reports as named datasets (Parquet, CSV or JSON), in row order; return a manifest.

    The fact is read once: one grouping-sets aggregate computes every
    per-customer, per-product, per-ship-mode, per-band and per-month measure
    the reports need, and only that aggregate (sized by customers and
    products, not lines) is kept while the eight reports are written.
    """
    rollups, shared = reports.shared_rollups(star.fact_orders)
    shared.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {}
    try:
        for key, report in reports.REPORTS.items():
            name = reports.REPORT_NAMES[key]
            written = write_dataset(report(star, rollups=rollups), f"{root}/reports/{name}", single_file=True, fmt=fmt)
            counts[name] = written.count()
    finally:
        shared.unpersist()
    return _manifest(spark, "report_name", counts)


def refresh_raw_to_reports(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Raw lines to clean lines, star tables and report datasets in one run; one row per output."""
    lines = run_clean(spark, raw, root)
    tables = build_star_schema(spark, lines, root)
    bundle = export_report_bundle(spark, read_built_star(spark, root), root)
    clean = _manifest(spark, "output_name", {"clean_lines": _clean_count(spark, root)})
    return clean.unionByName(tables.withColumnRenamed("table_name", "output_name")).unionByName(
        bundle.withColumnRenamed("report_name", "output_name")
    )


def _clean_count(spark: SparkSession, root: str) -> int:
    return int(spark.read.parquet(f"{root}/clean_lines").count())


def read_merged_star(spark: SparkSession, star_folder: str, root: str) -> Star:
    """The star of ``star_folder`` with the rows that merges have added under ``root``.

    The star may have been loaded again since, so added rows whose key it holds
    now are left out, and added lookup ids that it uses otherwise are changed.
    """
    loaded, added = read_star(spark, star_folder).tables(), read_star(spark, f"{root}/added").tables()
    ids = {}
    for name, text, key in (("dim_region", "region", "region_id"), ("dim_segment", "segment", "segment_id"), ("dim_ship_mode", "ship_mode", "ship_mode_id")):
        ids[key] = renumbered(loaded[name], added[name], text, key)
        fresh = ids[key].where("fresh").select(text, F.col("id").alias(key))
        added[name] = added[name].drop(key).join(fresh, text).select(loaded[name].columns)
    for name, keys in (("dim_customer", ["segment_id", "region_id"]), ("fact_orders", ["ship_mode_id"])):
        for key in keys:
            added[name] = added[name].join(F.broadcast(ids[key].select(F.col("added_id").alias(key), "id")), key, "left").withColumn(key, F.coalesce("id", key)).drop("id")
    for name, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("fact_orders", "row_id")):
        added[name] = added[name].join(shared_keys(added[name], loaded[name], key), key, "left_anti").select(loaded[name].columns)
    return Star(**{name: table.unionByName(added[name]) for name, table in loaded.items()})


def _append(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    writer = df.write.mode(mode)
    if name == "fact_orders":
        writer = writer.partitionBy(FACT_PARTITION)
    writer.parquet(f"{root}/added/{name}")


def incremental_star_merge(spark: SparkSession, star_folder: str, raw: DataFrame, root: str) -> DataFrame:
    """Merge landed lines into the star of ``star_folder`` and what earlier merges added to it; returns the merged fact.

    Only new rows are written, appended under ``root/added/<table>``, so a
    delivery costs no copy of the fact and the next one builds on it.  Lookups
    come first and the fact last: a run that stops part-way is finished by
    running it again.  The landed lines are cleaned once and written under
    ``root``; those skipped because their row id is already loaded (or rejected
    for a key or range) are written with their reason.
    """
    for name, loaded in read_star(spark, star_folder).tables().items():
        _append(loaded.limit(0), root, name, mode="ignore")  # an empty table before the first merge
    lines = write_dataset(cleaning.clean_lines(raw), f"{root}/clean_lines")
    left_out = f"{root}/left_out"
    spark.createDataFrame([], "row_id long").write.mode("ignore").parquet(left_out)
    result = merge_star(read_merged_star(spark, star_folder, root), lines, left_out=spark.read.schema("row_id long").parquet(left_out))
    write_dataset(result.skipped, f"{root}/merge_skipped")
    # A row id whose earliest line could not be loaded stays without a row, also when later deliveries bring it again.
    unfit = spark.read.parquet(f"{root}/merge_skipped").where("reason in ('too_long', 'out_of_range')").select("row_id").distinct()
    unfit.write.mode("append").parquet(left_out)
    added = result.added.tables()
    for name in sorted(added, key=lambda x: (x == "fact_orders", x in ("dim_customer", "dim_product"))):
        _append(added[name], root, name)
    return read_merged_star(spark, star_folder, root).fact_orders
