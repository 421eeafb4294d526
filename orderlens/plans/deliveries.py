"""Monthly deliveries: the business reports kept current, and export files taken back.

Each delivery has a folder of its own, written as a whole::

    <month>/landed_lines/    raw lines of the delivery
    <month>/added/<table>/   rows that the delivery adds to the star
    <month>/left_out/        row ids whose first line could not be loaded
    <month>/measures/        report measures of all lines up to this delivery
    <month>/reports/<Name>/  the eight reports after it

A delivery reads only the loaded star and earlier folders.  So merging it again
writes the same rows again, and a run that stopped half-way is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import cleaning, reports
from orderlens.operators.deliveries import from_file, landed_month, withdrawal_changes
from orderlens.operators.merge import merge_star
from orderlens.operators.repeated import sent_if_few
from orderlens.plans import refresh
from orderlens.schemas import STAR_SCHEMAS
from orderlens.sources.tables import Star, read_star


def _star_with(spark: SparkSession, star_folder: str, folders: list[str]) -> Star:
    """The loaded star and what the deliveries in ``folders`` added to it."""
    tables = read_star(spark, star_folder).tables()
    if folders:
        for name, loaded in tables.items():
            added = spark.read.schema(STAR_SCHEMAS[name]).parquet(*[f"{folder}/added/{name}" for folder in folders])
            tables[name] = loaded.unionByName(added)
    return Star(**tables)


def _landed_in(raw: DataFrame, month: dt.date) -> DataFrame:
    """Raw lines of one delivery, by bounds that reach the scan."""
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=31)).replace(day=1)
    since, until = (F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (start, end))
    return raw.where((F.col("ingested_at") >= since) & (F.col("ingested_at") < until))


def merge_delivery(spark: SparkSession, star_folder: str, raw: DataFrame, month: dt.date, root: str, earlier: list[dt.date]) -> None:
    """Merge the lines that landed in ``month`` and write the eight reports as they are then.

    ``earlier`` are the deliveries merged before, in time order.  Their lines
    are not counted again: the measures they left are added to those of the new
    lines.  Measures are kept per customer and product, so one that is added
    later brings in older lines that lacked it.
    """
    folder, before = f"{root}/{month}", [f"{root}/{m}" for m in earlier]
    # Cleaning reads its input three times, so the delivery is first taken out of all that ever landed.
    landed = refresh.write_dataset(_landed_in(raw, month), f"{folder}/landed_lines")
    lines = refresh.write_dataset(cleaning.clean_lines(landed), f"{folder}/clean_lines")
    left_out = spark.read.schema("row_id long").parquet(*[f"{f}/left_out" for f in before]) if before else None
    merged = merge_star(_star_with(spark, star_folder, before), lines, left_out=left_out)
    refresh.write_dataset(merged.skipped, f"{folder}/skipped")
    unfit = spark.read.schema(merged.skipped.schema).parquet(f"{folder}/skipped").where("reason in ('too_long', 'out_of_range')")
    refresh.write_dataset(unfit.select("row_id").distinct(), f"{folder}/left_out")
    for name, added in merged.added.tables().items():
        refresh.write_dataset(added, f"{folder}/added/{name}")

    new = reports.fact_measures(spark.read.schema(STAR_SCHEMAS["fact_orders"]).parquet(f"{folder}/added/fact_orders"))
    known = spark.read.schema(new.schema).parquet(f"{before[-1] if before else f'{root}/loaded'}/measures")
    refresh.write_dataset(reports.combined_measures(known, new), f"{folder}/measures")
    rollups = reports.cut_rollups(spark.read.schema(new.schema).parquet(f"{folder}/measures"))
    star = _star_with(spark, star_folder, [*before, folder])
    for key, report in reports.REPORTS.items():
        placed = report(star, rollups=rollups).withColumn("place", F.monotonically_increasing_id())
        position = F.row_number().over(Window.orderBy("place"))  # a report has a bounded number of rows
        refresh.write_dataset(placed.select(F.lit(month).alias("delivery"), position.alias("position"), *placed.columns[:-1]), f"{folder}/reports/{reports.REPORT_NAMES[key]}", single_file=True)


def reports_by_delivery(spark: SparkSession, root: str, months: list[dt.date]) -> DataFrame:
    """All cells of the eight reports as they were after each of the deliveries, as text."""
    cells = spark.createDataFrame([], "delivery date, report_name string, position int, column_name string, value string")
    for name in reports.REPORT_NAMES.values() if months else ():
        report = spark.read.parquet(*[f"{root}/{month}/reports/{name}" for month in months])
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in report.columns[2:]]
        cells = cells.unionByName(report.select("delivery", F.lit(name).alias("report_name"), "position", F.inline(F.array(*columns))))
    return cells


def keep_reports_current(spark: SparkSession, star_folder: str, raw: DataFrame, root: str) -> DataFrame:
    """Merge every delivery in time order; returns the reports after each."""
    months = [r.month for r in raw.select(landed_month().alias("month")).distinct().orderBy("month").collect()]
    refresh.write_dataset(reports.fact_measures(read_star(spark, star_folder).fact_orders), f"{root}/loaded/measures")
    for n, month in enumerate(months):
        merge_delivery(spark, star_folder, raw, month, root, months[:n])
    return reports_by_delivery(spark, root, months)


def withdraw_export_file(spark: SparkSession, raw: DataFrame, root: str, source_file: str | None = None) -> DataFrame:
    """Write the star as if an export file had never landed; returns the fact rows that this changes.

    Without a name, the file that landed first is taken back.  Its lines are
    kept in ``root/withdrawn_lines``, and all lines that share a row id with
    them in ``root/compared_lines``: only those can change a fact row.
    """
    if source_file is None:
        first = raw.agg(F.min(F.struct("ingested_at", "source_file")).alias("first")).select("first.source_file").first()
        source_file = first.source_file
    withdrawn = refresh.write_dataset(raw.where(from_file(source_file)), f"{root}/withdrawn_lines")
    lines = refresh.write_dataset(cleaning.clean_lines(raw.where(~from_file(source_file))), f"{root}/clean_lines")
    refresh.build_star_schema(spark, lines, root)
    held = sent_if_few(withdrawn.select("row_id").distinct())
    compared = refresh.write_dataset(raw.join(held, "row_id", "left_semi").select(raw.columns), f"{root}/compared_lines")
    return withdrawal_changes(compared, source_file)
