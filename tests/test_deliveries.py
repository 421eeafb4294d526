"""Reports kept current by delivery, late restatements, and export files taken back."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import cleaning, deliveries, reports, star
from orderlens.operators.deliveries import landed_month
from orderlens.operators.merge import merge_star
from orderlens.plans import deliveries as plans
from orderlens.plans import refresh
from orderlens.sources.tables import read_order_lines, read_star
from tests.oracle import assert_same


def _recounted(spark, folder, raw, root) -> list[tuple]:
    """All report cells of the star into which ``raw`` was merged at once."""
    refresh.incremental_star_merge(spark, folder, raw, root)
    merged, cells = refresh.read_merged_star(spark, folder, root), []
    for key, report in reports.REPORTS.items():
        for position, row in enumerate(report(merged).collect(), 1):
            cells += [(reports.REPORT_NAMES[key], position, c, None if v is None else format(v, "f") if hasattr(v, "as_tuple") else str(v)) for c, v in row.asDict().items()]
    return sorted(cells, key=str)


def _by_delivery(cells) -> dict:
    found = {}
    for r in cells.collect():
        found.setdefault(r.delivery, []).append((r.report_name, r.position, r.column_name, r.value))
    return {month: sorted(rows, key=str) for month, rows in found.items()}


def test_reports_after_each_delivery_equal_a_full_recount(spark, odd, scratch):
    raw, root = read_order_lines(spark, odd), f"{scratch}/current"
    found = _by_delivery(plans.keep_reports_current(spark, odd, raw, root))
    months = sorted(found)
    assert len(months) == 3
    for month in months[1:]:
        landed = raw.where(landed_month() <= F.lit(month))
        assert found[month] == _recounted(spark, odd, landed, f"{scratch}/recount-{month}"), month
    plans.merge_delivery(spark, odd, raw, months[1], root, months[:1])
    assert _by_delivery(plans.reports_by_delivery(spark, root, months)) == found
    landed = [spark.read.parquet(f"{root}/{month}/landed_lines").count() for month in months]
    assert sum(landed) == raw.where("ingested_at is not null").count()


def test_no_delivery_gives_no_reports(spark, sf0001, scratch):
    assert plans.keep_reports_current(spark, sf0001, read_order_lines(spark, sf0001).limit(0), f"{scratch}/none").count() == 0


def test_skipped_lines_are_found_in_two_passes(spark, sf0001, scratch):
    lines = refresh.write_dataset(cleaning.clean_lines(read_order_lines(spark, sf0001)), f"{scratch}/lines-to-merge")
    skipped = merge_star(read_star(spark, sf0001), lines).skipped
    # Those that are loaded already, and those that cannot be.
    assert skipped._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2


def test_late_lines_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(tasks.closed_month_restatement(spark, folder), folder, deliveries.CLOSED_MONTH_RESTATEMENT_SQL)
    assert tasks.closed_month_restatement(spark, sf001).count() > 0


def _fact(raw) -> dict:
    lines = cleaning.clean_lines(raw)
    modes = star.dim_ship_mode_build(lines)
    rows = star.fact_orders_build(lines, modes).join(modes, "ship_mode_id", "left").drop("ship_mode_id").collect()
    return {r.row_id: r for r in rows}


def test_a_withdrawn_file_changes_what_two_full_builds_differ_in(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    first = min((r.ingested_at, r.source_file) for r in raw.select("ingested_at", "source_file").distinct().collect())[1]
    before, after = _fact(raw), _fact(raw.where(F.col("source_file") != first))
    expected = {}
    for row_id in before.keys() | after.keys():
        old, new = before.get(row_id), after.get(row_id)
        if old != new:
            change = "removed" if new is None else "added" if old is None else "replaced"
            expected[row_id] = (change, old and old.sales, new and new.sales, old and old.profit, new and new.profit)
    root = f"{scratch}/withdrawn"
    changes = plans.withdraw_export_file(spark, raw, root)
    found = {r.row_id: tuple(r)[1:] for r in changes.collect()}
    assert found == expected and found
    # Only lines that share a row id with the file are compared.
    assert changes.inputFiles() and all("/compared_lines/" in name for name in changes.inputFiles())
    held = {r.row_id for r in raw.where(F.col("source_file") == first).collect()} - {None}
    assert spark.read.parquet(f"{root}/compared_lines").count() == raw.where(F.col("row_id").isin(held)).count()
    assert spark.read.parquet(f"{root}/star/fact_orders").count() == len(after)
    assert spark.read.parquet(f"{root}/withdrawn_lines").count() == raw.where(F.col("source_file") == first).count()
    assert deliveries.withdrawal_changes(raw, "no such file").count() == 0


def test_a_withdrawn_line_uncovers_the_next(spark, sf0001):
    # Lines made up for the test: row 1 was sent twice, row 2 first with an id that is too long, row 3 once, row 4 twice alike.
    template = read_order_lines(spark, sf0001).where("length(order_id) <= 20 and sales > 0").limit(1)
    rows = [("a", 1, "x", 10.0), ("b", 1, "x", 12.0), ("a", 2, "x" * 21, 5.0), ("b", 2, "x", 5.0), ("a", 3, "x", 7.0), ("a", 4, "x", 8.0), ("b", 4, "x", 8.0)]
    made = spark.createDataFrame([(f, i, r, o, s) for i, (f, r, o, s) in enumerate(rows)], "source_file string, line_no long, row_id long, order_id string, sales double")
    others = template.drop(*made.columns)
    raw = made.join(F.broadcast(others)).select(*[F.col(f.name).cast(f.dataType) for f in template.schema])
    found = {r.row_id: (r.change, r.old_sales and float(r.old_sales), r.new_sales and float(r.new_sales)) for r in deliveries.withdrawal_changes(raw, "a").collect()}
    assert found == {1: ("replaced", 10.0, 12.0), 2: ("added", None, 5.0), 3: ("removed", 7.0, None)}
