"""Laws of the jobs that write: full refresh, report bundle, raw-to-reports run and merge."""

from __future__ import annotations

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import cleaning, integrity, reports
from orderlens.plans import refresh
from orderlens.schemas import STAR_TABLES
from orderlens.sources.tables import read_order_lines, read_star


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark, sf0001, scratch):
    root = os.path.join(scratch, "refresh")
    raw = read_order_lines(spark, sf0001)
    lines = refresh.run_clean(spark, raw, root)
    counts = {r.table_name: r.row_count for r in refresh.build_star_schema(spark, lines, root).collect()}
    return root, raw, lines, counts


def test_written_star_equals_the_lazy_builds(spark, sf0001, built):
    root, raw, lines, counts = built
    written = refresh.read_built_star(spark, root)
    assert _rows(written.fact_orders) == _rows(tasks.fact_orders_build(spark, sf0001))
    assert _rows(written.dim_customer) == _rows(tasks.dim_customer_build(spark, sf0001))
    assert _rows(written.dim_region) == _rows(tasks.dim_region_build(spark, sf0001))
    assert counts == {name: written.tables()[name].count() for name in STAR_TABLES}


def test_fact_plus_rejected_equals_clean_lines(spark, built):
    root, raw, lines, counts = built
    rejected = spark.read.parquet(f"{root}/star_rejected").count()
    assert counts["fact_orders"] + rejected == lines.count()


def test_written_star_has_no_orphans(spark, built):
    root = built[0]
    assert integrity.foreign_key_orphans(refresh.read_built_star(spark, root)).count() == 0


def test_rerun_leaves_identical_tables(spark, built):
    root, raw, lines, counts = built
    before = {n: _rows(t) for n, t in refresh.read_built_star(spark, root).tables().items()}
    again = refresh.run_clean(spark, raw, root)
    refresh.build_star_schema(spark, again, root)
    after = {n: _rows(t) for n, t in refresh.read_built_star(spark, root).tables().items()}
    assert before == after


def test_load_audit_adds_up(spark, built):
    root, raw, lines, counts = built
    audit = {r.outcome: r.lines for r in spark.read.parquet(f"{root}/load_audit").collect()}
    assert sum(audit.values()) == raw.count()
    assert audit["loaded"] == counts["fact_orders"]


def test_clean_lines_written_equal_clean_order_lines(spark, sf0001, built):
    root = built[0]
    assert _rows(refresh.read_clean_lines(spark, root)) == _rows(tasks.clean_order_lines(spark, sf0001))


def test_report_bundle_writes_reports_in_order(spark, sf0001, scratch):
    root = os.path.join(scratch, "bundle")
    loaded = read_star(spark, sf0001)
    manifest = {r.report_name: r.row_count for r in refresh.export_report_bundle(spark, loaded, root).collect()}
    assert set(manifest) == set(reports.REPORT_NAMES.values())
    for key, name in reports.REPORT_NAMES.items():
        written = [tuple(r) for r in spark.read.parquet(f"{root}/reports/{name}").collect()]
        assert written == [tuple(r) for r in reports.REPORTS[key](loaded).collect()]
        assert manifest[name] == len(written)


def test_refresh_raw_to_reports_counts_every_output(spark, sf0001, scratch):
    root = os.path.join(scratch, "full")
    out = {r.output_name: r.row_count for r in refresh.refresh_raw_to_reports(spark, read_order_lines(spark, sf0001), root).collect()}
    assert len(out) == 15
    assert out["clean_lines"] == tasks.clean_order_lines(spark, sf0001).count()
    assert out["fact_orders"] == tasks.fact_orders_build(spark, sf0001).count()
    assert out["Monthly_Trend"] == reports.monthly_trend(refresh.read_built_star(spark, root)).count()


def test_merge_is_idempotent_and_keeps_existing_rows(spark, sf0001, scratch):
    first = os.path.join(scratch, "merge1")
    raw = read_order_lines(spark, sf0001)
    merged = refresh.incremental_star_merge(spark, sf0001, raw, first)
    loaded = read_star(spark, sf0001)
    assert loaded.fact_orders.join(merged, "row_id", "left_anti").count() == 0
    kept = merged.join(loaded.fact_orders.select("row_id"), "row_id", "left_semi")
    assert _rows(kept) == _rows(loaded.fact_orders)
    assert merged.select("row_id").distinct().count() == merged.count()
    before = {n: _rows(t) for n, t in refresh.read_merged_star(spark, sf0001, first).tables().items()}
    files = {p: p.stat().st_mtime_ns for p in pathlib.Path(first, "added").rglob("*.parquet")}
    again = refresh.incremental_star_merge(spark, sf0001, raw, first)
    assert _rows(again) == _rows(merged)
    assert {n: _rows(t) for n, t in refresh.read_merged_star(spark, sf0001, first).tables().items()} == before
    assert all(p.stat().st_mtime_ns == t for p, t in files.items()), "files of earlier merges stay as they are"


def test_deliveries_merged_one_by_one_equal_one_merge(spark, sf0001, scratch):
    raw = read_order_lines(spark, sf0001)
    order = ["ingested_at", "source_file", "line_no"]
    positions = sorted(tuple(r) for r in raw.select(order).collect())
    early = F.struct(*order) < F.struct(*(F.lit(v).alias(c) for c, v in zip(order, positions[len(positions) // 2])))
    parts, whole = os.path.join(scratch, "merge-parts"), os.path.join(scratch, "merge1")
    for delivery in (raw.where(early), raw.where(~early)):
        assert delivery.count() > 0
        refresh.incremental_star_merge(spark, sf0001, delivery, parts)
    refresh.incremental_star_merge(spark, sf0001, raw, whole)
    expected = refresh.read_merged_star(spark, sf0001, whole).tables()
    for name, table in refresh.read_merged_star(spark, sf0001, parts).tables().items():
        assert _rows(table) == _rows(expected[name]), name


def test_merge_assigns_new_lookup_ids_above_existing(spark, sf0001, scratch):
    root = os.path.join(scratch, "merge1")
    loaded = read_star(spark, sf0001)
    top = loaded.dim_ship_mode.agg(F.max("ship_mode_id")).first()[0]
    merged_modes = refresh.read_merged_star(spark, sf0001, root).dim_ship_mode
    assert _rows(merged_modes.join(loaded.dim_ship_mode, ["ship_mode_id", "ship_mode"], "left_semi")) == _rows(
        loaded.dim_ship_mode
    )
    new = merged_modes.join(loaded.dim_ship_mode, "ship_mode", "left_anti")
    assert new.where(F.col("ship_mode_id") <= top).count() == 0
    assert sorted(r[0] for r in new.select("ship_mode_id").collect()) == list(range(top + 1, top + 1 + new.count()))


def test_merge_into_an_empty_star_equals_the_full_build(spark, sf0001):
    from orderlens.operators.merge import merge_star
    from orderlens.sources.tables import Star

    loaded = read_star(spark, sf0001)
    empty = Star(**{n: t.limit(0) for n, t in loaded.tables().items()})
    lines = cleaning.clean_lines(read_order_lines(spark, sf0001))
    merged = merge_star(empty, lines).star
    assert _rows(merged.fact_orders) == _rows(tasks.fact_orders_build(spark, sf0001))
    assert _rows(merged.dim_customer) == _rows(tasks.dim_customer_build(spark, sf0001))
    assert _rows(merged.dim_region) == _rows(tasks.dim_region_build(spark, sf0001))


def test_adhoc_sql_runs_over_the_star_names(spark, sf0001):
    df = tasks.adhoc_sql_over_star(spark, sf0001, "SELECT COUNT(*) AS n FROM fact_orders")
    assert df.first().n == read_star(spark, sf0001).fact_orders.count()


def test_refresh_laws_hold_on_odd_tables(spark, odd, scratch):
    root = os.path.join(scratch, "refresh-odd")
    raw = read_order_lines(spark, odd)
    lines = refresh.run_clean(spark, raw, root)
    counts = {r.table_name: r.row_count for r in refresh.build_star_schema(spark, lines, root).collect()}
    written = refresh.read_built_star(spark, root)
    assert counts == {name: written.tables()[name].count() for name in STAR_TABLES}
    assert counts["fact_orders"] + spark.read.parquet(f"{root}/star_rejected").count() == lines.count()
    assert integrity.foreign_key_orphans(written).count() == 0
    audit = {r.outcome: r.lines for r in spark.read.parquet(f"{root}/load_audit").collect()}
    assert sum(audit.values()) == raw.count() and audit["loaded"] == counts["fact_orders"]
    assert _rows(written.fact_orders) == _rows(tasks.fact_orders_build(spark, odd))
    shape = spark.read.parquet(f"{root}/profile/raw_table_shape").first()
    assert shape.row_count == raw.count() and shape.column_count == 20
    nulls = [tuple(r) for r in spark.read.parquet(f"{root}/profile/null_profile").collect()]
    assert nulls == [tuple(r) for r in tasks.null_profile(spark, odd).collect()]


def test_write_star_round_trip(spark, sf0001, scratch):
    from orderlens.sources.tables import write_star

    loaded = read_star(spark, sf0001)
    target = os.path.join(scratch, "star-copy")
    write_star(loaded, target)
    again = read_star(spark, target)
    for name in STAR_TABLES:
        assert _rows(again.tables()[name]) == _rows(loaded.tables()[name]), name


def test_report_bundle_as_csv(spark, sf0001, scratch):
    root = os.path.join(scratch, "bundle-csv")
    manifest = {r.report_name: r.row_count for r in
                refresh.export_report_bundle(spark, read_star(spark, sf0001), root, fmt="csv").collect()}
    written = spark.read.option("header", True).csv(f"{root}/reports/Monthly_Trend")
    assert manifest["Monthly_Trend"] == written.count() == reports.monthly_trend(read_star(spark, sf0001)).count()
    assert written.columns == reports.monthly_trend(read_star(spark, sf0001)).columns


def test_command_line_refresh_and_write(spark, sf0001, scratch, capsys):
    from orderlens.__main__ import main

    target = os.path.join(scratch, "cli-run")
    assert main(["refresh", sf0001, target]) == 0
    assert "Loss_Making_Products" in capsys.readouterr().out
    assert spark.read.parquet(f"{target}/star/fact_orders").count() == tasks.fact_orders_build(spark, sf0001).count()
    out = os.path.join(scratch, "cli-report")
    assert main(["write", "discount_impact", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == tasks.discount_impact(spark, sf0001).count()
