"""Corrections, conformed labels, all-at-once refreshes, and merges after the star was loaded again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import corrections
from orderlens.plans import maintenance, refresh
from orderlens.sources.tables import read_order_lines, read_star, write_star
from tests.oracle import assert_same


def test_corrections_match_sql_and_are_found_once(spark, sf0001, scratch):
    raw, fact, root = read_order_lines(spark, sf0001), read_star(spark, sf0001).fact_orders, f"{scratch}/corrected"
    found = maintenance.correct_loaded_lines(spark, raw, fact, root)
    assert_same(found, sf0001, corrections.LOADED_LINE_CORRECTIONS_SQL)
    assert found.count() > 0
    files = {os.path.join(d, f) for d, _, names in os.walk(f"{root}/fact_orders") for f in names}
    corrected = spark.read.parquet(f"{root}/fact_orders").select(fact.columns)
    assert corrected.count() == fact.count()
    changed = corrected.exceptAll(fact)
    assert changed.count() == found.count()
    assert changed.where(F.abs(F.col("profit_margin") - 100 * F.col("profit") / F.col("sales")) > 1).count() == 0
    assert maintenance.correct_loaded_lines(spark, raw, corrected, root).count() == 0
    assert files == {os.path.join(d, f) for d, _, names in os.walk(f"{root}/fact_orders") for f in names}
    assert spark.read.parquet(f"{root}/history").count() == found.count()


def test_odd_corrections_match_sql(spark, odd):
    assert_same(tasks.correct_loaded_lines(spark, odd), odd, corrections.LOADED_LINE_CORRECTIONS_SQL)


def test_labels_match_sql_and_lines_add_up(spark, sf0001, scratch):
    root = f"{scratch}/conformed"
    labels = maintenance.conform_labels(spark, read_order_lines(spark, sf0001), read_star(spark, sf0001), root)
    assert_same(labels, sf0001, corrections.CONFORMED_LABELS_SQL)
    written = [spark.read.parquet(f"{root}/{name}").count() for name in ("clean_lines", "conformed_lines", "unmatched_lines")]
    assert written[0] == written[1] + written[2]
    known = [r.region for r in read_star(spark, sf0001).dim_region.collect()]
    assert spark.read.parquet(f"{root}/conformed_lines").where(~F.col("region").isin(known)).count() == 0


def test_accents_and_inner_spaces_count(spark, sf0001):
    # Spellings made up for the test.
    lines = spark.createDataFrame([("WEST",), (" west\t",), ("Wést",), ("We st",), (None,)], "region string").selectExpr("region", "null as segment", "null as ship_mode")
    found = {r.raw_label: r.label for r in corrections.conformed_labels(lines, read_star(spark, sf0001)).collect()}
    assert found == {"WEST": "West", " west\t": "West", "Wést": None, "We st": None}


def test_a_stopped_refresh_leaves_the_old_outputs(spark, sf0001):
    found = {(r.moment, r.output_name): r.row_count for r in tasks.publish_refresh_atomically(spark, sf0001).collect()}
    assert len(found) == 3 * 14
    assert all(found["published", name] == found["stopped", name] for name in maintenance.OUTPUTS)
    assert found["refreshed", "fact_orders"] != found["published", "fact_orders"]


def test_merges_after_the_star_was_loaded_again(spark, sf0001, scratch):
    root, folder = f"{scratch}/merged-again", f"{scratch}/star-again"
    raw, star = read_order_lines(spark, sf0001), read_star(spark, sf0001)
    write_star(star, folder)
    first = raw.where("line_no % 2 = 0").withColumn("ship_mode", F.when(F.col("line_no") % 10 == 0, "Drone").otherwise(F.col("ship_mode")))
    merged = refresh.incremental_star_merge(spark, folder, first, root)
    # The star now holds half of what was merged, and gives the new label's id to another one.
    again = merged.where("row_id % 2 = 0").withColumn("ship_mode_id", F.lit(1).cast("long"))
    reloaded = star.fact_orders.unionByName(again.join(star.fact_orders, "row_id", "left_anti"))
    other = spark.createDataFrame([(5, "Pigeon")], "ship_mode_id long, ship_mode string")
    modes = star.dim_ship_mode.unionByName(other)
    folder = f"{scratch}/star-loaded-again"
    write_star(type(star)(**{**star.tables(), "fact_orders": reloaded, "dim_ship_mode": modes}), folder)
    fact = refresh.incremental_star_merge(spark, folder, raw, root)
    merged = refresh.read_merged_star(spark, folder, root)
    assert fact.count() == fact.select("row_id").distinct().count()
    labels = merged.dim_ship_mode.collect()
    assert len(labels) == len({r.ship_mode_id for r in labels}) == len({r.ship_mode for r in labels})
    drone = next(r.ship_mode_id for r in labels if r.ship_mode == "Drone")
    assert drone != 5 and merged.fact_orders.where(F.col("ship_mode_id") == drone).count() > 0
