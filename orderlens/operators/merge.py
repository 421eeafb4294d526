"""Merging newly landed lines into an already loaded star.

Existing rows always win: lookups keep their ids and new texts are numbered
above the current largest id in order of first appearance; customers and
products not yet present are added from their earliest line; fact rows are
added only for row ids the fact does not hold.  Merging the same lines a
second time adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import POSITION
from orderlens.operators.repeated import sent_if_few, shared_hashes, shared_keys
from orderlens.operators.star import (
    dim_customer_build,
    dim_product_build,
    first_labels,
    rejected_lines,
    rejection_reason,
    resolve_key,
    row_id_candidates,
    to_fact_types,
)
from orderlens.schemas import CLEAN_COLUMNS, DEFAULT_COUNTRY, FACT_COLUMNS
from orderlens.sources.tables import Star


def extend_lookup(lookup: DataFrame, lines: DataFrame, text: str, id_column: str) -> DataFrame:
    """The lookup with any new non-null texts of the lines appended under fresh ids.

    Both the numbering and the largest existing id come from windows over the
    lookup rows and the new texts (a handful of labels), never over lines.
    """
    firsts = lines.where(F.col(text).isNotNull()).groupBy(text).agg(F.min(POSITION).alias("_first"))
    new = firsts.join(lookup.select(text), text, "left_anti")
    first_type = new.schema["_first"].dataType
    tagged = lookup.select(F.col(id_column).cast("long").alias(id_column), text,
                           F.lit(None).cast(first_type).alias("_first")).unionByName(
        new.select(F.lit(None).cast("long").alias(id_column), text, "_first")
    )
    largest = F.coalesce(F.max(id_column).over(Window.partitionBy()), F.lit(0))
    fresh = F.row_number().over(Window.partitionBy(F.col(id_column).isNull()).orderBy("_first", text))
    return tagged.select(F.coalesce(F.col(id_column), largest + fresh).cast("long").alias(id_column), text)


def renumbered(lookup: DataFrame, added: DataFrame, text: str, id_column: str) -> DataFrame:
    """The id that each added text has next to ``lookup``: its ``added_id`` and ``id``, and whether it is ``fresh`` there.

    A text that the lookup holds too takes the lookup's id; one whose id the
    lookup uses for another text gets an id above all others.  Both tables hold
    a handful of labels.
    """
    own = added.groupBy(text).agg(F.min(id_column).alias("added_id"))
    known = own.join(lookup.select(text, F.col(id_column).alias("known_id")), text, "left")
    taken = lookup.select(F.col(id_column).alias("added_id"), F.lit(True).alias("taken"))
    largest = lookup.select(id_column).unionByName(added.select(id_column)).agg(F.coalesce(F.max(id_column), F.lit(0)).alias("largest"))
    placed = known.join(taken, "added_id", "left").join(F.broadcast(largest))
    above = F.col("largest") + F.row_number().over(Window.partitionBy("taken").orderBy("added_id", text))
    return placed.select(text, "added_id", F.coalesce("known_id", F.when(F.col("taken"), above), "added_id").alias("id"), F.col("known_id").isNull().alias("fresh"))


@dataclass(frozen=True)
class MergeResult:
    star: Star
    added: Star  # only the new rows of each table
    skipped: DataFrame


def merge_star(star: Star, lines: DataFrame, country: str = DEFAULT_COUNTRY, left_out: DataFrame | None = None) -> MergeResult:
    """Merge clean lines (with position) into ``star``; returns the merged star and the skipped lines.

    Row ids in ``left_out``, which earlier merges could not load, get no row.
    """
    labels = first_labels(lines)
    region_ids = extend_lookup(star.dim_region, labels, "region", "region_id")
    regions = sent_if_few(region_ids.join(star.dim_region.select("region", "country"), "region", "left").select(
        "region_id", "region", F.coalesce("country", F.lit(country)).alias("country")
    ))
    segments = sent_if_few(extend_lookup(star.dim_segment, labels, "segment", "segment_id"))
    ship_modes = sent_if_few(extend_lookup(star.dim_ship_mode, labels, "ship_mode", "ship_mode_id"))

    new_customers = dim_customer_build(lines, segments, regions).join(
        star.dim_customer.select("customer_id"), "customer_id", "left_anti"
    )
    new_products = dim_product_build(lines).join(star.dim_product.select("product_id"), "product_id", "left_anti")

    present = shared_keys(lines, star.fact_orders, "row_id")
    new_lines = lines.join(present, "row_id", "left_anti")
    shared = shared_hashes(new_lines, ["row_id"])
    fresh = row_id_candidates(new_lines, shared).where(rejection_reason().isNull())
    if left_out is not None:
        fresh = fresh.join(shared_keys(lines, left_out, "row_id"), "row_id", "left_anti")
    new_fact = to_fact_types(resolve_key(fresh, ship_modes, "ship_mode", "ship_mode_id")).select(*FACT_COLUMNS)

    loc = [F.col(f"{POSITION}.source_file").alias("source_file"), F.col(f"{POSITION}.line_no").alias("line_no")]
    existing = lines.join(present, "row_id", "left_semi").select(
        *CLEAN_COLUMNS, *loc, F.lit("existing_row_id").alias("reason")
    )
    rejected = rejected_lines(new_lines, shared)
    merged = Star(
        dim_region=regions,
        dim_segment=segments,
        dim_ship_mode=ship_modes,
        dim_customer=star.dim_customer.unionByName(new_customers),
        dim_product=star.dim_product.unionByName(new_products),
        fact_orders=star.fact_orders.unionByName(new_fact),
    )
    added = Star(
        dim_region=regions.join(star.dim_region.select("region"), "region", "left_anti").select(regions.columns),
        dim_segment=segments.join(star.dim_segment.select("segment"), "segment", "left_anti").select(segments.columns),
        dim_ship_mode=ship_modes.join(star.dim_ship_mode.select("ship_mode"), "ship_mode", "left_anti").select(
            ship_modes.columns),
        dim_customer=new_customers,
        dim_product=new_products,
        fact_orders=new_fact,
    )
    return MergeResult(star=merged, added=added, skipped=existing.unionByName(rejected))
