"""Runnable jobs: each takes a Spark session and the folder of landed tables.

The folder holds one Parquet dataset per table (``order_lines``,
``export_files``, ``fact_orders`` and the five ``dim_*`` tables).  Every job
returns a lazy DataFrame; nothing is collected to the driver.  Jobs over
"clean lines" clean the raw export lines on the way; jobs over "the star" read
the loaded star tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    approx,
    cleaning,
    cube,
    decisions,
    deliveries,
    fact_analysis,
    graph,
    integrity,
    learning,
    line_analysis,
    profiling,
    reports,
    star,
    summaries,
)
from orderlens.plans import deliveries as delivery_plans
from orderlens.plans import maintenance, refresh
from orderlens.sources import files
from orderlens.sources.tables import read_export_files, read_order_lines, read_star, read_table
from orderlens.streaming import ingest
from orderlens.streaming.ingest import StreamSource


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(read_order_lines(spark, folder))


def _first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows cleaned one by one: enough for jobs that only pick each key's first line."""
    return cleaning.line_copies(read_order_lines(spark, folder))


# Cleaning and the star built from raw lines.

def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated clean lines with the nine derived calendar, shipping, margin, loss and band columns."""
    return cleaning.clean_order_lines(read_order_lines(spark, folder))


def clean_csv_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines handed over as CSV files and read back from them, every value as it was."""
    target = f"{refresh.output_root(spark, folder, 'clean_csv_handoff')}/clean_lines"
    files.write_clean_csv(clean_order_lines(spark, folder), target)
    return files.read_clean_csv(spark, target)


def dim_region_build(spark: SparkSession, folder: str) -> DataFrame:
    """Region lookup: distinct region texts numbered by first appearance, with a constant country."""
    return star.dim_region_build(_first_lines(spark, folder))


def dim_segment_build(spark: SparkSession, folder: str) -> DataFrame:
    """Segment lookup: distinct segment texts numbered by first appearance."""
    return star.dim_segment_build(_first_lines(spark, folder))


def dim_ship_mode_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ship-mode lookup: distinct ship-mode texts numbered by first appearance."""
    return star.dim_ship_mode_build(_first_lines(spark, folder))


def dim_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: each customer's attributes from their first line, segment and region as ids."""
    lines = _first_lines(spark, folder)
    return star.dim_customer_build(lines, star.dim_segment_build(lines), star.dim_region_build(lines))


def dim_product_build(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: each product's name, category and sub-category from its first line."""
    return star.dim_product_build(_first_lines(spark, folder))


def fact_orders_build(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table: one typed row per loadable row id, amounts in cents, ship mode as id."""
    lines = _first_lines(spark, folder)
    return star.fact_orders_build(lines, star.dim_ship_mode_build(lines))


# Summaries of clean lines.

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the clean lines: lines, revenue, profit, margin, losses, shipping days, customers, products."""
    return summaries.kpi_summary(_lines(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category written on the lines: lines, revenue, profit and mean line margin."""
    return summaries.category_summary(_lines(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ship-to region written on the lines: revenue, profit, lines and mean line margin."""
    return summaries.region_summary(_lines(spark, folder))


def discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All six discount bands in order with lines, mean profit and loss lines, empty bands included."""
    return summaries.discount_summary(spark, _lines(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment written on the lines: revenue, profit, lines and mean line value."""
    return summaries.segment_summary(_lines(spark, folder))


# Reports over the loaded star.

def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue, profit and mean margin per customer region; most profitable first."""
    return reports.regional_performance(read_star(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest total profit."""
    return reports.top_products(read_star(spark, folder))


def category_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, weighted margin and loss lines per category and sub-category; weakest first."""
    return reports.category_margins(read_star(spark, folder))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per discount band: lines, mean discount, mean and total profit, loss lines and loss rate."""
    return reports.discount_impact(read_star(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and lines per calendar month of order date, in time order."""
    return reports.monthly_trend(read_star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: customers, lines, revenue, profit, mean line value and weighted margin."""
    return reports.customer_segments(read_star(spark, folder))


def shipping_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per ship mode: lines, mean shipping days, revenue, profit and mean margin; fastest first."""
    return reports.shipping_analysis(read_star(spark, folder))


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen lowest-profit products among those with more than three loss lines."""
    return reports.loss_making_products(read_star(spark, folder))


def category_weighted_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue-weighted profit margin per product category."""
    return reports.category_weighted_margin(read_star(spark, folder))


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer segment's share of total revenue, in percent."""
    return reports.segment_revenue_share(read_star(spark, folder))


def peak_quarter_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each order year, the quarter(s) with the highest revenue."""
    return reports.peak_quarter_by_year(read_star(spark, folder))


def discount_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest discount band whose lines lose money in total."""
    return reports.discount_break_even(read_star(spark, folder))


def enriched_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact line with its customer, segment, region, product and ship-mode labels."""
    return reports.enriched_fact_lines(read_star(spark, folder))


# Profiling of raw lines and landed files.

def raw_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of the raw export lines."""
    return profiling.raw_table_shape(read_order_lines(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every raw export column that has nulls."""
    return profiling.null_profile(read_order_lines(spark, folder))


def duplicate_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, distinct lines and exact repeats."""
    return profiling.duplicate_line_count(read_order_lines(spark, folder))


def date_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose order or ship date text is not a valid date."""
    return profiling.date_parse_quarantine(read_order_lines(spark, folder))


def header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's header names normalised and checked against the expected twenty."""
    return profiling.header_normalization(read_export_files(spark, folder))


def export_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows declared against received, repeats, late lines and bad dates."""
    return profiling.export_file_reconciliation(read_export_files(spark, folder), read_order_lines(spark, folder))


# Key, column and load checks.

def primary_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines rejected because an earlier line holds their row id, with the kept line."""
    return integrity.primary_key_conflicts(_lines(spark, folder))


def column_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-line values breaking a warehouse text length or decimal range."""
    return integrity.column_constraint_violations(_lines(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines counted by load outcome."""
    return integrity.load_audit(_lines(spark, folder))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys of the loaded fact and customers that have no parent row."""
    return integrity.foreign_key_orphans(read_star(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the six loaded star tables."""
    return integrity.table_row_counts(read_star(spark, folder))


# Analyses of clean lines.

def customer_region_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose lines ship to several regions, with their first line's region."""
    return line_analysis.customer_region_spread(_lines(spark, folder))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids written with more than one name, category or sub-category."""
    return line_analysis.product_name_conflicts(_lines(spark, folder))


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and products of the landed lines not yet in the loaded dimensions."""
    loaded = read_star(spark, folder)
    return line_analysis.new_dimension_members(_lines(spark, folder), loaded.dim_customer, loaded.dim_product)


def cent_rounding_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of unrounded amounts against totals rounded line by line to cents."""
    return line_analysis.cent_rounding_reconciliation(_lines(spark, folder))


def state_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, lines and customers per ship-to region and state."""
    return line_analysis.state_performance(_lines(spark, folder))


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history of each customer's name, segment and place, with validity dates."""
    return line_analysis.customer_attribute_history(_lines(spark, folder))


# Analyses of the loaded fact.

def shipping_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines with no ship date or shipped before they were ordered."""
    return fact_analysis.shipping_anomalies(read_star(spark, folder).fact_orders)


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue next to the same month a year earlier, with growth."""
    return fact_analysis.yoy_monthly_growth(read_star(spark, folder).fact_orders)


def region_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit by customer region and category, with subtotals and a total."""
    return fact_analysis.region_category_rollup(read_star(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue, profit and mean margin per weekday, Monday to Sunday."""
    return fact_analysis.weekday_profile(read_star(spark, folder).fact_orders)


def subcategory_discount_loss_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Loss rate and profit for every sub-category and discount band pair."""
    return fact_analysis.subcategory_discount_loss_matrix(read_star(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last order, orders, lines, revenue, profit and mean discount."""
    return fact_analysis.customer_lifetime_summary(read_star(spark, folder).fact_orders)


def top_customers_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers bringing the most total profit."""
    return fact_analysis.top_customers_by_profit(read_star(spark, folder))


def order_level_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per order (not per line), and whether the order lost money."""
    return fact_analysis.order_level_totals(read_star(spark, folder).fact_orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first order and the share active in each later month."""
    return fact_analysis.cohort_retention(read_star(spark, folder).fact_orders)


def repeat_purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between a customer's successive order dates."""
    return fact_analysis.repeat_purchase_gap(read_star(spark, folder).fact_orders)


def pareto_products(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest set of top-revenue products making 80% of revenue."""
    return fact_analysis.pareto_products(read_star(spark, folder).fact_orders)


def shipping_profit_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of shipping days with line margin, per ship mode and overall."""
    return fact_analysis.shipping_profit_correlation(read_star(spark, folder))


def discount_margin_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per sub-category, the least-squares line of margin on discount and its break-even discount."""
    return fact_analysis.discount_margin_regression(read_star(spark, folder))


def product_pair_copurchase(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return graph.product_pair_copurchase(read_star(spark, folder).fact_orders)


def product_copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of products connected through shared orders."""
    return graph.product_copurchase_components(read_star(spark, folder).fact_orders)


# What drives revenue, and the dashboard's figures.

def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue change from year to year by volume, price, new and dropped products."""
    return decisions.revenue_change_drivers(read_star(spark, folder))


def discount_cap_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per sub-category had discounts been capped at a fifth."""
    return decisions.discount_cap_simulation(read_star(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures for every combination of its six filters."""
    return cube.dashboard_cube(read_star(spark, folder))


# Approximate answers and samples.

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per order month."""
    return approx.approx_distinct_customers_by_month(read_star(spark, folder).fact_orders)


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line profit per sub-category."""
    return approx.approx_profit_quantiles(read_star(spark, folder))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least half a percent of all lines, with their line counts."""
    return approx.approx_heavy_products(read_star(spark, folder).fact_orders)


def stratified_line_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of fact lines within each discount band."""
    return approx.stratified_line_sample(read_star(spark, folder).fact_orders)


# Jobs that write datasets, under the session's warehouse folder.

def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: raw lines to the six star tables with rejected lines and a load audit; rows per table."""
    root = refresh.output_root(spark, folder, "build_star_schema")
    lines = refresh.run_clean(spark, read_order_lines(spark, folder), root)
    return refresh.build_star_schema(spark, lines, root)


def export_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The eight reports over the loaded star written as named datasets; rows per report."""
    root = refresh.output_root(spark, folder, "export_report_bundle")
    return refresh.export_report_bundle(spark, read_star(spark, folder), root)


def refresh_raw_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to clean lines, star tables and report datasets in one run; rows per output."""
    root = refresh.output_root(spark, folder, "refresh_raw_to_reports")
    return refresh.refresh_raw_to_reports(spark, read_order_lines(spark, folder), root)


def incremental_star_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Newly landed lines merged into the loaded star, existing rows kept; the merged fact."""
    root = refresh.output_root(spark, folder, "incremental_star_merge")
    return refresh.incremental_star_merge(spark, folder, read_order_lines(spark, folder), root)


def keep_reports_current(spark: SparkSession, folder: str) -> DataFrame:
    """The eight business reports after each month's delivery of export lines, cell by cell."""
    root = refresh.output_root(spark, folder, "keep_reports_current")
    return delivery_plans.keep_reports_current(spark, folder, read_order_lines(spark, folder), root)


def withdraw_export_file(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that change when the export file that landed first is taken back."""
    root = refresh.output_root(spark, folder, "withdraw_export_file")
    return delivery_plans.withdraw_export_file(spark, read_order_lines(spark, folder), root)


def closed_month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit that late lines add to order months that had already ended."""
    return deliveries.closed_month_restatement(read_star(spark, folder).fact_orders, _first_lines(spark, folder))


def correct_loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines whose amounts changed when they were exported again, corrected in a copy of the fact."""
    root = refresh.output_root(spark, folder, "correct_loaded_lines")
    return maintenance.correct_loaded_lines(spark, read_order_lines(spark, folder), read_star(spark, folder).fact_orders, root)


def conform_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a region, segment or ship mode with the lookup label that it stands for."""
    root = refresh.output_root(spark, folder, "conform_labels")
    return maintenance.conform_labels(spark, read_order_lines(spark, folder), read_star(spark, folder), root)


def publish_refresh_atomically(spark: SparkSession, folder: str) -> DataFrame:
    """What readers find when the loaded star is published, when its refresh stops half-way, and when it is run again."""
    root = refresh.output_root(spark, folder, "publish_refresh_atomically")
    raw = read_order_lines(spark, folder)

    def found(moment: str) -> list[tuple]:
        return [(moment, name, table.count()) for name, table in maintenance.read_published(spark, root).items()]

    maintenance.publish_star(spark, read_star(spark, folder), root)
    rows = found("published")
    # A refresh that ends after the star, before any report.
    stopped = maintenance.new_snapshot(root)
    refresh.build_star_schema(spark, refresh.run_clean(spark, raw, stopped), stopped)
    rows += found("stopped")
    maintenance.publish_refresh(spark, raw, root)
    rows += found("refreshed")
    return spark.createDataFrame(rows, "moment string, output_name string, row_count bigint")


# Revenue, profit and lines per order year and customer region, a typical question put to the star.
DEFAULT_STAR_SQL = """
SELECT f.order_year, r.region, COUNT(*) AS lines, SUM(f.sales) AS revenue, SUM(f.profit) AS profit
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_region r ON c.region_id = r.region_id
GROUP BY f.order_year, r.region
"""


def adhoc_sql_over_star(spark: SparkSession, folder: str, sql: str = DEFAULT_STAR_SQL) -> DataFrame:
    """Any SQL over the six star table names."""
    return reports.run_sql(spark, read_star(spark, folder), sql)


# Streaming jobs: the folder's order_lines table, one file or a folder of files, is the landing stream.

def _stream(spark: SparkSession, folder: str, job: str):
    """Source, output folder and progress folder of a streaming job.

    Progress lies next to the output, so clearing the job's folder clears both
    and the next run starts afresh instead of resuming without its table.
    """
    root = f"{refresh.output_root(spark, folder, job)}/v{ingest.STATE_VERSION}"
    return StreamSource(f"{folder.rstrip('/')}/order_lines*"), f"{root}/output", f"{root}/progress"


def streaming_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines appended once each as export files land, surviving restarts."""
    source, target, checkpoint = _stream(spark, folder, "streaming_line_ingest")
    ingest.streaming_line_ingest(spark, source, target, checkpoint)
    return ingest.read_ingested_lines(spark, target)


def streaming_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, profit and lines kept current as export files land."""
    source, target, checkpoint = _stream(spark, folder, "streaming_monthly_trend")
    ingest.streaming_monthly_trend(spark, source, target, checkpoint)
    return spark.read.parquet(target)


def streaming_hourly_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines, files and late lines per source system and hour of landing."""
    source, target, checkpoint = _stream(spark, folder, "streaming_hourly_landing_volume")
    ingest.streaming_hourly_landing_volume(spark, source, read_export_files(spark, folder), target, checkpoint)
    return spark.read.parquet(target)


def streaming_daily_revenue_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue by order date, each day closed after a lateness allowance."""
    source, target, checkpoint = _stream(spark, folder, "streaming_daily_revenue_watermark")
    ingest.streaming_daily_revenue_watermark(spark, source, target, checkpoint)
    return spark.read.parquet(target)


# Learning jobs over the loaded star.

def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's behaviour group from revenue, margin, discount habit and order frequency."""
    return learning.customer_clusters(read_star(spark, folder))


def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's predicted chance of losing money, from a model that never saw the held-out lines."""
    return learning.loss_line_classifier(read_star(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next quarter's monthly revenue per category: same month last year times recent growth."""
    return learning.monthly_revenue_forecast(read_star(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products per loyalty-card customer that customers of similar taste buy."""
    return learning.product_recommendations(read_table(spark, folder, "card_purchases"))
