"""Read-only reports and transforms over the application and warehouse tables.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; no bill or line rows are collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.items import category_of, items_readable, parse_items
from spendflow.operators import filters, lines, models, outcome, profiles, reports, trends, warehouse
from spendflow.schemas import BILL_COLUMNS, LINE_SCHEMA
from spendflow.sources.lake import read_table
from spendflow.sources.tables import read_archive, read_bills, read_outcome_daily, read_record_items, table_path

# Default mark of the changed-bills report.
DEFAULT_CHANGE_MARK = datetime(2022, 6, 1, tzinfo=timezone.utc)


def bill_items(spark: SparkSession, data_root: str) -> DataFrame:
    """One warehouse row per line of every loadable application bill."""
    return lines.bill_lines(read_bills(spark, data_root))


def keyed_bill_items(spark: SparkSession, data_root: str) -> DataFrame:
    """Bill lines with ``line_no``, their 1-based position in the bill's item list."""
    return lines.bill_lines(read_bills(spark, data_root), line_numbers=True)


def daily_outcome(spark: SparkSession, data_root: str) -> DataFrame:
    """Daily spend per store and receipt day, one column per spend category."""
    return outcome.daily_outcome(lines.bill_lines(read_bills(spark, data_root)))


def eligible_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """Bills the warehouse should see: processed, with an image, not soft-deleted."""
    return filters.eligible_bills(read_bills(spark, data_root))


def drop_placeholder_dates(spark: SparkSession, data_root: str) -> DataFrame:
    """Bills whose date text is present and not an application placeholder."""
    return filters.drop_placeholder_dates(read_bills(spark, data_root))


def changed_since(spark: SparkSession, data_root: str, mark: datetime | None = DEFAULT_CHANGE_MARK) -> DataFrame:
    """Bills changed strictly after ``mark``."""
    return filters.changed_since(read_bills(spark, data_root), mark).select(*BILL_COLUMNS)


def clean_bill_dates(spark: SparkSession, data_root: str) -> DataFrame:
    """The parsed receipt day of every bill with a usable date text."""
    return lines.clean_bill_dates(read_bills(spark, data_root))


def repair_date_text(spark: SparkSession, data_root: str) -> DataFrame:
    """The date text with Thai months and Buddhist-era years rewritten, unparsed."""
    return lines.repair_date_text(read_bills(spark, data_root))


def category_of_labels(spark: SparkSession, data_root: str) -> DataFrame:
    """Every item-type label in the bills, its spend category and how many objects carry it.

    Counts are partial-aggregated per task before the shuffle on the label,
    so a label held by most items costs one row per task, not one per item.
    """
    lists = read_bills(spark, data_root).select(parse_items("items").alias("list"))
    readable = F.when(items_readable(F.col("list")), F.col("list"))
    elements = lists.select(F.explode_outer(readable).alias("item")).where(F.col("item").isNotNull())
    return (
        elements.groupBy(F.col("item.type").alias("label"))
        .agg(F.count(F.lit(1)).alias("objects"))
        .select("label", category_of("label").alias("category"), "objects")
    )


def _lines(spark: SparkSession, data_root: str) -> DataFrame:
    return lines.bill_lines(read_bills(spark, data_root))


def _daily(spark: SparkSession, data_root: str) -> DataFrame:
    return outcome.daily_outcome(_lines(spark, data_root))


def monthly_spend_by_category(spark: SparkSession, data_root: str) -> DataFrame:
    """Monthly spend per store and category."""
    return reports.monthly_spend_by_category(_daily(spark, data_root))


def store_spend_rollup(spark: SparkSession, data_root: str) -> DataFrame:
    """Spend per store by month, year and overall, plus a grand total."""
    return reports.store_spend_rollup(_daily(spark, data_root))


def category_share_by_store(spark: SparkSession, data_root: str) -> DataFrame:
    """Each store's spend and share of spend per category."""
    return reports.category_share_by_store(_daily(spark, data_root))


def top_stores_by_month(spark: SparkSession, data_root: str) -> DataFrame:
    """The ten stores with most spend in each month."""
    return reports.top_stores_by_month(_daily(spark, data_root))


def top_item_names(spark: SparkSession, data_root: str) -> DataFrame:
    """The five most frequent item names per spend category."""
    return reports.top_item_names(_lines(spark, data_root))


def issuer_spend(spark: SparkSession, data_root: str) -> DataFrame:
    """Bills, lines and spend per store and supplier."""
    return reports.issuer_spend(_lines(spark, data_root))


def running_store_spend(spark: SparkSession, data_root: str) -> DataFrame:
    """Cumulative spend of each store up to each day."""
    return reports.running_store_spend(_daily(spark, data_root))


def trailing_week_spend(spark: SparkSession, data_root: str) -> DataFrame:
    """Each store's spend over the seven days ending on each of its days."""
    return reports.trailing_week_spend(_daily(spark, data_root))


def unit_price_stats(spark: SparkSession, data_root: str) -> DataFrame:
    """Price range and exact median per item name and unit."""
    return reports.unit_price_stats(_lines(spark, data_root))


def items_per_bill(spark: SparkSession, data_root: str) -> DataFrame:
    """How many bills have each number of lines."""
    return reports.items_per_bill(_lines(spark, data_root))


def charges_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Header amounts per store and month of entry."""
    return reports.charges_summary(read_bills(spark, data_root))


def edit_latency(spark: SparkSession, data_root: str) -> DataFrame:
    """How often and how long after entry each store edits its bills."""
    return reports.edit_latency(read_bills(spark, data_root))


def backdated_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """Eligible bills entered more than 30 days after the receipt day."""
    return reports.backdated_bills(read_bills(spark, data_root))


def duplicate_bill_entries(spark: SparkSession, data_root: str) -> DataFrame:
    """Bills entered more than once under different ids."""
    return reports.duplicate_bill_entries(read_bills(spark, data_root))


def issuer_text_variants(spark: SparkSession, data_root: str) -> DataFrame:
    """Supplier spellings that differ only in case or white space."""
    return reports.issuer_text_variants(read_bills(spark, data_root))


def archive_run_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Rows, bills, time ranges and NULL issuers per archived extract run."""
    return reports.archive_run_summary(read_archive(spark, data_root))


def approx_distinct_item_names(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimated distinct item names per store."""
    return reports.approx_distinct_item_names(_lines(spark, data_root))


def approx_daily_spend_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of each store's daily spend."""
    return reports.approx_daily_spend_quantiles(_daily(spark, data_root))


def frequent_item_names(spark: SparkSession, data_root: str) -> DataFrame:
    """Item names making up at least a thousandth of all named lines."""
    return reports.frequent_item_names(_lines(spark, data_root))


def audit_sample(spark: SparkSession, data_root: str) -> DataFrame:
    """A reproducible one-percent sample of eligible bills."""
    return reports.audit_sample(read_bills(spark, data_root))


def date_text_profile(spark: SparkSession, data_root: str) -> DataFrame:
    """Forms of typed receipt days and how many of each parse."""
    return profiles.date_text_profile(read_bills(spark, data_root))


def item_json_profile(spark: SparkSession, data_root: str) -> DataFrame:
    """Shapes of the items text and the item objects each holds."""
    return profiles.item_json_profile(read_bills(spark, data_root))


def quarantine_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """Eligible bills that cannot load cleanly, each with its first failing check."""
    bad, _ = profiles.split_quarantine(read_bills(spark, data_root))
    return bad


def latest_bill_versions(spark: SparkSession, data_root: str) -> DataFrame:
    """The newest archived version of each bill."""
    return warehouse.latest_bill_versions(read_archive(spark, data_root))


def retract_deleted_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """The item table without the lines of soft-deleted bills."""
    return warehouse.retract_deleted(read_record_items(spark, data_root), read_bills(spark, data_root))


def dedupe_record_items(spark: SparkSession, data_root: str) -> DataFrame:
    """The item table with exact repeated rows kept once."""
    return warehouse.dedupe_lines(read_record_items(spark, data_root))


def outcome_daily_compacted(spark: SparkSession, data_root: str) -> DataFrame:
    """The daily table collapsed to one row per store-day."""
    return warehouse.compact_daily(read_outcome_daily(spark, data_root))


def outcome_from_record_items(spark: SparkSession, data_root: str) -> DataFrame:
    """Daily spend rebuilt from the warehouse item table."""
    return warehouse.outcome_from_lines(read_record_items(spark, data_root))


def warehouse_daily_reconcile(spark: SparkSession, data_root: str) -> DataFrame:
    """Store-days where the daily table and the item table disagree."""
    return warehouse.warehouse_daily_reconcile(read_record_items(spark, data_root), read_outcome_daily(spark, data_root))


def source_warehouse_reconcile(spark: SparkSession, data_root: str) -> DataFrame:
    """Bills missing, stale or orphaned in the warehouse item table."""
    return warehouse.source_warehouse_reconcile(read_bills(spark, data_root), read_record_items(spark, data_root))


def missed_at_mark(spark: SparkSession, data_root: str) -> DataFrame:
    """Eligible bills changed exactly at the mark and never loaded."""
    return warehouse.missed_at_mark(read_bills(spark, data_root), read_record_items(spark, data_root))


def bill_total_mismatch(spark: SparkSession, data_root: str) -> DataFrame:
    """Bills whose line totals do not add up to the amount due."""
    return warehouse.bill_total_mismatch(read_bills(spark, data_root))


def restated_store_days(spark: SparkSession, data_root: str) -> DataFrame:
    """Store-days whose spend changed between bills' first and newest archived versions."""
    return warehouse.restated_store_days(read_archive(spark, data_root))


def item_category_model(spark: SparkSession, data_root: str) -> DataFrame:
    """A learned spend category for every named line whose label maps to none."""
    return models.propose_categories(keyed_bill_items(spark, data_root))


def store_spend_segments(spark: SparkSession, data_root: str) -> DataFrame:
    """Store segments by how spend divides across categories."""
    return models.store_spend_segments(_daily(spark, data_root))


def store_spend_forecast(spark: SparkSession, data_root: str) -> DataFrame:
    """Each store's forecast daily spend for the week after its last day."""
    return models.store_spend_forecast(_daily(spark, data_root))


def bill_version_history(spark: SparkSession, data_root: str) -> DataFrame:
    """Every archived version of every bill, how long it was valid and what it changed."""
    return warehouse.bill_version_history(read_archive(spark, data_root))


def unusual_store_days(spark: SparkSession, data_root: str) -> DataFrame:
    """Days on which a store spent far more than in the ninety days before."""
    return trends.unusual_store_days(_daily(spark, data_root))


def monthly_price_change(spark: SparkSession, data_root: str) -> DataFrame:
    """How prices of the same goods moved from month to month in each category."""
    return trends.monthly_price_change(_lines(spark, data_root))


def missing_regular_expenses(spark: SparkSession, data_root: str) -> DataFrame:
    """Expenses that a store had three months in a row and then did not enter for a month."""
    return trends.missing_regular_expenses(_daily(spark, data_root), read_bills(spark, data_root))


def spend_entry_delay(spark: SparkSession, data_root: str) -> DataFrame:
    """How complete a month's spend is after each month of waiting for late entries."""
    return trends.spend_entry_delay(lines.bill_lines(read_bills(spark, data_root), carry=("created_at",)))


def cheaper_suppliers(spark: SparkSession, data_root: str) -> DataFrame:
    """Goods that a store could have bought cheaper from another supplier in the same month."""
    return trends.cheaper_suppliers(_lines(spark, data_root))


def true_item_costs(spark: SparkSession, data_root: str) -> DataFrame:
    """Bill lines with their part of the bill's discount, service, transport and VAT."""
    bills = read_bills(spark, data_root).withColumn("amount_due", F.col("total_price"))
    return trends.true_item_costs(lines.bill_lines(bills, line_numbers=True, carry=("amount_due",)))
