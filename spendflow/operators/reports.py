"""Spend reports over daily rows, bill lines and bills.

Every report is a lazy DataFrame built from built-in expressions. Aggregates
are algebraic (sum, count, min, max, sketches) so Spark combines them per task
before shuffling; distinct counts are written as two grouped aggregates rather
than ``countDistinct`` so a hot key is reduced on the map side too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.dates import bill_date, utc_day
from spendflow.operators.filters import eligible_bills, spend_lines
from spendflow.operators.stats import exact_median, top_k_per_group, value_counts
from spendflow.schemas import OUTCOME_COLUMNS

BACKDATED_LIMIT_DAYS = 30


def monthly_spend_by_category(daily: DataFrame) -> DataFrame:
    """Spend per store, month and category, summed from daily rows."""
    sums = [F.sum(c).alias(c) for c in OUTCOME_COLUMNS + ["total"]]
    return daily.groupBy("store_id", F.trunc("date", "month").alias("month")).agg(*sums)


def store_spend_rollup(daily: DataFrame) -> DataFrame:
    """Spend and day count per store by month, by year, overall, and a grand total row."""
    return (
        daily.select("store_id", F.year("date").alias("year"), F.month("date").alias("month"), "total")
        .rollup("store_id", "year", "month")
        .agg(F.sum("total").alias("spend"), F.count(F.lit(1)).alias("days"))
    )


def category_share_by_store(daily: DataFrame) -> DataFrame:
    """Each store's spend per category over the whole period, and its share of the store's total."""
    sums = daily.groupBy("store_id").agg(*[F.sum(c).alias(c) for c in OUTCOME_COLUMNS], F.sum("total").alias("_all"))
    long = sums.unpivot(["store_id", "_all"], OUTCOME_COLUMNS, "category", "spend")
    share = F.when(F.col("_all") != 0, F.col("spend") / F.col("_all"))
    return long.select("store_id", "category", "spend", share.alias("share"))


def top_stores_by_month(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with most spend in each month, ties to the smaller store id."""
    monthly = daily.groupBy(F.trunc("date", "month").alias("month"), "store_id").agg(F.sum("total").alias("spend"))
    ranked = top_k_per_group(monthly, ["month"], [F.desc("spend"), F.asc("store_id")], k)
    return ranked.select("month", F.col("rank").cast("int"), "store_id", "spend")


def top_item_names(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent item names per spend category, with their line count and spend."""
    named = lines.where(F.col("name").isNotNull())
    counts = named.groupBy("type", "name").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("spend"))
    ranked = top_k_per_group(counts, ["type"], [F.desc("lines"), F.desc("spend"), F.asc("name")], k)
    return ranked.select("type", F.col("rank").cast("int"), "name", "lines", "spend")


def issuer_spend(lines: DataFrame) -> DataFrame:
    """Bills, lines and spend per store and supplier, over the lines the daily table counts."""
    per_bill = (
        spend_lines(lines)
        .groupBy("store_id", "issuer", "bill_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("spend"))
    )
    return per_bill.groupBy("store_id", "issuer").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("lines").alias("lines"), F.sum("spend").alias("spend")
    )


def running_store_spend(daily: DataFrame) -> DataFrame:
    """Each daily row with the store's cumulative spend up to and including that day.

    A store has at most one row per calendar day, so a window partition holds
    at most the days of the covered period, however many bills there are.
    """
    w = Window.partitionBy("store_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("store_id", "date", "total", F.sum("total").over(w).alias("running_total"))


def trailing_week_spend(daily: DataFrame) -> DataFrame:
    """Spend and active days over the seven calendar days ending on each row's day."""
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.withColumn("_day", day_no).select(
        "store_id",
        "date",
        F.sum("total").over(w).alias("week_total"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days"),
    )


def unit_price_stats(lines: DataFrame) -> DataFrame:
    """Line count, price range and exact median price per item name and unit (priced lines only)."""
    counts = value_counts(lines.where(F.col("price") > 0), ["name", "unit"], "price")
    stats = counts.groupBy("name", "unit").agg(
        F.sum("rows").alias("lines"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    medians = exact_median(counts, ["name", "unit"], "price", "median_price")
    return stats.join(medians, [stats.name.eqNullSafe(medians.name), stats.unit.eqNullSafe(medians.unit)]).select(
        stats.name, stats.unit, "lines", "min_price", "max_price", "median_price"
    )


def items_per_bill(lines: DataFrame) -> DataFrame:
    """How many bills have each number of lines."""
    per_bill = lines.groupBy("bill_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_bill.groupBy("lines").agg(F.count(F.lit(1)).alias("bills"))


def charges_summary(bills: DataFrame) -> DataFrame:
    """Header amounts of eligible bills per store and month of entry."""
    amounts = ["price", "discount_price", "service_price", "transport_price", "vat_price", "total_price"]
    return (
        eligible_bills(bills)
        .groupBy("store_id", F.trunc(utc_day("created_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("bills"), *[F.sum(c).alias(c) for c in amounts])
    )


def edit_latency(bills: DataFrame) -> DataFrame:
    """Per store: live bills, how many were edited after entry, and the median hours to the edit."""
    live = bills.where(F.col("updated_at").isNotNull() & F.col("deleted_at").isNull())
    edited = F.col("updated_at") > F.col("created_at")
    hours = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    counts = value_counts(live.select("store_id", F.when(edited, hours).alias("hours")), ["store_id"], "hours")
    stores = counts.groupBy("store_id").agg(
        F.sum("rows").alias("bills"),
        F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), F.col("rows"))), F.lit(0)).alias("edited"),
    )
    medians = exact_median(counts, ["store_id"], "hours", "median_hours")
    return stores.join(medians, stores.store_id.eqNullSafe(medians.store_id), "left").select(
        stores.store_id, "bills", "edited", "median_hours"
    )


def backdated_bills(bills: DataFrame, limit_days: int = BACKDATED_LIMIT_DAYS) -> DataFrame:
    """Eligible bills entered more than ``limit_days`` after their receipt day."""
    dated = eligible_bills(bills).select("id", "store_id", bill_date("date").alias("bill_date"), "created_at")
    late = F.datediff(utc_day("created_at"), F.col("bill_date"))
    return (
        dated.where(F.col("bill_date").isNotNull())
        .select("id", "store_id", "bill_date", "created_at", late.cast("int").alias("days_late"))
        .where(F.col("days_late") > limit_days)
    )


def duplicate_bill_entries(bills: DataFrame) -> DataFrame:
    """Groups of live bills equal in store, date text, issuer, items and amount due."""
    keys = ["store_id", "date", "issuer", "items", "total_price"]
    return (
        bills.where(F.col("deleted_at").isNull())
        .groupBy(*keys)
        .agg(
            F.min("id").alias("first_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_id", "ids", "copies")
    )


def issuer_form(c):
    """Issuer text with outer white space removed, inner runs made one space, lower-cased."""
    squeezed = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(squeezed)


def issuer_text_variants(bills: DataFrame) -> DataFrame:
    """Supplier names that differ only in case or white space, with their raw spellings."""
    per_spelling = (
        bills.where(F.col("issuer").isNotNull())
        .groupBy("issuer")
        .agg(F.count(F.lit(1)).alias("bills"))
        .withColumn("form", issuer_form(F.col("issuer")))
    )
    return (
        per_spelling.groupBy("form")
        .agg(F.sort_array(F.collect_list("issuer")).alias("spellings"), F.sum("bills").alias("bills"))
        .where(F.size("spellings") >= 2)
    )


def archive_run_summary(archive: DataFrame) -> DataFrame:
    """Rows, distinct bills, change-time and extract-time ranges, and NULL issuers per archived run."""
    per_bill = archive.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
        F.min("extract_timestamp").alias("extracted_from"),
        F.max("extract_timestamp").alias("extracted_to"),
        F.count(F.when(F.col("issuer").isNull(), 1)).alias("issuer_nulls"),
    )
    return per_bill.groupBy("run_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("bills"),
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
        F.min("extracted_from").alias("extracted_from"),
        F.max("extracted_to").alias("extracted_to"),
        F.sum("issuer_nulls").alias("issuer_nulls"),
    )


def approx_distinct_item_names(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct item names per store (1% relative standard deviation)."""
    return lines.groupBy("store_id").agg(F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate"))


def approx_daily_spend_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days and sketch-based median, 90th and 99th percentile of each store's daily spend."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("store_id").agg(F.count(F.lit(1)).alias("days"), q.alias("_q")).select(
        "store_id", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def frequent_item_names(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Item names making up at least ``share`` of all named lines, with their line counts."""
    named = lines.where(F.col("name").isNotNull()).select("name")
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= share * total).select(
        "name", F.col("lines").cast("double").alias("lines_estimate")
    )


def audit_sample(bills: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of eligible bills.

    Each bill is kept when a seeded hash of its id falls below ``fraction``,
    so the choice depends only on the id and the seed, not on partitioning.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return eligible_bills(bills).where(unit < fraction)
