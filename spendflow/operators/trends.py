"""Reports that compare spend and prices over time.

Each first adds lines up per store or item and month or day, so what a window or
join then moves is small, however many lines a store or an item has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.dates import utc_day
from spendflow.operators.filters import spend_condition, spend_lines
from spendflow.operators.reports import issuer_form, monthly_spend_by_category
from spendflow.schemas import OUTCOME_COLUMNS

LEAST_EXCESS = 0.01
LEAST_SAVING = 0.01
SAME_PRICE = 0.0001


def unusual_store_days(daily: DataFrame, days: int = 90, least_days: int = 10, deviations: float = 3.0) -> DataFrame:
    """Store-days with far more spend than the store's days in the ``days`` calendar days before.

    A day is flagged when its total lies more than ``deviations`` standard deviations
    above the mean of at least ``least_days`` earlier days with spend rows.
    """
    dated = daily.select("store_id", "date", "total", F.unix_date("date").alias("_day"))
    before = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-days, -1)
    compared = dated.select(
        "store_id", "date", "total",
        F.avg("total").over(before).alias("usual_mean"),
        F.stddev_samp("total").over(before).alias("usual_deviation"),
        F.count("total").over(before).alias("_days"),
    )
    usual = F.col("usual_mean") + deviations * F.col("usual_deviation")
    return compared.where((F.col("_days") >= least_days) & (F.col("total") > usual + LEAST_EXCESS)).drop("_days")


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def _priced(lines: DataFrame) -> DataFrame:
    """Lines with a day, a name, a price and an amount: those that tell what goods cost."""
    return lines.where("date IS NOT NULL AND name <> '' AND price > 0 AND amount > 0")


def monthly_price_change(lines: DataFrame) -> DataFrame:
    """Per category and month, how prices moved for goods bought in the month and the one before.

    ``price_ratio`` is what the earlier month's quantities of these goods cost at this
    month's prices, over what they cost then. Goods are told apart by category, name and unit.
    """
    goods = _priced(lines).groupBy("type", "name", "unit", _month()).agg(
        F.sum("amount").alias("_quantity"), (F.sum(F.col("price") * F.col("amount")) / F.sum("amount")).alias("_price")
    )
    by_good = Window.partitionBy("type", "name", "unit").orderBy("month")
    earlier = F.lag(F.struct("month", "_quantity", "_price")).over(by_good)
    pairs = goods.withColumn("_before", earlier).where(F.col("_before.month") == F.add_months("month", -1))
    return pairs.groupBy("type", "month").agg(
        F.count(F.lit(1)).alias("items"),
        (F.sum(F.col("_before._quantity") * F.col("_price")) / F.sum(F.col("_before._quantity") * F.col("_before._price")))
        .alias("price_ratio"),
    )


def missing_regular_expenses(daily: DataFrame, bills: DataFrame, months: int = 3) -> DataFrame:
    """Categories a store spent on in each of ``months`` calendar months in a row, but not in the next.

    A month without any row of the store counts as one without spend. Months from
    the one of the newest bill entry on are unfinished and never reported.
    """
    spend = monthly_spend_by_category(daily).unpivot(["store_id", "month"], OUTCOME_COLUMNS, "category", "spend")
    in_order = Window.partitionBy("store_id", "category").orderBy("month")
    regular = spend.where("spend > 0").select(
        "store_id", "category",
        F.add_months("month", 1).alias("month"),
        F.lag("month", months - 1).over(in_order).alias("_first"),
        F.lead("month").over(in_order).alias("_next"),
        F.avg("spend").over(in_order.rowsBetween(1 - months, 0)).alias("usual_spend"),
    )
    unfinished = bills.agg(F.trunc(utc_day(F.max("created_at")), "month").alias("_unfinished"))  # one row
    gaps = (F.col("_first") == F.add_months("month", -months)) & ~F.col("month").eqNullSafe(F.col("_next"))
    return regular.where(gaps).join(F.broadcast(unfinished), F.col("month") < F.col("_unfinished")).select(
        "store_id", "category", "month", "usual_spend"
    )


def spend_entry_delay(lines: DataFrame) -> DataFrame:
    """How much of a receipt month's spend was entered by each month of waiting.

    ``lines`` carry the ``created_at`` of their bill. Bills entered before their receipt
    month count with a negative delay.
    """
    entered = utc_day("created_at")
    late = (F.year(entered) - F.year("date")) * 12 + F.month(entered) - F.month("date")
    spend = spend_lines(lines).groupBy(_month(), late.alias("months_late")).agg(F.sum("total").alias("spend"))
    month = Window.partitionBy("month")
    whole = F.sum("spend").over(month)
    so_far = F.sum("spend").over(month.orderBy("months_late").rowsBetween(Window.unboundedPreceding, 0))
    return spend.select("month", "months_late", "spend", F.when(whole != 0, so_far / whole).alias("share_so_far"))


def cheaper_suppliers(lines: DataFrame) -> DataFrame:
    """Goods each store could have bought cheaper from another supplier in the same month, and the saving.

    A supplier's price is its average over all stores. Spellings of a supplier that differ
    in case or white space count as one. Of suppliers with the same price the first by name is given.
    """
    item = ["name", "unit", "month"]
    bought = _priced(lines.where(spend_condition())).groupBy("store_id", "name", "unit", _month(), issuer_form("issuer").alias("_supplier"))
    bought = bought.agg(F.sum("amount").alias("quantity"), F.sum(F.col("price") * F.col("amount")).alias("paid"))
    offers = bought.where("_supplier NOT IN ('', 'unknown')").groupBy(*item, "_supplier").agg(
        (F.sum("paid") / F.sum("quantity")).alias("_price")
    )
    lowest = F.min("_price").over(Window.partitionBy(*item))
    cheapest = offers.withColumn("cheapest_price", lowest).where(F.col("_price") < F.col("cheapest_price") + SAME_PRICE)
    cheapest = cheapest.groupBy(*item).agg(
        F.min("_supplier").alias("cheapest_supplier"), F.first("cheapest_price").alias("cheapest_price")
    )
    stores = bought.groupBy("store_id", *item).agg(F.sum("quantity").alias("quantity"), F.sum("paid").alias("paid"))
    saving = F.col("paid") - F.col("quantity") * F.col("cheapest_price")
    return stores.join(cheapest, item).select(
        "store_id", *item, "quantity", "paid", "cheapest_supplier", "cheapest_price", saving.alias("saving")
    ).where(F.col("saving") > LEAST_SAVING)


def true_item_costs(lines: DataFrame) -> DataFrame:
    """Each line's part of the amount due on its bill, in proportion to the line totals.

    ``lines`` carry ``line_no`` and ``amount_due``. Lines whose totals add up to nothing
    share the amount evenly; without an amount due a line costs its total.
    """
    bill = Window.partitionBy("bill_id")
    whole, due = F.sum("total").over(bill), F.col("amount_due")
    cost = (
        F.when(due.isNull(), F.col("total"))
        .when(F.abs(whole) < 0.005, due / F.count(F.lit(1)).over(bill))
        .otherwise(F.col("total") * due / whole)
    )
    return lines.select("bill_id", "line_no", "store_id", "date", "type", "total", cost.alias("cost"))
