"""Data-quality profiles and the quarantine of bills that cannot load cleanly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.dates import bill_date, date_text_class, is_placeholder_date
from spendflow.functions.items import items_readable, items_shape, parse_items
from spendflow.operators.filters import eligible_bills, with_computed


def date_text_profile(bills: DataFrame) -> DataFrame:
    """Bills per form of typed receipt day, and how many of each parse to a date."""
    parsed = F.when(~is_placeholder_date("date") & bill_date("date").isNotNull(), 1)
    return (
        bills.select(date_text_class("date").alias("class"), parsed.alias("_parsed"))
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("bills"), F.count("_parsed").alias("parsed"))
        .select("class", "bills", "parsed", (F.col("bills") - F.col("parsed")).alias("unparsed"))
    )


def item_json_profile(bills: DataFrame) -> DataFrame:
    """Bills per shape of the items text, and how many item objects each shape holds."""
    parsed = bills.select("items", parse_items("items").alias("_list"))
    shaped = parsed.select(items_shape("items", "_list").alias("shape"), F.size("_list").alias("_size"))
    return (
        shaped.withColumn("_objects", F.when(F.col("shape").isin("array", "object"), F.col("_size")).otherwise(0))
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("_objects").cast("bigint").alias("objects"))
    )


def quarantine_reason(parsed: Column):
    """The first check an eligible bill with its ``parsed`` items fails, or NULL when it passes all of them.

    In order: ``placeholder_date``, ``bad_date``, ``bad_items``, ``no_store``,
    ``no_issuer``.
    """
    return (
        F.when(is_placeholder_date("date"), "placeholder_date")
        .when(bill_date("date").isNull(), "bad_date")
        .when(~items_readable(parsed), "bad_items")
        .when(F.col("store_id").isNull(), "no_store")
        .when(F.col("issuer").isNull() | (F.col("issuer") == "unknown"), "no_issuer")
    )


def split_quarantine(bills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eligible bills split into (quarantined ``id, reason`` rows, bills that pass every check)."""
    parsed = eligible_bills(bills).withColumn("_list", parse_items("items"))
    checked = with_computed(parsed, "_reason", quarantine_reason(F.col("_list"))).drop("_list")
    bad = checked.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    good = checked.where(F.col("_reason").isNull()).drop("_reason")
    return bad, good
