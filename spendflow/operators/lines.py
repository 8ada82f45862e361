"""Expand bills into warehouse line items.

One bill becomes one row per element of its JSON item list. The plan is
Filter -> Project (one ``from_json``) -> Generate -> Project: no shuffle and
no Python, so it scales with the number of input files.

Bills whose list cannot be expanded still yield one line each, so that no
spend silently disappears:

* an empty array gives a line named after the issuer carrying the bill's
  ``total_price`` (0.0 when NULL);
* NULL, malformed or JSON-null text, or an array holding a non-object, gives
  one all-default line with total 0.0.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.dates import bill_date, repaired_date_text
from spendflow.functions.items import category_of, items_readable, json_number, parse_items
from spendflow.operators.filters import drop_placeholder_dates, eligible_bills
from spendflow.schemas import ITEMS_JSON_SCHEMA, LINE_COLUMNS

_ITEMS, _EMPTY, _UNREADABLE = "items", "empty", "unreadable"


def run_time() -> datetime:
    """The time a run starts, used for every timestamp that run stamps."""
    return datetime.now(timezone.utc)


def _case(kind: Column, items: Column, empty: Column, unreadable: Column) -> Column:
    return F.when(kind == _ITEMS, items).when(kind == _EMPTY, empty).otherwise(unreadable)


def expand_items(
    bills: DataFrame,
    at: datetime | None = None,
    missing_unit: str = "",
    parse_dates: bool = True,
    line_numbers: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Lines of bills that were already selected for loading.

    ``missing_unit`` is the unit of an element without one (or with JSON
    null), including the line of unreadable items; ``parse_dates=False``
    keeps the repaired date text instead of a date. ``extract_timestamp`` is
    the row's own when the input has one, else the run time ``at``.
    ``line_numbers`` adds ``line_no``, the 1-based position of the element;
    ``carry`` names input columns to pass through to every line.
    """
    at = at if at is not None else run_time()
    at_col = F.lit(at).cast("timestamp")
    cols = set(bills.columns)
    issuer = F.col("issuer") if "issuer" in cols else F.lit(None).cast("string")
    extract_ts = F.col("extract_timestamp") if "extract_timestamp" in cols else at_col

    parsed_once = bills.select(
        F.col("id").alias("bill_id"),
        F.coalesce(F.col("store_id"), F.lit(0)).cast("bigint").alias("store_id"),
        (bill_date("date") if parse_dates else repaired_date_text("date")).alias("date"),
        issuer.alias("issuer"),
        F.col("total_price"),
        F.col("updated_at"),
        extract_ts.alias("extract_timestamp"),
        parse_items("items").alias("_parsed"),
        *carry,
    )
    parsed = F.col("_parsed")
    kind = F.when(items_readable(parsed), F.when(F.size(parsed) == 0, _EMPTY).otherwise(_ITEMS)).otherwise(
        _UNREADABLE
    )
    no_element = F.array(F.lit(None).cast(ITEMS_JSON_SCHEMA.elementType))
    kinded = parsed_once.withColumn("_kind", kind)
    staged = kinded.withColumn(
        "_elements", F.when(F.col("_kind") == _ITEMS, parsed).otherwise(no_element)
    ).drop("_parsed")
    # Every bill has an element; the outer form spares a filter that would parse the text again.
    exploded = staged.select("*", F.posexplode_outer("_elements").alias("_pos", "_item")).drop("_elements")

    k = F.col("_kind")
    item = F.col("_item")
    price = F.coalesce(json_number(item["price"]), F.lit(0.0))
    out = exploded.select(
        "bill_id",
        "store_id",
        "date",
        "issuer",
        _case(k, F.coalesce(item["name"], F.lit("")), F.col("issuer"), F.lit("")).alias("name"),
        _case(k, F.coalesce(json_number(item["amount"]), F.lit(1.0)), F.lit(1.0), F.lit(1.0)).alias("amount"),
        _case(k, F.coalesce(item["unit"], F.lit(missing_unit)), F.lit(""), F.lit(missing_unit)).alias("unit"),
        _case(k, price, F.lit(0.0), F.lit(0.0)).alias("price"),
        _case(
            k,
            F.coalesce(json_number(item["total"]), price),
            F.coalesce(F.col("total_price"), F.lit(0.0)),
            F.lit(0.0),
        ).alias("total"),
        _case(k, category_of(item["type"]), F.lit("none"), F.lit("none")).alias("type"),
        "updated_at",
        "extract_timestamp",
        at_col.alias("transform_timestamp"),
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *carry,
    )
    return out.select(*LINE_COLUMNS, *(["line_no"] if line_numbers else []), *carry)


def staged_lines(
    raw: DataFrame,
    at: datetime | None = None,
    missing_unit: str = "",
    parse_dates: bool = True,
    line_numbers: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Lines of extracted rows: placeholder dates dropped, then expanded.

    No eligibility or change-time test is repeated; the rows are taken as
    already extracted.
    """
    return expand_items(drop_placeholder_dates(raw), at, missing_unit, parse_dates, line_numbers, carry)


def bill_lines(
    bills: DataFrame,
    at: datetime | None = None,
    missing_unit: str = "",
    parse_dates: bool = True,
    line_numbers: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Lines of the application bills the warehouse should load.

    Keeps eligible bills with a change time and a usable date text, then
    expands their items.
    """
    loadable = eligible_bills(bills).where(F.col("updated_at").isNotNull())
    return staged_lines(loadable, at, missing_unit, parse_dates, line_numbers, carry)


def clean_bill_dates(bills: DataFrame) -> DataFrame:
    """``id``, the date text as stored and the parsed ``bill_date`` of each usable bill."""
    return drop_placeholder_dates(bills).select(
        "id", F.col("date").alias("date_text"), bill_date("date").alias("bill_date")
    )


def repair_date_text(bills: DataFrame) -> DataFrame:
    """``id``, the date text as stored and its ``repaired`` form, as the second job stores dates."""
    return drop_placeholder_dates(bills).select(
        "id", F.col("date").alias("date_text"), repaired_date_text("date").alias("repaired")
    )
