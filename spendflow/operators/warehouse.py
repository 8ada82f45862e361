"""Maintenance and reconciliation of the warehouse tables.

Merges, retractions and reconciliations are joins keyed on ``bill_id`` or
``(store_id, date)``. Where one side is small by construction (the bills
changed exactly at the mark, say) it is written as a semi-join so adaptive
execution can broadcast it once its real size is known.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.items import items_readable, json_number, parse_items
from spendflow.operators.filters import drop_placeholder_dates, eligible_bills, eligible_condition, spend_condition, with_computed
from spendflow.operators.incremental import instants
from spendflow.operators.lines import staged_lines
from spendflow.operators.outcome import daily_outcome
from spendflow.schemas import ARCHIVE_COLUMNS, BILL_COLUMNS, DAILY_COLUMNS, LINE_COLUMNS, OUTCOME_COLUMNS, RAW_COLUMNS

RECONCILE_TOLERANCE = 0.01
RESTATEMENT_TOLERANCE = 0.005


def latest_bill_versions(archive: DataFrame) -> DataFrame:
    """The newest extracted version of each bill: greatest ``updated_at``, then ``extract_timestamp``.

    Written as a ``max`` over a struct that leads with the two ordering
    columns, so Spark keeps one candidate per bill per task before the
    shuffle; a bill with many archived copies costs no more than one.
    """
    rest = [c for c in ARCHIVE_COLUMNS if c not in ("updated_at", "extract_timestamp")]
    best = F.max(F.struct("updated_at", "extract_timestamp", *rest)).alias("_v")
    return archive.groupBy("id").agg(best).select(*[F.col(f"_v.{c}").alias(c) for c in ARCHIVE_COLUMNS])


def _newest_extracts(archive: DataFrame) -> DataFrame:
    """One row per version of a bill, its ``id`` and ``updated_at``: the one extracted last."""
    rest = [c for c in ARCHIVE_COLUMNS if c not in ("id", "updated_at", "extract_timestamp")]
    versions = archive.groupBy("id", "updated_at").agg(F.max(F.struct("extract_timestamp", *rest)).alias("_v"))
    return versions.select("id", "updated_at", *[F.col(f"_v.{c}").alias(c) for c in ["extract_timestamp", *rest]])


def bill_version_history(archive: DataFrame) -> DataFrame:
    """Every archived version of every bill, until when it was valid and which columns it changed.

    NULL equals NULL. A NULL issuer on either side is no change, since some runs were
    written without that column. A bill's first version changes nothing.
    """
    order = Window.partitionBy("id").orderBy("updated_at")
    compared = [c for c in BILL_COLUMNS if c not in ("id", "updated_at")]
    versions = _newest_extracts(archive).select(
        *RAW_COLUMNS,
        F.row_number().over(order).alias("version"),
        F.lead("updated_at").over(order).alias("valid_to"),
        F.lag(F.struct(*compared)).over(order).alias("_before"),
    )

    def differs(name: str):
        before = F.col(f"_before.{name}")
        known = before.isNotNull() & F.col(name).isNotNull() if name == "issuer" else F.lit(True)
        return F.when(known & ~before.eqNullSafe(F.col(name)), name)

    names = F.array_compact(F.array(*[differs(c) for c in compared]))
    changed = F.when(F.col("version") > 1, names).otherwise(F.array().cast("array<string>"))
    return versions.select(*RAW_COLUMNS, "version", "valid_to", changed.alias("changed"))


def upsert_lines(items: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Replace every line of each bill present in ``source_lines`` by the source lines.

    Other bills keep all their rows, repeats included.
    """
    replaced = source_lines.select("bill_id").distinct()
    kept = items.join(replaced, "bill_id", "left_anti")
    return kept.select(*LINE_COLUMNS).unionByName(source_lines.select(*LINE_COLUMNS))


def retract_deleted(items: DataFrame, bills: DataFrame) -> DataFrame:
    """Drop the lines of bills that were soft-deleted in the application."""
    deleted = bills.where(F.col("deleted_at").isNotNull()).select(F.col("id").alias("bill_id"))
    return items.join(deleted, "bill_id", "left_anti").select(*LINE_COLUMNS)


def dedupe_lines(items: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in all columns (NULL equal to NULL)."""
    return items.dropDuplicates()


def compact_daily(daily: DataFrame) -> DataFrame:
    """One row per store-day from partial daily rows, exact repeats counted once."""
    sums = [F.sum(c).alias(c) for c in OUTCOME_COLUMNS + ["total"]]
    return (
        daily.dropDuplicates()
        .groupBy("store_id", "date")
        .agg(*sums, F.max("process_timestamp").alias("process_timestamp"))
        .select(*DAILY_COLUMNS)
    )


def outcome_from_lines(items: DataFrame, at: datetime | None = None) -> DataFrame:
    """Daily spend rebuilt from warehouse lines, exact repeated rows counted once.

    Repeats are removed by whole rows, which spreads a busy store-day over all
    tasks; its sums are then combined per task before they are shuffled.
    """
    return daily_outcome(items.where(spend_condition()).dropDuplicates(), at)


def warehouse_daily_reconcile(items: DataFrame, daily: DataFrame) -> DataFrame:
    """Store-days where the daily table and the spend rebuilt from lines disagree or one is absent."""
    rebuilt = outcome_from_lines(items).select("store_id", "date", F.col("total").alias("items_total"))
    loaded = compact_daily(daily).select("store_id", "date", F.col("total").alias("daily_total"))
    both = rebuilt.join(loaded, ["store_id", "date"], "full_outer")
    diff = F.col("items_total") - F.col("daily_total")
    one_missing = F.col("items_total").isNull() != F.col("daily_total").isNull()
    return both.select("store_id", "date", "items_total", "daily_total", diff.alias("diff")).where(
        one_missing | (F.abs(F.col("diff")) > RECONCILE_TOLERANCE)
    )


def missed_at_mark(bills: DataFrame, items: DataFrame) -> DataFrame:
    """Eligible bills changed exactly at the mark that have no line in the item table.

    A strictly-later extract will never pick them up. The mark is joined as a
    one-row frame, and the few candidates are checked against the item table
    with a semi-join on their ids.
    """
    mark = items.agg(F.max("updated_at").alias("_mark"))
    at_mark = eligible_bills(bills).join(mark, F.col("updated_at") == F.col("_mark")).select(
        "id", "store_id", "updated_at"
    )
    present = items.select(F.col("bill_id").alias("id")).join(at_mark.select("id"), "id", "left_semi")
    return at_mark.join(present.distinct(), "id", "left_anti")


def source_warehouse_reconcile(bills: DataFrame, items: DataFrame) -> DataFrame:
    """Bills missing from, stale in or orphaned in the warehouse item table.

    The window is the range of change times the item table holds. A source
    bill is an eligible bill changed inside it: ``missing`` without lines,
    ``stale`` when its newest loaded version is older. A bill id with lines
    whose bill is absent or not eligible is an ``orphan``.
    """
    loaded = items.groupBy("bill_id").agg(F.max("updated_at").alias("loaded_at"))
    src = bills.select(
        F.col("id").alias("bill_id"), F.col("updated_at").alias("source_updated_at"), eligible_condition().alias("_ok")
    )
    lo, hi = instants(items, F.min("updated_at"), F.max("updated_at"))
    joined = src.join(loaded, "bill_id", "full_outer")
    in_window = F.col("_ok") & F.col("source_updated_at").between(F.lit(lo), F.lit(hi))
    status = (
        F.when(in_window & F.col("loaded_at").isNull(), "missing")
        .when(in_window & (F.col("loaded_at") < F.col("source_updated_at")), "stale")
        .when(F.col("loaded_at").isNotNull() & ~F.coalesce(F.col("_ok"), F.lit(False)), "orphan")
    )
    return joined.select("bill_id", status.alias("status"), "source_updated_at", "loaded_at").where(
        F.col("status").isNotNull()
    )


def _element_total(item):
    return F.coalesce(json_number(item["total"]), json_number(item["price"]), F.lit(0.0))


def bill_total_mismatch(bills: DataFrame) -> DataFrame:
    """Loadable bills whose item totals do not add up to the amount due.

    Only bills expanded from a list with elements or from one object count.
    The line totals are summed inside each bill's parsed array, so the report
    needs no shuffle at all.
    """
    loadable = drop_placeholder_dates(eligible_bills(bills).where(F.col("updated_at").isNotNull()))
    parsed = F.col("_list")
    sums = F.aggregate(F.transform(parsed, _element_total), F.lit(0.0), lambda acc, v: acc + v)
    lines_total = F.when(items_readable(parsed) & (F.size(parsed) > 0), sums)
    diff = F.col("lines_total") - F.col("total_price")
    return (
        with_computed(loadable.withColumn("_list", parse_items("items")), "lines_total", lines_total)
        .where(F.col("lines_total").isNotNull())
        .select(F.col("id").alias("bill_id"), "store_id", "total_price", "lines_total", diff.alias("diff"))
        .where(F.col("total_price").isNull() | (F.abs(F.col("diff")) > RECONCILE_TOLERANCE))
    )


def restated_store_days(archive: DataFrame) -> DataFrame:
    """Per store-day, spend of bills' first archived versions against their newest versions.

    Only bills with two or more versions count; a version is the latest
    extract of one ``(id, updated_at)``.
    """
    versions = _newest_extracts(archive)
    span = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("updated_at").alias("_old"), F.max("updated_at").alias("_new")
    )
    ends = versions.join(span.where(F.col("_n") >= 2), "id").where(
        (F.col("updated_at") == F.col("_old")) | (F.col("updated_at") == F.col("_new"))
    )
    side = F.when(F.col("updated_at") == F.col("_new"), "new").otherwise("old")
    counted = staged_lines(ends.withColumn("_side", side), carry=("_side",)).where(spend_condition())
    sums = counted.groupBy("store_id", "date").agg(
        F.coalesce(F.sum(F.when(F.col("_side") == "old", F.col("total"))), F.lit(0.0)).alias("old_total"),
        F.coalesce(F.sum(F.when(F.col("_side") == "new", F.col("total"))), F.lit(0.0)).alias("new_total"),
    )
    delta = F.col("new_total") - F.col("old_total")
    return sums.select("store_id", "date", "old_total", "new_total", delta.alias("delta")).where(
        F.abs(F.col("delta")) > RESTATEMENT_TOLERANCE
    )
