"""Row filters on bills and lines.

All of them are plain column predicates, so Catalyst pushes the NULL and
equality tests into the Parquet or JDBC scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.dates import is_placeholder_date


def eligible_condition() -> Column:
    """Bills the warehouse should see: processed, with a receipt image, not soft-deleted."""
    return (F.col("is_analyzed") == 1) & F.col("bill_path").isNotNull() & F.col("deleted_at").isNull()


def eligible_bills(bills: DataFrame) -> DataFrame:
    """Keep bills with ``is_analyzed = 1``, a ``bill_path`` and no ``deleted_at``."""
    return bills.where(eligible_condition())


def drop_placeholder_dates(bills: DataFrame) -> DataFrame:
    """Drop bills whose date text is NULL or contains ``undefined`` or ``null``."""
    return bills.where(~is_placeholder_date("date"))


def changed_since(bills: DataFrame, mark: datetime | None, column: str = "updated_at") -> DataFrame:
    """Keep rows changed strictly after ``mark``; NULL change times never pass.

    With no mark every row with a change time passes, which is how the first
    incremental run loads everything.
    """
    if mark is None:
        return bills.where(F.col(column).isNotNull())
    return bills.where(F.col(column) > F.lit(mark).cast("timestamp"))


def spend_condition() -> Column:
    """Lines that count as a store's spend on a day.

    The issuer must be known (not NULL and not exactly ``unknown``; other
    spellings count) and the receipt day must have parsed.
    """
    return F.col("issuer").isNotNull() & (F.col("issuer") != "unknown") & F.col("date").isNotNull()


def spend_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that the daily spend table sums."""
    return lines.where(spend_condition())


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later filters read instead of working it out again.

    Spark moves filters below plain projections, along with the expressions they
    use, but not below the expansion of a list, here one of a single element.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))
