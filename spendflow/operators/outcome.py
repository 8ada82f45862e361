"""Daily spend per store: the warehouse's pivot of line totals by category.

The pivot is written as one conditional sum per spend column instead of
``pivot("type")``: the category list is fixed, so there is no extra job to
discover values, and the plan is a single partial + final hash aggregate
around one exchange on ``(store_id, date)``.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.operators.filters import spend_lines
from spendflow.operators.lines import run_time
from spendflow.schemas import DAILY_COLUMNS, OUTCOME_COLUMNS


def pivot_spend(lines: DataFrame, keys: tuple[str, ...] = ("store_id", "date")) -> DataFrame:
    """Sum ``total`` per key and spend category, one column per category (0.0 when absent)."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("type") == c, F.col("total"))), F.lit(0.0)).alias(c) for c in OUTCOME_COLUMNS
    ]
    return lines.groupBy(*keys).agg(*sums)


def row_total(df: DataFrame, columns: list[str] = OUTCOME_COLUMNS) -> DataFrame:
    """Add ``total``, the sum across the spend columns."""
    return df.withColumn("total", reduce(add, [F.col(c) for c in columns]))


def daily_outcome(lines: DataFrame, at: datetime | None = None) -> DataFrame:
    """One row per store and receipt day with spend per category, its total and the run time.

    Only lines with a known issuer and a parsed day count. No such lines give
    an empty result with the full schema.
    """
    at = at if at is not None else run_time()
    pivoted = row_total(pivot_spend(spend_lines(lines)))
    return pivoted.withColumn("process_timestamp", F.lit(at).cast("timestamp")).select(*DAILY_COLUMNS)
