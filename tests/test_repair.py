"""Repair, take-back, erasure and month rewrites of warehouse tables made up for the test."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fixture_bills import ROWS, bills_frame
from spendflow.operators.lines import bill_lines
from spendflow.operators.outcome import daily_outcome
from spendflow.plans import jobs, month_table
from spendflow.schemas import DAILY_COLUMNS, DAILY_SCHEMA, LINE_COLUMNS, LINE_SCHEMA
from spendflow.sources.lake import append_load, read_table

LINE_VALUES = [c for c in LINE_COLUMNS if c not in ("extract_timestamp", "transform_timestamp")]
DAILY_VALUES = [c for c in DAILY_COLUMNS if c != "process_timestamp"]


def values(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


@pytest.fixture()
def damaged(spark, scratch):
    """Bills 1 to 9 loaded twice, bill 5 also in an older version, bill 6 missing, and a bill that never was."""
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    lines = bill_lines(bills_frame(spark, ROWS[:9])).where("bill_id <> 6")
    older = lines.where("bill_id = 5").withColumn("updated_at", F.expr("updated_at - INTERVAL 10 SECONDS"))
    ghost = lines.where("bill_id = 2").withColumn("bill_id", F.lit(404).cast("long"))
    for load_id, rows in {"a": lines, "b": lines.union(older).union(ghost)}.items():
        append_load(spark, rows, wh.items, load_id, LINE_SCHEMA)
        append_load(spark, daily_outcome(rows), wh.daily, load_id, DAILY_SCHEMA)
    return wh


def expected_lines(spark, wh):
    changed = [r.updated_at for r in read_table(spark, wh.items, LINE_SCHEMA).select("updated_at").collect()]
    return bill_lines(bills_frame(spark)).where(F.col("updated_at").between(F.lit(min(changed)), F.lit(max(changed))))


def test_a_rewritten_month_leaves_files_of_other_months_alone(spark, scratch):
    name, lines = f"lines_{uuid.uuid4().hex[:8]}", bill_lines(bills_frame(spark))
    stale = lines.withColumn("total", F.lit(-1.0))
    month_table.create_month_table(spark, stale.union(stale), name, f"{scratch}/lines")
    month = F.col("month").eqNullSafe(F.lit(date(2021, 9, 1)))
    files = {r[0] for r in spark.table(name).where(~month).select(F.input_file_name()).distinct().collect()}
    others = values(spark.table(name).where(~month), LINE_COLUMNS)
    assert files and others
    for attempt in range(2):
        got = month_table.rewrite_items_month(spark, bills_frame(spark), name, date(2021, 9, 1), f"{scratch}/new{attempt}")
        assert values(got.where(month), LINE_VALUES) == values(lines.where("trunc(date, 'month') = '2021-09-01'"), LINE_VALUES)
        assert values(got.where(~month), LINE_COLUMNS) == others
        assert {r[0] for r in got.where(~month).select(F.input_file_name()).distinct().collect()} == files
    none = month_table.rewrite_items_month(spark, bills_frame(spark, []), name, date(2021, 9, 1), f"{scratch}/none")
    assert none.where(month).count() == 0
    added = month_table.rewrite_items_month(spark, bills_frame(spark), name, date(1999, 1, 1), f"{scratch}/added")
    assert added.where("month = '1999-01-01'").count() == 0
    spark.sql(f"DROP TABLE {name}")
