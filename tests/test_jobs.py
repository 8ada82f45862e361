"""Incremental runs, appends, catch-up and backfill on hand-written bills."""

from __future__ import annotations

import threading
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fixture_bills import ROWS, bills_frame
from spendflow.plans import jobs
from spendflow.schemas import ARCHIVE_SCHEMA, LINE_SCHEMA
from spendflow.sources.lake import loaded_ids, read_table


def test_first_run_then_rerun_appends_nothing(spark, scratch):
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    bills = bills_frame(spark)
    lines, _ = jobs.warehouse_run(spark, bills, wh, scratch)
    assert lines.count() == 18
    assert jobs.read_mark(spark, wh.items) == datetime(2021, 10, 1, 0, 22, tzinfo=timezone.utc)
    again, _ = jobs.warehouse_run(spark, bills, wh, scratch)
    assert again.count() == 0
    assert read_table(spark, wh.items, LINE_SCHEMA).count() == 18
    daily = read_table(spark, wh.daily, jobs.DAILY_SCHEMA)
    assert daily.agg(F.sum("total")).first()[0] == 6426.0


def test_strict_bound_and_two_batches(spark, scratch):
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    first, _ = jobs.warehouse_run(spark, bills_frame(spark, ROWS[:7]), wh, scratch)
    assert first.count() == 8
    second, _ = jobs.warehouse_run(spark, bills_frame(spark), wh, scratch)
    assert sorted({r.bill_id for r in second.collect()}) == [11, 12, 13, 14, 18, 19, 20, 21, 22]
    daily = read_table(spark, wh.daily, jobs.DAILY_SCHEMA).where("store_id = 1 AND date = '2021-09-05'")
    assert sorted(r.total for r in daily.collect()) == [9.5, 430.5]


def test_extract_keeps_money_and_times(spark, scratch):
    raw, path = jobs.extract_changed_bills(spark, bills_frame(spark), f"{scratch}/missing", f"{scratch}/raw")
    assert raw.count() == 19
    assert dict(raw.dtypes)["total_price"] == "double" and dict(raw.dtypes)["updated_at"] == "timestamp"
    assert raw.select("extract_timestamp").distinct().count() == 1


def _archive(spark):
    rows = []
    for run, ids in (("20220101T020000", [1, 2, 3]), ("20220102T020000", [5, 6]), ("20220103T020000", [8, 19])):
        for r in ROWS:
            if r[0] in ids:
                rows.append(r + (datetime(2022, 1, int(run[6:8]), 2, tzinfo=timezone.utc), run))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_catch_up_loads_each_run_once_and_resumes(spark, scratch):
    table = f"{scratch}/items"
    archive = _archive(spark)
    first = jobs.catch_up_archived_runs(spark, archive.where("run_id < '20220102'"), table, scratch)
    assert first.count() == 4
    final = jobs.catch_up_archived_runs(spark, archive, table, scratch)
    assert loaded_ids(spark, table) == ["20220101T020000", "20220102T020000", "20220103T020000"]
    assert final.count() == 4 + 2 + 1
    assert jobs.catch_up_archived_runs(spark, archive, table, scratch).count() == 7


@pytest.fixture(params=["UTC", "Asia/Bangkok"])
def driver_zone(request, monkeypatch):
    """Runs a test with the driver's clock in a time zone."""
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield request.param
    monkeypatch.undo()
    time.tzset()


def test_monthly_backfill_loads_every_line_once(spark, scratch, driver_zone):
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    moved = [r[:15] + (datetime(2021, 9 + (r[0] % 3), 1 + r[0], tzinfo=timezone.utc),) + r[16:] for r in ROWS]
    items = jobs.monthly_backfill(spark, bills_frame(spark, moved), wh, scratch)
    assert items.count() == 18
    assert [i[:12] for i in loaded_ids(spark, wh.items)] == ["month-202109", "month-202110", "month-202111"]
    assert jobs.monthly_backfill(spark, bills_frame(spark, moved), wh, scratch).count() == 18
    late = ROWS[0][:15] + (datetime(2021, 11, 30, tzinfo=timezone.utc),) + ROWS[0][16:]
    assert jobs.monthly_backfill(spark, bills_frame(spark, [*moved, late]), wh, scratch).count() == 20


def test_backfill_stages_months_side_by_side(spark, scratch, monkeypatch):
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    moved = [r[:15] + (datetime(2021, 9 + (r[0] % 3), 1 + r[0], tzinfo=timezone.utc),) + r[16:] for r in ROWS]
    extract, together, marks = jobs.extract_to_raw, threading.Barrier(3), {}

    def waits_for_the_others(spark, source, mark, raw_root, run_id, at):
        marks[run_id[:12]] = mark
        together.wait(timeout=60)
        return extract(spark, source, mark, raw_root, run_id, at)

    monkeypatch.setattr(jobs, "extract_to_raw", waits_for_the_others)
    items = jobs.monthly_backfill(spark, bills_frame(spark, moved), wh, scratch)
    assert items.count() == 18
    newest = {r.m: r.at for r in items.groupBy(F.date_format("updated_at", "yyyyMM").alias("m")).agg(F.unix_seconds(F.max("updated_at")).alias("at")).collect()}
    assert marks["month-202109"] is None
    assert [marks[f"month-{m}"].timestamp() for m in ("202110", "202111")] == [newest["202109"], newest["202110"]]


def test_stopped_backfill_completes_both_tables(spark, scratch, monkeypatch):
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    moved = [r[:15] + (datetime(2021, 9 + (r[0] % 3), 1 + r[0], tzinfo=timezone.utc),) + r[16:] for r in ROWS]
    append, calls = jobs.append_load, []

    def stops_before_fourth(*args):
        calls.append(args)
        if len(calls) == 4:  # the second month's daily rows
            raise InterruptedError
        return append(*args)

    monkeypatch.setattr(jobs, "append_load", stops_before_fourth)
    with pytest.raises(InterruptedError):
        jobs.monthly_backfill(spark, bills_frame(spark, moved), wh, scratch)
    assert jobs.monthly_backfill(spark, bills_frame(spark, moved), wh, scratch).count() == 18
    daily = read_table(spark, wh.daily, jobs.DAILY_SCHEMA)
    assert daily.agg(F.sum("total")).first()[0] == 6426.0


def test_changes_of_the_item_table_leave_other_rows_and_later_loads(spark, scratch):
    wh = jobs.Warehouse(f"{scratch}/items", f"{scratch}/daily")
    jobs.warehouse_run(spark, bills_frame(spark, ROWS[:7]), wh, scratch)
    before = {tuple(r) for r in read_table(spark, wh.items, LINE_SCHEMA).where("bill_id > 2").collect()}
    deleted = bills_frame(spark, [ROWS[0][:16] + (ROWS[0][15],)])
    left = jobs.retract_deleted_bills(spark, deleted, wh.items)
    assert left.where("bill_id = 1").count() == 0 and left.count() == 6
    newest = _archive(spark).where("id = 2").withColumn("total_price", F.lit(7.0))
    after = jobs.upsert_bill_items(spark, newest, wh.items, scratch)
    assert [r.total for r in after.where("bill_id = 2").collect()] == [7.0]
    assert {tuple(r) for r in after.where("bill_id > 2").collect()} == before
    jobs.warehouse_run(spark, bills_frame(spark), wh, scratch)
    assert read_table(spark, wh.items, LINE_SCHEMA).count() == 6 + 10


def test_quarantine_sets_aside_failing_bills(spark, scratch):
    bad, lines = jobs.quarantine_run(spark, bills_frame(spark), f"{scratch}/quarantine", f"{scratch}/stage")
    reasons = {r.id: r.reason for r in bad.collect()}
    assert reasons[8] == reasons[9] == reasons[10] == "placeholder_date"
    assert reasons[7] == reasons[18] == "bad_date"
    assert reasons[13] == reasons[20] == reasons[21] == "bad_items"
    assert reasons[6] == "no_store"
    assert reasons[11] == reasons[12] == "no_issuer"
    assert 15 not in reasons and 1 not in reasons
    assert {r.bill_id for r in lines.collect()}.isdisjoint(reasons)
