"""Line expansion and daily spend on hand-written bills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows
from fixture_bills import EXPECTED_LINES, bills_frame
from spendflow.operators.lines import bill_lines, clean_bill_dates, repair_date_text
from spendflow.operators.outcome import daily_outcome

COLS = ["bill_id", "store_id", "date", "issuer", "name", "amount", "unit", "price", "total", "type"]


def _expected():
    return [tuple(dt.date.fromisoformat(v) if i == 2 and v else v for i, v in enumerate(r)) for r in EXPECTED_LINES]


def test_lines_follow_the_rules(spark):
    got = [tuple(r) for r in bill_lines(bills_frame(spark)).select(*COLS).collect()]
    assert_same_rows(got, _expected())


def test_line_numbers_are_positions(spark):
    got = bill_lines(bills_frame(spark), line_numbers=True).where(F.col("bill_id") == 1).orderBy("line_no")
    assert [(r.name, r.line_no) for r in got.collect()] == [("rice", 1), ("pan", 2)]


def test_archive_job_units_and_text_dates(spark):
    lines = bill_lines(bills_frame(spark), missing_unit="none", parse_dates=False)
    units = {r.bill_id: r.unit for r in lines.collect()}
    dates = {r.bill_id: r.date for r in lines.collect()}
    assert units[1] in ("kg", "none") and units[2] == "" and units[13] == "none" and units[4] == "none"
    assert dates[1] == "5-9-2021" and dates[3] == "29-2-2020" and dates[18] == "5-9-21"


def test_daily_spend(spark):
    daily = daily_outcome(bill_lines(bills_frame(spark)))
    rows = {(r.store_id, str(r.date)): r for r in daily.collect()}
    assert rows[(1, "2021-09-05")].total == 440.0
    assert rows[(1, "2021-09-05")].inventory == 60.0 and rows[(1, "2021-09-05")].none == 130.0
    assert rows[(0, "2022-03-03")].employee == 900.0
    assert rows[(1, "2020-02-29")].rent == 5000.0
    assert rows[(2, "2021-09-06")].total == 6.0
    assert all(r.invesment == 0.0 for r in daily.collect())


def test_no_kept_lines_give_empty_daily_with_schema(spark):
    daily = daily_outcome(bill_lines(bills_frame(spark).where("id = 11")))
    assert daily.count() == 0 and "process_timestamp" in daily.columns


def test_date_laws(spark):
    rows = [(1, "29-2-2563"), (2, "29-2-2020"), (3, "5-กันยายน-2564"), (4, "5-9-2021"), (5, "5-9-2021 "),
            (6, "5/9/2564"), (7, "31-4-2021"), (8, "2021-09-05"), (9, "5-ก.ย.-2564"), (10, "05-09-2564")]
    df = spark.createDataFrame(rows, "id long, date string")
    got = {r.id: r.bill_date for r in clean_bill_dates(df).collect()}
    assert got[1] == got[2] == dt.date(2020, 2, 29)
    assert got[3] == got[4] == got[10] == dt.date(2021, 9, 5)
    assert got[5] is None and got[6] is None and got[7] is None and got[8] is None and got[9] is None
    repaired = {r.id: r.repaired for r in repair_date_text(df).collect()}
    assert repaired[3] == "5-9-2021" and repaired[10] == "05-09-2021" and repaired[6] == "5/9/2564"
