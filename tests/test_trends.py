"""Comparisons over time on small made-up tables with known answers."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fixture_bills import ROWS
from spendflow.operators import trends, warehouse
from spendflow.schemas import ARCHIVE_SCHEMA, BILL_COLUMNS, OUTCOME_COLUMNS


def test_a_day_is_unusual_against_earlier_days_only(spark):
    spend = [(1, date(2022, 1, 1 + i), 90.0 + 20 * (i % 2)) for i in range(10)]
    late = [(1, date(2022, 1, 11), 132.0), (1, date(2022, 1, 12), 300.0), (1, date(2022, 4, 13), 9000.0), (2, date(2022, 1, 11), 900.0)]
    daily = spark.createDataFrame(spend + late, "store_id long, date date, total double")
    got = {r.date: (r.usual_mean, round(r.usual_deviation, 6)) for r in trends.unusual_store_days(daily).collect()}
    assert set(got) == {date(2022, 1, 11), date(2022, 1, 12)}  # the last one has too few days in the quarter before
    assert got[date(2022, 1, 11)] == (100.0, round((1000 / 9) ** 0.5, 6))


LINES = "store_id long, issuer string, type string, name string, unit string, date date, price double, amount double"


def test_price_ratio_weighs_goods_by_the_earlier_quantities(spark):
    def line(name, month, price, amount):
        return (1, "a", "material", name, "kg", date(2022, month, 5), price, amount)

    rows = [line("rice", 1, 10.0, 3.0), line("rice", 1, 20.0, 1.0), line("salt", 1, 5.0, 10.0), line("tea", 1, 9.0, 1.0),
            line("rice", 2, 25.0, 100.0), line("salt", 2, 5.0, 1.0), line("tea", 3, 1.0, 1.0), line("", 2, 1.0, 1.0)]
    df = spark.createDataFrame(rows, LINES)
    got = trends.monthly_price_change(df).collect()
    assert [(r.type, r.month, r["items"], r.price_ratio) for r in got] == [
        ("material", date(2022, 2, 1), 2, (4 * 25 + 10 * 5) / (50 + 10 * 5))
    ]
    dearer = trends.monthly_price_change(df.withColumn("price", F.col("price") * 7)).first()
    assert dearer.price_ratio == pytest.approx(got[0].price_ratio)


def test_missing_expenses_name_the_first_month_of_a_gap(spark):
    def day(store, year, month, **spend):
        return (store, date(year, month, 15), *[float(spend.get(c, 0)) for c in OUTCOME_COLUMNS], float(sum(spend.values())))

    schema = f"store_id long, date date, {', '.join(f'`{c}` double' for c in OUTCOME_COLUMNS)}, total double"
    rows = [day(1, 2021, m, rent=100 * (m - 9)) for m in (10, 11, 12)]  # nothing at all afterwards
    rows += [day(2, 2021, m, rent=9, employee=5) for m in (10, 11, 12)] + [day(2, 2022, 1, rent=9), day(2, 2022, 3, rent=9)]
    rows += [day(3, 2021, m, rent=9) for m in (9, 10, 12)]
    bills = spark.createDataFrame([(datetime(2022, 2, 3, tzinfo=timezone.utc),)], "created_at timestamp")
    got = {tuple(r) for r in trends.missing_regular_expenses(spark.createDataFrame(rows, schema), bills).collect()}
    assert got == {(1, "rent", date(2022, 1, 1), 200.0), (2, "employee", date(2022, 1, 1), 5.0)}


def test_costs_of_a_bill_add_up_to_the_amount_due(spark):
    rows = [(1, 1, 30.0, 90.0), (1, 2, 60.0, 90.0), (2, 1, 0.0, 5.0), (2, 2, 0.0, 5.0), (3, 1, 7.0, None), (4, 1, 10.0, 8.0), (4, 2, 10.0, 8.0)]
    lines = spark.createDataFrame(rows, "bill_id long, line_no int, total double, amount_due double").selectExpr(
        "*", "1L AS store_id", "DATE'2022-01-01' AS date", "'none' AS type")
    got = {(r.bill_id, r.line_no): r.cost for r in trends.true_item_costs(lines).collect()}
    assert got == {(1, 1): 30.0, (1, 2): 60.0, (2, 1): 2.5, (2, 2): 2.5, (3, 1): 7.0, (4, 1): 4.0, (4, 2): 4.0}


def test_history_ignores_repeated_extracts_and_missing_issuers(spark):
    def version(hour, extracted, **changes):
        row = dict(zip(BILL_COLUMNS, ROWS[0])) | {"updated_at": datetime(2022, 1, 1, hour, tzinfo=timezone.utc)} | changes
        return (*row.values(), datetime(2022, 1, extracted, tzinfo=timezone.utc), f"run{extracted}")

    rows = [version(1, 2, issuer="a"), version(2, 3, issuer=None, price=5.0), version(3, 4, issuer="b", price=None, date="1-1-2565")]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    got = warehouse.bill_version_history(archive).orderBy("version").collect()
    assert [r.changed for r in got] == [[], ["price"], ["date", "price"]]
    assert [r.valid_to for r in got] == [got[1].updated_at, got[2].updated_at, None]
    again = spark.createDataFrame([*rows, version(2, 9, issuer=None, price=5.0)], ARCHIVE_SCHEMA)
    drop = lambda r: [v for n, v in r.asDict().items() if n != "extract_timestamp"]
    assert [drop(r) for r in warehouse.bill_version_history(again).orderBy("version").collect()] == [drop(r) for r in got]
