"""Streaming jobs reach the batch results, however the input is batched."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from spendflow.functions.dates import bill_date
from spendflow.operators.filters import eligible_condition
from spendflow.operators.lines import bill_lines
from spendflow.operators.outcome import daily_outcome
from spendflow.plans import queries as Q
from spendflow.schemas import BILL_SCHEMA, DAILY_SCHEMA, conform
from spendflow.sources import fs
from spendflow.sources.lake import loaded_ids
from spendflow.sources.tables import read_archive, read_bills
from spendflow.streaming import jobs as streaming

LINE = ["bill_id", "store_id", "date", "issuer", "name", "amount", "unit", "price", "total", "type", "updated_at"]
DAILY = ["store_id", "date", "inventory", "material", "invesment", "equipment", "operation", "rent", "employee",
         "utilities", "personal", "none", "total"]


def _land(df, folder, files=3):
    df.repartition(files, F.xxhash64(*df.columns)).write.parquet(folder)
    return folder


def test_stream_lines_and_daily_equal_batch(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    landing = _land(read_bills(spark, root), f"{scratch}/landing")
    lines = streaming.stream_bill_items(spark, landing, f"{scratch}/items", f"{scratch}/ck1")
    assert_same_rows(spark_rows(lines, LINE), spark_rows(Q.bill_items(spark, root), LINE))
    again = streaming.stream_bill_items(spark, landing, f"{scratch}/items", f"{scratch}/ck1")
    assert again.count() == lines.count()
    daily = streaming.stream_daily_outcome(spark, landing, f"{scratch}/daily", f"{scratch}/ck2")
    assert_same_rows(spark_rows(daily, DAILY), spark_rows(Q.daily_outcome(spark, root), DAILY))


def test_stream_upsert_keeps_newest_versions(spark, data_dir, scratch):
    from spendflow.operators.lines import staged_lines
    from spendflow.operators.warehouse import latest_bill_versions

    root = str(data_dir / "sf0.001")
    archive = read_archive(spark, root)
    landing = _land(archive, f"{scratch}/landing", 4)
    got = streaming.stream_item_upsert(spark, landing, f"{scratch}/items", f"{scratch}/ck")
    want = staged_lines(latest_bill_versions(archive))
    assert_same_rows(spark_rows(got, LINE), spark_rows(want, LINE))


def test_stream_hourly_windows_once(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    bills = read_bills(spark, root)
    landing = _land(bills, f"{scratch}/landing", 2)
    got = streaming.stream_hourly_changes(spark, landing, f"{scratch}/hourly", f"{scratch}/ck")
    want = bills.where("updated_at IS NOT NULL").groupBy(F.window("updated_at", "1 hour")).count()
    assert got.count() == want.count() == got.select("window_start").distinct().count()
    assert got.agg(F.sum("changes")).first()[0] == bills.where("updated_at IS NOT NULL").count()


def test_hourly_changes_keep_what_comes_late(spark, scratch):
    hours = [[1, 1, 2], [9, 10], [11], [12, 2]]  # the last batch brings a change of a closed hour
    for i, batch in enumerate(hours):
        rows = spark.createDataFrame([(h,) for h in batch], "h int").selectExpr("timestamp_seconds(h * 3600 + 5) AS updated_at")
        conform(rows, BILL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    got = streaming.stream_hourly_changes(spark, f"{scratch}/landing", f"{scratch}/hourly", f"{scratch}/ck")
    late = streaming.late_changes(spark, f"{scratch}/hourly")

    def counts(df):
        return {r["h"]: r["changes"] for r in df.selectExpr("unix_seconds(window_start) DIV 3600 AS h", "changes").collect()}

    assert counts(got) == {1: 2, 2: 1, 9: 1, 10: 1, 11: 1, 12: 1} and counts(late) == {2: 1}


def test_late_bills_go_aside_and_others_into_daily_spend(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    bills = read_bills(spark, root)
    landing = _land(bills, f"{scratch}/landing")
    side = streaming.stream_late_bills(spark, landing, f"{scratch}/late", f"{scratch}/daily", f"{scratch}/ck")
    dated = bills.where(eligible_condition() & F.col("updated_at").isNotNull()).withColumn("bill_date", bill_date("date")).where("bill_date IS NOT NULL")
    late = F.datediff(F.to_date("updated_at"), "bill_date") > 30
    columns = ["id", "store_id", "bill_date", "updated_at"]
    assert side.count() and not dated.where(~late).isEmpty()
    assert_same_rows(spark_rows(side, columns), spark_rows(dated.where(late), columns))
    daily = streaming.read_versioned(spark, f"{scratch}/daily", DAILY_SCHEMA)
    assert_same_rows(spark_rows(daily, DAILY), spark_rows(daily_outcome(bill_lines(dated.where(~late).drop("bill_date"))), DAILY))


def _made_up_bills(spark, scratch):
    """Four landed files of made-up bills, each with one item; every fifth receipt is months old."""
    rows = spark.range(40).selectExpr(
        "id", "id % 3 AS store_id", "'a.jpg' AS bill_path", "1L AS is_analyzed", "'Shop' AS issuer",
        "IF(id % 5 = 0, '05-01-2022', '30-05-2022') AS date", "TIMESTAMP'2022-06-01 10:00:00' AS updated_at",
        """'[{"name": "rice", "price": 2, "total": 2, "type": "x"}]' AS items""",
    )
    return _land(conform(rows, BILL_SCHEMA), f"{scratch}/landing", 4)


def test_lines_of_several_files_in_a_batch(spark, scratch):
    lines = streaming.stream_bill_items(spark, _made_up_bills(spark, scratch), f"{scratch}/items", f"{scratch}/ck", files_per_batch=2)
    assert sorted(r.bill_id for r in lines.collect()) == list(range(40))
    assert len(loaded_ids(spark, f"{scratch}/items")) == 2


def test_daily_spend_of_several_files_in_a_batch(spark, scratch):
    daily = streaming.stream_daily_outcome(spark, _made_up_bills(spark, scratch), f"{scratch}/daily", f"{scratch}/ck", files_per_batch=2)
    assert daily.count() == 6 and daily.agg(F.sum("total")).first()[0] == 80
    assert len([n for n in fs.list_names(spark, f"{scratch}/daily") if n.startswith("version-")]) == 2


def test_daily_spend_resumes_after_a_stop_right_after_publishing(spark, scratch, monkeypatch):
    landing, publish = _made_up_bills(spark, scratch), streaming._publish_version

    def stops_after(*args):
        publish(*args)
        raise InterruptedError

    monkeypatch.setattr(streaming, "_publish_version", stops_after)
    with pytest.raises(Exception, match="InterruptedError"):
        streaming.stream_daily_outcome(spark, landing, f"{scratch}/daily", f"{scratch}/ck", files_per_batch=2)
    monkeypatch.undo()
    daily = streaming.stream_daily_outcome(spark, landing, f"{scratch}/daily", f"{scratch}/ck", files_per_batch=2)
    assert daily.count() == 6 and daily.agg(F.sum("total")).first()[0] == 80
    assert len([n for n in fs.list_names(spark, f"{scratch}/daily") if n.startswith("version-")]) == 2


def test_late_bills_of_several_files_in_a_batch(spark, scratch):
    landing = _made_up_bills(spark, scratch)
    late = streaming.stream_late_bills(spark, landing, f"{scratch}/late", f"{scratch}/daily", f"{scratch}/ck", files_per_batch=2)
    assert sorted(r.id for r in late.collect()) == list(range(0, 40, 5))
    assert len(loaded_ids(spark, f"{scratch}/late")) == 2
