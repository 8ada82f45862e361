"""Bill lines and daily spend against SQL written straight from the rules."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows, duckdb_for, spark_rows, sql_text
from spendflow.plans import queries as Q

LINE_COLS = ["bill_id", "store_id", "date", "issuer", "name", "amount", "unit", "price", "total", "type", "updated_at"]
DAILY_COLS = ["store_id", "date", "inventory", "material", "invesment", "equipment", "operation", "rent",
              "employee", "utilities", "personal", "none", "total"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = str(data_dir / request.param)
    con = duckdb_for(root)
    con.execute("CREATE VIEW bill_items AS " + sql_text("bill_items"))
    return root, con


def test_bill_items_match_reference_sql(spark, tables):
    root, con = tables
    assert_same_rows(spark_rows(Q.bill_items(spark, root), LINE_COLS), duck_rows(con, "SELECT * FROM bill_items", LINE_COLS))


def test_daily_outcome_match_reference_sql(spark, tables):
    root, con = tables
    assert_same_rows(spark_rows(Q.daily_outcome(spark, root), DAILY_COLS), duck_rows(con, sql_text("daily_outcome"), DAILY_COLS))


def test_daily_total_equals_kept_line_total(spark, tables):
    from pyspark.sql import functions as F

    root, _ = tables
    lines = Q.bill_items(spark, root)
    kept = lines.where(F.col("issuer").isNotNull() & (F.col("issuer") != "unknown") & F.col("date").isNotNull())
    daily_sum = Q.daily_outcome(spark, root).agg(F.sum("total")).first()[0]
    assert daily_sum == pytest.approx(kept.agg(F.sum("total")).first()[0], rel=1e-9)
