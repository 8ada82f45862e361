"""Approximate and sampled queries stay within their stated bounds."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from spendflow.plans import queries as Q


def test_distinct_names_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    est = {r.store_id: r.names_estimate for r in Q.approx_distinct_item_names(spark, root).collect()}
    exact = Q.bill_items(spark, root).groupBy("store_id").agg(F.countDistinct("name").alias("n")).collect()
    for r in exact:
        assert abs(est[r.store_id] - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_one_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    daily = Q.daily_outcome(spark, root)
    per_store = {}
    for r in daily.select("store_id", "total").collect():
        per_store.setdefault(r.store_id, []).append(r.total)
    for r in Q.approx_daily_spend_quantiles(spark, root).collect():
        values = sorted(per_store[r.store_id])
        assert r.days == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - want_rank) for k in ranks) <= max(1, 0.01 * len(values))


def test_audit_sample_is_reproducible_and_sized(spark, data_dir):
    root = str(data_dir / "sf0.1")
    a = Q.audit_sample(spark, root)
    ids = sorted(r.id for r in a.select("id").collect())
    assert ids == sorted(r.id for r in Q.audit_sample(spark, root).select("id").collect())
    assert len(ids) == len(set(ids))
    n = Q.eligible_bills(spark, root).count()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_frequent_names_are_exactly_the_heavy_ones(spark, data_dir):
    root = str(data_dir / "sf0.01")
    named = Q.bill_items(spark, root).where("name IS NOT NULL")
    n = named.count()
    counts = {r.name: r["count"] for r in named.groupBy("name").count().collect()}
    got = {r.name: r.lines_estimate for r in Q.frequent_item_names(spark, root).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.001 * n}
    assert all(abs(got[k] - counts[k]) <= 0.0001 * n for k in got)


def test_category_model_holdout_accuracy(spark, data_dir):
    from spendflow.operators.models import holdout_accuracy

    assert holdout_accuracy(Q.keyed_bill_items(spark, str(data_dir / "sf0.01"))) >= 0.85


def test_forecast_uses_the_weeks_a_store_has(spark):
    from spendflow.operators.models import store_spend_forecast

    rows = spark.sql("""
        SELECT 1 AS store_id, date_sub(DATE'2024-05-19', CAST(id AS INT)) AS date, 70.0D AS total FROM range(21)
        UNION ALL SELECT 2, date_sub(DATE'2024-05-19', CAST(id AS INT)), IF(id < 70, 20.0D, 100.0D) FROM range(140)
        UNION ALL SELECT 3, DATE'2024-05-19', 5.0D
        UNION ALL SELECT 4, date_sub(DATE'2024-05-05', CAST(id AS INT)), 70.0D FROM range(140)""")
    got, days = {}, set()
    for r in store_spend_forecast(rows).collect():
        got.setdefault(r.store_id, []).append(r.forecast)
        days.add(r.date)
    assert days == {date(2024, 5, 20 + i) for i in range(7)}  # the same week for all stores, also those gone quiet
    assert all(0 < x < 70 for x in got[4])
    assert all(len(v) == 7 for v in got.values())
    assert all(math.isclose(x, 70) for x in got[1]) and all(math.isclose(x, 5) for x in got[3])
    fall = 0.5 ** (1 / 8)
    want = sum((20 if k < 10 else 100) * fall**k for k in range(20)) / sum(fall**k for k in range(20))
    assert all(math.isclose(x, want) for x in got[2])


def test_category_model_reads_the_lines_once(spark):
    """The model equals Spark's own TF-IDF and naive Bayes, which read the lines several times."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, StringIndexer
    from pyspark.ml.classification import NaiveBayes
    from spendflow.operators import models

    goods = [("rice", "kg", "inventory"), ("brown rice", None, "inventory"), ("rent", "month", "rent"),
             ("shop rent", "", "rent"), (None, "kg", "inventory"), ("ice", "bag", "material"), ("other", "", "none")]
    rows = spark.createDataFrame(goods, "name string, unit string, type string").coalesce(1)
    read = spark.sparkContext.accumulator(0)

    def counted(name):
        read.add(1)
        return name

    model = models.train_category_model(rows.withColumn("name", F.udf(counted)("name")))
    assert read.value == 6
    counts = models.item_grams().transform(models._item_text(rows.where("type != 'none'")))
    plain = Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        StringIndexer(inputCol="type", outputCol="_label", stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=0.5),
    ]).fit(counts).stages[-1]
    got = model.stages[-1]
    assert abs(got.theta.toArray() - plain.theta.toArray()).max() < 1e-9
    assert abs(got.pi.toArray() - plain.pi.toArray()).max() < 1e-9
