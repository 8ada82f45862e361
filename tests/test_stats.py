"""Skew-safe top-k and exact median against brute force, with a hot group and NULL keys."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from spendflow.operators.stats import exact_median, top_k_per_group, value_counts


def _rows():
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i % 40}", float(rnd.randint(0, 1000))) for i in range(1000)]
    rows += [(None, 1.0), (None, 4.0), ("one", 7.0), ("nulls", None), ("nulls", 2.0), ("empty", None)]
    rows += [("signed", v) for v in (-1e6, -3.5, -3.5, 0.0, 1e-9, 2e-9)]
    rows += [("close", 5000.0 + rnd.random()) for _ in range(500)]
    return rows


def test_exact_median_matches_statistics(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(value_counts(df, ["g"], "v"), ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_top_k_matches_sorting(spark):
    rows = [(g, f"n{i}", float(i % 17)) for i, (g, _) in enumerate(_rows()) if g is not None]
    df = spark.createDataFrame(rows, "g string, n string, v double")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("n")], 3)
    result = {(r.g, r["rank"]): r.n for r in got.collect()}
    by_group = {}
    for g, n, v in rows:
        by_group.setdefault(g, []).append((-v, n))
    expected = {(g, i + 1): n for g, items in by_group.items() for i, (_, n) in enumerate(sorted(items)[:3])}
    assert result == expected
