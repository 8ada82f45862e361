"""Clusters, top scores and hard negatives against plain loops over vectors made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendflow.llm import vectors
from spendflow.llm.centroids import clustered
from spendflow.llm.hard_negatives import hard_negatives
from spendflow.llm.top_scores import best_matches, block_matches, sliced
from spendflow.llm.vectors import whole_vectors

SCHEMA = "id long, label int, vector array<int>, block string, score double"


@pytest.fixture(scope="module")
def rows():
    """Short vectors of few different numbers, so that scores tie often, with repeated vectors."""
    pick = random.Random(5)
    made = [(i, i % 3, [pick.randint(-3, 3) for _ in range(4)], "x", None) for i in range(150)]
    return made + [(i, i % 3, [2, -1, 0, 3], "x", None) for i in range(150, 190)] + [(190, 0, [900, -800, 3, 0], "x", 1.0)]


def inner(a, b):
    return sum(x * y for x, y in zip(a, b))


def ranked(anchor, others):
    return sorted(((inner(anchor[2], o[2]), -o[0], o) for o in others if o[0] != anchor[0]), key=lambda r: r[:2], reverse=True)


def test_whole_vectors_drop_unsound_rows(spark):
    given = [(1, [0.5, -0.26]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (7, [])]
    df = spark.createDataFrame(given, "id long, vector array<float>")
    assert {r.id: r.vector for r in whole_vectors(df, "vector", 4).collect()} == {1: [2, -2], 6: [4], 7: []}
    assert [r.id for r in whole_vectors(df, "vector", 4, length=2).collect()] == [1]


@pytest.mark.parametrize("k", [1, 20, 500])
def test_best_matches_equal_a_full_sort(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, best_matches(df.where("id % 10 = 0"), df, k).collect()))
    expected = [
        (query[0], rank, -other[1], other[0])
        for query in rows[::10] for rank, other in enumerate(ranked(query, rows)[:k], start=1)
    ]
    assert got == sorted(expected)


def test_many_blocks_are_compared_in_few_tasks(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "QUESTION_PARTS", 2)
    monkeypatch.setattr(vectors, "ANSWER_PARTS", 3)
    df = spark.createDataFrame(rows, SCHEMA)
    found = vectors.compare_blocks(
        vectors.blocks(df.where("id % 10 = 0"), 4), vectors.blocks(df, 10, encode=sliced),
        lambda a, b: block_matches(a, b, 4), 4, "query_id long, vec_id long, score long",
    )
    assert found.rdd.getNumPartitions() == 6
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert all(len(matches) <= 4 * 3 for matches in got.values())  # each task hands on the best four only
    assert {q: sorted(m)[:4] for q, m in got.items()} == {
        q[0]: [(-score, -place) for score, place, _ in ranked(q, rows)[:4]] for q in rows[::10]
    }


def test_best_matches_of_odd_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert best_matches(df.limit(0), df).count() == best_matches(df, df.limit(0)).count() == 0
    odd = spark.createDataFrame(
        [(1, 0, [1, 2], "", 0.0), (2, 0, [3], "", 0.0), (2, 0, [3], "", 0.0), (3, 0, [], "", 0.0), (None, 0, [9, 9], "", 0.0)], SCHEMA
    )
    assert [(r.vec_id, r.score) for r in best_matches(odd.where("id = 1"), odd).orderBy("rank").collect()] == [(2, 3), (2, 3), (3, 0)]


def test_hard_negatives_equal_a_full_sort(spark, rows):
    df = spark.createDataFrame([*rows, (None, 1, [1, 1, 1, 1], "", 0.0), (999, None, [1, 1, 1, 1], "", 0.0), rows[3]], SCHEMA)
    got = sorted(map(tuple, hard_negatives(df, F.col("id") % 10 == 0).collect()))
    expected = []
    for anchor in rows[::10]:
        order = ranked(anchor, rows)
        for high, _, positive in [r for r in order if r[2][1] == anchor[1]][:5]:
            fits = [r for r in order if r[2][1] != anchor[1] and 50 * high <= 100 * r[0] <= 95 * high]
            expected += [(anchor[0], positive[0], n, r[2][0], high, r[0]) for n, r in enumerate(fits[:3], start=1)]
    assert expected and got == sorted(expected)
    assert hard_negatives(df.limit(0), F.col("id") == 0).count() == 0


def test_clusters_equal_rounds_worked_out_anew(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got, centroids = clustered(df, k=5, rounds=4)
    first = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:5]
    expected = [list(r[2]) for r in first]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(expected))

    for _ in range(4):
        members = [[r[2] for r in rows if nearest(r[2])[1] == n] for n in range(5)]
        expected = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, expected)]
    assert centroids.tolist() == expected
    assert sorted(map(tuple, got.collect())) == sorted((r[0], nearest(r[2])[1], nearest(r[2])[0]) for r in rows)


def test_clusters_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, 0, [1, 1], "", 0.0), (1, 0, [1, 1], "", 0.0), (None, 0, [5, 5], "", 0.0)], SCHEMA)
    got, centroids = clustered(df, k=8)
    assert centroids.tolist() == [[5, 5], [1, 1]]
    assert sorted((r.cluster, r.distance) for r in got.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert clustered(df.limit(0))[0].count() == 0
