"""Quality classifier: logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number
of cells; a text's feature values are shares of its tokens, scaled to unit
length. Words, numbers and other characters are separate tokens and case is kept.
Training follows the regularised leader on a bounded labelled sample: its ids are
chosen first, texts become features where they lie, and each shard of the sample is
learnt in its own task. The shards' weights are averaged. Scoring is a sparse dot
product per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read
from spendflow.llm.hashing import text_bytes

BITS = 18
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]|\n")
CHUNK = 1 << 20  # bytes of text turned into features at a time
GAP = re.compile(rb"\s")


def _cells(text: bytes) -> Iterator[np.ndarray]:
    """Cells of a text's features, piece by piece so that memory does not grow with the text.

    Pieces end at white space, and the pair of tokens across two pieces counts too.
    """
    last, start = np.zeros(0, dtype=np.uint64), 0
    while start < len(text):
        gap = GAP.search(text, start + CHUNK)
        end = gap.start() if gap else len(text)
        tokens = TOKEN.findall(text, start, end)
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
        run = np.concatenate([last, h])
        pairs = (run[:-1] * np.uint64(0x9E3779B97F4A7C15) + run[1:]) * np.uint64(0xD6E8FEB86659FD93)
        yield (np.concatenate([h * np.uint64(0xBF58476D1CE4E5B9), pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
        last, start = run[-1:], end


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells of a text and their values, a vector of length one; cell 0 is the constant."""
    counts = [np.unique(c, return_counts=True) for c in _cells(text)]
    if not counts:
        return np.zeros(1, dtype=np.int64), np.ones(1)
    cells, place = np.unique(np.concatenate([c for c, _ in counts]), return_inverse=True)
    n = np.bincount(place, np.concatenate([k for _, k in counts]))
    return np.append(cells, 0), np.append(n / np.sqrt((n * n).sum()), 1.0)


def follow_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> np.ndarray:
    """Weights after FTRL-proximal updates over the rows of (cells, values, label)."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(c: np.ndarray) -> np.ndarray:
        w = -(z[c] - np.sign(z[c]) * l1) / ((beta + np.sqrt(n[c])) / alpha + l2)
        return np.where(np.abs(z[c]) > l1, w, 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            c, v, label = rows[i]
            w = weights(c)
            g = (1 / (1 + np.exp(-np.clip(w @ v, -35, 35))) - label) * v
            step = (np.sqrt(n[c] + g * g) - np.sqrt(n[c])) / alpha
            z[c] += g - step * w
            n[c] += g * g
    return weights(np.arange(1 << BITS))


def train(docs: DataFrame, labels: DataFrame, sample: int = 16_000, shards: int = 4) -> np.ndarray:
    """Weights learnt from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) judges.

    At most ``sample`` labels are used, those with the smallest hash of their id.
    Null ids and labels are left out; without any labelled text all weights are 0.
    Only the averaged weights, of a fixed size, reach the driver.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [features(text) for text in text_bytes(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("label"), pa.array([c for c, _ in rows], pa.list_(pa.int32())),
                 pa.array([v for _, v in rows], pa.list_(pa.float32()))],
                ["doc_id", "label", "cells", "amounts"],
            )

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        w = follow_leader([(c, v.astype(np.float64), int(y)) for c, v, y in zip(frame["cells"], frame["amounts"], frame["label"])])
        used = np.flatnonzero(w)
        return pd.DataFrame({"cell": used, "weight": w[used]})

    judged = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int"))
    chosen = judged.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids
    described = texts.mapInArrow(describe, "doc_id long, label int, cells array<int>, amounts array<float>")
    parts = described.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)))
    learnt = parts.groupBy("shard").applyInPandas(fit, "cell long, weight double")
    out = np.zeros(1 << BITS, dtype=np.float32)
    rows = learnt.groupBy("cell").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    out[rows["cell"].to_numpy(dtype=np.int64)] = rows["weight"]
    return out


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every row; a null or empty text gets the constant's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for b in batches:
            dots = []
            for text in text_bytes(b.column("text")):
                c, v = features(text)
                dots.append(float(w[c] @ v))
            p = 1 / (1 + np.exp(-np.clip(np.array(dots), -35, 35)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every document; a fifth of the documents, by their id's checksum, is held out of training."""
    docs, labels = read(spark, data_root, "documents"), read(spark, data_root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    seen = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    weights = train(docs, seen)
    rows = score(docs, weights)
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
