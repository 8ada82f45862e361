"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Only rows that can appear in the result are shuffled: each block of rows is first
reduced to its best candidates for each anchor. These are then sorted by anchor and
falling score, and one pass over the sorted rows opens a window at every positive
and hands the negatives that follow to the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.llm.common import staged
from spendflow.llm.vectors import blocks, compare_blocks, products, unpacked

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 256
LEAST = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def best(scores: np.ndarray, fits: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the first, second, ... ``k``-th highest fitting score of each row; level ones from the left."""
    left = np.where(fits, scores, LEAST)
    rows = np.arange(len(left))
    for _ in range(k if left.size else 0):
        columns = left.argmax(axis=1)
        found = left[rows, columns] > LEAST
        yield rows[found], columns[found]
        left[rows, columns] = LEAST


def within(negative, positive, least: int, most: int):
    """True where a negative's score lies between ``least`` and ``most`` percent of the positive's."""
    return (least * positive <= 100 * negative) & (100 * negative <= most * positive)


def _block_positives(anchors: dict, rows: dict, k: int) -> dict:
    """The ``k`` best rows with an anchor's label, for each anchor of a block."""
    anchor_ids, (anchor_labels,), wanted = unpacked(anchors)
    ids, (labels,), cells = unpacked(rows)
    scores = products(wanted, cells)
    same = (anchor_labels[:, None] == labels) & (anchor_ids[:, None] != ids)
    return _picked(scores, same, k, anchor_ids, ids)


def _block_negatives(anchors: dict, rows: dict, k: int, least: int, most: int) -> dict:
    """The ``k`` best rows with another label whose score fits a positive, for each positive of a block's anchors."""
    anchor_ids, (anchor_labels, *positives), wanted = unpacked(anchors)
    ids, (labels,), cells = unpacked(rows)
    scores = products(wanted, cells)
    other = anchor_labels[:, None] != labels
    found = []
    for place, positive in enumerate(positives):
        picked = _picked(scores, other & within(scores, positive[:, None], least, most), k, anchor_ids, ids)
        found.append({"place": np.full(len(picked["score"]), place, dtype=np.int64), **picked})
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def _picked(scores: np.ndarray, fits: np.ndarray, k: int, anchor_ids: np.ndarray, ids: np.ndarray) -> dict:
    found = [np.stack(pair) for pair in best(scores, fits, k)] or [np.zeros((2, 0), dtype=int)]
    rows, columns = np.concatenate(found, axis=1)
    return {"anchor_id": anchor_ids[rows], "vec_id": ids[columns], "score": scores[rows, columns]}


def open_windows(
    batches: Iterator[pa.RecordBatch], k: int, least: int, most: int
) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from rows sorted by anchor and falling score, positives first at equal scores.

    Only the positives of the anchor at hand are held, each with the number of
    negatives it has got.
    """
    anchor, last, windows = None, None, []
    for batch in batches:
        found = []
        for anchor_id, score, negative, vec_id in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if anchor_id != anchor:
                anchor, last, windows = anchor_id, None, []
            if not negative:
                windows.append([vec_id, score, 0])
            elif vec_id != last:  # several windows may have brought the same row
                last = vec_id
                for window in windows:
                    if window[2] < k and within(score, window[1], least, most):
                        window[2] += 1
                        found.append((anchor_id, window[0], window[2], vec_id, window[1], score))
        columns = zip(*found) if found else [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Up to ``negatives`` rows of another label for each of an anchor's best ``positives`` rows of its own label.

    ``vectors`` has a whole-number ``id`` and ``label`` and a ``vector`` of small whole
    numbers; ``anchors`` is the condition that picks the anchors. A negative's score, its
    inner product with the anchor, lies between ``least`` and ``most`` percent of the
    positive's. Higher scores come first, equal ones by the smaller id. Rows with a null
    id, label or vector take no part; of rows with one id the one with the least label
    and vector counts. Positives without a fitting negative, and empty tables, give no row.
    """
    sound = vectors.where("id is not null and label is not null and vector is not null")
    least_row = F.min(F.struct("label", "vector")).alias("row")
    rows = staged(sound.groupBy("id").agg(least_row).select("id", "row.label", "row.vector"), "labelled-vectors")
    asked = rows.where(anchors)
    answers = blocks(rows, BLOCK_ROWS, ("label",))
    scored = "anchor_id long, vec_id long, score long"

    near = compare_blocks(
        blocks(asked, BLOCK_ANCHORS, ("label",)), answers, lambda a, b: _block_positives(a, b, positives), positives, scored
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    near = staged(near, "positives")

    # An anchor with fewer positives repeats its first score, which finds the same negatives again.
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))
    score = [F.coalesce(F.get("scores", F.lit(i)), F.get("scores", F.lit(0))).alias(f"score_{i}") for i in range(positives)]
    windows = staged(asked.join(scores, "id").select("id", "label", "vector", *score), "windows")
    other = compare_blocks(
        blocks(windows, BLOCK_ANCHORS, ("label", *[f"score_{i}" for i in range(positives)])), answers,
        lambda a, b: _block_negatives(a, b, negatives, least, most), negatives, f"place long, {scored}",
    )
    keys = [df.select("anchor_id", "score", F.lit(side).alias("negative"), "vec_id") for side, df in ((False, near), (True, other))]
    ordered = keys[0].union(keys[1]).repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "negative", "vec_id"
    )
    return ordered.mapInArrow(lambda batches: open_windows(batches, negatives, least, most), FOUND)
