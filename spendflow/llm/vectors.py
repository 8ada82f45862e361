"""Whole-number vectors, and the comparison of two sets of them block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are kept as 32-bit numbers; sums of their products are exact while they fit 64 bits.
LARGEST = 1 << 31
# Parts into which the two sides of a comparison are dealt; every pair of parts is one task.
QUESTION_PARTS, ANSWER_PARTS = 16, 64
PACKED = "block int, ids binary, facts binary, width int, cells binary"


def whole_vectors(df: DataFrame, vector: str, scale: int, length: int | None = None) -> DataFrame:
    """``df`` with every component x of ``vector`` turned into floor(scale * x), x as double.

    Rows drop out whose vector is null, has another length than ``length`` (if
    given), or holds a null, a non-finite number or one of 2**31 or more after scaling.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    sound = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    kept = df.where(sound if length is None else (F.size(vector) == length) & sound)
    return kept.withColumn(vector, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of number lists as rows of a matrix; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), width).astype(np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, exact whole numbers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def plain(cells: np.ndarray) -> bytes:
    """A matrix as 32-bit numbers, row after row."""
    return cells.astype(np.int32).tobytes()


def unpacked(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, facts (a row for each) and vectors of a block stored with :func:`plain`."""
    ids, facts = (np.frombuffer(block[name], dtype=np.int64) for name in ("ids", "facts"))
    return ids, facts.reshape(-1, len(ids)), np.frombuffer(block["cells"], dtype=np.int32).reshape(len(ids), block["width"])


def blocks(
    vectors: DataFrame, size: int, facts: tuple[str, ...] = (), encode: Callable[[np.ndarray], bytes] = plain
) -> tuple[DataFrame, int]:
    """The rows packed into blocks of about ``size``, and the number of blocks.

    A block is one row: its ids in ascending order, the whole-number columns named by
    ``facts``, and the column ``vector`` as ``encode`` stores it. Rows are dealt by
    their place in the input, so equal rows spread over all blocks.
    """
    number = max(1, -(-vectors.count() // size))
    dealt = vectors.select(
        "id", "vector", *[F.col(name).cast("long").alias(name) for name in facts],
        F.pmod(F.monotonically_increasing_id(), F.lit(number)).cast("int").alias("block"),
    )

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        cells = matrix(rows["vector"])
        return pa.table({
            "block": pa.array([rows["block"][0].as_py()], pa.int32()),
            "ids": [rows["id"].to_numpy().tobytes()],
            "facts": [b"".join(rows[name].to_numpy().tobytes() for name in facts)],
            "width": pa.array([cells.shape[1]], pa.int32()),
            "cells": [encode(cells)],
        })

    return dealt.groupBy("block").applyInArrow(pack, PACKED), number


def highest(found: list[dict[str, np.ndarray]], k: int) -> dict[str, np.ndarray]:
    """The ``k`` highest scores for each value of the other columns, equal ones by the smaller ``vec_id``."""
    columns = {name: np.concatenate([part[name] for part in found]) for name in found[0]}
    keys = [name for name in columns if name not in ("vec_id", "score")]
    order = np.lexsort((columns["vec_id"], -columns["score"], *[columns[name] for name in keys]))
    columns = {name: values[order] for name, values in columns.items()}
    places = np.arange(len(order))
    starts = np.ones(len(order), dtype=bool)
    starts[1:] = np.any([columns[name][1:] != columns[name][:-1] for name in keys], axis=0)
    places -= np.maximum.accumulate(np.where(starts, places, 0))
    return {name: values[places < k] for name, values in columns.items()}


def compare_blocks(
    questions: tuple[DataFrame, int],
    answers: tuple[DataFrame, int],
    compare: Callable[[dict, dict], dict],
    k: int,
    schema: str,
) -> DataFrame:
    """The best rows that ``compare(question block, answer block)`` returns over all pairs of blocks.

    ``schema`` names what ``compare`` returns: ``vec_id``, ``score`` and the columns that tell
    searches apart. A task keeps the ``k`` highest scores of each search, so every search has
    at most ``k`` rows from each of up to ``ANSWER_PARTS`` tasks. Each side is
    shuffled once and its parts are read by the tasks that need them: neither the number of
    tasks nor the rows on disk grow with the number of pairs.
    """
    packed = F.struct("block", "ids", "facts", "width", "cells")
    asked = questions[0].select(packed.alias("question")).repartition(min(questions[1], QUESTION_PARTS))
    given = answers[0].select(packed.alias("answer")).repartition(min(answers[1], ANSWER_PARTS))
    pairs = asked.hint("shuffle_replicate_nl").crossJoin(given)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        question, best = None, None
        for batch in batches:
            for asked_block, answer in zip(batch.column("question"), batch.column("answer")):
                if question is None or asked_block["block"].as_py() != question["block"]:
                    if best is not None:
                        yield pa.RecordBatch.from_pydict(best)
                    question, best = asked_block.as_py(), None
                found = compare(question, answer.as_py())
                best = highest([found] if best is None else [best, found], k)
        if best is not None:
            yield pa.RecordBatch.from_pydict(best)

    return pairs.mapInArrow(run, schema)
