"""Exact search for the highest inner products with a bit-sliced index.

The index keeps, for a block of vectors, one bitmap per dimension and binary
digit: bit r of a bitmap is that digit of row r. A query's scores come from
adding the bitmaps that its own digits select, for all rows of the block at
once, which leaves one bitmap per digit of the score. The best rows are read
from the highest digit down: rows with the digit set come first, and only as
long as too many have it does the search go on among them. Rows still level
after the last digit have equal scores and are taken by id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendflow.llm.common import read, staged
from spendflow.llm.vectors import blocks, compare_blocks, unpacked, whole_vectors

BLOCK_ROWS = 8192
BLOCK_QUERIES = 512
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def bitmaps(rows: np.ndarray) -> np.ndarray:
    """Truth values, a row of them for each bitmap, packed into 64-bit words."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (rows.ndim - 1) + [(0, spare)])).view(np.uint64)


def sliced(cells: np.ndarray) -> bytes:
    """Index of a block: the least component of each dimension, then the digits above it as bitmaps."""
    low = cells.min(axis=0, initial=0)
    above = (cells - low).T
    digits = np.arange(max(1, int(above.max(initial=0)).bit_length()))
    return low.tobytes() + bitmaps((above[:, None, :] >> digits[:, None]) & 1 == 1).tobytes()


def add_bitmaps(weighted: list[np.ndarray]) -> np.ndarray:
    """Digits of every row's sum of bitmaps, where those of ``weighted[w]`` count 2**w; lowest digit first."""
    sums, carried = [], weighted[0][:0]
    place = 0
    while place < len(weighted) or len(carried):
        rows = np.concatenate([weighted[place], carried]) if place < len(weighted) else carried
        carries = []
        while len(rows) > 2:  # three bits of one place make one of it and one of the next
            n = len(rows) // 3
            a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            rows = np.concatenate([odd ^ c, rows[3 * n :]])
        if len(rows) == 2:
            carries.append(rows[:1] & rows[1:])
            rows = rows[:1] ^ rows[1:]
        sums.append(rows[0] if len(rows) else np.zeros(weighted[0].shape[1], dtype=np.uint64))
        carried = np.concatenate(carries) if carries else weighted[0][:0]
        place += 1
    return np.array(sums)


def places(bitmap: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of the set bits, in ascending order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")[:count])


def best_rows(sums: np.ndarray, rows: np.ndarray, count: int, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows with the greatest sums; of level ones, the first in order."""
    sure, level = np.zeros_like(rows), rows
    for digit in sums[::-1]:
        top = level & digit
        found = int(np.bitwise_count(sure | top).sum())
        if found > k:
            level = top
        else:
            sure, level = sure | top, level & ~digit
            if found == k:
                return places(sure, count)
    certain = places(sure, count)
    return np.concatenate([certain, places(level, count)[: k - len(certain)]])


def block_matches(question: dict, answer: dict, k: int) -> dict:
    """The ``k`` best rows of an index block for each query of a query block."""
    asked, _, wanted = unpacked(question)
    ids = np.frombuffer(answer["ids"], dtype=np.int64)
    width, words = answer["width"], -(-len(ids) // 64)
    low = np.frombuffer(answer["cells"], dtype=np.int64, count=width)
    up = np.frombuffer(answer["cells"], dtype=np.uint64, offset=8 * width).reshape(width, -1, words)
    digits, rows = up.shape[1], bitmaps(np.ones((1, len(ids)), dtype=bool))[0]
    both = np.stack([up, up ^ ALL])  # the digits, and those of the distance from the greatest number
    width = min(width, wanted.shape[1])
    query_ids, row_ids, scores = [], [], []
    for query, weights in zip(asked, wanted[:, :width].astype(np.int64)):
        size, down = np.abs(weights), (weights < 0).astype(np.intp)
        bits = int(size.max(initial=0)).bit_length()
        weighted = [[up[:0, 0]] for _ in range(digits + bits)]
        for bit in range(bits):
            chosen = np.flatnonzero(size >> bit & 1)
            picked = both[down[chosen], chosen]
            for digit in range(digits):
                weighted[bit + digit].append(picked[:, digit])
        sums = add_bitmaps([np.concatenate(part) for part in weighted]) if bits else np.zeros((1, words), dtype=np.uint64)
        own = slice(*np.searchsorted(ids, [query, query + 1]))
        others = rows.copy()
        for row in range(own.start, own.stop):
            others[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        best = best_rows(sums, others, len(ids), k)
        read_back = (sums[:, best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64)
        shift = int(weights @ low[:width]) - int(size[weights < 0].sum()) * ((1 << digits) - 1)
        query_ids.append(np.full(len(best), query))
        row_ids.append(ids[best])
        scores.append((read_back << np.arange(len(sums))[:, None]).sum(axis=0) + shift)
    return {name: np.concatenate(part).astype(np.int64) for name, part in
            (("query_id", query_ids), ("vec_id", row_ids), ("score", scores))}


def best_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs have a whole-number ``id`` and a ``vector`` of small whole numbers and
    should be stored tables. Ranks start at 1; equal scores go by the smaller id. A
    vector never matches a query of its own id. Shorter vectors count as ending in
    zeros. Rows with a null id are left out, a vector given several times can match
    several times, and of queries with one id the least vector is asked. Without
    queries or vectors the result is empty.
    """
    asked = queries.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    pairs = compare_blocks(
        blocks(asked, BLOCK_QUERIES),
        blocks(vectors.where("id is not null"), BLOCK_ROWS, encode=sliced),
        lambda question, answer: block_matches(question, answer, k),
        k,
        "query_id long, vec_id long, score long",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, data_root: str, every: int = 20, scale: int = 64, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every embedding whose id is divisible by ``every``, among all embeddings."""
    rows = read(spark, data_root, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    vectors = staged(whole_vectors(rows, "vector", scale), "score-vectors")
    return best_matches(vectors.where(F.col("id") % every == 0), vectors, k)
