"""Benchmark decontamination: find benchmark items inside documents, edited ones too.

Every item is searched by the SimHash of text windows, whose bits are majority
votes of the words' hashes. Windows come in a few class lengths. An item has a
fingerprint for its first and its last words of the class nearest to its own
length, and one for each of five parts: whatever four words are changed, one part
stays as it was.

Fingerprints within ``RADIUS`` bits are found through four 16-bit blocks: of at
most seven differing bits, some block holds one at most, so looking up every
block value with its one-bit neighbours misses none. A block value leads to the
fingerprints that have it, so the cost of a window hardly depends on the number
of items. Candidates are then compared with the item exactly, as weighted words
and word pairs around the matching place, where those that many items share weigh less.

Benchmarks are searched in blocks of items, each small enough for every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read
from spendflow.llm.hashing import mixed, text_bytes, word_hashes

RADIUS = 7
LONGEST = 120  # words in a window; votes are counted in bytes, and longer items are cut into parts
STEP = 1.5  # ratio of neighbouring length classes
PARTS = 5  # one more than the changed words that leave a part of an item whole
SHORTEST = 4  # words in a part; shorter ones are found everywhere
ROOM = 1 << 15  # words handled at a time
MANY = 1 << 13  # candidates compared at a time

# A byte's bits spread over the eight bytes of a number, so that votes add up side by side.
SPREAD = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], dtype=np.uint64)
NEAR = np.array([0, *(1 << i for i in range(16))], dtype=np.int64)
MARKS = re.compile(rb"[!-/:-@\[-`{-~]+")


def normal_words(text: bytes) -> np.ndarray:
    """Word hashes in lower case without ASCII punctuation."""
    return mixed(word_hashes(MARKS.sub(b" ", text.decode("utf-8", "replace").lower().encode())))


def length_class(n: int) -> int:
    """The longest class length that is not above ``n`` words."""
    size = best = 1
    while size <= min(n, LONGEST):
        best, size = size, max(size + 1, int(size * STEP))
    return best


def votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the words' bits, a row for each of the hash's bytes."""
    parts = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
    out = np.zeros((8, len(hashes) + 1), dtype=np.uint64)
    for k in range(8):
        np.cumsum(SPREAD[parts[:, k]], out=out[k, 1:])
    return out


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words."""
    lanes, tops = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
    lift = np.uint64(127 - size // 2) * lanes
    out = np.zeros(sums.shape[1] - size, dtype=np.uint64)
    for k in range(8):
        won = ((sums[k, size:] - sums[k, :-size] + lift) & tops) >> np.uint64(7)
        # Gathers the lowest bit of the eight bytes into one byte.
        out |= ((won * np.uint64(0x0102040810204080)) >> np.uint64(56)) << np.uint64(8 * k)
    return out


class Blocks:
    """Fingerprints of one class length, looked up by the values of their four 16-bit blocks."""

    def __init__(self, prints: list[int]):
        self.prints = np.array(prints, dtype=np.uint64)
        owners = np.repeat(np.arange(len(prints)), len(NEAR))
        self.known = np.zeros((4, 1 << 16), dtype=bool)
        self.starts, self.owners = [], []
        for b in range(4):
            value = ((self.prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64)
            values = (value[:, None] ^ NEAR).ravel()
            order = np.argsort(values, kind="stable")
            self.known[b, values] = True
            self.starts.append(np.searchsorted(values[order], np.arange((1 << 16) + 1)))
            self.owners.append(owners[order])

    def near(self, here: np.ndarray) -> np.ndarray:
        """Pairs of a window and a fingerprint within the radius, one row each, by window."""
        blocks = here.view(np.uint16).reshape(-1, 4)
        found = [np.zeros((0, 2), dtype=np.int64)]
        for b in range(4):
            at = np.flatnonzero(self.known[b, blocks[:, b]])
            first = self.starts[b][blocks[at, b]]
            count = self.starts[b][blocks[at, b].astype(np.int64) + 1] - first
            windows = np.repeat(at, count)
            owners = self.owners[b][np.arange(len(windows)) + np.repeat(first - np.cumsum(count) + count, count)]
            close = np.bitwise_count(here[windows] ^ self.prints[owners]) <= RADIUS
            found.append(np.stack([windows[close], owners[close]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


class Items:
    """Fingerprints and weighted words and word pairs of a block of benchmark items."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.parts: list[tuple[int, int, Counter]] = []  # item, number of words, shingles
        places, prints = defaultdict(list), defaultdict(list)
        for item_id, text in rows:
            words = normal_words((text or "").encode())
            for k in range(0, len(words), LONGEST):
                start = max(0, min(k, len(words) - LONGEST))
                w = words[start : start + LONGEST]
                whole, part = length_class(len(w)), length_class(max(SHORTEST, len(w) // PARTS))
                part = min(part, whole)
                windows = {(whole, 0), (whole, len(w) - whole)}
                windows |= {(part, i * (len(w) - part) // (PARTS - 1)) for i in range(PARTS)}
                for size, at in sorted(windows):
                    places[size].append((len(self.parts), at))
                    prints[size].append(int(fingerprints(votes(w[at : at + size]), size)[0]))
                self.parts.append((item_id, len(w), Counter(shingles(w).tolist())))
        self.places = {size: np.array(each) for size, each in places.items()}
        self.blocks = {size: Blocks(each) for size, each in prints.items()}
        seen = Counter(x for _, _, each in self.parts for x in each)
        self.weights = {x: 1.0 / (1.0 + math.log(n)) for x, n in seen.items()}
        self.lengths = np.array([n for _, n, _ in self.parts], dtype=np.int64)
        # The same once more in flat arrays, to rule out many items at once.
        self.flat = np.array([x for _, _, each in self.parts for x in each], dtype=np.uint64)
        self.flat_weights = np.array([self.weights[x] * n for _, _, each in self.parts for x, n in each.items()])
        self.unseen = float(self.flat_weights.mean()) if len(self.flat) else 1.0  # so that rare words put in count like any others
        self.ends = np.cumsum([0, *(len(each) for _, _, each in self.parts)])

    def likely(self, keys: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, w: np.ndarray, pairs: np.ndarray, least: float) -> np.ndarray:
        """Which windows hold enough of their item's weight to be similar at all, for many at once."""
        tags = mixed(np.arange(1, len(keys) + 1, dtype=np.uint64))  # keep the windows apart
        sizes, lengths = self.ends[keys + 1] - self.ends[keys], lasts - firsts
        begins = np.cumsum(sizes) - sizes
        index = np.arange(sizes.sum()) + np.repeat(self.ends[keys] - begins, sizes)
        spots = np.arange(lengths.sum()) + np.repeat(firsts - np.cumsum(lengths) + lengths, lengths)
        here = np.concatenate([w[spots], pairs[spots]]) ^ np.tile(np.repeat(tags, lengths), 2)
        weights = self.flat_weights[index]
        shared = np.where(np.isin(self.flat[index] ^ np.repeat(tags, sizes), here), weights, 0.0)
        return np.add.reduceat(shared, begins) >= (least - 1e-9) * np.add.reduceat(weights, begins)

    def similarity(self, key: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles and a window's, with their counts."""
        item, here = self.parts[key][2], Counter(shingles(window).tolist())
        both = sum(self.weights[x] * min(n, here[x]) for x, n in item.items() if x in here)
        total = sum(self.weights[x] * n for x, n in item.items()) + sum(self.weights.get(x, self.unseen) * n for x, n in here.items())
        return both / (total - both) if total else 0.0

    def search(self, texts: list[np.ndarray], least: float) -> list[tuple[int, int, float, int, int]]:
        """Best match of each item in each text: text number, item, similarity, first word and number of words.

        The texts are searched end to end; windows that cross into the next text are passed over.
        """
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        w = np.concatenate([*texts, np.zeros(0, dtype=np.uint64)])
        pairs = np.append(pair_hashes(w), np.uint64(0))
        for offset in range(0, len(w), ROOM):
            sums = votes(w[offset : offset + ROOM + LONGEST])
            for size, blocks in self.blocks.items():
                if sums.shape[1] <= size:
                    continue
                near = blocks.near(fingerprints(sums, size))
                for begin in range(0, len(near), MANY):
                    at, found = offset + near[begin : begin + MANY, 0], self.places[size][near[begin : begin + MANY, 1]]
                    text = np.searchsorted(ends, at, side="right")
                    start = np.append(0, ends)[text]
                    keys, firsts = found[:, 0], np.maximum(start, at - found[:, 1])
                    lasts = np.minimum(firsts + self.lengths[keys], ends[text])
                    inside = np.flatnonzero(at + size <= ends[text])
                    if not len(inside):
                        continue
                    inside = inside[self.likely(keys[inside], firsts[inside], lasts[inside], w, pairs, least)]
                    for t, key, first, last, zero in np.stack([text, keys, firsts, lasts, start], axis=1)[inside].tolist():
                        item, length, _ = self.parts[key]
                        known = best.get((t, item), (0.0, -1, 0))
                        if known[0] >= 1 or known[1:] == (first - zero, length):
                            continue
                        value = self.similarity(key, w[first:last])
                        if value >= least and value > known[0]:
                            best[t, item] = (value, first - zero, length)
        return [(*k, *v) for k, v in sorted(best.items())]


def pair_hashes(w: np.ndarray) -> np.ndarray:
    """Hashes of all pairs of neighbouring words."""
    return mixed(w[:-1] * np.uint64(3) + w[1:])


def shingles(w: np.ndarray) -> np.ndarray:
    """Hashes of all words and of all pairs of neighbours."""
    return np.concatenate([w, pair_hashes(w)])


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.4, block: int = 20_000) -> DataFrame:
    """Rows of ``doc_id, item_id, similarity, first_word, n_words`` for items found in documents.

    An item of over 120 words is found by any of its parts. Null and empty texts
    and items match nothing; of several places in a document the best is given.
    """
    ordered = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, -(-ordered.count() // block))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = None
    for b in range(blocks):
        rows = ordered.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).orderBy("item_id").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                texts = [normal_words(t) for t in text_bytes(batch.column("text"))]
                hits = [(ids[i], *hit) for i, *hit in items.search(texts, least)]
                frame = pd.DataFrame(hits, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])
                frame = frame.astype({c: "float64" if c == "similarity" else "Int64" for c in frame})
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus."""
    return find_items(read(spark, data_root, "documents"), read(spark, data_root, "benchmark"))
