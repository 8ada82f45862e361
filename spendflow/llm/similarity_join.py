"""N-gram Jaccard join with adaptive multi-match prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. If so, each holds at least 80 % of the other's larger
set, and in any common order of all shingles the first ones they share lie near
the front of both. The join narrows down in three steps and loses no link:

1. Each document sends the front fifth of its shingles and a few more, in hash
   order. A document goes on only if enough of them occur elsewhere too.
2. Of what is left, shingles are counted and ordered by frequency. A document
   goes on only if 80 % of its shingles are shared. Documents that share one of
   their rarest shingles fall into one cluster.
3. Clusters are compared in blocks of documents of similar size. A document is
   looked up by a prefix that grows, and then needs more matches, for as long as
   reading on costs less than comparing the candidates found so far.

A large cluster takes several blocks. A few of its documents join every block and so
connect what is alike across blocks. Afterwards only documents outside the cluster's
largest group are compared with the other blocks.

Copies with equal sets are joined beforehand and enter as one document. Pairs
already connected are not compared again, so a large group of near copies costs
little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read, staged
from spendflow.llm.components import components
from spendflow.llm.hashing import mixed, shingles, text_bytes, word_hashes

BLOCK = 2000  # documents in a block of a cluster
LEADERS = 16  # documents of a large cluster that join all its blocks
PLACES = 1 << 27  # bits of the filter that tells which documents go on, 16 MB at every size
# Shingle hashes are shortened to 48 bits before they are stored and shuffled. Sets of
# a thousand shingles then hold a false match once in a billion pairs.
SHORT = np.uint64(16)


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares at least with any set it links to."""
    return -(-4 * n // 5)


def _fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two sums that identify the set, and the front of it in hash order."""
    for b in batches:
        sizes, first, second, fronts = [], [], [], []
        for text in text_bytes(b.column("text")):
            s = np.unique(shingles(word_hashes(text)))
            n = len(s)
            sizes.append(n)
            first.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
            second.append(int(mixed(s).sum(dtype=np.uint64).astype(np.int64)))
            fronts.append((s[: n - least_overlap(n) + 1 + n // 20] >> SHORT).view(np.int64))
        offsets = np.cumsum([0, *map(len, fronts)]).astype(np.int32)
        front = pa.ListArray.from_arrays(offsets, np.concatenate([*fronts, np.zeros(0, dtype=np.int64)]))
        columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), front]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "k1", "k2", "front"])


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap with the place of every ``doc_id`` set; other ids hit a set place by chance only."""
    places = ids.select(_place().alias("p")).groupBy((F.col("p") / 8).cast("int").alias("byte"))
    rows = places.agg(F.expr("bit_or(shiftleft(1, CAST(p % 8 AS INT)))").alias("bits")).toPandas()
    out = np.zeros(PLACES // 8, dtype=np.uint8)
    out[rows["byte"].to_numpy(dtype=np.int64)] = rows["bits"]
    return out


def _place():
    return F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))


def sets_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, tokens`` of the chosen documents, and of a few more that the filter lets through.

    The extra ones cost time but change no result, and no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            place = b.column("place").to_numpy()
            b = b.filter(pa.array(shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1))
            sets = [np.unique(shingles(word_hashes(t)) >> SHORT).view(np.int64) for t in text_bytes(b.column("text"))]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, dtype=np.int64)]))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), tokens], ["doc_id", "tokens"])

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return known.select("doc_id", "text", _place().alias("place")).mapInArrow(run, "doc_id long, tokens array<long>").where("size(tokens) > 0")


def link_block(frame: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the documents of one block.

    ``tokens`` holds each document's shared shingles, rarest first, and ``known`` the
    group that it is known to belong to. Documents are only compared with those of
    another ``role``, unless all have the same. Only links that connect something new
    are returned: at most one fewer than documents.
    """
    frame = frame.drop_duplicates("doc_id").sort_values("doc_id")
    ids, n, home, role = (frame[c].to_numpy() for c in ("doc_id", "n", "home", "role"))
    crossing = (role != role[0]).any()
    sizes = frame["tokens"].map(len).to_numpy()
    values, flat = np.unique(np.concatenate(frame["tokens"].to_list()), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(flat, kind="stable")
    posts, counts = owner[order], np.bincount(flat, minlength=len(values))
    begins = np.concatenate([[0], np.cumsum(counts)])
    group, marked, links = frame["known"].to_numpy().copy(), np.zeros(len(values), dtype=bool), []
    for x in range(len(ids)):
        own = flat[starts[x] : starts[x + 1]]
        # Shingles found nowhere else stand before these in the order.
        front, most = int(sizes[x] - least_overlap(int(n[x]))), least_overlap(int(n[x]))
        allowed = (np.arange(len(ids)) < x) & (5 * n >= 4 * n[x]) & (5 * n[x] >= 4 * n) & (home | home[x])
        if crossing:
            allowed &= role != role[x]
        need, read_to, hits = 1, 0, np.zeros(len(ids), dtype=np.int64)
        while True:
            new = own[read_to : front + need]
            if len(new):
                hits += np.bincount(np.concatenate([posts[begins[t] : begins[t + 1]] for t in new]), minlength=len(ids))
            read_to = front + need
            found = np.flatnonzero((hits >= need) & allowed & (group != group[x]))
            longer = min(2 * need, most)
            if longer == need or counts[own[read_to : front + longer]].sum() >= len(found) * len(own):
                break
            need = longer
        marked[own] = True
        for y in found[np.argsort(-hits[found], kind="stable")]:
            if group[y] != group[x]:
                both = int(marked[flat[starts[y] : starts[y + 1]]].sum())
                if 100 * both >= 80 * (int(n[x]) + int(n[y]) - both):
                    links.append((ids[x], ids[y]))
                    group[group == group[y]] = group[x]
        marked[own] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _block_links(member: DataFrame, tokens: DataFrame) -> DataFrame:
    """Links within each block, the leaders of its cluster included."""
    leaders = member.where(f"parts > 1 AND side < {LEADERS}").groupBy("root", "cell", "side").agg(F.min("doc_id").alias("doc_id"))
    leaders = member.join(leaders.drop("side"), ["root", "cell", "doc_id"]).withColumn("side", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = member.unionByName(leaders).withColumns({"known": F.col("doc_id"), "role": F.lit(0)})
    return rows.join(tokens, "doc_id").groupBy("root", "cell", "side").applyInPandas(link_block, "a long, b long")


def _links_across(member: DataFrame, tokens: DataFrame, joined: DataFrame) -> DataFrame:
    """Links between different blocks of a cluster that are still missing.

    Two documents of a cluster's largest group are connected already. So the others,
    in parts of one block's size, go to every block that is not their own.
    """
    groups = joined.select(F.col("node").alias("doc_id"), F.col("root").alias("known"))
    rows = member.where("parts > 1").join(groups, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id"))
    sizes = rows.groupBy("root", "cell", "known").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("root", "cell").agg(
        F.max(F.struct("size", "known"))["known"].alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / BLOCK).cast("int").alias("rest_parts"),
    ).where("rest_parts > 0")
    rows = staged(rows.join(largest, ["root", "cell"]), "split-clusters")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rest_parts")).cast("int")
    own = rows.withColumns({"role": F.lit(1), "part": F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1))})
    rest = rows.where("known <> largest").withColumns({"role": F.lit(2), "part": part, "own_side": F.col("side")})
    rest = rest.withColumn("side", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("side <> own_side").drop("own_side")
    blocks = own.unionByName(rest).join(tokens, "doc_id").groupBy("root", "cell", "side", "part")
    return blocks.applyInPandas(link_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable by links, the document's own
    included. Null and empty texts have no shingles and link with nothing.
    Rows with one id count as one document; a null id has no component.
    """
    fronts = staged(docs.select("doc_id", "text").mapInArrow(_fronts, "doc_id long, n_shingles long, k1 long, k2 long, front array<long>"), "shingle-fronts")
    real = fronts.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = real.groupBy("k1", "k2", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = real.select("doc_id", "k1", "k2", "n_shingles").join(firsts, ["k1", "k2", "n_shingles"]).select("doc_id", "first")

    tokens = real.select("doc_id", F.explode("front").alias("token"))
    common = tokens.groupBy("token").count().where("count > 1").select("token")
    shared = tokens.join(common, "token").groupBy("doc_id").count()
    one_each = firsts.select(F.col("first").alias("doc_id"), "n_shingles")
    left = staged(shared.join(one_each, "doc_id").where("count >= 1 + floor(n_shingles / 25)").select("doc_id").distinct(), "shingle-sharers")
    sets = staged(sets_of(docs, left), "shingle-sets")

    rows = sets.select("doc_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    counted = rows.groupBy("token").agg(F.count("*").alias("c"), F.min("doc_id").alias("root")).where("c > 1")
    ranked = rows.join(counted, "token").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("c", "token", "root"))).alias("t"))
    most = F.ceil(F.col("n") * 4 / 5).cast("int")
    ranked = staged(ranked.where(F.size("t") >= most), "shared-shingles")
    near = F.slice("t", 1, F.size("t") - most + 1)
    clusters = components(ranked.select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(F.transform(near, lambda x: x["root"]))).alias("b")))

    # Sizes of linked sets differ by a quarter at most, so they lie in one step of this scale or in neighbouring ones.
    step = F.floor(F.log(F.col("n")) / F.log(F.lit(1.25))).cast("int")
    member = ranked.select("doc_id", "n", step.alias("step")).join(clusters, F.col("doc_id") == F.col("node"))
    cell = F.explode(F.array(F.col("step"), F.col("step") - 1)).alias("cell")
    member = member.select("doc_id", "n", "root", "step", cell).withColumn("home", F.col("cell") == F.col("step"))
    parts = member.groupBy("root", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("members")).where("members > 1")
    member = member.join(parts, ["root", "cell"]).withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    member = staged(member.select("doc_id", "n", "root", "cell", "home", "parts", "side"), "cluster-members")
    tokens = ranked.select("doc_id", F.transform("t", lambda x: x["token"]).alias("tokens"))
    links = staged(_block_links(member, tokens), "near-links")
    links = staged(links.union(_links_across(member, tokens, components(links))), "near-links")
    joined = components(links)

    found = copies.join(joined, F.col("first") == F.col("node"), "left").groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("component_id"))
    return fronts.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate groups of all documents of the corpus."""
    return near_duplicates(read(spark, data_root, "documents"))
