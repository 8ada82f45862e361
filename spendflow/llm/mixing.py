"""Temperature mixing: sample sources at tempered shares under a word budget.

A source's target weight is its share of all words raised to an exponent and
normalised. The exponent runs from 1 (natural shares) to 0 (equal shares) and
is the smallest that keeps two limits: the entropy of the weights stays within
``target_entropy`` of the maximum, and no source is repeated more than
``max_repeats`` times. Both limits move in one direction with the exponent, so
its interval is narrowed step by step. Each step needs a few sums over the sources.

Weights are met by whole passes over a source plus a part of one more. Documents
lie in blocks by a keyed hash. Every pass has a permutation of the blocks and an
order within each block of its own, both worked out from the pass number alone.
The last pass ends at the document where the budget runs out; only the ids of that
document's block are ever sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendflow.llm.common import read, staged, words

BLOCKS = 1024  # a power of two, so that odd factors permute the block numbers
STEPS = 16  # parts into which each look at the sources divides the exponent's interval
PLACE = ["pass_no", "block_no", "order_in_block"]


def fit_exponent(sizes: DataFrame, target_entropy: float, max_repeats: float, budget_share: float) -> float:
    """The smallest exponent that both limits allow, to one part in a million.

    ``sizes`` has a row with positive ``words`` per source. ``target_entropy`` is a
    share of the largest possible entropy, log(sources). The result is 1.0 when
    even natural shares break a limit.
    """
    total, least, n = sizes.agg(F.sum("words"), F.min("words"), F.count("*")).first()
    if n < 2:
        return 1.0
    share = F.col("words") / F.lit(float(total))

    def first_within(exponents: list[float]) -> int:
        sums = [x for a in exponents for x in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]
        found = sizes.agg(*[x.alias(f"s{i}") for i, x in enumerate(sums)]).first()
        for i, a in enumerate(exponents):
            whole, logs = found[2 * i], found[2 * i + 1]
            entropy = (math.log(whole) - a * logs / whole) / math.log(n)
            # The smallest source is repeated most.
            if entropy <= target_entropy and (least / total) ** (a - 1) / whole * budget_share <= max_repeats:
                return i
        return len(exponents)

    if first_within([0.0]) == 0:
        return 0.0
    low, width = 0.0, 1.0
    for _ in range(5):
        width /= STEPS
        low += width * min(first_within([low + width * i for i in range(1, STEPS + 1)]), STEPS - 1)
    return low + width


def block_place(source: Column, block: Column, pass_no: Column, seed: int) -> Column:
    """Where a block stands in a pass over its source: a permutation of the block numbers."""
    factor = 2 * F.pmod(F.xxhash64(source, pass_no, F.lit(seed), F.lit("factor")), F.lit(BLOCKS // 2)) + 1
    shift = F.pmod(F.xxhash64(source, pass_no, F.lit(seed), F.lit("shift")), F.lit(BLOCKS))
    return F.pmod(block * factor + shift, F.lit(BLOCKS)).cast("int")


def mix(docs: DataFrame, target_entropy: float = 0.98, max_repeats: float = 4.0, budget_share: float = 1.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs``, once per pass they are in, with their place in the order.

    Sorting a source by ``pass_no, block_no, order_in_block`` gives its permutations.
    Columns of ``docs`` with these names are replaced. The budget is ``budget_share``
    of all words. Null and empty sources are two sources. Documents without words
    carry no weight and are left out. Repeated rows share a place and are taken or
    left together.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))

    def order(doc_id: Column, pass_no: Column) -> Column:
        return F.xxhash64(doc_id, pass_no, F.lit(seed))

    sized = docs.select(source.alias("src"), "doc_id", block.alias("block"), F.size(words(F.col("text"))).cast("long").alias("n"))
    sized = staged(sized.where("n > 0"), "mix-words")
    by_block = staged(sized.groupBy("src", "block").agg(F.sum("n").alias("words")), "mix-blocks")
    sizes = staged(by_block.groupBy("src").agg(F.sum("words").alias("words")), "mix-sources")
    exponent = fit_exponent(sizes, target_entropy, max_repeats, budget_share)
    raised = F.pow(F.col("words").cast("double"), F.lit(exponent))
    whole = sizes.agg(F.sum(raised).alias("raised"), (F.sum("words") * budget_share).alias("budget"))  # one row
    repeats = raised / F.col("raised") * F.col("budget") / F.col("words")
    wanted = sizes.crossJoin(F.broadcast(whole)).select("src", repeats.alias("repeats"), "words")
    wanted = wanted.select("src", F.floor("repeats").cast("int").alias("full"), ((F.col("repeats") - F.floor("repeats")) * F.col("words")).alias("part"))

    # The block in which the last pass ends, then the last document that fits.
    last = F.col("full") + 1
    before = F.sum("words").over(Window.partitionBy("src").orderBy("place")) - F.col("words")
    placed = by_block.join(wanted, "src").withColumn("place", block_place(F.col("src"), F.col("block"), last, seed)).withColumn("before", before)
    ends = placed.where((F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("words")))
    ends = staged(ends.select("src", "block", "full", "place", (F.col("part") - F.col("before")).alias("room")), "mix-ends")
    inside = sized.join(ends, ["src", "block"]).withColumn("key", order(F.col("doc_id"), last))
    running = F.sum("n").over(Window.partitionBy("src").orderBy("key"))
    final = inside.withColumn("fits", running <= F.col("room")).where("fits").groupBy("src").agg(F.max("key").alias("last_key"))
    plan = staged(ends.join(final, "src", "left").select("src", "full", "place", "last_key"), "mix-plan")

    kept = [c for c in docs.columns if c.lower() not in PLACE]
    rows = docs.where(F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False)))
    rows = rows.select(F.struct(*kept).alias("doc"), source.alias("src"), block.alias("block")).join(plan, "src")
    here, key = block_place(F.col("src"), F.col("block"), last, seed), order(F.col("doc.doc_id"), last)
    more = (here < F.col("place")) | ((here == F.col("place")) & F.coalesce(key <= F.col("last_key"), F.lit(False)))
    passes = F.col("full") + more.cast("int")
    rows = rows.withColumn("passes", passes).where("passes > 0").select("doc", "src", "block", F.explode(F.sequence(F.lit(1), "passes")).alias("pass_no"))
    return rows.select(
        "doc.*",
        "pass_no",
        block_place(F.col("src"), F.col("block"), F.col("pass_no"), seed).alias("block_no"),
        order(F.col("doc.doc_id"), F.col("pass_no")).alias("order_in_block"),
    )


def mixed_corpus(spark: SparkSession, data_root: str) -> DataFrame:
    """The documents of the corpus mixed at tempered source weights."""
    return mix(read(spark, data_root, "documents").select("doc_id", "source", "text", "lang", "n_chars"))
