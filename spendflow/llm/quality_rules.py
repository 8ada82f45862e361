"""Quality rules: repetition limits, then distance of a text from its language.

Each text is reduced to two histograms, the shares of its character classes and
of its language's function words. A language's reference is the mean histogram
of all its documents that pass the repetition limits, so it follows the corpus
without a word count over it. A document is dropped when the Jensen-Shannon
distance (base 2, 0 to 1) of either histogram from its reference is too large.

Chance alone moves a histogram of n words from its source by an amount that falls
as 1/n, so the limits fall with the length of a text. Texts too short for a stable
histogram skip both tests. Languages without a function-word list skip the second.
Documents with no language, or one with few documents, are compared with all
documents, in coarser classes that do not depend on the script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import let, read, staged, words

# The most frequent function words of each language.
FUNCTION_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "en": ["the", "of", "and", "a", "to", "in", "is", "that", "it", "was", "for", "on", "are", "with", "as", "be", "at", "this", "from", "by"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "lo"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "pas", "avec"],
}
# Character classes, counted in this order; each takes what the earlier ones left.
CLASSES = ["\\p{Ll}+", "\\p{Lu}+", "[.,;:'\"?()-]+", "\\p{Nd}+", "[\\p{L}\\p{M}]+"]
WINDOW = 8  # words in a repeated passage
# Distance limits: what texts may differ in themselves, what chance adds times the number of words, and the most.
CLASS_LIMIT = (0.02, 3.0, 0.08)
WORD_LIMIT = (0.02, 9.5, 0.12)


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in an eight-word window found at least twice in the text.

    Windows are compared by a 64-bit hash built by doubling: hashes of two words,
    then four, then eight.
    """

    def paired(step: int):
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    def covered(h: Column) -> Column:
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        none = F.struct(F.lit(None).cast("long").alias("h"), F.lit(None).cast("int").alias("i"))

        def starts(s: Column) -> Column:
            after = F.concat(F.slice(s, 2, F.size(s)), F.array(none))
            before = F.concat(F.array(none), F.slice(s, 1, F.size(s) - 1))
            same_after = F.zip_with(s, after, lambda a, b: F.struct(a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("twice"), a["h"].alias("h")))
            both = F.zip_with(same_after, before, lambda a, b: F.struct(a["i"].alias("i"), (a["twice"] | F.coalesce(a["h"] == b["h"], F.lit(False))).alias("twice")))
            return F.sort_array(F.transform(F.filter(both, lambda x: x["twice"]), lambda x: x["i"]))

        def total(p: Column) -> Column:
            following = F.concat(F.slice(p, 2, F.size(p)), F.array(F.lit(None).cast("int")))
            steps = F.zip_with(p, following, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(order, starts), total)

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = let(let(let(hashed, paired(1)), paired(2)), paired(4))
    whole = let(windows, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))
    return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each document: one row per row of ``docs``, without its text.

    ``classes`` and ``common`` are shares that add up to 1, or null arrays' zeros
    for a text without letters or words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lists = F.create_map(*[x for lang, ws in FUNCTION_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    known = sorted({w for ws in FUNCTION_WORDS.values() for w in ws})
    df = docs.select("doc_id", "lang", text.alias("text"), words(F.col("text")).alias("w"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def class_counts(t: Column) -> Column:
        rest, counts = t, []
        for pattern in CLASSES:
            left = F.regexp_replace(rest, pattern, "")
            counts.append((F.length(rest) - F.length(left)).alias(f"c{len(counts)}"))
            rest = left
        return F.array(*counts, F.length(rest))

    joined = F.array_join("w", "")
    hits = F.filter(F.transform("w", lambda x: F.lower(F.regexp_replace(x, "[.,]+$", ""))), lambda x: x.isin(known))
    df = df.select(
        "doc_id",
        "lang",
        F.size("w").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("w")).cast("long").alias("n_repeat_words"),
        class_counts(joined).alias("class_counts"),
        let(hits, lambda h: F.transform(F.try_element_at(lists, F.col("lang")), lambda w: F.size(h) - F.size(F.array_remove(h, w)))).alias("word_counts"),
    )
    per_char, per_word = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    other = F.col("n_words") - F.aggregate("word_counts", F.lit(0), lambda a, b: a + b)
    return df.select(
        *df.columns[:7],
        F.transform("class_counts", lambda c: c / per_char).alias("classes"),
        F.transform(F.concat("word_counts", F.array(other.cast("int"))), lambda c: c / per_word).alias("common"),
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence in bits of two equally long arrays of shares."""

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    return F.aggregate(F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a)), F.lit(0.0), lambda a, b: a + b) / 2


def limit(n_words: Column, base: float, noise: float, most: float) -> Column:
    """The largest distance that a good text of so many words may have."""
    return F.least(F.lit(most), base + noise / n_words)


def judge(docs: DataFrame, min_words: int = 50, min_documents: int = 30) -> DataFrame:
    """One row per document with its measures, distances and the verdict ``kept``.

    ``base_failed`` marks fewer than 20 words or more than 30 % repeated words.
    Null and empty texts have no words and fail. Rows repeated in ``docs`` are
    judged alike, each on its own row; an empty table gives an empty result.
    A language needs ``min_documents`` good documents for a reference of its own.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    share = [F.get("classes", F.lit(i)) for i in range(len(CLASSES) + 1)]
    coarse = F.array(share[0] + share[1] + share[4], share[3], share[2] + share[5])  # letters, digits, all else
    rows = staged(text_measures(docs).withColumn("base_failed", base).withColumn("coarse", coarse), "quality-measures")
    good = rows.where(~F.col("base_failed") & (F.col("n_words") >= min_words))

    def mean(column: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(size)]).alias(f"{column}_mean")

    common = len(next(iter(FUNCTION_WORDS.values()))) + 1
    means = good.where("lang IS NOT NULL").groupBy("lang").agg(mean("classes", len(share)), mean("common", common), F.count("*").alias("n"))
    means = staged(means.where(F.col("n") >= min_documents).drop("n"), "quality-references")
    rows = rows.join(means, "lang", "left").crossJoin(F.broadcast(good.agg(mean("coarse", 3))))  # one row
    of_all = js_distance(F.col("coarse"), F.col("coarse_mean"))
    rows = rows.withColumn("class_distance", F.when(F.col("classes_mean").isNull(), of_all).otherwise(js_distance(F.col("classes"), F.col("classes_mean"))))
    rows = rows.withColumn("word_distance", js_distance(F.col("common"), F.col("common_mean")))
    n = F.col("n_words")
    far = (F.col("class_distance") > limit(n, *CLASS_LIMIT)) | F.coalesce(F.col("word_distance") > limit(n, *WORD_LIMIT), F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce((n >= min_words) & far, F.lit(False)))


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge(read(spark, data_root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "class_distance", "word_distance",
    )
