"""Surrogates for personal data and secrets.

Detected values are replaced by made-up ones of the same kind: an address stays
an address, a card number keeps a valid check digit, a titled name keeps its
title's gender and its script. A surrogate comes from a keyed digest of what the value
stands for, not of how it is written: two spellings of a phone number get the same
digits, a secret the same surrogate behind any label, and a surname stays the same with
and without a first name. No two of them share a surrogate and none is a value of the
corpus: those that clash are drawn again, a little longer, until all differ.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read, staged

FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|г-жа"
MALE = "Mr|Herr|Monsieur|Sr|Señor|г-н"
# A name is all words in upper case after the title, with initials, further titles and particles such as "von" between them.
NAME_WORD = r"(?:(?:Dr|Prof|\p{Lu})\.|\p{Lu}[\p{L}'’-]*\p{L})"
NAME = rf"{NAME_WORD}(?: (?:(?:von|van|de|del|della|di|da|la|der|den|zu) ){{0,2}}{NAME_WORD})*"
LABEL = r"(?i:password|passwd|pwd|secret|api_key|token)[\"']?\s?[=:]\s?[\"']?"
KINDS = {
    "email": r"[A-Za-z0-9_.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?:AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|" + LABEL + r"[^\s\"',;]{6,})",
    "card": r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?![\d-])",
    "phone": r"\+\d(?:[ .()/-]{0,2}\d){6,14}(?!\d)|(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\d-])|(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]\d{2,4}){2,5}(?!\d)",
    "id": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "woman": rf"(?:{FEMALE})\.? {NAME}",
    "man": rf"(?:{MALE})\.? {NAME}",
}
# Values start where no word or number is under way.
ENTITY = r"(?<![\p{L}0-9_.%+-])(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")"
SYLLABLES = {"latin": ["ba", "do", "fe", "ga", "ki", "lo", "ma", "ne", "pi", "ro", "sa", "tu", "ve", "wi", "yo", "za"],
             "cyrillic": ["ба", "до", "фе", "га", "ки", "ло", "ма", "не", "пи", "ро", "са", "ту", "ве", "ви", "ко", "за"]}


def _draw(key: str, seed: Column, attempt: Column, place: Column, choices: int) -> Column:
    """A number below ``choices`` that only the key's holder can work out."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), place.cast("string"), seed), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % choices


def _redrawn(text: Column, key: str, seed: Column, attempt: Column, whole: bool = False) -> Column:
    """The text with every ASCII letter and digit replaced by one of its class; ``whole`` gives letters for all else."""

    def one(c: Column, i: Column) -> Column:
        def of(base: int, n: int) -> Column:
            return F.char(_draw(key, seed, attempt, i, n) + base)

        kept = of(97, 26) if whole else c
        return F.when(c.rlike("^[0-9]$"), of(48, 10)).when(c.rlike("^[a-z]$"), of(97, 26)).when(c.rlike("^[A-Z]$"), of(65, 26)).otherwise(kept)

    return F.when(text == "", "").otherwise(F.array_join(F.transform(F.split(text, ""), one), ""))


def _longer(key: str, seed: Column, attempt: Column) -> Column:
    """As many letters as there were attempts, so that every attempt gives a new value."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("longer"), seed), 256)
    return F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), attempt)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _renumbered(value: Column, key: str, seed: Column, attempt: Column, kept: Column) -> Column:
    """The value with new digits after the first ``kept`` ones; a digit depends on its place among the digits."""

    def one(c: Column, i: Column) -> Column:
        place = F.length(_digits(F.substring(value, F.lit(1), i)))
        return F.when(c.rlike("^[0-9]$") & (place >= kept), _draw(key, seed, attempt, place, 10).cast("string")).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _is(value: Column, *kinds: str) -> Column:
    return value.rlike("^(?:" + "|".join(f"(?:{KINDS[kind]})" for kind in kinds) + ")$")


def _after(value: Column, start: str) -> Column:
    return F.substring(value, F.length(F.regexp_extract(value, start, 0)) + 1, F.length(value))


TITLE, SECRET_START = "^[^ ]+ ", f"^(?:AKIA|{LABEL})"


def meaning(value: Column) -> Column:
    """What a detected value stands for: the address, the secret without its label, the digits or the name without its title."""
    return (
        F.when(_is(value, "email"), F.lower(value)).when(_is(value, "secret"), _after(value, SECRET_START))
        .when(_is(value, "ip"), value).when(_is(value, "woman", "man"), _after(value, TITLE)).otherwise(_digits(value))
    )


def surrogate(value: Column, seed: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of a detected value with the meaning ``seed``.

    They stand in many places of the result, so they should be plain columns.
    """
    domain, local = F.lower(F.substring_index(value, "@", -1)), F.substring_index(value, "@", 1)
    top = F.substring_index(domain, ".", -1)
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(top))
    longer = _longer(key, seed, attempt)
    email = F.concat(_redrawn(local, key, seed, attempt), longer, F.lit("@"), _redrawn(host, key, domain, F.lit(0)), top)

    secret = F.concat(F.regexp_extract(value, SECRET_START, 0), _redrawn(seed, key, seed, attempt, whole=True), longer)

    # The first two digits stay, since they tell the issuer and with it the length. From the right, every other digit counts double.
    drawn = _renumbered(F.substring(value, F.lit(1), F.length(value) - 1), key, seed, attempt, F.lit(2))
    digits = F.split(F.reverse(_digits(drawn)), "")

    def doubled(d: Column, i: Column) -> Column:
        twice = F.coalesce(d.try_cast("int"), F.lit(0)) * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    card = F.concat(drawn, ((10 - F.aggregate(F.transform(digits, doubled), F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string"))
    ip = F.array_join(F.transform(F.split(value, "\\."), lambda o, i: (_draw(key, value, attempt, i, 254) + 1).cast("string")), ".")

    # A country code keeps its first digits.
    number = _renumbered(value, key, seed, attempt, F.when(value.startswith("+") & (attempt < 9), 2).otherwise(0))

    cyrillic = value.rlike("\\p{IsCyrillic}$")
    surname, first = F.substring_index(seed, " ", -1), F.substring_index(seed, " ", 1)

    def word(source: Column, script: str, length: Column) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        chosen = F.transform(F.sequence(F.lit(1), length), lambda i: F.get(parts, _draw(key, source, attempt, i, 16).cast("int")))
        return F.array_join(chosen, "")

    def name(script: str, end: str) -> Column:
        given = F.when(surname != seed, F.concat(F.initcap(F.concat(word(first, script, F.lit(2)), F.lit(end))), F.lit(" "))).otherwise("")
        return F.concat(F.regexp_extract(value, TITLE, 0), given, F.initcap(word(surname, script, 5 + attempt)))

    woman = F.when(cyrillic, name("cyrillic", "на")).otherwise(name("latin", "na"))
    man = F.when(cyrillic, name("cyrillic", "н")).otherwise(name("latin", "n"))
    return (
        F.when(_is(value, "email"), email).when(_is(value, "secret"), secret).when(_is(value, "card"), card).when(_is(value, "ip"), ip)
        .when(_is(value, "woman"), woman).when(_is(value, "man"), man).otherwise(number)
    )


def assign(values: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for distinct values; surrogates of different meaning differ and are new to the corpus.

    Of meanings that draw the same surrogate the smallest keeps it and the others draw again.
    """
    meant = staged(values.select("value", meaning(F.col("value")).alias("meaning")), "meanings")

    def draw(rows: DataFrame) -> DataFrame:
        new = surrogate(F.col("value"), F.col("meaning"), F.col("attempt"), key)
        return rows.withColumn("new", new).select("meaning", "value", "attempt", meaning(F.col("new")).alias("drawn"))

    examples = meant.groupBy("meaning").agg(F.min("value").alias("value")).withColumn("attempt", F.lit(0))
    drawn = staged(draw(examples), "surrogates")
    while True:
        holder = drawn.groupBy("drawn").agg(F.min("meaning").alias("holder"))
        taken = drawn.select(F.col("meaning").alias("drawn"), F.lit(True).alias("real"))
        judged = drawn.join(holder, "drawn").join(taken, "drawn", "left")
        again = F.coalesce("real", F.lit(False)) | (F.col("holder") != F.col("meaning"))
        judged = staged(judged.select("meaning", "value", "attempt", "drawn", again.alias("again")), "surrogates")
        if judged.where("again").isEmpty():
            break
        more = draw(judged.where("again").withColumn("attempt", F.col("attempt") + 1))
        drawn = staged(judged.where("NOT again").drop("again").unionByName(more), "surrogates")
    settled = meant.join(judged.select("meaning", "attempt"), "meaning")
    new = surrogate(F.col("value"), F.col("meaning"), F.col("attempt"), key)
    return staged(settled.select("value", new.alias("surrogate")), "surrogates")


def holds_personal_data(text: Column) -> Column:
    """True for texts with a value to replace; false for null texts.

    Every value holds a digit, one of @ and =, a title, AKIA or a secret's label.
    Plain searches for these come first, since the full pattern takes many times as long.
    """
    hint = text.rlike("[0-9@=]")
    for start in f"{FEMALE}|{MALE}|AKIA".split("|"):
        hint = hint | text.contains(start)
    hint = hint | text.rlike(LABEL)
    return F.coalesce(hint & text.rlike(ENTITY), F.lit(False))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; rows without personal data are passed on unread by any shuffle.

    A full name that a document gives with a title is also replaced where it stands
    without. Repeated rows get the same surrogates, and an empty table stays empty.
    Null texts stay null. ``n_chars``, if there is one, is counted anew where a text changed.
    """
    has = holds_personal_data(F.col("text"))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    mentions = staged(docs.where(has).select("doc_id", F.explode(F.array_distinct(found)).alias("value")).distinct(), "mentions")
    names = assign(mentions.select("value").distinct(), key)
    entry = F.struct("value", "surrogate")
    maps = mentions.join(names, "value").groupBy(F.col("doc_id").alias("_doc")).agg(F.map_from_entries(F.collect_list(entry)).alias("_map"))
    rows = docs.where(has).join(maps, F.col("doc_id").eqNullSafe(F.col("_doc")))
    new = F.transform(found, lambda v: F.try_element_at(F.col("_map"), v))
    pieces = F.zip_with(F.split("text", ENTITY), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    full_names = F.filter(F.map_entries("_map"), lambda e: _is(e["key"], "woman", "man") & _after(e["key"], TITLE).contains(" "))
    untitled = F.aggregate(
        full_names, F.array_join(pieces, ""),
        lambda text, e: F.replace(text, _after(e["key"], TITLE), _after(e["value"], TITLE)),
    )
    rows = rows.withColumn("text", untitled)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~has).unionByName(rows.select(*docs.columns))


def session_key(spark: SparkSession) -> str:
    """The secret key in the session's setting ``spark.spendflow.secret``, or a new random one.

    Without the setting, each run has surrogates of its own, which nobody can work out again.
    """
    return spark.conf.get("spark.spendflow.secret", None) or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents of the corpus with surrogates for personal data."""
    return replace_personal_data(read(spark, data_root, "documents"), session_key(spark))
