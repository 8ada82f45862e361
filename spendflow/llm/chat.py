"""Chat formatting with one training example per assistant turn.

A conversation becomes one string, each turn as ``### role: text</turn>`` and a
line feed. Every example is a beginning of that string: all turns before an
assistant turn are its context, and only the turn's own text is trainable. The
string is therefore stored once with each example's end and trainable span, so
its size stays in proportion to the conversation; ``examples`` cuts them out.

Texts cannot forge the template: ``\\``, ``<`` and ``#`` inside a role or text
are written as ``\\b``, ``\\l`` and ``\\h``, which ``unescape`` turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """The text with every character that could start a control string encoded."""
    for plain, code in (("\\", "\\b"), ("<", "\\l"), ("#", "\\h")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    for plain, code in (("#", "\\h"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, formatted, examples``.

    ``examples`` lists, for each assistant turn, where its example ends and where
    its trainable span starts and how long it is, in code points from 1. Turns go
    by number, then role and text, so rows with equal numbers have a fixed order
    and repeated rows stay. A null role or text is empty. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escape(role), F.lit(AFTER_ROLE))
    shown = F.concat(head, escape(text), F.lit(CLOSE))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), shown.alias("shown"), F.length(head).alias("head"), F.length(shown).alias("size"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))

    def walk(done: Column, x: Column) -> Column:
        start = done["at"] + x["head"] + 1
        span = F.struct(
            (done["at"] + x["size"]).alias("example_end"),
            start.alias("loss_start"),
            (x["size"] - x["head"] - len(CLOSE)).alias("loss_length"),
        )
        spans = F.when(x["role"] == "assistant", F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((done["at"] + x["size"]).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<example_end:int,loss_start:int,loss_length:int>>").alias("spans"))
    return rows.select(
        "conv_id",
        F.size("t").cast("long").alias("n_turns"),
        F.array_join(F.transform("t", lambda x: x["shown"]), "").alias("formatted"),
        F.aggregate("t", start, walk, lambda done: done["spans"]).alias("examples"),
    )


def examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: its context and reply as text, and the trainable span."""
    rows = formatted.select("conv_id", "formatted", F.posexplode("examples").alias("example", "span"))
    return rows.select(
        "conv_id",
        "example",
        F.substring("formatted", F.lit(1), F.col("span.example_end")).alias("text"),
        "span.loss_start",
        "span.loss_length",
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the formatted strings, as hashes and lengths.

    The turns are recovered by splitting at the template's marks and decoding;
    the trainable text by cutting the spans and decoding.
    """
    pieces = F.array_remove(F.split("formatted", CLOSE), "")
    mark = F.lit(AFTER_ROLE)

    def parts(p: Column) -> Column:
        body = F.substring(p, F.lit(len(OPEN) + 1), F.length(p))
        role = F.substring_index(body, AFTER_ROLE, 1)
        return F.concat(unescape(role), F.lit("\n"), unescape(F.substring(body, F.length(role) + F.length(mark) + 1, F.length(body))), F.lit("\n"))

    turns = F.array_join(F.transform(pieces, parts), "")
    loss = F.array_join(F.transform("examples", lambda s: unescape(F.substring(F.col("formatted"), s["loss_start"], s["loss_length"]))), "")
    return formatted.select("conv_id", "n_turns", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
