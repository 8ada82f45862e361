"""Column functions for the JSON item list held in a bill's ``items`` text.

The list is parsed once with ``from_json`` into an array of structs whose
fields are all text; numbers are then judged field by field, so quoted
numbers are accepted and junk such as ``1,200`` or ``ฟรี`` counts as missing.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendflow.schemas import CATEGORY_OF_LABEL, ITEMS_JSON_SCHEMA

# A number as JSON writes it, also accepted inside a string with outer spaces.
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _category_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in CATEGORY_OF_LABEL.items()))


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_items(c: Column | str) -> Column:
    """Parse the items text into ``array<struct<name, amount, unit, price, total, type>>``.

    A single JSON object parses as a one-element array. Malformed text, the
    JSON literal ``null`` and arrays holding a number or string give NULL;
    arrays holding a JSON ``null`` keep it as a NULL element.

    The parser stops at the end of the first value, so the text is read as the
    first of two elements of a list: text after the value then breaks the list
    or changes its length. Select the result into a column of its own before using
    it: inside conditions or several times over, Spark parses the text again.
    """
    text = F.trim(_to_col(c), F.lit(" \t\n\r"))
    one_object = text.startswith("{")
    start, end = F.when(one_object, "[[").otherwise("["), F.when(one_object, "],[]]").otherwise(",[]]")
    values = F.from_json(F.concat(start, text, end), ArrayType(ITEMS_JSON_SCHEMA), STRICT)
    first = F.get(values, F.lit(0))
    whole = (F.size(values) == 2) & (~one_object | (F.size(first) == 1))
    return F.get(values, F.when(whole, 0))


def items_readable(parsed: Column) -> Column:
    """True when the parsed list can be expanded: not NULL and every element an object."""
    return parsed.isNotNull() & (F.size(F.array_compact(parsed)) == F.size(parsed))


def json_number(c: Column | str) -> Column:
    """The field as a double when it holds a number, else NULL.

    Accepts JSON numbers and strings holding one, ignoring outer spaces;
    rejects empty strings, thousands separators, ``NaN``, other text and
    numbers too large for a double.
    """
    t = F.trim(_to_col(c))
    number = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def category_of(label: Column | str) -> Column:
    """Spend category of an item-type label by exact match; ``none`` otherwise."""
    return F.coalesce(F.try_element_at(_category_map(), _to_col(label)), F.lit("none"))


def items_shape(c: Column | str, parsed: Column | str) -> Column:
    """Shape of the items text, given the text and what :func:`parse_items` made of it.

    ``null`` (SQL NULL), ``empty`` (an array without elements), ``array`` (an
    array of objects), ``object`` (one object), ``json_null`` (the literal
    ``null``) or ``unreadable`` (anything else).
    """
    c, parsed = _to_col(c), _to_col(parsed)
    trimmed = F.trim(c, F.lit(" \t\n\r"))
    return (
        F.when(c.isNull(), "null")
        .when(trimmed == "null", "json_null")
        .when(~items_readable(parsed), "unreadable")
        .when(F.size(parsed) == 0, "empty")
        .when(trimmed.startswith("{"), "object")
        .otherwise("array")
    )
