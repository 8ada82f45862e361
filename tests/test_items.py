"""Reading item lists strictly as JSON."""

from __future__ import annotations

import pytest

from spendflow.functions.items import items_readable, json_number, parse_items

GOOD = '[{"name":"a"}]'


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (GOOD, ["a"]), (f" \n{GOOD}\t", ["a"]), ('{"name":"a"}', ["a"]), ("[ ]", []), ('[{"name":"a"},{"x":[1]}]', ["a", None]),
        (f"{GOOD} junk", None), (GOOD + GOOD, None), (f"{GOOD},{GOOD}", None), (f"{GOOD}]", None), ('{"name":"a"} {}', None),
        ("[{'name':'a'}]", None), ("NaN", None), ("null", None), ("", None), (None, None), ('[{"name":"a"},7]', None),
        ('[{"name":"a"},null]', None), ('[{"name":', None), ("[[]]", None), ("7", None),
    ],
)
def test_only_whole_json_lists_are_read(spark, text, names):
    parsed = parse_items("items")
    row = spark.createDataFrame([(text,)], "items string").select(parsed.alias("p"), items_readable(parsed).alias("ok")).first()
    assert ([i["name"] for i in row["p"]] if row["ok"] else None) == names


@pytest.mark.parametrize(
    ("text", "number"),
    [
        ("5", 5.0), (" 5 ", 5.0), ("-0.5", -0.5), ("1e3", 1000.0), ("0", 0.0), ("+5", None), ("007", None), ("1e400", None),
        ("1,200", None), ("2 ถุง", None), (".5", None), ("5.", None), ("", None), ("NaN", None), ("5\n", None), (None, None),
    ],
)
def test_only_strict_numbers_count(spark, text, number):
    assert spark.createDataFrame([(text,)], "n string").select(json_number("n")).first()[0] == number
