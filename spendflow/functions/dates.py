"""Column functions for receipt dates typed as day-month-year text.

Staff type dates such as ``5-กันยายน-2564`` (Thai month name, Buddhist-era year),
``05-09-2564`` or ``5-9-2021``. These functions split the text into its three
``-`` parts, rewrite Thai month names and Buddhist-era years, and parse a date
only from the strict form; everything is a JVM expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendflow.schemas import BUDDHIST_ERA_FROM, BUDDHIST_ERA_OFFSET, THAI_MONTHS

PLACEHOLDER_TOKENS = ("undefined", "null")

_THAI_MONTH_ALTERNATION = "|".join(THAI_MONTHS)

# Day of one or two ASCII digits, month as digits or a full Thai name, year of
# four ASCII digits; nothing else, not even white space.
FOUR_DIGITS = r"^[0-9]{4}\z"
STRICT_DATE_PATTERN = rf"^([0-9]{{1,2}})-([0-9]{{1,2}}|{_THAI_MONTH_ALTERNATION})-([0-9]{{4}})\z"


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_placeholder_date(c: Column | str) -> Column:
    """True when the date text is missing or holds an application placeholder.

    The placeholders ``undefined`` and ``null`` are matched case-sensitively
    anywhere in the text, so ``NULL`` is not a placeholder.
    """
    c = _to_col(c)
    cond = c.isNull()
    for token in PLACEHOLDER_TOKENS:
        cond = cond | c.contains(token)
    return cond


def _month_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in THAI_MONTHS.items()))


def thai_month_number(c: Column | str) -> Column:
    """Month number of a full Thai month name, NULL for anything else."""
    return F.try_element_at(_month_map(), _to_col(c))


def gregorian_year(c: Column | str) -> Column:
    """Year as a number, with Buddhist-era years (2400 and up) moved back 543 years."""
    y = _to_col(c).try_cast("int")
    return F.when(y >= BUDDHIST_ERA_FROM, y - BUDDHIST_ERA_OFFSET).otherwise(y)


def bill_date(c: Column | str) -> Column:
    """Parse the typed receipt day into a date, NULL when it is not a valid day.

    The year is converted before the day is checked, so ``29-2-2563`` is
    29 February 2020 even though 2563 itself is not a leap year.
    """
    c = _to_col(c)
    parts = F.split(c, "-", 3)
    day, month_text, year_text = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    month = F.coalesce(thai_month_number(month_text), month_text.try_cast("int"))
    year = gregorian_year(year_text)
    d = day.try_cast("int")
    month_ok = c.rlike(STRICT_DATE_PATTERN) & month.between(1, 12) & (d >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    # Branches of a CASE are evaluated lazily, so make_date only ever sees a valid day.
    return F.when(month_ok, F.when(d <= last_day, F.make_date(year, month, d)))


def repaired_date_text(c: Column | str) -> Column:
    """Rewrite Thai month names and Buddhist-era years without parsing.

    Only text of exactly three ``-`` parts changes: a middle part that is a full
    Thai month name becomes its number, and a last part of four ASCII digits
    from 2400 up becomes the Gregorian year. Other text is returned as is.
    """
    c = _to_col(c)
    parts = F.split(c, "-", -1)
    first, middle, last = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    new_middle = F.coalesce(thai_month_number(middle).cast("string"), middle)
    new_last = F.when(
        last.rlike(FOUR_DIGITS) & (last.cast("int") >= BUDDHIST_ERA_FROM),
        (last.cast("int") - BUDDHIST_ERA_OFFSET).cast("string"),
    ).otherwise(last)
    return F.when(F.size(parts) == 3, F.concat_ws("-", first, new_middle, new_last)).otherwise(c)


def date_text_class(c: Column | str) -> Column:
    """Classify how a receipt day was typed.

    ``missing``, ``placeholder``, ``thai_month`` (a full Thai month name in the
    middle of three parts), ``buddhist`` or ``gregorian`` (three parts ending in
    four ASCII digits, from 2400 up or below), else ``other``.
    """
    c = _to_col(c)
    parts = F.split(c, "-", -1)
    three = F.size(parts) == 3
    middle, last = F.get(parts, 1), F.get(parts, 2)
    four_digits = last.rlike(FOUR_DIGITS)
    return (
        F.when(c.isNull(), "missing")
        .when(is_placeholder_date(c), "placeholder")
        .when(three & thai_month_number(middle).isNotNull(), "thai_month")
        .when(three & four_digits & (last.cast("int") >= BUDDHIST_ERA_FROM), "buddhist")
        .when(three & four_digits, "gregorian")
        .otherwise("other")
    )


def utc_day(c: Column | str) -> Column:
    """The calendar day of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_to_col(c)) / F.lit(86_400_000_000)).cast("int"))
