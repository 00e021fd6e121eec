"""Scalar column expressions. All are Spark built-ins, so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with a UTC offset (or Z), as the service writes creation instants.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_id(c: str | Column) -> Column:
    """Integer id from decimal text: ``47219`` and ``47219.0`` both give 47219; other text raises."""
    text = _col(c).cast("string")
    whole = F.substring_index(text, ".", 1).cast("bigint")
    error = F.raise_error(F.concat(F.lit("not a whole id: "), text)).cast("bigint")
    return F.when(text.isNull(), F.lit(None)).when(text.rlike(r"^-?[0-9]+(\.0+)?$"), whole).otherwise(error)


def midnight(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to midnight without time zone; null or empty text gives null, and any other
    text raises."""
    text = _col(c)
    return F.to_date(F.when(text != "", text), "yyyy-MM-dd").cast("timestamp_ntz")


def instant(c: str | Column) -> Column:
    """ISO-8601 text with an offset to an instant (a UTC timestamp); unparsable text gives null."""
    text = _col(c)
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def is_json_object(c: str | Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text)."""
    text = _col(c)
    # The first parser also takes single quotes and ignores what follows the object.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & F.try_parse_json(text).isNotNull() & F.coalesce(alone, F.lit(False))


def month_day(c: str | Column) -> Column:
    """``MM-dd`` of a timestamp."""
    return F.date_format(_col(c), "MM-dd")


def anchor_date(c: str | Column) -> Column:
    """Place an ``MM-dd`` key in the leap year 2000, so 02-29 is a valid date."""
    return F.to_date(F.concat(F.lit("2000-"), _col(c)), "yyyy-MM-dd")


def count_label(c: str | Column) -> Column:
    """A count with thousands separators, as the explorer's headline figures show it."""
    return F.format_number(_col(c).cast("bigint"), 0)


def percent_label(c: str | Column, decimals: int = 2) -> Column:
    """A percentage written with exactly ``decimals`` decimals and a trailing %.

    ``format_number`` rounds the exact binary value of the double half-even, so 66.665 (stored as
    66.66500000000000625...) gives 66.67%, as correct rounding requires. Percentages stay below
    1,000, so no grouping separator appears.
    """
    return F.concat(F.format_number(_col(c), decimals), F.lit("%"))
