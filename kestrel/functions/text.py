"""Text column expressions shared by the parsers and the word jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, sep: str = " ") -> Column:
    """Split ``text`` on a literal separator, dropping trailing empty fields.

    Leading and inner empty fields stay, so a doubled separator gives an empty
    field.  An empty string gives one empty field, a string made only of
    separators gives none, and null stays null.
    """
    quoted = re.escape(sep)
    trimmed = F.rtrim(text, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(text, f"(?:{quoted})+$", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, quoted, -1))
    )


def words(text: Column) -> Column:
    """Words of a line split on single spaces (see :func:`split_fields`); null gives none."""
    return F.coalesce(split_fields(text, " "), F.array().cast("array<string>"))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is a plain base-10 integer that fits in 64 bits."""
    return F.coalesce(text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a finite decimal number such as ``231.5`` or ``-3``."""
    number = text.try_cast("double")
    return F.coalesce(
        text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
        & number.isNotNull()
        & ~F.isnan(number)
        & (F.abs(number) < F.lit(float("inf"))),
        F.lit(False),
    )


def decimal_value(text: Column) -> Column:
    """``text`` as a number if it is a finite decimal one, else null."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def mask_phone(tel: Column) -> Column:
    """First four characters of a phone number followed by exactly seven asterisks."""
    return F.when(tel.isNotNull(), F.concat(F.substring(tel, 1, 4), F.lit("*******")))


def contains_literal(text: Column, query: str) -> Column:
    """Case-sensitive literal substring test; null text never matches."""
    return F.coalesce(F.instr(text, query) > 0, F.lit(False)) if query else text.isNotNull()
