"""Column expressions for words, shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive tokens; empty when there are fewer tokens."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (width - 1))
    return F.when(F.size(tokens) >= width,
                  F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, F.lit(width))))
                  ).otherwise(F.array().cast("array<bigint>"))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
