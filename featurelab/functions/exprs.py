"""Column-expression helpers.

All helpers return ``Column`` objects so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    """A column from a name (quoted, so names with dots or spaces work) or a Column."""
    if isinstance(c, Column):
        return c
    return F.col(quote(c))


def quote(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col`` or SQL text."""
    return "`" + name.replace("`", "``") + "`"


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL or num is NULL (never an error)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def is_home_winner(winner: str | Column) -> Column:
    """True when a winner code is 'H' after trimming and ignoring case (NULL stays NULL)."""
    return F.upper(F.trim(col_of(winner))) == F.lit("H")


def binary_label(c: str | Column, positive) -> Column:
    """1 when the column equals ``positive``, otherwise 0; NULL also gives 0."""
    return F.when(col_of(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flag(c: str | Column, cut: float = 0) -> Column:
    """The category '1' when the value exceeds ``cut``, otherwise '0'."""
    return F.when(col_of(c) > F.lit(cut), F.lit("1")).otherwise(F.lit("0"))


def typed_zero(dtype: T.DataType):
    """The zero of a Spark type: 0, 0.0, '0' or False (None for other types)."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return 0.0
    if isinstance(dtype, T.DecimalType):
        return 0
    if isinstance(dtype, T.StringType):
        return "0"
    if isinstance(dtype, T.BooleanType):
        return False
    return None


def as_level(c: str | Column) -> Column:
    """A categorical level as a string; NULL becomes the level '0' and booleans 'true'/'false'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("0"))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))
