"""Row preparation: projection, missing values, casts, labels, codes and key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of, typed_zero
from featurelab.operators.order import global_rank


def project(df: DataFrame, columns: Sequence[str | int], prefix: str = "") -> DataFrame:
    """Select columns by name or position, optionally renaming them with a prefix."""
    names = [df.columns[c] if isinstance(c, int) else c for c in columns]
    return df.select(*[col_of(n).alias(prefix + n) for n in names])


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column, or in any column of ``subset``."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs by the zero of each column's type: 0, 0.0, '0' or false."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        c = col_of(f.name)
        zero = typed_zero(f.dataType)
        if zero is not None and (wanted is None or f.name in wanted):
            c = F.coalesce(c, F.lit(zero).cast(f.dataType)).alias(f.name)
        exprs.append(c)
    return df.select(*exprs)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given Spark SQL types."""
    return df.withColumns({c: col_of(c).cast(t) for c, t in types.items()})


def encode_labels(df: DataFrame, columns: Sequence[str], suffix: str = "_code",
                  first_seen_by: str | None = None) -> DataFrame:
    """Integer codes 0..L-1 for each column's distinct non-NULL values; NULL keeps a NULL code.

    Codes follow the byte order of the values, or, with ``first_seen_by``, the
    order of each value's smallest ``first_seen_by`` key.  The level tables
    are ranked with a distributed sort and joined back, one per column.
    """
    out = df
    for c in columns:
        if first_seen_by is None:
            levels = df.where(col_of(c).isNotNull()).select(col_of(c).alias("_v")).distinct()
            ranked = global_rank(levels, ["_v"], out="_r")
        else:
            levels = (df.where(col_of(c).isNotNull())
                      .groupBy(col_of(c).alias("_v")).agg(F.min(col_of(first_seen_by)).alias("_o")))
            ranked = global_rank(levels, ["_o", "_v"], out="_r").drop("_o")
        codes = ranked.select(F.col("_v").alias(c), (F.col("_r") - 1).cast("int").alias(c + suffix))
        out = out.join(codes, c, "left")
    return out


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: row count and count of distinct rows per such key.

    NULLs compare equal.  One shuffle on the key serves both counts.
    """
    cols = [col_of(c) for c in df.columns]
    counted = df.repartition(*[col_of(k) for k in keys]).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_c"))
    return (counted.groupBy(*keys)
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_distinct"))
            .where(F.col("n_rows") > 1))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds (NULL when none holds)."""
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
