"""Column profiles: summaries, exact and approximate quantiles, cardinality, group stats.

Results are long tables (one row per column, or per group and column).  Exact
quantiles come from a distributed sort (:func:`global_rank`) and read only the
two order statistics each quantile needs, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of
from featurelab.operators.order import global_rank

QUARTILES = (0.25, 0.5, 0.75)


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
         value_type: str = "double", name_col: str = "column_name",
         value_col: str = "value") -> DataFrame:
    """Long form: one row per input row and column, with the column name and its value."""
    cells = F.array(*[F.struct(F.lit(c).alias(name_col), col_of(c).cast(value_type).alias(value_col))
                      for c in columns])
    return df.select(*[col_of(k) for k in keep], F.inline(cells))


def _one_row_to_long(row_df: DataFrame, names: Sequence[str], fields: dict[str, str],
                     name_col: str = "column_name") -> DataFrame:
    """Reshape a one-row aggregate with columns ``<field>__<i>`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"{f}__{i}").cast(t).alias(f) for f, t in fields.items()])
               for i, n in enumerate(names)]
    return row_df.select(F.inline(F.array(*structs)))


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, mean, minimum and maximum (as doubles), in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = col_of(c).cast("double")
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"mean__{i}"),
                 F.min(x).alias(f"min_value__{i}"), F.max(x).alias(f"max_value__{i}")]
    return _one_row_to_long(df.agg(*aggs), columns, {"n": "long", "mean": "double",
                                                     "min_value": "double", "max_value": "double"})


def cardinality(df: DataFrame, columns: Sequence[str] | None = None,
                approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: non-NULL count, distinct non-NULL count and their ratio."""
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        x = col_of(c)
        d = F.approx_count_distinct(x, rsd) if approximate else F.count_distinct(x)
        aggs += [F.count(x).alias(f"n_non_null__{i}"), d.alias(f"n_distinct__{i}")]
    long = _one_row_to_long(df.agg(*aggs), columns, {"n_non_null": "long", "n_distinct": "long"})
    return long.withColumn("ratio", F.try_divide(F.col("n_distinct").cast("double"),
                                                 F.col("n_non_null").cast("double")))


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of the distinct non-NULL values."""
    aggs = [F.approx_count_distinct(col_of(c), rsd).alias(f"estimate__{i}")
            for i, c in enumerate(columns)]
    return _one_row_to_long(df.agg(*aggs), columns, {"estimate": "long"})


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                    group_by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    With sorted values v_0..v_(n-1): h = p(n - 1), j = floor(h) and the quantile
    is v_j + (h - j)(v_(j+1) - v_j).  Output: the group columns, ``column_name``
    and one column per probability (named by ``names``, default ``q<p>``).
    NULLs are skipped.  A column without values gives NULLs; with ``group_by``, a group
    without values is absent.  Equal values are counted first, so a frequent value costs
    no more than a rare one.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    keys = list(group_by) + ["column_name"]
    values = (melt(df, columns, keep=group_by).where(F.col("value").isNotNull())
              .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n")))
    counts = values.groupBy(*keys).agg(F.sum("_n").alias("_all"))
    ranked = global_rank(values, ["value"], group_by=keys, out="_upto", weight="_n").join(counts, keys)
    aggs, out = [], []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = F.lit(float(p)) * (F.col("_all") - 1)
        j = F.floor(h)
        at = lambda place: F.max(F.when((F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place), F.col("value")))
        aggs += [at(j + 1).alias(f"_lo{i}"), at(j + 2).alias(f"_hi{i}"), F.max(h - j).alias(f"_fr{i}")]
        low, high, part = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        out.append(F.when((part == 0) | high.isNull(), low).otherwise(low + part * (high - low)).alias(name))
    found = ranked.groupBy(*keys).agg(*aggs).select(*keys, *out)
    if group_by:
        return found
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(found, "column_name", "left")


def approx_quantiles(df: DataFrame, columns: Sequence[str] | dict[str, Column],
                     probs: Sequence[float] = QUARTILES, accuracy: int = 10000,
                     names: Sequence[str] | None = None) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch); the rank error is about 1 / accuracy.

    Each result is a value of the column.  ``columns`` may map output names to
    expressions.
    """
    items = columns.items() if isinstance(columns, dict) else [(c, col_of(c)) for c in columns]
    items = list(items)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    aggs = [F.percentile_approx(expr.cast("double"), list(probs), accuracy).alias(f"q__{i}")
            for i, (_, expr) in enumerate(items)]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(f"q__{i}")[j].alias(names[j]) for j in range(len(probs))])
               for i, (n, _) in enumerate(items)]
    return row.select(F.inline(F.array(*structs)))


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: row count, non-NULL count, mean and exact median of ``value``."""
    base = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count(col_of(value)).alias("n"),
                                 F.avg(col_of(value).cast("double")).alias("mean"))
    med = exact_quantiles(df, [value], [0.5], group_by=keys, names=["median"]).drop("column_name")
    return base.join(med, list(keys), "left")


def contingency(df: DataFrame, a: str, b: str, out: str = "n") -> DataFrame:
    """Row count per combination of two columns as stored (NULL is a value of its own)."""
    return df.groupBy(col_of(a).alias(a), col_of(b).alias(b)).agg(F.count(F.lit(1)).alias(out))


def cell_means(df: DataFrame, a: str, b: str, value: str) -> DataFrame:
    """Row count and mean of ``value`` per combination of two columns."""
    return df.groupBy(col_of(a).alias(a), col_of(b).alias(b)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col_of(value).cast("double")).alias("mean"))


def levels(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, sorted as strings."""
    return df.select(col_of(column).cast("string").alias(column)).distinct().orderBy(column)

