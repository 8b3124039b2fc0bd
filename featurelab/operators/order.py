"""Ordered computations that must not gather rows into one task.

A bare ``Window.orderBy`` without a partition moves every row to one task.
:func:`global_rank` instead cuts the order key into ranges at fixed split
points, numbers rows inside each range and adds the counts of earlier
ranges, so the sort is distributed and only one small count per range
reaches the offset step.  The result is exact whenever the order key (with
its tie-break) is unique.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of

#: Ranges that are counted at once in the search for a rank, and rows among which it ends.
SEARCH_RANGES, SOUGHT_ROWS = 500, 20_000
#: Up to so many bounds, a row is compared with them one by one; with more, in batches.
FEW_BOUNDS = 8
#: Ranges for each of many ranks that are sought together.
RANGES_PER_RANK = 10
#: Rows of a table that one task should get at most, so that its memory doesn't grow with the table.
TASK_ROWS = 500_000
#: A value is busy if it has more than so many of the sampled rows.
BUSY_ROWS = 100


def tasks_for(table: DataFrame) -> int:
    """The number of tasks for the rows of a stored table: at least one for each core, and more for a large table."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in ``tasks`` parts or, without a number, in as many as Spark chooses."""
    return df.repartition(*([tasks] if tasks else []), *[col_of(k) for k in keys])


def busy_values(table: DataFrame, key: str) -> list:
    """Values that more than about a thousandth of a large table's rows have in ``key``, by a sample of bounded size."""
    share = min(1.0, 1000 * BUSY_ROWS / max(table.count(), 1))
    counts = table.where(col_of(key).isNotNull()).select(col_of(key).alias("value")).sample(share, seed=17).groupBy("value").count()
    return sorted(r["value"] for r in counts.where(F.col("count") > BUSY_ROWS).collect())


def _split_points(df: DataFrame, keys: Sequence[str], n_ranges: int, total: int) -> list[tuple]:
    """Approximate range bounds of the composite key from a bounded random sample."""
    target = n_ranges * 64
    frac = min(1.0, target / max(total, 1))
    rows = [tuple(r) for r in df.select(*[col_of(k) for k in keys]).sample(False, frac, seed=17).collect()]
    rows = sorted(r for r in rows if all(v is not None and v == v for v in r))
    if not rows:
        return []
    bounds = []
    for i in range(1, n_ranges):
        b = rows[min(len(rows) - 1, (len(rows) * i) // n_ranges)]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    return bounds


def _bounds_upto(bounds: Sequence[tuple], key: Sequence[pd.Series]) -> pd.Series:
    """The number of sorted ``bounds`` at or below each key, by binary search for a whole batch; NaN is above all."""
    columns, values = [np.array(c) for c in zip(*bounds)], [k.to_numpy() for k in key]
    at = np.zeros(len(values[0]), np.int32)
    for bit in reversed(range(len(bounds).bit_length())):
        next_ = at + (1 << bit)
        row = np.minimum(next_, len(bounds)) - 1
        reached = ~(columns[-1][row] > values[-1])
        for c, v in zip(columns[-2::-1], values[-2::-1]):
            reached = ~(c[row] >= v) | (c[row] == v) & reached
        at = np.where((next_ <= len(bounds)) & reached, next_, at)
    return pd.Series(at)


def _with_range(df: DataFrame, keys: Sequence[str], bounds: Sequence[tuple], out: str) -> DataFrame:
    """Add ``out``: the number of sorted ``bounds`` at or below the row's key."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    types = [df.schema[k].dataType for k in keys]
    if len(bounds) > FEW_BOUNDS and all(t.typeName() in ("integer", "long", "double") for t in types):
        upto = F.pandas_udf(lambda *key: _bounds_upto(bounds, key), "int", F.PandasUDFType.SCALAR)
        return df.withColumn(out, upto(*[col_of(k) for k in keys]))
    key = F.struct(*[col_of(k).alias(f"k{i}") for i, k in enumerate(keys)])
    table = F.array(*[F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (t, v) in enumerate(zip(types, b))]) for b in bounds])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    # A step is taken if the bound that it leads to exists and isn't above the key: one comparison for each halving.
    return df.withColumn(out, F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(table, at + step - 1) <= key, step).otherwise(0)))


def global_rank(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                out: str = "rank", num_ranges: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order_by`` order (within ``group_by``).

    With ``weight``, a row stands for that many equal rows and gets the last one's
    position.  Split points of the composite key are drawn once from a bounded sample
    and fixed as literals; rows are numbered inside each range by a window
    partitioned on the range, and the counts of earlier ranges are added.
    Every step is deterministic, so recomputing a lost partition gives the
    same ranks.  Ties are broken only by the columns given, so pass a unique
    tie-break column last.  Key columns must not be NULL.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_by) + list(order_by)
    total = df.count()
    bounds = _split_points(df, keys, n, total) if total else []
    bucketed = _with_range(df, keys, bounds, "_b")
    amount = col_of(weight) if weight else F.lit(1)
    w = Window.partitionBy("_b", *group_by).orderBy(*[col_of(c) for c in order_by])
    numbered = bucketed.withColumn("_rn", F.sum(amount).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counts = bucketed.groupBy("_b", *group_by).agg(F.sum(amount).alias("_cnt"))
    wo = Window.partitionBy(*group_by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", *group_by, F.coalesce(F.sum("_cnt").over(wo), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, ["_b", *group_by], "inner")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_b", "_rn", "_off"))


def _keys_at(df: DataFrame, keys: Sequence[str], ranks: Sequence[int]) -> list[tuple] | None:
    """The order keys of the rows at these 1-based ranks, or None if such a row ties with the one before it.

    Each pass counts the rows between sampled keys and goes on with the ranges that hold a
    sought rank, until few rows are left. There are several times as many ranges as ranks, so a pass leaves a small
    part of the rows, which is kept for the next one. Rows are counted, never sorted.
    """
    rows, total = df.select(*[col_of(k).alias(f"k{i}") for i, k in enumerate(keys)]), df.count()
    names, kept_rows = rows.columns, []
    try:
        while total > SOUGHT_ROWS:
            bounds = _split_points(rows, names, max(SEARCH_RANGES, RANGES_PER_RANK * len(ranks)), total)
            ranged = _with_range(rows, names, bounds, "_b")
            counts = dict(ranged.groupBy("_b").count().collect())
            upto = dict(zip(sorted(counts), itertools.accumulate(counts[b] for b in sorted(counts))))
            ends = list(upto.values())
            place = [list(upto)[bisect.bisect_left(ends, r)] for r in ranks]
            kept = sorted(set(place))
            start = dict(zip(kept, itertools.accumulate([0, *(counts[b] for b in kept)])))
            ranks = [r - (upto[b] - counts[b]) + start[b] for r, b in zip(ranks, place)]
            if sum(counts[b] for b in kept) == total:
                return None
            rows, total = ranged.where(F.col("_b").isin(kept)).drop("_b").persist(), sum(counts[b] for b in kept)
            kept_rows.append(rows)
        found = sorted(tuple(r) for r in rows.collect())
    finally:
        for part in kept_rows:
            part.unpersist()
    return None if any(r > 1 and found[r - 2] == found[r - 1] for r in ranks) else [found[r - 1] for r in ranks]


def cut_at_ranks(df: DataFrame, order_by: Sequence[str], ranks: Sequence[int], out: str) -> DataFrame:
    """Add ``out``: how many of ``ranks`` (ascending, from 1) are at or below the row's rank in ``order_by`` order.

    The few rows at these ranks are found by counting, and all others are compared
    with their keys. Only if keys repeat at a cut are all rows ranked. Key columns must not be NULL.
    """
    keys = _keys_at(df, order_by, ranks) if ranks else []
    if keys is not None:
        return _with_range(df, order_by, keys, out)
    reached = sum((F.col("_rank") >= r).cast("int") for r in ranks)
    return global_rank(df, order_by, out="_rank").withColumn(out, reached).drop("_rank")


def rank_by(df: DataFrame, metric: str, out: str = "rank", ties: Sequence[str] = (),
            partition_by: Sequence[str] = (), absolute: bool = False,
            ascending: bool = False) -> DataFrame:
    """Rank a (small) result table by a score: descending by default, NULL scores last.

    Meant for result tables with one row per predictor or pair, not for input rows.
    """
    key = F.abs(col_of(metric)) if absolute else col_of(metric)
    key = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(key, *[col_of(t).asc() for t in ties])
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 25) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k sort, not a full sort)."""
    return df.orderBy(*[col_of(c) for c in order_by]).limit(n)


def stack_results(*tables: DataFrame) -> DataFrame:
    """Union of result tables by column name; a column absent from a table becomes NULL."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
