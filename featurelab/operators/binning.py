"""Equal-width and equal-count bins.

Equal-width edges follow ``edge_i = min + i * ((max - min) / k)`` in double
arithmetic; bins are ``[lower, upper)`` except the last, which holds the
maximum; a constant column is widened by 0.5 each way.  The bin number is 1
plus the count of interior edges <= x.  (``width_bucket`` differs: it puts the
maximum in bin k + 1 and rounds differently at edges.)  Ranges come from one
aggregate pass; the edges are then literals in the bin expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of
from featurelab.operators.order import global_rank


@dataclass(frozen=True)
class Edges:
    """Equal-width bin edges of one column (``k + 1`` values)."""

    lower: float
    upper: float
    k: int

    @property
    def values(self) -> list[float]:
        lo, hi = self.lower, self.upper
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / self.k
        return [lo + i * width for i in range(self.k + 1)]

    def bounds(self, b: int) -> tuple[float, float]:
        v = self.values
        return v[b - 1], v[b]


def sturges(n: int) -> int:
    """Sturges' bin count ceil(log2 n + 1) (1 for n <= 1)."""
    return 1 if n <= 1 else int(math.ceil(math.log2(n) + 1))


def bin_index(x: str | Column, edges: Edges) -> Column:
    """1 + the number of interior edges <= x; NULL when x is NULL."""
    c = col_of(x).cast("double")
    inner = edges.values[1:-1]
    if not inner:
        return F.when(c.isNotNull(), F.lit(1))
    total = None
    for e in inner:
        term = F.when(c >= F.lit(float(e)), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return F.when(c.isNotNull(), (F.lit(1) + total).cast("int"))


def column_ranges(df: DataFrame, columns: Sequence[str],
                  where: dict[str, Column] | None = None) -> dict[str, tuple]:
    """Minimum, maximum and non-NULL count of each column in one aggregate pass.

    ``where`` may restrict a column's range to rows passing a condition; keys
    of ``where`` are labels, values conditions, and a column named
    ``label`` is then taken from ``label.split('|')[-1]``.
    """
    aggs, labels = [], []
    items = [(c, None) for c in columns] + list((where or {}).items())
    for i, (label, cond) in enumerate(items):
        name = label.split("|")[-1]
        x = col_of(name).cast("double")
        if cond is not None:
            x = F.when(cond, x)
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.count(x).alias(f"n{i}")]
        labels.append(label)
    row = df.agg(*aggs).first()
    return {lab: (row[f"mn{i}"], row[f"mx{i}"], int(row[f"n{i}"])) for i, lab in enumerate(labels)}


def edges_for(rng: tuple, k: int | str) -> Edges | None:
    mn, mx, n = rng
    if mn is None:
        return None
    kk = sturges(n) if k == "sturges" else int(k)
    return Edges(float(mn), float(mx), kk)


def equal_width_bins(df: DataFrame, columns: Sequence[str], k: int | str = 10,
                     suffix: str | None = None) -> DataFrame:
    """Add ``<column><suffix>`` bin numbers (1..k) for each column; NULL values get NULL bins."""
    suffix = suffix if suffix is not None else f"_bin_{k}"
    ranges = column_ranges(df, columns)
    cols = {}
    for c in columns:
        e = edges_for(ranges[c], k)
        cols[c + suffix] = bin_index(c, e) if e is not None else F.lit(None).cast("int")
    return df.withColumns(cols)


def count_bin(rank: Column, n: Column, k: int = 10) -> Column:
    """max(1, ceil(k (r - 1) / (n - 1))) in integer arithmetic; 1 when n = 1."""
    num = F.lit(k).cast("long") * (rank - 1)
    den = n - 1
    ceil_div = F.when(den > 0, F.floor((num + den - 1) / F.greatest(den, F.lit(1))))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def equal_count_bins(df: DataFrame, column: str, tiebreak: str, k: int = 10,
                     rank_out: str = "rank", out: str = "decile") -> DataFrame:
    """Rank rows with a non-NULL ``column`` (ties by ``tiebreak``) and cut the ranks into k bins.

    Equal values can land in different bins, because the cut is on ranks.
    """
    kept = df.where(col_of(column).isNotNull())
    n = kept.count()
    ranked = global_rank(kept, [column, tiebreak], out=rank_out)
    return ranked.withColumn(out, count_bin(F.col(rank_out), F.lit(n).cast("long"), k))
