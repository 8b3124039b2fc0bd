"""Difference with the mean of the response, for single predictors and predictor pairs.

How far does the response mean of each bin (or category, or 2-D cell) stray
from the overall mean?  With N rows, overall mean m, and count n_i and mean
m_i in each non-empty cell:

    msd  = sum (m_i - m)^2 / K          (K counts empty cells too)
    wmsd = sum (n_i / N) (m_i - m)^2

All predictors (or pairs) are scored from one cell table: each input row is
exploded to one (group, cell) entry per predictor or pair, and partial
aggregation shrinks the entries before the shuffle.  Bin ranges come from a
single aggregate pass beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of
from featurelab.operators.binning import Edges, bin_index, sturges
from featurelab.operators.order import cut_at_ranks


@dataclass(frozen=True)
class Axis:
    """One axis of a cell: an equal-width binned number or a categorical value."""

    column: str
    kind: str = "bin"  # "bin" or "cat"
    k: int | str = 10  # bin count, or "sturges"


def _kept(axes: Sequence[Axis], response: str) -> Column:
    cond = col_of(response).isNotNull()
    for a in axes:
        cond = cond & col_of(a.column).isNotNull()
    return cond


@dataclass
class CellTable:
    """Cells of every group plus the per-group totals and bin edges."""

    cells: DataFrame  # gid, b1, c1, b2, c2, n, s, sx
    totals: DataFrame  # gid, N, S
    edges: dict  # (gid, axis index) -> Edges
    groups: list  # list of axis lists


def response_cells(df: DataFrame, response: str, groups: Sequence[Sequence[Axis]],
                   include_max: bool = True) -> CellTable:
    """Build the cell table for ``groups`` (each a list of one or two axes).

    A group keeps the rows where the response and all its axis columns are
    non-NULL; its bins span those rows.  With ``include_max=False`` rows at a
    bin axis' maximum fall in no cell but still count in N and m.
    """
    spark = df.sparkSession
    y = col_of(response).cast("double")
    aggs = []
    for g, axes in enumerate(groups):
        kept = _kept(axes, response)
        aggs += [F.count(F.when(kept, F.lit(1))).alias(f"N{g}"), F.sum(F.when(kept, y)).alias(f"S{g}")]
        for a_i, a in enumerate(axes):
            if a.kind == "bin":
                x = F.when(kept, col_of(a.column).cast("double"))
                aggs += [F.min(x).alias(f"mn{g}_{a_i}"), F.max(x).alias(f"mx{g}_{a_i}")]
    stats = df.agg(*aggs).first()
    edges, totals, entries = {}, [], []
    for g, axes in enumerate(groups):
        n_g = int(stats[f"N{g}"])
        totals.append((g, n_g, stats[f"S{g}"]))
        parts = []
        for a_i in range(2):
            if a_i >= len(axes):
                parts += [F.lit(None).cast("int"), F.lit(None).cast("string")]
                continue
            a = axes[a_i]
            if a.kind == "bin":
                mn, mx = stats[f"mn{g}_{a_i}"], stats[f"mx{g}_{a_i}"]
                if mn is None:
                    parts += [F.lit(None).cast("int"), F.lit(None).cast("string")]
                    continue
                k = sturges(n_g) if a.k == "sturges" else int(a.k)
                e = Edges(float(mn), float(mx), k)
                edges[(g, a_i)] = e
                b = bin_index(a.column, e)
                if not include_max:
                    b = F.when(col_of(a.column).cast("double") < F.lit(e.values[-1]), b)
                parts += [b, F.lit(None).cast("string")]
            else:
                parts += [F.lit(None).cast("int"), col_of(a.column).cast("string")]
        x1 = col_of(axes[0].column).cast("double") if axes[0].kind == "bin" else F.lit(None).cast("double")
        entry = F.struct(F.lit(g).alias("gid"), parts[0].alias("b1"), parts[1].alias("c1"),
                         parts[2].alias("b2"), parts[3].alias("c2"), x1.alias("x"),
                         F.lit(len(axes) == 2).alias("two"))
        entries.append(F.when(_kept(axes, response), entry))
    first_ok = F.col("_e.b1").isNotNull() | F.col("_e.c1").isNotNull()
    second_ok = ~F.col("_e.two") | F.col("_e.b2").isNotNull() | F.col("_e.c2").isNotNull()
    exploded = df.select(y.alias("_y"), F.explode(F.array(*entries)).alias("_e")).where(
        F.col("_e").isNotNull() & first_ok & second_ok)
    cells = exploded.groupBy("_e.gid", "_e.b1", "_e.c1", "_e.b2", "_e.c2").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"), F.sum("_e.x").alias("sx"))
    totals_df = spark.createDataFrame(totals, "gid int, tot_n long, tot_s double")
    return CellTable(cells, totals_df, edges, [list(a) for a in groups])


def cell_count_k(table: CellTable) -> DataFrame:
    """K per group: the product over axes of the bin count or the categories present."""
    spark = table.cells.sparkSession
    obs = table.cells.groupBy("gid").agg(F.count_distinct("c1").alias("_l1"),
                                         F.count_distinct("c2").alias("_l2"))
    fixed = []
    for g, axes in enumerate(table.groups):
        k1 = table.edges[(g, 0)].k if (g, 0) in table.edges else None
        k2 = table.edges[(g, 1)].k if (g, 1) in table.edges else (1 if len(axes) == 1 else None)
        fixed.append((g, k1, k2))
    kf = spark.createDataFrame(fixed, "gid int, _k1 int, _k2 int")
    return kf.join(obs, "gid", "left").select(
        "gid", (F.coalesce("_k1", "_l1").cast("long") * F.coalesce("_k2", "_l2")).alias("K"))


def score_cells(cells: DataFrame, totals: DataFrame, ks: DataFrame, bin_mean: str = "response",
                weight: str = "count", average_weighted: bool = False, skip_zero: bool = False,
                empty_bins: str = "skip") -> DataFrame:
    """msd and wmsd per group from its cells, totals (N, S) and cell count K.

    Options reproduce historical variants: ``bin_mean="predictor"`` compares
    the bin's predictor mean with the response mean; ``weight="target_rate"``
    weights a cell by its own mean; ``average_weighted`` also divides wmsd by
    K; ``skip_zero`` drops cells whose response sum is 0; and
    ``empty_bins="propagate"`` makes wmsd NULL when a cell is empty.
    """
    m = F.col("tot_s") / F.col("tot_n")
    mi = (F.col("sx") if bin_mean == "predictor" else F.col("s")) / F.col("n")
    w = mi if weight == "target_rate" else F.col("n") / F.col("tot_n")
    sq = F.pow(mi - m, 2)
    if skip_zero:
        sq = F.when(F.col("s") != 0, sq).otherwise(F.lit(0.0))
    joined = cells.join(totals, "gid", "inner").join(ks, "gid", "inner")
    agg = joined.groupBy("gid").agg(
        F.first("tot_n").alias("n_rows"), F.first("K").alias("K"),
        F.count(F.lit(1)).cast("int").alias("filled"),
        F.sum(sq).alias("_ssq"), F.sum(w * sq).alias("_wsq"))
    wmsd = F.col("_wsq") / F.col("K") if average_weighted else F.col("_wsq")
    if empty_bins == "propagate":
        wmsd = F.when(F.col("filled") >= F.col("K"), wmsd)
    return agg.select("gid", "n_rows", "filled", "K", (F.col("_ssq") / F.col("K")).alias("msd"),
                      wmsd.alias("wmsd"))


def _names(groups: Sequence[Sequence[Axis]], label_cols: Sequence[str], spark) -> DataFrame:
    rows = [(g, *[a.column for a in axes] + [None] * (len(label_cols) - len(axes)))
            for g, axes in enumerate(groups)]
    schema = "gid int, " + ", ".join(f"`{c}` string" for c in label_cols)
    return spark.createDataFrame(rows, schema)


def mean_diff(df: DataFrame, response: str, groups: Sequence[Sequence[Axis]],
              label_cols: Sequence[str] = ("predictor",), include_max: bool = True,
              **options) -> DataFrame:
    """Score each group (a predictor, or a pair of predictors) by msd and wmsd.

    Output: the label columns (axis column names), ``n_rows`` (N), ``filled``
    (non-empty cells), ``K``, ``msd`` and ``wmsd``.
    """
    table = response_cells(df, response, groups, include_max=include_max)
    scores = score_cells(table.cells, table.totals, cell_count_k(table), **options)
    names = _names(groups, label_cols, df.sparkSession)
    return names.join(scores, "gid", "inner").drop("gid")


def decile_mean_diff(df: DataFrame, response: str, predictors: Sequence[str], tiebreak: str,
                     k: int = 10, **options) -> DataFrame:
    """Score continuous predictors on equal-count bins of their ranks (ties by ``tiebreak``).

    The bin of rank r among a predictor's N non-NULL rows is max(1, ceil(k (r - 1) / (N - 1))). Only the
    first key of each bin is sought, for all predictors at once; no row is ranked.
    """
    spark = df.sparkSession
    entries = F.array(*[F.when(col_of(p).isNotNull() & col_of(response).isNotNull(),
                               F.struct(F.lit(i).alias("gid"), col_of(p).cast("double").alias("x")))
                        for i, p in enumerate(predictors)])
    long = df.select(col_of(tiebreak).alias("_t"), col_of(response).cast("double").alias("_y"),
                     F.explode(entries).alias("_e")).where(F.col("_e").isNotNull()).select(
        "_t", "_y", "_e.gid", "_e.x")
    counts = long.groupBy("gid").agg(F.count(F.lit(1)).alias("tot_n"), F.sum("_y").alias("tot_s"))
    ranks, start, earlier = [], 0, {}
    for gid, n in sorted((r["gid"], r["tot_n"]) for r in counts.collect()):
        earlier[gid] = len(ranks)
        first = [i * (n - 1) // k + 2 for i in range(1, k)]
        ranks += [start + r for r in first if r <= n]
        start += n
    before = F.element_at(F.create_map(*[F.lit(x) for pair in earlier.items() for x in pair]), F.col("gid")) if earlier else F.lit(0)
    binned = cut_at_ranks(long, ["gid", "x", "_t"], ranks, "_cuts").withColumn("b1", (F.col("_cuts") - before + 1).cast("int"))
    cells = binned.groupBy("gid", "b1").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"),
                                            F.sum("x").alias("sx"))
    ks = spark.createDataFrame([(i, k) for i in range(len(predictors))], "gid int, K int")
    scores = score_cells(cells, counts, ks, **options)
    names = _names([[Axis(p)] for p in predictors], ["predictor"], spark)
    return names.join(scores, "gid", "inner").drop("gid")


def response_profile(df: DataFrame, response: str, continuous: Sequence[str],
                     categorical: Sequence[str], k: int = 10) -> DataFrame:
    """Per bin (all k, empty ones included) or category present: the data behind the plot.

    Columns: predictor, bin, category, lower, upper, centre, n, share,
    bin_mean, overall_mean, residual.
    """
    spark = df.sparkSession
    groups = [[Axis(c, "bin", k)] for c in continuous] + [[Axis(c, "cat")] for c in categorical]
    table = response_cells(df, response, groups)
    skeleton = []
    for g, _ in enumerate(continuous):
        e = table.edges.get((g, 0))
        if e is None:
            continue
        v = e.values
        for b in range(1, e.k + 1):
            skeleton.append((g, b, v[b - 1], v[b]))
    bins = spark.createDataFrame(skeleton, "gid int, b1 int, lower double, upper double")
    cont_cells = table.cells.where(F.col("gid") < len(continuous)).select("gid", "b1", "n", "s")
    cont = bins.join(cont_cells, ["gid", "b1"], "left").select(
        "gid", F.col("b1").alias("bin"), F.lit(None).cast("string").alias("category"),
        "lower", "upper", ((F.col("lower") + F.col("upper")) / 2).alias("centre"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "s")
    cat = table.cells.where(F.col("gid") >= len(continuous)).select(
        "gid", F.lit(None).cast("int").alias("bin"), F.col("c1").alias("category"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("double").alias("centre"), F.col("n").cast("long"), "s")
    names = _names(groups, ["predictor"], spark)
    m = F.col("tot_s") / F.col("tot_n")
    bin_mean = F.try_divide(F.col("s"), F.col("n").cast("double"))
    return (cont.unionByName(cat).join(table.totals, "gid").join(names, "gid")
            .select("predictor", "bin", "category", "lower", "upper", "centre", "n",
                    (F.col("n") / F.col("tot_n")).alias("share"), bin_mean.alias("bin_mean"),
                    m.alias("overall_mean"), (bin_mean - m).alias("residual")))


def response_grid(df: DataFrame, response: str, x: str, y: str, k: int = 10) -> DataFrame:
    """Per non-empty cell of the k x k grid of two predictors: n, mean, residual, weighted square."""
    table = response_cells(df, response, [[Axis(x, "bin", k), Axis(y, "bin", k)]])
    m = F.col("tot_s") / F.col("tot_n")
    mean = F.col("s") / F.col("n")
    return table.cells.join(table.totals, "gid").select(
        F.col("b1").alias(f"{x}_bin"), F.col("b2").alias(f"{y}_bin"), F.col("n"),
        mean.alias("cell_mean"), (mean - m).alias("residual"),
        ((F.col("n") / F.col("tot_n")) * F.pow(mean - m, 2)).alias("weighted_sq"))
