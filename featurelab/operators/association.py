"""Association between predictors: Pearson r, correlation ratio, chi-square, V and T.

Every statistic of every pair comes from one aggregate (moments) or one cell
table (counts); the per-pair arithmetic then runs on the small result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.exprs import as_level, col_of
from featurelab.operators.cross_products import pair_moments

#: From this many pairs on, one blocked pass is cheaper than six expressions for each pair.
WIDE_PAIRS = 100


def unordered_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Every unordered pair once, the earlier column first."""
    return list(combinations(columns, 2))


def _pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per pair (x, y): regr_count, sxx, syy, sxy, avgx, avgy over rows with both non-NULL."""
    if not pairs:
        return df.sparkSession.createDataFrame([], "x string, y string, n long, sxx double, syy double, sxy double, ax double, ay double")
    if len(pairs) >= WIDE_PAIRS and all(x != y for x, y in pairs):
        found = pair_moments(df, list(dict.fromkeys(c for pair in pairs for c in pair)))
        turned = found.select(F.col("y").alias("x"), F.col("x").alias("y"), "n", F.col("syy").alias("sxx"),
                              F.col("sxx").alias("syy"), "sxy", F.col("ay").alias("ax"), F.col("ax").alias("ay"))
        return found.unionByName(turned).join(df.sparkSession.createDataFrame(list(pairs), "x string, y string"), ["x", "y"])
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xc, yc = col_of(x).cast("double"), col_of(y).cast("double")
        aggs += [F.regr_count(yc, xc).alias(f"n__{i}"), F.regr_sxx(yc, xc).alias(f"sxx__{i}"),
                 F.regr_syy(yc, xc).alias(f"syy__{i}"), F.regr_sxy(yc, xc).alias(f"sxy__{i}"),
                 F.regr_avgx(yc, xc).alias(f"ax__{i}"), F.regr_avgy(yc, xc).alias(f"ay__{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        *[F.col(f"{f}__{i}").alias(f) for f in ("n", "sxx", "syy", "sxy", "ax", "ay")])
               for i, (x, y) in enumerate(pairs)]
    return row.select(F.inline(F.array(*structs)))


def pearson_pairs(df: DataFrame, columns: Sequence[str],
                  pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Pearson r of each pair: Sxy / sqrt(Sxx Syy) over rows with both values.

    NULL (never an error or NaN) for a constant column or fewer than two rows;
    clamped to [-1, 1] against rounding.
    """
    pairs = list(pairs or unordered_pairs(columns))
    mom = _pair_moments(df, pairs)
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    return mom.select(F.col("x").alias("predictor_1"), F.col("y").alias("predictor_2"),
                      F.col("n").cast("long").alias("n"), r.alias("r"))


def correlation_ratio(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """η of each (categorical, continuous) pair over rows with both non-NULL.

    η = sqrt(Σ n_g (ȳ_g − ȳ)² / Σ (y − ȳ)²); NULL when the denominator is 0, 0
    when the between-group spread is 0.  Categories are the values as strings.
    """
    entries = F.array(*[F.when(col_of(c).isNotNull() & col_of(y).isNotNull(),
                               F.struct(F.lit(i).alias("pid"), col_of(c).cast("string").alias("g"),
                                        col_of(y).cast("double").alias("y")))
                        for i, (c, y) in enumerate(pairs)])
    long = df.select(F.explode(entries).alias("_e")).where(F.col("_e").isNotNull()).select("_e.*")
    groups = long.groupBy("pid", "g").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
    overall = long.groupBy("pid").agg(F.count(F.lit(1)).alias("tot_n"), F.avg("y").alias("m"),
                                      F.var_pop("y").alias("v"))
    between = groups.join(overall, "pid").groupBy("pid").agg(
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("m"), 2)).alias("num"),
        F.first(F.col("tot_n") * F.col("v")).alias("den"))
    eta = (F.when(F.col("den") == 0, F.lit(None).cast("double"))
           .when(F.col("num") == 0, F.lit(0.0))
           .otherwise(F.least(F.lit(1.0), F.sqrt(F.col("num") / F.col("den")))))
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c, y) for i, (c, y) in enumerate(pairs)],
                                  "pid int, categorical string, continuous string")
    return names.join(between.select("pid", eta.alias("eta")), "pid").drop("pid")


def contingency_cells(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Observed counts per (pair, level a, level b); NULL is the level '0'."""
    entries = F.array(*[F.struct(F.lit(i).alias("pid"), as_level(a).alias("va"),
                                 as_level(b).alias("vb"))
                        for i, (a, b) in enumerate(pairs)])
    return (df.select(F.explode(entries).alias("_e"))
            .groupBy("_e.pid", "_e.va", "_e.vb").agg(F.count(F.lit(1)).alias("O")))


def chi_square(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """χ², φ² and (2 × 2 tables) Yates' χ² of each pair of categorical columns.

    χ² = n (Σ O² / (R C) − 1) over occurring cells, which accounts for empty
    cells without materialising them.  A one-level side gives χ² = 0, and rounding
    never makes χ² negative.  All cells of a 2 × 2 table are equally far from
    their expected counts, so Yates' χ² needs no empty cell either.
    """
    return _chi_square(df, pairs).drop("cells")


def _chi_square(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """:func:`chi_square` with the number of occurring ``cells``."""
    cells = contingency_cells(df, pairs)
    rows = cells.groupBy("pid", "va").agg(F.sum("O").alias("row_total"))
    cols = cells.groupBy("pid", "vb").agg(F.sum("O").alias("col_total"))
    per = cells.groupBy("pid").agg(F.sum("O").alias("n"), F.count_distinct("va").alias("r"),
                                   F.count_distinct("vb").alias("c"), F.count(F.lit(1)).alias("cells"))
    full = cells.join(rows, ["pid", "va"]).join(cols, ["pid", "vb"]).join(per, "pid")
    e = F.col("row_total") * F.col("col_total") / F.col("n")
    agg = full.groupBy("pid").agg(
        F.first("n").alias("n"), F.first("r").alias("r"), F.first("c").alias("c"),
        F.first("cells").alias("cells"),
        F.sum(F.pow(F.col("O"), 2) / (F.col("row_total") * F.col("col_total"))).alias("q"),
        F.max(F.greatest(F.lit(0.0), F.abs(F.col("O") - e) - 0.5)).alias("away"),
        F.sum(F.col("O") / F.pow("row_total", 2)).alias("rows"), F.sum(F.col("O") / F.pow("col_total", 2)).alias("cols"))
    chi2 = F.when((F.col("r") <= 1) | (F.col("c") <= 1), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.col("n") * (F.col("q") - 1)))
    yates = F.when((F.col("r") == 2) & (F.col("c") == 2), F.pow("away", 2) * F.col("n") * F.col("rows") * F.col("cols"))
    spark = df.sparkSession
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "pid int, a string, b string")
    out = agg.select("pid", F.col("n").cast("long"), F.col("r").cast("int"), F.col("c").cast("int"),
                     chi2.alias("chi2"), yates.alias("chi2_yates"), "cells")
    return names.join(out, "pid").select("a", "b", "n", "r", "c", "chi2",
                                         (F.col("chi2") / F.col("n")).alias("phi2"), "chi2_yates", "cells")


def _positive_sqrt(num, den):
    return F.when(den > 0, F.sqrt(num / den))


def corrected_terms(chi: DataFrame) -> DataFrame:
    """Bergsma's bias-corrected φ², r and c, and the plain φ² (Yates on a full 2 × 2 table)."""
    n1 = (F.col("n") - 1).cast("double")
    return chi.select(
        "*",
        F.when(n1 > 0, F.greatest(F.lit(0.0), F.col("phi2")
                                  - (F.col("r") - 1) * (F.col("c") - 1) / n1)).alias("_phi2c"),
        F.when(n1 > 0, F.col("r") - F.pow(F.col("r") - 1, 2) / n1).alias("_rc"),
        F.when(n1 > 0, F.col("c") - F.pow(F.col("c") - 1, 2) / n1).alias("_cc"),
        (F.when(F.col("cells") == 4, F.coalesce("chi2_yates", "chi2")).otherwise(F.col("chi2")) / F.col("n")).alias("_phi2p"))


def cramers_v(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Cramér's V of each pair, bias-corrected and plain; NULL when its divisor is not positive."""
    t = corrected_terms(_chi_square(df, pairs))
    return t.select(
        "a", "b",
        _positive_sqrt(F.col("_phi2c"), F.least(F.col("_rc") - 1, F.col("_cc") - 1)).alias("v_corrected"),
        _positive_sqrt(F.col("_phi2p"), F.least(F.col("r") - 1, F.col("c") - 1).cast("double"))
        .alias("v_plain"))


def tschuprows_t(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Tschuprow's T of each pair, bias-corrected and plain."""
    t = corrected_terms(_chi_square(df, pairs))
    prod_c = (F.col("_rc") - 1) * (F.col("_cc") - 1)
    prod_p = ((F.col("r") - 1) * (F.col("c") - 1)).cast("double")
    return t.select(
        "a", "b",
        F.when(prod_c > 0, _positive_sqrt(F.col("_phi2c"), F.sqrt(prod_c))).alias("t_corrected"),
        F.when(prod_p > 0, _positive_sqrt(F.col("_phi2p"), F.sqrt(prod_p))).alias("t_plain"))


def association_matrix(df: DataFrame, continuous: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Long-form r, η and corrected V matrices: (kind, row_name, column_name, value).

    r covers every ordered continuous pair with the diagonal (1, or NULL for a
    constant column); η every (categorical, continuous); V every ordered pair
    of distinct categorical columns, mirrored, without the diagonal.
    """
    spark = df.sparkSession
    parts = []
    if continuous:
        pr = pearson_pairs(df, continuous)
        parts.append(pr.select(F.lit("r").alias("kind"), F.col("predictor_1").alias("row_name"),
                               F.col("predictor_2").alias("column_name"), F.col("r").alias("value")))
        parts.append(pr.select(F.lit("r").alias("kind"), F.col("predictor_2").alias("row_name"),
                               F.col("predictor_1").alias("column_name"), F.col("r").alias("value")))
        var_aggs = [F.var_pop(col_of(c).cast("double")).alias(f"v{i}") for i, c in enumerate(continuous)]
        diag = df.agg(*var_aggs).select(F.inline(F.array(*[
            F.struct(F.lit("r").alias("kind"), F.lit(c).alias("row_name"), F.lit(c).alias("column_name"),
                     F.when(F.col(f"v{i}") > 0, F.lit(1.0)).alias("value"))
            for i, c in enumerate(continuous)])))
        parts.append(diag)
    if continuous and categorical:
        eta = correlation_ratio(df, [(c, y) for c in categorical for y in continuous])
        parts.append(eta.select(F.lit("eta").alias("kind"), F.col("categorical").alias("row_name"),
                                F.col("continuous").alias("column_name"), F.col("eta").alias("value")))
    if len(categorical) > 1:
        v = cramers_v(df, unordered_pairs(categorical))
        parts.append(v.select(F.lit("v").alias("kind"), F.col("a").alias("row_name"),
                              F.col("b").alias("column_name"), F.col("v_corrected").alias("value")))
        parts.append(v.select(F.lit("v").alias("kind"), F.col("b").alias("row_name"),
                              F.col("a").alias("column_name"), F.col("v_corrected").alias("value")))
    if not parts:
        return spark.createDataFrame([], "kind string, row_name string, column_name string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
