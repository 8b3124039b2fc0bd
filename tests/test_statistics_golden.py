"""Golden values on a twelve-row table; expected values follow the formulas, to 1e-6."""

from __future__ import annotations

import math

import numpy as np
import pytest

from featurelab.operators import association as asc
from featurelab.operators import profile
from featurelab.operators.response import Axis, decile_mean_diff, mean_diff

# a made-up twelve-row table whose statistics were worked out by hand and with NumPy
X = [0, 1, 2, 3, 5, 7, 9, 11, 13, 15, 19, 20]
Z = [4, 1, 7, 3, 9, 6, 12, 8, 15, 11, 21, 17]
A = ["p", "p", "p", "p", "q", "p", "q", "q", "r", "q", "r", "r"]
B = ["u", "u", "u", "v", "u", "u", "v", "u", "v", "v", "v", "v"]
Y = [0, 0, 0, 1, 0, 0, 1, 0, 1, 1, 0, 1]


@pytest.fixture(scope="module")
def small(spark):
    rows = [(i + 1, float(X[i]), float(Z[i]), A[i], B[i], Y[i]) for i in range(12)]
    return spark.createDataFrame(rows, "id long, x double, z double, a string, b string, y int")


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_continuous_mean_diff(small):
    r = one(mean_diff(small, "y", [[Axis("x", "bin", 10)]]))
    assert (r["filled"], r["K"]) == (9, 10)
    assert close(r["msd"], 0.172917) and close(r["wmsd"], 0.159722)
    r = one(mean_diff(small, "y", [[Axis("x", "bin", 10)]], empty_bins="propagate"))
    assert r["wmsd"] is None


def test_categorical_mean_diff(small):
    r = one(mean_diff(small, "y", [[Axis("a", "cat")]]))
    assert (r["filled"], r["K"]) == (3, 3)
    assert close(r["msd"], 0.038796) and close(r["wmsd"], 0.0375)


def test_decile_mean_diff(small):
    r = one(decile_mean_diff(small, "y", ["x"], "id"))
    assert close(r["msd"], 0.223611) and close(r["wmsd"], 0.201389)
    r = one(decile_mean_diff(small, "y", ["x"], "id", bin_mean="predictor", average_weighted=True))
    assert close(r["msd"], 99.440278) and close(r["wmsd"], 11.321528)


def test_target_rate_historical_options(spark, small):
    from pyspark.sql import functions as F

    t = small.withColumn("t", (F.col("y") == 0).cast("int"))
    r = one(mean_diff(t, "t", [[Axis("a", "cat")]], weight="target_rate",
                      average_weighted=True, skip_zero=True))
    assert close(r["msd"], 0.038796) and close(r["wmsd"], 0.020620)


def test_pair_mean_diffs(small):
    r = one(mean_diff(small, "y", [[Axis("x"), Axis("z")]], label_cols=["p1", "p2"]))
    assert (r["filled"], r["K"]) == (12, 100)
    assert close(r["msd"], 0.029167) and close(r["wmsd"], 0.243056)
    r = one(mean_diff(small, "y", [[Axis("x", "bin", "sturges"), Axis("a", "cat")]],
                      label_cols=["p1", "p2"]))
    assert (r["filled"], r["K"]) == (7, 15)
    assert close(r["msd"], 0.071296) and close(r["wmsd"], 0.097222)
    r = one(mean_diff(small, "y", [[Axis("x", "bin", "sturges"), Axis("a", "cat")]],
                      label_cols=["p1", "p2"], include_max=False))
    assert close(r["msd"], 0.082407) and close(r["wmsd"], 0.110532)
    r = one(mean_diff(small, "y", [[Axis("a", "cat"), Axis("b", "cat")]], label_cols=["p1", "p2"]))
    assert (r["filled"], r["K"]) == (5, 6)
    assert close(r["msd"], 0.181713) and close(r["wmsd"], 0.1875)


def test_summary_and_quartiles(small):
    s = one(profile.summarize(small, ["x"]))
    assert close(s["mean"], 8.75)
    q = one(profile.exact_quantiles(small, ["x"]))
    assert close(q["q25"], 2.75) and close(q["q50"], 8.0) and close(q["q75"], 13.5)


def test_association(small):
    assert close(one(asc.pearson_pairs(small, ["x", "z"]))["r"], 0.898255)
    assert close(one(asc.correlation_ratio(small, [("a", "x")]))["eta"], 0.889510)
    c = one(asc.chi_square(small, [("a", "b")]))
    assert close(c["chi2"], 4.8) and c["chi2_yates"] is None
    v = one(asc.cramers_v(small, [("a", "b")]))
    assert close(v["v_corrected"], 0.489898) and close(v["v_plain"], 0.632456)
    t = one(asc.tschuprows_t(small, [("a", "b")]))
    assert close(t["t_corrected"], 0.422949) and close(t["t_plain"], 0.531830)
    # b x y is 2 x 2 with an empty cell: it counts in Yates' value, and Cramer's V takes the plain one
    c = one(asc.chi_square(small.withColumn("yy", small["y"].cast("string")), [("b", "yy")]))
    table = small.toPandas().groupby(["b", "y"]).size().unstack(fill_value=0).to_numpy()
    expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0) / table.sum()
    yates = (np.maximum(abs(table - expected) - 0.5, 0) ** 2 / expected).sum()
    assert close(c["chi2"], 8.571429) and close(c["chi2_yates"], yates)
    v = one(asc.cramers_v(small.withColumn("yy", small["y"].cast("string")), [("b", "yy")]))
    assert close(v["v_corrected"], 0.828079) and close(v["v_plain"], math.sqrt(8.571429 / 12))


def test_yates_on_full_table(spark):
    # every cell filled: O = [[3, 1], [1, 3]], n = 8, E = 2 everywhere, |O - E| - 0.5 = 0.5
    rows = [("u", "0")] * 3 + [("u", "1")] + [("v", "0")] + [("v", "1")] * 3
    df = spark.createDataFrame(rows, "a string, b string")
    c = one(asc.chi_square(df, [("a", "b")]))
    assert close(c["chi2"], 2.0) and close(c["chi2_yates"], 0.5)


def test_matrices_of_a_single_continuous_predictor(small):
    found = {(r["kind"], r["row_name"], r["column_name"]): r["value"] for r in asc.association_matrix(small, ["x"], ["a", "b"]).collect()}
    assert found[("r", "x", "x")] == 1 and ("eta", "a", "x") in found and len(found) == 5
    assert asc.pearson_pairs(small, ["x"]).collect() == []
