"""Profiles, rankings, trends and comparisons against plain pandas and NumPy versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from featurelab.plans import  reports, screening
from featurelab.sources.tables import read_table


@pytest.fixture(scope="module")
def passengers(spark, sf01):
    return read_table(spark, sf01, "passenger").toPandas()


@pytest.fixture(scope="module")
def cars(spark, sf01):
    return read_table(spark, sf01, "car").toPandas()


def cut(values, k):
    """Equal-width bins 1..k; the last one also holds the greatest value."""
    low, high = values.min(), values.max()
    edges = np.array([low + i * (high - low) / k for i in range(k + 1)])
    return np.minimum(np.searchsorted(edges, values, side="right"), k)


def scores(y, cells, k):
    """Mean squared difference of the cells' means from the overall mean, plain and weighted by rows."""
    means = y.groupby(cells).agg(["mean", "size"])
    off = (means["mean"] - y.mean()) ** 2
    return off.sum() / k, (off * means["size"]).sum() / len(y)


def test_response_profile(spark, sf01, passengers):
    got = screening.response_profile(spark, sf01).toPandas()
    for name in ("age", "fare", "sex", "who"):
        rows = passengers.dropna(subset=[name])
        binned = name in ("age", "fare")
        cells = pd.Series(cut(rows[name].to_numpy(), 10), rows.index) if binned else rows[name]
        part = got[got["predictor"] == name].set_index("bin" if binned else "category")
        expected = rows["survived"].groupby(cells).agg(["mean", "size"])
        assert len(part) == (10 if binned else len(expected)) and part["n"].sum() == len(rows)
        for cell, r in expected.iterrows():
            p = part.loc[cell]
            assert p["n"] == r["size"] and p["share"] == pytest.approx(r["size"] / len(rows))
            assert p["bin_mean"] == pytest.approx(r["mean"])
            assert p["residual"] == pytest.approx(r["mean"] - rows["survived"].mean())


def test_response_role(spark, sf01, passengers, cars):
    got = {(r["table_name"], r["column_name"]): r for r in screening.response_role(spark, sf01).collect()}
    assert len(got) == 6
    for (table, name), r in got.items():
        values = {"passenger": passengers, "car": cars}[table][name].dropna()
        ratio = values.nunique() / len(values)
        assert r["n_distinct"] == values.nunique() and r["ratio"] == pytest.approx(ratio)
        assert r["role_two_valued"] == ("boolean" if values.nunique() == 2 else "continuous")
        assert r["role_ratio"] == ("boolean" if ratio < 0.05 else "continuous")


def test_association_matrix(spark, sf01, passengers):
    got = {(r["kind"], r["row_name"], r["column_name"]): r["value"] for r in screening.association_matrix(spark, sf01).collect()}
    numbers, classes = ["age", "fare", "sibsp", "parch"], ["sex", "embarked", "who", "class"]
    expected = {}
    for a, b in itertools.product(numbers, numbers):
        expected["r", a, b] = passengers[a].corr(passengers[b])
    for a, b in itertools.product(classes, numbers):
        rows = passengers[[a, b]].dropna()
        means = rows.groupby(a)[b].transform("mean")
        expected["eta", a, b] = math.sqrt(((means - rows[b].mean()) ** 2).sum() / ((rows[b] - rows[b].mean()) ** 2).sum())
    for a, b in itertools.permutations(classes, 2):
        n = pd.crosstab(passengers[a].fillna("0"), passengers[b].fillna("0")).to_numpy(float)
        total, (r, c) = n.sum(), n.shape
        even = n.sum(axis=1, keepdims=True) * n.sum(axis=0) / total
        phi = max(0, ((n - even) ** 2 / even).sum() / total - (r - 1) * (c - 1) / (total - 1))
        r, c = r - (r - 1) ** 2 / (total - 1), c - (c - 1) ** 2 / (total - 1)
        expected["v", a, b] = math.sqrt(phi / min(r - 1, c - 1))
    assert got.keys() == expected.keys()
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-7)


def plain_lowess(x, y, frac, passes, points):
    """The same trend with exact radii and medians."""
    grid, trust = np.linspace(x.min(), x.max(), points), np.ones(len(x))
    radii = [np.sort(np.abs(x - g))[math.ceil(frac * len(x)) - 1] for g in grid]
    for left in range(passes, -1, -1):
        trend = []
        for g, h in zip(grid, radii):
            w = np.clip(1 - (np.abs(x - g) / h) ** 3, 0, None) ** 3 * trust
            slope, start = np.polyfit(x - g, y, 1, w=np.sqrt(w))
            trend.append(start)
        if left:
            residual = np.abs(y - np.interp(x, grid, trend))
            trust = np.clip(1 - (residual / (6 * np.median(residual))) ** 2, 0, None) ** 2
    return np.array(trend)


def test_predictor_ranking(spark, sf01, cars):
    got = reports.predictor_ranking(spark, sf01).toPandas().set_index("predictor")
    numbers = ["cylinders", "displacement", "horsepower", "weight", "acceleration"]
    rows = cars.dropna(subset=numbers + ["origin", "name", "mpg"])
    assert set(got.index) == {*numbers, "origin", "name"}
    for name in got.index:
        k = 10 if name in numbers else rows[name].nunique()
        cells = cut(rows[name].to_numpy(float), 10) if name in numbers else rows[name]
        assert (got.loc[name, "msd"], got.loc[name, "wmsd"]) == pytest.approx(scores(rows["mpg"], cells, k))
        if name in numbers:
            r = rows[name].corr(rows["mpg"])
            assert got.loc[name, "t"] == pytest.approx(r * math.sqrt((len(rows) - 2) / (1 - r * r)))
    assert list(got.sort_values("rank").index) == list(got.sort_values("wmsd", ascending=False).index)
    assert got["importance"].sum() == pytest.approx(1)


def test_predictor_pair_ranking(spark, sf01, passengers):
    numbers, names = ["age", "fare"], ["age", "fare", "sex", "pclass", "embarked", "who"]
    got = reports.predictor_pair_ranking(spark, sf01).toPandas().set_index(["predictor_1", "predictor_2"])
    rows = passengers.dropna(subset=names + ["survived"])
    assert set(got.index) == set(itertools.combinations(names, 2))
    for a, b in got.index:
        bins = 10 if b in numbers else math.ceil(math.log2(len(rows)) + 1)
        size = [bins if c in numbers else rows[c].nunique() for c in (a, b)]
        cells = [pd.Series(cut(rows[c].to_numpy(), bins), rows.index) if c in numbers else rows[c] for c in (a, b)]
        assert tuple(got.loc[(a, b), ["msd", "wmsd"]]) == pytest.approx(scores(rows["survived"], cells, size[0] * size[1]))
    for _, kind in got.groupby("kind"):
        assert kind.sort_values("rank")["msd"].is_monotonic_decreasing


def test_passenger_predictor_report(spark, sf01, passengers):
    got = reports.passenger_predictor_report(spark, sf01).toPandas().set_index("predictor")
    rows = passengers.dropna(subset=["pclass", "sex", "age", "sibsp", "parch", "fare", "survived"])
    for name in got.index:
        if name in ("age", "fare"):
            rank = rows.sort_values([name, "passenger_id"]).reset_index().reset_index().set_index("index")["level_0"]
            cells, k = np.maximum(1, np.ceil(10 * rank / (len(rows) - 1))), 10
            x = np.column_stack([np.ones(len(rows)), rows[name]])
            w = np.zeros(2)
            for _ in range(30):
                p = 1 / (1 + np.exp(-x @ w))
                information = (x.T * (p * (1 - p))) @ x
                w += np.linalg.solve(information, x.T @ (rows["survived"] - p))
            z = w[1] / math.sqrt(np.linalg.inv(information)[1, 1])
            assert got.loc[name, "z"] == pytest.approx(z, rel=1e-5)
            assert got.loc[name, "p"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-4)
        else:
            cells, k = rows[name], rows[name].nunique()
        assert (got.loc[name, "msd"], got.loc[name, "wmsd"]) == pytest.approx(scores(rows["survived"], cells, k))
    assert len(got) == 6 and got["importance"].sum() == pytest.approx(1)
