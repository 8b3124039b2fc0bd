"""Models against brute-force NumPy versions, and the stated laws of each job."""

from __future__ import annotations

import math

import numpy as np
import pytest

from featurelab.operators import models
from featurelab.plans import screening
from featurelab.sources.tables import read_table


def _flower_split(spark, data_dir):
    pdf = read_table(spark, data_dir, "flower").toPandas().sort_values("flower_id")
    n_test = math.ceil(0.2 * len(pdf))
    return pdf.iloc[: len(pdf) - n_test], pdf.iloc[len(pdf) - n_test:]


def test_qda_singular_covariance_names_the_class(spark):
    df = spark.createDataFrame([(float(i), 1.0, "flat") for i in range(5)] +
                               [(float(i), float(i * i % 7), "ok") for i in range(8)], "a double, b double, k string")
    with pytest.raises(ValueError, match="flat"):
        models.QDAClassifier(["a", "b"], "k").fit(df)


def test_approximations_within_stated_error(spark, sf01):
    bc = read_table(spark, sf01, "batter_counts").toPandas()
    est = {r["column_name"]: r["estimate"] for r in screening.approx_distinct_counts(spark, sf01).collect()}
    for c in ["batter", "game_id", "team_id", "loaded_at"]:
        exact = bc[c].dropna().nunique()
        assert abs(est[c] - exact) <= 0.05 * exact + 2
    q = {r["column_name"]: r for r in screening.approx_quartiles(spark, sf01).collect()}
    for c in ["at_bat", "hit", "walk", "strikeout"]:
        v = bc[c].dropna().values
        n = len(v)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            got = q[c][name]
            assert (v < got).sum() <= p * n + 0.01 * n and (v <= got).sum() >= p * n - 0.01 * n


def test_forest_keeps_the_places_of_rows(spark, monkeypatch):
    """Made-up rows with one feature."""
    made, forest = [], models.RandomForestClassifier
    monkeypatch.setattr(models, "RandomForestClassifier", lambda **given: made.append(forest(**given)) or made[-1])
    models.fit_random_forest(spark.createDataFrame([(float(i), str(i % 2)) for i in range(20)], "x double, y string"), ["x"], "y", 2, 2)
    assert made[0].getCacheNodeIds()
