"""Wide-table statistics, pair search, selection, known averages and strengths against NumPy and SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurelab.operators import association, strength
from featurelab.plans import form

from helpers import compare_with_sql


@pytest.fixture(scope="module")
def wide(spark):
    """Made-up numbers with gaps, a constant column and one without values."""
    rng = np.random.default_rng(5)
    x = rng.normal(1e4, 3, (400, 9))
    x[:, 1] = x[:, 0] + rng.normal(0, 0.1, 400)
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 3], x[:, 4] = 7.1, np.nan
    frame = pd.DataFrame(x, columns=list("abcdefghi"))
    frame["y"] = (rng.random(400) < 0.4).astype(float)
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in frame.to_numpy()]
    return frame, spark.createDataFrame(rows, ", ".join(f"{c} double" for c in frame)).repartition(5)


def test_correlations_of_many_pairs_take_one_pass(wide, monkeypatch):
    frame, df = wide
    pairs = [("a", "b"), ("y", "c"), ("i", "a"), ("d", "e"), ("a", "d")]
    want = {tuple(r) for r in association.pearson_pairs(df, [], pairs).select("predictor_1", "predictor_2", "n", F.round("r", 8)).collect()}
    monkeypatch.setattr(association, "WIDE_PAIRS", 1)
    got = association.pearson_pairs(df, [], pairs).select("predictor_1", "predictor_2", "n", F.round("r", 8))
    assert {tuple(r) for r in got.collect()} == want and len(want) == 5


def brute_force_scores(frame, predictors, k=10):
    out = {}
    for i, a in enumerate(sorted(predictors)):
        for b in sorted(predictors)[i + 1:]:
            cells = []
            for c in (a, b):
                lo, hi = frame[c].min(), frame[c].max()
                lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
                cuts = [lo + j * ((hi - lo) / k) for j in range(1, k)]
                cells.append(frame[c].map(lambda v: sum(v >= t for t in cuts) if v == v else None))
            kept = frame[[a, b]].notna().all(axis=1)
            y, m = frame["y"][kept], frame["y"][kept].mean()
            per = y.groupby([cells[0][kept], cells[1][kept]]).agg(["size", "mean"])
            if len(y):
                out[a, b] = (len(y), ((per["mean"] - m) ** 2).sum() / k ** 2, (per["size"] / len(y) * (per["mean"] - m) ** 2).sum())
    return out


def explained(x, y):
    design = np.c_[np.ones(len(x)), x]
    off = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    return 1 - (off ** 2).sum() / ((y - y.mean()) ** 2).sum()


def greedy(frame, predictors, response):
    frame = frame[predictors + [response]].dropna()
    x, y, n = (frame[predictors] - frame[predictors].mean()).to_numpy(float), frame[response].to_numpy(float), len(frame)
    chosen, out, score = [], [], 0.0
    while True:
        free = [j for j in range(len(predictors)) if np.ptp(x[:, j]) > 0 and explained(x[:, chosen], x[:, j]) < 1 - 1e-6]
        r2 = {j: explained(x[:, chosen + [j]], y) for j in free}
        if not r2:
            return out
        best = min((j for j in free if r2[j] >= max(r2.values()) - 1e-12), key=lambda j: predictors[j])
        new = n * np.log(1 - r2[best]) + (len(chosen) + 1) * np.log(n)
        if new >= score:
            return out
        out.append((predictors[best], r2[best], explained(x[:, chosen], x[:, best])))
        chosen, score = chosen + [best], new


def test_form_jobs(spark, sf001, tmp_path):
    best = form.form_pair_search(spark, sf001, f"{tmp_path}").toPandas()
    games = spark.read.parquet(f"{tmp_path}/games").toPandas()
    from featurelab.plans.baseball import pregame_matchup_features
    known = pregame_matchup_features(spark, sf001).toPandas().set_index("game_id").sort_index().astype({"home_team": float}, errors="ignore")
    shared = [c for c in known if c.endswith("_100")] + ["HomeTeamWins"]
    pd.testing.assert_frame_equal(games.set_index("game_id").sort_index()[shared].astype(float), known[shared].astype(float))
    assert len(best) == 100 and len(games.columns) == 202 and best["msd"].round(12).is_monotonic_decreasing
    some = ["home_BA_20", "away_K_400", *best.iloc[0][["predictor_1", "predictor_2"]]]
    scores = brute_force_scores(games.rename(columns={"HomeTeamWins": "y"}), list(dict.fromkeys(some)))
    np.testing.assert_allclose(best.iloc[0][["n", "msd", "wmsd"]].astype(float), scores[tuple(best.iloc[0][["predictor_1", "predictor_2"]])])
    assert max(s[1] for s in scores.values()) <= best["msd"].max() + 1e-12
    chosen = form.form_feature_selection(spark, sf001).toPandas()
    predictors = sorted(c for c in games if c not in ("game_id", "HomeTeamWins"))
    want = greedy(games, predictors, "HomeTeamWins")
    assert chosen["predictor"].tolist() == [r[0] for r in want]
    np.testing.assert_allclose(chosen[["r2", "redundancy"]], np.array([r[1:] for r in want]).reshape(-1, 2), atol=1e-7)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_known_average_equals_lookup_of_each_game(spark, which, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.001" else odd_dir
    compare_with_sql(form.pregame_known_batting_average(spark, data_dir), data_dir, form.PREGAME_KNOWN_BATTING_AVERAGE_SQL)


def logistic(x, y, penalty):
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return w


def test_known_average_moves_rows_few_times(spark, sf001):
    found = form.pregame_known_batting_average(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 8


def test_strengths_and_ablation(spark, sf001, tmp_path):
    result = form.win_forecast_ablation(spark, sf001, f"{tmp_path}").toPandas().set_index("groups")
    games = spark.read.parquet(f"{tmp_path}/strength/games").toPandas()
    got = spark.read.parquet(f"{tmp_path}/strength/forecast").toPandas().set_index("game_id")["home_win_probability"]
    teams = sorted({*games["home"], *games["away"]})
    x = np.c_[np.ones(len(games)), *[(games["home"] == t).astype(float) - (games["away"] == t) for t in teams]]
    for month, rows in games.groupby("period"):
        before = (games["period"] < month).to_numpy()
        w = logistic(x[before], games["won"].to_numpy(float)[before], np.ones(x.shape[1])) if before.any() else np.zeros(x.shape[1])
        np.testing.assert_allclose(got[rows["game_id"]], 1 / (1 + np.exp(-x[rows.index] @ w)), atol=1e-6)

    split = spark.read.parquet(f"{tmp_path}/split").toPandas()
    train, test = split[split["split"] == "train"], split[split["split"] == "test"]
    assert len(result) == 8 and (result["n_train"] == len(train)).all() and (result["n_test"] == len(test)).all()
    for groups, columns in {"none": [], "lineup+strength": ["home_form", "away_form", "strength"]}.items():
        scale = train[columns].std(ddof=0).replace(0, 1)
        design = lambda part: np.c_[np.ones(len(part)), ((part[columns] - train[columns].mean()) / scale).to_numpy(float)]
        w = logistic(design(train), train["HomeTeamWins"].to_numpy(float), np.array([0.0] + [1.0] * len(columns)))
        sign = 2 * test["HomeTeamWins"].to_numpy(float) - 1
        np.testing.assert_allclose(result.loc[groups, "log_loss"], np.log1p(np.exp(-sign * (design(test) @ w))).mean(), rtol=1e-6)


def test_each_task_of_the_strengths_has_few_periods(spark, monkeypatch):
    """Made-up games: 30 teams in six months."""
    fit, blocks = strength.LogisticRegression.fit, set()

    def watched(self, rows):
        parts = rows.select(F.spark_partition_id(), "features").collect()
        blocks.update((part, int(features.indices[0]) // 31) for part, features in parts)
        return fit(self, rows)

    monkeypatch.setattr(strength.LogisticRegression, "fit", watched)
    games = spark.createDataFrame([(m, h, a, (h * a + m) % 2) for m in range(6) for h in range(30) for a in range(30) if h != a],
                                  "period int, home long, away long, won int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert strength.period_strengths(games).count() > 5 * 30
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 5 <= len(blocks) <= 5 + 8
