"""Jobs on what is known before a game: team form over many lookbacks, opponents' strength, late reports."""

from __future__ import annotations

import math
import os
from itertools import combinations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.exprs import ratio
from featurelab.operators import matchup as mu
from featurelab.operators import models, rates
from featurelab.operators.asof import known_trailing_sums
from featurelab.operators.cross_products import pair_grid_scores, select_predictors
from featurelab.operators.prepare import complete_cases
from featurelab.operators.strength import period_strengths
from featurelab.plans.baseball import (DAYS, batter_tasks, distinct_batter_rows, distinct_pitching_rows, lineup_form_features,
                                       pregame_matchup_features)
from featurelab.sources.sinks import fresh_folder, materialize, write_report
from featurelab.sources.tables import read_table

#: Lookbacks in days for which every form measure is taken.
FORM_SPANS = tuple(range(20, 401, 20))
#: Share measures of a team's form: name, numerator and denominator.
FORM_RATIOS = [("BA", "hit", "at_bat"), ("BB", "walk", "plate_appearance"), ("K", "strikeout", "plate_appearance"),
               ("HR", "home_run", "plate_appearance")]


def form_history(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = FORM_SPANS) -> DataFrame:
    """One row per game: both teams' form over each number of days before it, and whether the home side won.

    Measures are named like ``home_BA_120``; ``games`` counts the team's rows. All lookbacks come from one sort of each
    team's days.
    """
    game = read_table(spark, data_dir, "game")
    dated = rates.attach_event_date(distinct_pitching_rows(spark, data_dir), game, dated_only=True)
    sums = sorted({c for _, *pair in FORM_RATIOS for c in pair})
    counted = {num: f"n_{num}" for _, num, _ in FORM_RATIOS}
    daily = dated.groupBy("team_id", "local_date").agg(
        F.count(F.lit(1)).alias("games"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums],
        *[F.count(c).alias(n) for c, n in counted.items()])
    form = rates.span_sums(daily, "team_id", "local_date", ["games", *sums, *counted.values()], spans)
    measures = {}
    for k in spans:
        measures[f"games_{k}"] = F.col(f"games_{k}")
        measures |= {f"{name}_{k}": F.when(F.col(f"{counted[num]}_{k}") > 0, ratio(f"{num}_{k}", f"{den}_{k}"))
                     for name, num, den in FORM_RATIOS}
    form = form.select("team_id", "local_date", *[m.alias(name) for name, m in measures.items()])
    rows = dated.select("game_id", "team_id", "home_team", "away_team", "local_date").join(form, ["team_id", "local_date"])
    sides = mu.pair_sides(rows, "game_id", {"home": "home_team", "away": "away_team"}, "team_id", {m: m for m in measures})
    return sides.drop("home_team", "away_team").join(mu.outcome_labels(read_table(spark, data_dir, "boxscore")), "game_id")


def _form_table(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, list[str]]:
    """The written :func:`form_history` and the names of its predictors."""
    table = spark.read.parquet(materialize(form_history(spark, data_dir), os.path.join(out_dir, "games")))
    return table, [c for c in table.columns if c not in ("game_id", "HomeTeamWins")]


def form_pair_search(spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 100) -> DataFrame:
    """The ``top`` pairs among 200 form measures whose joint cells differ most in their share of home wins."""
    out_dir = out_dir or fresh_folder(spark, "form_pair_search")
    table, predictors = _form_table(spark, data_dir, out_dir)
    scores = pair_grid_scores(table, predictors, "HomeTeamWins", os.path.join(out_dir, "binned"))
    order = [F.round("msd", 12).desc(), F.col("predictor_1"), F.col("predictor_2")]
    best = scores.orderBy(*order).limit(top).toPandas()
    best.insert(0, "rank", range(1, len(best) + 1))
    return spark.createDataFrame([tuple(r) for r in best.itertuples(index=False)],
                                 "rank int, predictor_1 string, predictor_2 string, n long, msd double, wmsd double")


def form_feature_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The few form measures that together explain home wins, in the order of their gain."""
    table, predictors = _form_table(spark, data_dir, out_dir or fresh_folder(spark, "form_feature_selection"))
    return spark.createDataFrame(select_predictors(table, predictors, "HomeTeamWins"),
                                 "step int, predictor string, r2 double, redundancy double")


def pregame_known_batting_average(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Each batter's trailing average as known when the game began, beside the final one with late rows."""
    game = read_table(spark, data_dir, "game").where("local_date is not null").select("game_id", F.col("local_date").alias("start"))
    rows = distinct_batter_rows(spark, data_dir).join(game, "game_id")
    sums = known_trailing_sums(rows, "batter", "game_id", "start", "loaded_at", ["hit", "at_bat"], days,
                               tasks=batter_tasks(spark, data_dir))
    return sums.select("batter", "game_id", F.to_date("start").alias("local_date"), "known_rows",
                       (F.col("final_rows") - F.col("known_rows")).alias("late_rows"),
                       ratio("known_hit", "known_at_bat").alias("known_ba"), ratio("final_hit", "final_at_bat").alias("final_ba"))


# Every game looks up its batters' earlier rows one by one.
PREGAME_KNOWN_BATTING_AVERAGE_SQL = """
WITH b AS (
  SELECT bc.*, g.local_date AS start, CAST(g.local_date AS DATE) AS day
  FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id WHERE g.local_date IS NOT NULL
), k AS (SELECT DISTINCT batter, game_id, start, day FROM b)
SELECT k.batter, k.game_id, k.day AS local_date, COUNT(h.batter) FILTER (h.loaded_at < k.start) AS known_rows,
  COUNT(h.batter) FILTER (h.loaded_at >= k.start) AS late_rows,
  CAST(SUM(h.hit) FILTER (h.loaded_at < k.start) AS DOUBLE) / NULLIF(SUM(h.at_bat) FILTER (h.loaded_at < k.start), 0) AS known_ba,
  CAST(SUM(h.hit) AS DOUBLE) / NULLIF(SUM(h.at_bat), 0) AS final_ba
FROM k LEFT JOIN b h ON h.batter = k.batter AND h.day BETWEEN k.day - 100 AND k.day - 1
GROUP BY k.batter, k.game_id, k.day
"""


def monthly_strength_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Home-win probability of each decided game, from the strengths that all earlier months' games give the teams.

    Writes the strengths, home edges and forecasts, and each month's share of games forecast correctly.
    """
    out_dir = out_dir or fresh_folder(spark, "monthly_strength_forecast")
    latest = mu.latest_report(read_table(spark, data_dir, "boxscore"))
    decided = latest.select("game_id", mu.home_win("winner_home_or_away").cast("int").alias("won")).where("won is not null")
    games = read_table(spark, data_dir, "game").where("local_date is not null").join(decided, "game_id").select(
        "game_id", F.to_date("local_date").alias("local_date"), F.trunc("local_date", "month").alias("period"),
        F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"), "won")
    games = spark.read.parquet(materialize(games, os.path.join(out_dir, "games")))
    known = games.where("home is not null and away is not null")
    strengths = spark.read.parquet(materialize(period_strengths(known), os.path.join(out_dir, "strengths")))
    edges = strengths.where("team is null").select("period", F.col("strength").alias("edge"))
    rated = games.join(edges, "period", "left")
    for side in ("home", "away"):
        of_side = strengths.select("period", F.col("team").alias(side), F.col("strength").alias(f"{side}_strength"))
        rated = rated.join(of_side, ["period", side], "left")
    rated = rated.na.fill(0.0, ["edge", "home_strength", "away_strength"])
    lead = F.col("edge") + F.col("home_strength") - F.col("away_strength")
    forecast = rated.select("game_id", "local_date", (1 / (1 + F.exp(-lead))).alias("home_win_probability"), F.col("won").alias("HomeTeamWins"))
    forecast = spark.read.parquet(materialize(forecast, os.path.join(out_dir, "forecast")))
    right = (F.col("home_win_probability") > 0.5) == (F.col("HomeTeamWins") == 1)
    by_month = forecast.groupBy(F.trunc("local_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(right.cast("int")).alias("accuracy"))
    write_report({"home_edges": edges, "accuracy": by_month}, out_dir)
    return forecast


def _log_loss(train: DataFrame, test: DataFrame, features: list[str], n_train: int) -> float | None:
    """Mean log loss on ``test`` of a logistic fit on ``train``; None if all training outcomes are equal."""
    wins = train.agg(F.avg("HomeTeamWins")).first()[0]
    if wins in (None, 0, 1):
        return None
    if features:
        logistic = LogisticRegression(labelCol="HomeTeamWins", regParam=1 / n_train, standardization=False, maxIter=1000, tol=1e-14)
        scaled = [f"{c}_z" for c in features]
        model = Pipeline(stages=[models.Standardizer(inputCols=features, outputCols=scaled),
                                 VectorAssembler(inputCols=scaled, outputCol="features"), logistic]).fit(train)
        p = vector_to_array("probability")[F.col("HomeTeamWins")]
        return model.transform(test).agg(F.avg(-F.log(p))).first()[0]
    return test.agg(F.avg(F.when(F.col("HomeTeamWins") == 1, -math.log(wins)).otherwise(-math.log(1 - wins)))).first()[0]


def win_forecast_ablation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log loss of home-win forecasts from every combination of pitching form, lineup form and team strength.

    The latest fifth of the games is forecast from models of the earlier ones. The joined features and the comparison are written.
    """
    out_dir = out_dir or fresh_folder(spark, "win_forecast_ablation")
    pitching = pregame_matchup_features(spark, data_dir)
    p = F.col("home_win_probability")
    strength = monthly_strength_forecast(spark, data_dir, os.path.join(out_dir, "strength")).select("game_id", F.log(p / (1 - p)).alias("strength"))
    groups = {"lineup": ["home_form", "away_form"], "pitching": [c for c in pitching.columns if c.endswith("_100")], "strength": ["strength"]}
    lineup = lineup_form_features(spark, data_dir, os.path.join(out_dir, "lineup")).select("game_id", *groups["lineup"])
    rows = complete_cases(pitching.join(lineup, "game_id").join(strength, "game_id"), [c for g in groups.values() for c in g])
    rows = spark.read.parquet(materialize(rows, os.path.join(out_dir, "features")))
    split = spark.read.parquet(materialize(models.ordered_split(rows, ["local_date", "game_id"]), os.path.join(out_dir, "split")))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    n_train, n_test = train.count(), test.count()
    found = [("+".join(names) or "none", n_train, n_test, _log_loss(train, test, [c for g in names for c in groups[g]], n_train))
             for size in range(len(groups) + 1) for names in combinations(sorted(groups), size)]
    result = spark.createDataFrame(found, "groups string, n_train long, n_test long, log_loss double")
    return spark.read.parquet(materialize(result, os.path.join(out_dir, "comparison")))
