"""Report jobs: per-predictor reports, predictor and pair rankings, the full screening
report, and the two end-to-end studies (game outcomes, flower species)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import association as asc
from featurelab.operators import distributions as dist
from featurelab.operators import models, neighbours, profile, roles, significance
from featurelab.operators.order import deal, rank_by
from featurelab.operators.prepare import cast_columns, complete_cases
from featurelab.operators.response import Axis, decile_mean_diff, mean_diff
from featurelab.plans.baseball import (MATCHUP_NAMES, batter_games, batter_tasks, build_matchup_table, distinct_pitching_rows,
                                       rolling_batting_average)
from featurelab.plans.modeling import FLOWER_FEATURES, compare_classifiers, varying_features
from featurelab.sources.datasets import load_dataset
from featurelab.sources.sinks import fresh_folder, materialize, write_report
from featurelab.sources.tables import read_table


def predictor_report(df: DataFrame, response: str, continuous: list[str], categorical: list[str],
                     tiebreak: str) -> DataFrame:
    """One row per predictor: role, logistic z and p, forest importance, decile or category scores.

    For a 0/1 response.  Continuous predictors are scored on rank deciles;
    categorical ones on their values.
    """
    spark = df.sparkSession
    parts = []
    if continuous:
        logit = significance.logit_screen(df, continuous, response).select("predictor", "z", "p")
        imp = models.forest_importance(df, continuous, response).select("predictor", "importance")
        dec = decile_mean_diff(df, response, continuous, tiebreak).select("predictor", "msd", "wmsd")
        parts.append(dec.join(logit, "predictor", "left").join(imp, "predictor", "left")
                     .withColumn("role", F.lit("continuous")))
    if categorical:
        cat = mean_diff(df, response, [[Axis(c, "cat")] for c in categorical]).select("predictor", "msd", "wmsd")
        parts.append(cat.select("predictor", "msd", "wmsd", F.lit(None).cast("double").alias("z"),
                                F.lit(None).cast("double").alias("p"),
                                F.lit(None).cast("double").alias("importance"),
                                F.lit("categorical").alias("role")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("predictor", "role", "z", "p", "importance", "msd", "wmsd") if parts else \
        spark.createDataFrame([], "predictor string, role string, z double, p double, importance double, "
                                  "msd double, wmsd double")


def rank_predictors(df: DataFrame, response: str, continuous: list[str], categorical: list[str]) -> DataFrame:
    """OLS t and p, forest importance and equal-width or category scores, ranked by wmsd."""
    groups = [[Axis(c, "bin", 10)] for c in continuous] + [[Axis(c, "cat")] for c in categorical]
    scores = mean_diff(df, response, groups).select("predictor", "msd", "wmsd")
    roles_df = df.sparkSession.createDataFrame(
        [(c, "continuous") for c in continuous] + [(c, "categorical") for c in categorical],
        "predictor string, role string")
    out = scores.join(roles_df, "predictor")
    if continuous:
        ols = significance.ols_screen(df, continuous, response).select("predictor", "t", "p")
        imp = models.forest_importance(df, continuous, response).select("predictor", "importance")
        out = out.join(ols, "predictor", "left").join(imp, "predictor", "left")
    else:
        out = out.withColumn("t", F.lit(None).cast("double")).withColumn("p", F.lit(None).cast("double")) \
            .withColumn("importance", F.lit(None).cast("double"))
    ranked = rank_by(out, "wmsd", ties=["predictor"])
    return ranked.select("predictor", "role", "t", "p", "importance", "msd", "wmsd", "rank")


def rank_pairs(df: DataFrame, response: str, continuous: list[str], categorical: list[str],
               order: list[str] | None = None) -> DataFrame:
    """Every predictor pair scored on its joint cells, ranked by msd within each pair kind.

    ``order`` lists all predictors and says which of a pair comes first.
    """
    order = order or continuous + categorical
    cont = set(continuous)
    groups, kinds = [], []
    for a, b in asc.unordered_pairs(order):
        if a in cont and b in cont:
            groups.append([Axis(a, "bin", 10), Axis(b, "bin", 10)])
            kinds.append((a, b, "con_con"))
        elif a in cont or b in cont:
            c, k = (a, b) if a in cont else (b, a)
            groups.append([Axis(c, "bin", "sturges"), Axis(k, "cat")])
            kinds.append((a, b, "con_cat"))
        else:
            groups.append([Axis(a, "cat"), Axis(b, "cat")])
            kinds.append((a, b, "cat_cat"))
    scores = mean_diff(df, response, groups, label_cols=["_x", "_y"])
    spark = df.sparkSession
    names = spark.createDataFrame([(g[0].column, g[1].column, a, b, k) for g, (a, b, k) in zip(groups, kinds)],
                                  "_x string, _y string, predictor_1 string, predictor_2 string, kind string")
    out = scores.join(names, ["_x", "_y"]).select("kind", "predictor_1", "predictor_2", "msd", "wmsd")
    return rank_by(out, "msd", partition_by=["kind"], ties=["predictor_1", "predictor_2"])


def passenger_predictor_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               write: bool = True) -> DataFrame:
    """Per passenger predictor: role, logistic z and p, forest importance and survival scores."""
    df = complete_cases(read_table(spark, data_dir, "passenger"),
                        ["pclass", "sex", "age", "sibsp", "parch", "fare", "survived"])
    report = predictor_report(df, "survived", ["age", "fare"], ["pclass", "sex", "sibsp", "parch"],
                              "passenger_id")
    if not (write or out_dir):
        return report
    target = os.path.join(out_dir or fresh_folder(spark, "passenger_predictor_report"), "report")
    materialize(report, target)
    return spark.read.parquet(target)


def predictor_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      write: bool = True) -> DataFrame:
    """Car predictors of mpg ranked by weighted mean-of-response score."""
    cont = ["cylinders", "displacement", "horsepower", "weight", "acceleration"]
    cat = ["origin", "name"]
    df = complete_cases(read_table(spark, data_dir, "car"), cont + cat + ["mpg"])
    ranking = rank_predictors(df, "mpg", cont, cat)
    if not (write or out_dir):
        return ranking
    target = os.path.join(out_dir or fresh_folder(spark, "predictor_ranking"), "ranking")
    materialize(ranking, target)
    return spark.read.parquet(target)


def predictor_pair_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           write: bool = True) -> DataFrame:
    """Every pair of passenger predictors scored by survival over joint cells, ranked per pair kind."""
    cont, cat = ["age", "fare"], ["sex", "pclass", "embarked", "who"]
    df = complete_cases(read_table(spark, data_dir, "passenger"), cont + cat + ["survived"])
    ranking = rank_pairs(df, "survived", cont, cat)
    if not (write or out_dir):
        return ranking
    target = os.path.join(out_dir or fresh_folder(spark, "predictor_pair_ranking"), "pairs")
    materialize(ranking, target)
    return spark.read.parquet(target)


def analyze(df: DataFrame, predictors: list[str], response: str, id_col: str,
            continuous: list[str] | None = None, categorical: list[str] | None = None) -> dict[str, DataFrame]:
    """The full screening report of a data set as named tables.

    Roles come from the ratio rule unless given.  Sections: roles, the r, η
    and V matrices, Pearson pairs, correlation ratios, Cramér's V, the
    predictor ranking, the pair ranking, and for a 0/1 response the
    predictor report.
    """
    if continuous is None or categorical is None:
        role_df = roles.predictor_roles(df, predictors)
        continuous, categorical = roles.role_lists(role_df)
    else:
        role_df = df.sparkSession.createDataFrame(
            [(c, "continuous") for c in continuous] + [(c, "categorical") for c in categorical],
            "predictor string, role string")
    out = {"roles": role_df,
           "association_matrix": asc.association_matrix(df, continuous, categorical),
           "predictor_ranking": rank_predictors(df, response, continuous, categorical),
           "pair_ranking": rank_pairs(df, response, continuous, categorical)}
    if len(continuous) > 1:
        out["pearson_pairs"] = rank_by(asc.pearson_pairs(df, continuous), "r", absolute=True,
                                       ties=["predictor_1", "predictor_2"])
    if continuous and categorical:
        out["correlation_ratio"] = rank_by(asc.correlation_ratio(df, [(c, y) for c in categorical
                                                                     for y in continuous]),
                                           "eta", ties=["categorical", "continuous"])
    if len(categorical) > 1:
        out["cramers_v"] = rank_by(asc.cramers_v(df, asc.unordered_pairs(categorical)), "v_corrected",
                                   ties=["a", "b"])
    if roles.is_boolean_response(df, response):
        out["predictor_report"] = predictor_report(df, response, continuous, categorical, id_col)
    return out


def full_screening_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the screening report of the passenger and car data sets; return its table of contents."""
    out_dir = out_dir or fresh_folder(spark, "full_screening_report")
    contents = []
    for name in ("passenger", "car"):
        df, preds, resp = load_dataset(spark, data_dir, name)
        id_col = df.columns[0]
        if name == "passenger":
            cont, cat = ["age", "fare", "sibsp", "parch"], ["pclass", "sex", "embarked", "who", "adult_male",
                                                             "deck", "embark_town", "alone", "class"]
        else:
            cont, cat = ["cylinders", "displacement", "horsepower", "weight", "acceleration"], ["origin", "name"]
        sections = analyze(df, preds, resp, id_col, cont, cat)
        written = write_report(sections, os.path.join(out_dir, name))
        for section, path in written.items():
            contents.append((name, section, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(contents, "dataset string, section string, path string, n_rows long")


def inferred_role_screening(spark: SparkSession, data_dir: str, name: str = "passenger",
                            out_dir: str | None = None) -> DataFrame:
    """Association and mean-of-response scores of all predictor pairs, with roles inferred from the values.

    Any named data set will do. All sections of :func:`analyze` are written to ``out_dir``,
    and the pair table with them.
    """
    out_dir = out_dir or fresh_folder(spark, "inferred_role_screening")
    df, predictors, response = load_dataset(spark, data_dir, name)
    flags = [c for c, kind in df.dtypes if kind == "boolean"]
    materialize(cast_columns(df, {c: "int" for c in flags}), os.path.join(out_dir, "rows"))
    df = spark.read.parquet(os.path.join(out_dir, "rows"))
    written = write_report(analyze(df, predictors, response, df.columns[0]), out_dir)
    continuous, categorical = roles.role_lists(spark.read.parquet(written["roles"]))
    pairs = rank_pairs(df, response, continuous, categorical, order=predictors).drop("rank")
    values = spark.read.parquet(written["association_matrix"]).groupBy("row_name", "column_name").agg(F.max("value").alias("value"))
    # The correlation ratio has the categorical column as its row, whichever comes first in the pair.
    either = values.union(values.select("column_name", "row_name", "value")).groupBy("row_name", "column_name").agg(
        F.max("value").alias("association"))
    pairs = pairs.join(either, (F.col("predictor_1") == F.col("row_name")) & (F.col("predictor_2") == F.col("column_name")), "left")
    ranked = rank_by(pairs.withColumn("_score", F.round("msd", 12)), "_score", partition_by=["kind"],
                     ties=["predictor_1", "predictor_2"])
    written = write_report({"pairs": ranked.select("kind", "predictor_1", "predictor_2", "association", "msd", "wmsd", "rank")}, out_dir)
    return spark.read.parquet(written["pairs"])


def hit_predictor_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What goes with a batter's hits in a game: predictors ranked, their roles inferred from the values.

    Batter ids and trailing averages have very many values; all of them are kept.
    """
    out_dir = out_dir or fresh_folder(spark, "hit_predictor_ranking")
    predictors = ["rolling_ba", "batter", "team_id", "attendance", "at_bat", "league_code"]
    game = read_table(spark, data_dir, "game").select("game_id", "attendance", "league_code")
    rows = (deal(batter_games(spark, data_dir), batter_tasks(spark, data_dir), "batter", "game_id")
            .join(rolling_batting_average(spark, data_dir).drop("local_date"), ["batter", "game_id"])
            .join(game, "game_id").select("hit", *predictors))
    materialize(complete_cases(rows), os.path.join(out_dir, "rows"))
    df = spark.read.parquet(os.path.join(out_dir, "rows"))
    continuous, categorical = roles.role_lists(roles.predictor_roles(df, predictors))
    levels = profile.cardinality(df, predictors).select(F.col("column_name").alias("predictor"), F.col("n_distinct").alias("levels"))
    ranking = rank_predictors(df, "hit", continuous, categorical).join(levels, "predictor").select(
        "predictor", "levels", "role", "t", "p", "importance", "msd", "wmsd", "rank")
    materialize(ranking, os.path.join(out_dir, "ranking"))
    return spark.read.parquet(os.path.join(out_dir, "ranking"))


def outcome_model_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training table of games, cleaned, five classifiers of home wins on the last fifth by game id.

    Writes the training table, the screening report of the 18 side
    measures, the forest importances and the model accuracies; returns the
    accuracies.
    """
    out_dir = out_dir or fresh_folder(spark, "outcome_model_study")
    table = build_matchup_table(distinct_pitching_rows(spark, data_dir), read_table(spark, data_dir, "game"),
                                read_table(spark, data_dir, "boxscore"))
    materialize(table.orderBy("game_id"), os.path.join(out_dir, "model_data"))
    rows = complete_cases(spark.read.parquet(os.path.join(out_dir, "model_data")))
    preds = [f"{side}_{m}" for side in ("home", "away") for m in MATCHUP_NAMES]
    rows = rows.select("game_id", "local_date", *[F.col(p).cast("double").alias(p) for p in preds],
                       "HomeTeamWins")
    split = models.ordered_split(rows, ["game_id", "local_date"])
    materialize(split, os.path.join(out_dir, "clean_split"))
    split = spark.read.parquet(os.path.join(out_dir, "clean_split"))
    train = split.where(F.col("split") == "train")
    sections = analyze(split, preds, "HomeTeamWins", "game_id", preds, [])
    sections["forest_importance"] = models.forest_importance(split, preds, "HomeTeamWins")
    acc = compare_classifiers(train, split.where(F.col("split") == "test"), preds, "HomeTeamWins", "game_id")
    sections["model_accuracy"] = acc
    sections["qda_features"] = spark.createDataFrame(
        [(f,) for f in varying_features(train, preds, "HomeTeamWins")], "feature string")
    write_report(sections, os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report", "model_accuracy"))


def flower_classifier_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the flower measurements and score forest, tree and k-NN species models on their own rows."""
    out_dir = out_dir or fresh_folder(spark, "flower_classifier_study")
    df = read_table(spark, data_dir, "flower")
    sections = {
        "summary": profile.summarize(df, FLOWER_FEATURES),
        "quartiles": profile.exact_quantiles(df, FLOWER_FEATURES, names=["q1", "median", "q3"]),
    }
    for m in FLOWER_FEATURES:
        sections[f"histogram_{m}"] = dist.histogram(df, m, "species", 10)
        sections[f"box_{m}"] = dist.box_summary(df, m, "species")
        sections[f"density_{m}"] = dist.density(df, m, "species", 64)
    scaled = models.Standardizer(inputCols=FLOWER_FEATURES).fit(df).transform(df)
    n_rows = scaled.count()
    results = []
    rf = models.fit_random_forest(scaled, FLOWER_FEATURES, "species")
    results.append(("random_forest", models.predict_labels(rf, scaled, ["flower_id"], "species")))
    dt = models.fit_decision_tree(scaled, FLOWER_FEATURES, "species", max_depth=30)
    results.append(("decision_tree", models.predict_labels(dt, scaled, ["flower_id"], "species")))
    knn = neighbours.KNNClassifier(FLOWER_FEATURES, "species", "flower_id", k=5).fit(scaled)
    results.append(("knn", knn.transform(scaled, "flower_id", keep_label="species")))
    acc = spark.createDataFrame([(name, n_rows, models.accuracy(p, "species")) for name, p in results],
                                "model string, n_rows long, training_accuracy double")
    sections["model_accuracy"] = acc
    write_report(sections, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "model_accuracy"))
