"""Predictor-screening jobs over the passenger, car and flower tables.

Each job answers one question about how columns relate to a response (or to
each other) and returns a small long-form result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.exprs import binary_label
from featurelab.operators import association as asc
from featurelab.operators import profile, roles, significance
from featurelab.operators.binning import equal_count_bins, equal_width_bins
from featurelab.operators.order import global_rank, rank_by
from featurelab.operators.prepare import complete_cases, encode_labels, fill_missing
from featurelab.operators.response import Axis, decile_mean_diff, mean_diff, response_grid
from featurelab.operators.response import response_profile as profile_cells
from featurelab.sources.tables import read_table

CAR_NUMERIC = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year",
               "mpg"]
CAR_CONTINUOUS = ["displacement", "horsepower", "weight", "acceleration"]
PASSENGER_CATEGORICAL = ["sex", "embarked", "who", "class", "deck", "adult_male", "alone"]
PASSENGER_PREDICTORS = ["pclass", "sex", "age", "sibsp", "embarked", "parch", "fare", "who",
                        "adult_male", "deck", "embark_town", "alone", "class"]


def _car(spark, data_dir):
    return read_table(spark, data_dir, "car")


def _passenger(spark, data_dir):
    return read_table(spark, data_dir, "passenger")


# ---------------------------------------------------------------------------
# association


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric car columns, ranked by |r| (NULL last)."""
    r = asc.pearson_pairs(_car(spark, data_dir), CAR_NUMERIC)
    return rank_by(r, "r", absolute=True, ties=["predictor_1", "predictor_2"])


PEARSON_PAIRS_SQL = """
WITH c AS (SELECT CAST(cylinders AS DOUBLE) AS cylinders, displacement, horsepower,
                  CAST(weight AS DOUBLE) AS weight, acceleration, CAST(model_year AS DOUBLE) AS model_year,
                  mpg FROM car),
names AS (SELECT * FROM (VALUES (1, 'cylinders'), (2, 'displacement'), (3, 'horsepower'), (4, 'weight'),
                                (5, 'acceleration'), (6, 'model_year'), (7, 'mpg')) t(i, name)),
long AS (SELECT row_number() OVER () AS rid, * FROM c),
u AS (UNPIVOT long ON cylinders, displacement, horsepower, weight, acceleration, model_year, mpg
      INTO NAME name VALUE v),
p AS (
  SELECT a.name AS predictor_1, b.name AS predictor_2, COUNT(*) AS n,
         regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
  FROM u a JOIN u b ON a.rid = b.rid
  JOIN names na ON na.name = a.name JOIN names nb ON nb.name = b.name
  WHERE na.i < nb.i GROUP BY 1, 2
), r AS (
  SELECT predictor_1, predictor_2, CAST(n AS BIGINT) AS n,
    CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM p
)
SELECT *, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, predictor_1, predictor_2) AS INTEGER) AS rank
FROM r
"""


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """η of origin and cylinders against each continuous car column, ranked."""
    pairs = [(c, y) for c in ("origin", "cylinders")
             for y in ("displacement", "horsepower", "weight", "acceleration", "mpg")]
    eta = asc.correlation_ratio(_car(spark, data_dir), pairs)
    return rank_by(eta, "eta", ties=["categorical", "continuous"])


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """χ², φ² and Yates' χ² of each pair of categorical passenger columns."""
    return asc.chi_square(_passenger(spark, data_dir), asc.unordered_pairs(PASSENGER_CATEGORICAL))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V (corrected and plain) of each categorical passenger pair, ranked by the corrected one."""
    v = asc.cramers_v(_passenger(spark, data_dir), asc.unordered_pairs(PASSENGER_CATEGORICAL))
    return rank_by(v, "v_corrected", ties=["a", "b"])


def tschuprows_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tschuprow's T (corrected and plain) of each categorical passenger pair."""
    return asc.tschuprows_t(_passenger(spark, data_dir), asc.unordered_pairs(PASSENGER_CATEGORICAL))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form r, η and corrected V matrices of the passenger predictors."""
    return asc.association_matrix(_passenger(spark, data_dir), ["age", "fare", "sibsp", "parch"],
                                  ["sex", "embarked", "who", "class"])


# ---------------------------------------------------------------------------
# significance


def ols_pair_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of each continuous car column on each earlier one, with t and p."""
    cols = ["displacement", "horsepower", "weight", "acceleration", "mpg"]
    return significance.ols_pairs(_car(spark, data_dir), asc.unordered_pairs(cols))


def ols_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS t and p of each numeric passenger predictor against survival."""
    return significance.ols_screen(_passenger(spark, data_dir),
                                   ["age", "fare", "sibsp", "parch", "pclass"], "survived")


def logit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald z and p of each continuous passenger predictor from its own logistic fit."""
    return significance.logit_screen(_passenger(spark, data_dir), ["age", "fare", "sibsp", "parch"],
                                     "survived")


# ---------------------------------------------------------------------------
# mean of response


def response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bin or category of age, fare, sex and who: counts, survival means and residuals."""
    return profile_cells(_passenger(spark, data_dir), "survived", ["age", "fare"], ["sex", "who"])


def passenger_response_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival mean and residual per non-empty cell of the age x fare 10 x 10 grid."""
    return response_grid(_passenger(spark, data_dir), "survived", "age", "fare")


def continuous_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-of-response scores of continuous car predictors of mpg on ten equal-width bins."""
    scores = mean_diff(_car(spark, data_dir), "mpg", [[Axis(c, "bin", 10)] for c in CAR_CONTINUOUS])
    return scores.select("predictor", "n_rows", F.col("filled").alias("filled_bins"), "msd", "wmsd")


def categorical_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-of-response scores of categorical passenger predictors of survival."""
    cats = ["sex", "embarked", "who", "class", "deck"]
    scores = mean_diff(_passenger(spark, data_dir), "survived", [[Axis(c, "cat")] for c in cats])
    return scores.select("predictor", "n_rows", F.col("K").cast("int").alias("categories"), "msd", "wmsd")


def decile_mean_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-of-response scores of age and fare on rank deciles (ties by passenger id)."""
    return decile_mean_diff(_passenger(spark, data_dir), "survived", ["age", "fare"],
                            "passenger_id").select("predictor", "n_rows", "msd", "wmsd")


def target_rate_diff(spark: SparkSession, data_dir: str, target: int = 0) -> DataFrame:
    """Scores of categorical passenger predictors by each category's share of one survival class."""
    cats = ["sex", "embarked", "who", "class", "adult_male", "alone"]
    df = _passenger(spark, data_dir)
    df = df.withColumn("_target", F.when(F.col("survived").isNull(), None)
                       .otherwise(binary_label("survived", target)))
    scores = mean_diff(df, "_target", [[Axis(c, "cat")] for c in cats])
    return scores.select("predictor", F.lit(target).cast("int").alias("target"),
                         F.col("K").cast("int").alias("categories"), "msd", "wmsd")


def con_con_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every pair of continuous car predictors on a 10 x 10 grid of mpg means."""
    pairs = asc.unordered_pairs(CAR_CONTINUOUS)
    scores = mean_diff(_car(spark, data_dir), "mpg", [[Axis(a), Axis(b)] for a, b in pairs],
                       label_cols=["predictor_1", "predictor_2"])
    return scores.select("predictor_1", "predictor_2", "n_rows", F.col("filled").alias("filled_cells"),
                         "msd", "wmsd")


def con_cat_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of continuous x categorical car pairs on Sturges bins crossed with categories."""
    pairs = [("horsepower", "origin"), ("weight", "origin"), ("acceleration", "origin"),
             ("horsepower", "cylinders"), ("weight", "cylinders")]
    scores = mean_diff(_car(spark, data_dir), "mpg",
                       [[Axis(a, "bin", "sturges"), Axis(b, "cat")] for a, b in pairs],
                       label_cols=["continuous", "categorical"])
    return scores.select("continuous", "categorical", "n_rows", F.col("K").cast("int").alias("cells"), "msd", "wmsd")


def cat_cat_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every pair of categorical passenger predictors by survival per value combination."""
    pairs = asc.unordered_pairs(["sex", "embarked", "who", "class"])
    scores = mean_diff(_passenger(spark, data_dir), "survived",
                       [[Axis(a, "cat"), Axis(b, "cat")] for a, b in pairs],
                       label_cols=["predictor_1", "predictor_2"])
    return scores.select("predictor_1", "predictor_2", "n_rows", F.col("K").cast("int").alias("cells"), "msd", "wmsd")


# ---------------------------------------------------------------------------
# profiles and roles


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and non-NULL counts and their ratio for every passenger column."""
    df = _passenger(spark, data_dir)
    return profile.cardinality(df, df.columns).select("column_name", "n_non_null", "n_distinct", "ratio")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values of the large batter-feed columns."""
    return profile.approx_distinct(read_table(spark, data_dir, "batter_counts"),
                                   ["batter", "game_id", "team_id", "loaded_at"], rsd=0.01)


def group_count_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-NULL count, mean and median mpg per cylinder count."""
    s = profile.group_stats(_car(spark, data_dir), ["cylinders"], "mpg")
    return s.select("cylinders", "n_rows", "n", F.col("mean").alias("mean_mpg"),
                    F.col("median").alias("median_mpg"))


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per (sex, embarked) combination as stored."""
    return profile.contingency(_passenger(spark, data_dir), "sex", "embarked")


def cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and survival rate per (pclass, who)."""
    return profile.cell_means(_passenger(spark, data_dir), "pclass", "who", "survived").withColumnRenamed(
        "mean", "mean_survived")


def global_ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every car by weight, ties by car id, from a distributed sort."""
    return global_rank(_car(spark, data_dir).select("car_id", "weight"), ["weight", "car_id"])


def response_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles of candidate responses under the two-valued and ratio rules."""
    p = roles.response_role(_passenger(spark, data_dir), ["survived", "alive", "age", "fare"])
    c = roles.response_role(_car(spark, data_dir), ["mpg", "cylinders"])
    return (p.withColumn("table_name", F.lit("passenger"))
            .unionByName(c.withColumn("table_name", F.lit("car")))
            .select("table_name", "column_name", "n_distinct", "ratio", "role_two_valued", "role_ratio"))


def predictor_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles of the passenger predictors under the ratio, dtype and three-way rules."""
    return roles.predictor_roles(_passenger(spark, data_dir), PASSENGER_PREDICTORS)


def equal_width_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin and Sturges-bin numbers of each car's weight and horsepower."""
    df = _car(spark, data_dir).select("car_id", "weight", "horsepower")
    df = equal_width_bins(df, ["weight", "horsepower"], 10, suffix="_bin_10")
    df = equal_width_bins(df, ["weight", "horsepower"], "sturges", suffix="_bin_sturges")
    return df.select("car_id", "weight_bin_10", "weight_bin_sturges", "horsepower_bin_10",
                     "horsepower_bin_sturges")


def equal_count_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and decile of each car's horsepower (ties by car id)."""
    df = _car(spark, data_dir).select("car_id", "horsepower")
    return equal_count_bins(df, "horsepower", "car_id").select("car_id", "horsepower", "rank", "decile")


def complete_car_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car rows with a value in every column."""
    return complete_cases(_car(spark, data_dir))


def fill_missing_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger rows with every NULL replaced by the zero of its column's type."""
    return fill_missing(_passenger(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes, in byte order of the values, for sex, embarked, who and class."""
    df = _passenger(spark, data_dir).select("passenger_id", "sex", "embarked", "who", "class")
    coded = encode_labels(df, ["sex", "embarked", "who", "class"])
    return coded.select("passenger_id", "sex_code", "embarked_code", "who_code", "class_code")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count, mean, minimum and maximum of each numeric car column."""
    return profile.summarize(_car(spark, data_dir), CAR_NUMERIC)


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of each numeric car column."""
    return profile.exact_quantiles(_car(spark, data_dir), CAR_NUMERIC, names=["q1", "median", "q3"])


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the raw batter counts and of the arrival time in microseconds."""
    bc = read_table(spark, data_dir, "batter_counts")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    cols = {c: F.col(c) for c in ("at_bat", "hit", "walk", "strikeout")}
    cols["loaded_at"] = F.timestamp_diff("MICROSECOND", epoch, F.col("loaded_at"))
    return profile.approx_quantiles(bc, cols, accuracy=10000, names=["q1", "median", "q3"])


def species_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, extremes and quartiles of each flower measurement, per species and overall."""
    df = read_table(spark, data_dir, "flower")
    measures = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    both = df.select("species", *measures).unionByName(
        df.select(F.lit("all").alias("species"), *measures))
    long = profile.melt(both, measures, keep=["species"], name_col="measurement")
    stats = long.groupBy("species", "measurement").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    q = profile.exact_quantiles(both, measures, group_by=["species"],
                                names=["q1", "median", "q3"]).withColumnRenamed("column_name", "measurement")
    return stats.join(q, ["species", "measurement"], "left").select(
        "species", "measurement", "n", "mean", "min_value", "max_value", "q1", "median", "q3")


# ---------------------------------------------------------------------------
# DuckDB oracles: the same questions answered in plain SQL over the tables.

_BIN = "1 + len(list_filter(range(1, {k}), lambda i: {x} >= {lo} + i * (({hi} - {lo}) / {k})))"


def _bin_sql(x: str, lo: str, hi: str, k: str) -> str:
    """Equal-width bin of x given range expressions (constant range widened by 0.5)."""
    lo2 = f"(CASE WHEN {lo} = {hi} THEN {lo} - 0.5 ELSE {lo} END)"
    hi2 = f"(CASE WHEN {lo} = {hi} THEN {hi} + 0.5 ELSE {hi} END)"
    return _BIN.format(x=x, lo=lo2, hi=hi2, k=k)


CORRELATION_RATIO_SQL = """
WITH c AS (SELECT origin, CAST(cylinders AS VARCHAR) AS cylinders, displacement, horsepower,
                  CAST(weight AS DOUBLE) AS weight, acceleration, mpg FROM car),
u1 AS (UNPIVOT c ON origin, cylinders INTO NAME categorical VALUE g),
u AS (UNPIVOT u1 ON displacement, horsepower, weight, acceleration, mpg INTO NAME continuous VALUE y),
grp AS (SELECT categorical, continuous, g, COUNT(*) AS n, AVG(y) AS m FROM u GROUP BY ALL),
tot AS (SELECT categorical, continuous, AVG(y) AS m, SUM(y * y) - COUNT(*) * AVG(y) * AVG(y) AS den0,
               VAR_POP(y) * COUNT(*) AS den FROM u GROUP BY ALL),
e AS (
  SELECT t.categorical, t.continuous, SUM(g.n * (g.m - t.m) * (g.m - t.m)) AS num, ANY_VALUE(t.den) AS den
  FROM grp g JOIN tot t USING (categorical, continuous) GROUP BY ALL
), r AS (
  SELECT categorical, continuous,
    CASE WHEN den = 0 THEN NULL WHEN num = 0 THEN 0.0 ELSE least(1.0, sqrt(num / den)) END AS eta FROM e
)
SELECT *, CAST(row_number() OVER (ORDER BY eta DESC NULLS LAST, categorical, continuous) AS INTEGER) AS rank
FROM r
"""

_PAIR_LEVELS = """
p AS (SELECT coalesce(CAST(sex AS VARCHAR), '0') AS sex, coalesce(CAST(embarked AS VARCHAR), '0') AS embarked,
             coalesce(CAST(who AS VARCHAR), '0') AS who, coalesce(CAST("class" AS VARCHAR), '0') AS "class",
             coalesce(CAST(deck AS VARCHAR), '0') AS deck, coalesce(CAST(adult_male AS VARCHAR), '0') AS adult_male,
             coalesce(CAST(alone AS VARCHAR), '0') AS alone, row_number() OVER () AS rid FROM passenger),
names AS (SELECT * FROM (VALUES (1, 'sex'), (2, 'embarked'), (3, 'who'), (4, 'class'), (5, 'deck'),
                                (6, 'adult_male'), (7, 'alone')) t(i, name)),
u AS (UNPIVOT p ON sex, embarked, who, "class", deck, adult_male, alone INTO NAME name VALUE v),
cells AS (
  SELECT x.name AS a, y.name AS b, x.v AS va, y.v AS vb, COUNT(*) AS o
  FROM u x JOIN u y ON x.rid = y.rid JOIN names nx ON nx.name = x.name JOIN names ny ON ny.name = y.name
  WHERE nx.i < ny.i GROUP BY ALL
),
rt AS (SELECT a, b, va, SUM(o) AS rs FROM cells GROUP BY ALL),
ct AS (SELECT a, b, vb, SUM(o) AS cs FROM cells GROUP BY ALL),
per AS (SELECT a, b, SUM(o) AS n, COUNT(DISTINCT va) AS r, COUNT(DISTINCT vb) AS c, COUNT(*) AS ncell
        FROM cells GROUP BY ALL),
chi AS (
  SELECT cells.a, cells.b, ANY_VALUE(per.n) AS n, ANY_VALUE(per.r) AS r, ANY_VALUE(per.c) AS c,
    ANY_VALUE(per.ncell) AS ncell, SUM(o * o / (rs * cs)) AS q,
    SUM(power(greatest(0.0, abs(o - rs * cs / per.n) - 0.5), 2) / (rs * cs / per.n)) AS yq,
    -- in a 2 x 2 table with an empty cell, that cell's expected count is the rest of n
    ANY_VALUE(per.n) - SUM(rs * cs / per.n) AS empty_e
  FROM cells JOIN rt USING (a, b, va) JOIN ct USING (a, b, vb) JOIN per USING (a, b) GROUP BY ALL
),
stats AS (
  SELECT a, b, CAST(n AS BIGINT) AS n, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
    CASE WHEN r <= 1 OR c <= 1 THEN 0.0 ELSE n * (q - 1) END AS chi2,
    CASE WHEN r = 2 AND c = 2 THEN yq + CASE WHEN ncell = 4 THEN 0.0 WHEN ncell = 3
      THEN power(greatest(0.0, empty_e - 0.5), 2) / empty_e
      ELSE 2 * power(greatest(0.0, empty_e / 2 - 0.5), 2) / (empty_e / 2) END END AS chi2_yates, ncell
  FROM chi
)"""

CHI_SQUARE_SQL = "WITH" + _PAIR_LEVELS + """
SELECT a, b, n, r, c, chi2, chi2 / n AS phi2, chi2_yates FROM stats
"""

_CORRECTED = """,
t AS (
  SELECT a, b, n, r, c,
    greatest(0.0, chi2 / n - (r - 1) * (c - 1) / (n - 1)) AS phi2c,
    r - power(r - 1, 2) / (n - 1) AS rc, c - power(c - 1, 2) / (n - 1) AS cc,
    CASE WHEN ncell = 4 THEN coalesce(chi2_yates, chi2) ELSE chi2 END / n AS phi2p
  FROM stats
)"""

CRAMERS_V_SQL = "WITH" + _PAIR_LEVELS + _CORRECTED + """,
v AS (
  SELECT a, b,
    CASE WHEN least(rc - 1, cc - 1) > 0 THEN sqrt(phi2c / least(rc - 1, cc - 1)) END AS v_corrected,
    CASE WHEN least(r - 1, c - 1) > 0 THEN sqrt(phi2p / least(r - 1, c - 1)) END AS v_plain
  FROM t
)
SELECT *, CAST(row_number() OVER (ORDER BY v_corrected DESC NULLS LAST, a, b) AS INTEGER) AS rank FROM v
"""

TSCHUPROWS_T_SQL = "WITH" + _PAIR_LEVELS + _CORRECTED + """
SELECT a, b,
  CASE WHEN (rc - 1) * (cc - 1) > 0 THEN sqrt(phi2c / sqrt((rc - 1) * (cc - 1))) END AS t_corrected,
  CASE WHEN (r - 1) * (c - 1) > 0 THEN sqrt(phi2p / sqrt((r - 1) * (c - 1))) END AS t_plain
FROM t
"""

CONTINUOUS_MEAN_DIFF_SQL = """
WITH c AS (SELECT displacement, horsepower, CAST(weight AS DOUBLE) AS weight, acceleration, mpg
           FROM car WHERE mpg IS NOT NULL),
u AS (UNPIVOT c ON displacement, horsepower, weight, acceleration INTO NAME predictor VALUE x),
r AS (SELECT predictor, MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n, AVG(mpg) AS m FROM u GROUP BY ALL),
b AS (SELECT u.predictor, """ + _bin_sql("u.x", "r.lo", "r.hi", "10") + """ AS bin, u.mpg FROM u JOIN r USING (predictor)),
cell AS (SELECT predictor, bin, COUNT(*) AS n, AVG(mpg) AS m FROM b GROUP BY ALL)
SELECT r.predictor, CAST(r.n AS BIGINT) AS n_rows, CAST(COUNT(*) AS INTEGER) AS filled_bins,
  SUM(power(cell.m - r.m, 2)) / 10 AS msd, SUM(cell.n / r.n * power(cell.m - r.m, 2)) AS wmsd
FROM cell JOIN r USING (predictor) GROUP BY r.predictor, r.n
"""

CATEGORICAL_MEAN_DIFF_SQL = """
WITH u AS (UNPIVOT (SELECT sex, embarked, who, "class", deck, survived FROM passenger)
           ON sex, embarked, who, "class", deck INTO NAME predictor VALUE v),
r AS (SELECT predictor, COUNT(*) AS n, AVG(survived) AS m, COUNT(DISTINCT v) AS k FROM u GROUP BY ALL),
cell AS (SELECT predictor, v, COUNT(*) AS n, AVG(survived) AS m FROM u GROUP BY ALL)
SELECT r.predictor, CAST(r.n AS BIGINT) AS n_rows, CAST(r.k AS INTEGER) AS categories,
  SUM(power(cell.m - r.m, 2)) / r.k AS msd, SUM(cell.n / r.n * power(cell.m - r.m, 2)) AS wmsd
FROM cell JOIN r USING (predictor) GROUP BY r.predictor, r.n, r.k
"""

TARGET_RATE_DIFF_SQL = """
WITH p AS (SELECT sex, embarked, who, "class", CAST(adult_male AS VARCHAR) AS adult_male,
                  CAST(alone AS VARCHAR) AS alone, CASE WHEN survived = 0 THEN 1 ELSE 0 END AS t
           FROM passenger WHERE survived IS NOT NULL),
u AS (UNPIVOT p ON sex, embarked, who, "class", adult_male, alone INTO NAME predictor VALUE v),
r AS (SELECT predictor, COUNT(*) AS n, AVG(t) AS m, COUNT(DISTINCT v) AS k FROM u GROUP BY ALL),
cell AS (SELECT predictor, v, COUNT(*) AS n, AVG(t) AS m FROM u GROUP BY ALL)
SELECT r.predictor, 0 AS target, CAST(r.k AS INTEGER) AS categories,
  SUM(power(cell.m - r.m, 2)) / r.k AS msd, SUM(cell.n / r.n * power(cell.m - r.m, 2)) AS wmsd
FROM cell JOIN r USING (predictor) GROUP BY r.predictor, r.n, r.k
"""

CAT_CAT_MEAN_DIFF_SQL = """
WITH p AS (SELECT sex, embarked, who, "class", survived, row_number() OVER () AS rid FROM passenger),
names AS (SELECT * FROM (VALUES (1, 'sex'), (2, 'embarked'), (3, 'who'), (4, 'class')) t(i, name)),
u AS (UNPIVOT p ON sex, embarked, who, "class" INTO NAME name VALUE v),
j AS (SELECT x.name AS predictor_1, y.name AS predictor_2, x.v AS v1, y.v AS v2, x.survived AS s
      FROM u x JOIN u y ON x.rid = y.rid JOIN names nx ON nx.name = x.name JOIN names ny ON ny.name = y.name
      WHERE nx.i < ny.i),
r AS (SELECT predictor_1, predictor_2, COUNT(*) AS n, AVG(s) AS m,
             COUNT(DISTINCT v1) * COUNT(DISTINCT v2) AS k FROM j GROUP BY ALL),
cell AS (SELECT predictor_1, predictor_2, v1, v2, COUNT(*) AS n, AVG(s) AS m FROM j GROUP BY ALL)
SELECT r.predictor_1, r.predictor_2, CAST(r.n AS BIGINT) AS n_rows, CAST(r.k AS INTEGER) AS cells,
  SUM(power(cell.m - r.m, 2)) / r.k AS msd, SUM(cell.n / r.n * power(cell.m - r.m, 2)) AS wmsd
FROM cell JOIN r USING (predictor_1, predictor_2) GROUP BY r.predictor_1, r.predictor_2, r.n, r.k
"""

CON_CON_MEAN_DIFF_SQL = """
WITH c AS (SELECT displacement, horsepower, CAST(weight AS DOUBLE) AS weight, acceleration, mpg,
                  row_number() OVER () AS rid FROM car WHERE mpg IS NOT NULL),
names AS (SELECT * FROM (VALUES (1, 'displacement'), (2, 'horsepower'), (3, 'weight'), (4, 'acceleration')) t(i, name)),
u AS (UNPIVOT c ON displacement, horsepower, weight, acceleration INTO NAME name VALUE x),
j AS (SELECT a.name AS predictor_1, b.name AS predictor_2, a.x AS x1, b.x AS x2, a.mpg AS y
      FROM u a JOIN u b ON a.rid = b.rid JOIN names na ON na.name = a.name JOIN names nb ON nb.name = b.name
      WHERE na.i < nb.i),
r AS (SELECT predictor_1, predictor_2, COUNT(*) AS n, AVG(y) AS m, MIN(x1) AS lo1, MAX(x1) AS hi1,
             MIN(x2) AS lo2, MAX(x2) AS hi2 FROM j GROUP BY ALL),
b AS (SELECT j.predictor_1, j.predictor_2, """ + _bin_sql("j.x1", "r.lo1", "r.hi1", "10") + """ AS b1,
             """ + _bin_sql("j.x2", "r.lo2", "r.hi2", "10") + """ AS b2, j.y
      FROM j JOIN r USING (predictor_1, predictor_2)),
cell AS (SELECT predictor_1, predictor_2, b1, b2, COUNT(*) AS n, AVG(y) AS m FROM b GROUP BY ALL)
SELECT r.predictor_1, r.predictor_2, CAST(r.n AS BIGINT) AS n_rows, CAST(COUNT(*) AS INTEGER) AS filled_cells,
  SUM(power(cell.m - r.m, 2)) / 100 AS msd, SUM(cell.n / r.n * power(cell.m - r.m, 2)) AS wmsd
FROM cell JOIN r USING (predictor_1, predictor_2) GROUP BY r.predictor_1, r.predictor_2, r.n
"""

CONTINGENCY_COUNTS_SQL = "SELECT sex, embarked, COUNT(*) AS n FROM passenger GROUP BY ALL"

CELL_MEANS_SQL = ("SELECT pclass, who, COUNT(*) AS n, AVG(survived) AS mean_survived "
                  "FROM passenger GROUP BY ALL")

GROUP_COUNT_MEAN_MEDIAN_SQL = """
SELECT cylinders, COUNT(*) AS n_rows, COUNT(mpg) AS n, AVG(mpg) AS mean_mpg,
       quantile_cont(mpg, 0.5) AS median_mpg
FROM car GROUP BY cylinders
"""

GLOBAL_ORDINAL_RANK_SQL = """
SELECT car_id, weight, row_number() OVER (ORDER BY weight, car_id) AS rank FROM car
"""

EQUAL_WIDTH_BINS_SQL = """
WITH r AS (SELECT MIN(weight)::DOUBLE AS wlo, MAX(weight)::DOUBLE AS whi, COUNT(weight) AS wn,
                  MIN(horsepower) AS hlo, MAX(horsepower) AS hhi, COUNT(horsepower) AS hn FROM car),
k AS (SELECT *, CAST(ceil(log2(wn) + 1) AS INTEGER) AS wk, CAST(ceil(log2(hn) + 1) AS INTEGER) AS hk FROM r)
SELECT car_id,
  CAST(CASE WHEN weight IS NOT NULL THEN """ + _bin_sql("weight::DOUBLE", "wlo", "whi", "10") + """ END AS INTEGER) AS weight_bin_10,
  CAST(CASE WHEN weight IS NOT NULL THEN """ + _bin_sql("weight::DOUBLE", "wlo", "whi", "wk") + """ END AS INTEGER) AS weight_bin_sturges,
  CAST(CASE WHEN horsepower IS NOT NULL THEN """ + _bin_sql("horsepower", "hlo", "hhi", "10") + """ END AS INTEGER) AS horsepower_bin_10,
  CAST(CASE WHEN horsepower IS NOT NULL THEN """ + _bin_sql("horsepower", "hlo", "hhi", "hk") + """ END AS INTEGER) AS horsepower_bin_sturges
FROM car, k
"""

EQUAL_COUNT_BINS_SQL = """
WITH r AS (SELECT car_id, horsepower, row_number() OVER (ORDER BY horsepower, car_id) AS rank,
                  COUNT(*) OVER () AS n FROM car WHERE horsepower IS NOT NULL)
SELECT car_id, horsepower, rank,
  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (10 * (rank - 1) + (n - 1) - 1) // (n - 1)) END AS INTEGER) AS decile
FROM r
"""

COMPLETE_CASES_SQL = """
SELECT * FROM car WHERE car_id IS NOT NULL AND cylinders IS NOT NULL AND displacement IS NOT NULL
  AND horsepower IS NOT NULL AND weight IS NOT NULL AND acceleration IS NOT NULL AND model_year IS NOT NULL
  AND origin IS NOT NULL AND name IS NOT NULL AND mpg IS NOT NULL
  AND NOT isnan(displacement) AND NOT isnan(horsepower) AND NOT isnan(acceleration) AND NOT isnan(mpg)
"""

FILL_MISSING_ZERO_SQL = """
SELECT coalesce(passenger_id, 0) AS passenger_id, coalesce(pclass, 0) AS pclass, coalesce(sex, '0') AS sex,
  coalesce(age, 0.0) AS age, coalesce(sibsp, 0) AS sibsp, coalesce(parch, 0) AS parch,
  coalesce(fare, 0.0) AS fare, coalesce(embarked, '0') AS embarked, coalesce("class", '0') AS "class",
  coalesce(who, '0') AS who, coalesce(adult_male, false) AS adult_male, coalesce(deck, '0') AS deck,
  coalesce(embark_town, '0') AS embark_town, coalesce(alone, false) AS alone,
  coalesce(survived, 0) AS survived, coalesce(alive, '0') AS alive
FROM passenger
"""

CATEGORY_CODES_SQL = """
SELECT passenger_id,
  CAST(CASE WHEN sex IS NOT NULL THEN dense_rank() OVER (PARTITION BY sex IS NULL ORDER BY sex) - 1 END AS INTEGER) AS sex_code,
  CAST(CASE WHEN embarked IS NOT NULL THEN dense_rank() OVER (PARTITION BY embarked IS NULL ORDER BY embarked) - 1 END AS INTEGER) AS embarked_code,
  CAST(CASE WHEN who IS NOT NULL THEN dense_rank() OVER (PARTITION BY who IS NULL ORDER BY who) - 1 END AS INTEGER) AS who_code,
  CAST(CASE WHEN "class" IS NOT NULL THEN dense_rank() OVER (PARTITION BY "class" IS NULL ORDER BY "class") - 1 END AS INTEGER) AS class_code
FROM passenger
"""

_CAR_LONG = """
WITH c AS (SELECT CAST(cylinders AS DOUBLE) AS cylinders, displacement, horsepower, CAST(weight AS DOUBLE) AS weight,
                  acceleration, CAST(model_year AS DOUBLE) AS model_year, mpg FROM car),
u AS (UNPIVOT c ON cylinders, displacement, horsepower, weight, acceleration, model_year, mpg
      INTO NAME column_name VALUE v)"""

COLUMN_SUMMARY_SQL = _CAR_LONG + """
SELECT column_name, COUNT(v) AS n, AVG(v) AS mean, MIN(v) AS min_value, MAX(v) AS max_value FROM u GROUP BY ALL
"""

EXACT_QUARTILES_SQL = _CAR_LONG + """
SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM u GROUP BY ALL
"""

SPECIES_SUMMARY_SQL = """
WITH f AS (SELECT species, sepal_length, sepal_width, petal_length, petal_width FROM flower
           UNION ALL SELECT 'all', sepal_length, sepal_width, petal_length, petal_width FROM flower),
u AS (UNPIVOT f ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measurement VALUE v)
SELECT species, measurement, COUNT(v) AS n, AVG(v) AS mean, MIN(v) AS min_value, MAX(v) AS max_value,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM u GROUP BY ALL
"""

COLUMN_CARDINALITY_SQL = """
WITH p AS (SELECT CAST(passenger_id AS VARCHAR) AS passenger_id, CAST(pclass AS VARCHAR) AS pclass, sex,
  CAST(age AS VARCHAR) AS age, CAST(sibsp AS VARCHAR) AS sibsp, CAST(parch AS VARCHAR) AS parch,
  CAST(fare AS VARCHAR) AS fare, embarked, "class", who, CAST(adult_male AS VARCHAR) AS adult_male, deck,
  embark_town, CAST(alone AS VARCHAR) AS alone, CAST(survived AS VARCHAR) AS survived, alive FROM passenger),
u AS (UNPIVOT p ON COLUMNS(*) INTO NAME column_name VALUE v),
names AS (SELECT * FROM (VALUES ('passenger_id'), ('pclass'), ('sex'), ('age'), ('sibsp'), ('parch'), ('fare'),
  ('embarked'), ('class'), ('who'), ('adult_male'), ('deck'), ('embark_town'), ('alone'), ('survived'),
  ('alive')) t(column_name)),
s AS (SELECT column_name, COUNT(v) AS n_non_null, COUNT(DISTINCT v) AS n_distinct FROM u GROUP BY ALL)
SELECT n.column_name, CAST(coalesce(s.n_non_null, 0) AS BIGINT) AS n_non_null,
  CAST(coalesce(s.n_distinct, 0) AS BIGINT) AS n_distinct,
  CAST(s.n_distinct AS DOUBLE) / NULLIF(s.n_non_null, 0) AS ratio
FROM names n LEFT JOIN s USING (column_name)
"""





RESPONSE_GRID_SQL = """
WITH k AS (SELECT * FROM passenger WHERE age IS NOT NULL AND fare IS NOT NULL AND survived IS NOT NULL),
r AS (SELECT MIN(age) AS alo, MAX(age) AS ahi, MIN(fare) AS flo, MAX(fare) AS fhi, COUNT(*) AS big_n,
             AVG(survived) AS m FROM k),
c AS (SELECT CAST(""" + _bin_sql("age", "alo", "ahi", "10") + """ AS INTEGER) AS age_bin,
             CAST(""" + _bin_sql("fare", "flo", "fhi", "10") + """ AS INTEGER) AS fare_bin,
             COUNT(*) AS n, AVG(survived) AS cell_mean, ANY_VALUE(m) AS m, ANY_VALUE(big_n) AS big_n
      FROM k, r GROUP BY 1, 2)
SELECT age_bin, fare_bin, n, cell_mean, cell_mean - m AS residual, n / big_n * power(cell_mean - m, 2) AS weighted_sq
FROM c
"""

DECILE_MEAN_DIFF_SQL = """
WITH u AS (UNPIVOT (SELECT passenger_id, age, fare, survived FROM passenger) ON age, fare
           INTO NAME predictor VALUE x),
r AS (SELECT predictor, survived, row_number() OVER (PARTITION BY predictor ORDER BY x, passenger_id) AS rk,
             COUNT(*) OVER (PARTITION BY predictor) AS n FROM u),
d AS (SELECT predictor, survived, n,
             CASE WHEN n = 1 THEN 1 ELSE greatest(1, (10 * (rk - 1) + (n - 1) - 1) // (n - 1)) END AS decile FROM r),
t AS (SELECT predictor, COUNT(*) AS n, AVG(survived) AS m FROM d GROUP BY ALL),
cell AS (SELECT predictor, decile, COUNT(*) AS n, AVG(survived) AS m FROM d GROUP BY ALL)
SELECT t.predictor, CAST(t.n AS BIGINT) AS n_rows, SUM(power(cell.m - t.m, 2)) / 10 AS msd,
  SUM(cell.n / t.n * power(cell.m - t.m, 2)) AS wmsd
FROM cell JOIN t USING (predictor) GROUP BY t.predictor, t.n
"""


PREDICTOR_ROLES_SQL = """
WITH p AS (SELECT CAST(pclass AS VARCHAR) AS pclass, sex, CAST(age AS VARCHAR) AS age, CAST(sibsp AS VARCHAR) AS sibsp,
  embarked, CAST(parch AS VARCHAR) AS parch, CAST(fare AS VARCHAR) AS fare, who,
  CAST(adult_male AS VARCHAR) AS adult_male, deck, embark_town, CAST(alone AS VARCHAR) AS alone, "class" FROM passenger),
u AS (UNPIVOT p ON COLUMNS(*) INTO NAME predictor VALUE v),
s AS (SELECT predictor, CAST(COUNT(DISTINCT v) AS DOUBLE) / NULLIF(COUNT(v), 0) AS ratio FROM u GROUP BY ALL),
t AS (SELECT * FROM (VALUES ('pclass', 'int'), ('sex', 'str'), ('age', 'float'), ('sibsp', 'int'),
  ('embarked', 'str'), ('parch', 'int'), ('fare', 'float'), ('who', 'str'), ('adult_male', 'bool'),
  ('deck', 'str'), ('embark_town', 'str'), ('alone', 'bool'), ('class', 'str')) x(predictor, kind))
SELECT s.predictor, s.ratio,
  CASE WHEN kind = 'str' OR coalesce(ratio < 0.05, false) THEN 'categorical' ELSE 'continuous' END AS role_ratio,
  CASE WHEN kind IN ('int', 'float') THEN 'continuous' ELSE 'categorical' END AS role_dtype,
  CASE WHEN kind IN ('str', 'int') THEN 'categorical' WHEN coalesce(ratio < 0.05, false) THEN 'boolean'
       ELSE 'continuous' END AS role_three_way
FROM s JOIN t USING (predictor)
"""


