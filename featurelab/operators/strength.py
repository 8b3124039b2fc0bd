"""Strengths of opponents from whom they beat, rated anew for every period."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_strengths(games: DataFrame) -> DataFrame:
    """(period, team, strength) from the games before each period; the row with a NULL team is the home edge.

    ``games`` has period, home, away and won (1 if the home side won, else 0), all non-NULL. Edge a and strengths r
    minimise sum log(1 + exp(-s (a + r_home - r_away))) + (a^2 + sum r^2) / 2 over the games of earlier periods, with
    s = 1 for a home win, else -1. Teams without earlier games have strength 0 and no row.

    All periods are fitted in one run, as separate coefficients of one regression over counts of equal games. The
    driver holds one number for each team and period. Games of a period and of teams with near numbers lie together, so a
    task's gradient is nearly all zeros outside a small part, and hardly takes room when the steps send it on.
    """
    spark = games.sparkSession
    periods = [r[0] for r in games.select("period").distinct().orderBy("period").collect()]
    sides = games.select("period", F.explode(F.array("home", "away")).alias("team"))
    began = dict(map(tuple, sides.groupBy("team").agg(F.min("period")).orderBy("team").collect()))
    teams = list(began)
    schema = games.select("period", F.col("home").alias("team"), F.lit(0.0).alias("strength")).schema
    for field in schema:
        field.nullable = True
    if len(periods) < 2:
        return spark.createDataFrame([(p, None, 0.0) for p in periods], schema)
    width = len(teams) + 1
    numbers = lambda values, name, start: spark.createDataFrame(
        [(v, i) for i, v in enumerate(values, start)], f"{name} {schema['period' if name == 'period' else 'team'].dataType.simpleString()}, {name}_no int")
    sides = numbers(teams, "team", 1)
    counts = games.groupBy("period", "home", "away", "won").agg(F.count(F.lit(1)).alias("n"))
    later = (counts.join(numbers(periods, "period", 0), "period")
             .join(sides.select(F.col("team").alias("home"), F.col("team_no").alias("home_no")), "home")
             .join(sides.select(F.col("team").alias("away"), F.col("team_no").alias("away_no")), "away")
             .where(F.col("period_no") < len(periods) - 1)
             .select("home_no", "away_no", "won", "n", F.explode(F.sequence(F.col("period_no") + 1, F.lit(len(periods) - 1))).alias("fit"))
             .repartitionByRange("fit", "home_no").groupBy("fit", "home_no", "away_no", "won").agg(F.sum("n").cast("double").alias("weight")))
    size = width * len(periods)

    @F.udf(VectorUDT())
    def signs(fit: int, home: int, away: int) -> SparseVector:
        own = {} if home == away else {fit * width + home: 1.0, fit * width + away: -1.0}
        return SparseVector(size, {fit * width: 1.0, **own})

    rows = later.select(signs("fit", "home_no", "away_no").alias("features"), F.col("won").cast("double").alias("label"), "weight").persist()
    try:
        total = rows.agg(F.sum("weight")).first()[0]
        fitted = LogisticRegression(weightCol="weight", regParam=1 / total, fitIntercept=False, standardization=False,
                                    maxIter=1000, tol=1e-16, family="binomial").fit(rows)
    finally:
        rows.unpersist()
    found = fitted.coefficients.toArray().reshape(len(periods), width)
    return spark.createDataFrame([(p, t, float(x)) for p, line in zip(periods, found) for t, x in zip([None, *teams], line)
                                  if t is None or began[t] < p], schema)
