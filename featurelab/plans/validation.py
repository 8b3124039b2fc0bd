"""Checks of the raw baseball feeds before any table is built from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.order import deal, tasks_for
from featurelab.operators.prepare import duplicate_keys, first_failure
from featurelab.sources.sinks import fresh_folder, materialize
from featurelab.sources.tables import read_table

BATTER_COLUMNS = ["batter", "game_id", "team_id", "at_bat", "hit", "home_run", "walk",
                  "strikeout", "loaded_at"]


def _known_games(game: DataFrame) -> DataFrame:
    return game.select("game_id").distinct().withColumn("_known", F.lit(True))


def pitching_problems(pitching: DataFrame, game: DataFrame) -> DataFrame:
    """Per game with a problem: raw and distinct row counts and the first failing check.

    Checks, in order, on distinct rows: unknown_game, bad_flags, missing_side,
    conflicting_side, null_count, zero_at_bat.  Exact repeats alone are fine.
    One shuffle on game id serves the distinct rows and the per-game checks.
    """
    cols = [F.col(c) for c in pitching.columns]
    distinct = pitching.repartition("game_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    flags = F.col("home_team") + F.col("away_team")
    per_game = distinct.groupBy("game_id").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.max(F.coalesce(flags != 1, F.lit(True))).alias("_bad"),
        F.count(F.when(F.col("home_team") == 1, 1)).alias("_home"),
        F.count(F.when(F.col("away_team") == 1, 1)).alias("_away"),
        F.max(F.col("at_bat").isNull() | F.col("hit").isNull()).alias("_null"),
        F.max(F.coalesce(F.col("at_bat") == 0, F.lit(False))).alias("_zero"),
    )
    checked = per_game.join(_known_games(game), "game_id", "left").withColumn(
        "problem",
        first_failure([
            ("unknown_game", F.col("_known").isNull()),
            ("bad_flags", F.col("_bad")),
            ("missing_side", (F.col("_home") == 0) | (F.col("_away") == 0)),
            ("conflicting_side", (F.col("_home") > 1) | (F.col("_away") > 1)),
            ("null_count", F.col("_null")),
            ("zero_at_bat", F.col("_zero")),
        ]),
    )
    return checked.where(F.col("problem").isNotNull()).select(
        "game_id", "n_rows", "n_distinct", "problem")


def team_pitching_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             write: bool = True) -> DataFrame:
    """Games whose pitching rows are incomplete or inconsistent, with the first problem found."""
    problems = pitching_problems(read_table(spark, data_dir, "team_pitching_counts"),
                                 read_table(spark, data_dir, "game"))
    if not (write or out_dir):
        return problems
    target = os.path.join(out_dir or fresh_folder(spark, "team_pitching_validation"), "problems")
    materialize(problems, target)
    return spark.read.parquet(target)


TEAM_PITCHING_VALIDATION_SQL = """
WITH raw AS (SELECT game_id, COUNT(*) AS n_rows FROM team_pitching_counts GROUP BY game_id),
d AS (SELECT DISTINCT * FROM team_pitching_counts),
g AS (
  SELECT game_id, COUNT(*) AS n_distinct,
    bool_or(home_team + away_team <> 1) AS bad,
    SUM(CASE WHEN home_team = 1 THEN 1 ELSE 0 END) AS nh,
    SUM(CASE WHEN away_team = 1 THEN 1 ELSE 0 END) AS na,
    bool_or(at_bat IS NULL OR hit IS NULL) AS nul,
    bool_or(coalesce(at_bat = 0, false)) AS zero
  FROM d GROUP BY game_id
), c AS (
  SELECT g.game_id, CAST(raw.n_rows AS BIGINT) AS n_rows, CAST(g.n_distinct AS BIGINT) AS n_distinct,
    CASE WHEN NOT EXISTS (SELECT 1 FROM game x WHERE x.game_id = g.game_id) THEN 'unknown_game'
         WHEN bad THEN 'bad_flags'
         WHEN nh = 0 OR na = 0 THEN 'missing_side'
         WHEN nh > 1 OR na > 1 THEN 'conflicting_side'
         WHEN nul THEN 'null_count'
         WHEN zero THEN 'zero_at_bat' END AS problem
  FROM g JOIN raw ON raw.game_id = g.game_id
)
SELECT * FROM c WHERE problem IS NOT NULL
"""


def batter_rules(known: F.Column) -> list:
    c = F.col
    return [
        ("unknown_game", known.isNull()),
        ("null_count", c("at_bat").isNull() | c("hit").isNull()),
        ("negative_count", (c("at_bat") < 0) | (c("hit") < 0) | (c("home_run") < 0)
         | (c("walk") < 0) | (c("strikeout") < 0)),
        ("hit_above_at_bat", c("hit") > c("at_bat")),
        ("home_run_above_hit", c("home_run") > c("hit")),
    ]


def validate_batter_rows(batter_counts: DataFrame, game: DataFrame) -> DataFrame:
    """Distinct batter rows, each with the first rule it breaks (``reason``, NULL when clean)."""
    distinct = deal(batter_counts, tasks_for(batter_counts), "game_id").distinct()
    joined = distinct.join(_known_games(game), "game_id", "left")
    return joined.select(*BATTER_COLUMNS, first_failure(batter_rules(F.col("_known"))).alias("reason"))


def batter_counts_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             write: bool = True) -> DataFrame:
    """Quarantined distinct batter rows with the reason they fail.

    Unless ``write`` is off and no ``out_dir`` is given, the clean rows, the quarantined rows and
    a one-row count of dropped exact repeats are written as tables.
    """
    bc = read_table(spark, data_dir, "batter_counts")
    checked = validate_batter_rows(bc, read_table(spark, data_dir, "game"))
    if not (write or out_dir):
        return checked.where(F.col("reason").isNotNull())
    out_dir = out_dir or fresh_folder(spark, "batter_counts_validation")
    materialize(checked, os.path.join(out_dir, "checked"))
    stored = spark.read.parquet(os.path.join(out_dir, "checked"))
    materialize(stored.where(F.col("reason").isNull()).drop("reason"), os.path.join(out_dir, "clean"))
    materialize(stored.where(F.col("reason").isNotNull()), os.path.join(out_dir, "quarantine"))
    n_rows, n_distinct = bc.count(), stored.count()
    repeats = spark.createDataFrame([(n_rows, n_distinct, n_rows - n_distinct)],
                                    "n_rows long, n_distinct long, repeats_dropped long")
    materialize(repeats, os.path.join(out_dir, "repeats"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


BATTER_COUNTS_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM batter_counts),
c AS (
  SELECT d.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM game g WHERE g.game_id = d.game_id) THEN 'unknown_game'
         WHEN at_bat IS NULL OR hit IS NULL THEN 'null_count'
         WHEN at_bat < 0 OR hit < 0 OR home_run < 0 OR walk < 0 OR strikeout < 0 THEN 'negative_count'
         WHEN hit > at_bat THEN 'hit_above_at_bat'
         WHEN home_run > hit THEN 'home_run_above_hit' END AS reason
  FROM d
)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batter-game keys with several raw rows, and how many of those rows differ."""
    return duplicate_keys(read_table(spark, data_dir, "batter_counts"), ["batter", "game_id"])


DUPLICATE_KEY_REPORT_SQL = """
WITH d AS (SELECT batter, game_id, team_id, at_bat, hit, home_run, walk, strikeout, loaded_at,
                  COUNT(*) AS c
           FROM batter_counts GROUP BY ALL)
SELECT batter, game_id, CAST(SUM(c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_distinct
FROM d GROUP BY batter, game_id HAVING SUM(c) > 1
"""
