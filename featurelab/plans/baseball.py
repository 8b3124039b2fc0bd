"""Batting-average, team-form and training-table jobs over the baseball feeds.

Tables: ``batter_counts`` (one row per batter and game, with exact repeats and a
hot placeholder batter), ``game``, ``team_pitching_counts`` and ``boxscore``.
Every job first drops exact repeats; jobs that need a game date join to
``game`` (which has one row per game id).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.exprs import ratio
from featurelab.operators import matchup as mu
from featurelab.operators import rates
from featurelab.operators.order import busy_values, deal, tasks_for
from featurelab.sources.sinks import export_delimited, fresh_folder, materialize
from featurelab.sources.tables import read_table

DAYS = 100
PITCHING_SUMS = ["plate_appearance", "at_bat", "hit", "home_run", "walk", "strikeout"]


# ---------------------------------------------------------------------------
# inputs


def distinct_batter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batter rows, hash-partitioned by game id.

    One shuffle serves the de-duplication, the per-game aggregates and the join
    to ``game``, because each of them is clustered on game id.
    """
    rows = read_table(spark, data_dir, "batter_counts")
    return deal(rows, tasks_for(rows), "game_id").distinct()


def batter_tasks(spark: SparkSession, data_dir: str) -> int:
    """The number of tasks for the batter feed."""
    return tasks_for(read_table(spark, data_dir, "batter_counts"))


def batter_games(spark: SparkSession, data_dir: str, dated_only: bool = True) -> DataFrame:
    """Distinct batter rows with their game's calendar date (``local_date``).

    The games are dealt like the rows, so that no task holds all of them.
    """
    game = read_table(spark, data_dir, "game").hint("shuffle_hash")
    return rates.attach_event_date(distinct_batter_rows(spark, data_dir), game,
                                   dated_only=dated_only)


def distinct_pitching_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "team_pitching_counts")
    return deal(rows, tasks_for(rows), "game_id").distinct()


# ---------------------------------------------------------------------------
# batting averages


def batter_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct batter row with its game date; rows of unknown games are dropped."""
    return batter_games(spark, data_dir, dated_only=False)


BATTER_GAME_DATES_SQL = """
SELECT bc.*, CAST(g.local_date AS DATE) AS local_date
FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id
"""


def lifetime_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter: hits and at-bats over distinct rows with at_bat > 0, and their ratio."""
    bc = read_table(spark, data_dir, "batter_counts").distinct()
    return rates.lifetime_rate(bc, "batter", "hit", "at_bat", "hits", "at_bats", "hist_avg")


LIFETIME_BATTING_AVERAGE_SQL = """
SELECT batter, CAST(SUM(hit) AS BIGINT) AS hits, CAST(SUM(at_bat) AS BIGINT) AS at_bats,
       CAST(SUM(hit) AS DOUBLE) / SUM(at_bat) AS hist_avg
FROM (SELECT DISTINCT * FROM batter_counts) WHERE at_bat > 0 GROUP BY batter
"""


def annual_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter and calendar year of the game: hits, at-bats and their ratio (at_bat > 0)."""
    b = batter_games(spark, data_dir, dated_only=False)
    return rates.annual_rate(b, "batter", "local_date", "hit", "at_bat", year_out="game_year",
                             num_out="hits", den_out="at_bats", rate_out="annual_avg")


ANNUAL_BATTING_AVERAGE_SQL = """
SELECT bc.batter, CAST(year(g.local_date) AS INTEGER) AS game_year,
       CAST(SUM(hit) AS BIGINT) AS hits, CAST(SUM(at_bat) AS BIGINT) AS at_bats,
       CAST(SUM(hit) AS DOUBLE) / SUM(at_bat) AS annual_avg
FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id
WHERE bc.at_bat > 0
GROUP BY 1, 2
"""


def rolling_batting_average(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Per batter and game: hits / at-bats over all the batter's rows of the previous ``days`` days."""
    b = batter_games(spark, data_dir)
    return rates.rolling_rate(b, "batter", "local_date", "hit", "at_bat", days,
                              event="game_id", out="rolling_ba", tasks=batter_tasks(spark, data_dir))


# The oracle is an interval self-join, a different route from the window.
ROLLING_BATTING_AVERAGE_SQL = """
WITH b AS (
  SELECT bc.*, CAST(g.local_date AS DATE) AS day
  FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id
  WHERE g.local_date IS NOT NULL
), k AS (SELECT DISTINCT batter, game_id, day FROM b)
SELECT k.batter, k.game_id, k.day AS local_date,
       CAST(SUM(h.hit) AS DOUBLE) / NULLIF(SUM(h.at_bat), 0) AS rolling_ba
FROM k JOIN b h ON h.batter = k.batter AND h.day BETWEEN k.day - 100 AND k.day - 1
GROUP BY k.batter, k.game_id, k.day
"""


def daily_rolling_batting_average(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Per batter and game day: the trailing average over earlier rows with at-bats."""
    b = batter_games(spark, data_dir)
    return rates.rolling_rate(b, "batter", "local_date", "hit", "at_bat", days,
                              history_where=F.col("at_bat") > 0, out="roll_100_stat", tasks=batter_tasks(spark, data_dir))


DAILY_ROLLING_BATTING_AVERAGE_SQL = """
WITH b AS (
  SELECT bc.*, CAST(g.local_date AS DATE) AS day
  FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id
  WHERE g.local_date IS NOT NULL
), k AS (SELECT DISTINCT batter, day FROM b)
SELECT k.batter, k.day AS local_date,
       CAST(SUM(h.hit) AS DOUBLE) / SUM(h.at_bat) AS roll_100_stat
FROM k JOIN b h ON h.batter = k.batter AND h.at_bat > 0
     AND h.day BETWEEN k.day - 100 AND k.day - 1
GROUP BY k.batter, k.day
"""


def batting_average_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           days: int = DAYS) -> DataFrame:
    """Write the batter-game, lifetime, annual, daily and per-game rolling tables.

    Each write replaces the earlier table.  Returns the per-game rolling
    averages (``avg_100_stats``) read back from storage.
    """
    out_dir = out_dir or fresh_folder(spark, "batting_average_tables")
    game = read_table(spark, data_dir, "game")
    distinct_rows = distinct_batter_rows(spark, data_dir)
    batter_game = rates.attach_event_date(distinct_rows, game)
    materialize(batter_game, os.path.join(out_dir, "batter_game"))
    bg = spark.read.parquet(os.path.join(out_dir, "batter_game"))
    hist = rates.lifetime_rate(distinct_rows, "batter", "hit", "at_bat", "hits", "at_bats",
                               "Historical_Batting_Avg")
    materialize(hist, os.path.join(out_dir, "hist_bat_avg"))
    dated = bg.where(F.col("local_date").isNotNull())
    annual = rates.annual_rate(dated, "batter", "local_date", "hit", "at_bat", year_out="Game_Year",
                               num_out="hits", den_out="at_bats", rate_out="Annual_Batting_Avg")
    materialize(annual, os.path.join(out_dir, "annual_bat_avg"))
    with_ab = F.col("at_bat") > 0
    daily = rates.rolling_rate(dated, "batter", "local_date", "hit", "at_bat", days,
                               history_where=with_ab, out="roll_100_stat", tasks=batter_tasks(spark, data_dir))
    materialize(daily, os.path.join(out_dir, "diff_100_stats"))
    # All games of a batter's day share the day's average.
    per_game = dated.select("batter", "game_id", "local_date").distinct().join(
        spark.read.parquet(os.path.join(out_dir, "diff_100_stats")), ["batter", "local_date"])
    materialize(per_game.select("batter", "game_id", "roll_100_stat"),
                os.path.join(out_dir, "avg_100_stats"))
    return spark.read.parquet(os.path.join(out_dir, "avg_100_stats"))


BATTING_AVERAGE_TABLES_SQL = """
WITH b AS (
  SELECT bc.*, CAST(g.local_date AS DATE) AS day
  FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id
  WHERE g.local_date IS NOT NULL
), k AS (SELECT DISTINCT batter, game_id, day FROM b)
SELECT k.batter, k.game_id, CAST(SUM(h.hit) AS DOUBLE) / SUM(h.at_bat) AS roll_100_stat
FROM k JOIN b h ON h.batter = k.batter AND h.at_bat > 0
     AND h.day BETWEEN k.day - 100 AND k.day - 1
GROUP BY k.batter, k.game_id
"""


def latest_dated_game(spark: SparkSession, data_dir: str) -> int | None:
    """The batter-feed game with the latest date (ties to the lowest id): a default export target."""
    played = read_table(spark, data_dir, "batter_counts").select("game_id").distinct()
    row = (rates.attach_event_date(played, read_table(spark, data_dir, "game"), dated_only=True)
           .orderBy(F.col("local_date").desc(), F.col("game_id").asc()).first())
    return None if row is None else int(row["game_id"])


def single_game_rolling_export(spark: SparkSession, data_dir: str, game_id: int | None = None,
                               out_dir: str | None = None, days: int = DAYS) -> DataFrame:
    """Trailing averages of the batters of one game, saved and exported as tab-separated text.

    Source tables are copied only if the copies do not exist yet; the result
    table is replaced on each run; the export is ordered by batter, with a
    header line and NULL for nulls.  Without ``game_id`` the latest dated game
    of the batter feed is used.
    """
    out_dir = out_dir or fresh_folder(spark, "single_game_rolling_export")
    for name in ("batter_counts", "game"):
        materialize(read_table(spark, data_dir, name), os.path.join(out_dir, "source", name),
                    if_absent=True)
    src = os.path.join(out_dir, "source")
    if game_id is None:
        game_id = latest_dated_game(spark, data_dir)
    bc = spark.read.parquet(os.path.join(src, "batter_counts"))
    bc = deal(bc, tasks_for(bc), "game_id").distinct()
    game = spark.read.parquet(os.path.join(src, "game"))
    b = rates.attach_event_date(bc, game, dated_only=True)
    result = rates.rolling_rate_at(b, "batter", "local_date", "hit", "at_bat", "game_id",
                                   game_id if game_id is not None else -1, days, out="rolling_ba")
    target = os.path.join(out_dir, "rolling_game")
    materialize(result, target)
    stored = spark.read.parquet(target)
    export_delimited(stored, os.path.join(out_dir, "export"), order_by=["batter"])
    return stored


SINGLE_GAME_ROLLING_EXPORT_SQL = """
WITH b AS (
  SELECT bc.*, CAST(g.local_date AS DATE) AS day
  FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id
  WHERE g.local_date IS NOT NULL
), target AS (SELECT game_id, day FROM b ORDER BY day DESC, game_id ASC LIMIT 1),
k AS (SELECT DISTINCT b.batter, b.game_id, b.day FROM b JOIN target t ON b.game_id = t.game_id)
SELECT k.batter, k.game_id, k.day AS local_date,
       CAST(SUM(h.hit) AS DOUBLE) / NULLIF(SUM(h.at_bat), 0) AS rolling_ba
FROM k JOIN b h ON h.batter = k.batter AND h.day BETWEEN k.day - 100 AND k.day - 1
GROUP BY k.batter, k.game_id, k.day
"""


# ---------------------------------------------------------------------------
# team form and training tables


def trailing_team_pitching_sums(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Per team and game: row count and sums of pitching counts over the team's previous ``days`` days."""
    t = rates.attach_event_date(distinct_pitching_rows(spark, data_dir),
                                read_table(spark, data_dir, "game"), dated_only=True)
    sums = rates.trailing_sums(t, "team_id", "local_date", PITCHING_SUMS, days, event="game_id",
                               keep_empty=True, count_out="n_prior")
    return sums.select("team_id", "game_id", "local_date", "n_prior", *PITCHING_SUMS)


TRAILING_TEAM_PITCHING_SUMS_SQL = """
WITH t AS (
  SELECT p.*, CAST(g.local_date AS DATE) AS day
  FROM (SELECT DISTINCT * FROM team_pitching_counts) p JOIN game g ON g.game_id = p.game_id
  WHERE g.local_date IS NOT NULL
), k AS (SELECT DISTINCT team_id, game_id, day FROM t)
SELECT k.team_id, k.game_id, k.day AS local_date, CAST(COUNT(h.team_id) AS BIGINT) AS n_prior,
  CAST(SUM(h.plate_appearance) AS BIGINT) AS plate_appearance, CAST(SUM(h.at_bat) AS BIGINT) AS at_bat,
  CAST(SUM(h.hit) AS BIGINT) AS hit, CAST(SUM(h.home_run) AS BIGINT) AS home_run,
  CAST(SUM(h.walk) AS BIGINT) AS walk, CAST(SUM(h.strikeout) AS BIGINT) AS strikeout
FROM k LEFT JOIN t h ON h.team_id = k.team_id AND h.day BETWEEN k.day - 100 AND k.day - 1
GROUP BY k.team_id, k.game_id, k.day
"""

MATCHUP_NAMES = ["PA", "BA", "H", "HR", "BB", "K", "TP", "Flyout", "GIDP"]
MATCHUP_COLUMNS = (
    ["game_id"]
    + [f"home_{m}" for m in ["team"] + MATCHUP_NAMES]
    + [f"away_{m}" for m in ["team"] + MATCHUP_NAMES]
    + ["local_date", "HomeTeamWins"]
)


def matchup_measures() -> dict:
    """Side measures of the training table: counts as stored and the batting average."""
    return {
        "PA": F.col("plate_appearance"),
        "BA": ratio("hit", "at_bat"),
        "H": F.col("hit"),
        "HR": F.col("home_run"),
        "BB": F.col("walk"),
        "K": F.col("strikeout"),
        "TP": F.col("triple_play"),
        "Flyout": F.col("flyout"),
        "GIDP": F.col("grounded_into_dp"),
    }


def build_matchup_table(pitching: DataFrame, game: DataFrame, boxscore: DataFrame) -> DataFrame:
    """The training table from distinct pitching rows, games and score reports."""
    return mu.matchup_table(pitching, game, boxscore, measures=matchup_measures()).select(
        *MATCHUP_COLUMNS)


def matchup_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           write: bool = True) -> DataFrame:
    """One row per game: both teams' pitching measures, the date and the home-win label.

    Unless ``write`` is off and no ``out_dir`` is given, the table is written ordered by game id,
    replacing an earlier one, and read back.
    """
    table = build_matchup_table(distinct_pitching_rows(spark, data_dir),
                                read_table(spark, data_dir, "game"),
                                read_table(spark, data_dir, "boxscore"))
    if not (write or out_dir):
        return table
    target = os.path.join(out_dir or fresh_folder(spark, "matchup_training_table"), "model_data")
    materialize(table.orderBy("game_id"), target)
    return spark.read.parquet(target)


MATCHUP_TRAINING_TABLE_SQL = """
WITH t AS (SELECT DISTINCT * FROM team_pitching_counts),
side AS (
  SELECT game_id, home_team AS is_home, away_team AS is_away, team_id AS team,
    plate_appearance AS PA, CAST(hit AS DOUBLE) / NULLIF(at_bat, 0) AS BA, hit AS H,
    home_run AS HR, walk AS BB, strikeout AS K, triple_play AS TP, flyout AS Flyout,
    grounded_into_dp AS GIDP,
    row_number() OVER (PARTITION BY game_id, home_team, away_team ORDER BY team_id) AS rn
  FROM t
),
lab AS (
  SELECT game_id, CASE WHEN upper(trim(arg_max(winner_home_or_away, updated_at))) = 'H'
                  THEN 1 ELSE 0 END AS HomeTeamWins
  FROM boxscore GROUP BY game_id
)
SELECT h.game_id,
  h.team AS home_team, h.PA AS home_PA, h.BA AS home_BA, h.H AS home_H, h.HR AS home_HR,
  h.BB AS home_BB, h.K AS home_K, h.TP AS home_TP, h.Flyout AS home_Flyout, h.GIDP AS home_GIDP,
  a.team AS away_team, a.PA AS away_PA, a.BA AS away_BA, a.H AS away_H, a.HR AS away_HR,
  a.BB AS away_BB, a.K AS away_K, a.TP AS away_TP, a.Flyout AS away_Flyout, a.GIDP AS away_GIDP,
  CAST(g.local_date AS DATE) AS local_date, CAST(l.HomeTeamWins AS INTEGER) AS HomeTeamWins
FROM side h JOIN side a ON a.game_id = h.game_id AND a.is_away = 1 AND a.rn = 1
JOIN game g ON g.game_id = h.game_id
JOIN lab l ON l.game_id = h.game_id
WHERE h.is_home = 1 AND h.rn = 1
"""


def game_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported game: 1 when its latest report names the home side the winner, else 0."""
    return mu.outcome_labels(read_table(spark, data_dir, "boxscore"))


GAME_OUTCOME_LABELS_SQL = """
SELECT game_id, CAST(CASE WHEN upper(trim(arg_max(winner_home_or_away, updated_at))) = 'H'
                     THEN 1 ELSE 0 END AS INTEGER) AS HomeTeamWins
FROM boxscore GROUP BY game_id
"""


def boxscore_current_scores(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current score row per game: its latest report, a boolean home win and the report count.

    The reports are merged into ``table``, which may hold earlier ones; by default it is a new one.
    """
    table = table or fresh_folder(spark, "boxscore_current_scores")
    mu.upsert_reports(read_table(spark, data_dir, "boxscore"), table)
    return mu.current_scores(spark.read.parquet(table))


BOXSCORE_CURRENT_SCORES_SQL = """
WITH d AS (SELECT DISTINCT * FROM boxscore),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn,
             count(*) OVER (PARTITION BY game_id) AS n_reports FROM d)
SELECT game_id, home_runs, away_runs, home_hits, away_hits, winner_home_or_away, updated_at,
  CASE WHEN upper(trim(winner_home_or_away)) = 'H' THEN true
       WHEN upper(trim(winner_home_or_away)) = 'A' THEN false END AS home_win,
  CAST(n_reports AS BIGINT) AS n_reports
FROM r WHERE rn = 1
"""


def pregame_matchup_features(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Training table whose features are both teams' form over the ``days`` days before the game."""
    game = read_table(spark, data_dir, "game")
    t = distinct_pitching_rows(spark, data_dir)
    dated = rates.attach_event_date(t, game, dated_only=True)
    form = rates.trailing_sums(dated, "team_id", "local_date", PITCHING_SUMS, days,
                               event="game_id", keep_empty=True, count_out="n_prior")
    rows = dated.select("game_id", "team_id", "home_team", "away_team").join(
        form.drop("local_date"), ["team_id", "game_id"], "inner")
    measures = {
        "games_100": F.col("n_prior"),
        "BA_100": ratio("hit", "at_bat"),
        "BB_100": ratio("walk", "plate_appearance"),
        "K_100": ratio("strikeout", "plate_appearance"),
        "HR_100": ratio("home_run", "plate_appearance"),
    }
    sides = mu.pair_sides(rows, "game_id", {"home": "home_team", "away": "away_team"}, "team_id",
                          measures)
    dates = game.select("game_id", F.to_date("local_date").alias("local_date")).where(
        F.col("local_date").isNotNull())
    labels = mu.outcome_labels(read_table(spark, data_dir, "boxscore"))
    cols = (["game_id", "local_date", "home_team", "away_team"]
            + [f"home_{m}" for m in measures] + [f"away_{m}" for m in measures] + ["HomeTeamWins"])
    return sides.join(dates, "game_id").join(labels, "game_id").select(*cols)


PREGAME_MATCHUP_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT p.*, CAST(g.local_date AS DATE) AS day
           FROM team_pitching_counts p JOIN game g ON g.game_id = p.game_id
           WHERE g.local_date IS NOT NULL),
form AS (
  SELECT k.game_id, k.team_id, k.home_team, k.away_team, k.day, COUNT(h.team_id) AS n,
    CAST(SUM(h.hit) AS DOUBLE) / NULLIF(SUM(h.at_bat), 0) AS ba,
    CAST(SUM(h.walk) AS DOUBLE) / NULLIF(SUM(h.plate_appearance), 0) AS bb,
    CAST(SUM(h.strikeout) AS DOUBLE) / NULLIF(SUM(h.plate_appearance), 0) AS k,
    CAST(SUM(h.home_run) AS DOUBLE) / NULLIF(SUM(h.plate_appearance), 0) AS hr,
    row_number() OVER (PARTITION BY k.game_id, k.home_team, k.away_team ORDER BY k.team_id) AS rn
  FROM t k LEFT JOIN t h ON h.team_id = k.team_id AND h.day BETWEEN k.day - 100 AND k.day - 1
  GROUP BY k.game_id, k.team_id, k.home_team, k.away_team, k.day
),
lab AS (
  SELECT game_id, CASE WHEN upper(trim(arg_max(winner_home_or_away, updated_at))) = 'H'
                  THEN 1 ELSE 0 END AS HomeTeamWins
  FROM boxscore GROUP BY game_id
)
SELECT h.game_id, h.day AS local_date, h.team_id AS home_team, a.team_id AS away_team,
  CAST(h.n AS BIGINT) AS home_games_100, h.ba AS home_BA_100, h.bb AS home_BB_100,
  h.k AS home_K_100, h.hr AS home_HR_100,
  CAST(a.n AS BIGINT) AS away_games_100, a.ba AS away_BA_100, a.bb AS away_BB_100,
  a.k AS away_K_100, a.hr AS away_HR_100, CAST(l.HomeTeamWins AS INTEGER) AS HomeTeamWins
FROM form h JOIN form a ON a.game_id = h.game_id AND a.away_team = 1 AND a.rn = 1
JOIN lab l ON l.game_id = h.game_id
WHERE h.home_team = 1 AND h.rn = 1
"""


def rolling_batting_average_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = DAYS) -> DataFrame:
    """The rolling average as one entry point: read, keep the joined input on disk, run the
    saved pipeline stage, show previews, and write the result.

    The batter-game input is persisted to disk because both previews and the
    stage read it; the stage is saved and reloaded from ``out_dir`` so the
    same computation can be rerun with another ``days``.
    """
    from pyspark import StorageLevel
    from pyspark.ml import Pipeline, PipelineModel

    from featurelab.operators.stages import RollingRate

    out_dir = out_dir or fresh_folder(spark, "rolling_batting_average")
    b = batter_games(spark, data_dir).persist(StorageLevel.DISK_ONLY)
    b.createOrReplaceTempView("batter_game")
    b.orderBy("batter", "game_id").show(25)
    model = Pipeline(stages=[RollingRate(days=days)]).fit(b)
    model.write().overwrite().save(os.path.join(out_dir, "pipeline"))
    result = PipelineModel.load(os.path.join(out_dir, "pipeline")).transform(b)
    materialize(result, os.path.join(out_dir, "rolling"))
    b.unpersist()
    stored = spark.read.parquet(os.path.join(out_dir, "rolling"))
    stored.orderBy("batter", "game_id").show(25)
    return stored


def lookback_span_study(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (7, 15, 30, 60, 100, 200, 365, 1000)) -> DataFrame:
    """How well the trailing average over each number of days foretells a batter's next game.

    One row per span. ``coverage`` is the share of batter rows with at-bats that have an average. ``error`` is the
    mean squared error per at-bat, over the ``n_scored`` rows for which all spans have an average.
    """
    eligible = (F.col("at_bat") > 0) & F.col("hit").between(0, F.col("at_bat"))
    if_eligible = lambda c: F.coalesce(F.sum(F.when(eligible, c)), F.lit(0)).cast("long")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    # All rows of a batter's day share one average, so their sums are enough to score it.
    tasks = batter_tasks(spark, data_dir)
    daily = deal(batter_games(spark, data_dir), tasks, "batter", "local_date").groupBy("batter", "local_date").agg(
        total("hit").alias("hits"), total("at_bat").alias("at_bats"), F.count("hit").alias("hit_rows"),
        if_eligible(F.lit(1)).alias("n"), if_eligible(F.col("hit")).alias("scored_hits"), if_eligible(F.col("at_bat")).alias("scored_at_bats"))
    sums = rates.span_sums(deal(daily, tasks, "batter"), "batter", "local_date", ["hits", "at_bats", "hit_rows"], spans)
    average = {k: F.when(F.col(f"hit_rows_{k}") > 0, ratio(f"hits_{k}", f"at_bats_{k}")) for k in spans}
    rows = sums.where("n > 0").select("n", "scored_hits", "scored_at_bats", F.lit(True).alias("all"), *[p.alias(f"p_{k}") for k, p in average.items()])
    scored = reduce(lambda a, b: a & b, [F.col(f"p_{k}").isNotNull() for k in spans])
    missed = lambda p: F.col("scored_hits") * F.pow(1 - p, 2) + (F.col("scored_at_bats") - F.col("scored_hits")) * F.pow(p, 2)
    found = rows.agg(
        F.sum("n").alias("n"), total(F.when(scored, F.col("n"))).alias("n_scored"), F.sum(F.when(scored, F.col("scored_at_bats"))).alias("at_bats"),
        *[total(F.when(F.col(f"p_{k}").isNotNull(), F.col("n"))).alias(f"covered_{k}") for k in spans],
        *[F.sum(F.when(scored, missed(F.col(f"p_{k}")))).alias(f"missed_{k}") for k in spans])
    per_span = [F.struct(F.lit(k).alias("span_days"), ratio(f"covered_{k}", "n").alias("coverage"), F.col("n_scored"),
                         ratio(f"missed_{k}", "at_bats").alias("error")) for k in spans]
    return found.select(F.explode(F.array(*per_span)).alias("s")).select("s.*")


LOOKBACK_SPAN_STUDY_SQL = """
WITH b AS (
  SELECT bc.*, CAST(g.local_date AS DATE) AS day, row_number() OVER () AS id
  FROM (SELECT DISTINCT * FROM batter_counts) bc JOIN game g ON g.game_id = bc.game_id WHERE g.local_date IS NOT NULL
), e AS (SELECT * FROM b WHERE at_bat > 0 AND hit BETWEEN 0 AND at_bat),
spans AS (SELECT unnest([7, 15, 30, 60, 100, 200, 365, 1000]) AS k),
p AS (
  SELECT e.id, s.k, e.hit, e.at_bat,
    (SELECT CAST(SUM(h.hit) AS DOUBLE) / NULLIF(SUM(h.at_bat), 0) FROM b h
     WHERE h.batter = e.batter AND h.day BETWEEN e.day - s.k AND e.day - 1) AS p
  FROM e, spans s
), f AS (SELECT *, COUNT(p) OVER (PARTITION BY id) = 8 AS scored FROM p)
SELECT CAST(k AS INTEGER) AS span_days, COUNT(p) / COUNT(*) AS coverage, COUNT(*) FILTER (scored) AS n_scored,
  SUM(hit * power(1 - p, 2) + (at_bat - hit) * power(p, 2)) FILTER (scored) / SUM(at_bat) FILTER (scored) AS error
FROM f GROUP BY k
"""


def lineup_form_features(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = DAYS) -> DataFrame:
    """Per dated game and side: batters in the lineup, those with a trailing average, and its mean.

    The table replaces an earlier one in ``out_dir`` and is read back.
    """
    out_dir = out_dir or fresh_folder(spark, "lineup_form_features")
    players = batter_games(spark, data_dir).groupBy("game_id", "batter", "team_id", "local_date").agg(
        F.sum("hit").alias("hit"), F.sum("at_bat").alias("at_bat"))
    busy = busy_values(read_table(spark, data_dir, "batter_counts"), "batter")
    lineups = rates.rated_rows(players, "batter", "local_date", "hit", "at_bat", days, busy, batter_tasks(spark, data_dir), "rolling_ba")
    lineups = lineups.groupBy("game_id", "team_id").agg(
        F.count("*").alias("batters"), F.count("rolling_ba").alias("rated"), F.avg("rolling_ba").alias("form"))
    materialize(lineups, os.path.join(out_dir, "lineups"))
    lineups = spark.read.parquet(os.path.join(out_dir, "lineups"))
    out = read_table(spark, data_dir, "game").where("local_date is not null").select(
        "game_id", F.to_date("local_date").alias("local_date"), "home_team_id", "away_team_id")
    for side in ("home", "away"):
        names = [F.col(c).alias(f"{side}_{c}") for c in ("batters", "rated", "form")]
        out = out.join(lineups.select("game_id", F.col("team_id").alias(f"{side}_team_id"), *names),
                       ["game_id", f"{side}_team_id"], "left")
    out = out.na.fill(0, ["home_batters", "home_rated", "away_batters", "away_rated"]).select(
        "game_id", "local_date", "home_batters", "home_rated", "home_form", "away_batters", "away_rated", "away_form")
    materialize(out, os.path.join(out_dir, "features"))
    return spark.read.parquet(os.path.join(out_dir, "features"))


# The trailing averages come from the interval self-join.
LINEUP_FORM_FEATURES_SQL = f"""
WITH r AS ({ROLLING_BATTING_AVERAGE_SQL}),
l AS (SELECT DISTINCT game_id, team_id, batter FROM batter_counts),
t AS (SELECT l.game_id, l.team_id, COUNT(*) AS batters, COUNT(r.rolling_ba) AS rated, AVG(r.rolling_ba) AS form
      FROM l LEFT JOIN r ON r.batter = l.batter AND r.game_id = l.game_id GROUP BY 1, 2)
SELECT g.game_id, CAST(g.local_date AS DATE) AS local_date,
  coalesce(h.batters, 0) AS home_batters, coalesce(h.rated, 0) AS home_rated, h.form AS home_form,
  coalesce(a.batters, 0) AS away_batters, coalesce(a.rated, 0) AS away_rated, a.form AS away_form
FROM game g LEFT JOIN t h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
LEFT JOIN t a ON a.game_id = g.game_id AND a.team_id = g.away_team_id
WHERE g.local_date IS NOT NULL
"""
