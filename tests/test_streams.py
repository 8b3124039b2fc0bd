"""Streams that stop and go on: the tables equal the batch results over all rows. The rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from featurelab.sources.schemas import SCHEMAS
from featurelab.streaming.scores import scores_from_stream

START = dt.datetime(2012, 1, 1, 19)


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    """A folder with the three feeds and their games; rows come late, twice and with gaps."""
    rng, folder = random.Random(4), str(tmp_path_factory.mktemp("season"))
    day = lambda g: START + dt.timedelta(days=5 * g)
    games = [(g, None if g % 17 == 0 else day(g), 1, 2, "L01", "R", "final", None, None) for g in range(60)]
    batters = [(b, g, 1, rng.choice([None, 0, 3, 4]), rng.choice([None, 0, 1, 2]), 0, 0, 0, day(g) + dt.timedelta(days=rng.choice([0, 0, 40])))
               for g in range(63) for b in (1, 2, 2, 999) if rng.random() < 0.8]
    pitching = [(g, 1 + away, 1 - away, away, 30, 28, 7, 1, 2, 5, 0, 4, 1, day(g) + dt.timedelta(days=rng.choice([0, 30])))
                for g in range(60) for away in (0, 1) if rng.random() < 0.9]
    reports = [(g, n, 2, 5, 6, rng.choice("HAh"), day(g) + dt.timedelta(hours=5 * n)) for g in range(55) for n in (1, 2) if rng.random() < 0.8]
    for name, rows in (("game", games), ("batter_counts", batters + batters[::9]), ("team_pitching_counts", pitching + pitching[::7]),
                       ("boxscore", reports + reports[::5])):
        names = {"game": "game_id local_date home_team_id away_team_id league_code game_type status attendance notes",
                 "batter_counts": "batter game_id team_id at_bat hit home_run walk strikeout loaded_at",
                 "team_pitching_counts": "game_id team_id home_team away_team plate_appearance at_bat hit home_run walk strikeout "
                                         "triple_play flyout grounded_into_dp loaded_at",
                 "boxscore": "game_id home_runs away_runs home_hits away_hits winner_home_or_away updated_at"}[name].split()
        schema = SCHEMAS[name]
        table = [tuple(dict(zip(names, r))[f] for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def in_two_runs(spark, season, tmp_path, feeds, run):
    """The stream's table after the older half of each feed has been processed, and then the rest."""
    for later in (False, True):
        for name, time in feeds.items():
            rows = spark.read.parquet(os.path.join(season, f"{name}.parquet"))
            middle = START + dt.timedelta(days=150)
            half = rows.where(rows[time] >= middle) if later else rows.where(rows[time] < middle)
            half.repartition(2, "game_id").write.mode("append").parquet(str(tmp_path / name))
        table = run()
        if not later:
            assert table.count() > 0
    return sorted(map(tuple, table.collect()), key=str)


def test_scores_follow_the_stream_across_a_restart(spark, season, tmp_path):
    run = lambda: scores_from_stream(spark, str(tmp_path / "boxscore"), str(tmp_path / "out"))
    found = in_two_runs(spark, season, tmp_path, {"boxscore": "updated_at"}, run)
    reports = spark.read.parquet(os.path.join(season, "boxscore.parquet")).toPandas()
    latest = reports.sort_values("updated_at").groupby("game_id").last()
    assert [r[0] for r in sorted(found)] == sorted(latest.index)
    assert all(r[1] == latest.loc[r[0], "home_runs"] for r in found)
