"""The training table that follows two streams: pitching rows and score reports arrive late, twice or never.

The state of a game is its set of pitching rows and its latest report. A game appears once
both sides and a report have arrived; a later report replaces the label.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.schemas import SCHEMAS
from featurelab.streaming.changes import follow, newest, write_changes


def run_matchup_stream(spark: SparkSession, pitching_dir: str, boxscore_dir: str, game: DataFrame, out_dir: str,
                       build: Callable[[DataFrame, DataFrame, DataFrame], DataFrame], files_per_batch: int = 1) -> DataFrame:
    """Process the files of both feeds that arrived and return the current training table.

    ``build`` makes the table's rows from pitching rows, games and reports.
    """
    feed = lambda name, folder: (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
                                 .parquet(folder))
    sides = feed("team_pitching_counts", pitching_dir)
    reports = feed("boxscore", boxscore_dir)
    both = sides.select("game_id", F.struct(*sides.columns).alias("side")).unionByName(
        reports.select("game_id", F.struct(*reports.columns).alias("report")), allowMissingColumns=True)
    states = both.groupBy("game_id").agg(F.collect_set("side").alias("sides"), F.max_by("report", "report.updated_at").alias("report"))
    folder = os.path.join(out_dir, "games")

    def update(changed: DataFrame, batch: int) -> None:
        changed = changed.where("report IS NOT NULL AND size(sides) > 1").persist()
        write_changes(build(changed.select(F.explode("sides").alias("s")).select("s.*"), game, changed.select("report.*")), folder, batch)
        changed.unpersist()

    follow(states, out_dir, update)
    table = spark.read.parquet(folder)
    return newest(table, ["game_id"]).select([c for c in table.columns if c != "batch"])
