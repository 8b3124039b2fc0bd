"""Current score of each game from a stream of score reports.

Spark keeps each game's latest report and its report times as streaming state. A
micro-batch emits only the games that it touched, and these rows are written to the
batch's own folder. So a batch costs as much as its reports, and a batch that is run
again after a failure replaces its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.matchup import home_win
from featurelab.sources.schemas import SCHEMAS
from featurelab.streaming.changes import follow, newest, write_changes


def scores_from_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process the report files that arrived in ``source_dir`` and return the table of current scores.

    Progress is saved in ``out_dir``; a later run with the same folder goes on from there.
    """
    reports = spark.readStream.schema(SCHEMAS["boxscore"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    report = F.struct(*[c for c in reports.columns if c != "game_id"])
    latest = reports.groupBy("game_id").agg(F.max_by(report, "updated_at").alias("report"),
                                            F.size(F.collect_set("updated_at")).cast("long").alias("n_reports"))
    follow(latest, out_dir, lambda rows, batch: write_changes(rows, os.path.join(out_dir, "changes"), batch))
    return current_table(spark, out_dir)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per game: its newest change."""
    current = newest(spark.read.parquet(os.path.join(out_dir, "changes")), ["game_id"])
    return current.select("game_id", "report.*", home_win("report.winner_home_or_away").alias("home_win"), "n_reports")
