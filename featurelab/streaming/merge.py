"""Idempotent merges of newly arrived rows into lifetime and annual batting averages.

The store keeps partial sums by arrival date. Exact repeats of a row carry the same
arrival time, so they fall on the same date. Merging replaces the sums of the dates in
the batch and reads no other, so it costs as much as the batch, and merging a date again
or in another order changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.exprs import ratio

SUMS = "arrival_sums"
SCHEMA = "batter long, known_game boolean, game_year int, hits long, at_bats long, arrived date"


def merge_arrivals(batch: DataFrame, game: DataFrame, out_dir: str) -> None:
    """Merge all rows of one or more arrival dates into the store in ``out_dir``.

    Each date in ``batch`` must be complete: its earlier sums are replaced.
    """
    games = game.select("game_id", F.year("local_date").alias("game_year"), F.lit(True).alias("known_game"))
    rows = batch.distinct().where("at_bat > 0").withColumn("arrived", F.to_date("loaded_at")).join(games, "game_id", "left")
    sums = rows.groupBy("arrived", "batter", F.coalesce("known_game", F.lit(False)).alias("known_game"), "game_year").agg(
        F.sum("hit").cast("long").alias("hits"), F.sum("at_bat").cast("long").alias("at_bats"))
    (sums.repartition("arrived").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrived").parquet(os.path.join(out_dir, SUMS)))


def _total(spark: SparkSession, out_dir: str, keys: list[str], rate: str, known_games: bool) -> DataFrame:
    sums = spark.read.schema(SCHEMA).parquet(os.path.join(out_dir, SUMS))
    sums = sums.where("known_game") if known_games else sums
    return (sums.groupBy(*keys).agg(F.sum("hits").alias("hits"), F.sum("at_bats").alias("at_bats"))
            .withColumn(rate, ratio("hits", "at_bats")))


def lifetime_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each batter's hits, at-bats and average over all merged rows."""
    return _total(spark, out_dir, ["batter"], "hist_avg", known_games=False)


def annual_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The same by calendar year of the game, over rows whose game is known."""
    return _total(spark, out_dir, ["batter", "game_year"], "annual_avg", known_games=True)
