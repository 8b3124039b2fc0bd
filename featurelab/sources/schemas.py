"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips inference, fixes types across files and
lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B, TS = (
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.StringType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "league": _schema(
        ("league_code", S), ("league_name", S), ("level", S), ("founded_year", I)
    ),
    "team": _schema(
        ("team_id", L), ("team_name", S), ("city", S), ("league_code", S), ("abbrev", S)
    ),
    "game": _schema(
        ("game_id", L),
        ("local_date", TS),
        ("home_team_id", L),
        ("away_team_id", L),
        ("league_code", S),
        ("game_type", S),
        ("status", S),
        ("attendance", I),
        ("notes", S),
    ),
    "boxscore": _schema(
        ("game_id", L),
        ("home_runs", I),
        ("away_runs", I),
        ("home_hits", I),
        ("away_hits", I),
        ("winner_home_or_away", S),
        ("updated_at", TS),
    ),
    "team_pitching_counts": _schema(
        ("game_id", L),
        ("team_id", L),
        ("home_team", I),
        ("away_team", I),
        ("plate_appearance", I),
        ("at_bat", I),
        ("hit", I),
        ("home_run", I),
        ("walk", I),
        ("strikeout", I),
        ("triple_play", I),
        ("flyout", I),
        ("grounded_into_dp", I),
        ("loaded_at", TS),
    ),
    "batter_counts": _schema(
        ("batter", L),
        ("game_id", L),
        ("team_id", L),
        ("at_bat", I),
        ("hit", I),
        ("home_run", I),
        ("walk", I),
        ("strikeout", I),
        ("loaded_at", TS),
    ),
    "passenger": _schema(
        ("passenger_id", L),
        ("pclass", L),
        ("sex", S),
        ("age", D),
        ("sibsp", L),
        ("parch", L),
        ("fare", D),
        ("embarked", S),
        ("class", S),
        ("who", S),
        ("adult_male", B),
        ("deck", S),
        ("embark_town", S),
        ("alone", B),
        ("survived", I),
        ("alive", S),
    ),
    "car": _schema(
        ("car_id", L),
        ("cylinders", L),
        ("displacement", D),
        ("horsepower", D),
        ("weight", L),
        ("acceleration", D),
        ("model_year", L),
        ("origin", S),
        ("name", S),
        ("mpg", D),
    ),
    "flower": _schema(
        ("flower_id", L),
        ("sepal_length", D),
        ("sepal_width", D),
        ("petal_length", D),
        ("petal_width", D),
        ("species", S),
    ),
}
