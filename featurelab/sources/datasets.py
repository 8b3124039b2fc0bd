"""Named supervised data sets: cleaned rows, predictor names and response name.

A spec names the table, its predictors and its response (optionally encoded
from another column).  Rows with a NULL in any column of the table are
dropped, even in columns the analysis never uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.exprs import binary_label
from featurelab.operators.prepare import complete_cases
from featurelab.sources.tables import read_table


@dataclass(frozen=True)
class DatasetSpec:
    table: str
    id_col: str
    predictors: list[str]
    response: str
    encode_from: tuple[str, str] | None = None  # (source column, positive value)
    extra: list[str] = field(default_factory=list)


PASSENGER_PREDICTORS = ["pclass", "sex", "age", "sibsp", "embarked", "parch", "fare", "who",
                        "adult_male", "deck", "embark_town", "alone", "class"]

SPECS: dict[str, DatasetSpec] = {
    "passenger": DatasetSpec("passenger", "passenger_id", PASSENGER_PREDICTORS, "survived"),
    "passenger_alive": DatasetSpec("passenger", "passenger_id", PASSENGER_PREDICTORS, "alive",
                                   encode_from=("alive", "yes")),
    "car": DatasetSpec("car", "car_id", ["cylinders", "displacement", "horsepower", "weight",
                                         "acceleration", "origin", "name"], "mpg"),
    "flower": DatasetSpec("flower", "flower_id", ["sepal_length", "sepal_width", "petal_length",
                                                  "petal_width"], "species"),
}


def load_dataset(spark: SparkSession, data_dir: str, name: str,
                 specs: dict[str, DatasetSpec] | None = None) -> tuple[DataFrame, list[str], str]:
    """Resolve ``name`` to (complete rows, predictor names, response name); unknown names raise."""
    specs = specs or SPECS
    if name not in specs:
        raise KeyError(f"unknown data set {name!r}; known: {', '.join(sorted(specs))}")
    spec = specs[name]
    df = complete_cases(read_table(spark, data_dir, spec.table))
    response = spec.response
    if spec.encode_from is not None:
        src, positive = spec.encode_from
        df = df.withColumn(response, binary_label(src, positive))
    return df.select(spec.id_col, *spec.predictors, F.col(response)), list(spec.predictors), response


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of the passenger data set."""
    return load_dataset(spark, data_dir, "passenger")[0]


DATASET_LOAD_SQL = """
SELECT passenger_id, pclass, sex, age, sibsp, embarked, parch, fare, who, adult_male, deck, embark_town, alone,
       "class", survived
FROM passenger
WHERE passenger_id IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
  AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND embarked IS NOT NULL
  AND "class" IS NOT NULL AND who IS NOT NULL AND adult_male IS NOT NULL AND deck IS NOT NULL
  AND embark_town IS NOT NULL AND alone IS NOT NULL AND survived IS NOT NULL AND alive IS NOT NULL
  AND NOT isnan(age) AND NOT isnan(fare)
"""
