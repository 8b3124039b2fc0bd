"""A profile of a growing table, kept as one small sketch per day and column.

A day's rows are read once. Their counts and sketches are stored by day, and the sketches of several
days merge into that of all their rows. So a new day costs as much as its own rows, and
storing a day again replaces it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sizes of the sketches: distinct counts within 5 % and quantiles within 1 % of the rows.
DISTINCT_BITS, QUANTILE_SIZE = 13, 800


def store_days(rows: DataFrame, day: str, columns: Sequence[str], out_dir: str) -> None:
    """Add the days in ``rows``, each complete, to the profile of whole-number ``columns`` in ``out_dir``."""
    def sketch(c):
        value = F.col(c).cast("long")
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("n_rows"), F.count(value).alias("n_values"),
                        F.hll_sketch_agg(value, DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_bigint(value, QUANTILE_SIZE).alias("ranks"))

    daily = rows.groupBy(F.col(day).alias("day")).agg(F.array(*map(sketch, columns)).alias("s"))
    (daily.select("day", F.inline("s")).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(os.path.join(out_dir, "sketches")))


def running_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per stored day and column: exact row and null counts, distinct values and quartiles of all rows up to that day."""
    upto = Window.partitionBy("column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    total = lambda c: F.sum(c).over(upto)
    merged = spark.read.parquet(os.path.join(out_dir, "sketches")).select(
        F.to_date("day").alias("day"), "column_name", total("n_rows").alias("n_rows"), total("n_values").alias("n"),
        F.hll_union_agg("distinct").over(upto).alias("distinct"), F.kll_merge_agg_bigint("ranks").over(upto).alias("ranks"))
    quartile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("ranks", F.lit(p)))
    return merged.select("day", "column_name", "n_rows", (F.col("n_rows") - F.col("n")).alias("n_nulls"),
                         F.hll_sketch_estimate("distinct").alias("n_distinct"), quartile(0.25).alias("q1"),
                         quartile(0.5).alias("median"), quartile(0.75).alias("q3"))
