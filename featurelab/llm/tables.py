"""Helpers for multi-step jobs: kept intermediate tables, running totals, guarded broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.sources.sinks import checkpoint_dir

#: Rows of a lookup table up to which it is sent to every executor.
BROADCAST_ROWS = 200_000
#: Rows that one window task numbers.
ROWS_PER_PART = 200_000


def work_path(spark: SparkSession, label: str) -> str:
    """A new folder path that all executors share: under the checkpoint folder, else the warehouse."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, "featurelab-runs", f"{label}-{uuid.uuid4().hex}")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then start from the files: they survive lost executors and
    never repeat the work before them.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast if it has at most ``max_rows`` rows; else leave it be.

    A larger table is joined by a shuffle. The table should be cheap to count.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def add_offsets(df: DataFrame, group: str, order: list[str], size: str | None, out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` (or the number of rows) over all earlier rows of the group.

    The order within a group is pseudorandom but fixed: rows are dealt into parts
    by a hash of the ``order`` columns, sorted by these columns inside each part,
    and each part starts where the parts before it end. So a group of any size is
    spread over many tasks. ``df`` is read twice and should be cheap to read.
    """
    amount = F.col(size) if size else F.lit(1).cast("long")
    most = df.groupBy(group).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    parts = -(-most // ROWS_PER_PART) * 8
    cut = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(max(parts, 1))))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_part", "_inside", "_group", "_p", "_start"))
