"""Sinks: replace or create tables, export delimited text, save report sections."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, target: str, if_absent: bool = False, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``target`` (a path), replacing an earlier table.

    With ``if_absent=True`` nothing is written when the target already exists
    (``mode("ignore")``), which loads source data only once.
    """
    writer = df.write.mode("ignore" if if_absent else "overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def export_delimited(df: DataFrame, path: str, order_by: list[str] | None = None,
                     sep: str = "\t") -> str:
    """Write rows as delimited text with a header line and ``NULL`` for nulls.

    With ``order_by`` the rows are range-sorted, so the part files read in
    order give the sorted export.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite")
        .option("sep", sep).option("header", True)
        .option("nullValue", "NULL").option("emptyValue", "")
        .csv(path))
    return path


def register(df: DataFrame, name: str, storage: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
    """Expose a frame to SQL under ``name`` and keep it on disk for reuse."""
    df = df.persist(storage)
    df.createOrReplaceTempView(name)
    return df


def write_report(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Save each named section of a report under ``path/<name>``; sections can be added later."""
    written = {}
    for name, df in tables.items():
        target = os.path.join(path, name)
        df.write.mode("overwrite").format(fmt).save(target)
        written[name] = target
    return written


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's output."""
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("no output location given and spark.checkpoint.dir is not set")
    return os.path.join(base, "featurelab-runs", f"{label}-{uuid.uuid4().hex}")
