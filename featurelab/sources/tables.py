"""Readers for Parquet tables, delimited text and JDBC queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from featurelab.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    names: list[str] | None = None,
    header: bool = False,
    schema=None,
    sep: str = ",",
    null_value: str = "",
) -> DataFrame:
    """Read delimited text.

    With ``header=True`` the first line names the columns and, unless a schema is
    given, types are inferred from the values.  With ``names`` a headerless file
    gets those names.  Blank lines are skipped; empty fields read as NULL.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if names is not None:
        df = df.toDF(*names)
    return df


def load_once(spark: SparkSession, files: str, table: str, schema, target: str) -> DataFrame:
    """Load text files without a header into the SQL table ``table``, unless it exists, and return it.

    ``schema`` gives the columns' names and types. Blank lines are skipped. The rows are kept
    in ``target``, so queries don't parse the text again.
    """
    if not spark.catalog.tableExists(table):
        read_csv(spark, files, schema=schema).write.mode("ignore").option("path", target).saveAsTable(table)
    return spark.sql(f"SELECT * FROM {table}")


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Load the result of a query (or a table) that runs inside a relational database.

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel ranges of that column; the query is then wrapped as a derived table
    so each range is a separate WHERE clause pushed to the database.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        source = table if table is not None else f"({query}) q"
        reader = (
            reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    elif query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    return reader.load()
