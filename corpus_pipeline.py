"""The corpus pipeline: from raw documents to a filtered, mixed and sharded corpus.

Each stage takes the documents that the stage before it kept. Its result is written to
the shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm import kd_shards, mixture, quality_votes, simhash, templates
from featurelab.llm.jobs import CORPUS_SHARDS
from featurelab.llm.tables import keep, small_side
from featurelab.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules find more likely good than bad.

    Every row is judged by its own text, so repeated and null ids are no matter. Null and empty texts go.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    judged = quality_votes.judge(named, id_col="_row").where(~quality_votes.base_failed() & (F.col("p_good") >= 0.5))
    return named.join(judged.select("_row").distinct(), "_row", "left_semi").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group, one row of the document with the smallest id.

    An id names one document: of its repeated rows, one stays. Rows without an id all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    groups = simhash.near_duplicate_groups(named)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows without a text or an id stay."""
    leaks = keep(templates.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(small_side(leaks), "doc_id", "left_anti")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes of each document, once for each pass over its source."""
    mixed, _ = mixture.mix(docs)
    return mixture.mixed_documents(docs, mixed)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their shard and their slot in it.

    A document that the mix takes twice has two rows, each with a slot of its own.
    """
    same = Window.partitionBy("doc_id", "text_crc32")
    numbered = lambda rows, order: rows.withColumn("_copy", F.row_number().over(same.orderBy(order)))
    dealt = numbered(kd_shards.shard_documents(docs, shards=CORPUS_SHARDS), "slot").select(
        F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc32"), F.col("_copy").alias("_dealt"), "size", "shard", "slot")
    texts = numbered(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))), "n_chars")
    here = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_crc32") == F.col("_crc32")) & (F.col("_copy") == F.col("_dealt"))
    return texts.join(dealt, here).select(*docs.columns, "size", "text_crc32", "shard", "slot")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("source mixture", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus, texts included. An empty table stays empty."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
