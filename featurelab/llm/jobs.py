"""The corpus jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import (kd_shards, language, licences, mixture, packing, phrases, prefix_trie, pseudonyms, quality_votes,
                            simhash, templates, url_filter, warc)
from featurelab.llm.tables import keep, work_path
from featurelab.sources.tables import read_table

#: Number of shards that the corpus is dealt into.
CORPUS_SHARDS = 24
#: Host, path start and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def personal_data_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and mail names replaced by pseudonyms.

    The key comes from the setting ``spark.featurelab.pseudonym.key``. Without it, each run
    draws its own key, and pseudonyms are linked within the run only.
    """
    key = spark.conf.get("spark.featurelab.pseudonym.key", None)
    key = key.encode()[:64] if key else secrets.token_bytes(32)
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), key)


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, probability of good quality and verdict for every document."""
    judged = quality_votes.judge(read_table(spark, data_dir, "documents"))
    failed = quality_votes.base_failed()
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, word for word or with changed details."""
    return templates.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the licence that it is and the licences that its lines name."""
    return licences.find_licences(read_table(spark, data_dir, "documents"), licences.known_licences(spark))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near equal bytes that hold documents with similar metadata."""
    dealt = kd_shards.shard_documents(read_table(spark, data_dir, "documents"), shards=CORPUS_SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read these back and list their records."""
    path = work_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages, path)
    to_id = lambda c: F.col(c).cast(pages.schema["page_id"].dataType)
    return warc.read_archives(spark, path).select(
        to_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        to_id("refers_to").alias("refers_to"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    mixed, members = mixture.mix(read_table(spark, data_dir, "documents"))
    taken = mixture.taken_pieces(mixed).groupBy("id").agg(F.sum("n_words").alias("taken"))
    return members.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rules, else by a model of its characters."""
    rules = keep(spark.createDataFrame(URL_RULES, "host string, path string, verdict string"), "url-rules")
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, rules, model)
    return judged.select("page_id", "host", "path",
                         F.when(F.col("rule").isNotNull(), F.col("rule")).alias("rule"), "verdict", "p_unwanted")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default it is the folder in the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), path)


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that belong together most clearly."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), max_words=3, min_count=10, share=0.5, top=2000)


def shared_openings(conversations: DataFrame) -> DataFrame:
    """(conv_id, path) of conversations that open with turns of another one.

    Conversation c takes its first h turns, 0 to 5 by a checksum of its id, from the conversation whose id is c
    rounded down to hundreds, if there is one. Its own turns after the first h follow.
    """
    own = prefix_trie.conversation_paths(conversations)
    digits = 2 * prefix_trie.TURN
    heads = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("head_id"), F.col("path").alias("head"))
    taken = F.crc32(F.col("conv_id").cast("string")) % 6 * digits
    joined = own.join(heads, own["conv_id"] - own["conv_id"] % 100 == heads["head_id"], "left")
    return joined.select("conv_id", F.concat(
        F.coalesce(F.substr("head", F.lit(1), taken.cast("int")), F.lit("")),
        F.substr("path", (taken + 1).cast("int"))).alias("path"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """What conversations share: the nodes of the prefix tree of all conversations with shared openings."""
    return prefix_trie.prefix_nodes(shared_openings(read_table(spark, data_dir, "conversations")))
