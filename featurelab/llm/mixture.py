"""Mixing sources to target weights with packed blocks.

The words of each source are packed into blocks of equal length, across document
borders. A source's target gives its number of slots in the mix. The slots of all
sources are dealt over the output shards by a pseudorandom permutation, so the
sources' counts in a shard are a multinomial draw whose totals meet the targets. A
source's slots are filled with its blocks through another permutation for each pass
over the source: no block comes a second time before all others have come once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import add_offsets, keep, small_side
from featurelab.llm.text import SPACES, words

#: Rounds of the index permutation, and how often an index outside the range is sent through again.
ROUNDS, WALKS = 4, 32
#: Slots that one row expands to.
SLOTS_AT_ONCE = 10_000


def permuted(index: Column, size: Column, *salt: Column) -> Column:
    """Where ``index`` lies after a pseudorandom permutation of 0 .. size-1.

    A Feistel network works on the smallest square that holds the range. Results outside
    the range go through again, which happens for few indexes.
    """
    side = F.ceil(F.sqrt(size.cast("double"))).cast("long")

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / side).alias("a"), (x % side).alias("b"))
        return F.aggregate(
            F.array(*map(F.lit, range(ROUNDS))), start,
            lambda s, r: F.struct(s["b"].alias("a"), ((s["a"] + F.pmod(F.xxhash64(s["b"], r, *salt), side)) % side).alias("b")),
            lambda s: s["a"] * side + s["b"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(index),
                       lambda x, _: F.when(x < size, x).otherwise(once(x)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """One row per source with source_size and target, both in words.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``total`` times all words. No target exceeds ``most`` times its source's size; what
    is over is shared out again by weight among the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
               .withColumn("cap", most * F.col("source_size")))
    # Sources reach their cap in the order of cap / weight as the common level rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = total * F.sum("source_size").over(everything)
    return (sources.withColumn("level", (budget - capped) / open_weight)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
        block_words: int = 128, shard_blocks: int = 8192, seed: int = 0, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Plan the mix: the slots of all output shards, and the documents with their source's target.

    Slots: out_shard, slot, source, pass (0 for the first time a block comes) and
    ``pieces``, the block as (id, first_word, n_words) parts of documents. Documents:
    id, source, size, source_size, target. The same input and seed give the same mix. A
    null source is a source of its own. Documents without words, null texts included, and
    sources without words take no slots. Rows that repeat an id count as parts of one document.
    """
    size = F.size(words(F.col(text_col))).cast("long")
    sizes = keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    sources = keep(source_targets(sizes, weights, total, most)
                   .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "targets")
    keyed = sizes.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    length = F.lit(block_words)
    placed = add_offsets(keyed.where("size > 0"), "key", ["id", "size"], "size", "offset")
    end = F.col("offset") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("offset") / length), F.floor((end - 1) / length))))
    start = F.greatest(F.col("block") * length, F.col("offset"))
    pieces = pieces.select("key", "block", F.struct(
        start.alias("at"), "id", (start - F.col("offset")).alias("first_word"),
        (F.least((F.col("block") + 1) * length, end) - start).alias("n_words")).alias("piece"))
    blocks = pieces.groupBy("key", "block").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))

    n_blocks = F.ceil(F.col("source_size") / length)
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    demand = (sources.where("source_size > 0").withColumn("n_blocks", n_blocks)
              .withColumn("n_slots", F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("long"))
              .withColumn("first_slot", F.coalesce(F.sum("n_slots").over(before), F.lit(0)))
              .withColumn("all_slots", F.sum("n_slots").over(Window.partitionBy())).where("n_slots > 0"))
    step, tasks = F.lit(SLOTS_AT_ONCE), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (demand.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, step.cast("long"))))
             .repartition(tasks, "key", "from")
             .withColumn("turn", F.explode(F.sequence("from", F.least(F.col("from") + step, "n_slots") - 1)))
             .withColumn("pass", F.floor(F.col("turn") / F.col("n_blocks")))
             .withColumn("block", permuted(F.col("turn") % F.col("n_blocks"), F.col("n_blocks"),
                                           F.lit(seed), F.col("key"), F.col("pass")))
             .withColumn("place", permuted(F.col("first_slot") + F.col("turn"), F.col("all_slots"), F.lit(seed))))
    # The few rows above become as many slots as there are blocks, so neither side may be broadcast.
    mixed = slots.join(blocks.hint("merge"), ["key", "block"]).select(
        F.floor(F.col("place") / shard_blocks).alias("out_shard"), (F.col("place") % shard_blocks).alias("slot"),
        "source", "pass", "pieces")
    members = keyed.join(small_side(sources.select("key", "source_size", "target")), "key").drop("key")
    return mixed, members


def taken_pieces(mixed: DataFrame) -> DataFrame:
    """The parts of documents that a mix takes: (id, pass, first_word, n_words)."""
    return mixed.select("pass", F.inline("pieces")).select("id", "pass", "first_word", "n_words")


def mixed_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    chars_col: str = "n_chars") -> DataFrame:
    """The mix as documents: for each pass, a document with those of its words that the mix takes.

    White space stays as it was. So a document that is taken whole in both passes comes
    twice, unchanged; the columns of ``docs`` are kept and ``chars_col`` is brought up to date.
    """
    parts = taken_pieces(mixed).groupBy("id", F.col("pass").alias("_pass")).agg(
        F.array_sort(F.collect_set(F.struct("first_word", "n_words"))).alias("_parts"))
    # Each word with the white space after it; the first one also has what stands before it.
    spaced = F.split(F.col(text_col), rf"(?<={SPACES[:-1]})(?={SPACES[:-1].replace('[', '[^', 1)})")
    lead = F.when(F.col(text_col).rlike(f"^{SPACES}"), 1).otherwise(0)
    chosen = F.transform("_parts", lambda p: F.array_join(
        F.slice("_spaced", F.when(p["first_word"] == 0, 1).otherwise(p["first_word"] + 1 + F.col("_lead")).cast("int"),
                (p["n_words"] + F.when(p["first_word"] == 0, F.col("_lead")).otherwise(0)).cast("int")), ""))
    return (docs.join(parts.withColumnRenamed("id", "_id"), F.col(id_col) == F.col("_id"))
            .withColumns({"_spaced": spaced, "_lead": lead})
            .withColumn(text_col, F.array_join(chosen, ""))
            .withColumn(chars_col, F.length(text_col).cast("long")).select(*docs.columns))
