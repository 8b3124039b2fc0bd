"""Phrase mining on a weighted de Bruijn graph of word runs.

An edge is a run of the greatest length, N words. It links the node of its first N - 1 words to
that of its last N - 1, and its weight is the number of times it occurs. Only edges are counted in
texts. Where a piece of text ends, shorter runs are counted as its end. A node's count is
then the flow through it: the weights of its edges and the ends at it. Nodes of N - 1 words are
the edges of the graph one word shorter, and so on down to single words.

Where almost all of a node's flow takes one way, node and edge form one path. Such paths are
compacted: only the longest phrase remains.

Tasks count the edges of large blocks of text with Arrow and numpy before Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import keep, small_side

PIECE_ENDS, BLANKS = r"[.,;:!?\n\v\f\r]", r"[ \t]+"
#: Bytes of text counted at once; a longer text forms a block of its own.
BLOCK_BYTES = 4 << 20
#: Columns of counted runs.
RUN = "lang string, phrase string, words int, n long"
#: Texts in which very common word pairs are sought, the number of these pairs, and of the parts each is spread over.
SAMPLED_TEXTS, SPREAD_PAIRS, SPREAD = 2000, 100, 64
#: Parts of a language in which the best phrases are sought before they are compared.
TOP_PARTS = 64


def _runs(texts: pa.Array, most: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """(run, words, count) for the run of up to ``most`` words that starts at each word, within its piece."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), PIECE_ENDS).flatten()
    split = pc.split_pattern_regex(pieces, BLANKS)
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    piece = pc.list_parent_indices(split).filter(filled).to_numpy()
    coded = flat.filter(filled).dictionary_encode()
    code, total = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary) + 1
    run, words = code, np.ones(len(code), dtype=np.int32)
    for k in range(1, most):
        on = np.append(piece[k:] == piece[:-k], np.zeros(min(k, len(piece)), dtype=bool))
        following = np.where(on, np.append(code[k:], np.zeros(min(k, len(code)), dtype=np.int64)) + 1, 0)
        words += on
        _, first, run, count = np.unique(run * total + following, return_index=True, return_inverse=True, return_counts=True)
    parts = [coded.dictionary.take(pa.array(code[np.minimum(first + k, len(code) - 1)], mask=words[first] <= k))
             for k in range(most)]
    return pc.binary_join_element_wise(*parts, " ", null_handling="skip"), pa.array(words[first]), count


def _count_runs(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BLOCK_BYTES
            for b in np.unique(block):
                rows = pa.Table.from_batches([batch]).filter(pa.array(block == b))
                for lang in rows["lang"].unique():
                    texts = rows.filter(pc.equal(rows["lang"], lang))["text"].combine_chunks()
                    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
                    phrase, words, count = _runs(texts, most)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, words, pa.array(count)],
                                                     ["lang", "phrase", "words", "n"])
    return run


def _common_pairs(texts: DataFrame) -> list[str]:
    """The word pairs that occur most often in a sample."""
    share = min(1.0, SAMPLED_TEXTS / max(texts.count(), 1))
    pairs = texts.sample(share, seed=29).mapInArrow(_count_runs(2), RUN).where("words = 2").groupBy("phrase").agg(F.sum("n").alias("n"))
    return [r["phrase"] for r in pairs.orderBy(F.desc("n"), "phrase").limit(SPREAD_PAIRS).collect()]


def phrase_counts(docs: DataFrame, max_words: int = 3, min_count: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, words, n): every phrase of 1 to ``max_words`` words found ``min_count`` times or more.

    The row of the empty phrase, with 0 words, has the number of all words of the language.

    Runs are dealt to tasks by their first two words, so all nodes down to word pairs get their flow
    where their edges are. Only very common pairs, which a sample names, are spread over several tasks by the third
    word, and their parts are added in the end. The sample decides where rows go, not what is counted.
    """
    texts = (docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
             .where("text <> ''"))
    pair, third = F.substring_index("phrase", " ", 2), F.pmod(F.hash(F.substring_index("phrase", " ", 3)), F.lit(SPREAD))
    part = F.when(pair.isin(_common_pairs(texts)), third).otherwise(-1)
    place = ["lang", "pair", "part"]
    counts = (texts.mapInArrow(_count_runs(max_words), RUN).repartition("lang", pair, part)
              .select("*", pair.alias("pair"), part.alias("part"))
              .groupBy(*place, "phrase", "words").agg(F.sum("n").alias("n")))
    itself, often = F.struct("phrase", "words"), F.col("n") >= min_count
    first = lambda k: F.struct((F.substring_index("phrase", " ", k) if k else F.lit("")).alias("phrase"), F.lit(k).alias("words"))
    for words in range(max_words, 2, -1):
        # Each edge of this length flows into its first node, and stays itself if it is frequent.
        ways = (F.when(F.col("words") != words, F.array(itself)).when(often, F.array(first(words - 1), itself))
                .otherwise(F.array(first(words - 1))))
        counts = (counts.select(*place, "n", F.explode(ways).alias("to")).select(*place, "to.phrase", "to.words", "n")
                  .groupBy(*place, "phrase", "words").agg(F.sum("n").alias("n")))
    ways = (F.when(F.col("words") > 2, F.array(itself)).when(F.col("words") < 2, F.array(itself, first(0)))
            .when(often | (F.col("part") >= 0), F.array(itself, first(1), first(0))).otherwise(F.array(first(1), first(0))))
    return (counts.select("lang", "n", F.explode(ways).alias("to")).select("lang", "to.phrase", "to.words", "n")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(often | (F.col("words") == 0)))


def compact_paths(counts: DataFrame, max_words: int, share: float) -> DataFrame:
    """Phrases of two words or more, without those that mostly occur in one phrase a word longer.

    A phrase within a much longer one is within one a word longer that is at least as frequent, so
    looking one word ahead and back is enough.
    """
    longer = counts.where("words > 2")
    inner = (longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "n")
             .union(longer.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)"), "n"))
             .groupBy("lang", "phrase").agg(F.max("n").alias("way")))
    return (counts.where("words > 1").join(inner, ["lang", "phrase"], "left")
            .where(F.col("way").isNull() | (F.col("way") < share * F.col("n"))).drop("way"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, share: float = 0.5, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words whose parts occur together most tellingly.

    A phrase of count a is cut in two where floor(1000000 a a / (l r)) is lowest; l and r are the counts of the parts, and
    this number is its ``score``. Ties go to the first cut. Phrases with ``share`` or more of
    their count inside a longer one are left out.

    Texts are split into pieces at punctuation and line ends, and into words at spaces and tabs; A-Z
    counts as a-z. A null or empty text has no words, and a null language counts as ``und``. Repeated rows
    count as often as they occur. An empty table gives an empty result. Counts may reach 10^15.
    """
    counts = keep(phrase_counts(docs, max_words, min_count, text_col, lang_col), "phrase-counts")
    cuts = (compact_paths(counts, max_words, share).withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    part = lambda side, n: small_side(counts.where(F.col("words") < max_words).select(
        "lang", F.col("phrase").alias(side), F.col("n").alias(n)))
    product = "cast({0} AS decimal(15, 0)) * cast({1} AS decimal(15, 0))".format
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"(1000000 * {product('a', 'a')}) div ({product('l', 'r')})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(TOP_PARTS))).orderBy(*best)
    finalists = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = (finalists.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
              .where(F.col("rank") <= top))
    words = F.broadcast(counts.where("words = 0").select("lang", "n"))  # one row for each language
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
