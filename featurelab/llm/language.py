"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training counts with its log frequency in each language. An unseen
word is scored by its longest character n-grams that were seen, at a discount for
every step down in length. The language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import keep

#: What is returned for a text without any letter.
UNDETERMINED = "und"
#: Lengths of the n-grams, longest first, and the weight lost with each step down.
GRAM_SIZES, DISCOUNT = (4, 3, 2, 1), 0.4
#: Words remembered in a task so that repeated unseen words are looked up once.
REMEMBERED = 200_000

LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """``rows`` gives for every known word or n-gram its row of ``weights``, one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def rows_of(self, word: str) -> tuple[int, ...]:
        """Rows for a word that is not known: its longest known n-grams."""
        rows = self.seen.get(word)
        if rows is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            marked, rows = f"^{word}$", ()
            for n in GRAM_SIZES:
                found = (self.grams.get(marked[i:i + n]) for i in range(len(marked) - n + 1))
                rows = tuple(r for r in found if r is not None)
                if rows:
                    break
            self.seen[word] = rows
        return rows

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability."""
        found = LETTERS.findall(text.lower()) if text else []
        if not found or not self.languages:
            return UNDETERMINED, 0.0
        rows: list[int] = []
        for word in found:
            known = self.words.get(word)
            if known is not None:
                rows.append(known)
            else:
                rows.extend(self.rows_of(word))
        sums = self.weights[rows].sum(axis=0, dtype=np.float64)
        best = int(sums.argmax())
        return self.languages[best], float(1 / np.exp(sums - sums[best]).sum())


def _top(counts: DataFrame, per: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("n"), "item")
    return counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")


def _weights(counts: DataFrame, languages: list[str], scale: float) -> tuple[list[str], np.ndarray]:
    """Items and their smoothed log frequencies, relative to their mean over the languages."""
    rows = counts.groupBy("item").pivot("lang", languages).sum("n").na.fill(0).collect()
    n = np.array([[r[x] for x in languages] for r in rows], dtype=float).reshape(-1, len(languages))
    logs = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n) + 1))
    return [r["item"] for r in rows], (scale * (logs - logs.mean(axis=1, keepdims=True))).astype(np.float32)


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id", max_docs: int = 20_000, vocabulary: int = 20_000,
                       grams: int = 10_000) -> LanguageModel:
    """Learn word and n-gram frequencies from at most about ``max_docs`` labelled documents.

    Each language has an equal part of them, chosen by a hash of the id, so a rare language keeps all of
    its documents while there is room. ``vocabulary`` words per language
    and ``grams`` n-grams per language and length are kept, which bounds the model's
    size. Rows without a text or language teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                           ).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if sum(sizes.values()) > max_docs:
        shares = [(lang, int(1e6 * max_docs / len(sizes) / n)) for lang, n in sizes.items()]
        chosen = F.broadcast(rows.sparkSession.createDataFrame(shares, "lang string, share long"))  # one row for each language
        rows = rows.join(chosen, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share"))
    counts = keep(rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
                              .alias("item")).groupBy("lang", "item").agg(F.count("*").alias("n")), "word-counts")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), dtype=np.float32))
    names, weights = _weights(_top(counts.where("n > 1"), ["lang"], vocabulary), languages, 1.0)
    known, gram_rows, tables = {w: i for i, w in enumerate(names)}, {}, [weights]
    marked = counts.select("lang", "n", F.concat(F.lit("^"), "item", F.lit("$")).alias("word"))
    for step, size in enumerate(GRAM_SIZES):
        cut = F.transform(F.sequence(F.lit(1), F.length("word") - (size - 1)),
                          lambda i: F.substring("word", i, F.lit(size)))
        pieces = (marked.where(F.length("word") >= size).select("lang", "n", F.explode(cut).alias("item"))
                  .groupBy("lang", "item").agg(F.sum("n").alias("n")))
        names, weights = _weights(_top(pieces, ["lang"], grams), languages, DISCOUNT ** (step + 1))
        start = sum(map(len, tables))
        gram_rows |= {g: start + i for i, g in enumerate(names)}
        tables.append(weights)
    return LanguageModel(languages, known, gram_rows, np.concatenate(tables))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row; the score is the probability of the predicted language.

    Whole texts are read. A null text, or one without a letter, gives ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.select(id_col, predict(text_col).alias("p")).select(
        id_col, F.col("p.lang").alias("lang_pred"), "p.score")
