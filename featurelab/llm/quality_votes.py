"""Quality filtering by weak supervision: simple rules vote, and a model weighs the votes.

Each rule looks at one measure of a document and votes "good" or "bad", or
abstains. How far a vote can be trusted is not set by hand. Expectation-
maximisation estimates for every rule how often it votes "bad" on bad and on
good documents, from the votes alone. A document is kept when its posterior
probability of being good is at least one half.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tables import keep
from featurelab.llm.text import bind, window_hashes, words

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that it for was on are with as be by at this from or "
    "der die das und ist von den zu mit auf für nicht ein eine im dem "
    "le la les des et de du en un une que qui dans pour par sur "
    "el los las y del se por con una para como"
).split()


@dataclass(frozen=True)
class Rule:
    """Votes "bad" where ``bad`` holds, else "good" where ``good`` holds, else abstains."""

    name: str
    bad: Column
    good: Column


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and per rule the rate of "bad" votes in either class."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]


def repeated_window_words(hashes: Column, width: int = 3) -> Column:
    """Number of words that lie in a window whose hash occurs more than once."""
    def neighbours_equal(s):
        return F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]))

    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = F.array_sort(F.transform(bind(by_hash, neighbours_equal), lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
    covered = F.aggregate(
        places, start,
        lambda a, p: F.struct((a["n"] + F.least(F.lit(width), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of each document that the rules read; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col), text.alias("_text"), words(text).alias("_words"))
    split = split.select("*", window_hashes(F.col("_words"), 3).alias("_windows"),
                         F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    w, lines = F.col("_words"), F.col("_lines")
    count = lambda c: c.cast("long")
    return split.select(
        id_col,
        count(F.size(w)).alias("n_words"),
        count(F.length(F.array_join(w, ""))).alias("word_chars"),
        count(F.regexp_count("_text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        repeated_window_words(F.col("_windows")).alias("n_repeat_words"),
        count(F.size(lines)).alias("n_lines"),
        count(F.size(F.filter(lines, lambda x: x.rlike(r"[.!?:;\"')\]…][\x20\x09-\x0D]*$")))).alias("n_ended_lines"),
        count(F.length(F.regexp_replace("_text", r"\P{Lu}+", ""))).alias("n_upper"),
        count(F.size(F.filter(w, lambda x: x.rlike(r"\p{L}")))).alias("n_letter_words"),
        count(F.size(F.filter(w, lambda x: x.rlike(r"[\p{L}\p{N}][^\p{L}\p{N}]{3,}$")))).alias("n_marked_words"),
        count(F.size(F.array_distinct(w))).alias("n_distinct_words"),
        count(F.size(F.filter(w, lambda x: F.lower(x).isin(FUNCTION_WORDS)))).alias("n_function_words"),
    )


def default_rules() -> list[Rule]:
    """Rules over the columns of :func:`measure`, stated as shares of words, characters or lines."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    share = lambda c, of=n: F.col(c) / of
    length = F.col("word_chars") / n
    return [
        Rule("repeated passages", share("n_repeat_words") > 0.3, share("n_repeat_words") < 0.1),
        Rule("symbols", share("n_symbols") > 0.1, share("n_symbols") < 0.02),
        Rule("capitals", F.col("n_upper") > 0.3 * F.col("word_chars"), F.col("n_upper") < 0.1 * F.col("word_chars")),
        Rule("repeated lines", share("n_dup_lines", lines) > 0.3, (F.col("n_dup_lines") == 0) & (F.col("n_lines") > 1)),
        Rule("unfinished lines", share("n_ended_lines", lines) < 0.5, share("n_ended_lines", lines) > 0.8),
        Rule("words without letters", share("n_letter_words") < 0.8, share("n_letter_words") > 0.95),
        Rule("words with odd endings", share("n_marked_words") > 0.2, share("n_marked_words") < 0.02),
        Rule("few different words", share("n_distinct_words") < 0.2, share("n_distinct_words") > 0.5),
        Rule("word length", (length < 2.5) | (length > 12), F.lit(False)),
        Rule("function words", (share("n_function_words") < 0.02) & (n > 50), share("n_function_words") > 0.06),
    ]


def _votes(rules: list[Rule]) -> Column:
    """An array with 1 for each "bad" vote, 0 for each "good" one and null for an abstention."""
    return F.array(*[F.when(r.bad, 1).when(r.good, 0) for r in rules])


def _posterior(model: VoteModel, rules: list[Rule]) -> Column:
    """Probability that a document with these votes is good; abstentions say nothing."""
    weights = [[math.log((1 - g) / (1 - b)), math.log(g / b)]
               for g, b in ((model.on_good[r.name], model.on_bad[r.name]) for r in rules)]
    votes = F.zip_with("votes", F.lit(weights), lambda vote, w: F.coalesce(F.get(w, vote), F.lit(0.0)))
    start = F.get(F.lit([math.log(model.prior / (1 - model.prior))]), F.lit(0))
    return 1 / (1 + F.exp(-F.aggregate(votes, start, lambda total, x: total + x)))


def fit_votes(votes: DataFrame, rules: list[Rule], rounds: int = 30) -> VoteModel:
    """Estimate the rules' accuracies by expectation-maximisation.

    Documents with equal votes are counted together first, so each round reads
    at most 3 ** len(rules) rows whatever the corpus. A few pseudo-votes for a
    trustworthy rule keep rates off 0 and 1. A rule never counts against its own
    direction, so good and bad can't change places, whatever their shares.
    """
    patterns = keep(votes.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    model = VoteModel(0.8, {r.name: 0.05 for r in rules}, {r.name: 0.5 for r in rules})
    for _ in range(rounds):
        weighed = patterns.select("votes", "n", (F.col("n") * _posterior(model, rules)).alias("good"))
        sums = [F.sum("n").alias("all"), F.sum("good").alias("good")]
        for i in range(len(rules)):
            vote = F.get("votes", F.lit(i))
            for name, amount in (("good", F.col("good")), ("bad", F.col("n") - F.col("good"))):
                sums += [F.sum(F.when(vote == 1, amount)).alias(f"{name}_{i}_against"),
                         F.sum(F.when(vote.isNotNull(), amount)).alias(f"{name}_{i}")]
        s = {k: v or 0.0 for k, v in weighed.agg(*sums).first().asDict().items()}
        on_good, on_bad = {}, {}
        for i, r in enumerate(rules):
            g = (s[f"good_{i}_against"] + 0.5) / (s[f"good_{i}"] + 10)
            b = (s[f"bad_{i}_against"] + 5) / (s[f"bad_{i}"] + 10)
            on_good[r.name], on_bad[r.name] = min(g, b), max(g, b)
        new = VoteModel((s["good"] + 8) / (s["all"] + 10), on_good, on_bad)
        moved = abs(new.prior - model.prior) + sum(abs(new.on_bad[k] - model.on_bad[k]) for k in on_bad)
        model = new
        if moved < 1e-3:
            break
    return model


def judge(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Each document's measures, votes (1 bad, 0 good, null abstains) and ``p_good``.

    Null and empty texts have no words and few votes; ids may repeat, and each row
    is judged by itself. An empty table gives an empty result.
    """
    rules = rules or default_rules()
    measured = keep(measure(docs, id_col, text_col), "measures")
    votes = measured.withColumn("votes", _votes(rules))
    return votes.withColumn("p_good", _posterior(fit_votes(votes, rules), rules))


def base_failed() -> Column:
    """Whether a document is unusable whatever the votes: under 50 words, or over half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
