"""Benchmark decontamination that also finds questions whose details were changed.

Windows of words are joined by hash in two forms, both in lower case and with one
placeholder for all numbers and one for units: with the other words as they are, and with
a placeholder for capitalised words too. So a copy is found in any case, and a retold
question with other numbers, units and names. The words behind the few matches are then
compared: a window counts if it is word for word the same, or if only details differ and
each detail of the item stands for the same one all along the passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import keep, small_side
from featurelab.llm.text import bind, window_hashes

#: Units of measure and money that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "kilometre kilometres mg g kg t lb lbs oz gram grams kilogram kilograms ton tons pound pounds ounce ounces ml cl l "
    "liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years mph kph hz w kw v % percent degrees dollar dollars cent cents euro euros usd eur"
).split()
SPACE, MARK = r"[\x20\x09-\x0D]", r"[^\p{L}\p{N}%\x20\x09-\x0D]"
#: A word without the marks around it. A mark alone is no word.
WORD = r"[\p{L}\p{N}%](?:[^\x20\x09-\x0D]*[\p{L}\p{N}%])?"
NUMBER = r"\d+(?:[.,:/]+\d+)*"
UNIT = rf"(?i)(0{SPACE}+)(?:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?={MARK}*(?:{SPACE}|$))"
#: A capitalised word after a letter, digit or comma, so not at the start of a sentence.
NAME = rf"(?<=[\p{{L}}\p{{N}},]{SPACE}){MARK}*(\p{{Lu}}\p{{Ll}}(?:[^\x20\x09-\x0D]*[\p{{L}}\p{{N}}%])?)"
#: Items of fewer words occur in ordinary sentences too, so they count only where they stand alone on a line.
SHORTEST_ITEM = 5
#: Words other than details that a window with changed details needs; a mere list of names is no question.
FIXED_WORDS = 2


def word_list(text: Column) -> Column:
    """The words of a text in order, without the marks around them; a null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def masked(text: Column) -> Column:
    """The text with placeholders for numbers and the units after them. The number of words stays."""
    return F.regexp_replace(F.regexp_replace(text, NUMBER, "0"), UNIT, "$1%unit")


def _hashes(text: Column, width: int) -> Column:
    """Hashes of the windows of a text: first those of all its words, then those without capitalised ones."""
    def both(found):
        codes = F.transform(found, lambda w: F.xxhash64(F.lower(w)))
        plain = F.transform(found, lambda w: F.when(F.lower(w) == w, F.xxhash64(w)).otherwise(F.lit(0).cast("long")))
        return F.concat(*[bind(c, lambda x: window_hashes(x, width)) for c in (codes, plain)])

    return bind(word_list(text), both)


def _windows(rows: DataFrame, width: int, names: tuple[str, str]) -> DataFrame:
    """(key, position, hash) of every window in both forms; ``rows`` has a key and a masked text."""
    hashes = rows.select("key", _hashes(F.col("masked"), width).alias("hashes"))
    n = (F.size("hashes") / 2).cast("int")
    return (hashes.select("key", n.alias("n"), F.posexplode("hashes").alias("pos", "hash"))
            .select("key", (F.col("pos") % F.col("n")).alias("at"), "hash").toDF(*names, "hash"))


def _item_words(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(key, masked, words, free): ``free`` tells which words are details.

    These are numbers, units after numbers, and names. A word that is a name anywhere in the
    item is one at the start of a sentence too.
    """
    text = F.col(text_col)
    rows = benchmark.select(F.col(item_col).alias("key"), masked(text).alias("masked"), word_list(F.lower(text)).alias("words"),
                            F.regexp_extract_all(text, F.lit(NAME), F.lit(1)).alias("names"))
    rows = rows.withColumn("names", F.transform("names", F.lower)).withColumn("forms", word_list(F.lower("masked")))
    free = F.transform("words", lambda w, i: F.array_contains("names", w) | (F.get("forms", i) == "%unit") | w.rlike(r"\d"))
    return rows.where(F.size("words") >= SHORTEST_ITEM).select("key", "masked", "words", free.alias("free"))


def _short_items(docs: DataFrame, benchmark: DataFrame, id_col: str, item_col: str, text_col: str) -> DataFrame | None:
    """The documents with a line that consists of an item of under 5 words, in any case; None if there is no such item."""
    line = lambda text: F.array_join(word_list(F.lower(text)), " ")
    short = benchmark.select(F.col(item_col).alias("item"), line(F.col(text_col)).alias("line")).where(
        (F.col("line") != "") & (F.size(F.split("line", " ")) < SHORTEST_ITEM))
    if short.isEmpty():
        return None
    lines = docs.select(F.col(id_col).alias("id"), F.explode(F.split(text_col, r"[\n\r]+")).alias("_line")).where(
        F.length("_line") > 0).select("id", line(F.col("_line")).alias("line"))
    one = F.lit(1).cast("long")
    return lines.join(small_side(keep(short.distinct(), "short-items")), "line").select("id", "item").distinct().select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), one.alias("n_windows"), one.alias("item_windows"),
        F.lit(0).cast("long").alias("n_changed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, share: float = 0.5, enough: int = 13, run: int = 13,
               id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(id, item, n_windows, item_windows, n_changed): the documents that hold benchmark items.

    A document holds an item if one of its passages matches at least ``share`` of the item's
    windows or ``enough`` of them, or has ``run`` words in a row from it. Words may be added to
    or missing from a passage. Where a detail of the item stands for several in the passage,
    windows with the rarer ones don't count, unless they are word for word the same.
    ``n_changed`` counts changed details. Items shorter than ``width`` are matched as one
    window; those under 5 words must be a line of their own. Null texts hold nothing. Repeated rows
    give one result for each id and item. Columns of ``docs`` may have any names.
    """
    docs, benchmark = docs.select(id_col, text_col), benchmark.select(item_col, text_col)
    long = _long_items(docs, benchmark, width, share, enough, run, id_col, item_col, text_col)
    short = _short_items(docs, benchmark, id_col, item_col, text_col)
    return long if short is None else long.unionByName(short)


def _long_items(docs: DataFrame, benchmark: DataFrame, width: int, share: float, enough: int, run: int, id_col: str,
                item_col: str, text_col: str) -> DataFrame:
    """:func:`find_leaks` for items of 5 words or more."""
    items = keep(_item_words(benchmark, item_col, text_col), "benchmark-words")
    texts = docs.select(F.col(id_col).alias("key"), masked(F.col(text_col)).alias("masked"))
    widths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(width))).distinct().collect()]
    matches = None
    for w in widths:
        of_width = items.where(F.least(F.size("words"), F.lit(width)) == w)
        known = small_side(keep(_windows(of_width, w, ("item", "item_at")).distinct(), "benchmark-windows"))
        found = _windows(texts, w, ("id", "at")).join(known, "hash").select(
            "id", "item", (F.col("at") - F.col("item_at")).alias("offset"), "item_at", F.lit(w).alias("width"))
        matches = found if matches is None else matches.union(found)
    if matches is None:
        return docs.select(F.col(id_col), F.lit(None).cast(benchmark.schema[item_col].dataType).alias(item_col),
                           *[F.lit(0).cast("long").alias(c) for c in ("n_windows", "item_windows", "n_changed")]).limit(0)

    # Added or missing words shift the offset: near offsets belong to one passage.
    lengths = items.select(F.col("key").alias("item"), F.size("words").alias("length"))
    by_offset = (matches.groupBy("id", "item", "offset", "width").agg(F.collect_set("item_at").alias("starts"))
                 .join(small_side(lengths), "item").withColumn("item_windows", F.col("length") - F.col("width") + 1))
    order = Window.partitionBy("id", "item").orderBy("offset")
    apart = F.col("offset") - F.lag("offset").over(order) > F.greatest("width", F.col("length") / 2)
    at_offset = F.transform("starts", lambda s: F.struct(F.col("offset").alias("offset"), s.alias("start")))
    passages = (by_offset.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
                .withColumn("passage", F.sum("apart").over(order)).withColumn("windows", at_offset)
                .groupBy("id", "item", "passage", "width", "item_windows").agg(F.flatten(F.collect_list("windows")).alias("windows")))
    n_starts = lambda windows: F.size(F.array_distinct(F.transform(windows, lambda x: x["start"])))
    least = F.least(F.lit(share) * F.col("item_windows"), F.lit(enough), F.greatest(run - F.col("width") + 1, F.lit(1)))
    passages = keep(passages.where(n_starts("windows") >= least), "passages")

    # The words of the passages: only the few documents that have one are read again.
    held = passages.select(F.col("id").alias("_held")).distinct()
    doc_words = docs.join(small_side(held), F.col(id_col) == F.col("_held"), "left_semi").select(
        F.col(id_col).alias("id"), word_list(F.lower(text_col)).alias("doc_words")).distinct()
    item_words = items.select(F.col("key").alias("item"), "words", "free")

    def compared(x):
        pair = lambda i: F.struct(F.get("words", i).alias("item"), F.get("doc_words", i + x["offset"]).alias("doc"), F.get("free", i).alias("free"))
        same = lambda p: F.coalesce(p["item"] == p["doc"], F.lit(False))
        pairs = lambda n: F.transform(F.sequence(x["start"], x["start"] + n - 1), pair)
        here = pairs(F.col("width"))
        return F.struct(x["start"].alias("start"), F.forall(here, same).alias("same"), F.forall(pairs(F.lit(run)), same).alias("long"),
                        (F.forall(here, lambda p: same(p) | (p["free"] & p["doc"].isNotNull()))
                         & (F.size(F.filter(here, lambda p: ~p["free"])) >= FIXED_WORDS)).alias("alike"),
                        F.transform(F.filter(here, lambda p: p["free"]), lambda p: F.struct(p["item"], p["doc"])).alias("details"))

    key = ["id", "item", "passage", "width"]
    windows = (passages.join(doc_words, "id").join(small_side(item_words), "item")
               .select(*key, "item_windows", F.xxhash64("doc_words").alias("row"), F.transform("windows", compared).alias("windows"))
               .withColumn("windows", F.filter("windows", lambda x: x["same"] | x["alike"])))
    windows, key = keep(windows, "compared-windows"), [*key, "row"]
    # What each detail of the item stands for in most windows of the passage.
    details = windows.select(*key, F.explode(F.flatten(F.transform("windows", lambda x: x["details"]))).alias("d"))
    usual = (details.groupBy(*key, "d").agg(F.count("*").alias("n"))
             .groupBy(*key, F.col("d.item").alias("detail"))
             .agg(F.max(F.struct("n", (F.col("d.item") == F.col("d.doc")).alias("same"), "d")).alias("most"))
             .groupBy(*key).agg(F.collect_list("most.d").alias("usual")))
    counted = F.filter("windows", lambda x: x["same"] | F.forall(x["details"], lambda d: F.array_contains("usual", d)))
    changed = F.filter(F.array_distinct(F.flatten(F.transform("windows", lambda x: x["details"]))), lambda d: d["item"] != d["doc"])
    checked = (windows.join(usual, key, "left").withColumn("windows", counted)
               .withColumn("n", n_starts("windows")).withColumn("changed", F.size(changed))
               .where((F.col("n") >= F.lit(share) * F.col("item_windows")) | (F.col("n") >= enough)
                      | F.exists("windows", lambda x: x["long"])))
    best = F.max(F.struct("n", (-F.col("changed")).alias("same"), "item_windows"))
    return checked.groupBy("id", "item").agg(best.alias("b")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("b.n").cast("long").alias("n_windows"),
        F.col("b.item_windows").cast("long").alias("item_windows"), (-F.col("b.same")).cast("long").alias("n_changed"))
