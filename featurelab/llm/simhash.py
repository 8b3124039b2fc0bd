"""Near-duplicate groups by SimHash fingerprints and tiled exact comparison.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it set, so similar texts get fingerprints that differ in
few bits. Equal fingerprints are merged first. The distinct ones are dealt into
tiles by population counts: the number of set bits in each 16-bit quarter. Two
fingerprints that differ in at most r bits have quarter counts that differ by at
most r in total, so all other tile pairs are skipped and no link is lost. The
remaining pairs of tiles are compared in full with numpy.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.components import smallest_reachable
from featurelab.llm.tables import keep
from featurelab.llm.text import lower_ascii, words

#: Fingerprints in a tile at most; comparing two tiles then takes about 16 million exclusive-ors.
TILE_ROWS = 4096
#: Shingle hashes unpacked at once while bits are counted: 4 MB.
HASHES_AT_ONCE = 65_536
QUARTERS = 4


def shingle_hashes(text: Column, width: int) -> Column:
    """XXH64 (seed 42) of each run of ``width`` lower-cased words; a shorter text is one shingle."""
    w = words(lower_ascii(text))
    return F.transform(F.array(w), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                       .when(F.size(w) <= width, F.array(F.xxhash64(F.array_join(w, " "))))
                       .otherwise(F.transform(
                           F.sequence(F.lit(1), F.size(w) - (width - 1)),
                           lambda i: F.xxhash64(F.array_join(F.slice(w, i, F.lit(width)), " ")))))[0]


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of the hashes; 0 for none."""
    if not len(hashes):
        return 0
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.ascontiguousarray(hashes[at:at + HASHES_AT_ONCE], dtype=">i8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def _fingerprint_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"id": rows["id"], "fingerprint": [majority_bits(h) for h in rows["hashes"]]})


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) for every row of ``docs``."""
    kind = docs.schema[id_col].dataType.simpleString()
    hashes = docs.select(F.col(id_col).alias("id"), shingle_hashes(F.col(text_col), width).alias("hashes"))
    return hashes.mapInPandas(_fingerprint_batches, f"id {kind}, fingerprint long")


def _quarter_counts(fingerprint: Column) -> Column:
    quarter = lambda k: F.bit_count(F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(F.lit(0xFFFF)))
    return F.array(*[quarter(k).cast("int") for k in range(QUARTERS)])


def _steps(radius: int) -> list[list[int]]:
    """Differences of quarter counts that sum to at most ``radius``; of two opposite ones, the greater."""
    near = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [list(d) for d in near if sum(map(abs, d)) <= radius and list(d) >= [0] * QUARTERS]


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Cells (row, column) of a boolean matrix that connect whatever all its true cells connect.

    At most one link for each row and column is returned, so a dense group does
    not give all of its pairs.
    """
    links, new_rows, new_cols = [], near.any(axis=1), near.any(axis=0)
    for first in np.flatnonzero(new_rows):
        if not new_rows[first]:
            continue
        new_rows[first] = False
        rows, cols = [first], []
        while rows or cols:
            if rows:
                r = rows.pop()
                found = np.flatnonzero(near[r] & new_cols)
                new_cols[found] = False
                cols.extend(found)
                links.extend((r, c) for c in found)
            else:
                c = cols.pop()
                found = np.flatnonzero(near[:, c] & new_rows)
                new_rows[found] = False
                rows.extend(found)
                links.extend((r, c) for r in found)
    return links


def _compare(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for left, right in zip(pairs["left"], pairs["right"]):
                a, b = np.asarray(left, dtype=np.int64), np.asarray(right, dtype=np.int64)
                near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
                links = spanning_links(near)
                if links:
                    r, c = np.array(links).T
                    yield pd.DataFrame({"a": a[r], "b": b[c]})
    return run


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row for each ``fingerprint``. Tiles with equal counts that
    would exceed ``TILE_ROWS`` are cut into several.
    """
    counted = distinct.select("fingerprint", _quarter_counts(F.col("fingerprint")).alias("counts"))
    sizes = counted.groupBy("counts").agg(F.ceil(F.count("*") / (TILE_ROWS / 2)).cast("int").alias("cuts"))
    tiles = keep(counted.join(sizes, "counts")
                 .withColumn("cut", F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int"))
                 .groupBy("counts", "cut").agg(F.collect_list("fingerprint").alias("members")), "tiles")
    steps = F.array(*[F.array(*map(F.lit, d)) for d in _steps(radius)])
    left = (tiles.select(F.explode(steps).alias("step"), "counts", "cut", F.col("members").alias("left"))
            .select(F.zip_with("counts", "step", lambda x, d: x + d).alias("counts"), "left",
                    F.when(F.forall("step", lambda d: d == 0), F.col("cut")).otherwise(-1).alias("from_cut")))
    right = tiles.select("counts", "cut", F.col("members").alias("right"))
    pairs = left.join(right, "counts").where("from_cut <= cut").select("left", "right")
    spark = distinct.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return pairs.repartition(tasks).mapInPandas(_compare(radius), "a long, b long").where("a <> b")


def near_duplicate_groups(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row; the component's id is its smallest document id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.
    A null text or one without words has fingerprint 0 and is linked like any
    other. Repeated ids keep their rows. An empty table gives an empty result.
    """
    marked = keep(fingerprints(docs, width, id_col, text_col), "fingerprints")
    first = keep(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = link_fingerprints(first, radius)
    ids = lambda side: first.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id"))
    by_id = (links.join(ids("a"), "a").join(ids("b"), "b")
             .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    roots = smallest_reachable(by_id)
    groups = first.join(roots, first["first_id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id"))
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
