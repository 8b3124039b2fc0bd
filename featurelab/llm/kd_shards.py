"""Shards of equal size by k-d tree partitioning over document metadata.

All documents form the first node. A node is split along the metadata column in which
its documents are spread widest, at the weighted median of their sizes, until its
leaves reach the target size. Documents of a shard so resemble each other in their
metadata. A median is found from sums over bins that narrow down to it, for all nodes
of a level at once; rows are never sorted or gathered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.llm.tables import add_offsets, keep

#: Bits of a position along a column, and of the pseudorandom number that orders equal positions.
PLACE_BITS, TIE_BITS = 30, 32
#: Bins a node's range is cut into at each narrowing.
BINS = 4096


def _place(df: DataFrame, name: str, low, high) -> Column:
    """A whole number from 0 to 2^30 - 1: numbers by value, other types by hash, nulls first."""
    top = (1 << PLACE_BITS) - 1
    if isinstance(df.schema[name].dataType, T.NumericType):
        spread = float(high - low) if high is not None and high > low else 1.0
        place = F.floor((F.col(name).cast("double") - F.lit(float(low or 0))) / spread * top)
    else:
        place = F.pmod(F.xxhash64(name), F.lit(top)) + 1
    return F.coalesce(place, F.lit(0)).cast("long")


@dataclass
class Split:
    """The search for one node's median among keys from ``start`` on, in bins of ``width``.

    ``left`` of the node's leaves go below the cut, with ``goal`` of its bytes. Keys below
    ``start`` hold ``below`` bytes.
    """

    axis: int
    left: int
    goal: float
    start: int
    width: int
    below: int = 0
    cut: int | None = None


def _per_node(splits: dict[int, Split], leaves: int, field: str) -> Column:
    """A field of the row's node; null for nodes that aren't split."""
    return F.get(F.lit([getattr(splits[i], field) if i in splits else None for i in range(leaves)]).cast("array<bigint>"), F.col("node"))


def _key(dims: list[str], splits: dict[int, Split], leaves: int) -> Column:
    """The row's place along its node's axis, equal places in pseudorandom order."""
    place = F.get(F.array(*dims), _per_node(splits, leaves, "axis").cast("int"))
    return F.shiftleft(place, TIE_BITS) + F.col("tie")


def _find_cuts(keyed: DataFrame, splits: dict[int, Split], leaves: int, tolerance: float) -> None:
    """Set each split's ``cut``: keys below it hold ``goal`` bytes, within half of ``tolerance`` if rows allow.

    Each round sums the bytes in the bins of all open searches at once. It then goes on
    within the one bin of each node in which the goal is reached.
    """
    while open_splits := {n: s for n, s in splits.items() if s.cut is None}:
        of = lambda field: _per_node(open_splits, leaves, field)
        upto = Window.partitionBy("node").orderBy("bin")
        sums = (keyed.withColumns({"start": of("start"), "width": of("width")}).where(F.col("key") >= F.col("start"))
                .withColumn("bin", F.expr("(key - start) div width")).where(F.col("bin") < BINS)
                .groupBy("node", "bin").agg(F.sum("size").alias("bytes")).withColumn("upto", F.sum("bytes").over(upto)))
        found = (sums.where(F.col("upto") >= F.ceil(of("goal")) - of("below")).groupBy("node")
                 .agg(F.min(F.struct("bin", "upto", "bytes")).alias("b")).select("node", "b.*").collect())
        for r in found:
            s = open_splits[r["node"]]
            end = s.below + r["upto"]
            s.start, s.below = s.start + r["bin"] * s.width, end - r["bytes"]
            if s.width == 1 or r["bytes"] <= tolerance:
                s.cut = s.start if s.goal - s.below < end - s.goal else s.start + s.width
            s.width = -(-s.width // BINS)


def shard_documents(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None,
                    by: tuple[str, ...] = ("lang", "source", "n_chars"), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row; slots count from 0 in each shard.

    A document's size is the UTF-8 length of its text, none for a null, plus 8 bytes. Give
    the ``target_bytes`` of a shard or the number of ``shards``. Shard sizes differ by little
    more than single documents do. Equal metadata and repeated rows are told apart by a hash
    of id and text; only rows equal in both must stay together. An empty table has no shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *[F.col(c).alias(f"by{i}") for i, c in enumerate(by)])
    slim = keep(slim, "document-sizes")
    dims = [f"by{i}" for i in range(len(by))]
    numeric = [c for c in dims if isinstance(slim.schema[c].dataType, T.NumericType)]
    ends = slim.agg(F.sum("size").alias("all"), *[f(c).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.min, F.max)]).first().asDict()
    total = ends["all"] or 0
    leaves = shards or max(1, -(-total // target_bytes))
    tie = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(1 << TIE_BITS))
    rows = keep(slim.select("id", "size", "text_crc32", tie.alias("tie"), F.lit(0).alias("node"),
                            *[_place(slim, c, ends.get(f"min_{c}"), ends.get(f"max_{c}")).alias(c) for c in dims]), "document-places")

    open_leaves = {0: leaves} if total else {}
    while open_leaves := {n: k for n, k in open_leaves.items() if k > 1}:
        ends = [f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(dims) for f in (F.min, F.max)]
        splits = {}
        for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect():
            if r["node"] in open_leaves:
                axis = max(range(len(dims)), key=lambda i: (r[f"max{i}"] - r[f"min{i}"], -i))
                low, high = r[f"min{axis}"] << TIE_BITS, (r[f"max{axis}"] + 1) << TIE_BITS
                k = open_leaves[r["node"]]
                splits[r["node"]] = Split(axis, k // 2, r["bytes"] * (k // 2) / k, low, -(-(high - low) // BINS))
        keyed = rows.withColumn("key", _key(dims, splits, leaves))
        _find_cuts(keyed.where("key is not null").select("node", "key", "size"), splits, leaves, total / leaves / 1000)
        right = F.col("key") >= _per_node(splits, leaves, "cut")
        rows = keep(keyed.withColumn("node", F.when(right, F.col("node") + _per_node(splits, leaves, "left"))
                                     .otherwise(F.col("node")).cast("int")).drop("key"), "document-places")
        open_leaves = {m: n for node, s in splits.items()
                       for m, n in ((node, s.left), (node + s.left, open_leaves[node] - s.left))}
    return add_offsets(rows.select("id", "size", "text_crc32", F.col("node").alias("shard")), "shard",
                       ["id", "text_crc32"], None, "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
