"""Aggregates over the prefix tree of all conversations, from double-array tries.

Conversations that begin with the same turns share the tree's upper nodes. Their turns
become fixed-width keys, so a conversation is one binary path whose order is that of
the tree. Equal paths are merged first. Sorted ranges of paths form the shards: a hot
first turn is spread over as many of them as it needs. A task reads its range in blocks.
It gives the turns of a block dense ids, packs their tree into the BASE and CHECK arrays of a
double-array trie, and follows all paths through it at once.

A node can lie in several blocks only if a block's first or last path goes through it.
Each block knows the path before it and the path after it, so it counts what is new in it, and the
sums of such shared nodes add up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import keep, small_side

#: Bytes of a turn in a path: a digest of its role and text, then its number of characters.
DIGEST, TURN = 16, 24
#: Turns of a block of paths; a longer path forms a block of its own.
BLOCK_TURNS = 100_000
#: Ids that are gathered into one row while a node's list of members is put together.
IDS_AT_ONCE = 256

NODE = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def turn_key(role: Column, text: Column) -> Column:
    """A turn as 48 hexadecimal digits; equal for equal role and text, null counting as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.length(text)), 2 * (TURN - DIGEST), "0"))


@dataclass
class Paths:
    """Paths of a block in order: their turns in a row as dense ids, and where each path starts."""

    turns: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    chars: np.ndarray  # characters of each dense turn id

    @classmethod
    def of(cls, paths: list[bytes]) -> Paths:
        """Dense ids follow the order in which turns are met level by level, so siblings get neighbouring ids."""
        lengths = np.array([len(p) // TURN for p in paths])
        starts = np.append(0, np.cumsum(lengths)[:-1])
        keys = np.frombuffer(b"".join(paths), dtype=f"V{TURN}")
        digests = np.ascontiguousarray(keys).view(">u8").reshape(-1, TURN // 8)
        by_level = np.argsort(np.arange(len(keys)) - np.repeat(starts, lengths), kind="stable")
        _, first, named = np.unique(digests[by_level], axis=0, return_index=True, return_inverse=True)
        order = np.argsort(first)
        rank = np.empty(len(first), dtype=np.int64)
        rank[order] = np.arange(len(first))
        turns = np.empty(len(keys), dtype=np.int64)
        turns[by_level] = rank[named.ravel()]
        return cls(turns, starts, lengths, digests[by_level][first[order], -1].astype(np.int64))

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the paths that go on and their next turn."""
        on, depth = np.flatnonzero(self.lengths > 0), 0
        while len(on):
            yield on, self.turns[self.starts[on] + depth]
            depth += 1
            on = on[self.lengths[on] > depth]


class DoubleArray:
    """A trie in two arrays: the child of state s by turn c is t = base[s] + c if check[t] = s. State 0 is the root."""

    def __init__(self, paths: Paths):
        self.base, self.check = np.zeros(1024, dtype=np.int64), np.full(1024, -1, dtype=np.int64)
        self.check[0] = 0
        self.top = 0  # the last state in use
        state = np.zeros(len(paths.lengths), dtype=np.int64)
        for on, turn in paths.levels():
            edges = np.unique(np.stack([state[on], turn], axis=1), axis=0)
            parents, first, count = np.unique(edges[:, 0], return_index=True, return_counts=True)
            for i in np.flatnonzero(count > 1):
                self._place(parents[i], edges[first[i]:first[i] + count[i], 1])
            only = count == 1
            self._place_only_children(parents[only], edges[first[only], 1])
            state[on] = self.base[state[on]] + turn

    def _reserve(self, more: int) -> None:
        short = self.top + more + 1 - len(self.check)
        if short > 0:
            grow = max(short, len(self.check))
            self.base = np.append(self.base, np.zeros(grow, dtype=np.int64))
            self.check = np.append(self.check, np.full(grow, -1, dtype=np.int64))

    def _place(self, state: int, turns: np.ndarray) -> None:
        """Give ``state`` children for all ``turns`` (ascending): between others if one of some places fits, else behind all."""
        shape = turns - turns[0]
        self._reserve(shape[-1] + 1)
        free = np.flatnonzero(self.check[:max(self.top - shape[-1], 0)] < 0)
        tried = free[::max(len(free) // 32, 1)]
        at = next((f for f in tried if (self.check[f + shape] < 0).all()), self.top + 1)
        self.base[state] = at - turns[0]
        self.check[at + shape] = state
        self.top = max(self.top, int(at + shape[-1]))

    def _place_only_children(self, states: np.ndarray, turns: np.ndarray) -> None:
        """Give each of ``states`` its only child, in the lowest free places."""
        self._reserve(len(states))
        free = np.flatnonzero(self.check < 0)[:len(states)]
        self.base[states] = free - turns
        self.check[free] = states
        self.top = max(self.top, int(free.max(initial=0)))

    def follow(self, paths: Paths) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, the paths that go on, their next turn and the state it leads to."""
        state = np.zeros(len(paths.lengths), dtype=np.int64)
        for on, turn in paths.levels():
            before = state[on]
            state[on] = self.base[before] + turn
            if (self.check[state[on]] != before).any():
                raise ValueError("a path leaves the trie")
            yield on, turn, state[on]


def _common_turns(one: bytes, two: bytes | None) -> int:
    return len(os.path.commonprefix([one, two])) // TURN if two is not None else -1


def _prefix_keys(path: bytes, turns: int) -> list[bytes]:
    """A digest of the path's first 0, 1, ... ``turns`` turns."""
    seen = hashlib.blake2b(digest_size=DIGEST)
    keys = [seen.digest()]
    for at in range(0, turns * TURN, TURN):
        seen.update(path[at:at + TURN])
        keys.append(seen.digest())
    return keys


def block_nodes(rows: list[tuple[bytes, int, int, str]], before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """The nodes of a block of (path, conversations, smallest id, digest of the ids), as ``NODE``.

    Nodes with a ``key`` may lie in other blocks too: ``conv_id`` is then a minimum and the counts are
    parts of sums. ``parent_key`` names a parent of this kind.
    """
    names, counts, least, digests = zip(*rows)
    paths, counts, least = Paths.of(list(names)), np.array(counts), np.array(least)
    trie = DoubleArray(paths)
    size = trie.top + 1
    n, depth, chars = (np.zeros(size, dtype=np.int64) for _ in range(3))
    member = np.full(size, np.iinfo(np.int64).max)
    n[0], member[0] = counts.sum(), least.min()
    ends = np.full(size, None, dtype=object)
    ends[0] = digests[0] if not paths.lengths[0] else None
    levels, firsts, lasts = [np.array([0])], [0], [0]
    for on, turn, state in trie.follow(paths):
        np.add.at(n, state, counts[on])
        np.minimum.at(member, state, least[on])
        depth[state], chars[state] = len(levels), paths.chars[turn]
        done = paths.lengths[on] == len(levels)
        ends[state[done]] = [digests[i] for i in on[done]]
        levels.append(np.unique(state))
        firsts += [int(state[0])] if on[0] == 0 else []
        lasts += [int(state[-1])] if on[-1] == len(rows) - 1 else []
    shared_before, shared_after = _common_turns(names[0], before), _common_turns(names[-1], after)
    fresh, inner = np.ones(size, dtype=bool), np.zeros(size, dtype=bool)
    fresh[firsts[:shared_before + 1]] = False
    parent = trie.check[:size]
    nodes = np.concatenate(levels)
    inner[parent[nodes[1:]]] = True
    if shared_after == len(names[-1]) // TURN:
        inner[lasts[-1]] = True
    children, leaves, saved = np.zeros(size, dtype=np.int64), (~inner).astype(np.int64), chars * (n - fresh)
    for level in reversed(levels[1:]):
        np.add.at(children, parent[level], fresh[level])
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    keys = dict(zip(firsts, _prefix_keys(names[0], max(shared_before, 0))))
    keys |= dict(zip(lasts, _prefix_keys(names[-1], max(shared_after, 0))))
    above = [None, *parent[nodes[1:]].tolist()]
    parent_keys = [keys.get(s) for s in above]
    return pd.DataFrame({
        "key": [keys.get(s) for s in nodes.tolist()], "parent_key": parent_keys, "depth": depth[nodes],
        "conv_id": member[nodes],
        "parent_conv_id": pd.array([None if s is None or k else int(member[s]) for s, k in zip(above, parent_keys)], dtype="Int64"),
        "n_convs": n[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": ends[nodes]})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, bytes, int, int, str | None]]:
    """One (part, path, conversations, smallest id, digest of the ids) for all consecutive rows of a path."""
    now, n, least, seen = None, 0, None, None
    for rows in batches:
        for part, path, ids, count, first in zip(rows["part"], rows["path"], rows["ids"], rows["n"], rows["least"]):
            if now != (part, path):
                if now:
                    yield *now, n, least, seen and seen.hexdigest()
                now, n, least, seen = (part, path), 0, first, None
            if count:
                seen = seen or hashlib.sha256()
                seen.update((("," if n else "") + ids).encode())
                n += count
    if now:
        yield *now, n, least, seen and seen.hexdigest()


def _trie_blocks(block_turns: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Nodes of every block. Of each part, rows without conversations only tell the paths before and after it."""
        block, turns, at, before = [], 0, None, None
        for part, path, n, least, digest in _merged(batches):
            if block and (part != at or not n or turns >= block_turns):
                yield block_nodes(block, before, path if part == at else None)
                before, block, turns = block[-1][0], [], 0
            if part != at:
                at, before = part, None
            if n:
                block.append((path, n, least, digest))
                turns += len(path) // TURN
            else:
                before = path
        if block:
            yield block_nodes(block, before, None)
    return run


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """(conv_id, path): every conversation's turns in order, null turn numbers first, as hexadecimal turn keys.

    Equal turn numbers are ordered by the turns' keys. Rows without a conversation id name no
    conversation and are left out.
    """
    turn = F.struct(F.col(turn_col), turn_key(F.col(role_col), F.col(text_col)).alias("key"))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["key"]), "").alias("path")))


def prefix_nodes(paths: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each node of the prefix tree of ``paths`` (conv_id, path); the path may be empty.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with the node's turns.
    ``saved_tokens`` sums the characters that need not be processed again for conversations that share turns, over the node and
    all below it. ``ends_sha256`` is the digest of the ids that end at the node, ascending and comma-joined.
    An empty table has no nodes. A path has to fit a task, as a conversation does.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    merged = (paths.groupBy(F.unhex("path").alias("path"), F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("lot"))
              .agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least")))
    ranges = keep(merged.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "conversation-paths")
    order = Window.orderBy("part")  # one row for each partition
    ends = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    near = ends.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    borders = near.select("part", F.explode(F.array("before", "after")).alias("path")).where("path is not null")
    rows = (ranges.unionByName(borders.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", "path", "lot").select("part", "path", "ids", "n", "least"))
    nodes = keep(rows.mapInPandas(_trie_blocks(block_turns), NODE), "prefix-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = keep(nodes.where("key is not null").groupBy("key", "parent_key", "depth")
                  .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    both = nodes.where("key is null").unionByName(shared, allowMissingColumns=True)
    parents = small_side(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    known = both.where("parent_key is null")
    sought = both.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("shared_parent"))
    return known.unionByName(sought.select(known.columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
