"""Training sequences of a fixed length, packed by Karmarkar-Karp differencing.

Each task turns its documents into token ids and packs them in bundles. In a bundle,
documents shorter than a window are dealt into windows by multiway differencing: it
always merges the two partial partitions with the greatest imbalance, the fullest
window of one with the emptiest of the other. The windows come out nearly equal. If one
exceeds the capacity, the deal is repeated with one window more. Longer documents have to be cut
in any case, so they are cut where they fill the room that is left. The rest of a
bundle moves on to the next, so only the last window of a task may need padding.

No rows are shuffled, and a task holds one bundle at a time.
"""

from __future__ import annotations

import heapq
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of a bundle, in windows; a longer document makes its bundle larger.
BUNDLE_WINDOWS = 32
#: Spellings whose token ids a task remembers at most.
REMEMBERED = 1_000_000
#: Sequence numbers set aside for each task.
SEQUENCES_PER_TASK = 1 << 36

Piece = tuple[int, int, int]  # number of the document in its bundle, start, length


class WordIds(dict):
    """Token ids of space-separated words as little-endian 32-bit numbers, found once and remembered.

    For tokenizers that lower-case, drop white space and part runs of letters from the rest. A text's ids
    are then those of its words in a row. A word of Latin letters goes straight to the
    tokenizer's model, which saves most of the time; any other spelling takes the whole way.
    """

    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xdf, 0x100)}

    def __missing__(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1].lower()] + self[plain[2]]
        elif plain and not word.islower():
            ids = self[word.lower()]
        else:
            found = ([t.id for t in self.model.tokenize(word.translate(self.letters))] if plain
                     else self.tokenizer.encode(word, add_special_tokens=False).ids)
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, text: str, end: int) -> np.ndarray:
        """The ids of a text, followed by ``end``."""
        if len(self) > REMEMBERED:
            self.clear()
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join([*map(self.__getitem__, words), struct.pack("<I", end)]), dtype="<u4")


def difference(sizes: list[int], count: int) -> list[list[int]]:
    """Deal items into ``count`` nearly equal sets by multiway differencing; returns item numbers.

    A partial partition lists its sets by falling sum, less the smallest sum. Two are merged by joining
    the greatest set of one with the smallest of the other, and so on.
    """
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, (i,))] + [(0, ())] * (count - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, i, two = heapq.heappop(heap)
        merged = sorted([(a + b, x + y) for (a, x), (b, y) in zip(one, reversed(two))], reverse=True)
        least = merged[-1][0]
        merged = [(s - least, x) for s, x in merged] if least else merged
        heapq.heappush(heap, (-merged[0][0], i, merged))
    return [list(members) for _, members in heap[0][2]] if heap else []


def fitting_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Nearly equal windows of whole items, as few as the capacity allows."""
    count = -(-sum(sizes) // capacity)
    while True:
        windows = difference(sizes, count)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return windows
        count += 1


def pack(sizes: list[int], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of pieces, and the pieces that are left: less than one window.

    Documents longer than a window are cut to fill the windows of the others. If
    they are too few, the longest of the others are cut as well.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    cut = sum(size > capacity for size in sizes)
    while True:
        whole = order[cut:]
        windows = fitting_windows([sizes[i] for i in whole], capacity)
        room = len(windows) * capacity - sum(sizes[i] for i in whole)
        if room <= sum(sizes[i] for i in order[:cut]):
            break
        cut = min(max(cut + 1, cut + cut // 4), len(order))
    filled = [[(whole[k], 0, sizes[whole[k]]) for k in w] for w in windows]
    free = [capacity - sum(p[2] for p in w) for w in filled]
    at = next((k for k, f in enumerate(free) if f), len(free))
    for i in order[:cut]:
        start = 0
        while start < sizes[i]:
            if at == len(filled):
                filled.append([])
                free.append(capacity)
            length = min(free[at], sizes[i] - start)
            filled[at].append((i, start, length))
            start, free[at] = start + length, free[at] - length
            while at < len(filled) and not free[at]:
                at += 1
    rest = filled.pop() if free and free[-1] else []
    return filled, rest


def _packer(path: str, capacity: int, end: int):
    def bundles(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list, bool]]:
        """Documents (id, ids, start, tokens in all) in lots of a bundle's size, and whether it is the last."""
        words, lot, size = WordIds(path), [], 0
        for rows in batches:
            for key, text in zip(rows["id"], rows["text"]):
                ids = words.encode(text, end)
                lot.append((key, ids, 0, len(ids)))
                size += len(ids)
                if size >= BUNDLE_WINDOWS * capacity:
                    yield lot, False
                    lot, size = [], 0
        yield lot, True

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, held = TaskContext.get().partitionId() * SEQUENCES_PER_TASK, []
        for lot, last in bundles(batches):
            lot = held + lot
            windows, rest = pack([len(ids) for _, ids, _, _ in lot], capacity)
            if last and rest:
                windows, rest = [*windows, rest], []
            held = [(lot[i][0], lot[i][1][s:s + n], lot[i][2] + s, lot[i][3]) for i, s, n in rest]
            out = []
            for pieces in windows:
                offset = 0
                for i, start, length in pieces:
                    key, ids, before, tokens = lot[i]
                    out.append((key, before + start, length, zlib.crc32(ids[start:start + length]), tokens, sequence, offset))
                    offset += length
                sequence += 1
            if out:
                yield pd.DataFrame(out, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row for each piece of a document: where it starts in the document and in its sequence.

    A document's tokens are the ids of its text and then ``end``. Every token lies in exactly one
    piece. Sequences hold ``capacity`` tokens, but for the last of each task. The file
    ``tokenizer_path`` must be on every worker, and its tokenizer must drop white space.

    A null or empty text has the end token alone. Repeated rows are packed as often as they occur,
    null ids stay null, and an empty table gives an empty result. Sequence numbers follow the order of
    the rows in ``docs``, so give a table that is read from files, not one whose order may change.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = rows.mapInPandas(_packer(tokenizer_path, capacity, end),
                              "id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return pieces.select(F.col("id").cast(kind).alias(id_col), *pieces.columns[1:])
