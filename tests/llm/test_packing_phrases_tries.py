"""Packing, phrase mining and prefix trees against brute-force versions, on small odd rows.

All texts and conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from featurelab.llm import jobs, packing, phrases, prefix_trie

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(60)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + rng.choice([".", " !", "\n", "\t", ""])
    odd = [None, "", " \n\t ", "one", "It's 5 o'clock, 'sword' <|endoftext|> ###", "ΑΣ ΣΑΣ İx ªº É́ a\x1cb\r\nc", "again, again. again " * 70]
    return odd + ["".join(say(rng.randint(1, 60)) for _ in range(rng.randint(1, 9))) for _ in range(80)] + [say(9000)] * 2


def documents(spark, texts):
    """Documents with columns whose names operators might use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], 1, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, phrase string, id long")


def test_every_token_is_packed_once(spark, texts, tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for t in texts]
    docs = documents(spark, texts).repartition(3, "doc_id")
    rows = packing.pack_documents(docs, tokenizer_path, capacity=128).collect()
    next_start, filled = Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == next_start[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        next_start[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:next_start[r["doc_id"]]].tobytes())
    assert next_start == {i: len(x) for i, x in enumerate(ids)}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 128 and sum(n < 128 for n in filled.values()) <= 3
    assert packing.pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_differencing_gives_near_equal_windows():
    rng = random.Random(3)
    sizes = [rng.randint(1, 500) for _ in range(200)]
    sets = packing.difference(sizes, 8)
    sums = [sum(sizes[i] for i in s) for s in sets]
    assert sorted(i for s in sets for i in s) == list(range(200)) and max(sums) - min(sums) <= 5
    assert [sorted(s) for s in packing.difference([8, 7, 6, 5, 4], 2)] in ([[0, 1], [2, 3, 4]], [[0, 2], [1, 3, 4]], [[1, 2], [0, 3, 4]],
                                                                          [[2, 3, 4], [0, 1]], [[1, 3, 4], [0, 2]], [[0, 3, 4], [1, 2]])


def test_more_windows_open_when_whole_items_exceed_the_capacity():
    windows = packing.fitting_windows([6, 6, 6], 10)
    assert len(windows) == 3 and all(len(w) == 1 for w in windows)
    assert packing.fitting_windows([], 10) == []


def brute_phrases(rows, top, least=10):
    counts = defaultdict(lambda: defaultdict(int))
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(ASCII_LOWER)):
            w = re.findall("[^ \t]+", piece)
            for m in (1, 2, 3):
                for i in range(len(w) - m + 1):
                    counts[lang or "und"][tuple(w[i:i + m])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p for q, b in often.items() if len(q) == 3 for p in (q[:2], q[1:]) if 2 * b >= f[p]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_a_plain_count(spark, texts, top):
    docs = documents(spark, texts)
    found = phrases.collocations(docs, top=top).collect()
    expected = brute_phrases([(r["text"], r["lang"]) for r in docs.collect()], top)
    assert len(expected) > 10 and sorted(map(tuple, found)) == expected


def test_no_texts_have_no_phrases(spark, texts):
    assert phrases.collocations(documents(spark, texts).limit(0)).count() == 0
    assert phrases.collocations(documents(spark, [None, "", " .. "])).count() == 0


def brute_tree(rows):
    own = defaultdict(list)
    for c, turn, role, text in rows:
        own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    full = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        full[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, path in full.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children.update(p[:-1] for p in members if p)
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if full[c] == p).encode()).hexdigest())
                   for p, m in members.items()), key=str)


def test_prefix_tree_equals_brute_force(spark):
    rng = random.Random(7)
    said = [("user", "hi"), ("assistant", "hello there"), ("user", None), (None, "héé"), ("user", ""), ("userh", "i")]
    rows = []
    for c in [*range(0, 60), *range(100, 130), *range(205, 230), *range(1000, 1700, 3)]:
        same = c >= 1000  # copies of one conversation
        rows += [(c, None if i == 0 and c % 7 == 0 else i, *(said[i % 6] if same else rng.choice(said)))
                 for i in range(4 if same else rng.randint(1, 9))]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = brute_tree(rows)
    paths = jobs.shared_openings(table)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        for block_turns in (6, 100_000):
            found = prefix_trie.prefix_nodes(paths, block_turns).collect()
            assert sorted(map(tuple, found), key=str) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert prefix_trie.prefix_nodes(paths.limit(0)).count() == 0
