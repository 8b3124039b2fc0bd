"""The corpus pipeline's stages on small made-up documents with repeats, nulls and near copies."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)] + ["the", "of", "and", "to", "in"] * 20
    say = lambda n: " ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(n // 12))
    item = " ".join(rng.sample(vocabulary[:500], 30))
    clean = [say(240) for _ in range(30)]
    texts = [*clean, clean[3], clean[4] + " end", say(120) + " " + item + " " + say(120), "buy$$$ now### " * 60, "", None, "too short"]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[7], (None, say(240), None, None, 1)]  # a repeated row, and one without an id
    out = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(out / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(out / "benchmark.parquet"))
    return str(out)


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda rows: sorted((r["doc_id"] for r in rows.select("doc_id").collect()), key=str)
    good = pipeline.good_documents(spark, docs, folder)
    assert ids(good) == sorted([*range(33), 7, None], key=str)
    single = pipeline.distinct_documents(spark, good, folder)
    assert ids(single) == sorted([*range(30), 32, None], key=str) and single.columns == docs.columns
    unleaked = pipeline.unleaked_documents(spark, single, folder)
    assert ids(unleaked) == sorted([*range(30), None], key=str)
    mixed = pipeline.mixed_documents(spark, unleaked, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= {*range(30), None}
    sharded = pipeline.sharded_documents(spark, mixed, folder).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in sharded) == sorted((str(r["doc_id"]), r["text"]) for r in mixed.collect())
    slots = sorted((r["shard"], r["slot"]) for r in sharded)
    assert slots == [(s, i) for s in sorted({s for s, _ in slots}) for i in range(sum(x == s for x, _ in slots))]
