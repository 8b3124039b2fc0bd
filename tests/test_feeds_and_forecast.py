"""Score streams, headerless feeds and the saved win forecast. All rows of the first two tests are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
from featurelab.sources.schemas import SCHEMAS
from featurelab.sources.tables import load_once
from featurelab.streaming.scores import scores_from_stream


def test_score_stream_stopped_and_restarted(spark, tmp_path):
    at = lambda hour: dt.datetime(2012, 5, 1, hour)
    old, new = (1, 2, 3, 4, 5, "A", at(8)), (1, 6, 3, 4, 5, " h", at(9))
    other = (2, 0, 0, None, None, None, at(7))
    expected = {(1, 6, " h", True, 2), (2, 0, None, None, 1)}
    for name, batches in {"late": [[new, other], [old, old], [new]], "in order": [[old], [new, new], [other]]}.items():
        feed, out = f"{tmp_path}/{name}/feed", f"{tmp_path}/{name}/out"
        for rows in batches:
            spark.createDataFrame(rows, SCHEMAS["boxscore"]).coalesce(1).write.mode("append").parquet(feed)
            table = scores_from_stream(spark, feed, out)
        got = {(r["game_id"], r["home_runs"], r["winner_home_or_away"], r["home_win"], r["n_reports"]) for r in table.collect()}
        assert got == expected, name


def test_headerless_files_load_once(spark, tmp_path):
    for name, text in {"first": "1,a\n,b\n\n", "second": "7,z\n"}.items():
        (tmp_path / name).write_text(text)
    table = f"feed_{uuid.uuid4().hex}"
    for name in ("first", "second"):
        rows = load_once(spark, f"{tmp_path}/{name}", table, "n int, s string", f"{tmp_path}/table").collect()
        assert {tuple(r) for r in rows} == {(1, "a"), (None, "b")}
