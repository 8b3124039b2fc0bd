"""Statistics at their edges: constant and empty columns, independence, dominant values, many ranges."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators.association import cramers_v, pearson_pairs, tschuprows_t
from featurelab.operators import order
from featurelab.operators.order import cut_at_ranks, global_rank
from featurelab.operators.profile import exact_quantiles
from featurelab.streaming.merge import annual_table, lifetime_table, merge_arrivals


def test_pearson_is_null_for_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(float(i), 3.0, None) for i in range(9)], "a double, flat double, empty double")
    assert [r["r"] for r in pearson_pairs(df, ["a", "flat", "empty"]).collect()] == [None] * 3


def test_association_of_independent_columns_is_zero(spark):
    cells = [(f"a{i}", f"b{j}") for i in range(3) for j in range(5) for _ in range((i + 1) * (j + 1))]
    df = spark.createDataFrame(cells, "a string, b string")
    v, t = cramers_v(df, [("a", "b")]).first(), tschuprows_t(df, [("a", "b")]).first()
    for value in (v["v_plain"], v["v_corrected"], t["t_plain"], t["t_corrected"]):
        assert value == pytest.approx(0, abs=1e-6)


def test_quantiles_with_a_dominant_value_and_an_empty_column(spark):
    values = [4.0] * 60 + [float(x) for x in range(41)]
    df = spark.createDataFrame([(v, None) for v in values], "x double, empty double")
    got = {r["column_name"]: r for r in exact_quantiles(df, ["x", "empty"], names=["q1", "q2", "q3"]).collect()}
    assert [got["x"][q] for q in ("q1", "q2", "q3")] == list(np.quantile(values, [0.25, 0.5, 0.75]))
    assert [got["empty"][q] for q in ("q1", "q2", "q3")] == [None] * 3


def test_rank_with_many_ranges(spark):
    df = spark.range(3000).select((F.col("id") * 7 % 3000).alias("v"))
    ranked = global_rank(df, ["v"], num_ranges=1500)
    assert ranked.where("rank <> v + 1").count() == 0 and ranked.count() == 3000


def test_daily_merges_in_any_order_equal_one_merge(spark, tmp_path):
    days = [dt.datetime(2012, 5, d, 12) for d in (1, 2, 3)]
    rows = [(b, g, 4, b % 3, days[(b + g) % 3]) for b in range(4) for g in range(6)] * 2
    feed = spark.createDataFrame(rows, "batter long, game_id long, at_bat int, hit int, loaded_at timestamp")
    game = spark.createDataFrame([(g, days[0] if g else None) for g in range(5)], "game_id long, local_date timestamp")
    merge_arrivals(feed, game, f"{tmp_path}/once")
    for day in (days[2], days[0], days[1], days[0]):
        merge_arrivals(feed.where(F.col("loaded_at") == day), game, f"{tmp_path}/daily")
    for table in (lifetime_table, annual_table):
        once, daily = ({tuple(r) for r in table(spark, f"{tmp_path}/{d}").collect()} for d in ("once", "daily"))
        assert once == daily and once
    assert lifetime_table(spark, f"{tmp_path}/once").where("at_bats <> 24").count() == 0


@pytest.mark.parametrize("repeated", [False, True])
def test_cuts_by_rank_are_exact(spark, monkeypatch, repeated):
    monkeypatch.setattr(order, "SOUGHT_ROWS", 50)
    monkeypatch.setattr(order, "SEARCH_RANGES", 8)
    rows = [(i * 7919 % 13, f"n{i * 31 % 997:03d}") for i in range(3000 if repeated else 997)]
    ranks = [1, 2, 2, 300, 700, 990]
    found = cut_at_ranks(spark.createDataFrame(rows, "a int, b string"), ["a", "b"], ranks, "cuts").collect()
    expected = [(a, b, sum(r <= i for r in ranks)) for i, (a, b) in enumerate(sorted(rows), 1)]
    assert sorted(map(tuple, found)) == expected


def test_many_ranks_are_found_in_one_pass(spark, monkeypatch):
    passes, split = [], order._split_points
    monkeypatch.setattr(order, "_split_points", lambda *a: passes.append(1) or split(*a))
    ranks = list(range(1, 100_000, 600))
    found = cut_at_ranks(spark.range(100_000), ["id"], ranks, "cuts")
    assert found.where("cuts != floor(id / 600) + 1").count() == 0
    assert len(passes) == 1
