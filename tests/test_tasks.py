"""Large tables are dealt into more tasks, so that no task gets more rows than it can hold."""

from __future__ import annotations

import datetime

from featurelab.operators import order, rates
from featurelab.plans import baseball


def test_tasks_grow_with_the_feed(spark, sf001, monkeypatch):
    monkeypatch.setattr(order, "TASK_ROWS", 500)
    rows = spark.read.parquet(f"{sf001}/batter_counts.parquet").count()
    assert baseball.distinct_batter_rows(spark, sf001).rdd.getNumPartitions() == -(-rows // 500) > 8


def test_no_task_holds_all_games(spark, sf001):
    plan = baseball.batter_games(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_lineup_form_moves_rows_few_times(spark, sf001, tmp_path, monkeypatch):
    plans, write = [], baseball.materialize

    def watched(rows, target):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, target)

    monkeypatch.setattr(baseball, "materialize", watched)
    monkeypatch.setattr(baseball, "busy_values", lambda *_: [])
    baseball.lineup_form_features(spark, sf001, f"{tmp_path}")
    assert plans[0].count("Exchange hashpartitioning") <= 4


def test_busy_entities_get_the_same_rates(spark):
    """Made-up rows: entity 1 has several events a day, 2 has a day without a known value, and one entity is NULL."""
    day = lambda n: datetime.date(2020, 1, 1) + datetime.timedelta(n)
    rows = [(1, 10 * d + e, day(d), (d + e) % 3, 4) for d in range(8) for e in range(3)]
    rows += [(2, 900, day(0), None, 4), (2, 901, day(2), 1, 2), (2, 902, day(4), 1, 0), (None, 903, day(1), 1, 1), (None, 904, day(2), 1, 1)]
    df = spark.createDataFrame(rows, "who long, event long, day date, hit long, at_bat long")

    def expected(who, on):
        before = [r for r in rows if who is not None and r[0] == who and 1 <= (on - r[2]).days <= 3]
        hits = [r[3] for r in before if r[3] is not None]
        total = sum(r[4] for r in before)
        return sum(hits) / total if hits and total else None

    for busy in ([], [1], [1, 2]):
        got = rates.rated_rows(df, "who", "day", "hit", "at_bat", 3, busy, 4, "rate").collect()
        assert {r["event"]: r["rate"] for r in got} == {r[1]: expected(r[0], r[2]) for r in rows} and len(got) == len(rows)


def test_busy_values_have_many_rows(spark, monkeypatch):
    monkeypatch.setattr(order, "BUSY_ROWS", 5)
    assert order.busy_values(spark.createDataFrame([(1,)] * 6 + [(2,)] * 5 + [(None,)] * 9, "who long"), "who") == [1]
