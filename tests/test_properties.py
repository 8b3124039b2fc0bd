"""Properties: results survive repartitioning, and plans keep their intended shape."""

from __future__ import annotations

from featurelab.operators.response import Axis, mean_diff
from featurelab.plans import baseball
from featurelab.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_rate_ignores_partitioning(spark, sf001):
    a = {(r[0], r[1]): r[3] for r in baseball.rolling_batting_average(spark, sf001).collect()}
    import featurelab.plans.baseball as bb

    original = bb.read_table
    try:
        bb.read_table = lambda s, d, n: original(s, d, n).repartition(7)
        b = {(r[0], r[1]): r[3] for r in bb.rolling_batting_average(spark, sf001).collect()}
    finally:
        bb.read_table = original
    assert a == b


def test_mean_diff_ignores_partitioning(spark, sf001):
    car = read_table(spark, sf001, "car")
    groups = [[Axis("weight", "bin", 10)], [Axis("origin", "cat")], [Axis("weight"), Axis("horsepower")]]
    def run(df):
        rows = mean_diff(df, "mpg", groups, label_cols=["a", "b"]).collect()
        return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1] or ""))

    one, many = run(car.coalesce(1)), run(car.repartition(9))
    assert len(one) == len(many) == 3
    for x, y in zip(one, many):
        assert x[:5] == y[:5]
        assert abs(x[5] - y[5]) < 1e-9 and abs(x[6] - y[6]) < 1e-9


def test_trailing_window_plan_has_no_self_join_or_python(spark, sf001):
    plan = _plan(baseball.rolling_batting_average(spark, sf001))
    assert "Window" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") <= 3
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_preview_and_stack(spark):
    from featurelab.operators.order import preview, stack_results

    df = spark.createDataFrame([(i, i % 3) for i in range(40)], "a long, b long")
    assert [r["a"] for r in preview(df, ["b", "a"], 5).collect()] == [0, 3, 6, 9, 12]
    other = spark.createDataFrame([(1.5,)], "c double")
    s = stack_results(df.limit(2), other)
    assert s.columns == ["a", "b", "c"] and s.count() == 3
