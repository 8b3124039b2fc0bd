"""Golden rate cases: frame edges, same-day events, zero denominators and gaps."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from featurelab.operators import rates
from featurelab.operators.stages import RollingRate

# made-up entity-event rows that hit each edge of the 100-day frame
ROWS = [
    (1, 1, dt.date(2011, 1, 1), 1, 4),
    (1, 2, dt.date(2011, 4, 11), 2, 4),
    (1, 3, dt.date(2011, 4, 11), 0, 2),
    (1, 4, dt.date(2011, 4, 12), 0, 0),
    (1, 5, dt.date(2012, 1, 5), 3, 5),
    (2, 1, dt.date(2011, 1, 1), 0, 0),
    (2, 2, dt.date(2011, 4, 11), 1, 2),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, "entity long, event long, day date, successes long, trials long")


def as_dict(df, key=("entity", "event"), value="rate"):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_rolling_all_history(events):
    got = as_dict(rates.rolling_rate(events, "entity", "day", "successes", "trials", 100, event="event",
                                     out="rate"))
    assert got == {(1, 2): 0.25, (1, 3): 0.25, (1, 4): pytest.approx(1 / 3), (2, 2): None}


def test_daily_rolling_with_trials_only(events):
    got = as_dict(rates.rolling_rate(events, "entity", "day", "successes", "trials", 100,
                                     history_where=F.col("trials") > 0, out="rate"), key=("entity", "day"))
    assert got == {(1, dt.date(2011, 4, 11)): 0.25, (1, dt.date(2011, 4, 12)): pytest.approx(1 / 3)}


def test_lifetime_and_annual(events):
    life = as_dict(rates.lifetime_rate(events, "entity", "successes", "trials"), key=("entity",))
    assert life == {(1,): pytest.approx(0.4), (2,): pytest.approx(0.5)}
    annual = as_dict(rates.annual_rate(events, "entity", "day", "successes", "trials"), key=("entity", "year"))
    assert annual == {(1, 2011): pytest.approx(0.3), (1, 2012): pytest.approx(0.6), (2, 2011): pytest.approx(0.5)}


def test_later_rows_never_change_a_value(events, spark):
    base = as_dict(rates.rolling_rate(events, "entity", "day", "successes", "trials", 100, event="event",
                                      out="rate"))
    extra = spark.createDataFrame([(1, 9, dt.date(2011, 4, 11), 7, 7), (1, 10, dt.date(2011, 6, 1), 5, 9)],
                                  events.schema)
    more = as_dict(rates.rolling_rate(events.unionByName(extra), "entity", "day", "successes", "trials", 100,
                                      event="event", out="rate"))
    assert more[(1, 2)] == base[(1, 2)] and more[(1, 3)] == base[(1, 3)]


def test_rate_at_one_event(events):
    got = as_dict(rates.rolling_rate_at(events, "entity", "day", "successes", "trials", "event", 2, 100,
                                        out="rate"))
    assert got == {(1, 2): 0.25, (2, 2): None}


def test_stage_saves_and_reloads(events, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    stage = RollingRate(entityCol="entity", eventCol="event", dateCol="day", numeratorCol="successes",
                        denominatorCol="trials", days=100, outputCol="rate")
    model = Pipeline(stages=[stage]).fit(events)
    path = os.path.join(str(tmp_path), "pipeline")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(events)
    assert as_dict(again) == as_dict(model.transform(events))
    assert PipelineModel.load(path).stages[0].getOrDefault("days") == 100
