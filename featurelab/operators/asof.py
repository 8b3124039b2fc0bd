"""Trailing sums as they were known at an event's start, beside the final ones.

Facts can arrive long after their event. What was known at time t is the final sum less the facts that were still
missing then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of
from featurelab.operators.order import deal


def known_trailing_sums(facts: DataFrame, entity: str, event: str, start: str, arrived: str, values: Sequence[str],
                        days: int = 100, tasks: int | None = None) -> DataFrame:
    """Per entity and event: sums over the entity's facts of the ``days`` days before the event's day.

    ``start`` is the non-NULL time at which a fact's event began. Output: the keys, ``start``, and for each value
    ``final_<value>`` over all such facts and ``known_<value>`` over those that arrived before the event's start;
    likewise ``final_rows`` and ``known_rows``. Sums skip NULLs and are NULL without any value. Values must be
    whole numbers.

    What was known is the final sum less the facts still missing. A fact is missing from midnight after its event
    until it arrives or leaves the window; one that arrives on its event's day never is. Totals of days are
    added up per entity, and only the arrivals of the event's own day are looked at one by one, so no task has to hold more
    of an entity than its days or the rows of one day. ``tasks`` is the number of parts into which the rows are dealt.
    """
    kind = facts.schema[start].dataType
    midnight = lambda after: F.date_add(F.to_date(col_of(start)), after).cast(kind)
    known_from = F.coalesce((col_of(arrived) + F.expr("INTERVAL '0.000001' SECOND")).cast(kind), midnight(1))
    seen = F.least(known_from, midnight(days + 1))
    late = seen > midnight(1)
    parts = {"rows": F.lit(1)}
    for v in values:
        parts |= {v: F.coalesce(col_of(v).cast("long"), F.lit(0)), f"n_{v}": col_of(v).isNotNull().cast("int")}
    row = lambda at, asked: F.struct(at.alias("at"), F.when(F.lit(asked), col_of(event)).alias("event"), F.lit(asked).alias("asked"))
    both = F.array(row(col_of(start), True), F.when(late, row(seen, False)))
    moves = (facts.select(col_of(entity).alias("_entity"), late.alias("_late"), *[c.cast("long").alias(p) for p, c in parts.items()],
                          F.explode(both).alias("_m")).where("_m is not null")
             .select("_entity", F.to_date("_m.at").alias("_day"), F.col("_m.at").alias("_at"), F.col("_m.event").alias("_event"),
                     F.col("_m.asked").alias("_asked"), "_late", *parts))
    keys = ["_entity", "_day"]
    moves = deal(moves, tasks, *keys)
    # Rows that end a fact's absence take from what is missing; late facts add to it from the next day on.
    missing = lambda p: F.when(~F.col("_asked"), -F.col(p)).when(F.col("_late"), F.col(p)).otherwise(0)
    daily = moves.groupBy(*keys).agg(*[F.sum(F.when(F.col("_asked"), F.col(p)).otherwise(0)).alias(p) for p in parts],
                                     *[F.sum(missing(p)).alias(f"_missing_{p}") for p in parts], F.max("_asked").alias("_asked"))
    daily = deal(daily, tasks, "_entity")
    order = Window.partitionBy("_entity").orderBy(F.unix_date("_day"))
    window, earlier = order.rangeBetween(-int(days), -1), order.rangeBetween(Window.unboundedPreceding, -1)
    total = lambda c, frame: F.coalesce(F.sum(c).over(frame), F.lit(0))
    before = daily.select(*keys, "_asked", *[total(p, window).alias(f"final_{p}") for p in parts],
                          *[total(f"_missing_{p}", earlier).alias(f"_missing_{p}") for p in parts]).where("_asked").drop("_asked")
    # Arrivals at the very start of an event come first in its order, as they are known by then.
    today = Window.partitionBy(*keys).orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    came = moves.select(*keys, "_at", "_event", "_asked", *[F.sum(F.when(F.col("_asked"), 0).otherwise(F.col(p))).over(today).alias(f"_came_{p}") for p in parts])
    events = came.where("_asked").drop("_asked").distinct().join(before, keys)
    for p in parts:
        events = events.withColumn(f"known_{p}", F.col(f"final_{p}") - F.col(f"_missing_{p}") + F.col(f"_came_{p}"))
    totals = [F.when(F.col(f"{side}_n_{v}") > 0, F.col(f"{side}_{v}")).alias(f"{side}_{v}") for side in ("final", "known") for v in values]
    return events.select(F.col("_entity").alias(entity), F.col("_event").alias(event), F.col("_at").alias(start), "final_rows", "known_rows", *totals)
