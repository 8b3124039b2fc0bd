"""Lifetime, annual and trailing-window rates of entity-event tables.

A rate is a ratio of sums (never a mean of ratios).  Trailing windows cover
calendar days ``[d - days, d - 1]``: events on the anchor day never see each
other.  Instead of an interval self-join (quadratic per entity) the trailing
sums are a range-frame window over *daily totals*, so a frame holds at most
``days`` rows however many events an entity has per day, and a hot entity
costs no more than an ordinary one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of, ratio
from featurelab.operators.order import deal

ROWS = "_rows"


def attach_event_date(facts: DataFrame, events: DataFrame, key: str = "game_id",
                      ts: str = "local_date", date_col: str = "local_date",
                      dated_only: bool = False) -> DataFrame:
    """Inner-join facts to events on ``key`` and add the event's calendar date.

    Facts whose key has no event are dropped.  With ``dated_only`` facts of
    undated events are dropped too; otherwise they keep a NULL date.
    """
    ev = events.select(col_of(key).alias(key), F.to_date(col_of(ts)).alias(date_col))
    if dated_only:
        ev = ev.where(F.col(date_col).isNotNull())
    return facts.join(ev, key, "inner").select(*[col_of(c) for c in facts.columns], date_col)


def lifetime_rate(df: DataFrame, entity: str | Sequence[str], num: str, den: str,
                  num_out: str = "num", den_out: str = "den", rate_out: str = "rate") -> DataFrame:
    """Σnum / Σden per entity over rows with den > 0.

    Sums skip NULLs; the rate is NULL when the numerator sum is NULL.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    return (
        df.where(col_of(den) > 0)
        .groupBy(*keys)
        .agg(F.sum(col_of(num)).alias(num_out), F.sum(col_of(den)).alias(den_out))
        .withColumn(rate_out, ratio(num_out, den_out))
    )


def annual_rate(df: DataFrame, entity: str, date: str, num: str, den: str,
                year_out: str = "year", **names) -> DataFrame:
    """The lifetime rate per entity and calendar year of ``date`` (a NULL date is its own year)."""
    return lifetime_rate(df.withColumn(year_out, F.year(col_of(date))), [entity, year_out],
                         num, den, **names)


def daily_totals(df: DataFrame, keys: Sequence[str], date: str, values: Sequence[str],
                 where: Column | None = None) -> DataFrame:
    """Per ``keys`` + date: sums of ``values`` and a row count, over rows passing ``where``.

    Rows failing ``where`` still produce their key (with NULL sums and count 0),
    because the filter applies only to what is summed.
    """
    aggs = []
    for v in values:
        c = col_of(v)
        aggs.append(F.sum(c if where is None else F.when(where, c)).alias(v))
    aggs.append((F.count(F.lit(1)) if where is None else F.count(F.when(where, F.lit(1)))).alias(ROWS))
    return df.groupBy(*keys, date).agg(*aggs)


def trailing_window(daily: DataFrame, entity: str, date: str, values: Sequence[str],
                    days: int = 100) -> DataFrame:
    """Sums of ``values`` and of the row count over the entity's days ``[d - days, d - 1]``.

    ``daily`` holds one row per entity and day (see :func:`daily_totals`).
    """
    w = (Window.partitionBy(entity).orderBy(F.unix_date(F.col(date)))
         .rangeBetween(-int(days), -1))
    return daily.select(
        entity, date,
        *[F.sum(F.col(v)).over(w).alias(v) for v in values],
        F.coalesce(F.sum(F.col(ROWS)).over(w), F.lit(0)).cast("long").alias(ROWS),
    )


def span_sums(daily: DataFrame, entity: str, date: str, values: Sequence[str], spans: Sequence[int]) -> DataFrame:
    """Add ``<value>_<days>`` for each value and span: the entity's sum over the days ``[d - days, d - 1]``.

    ``daily`` holds one row per entity and day with whole-number ``values``. A span's sum is the running total
    before the day less the one before the span, so all spans come from one sort, and a
    row costs the same however long they are.
    """
    order = Window.partitionBy(entity).orderBy(F.unix_date(F.col(date)))
    upto = lambda v, days: F.coalesce(F.sum(v).over(order.rangeBetween(Window.unboundedPreceding, -days - 1)), F.lit(0))
    return daily.select("*", *[(upto(v, 0) - upto(v, days)).alias(f"{v}_{days}") for days in spans for v in values])


def trailing_sums(df: DataFrame, entity: str, date: str, values: Sequence[str], days: int = 100,
                  event: str | None = None, where: Column | None = None,
                  keep_empty: bool = False, count_out: str = "n_prior", tasks: int | None = None) -> DataFrame:
    """Per (entity, event), or per (entity, date) without ``event``: sums over the frame.

    The frame holds the entity's rows (passing ``where``) dated ``d - days`` to
    ``d - 1``.  ``count_out`` is the number of such rows; rows with an empty
    frame are dropped unless ``keep_empty``.  Events are first collapsed to
    one row each and then to days, so partial aggregation runs before each
    shuffle and the window sees one row per entity-day.  ``tasks`` is the number
    of parts for each shuffle; give it for large inputs, to bound a task's memory.
    """
    if event is not None:
        per_event = daily_totals(df, [entity, event], date, values, where)
        if tasks:
            per_event = deal(per_event, tasks, entity, date)
        daily = per_event.groupBy(entity, date).agg(
            *[F.sum(F.col(v)).alias(v) for v in values], F.sum(F.col(ROWS)).alias(ROWS)
        )
    else:
        daily = daily_totals(deal(df, tasks, entity, date) if tasks else df, [entity], date, values, where)
    if tasks:
        daily = deal(daily, tasks, entity)
    framed = trailing_window(daily, entity, date, list(values), days)
    if event is not None:
        keys = per_event.select(entity, event, date)
        framed = keys.join(framed, [entity, date], "inner")
    if not keep_empty:
        framed = framed.where(F.col(ROWS) > 0)
    return framed.withColumnRenamed(ROWS, count_out)


def rolling_rate(df: DataFrame, entity: str, date: str, num: str, den: str, days: int = 100,
                 event: str | None = None, history_where: Column | None = None,
                 out: str = "rolling_rate", tasks: int | None = None) -> DataFrame:
    """Trailing rate Σnum / Σden over the entity's earlier ``days`` days, per event (or day).

    Without ``history_where`` every earlier row counts (a frame holding only
    den = 0 gives a NULL rate); with it only passing rows count and a frame
    without such rows drops the event.
    """
    sums = trailing_sums(df, entity, date, [num, den], days, event=event, where=history_where, tasks=tasks)
    keys = [entity] + ([event] if event else []) + [date]
    return sums.select(*keys, ratio(num, den).alias(out))


def rated_rows(df: DataFrame, entity: str, date: str, num: str, den: str, days: int, busy: Sequence, tasks: int,
               out: str = "rolling_rate") -> DataFrame:
    """``df`` with each row's trailing rate Σnum / Σden over the entity's earlier ``days`` days; NULL without such rows.

    Rows move once, to the other rows of their entity. Only entities named in ``busy``, with too many rows for one task, are summed
    by day first. ``num`` and ``den`` are whole numbers; the other columns are kept.
    """
    known = f"_{num}_known"
    values = [num, den, known]
    rate = F.when(F.col(entity).isNotNull() & (F.col(f"{known}_{days}") > 0), ratio(f"{num}_{days}", f"{den}_{days}")).alias(out)
    kept = [c for c in df.columns if c not in (num, den)]
    df = df.withColumn(known, F.col(num).isNotNull().cast("long"))
    is_busy = F.coalesce(F.col(entity).isin(list(busy)), F.lit(False))
    own = span_sums(deal(df.where(~is_busy), tasks, entity), entity, date, values, [days]).select(*kept, rate)
    if not busy:
        return own
    crowded = df.where(is_busy)
    daily = crowded.groupBy(entity, date).agg(*[F.sum(v).alias(v) for v in values])
    by_day = span_sums(daily, entity, date, values, [days]).select(entity, date, rate)
    return own.unionByName(crowded.select(*kept).join(by_day, [entity, date]))


def rolling_rate_at(df: DataFrame, entity: str, date: str, num: str, den: str, event: str,
                    event_value, days: int = 100, out: str = "rolling_rate") -> DataFrame:
    """The trailing rate of the entities taking part in one event, before that event.

    Equal to :func:`rolling_rate` filtered to the event, but computed from a
    semi-join to the event's entities and one range filter, so only their
    history is read.  An unknown or undated event gives no rows.
    """
    anchor = (df.where((col_of(event) == F.lit(event_value)) & col_of(date).isNotNull())
              .select(col_of(entity).alias(entity), col_of(date).alias("_anchor"))
              .distinct())
    hist = (df.join(anchor, entity, "inner")
            .where((F.col(date) >= F.date_sub(F.col("_anchor"), int(days)))
                   & (F.col(date) <= F.date_sub(F.col("_anchor"), 1))))
    agg = hist.groupBy(entity, "_anchor").agg(
        F.sum(col_of(num)).alias(num), F.sum(col_of(den)).alias(den), F.count(F.lit(1)).alias(ROWS)
    )
    return agg.select(
        entity,
        F.lit(event_value).cast("long").alias(event),
        F.col("_anchor").alias(date),
        ratio(num, den).alias(out),
    )
