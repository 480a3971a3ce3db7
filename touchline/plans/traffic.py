"""Reports on how visitors come: real visits made of single hits, and lasting shifts in traffic."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import VISIT_UTM
from touchline.functions import day_of, epoch_micros

# Functions that run in Python tasks travel with their jobs, so workers need no import of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY = (*VISIT_UTM, "landing_page")


def _first_hit() -> Column:
    """The earliest hit; at equal times the smallest UTM and page, nulls last."""
    order = [x for c in _ENTRY for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    return F.min(F.struct("visit_date", *order))


def visit_sessions(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Hits joined into visits that end after ``gap_minutes`` without another hit.

    Hits inside one clock slot of that length always belong together.  So each visitor's hits
    are first reduced to one row per slot, which keeps even a crawler's timeline short, and
    only slots are compared with the one before.
    """
    gap = gap_minutes * 60_000_000
    slots = (
        sessions.where(F.col("visit_date").isNotNull()).dropDuplicates()
        .groupBy("visitor_id", F.floor(epoch_micros("visit_date") / gap).alias("slot"))
        .agg(_first_hit().alias("first"), F.max("visit_date").alias("last"), F.count(F.lit(1)).alias("hits"))
    )
    in_order = Window.partitionBy("visitor_id").orderBy("slot")
    idle = epoch_micros("first.visit_date") - epoch_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(idle >= gap, F.lit(True)), F.col("slot"))
    visits = (
        slots.withColumn("begins", begins)
        .withColumn("visit", F.max("begins").over(in_order))
        .groupBy("visitor_id", "visit")
        .agg(F.min("first").alias("first"), F.max("last").alias("ended_at"), F.sum("hits").alias("hits"))
    )
    return visits.select(
        "visitor_id", F.col("first.visit_date").alias("started_at"), "ended_at", "hits", *[f"first.{c}" for c in _ENTRY]
    )


def level_shifts(counts: list[float], shortest: int) -> list[int]:
    """Where to cut ``counts`` into periods of steady level, by least squares with a price per cut.

    The price is four times the noise variance, taken from the differences of neighbours, times
    the logarithm of the length.  Of equal solutions the one with fewer, then earlier cuts wins.
    """
    import numpy as np

    y = np.asarray(counts, dtype=float)
    n = len(y)
    steps = np.diff(y)
    if n < 2 * shortest or not steps.any():
        return []
    price = 4 * (steps**2).mean() / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y - y.mean(), (y - y.mean()) ** 2))
    # Best cost, and its cuts, for the first ``end`` values.
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        total = sums[end] - sums[start]
        every = cost[start] + price + squares[end] - squares[start] - total**2 / (end - start)
        near = np.flatnonzero(every <= every.min() + 1e-9 * max(1.0, squares[-1]))
        found = [(*cuts[s], s) if s else () for s in near.tolist()]
        best = min(range(len(found)), key=lambda i: (len(found[i]), found[i]))
        cost[end], cuts[end] = every[near[best]], found[best]
    return list(cuts[n])


def traffic_level_shifts(sessions: DataFrame, shortest: int = 7) -> DataFrame:
    """The days on which a source's daily visits rose or fell for good.

    Each source's days, those without visits too, are cut into periods of at least
    ``shortest`` days (see :func:`level_shifts`).  Visits are counted before they are grouped
    by source, so a group holds one row per day.
    """
    daily = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy("source", day_of("visit_date").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    )
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    # One row, so every day travels with the period that all sources share.
    dated = daily.join(F.broadcast(span), F.lit(True))

    def shifts(rows):
        import numpy as np
        import pandas as pd

        first = pd.Timestamp(rows["first_day"].iloc[0])
        counts = np.zeros((pd.Timestamp(rows["last_day"].iloc[0]) - first).days + 1)
        counts[(pd.to_datetime(rows["day"]) - first).dt.days] = rows["visits"]
        cuts = [0, *level_shifts(counts, shortest), len(counts)]
        means = [counts[a:b].mean() for a, b in zip(cuts, cuts[1:])]
        days = [(first + pd.Timedelta(days=c)).date() for c in cuts[1:-1]]
        source, days = (pd.Series(v, dtype=object) for v in ([rows["source"].iloc[0]] * len(days), days))
        return pd.DataFrame({"source": source, "shift_day": days, "mean_before": means[:-1], "mean_after": means[1:]})

    return dated.groupBy("source").applyInPandas(
        shifts, "source string, shift_day date, mean_before double, mean_after double"
    )
