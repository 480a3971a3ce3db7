"""Funnel metrics over attributed pairs, unit costs, lags and cumulative curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import UTM, WON_STATUS
from touchline.functions import day_of, int_div, is_won, percent_rounded


def funnel_rollup(
    pairs: DataFrame, won_status: int = WON_STATUS, day: str = "visit_date", keys: Sequence[str] = UTM
) -> DataFrame:
    """Visitors, leads, won leads and won revenue per click day and UTM (or other ``keys``).

    ``pairs`` are attributed (touch, lead) rows whose ``visit_date`` is already a date.
    visitors_count counts pairs (a visitor with three leads counts three), leads_count the
    pairs with a lead, purchases_count the won ones and revenue sums their amounts (NULL
    if there are none).  One hash aggregate; partial sums run before the shuffle.
    """
    won = is_won("status_id", won_status)
    return pairs.groupBy(F.col(day).alias("visit_date"), *keys).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(won, F.col("lead_id"))).alias("purchases_count"),
        F.sum(F.when(won, F.col("amount"))).alias("revenue"),
    )


def attributed_revenue(pairs: DataFrame) -> DataFrame:
    """Lead amounts of any status per click day and UTM; 0 when no amount is present.

    ``pairs`` hold a timestamp ``visit_date``; the day becomes ``last_date``.
    """
    return pairs.groupBy(*UTM, day_of("visit_date").alias("last_date")).agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("long")).alias("revenue")
    )


def cost_per_unit(cost: Column, units: Column, zero_guard: bool) -> Column:
    """Cost (NULL as 0) divided by a count, truncated toward zero.

    With ``zero_guard`` a zero count gives 0; without it a zero count gives NULL.
    """
    value = int_div(F.coalesce(cost, F.lit(0).cast("long")), units)
    return F.when(units == 0, F.lit(0).cast("long")).otherwise(value) if zero_guard else value


def roi(revenue: Column, cost: Column) -> Column:
    """(revenue, NULL as 0, minus cost) * 100 / cost, truncated; 0 for zero cost, NULL for NULL."""
    gain = (F.coalesce(revenue, F.lit(0).cast("long")) - cost) * F.lit(100)
    return F.when(cost == 0, F.lit(0).cast("long")).otherwise(int_div(gain, cost))


def conversion_lag(first_touches: DataFrame, leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Calendar days from each touch to each strictly later won lead of the same visitor.

    Only won leads with a lead_id take part, so they are filtered before the join; the
    strict time test is a residual join condition.  Columns visitor_id, utm_source,
    utm_medium, utm_campaign, lead_id, datediff.
    """
    won = (
        leads.where(is_won("status_id", won_status) & F.col("lead_id").isNotNull())
        .select("visitor_id", "lead_id", "created_at")
    )
    t = first_touches.alias("t")
    w = won.alias("w")
    return t.join(
        w,
        (F.col("t.visitor_id") == F.col("w.visitor_id"))
        & (F.col("t.visit_date") < F.col("w.created_at")),
        "inner",
    ).select(
        F.col("t.visitor_id").alias("visitor_id"),
        *[F.col(f"t.{c}").alias(c) for c in UTM],
        F.col("w.lead_id").alias("lead_id"),
        F.datediff(day_of("w.created_at"), day_of("t.visit_date")).alias("datediff"),
    )


def cumulative_share(values: DataFrame, value: str = "datediff", out: str = "closed_leads_percent") -> DataFrame:
    """Share of rows with ``value`` at most each distinct value, as a whole percent.

    The histogram is built with a hash aggregate first; only one row per distinct value
    reaches the unpartitioned running-total window, so that window is bounded by the
    number of distinct values, not by the rows.  The grand total is a whole-frame window
    over the same histogram.  Rounding is exact, halves away from zero.
    """
    hist = values.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    return hist.select(
        F.col(value),
        percent_rounded(F.sum("_n").over(running), F.sum("_n").over(whole), 0).alias(out),
    )
