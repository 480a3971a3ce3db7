"""Reports per visitor: profiles for audience lists and weekly retention.

Both first reduce the visit log to one row per visitor and source, so a visitor with very
many visits is small before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, VISIT_UTM, WON_STATUS
from touchline.functions import day_of, is_paid, is_won, iso_week_start
from touchline.operators.touches import last_touch_per_visitor


def _earliest(columns: Sequence[str]) -> Column:
    """The row with the smallest ``first``, then the smallest ``columns``, nulls last."""
    order = [x for c in columns for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    return F.min(F.when(F.col("first").isNotNull(), F.struct("first", *order)))


def visitor_retention(sessions: DataFrame) -> DataFrame:
    """How many visitors come back in the weeks after their first visit.

    A cohort shares the source and the ISO week of the first visit.  ``share`` is the part of
    the cohort with any visit in the week ``weeks_after``; weeks without one have no row.
    """
    weekly = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy("visitor_id", "source", iso_week_start(day_of("visit_date")).alias("week"))
        .agg(F.min("visit_date").alias("first"))
    )
    start = weekly.groupBy("visitor_id").agg(_earliest(["source"]).alias("f")).select(
        "visitor_id", "f.source", iso_week_start(day_of("f.first")).alias("cohort_week")
    )
    active = weekly.select("visitor_id", "week").distinct()
    counts = (
        active.join(start, "visitor_id")
        .groupBy("source", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    # All of a cohort visits in its first week.
    size = F.max("visitors").over(Window.partitionBy("source", "cohort_week"))
    return counts.withColumn("share", F.col("visitors") / size)


def visitor_profiles(
    sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA, won_status: int = WON_STATUS
) -> DataFrame:
    """One row per visitor of the visit log or the CRM.

    Visits, first touch (paid or not), last paid touch, leads, purchases and their revenue.
    Counts and revenue are 0, and the rest null, where a visitor has none.
    """
    per_utm = sessions.groupBy("visitor_id", *VISIT_UTM).agg(
        F.count(F.lit(1)).alias("n"), F.min("visit_date").alias("first"), F.max("visit_date").alias("last")
    )
    visits = per_utm.groupBy("visitor_id").agg(
        F.min("first").alias("first_visit"),
        F.max("last").alias("last_visit"),
        F.sum("n").alias("visits"),
        F.sum(F.when(is_paid("medium", media), F.col("n"))).alias("paid_visits"),
        _earliest(VISIT_UTM).alias("f"),
    )
    paid = last_touch_per_visitor(sessions, media).select(
        "visitor_id", *[F.col(f"utm_{c}").alias(f"paid_{c}") for c in VISIT_UTM]
    )
    won = is_won("status_id", won_status)
    sales = leads.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(won, F.lit(1))).alias("purchases"),
        F.sum(F.when(won, F.col("amount"))).alias("revenue"),
    )

    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)

    return visits.join(paid, "visitor_id", "left").join(sales, "visitor_id", "full").select(
        "visitor_id", "first_visit", "last_visit", number("visits"), number("paid_visits"),
        *[F.col(f"f.{c}").alias(f"first_{c}") for c in VISIT_UTM], *[f"paid_{c}" for c in VISIT_UTM],
        number("leads"), number("purchases"), number("revenue"),
    )
