"""The core marketing reports: attribution marts and the dashboard.

Each report states what it computes.  Where the report's name promises more than its
definition delivers (for example a "spend by day" that multiplies sessions by a whole
spend history), the definition wins, and the docstring says so; corrected variants live
in :mod:`touchline.plans.insights` under their own names.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, UTM, VISIT_UTM, WON_STATUS
from touchline.functions import day_of, day_text, is_paid, percent_rounded
from touchline.operators.attribution import attribute_leads
from touchline.operators.funnel import (
    attributed_revenue,
    conversion_lag,
    cost_per_unit,
    cumulative_share,
    funnel_rollup,
    roi,
)
from touchline.operators.spend import daily_spend, feed_spend
from touchline.operators.touches import (
    first_touch_per_campaign,
    last_touch_per_campaign,
    last_touch_per_visitor,
)

ATTRIBUTION_COLUMNS = (
    "visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign",
    "lead_id", "created_at", "amount", "closing_reason", "status_id",
)
CAMPAIGN_DAILY_COLUMNS = (
    "visit_date", "utm_source", "utm_medium", "utm_campaign", "total_cost",
    "visitors_count", "leads_count", "purchases_count", "revenue",
)


def attribution_order() -> list:
    """Row order of the attribution mart: amount desc NULLs last, then click time and UTM."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in UTM],
    ]


def campaign_daily_order() -> list:
    """Row order of the daily campaign table."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in UTM],
    ]


def last_paid_click_pairs(sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Unordered attribution pairs: latest paid visit per visitor and UTM x the visitor's leads.

    One lead is credited in full to every paid UTM its visitor clicked.
    """
    touches = last_touch_per_campaign(sessions, media)
    return attribute_leads(touches, leads).select(*ATTRIBUTION_COLUMNS)


def last_paid_click(sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Attribution mart: every visitor's leads against the latest paid visit of each UTM.

    Lead fields are kept only for leads created at or after that visit; older leads leave a
    row with blank lead fields.  Ordered by amount descending (NULLs last), then
    visit_date, utm_source, utm_medium, utm_campaign ascending.
    """
    return last_paid_click_pairs(sessions, leads, media).orderBy(*attribution_order())


def last_visit_pairs(sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Each visitor's single last paid click paired with each of its leads (masked), click day as date."""
    touches = last_touch_per_visitor(sessions, media)
    pairs = attribute_leads(touches, leads)
    return pairs.select(
        "visitor_id", *UTM, day_of("visit_date").alias("visit_date"),
        "lead_id", "created_at", "amount", "closing_reason", "status_id",
    )


def join_daily_spend(funnel: DataFrame, spend: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """Attach the day's spend of the UTM by plain equality (a NULL part never matches).

    ``keys`` are the columns matched besides the day (the UTM triple by default); the
    result has the daily campaign table's columns with ``keys`` in place of the triple.
    """
    s = spend.select(
        *[F.col(c).alias(f"_s_{c}") for c in keys],
        F.col("date1").alias("_s_day"),
        F.col("daily_spent").alias("total_cost"),
    )
    cond = [F.col(c) == F.col(f"_s_{c}") for c in keys] + [F.col("visit_date") == F.col("_s_day")]
    measures = CAMPAIGN_DAILY_COLUMNS[len(UTM) + 1:]
    return funnel.join(s, on=cond, how="left").select("visit_date", *keys, *measures)


def campaign_daily_unordered(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """The daily campaign table without its final sort.

    Funnel counts are aggregated first and spend joined after: spend is unique per UTM and
    day, so this equals joining spend to every pair but moves far fewer rows.
    """
    funnel = funnel_rollup(last_visit_pairs(sessions, leads, media), won_status)
    return join_daily_spend(funnel, daily_spend(feeds))


def campaign_daily_performance(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """Daily campaign table: cost, visitors, leads, purchases and revenue per click day and UTM.

    Touches are one last paid click per visitor (a NULL time ranks latest, ties to the
    smallest UTM).  Revenue is dated by the click, not by the lead.  total_cost is that
    UTM's spend on the click day, NULL when there is none.  This table is not a rollup of
    :func:`last_paid_click`, which keeps one touch per visitor and UTM.
    """
    return campaign_daily_unordered(sessions, leads, feeds, media, won_status).orderBy(
        *campaign_daily_order()
    )


def daily_visits(sessions: DataFrame) -> DataFrame:
    """Visits per calendar day ('YYYY-MM-DD' text), paid or not; visitors are not made distinct."""
    return (
        sessions.groupBy(day_text("visit_date").alias("day_number"))
        .agg(F.count("visitor_id").alias("visitor_number"))
        .select("visitor_number", "day_number")
        .orderBy(F.col("day_number").asc_nulls_last())
    )


def source_traffic(sessions: DataFrame) -> DataFrame:
    """Per source: all-time visit count and month, ISO week and day of month of its first visit.

    The date parts describe the source's first visit only; this is not a time series (see
    ``source_traffic_by_period`` for that).
    """
    per_source = sessions.groupBy("source").agg(
        F.count("visitor_id").alias("visitor_number"),
        F.min("visit_date").alias("_first"),
    )
    return per_source.select(
        "source",
        F.month("_first").alias("month1"),
        F.weekofyear("_first").alias("week1"),
        F.dayofmonth("_first").alias("day1"),
        "visitor_number",
    ).orderBy(F.col("visitor_number").desc_nulls_last())


def daily_leads(leads: DataFrame) -> DataFrame:
    """New CRM leads per calendar day of creation."""
    return (
        leads.groupBy(day_of("created_at").alias("day1"))
        .agg(F.count("lead_id").alias("number_of_leads"))
        .select("number_of_leads", "day1")
        .orderBy(F.col("day1").asc_nulls_last())
    )


def click_to_lead_conversion(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """100 x leads / visits of the same day, one decimal, halves away from zero.

    The two daily totals are independent (organic traffic included), so the value can
    exceed 100; days missing on either side are left out.
    """
    lead_days = leads.groupBy(day_of("created_at").alias("day1")).agg(F.count("lead_id").alias("_leads"))
    visit_days = sessions.groupBy(day_of("visit_date").alias("day1")).agg(F.count("visitor_id").alias("_visits"))
    return (
        lead_days.join(visit_days, on="day1", how="inner")
        .select("day1", percent_rounded(F.col("_leads"), F.col("_visits"), 1).alias("clicks_to_lead_conversion"))
        .orderBy(F.col("day1").asc_nulls_last())
    )


def lead_to_payment_conversion(leads: DataFrame) -> DataFrame:
    """Per creation day: 100 x leads with a non-zero amount / leads, one decimal.

    "Paid" here means any non-zero amount, negatives included, whatever the status.
    """
    paid = F.col("amount") != F.lit(0)
    return (
        leads.groupBy(day_of("created_at").alias("day1"))
        .agg(
            F.count("lead_id").alias("_leads"),
            F.count(F.when(paid, F.col("lead_id"))).alias("_paid"),
        )
        .select("day1", percent_rounded(F.col("_paid"), F.col("_leads"), 1).alias("lead_to_payment_conversion"))
        .orderBy(F.col("day1").asc_nulls_last())
    )


def channel_spend_by_visit_day(
    sessions: DataFrame, feeds: Sequence[DataFrame], media: Iterable[str] = PAID_MEDIA
) -> DataFrame:
    """Per visit day and paid UTM: sessions x the UTM's whole spend history, kept when positive.

    Despite the daily grain this is not daily spend: the spend rows are matched on UTM
    alone, so every session picks up its campaign's entire history.  Spend rows are the
    distinct pooled per-feed totals.  The sum over the session x spend-row product is
    computed as (session count) x (sum of the UTM's spend rows), which gives the same
    number without materialising the product.
    """
    visits = (
        sessions.where(is_paid("medium", media))
        .groupBy(day_of("visit_date").alias("visit_date"), *VISIT_UTM)
        .agg(F.count(F.lit(1)).alias("_sessions"))
    )
    history = (
        feed_spend(feeds, distinct=True)
        .groupBy(*UTM)
        .agg(F.sum("total_cost").alias("_history"))
    )
    cond = [F.col(v) == F.col(u) for v, u in zip(VISIT_UTM, UTM)]
    return (
        visits.join(history, on=cond, how="inner")
        .select("visit_date", *VISIT_UTM, (F.col("_sessions") * F.col("_history")).alias("total_cost"))
        .where(F.col("total_cost") > 0)
        .orderBy(F.col("visit_date").asc_nulls_last())
    )


def campaign_profit(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
) -> DataFrame:
    """Per paid UTM: attributed revenue, ad cost and profit over days with both.

    Revenue comes from :func:`last_paid_click` pairs (any status, one lead credited to
    every UTM of its visitor) per click day.  Spend rows are per-feed totals per stored
    timestamp, pooled with repeats.  An inner join on UTM and day keeps only days with both
    sides, and a day's revenue counts once per matching spend row.  Ordered by profit,
    worst first.
    """
    revenue = attributed_revenue(last_paid_click_pairs(sessions, leads, media))
    spend = feed_spend(feeds).select(
        *[F.col(c).alias(f"_s_{c}") for c in UTM], F.col("campaign_date").alias("_s_day"), "total_cost"
    )
    cond = [F.col(c) == F.col(f"_s_{c}") for c in UTM] + [F.col("last_date") == F.col("_s_day")]
    return (
        revenue.join(spend, on=cond, how="inner")
        .groupBy(*UTM)
        .agg(F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("ad_cost"))
        .withColumn("profit", F.col("revenue") - F.col("ad_cost"))
        .orderBy(F.col("profit").asc_nulls_last())
    )


def unit_economics_from(daily: DataFrame) -> DataFrame:
    """Cost per visitor, lead and purchase and ROI for each row of a daily campaign table.

    Divisions truncate toward zero.  cpu is NULL for a zero visitor count; cpl and cppu
    are 0 for zero counts; roi is NULL for NULL cost and 0 for zero cost.
    """
    cost = F.col("total_cost")
    return daily.select(
        "visit_date",
        F.col("utm_source").alias("source"),
        F.col("utm_medium").alias("medium"),
        F.col("utm_campaign").alias("campaign"),
        cost_per_unit(cost, F.col("visitors_count"), zero_guard=False).alias("cpu"),
        cost_per_unit(cost, F.col("leads_count"), zero_guard=True).alias("cpl"),
        cost_per_unit(cost, F.col("purchases_count"), zero_guard=True).alias("cppu"),
        roi(F.col("revenue"), cost).alias("roi"),
    )


def unit_economics(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """Unit economics of the daily campaign table (one row per its row, no order)."""
    return unit_economics_from(campaign_daily_unordered(sessions, leads, feeds, media, won_status))


def days_to_close_curve(sessions: DataFrame, leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Cumulative percentage of (first UTM visit, later won lead) pairs by days between them.

    A curve, not a single percentile: one row per distinct lag with the whole-percent share
    of pairs closed within it.  Unpaid visits count, and a lead counts once per earlier
    UTM of its visitor.
    """
    lags = conversion_lag(first_touch_per_campaign(sessions), leads, won_status)
    return cumulative_share(lags.select("datediff"))
