"""Extended reports: traffic series, spend, KPIs, cohorts and corrected campaign views.

These answer the questions the dashboard captions ask where the dashboard's own
definitions answer something narrower (a source's first visit instead of a traffic
series, spend matched on UTM alone instead of per day, one lead credited to several
campaigns).  Each is a declarative plan; windows only ever run over already aggregated
rows whose count is bounded by days or channels, never over raw visits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, UTM, VISIT_UTM, WON_STATUS
from touchline.functions import day_of, is_paid, is_won, iso_week_start, month_start, percent_rounded
from touchline.operators.attribution import attribute_leads
from touchline.operators.funnel import conversion_lag, funnel_rollup
from touchline.operators.paths import lead_last_paid_click_asof
from touchline.operators.spend import daily_spend, spend_per_channel_day
from touchline.operators.touches import first_touch_per_campaign, paid_sessions, pick_latest_per_visitor
from touchline.plans import reports
from touchline.sources.tables import union_feeds


def _zero():
    return F.lit(0).cast("long")


def source_traffic_by_period(sessions: DataFrame) -> DataFrame:
    """Visits and distinct visitors per source by day, ISO week (Monday) and month.

    Visits are counted per visitor, source and day first.  A visitor counts towards a period on
    the first of its days there, so its days need not be repeated for every period.
    """
    daily = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy("source", "visitor_id", day_of("visit_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    )
    starts = {"day": lambda d: F.col(d), "week": iso_week_start, "month": month_start}
    previous = F.lag("day").over(Window.partitionBy("source", "visitor_id").orderBy("day"))
    per_day = daily.withColumn("previous", previous).groupBy("source", "day").agg(
        F.sum("n").alias("visits"),
        *[
            F.count(F.when(~start("previous").eqNullSafe(start("day")), F.col("visitor_id"))).alias(f"new_in_{grain}")
            for grain, start in starts.items()
        ],
    )
    periods = F.array(*[
        F.struct(F.lit(grain).alias("grain"), start("day").alias("period_start"), F.col(f"new_in_{grain}").alias("visitors"))
        for grain, start in starts.items()
    ])
    return (
        per_day.select("source", "visits", F.inline(periods))
        .groupBy("source", "grain", "period_start")
        .agg(F.sum("visits").alias("visits"), F.sum("visitors").alias("visitors"))
    )


def channel_daily_spend(feeds: Sequence[DataFrame]) -> DataFrame:
    """True daily ad spend per channel (source and medium) over all feeds."""
    return spend_per_channel_day(feeds).orderBy(F.col("spend_day").asc_nulls_last())


def campaign_profit_full(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """Profit per UTM counting every spend row and each won lead once.

    Revenue: won leads credited to their visitor's single last paid click.  Cost: all
    spend of the UTM over all days.  Both sides are aggregated per UTM, pooled with a union
    and regrouped, which matches NULL parts to NULL parts without a full outer join.
    """
    won = is_won("status_id", won_status)
    revenue = (
        reports.last_visit_pairs(sessions, leads, media)
        .groupBy(*UTM)
        .agg(
            F.sum(F.when(won, F.col("amount"))).alias("revenue"),
            F.count(F.when(won, F.lit(1))).alias("won_leads"),
        )
        .withColumn("cost", F.lit(None).cast("long"))
    )
    cost = (
        union_feeds([f.select(*UTM, "daily_spent") for f in feeds])
        .groupBy(*UTM)
        .agg(F.sum("daily_spent").alias("cost"))
        .select(*UTM, F.lit(None).cast("long").alias("revenue"), F.lit(None).cast("long").alias("won_leads"), "cost")
    )
    return (
        revenue.unionByName(cost)
        .groupBy(*UTM)
        .agg(
            F.coalesce(F.sum("revenue"), _zero()).alias("revenue"),
            F.coalesce(F.sum("won_leads"), _zero()).alias("won_leads"),
            F.coalesce(F.sum("cost"), _zero()).alias("cost"),
        )
        .withColumn("profit", F.col("revenue") - F.col("cost"))
        .orderBy(F.col("profit").asc_nulls_last())
    )


def days_to_close_p90(sessions: DataFrame, leads: DataFrame, won_status: int = WON_STATUS, share: float = 0.9) -> DataFrame:
    """Smallest lag (days) by which ``share`` of (first UTM visit, won lead) pairs have closed.

    Exact: compares pair counts in integers (``closed * 100 >= total * share_percent``).
    One row; with no pairs days_to_90 is NULL and pairs 0.
    """
    percent = round(share * 100)
    lags = conversion_lag(first_touch_per_campaign(sessions), leads, won_status)
    hist = lags.groupBy("datediff").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("datediff").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    curve = hist.select(
        "datediff",
        F.sum("_n").over(running).alias("_closed"),
        F.sum("_n").over(whole).alias("_total"),
    )
    return curve.where(F.col("_closed") * F.lit(100) >= F.col("_total") * F.lit(percent)).agg(
        F.min("datediff").alias("days_to_90"),
        F.coalesce(F.max("_total"), _zero()).alias("pairs"),
    )


def distinct_visitors_daily(sessions: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Exact daily visits, distinct visitors and distinct paid visitors."""
    per_visitor = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(day_of("visit_date").alias("visit_day"), "visitor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid"))
    )
    return per_visitor.groupBy("visit_day").agg(
        F.sum("n").alias("visits"),
        F.count("visitor_id").alias("visitors"),
        F.count(F.when(F.col("paid") > 0, F.col("visitor_id"))).alias("paid_visitors"),
    )


def daily_kpi_summary(
    sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame], won_status: int = WON_STATUS
) -> DataFrame:
    """One row per day with visits, leads, won leads, won revenue and spend side by side.

    Each source is aggregated per day on its own, then the three are pooled with a union
    and regrouped by day; a day missing from a source gets zeros.  Revenue is dated by
    lead creation.
    """
    won = is_won("status_id", won_status)
    visits = sessions.where(F.col("visit_date").isNotNull()).groupBy(day_of("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    lead_days = leads.where(F.col("created_at").isNotNull()).groupBy(day_of("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(won, F.lit(1))).alias("won_leads"),
        F.sum(F.when(won, F.col("amount"))).alias("revenue"),
    )
    spend = (
        union_feeds([f.select("campaign_date", "daily_spent") for f in feeds])
        .where(F.col("campaign_date").isNotNull())
        .groupBy(day_of("campaign_date").alias("day"))
        .agg(F.sum("daily_spent").alias("spend"))
    )
    pooled = visits.unionByName(lead_days, allowMissingColumns=True).unionByName(spend, allowMissingColumns=True)
    return pooled.groupBy("day").agg(
        *[F.coalesce(F.sum(c), _zero()).alias(c) for c in ("visits", "leads", "won_leads", "revenue", "spend")]
    )


def weekly_campaign_performance(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """The daily campaign table at ISO-week grain with the whole week's spend of each UTM."""
    pairs = reports.last_visit_pairs(sessions, leads, media).withColumn(
        "visit_date", iso_week_start("visit_date")
    )
    funnel = funnel_rollup(pairs, won_status).withColumnRenamed("visit_date", "week_start")
    spend = (
        union_feeds([f.select(*UTM, "campaign_date", "daily_spent") for f in feeds])
        .groupBy(*[F.col(c).alias(f"_s_{c}") for c in UTM], iso_week_start(day_of("campaign_date")).alias("_s_week"))
        .agg(F.sum("daily_spent").alias("total_cost"))
    )
    cond = [F.col(c) == F.col(f"_s_{c}") for c in UTM] + [F.col("week_start") == F.col("_s_week")]
    return funnel.join(spend, on=cond, how="left").select(
        "week_start", *UTM, "total_cost", "visitors_count", "leads_count", "purchases_count", "revenue"
    )


def rolling_7day_roi(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
    days: int = 7,
) -> DataFrame:
    """Trailing ``days``-day spend, attributed won revenue and ROI per channel.

    Revenue is the daily campaign table's won revenue (dated by click); the funnel is used
    directly, as spend is summed per channel here anyway.  The trailing sums are a
    range window over calendar-day numbers, partitioned by channel, on rows already
    reduced to one per channel and day.
    """
    channel = ["utm_source", "utm_medium"]
    spend = (
        union_feeds([f.select(*channel, "campaign_date", "daily_spent") for f in feeds])
        .groupBy(*channel, day_of("campaign_date").alias("day"))
        .agg(F.sum("daily_spent").alias("spend"))
    )
    revenue = (
        funnel_rollup(reports.last_visit_pairs(sessions, leads, media), won_status)
        .groupBy(*channel, F.col("visit_date").alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily = (
        spend.unionByName(revenue, allowMissingColumns=True)
        .groupBy(*channel, "day")
        .agg(F.coalesce(F.sum("spend"), _zero()).alias("spend"), F.coalesce(F.sum("revenue"), _zero()).alias("revenue"))
    )
    trailing = Window.partitionBy(*channel).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        *channel,
        "day",
        F.sum("spend").over(trailing).alias("spend_7d"),
        F.sum("revenue").over(trailing).alias("revenue_7d"),
    )
    return rolled.withColumn(
        "roi_7d",
        F.when(
            F.col("spend_7d") != 0,
            (F.col("revenue_7d") - F.col("spend_7d")).cast("double") * F.lit(100.0) / F.col("spend_7d").cast("double"),
        ),
    )


def new_vs_returning_visits_daily(sessions: DataFrame) -> DataFrame:
    """Split each day's visits into visits of first-day visitors and of returning visitors.

    Visits are first counted per (visitor, day) -- a hot visitor becomes one row per day --
    and the first day is a window over those rows, so no raw visit is ever joined back.
    """
    per_day = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy("visitor_id", day_of("visit_date").alias("visit_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    first = F.min("visit_day").over(Window.partitionBy("visitor_id"))
    flagged = per_day.withColumn("_new", F.col("visit_day") == first)
    return flagged.groupBy("visit_day").agg(
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_n"))), _zero()).alias("new_visits"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_n"))), _zero()).alias("returning_visits"),
        F.count(F.when(F.col("_new"), F.lit(1))).alias("new_visitors"),
    )


def hourly_traffic_profile(sessions: DataFrame) -> DataFrame:
    """Visits per source and hour of day (as stored), with each hour's share of the source."""
    counts = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy("source", F.hour("visit_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return counts.withColumn(
        "share", F.col("visits").cast("double") / F.sum("visits").over(Window.partitionBy("source")).cast("double")
    )


def campaign_spend_pacing(feeds: Sequence[DataFrame]) -> DataFrame:
    """Running cumulative spend of each UTM day by day, with the share of its total so far."""
    daily = (
        daily_spend(feeds)
        .select(*UTM, F.col("date1").alias("day"), F.coalesce(F.col("daily_spent"), _zero()).alias("daily_spend"))
    )
    utm = Window.partitionBy(*UTM)
    upto = utm.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("daily_spend").over(utm)
    return daily.select(
        *UTM,
        "day",
        "daily_spend",
        F.sum("daily_spend").over(upto).alias("cumulative_spend"),
        F.when(total != 0, F.sum("daily_spend").over(upto).cast("double") / total.cast("double")).alias("share_to_date"),
    )


def campaign_cohort_revenue(
    sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA, won_status: int = WON_STATUS
) -> DataFrame:
    """Won revenue by ISO week of the last paid click and whole weeks until the lead."""
    pairs = reports.last_visit_pairs(sessions, leads, media).where(
        F.col("lead_id").isNotNull() & is_won("status_id", won_status)
    )
    cohort = iso_week_start("visit_date")
    weeks_after = (F.datediff(iso_week_start(day_of("created_at")), cohort) / F.lit(7)).cast("int")
    counted = pairs.groupBy(
        "utm_source", "utm_medium", cohort.alias("cohort_week"), weeks_after.alias("weeks_after")
    ).agg(F.count(F.lit(1)).alias("won_leads"), F.coalesce(F.sum("amount"), _zero()).alias("revenue"))
    upto = (
        Window.partitionBy("utm_source", "utm_medium", "cohort_week")
        .orderBy("weeks_after")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counted.withColumn("cumulative_revenue", F.sum("revenue").over(upto))


def _tidy(col: str):
    """Value with surrounding white space removed and letters lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def normalize_inputs(
    sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Trim and lower-case visitor ids and UTM values in every input."""
    s = sessions
    for c in ("visitor_id", *VISIT_UTM):
        s = s.withColumn(c, _tidy(c))
    l = leads.withColumn("visitor_id", _tidy("visitor_id"))
    fs = []
    for f in feeds:
        for c in UTM:
            f = f.withColumn(c, _tidy(c))
        fs.append(f)
    return s, l, fs


def campaign_daily_performance_normalized(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """The daily campaign table after tidying ids and UTM values ('CPC', 'cpc ' count as paid)."""
    s, l, fs = normalize_inputs(sessions, leads, feeds)
    return reports.campaign_daily_unordered(s, l, fs, media, won_status)


def utm_spend_coverage(sessions: DataFrame, feeds: Sequence[DataFrame], media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """For each UTM and day: paid visits, spend, and which of the two sides exist.

    Both sides are aggregated per UTM and day, pooled by a union and regrouped, so NULL UTM
    parts match each other as grouping keys.
    """
    visits = (
        sessions.where(is_paid("medium", media) & F.col("visit_date").isNotNull())
        .groupBy(*[F.col(v).alias(u) for v, u in zip(VISIT_UTM, UTM)], day_of("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .withColumn("_v", F.lit(True))
    )
    spend = (
        daily_spend(feeds)
        .select(*UTM, F.col("date1").alias("day"), F.col("daily_spent").alias("spend"))
        .withColumn("_s", F.lit(True))
    )
    pooled = visits.unionByName(spend, allowMissingColumns=True)
    return pooled.groupBy(*UTM, "day").agg(
        F.coalesce(F.sum("visits"), _zero()).alias("visits"),
        F.sum("spend").alias("spend"),
        F.coalesce(F.max("_v"), F.lit(False)).alias("has_visits"),
        F.coalesce(F.max("_s"), F.lit(False)).alias("has_spend"),
    )


def landing_page_conversion(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits, visitors and converting visitors per landing page path (query and fragment cut).

    A visitor converts on a page when one of its leads is created at or after its earliest
    dated visit to that page, i.e. when its latest lead time reaches that visit.  Visits
    are reduced per (page, visitor) before the single join with per-visitor lead times.
    """
    page = F.regexp_extract(F.col("landing_page"), r"^[^?#]*", 0)
    per_visitor_page = sessions.groupBy(
        F.when(F.col("landing_page").isNotNull(), page).alias("page"), "visitor_id"
    ).agg(F.count(F.lit(1)).alias("_visits"), F.min("visit_date").alias("_first"))
    last_lead = leads.groupBy("visitor_id").agg(F.max("created_at").alias("_last_lead"))
    joined = per_visitor_page.join(last_lead, on="visitor_id", how="left")
    return joined.groupBy("page").agg(
        F.sum("_visits").alias("visits"),
        F.count("visitor_id").alias("visitors"),
        F.count(F.when(F.col("_last_lead") >= F.col("_first"), F.col("visitor_id"))).alias("converting_visitors"),
    )


# The UTM triple plus the ad content, as named in the ad feeds; visits call it ``content``.
CONTENT_KEYS = (*UTM, "utm_content")


def campaign_daily_performance_by_content(
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """The daily campaign table one level finer: per ad content inside each UTM.

    Every rule of the daily campaign table holds with ``utm_content`` as a fourth key.
    Each visitor keeps one last paid click, picked by time with the UTM and then the
    content as tie-breaks (smallest first, NULL last).  Older leads are masked, and spend
    is matched per UTM, content and day.  The click picked is the one the daily campaign
    table picks, so summing visitors, leads, purchases and revenue over content gives that
    table's figures back.  Spend without a click of its content is dropped.
    """
    visit_keys = (*VISIT_UTM, "content")
    per_content = (
        paid_sessions(sessions, media)
        .groupBy("visitor_id", *[F.col(v).alias(k) for v, k in zip(visit_keys, CONTENT_KEYS)])
        .agg(
            F.max("visit_date").alias("visit_date"),
            F.max(F.col("visit_date").isNull()).alias("undated"),
        )
    )
    touches = pick_latest_per_visitor(per_content, CONTENT_KEYS)
    pairs = attribute_leads(touches, leads).select(
        "visitor_id", *CONTENT_KEYS, day_of("visit_date").alias("visit_date"), "lead_id", "amount", "status_id"
    )
    funnel = funnel_rollup(pairs, won_status, keys=CONTENT_KEYS)
    return reports.join_daily_spend(funnel, daily_spend(feeds, CONTENT_KEYS), CONTENT_KEYS)


# Source label of a lead with no paid click at or before it.
UNPAID_SOURCE = "unpaid"


def lead_source_mix_weekly(sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Each ISO week's new leads split by the source of the paid click that brought them.

    A lead's click is its visitor's latest paid click at or before the lead (the as-of
    attribution). Leads without one are labelled ``unpaid``, and a click with no source
    is labelled ``(none)``. The week is the Monday of the lead's creation day; leads
    without a creation time have no week and are left out. ``share_percent`` is
    100 x leads / the week's leads, rounded half away from zero to one decimal, so a
    week's shares add up to 100 within rounding. The week total is a window over one
    row per (week, source).
    """
    credited = lead_last_paid_click_asof(sessions, leads, media).where(F.col("created_at").isNotNull())
    label = (
        F.when(F.col("visit_date").isNull(), F.lit(UNPAID_SOURCE))
        .otherwise(F.coalesce(F.col("utm_source"), F.lit("(none)")))
    )
    counts = credited.groupBy(iso_week_start(day_of("created_at")).alias("week_start"), label.alias("source")).agg(
        F.count(F.lit(1)).alias("leads")
    )
    week_total = F.sum("leads").over(Window.partitionBy("week_start"))
    return counts.select(
        "week_start", "source", "leads", percent_rounded(F.col("leads"), week_total, 1).alias("share_percent")
    )
