"""Reports on what ad money buys: the cost of single leads, next week's budget, and ad variants."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, UTM, VISIT_UTM, WON_STATUS
from touchline.functions import day_of, epoch_micros, is_paid, is_won, iso_week_start
from touchline.operators.sequence import running_max
from touchline.operators.spend import daily_spend
from touchline.operators.touches import last_touch_per_visitor

# Functions that run in Python tasks travel with their jobs, so workers need no import of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def click_costs(
    sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame], media: Iterable[str] = PAID_MEDIA
) -> DataFrame:
    """``(lead_id, clicks, cost)``: each day's spend, split over its clicks and on to leads.

    A click goes to its visitor's next lead.  Clicks without one have a null ``lead_id``, and
    spend on days without a click comes as a row without clicks, so the costs add up to the
    feeds' total.
    """
    key = [*UTM, "date1"]
    # Repeated visits are told by 128 bits of hashes, as pages can be long.
    texts = [x for c in ("landing_page", "content") for x in (F.col(c).isNull(), F.col(c))]
    hits = sessions.where(is_paid("medium", media) & F.col("visit_date").isNotNull()).select(
        "visitor_id", "visit_date", *[F.col(v).alias(u) for v, u in zip(VISIT_UTM, UTM)], day_of("visit_date").alias("date1"),
        F.xxhash64(*texts).alias("text1"), F.xxhash64(F.lit("text"), *texts).alias("text2"),
    ).distinct().drop("text1", "text2")
    per_day = hits.groupBy(*key).agg(F.count(F.lit(1)).alias("day_clicks"))
    spend = daily_spend(feeds).join(per_day, key, "left")
    unclicked = spend.where("day_clicks IS NULL").agg(F.sum("daily_spent").cast("double").alias("cost"))

    # Backwards in time, the last lead seen is the next one after a click.  Only visitors with a
    # lead need that; buckets of an hour keep a busy visitor's clicks in many tasks.
    # A semi join would be moved before the search for repeated visits and shuffle their pages.
    with_lead = leads.select("visitor_id").distinct().withColumn("with_lead", F.lit(True))
    known = hits.join(with_lead, "visitor_id", "left")
    clicks = known.where("with_lead").drop("with_lead").withColumnRenamed("visit_date", "ts")
    first = leads.where("created_at IS NOT NULL").groupBy("visitor_id", F.col("created_at").alias("ts")).agg(F.min("lead_id").alias("lead"))
    events = clicks.unionByName(first, allowMissingColumns=True).withColumn("back", -epoch_micros("ts"))
    events = events.withColumn("hour", F.floor(F.col("back") / 3_600_000_000)).withColumn(
        "here", F.when(F.col("lead").isNotNull(), F.struct("back", "lead"))
    )
    charged = running_max(events, "visitor_id", "hour", [F.asc("back"), F.asc_nulls_last("lead")], "here", "next")
    led = charged.where("date1 IS NOT NULL").groupBy(F.col("next.lead").alias("lead_id"), *key).agg(F.count(F.lit(1)).alias("clicks"))
    alone = known.where("with_lead IS NULL").groupBy(*key).agg(F.count(F.lit(1)).alias("clicks"))
    share = F.col("clicks") * F.col("daily_spent") / F.col("day_clicks")
    rated = spend.where("day_clicks IS NOT NULL").select(*key, "daily_spent", "day_clicks")
    costs = (
        led.unionByName(alone, allowMissingColumns=True).join(rated, key, "left")
        .groupBy("lead_id").agg(F.sum("clicks").alias("clicks"), F.coalesce(F.sum(share), F.lit(0.0)).alias("cost"))
    )
    return costs.unionByName(unclicked, allowMissingColumns=True)


def lead_acquisition_cost(leads: DataFrame, costs: DataFrame) -> DataFrame:
    """What each lead cost: its clicks and their share of the spend (see :func:`click_costs`)."""
    return leads.join(costs.where("lead_id IS NOT NULL"), "lead_id", "left").select(
        "lead_id", "visitor_id", "created_at", "status_id", "amount",
        F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks"), F.coalesce("cost", F.lit(0.0)).alias("ad_cost"),
    )


def unassigned_spend(costs: DataFrame) -> DataFrame:
    """One row: total spend without a click, and on clicks without a lead."""
    rest = F.col("lead_id").isNull()
    return costs.agg(*[
        F.coalesce(F.sum(F.when(rest & which, F.col("cost"))), F.lit(0.0)).alias(name)
        for which, name in ((F.col("clicks").isNull(), "spend_without_click"), (F.col("clicks").isNotNull(), "spend_without_lead"))
    ])


def chi_squared_tail(value: float, freedom: int) -> float:
    """The chance of a chi-squared value at least this large, by its recurrence in the freedom."""
    from math import erfc, exp, lgamma, log, sqrt

    half = value / 2
    if half <= 0:
        return 1.0
    start = 2 - freedom % 2
    tail = exp(-half) if start == 2 else erfc(sqrt(half))
    return min(1.0, tail + sum(exp(k / 2 * log(half) - half - lgamma(k / 2 + 1)) for k in range(start, freedom, 2)))


def ad_variant_test(sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Whether a campaign's ad variants differ in how many visitors become leads.

    A visitor counts for the variant of its first click in the campaign, and as converted if a
    lead follows that click.  ``p_value`` is that of Pearson's chi-squared test over all
    variants of the campaign; null where there is nothing to compare.
    """
    utm = [F.col(v).alias(u) for v, u in zip(VISIT_UTM, UTM)]
    first = F.min(F.struct("visit_date", F.col("content").isNull().alias("missing"), "content")).alias("c")
    clicks = (
        sessions.where(is_paid("medium", media) & F.col("visit_date").isNotNull()).groupBy("visitor_id", *utm).agg(first)
    )
    last_lead = leads.groupBy("visitor_id").agg(F.max("created_at").alias("last_lead"))
    variants = (
        clicks.join(last_lead, "visitor_id", "left").groupBy(*UTM, F.col("c.content").alias("utm_content"))
        .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("last_lead") >= F.col("c.visit_date")).alias("converted"))
    )
    campaign = Window.partitionBy(*UTM)
    everyone, buying = F.sum("visitors").over(campaign), F.sum("converted").over(campaign)
    rate = buying / everyone
    distance = F.pow(F.col("converted") - F.col("visitors") * rate, F.lit(2)) / (F.col("visitors") * rate * (1 - rate))
    mixed = (buying > 0) & (buying < everyone)
    tail = chi_squared_tail

    @F.pandas_udf("double")
    def chance(value, freedom):
        import pandas as pd

        found = [None if pd.isna(v) or f < 1 else tail(v, int(f)) for v, f in zip(value, freedom)]
        return pd.Series(found, dtype="float64")

    return (
        variants.withColumn("distance", F.when(mixed, distance)).withColumn("freedom", F.count(F.lit(1)).over(campaign) - 1)
        .withColumn("statistic", F.sum("distance").over(campaign))
        .select(
            *UTM, "utm_content", "visitors", "converted", (F.col("converted") / F.col("visitors")).alias("conversion_rate"),
            chance("statistic", "freedom").alias("p_value"),
        )
    )


def campaign_returns(
    sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame],
    media: Iterable[str] = PAID_MEDIA, won_status: int = WON_STATUS,
) -> DataFrame:
    """Spend and won revenue per campaign and ISO week, revenue by the visitor's last paid click."""
    week = iso_week_start("day").alias("week")
    sales = leads.where(is_won("status_id", won_status)).select("visitor_id", "created_at", "amount")
    revenue = (
        last_touch_per_visitor(sessions, media).join(sales, "visitor_id").where("visit_date <= created_at")
        .withColumn("day", day_of("visit_date")).groupBy(*UTM, week).agg(F.sum("amount").cast("double").alias("revenue"))
    )
    spend = daily_spend(feeds).withColumnRenamed("date1", "day").groupBy(*UTM, week).agg(F.sum("daily_spent").cast("double").alias("spend"))
    return spend.where("spend > 0").join(revenue, [*UTM, "week"], "left").fillna(0.0, ["revenue"])


def spend_elasticity(returns: DataFrame, default: float = 0.5, low: float = 0.2, high: float = 0.8) -> float:
    """By what power a campaign's revenue follows its own spend, one figure for all campaigns.

    Compares each campaign's weeks with its average week, on logarithms.
    """
    logs = returns.where("revenue > 0").select(*UTM, F.log("spend").alias("x"), F.log("revenue").alias("y"))
    own = Window.partitionBy(*UTM)
    apart = logs.select((F.col("x") - F.avg("x").over(own)).alias("x"), (F.col("y") - F.avg("y").over(own)).alias("y"))
    sums = apart.agg(F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx")).first()
    return min(high, max(low, sums["xy"] / sums["xx"])) if sums["xx"] else default


def divide_budget(
    campaigns: DataFrame, power: float, budget: float | None = None, least: float = 0.5, most: float = 2.0
) -> DataFrame:
    """Add ``budget`` and ``expected_revenue`` to stored rows with weekly ``spend`` and ``revenue``.

    Revenue is taken to grow with the given power of spend, so each further coin earns less.  The
    budget is best divided where the last coin earns the same everywhere, except in campaigns
    that reach ``least`` or ``most`` times their present spend.  That one return is searched for
    in ever smaller steps; each step is one aggregate over all campaigns.
    """
    marginal = power * F.col("revenue") / F.col("spend")

    def share(level: float):
        wanted = F.pow(marginal / F.lit(level), F.lit(1 / (1 - power)))
        return F.col("spend") * F.least(F.greatest(wanted, F.lit(least)), F.lit(most))

    now = campaigns.agg(F.sum("spend").alias("spend"), F.min(F.when(marginal > 0, marginal)).alias("low"), F.max(marginal).alias("high")).first()
    if not now["low"]:
        return campaigns.withColumn("budget", F.col("spend")).withColumn("expected_revenue", F.col("revenue"))
    budget = min(max(budget or now["spend"], least * now["spend"]), most * now["spend"])
    low, high, steps = now["low"] / most, now["high"] / least, 32
    for _ in range(9):
        levels = [low * (high / low) ** (i / steps) for i in range(steps + 1)]
        totals = campaigns.agg(*[F.sum(share(level)) for level in levels]).first()
        # Totals fall as the demanded return rises.
        at = max((i for i in range(steps) if totals[i] >= budget), default=0)
        low, high = levels[at], levels[at + 1]
    # What the last step leaves over is less than a coin.
    given = campaigns.withColumn("budget", share(low))
    over = given.agg(F.sum("budget")).first()[0]
    given = given.withColumn("budget", F.col("budget") * F.lit(budget / over))
    return given.withColumn("expected_revenue", F.col("revenue") * F.pow(F.col("budget") / F.col("spend"), F.lit(power)))


def average_weeks(returns: DataFrame, prior_weeks: float = 4) -> DataFrame:
    """Weekly spend and revenue to expect of each campaign.

    A campaign with few weeks tells little, so it counts as if it had also had ``prior_weeks``
    with the return that all campaigns have together.
    """
    every = returns.agg((F.sum("revenue") / F.sum("spend")).alias("usual"))
    weeks = returns.groupBy(*UTM).agg(F.avg("spend").alias("spend"), F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("weeks"))
    expected = (F.col("total") + prior_weeks * F.col("usual") * F.col("spend")) / (F.col("weeks") + prior_weeks)
    return weeks.join(F.broadcast(every), F.lit(True)).select(*UTM, "spend", expected.alias("revenue"))
