"""Ad spend from the platform exports.

Two groupings exist.  ``daily_spend`` pools every feed and totals per UTM and calendar day,
so its key is unique.  ``feed_spend`` totals each feed per UTM and *stored* timestamp and
labels the total with its day, so a UTM-day can appear several times (once per stored
timestamp per feed); the profit and spend-by-visit-day reports are defined on that form.

Spend tables are small next to the visit log but grow with the campaign long tail, so no
join here forces a broadcast: adaptive execution measures them and broadcasts when small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import UTM
from touchline.functions import day_of
from touchline.sources.tables import union_feeds


def daily_spend(feeds: Sequence[DataFrame], keys: Sequence[str] = UTM) -> DataFrame:
    """Spend per (utm_source, utm_medium, utm_campaign, date1) over all feeds, repeats kept.

    ``keys`` replaces the UTM triple as the grouping columns (for example to add
    ``utm_content``).  ``daily_spent`` skips NULLs and is NULL only when every amount of
    the group is NULL.
    """
    return (
        union_feeds([f.select(*keys, "campaign_date", "daily_spent") for f in feeds])
        .groupBy(*keys, day_of("campaign_date").alias("date1"))
        .agg(F.sum("daily_spent").alias("daily_spent"))
    )


def feed_spend(feeds: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Per-feed totals per UTM and stored timestamp, labelled with the day, then pooled.

    Columns utm_source, utm_medium, utm_campaign, campaign_date (date), total_cost.  With
    ``distinct`` identical pooled rows collapse, across feeds too.
    """
    per_feed = [
        f.groupBy(*UTM, "campaign_date")
        .agg(F.sum("daily_spent").alias("total_cost"))
        .select(*UTM, day_of("campaign_date").alias("campaign_date"), "total_cost")
        for f in feeds
    ]
    pooled = union_feeds(per_feed)
    return pooled.distinct() if distinct else pooled


def spend_per_channel_day(feeds: Sequence[DataFrame]) -> DataFrame:
    """Spend per (utm_source, utm_medium, spend_day) with row and campaign counts."""
    return (
        union_feeds([f.select(*UTM, "campaign_date", "daily_spent") for f in feeds])
        .groupBy("utm_source", "utm_medium", day_of("campaign_date").alias("spend_day"))
        .agg(
            F.sum("daily_spent").alias("spend"),
            F.count(F.lit(1)).alias("ad_rows"),
            F.countDistinct("utm_campaign").alias("campaigns"),
        )
    )
