"""Scheduled refresh of every dashboard report.

Each report is recomputed from the inputs and replaces its table.  Reports that build on
another report read that report's stored table instead of recomputing it: unit
economics reads the daily campaign table, campaign profit reads the attribution pairs.
Reading stored tables also cuts each plan's lineage, so a lost executor late in the run
recomputes from files, not from the raw visit log.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import UTM
from touchline.operators.funnel import attributed_revenue
from touchline.operators.spend import feed_spend
from touchline.plans import reports
from touchline.sources.sinks import publish, write_table

DASHBOARD_REPORTS = (
    "last_paid_click",
    "campaign_daily_performance",
    "daily_visits",
    "source_traffic",
    "daily_leads",
    "click_to_lead_conversion",
    "lead_to_payment_conversion",
    "channel_spend_by_visit_day",
    "campaign_profit",
    "unit_economics",
    "days_to_close_curve",
)


def _profit_from_pairs(pairs: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    revenue = attributed_revenue(pairs)
    spend = feed_spend(feeds).select(
        *[F.col(c).alias(f"_s_{c}") for c in UTM], F.col("campaign_date").alias("_s_day"), "total_cost"
    )
    cond = [F.col(c) == F.col(f"_s_{c}") for c in UTM] + [F.col("last_date") == F.col("_s_day")]
    return (
        revenue.join(spend, on=cond, how="inner")
        .groupBy(*UTM)
        .agg(F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("ad_cost"))
        .withColumn("profit", F.col("revenue") - F.col("ad_cost"))
    )


def refresh_dashboard(
    spark: SparkSession,
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    root: str,
) -> DataFrame:
    """Rebuild every report table under ``root``; return (report, rows, location) per table.

    Tables are stored unsorted; readers apply each report's order (``reports.*_order``).
    """
    def loc(name: str) -> str:
        return os.path.join(root, name)

    pairs = publish(spark, reports.last_paid_click_pairs(sessions, leads), loc("last_paid_click"))
    daily = publish(spark, reports.campaign_daily_unordered(sessions, leads, feeds), loc("campaign_daily_performance"))
    others = {
        "daily_visits": reports.daily_visits(sessions),
        "source_traffic": reports.source_traffic(sessions),
        "daily_leads": reports.daily_leads(leads),
        "click_to_lead_conversion": reports.click_to_lead_conversion(sessions, leads),
        "lead_to_payment_conversion": reports.lead_to_payment_conversion(leads),
        "channel_spend_by_visit_day": reports.channel_spend_by_visit_day(sessions, feeds),
        "campaign_profit": _profit_from_pairs(pairs, feeds),
        "unit_economics": reports.unit_economics_from(daily),
        "days_to_close_curve": reports.days_to_close_curve(sessions, leads),
    }
    for name, df in others.items():
        write_table(df, loc(name))
    summary = None
    for name in DASHBOARD_REPORTS:
        counted = spark.read.parquet(loc(name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(loc(name)).alias("location")
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary
