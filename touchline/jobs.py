"""Entry points: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as Parquet datasets (``sessions.parquet``,
``leads.parquet``, ``lead_changes.parquet``, ``ya_ads.parquet``, ``vk_ads.parquet``).  Jobs
that keep a table write it under ``output_dir`` (default: a ``touchline`` folder inside
the cluster's ``spark.checkpoint.dir``) and return the stored table; the others return
the lazy result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import funnel as funnel_ops
from touchline.operators import spend as spend_ops
from touchline.operators import touches as touch_ops
from touchline.operators import cdc
from touchline.operators import paths as path_ops
from touchline.plans import approx, attribution, audiences, insights, models, pipeline, quality, reports, spending
from touchline.plans import traffic, visitors
from touchline.plans import leads as lead_reports
from touchline.plans.dashboard import refresh_dashboard
from touchline.sources import export, ingest
from touchline.sources.sinks import publish, read_if_present, table_location
from touchline.sources.schemas import AD_SCHEMA, LEAD_CHANGES_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from touchline.sources.tables import Tables, table_path
from touchline.streaming import jobs as streams
from touchline.streaming.sinks import KeyedTable
from touchline.streaming.sources import stream_table


# --- attribution marts -------------------------------------------------------------


def last_paid_click(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the attribution table and return it in report order."""
    t = Tables(spark, data_dir)
    stored = publish(
        spark,
        reports.last_paid_click_pairs(t.sessions, t.leads),
        table_location(spark, "last_paid_click", output_dir, data_dir),
    )
    return stored.orderBy(*reports.attribution_order())


def campaign_daily_performance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily campaign table and return it in report order."""
    t = Tables(spark, data_dir)
    stored = publish(
        spark,
        reports.campaign_daily_unordered(t.sessions, t.leads, t.ads()),
        table_location(spark, "campaign_daily_performance", output_dir, data_dir),
    )
    return stored.orderBy(*reports.campaign_daily_order())


# --- dashboard reports ---------------------------------------------------------------


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_visits(Tables(spark, data_dir).sessions)


def source_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_traffic(Tables(spark, data_dir).sessions)


def daily_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_leads(Tables(spark, data_dir).leads)


def click_to_lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.click_to_lead_conversion(t.sessions, t.leads)


def lead_to_payment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lead_to_payment_conversion(Tables(spark, data_dir).leads)


def channel_spend_by_visit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.channel_spend_by_visit_day(t.sessions, t.ads())


def campaign_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.campaign_profit(t.sessions, t.leads, t.ads())


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.unit_economics(t.sessions, t.leads, t.ads())


def days_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.days_to_close_curve(t.sessions, t.leads)


# --- building blocks, exposed as jobs of their own --------------------------------------


def paid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return touch_ops.paid_sessions(Tables(spark, data_dir).sessions)


def last_touch_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return touch_ops.last_touch_per_campaign(Tables(spark, data_dir).sessions)


def last_touch_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return touch_ops.last_touch_per_visitor(Tables(spark, data_dir).sessions)


def first_touch_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return touch_ops.first_touch_per_campaign(Tables(spark, data_dir).sessions)


def attribute_leads_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.last_visit_pairs(t.sessions, t.leads)


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_ops.daily_spend(Tables(spark, data_dir).ads())


def feed_spend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_ops.feed_spend(Tables(spark, data_dir).ads(), distinct=False)


def feed_spend_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_ops.feed_spend(Tables(spark, data_dir).ads(), distinct=True)


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return funnel_ops.funnel_rollup(reports.last_visit_pairs(t.sessions, t.leads))


def attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return funnel_ops.attributed_revenue(reports.last_paid_click_pairs(t.sessions, t.leads)).select(
        "utm_source", "utm_medium", "utm_campaign", "last_date", "revenue"
    )


def conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return funnel_ops.conversion_lag(touch_ops.first_touch_per_campaign(t.sessions), t.leads)


# --- extended reports ------------------------------------------------------------------


def source_traffic_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.source_traffic_by_period(Tables(spark, data_dir).sessions)


def channel_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.channel_daily_spend(Tables(spark, data_dir).ads())


def campaign_profit_full(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.campaign_profit_full(t.sessions, t.leads, t.ads())


def days_to_close_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.days_to_close_p90(t.sessions, t.leads)


def distinct_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.distinct_visitors_daily(Tables(spark, data_dir).sessions)


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.daily_kpi_summary(t.sessions, t.leads, t.ads())


def weekly_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.weekly_campaign_performance(t.sessions, t.leads, t.ads())


def rolling_7day_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.rolling_7day_roi(t.sessions, t.leads, t.ads())


def new_vs_returning_visits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.new_vs_returning_visits_daily(Tables(spark, data_dir).sessions)


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.hourly_traffic_profile(Tables(spark, data_dir).sessions)


def campaign_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.campaign_spend_pacing(Tables(spark, data_dir).ads())


def campaign_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.campaign_cohort_revenue(t.sessions, t.leads)


def campaign_daily_performance_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.campaign_daily_performance_normalized(t.sessions, t.leads, t.ads())


def campaign_daily_performance_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.campaign_daily_performance_by_content(t.sessions, t.leads, t.ads())


def lead_source_mix_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.lead_source_mix_weekly(t.sessions, t.leads)


def utm_spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.utm_spend_coverage(t.sessions, t.ads())


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.landing_page_conversion(t.sessions, t.leads)


# --- data quality ---------------------------------------------------------------------


def sessions_dedup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the deduplicated visits table and return it."""
    t = Tables(spark, data_dir)
    return publish(spark, quality.sessions_dedup(t.sessions), table_location(spark, "sessions_dedup", output_dir, data_dir))


def duplicate_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_sessions_daily(Tables(spark, data_dir).sessions)


def bot_visitors(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    return quality.bot_visitors(Tables(spark, data_dir).sessions, threshold)


def campaign_daily_performance_no_bots(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """The daily campaign table without the visits and leads of bot visitors."""
    t = Tables(spark, data_dir)
    bots = quality.bot_visitors(t.sessions, threshold)
    return reports.campaign_daily_unordered(
        quality.without_visitors(t.sessions, bots), quality.without_visitors(t.leads, bots), t.ads()
    )


def orphan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_leads(t.leads, t.sessions)


def spend_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.spend_feed_reconciliation(t.ads(), t.feeds)


def spend_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spend_anomaly_days(Tables(spark, data_dir).ads())


def sessions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sessions_quality_report(Tables(spark, data_dir).sessions)


def leads_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.leads_quality_report(Tables(spark, data_dir).leads)


# --- multi-touch attribution ---------------------------------------------------------------


def lead_last_paid_click_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.lead_last_paid_click_asof(t.sessions, t.leads)


def first_paid_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.first_paid_click_attribution(t.sessions, t.leads)


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.linear_attribution(t.sessions, t.leads)


def time_decay_attribution(spark: SparkSession, data_dir: str, half_life_days: float = 7.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.time_decay_attribution(t.sessions, t.leads, half_life_days)


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.position_based_attribution(t.sessions, t.leads)


def visitor_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.visitor_journeys(t.sessions, t.leads)


def top_conversion_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    t = Tables(spark, data_dir)
    return path_ops.top_conversion_paths(path_ops.visitor_journeys(t.sessions, t.leads), k)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return attribution.markov_attribution(spark, t.sessions, t.leads)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return attribution.shapley_attribution(t.sessions, t.leads)


# --- loading, exports and the change feed ---------------------------------------------------


def ingest_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the visit files into the visits table, partitioned by visit day."""
    return ingest.ingest_sessions(
        spark,
        table_path(data_dir, "sessions"),
        table_location(spark, "visits", output_dir, data_dir),
        table_location(spark, "visits_quarantine", output_dir, data_dir),
    )


def ingest_leads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the CRM snapshot into the leads table, quarantining missing or repeated ids."""
    return ingest.ingest_leads(
        spark,
        table_path(data_dir, "leads"),
        table_location(spark, "leads", output_dir, data_dir),
        table_location(spark, "leads_quarantine", output_dir, data_dir),
    )


def ingest_ad_feeds(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge both ad platforms' exports into the spend table, partitioned by spend day."""
    t = Tables(spark, data_dir)
    return ingest.ingest_ad_feeds(
        spark,
        [(feed, table_path(data_dir, feed)) for feed in t.feeds],
        table_location(spark, "ad_spend", output_dir, data_dir),
        table_location(spark, "ad_spend_quarantine", output_dir, data_dir),
    )


def last_paid_click_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """Export the first ``k`` rows of the attribution table to one CSV file."""
    t = Tables(spark, data_dir)
    return export.export_top_rows(
        reports.last_paid_click_pairs(t.sessions, t.leads),
        reports.attribution_order(),
        k,
        table_location(spark, "last_paid_click_csv", output_dir, data_dir),
    )


def campaign_daily_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 15) -> DataFrame:
    """Export the first ``k`` rows of the daily campaign table to one CSV file."""
    t = Tables(spark, data_dir)
    return export.export_top_rows(
        reports.campaign_daily_unordered(t.sessions, t.leads, t.ads()),
        reports.campaign_daily_order(),
        k,
        table_location(spark, "campaign_daily_csv", output_dir, data_dir),
    )


def leads_cdc_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the stored lead table and record the last change applied.

    The first run begins the table from the lead snapshot.  Every later run applies only changes
    newer than what the table has of their lead; a run that was stopped is finished first.
    """
    t = Tables(spark, data_dir)
    table = streams.lead_table(table_location(spark, "leads_merged", output_dir, data_dir))
    progress = table_location(spark, "leads_merged_progress", output_dir, data_dir)
    done = read_if_present(spark, progress)
    run = 0 if done is None else done.agg(F.max("run")).first()[0] + 1
    if run == 0:
        streams.begin_lead_table(t.leads, table)
    # Changes of a stopped run are in the table after this; those that came since are still newer.
    pending = table.finish_batch(spark, f"{run:012d}")
    streams.merge_lead_changes(t.lead_changes, table, f"{run + pending:012d}")
    last = cdc.last_applied(t.lead_changes)
    last.write.mode("overwrite").parquet(os.path.join(progress, f"run={run + pending}"))
    return table.read(spark).select(*cdc.LEAD_COLUMNS)


def lead_status_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the versioned status history of every lead and return it."""
    t = Tables(spark, data_dir)
    return publish(
        spark, cdc.status_history(t.lead_changes), table_location(spark, "lead_status_history", output_dir, data_dir)
    )


def visitor_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one profile per visitor, for audience lists, and return the table."""
    t = Tables(spark, data_dir)
    return publish(
        spark, visitors.visitor_profiles(t.sessions, t.leads),
        table_location(spark, "visitor_profiles", output_dir, data_dir),
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source's new visitors who come back in later weeks."""
    return visitors.visitor_retention(Tables(spark, data_dir).sessions)


def lead_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours until the sales team first acts on a lead, per closing reason and per source."""
    t = Tables(spark, data_dir)
    return lead_reports.lead_response_time(t.sessions, t.leads, t.lead_changes)


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between sales statuses and the time before them, to find where leads get stuck."""
    return lead_reports.lead_status_transitions(Tables(spark, data_dir).lead_changes)


def lost_lead_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each advertising channel's leads are lost."""
    t = Tables(spark, data_dir)
    return lead_reports.lost_lead_reasons(t.sessions, t.leads)


def offline_conversions_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export won leads with their ad click ids to one CSV file, for ad platforms to import."""
    t = Tables(spark, data_dir)
    stored = publish(
        spark, lead_reports.offline_conversions(t.sessions, t.leads),
        table_location(spark, "offline_conversions", output_dir, data_dir),
    )
    export.write_csv(stored, table_location(spark, "offline_conversions_csv", output_dir, data_dir))
    return stored


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits joined into real visits that end after half an hour without another hit."""
    return traffic.visit_sessions(Tables(spark, data_dir).sessions)


def traffic_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a source's traffic rose or fell for good."""
    return traffic.traffic_level_shifts(Tables(spark, data_dir).sessions)


def sales_pipeline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and amounts per sales status at the end of every day."""
    return pipeline.sales_pipeline_daily(Tables(spark, data_dir).lead_changes)


def lead_closing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leads closed within each number of days after the ad visit, open leads included."""
    t = Tables(spark, data_dir)
    return pipeline.lead_closing_survival(t.sessions, t.leads, t.lead_changes)


def visitor_reach(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the daily visitor summaries and estimate every period's distinct visitors from them."""
    summaries = audiences.daily_visitor_summaries(Tables(spark, data_dir).sessions)
    stored = publish(spark, summaries, table_location(spark, "daily_visitor_summaries", output_dir, data_dir))
    return audiences.visitor_reach(stored)


def lookalike_visitors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Visitors without a lead who behave most like buyers, as an audience list."""
    t = Tables(spark, data_dir)
    root = table_location(spark, "lookalikes", output_dir, data_dir)
    return audiences.lookalike_visitors(
        t.sessions, t.leads, stored=lambda df, name: publish(spark, df, os.path.join(root, name))
    )


def frequent_click_patterns(spark: SparkSession, data_dir: str, output_dir: str | None = None, min_share: float = 0.03) -> DataFrame:
    """Partial click sequences that many buyers share, and how often those who follow them buy."""
    t = Tables(spark, data_dir)
    root = table_location(spark, "click_patterns", output_dir, data_dir)
    journeys = path_ops.visitor_journeys(t.sessions, audiences.deciding_leads(t.leads))
    return audiences.frequent_click_patterns(
        journeys, lambda df, name: publish(spark, df, os.path.join(root, name)), min_share
    )


def lead_acquisition_cost(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What every single lead cost.

    Spend that led to no lead goes to the table ``unassigned_spend``, so that nothing is lost.
    """
    t = Tables(spark, data_dir)
    costs = publish(spark, spending.click_costs(t.sessions, t.leads, t.ads()), table_location(spark, "click_costs", output_dir, data_dir))
    publish(spark, spending.unassigned_spend(costs), table_location(spark, "unassigned_spend", output_dir, data_dir))
    return spending.lead_acquisition_cost(t.leads, costs)


def ad_variant_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a campaign's ad variants really differ in how many visitors become leads."""
    t = Tables(spark, data_dir)
    return spending.ad_variant_test(t.sessions, t.leads)


def budget_reallocation(spark: SparkSession, data_dir: str, output_dir: str | None = None, budget: float | None = None) -> DataFrame:
    """Propose how to divide next week's ad budget, by default as much as an average week's spend."""
    t = Tables(spark, data_dir)
    returns = publish(
        spark, spending.campaign_returns(t.sessions, t.leads, t.ads()), table_location(spark, "campaign_returns", output_dir, data_dir)
    )
    weeks = publish(spark, spending.average_weeks(returns), table_location(spark, "campaign_weeks", output_dir, data_dir))
    return spending.divide_budget(weeks, spending.spend_elasticity(returns), budget)


def dashboard_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild every dashboard report table; returns one row per report with its row count."""
    t = Tables(spark, data_dir)
    root = table_location(spark, "dashboard", output_dir, data_dir)
    return refresh_dashboard(spark, t.sessions, t.leads, t.ads(), root)


# --- streaming ------------------------------------------------------------------------------
#
# Each streaming job drains what has arrived (available-now trigger) and returns the result
# table.  Running it again with the same output folder resumes from its checkpoint: files
# already processed are not read again.


def _stream_root(spark: SparkSession, name: str, data_dir: str, output_dir: str | None) -> str:
    return table_location(spark, name, output_dir, data_dir)


def _visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "sessions"), SESSIONS_SCHEMA)


def stream_ingest_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _stream_root(spark, "stream_visits", data_dir, output_dir)
    target = os.path.join(root, "table")
    streams.start_ingest_sessions(_visits_stream(spark, data_dir), target, os.path.join(root, "checkpoint")).awaitTermination()
    return ingest.read_back(spark, target, SESSIONS_SCHEMA, "visit_day")


def stream_daily_visits(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _stream_root(spark, "stream_daily_visits", data_dir, output_dir)
    target = os.path.join(root, "table")
    streams.start_daily_visits(_visits_stream(spark, data_dir), target, os.path.join(root, "checkpoint")).awaitTermination()
    return spark.read.parquet(target)


def stream_last_paid_touch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _stream_root(spark, "stream_last_paid_touch", data_dir, output_dir)
    table = KeyedTable(os.path.join(root, "table"), ["visitor_id"])
    streams.start_last_paid_touch(_visits_stream(spark, data_dir), table, os.path.join(root, "checkpoint")).awaitTermination()
    return table.read(spark)


def stream_leads_cdc_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _stream_root(spark, "stream_leads_cdc", data_dir, output_dir)
    table = streams.lead_table(os.path.join(root, "leads"))
    changes = stream_table(spark, table_path(data_dir, "lead_changes"), LEAD_CHANGES_SCHEMA)
    leads = Tables(spark, data_dir).leads
    streams.start_lead_changes(leads, changes, table, os.path.join(root, "checkpoint")).awaitTermination()
    return table.read(spark).select(*cdc.LEAD_COLUMNS)


def stream_campaign_daily_performance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    root = _stream_root(spark, "stream_campaign_daily", data_dir, output_dir)
    leads = stream_table(spark, table_path(data_dir, "leads"), LEADS_SCHEMA)
    return streams.run_campaign_daily(spark, _visits_stream(spark, data_dir), leads, t.ads(), root)


def stream_hourly_paid_clicks(spark: SparkSession, data_dir: str, output_dir: str | None = None, lateness: str = "2 hours") -> DataFrame:
    root = _stream_root(spark, "stream_hourly_paid_clicks", data_dir, output_dir)
    table = KeyedTable(os.path.join(root, "table"), ["hour_start", "utm_source", "utm_medium", "utm_campaign"])
    streams.start_hourly_paid_clicks(
        _visits_stream(spark, data_dir), table, os.path.join(root, "checkpoint"), lateness
    ).awaitTermination()
    return table.read(spark)


def stream_spend_dedup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    root = _stream_root(spark, "stream_spend", data_dir, output_dir)
    target = os.path.join(root, "table")
    feeds = [(feed, stream_table(spark, table_path(data_dir, feed), AD_SCHEMA)) for feed in t.feeds]
    streams.start_spend_dedup(feeds, target, os.path.join(root, "checkpoint")).awaitTermination()
    return spark.read.parquet(target)


def stream_bot_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None, threshold: int = 20) -> DataFrame:
    root = _stream_root(spark, "stream_bot_alerts", data_dir, output_dir)
    table = KeyedTable(os.path.join(root, "table"), ["visitor_id", "hour_start"])
    streams.start_bot_alerts(_visits_stream(spark, data_dir), table, os.path.join(root, "checkpoint"), threshold).awaitTermination()
    return table.read(spark)


def stream_waiting_leads(spark: SparkSession, data_dir: str, output_dir: str | None = None, hours: float = 24) -> DataFrame:
    root = _stream_root(spark, "stream_waiting_leads", data_dir, output_dir)
    state, alerts = KeyedTable(os.path.join(root, "state"), ["lead_id"]), os.path.join(root, "alerts")
    leads = stream_table(spark, table_path(data_dir, "leads"), LEADS_SCHEMA)
    changes = stream_table(spark, table_path(data_dir, "lead_changes"), LEAD_CHANGES_SCHEMA)
    streams.start_waiting_leads(leads, changes, state, alerts, os.path.join(root, "checkpoint"), hours).awaitTermination()
    return spark.read.parquet(alerts)


def stream_lead_attribution(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _stream_root(spark, "stream_lead_attribution", data_dir, output_dir)
    leads = stream_table(spark, table_path(data_dir, "leads"), LEADS_SCHEMA)
    return streams.run_lead_attribution(spark, _visits_stream(spark, data_dir), leads, root)


# --- estimates and models -------------------------------------------------------------------


def approx_distinct_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_visitors_daily(Tables(spark, data_dir).sessions)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.approx_lag_quantiles(t.sessions, t.leads)


def approx_top_campaigns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return approx.approx_top_campaigns(Tables(spark, data_dir).sessions, k)


def lead_win_propensity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores of open leads; the held-out AUC and the model are stored beside them."""
    t = Tables(spark, data_dir)
    root = table_location(spark, "lead_win_propensity", output_dir, data_dir)
    scores, _ = models.lead_win_propensity(spark, t.sessions, t.leads, root)
    return scores


def visitor_lead_propensity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores of visitors without a lead; the held-out AUC is stored beside them."""
    t = Tables(spark, data_dir)
    root = table_location(spark, "visitor_lead_propensity", output_dir, data_dir)
    scores, _ = models.visitor_lead_propensity(spark, t.sessions, t.leads, root)
    return scores


def spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.spend_response_fit(t.sessions, t.ads())


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    return models.daily_revenue_forecast(Tables(spark, data_dir).leads, horizon)


def visitor_segments(spark: SparkSession, data_dir: str, k: int = 4, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    root = table_location(spark, "visitor_segments", output_dir, data_dir)
    return models.visitor_segments(spark, t.sessions, t.leads, root, k)
