"""The daily campaign table per ad content: hand-worked rows and its law against the
daily campaign table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline.plans.insights import campaign_daily_performance_by_content
from touchline.plans.reports import campaign_daily_unordered
from touchline.sources.schemas import AD_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from touchline.sources.tables import Tables


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def ad(content, day, spent):
    return (1, 1, "c", "yandex", "cpc", "a", content, ts(day, 0), spent)


def test_content_rows_by_hand(spark):
    # Made-up visits: v1 clicks creative x then y (y is later and wins); v2 clicks x and a
    # NULL creative at the same instant (x wins the tie, NULL last); v3 clicks only an
    # unpaid medium; v4 has a NULL visit time, which ranks first.
    sessions = spark.createDataFrame([
        ("v1", ts(1, 9), "/", "yandex", "cpc", "a", "x"),
        ("v1", ts(1, 11), "/", "yandex", "cpc", "a", "y"),
        ("v2", ts(1, 10), "/", "yandex", "cpc", "a", None),
        ("v2", ts(1, 10), "/", "yandex", "cpc", "a", "x"),
        ("v3", ts(1, 12), "/", "google", "organic", None, "x"),
        ("v4", None, "/", "yandex", "cpc", "a", "y"),
        ("v4", ts(2, 8), "/", "yandex", "cpc", "a", "x"),
    ], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([
        ("l1", "v1", ts(1, 12), 300, "won", 142, "online"),
        ("l2", "v1", ts(1, 10), 50, "won", 142, "online"),
        ("l3", "v2", ts(3, 9), 0, "lost", 143, "online"),
    ], LEADS_SCHEMA)
    ya = spark.createDataFrame([ad("x", 1, 100), ad("y", 1, 40), ad("y", 1, 2), ad(None, 1, 7)], AD_SCHEMA)
    vk = spark.createDataFrame([ad("y", 2, 9)], AD_SCHEMA)
    got = {
        (r["visit_date"], r["utm_content"]): (r["total_cost"], r["visitors_count"], r["leads_count"], r["purchases_count"], r["revenue"])
        for r in campaign_daily_performance_by_content(sessions, leads, [ya, vk]).collect()
    }
    assert got == {
        # v1's click on y at 11:00: l1 counts, l2 (older than the click) is masked.
        # v2's tie goes to x; its lead is lost.
        (dt.date(2024, 3, 1), "y"): (42, 2, 1, 1, 300),
        (dt.date(2024, 3, 1), "x"): (100, 1, 1, 0, None),
        # v4's undated visit wins; it has no day, so no spend matches.
        (None, "y"): (None, 1, 0, 0, None),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_summed_over_content_equals_daily_campaign_table(spark, scale):
    t = Tables(spark, os.path.join(data_root(), scale))
    fine = campaign_daily_performance_by_content(t.sessions, t.leads, t.ads())
    keys = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]
    measures = ["visitors_count", "leads_count", "purchases_count", "revenue"]
    summed = fine.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    coarse = campaign_daily_unordered(t.sessions, t.leads, t.ads()).select(*keys, *measures)
    summed = summed.select(*keys, *[F.col(m).cast("long").alias(m) for m in measures])
    assert summed.exceptAll(coarse).count() == 0
    assert coarse.exceptAll(summed).count() == 0
