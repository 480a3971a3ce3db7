"""Hand-worked results on the made-up fixture in tests/fixtures.py."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import write_fixture
from touchline import jobs


@pytest.fixture(scope="module")
def fx(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def d(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_last_paid_click_masks_and_credits_every_campaign(spark, fx, tmp_path):
    got = rows(jobs.last_paid_click(spark, fx, output_dir=str(tmp_path)), "visitor_id", "utm_source", "lead_id")
    want = sorted(
        [("v1", "yandex", "l1"), ("v1", "vk", "l1"), ("v4", "telegram", "l6"), ("v3", "yandex", "l4"),
         ("v3", "yandex", "l5"), ("v2", "yandex", None), ("v2", "yandex", None), ("v6", "vk", None)],
        key=repr,
    )
    assert got == want


def test_last_paid_click_order(spark, fx, tmp_path):
    amounts = [r["amount"] for r in jobs.last_paid_click(spark, fx, output_dir=str(tmp_path)).collect()]
    assert amounts == [1000, 1000, 500, 200, 50, None, None, None]


def test_campaign_daily_performance(spark, fx, tmp_path):
    df = jobs.campaign_daily_performance(spark, fx, output_dir=str(tmp_path))
    got = [tuple(r[c] for c in ("visit_date", "utm_source", "total_cost", "visitors_count", "leads_count",
                                "purchases_count", "revenue")) for r in df.collect()]
    assert got == [
        (d(2), "vk", 140, 1, 1, 1, 1000),
        (d(2), "telegram", None, 1, 1, 1, 500),
        (d(1), "yandex", 301, 4, 2, 1, 200),
        (d(4), "vk", 0, 1, 0, 0, None),
    ]


def test_dashboard_reports(spark, fx):
    assert [tuple(r) for r in jobs.daily_visits(spark, fx).collect()] == [
        (4, "2024-03-01"), (2, "2024-03-02"), (1, "2024-03-03"), (2, "2024-03-04")]
    st = {r["source"]: tuple(r)[1:] for r in jobs.source_traffic(spark, fx).collect()}
    assert st["yandex"] == (3, 9, 1, 4) and st["vk"] == (3, 9, 2, 2) and st["direct"] == (3, 10, 4, 1)
    assert [tuple(r) for r in jobs.daily_leads(spark, fx).collect()] == [(2, d(1)), (3, d(2)), (1, d(4)), (1, d(5))]
    assert [tuple(r) for r in jobs.click_to_lead_conversion(spark, fx).collect()] == [
        (d(1), 50.0), (d(2), 150.0), (d(4), 50.0)]
    assert [tuple(r) for r in jobs.lead_to_payment_conversion(spark, fx).collect()] == [
        (d(1), 0.0), (d(2), 100.0), (d(4), 100.0), (d(5), 0.0)]
    assert rows(jobs.channel_spend_by_visit_day(spark, fx), "visit_date", "source", "total_cost") == sorted(
        [(d(1), "yandex", 1364), (d(2), "vk", 70), (d(4), "vk", 70)], key=repr)
    assert rows(jobs.campaign_profit(spark, fx), "utm_source", "revenue", "ad_cost", "profit") == sorted(
        [("yandex", 1250, 301, 949), ("vk", 2000, 140, 1860)], key=repr)
    assert rows(jobs.unit_economics(spark, fx), "visit_date", "source", "cpu", "cpl", "cppu", "roi") == sorted(
        [(d(2), "vk", 140, 140, 140, 614), (d(2), "telegram", 0, 0, 0, None),
         (d(1), "yandex", 75, 150, 301, -33), (d(4), "vk", 0, 0, 0, 0)], key=repr)
    assert rows(jobs.days_to_close_curve(spark, fx), "datediff", "closed_leads_percent") == [(1, 50), (2, 75), (3, 100)]


def test_asof_falls_back_to_earlier_click(spark, fx):
    got = {r["lead_id"]: (r["utm_source"], r["visit_date"]) for r in jobs.lead_last_paid_click_asof(spark, fx).collect()}
    assert got["l2"] == ("yandex", dt.datetime(2024, 3, 1, 8))
    assert got["l6"] == ("telegram", dt.datetime(2024, 3, 2, 11))
    assert got["l7"] == (None, None)
    assert len(got) == 7


def test_percent_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from touchline.functions import percent_rounded

    df = spark.createDataFrame([(23, 80), (1, 3), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent_rounded(F.col("a"), F.col("b"), 1)).collect()]
    assert got == [28.8, 33.3, 66.7, 0.0, None]
    got0 = [r[0] for r in df.select(percent_rounded(F.col("a"), F.col("b"), 0)).collect()]
    assert got0 == [29, 33, 67, 0, None]


def test_integer_division_truncates_toward_zero(spark):
    from pyspark.sql import functions as F

    from touchline.functions import int_div

    df = spark.createDataFrame([(-7, 2), (7, 2), (5, 0)], "a long, b long")
    assert [r[0] for r in df.select(int_div(F.col("a"), F.col("b"))).collect()] == [-3, 3, None]


def test_empty_inputs_keep_schema(spark, tmp_path):
    from touchline.sources.schemas import AD_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA

    folder = str(tmp_path)
    for name, schema in (("sessions", SESSIONS_SCHEMA), ("leads", LEADS_SCHEMA), ("ya_ads", AD_SCHEMA), ("vk_ads", AD_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in ("daily_visits", "campaign_profit", "unit_economics", "days_to_close_curve", "channel_spend_by_visit_day"):
        assert getattr(jobs, name)(spark, folder).count() == 0
    p90 = jobs.days_to_close_p90(spark, folder).collect()
    assert [tuple(r) for r in p90] == [(None, 0)]
