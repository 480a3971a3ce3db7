"""Jobs that keep tables: ingestion, exports, the change feed and the dashboard refresh."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from tests.conftest import data_root
from touchline import jobs
from touchline.plans.dashboard import DASHBOARD_REPORTS


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_ingest_sessions_keeps_every_row_and_reruns_replace(spark, odd, tmp_path):
    src = spark.read.parquet(os.path.join(odd, "sessions.parquet"))
    assert jobs.ingest_sessions(spark, odd, output_dir=str(tmp_path)).count() == src.count()
    again = jobs.ingest_sessions(spark, odd, output_dir=str(tmp_path))
    assert again.count() == src.count()
    assert again.drop("visit_day").exceptAll(src).count() == 0
    assert src.exceptAll(again.drop("visit_day")).count() == 0
    assert glob.glob(os.path.join(tmp_path, "visits", "visit_day=*"))


def test_ingest_leads_quarantines_repeated_ids(spark, tmp_path):
    from touchline.sources.schemas import LEADS_SCHEMA

    # Made-up leads for the test: one id appears twice, one is missing.
    rows = [("001", "v", dt.datetime(2024, 4, 1), 0, None, 143, "online"),
            ("001", "w", dt.datetime(2024, 4, 2), 0, None, 143, "online"),
            (None, "x", dt.datetime(2024, 4, 3), 0, None, 143, "online"),
            ("002", "y", dt.datetime(2024, 4, 4), 10, "ok", 142, "group")]
    spark.createDataFrame(rows, LEADS_SCHEMA).write.parquet(str(tmp_path / "in" / "leads.parquet"))
    out = jobs.ingest_leads(spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out"))
    assert [r["lead_id"] for r in out.collect()] == ["002"]
    quarantined = spark.read.parquet(str(tmp_path / "out" / "leads_quarantine"))
    assert sorted(r["reason"] for r in quarantined.collect()) == ["missing lead_id", "repeated lead_id", "repeated lead_id"]


def test_ingest_ad_feeds_preserves_feed_totals(spark, odd, tmp_path):
    out = jobs.ingest_ad_feeds(spark, odd, output_dir=str(tmp_path))
    for feed in ("ya_ads", "vk_ads"):
        src = spark.read.parquet(os.path.join(odd, f"{feed}.parquet")).agg({"daily_spent": "sum"}).first()[0]
        got = out.where(out.feed == feed).agg({"daily_spent": "sum"}).first()[0]
        assert got == src


def test_last_paid_click_export_round_trip(spark, odd, tmp_path):
    rows = jobs.last_paid_click_export(spark, odd, output_dir=str(tmp_path)).collect()
    files = glob.glob(os.path.join(tmp_path, "last_paid_click_csv", "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as fh:
        table = list(csv.reader(fh))
    assert table[0] == ["visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign", "lead_id",
                        "created_at", "amount", "closing_reason", "status_id"]
    assert len(table) == 1 + len(rows) == 11
    for line, row in zip(table[1:], rows):
        assert line[0] == row["visitor_id"]
        assert line[1] == row["visit_date"].strftime("%Y-%m-%d %H:%M:%S.") + f"{row['visit_date'].microsecond // 1000:03d}"
        assert line[5] == (row["lead_id"] or "")
        assert line[8] == (row["closing_reason"] or "")
    amounts = [r["amount"] for r in rows]
    assert amounts == sorted(amounts, reverse=True)


def test_campaign_daily_export_writes_fifteen_rows(spark, odd, tmp_path):
    rows = jobs.campaign_daily_export(spark, odd, output_dir=str(tmp_path)).collect()
    files = glob.glob(os.path.join(tmp_path, "campaign_daily_csv", "part-*.csv"))
    with open(files[0], encoding="utf-8", newline="") as fh:
        table = list(csv.reader(fh))
    assert len(table) == 16 and len(rows) == 15
    assert [line[0] for line in table[1:]] == [r["visit_date"].isoformat() for r in rows]
    assert all(line[4] == ("" if r["total_cost"] is None else str(r["total_cost"])) for line, r in zip(table[1:], rows))


def test_cdc_merge_is_idempotent(spark, odd):
    from touchline.operators.cdc import merge_changes

    leads = spark.read.parquet(os.path.join(odd, "leads.parquet"))
    changes = spark.read.parquet(os.path.join(odd, "lead_changes.parquet"))
    once = merge_changes(leads, changes)
    twice = merge_changes(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("lead_id").distinct().count() == once.count()


def test_cdc_merge_ignores_arrival_order(spark, odd):
    from pyspark.sql import functions as F

    from touchline.operators.cdc import merge_changes

    leads = spark.read.parquet(os.path.join(odd, "leads.parquet"))
    changes = spark.read.parquet(os.path.join(odd, "lead_changes.parquet"))
    shuffled = changes.orderBy(F.rand(7)).repartition(5)
    a, b = merge_changes(leads, changes), merge_changes(leads, shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_refresh_tables_equal_reports(spark, odd, tmp_path):
    summary = {r["report"]: r for r in jobs.dashboard_refresh(spark, odd, output_dir=str(tmp_path)).collect()}
    assert set(summary) == set(DASHBOARD_REPORTS)
    for name in DASHBOARD_REPORTS:
        stored = spark.read.parquet(summary[name]["location"])
        try:
            direct = getattr(jobs, name)(spark, odd, output_dir=str(tmp_path / "direct"))
        except TypeError:
            direct = getattr(jobs, name)(spark, odd)
        assert stored.count() == summary[name]["rows"]
        assert stored.exceptAll(direct.select(*stored.columns)).count() == 0, name
        assert direct.select(*stored.columns).exceptAll(stored).count() == 0, name
