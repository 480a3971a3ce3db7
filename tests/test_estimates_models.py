"""Sketch-based estimates against exact answers, and the learned models' quality checks."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import INPUT_TABLES
from tests.conftest import data_root
from touchline import jobs
from touchline.plans import models

PAID = "('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')"


def _con(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_visitors_within_error(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = {
        (r.visit_day, r.source): r.visitors_estimate
        for r in jobs.approx_distinct_visitors_daily(spark, data_dir).collect()
    }
    exact = dict(
        ((d, s), n)
        for d, s, n in _con(data_dir).execute(
            "SELECT CAST(visit_date AS DATE), source, count(DISTINCT visitor_id) FROM sessions "
            "WHERE visit_date IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_lag_quantiles_rank_error(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    lags = sorted(r.datediff for r in jobs.conversion_lag(spark, data_dir).select("datediff").collect())
    got = {r.q: r.datediff for r in jobs.approx_lag_quantiles(spark, data_dir).collect()}
    if not lags:
        assert got == {}
        return
    assert sorted(got) == [0.5, 0.9, 0.99]
    n = len(lags)
    for q, v in got.items():
        assert v in lags
        below = sum(x < v for x in lags) / n
        at_most = sum(x <= v for x in lags) / n
        assert below <= q + 0.01 and at_most >= q - 0.01, (q, v, below, at_most)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_campaigns_cover_the_true_top(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    exact = _con(data_dir).execute(
        f"SELECT source, medium, campaign, count(*) AS n FROM sessions WHERE medium IN {PAID} "
        "GROUP BY ALL ORDER BY n DESC"
    ).fetchall()
    total = sum(r[3] for r in exact)
    counts = {r[:3]: r[3] for r in exact}
    got = {(r.utm_source, r.utm_medium, r.utm_campaign): r.visits_estimate
           for r in jobs.approx_top_campaigns(spark, data_dir).collect()}
    assert len(got) == min(10, len(exact))
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total
    tenth = exact[min(10, len(exact)) - 1][3]
    for key, n in counts.items():
        if n > tenth + 0.002 * total:
            assert key in got


def test_lead_history_features_see_only_earlier_visits(spark):
    # Made-up visitor: one paid visit before the lead, one after it, one organic before.
    sessions = spark.createDataFrame(
        [
            ("v1", "2024-05-01 10:00:00", "vk", "cpc"),
            ("v1", "2024-05-02 09:00:00", "google", "organic"),
            ("v1", "2024-05-03 12:00:00", "Yandex ", "CPC"),
            ("v1", "2024-05-05 12:00:00", "telegram", "tg"),
        ],
        "visitor_id string, visit_date string, source string, medium string",
    ).withColumn("visit_date", F.to_timestamp_ntz("visit_date"))
    leads = spark.createDataFrame(
        [("L1", "v1", "2024-05-03 12:00:00", "mentor"), ("L2", "v2", "2024-05-01 00:00:00", None)],
        "lead_id string, visitor_id string, created_at string, learning_format string",
    ).withColumn("created_at", F.to_timestamp_ntz("created_at"))
    rows = {r.lead_id: r for r in models.lead_history_features(sessions, leads).collect()}
    l1 = rows["L1"]
    # 'CPC' is not a paid medium as written, so the last paid visit is vk/cpc on May 1.
    assert l1.last_paid_channel == "vk/cpc"
    assert l1.log_visits == pytest.approx(math.log1p(3))
    assert l1.log_paid_visits == pytest.approx(math.log1p(1))
    assert l1.days_since_first_visit == pytest.approx(2 + 2 / 24)
    assert l1.learning_format == "mentor"
    l2 = rows["L2"]
    assert l2.last_paid_channel == "(no paid visit)" and l2.days_since_first_visit == -1.0


def test_lead_win_propensity_quality(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")
    scores = jobs.lead_win_propensity(spark, data_dir, output_dir=str(tmp_path))
    root = os.path.join(str(tmp_path), "lead_win_propensity")
    auc = spark.read.parquet(os.path.join(root, "metrics")).first().value
    assert auc >= 0.55
    assert os.path.isdir(os.path.join(root, "model"))
    open_ids = {
        r[0] for r in _con(data_dir).execute("SELECT lead_id FROM leads WHERE status_id NOT IN (142, 143)").fetchall()
    }
    got = scores.collect()
    assert {r.lead_id for r in got} == open_ids and len(got) == len(open_ids)
    assert all(0.0 <= r.p_won <= 1.0 for r in got)


def test_visitor_lead_propensity_quality(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")
    scores = jobs.visitor_lead_propensity(spark, data_dir, output_dir=str(tmp_path))
    root = os.path.join(str(tmp_path), "visitor_lead_propensity")
    auc = spark.read.parquet(os.path.join(root, "metrics")).first().value
    assert auc >= 0.6
    without = {
        r[0]
        for r in _con(data_dir).execute(
            "SELECT DISTINCT visitor_id FROM sessions WHERE visitor_id NOT IN (SELECT visitor_id FROM leads)"
        ).fetchall()
    }
    got = scores.collect()
    assert {r.visitor_id for r in got} == without and len(got) == len(without)
    assert all(0.0 <= r.p_lead <= 1.0 for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_forecast_covers_history_and_horizon(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = jobs.daily_revenue_forecast(spark, data_dir, horizon=14).collect()
    history = [r for r in rows if not r.is_forecast]
    future = [r for r in rows if r.is_forecast]
    won = dict(
        _con(data_dir).execute(
            "SELECT CAST(created_at AS DATE), coalesce(sum(amount), 0) FROM leads WHERE status_id = 142 GROUP BY 1"
        ).fetchall()
    )
    if not won:
        assert rows == []
        return
    days = sorted(r.day for r in history)
    newest = _con(data_dir).execute("SELECT CAST(max(created_at) AS DATE) FROM leads").fetchone()[0]
    assert days[0] == min(won) and days[-1] == newest and len(days) == (days[-1] - days[0]).days + 1
    for r in history:
        assert r.revenue == pytest.approx(float(won.get(r.day, 0)))
    assert len(future) == 14 and min(r.day for r in future) > days[-1]
    assert all(r.forecast_revenue >= 0.0 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visitor_segments_one_per_visitor(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = jobs.visitor_segments(spark, data_dir, k=4).collect()
    visitors = {r[0] for r in _con(data_dir).execute("SELECT DISTINCT visitor_id FROM sessions").fetchall()}
    assert len(rows) == len(visitors) and {r.visitor_id for r in rows} == visitors
    assert {r.segment for r in rows} <= set(range(4))
