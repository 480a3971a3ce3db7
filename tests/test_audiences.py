"""Audience reports against plain counts in memory."""

from __future__ import annotations

import os
import random
import re

import pytest

from tests.compare import duckdb_rows
from touchline import jobs


def test_reach_is_close_to_exact_counts(spark, sf_mid, tmp_path):
    found = {tuple(r)[:6]: r.visitors_estimate for r in jobs.visitor_reach(spark, sf_mid, str(tmp_path)).collect()}
    sql = """
        WITH v AS (SELECT *, visit_date::DATE AS day FROM sessions WHERE visit_date IS NOT NULL),
        g AS (SELECT 'week' AS grain, date_trunc('week', day)::DATE AS period_start, * FROM v
              UNION ALL SELECT 'month', date_trunc('month', day)::DATE, * FROM v
              UNION ALL SELECT 'all', (SELECT min(day) FROM v), * FROM v)
        SELECT grain, period_start, 'campaign', source, medium, campaign, count(DISTINCT visitor_id) FROM g GROUP BY ALL
        UNION ALL SELECT grain, period_start, 'total', NULL, NULL, NULL, count(DISTINCT visitor_id) FROM g GROUP BY ALL"""
    exact = {r[:6]: r[6] for r in duckdb_rows(sf_mid, sql)[1]}
    assert found.keys() == exact.keys()
    off = [abs(found[k] / exact[k] - 1) for k in exact]
    assert max(off) < 0.15 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)
