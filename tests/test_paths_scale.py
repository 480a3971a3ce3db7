"""Click paths and credit of very active visitors, and how often their visits are read."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from touchline.plans import insights, models
from touchline.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA

START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def busy(spark):
    """One visitor, made up for the test, with 900 paid clicks and 450 leads between them."""
    visits = [
        ("v", START + dt.timedelta(minutes=2 * i), f"https://school.test/{i}", "abc"[i // 2 % 3], "cpc", None, None)
        for i in range(900)
    ]
    leads = [
        (f"l{i}", "v", START + dt.timedelta(minutes=4 * i + 1), 10, None, 142, None) for i in range(450)
    ]
    return spark.createDataFrame(visits * 2, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)


def visit_reads(df) -> int:
    """How often the plan reads the visits: each read is shuffled on its own."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [visitor_id#")


def test_weekly_source_mix_sorts_no_visits(busy):
    mix = insights.lead_source_mix_weekly(*busy)
    assert "slot" not in mix._jdf.queryExecution().optimizedPlan().toString()
    assert mix.count() > 0


def test_visitor_features_copy_no_visits(busy):
    features = models.visitor_features(busy[0])
    assert "Expand" not in features._jdf.queryExecution().optimizedPlan().toString()
    row = features.first()
    assert (row.visits, row.active_days, row.sources, row.pages, row.span_days) == (1800, 2, 3, 900, 1)
