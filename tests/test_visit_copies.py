"""Finding repeated visits, and counting visitors per period, within bounded memory."""

from __future__ import annotations

import pytest

from touchline.plans import insights, quality

VISIT = "visitor_id string, visit_date string, landing_page string, source string, medium string, campaign string, content string"


def visits(spark, rows):
    made = spark.createDataFrame([(v, t, None, s, None, None, None) for v, t, s in rows], VISIT)
    return made.selectExpr("visitor_id", "CAST(visit_date AS timestamp_ntz) AS visit_date", *made.columns[2:])


def steps(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [quality.sessions_dedup, quality.duplicate_sessions_daily, quality.sessions_quality_report])
def test_visits_are_shuffled_before_copies_are_looked_for(spark, report):
    df = visits(spark, [("v", "2024-04-01 10:00:00", "a")] * 3 + [("w", None, None)] * 2)
    assert "REPARTITION_BY_COL" in steps(report(df))
    assert quality.sessions_dedup(df).count() == 2


def test_visitors_count_once_per_period(spark):
    rows = [("v", "2024-04-30 10:00:00", "a"), ("v", "2024-05-01 10:00:00", "a"), ("v", "2024-05-01 11:00:00", "a"),
            (None, "2024-05-01 12:00:00", "a"), ("w", "2024-05-20 10:00:00", "a"), ("v", "2024-05-20 10:00:00", None)]
    df = insights.source_traffic_by_period(visits(spark, rows))
    found = {(r.source, r.grain, str(r.period_start)): (r.visits, r.visitors) for r in df.collect()}
    assert found == {
        ("a", "day", "2024-04-30"): (1, 1), ("a", "day", "2024-05-01"): (3, 1), ("a", "day", "2024-05-20"): (1, 1),
        ("a", "week", "2024-04-29"): (4, 1), ("a", "week", "2024-05-20"): (1, 1),
        ("a", "month", "2024-04-01"): (1, 1), ("a", "month", "2024-05-01"): (4, 2),
        (None, "day", "2024-05-20"): (1, 1), (None, "week", "2024-05-20"): (1, 1), (None, "month", "2024-05-01"): (1, 1),
    }
    # Periods are spread out after visitors were counted, not before.
    assert "visitor_id" not in next(line for line in steps(df).splitlines() if "Generate" in line)
