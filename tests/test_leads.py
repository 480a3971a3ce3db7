"""Lead reports on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from touchline.operators.medians import group_medians
from touchline.plans import leads as reports
from touchline.sources.schemas import LEAD_CHANGES_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, minute)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def change(n, lead, hour, status, op="upsert"):
    return {"change_id": n, "lead_id": lead, "op": op, "changed_at": at(hour), "status_id": status,
            "visitor_id": "v", "created_at": at(0)}


def test_medians_of_large_and_small_groups(spark):
    rows = [("a", float(v)) for v in (5, 1, 1, 9)] + [(None, 7.5), (None, None), ("b", None)] + [("c", 2.0)] * 5
    found = group_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m").collect()
    assert {r.k: r.m for r in found} == {"a": 3.0, None: 7.5, "c": 2.0}


def test_stays_with_one_status_are_one(spark):
    rows = [change(1, "x", 1, 10), change(2, "x", 2, 10), change(3, "x", 5, 20), change(4, "x", 6, None, "delete"),
            change(5, "y", 1, 10), change(6, "y", 3, 20), change(6, "y", 3, 20)]
    found = reports.lead_status_transitions(table(spark, LEAD_CHANGES_SCHEMA, rows)).collect()
    assert {tuple(r) for r in found} == {(10, 20, 2, 2, 1.0, 3.0), (20, None, 1, 1, 1.0, 1.0)}


def test_reasons_differ_by_more_than_case_and_spaces(spark):
    visits = [{"visitor_id": "v", "visit_date": at(2), "source": "vk", "medium": "cpc"}]
    lost = [("v", 3, " No Money"), ("v", 4, "no money "), ("v", 5, "Café"), ("v", 1, "  "), ("w", 3, None)]
    rows = [{"lead_id": str(i), "visitor_id": v, "created_at": at(h), "status_id": 143, "closing_reason": r}
            for i, (v, h, r) in enumerate(lost)]
    found = reports.lost_lead_reasons(table(spark, SESSIONS_SCHEMA, visits), table(spark, LEADS_SCHEMA, rows)).collect()
    assert {tuple(r)[:4] for r in found} == {
        ("vk", "cpc", "no money", 2), ("vk", "cpc", "café", 1), (None, None, None, 2)
    }


def test_conversions_go_to_the_latest_click_before_them(spark):
    pages = [(1, "s.test/?yclid=1"), (3, "s.test/?a=1&yclid=3&yclid=4#x"), (3, "s.test/?yclid=5"), (4, "s.test/#?yclid=6"),
             (4, "s.test/?yclid="), (4, None), (9, "s.test/?yclid=9")]
    visits = [{"visitor_id": "v", "visit_date": at(h), "landing_page": p} for h, p in pages]
    won = [("a", 2, 10), ("b", 3, None), ("c", 8, 0), ("d", 0, 5)]
    rows = [{"lead_id": i, "visitor_id": "v", "created_at": at(h), "status_id": 142, "amount": a} for i, h, a in won]
    found = reports.offline_conversions(table(spark, SESSIONS_SCHEMA, visits), table(spark, LEADS_SCHEMA, rows)).collect()
    assert {tuple(r) for r in found} == {("a", "1", at(2), 10), ("b", "3", at(3), None), ("c", "3", at(8), 0)}
