"""Spending and traffic reports: made-up rows with results worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from itertools import combinations

import pytest

from tests.fixtures import write_fixture
from touchline import jobs
from touchline.plans import spending, traffic
from touchline.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA
from touchline.sources.tables import Tables


def plain_shifts(y, shortest):
    """The cheapest cuts by trying all, of equal ones the fewest, then the earliest."""
    n, steps = len(y), [b - a for a, b in zip(y, y[1:])]
    price = 2 * sum(s * s for s in steps) / len(steps) * math.log(n)

    def spread(part):
        mean = sum(part) / len(part)
        return sum((v - mean) ** 2 for v in part)

    options = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                cost = sum(spread(y[a:b]) for a, b in zip(ends, ends[1:])) + k * price
                options.append((round(cost, 6), k, cuts))
    return list(min(options)[2])


def test_shifts_are_the_cheapest_cuts():
    pick = random.Random(8)
    for case in range(60):
        levels = pick.choices([0, 3, 9, 20], k=3)
        y = [level + pick.randint(0, 2) for level in levels for _ in range(pick.randint(2, 5))]
        if len(set(y)) > 1 and len(y) >= 6:
            assert traffic.level_shifts(y, 3) == plain_shifts(y, 3), (case, y)
    assert traffic.level_shifts([5] * 40, 7) == [] and traffic.level_shifts([1, 9] * 6, 7) == []


def test_shift_of_one_source(spark):
    start, rows = dt.datetime(2024, 3, 1, 12), []
    for day in range(30):
        at = start + dt.timedelta(days=day)
        rows += [("v", at, None, "steady", None, None, None)] * 3
        rows += [("v", at, None, None, None, None, None)] * (2 if day < 20 else 11 + day % 2)
    found = traffic.traffic_level_shifts(spark.createDataFrame(rows, SESSIONS_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(None, dt.date(2024, 3, 21), 2.0, 11.5)]


def test_visits_end_after_thirty_minutes(spark):
    start = dt.datetime(2024, 3, 1, 23, 40)
    minutes = [0, 29, 58, 88, 117.99, 148]
    rows = [("v", start + dt.timedelta(minutes=m), None, "a", None, None, None) for m in minutes] * 2
    rows += [("v", None, None, "a", None, None, None), ("V", start, None, "b", None, None, None)]
    found = traffic.visit_sessions(spark.createDataFrame(rows, SESSIONS_SCHEMA)).collect()
    assert sorted((r.visitor_id, (r.started_at - start).seconds / 60, r.hits) for r in found) == [
        ("V", 0, 1), ("v", 0, 3), ("v", 88, 2), ("v", 148, 1)
    ]


def test_costs_add_up_to_the_spend(spark, tmp_path):
    data = write_fixture(spark, str(tmp_path / "data"))
    found = {r.lead_id: (r.clicks, r.ad_cost) for r in jobs.lead_acquisition_cost(spark, data, str(tmp_path)).collect()}
    # On 1 March four clicks share 301; the one click of 2 March costs 140.
    assert found == {
        "l1": (2, 215.25), "l2": (1, 75.25), "l3": (0, 0.0), "l4": (1, 75.25), "l5": (0, 0.0), "l6": (1, 0.0), "l7": (0, 0.0),
    }
    # Nobody clicked on 3 March, and v2's second click led to no lead.
    assert tuple(spark.read.parquet(str(tmp_path / "unassigned_spend")).first()) == (40.0, 75.25)


def test_click_costs_shuffle_no_pages(spark, sf_small, capsys):
    """Pages can be thousands of characters long."""
    t = Tables(spark, sf_small)
    spending.click_costs(t.sessions, t.leads, t.ads()).explain("formatted")
    moved = re.findall(r"\) Exchange\s*\nInput[^\n]*", capsys.readouterr().out)
    assert len(moved) > 3 and not any("landing_page" in m for m in moved)


def test_tail_of_the_chi_squared_distribution():
    known = {(3.841459, 1): 0.05, (5.991465, 2): 0.05, (7.814728, 3): 0.05, (29.58830, 10): 0.001, (0.0, 4): 1.0}
    for (value, freedom), chance in known.items():
        assert spending.chi_squared_tail(value, freedom) == pytest.approx(chance, rel=1e-5)


def test_variants_of_a_campaign(spark):
    day, later = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    sessions, leads = [], []
    for content, visitors, converted in (("a", 100, 10), ("b", 100, 20)):
        for i in range(visitors):
            v = f"{content}{i}"
            sessions += [(v, day, None, "s", "cpc", "c", content), (v, later, None, "s", "cpc", "c", "other")]
            if i < converted:
                leads.append((f"l{v}", v, later, 0, None, 1, None))
            elif i < 50:
                leads.append((f"l{v}", v, day - dt.timedelta(days=1), 0, None, 1, None))
    sessions.append(("x", day, None, "s", "tg", None, None))
    found = spending.ad_variant_test(
        spark.createDataFrame(sessions, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)
    ).collect()
    rows = {r.utm_content: tuple(r)[4:] for r in found}
    assert rows["a"][:3] == (100, 10, 0.1) and rows["b"][:3] == (100, 20, 0.2) and rows[None] == (1, 0, 0.0, None)
    assert rows["a"][3] == rows["b"][3] == pytest.approx(0.0476704, rel=1e-4)


def test_no_other_division_of_the_budget_earns_more(spark):
    rows = [("a", 100.0, 900.0), ("b", 200.0, 600.0), ("c", 100.0, 120.0)]
    campaigns = spark.createDataFrame(rows, "utm_campaign string, spend double, revenue double")
    found = spending.divide_budget(campaigns, power=0.6, budget=420.0).collect()
    assert sum(r.budget for r in found) == pytest.approx(420)
    assert all(0.5 * r.spend <= r.budget * 1.000001 and r.budget <= 2.000001 * r.spend for r in found)

    def earned(budgets):
        return sum(revenue * (b / spend) ** 0.6 for (_, spend, revenue), b in zip(rows, budgets))

    best = max(
        earned((a, b, 420 - a - b)) for a in range(50, 201) for b in range(100, 401) if 50 <= 420 - a - b <= 200
    )
    assert sum(r.expected_revenue for r in found) >= best - 1e-6
