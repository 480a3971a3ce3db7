"""Weekly lead source mix on hand-made rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from touchline.plans.insights import lead_source_mix_weekly
from touchline.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA


def ts(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_weekly_mix_by_hand(spark):
    # 2024-03-04 is a Monday; days 4-10 form one ISO week, day 11 starts the next.
    sessions = spark.createDataFrame([
        ("v1", ts(4, 9), "/", "yandex", "cpc", "a", None),
        ("v1", ts(5, 9), "/", "vk", "social", "b", None),
        ("v2", ts(6, 9), "/", None, "cpc", "a", None),
        ("v3", ts(6, 9), "/", "google", "organic", None, None),
        ("v4", ts(9, 12), "/", "yandex", "cpc", "a", None),
    ], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([
        # v1's latest click before the lead is vk on day 5.
        ("l1", "v1", ts(5, 10), 0, None, 1, "online"),
        # Before v1's first click: falls back to no click at all.
        ("l2", "v1", ts(4, 8), 0, None, 1, "online"),
        # A paid click with no source.
        ("l3", "v2", ts(7, 9), 0, None, 1, "online"),
        # Only an organic visit.
        ("l4", "v3", ts(7, 9), 0, None, 1, "online"),
        # Next week, credited to yandex.
        ("l5", "v4", ts(11, 9), 0, None, 1, "online"),
        # No creation time: no week.
        ("l6", "v4", None, 0, None, 1, "online"),
    ], LEADS_SCHEMA)
    got = {
        (r["week_start"], r["source"]): (r["leads"], r["share_percent"])
        for r in lead_source_mix_weekly(sessions, leads).collect()
    }
    week1, week2 = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    assert got == {
        (week1, "vk"): (1, 25.0),
        (week1, "unpaid"): (2, 50.0),
        (week1, "(none)"): (1, 25.0),
        (week2, "yandex"): (1, 100.0),
    }
