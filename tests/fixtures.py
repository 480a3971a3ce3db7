"""A small hand-made data set (made up for the tests) with worked expected results.

Dates are in March 2024.  The rows exercise the rules that are easy to get wrong: one
lead credited to two campaigns, leads older than the click (masked, not moved), a click
and a lead at the same instant, a lead two minutes but one calendar day after its click,
organic and direct traffic, and spend repeated across feeds.
"""

from __future__ import annotations

import datetime as dt

from touchline.sources.schemas import AD_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


SESSIONS = [
    ("v1", ts(1, 9), "https://school.test/a?x=1", "yandex", "cpc", "a", None),
    ("v1", ts(2, 10), "https://school.test/b", "vk", "social", "b", None),
    ("v1", ts(3, 8), "https://school.test/", "google", "organic", None, None),
    ("v2", ts(1, 8), "https://school.test/a", "yandex", "cpc", "a", None),
    ("v2", ts(1, 12), "https://school.test/a", "yandex", "cpc", "a", None),
    ("v3", ts(1, 23, 59), "https://school.test/a#top", "yandex", "cpc", "a", None),
    ("v4", ts(2, 11), "https://school.test/t", "telegram", "tg", None, None),
    ("v5", ts(4, 7), None, "direct", None, None, None),
    ("v6", ts(4, 9), "https://school.test/b", "vk", "social", "b", None),
]

LEADS = [
    ("l1", "v1", ts(4, 10), 1000, "won", 142, "online"),
    ("l2", "v2", ts(1, 10), 0, "lost", 143, "online"),
    ("l3", "v2", ts(1, 11), None, None, 1, "online"),
    ("l4", "v3", dt.datetime(2024, 3, 2, 0, 1), 200, "won", 142, "group"),
    ("l5", "v3", ts(2, 9), 50, "lost", 143, "group"),
    ("l6", "v4", ts(2, 11), 500, "won", 142, "online"),
    ("l7", "v9", ts(5, 12), 0, "lost", 143, "online"),
]


def ad(utm_source, utm_medium, utm_campaign, day, spent):
    return (1, 1, "c", utm_source, utm_medium, utm_campaign, "ad", ts(day, 0), spent)


YA_ADS = [
    ad("yandex", "cpc", "a", 1, 100),
    ad("yandex", "cpc", "a", 1, 201),
    ad("yandex", "cpc", "a", 3, 40),
    ad("vk", "social", "b", 2, 70),
]
VK_ADS = [
    ad("vk", "social", "b", 2, 70),
    ad("vk", "social", "b", 4, 0),
]


def write_fixture(spark, folder: str) -> str:
    """Write the four tables as Parquet datasets under ``folder``; return ``folder``."""
    for name, rows, schema in (
        ("sessions", SESSIONS, SESSIONS_SCHEMA),
        ("leads", LEADS, LEADS_SCHEMA),
        ("ya_ads", YA_ADS, AD_SCHEMA),
        ("vk_ads", VK_ADS, AD_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
