"""Spend anomaly days on hand-made spend rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from touchline.plans.quality import spend_anomaly_days
from touchline.sources.schemas import AD_SCHEMA


def ad(campaign: str, day: int, spent):
    return (1, 1, "c", "yandex", "cpc", campaign, "ad", dt.datetime(2024, 3, day, 0), spent)


def test_spikes_drops_and_history_rules(spark):
    ya = [ad("a", d, None if d == 5 else 100) for d in range(1, 11)]
    # Day 11 is pooled over both feeds: 200 + 50.
    ya += [ad("a", 11, 200), ad("a", 12, 40), ad("a", 13, 60)]
    # An even number of history days: the median is the mean of 18 and 22.
    ya += [ad("c", d, 18 if d % 2 else 22) for d in range(1, 9)] + [ad("c", 9, 41)]
    # Too little history to judge a jump.
    ya += [ad("b", d, 10) for d in range(1, 4)] + [ad("b", 4, 1000)]
    # A gap of more than 14 calendar days leaves no history.
    ya += [ad("d", d, 10) for d in range(1, 8)] + [ad("d", 30, 100)]
    vk = [ad("a", 11, 50)]
    got = {
        (r["utm_campaign"], r["spend_day"].day): (r["direction"], r["spend"], r["baseline_median"], r["history_days"], r["ratio"])
        for r in spend_anomaly_days([spark.createDataFrame(ya, AD_SCHEMA), spark.createDataFrame(vk, AD_SCHEMA)]).collect()
    }
    assert got == {
        # Nine days of 100 (the NULL day 5 does not count).
        ("a", 11): ("spike", 250, 100.0, 9, 2.5),
        # History now holds 250 too; the median of ten values stays 100.
        ("a", 12): ("drop", 40, 100.0, 10, 0.4),
        ("c", 9): ("spike", 41, 20.0, 8, 2.05),
    }
