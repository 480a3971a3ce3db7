"""Data-quality jobs: repeated rows, bots, orphan leads and dirty values.

Counts of repeated rows come from one grouping over all columns (NULLs compare equal
as grouping keys, unlike ``countDistinct``), and the reports that list fixed
(column, issue) rows are one aggregate unpivoted, so zero counts appear too.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from touchline.config import PAID_MEDIA, UTM, WON_STATUS
from touchline.functions import day_of, is_paid, is_won
from touchline.operators.spend import daily_spend
from touchline.sources.tables import union_feeds


def _zero():
    return F.lit(0).cast("long")


def _count_if(cond, weight: str | None = None):
    """Rows (or the sum of ``weight``) where ``cond`` holds; 0 when none."""
    value = F.col(weight) if weight else F.lit(1).cast("long")
    return F.coalesce(F.sum(F.when(cond, value)), _zero())


UNTRIMMED = r"(?U)^\s|\s$"


def _copies_together(sessions: DataFrame) -> DataFrame:
    """The same rows, spread so that equal ones meet in one task.

    Few visits are repeated, so looking for copies before the shuffle would hold nearly every
    row of a task's input in memory and save nothing.
    """
    return sessions.repartition(*sessions.columns)


def sessions_dedup(sessions: DataFrame) -> DataFrame:
    """One row per distinct visit row, comparing all columns exactly (NULLs equal)."""
    return _copies_together(sessions).dropDuplicates()


def duplicate_sessions_daily(sessions: DataFrame) -> DataFrame:
    """Per visit day: rows, distinct rows over all columns and the repeated remainder."""
    copies = _copies_together(sessions).groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy(day_of("visit_date").alias("visit_day"))
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )


def bot_visitors(sessions: DataFrame, threshold: float = 0.01, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Visitors holding at least ``threshold`` of all visit rows (crawlers, click fraud).

    The total is an uncorrelated scalar subquery, computed once; per-visitor counts are a
    hash aggregate whose partial step shrinks a hot visitor before the shuffle.  By
    construction at most ``1 / threshold`` visitors qualify.
    """
    total = sessions.agg(F.count(F.lit(1))).scalar()
    per_visitor = sessions.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct(day_of("visit_date")).alias("active_days"),
        F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid_sessions"),
    )
    return per_visitor.where(F.col("sessions").cast("double") >= F.lit(threshold) * total).select(
        "visitor_id",
        "sessions",
        (F.col("sessions").cast("double") / total.cast("double")).alias("share"),
        "active_days",
        "paid_sessions",
    )


def without_visitors(df: DataFrame, visitors: DataFrame) -> DataFrame:
    """Rows of ``df`` whose visitor_id is not in ``visitors``.

    ``visitors`` must be small with a known bound (such as bot ids, at most
    1 / threshold of them), so it is broadcast and the large side never shuffles.
    """
    return df.join(F.broadcast(visitors.select("visitor_id")), on="visitor_id", how="left_anti")


def orphan_leads(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Leads whose visitor never appears in the visit log, flagging case-only matches."""
    seen = sessions.select("visitor_id").distinct()
    seen_lower = sessions.select(F.lower("visitor_id").alias("_lower")).distinct().withColumn("_hit", F.lit(True))
    orphans = leads.join(seen, on="visitor_id", how="left_anti")
    return orphans.join(seen_lower, on=F.lower(orphans["visitor_id"]) == seen_lower["_lower"], how="left").select(
        "lead_id", "visitor_id", "created_at", "status_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("case_variant")
    )


def spend_feed_reconciliation(feeds: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """Per feed and spend day: rows, distinct rows, spend and anomaly counts."""
    labelled = union_feeds(list(feeds), names)
    copies = labelled.groupBy(*labelled.columns).agg(F.count(F.lit(1)).alias("_n"))
    spent = F.col("daily_spent")
    timed = F.col("campaign_date") != F.col("campaign_date").cast("date").cast("timestamp_ntz")
    return copies.groupBy("feed", day_of("campaign_date").alias("day")).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(spent * F.col("_n")), _zero()).alias("spend"),
        _count_if(spent == 0, "_n").alias("zero_rows"),
        _count_if(spent < 0, "_n").alias("negative_rows"),
        _count_if(spent.isNull(), "_n").alias("null_rows"),
        _count_if(timed, "_n").alias("timed_rows"),
    )


def _unpivot(wide: DataFrame, labels: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one wide row of counts into (column, issue, rows) rows."""
    entries = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("issue"), F.col(k).alias("rows")) for c, i, k in labels]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.column", "e.issue", "e.rows")


def sessions_quality_report(sessions: DataFrame) -> DataFrame:
    """Nulls, untrimmed and non-lower-case UTM values, NULL visit times and repeated rows."""
    copies = _copies_together(sessions).groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs, labels = [], []
    for c in ("source", "medium", "campaign", "content"):
        v = F.col(c)
        for issue, cond in (
            ("null", v.isNull()),
            ("untrimmed", v.isNotNull() & v.rlike(UNTRIMMED)),
            ("not_lower", v.isNotNull() & (v != F.lower(v))),
        ):
            key = f"{c}__{issue}"
            aggs.append(_count_if(cond, "_n").alias(key))
            labels.append((c, issue, key))
    aggs.append(_count_if(F.col("visit_date").isNull(), "_n").alias("visit_date__null"))
    labels.append(("visit_date", "null", "visit_date__null"))
    aggs.append((F.coalesce(F.sum("_n"), _zero()) - F.count(F.lit(1))).alias("all__repeated"))
    labels.append(("*", "repeated", "all__repeated"))
    return _unpivot(copies.agg(*aggs), labels)


def leads_quality_report(leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Odd amounts, case variants of visitor ids and untidy closing reasons in the lead snapshot.

    Unicode normal form is the one check Spark has no built-in for; it runs as a small
    Arrow-batched pandas function over the one text column.
    """
    from pyspark.sql.functions import pandas_udf

    # Defined here so it is shipped by value: workers need no import of this package.
    def is_nfc(values):
        import unicodedata

        return values.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))

    nfc = pandas_udf(is_nfc, BooleanType())
    won = is_won("status_id", won_status)
    leads = leads.select("lead_id", "visitor_id", "amount", "status_id", "closing_reason",
                         nfc(F.col("closing_reason")).alias("_nfc"))
    amount, reason, vid = F.col("amount"), F.col("closing_reason"), F.col("visitor_id")
    checks = [
        ("visitor_id", "not_lower", vid != F.lower(vid)),
        ("amount", "null", amount.isNull()),
        ("amount", "negative", amount < 0),
        ("amount", "nonzero_not_won", amount.isNotNull() & (amount != 0) & ~F.coalesce(won, F.lit(False))),
        ("amount", "won_without_amount", won & (amount.isNull() | (amount == 0))),
        ("closing_reason", "null", reason.isNull()),
        ("closing_reason", "empty", F.length(reason) == 0),
        ("closing_reason", "untrimmed", (F.length(reason) > 0) & reason.rlike(UNTRIMMED)),
        ("closing_reason", "not_nfc", reason.isNotNull() & ~F.col("_nfc")),
    ]
    aggs = [_count_if(cond).alias(f"{c}__{i}") for c, i, cond in checks]
    aggs.append((F.count(F.lit(1)) - F.countDistinct("lead_id")).alias("lead_id__repeated"))
    labels = [(c, i, f"{c}__{i}") for c, i, _ in checks] + [("lead_id", "repeated", "lead_id__repeated")]
    return _unpivot(leads.agg(*aggs), labels)


def _array_median(values: str) -> Column:
    """Median of a sorted array without NULLs: the middle value, or the mean of the two."""
    a, n = F.col(values), F.size(values)
    middle = F.element_at(a, F.floor((n + 1) / 2).cast("int")).cast("double")
    upper = F.element_at(a, F.floor(n / 2 + 1).cast("int")).cast("double")
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, middle).otherwise((middle + upper) / 2)


def spend_anomaly_days(
    feeds: Sequence[DataFrame], factor: float = 2.0, history_days: int = 14, min_history: int = 7
) -> DataFrame:
    """Campaign days whose spend departs from the campaign's recent median, for budget alerts.

    Spend is totalled per UTM and calendar day over all feeds (as in the daily campaign
    table). A day's baseline is the exact median of the UTM's daily spend on the
    ``history_days`` calendar days before it. Only days that have a non-NULL total count,
    and the day itself is excluded. With at least ``min_history`` such days, the day is a
    ``spike`` when its spend exceeds ``factor`` x the baseline, and a ``drop`` when
    ``factor`` x its spend is below the baseline. Only flagged days are returned; ``ratio``
    is spend / baseline (NULL for a zero baseline).

    Each UTM's days form one window partition of one row per day. The trailing frame
    collects at most ``history_days`` values, so no task holds more than a campaign's
    days, however much raw spend a feed sends.
    """
    daily = daily_spend(feeds).where(F.col("daily_spent").isNotNull())
    frame = (
        Window.partitionBy(*UTM)
        .orderBy(F.unix_date("date1"))
        .rangeBetween(-int(history_days), -1)
    )
    with_history = daily.select(
        *UTM,
        F.col("date1").alias("spend_day"),
        F.col("daily_spent").alias("spend"),
        F.array_sort(F.collect_list("daily_spent").over(frame)).alias("_history"),
    )
    spend = F.col("spend").cast("double")
    baseline = F.col("baseline_median")
    direction = (
        F.when(spend > F.lit(float(factor)) * baseline, F.lit("spike"))
        .when(spend * F.lit(float(factor)) < baseline, F.lit("drop"))
    )
    scored = with_history.select(
        *UTM, "spend_day", "spend",
        _array_median("_history").alias("baseline_median"),
        F.size("_history").cast("long").alias("history_days"),
    )
    return (
        scored.where(F.col("history_days") >= int(min_history))
        .withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .withColumn("ratio", F.when(baseline != 0, spend / baseline))
    )
