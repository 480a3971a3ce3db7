"""Reports on what happens to leads: response times, moves between statuses, reasons for
losses, and the conversions that ad platforms learn from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import LOST_STATUS, PAID_MEDIA, WON_STATUS
from touchline.functions import day_of, epoch_micros, is_won
from touchline.operators.cdc import merge_changes, status_stays
from touchline.operators.medians import group_medians
from touchline.operators.sequence import running_max
from touchline.operators.touches import last_touch_per_visitor


def _hours(start: str, end: str) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / 3.6e9


def _tidy(text: str) -> Column:
    """``text`` without outer white space, lower-cased and in Unicode NFC; null if empty.

    Spark has no built-in for the normal form, so apply this to distinct values.
    """

    # Defined here so it is shipped by value: workers need no import of this package.
    def tidy(values):
        from unicodedata import normalize

        return values.map(lambda s: None if s is None else normalize("NFC", s.strip().lower()) or None)

    return F.pandas_udf(tidy, "string")(F.col(text))


def _with_channel(leads: DataFrame, sessions: DataFrame, media: Iterable[str]) -> DataFrame:
    """Add the source and medium of the visitor's last paid click, null if that is later than the lead."""
    touch = last_touch_per_visitor(sessions, media).select("visitor_id", "visit_date", "utm_source", "utm_medium")
    before = F.col("visit_date") <= F.col("created_at")
    return leads.join(touch, "visitor_id", "left").withColumns(
        {c: F.when(before, F.col(c)) for c in ("utm_source", "utm_medium")}
    )


def lead_response_time(
    sessions: DataFrame, leads: DataFrame, changes: DataFrame, media: Iterable[str] = PAID_MEDIA
) -> DataFrame:
    """Hours from a lead's creation to its first status change, per closing reason and per source.

    Every lead counts once in each ``breakdown``.  The mean and median cover the leads that
    have had a status change.
    """
    first = (
        changes.where((F.col("op") == "upsert") & F.col("status_id").isNotNull())
        .groupBy("lead_id").agg(F.min("changed_at").alias("first_change"))
    )
    current = merge_changes(leads, changes).select("lead_id", "visitor_id", "created_at", "closing_reason")
    reasons = current.select("closing_reason").distinct().select("closing_reason", _tidy("closing_reason").alias("reason"))
    timed = (
        _with_channel(current, sessions, media).join(first, "lead_id", "left").join(reasons, "closing_reason", "left")
        .withColumn("hours", _hours("created_at", "first_change"))
    )
    parts = [("closing_reason", "reason"), ("utm_source", "utm_source")]
    both = F.explode(F.array(*[F.struct(F.lit(b).alias("breakdown"), F.col(c).alias("value")) for b, c in parts]))
    rows = timed.select("hours", both.alias("part")).select("part.*", "hours")
    totals = rows.groupBy("breakdown", "value").agg(
        F.count(F.lit(1)).alias("leads"), F.count("hours").alias("answered"), F.avg("hours").alias("mean_hours")
    )
    medians = group_medians(rows, ["breakdown", "value"], "hours", "median_hours").withColumnsRenamed(
        {"breakdown": "b", "value": "v"}
    )
    same = (F.col("breakdown") == F.col("b")) & F.col("value").eqNullSafe(F.col("v"))
    return totals.join(medians, same, "left").drop("b", "v")


def lead_status_transitions(changes: DataFrame) -> DataFrame:
    """How often leads move from one status to another, and how long they stay before that.

    Consecutive changes with the same status are one stay.  A deleted lead has the status null.
    ``share`` is relative to all moves away from ``from_status``.
    """
    in_order = Window.partitionBy("lead_id").orderBy("changed_at", "change_id")
    stays = status_stays(changes).withColumnRenamed("status", "from_status")
    moves = (
        stays.withColumn("to_status", F.lead("from_status").over(in_order))
        .withColumn("moved_at", F.lead("changed_at").over(in_order))
        .where(F.col("moved_at").isNotNull())
        .select("lead_id", "from_status", "to_status", _hours("changed_at", "moved_at").alias("hours"))
    )
    totals = moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("lead_id").alias("leads")
    )
    medians = group_medians(moves, ["from_status", "to_status"], "hours", "median_hours").withColumnsRenamed(
        {"from_status": "f", "to_status": "t"}
    )
    same = F.col("from_status").eqNullSafe(F.col("f")) & F.col("to_status").eqNullSafe(F.col("t"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return totals.withColumn("share", share).join(medians, same).select(
        "from_status", "to_status", "moves", "leads", "share", "median_hours"
    )


def lost_lead_reasons(
    sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA, lost_status: int = LOST_STATUS
) -> DataFrame:
    """Lost leads by channel and closing reason, with each reason's share of the channel's losses."""
    channel = ["utm_source", "utm_medium"]
    lost = _with_channel(leads.where(F.col("status_id") == lost_status), sessions, media)
    as_typed = lost.groupBy(*channel, "closing_reason").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        as_typed.withColumn("closing_reason", _tidy("closing_reason"))
        .groupBy(*channel, "closing_reason").agg(F.sum("n").alias("lost_leads"))
    )
    return counts.withColumn("share", F.col("lost_leads") / F.sum("lost_leads").over(Window.partitionBy(*channel)))


def click_id(page: Column, parameter: str = "yclid") -> Column:
    """The ad click's id in the query part of a page address, as it stands there; null without one."""
    start = f"{parameter}="
    pieces = F.split(F.regexp_extract(page, r"^[^?#]*\?([^#]*)", 1), "&")
    found = F.get(F.filter(pieces, lambda p: p.startswith(start)), F.lit(0))
    return F.nullif(F.substring(found, len(start) + 1, 2**31 - 1), F.lit(""))


def offline_conversions(sessions: DataFrame, leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Won leads with the id of the visitor's latest ad click at or before the lead.

    Of clicks at the same time the smallest id counts.  Leads without such a click are left out.
    """
    won = leads.where(is_won("status_id", won_status) & F.col("created_at").isNotNull())
    clicks = (
        sessions.join(won.select("visitor_id").distinct(), "visitor_id", "left_semi")
        .select("visitor_id", F.col("visit_date").alias("ts"), click_id(F.col("landing_page")).alias("click_id"))
        .where(F.col("click_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("visitor_id", "ts").agg(F.min("click_id").alias("click_id"))
        .select("visitor_id", "ts", F.struct("ts", "click_id").alias("click"))
    )
    sales = won.select("visitor_id", F.col("created_at").alias("ts"), "lead_id", "amount")
    timeline = clicks.unionByName(sales, allowMissingColumns=True).withColumn("day", day_of("ts"))
    # A click comes before a lead of the same time.
    order = [F.col("ts").asc(), F.col("lead_id").asc_nulls_first()]
    return (
        running_max(timeline, "visitor_id", "day", order, "click", "last")
        .where(F.col("lead_id").isNotNull() & F.col("last").isNotNull())
        .select("lead_id", "last.click_id", F.col("ts").alias("converted_at"), "amount")
    )
