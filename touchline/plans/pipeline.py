"""Reports on the sales pipeline: where leads stand, and how long they take to be won or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import LOST_STATUS, WON_STATUS
from touchline.functions import day_of
from touchline.operators.cdc import merge_changes, status_stays, unique_changes
from touchline.operators.touches import first_touch_per_campaign


def sales_pipeline_daily(changes: DataFrame) -> DataFrame:
    """Leads and their amounts per status at the end of every day.

    A lead enters a status on one day and leaves it on another, so only these two days are
    added up; running totals fill the days between.  The rows of the running totals are one
    per day and status, whatever the number of leads.
    """
    last = F.max(F.struct("changed_at", "change_id", "op", "status_id", "amount")).alias("c")
    states = unique_changes(changes).groupBy("lead_id", day_of("changed_at").alias("day")).agg(last)
    until = F.lead("day").over(Window.partitionBy("lead_id").orderBy("day"))
    amount = F.coalesce("c.amount", F.lit(0).cast("long"))
    stays = states.select("day", until.alias("until"), "c.op", "c.status_id", amount.alias("amount")).where("op = 'upsert'")
    enter = F.struct("day", F.lit(1).cast("long").alias("leads"), "amount")
    leave = F.struct(F.col("until").alias("day"), F.lit(-1).cast("long").alias("leads"), (-F.col("amount")).alias("amount"))
    moves = (
        stays.select("status_id", F.explode(F.array(enter, leave)).alias("m")).select("status_id", "m.*")
        .where("day IS NOT NULL").groupBy("status_id", "day").agg(F.sum("leads").alias("leads"), F.sum("amount").alias("amount"))
    )
    last_day = changes.agg(F.max(day_of("changed_at")).alias("last_day"))
    in_order = Window.partitionBy("status_id").orderBy("day")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moves.select(
        "status_id", "day", F.lead("day").over(in_order).alias("next_day"),
        F.sum("leads").over(running).alias("leads"), F.sum("amount").over(running).alias("amount"),
    ).where("leads > 0").join(F.broadcast(last_day), F.lit(True))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("last_day"))
    return totals.select(F.explode(F.sequence("day", until)).alias("day"), "status_id", "leads", "amount")


def lead_closing_survival(
    sessions: DataFrame,
    leads: DataFrame,
    changes: DataFrame,
    won_status: int = WON_STATUS,
    lost_status: int = LOST_STATUS,
) -> DataFrame:
    """The share of leads won or lost within each number of days after the ad visit.

    Open leads count as long as they have been watched, then drop out (the Aalen-Johansen
    estimate for two ways to close).  ``at_risk`` is the number of lead and campaign pairs still
    followed after that many days.  The last steps run over one row per number of days.
    """
    last = status_stays(changes).groupBy("lead_id").agg(F.max(F.struct("changed_at", "change_id", "status")).alias("s"))
    current = merge_changes(leads, changes).select("lead_id", "visitor_id", "created_at").join(last, "lead_id")
    closed = F.coalesce(F.col("s.status").isin(won_status, lost_status), F.lit(False))
    watched = changes.agg(F.max(day_of("changed_at")).alias("last_day"))
    touches = first_touch_per_campaign(sessions).select("visitor_id", "visit_date")
    pairs = current.join(touches, "visitor_id").where("visit_date < created_at").join(F.broadcast(watched), F.lit(True))
    end = F.when(closed, day_of("s.changed_at")).otherwise(F.col("last_day"))
    per_day = pairs.groupBy(F.greatest(F.datediff(end, day_of("visit_date")), F.lit(0)).alias("days")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(closed & (F.col("s.status") == won_status)).alias("won"),
        F.count_if(closed & (F.col("s.status") == lost_status)).alias("lost"),
    )
    to_here = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays_open = 1 - (F.col("won") + F.col("lost")) / F.col("at_risk")
    return (
        per_day.withColumn("at_risk", F.sum("pairs").over(onward)).where("won + lost > 0")
        .withColumn("stays_open", stays_open)
        .withColumn("open_before", F.coalesce(F.product("stays_open").over(before), F.lit(1.0)))
        .select(
            "days", "at_risk", "won", "lost",
            F.sum(F.col("open_before") * F.col("won") / F.col("at_risk")).over(to_here).alias("won_share"),
            F.sum(F.col("open_before") * F.col("lost") / F.col("at_risk")).over(to_here).alias("lost_share"),
            (F.col("open_before") * F.col("stays_open")).alias("open_share"),
        )
    )
