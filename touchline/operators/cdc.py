"""Applying the CRM change feed.

A change is identified by ``change_id``; redelivered copies are identical rows, so one
copy per id is kept.  For each lead the deciding change is the latest by
(changed_at, change_id): arrival order plays no part, and the choice is a max aggregate
(partial before the shuffle) rather than a sort of each lead's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAD_STATE = ("visitor_id", "created_at", "amount", "closing_reason", "status_id", "learning_format")
LEAD_COLUMNS = ("lead_id", *LEAD_STATE)


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries removed)."""
    return changes.dropDuplicates(["change_id"])


def deciding_changes(changes: DataFrame) -> DataFrame:
    """The latest change of each lead: lead_id, op, changed_at, change_id and the new state."""
    latest = unique_changes(changes).groupBy("lead_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *LEAD_STATE)).alias("c")
    )
    return latest.select("lead_id", *[F.col(f"c.{c}").alias(c) for c in ("changed_at", "change_id", "op", *LEAD_STATE)])


def merge_changes(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """The lead table after applying ``changes``: upserts replace or insert, deletes remove.

    Leads without changes keep their row.  Applying the same changes twice gives the same
    table, since every changed lead takes its state from its deciding change alone.
    """
    decided = deciding_changes(changes)
    untouched = leads.select(*LEAD_COLUMNS).join(decided.select("lead_id"), on="lead_id", how="left_anti")
    upserted = decided.where(F.col("op") == "upsert").select(*LEAD_COLUMNS)
    return untouched.unionByName(upserted)


def last_applied(changes: DataFrame) -> DataFrame:
    """One row: the latest (changed_at, change_id) among ``changes`` and their count."""
    return unique_changes(changes).agg(
        F.max(F.struct("changed_at", "change_id")).alias("last"),
        F.count(F.lit(1)).alias("changes"),
    ).select(
        F.col("last.changed_at").alias("last_changed_at"), F.col("last.change_id").alias("last_change_id"), "changes"
    )


def status_history(changes: DataFrame) -> DataFrame:
    """Versioned history: one row per change with its validity interval.

    valid_to is the next change's time (NULL for the last); is_current marks the last
    change of a lead when it is an upsert.  The window holds one lead's changes.
    """
    per_lead = Window.partitionBy("lead_id").orderBy(F.col("changed_at").asc(), F.col("change_id").asc())
    nxt = F.lead("changed_at").over(per_lead)
    is_last = F.lead("change_id").over(per_lead).isNull()
    return unique_changes(changes).select(
        "lead_id",
        "change_id",
        "op",
        "status_id",
        "amount",
        F.col("changed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        (is_last & (F.col("op") == "upsert")).alias("is_current"),
    )


def status_stays(changes: DataFrame) -> DataFrame:
    """The stays of every lead in a status: lead_id, status, and the change that began the stay.

    Consecutive changes with the same status are one stay.  A deleted lead has the status NULL.
    """
    in_order = Window.partitionBy("lead_id").orderBy("changed_at", "change_id")
    status = F.when(F.col("op") != "delete", F.col("status_id"))
    return (
        unique_changes(changes).select("lead_id", "change_id", "changed_at", status.alias("status"))
        .withColumn("same", F.col("status").eqNullSafe(F.lag("status").over(in_order)))
        .withColumn("first", F.row_number().over(in_order) == 1)
        .where(F.col("first") | ~F.col("same"))
        .select("lead_id", "status", "changed_at", "change_id")
    )
