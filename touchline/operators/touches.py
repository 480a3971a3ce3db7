"""Touches: the visits that are candidates for credit.

Grouping keys always include NULL parts as their own groups (Spark's ``groupBy`` treats
NULLs as equal), and repeated visit rows change nothing because only min/max are taken.

Scale notes.  The visit log is the large fact table and one bot visitor can hold a large
share of it.  Every touch is therefore computed with a hash aggregate first: the partial
aggregate runs before the shuffle, so each map task sends at most one row per
(visitor, UTM) however hot the visitor is.  The per-visitor pick then ranks only those
reduced rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, UTM, VISIT_UTM
from touchline.functions import epoch_micros, is_paid


def paid_sessions(sessions: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Visits whose medium is exactly a paid medium; rows unchanged, repeats kept."""
    return sessions.where(is_paid("medium", media))


def _utm_aliases() -> list:
    return [F.col(v).alias(u) for v, u in zip(VISIT_UTM, UTM)]


def last_touch_per_campaign(sessions: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Latest paid visit of each visitor from each UTM.

    One row per (visitor_id, utm_source, utm_medium, utm_campaign); ``visit_date`` is the
    latest non-NULL visit time of the group, NULL when all are NULL.
    """
    return (
        paid_sessions(sessions, media)
        .groupBy("visitor_id", *_utm_aliases())
        .agg(F.max("visit_date").alias("visit_date"))
    )


def first_touch_per_campaign(sessions: DataFrame) -> DataFrame:
    """Earliest visit of each visitor from each UTM, paid or not (NULL if all times are NULL)."""
    return sessions.groupBy("visitor_id", *_utm_aliases()).agg(
        F.min("visit_date").alias("visit_date")
    )


def last_touch_per_visitor(sessions: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """The single latest paid visit of each visitor.

    A NULL ``visit_date`` counts as later than any time.  Equal times go to the smallest
    (source, medium, campaign) in binary order with NULLs last, so the pick is
    deterministic.  Returns visitor_id, visit_date, utm_source, utm_medium, utm_campaign.
    """
    per_campaign = (
        paid_sessions(sessions, media)
        .groupBy("visitor_id", *_utm_aliases())
        .agg(
            F.max("visit_date").alias("visit_date"),
            F.max(F.col("visit_date").isNull()).alias("undated"),
        )
    )
    return pick_latest_per_visitor(per_campaign)


def pick_latest_per_visitor(per_campaign: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """Keep the latest (visitor, UTM) row per visitor from a per-campaign touch table.

    ``per_campaign`` holds visitor_id, the ``keys`` columns (the UTM triple by default),
    ``visit_date`` and a boolean ``undated`` flag (the group had a NULL visit time, which
    ranks first).  Equal times go to the smallest ``keys`` in order, NULLs last.  The rank
    filter becomes a ``WindowGroupLimit`` that also runs before the shuffle.
    """
    # An undated group's time is NULL whatever else it holds, so undated groups tie
    # with each other and fall through to the UTM order.
    effective = per_campaign.select(
        "visitor_id",
        F.when(~F.col("undated"), F.col("visit_date")).alias("visit_date"),
        *keys,
        "undated",
    )
    order = [
        F.col("undated").desc(),
        F.col("visit_date").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in keys],
    ]
    rank = F.row_number().over(Window.partitionBy("visitor_id").orderBy(*order))
    return (
        effective.withColumn("_rank", rank)
        .where(F.col("_rank") == 1)
        .select("visitor_id", "visit_date", *keys)
    )


def latest_touch_key() -> Column:
    """Struct whose minimum over a visitor's paid visits is its last paid click.

    Fields: a NULL visit time first, then later times first, then the smallest
    (source, medium, campaign) with NULL parts last; the visit's values ride along.  Being
    a plain ``min``, it works as a streaming aggregate and merges across batches.
    """
    return F.struct(
        F.col("visit_date").isNotNull().alias("dated"),
        (-epoch_micros("visit_date")).alias("neg_time"),
        *[x for v in VISIT_UTM for x in (F.col(v).isNull().alias(f"{v}_null"), F.col(v).alias(v))],
        F.col("visit_date").alias("visit_date"),
    )


def touch_from_key(key: str = "t") -> list[Column]:
    """Columns visit_date, utm_source, utm_medium, utm_campaign from a :func:`latest_touch_key`."""
    return [F.col(f"{key}.visit_date").alias("visit_date")] + [
        F.col(f"{key}.{v}").alias(u) for v, u in zip(VISIT_UTM, UTM)
    ]
