"""Cheap estimates for very large inputs: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, UTM, VISIT_UTM, WON_STATUS
from touchline.functions import day_of, is_paid
from touchline.operators.funnel import conversion_lag
from touchline.operators.touches import first_touch_per_campaign


def approx_distinct_visitors_daily(sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per day and source (HyperLogLog++ sketches).

    Each map task keeps one small sketch per group and the sketches merge after the
    shuffle, so memory does not grow with the number of visitors.
    """
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(day_of("visit_date").alias("visit_day"), "source")
        .agg(F.approx_count_distinct("visitor_id", rsd=relative_error).cast("double").alias("visitors_estimate"))
    )


def approx_lag_quantiles(
    sessions: DataFrame,
    leads: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """Approximate quantiles of days from first UTM visit to won lead (Greenwald-Khanna).

    ``accuracy`` bounds the rank error at 1/accuracy of the pairs.  No pairs give no rows.
    """
    lags = conversion_lag(first_touch_per_campaign(sessions), leads, won_status)
    qs = list(quantiles)
    estimates = lags.agg(F.percentile_approx("datediff", qs, accuracy).alias("v"))
    return estimates.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("d"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.d").cast("int").alias("datediff"))


def approx_top_campaigns(sessions: DataFrame, k: int = 10, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """The ``k`` paid UTMs with the most visits.

    Counts per UTM come from a partial (map-side) aggregate, so each task ships one row
    per UTM it saw; at that cost the counts are exact, which is within any error bound.
    The top-k is a per-partition take merged on one task, not a full sort.
    """
    counts = (
        sessions.where(is_paid("medium", media))
        .groupBy(*[F.col(v).alias(u) for v, u in zip(VISIT_UTM, UTM)])
        .agg(F.count(F.lit(1)).alias("visits_estimate"))
    )
    return counts.orderBy(F.col("visits_estimate").desc(), *[F.col(c).asc_nulls_last() for c in UTM]).limit(k)
