"""Scalar column helpers.

All of them return ``Column`` expressions over built-in functions, so they stay inside
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, WON_STATUS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: Column | str = "medium", media: Iterable[str] = PAID_MEDIA) -> Column:
    """True when the medium is exactly one of the paid media; NULL (never true) for NULL."""
    return _col(medium).isin(list(media))


def is_won(status: Column | str = "status_id", won_status: int = WON_STATUS) -> Column:
    """True for a won lead."""
    return _col(status) == F.lit(won_status)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp without time zone (no zone shift)."""
    return _col(ts).cast("date")


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a timestamp without time zone, as one (no zone shift).

    Built from the clock fields: ``date_trunc`` would pass through the session time zone,
    moving times that zone skips or repeats and returning a zoned timestamp.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_text(ts: Column | str) -> Column:
    """Calendar day rendered as 'YYYY-MM-DD'; formats the date, never the timestamp."""
    return day_of(ts).cast("string")


def iso_week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day`` (a date)."""
    d = _col(day)
    # dayofweek: Sunday=1 .. Saturday=7, so Monday maps to 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(day: Column | str) -> Column:
    """First day of the month holding ``day``."""
    return F.trunc(_col(day), "month")


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero (-7 / 2 is -3); NULL for a zero divisor."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def percent_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """100 * numerator / denominator rounded half away from zero, computed exactly.

    Floating or fixed-scale decimal division can land on the wrong side of a .5 boundary
    when the denominator is large, so the quotient is formed in integers:
    ``round(100 a / b, d) = sign * floor((2 * 100 * 10^d * |a| + |b|) / (2 |b|)) / 10^d``.
    ``digits == 0`` returns a bigint, otherwise a double.  NULL when the denominator is 0.
    """
    scale = 10 ** digits
    a = numerator.cast("long")
    b = F.nullif(denominator.cast("long"), F.lit(0))
    sign = F.signum(a) * F.signum(b)
    q = F.call_function(
        "div", F.abs(a) * F.lit(200 * scale) + F.abs(b), F.abs(b) * F.lit(2)
    ) * sign.cast("long")
    if digits == 0:
        return q
    return q.cast("double") / F.lit(float(scale))


def utm_text(*parts: Column | str, sep: str = "/", missing: str = "(none)") -> Column:
    """Join UTM parts with ``sep``, writing a NULL part as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit(missing)) for p in parts])


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds (with fraction) since 1970-01-01 00:00 of a timestamp without time zone.

    Built from the calendar day and the clock fields, so no time-zone rule is applied.
    """
    t = _col(ts)
    return (
        F.unix_date(t.cast("date")).cast("double") * F.lit(86400.0)
        + F.hour(t).cast("double") * F.lit(3600.0)
        + F.minute(t).cast("double") * F.lit(60.0)
        + F.date_part(F.lit("SECOND"), t).cast("double")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Exact microseconds since 1970-01-01 00:00 of a timestamp without time zone (bigint)."""
    t = _col(ts)
    day_micros = F.unix_date(t.cast("date")).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(t) * F.lit(3600) + F.minute(t) * F.lit(60)).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return day_micros + clock + seconds
