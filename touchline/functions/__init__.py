"""Column expressions built only from ``pyspark.sql.functions`` (JVM side, codegen friendly)."""

from touchline.functions.columns import (
    day_of,
    day_text,
    epoch_micros,
    epoch_seconds,
    hour_start,
    int_div,
    is_paid,
    is_won,
    iso_week_start,
    month_start,
    percent_rounded,
    utm_text,
)

__all__ = [
    "day_of",
    "day_text",
    "epoch_micros",
    "epoch_seconds",
    "hour_start",
    "int_div",
    "is_paid",
    "is_won",
    "iso_week_start",
    "month_start",
    "percent_rounded",
    "utm_text",
]
