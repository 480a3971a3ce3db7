"""CSV export of report excerpts.

An excerpt is the first ``k`` rows of a report in its order.  ``orderBy(...).limit(k)``
plans as a per-partition top-k merged on one task, so only ``k`` rows per partition ever
move, however large the report.  The file is UTF-8 with a header, NULL as an empty
field, timestamps with millisecond precision, and text exactly as it is: outer spaces stay,
and a quote inside a quoted field is doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSS"
CSV_DATE = "yyyy-MM-dd"


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def write_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` (already small and ordered) as one CSV file in the folder ``location``."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("dateFormat", CSV_DATE)
        .csv(location)
    )


def export_top_rows(df: DataFrame, order: Sequence[Column], k: int, location: str) -> DataFrame:
    """Write the first ``k`` rows of ``df`` in ``order`` to one CSV file and return those rows.

    The ``k`` rows are computed once, so file and result agree even where rows tie at the cut.
    """
    excerpt = df.sparkSession.createDataFrame(top_rows(df, order, k).collect(), df.schema)
    write_csv(excerpt, location)
    return excerpt
