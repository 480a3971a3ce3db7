"""File stream sources under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(location: str) -> str:
    """A glob matching exactly ``location``, so a single file can also be streamed.

    The file stream source needs a directory or a pattern; a pattern whose last character
    is a one-letter class matches the same path and works for both.
    """
    location = location.rstrip("/")
    return f"{location[:-1]}[{location[-1]}]"


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the files at ``location`` (a file, a directory or a pattern) as a stream.

    New files arriving under a directory are picked up by later micro-batches in order
    of modification time; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    has_pattern = any(ch in location for ch in "*?[{")
    return reader.load(location if has_pattern else stream_path(location))
