"""Readers for the input tables.

A data directory holds one Parquet dataset per table (``sessions.parquet``,
``leads.parquet``, ...).  Reading with the declared schema keeps Parquet column pruning
and filter pushdown intact: a plan that needs three columns scans three columns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.config import AD_FEEDS
from touchline.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table under a declared schema (never inferred)."""
    return spark.read.format(fmt).schema(schema).load(location)


class Tables:
    """The input tables of one data directory, read lazily under declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, feeds: Sequence[str] = AD_FEEDS):
        self.spark = spark
        self.data_dir = data_dir
        self.feeds = tuple(feeds)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), SCHEMAS[name])

    @property
    def sessions(self) -> DataFrame:
        return self.read("sessions")

    @property
    def leads(self) -> DataFrame:
        return self.read("leads")

    @property
    def lead_changes(self) -> DataFrame:
        return self.read("lead_changes")

    def ads(self) -> list[DataFrame]:
        """One DataFrame per spend feed, all with the same schema."""
        return [self.read(feed) for feed in self.feeds]

    def labelled_ads(self) -> DataFrame:
        """All spend rows of all feeds with a ``feed`` column naming the table read."""
        return union_feeds(self.ads(), self.feeds)


def union_feeds(feeds: Sequence[DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """Concatenate spend feeds, keeping repeats; optionally label each row with its feed."""
    if names is not None:
        feeds = [df.withColumn("feed", F.lit(name)) for df, name in zip(feeds, names)]
    return reduce(lambda a, b: a.unionByName(b), feeds)
