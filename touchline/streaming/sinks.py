"""Tables fed by micro-batches that must survive replays.

Both kinds keep their rows in buckets by the hash of their key, so a batch reads and
rewrites only the buckets that its own keys fall into.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.sinks import publish, read_if_present

# A table keeps the number it was begun with.  Choose it so that one bucket suits one task.
BUCKETS = 16


def _with_bucket(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def _buckets_of(rows: DataFrame, keys: Sequence[str], buckets: int) -> Column:
    """A condition that opens only the buckets holding the keys of ``rows``."""
    found = _with_bucket(rows.select(*keys), keys, buckets).select("_bucket").distinct().collect()
    return F.col("_bucket").isin([r[0] for r in found])


class KeyedTable:
    """A table with one row per key, changed in place by batches.

    A batch's row replaces the stored one of its key, unless that is newer by the columns
    ``newest``.  The buckets a batch touches are first written anew beside the table and then
    take the place of the old ones.  A batch stopped before the first part is done has changed
    nothing; one stopped later is finished when it comes again.
    """

    def __init__(self, location: str, keys: Sequence[str], newest: Sequence[str] = (), buckets: int = BUCKETS):
        self.location = location
        self.keys = list(keys)
        self.newest = list(newest)
        self.buckets = buckets
        self._table, self._arrived, self._staged = (os.path.join(location, n) for n in ("table", "arrived", "staged"))

    def write_batch(self, rows: DataFrame, batch: str, deleted: Column | None = None) -> None:
        """Merge ``rows`` (at most one per key) into the table; where ``deleted``, the key goes.

        A batch that comes again changes nothing.
        """
        spark = rows.sparkSession
        if self.finish_batch(spark, batch):
            return
        flagged = rows.withColumn("_deleted", F.lit(False) if deleted is None else deleted)
        arrived = publish(spark, _with_bucket(flagged, self.keys, self.buckets), self._arrived)
        if arrived.isEmpty():
            return
        both, stored = arrived.withColumn("_new", F.lit(True)), read_if_present(spark, self._table)
        if stored is not None:
            touched = stored.where(_buckets_of(arrived, self.keys, self.buckets))
            both = both.unionByName(touched.withColumn("_new", F.lit(False)))
        # Deleted keys stay as marks, so an older row that comes late can't bring them back.
        payload = [c for c in arrived.columns if c not in (*self.keys, "_bucket")]
        # Ranges of buckets and keys serve both the merge and the write, so rows are shuffled once.
        ranged = both.repartitionByRange("_bucket", *self.keys)
        merged = ranged.groupBy("_bucket", *self.keys).agg(
            F.max_by(F.struct(*payload), F.struct(*self.newest, "_new")).alias("_row")
        ).select("_bucket", *self.keys, "_row.*")
        merged.write.mode("overwrite").partitionBy("_bucket").parquet(self._staged)
        self._mark(spark, "ready", batch)
        self.finish_batch(spark, batch)

    def finish_batch(self, spark: SparkSession, batch: str) -> bool:
        """Put the buckets of ``batch`` in place; False if they were never all written."""
        if self._is_marked(spark, "done", batch):
            return True
        if not self._is_marked(spark, "ready", batch):
            return False
        staged = spark.read.parquet(self._staged)
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("_bucket").parquet(self._table)
        self._mark(spark, "done", batch)
        return True

    def _mark(self, spark: SparkSession, step: str, batch: str) -> None:
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(os.path.join(self.location, step, batch))

    def _is_marked(self, spark: SparkSession, step: str, batch: str) -> bool:
        return read_if_present(spark, os.path.join(self.location, step, batch)) is not None

    def read(self, spark: SparkSession, keys_of: DataFrame | None = None) -> DataFrame:
        """The current row of every key, or of those in the same buckets as ``keys_of``."""
        return self._read(spark, keys_of).where("NOT _deleted").drop("_deleted")

    def _read(self, spark: SparkSession, keys_of: DataFrame | None = None) -> DataFrame:
        stored = read_if_present(spark, self._table)
        if stored is None:
            stored = spark.read.parquet(self._arrived).limit(0)
        elif keys_of is not None:
            stored = stored.where(_buckets_of(keys_of, self.keys, self.buckets))
        return stored.drop("_bucket")

    def newer(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` that the table doesn't have yet, in this or a newer version.

        Keys must not be null.
        """
        if read_if_present(rows.sparkSession, self._table) is None:
            return rows
        version = F.struct(*[F.col(c).alias(c) for c in self.newest])
        known = self._read(rows.sparkSession, rows).select(*self.keys, version.alias("_known"))
        joined = rows.join(known, self.keys, "left")
        return joined.where(F.col("_known").isNull() | (version > F.col("_known"))).select(*rows.columns)


class KeyedLog:
    """All rows that ever arrived, to look up by key."""

    def __init__(self, location: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.location = location
        self.keys = list(keys)
        self.buckets = buckets

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Store ``rows``; the same batch again replaces its rows."""
        spread = _with_bucket(rows, self.keys, self.buckets).hint("rebalance", "_bucket")
        spread.write.mode("overwrite").partitionBy("_bucket").parquet(os.path.join(self.location, f"part={batch}"))

    def read(self, spark: SparkSession, keys_of: DataFrame) -> DataFrame | None:
        """The rows with a key in ``keys_of``; None while nothing is stored."""
        stored = read_if_present(spark, self.location)
        if stored is None:
            return None
        near = stored.where(_buckets_of(keys_of, self.keys, self.buckets)).drop("_bucket", "part")
        return near.join(keys_of.select(*self.keys), self.keys, "left_semi").select(near.columns)


def overwrite(df: DataFrame, location: str) -> None:
    """Replace the table at ``location`` (idempotent under replay)."""
    df.write.mode("overwrite").parquet(location)
