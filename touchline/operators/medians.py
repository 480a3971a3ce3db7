"""Exact medians of groups of any size.

Spark's ``median`` keeps all values of a group in one task.  Here they are counted in
buckets first; only the values of the bucket that holds the middle are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, out: str, width: float = 1.0) -> DataFrame:
    """``keys`` (null is a key like any other) and ``out``: the median of the non-null values.

    Of an even number of values it is the mean of the middle two.  Groups without values have
    no row.  ``width`` is the size of a bucket.
    """
    counts = (
        rows.where(F.col(value).isNotNull())
        .groupBy(F.struct(*keys).alias("_key"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.floor(F.col("_value") / width))
    )
    up_to = Window.partitionBy("_key").orderBy("_bucket")
    middle = (
        counts.groupBy("_key", "_bucket").agg(F.sum("_n").alias("_size"))
        .withColumn("_end", F.sum("_size").over(up_to))
        .withColumn("_all", F.sum("_size").over(Window.partitionBy("_key")))
        .withColumn("_low", F.floor((F.col("_all") + 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2) + 1)
        .where((F.col("_end") >= F.col("_low")) & (F.col("_end") - F.col("_size") < F.col("_high")))
        .select("_key", "_bucket", (F.col("_end") - F.col("_size")).alias("_before"), "_low", "_high")
    )
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy("_key", "_bucket").orderBy("_value"))
    return (
        counts.join(middle, ["_key", "_bucket"]).withColumn("_rank", rank)
        .where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") - F.col("_n") < F.col("_high")))
        .groupBy("_key").agg(F.avg("_value").alias(out))
        .select("_key.*", out)
    )
