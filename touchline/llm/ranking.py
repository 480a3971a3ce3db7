"""Row numbers and running sums over groups of any size.

A window over a whole group is one task.  Here each group is cut into cells by a hash of the
row: the cells' totals are added up in a small table, and only the rest is a window over the
rows of a single cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096


def running_sum(
    df: DataFrame, groups: list[str], value: Column, order: list[str], name: str, seed: int = 0, cells: int = CELLS
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group before this one.

    The order is a seeded shuffle: by a hash of the ``order`` columns, then by these.
    ``df`` is read twice, so it should be a stored table.
    """
    mixed = df.withColumn("_mix", F.xxhash64(F.lit(seed), *order)).withColumn("_value", value.cast("long"))
    mixed = mixed.withColumn("_cell", F.pmod("_mix", F.lit(cells)))
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = mixed.groupBy(*groups, "_cell").agg(F.sum("_value").alias("_total")).withColumn(
        "_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))
    )
    right = totals.select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_cell").alias("_c"), "_offset")
    same = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups] + [F.col("_cell") == F.col("_c")]
    within = (
        Window.partitionBy(*groups, "_cell").orderBy("_mix", *order).rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = F.coalesce(F.sum("_value").over(within), F.lit(0))
    return mixed.join(right, same).withColumn(name, F.col("_offset") + inner).select(*df.columns, name)
