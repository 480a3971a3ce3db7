"""Where jobs write, and how.

Managed tables and progress files live under a shared folder the cluster names in
``spark.checkpoint.dir`` (every executor and the driver can reach it), unless the caller
passes an explicit location.  A session without that setting falls back to its SQL
warehouse folder (``spark.sql.warehouse.dir``), where managed tables live anyway.  Writes replace the target through Spark's commit protocol,
so a rerun never appends twice and a failed task leaves no partial files behind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(spark: SparkSession, location: str) -> DataFrame | None:
    """The Parquet table at ``location``, or None while nothing was written there.

    Only a missing or still empty folder counts as that.  Any other error is raised, since
    taking an unreadable state for an empty one would change results.
    """
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output, from the session configuration.

    ``spark.checkpoint.dir`` when set, else the session's checkpoint directory, else the
    SQL warehouse folder.  On a cluster a warehouse on the machine's own disk is refused:
    other machines would not see what is written there.
    """
    location = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    local_only = re.match(r"(file:|/|[^:/]+(/|$))", location or "") and not (
        spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    )
    if not location or (local_only and not spark.sparkContext.master.startswith("local")):
        raise RuntimeError(
            "neither spark.checkpoint.dir nor spark.sql.warehouse.dir names a shared folder; set one to a "
            "folder shared by all executors or pass an explicit output location"
        )
    return location


def table_location(spark: SparkSession, name: str, root: str | None = None, scope: str | None = None) -> str:
    """Location of managed table ``name`` under ``root`` or the shared folder.

    Without ``root``, tables built from different inputs are kept apart by ``scope`` (the
    input location), so two runs over different data never overwrite each other.
    """
    if root is not None:
        return os.path.join(root, name)
    base = os.path.join(shared_dir(spark), "touchline", "tables")
    if scope is not None:
        import hashlib

        base = os.path.join(base, hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12])
    return os.path.join(base, name)


def write_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Replace the table at ``location`` with ``df`` (optionally partitioned)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def publish(
    spark: SparkSession,
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as the table at ``location`` and return the stored table.

    Reading the stored table back also cuts the lineage: later steps start from files.
    """
    write_table(df, location, partition_by)
    return spark.read.schema(df.schema).parquet(location) if not partition_by else spark.read.parquet(location)
