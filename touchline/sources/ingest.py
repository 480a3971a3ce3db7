"""Loading raw exports into managed tables under declared schemas.

Rows that break the schema or a table's rules are never dropped silently: they are
written to a quarantine table beside the target with a ``reason`` column.  Every write
replaces its target, so a rerun never appends twice.  Rows are brought together by day
before day-partitioned tables are written; Spark splits a busy day over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from touchline.functions import day_of
from touchline.sources.schemas import AD_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from touchline.sources.sinks import write_table

CORRUPT = "_corrupt_record"


def read_raw(spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read raw files under ``schema``; text formats keep malformed lines in ``_corrupt_record``.

    Parquet files carry their own types.  A file whose column types contradict the schema is
    left out and gives one row, with its path in ``_corrupt_record``.
    """
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        with_corrupt = StructType(list(schema.fields)).add(CORRUPT, "string")
        reader = reader.schema(with_corrupt).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.load(location)
    else:
        df = reader.schema(schema).load(location)
        files = df.inputFiles() if fmt == "parquet" else []
        bad = mismatching_files(spark, files, schema)
        if bad:
            good = [f for f in files if f not in set(bad)]
            df = reader.load(good) if good else spark.createDataFrame([], schema)
        df = df.withColumn(CORRUPT, F.lit(None).cast("string"))
        if bad:
            listed = spark.createDataFrame([(f,) for f in bad], f"{CORRUPT} string")
            df = df.unionByName(listed, allowMissingColumns=True)
    return df


def _fits(found: StructType, schema: StructType) -> bool:
    """Whether every declared column that is there has its type, or a narrower whole number."""
    types = {f.name: f.dataType for f in found.fields}
    whole = (ByteType, ShortType, IntegerType, LongType)
    return all(
        types[f.name] == f.dataType or (isinstance(f.dataType, LongType) and isinstance(types[f.name], whole))
        for f in schema.fields if f.name in types
    )


def mismatching_files(spark: SparkSession, files: Sequence[str], schema: StructType) -> list[str]:
    """The Parquet ``files`` whose column types contradict ``schema``.

    Spark merges the files' own schemas in one distributed job.  Only where the result does
    not fit are the halves looked at, so a few odd files among many are found in few jobs.
    """
    if not files:
        return []
    try:
        if _fits(spark.read.option("mergeSchema", "true").parquet(*files).schema, schema):
            return []
    except Py4JJavaError as error:
        # Any other error, such as a storage failure, says nothing about the types.
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    if len(files) == 1:
        return list(files)
    half = len(files) // 2
    return mismatching_files(spark, files[:half], schema) + mismatching_files(spark, files[half:], schema)


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); ``reason`` is NULL for a valid row."""
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason", CORRUPT), tagged.where(F.col("reason").isNotNull())


def write_by_day(df: DataFrame, location: str, day: str) -> None:
    """Write ``df`` partitioned by ``day``, a busy day by as many tasks as its size needs."""
    write_table(df.hint("rebalance", F.col(day)), location, partition_by=[day])


def read_back(spark: SparkSession, location: str, *columns: StructType | str) -> DataFrame:
    """The stored table with the declared columns, also if it has no rows; a name is a day column."""
    schema = StructType()
    for c in columns:
        schema = schema.add(c, "date") if isinstance(c, str) else StructType(schema.fields + c.fields)
    return spark.read.schema(schema).parquet(location)


def ingest_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Load visit files into the visits table partitioned by ``visit_day``.

    Every valid row is kept unchanged, repeats included; text is not trimmed, folded or
    normalised.  Malformed records and rows without a visitor are set aside.
    """
    raw = read_raw(spark, source, SESSIONS_SCHEMA, fmt)
    reason = (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed"))
        .when(F.col("visitor_id").isNull(), F.lit("missing visitor_id"))
    )
    valid, rejected = split_valid(raw, reason)
    write_table(rejected, quarantine)
    write_by_day(valid.withColumn("visit_day", day_of("visit_date")), target, "visit_day")
    return read_back(spark, target, SESSIONS_SCHEMA, "visit_day")


def ingest_leads(spark: SparkSession, source: str, target: str, quarantine: str, fmt: str = "parquet") -> DataFrame:
    """Load the CRM snapshot into the leads table; lead_id must be present and unique.

    Every copy of a repeated lead_id is set aside, as there is no rule to pick one.  The
    per-id count is a window over lead_id, whose groups are one row for valid data.
    """
    raw = read_raw(spark, source, LEADS_SCHEMA, fmt)
    copies = F.count(F.lit(1)).over(Window.partitionBy("lead_id"))
    reason = (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed"))
        .when(F.col("lead_id").isNull(), F.lit("missing lead_id"))
        .when(copies > 1, F.lit("repeated lead_id"))
    )
    valid, rejected = split_valid(raw, reason)
    write_table(rejected, quarantine)
    write_table(valid.withColumn("created_day", day_of("created_at")), target)
    return read_back(spark, target, LEADS_SCHEMA, "created_day")


def ingest_ad_feeds(
    spark: SparkSession,
    sources: Sequence[tuple[str, str]],
    target: str,
    quarantine: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Merge the ad platforms' exports into one spend table partitioned by ``spend_day``.

    ``sources`` pairs each feed name with its location; every row keeps its feed name.
    """
    frames = []
    for name, location in sources:
        frames.append(read_raw(spark, location, AD_SCHEMA, fmt).withColumn("feed", F.lit(name)))
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed"))
    valid, rejected = split_valid(raw, reason)
    write_table(rejected, quarantine)
    columns = ["feed", *AD_SCHEMA.fieldNames()]
    write_by_day(valid.select(*columns).withColumn("spend_day", day_of("campaign_date")), target, "spend_day")
    return read_back(spark, target, StructType().add("feed", "string"), AD_SCHEMA, "spend_day")
