"""Shared pieces of the document operators: text constants, input columns, stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.sinks import shared_dir

# The six ASCII white-space characters; everything between them is a word.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` alone, a null text as the empty text."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A location for ``name`` in the cluster's shared folder that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/touchline/llm/{uuid.uuid4().hex}/{name}"


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_row``, which only rows of equal id and text share.

    Keys sort by id, null last.
    """
    text = F.xxhash64(F.col(text_col))
    return docs.withColumn("_row", F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text.alias("text")))


def one_of_each(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` with a key that ``kept(doc_id, kept)`` keeps, each key once, without the keys.

    Only keys are stored, so texts are not written again.
    """
    keys = stored(kept.groupBy(F.col("doc_id").alias("_row")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")), "keys")
    gone, repeated = (stored(keys.filter(c).select("_row"), name) for c, name in (("NOT kept", "gone"), ("kept AND n > 1", "repeated")))
    single = rows.join(gone.unionByName(repeated), "_row", "left_anti")
    again = rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(again).drop("_row")


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` bytes in the jobs of this block.

    Spark's own limit counts rows, and ten thousand long texts fill an executor's memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no earlier step, and the
    planner knows the table's size when it chooses between a broadcast and a shuffle.
    """
    path = scratch_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, null equal to null; they come from ``left`` alone."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    joined = left.join(other, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_right_{k}" for k in keys])
