"""Exact duplicates by an extendible-hash index over the texts.

A text's 64-bit hash is its key, and a bucket is a range of keys: all keys that share their
first ``depth`` bits.  The directory starts with one bucket; each doubling adds a bit, which
splits the buckets that are still overfull and leaves the others as they are.  Owner tasks
then take whole buckets, chain the texts whose keys collide and compare them byte by byte.
Copies of one text share every bit, so no split can part them: their bucket gets overflow
pages, each for another owner, and the pages' chains are joined at the end by comparing one
text of each.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import SPACES, documents, join_same, one_of_each, stored, with_row_key

# The directory has at most 2**MAX_BITS cells, so it can always be broadcast.
MAX_BITS = 20
# Bytes that an entry needs beside its text.
ENTRY_BYTES = 64


def _cell(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def bucket_directory(loads: DataFrame, bits: int, capacity: int) -> DataFrame:
    """Map every cell (first ``bits`` bits of a key) to its bucket, from ``(cell, load)``.

    A bucket is the shortest prefix whose load fits the capacity, which is where doubling
    stops.  One that is overfull at full depth gets ``pages`` overflow pages.
    """
    prefixes = loads.select(
        "cell", "load", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    sizes = prefixes.groupBy("depth", "prefix").agg(F.sum("load").alias("size"))
    closed = sizes.filter((F.col("size") <= capacity) | (F.col("depth") == bits))
    bucket = F.min(F.struct("depth", "prefix", "size")).alias("bucket")
    return (
        prefixes.join(closed, ["depth", "prefix"])
        .groupBy("cell").agg(bucket)
        .select(
            "cell", "bucket.depth", "bucket.prefix",
            F.greatest(F.lit(1), F.ceil(F.col("bucket.size") / capacity)).alias("pages"),
        )
    )


def _rank(points: str, doc_id: str) -> Column:
    """The smallest of a group stays: long texts come first, then small ids, null last."""
    return F.struct((-F.col(points)).alias("less"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets_per_task: int = 4
) -> DataFrame:
    """Group the documents whose texts are equal once white space is deleted.

    Of a group stays the document with the longest original text, then the smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the one that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space).

    Ids may be of any type that sorts.  A null text counts as empty; all empty texts are one group.  Rows that repeat id and
    text are copies that share their id's fate.  A null id loses every tie.  An empty table
    gives an empty result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(MAX_BITS, ceil(log2(buckets_per_task * parts)) + 4)
    body = F.translate("text", SPACES, "")
    keyed = documents(docs, id_col, text_col).select(
        "doc_id", F.length("text").alias("points"), body.alias("body"), F.xxhash64(body).alias("key")
    )
    loads = stored(
        keyed.groupBy(_cell(F.col("key"), bits).alias("cell"))
        .agg(F.sum(F.octet_length("body").cast("long") + ENTRY_BYTES).alias("load")),
        "loads",
    )
    total = loads.agg(F.sum("load")).first()[0] or 0
    capacity = max(ENTRY_BYTES, total // (buckets_per_task * parts))
    directory = bucket_directory(loads, bits, capacity)

    owned = (
        keyed.withColumn("cell", _cell(F.col("key"), bits))
        .join(F.broadcast(directory), "cell")
        .withColumn("page", F.pmod(F.xxhash64("doc_id", "points"), F.col("pages")))
        .repartition("depth", "prefix", "page")
    )
    chain = Window.partitionBy("depth", "prefix", "page", "key", "body")
    best = F.min(_rank("points", "doc_id")).over(chain)
    index = stored(
        owned.select(
            "doc_id", "key", "page", "pages", "body",
            F.count(F.lit(1)).over(chain).alias("size"), best.alias("best"),
        ).select(
            "doc_id", "key", "page", "size", F.sha2("body", 256).alias("text_sha256"),
            F.col("best.id").alias("head_id"), (-F.col("best.less")).alias("head_points"),
            # One text of each overflow page is enough to join the pages' chains.
            F.when((F.col("pages") > 1) & F.col("doc_id").eqNullSafe(F.col("best.id")), F.col("body"))
            .alias("head_text"),
        ),
        "index",
    )
    same = Window.partitionBy("key", "head_text")
    head = F.min(_rank("head_points", "head_id")).over(same)
    joined = (
        index.filter("head_text IS NOT NULL")
        .select("key", "page", "head_id", "head_points", "head_text", "size").distinct()
        .select("key", "page", "head_id", head["id"].alias("top_id"), F.sum("size").over(same).alias("top_size"))
    )
    keep = F.coalesce("top_id", "head_id")
    return join_same(index, joined, ["key", "page", "head_id"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("top_size", "size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    That holds for repeated rows and null ids too.
    """
    rows = with_row_key(docs, id_col, text_col)
    return one_of_each(rows, exact_duplicates(rows, "_row", text_col)).select(docs.columns)
