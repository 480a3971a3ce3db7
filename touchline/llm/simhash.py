"""Near-duplicates by SimHash fingerprints and ball hashing.

Two fingerprints at most ``2 r`` bits apart meet in the middle: some value lies within ``r``
bits of both.  So every distinct fingerprint emits all values of its ball of radius ``r``,
and the fingerprints that emit the same value are near each other.  Linking each to the next
in such a bucket is enough to connect all of it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.tables import documents, one_of_each, stored, with_row_key

BITS = 64
SEED = 42
# Hashes that are unpacked to bits at a time.
BLOCK = 1 << 15


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit number.

    Only A-Z are lower-cased and only ASCII white space parts words.  A shorter text is one
    shingle; one without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return documents(docs, id_col, text_col).select("doc_id", of("text").alias("fingerprint"))


def near_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all ``prints(fingerprint)`` within ``max_distance`` bits.

    ``max_distance`` is even: then all values that share a variant are near each other.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = [sum(1 << i for i in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(BITS), k)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    emitted = prints.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask"))
    variants = emitted.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    pairs = variants.select(F.col("fingerprint").alias("a"), before.alias("b")).filter("b IS NOT NULL").distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id that can be reached over such links.  Texts without words have the
    fingerprint 0 and link like any other.  A row with a null id takes its group's smallest
    id.  An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    parts = connected_components(near_fingerprints(first.select("fingerprint"), max_distance))
    member = first.join(parts, first["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id; repeated rows count as copies."""
    rows = with_row_key(docs, id_col, text_col)
    found = near_duplicates(rows, id_col="_row", text_col=text_col, **options)
    return one_of_each(rows, found.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))).select(docs.columns)
