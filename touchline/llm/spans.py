"""Where patterns match in a text, in code points, with built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of span: its pattern and the test that a match has to pass.

    ``version`` changes whenever pattern or test change, so that stored findings of an
    older version are not taken for this one's.
    """

    kind: str
    pattern: str | Column
    accept: Callable[[Column], Column] = lambda hit: F.lit(True)
    version: int = 1


def find_spans(
    texts: DataFrame, rules: list[Rule], wanted: Column | None = None, first_rank: int = 0
) -> DataFrame:
    """Accepted matches in ``texts(doc_id, text)``, leftmost and non-overlapping per rule.

    ``wanted`` may name the kinds to look for in a row (an array column).  Returns
    ``(doc_id, text_key, rank, start, end, kind, value)``; ``rank`` is the rule's place in
    the list, counted from ``first_rank``, and ``text_key`` tells apart two texts under one
    id.  Rows that repeat id and text give their spans once.

    A match starts after all gaps and matches before it.  That running sum is a window over
    the matches of one text, so its cost grows with their number and no text is shuffled.
    """
    found = []
    for rank, rule in enumerate(rules, first_rank):
        hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        if wanted is not None:
            hits = F.when(F.array_contains(wanted, rule.kind), hits)
        found.append(F.struct(F.lit(rank).alias("rank"), F.lit(rule.pattern).alias("pattern"), hits.alias("hits")))
    columns = [F.col("hits").alias("value"), F.transform("gaps", F.length).alias("gap")]
    hit_rows = (
        texts.select("doc_id", "text", F.explode(F.array(*found)).alias("f"))
        .filter(F.size("f.hits") > 0)
        .select(
            "doc_id", F.xxhash64("text").alias("text_key"), "f.rank", "f.hits",
            F.expr("split(text, f.pattern, -1)").alias("gaps"),
        )
        .select("doc_id", "text_key", "rank", F.posexplode(F.arrays_zip(*columns)).alias("i", "pair"))
        .select("doc_id", "text_key", "rank", "i", "pair.*")
        .filter("value IS NOT NULL")
        .distinct()
    )
    length = F.length("value")
    so_far = Window.partitionBy("doc_id", "text_key", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = hit_rows.withColumn("end", F.sum(F.col("gap") + length).over(so_far)).withColumn(
        "start", F.col("end") - length
    )
    accept, kind = F.lit(False), F.lit(None).cast("string")
    for rank, rule in enumerate(rules, first_rank):
        accept = F.when(F.col("rank") == rank, rule.accept(F.col("value"))).otherwise(accept)
        kind = F.when(F.col("rank") == rank, F.lit(rule.kind)).otherwise(kind)
    return placed.filter(accept).select(
        "doc_id", "text_key", "rank", "start", "end", kind.alias("kind"), "value"
    )


def spans_by_text(spans: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``spans``: its (start, rank, end, kind) in order."""
    one = F.struct("start", "rank", "end", "kind")
    return spans.groupBy(*keys).agg(F.sort_array(F.collect_set(one)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; empty for none."""
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.coalesce(F.array_join(text, ","), F.lit(""))


def count_kind(spans: Column, kind: str) -> Column:
    return F.coalesce(F.size(F.filter(spans, lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
