"""Quality rules whose cutoffs follow the corpus.

Fixed limits that suit one language or site misjudge another.  Here each (language, source)
has quantile sketches of its documents' measures, and a document fails when a measure lies
far from what is usual around it.  Sketches merge, so a small group borrows the cutoffs of
its language, and a small language those of the corpus.

A sketch counts values in buckets that each reach 2 % further than the one before.  Counts add
up to the same whatever the order of the rows, so equal tables have equal cutoffs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import SPACES, join_same, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Per measure: how far under the lower and over the upper quartile a value may lie at least.
SLACK = {
    "symbol_rate": (None, 0.02), "repeat_rate": (None, 0.3), "dup_line_rate": (None, 0.1), "word_length": (1.0, 1.0)
}
# Each bucket of a sketch reaches this much further than the one before; zero has its own.
STEP, ZERO = 1.02, -1_000_000


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The numbers named in ``COUNTS``.

    ``n_repeat_words`` counts the words inside any three-word window that the text has twice
    or more; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, counted = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, counted)
                counted = i + 3
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "dup_line_rate": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }


def _bucket(value: Column) -> Column:
    return F.when(value > 0, F.floor(F.log(value) / log(STEP)).cast("int")).otherwise(F.lit(ZERO))


def _middle(bucket: Column) -> Column:
    return F.when(bucket == ZERO, F.lit(0.0)).otherwise(F.pow(F.lit(STEP), bucket + 0.5))


def quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, measure, usual)`` from ``(lang, source, measure, bucket, n)``.

    ``usual`` has the number of documents and both quartiles of the merged sketches.
    """
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    own = Window.partitionBy(*keys, "measure")
    counted = merged.select(
        *keys, "measure", "bucket", F.sum("n").over(own).alias("all"),
        F.sum("n").over(own.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
    )
    low, high = (_middle(F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("bucket")))) for q in (0.25, 0.75))
    usual = F.struct(F.max("all").alias("n"), low.alias("low"), high.alias("high"))
    return counted.groupBy(*keys, "measure").agg(usual.alias("usual"))


def adaptive_cutoffs(counted: DataFrame, min_group: int = 100, fence: float = 3.0) -> DataFrame:
    """One row per (lang, source) with the lowest and highest usual value of each measure.

    These lie ``fence`` times the distance between the quartiles outside them, or the
    measure's slack where the group hardly varies.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), _bucket(F.col(m)).alias("bucket")) for m in SLACK])
    sketches = stored(
        counted.select("lang", "source", F.inline(values))
        .groupBy("lang", "source", "measure", "bucket").agg(F.count(F.lit(1)).alias("n")),
        "sketches",
    )
    wide = quartiles(sketches, ["lang", "source"])
    for name, keys in (("of_lang", ["lang"]), ("of_corpus", [])):
        wide = join_same(wide, quartiles(sketches, keys).withColumnRenamed("usual", name), [*keys, "measure"])
    usual = (
        F.when(F.col("usual.n") >= min_group, F.col("usual"))
        .when(F.col("of_lang.n") >= min_group, F.col("of_lang")).otherwise(F.col("of_corpus"))
    )
    spread, limits = F.col("u.high") - F.col("u.low"), []
    for measure, (under, over) in SLACK.items():
        mine = F.col("measure") == measure
        if under is not None:
            lowest = F.col("u.low") - F.greatest(fence * spread, F.lit(under))
            limits.append(F.max(F.when(mine, lowest)).alias(f"min_{measure}"))
        limits.append(F.max(F.when(mine, F.col("u.high") + F.greatest(fence * spread, F.lit(over)))).alias(f"max_{measure}"))
    return wide.select("lang", "source", "measure", usual.alias("u")).groupBy("lang", "source").agg(*limits)


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Counts and verdict for every document.

    Returns one row per input row: ``doc_id``, the counts, ``base_failed`` (too short, or
    mostly repeated passages) and ``kept``: passed that and lies within all cutoffs of its
    language and source.  ``options`` are those of ``adaptive_cutoffs``.

    A null text has no words and fails.  Null languages and sources are groups of their own.
    An empty table gives an empty result.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
        count(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("c"),
    )
    counted = stored(rows.select("doc_id", "lang", "source", "c.*").withColumns(_measures()), "counts")
    cutoffs = adaptive_cutoffs(counted, **options)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    usual = F.lit(True)
    for measure, (under, _) in SLACK.items():
        usual = usual & (F.col(measure) <= F.col(f"max_{measure}"))
        if under is not None:
            usual = usual & (F.col(measure) >= F.col(f"min_{measure}"))
    return join_same(counted, cutoffs, ["lang", "source"]).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & usual).alias("kept")
    )
