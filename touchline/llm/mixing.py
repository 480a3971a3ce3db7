"""A mix of sources by weight, in equal blocks of words.

Every source has a target: its weight's share of all words, at most three times what it
holds, with the excess shared again among the others.  Sainte-Laguë apportionment turns the
targets into whole blocks: each next block goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``.  Blocks go to the shards in this order, so each shard
has integer quotas close to the targets.  Sources too small for such blocks divide theirs in a
further round with smaller ones, so they have their share beside any large one.

Every shard then takes its quota from its own section of the source's documents, which are in
a seeded order, in a run of blocks from a seeded start; the run may go round more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.ranking import running_sum
from touchline.llm.tables import join_same, stored, word_count

MAX_REPEATS = 3
# Words that a shard's section of a source has at least, on average.
SECTION = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``.

    Sources take the weights in turn, by code point and null last.  Those that reach
    ``MAX_REPEATS`` times their size are the ones with the least room for their weight, so
    one pass in that order finds where the rest can share by weight alone.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before, every = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    cap = F.col("source_size") * MAX_REPEATS
    rated = (
        sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("room", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("rate", F.col("left") / F.col("open"))
    )
    # The first source with room for its share sets the rate for all from there on.
    rate = F.min(F.when(F.col("rate") <= F.col("room"), F.struct("room", "source", "rate"))).over(every)["rate"]
    return rated.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("weight") * rate)
    ).select("source", "source_size", "target")


def block_quotas(targets: DataFrame, blocks: int, block_words: int, shards: int) -> DataFrame:
    """``(source, shard, blocks)``: who gets how many of each shard's blocks.

    At most twice as many quotients as blocks are ranked, however large the corpus is.
    """
    seats = F.sequence(F.lit(0), (F.ceil(F.col("target") / block_words) + 1).cast("int"))
    quotients = targets.filter("target > 0").select("source", "target", F.explode(seats).alias("seat"))
    rank = F.row_number().over(
        Window.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last())
    )
    return (
        quotients.withColumn("rank", rank).filter(F.col("rank") <= blocks)
        .withColumn("shard", F.pmod(F.col("rank") - 1, F.lit(shards)).cast("int"))
        .groupBy("source", "shard").agg(F.count(F.lit(1)).alias("blocks"))
    )


def shard_words(targets: DataFrame, blocks: int, shards: int, settled: int = 512) -> DataFrame:
    """``(source, shard, words)``: every shard's quota of each source, in words.

    A source with at least ``settled`` blocks is off its target by a thousandth at most.  The
    others divide their share again in blocks of a 256th of the size, down to single words.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0
    block_words, left, done = max(1, round(total / blocks)), targets, []
    while total > 0:
        quotas = stored(block_quotas(left, max(1, round(total / block_words)), block_words, shards), "quotas")
        enough = quotas.groupBy("source").agg(F.sum("blocks").alias("all")).filter((F.col("all") >= settled) | F.lit(block_words == 1))
        words = (F.col("blocks") * block_words).alias("words")
        done.append(join_same(quotas, enough, ["source"], "left_semi").select("source", "shard", words))
        if block_words == 1:
            break
        left = stored(join_same(left, enough, ["source"], "left_anti"), "small_sources")
        total = left.agg(F.sum("target")).first()[0] or 0
        block_words = max(1, block_words // 256)
    if not done:
        return targets.select("source", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("words")).limit(0)
    return reduce(DataFrame.unionByName, done)


def shard_runs(sizes: DataFrame, quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(source, runs)``: the stretches of a source's words that are taken, and how often.

    A shard's section of the source is as long as its quota demands, so all sections are taken
    about equally often, ``MAX_REPEATS`` times at most.  A small source is one section.
    """
    small = F.col("source_size") < shards * SECTION
    shared = join_same(quotas, sizes, ["source"]).groupBy(
        "source", "source_size", F.when(small, F.lit(0)).otherwise(F.col("shard")).alias("shard")
    ).agg(F.sum("words").alias("words"))
    own = Window.partitionBy("source")
    until = F.sum("words").over(own.orderBy("shard")).cast("double")
    at = shared.select("*", until.alias("until"), F.sum("words").over(own).alias("all"))
    cut = at.select(
        "source", "shard", "words", F.floor(F.col("source_size") * (F.col("until") - F.col("words")) / F.col("all")).alias("low"),
        F.floor(F.col("source_size") * F.col("until") / F.col("all")).alias("high"),
    )
    length = F.col("high") - F.col("low")
    cut = cut.filter(length > 0).withColumns({
        "times": F.floor(F.least("words", length * MAX_REPEATS) / length),
        "rest": F.least("words", length * MAX_REPEATS) % length,
        "start": F.col("low") + F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), length),
    })
    end = F.col("start") + F.col("rest")
    runs = F.array(
        F.struct("low", "high", "times"),
        F.struct(F.col("start").alias("low"), F.least(end, "high").alias("high"), F.lit(1).cast("long").alias("times")),
        # A run that passes the section's end goes on at its start.
        F.struct("low", (F.col("low") + F.greatest(end - F.col("high"), F.lit(0))).alias("high"), F.lit(1).cast("long").alias("times")),
    )
    used = F.filter(F.flatten(F.collect_list(runs)), lambda r: (r["high"] > r["low"]) & (r["times"] > 0))
    return cut.groupBy("source").agg(used.alias("runs"))


def _overlap(low: Column, high: Column, start: Column, end: Column) -> Column:
    return F.greatest(F.lit(0), F.least(high, end) - F.greatest(low, start))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    shards: int = 8,
    blocks: int = 131_072,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``.  ``blocks`` is how finely the mix is divided.  Equal seeds give equal mixes.

    A null source is a source.  A null or empty text has no words, and none are taken.  An
    empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
            F.coalesce(word_count(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("size"),
        ),
        "rows",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights), "targets")
    runs = shard_runs(targets.select("source", "source_size"), shard_words(targets, blocks, shards), shards, seed)
    plan = join_same(targets, stored(runs, "runs"), ["source"], "left")
    placed = running_sum(rows, ["source"], F.col("size"), ["doc_id", "size"], "start", seed=seed)
    start, end = F.col("start"), F.col("start") + F.col("size")
    taken = F.aggregate(
        F.coalesce("runs", F.array()), F.lit(0).cast("long"),
        lambda sum_, run: sum_ + _overlap(start, end, run["low"], run["high"]) * run["times"],
    )
    return join_same(placed, plan, ["source"]).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns as they were.

    The few documents that the run takes in part come whole if at least half of them is
    taken.  Where that would leave nothing of a source, the one taken most comes once.
    Documents without words add none and come once.
    """
    mix = stored(mix_sources(docs, id_col=id_col, text_col=text_col, **options), "mix")
    share = F.try_divide("taken", "size")
    times = F.when(F.col("size") > 0, F.round(share).cast("int")).otherwise(F.lit(1))
    counted = mix.select(F.col("doc_id").alias(id_col), "source", "size", share.alias("share"), times.alias("_times"))
    lost = (
        counted.filter("size > 0").groupBy("source").agg(F.max(F.struct("share", id_col)).alias("top"))
        .filter("top.share > 0 AND round(top.share) = 0").select(f"top.{id_col}", F.lit(1).alias("_times"))
    )
    often = (
        counted.select(id_col, "_times").unionByName(lost)
        .groupBy(id_col).agg(F.max("_times").alias("_times")).filter("_times > 0")
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")
    return join_same(docs, often, [id_col]).select("*", copies).select(docs.columns)
