"""Shards of equal row counts that keep linked documents together.

Documents are linked when their texts are equal.  Balanced label propagation moves them
towards each other: in every round the members of a group that sit outside the shard where
most of their neighbours are move there, as far as that shard's quota has room.  A group is
a hub that its members vote through, so it needs no pairs.  Documents without links fill
whatever the quotas leave, which makes the row counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.ranking import running_sum
from touchline.llm.tables import documents, stored


def _quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def _propagate(linked: DataFrame, quotas: list[int]) -> tuple[DataFrame, int]:
    """One round over ``(row, group, shard)``: the new table and how many rows moved."""
    votes = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("votes"))
    taken = {r["shard"]: r["n"] for r in votes.groupBy("shard").agg(F.sum("votes").alias("n")).collect()}
    room = F.array(*[F.lit(q - taken.get(i, 0)) for i, q in enumerate(quotas)])
    # The best shard that still has room, and how many of the group are there already.
    leader = votes.filter(room[F.col("shard")] > 0).groupBy("group").agg(
        F.max(F.struct("votes", (-F.col("shard")).alias("shard"))).alias("best")
    ).select("group", (-F.col("best.shard")).alias("to"), F.col("best.votes").alias("there"))
    joined = linked.join(leader, "group", "left")
    # Only smaller parts move to a larger one, or both would change places for ever.  Of equal
    # parts one moves to the lower shard, or out of a shard without room, which can't take the other.
    size = votes.select("group", "shard", F.col("votes").alias("here"))
    yields = (F.col("to") < F.col("shard")) | (room[F.col("shard")] <= 0)
    ready = (F.col("there") > F.col("here")) | ((F.col("there") == F.col("here")) & yields)
    asking = stored(
        joined.join(size, ["group", "shard"]).select(
            "row", "group", "shard", F.when(ready, F.col("to")).alias("to")
        ),
        "asking",
    )
    turn = running_sum(asking.filter("to IS NOT NULL"), ["to"], F.lit(1), ["group", "row"], "turn")
    moved = turn.withColumn("fits", F.col("turn") < room[F.col("to")])
    after = stored(
        moved.select("row", "group", F.when(F.col("fits"), F.col("to")).otherwise(F.col("shard")).alias("shard"), "fits")
        .unionByName(asking.filter("to IS NULL").select("row", "group", "shard", F.lit(False).alias("fits"))),
        "labels",
    )
    return after.drop("fits"), after.filter("fits").count()


def balanced_shards(
    docs: DataFrame, shards: int = 8, rounds: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, the row's gapless place in its shard.
    ``rounds`` bounds the propagation; a later round moves what an earlier one had no room
    for.  Moves need room, and documents without links are what leaves it: where nearly all rows
    are linked, groups stay more spread.

    A null text counts as empty, and all empty texts are linked.  An empty table gives an
    empty result.
    """
    text = F.col("text")
    rows = stored(
        documents(docs, id_col, text_col).select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("group"),
        ),
        "rows",
    )
    numbered = stored(running_sum(rows, [], F.lit(1), ["doc_id", "group"], "row"), "numbered")
    shared = numbered.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("group")
    linked = stored(numbered.join(shared, "group").select("row", "group"), "linked")
    quotas = _quotas(rows.count(), shards)

    first = running_sum(linked, [], F.lit(1), ["row"], "place")
    labels = stored(first.select("row", "group", F.pmod("place", F.lit(shards)).cast("int").alias("shard")), "labels")
    for _ in range(rounds):
        labels, moved = _propagate(labels, quotas)
        if not moved:
            break

    used = {r["shard"]: r["count"] for r in labels.groupBy("shard").count().collect()}
    free, edge = F.lit(shards - 1), 0
    edges = []
    for i, quota in enumerate(quotas):
        edge += quota - used.get(i, 0)
        edges.append(edge)
    for i in reversed(range(shards)):
        free = F.when(F.col("place") < edges[i], F.lit(i)).otherwise(free)
    single = stored(numbered.join(labels, "row", "left_anti"), "single")
    filled = running_sum(single, [], F.lit(1), ["row"], "place").select("row", free.alias("shard"))
    placed = stored(
        numbered.join(labels.select("row", "shard").unionByName(filled), "row")
        .select("row", "doc_id", "size", "text_crc32", "shard"),
        "placed",
    )
    return running_sum(placed, ["shard"], F.lit(1), ["row"], "slot").drop("row")


def cut_links(sharded: DataFrame, group: list[str]) -> DataFrame:
    """How many rows of each linked group sit outside the shard that holds most of it."""
    parts = sharded.groupBy(*group, "shard").agg(F.count(F.lit(1)).alias("n"))
    return parts.groupBy(*group).agg(F.sum("n").alias("rows"), (F.sum("n") - F.max("n")).alias("cut"))
