"""The daily campaign table kept current batch by batch, with restartable progress.

Each arriving batch holds new rows of the visit log, the lead snapshot and both spend
feeds.  Instead of recomputing the table from the whole history, the job keeps compact
state under ``root``:

* ``touches``: each visitor's last paid click as a :func:`latest_touch_key` (a plain
  minimum, so merging a batch changes only the visitors it brings);
* ``leads``: every lead received, one folder per batch;
* ``spend``: per-batch spend totals per UTM and day (sums of sums, so repeats count).

A batch changes only some (click day, UTM) groups: the old and new groups of visitors
whose last paid click moved, the groups of visitors who got a lead, and the groups whose
spend grew.  Those groups are recomputed from the state and upserted into the stored
table (groups left empty are deleted); every other row stays as it is.

What a batch changes is written down before the state is touched.  A run that stops in the
middle of a batch therefore goes on with the same changes on restart and ends with the same
table; a progress marker, written last, tells which batches are done.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import PAID_MEDIA, UTM, WON_STATUS
from touchline.functions import day_of, is_paid
from touchline.operators.attribution import attribute_leads
from touchline.operators.funnel import funnel_rollup
from touchline.operators.spend import daily_spend
from touchline.operators.touches import latest_touch_key, touch_from_key
from touchline.plans.reports import CAMPAIGN_DAILY_COLUMNS, join_daily_spend
from touchline.sources.sinks import read_if_present
from touchline.streaming.sinks import KeyedTable

GROUP = ("visit_date", *UTM)
LEAD_COLUMNS = ("lead_id", "visitor_id", "created_at", "amount", "status_id")


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    # NULL parts are groups of their own, so group keys match null-safely.
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in GROUP])


class CampaignDailyIncremental:
    """Maintains the daily campaign table under ``root`` from arriving batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        media: Iterable[str] = PAID_MEDIA,
        won_status: int = WON_STATUS,
    ):
        self.spark = spark
        self.root = root
        self.media = tuple(media)
        self.won_status = won_status
        self.touches = KeyedTable(os.path.join(root, "touches"), ["visitor_id"])
        self.result = KeyedTable(os.path.join(root, "table"), list(GROUP))
        self.leads_dir = os.path.join(root, "leads")
        self.spend_dir = os.path.join(root, "spend")
        self.progress_dir = os.path.join(root, "progress")

    # --- progress ---------------------------------------------------------------------

    def last_committed(self) -> int:
        """Number of the last finished batch, -1 before the first."""
        progress = read_if_present(self.spark, self.progress_dir)
        done = None if progress is None else progress.agg(F.max("batch")).first()[0]
        return -1 if done is None else int(done)

    def _commit(self, batch: int) -> None:
        self.spark.createDataFrame([(batch,)], "batch long").write.mode("overwrite").parquet(
            os.path.join(self.progress_dir, f"part={batch:012d}")
        )

    # --- state reads ------------------------------------------------------------------

    def _parts(self, location: str, upto: int) -> DataFrame:
        return self.spark.read.parquet(location).where(F.col("part") <= upto).drop("part")

    def _step(self, name: str, part: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored result of one step of a batch, built unless an earlier run has finished it."""
        location, done = os.path.join(self.root, name, part), os.path.join(self.root, "steps", name, part)
        if read_if_present(self.spark, done) is None:
            build().write.mode("overwrite").parquet(location)
            self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(done)
        return self.spark.read.parquet(location)

    def _moved_touches(self, batch: int, sessions: DataFrame) -> DataFrame:
        """Visitors whose last paid click a batch changes, with the old one and the new one."""
        arrived = (
            sessions.where(is_paid("medium", self.media))
            .groupBy("visitor_id")
            .agg(F.min(latest_touch_key()).alias("new_batch"))
        )
        if batch == 0:
            key_type = arrived.schema["new_batch"].dataType
            return arrived.select("visitor_id", F.lit(None).cast(key_type).alias("old"), F.col("new_batch").alias("t"))
        before = self.touches.read(self.spark, arrived).select("visitor_id", F.col("t").alias("old"))
        merged = arrived.join(before, on="visitor_id", how="left").select(
            "visitor_id", "old", F.least("new_batch", "old").alias("t")
        )
        return merged.where(F.col("old").isNull() | (F.col("t") != F.col("old")))

    def _spend(self, upto: int) -> DataFrame:
        return self._parts(self.spend_dir, upto).groupBy(*UTM, "date1").agg(F.sum("daily_spent").alias("daily_spent"))

    def _new_spend(self, batch: int, totals: DataFrame) -> DataFrame:
        """By how much ``totals`` differ from the spend stored before ``batch``."""
        if batch == 0:
            return totals
        known = self._spend(batch - 1).withColumnsRenamed({c: f"_{c}" for c in (*UTM, "date1", "daily_spent")})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*UTM, "date1")]
        joined = totals.join(known.withColumn("_known", F.lit(True)), same, "left")
        growth = F.col("daily_spent") - F.coalesce("_daily_spent", F.lit(0))
        changed = F.col("_known").isNull() | ~F.col("daily_spent").eqNullSafe(F.col("_daily_spent"))
        return joined.where(changed).select(*UTM, "date1", growth.alias("daily_spent"))

    # --- one batch --------------------------------------------------------------------

    def apply(
        self, batch: int, sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame], whole_feeds: bool = False
    ) -> bool:
        """Fold batch number ``batch`` into the table; False if it was already done.

        Batches must come in order 0, 1, 2, ...; a batch that was started but not
        committed must come again with the same rows.  ``feeds`` hold the spend rows of the
        batch or, with ``whole_feeds``, all spend rows there are.
        """
        done = self.last_committed()
        if batch <= done:
            return False
        if batch != done + 1:
            raise ValueError(f"batch {batch} arrived before batch {done + 1}")
        part = f"part={batch:012d}"

        # 1. Merge the batch's last paid clicks into the per-visitor state.
        moved = self._step("moved", part, lambda: self._moved_touches(batch, sessions))
        self.touches.write_batch(moved.select("visitor_id", "t"), f"{batch:012d}")

        # 2. Store the batch's leads and spend totals.
        batch_leads = leads.select(*LEAD_COLUMNS)
        batch_leads.write.mode("overwrite").parquet(os.path.join(self.leads_dir, part))
        batch_spend = daily_spend(feeds)
        if whole_feeds:
            batch_spend = self._new_spend(batch, batch_spend)
        batch_spend.write.mode("overwrite").parquet(os.path.join(self.spend_dir, part))

        # 3. Groups the batch can change.
        after = self.touches.read(self.spark)
        touch_rows = after.select("visitor_id", *touch_from_key("t")).withColumn("click_day", day_of("visit_date"))
        lead_visitors = self.spark.read.parquet(os.path.join(self.leads_dir, part)).select("visitor_id").distinct()
        old_key = moved.where(F.col("old").isNotNull()).select(*touch_from_key("old"))
        new_key = moved.select(*touch_from_key("t"))
        affected = (
            old_key.unionByName(new_key)
            .withColumn("visit_date", day_of("visit_date"))
            .unionByName(
                touch_rows.join(lead_visitors, on="visitor_id", how="left_semi").select(
                    F.col("click_day").alias("visit_date"), *UTM
                )
            )
            .unionByName(
                self.spark.read.parquet(os.path.join(self.spend_dir, part)).select(
                    F.col("date1").alias("visit_date"), *UTM
                )
            )
            .distinct()
        )
        affected_location = os.path.join(self.root, "affected", part)
        affected.write.mode("overwrite").parquet(affected_location)
        affected = self.spark.read.parquet(affected_location)

        # 4. Recompute those groups from the state after the batch.
        by_day = touch_rows.withColumnRenamed("visit_date", "visit_ts").withColumnRenamed("click_day", "visit_date")
        in_groups = by_day.join(affected, on=_same_group(by_day, affected), how="left_semi").select(
            "visitor_id", F.col("visit_ts").alias("visit_date"), *UTM
        )
        stored_leads = self._parts(self.leads_dir, batch).join(
            in_groups.select("visitor_id"), on="visitor_id", how="left_semi"
        )
        pairs = attribute_leads(in_groups, stored_leads, ("lead_id", "amount", "status_id")).select(
            "visitor_id", day_of("visit_date").alias("visit_date"), *UTM, "lead_id", "amount", "status_id"
        )
        rows = join_daily_spend(funnel_rollup(pairs, self.won_status), self._spend(batch))

        # 5. Upsert recomputed groups, delete affected groups that became empty.
        marked = rows.withColumn("_present", F.lit(True))
        update = affected.join(marked, on=_same_group(affected, marked), how="left").select(
            *[affected[c] for c in GROUP],
            *[marked[c] for c in CAMPAIGN_DAILY_COLUMNS if c not in GROUP],
            F.coalesce(marked["_present"], F.lit(False)).alias("_present"),
        )
        self.result.write_batch(update.select(*CAMPAIGN_DAILY_COLUMNS, "_present"), f"{batch:012d}", ~F.col("_present"))
        self._commit(batch)
        return True

    def table(self) -> DataFrame:
        """The stored daily campaign table."""
        if self.last_committed() < 0:
            raise RuntimeError("no batch has been committed yet")
        return self.result.read(self.spark).select(*CAMPAIGN_DAILY_COLUMNS)


def run_landed_batches(
    spark: SparkSession,
    landing: str,
    root: str,
    feeds: Sequence[str] = ("ya_ads", "vk_ads"),
    media: Iterable[str] = PAID_MEDIA,
) -> DataFrame:
    """Process every landed batch not yet done, in order, and return the table.

    ``landing`` holds one folder per input table (``sessions``, ``leads`` and each feed),
    each partitioned by ``batch``.  A scheduled run calls this after new batches land; a
    run that stopped resumes after its last committed batch.
    """
    tables = ["sessions", "leads", *feeds]
    frames = {t: spark.read.parquet(os.path.join(landing, t)) for t in tables}
    batches = sorted(
        {int(r[0]) for t in tables for r in frames[t].select("batch").distinct().collect()}
    )
    job = CampaignDailyIncremental(spark, root, media)
    for b in range(job.last_committed() + 1, (batches[-1] + 1) if batches else 0):
        part = {t: frames[t].where(F.col("batch") == b).drop("batch") for t in tables}
        job.apply(b, part["sessions"], part["leads"], [part[f] for f in feeds])
    return job.table()
