"""The streaming jobs.

Each ``start_*`` function wires a streaming query and returns it running; with
``available_now`` it processes everything present and stops, which is how a scheduled
run drains its backlog.  Restarting with the same checkpoint resumes after the last
committed micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.config import LOST_STATUS, PAID_MEDIA, UTM, VISIT_UTM, WON_STATUS
from touchline.functions import day_of, epoch_micros, hour_start, is_paid
from touchline.operators.cdc import LEAD_COLUMNS, deciding_changes
from touchline.operators.paths import lead_last_paid_click_asof
from touchline.operators.touches import latest_touch_key, touch_from_key
from touchline.streaming.incremental import CampaignDailyIncremental
from touchline.streaming.sinks import KeyedLog, KeyedTable, overwrite


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest_sessions(
    sessions: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving visit row to the visits table, partitioned by visit day.

    The file sink records committed files in its log, so a replayed micro-batch is not
    appended twice; repeats in the source stay repeats.  The writer sorts a task's rows by day,
    so they are first dealt out by day in parts of moderate size, whatever size the files have.
    """
    out = sessions.withColumn("visit_day", day_of("visit_date")).hint("rebalance", "visit_day")
    writer = out.writeStream.format("parquet").option("path", target).partitionBy("visit_day").outputMode("append")
    return _start(writer, checkpoint, available_now)


def start_daily_visits(sessions: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-day visit counts current; late visits update their own day.

    The state holds one count per day, so the full result is small and each micro-batch
    replaces the result table with it (complete mode): a replay rewrites the same table.
    """
    counts = sessions.groupBy(day_of("visit_date").alias("visit_day")).agg(F.count("visitor_id").alias("visits"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: overwrite(df, target))
    return _start(writer, checkpoint, available_now)


def start_last_paid_touch(
    sessions: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    media: Iterable[str] = PAID_MEDIA,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain each visitor's last paid click; changed visitors are upserted per batch.

    The state is one minimum per visitor of :func:`latest_touch_key`, so an older click
    arriving late never replaces a newer one and arrival order does not matter.
    """
    latest = (
        sessions.where(is_paid("medium", media))
        .groupBy("visitor_id")
        .agg(F.min(latest_touch_key()).alias("t"))
        .select("visitor_id", *touch_from_key("t"))
    )

    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.write_batch(df, f"{batch_id:012d}")
    )
    return _start(writer, checkpoint, available_now)


def lead_table(location: str) -> KeyedTable:
    """A stored lead table that the change feed is merged into."""
    return KeyedTable(location, ["lead_id"], newest=["changed_at", "change_id"])


def begin_lead_table(leads: DataFrame, table: KeyedTable) -> None:
    """Fill ``table`` with the snapshot ``leads``, as rows older than any change."""
    first = leads.select(
        *LEAD_COLUMNS, F.lit("upsert").alias("op"), F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
    )
    table.write_batch(first, "snapshot")


def merge_lead_changes(changes: DataFrame, table: KeyedTable, batch: str) -> None:
    """Apply to ``table`` the changes that are newer than what it has of their lead."""
    fresh = table.newer(deciding_changes(changes))
    table.write_batch(fresh, batch, F.col("op") == "delete")


def start_lead_changes(
    leads: DataFrame, changes: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge arriving changes into the lead table, begun from the snapshot ``leads``.

    A redelivered change or a late, older one is no newer than the stored row, so both have
    no effect.
    """
    begin_lead_table(leads, table)
    writer = changes.writeStream.foreachBatch(lambda df, batch_id: merge_lead_changes(df, table, f"{batch_id:012d}"))
    return _start(writer, checkpoint, available_now)


def start_waiting_leads(
    leads: DataFrame, changes: DataFrame, table: KeyedTable, alerts: str, checkpoint: str,
    hours: float = 24, available_now: bool = True,
) -> StreamingQuery:
    """Keep the table ``alerts`` of open leads that nobody has dealt with in time.

    The state is one row per lead: the lead itself, its first answer and its last change.  All
    three are minima or maxima, so arrival order and redeliveries don't matter, and a late
    change withdraws the alert that it disproves.  Each batch stores the leads it touched and
    writes the alerts anew, since time moves on for the others too.
    """
    answer = F.when((F.col("op") == "delete") | F.col("status_id").isNotNull(), F.col("changed_at"))
    arrived = leads.select("lead_id", F.struct("visitor_id", "created_at", "status_id").alias("lead")).unionByName(
        changes.select("lead_id", "changed_at", answer.alias("answered_at")), allowMissingColumns=True
    )
    state = arrived.groupBy("lead_id").agg(
        F.max("lead").alias("lead"), F.min("answered_at").alias("first_answer"), F.max("changed_at").alias("last_change")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df, f"{batch_id:012d}")
        overwrite(waiting_leads(table.read(df.sparkSession), hours), alerts)

    return _start(state.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def waiting_leads(state: DataFrame, hours: float, closed: Sequence[int] = (WON_STATUS, LOST_STATUS)) -> DataFrame:
    """Open leads without an answer within ``hours``, as far as the change feed has come."""
    now = state.agg(F.max("last_change").alias("now"))
    due = F.col("lead.created_at") + F.make_dt_interval(secs=F.lit(hours * 3600))
    late = F.coalesce(F.col("first_answer") > F.col("due_at"), F.lit(True))
    return (
        state.where(F.col("lead").isNotNull() & ~F.col("lead.status_id").isin(*closed)).withColumn("due_at", due)
        .join(F.broadcast(now), F.col("due_at") < F.col("now")).where(late)
        .select("lead_id", "lead.visitor_id", "lead.created_at", "due_at")
    )


def start_hourly_paid_clicks(
    sessions: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    lateness: str = "2 hours",
    media: Iterable[str] = PAID_MEDIA,
    available_now: bool = True,
) -> StreamingQuery:
    """Paid clicks per hour of visit time and UTM; visits later than ``lateness`` are dropped.

    The watermark bounds the state: an hour is forgotten once the newest visit time seen
    is ``lateness`` past its end, and visits for it arriving after that are not counted.
    Watermarks need a time-zone-aware timestamp, so the wall-clock visit time is read as
    the UTC instant with the same clock fields (exact, no daylight-saving rule); its
    one-hour windows then coincide with the wall-clock hours reported as ``hour_start``.
    """
    counts = (
        sessions.where(is_paid("medium", media) & F.col("visit_date").isNotNull())
        .withColumn("_event_time", F.timestamp_micros(epoch_micros("visit_date")))
        .withWatermark("_event_time", lateness)
        .groupBy(
            F.window("_event_time", "1 hour").alias("w"),
            hour_start("visit_date").alias("hour_start"),
            *[F.col(v).alias(u) for v, u in zip(VISIT_UTM, UTM)],
        )
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select("hour_start", *UTM, "clicks")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.write_batch(df, f"{batch_id:012d}")
    )
    return _start(writer, checkpoint, available_now)


def start_spend_dedup(
    feeds: Sequence[tuple[str, DataFrame]], target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append spend rows of all feeds, dropping rows already seen in the same feed.

    Deduplication state keeps every distinct row per feed, as a re-sent row may come at
    any time; the file sink makes the appends exactly-once.
    """
    labelled = None
    for name, df in feeds:
        tagged = df.withColumn("feed", F.lit(name))
        labelled = tagged if labelled is None else labelled.unionByName(tagged)
    columns = ["feed", *[c for c in labelled.columns if c != "feed"]]
    unique = labelled.dropDuplicates(columns).select(*columns)
    writer = unique.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now)


def start_bot_alerts(
    sessions: DataFrame, table: KeyedTable, checkpoint: str, threshold: int = 20, available_now: bool = True
) -> StreamingQuery:
    """Flag (visitor, clock hour) pairs with more than ``threshold`` visits.

    No visit is dropped for lateness, so the per-(visitor, hour) counts stay in state;
    counts only grow, so an alert once raised stays valid.
    """
    counts = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy("visitor_id", hour_start("visit_date").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .where(F.col("visits") > threshold)
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.write_batch(df, f"{batch_id:012d}")
    )
    return _start(writer, checkpoint, available_now)


def run_campaign_daily(
    spark: SparkSession,
    sessions: DataFrame,
    leads: DataFrame,
    feeds: Sequence[DataFrame],
    root: str,
    media: Iterable[str] = PAID_MEDIA,
) -> DataFrame:
    """Keep the daily campaign table current from streams of visits and leads.

    Both arrive in one stream of batches.  Each batch recomputes only the campaign days that it
    changes (see :class:`CampaignDailyIncremental`), so touches moving to a later click and
    leads arriving before or after their clicks are both reflected, with no lateness limit.
    New spend is taken in with the next batch.
    """
    job = CampaignDailyIncremental(spark, root, media)
    arriving = sessions.select(F.struct("*").alias("visit")).unionByName(
        leads.select(F.struct("*").alias("lead")), allowMissingColumns=True
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        visits, new_leads = (batch.where(F.col(c).isNotNull()).select(f"{c}.*") for c in ("visit", "lead"))
        job.apply(batch_id, visits, new_leads, feeds, whole_feeds=True)

    _start(arriving.writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"), True).awaitTermination()
    return job.table()


def run_lead_attribution(
    spark: SparkSession,
    sessions: DataFrame,
    leads: DataFrame,
    root: str,
    media: Iterable[str] = PAID_MEDIA,
) -> DataFrame:
    """Attribute each lead to its visitor's latest paid click at or before it, from streams.

    Paid visits and leads are appended to stores as they arrive.  After a micro-batch,
    only the visitors it touched are re-attributed: their stored leads against their
    stored clicks, found through the buckets of their ids, and the results upserted.  A lead
    is thus revised when an earlier click arrives after it.
    """
    touch_log, lead_log = (KeyedLog(os.path.join(root, name), ["visitor_id"]) for name in ("touches", "leads"))
    result = KeyedTable(os.path.join(root, "table"), ["lead_id"])

    def reattribute(visitors: DataFrame, batch: str) -> None:
        stored_leads = lead_log.read(spark, visitors)
        if stored_leads is not None:
            touches = touch_log.read(spark, visitors)
            touches = spark.createDataFrame([], sessions.schema) if touches is None else touches
            result.write_batch(lead_last_paid_click_asof(touches, stored_leads, media), batch)

    def on_leads(batch: DataFrame, batch_id: int) -> None:
        lead_log.write_batch(batch, f"{batch_id:012d}")
        reattribute(batch.select("visitor_id").distinct(), f"l{batch_id:012d}")

    def on_touches(batch: DataFrame, batch_id: int) -> None:
        paid = batch.where(is_paid("medium", media) & F.col("visit_date").isNotNull())
        touch_log.write_batch(paid, f"{batch_id:012d}")
        reattribute(paid.select("visitor_id").distinct(), f"s{batch_id:012d}")

    q1 = _start(leads.writeStream.foreachBatch(on_leads), os.path.join(root, "checkpoint_leads"), True)
    q1.awaitTermination()
    q2 = _start(sessions.writeStream.foreachBatch(on_touches), os.path.join(root, "checkpoint_touches"), True)
    q2.awaitTermination()
    return result.read(spark)
