"""Streaming jobs survive stops: input arrives as files in row order, the job is stopped
after part of it and restarted from its checkpoint, and the final table must equal the
batch result over the whole input, with nothing lost or counted twice."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, same_bag, spark_rows
from tests.conftest import data_root
from touchline import jobs
from touchline.functions import hour_start
from touchline.operators.cdc import LEAD_COLUMNS, merge_changes
from touchline.operators.touches import last_touch_per_visitor
from touchline.plans.reports import campaign_daily_unordered
from touchline.sources.schemas import AD_SCHEMA, LEAD_CHANGES_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from touchline.streaming import jobs as streams
from touchline.streaming.sinks import KeyedTable
from touchline.streaming.sources import stream_table

PARTS = 4


def split_into_files(source: str, landing: str, parts: int = PARTS) -> list[str]:
    """Cut a table into ``parts`` files in row order (test input staging); return their paths."""
    table = pq.read_table(source)
    os.makedirs(landing, exist_ok=True)
    size = -(-table.num_rows // parts)
    staged = os.path.join(landing, "..", os.path.basename(landing) + "_staged")
    os.makedirs(staged, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def release(paths: list[str], landing: str) -> None:
    """Make staged files visible to the stream (as an upstream writer finishing files would)."""
    for p in paths:
        os.replace(p, os.path.join(landing, os.path.basename(p)))


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def staged_stream(spark, odd, name, schema, tmp_path):
    landing = str(tmp_path / f"{name}_landing")
    files = split_into_files(os.path.join(odd, f"{name}.parquet"), landing)
    return landing, files, lambda: stream_table(spark, landing, schema, max_files_per_trigger=1)


def test_streamed_visits_are_dealt_out_by_day(spark, odd, tmp_path):
    """Tasks that write whole days have parts of a size of their own, not that of the files read."""
    landing, files, _ = staged_stream(spark, odd, "sessions", SESSIONS_SCHEMA, tmp_path)
    release(files, landing)
    target = str(tmp_path / "out")
    streams.start_ingest_sessions(stream_table(spark, landing, SESSIONS_SCHEMA), target, str(tmp_path / "ckpt")).awaitTermination()
    files_of_day = spark.read.parquet(target).select("visit_day", F.input_file_name()).distinct().groupBy("visit_day").count()
    assert files_of_day.agg(F.max("count")).first()[0] == 1
    sessions = spark.read.parquet(os.path.join(odd, "sessions.parquet"))
    assert same(spark.read.parquet(target).select(sessions.columns), sessions)


def test_daily_visits_restart(spark, odd, tmp_path):
    landing, files, stream = staged_stream(spark, odd, "sessions", SESSIONS_SCHEMA, tmp_path)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    release(files[:2], landing)
    streams.start_daily_visits(stream(), target, ckpt).awaitTermination()
    release(files[2:], landing)
    streams.start_daily_visits(stream(), target, ckpt).awaitTermination()
    sessions = spark.read.parquet(os.path.join(odd, "sessions.parquet"))
    want = sessions.groupBy(F.col("visit_date").cast("date").alias("visit_day")).agg(F.count("visitor_id").alias("visits"))
    assert same(spark.read.parquet(target), want)


def test_last_paid_touch_restart_and_late_clicks(spark, odd, tmp_path):
    landing, files, stream = staged_stream(spark, odd, "sessions", SESSIONS_SCHEMA, tmp_path)
    table = KeyedTable(str(tmp_path / "touch"), ["visitor_id"])
    ckpt = str(tmp_path / "ckpt")
    # Later files first: older clicks then arrive late and must not replace newer ones.
    release(files[2:], landing)
    streams.start_last_paid_touch(stream(), table, ckpt).awaitTermination()
    release(files[:2], landing)
    streams.start_last_paid_touch(stream(), table, ckpt).awaitTermination()
    sessions = spark.read.parquet(os.path.join(odd, "sessions.parquet"))
    assert same(table.read(spark), last_touch_per_visitor(sessions).select(*table.read(spark).columns))


def test_leads_cdc_stream_restart(spark, odd, tmp_path):
    landing, files, stream = staged_stream(spark, odd, "lead_changes", LEAD_CHANGES_SCHEMA, tmp_path)
    leads = spark.read.parquet(os.path.join(odd, "leads.parquet"))
    table, ckpt = streams.lead_table(str(tmp_path / "leads")), str(tmp_path / "ckpt")
    # Later files first, so that older changes of the same leads come late.
    for part in (slice(2, 4), slice(0, 1), slice(1, 2)):
        release(files[part], landing)
        streams.start_lead_changes(leads, stream(), table, ckpt).awaitTermination()
    changes = spark.read.parquet(os.path.join(odd, "lead_changes.parquet"))
    assert same(table.read(spark).select(*LEAD_COLUMNS), merge_changes(leads, changes))


def test_a_later_merge_applies_only_what_is_new(spark, odd, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    for name in ("leads", "lead_changes"):
        split_into_files(os.path.join(odd, f"{name}.parquet"), str(data / f"{name}.parquet"), 2)
    release([str(data / "leads.parquet_staged" / f"part-{i:03d}.parquet") for i in range(2)], str(data / "leads.parquet"))
    for i in range(2):
        release([str(data / "lead_changes.parquet_staged" / f"part-{i:03d}.parquet")], str(data / "lead_changes.parquet"))
        merged = jobs.leads_cdc_merge(spark, str(data), out)
        leads, changes = (spark.read.parquet(str(data / f"{n}.parquet")) for n in ("leads", "lead_changes"))
        assert same(merged, merge_changes(leads, changes))
    before = {p: os.path.getmtime(p) for p in map(str, (tmp_path / "out" / "leads_merged" / "table").rglob("*.parquet"))}
    assert same(jobs.leads_cdc_merge(spark, str(data), out), merged)
    assert before == {p: os.path.getmtime(p) for p in map(str, (tmp_path / "out" / "leads_merged" / "table").rglob("*.parquet"))}


@pytest.mark.parametrize("step", ["ready", "table", "done"])
def test_a_merge_stopped_at_any_step_is_finished_later(spark, tmp_path, monkeypatch, step):
    table = KeyedTable(str(tmp_path / "t"), ["k"], buckets=4)
    table.write_batch(spark.createDataFrame([(k, "old") for k in range(20)], "k int, v string"), "0")
    update = spark.createDataFrame([(k, "new") for k in range(3, 8)], "k int, v string")
    mark = KeyedTable._mark

    def stop(self, spark, name, batch):
        if step == "table":
            # A bucket that is about to be replaced is gone when the run stops.
            mark(self, spark, name, batch)
            bucket = next((tmp_path / "t" / "staged").glob("_bucket=*")).name
            (tmp_path / "t" / "table" / bucket).rename(tmp_path / bucket)
        elif step != name:
            return mark(self, spark, name, batch)
        raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "_mark", stop)
    with pytest.raises(RuntimeError):
        table.write_batch(update, "1", F.col("k") == 7)
    monkeypatch.undo()
    table.write_batch(update, "1", F.col("k") == 7)
    table.write_batch(update, "1", F.col("k") == 7)
    found = {r["k"]: r["v"] for r in table.read(spark).collect()}
    assert found == {k: "new" if 3 <= k < 7 else "old" for k in range(20) if k != 7}


def test_campaign_table_follows_both_streams(spark, odd, tmp_path):
    """Stopped and begun again between files, the table equals one computed from all rows."""
    s_landing, s_files, s_stream = staged_stream(spark, odd, "sessions", SESSIONS_SCHEMA, tmp_path)
    l_landing, l_files, l_stream = staged_stream(spark, odd, "leads", LEADS_SCHEMA, tmp_path)
    ads = [spark.read.parquet(os.path.join(odd, f"{feed}.parquet")) for feed in ("ya_ads", "vk_ads")]
    early = [feed.where("ad_id % 2 = 0") for feed in ads]
    release(s_files[2:], s_landing)
    release(l_files[:1], l_landing)
    streams.run_campaign_daily(spark, s_stream(), l_stream(), early, str(tmp_path / "root"))
    release(s_files[:2], s_landing)
    release(l_files[1:], l_landing)
    found = streams.run_campaign_daily(spark, s_stream(), l_stream(), ads, str(tmp_path / "root"))
    sessions, leads = (spark.read.parquet(os.path.join(odd, f"{n}.parquet")) for n in ("sessions", "leads"))
    assert same(found, campaign_daily_unordered(sessions, leads, ads))


def test_bot_alerts_and_visits_after_a_restart(spark, odd, tmp_path):
    landing, files, stream = staged_stream(spark, odd, "sessions", SESSIONS_SCHEMA, tmp_path)
    alerts = KeyedTable(str(tmp_path / "alerts"), ["visitor_id", "hour_start"])
    for part in (slice(0, 2), slice(2, 4)):
        release(files[part], landing)
        streams.start_bot_alerts(stream(), alerts, str(tmp_path / "alerts_ckpt"), threshold=2).awaitTermination()
        streams.start_ingest_sessions(stream(), str(tmp_path / "visits"), str(tmp_path / "visits_ckpt")).awaitTermination()
    sessions = spark.read.parquet(os.path.join(odd, "sessions.parquet"))
    hourly = sessions.where("visit_date IS NOT NULL").groupBy("visitor_id", hour_start("visit_date").alias("hour_start"))
    assert same(alerts.read(spark), hourly.agg(F.count(F.lit(1)).alias("visits")).where("visits > 2"))
    assert same(spark.read.parquet(str(tmp_path / "visits")).select(*sessions.columns), sessions)


def test_spend_dedup_restart_appends_once(spark, odd, tmp_path):
    staged = {}
    for feed in ("ya_ads", "vk_ads"):
        staged[feed] = staged_stream(spark, odd, feed, AD_SCHEMA, tmp_path)
    target, ckpt = str(tmp_path / "spend"), str(tmp_path / "ckpt")

    def run():
        feeds = [(f, staged[f][2]()) for f in ("ya_ads", "vk_ads")]
        streams.start_spend_dedup(feeds, target, ckpt).awaitTermination()

    for f in staged:
        release(staged[f][1][:2], staged[f][0])
    run()
    for f in staged:
        release(staged[f][1][2:], staged[f][0])
    run()
    run()
    got = spark.read.parquet(target)
    for feed in ("ya_ads", "vk_ads"):
        src = spark.read.parquet(os.path.join(odd, f"{feed}.parquet")).distinct()
        assert same(got.where(got.feed == feed).drop("feed"), src)


def _visit_rows(rows):
    """Visit rows in the declared schema from (visitor_id, visit_time, medium) triples."""
    names = SESSIONS_SCHEMA.fieldNames()
    cols = {n: [None] * len(rows) for n in names}
    cols["visitor_id"] = [r[0] for r in rows]
    cols["visit_date"] = [r[1] for r in rows]
    cols["medium"] = [r[2] for r in rows]
    cols["source"] = ["ads"] * len(rows)
    cols["campaign"] = ["spring"] * len(rows)
    return pa.Table.from_pydict(cols, schema=pa.schema([(n, pa.string()) if n != "visit_date" else (n, pa.timestamp("us")) for n in names]))


def test_hourly_paid_clicks_drops_late_visits(spark, tmp_path):
    import datetime as dt

    def t(h, m):
        return dt.datetime(2023, 6, 1, h, m)

    landing = tmp_path / "landing"
    landing.mkdir()
    # First file: clicks at 10:05 and 15:20, so the watermark moves to 13:20 (2 h lateness).
    pq.write_table(_visit_rows([("a", t(10, 5), "cpc"), ("b", t(15, 20), "cpc"), ("c", t(15, 40), "organic")]),
                   str(landing / "part-000.parquet"))
    table = KeyedTable(str(tmp_path / "hourly"), ["hour_start", "utm_source", "utm_medium", "utm_campaign"])
    ckpt = str(tmp_path / "ckpt")

    def stream():
        return stream_table(spark, str(landing), SESSIONS_SCHEMA, max_files_per_trigger=1)

    streams.start_hourly_paid_clicks(stream(), table, ckpt).awaitTermination()
    # Second file: 09:50 belongs to an hour that closed before the watermark and is dropped;
    # 14:10 is within the limit and counted, as is a second click at 15:55.
    pq.write_table(_visit_rows([("d", t(9, 50), "cpc"), ("e", t(14, 10), "cpc"), ("f", t(15, 55), "cpc")]),
                   str(landing / "part-001.parquet"))
    streams.start_hourly_paid_clicks(stream(), table, ckpt).awaitTermination()
    got = {(r["hour_start"], r["clicks"]) for r in table.read(spark).select("hour_start", "clicks").collect()}
    assert got == {(t(10, 0), 1), (t(14, 0), 1), (t(15, 0), 2)}
    assert {r[0] for r in table.read(spark).select("utm_medium").distinct().collect()} == {"cpc"}


def test_hourly_paid_clicks_equals_batch_count_without_late_data(spark, odd, tmp_path):
    from touchline.functions import is_paid

    sessions = os.path.join(odd, "sessions.parquet")
    table = KeyedTable(str(tmp_path / "hourly"), ["hour_start", "utm_source", "utm_medium", "utm_campaign"])
    # One micro-batch over the whole table: no visit can be late.
    streams.start_hourly_paid_clicks(stream_table(spark, sessions, SESSIONS_SCHEMA), table, str(tmp_path / "ckpt")).awaitTermination()
    batch = spark.read.parquet(sessions).where(is_paid("medium") & F.col("visit_date").isNotNull())
    want = batch.groupBy(
        hour_start("visit_date").alias("hour_start"),
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"),
    ).agg(F.count(F.lit(1)).alias("clicks"))
    assert same(table.read(spark).select(*want.columns), want)


def test_hourly_paid_clicks_ignore_session_time_zone(spark, tmp_path):
    import datetime as dt

    landing = tmp_path / "landing"
    landing.mkdir()
    # 02:30 on 2024-03-10 does not exist on Los Angeles clocks (daylight saving starts);
    # the visit log's wall-clock times must still land in their own hour.
    visits = [("a", dt.datetime(2024, 3, 10, 2, 30), "cpc"), ("b", dt.datetime(2024, 3, 10, 3, 5), "cpc")]
    pq.write_table(_visit_rows(visits), str(landing / "part-000.parquet"))
    table = KeyedTable(str(tmp_path / "hourly"), ["hour_start", "utm_source", "utm_medium", "utm_campaign"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        streams.start_hourly_paid_clicks(
            stream_table(spark, str(landing), SESSIONS_SCHEMA), table, str(tmp_path / "ckpt")
        ).awaitTermination()
        got = {(r["hour_start"], r["clicks"]) for r in table.read(spark).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {(dt.datetime(2024, 3, 10, 2, 0), 1), (dt.datetime(2024, 3, 10, 3, 0), 1)}


def test_waiting_leads_survive_a_restart(spark, odd, tmp_path):
    """Alerts match a plain computation over all rows, also for changes that come late."""
    leads_at, lead_files, leads = staged_stream(spark, odd, "leads", LEADS_SCHEMA, tmp_path)
    changes_at, change_files, changes = staged_stream(spark, odd, "lead_changes", LEAD_CHANGES_SCHEMA, tmp_path)
    table, alerts = KeyedTable(str(tmp_path / "state"), ["lead_id"]), str(tmp_path / "alerts")
    for part in (slice(0, 1), slice(1, 3), slice(3, None)):
        release(lead_files[part], leads_at)
        release(change_files[part], changes_at)
        streams.start_waiting_leads(leads(), changes(), table, alerts, str(tmp_path / "ckpt")).awaitTermination()
    sql = """
        SELECT lead_id, visitor_id, created_at, created_at + INTERVAL 24 HOUR AS due_at FROM leads l
        WHERE status_id NOT IN (142, 143) AND created_at + INTERVAL 24 HOUR < (SELECT max(changed_at) FROM lead_changes)
        AND NOT EXISTS (FROM lead_changes c WHERE c.lead_id = l.lead_id AND c.changed_at <= l.created_at + INTERVAL 24 HOUR
                        AND (c.op = 'delete' OR c.status_id IS NOT NULL))"""
    found, expected = spark_rows(spark.read.parquet(alerts))[1], duckdb_rows(odd, sql)[1]
    assert len(expected) > 10 and same_bag(found, expected)[0]
