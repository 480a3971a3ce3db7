"""Loading odd inputs: files with the wrong types, and no rows at all."""

from __future__ import annotations

from tests.fixtures import SESSIONS
from touchline.sources.ingest import ingest_sessions
from touchline.sources.schemas import SESSIONS_SCHEMA


def test_a_file_with_wrong_types_is_set_aside(spark, tmp_path):
    raw = str(tmp_path / "raw")
    good = spark.createDataFrame(SESSIONS, SESSIONS_SCHEMA)
    good.repartition(3).write.parquet(raw)
    good.limit(2).withColumn("visit_date", good.visitor_id).coalesce(1).write.mode("append").parquet(raw)
    loaded = ingest_sessions(spark, raw, str(tmp_path / "visits"), str(tmp_path / "aside"))
    assert loaded.count() == len(SESSIONS)
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert [(r.reason, r._corrupt_record.endswith(".parquet")) for r in aside] == [("malformed", True)]


def test_an_empty_input_gives_an_empty_table(spark, tmp_path):
    raw = str(tmp_path / "raw")
    spark.createDataFrame([], SESSIONS_SCHEMA).write.parquet(raw)
    loaded = ingest_sessions(spark, raw, str(tmp_path / "visits"), str(tmp_path / "aside"))
    assert loaded.columns == [*SESSIONS_SCHEMA.fieldNames(), "visit_day"]
    assert loaded.count() == 0
