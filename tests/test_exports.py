import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from touchline.sources.export import export_top_rows


def test_text_survives_and_rows_are_those_of_the_file(spark, out_dir):
    texts = [" vk ", 'say "hi", twice', "a,b", "line\nbreak", None, "tail "]
    day = dt.datetime(2024, 5, 1, 12, 30, 0, 250000)
    df = spark.createDataFrame([(i // 2, t, day) for i, t in enumerate(texts)], "n int, t string, at timestamp_ntz")
    rows = export_top_rows(df, [F.col("n")], 5, f"file:{out_dir}/csv").collect()
    with open(glob.glob(f"{out_dir}/csv/part-*.csv")[0], encoding="utf-8", newline="") as file:
        head, *lines = list(csv.reader(file))
    assert head == ["n", "t", "at"]
    assert lines == [[str(r.n), r.t or "", "2024-05-01 12:30:00.250"] for r in rows] and len(rows) == 5
