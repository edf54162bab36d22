"""Sinks: batch writers round-trip, and micro-batch writers replace their own
rows when a batch id is replayed (embedded Derby runs in-process)."""

import os

from pyspark.sql import functions as F

from quarry.sinks import files
from quarry.sinks.streams import jdbc_batch_writer, keyed_log_writer, snapshot_writer


def _rows(spark):
    # made-up rows for the test, with a comma and a newline in the text
    return spark.createDataFrame([(1, "a, b"), (2, "line\nbreak"), (3, None)], "id int, text string")


def test_delimited_round_trip(spark, tmp_out):
    df = _rows(spark)
    out = os.path.join(tmp_out, "csv")
    files.write_delimited(df, out)
    back = spark.read.schema("id int, text string").option("multiLine", True).option("escape", '"').csv(out)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_json_lines_round_trip(spark, tmp_out):
    df = _rows(spark)
    out = os.path.join(tmp_out, "json")
    files.write_json_lines(df, out)
    back = spark.read.schema("id int, text string").json(out)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    assert spark.read.text(out).count() == 3


def test_tuple_lines(spark, tmp_out):
    out = os.path.join(tmp_out, "tuples")
    files.write_tuple_lines(spark.createDataFrame([("Tech", 2001)], "s string, y int"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["('Tech', '2001')"]


def test_keyed_log_replay_replaces_batch(spark, tmp_out):
    path = os.path.join(tmp_out, "log")
    write = keyed_log_writer(path)
    write(_rows(spark), 0)
    write(_rows(spark).filter("id = 1"), 1)
    write(_rows(spark).filter("id = 1"), 1)
    assert spark.read.parquet(path).count() == 4


def test_snapshot_overwrites(spark, tmp_out):
    path = os.path.join(tmp_out, "snap")
    write = snapshot_writer(path)
    write(_rows(spark), 7)
    write(_rows(spark).limit(1), 7)
    assert spark.read.parquet(f"{path}/batch_7").count() == 1


def test_jdbc_writer_replay_does_not_duplicate(spark, tmp_out):
    url = f"jdbc:derby:{os.path.join(tmp_out, 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write = jdbc_batch_writer(url, "MENTIONS", props)
    rows = _rows(spark).select("id", F.coalesce("text", F.lit("")).alias("text"))
    write(rows, 0)
    write(rows.filter("id > 1"), 1)
    write(rows.filter("id > 1"), 1)
    back = spark.read.jdbc(url, "MENTIONS", properties=props)
    assert back.count() == 5
    assert back.filter("batch_id = 1").count() == 2
