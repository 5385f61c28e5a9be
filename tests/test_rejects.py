"""Rows that jobs cannot use are set aside, and all other rows come through."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.text import with_object
from streamlens.operators import wide
from streamlens.operators.joins import asof_enrich, broadcast_enrich
from streamlens.plans import actions, cells, clicks, facts, sensors, students
from streamlens.sources.tables import read_table

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, value string"


def test_only_one_strict_object_is_read(spark):
    values = ['{"a":1}', ' {"a":"x"} ', '{"a":1} rest', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", '["a"]', "1", "", None, '{"a":']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert [r.i for r in with_object(df, "value", schema, "read").where("read IS NOT NULL").orderBy("i").collect()] == [0, 1]


def test_times_out_of_range_stop_no_job(spark, tmp_path):
    # Records made up for the test; one of each kind has its time in nanoseconds.
    stamps = [1735071300123, 1735071300123000000]
    click = [json.dumps({"count": 1, "timeStamp": ms, "message": {"channelID": 1, "userID": 2}}) for ms in stamps]
    when = "timestamp'2025-01-01'"
    folder = str(tmp_path)
    for name, values in (("click_log", click), ("student_records", [json.dumps({"id": 1, "ts": str(ms)}) for ms in stamps])):
        rows = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)], RECORDS).withColumn("timestamp", F.expr(when))
        rows.write.parquet(f"{folder}/{name}.parquet")
    lines = [("f", i, json.dumps({"userId": "a", "opt": "1", "ts": ms})) for i, ms in enumerate(stamps)]
    spark.createDataFrame(lines, "file string, line int, value string").write.parquet(f"{folder}/action_lines.parquet")
    assert [r.offset for r in clicks.click_wide(spark, folder).collect()] == [0]
    assert [r.line for r in actions.action_minute_counts(spark, folder).select(F.col("n").alias("line")).collect()] == [1]
    assert [r.event_time is None for r in students.student_topic_table(spark, folder).orderBy("offset").collect()] == [False, True]


def test_sums_out_of_range_are_set_aside(spark):
    at = F.expr("timestamp'2025-01-01'")
    amounts = spark.createDataFrame([("a", 2147483647), ("a", 5)], "key string, amount int").withColumn("received_at", at)
    dim = spark.createDataFrame([("a", "1", 0)], "key string, value string, seq long").withColumn("updated_at", at)
    for good, bad in (broadcast_enrich(amounts, dim.select("key", "value")), asof_enrich(amounts, dim)):
        assert [r.amount for r in good.collect()] == [6]
        assert [r.amount for r in bad.collect()] == [2147483647]
    rows = [(i, 0, "t", "k", "f", q, str((1 << 62) + i), "increment") for i, q in enumerate("aab")]
    log = spark.createDataFrame(rows, "seq bigint, batch_id bigint, table_name string, row_key string, family string, qualifier string, value string, op string")
    totals, rest = wide.counter_totals(log)
    assert [r.qualifier for r in totals.collect()] == ["b"] and sorted(r.seq for r in rest.collect()) == [0, 1]


@pytest.mark.parametrize("job, table, keys", [
    (clicks.click_topic_ingest, "click_log", ["topic", "partition", "offset"]), (sensors.sensor_lines_parse, "sensor_lines", None),
    (facts.fact_lines_parse, "fact_lines", None), (actions.action_lines_decode, "action_lines", None),
    (students.student_topic_table, "student_records", ["topic", "partition", "offset"]), (cells.wide_cell_state, None, None)])
def test_good_and_bad_rows_are_all_rows(spark, sf001, tmp_path, job, table, keys):
    folder = str(tmp_path / "aside")
    good = job(spark, sf001, folder)
    bad = spark.read.parquet(folder)
    if table:
        rows = read_table(spark, sf001, table)
        assert good.count() + bad.count() == (rows.dropDuplicates(keys) if keys else rows).count()
