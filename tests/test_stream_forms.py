"""Streaming forms of the line jobs equal their batch forms once the stream has caught up."""

import tempfile
import uuid

from streamlens.plans import logs, sensors
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import files
from streamlens.streaming.files import start_rolling_lines
from streamlens.streaming.topics import relay_success, sensor_windows, start_relay, student_table, topic_options


def _drain(df, mode="append"):
    name = "q_" + uuid.uuid4().hex[:8]
    query = (df.writeStream.outputMode(mode).format("memory").queryName(name)
             .option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-")).trigger(availableNow=True).start())
    query.awaitTermination()
    return name


def test_relay_stream_equals_batch(spark, sf01):
    name = _drain(relay_success(read_table_stream(spark, sf01, "log_lines")).select("received_at", "host", "value"))
    assert sorted(spark.table(name).collect()) == sorted(logs.filter_relay(spark, sf01).collect())


def test_sensor_window_stream_equals_batch(spark, sf01):
    stream = sensor_windows(read_table_stream(spark, sf01, "sensor_lines"))
    name = _drain(stream, mode="update")
    assert sorted(spark.table(name).collect()) == sorted(sensors.sensor_window(spark, sf01).collect())


def test_student_table_is_queryable_by_sql(spark, sf001):
    records = read_table(spark, sf001, "student_records")
    student_table(records, view="student_batch")
    assert spark.sql("SELECT count(*) FROM student_batch WHERE id IS NOT NULL").first()[0] > 0
    assert student_table(read_table_stream(spark, sf001, "student_records"), view=None).isStreaming


def test_topic_options_start_from_earliest():
    opts = topic_options("broker:9092", "clickLog")
    assert opts["subscribe"] == "clickLog" and opts["startingOffsets"] == "earliest"


def test_relay_writes_what_it_keeps(spark, sf001, tmp_path):
    target = str(tmp_path / "target")
    for _ in range(2):
        start_relay(read_table_stream(spark, sf001, "log_lines"), {"path": target}, str(tmp_path / "checkpoint"), "parquet").awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(target).collect()) == sorted(r.value for r in logs.filter_relay(spark, sf001).collect())


def test_line_files_roll_by_size(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "action_lines").where("value IS NOT NULL").select("value")
    lines.coalesce(1).write.parquet(str(tmp_path / "lines.parquet"))
    target = tmp_path / "rolled"
    query = start_rolling_lines(read_table_stream(spark, str(tmp_path), "lines"), str(target), str(tmp_path / "checkpoint"), "1 second",
                                bytes_per_line=files.ROLL_BYTES // 50)
    query.processAllAvailable()
    query.stop()
    assert len(list(target.glob("part-*"))) == -(-lines.count() // 50)
    assert sorted(r.value for r in spark.read.text(str(target)).collect()) == sorted(r.value for r in lines.collect())
