"""Streaming jobs equal their batch forms across batches, copies and restarts."""

import time
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.plans import clicks, facts, sensors, students
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import jobs
from streamlens.streaming.metrics import ProgressTable, click_metrics, start_click_metrics
from streamlens.streaming.topics import student_table


def in_files(df, folder, name, time, parts=3):
    """Lay a table out as files in order of time, each of them one batch of a stream."""
    numbered = df.withColumn("part", F.ntile(parts).over(Window.orderBy(time)))
    for part in range(1, parts + 1):
        numbered.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_channel_totals(spark, sf001, tmp_path):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    records = read_table(spark, sf001, "click_log")
    in_files(records, folder, "click_log", "timestamp")
    for _ in range(2):
        # The second run finds some records landed once more.
        jobs.start_channel_visits(read_table_stream(spark, folder, "click_log", 1), table, checkpoint).awaitTermination()
        assert rows(jobs.channel_totals(spark, table)) == rows(clicks.channel_visits(spark, sf001))
        records.orderBy(F.desc("timestamp")).limit(50).write.mode("append").parquet(f"{folder}/click_log.parquet")


def test_windows_add_up_to_the_pv_uv_table(spark, sf001, tmp_path):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    wide = clicks.click_wide(spark, sf001)
    # One click far in the future, made up for the test, lets all other windows close.
    end = wide.limit(1).withColumns({"timestamp": F.lit(4_102_444_800_000), "channel_id": F.lit("end")})
    wide.unionByName(end).coalesce(1).write.parquet(f"{folder}/click_wide.parquet")
    for _ in range(2):
        jobs.start_windowed_pv_uv(read_table_stream(spark, folder, "click_wide"), table, checkpoint).awaitTermination()
        assert rows(jobs.windowed_pv_uv_table(spark, table)) == rows(clicks.channel_pvuv(spark, sf001))


def test_running_total_goes_on_after_a_restart(spark, sf001, tmp_path):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    in_files(read_table(spark, sf001, "sensor_lines"), folder, "sensor_lines", "received_at", 2)
    stream = read_table_stream(spark, folder, "sensor_lines", 1)
    query = jobs.start_global_windows(stream, table, checkpoint, {"processingTime": "1 second"})
    query.processAllAvailable()
    query.stop()
    assert rows(jobs.global_totals(spark, table)) == rows(sensors.global_window_running(spark, sf001))
    spark.createDataFrame([(datetime(2030, 1, 1), "1,5")], "received_at timestamp, value string").write.mode("append").parquet(f"{folder}/sensor_lines.parquet")
    jobs.start_global_windows(stream, table, checkpoint, None).awaitTermination()
    totals = [r.total for r in jobs.global_totals(spark, table).orderBy("window_start").collect()]
    assert totals[-1] == totals[-2] + 5


def test_facts_take_the_value_in_force(spark, sf001, tmp_path):
    lines, updates = read_table(spark, sf001, "fact_lines"), read_table(spark, sf001, "dim_updates").select("key", "value", "updated_at", "seq")
    edges = ["2024-12-01", "2024-12-27", "2025-01-03", "2100-01-01"]
    table = str(tmp_path / "cut")
    for batch_id, (first, end) in enumerate(zip(edges, edges[1:])):
        def within(df, time, first=first, end=end):
            return df.where((F.col(time) < end) & ((F.col(time) >= first) | F.lit(batch_id == 0)))
        for _ in range(2):
            jobs.apply_enrich_batch(within(lines, "received_at"), within(updates, "updated_at"), batch_id, table)
    expected = rows(facts.keyed_broadcast(spark, sf001))
    assert rows(jobs.enriched_facts(spark, table)) == expected
    table = str(tmp_path / "stream")
    streams = [read_table_stream(spark, sf001, name) for name in ("fact_lines", "dim_updates")]
    jobs.start_keyed_enrich(*streams, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert rows(jobs.enriched_facts(spark, table)) == expected


def test_student_records_landed_again_count_once(spark, sf001, tmp_path):
    folder = str(tmp_path)
    records = read_table(spark, sf001, "student_records")
    in_files(records, folder, "student_records", "timestamp", 2)
    records.orderBy(F.desc("timestamp")).limit(30).write.mode("append").parquet(f"{folder}/student_records.parquet")
    table = student_table(read_table_stream(spark, folder, "student_records", 1), view=None).select("partition", "offset")
    query = (table.writeStream.format("memory").queryName("students_once").option("checkpointLocation", str(tmp_path / "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert rows(spark.table("students_once")) == rows(students.student_topic_table(spark, sf001).select("partition", "offset"))


def test_counters_can_be_read_and_survive_restarts(spark, sf001, tmp_path):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    records = read_table(spark, sf001, "click_log")
    in_files(records, folder, "click_log", "offset", 2)
    progress = ProgressTable(spark, str(tmp_path / "progress"))
    spark.streams.addListener(progress)
    try:
        for _ in range(2):
            query = start_click_metrics(read_table_stream(spark, folder, "click_log", 1), table, checkpoint, span_seconds=86_400)
            query.awaitTermination()
            assert rows(click_metrics(spark, table)) == rows(clicks.stream_metrics(spark, sf001))
        # The listener hears of a batch a little later than the stream's caller.
        deadline = time.monotonic() + 60
        while (found := progress.read(query)).count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        spark.streams.removeListener(progress)
    assert sum(r.rows_read for r in found.collect()) == sum(int(r.counters["clicks.rows_read"]) for r in found.collect()) == records.count()
