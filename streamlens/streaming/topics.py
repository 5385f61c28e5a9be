"""Topic sources and sinks, and the streaming forms of the line jobs.

A topic is read with Spark's ``kafka`` format by default; any source with
the same columns (topic, partition, offset, timestamp, value) works, such
as a folder of landed topic files. Offsets live in the query's checkpoint,
so ``start`` applies only to a query's first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import text
from streamlens.operators.delimited import parse_sensor_lines
from streamlens.operators.windows import keyed_tumbling_sum
from streamlens.plans.students import STUDENT_FIELDS
from streamlens.functions.times import event_time_from_text
from streamlens.operators.clicks import distinct_records
from streamlens.operators.records import decode_json_records
from streamlens.streaming.jobs import distinct_stream, start
from streamlens.streaming.sinks import console

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def topic_options(servers: str, topic: str, start: str = "earliest") -> dict[str, str]:
    """Reader options for one topic; new partitions are picked up as they appear.

    A query stops if offsets it has not read are gone from the topic.
    """
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               fmt: str = "kafka") -> DataFrame:
    """A topic as a stream of (topic, partition, offset, timestamp, value as text)."""
    raw = spark.readStream.format(fmt).options(**topic_options(servers, topic, start)).load()
    return raw.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def write_topic(df: DataFrame, options: dict[str, str], checkpoint: str, fmt: str = "kafka", echo: bool = False,
                trigger: dict | None = None) -> StreamingQuery:
    """Write the ``value`` column to a topic without a key (at least once), and print it if asked to.

    ``options`` name the target: ``kafka.bootstrap.servers`` and ``topic``, or a ``path`` for a file format.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        values = batch.select(F.col("value").cast("string"))
        if echo:
            console(values)
        values.write.format(fmt).options(**options).mode("append").save()

    return start(df, apply, checkpoint, trigger)


def start_relay(lines: DataFrame, options: dict[str, str], checkpoint: str, fmt: str = "kafka", echo: bool = True,
                trigger: dict | None = None) -> StreamingQuery:
    """Copy the log lines that report success to another topic, unchanged, and print them."""
    return write_topic(relay_success(lines), options, checkpoint, fmt, echo, trigger)


def relay_success(lines: DataFrame, needle: str = "success") -> DataFrame:
    """Lines whose value contains ``needle`` (case-sensitive), unchanged; batch or stream."""
    return lines.where(text.contains(F.col("value"), needle))


def student_table(records: DataFrame, view: str | None = "student", delay: str = "10 seconds",
                  distinct: bool = True) -> DataFrame:
    """The student topic as a typed table with an event-time column.

    Copies of one record (same topic, partition and offset) count once, on a stream
    those that land within a day; values that are not JSON objects are filtered out.
    A stream has one watermark. With ``distinct`` it is on arrival, to find copies;
    without, copies stay and it trails the event time by ``delay``, for windows over it.
    When ``view`` is given the result is registered for SQL.
    """
    records = records.withColumnRenamed("timestamp", "record_time")
    if distinct:
        records = distinct_stream(records, "record_time") if records.isStreaming else distinct_records(records)
    decoded = decode_json_records(records, STUDENT_FIELDS)
    table = (decoded.where("is_object")
             .withColumn("event_time", event_time_from_text(F.col("ts"), "ms"))
             .select("partition", "offset", "record_time", "id", "name", "password", "age", "ts", "event_time"))
    if not distinct:
        table = table.withWatermark("event_time", delay)
    if view:
        table.createOrReplaceTempView(view)
    return table


def sensor_windows(lines: DataFrame, seconds: int = 5, delay: str = "0 seconds") -> DataFrame:
    """Cars per sensor per tumbling window of arrival time; on a stream, emitted when the window closes."""
    parsed = parse_sensor_lines(lines).where("is_valid").select("received_at", "sensor", "cars")
    if parsed.isStreaming:
        parsed = parsed.withWatermark("received_at", delay)
    return keyed_tumbling_sum(parsed, "sensor", "cars", "received_at", seconds)
