"""User-action jobs: decode JSON lines from rolled files, watermarks and minute counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.times import dated
from streamlens.operators.ordered import running_aggregate
from streamlens.operators.records import decode_json_records
from streamlens.operators.windows import tumbling
from streamlens.session import run_folder
from streamlens.sources.files import read_lines, read_lines_stream
from streamlens.sources.quarantine import set_aside
from streamlens.sources.tables import read_table

# Wire fields of an action line and their columns.
ACTION_FIELDS = (("userId", "user_id", "text"), ("opt", "opt", "text"), ("ts", "ts", "bigint"))
ACTION_COLUMNS = ["file", "line", "user_id", "opt", "ts", "event_time"]


def decode_actions(lines: DataFrame) -> DataFrame:
    """Decode action lines; valid lines are JSON objects whose ``ts`` is a time up to the year 9999."""
    decoded = decode_json_records(lines, ACTION_FIELDS)
    return (decoded.withColumn("is_valid", F.col("is_object") & dated(F.col("ts")).isNotNull())
            .withColumn("event_time", F.timestamp_millis(dated(F.col("ts")))))


def action_lines_decode(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decoded actions, one row per line whose value decodes; the rest is set aside."""
    set_aside(action_quarantine(spark, data_dir), "action-lines", quarantine)
    return decode_actions(read_table(spark, data_dir, "action_lines")).where("is_valid").select(*ACTION_COLUMNS)


def action_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return (decode_actions(read_table(spark, data_dir, "action_lines"))
            .where(~F.col("is_valid")).select("file", "line", "value"))


def action_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """Each action beside the watermark (greatest earlier ts minus the delay) and a late mark.

    Arrival order is (file, line). The running maximum is computed per file
    first and carried across files, so no single task orders every action.
    """
    actions = action_lines_decode(spark, data_dir)
    traced = running_aggregate(actions, [], [F.col("file"), F.col("line")], F.col("file"),
                               F.col("ts"), "_seen", how="max", inclusive=False)
    watermark = F.col("_seen") - delay_ms
    return traced.select("file", "line", "user_id", "opt", "ts", watermark.alias("watermark"),
                         F.coalesce(F.col("ts") < watermark, F.lit(False)).alias("is_late"))


def action_minute_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Actions per option and one-minute event-time window, read as one batch."""
    return tumbling(action_lines_decode(spark, data_dir), "event_time", seconds, ["opt"],
                    [F.count(F.lit(1)).alias("n")])


def stream_minute_counts(actions: DataFrame, delay: str = "1 minute", seconds: int = 60) -> DataFrame:
    """Streaming form of the minute counts: append mode behind an event-time watermark.

    A window is emitted once the watermark passes its end; actions that
    arrive after their window closed are dropped.
    """
    return tumbling(actions.withWatermark("event_time", delay), "event_time", seconds, ["opt"],
                    [F.count(F.lit(1)).alias("n")])


def decode_action_stream(lines: DataFrame) -> DataFrame:
    """Decoded actions of a stream of raw lines (no file or line position)."""
    return decode_actions(lines).where("is_valid").select("user_id", "opt", "ts", "event_time")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the rolled action files, unparsed."""
    return read_lines(spark, path)


def late_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    """Minute counts of a folder of action files, read as a stream, oldest file first.

    Each file is one batch. An action is dropped if its window closed in an
    earlier batch; windows still open after the last file are not counted yet.
    """
    folder = run_folder(spark, "minute-counts")
    counts = stream_minute_counts(decode_action_stream(read_lines_stream(spark, path, max_files_per_trigger=1)))
    (counts.writeStream.format("parquet").option("path", f"{folder}/counts").option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(counts.schema).parquet(f"{folder}/counts")
