"""Sensor line jobs: parse ``sensor,cars`` lines and total cars per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.delimited import invalid_rows, parse_sensor_lines, valid_rows
from streamlens.operators.ordered import running_aggregate, time_bucket
from streamlens.operators.windows import global_tumbling_sum, keyed_tumbling_sum
from streamlens.sources.quarantine import set_aside
from streamlens.sources.tables import read_table


def parsed_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))


def sensor_lines_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid sensor lines as (received_at, sensor, cars); repeated lines stay, the rest is set aside."""
    set_aside(sensor_quarantine(spark, data_dir), "sensor-lines", quarantine)
    return valid_rows(parsed_sensor_lines(spark, data_dir), ["received_at", "sensor", "cars"])


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines that do not parse."""
    return invalid_rows(parsed_sensor_lines(spark, data_dir), ["received_at", "value"])


def sensor_window(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Cars per sensor in tumbling windows of arrival time."""
    return keyed_tumbling_sum(sensor_lines_parse(spark, data_dir), "sensor", "cars", "received_at", seconds)


def global_window_sums(spark: SparkSession, data_dir: str, seconds: int = 20) -> DataFrame:
    """Cars over all sensors per tumbling window, each window on its own."""
    return global_tumbling_sum(sensor_lines_parse(spark, data_dir), "cars", "received_at", seconds)


def global_window_running(spark: SparkSession, data_dir: str, seconds: int = 20) -> DataFrame:
    """Cars over all sensors per window as a running total that never resets.

    The running sum runs over one row per window, split by day so that even
    a long history is not ordered on one task.
    """
    per_window = global_window_sums(spark, data_dir, seconds)
    running = running_aggregate(per_window, [], [F.col("window_start")],
                                time_bucket(F.col("window_start"), 86_400), F.col("total"),
                                "_running", how="sum", inclusive=True)
    return running.select("window_start", "window_end", F.lit(1).alias("sen"),
                          F.col("_running").cast("bigint").alias("total"))
