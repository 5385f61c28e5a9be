"""Log line jobs: the success relay and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import text
from streamlens.operators.windows import tumbling
from streamlens.sources.tables import read_table

RELAY_NEEDLE = "success"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def filter_relay(spark: SparkSession, data_dir: str, needle: str = RELAY_NEEDLE) -> DataFrame:
    """Log lines containing ``needle`` (case-sensitive), passed on unchanged."""
    return (log_lines(spark, data_dir).where(text.contains(F.col("value"), needle))
            .select("received_at", "host", "value"))


def relay_counts_by_host(spark: SparkSession, data_dir: str, needle: str = RELAY_NEEDLE) -> DataFrame:
    """Lines and relayed lines per host and UTC hour."""
    lines = log_lines(spark, data_dir).withColumn("_hit", text.contains(F.col("value"), needle).cast("int"))
    out = tumbling(lines, "received_at", 3600, ["host"],
                   [F.count(F.lit(1)).alias("lines"), F.sum("_hit").cast("bigint").alias("success_lines")])
    return out.select("host", "window_start", "lines", "success_lines")


def socket_word_count(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Normalised words per 5-second window of arrival time."""
    return text.windowed_word_count(log_lines(spark, data_dir), "received_at", seconds)


def metrics_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens over all lines; the lines entering the split are counted."""
    observed, _ = text.count_records(log_lines(spark, data_dir), "lines_in")
    return text.word_count(observed, mode="space")


def word_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token occurrence with its running count in arrival order."""
    return text.running_word_counts(log_lines(spark, data_dir), "received_at")
