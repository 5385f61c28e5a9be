"""Tumbling windows over a time column, batch and streaming alike.

Windows are half-open, aligned to the epoch, and empty windows give no
row. In batch the window start is integer arithmetic on microseconds; on a
stream the same function uses Spark's ``window`` so the state store and
watermark apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(ts: Column, seconds: int) -> Column:
    size = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def tumbling(df: DataFrame, time: str, seconds: int, keys: Sequence[str | Column],
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per (window, keys); returns window_start, window_end, keys, aggregates."""
    if df.isStreaming:
        grouped = df.groupBy(F.window(time, f"{seconds} seconds").alias("_w"), *keys).agg(*aggs)
        return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                              *[c for c in grouped.columns if c != "_w"])
    staged = df.withColumn("_ws", window_start(F.col(time), seconds))
    grouped = staged.groupBy("_ws", *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "_ws"]
    return grouped.select(F.col("_ws").alias("window_start"),
                          (F.col("_ws") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"), *rest)


def keyed_tumbling_sum(df: DataFrame, key: str, value: str, time: str, seconds: int = 5,
                       out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and tumbling window of ``time``."""
    return tumbling(df, time, seconds, [key], [F.sum(value).cast("bigint").alias(out)])


def global_tumbling_sum(df: DataFrame, value: str, time: str, seconds: int = 20,
                        out: str = "total") -> DataFrame:
    """Sum of ``value`` per tumbling window over all keys."""
    return tumbling(df, time, seconds, [], [F.sum(value).cast("bigint").alias(out)])
