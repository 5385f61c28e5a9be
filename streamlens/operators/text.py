"""Word counts and line relays over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from streamlens.functions.text import space_array, word_array
from streamlens.operators.ordered import running_aggregate, time_bucket
from streamlens.operators.windows import tumbling


def words(lines: DataFrame, value: str = "value", mode: str = "words") -> DataFrame:
    """One row per token: ``words`` normalises, ``space`` splits at single spaces."""
    tokens = word_array(F.col(value)) if mode == "words" else space_array(F.col(value))
    return lines.select("*", F.posexplode(tokens).alias("position", "word"))


def word_count(lines: DataFrame, value: str = "value", mode: str = "space") -> DataFrame:
    """Occurrences of every token over all lines."""
    return words(lines, value, mode).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_word_count(lines: DataFrame, time: str, seconds: int = 5, value: str = "value") -> DataFrame:
    """Occurrences of normalised words per tumbling window of ``time``."""
    return tumbling(words(lines, value, "words"), time, seconds, ["word"], [F.count(F.lit(1)).alias("n")])


def running_word_counts(lines: DataFrame, time: str, value: str = "value",
                        bucket_seconds: int = 10) -> DataFrame:
    """For every token occurrence, that token's count so far in arrival order.

    Buckets are short, since one task counts all that a frequent word has in one.
    """
    tokens = words(lines, value, "space")
    order = [F.col(time), F.col(value), F.col("position")]
    counted = running_aggregate(tokens, ["word"], order, time_bucket(F.col(time), bucket_seconds),
                                F.lit(1), "running", how="sum", inclusive=True)
    return counted.select("word", F.col("running").cast("bigint"))


def count_records(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a named counter of the rows passing through; read it after an action."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias(name)), observation


def contains(value: Column, needle: str) -> Column:
    """Case-sensitive substring test."""
    return value.contains(needle)
