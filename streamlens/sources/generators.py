"""Repeatable random rows.

Values come from a 64-bit hash of (seed, row id, field), so the same seed
and row ids give the same values under any partitioning and on any retry
of a task; there is no generator state to lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FRACTION_BITS = 2 ** 52


def uniform_int(seed: int, row_id: Column, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both included."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(field))
    return F.lit(low) + F.pmod(h, F.lit(high - low + 1))


def uniform_open(seed: int, row_id: Column, field: str, low: float, high: float) -> Column:
    """Uniform double strictly between low and high."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(field))
    unit = (F.pmod(h, F.lit(_FRACTION_BITS)).cast("double") + 0.5) / float(_FRACTION_BITS)
    return F.lit(low) + unit * F.lit(high - low)


def now_millis() -> Column:
    return F.unix_millis(F.current_timestamp())


def random_orders(rows: DataFrame, row_id: str, seed: int) -> DataFrame:
    """One random order per input row: id and user in 1..100000, amount in (1, 1000)."""
    rid = F.col(row_id)
    return rows.select(
        uniform_int(seed, rid, "id", 1, 100_000).cast("int").alias("id"),
        uniform_int(seed, rid, "user_id", 1, 100_000).cast("bigint").alias("user_id"),
        uniform_open(seed, rid, "total_amount", 1.0, 1000.0).alias("total_amount"),
        now_millis().alias("create_time"))


def random_actions(rows: DataFrame, row_id: str, seed: int) -> DataFrame:
    """One random user action per input row: user '0'-'4', option '0'-'2', creation time."""
    rid = F.col(row_id)
    return rows.select(
        uniform_int(seed, rid, "user_id", 0, 4).cast("string").alias("user_id"),
        uniform_int(seed, rid, "opt", 0, 2).cast("string").alias("opt"),
        now_millis().alias("ts"))


def sequence_users(spark: SparkSession, start: int, end: int, seed: int) -> DataFrame:
    """Users from the numbers start..end taken two per row: (start, start+1), (start+2, start+3), ...

    A trailing single number is left out. Age is uniform in 1..100 and sex in 0..1.
    """
    ids = spark.range(start, end, 2).where(F.col("id") + 1 <= end)
    rid = F.col("id")
    return ids.select(
        rid.cast("int").alias("id"), (rid + 1).cast("bigint").alias("user_id"),
        uniform_int(seed, rid, "age", 1, 100).cast("int").alias("age"),
        uniform_int(seed, rid, "sex", 0, 1).cast("int").alias("sex"))
