"""Dimension enrichment: latest-value broadcast join and as-of join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import strict_int
from streamlens.operators.ordered import last_known, time_bucket

INT_RANGE = (-(1 << 31), (1 << 31) - 1)


def latest_per_key(updates: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """The last update of every key by ``order``, taken whole, with the number of updates."""
    rest = [c for c in updates.columns if c not in (key,)]
    return (updates.groupBy(key)
            .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_last"), F.count(F.lit(1)).alias("updates"))
            .select(key, "_last.*", "updates"))


def added(amount: Column, value: Column) -> Column:
    """The amount plus the integer written in ``value``; null if that is no 32-bit integer."""
    total = amount.cast("bigint") + strict_int(value)
    return F.when(total.between(*INT_RANGE), total).cast("int")


def broadcast_enrich(facts: DataFrame, dim: DataFrame, key: str = "key") -> tuple[DataFrame, DataFrame]:
    """Add the dimension's integer value to each fact's amount.

    Returns (enriched, quarantined). Facts whose key is not in the dimension
    are dropped; facts whose dimension value or sum is not an integer of 32
    bits are quarantined. A dimension small enough to be sent to every task is
    found by its measured size.
    """
    joined = facts.join(dim.select(key, F.col("value").alias("_dim_value")), key, "inner")
    total = added(F.col("amount"), F.col("_dim_value"))
    enriched = joined.where(total.isNotNull()).withColumn("amount", total)
    rejected = joined.where(total.isNull())
    return enriched.drop("_dim_value"), rejected


def asof_enrich(facts: DataFrame, updates: DataFrame, key: str = "key", fact_time: str = "received_at",
                update_time: str = "updated_at", update_order: str = "seq",
                bucket_seconds: int = 3600) -> tuple[DataFrame, DataFrame]:
    """Enrich each fact with the update of its key in force when it arrived.

    The update in force is the one with the greatest (update_time,
    update_order) not after the fact's time; an update at the same instant
    applies. Facts and updates are merged into one ordered stream per key
    and the last update is carried forward, in time buckets so that hot
    keys are spread over tasks. Returns (enriched, quarantined).
    """
    fact_rows = facts.select(
        F.lit(1).alias("_kind"), F.col(key), F.col(fact_time).alias("_t"), F.lit(None).cast("long").alias("_o"),
        F.struct(*[F.col(c) for c in facts.columns]).alias("_fact"), F.lit(None).cast("string").alias("_v"),
        F.lit(False).alias("_is_update"))
    update_rows = updates.select(
        F.lit(0).alias("_kind"), F.col(key), F.col(update_time).alias("_t"), F.col(update_order).alias("_o"),
        F.lit(None).cast(fact_rows.schema["_fact"].dataType).alias("_fact"), F.col("value").alias("_v"),
        F.lit(True).alias("_is_update"))
    merged = fact_rows.unionByName(update_rows)
    order = [F.col("_t"), F.col("_kind"), F.col("_o")]
    in_force = F.when(F.col("_is_update"), F.struct(F.col("_v").alias("value")))
    carried = last_known(merged, [key], order, time_bucket(F.col("_t"), bucket_seconds), in_force, "_in_force")
    matched = carried.where(~F.col("_is_update") & F.col("_in_force").isNotNull())
    total = added(F.col("_fact.amount"), F.col("_in_force.value"))
    enriched = (matched.where(total.isNotNull())
                .select("_fact.*", total.alias("_total")).withColumn("amount", F.col("_total")).drop("_total"))
    rejected = matched.where(total.isNull()).select("_fact.*", F.col("_in_force.value").alias("dim_value"))
    return enriched, rejected
