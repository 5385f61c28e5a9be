"""Fact enrichment jobs: ``key:amount`` lines against a key -> value dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.times import day_label
from streamlens.operators.delimited import invalid_rows, parse_fact_lines, valid_rows
from streamlens.operators.joins import asof_enrich, broadcast_enrich, latest_per_key
from streamlens.sources.quarantine import set_aside
from streamlens.sources.tables import read_table

FACT_COLUMNS = ["received_at", "key", "amount"]


def parsed_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fact_lines(read_table(spark, data_dir, "fact_lines"))


def fact_lines_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid fact lines as (received_at, key, amount); repeated lines stay, the rest is set aside."""
    set_aside(fact_quarantine(spark, data_dir), "fact-lines", quarantine)
    return valid_rows(parsed_fact_lines(spark, data_dir), FACT_COLUMNS)


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_rows(parsed_fact_lines(spark, data_dir), ["received_at", "value"])


def dim_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_updates")


def dim_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every dimension key: its update with the greatest seq, taken whole."""
    return latest_per_key(dim_updates(spark, data_dir)).select("key", "value", "updated_at", "updates")


def dim_snapshot_as_of(spark: SparkSession, data_dir: str, instant: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """The dimension as it stood at an instant: each key's last update by then, taken whole."""
    known = dim_updates(spark, data_dir).where(F.col("updated_at") <= F.lit(instant).cast("timestamp"))
    last = F.max_by(F.struct("value", "updated_at"), F.struct("updated_at", "seq"))
    return known.groupBy("key").agg(last.alias("last")).select("key", "last.*")


def broadcast_enrich_facts(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Facts plus the latest integer dimension value of their key; facts it cannot be added to are set aside."""
    dim = latest_per_key(dim_updates(spark, data_dir).select("key", "value", "seq")).select("key", "value")
    enriched, rejected = broadcast_enrich(fact_lines_parse(spark, data_dir), dim)
    set_aside(rejected, "enriched-facts", quarantine)
    return enriched.select(*FACT_COLUMNS)


def keyed_broadcast(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Facts plus the dimension value in force when each fact arrived; facts it cannot be added to are set aside."""
    enriched, rejected = asof_enrich(fact_lines_parse(spark, data_dir), dim_updates(spark, data_dir))
    set_aside(rejected, "keyed-facts", quarantine)
    return enriched.select(*FACT_COLUMNS)


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys no dimension row names, with their fact count and amount."""
    known = dim_updates(spark, data_dir).select("key").distinct()
    facts = fact_lines_parse(spark, data_dir).join(known, "key", "left_anti")
    return facts.groupBy("key").agg(F.count(F.lit(1)).alias("facts"),
                                    F.sum("amount").cast("bigint").alias("total_amount"))


def enriched_amount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per key of the amounts enriched as of arrival."""
    rows = keyed_broadcast(spark, data_dir).withColumn(
        "day", day_label(F.unix_millis("received_at"), pattern="yyyy-MM-dd"))
    return rows.groupBy("key", "day").agg(F.count(F.lit(1)).alias("facts"),
                                          F.sum("amount").cast("bigint").alias("total"))
