"""Partitioned upsert table of person records keyed by uuid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.upsert import current_rows
from streamlens.session import run_folder
from streamlens.sources.tables import read_table
from streamlens.streaming.sinks import commit_batches, compact_batches, read_batches

KEYS = ["partition", "uuid"]
ORDER = ["ts", "batch_id"]
COLUMNS = ["partition", "uuid", "name", "age", "ts"]
SCHEMA = "partition STRING, uuid STRING, name STRING, age INT, ts TIMESTAMP_NTZ"


def person_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current person rows folded directly from the change batches, without writing."""
    return current_rows(read_table(spark, data_dir, "person_changes"), KEYS, ORDER).select(*COLUMNS)


def person_table(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every record in the table at the path."""
    return current_rows(read_batches(spark, path, SCHEMA), KEYS, ORDER).select(*COLUMNS)


def person_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Commit every change batch, then read the table's current state.

    Batches may be committed in any order: the newest ``ts`` wins, then the latest batch.
    """
    path = path or run_folder(spark, "person_table")
    commit_batches(read_table(spark, data_dir, "person_changes"), path, "partition")
    return person_table(spark, path)


def compact_people(spark: SparkSession, path: str, made: list[str] | None = None) -> None:
    """Fold the committed batches into a snapshot of current rows; changes within it can no longer be read one by one."""
    compact_batches(spark, path, SCHEMA, lambda rows: current_rows(rows, KEYS, ORDER), made=made or [])


def changes_after(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """What each batch after ``batch_id`` inserted or updated; all batches without one.

    One row per batch and record whose current row the batch set. A record's
    first batch inserts it; a later one updates it if its greatest ``ts`` is at least that of all batches before.
    """
    rows = read_batches(spark, path, SCHEMA)
    if batch_id is not None:
        rows = rows.join(rows.where(F.col("batch_id") > batch_id).select(*KEYS).distinct(), KEYS, "left_semi")
    latest = current_rows(rows, ["batch_id", *KEYS], ["ts"])
    earlier = F.max("ts").over(Window.partitionBy(*KEYS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    feed = latest.withColumn("earlier", earlier).where("earlier IS NULL OR ts >= earlier")
    change = F.when(F.col("earlier").isNull(), "insert").otherwise("update").alias("change")
    feed = feed.select("batch_id", *KEYS, change, "ts", "name", "age")
    return feed if batch_id is None else feed.where(F.col("batch_id") > batch_id)


def person_change_feed(spark: SparkSession, data_dir: str, after: int | None = None) -> DataFrame:
    """Commit the change batches, then read the table's changes for jobs that follow it."""
    path = run_folder(spark, "person_table")
    commit_batches(read_table(spark, data_dir, "person_changes"), path, "partition")
    return changes_after(spark, path, after)
