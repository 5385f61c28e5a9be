"""Student topic jobs: the typed topic table, windows, wide and relational copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.times import event_time_from_text
from streamlens.operators.clicks import TOPIC_KEY, distinct_records
from streamlens.operators.ordered import running_aggregate, time_bucket
from streamlens.operators.records import decode_json_records
from streamlens.operators.windows import tumbling
from streamlens.sources.quarantine import set_aside
from streamlens.sources.tables import read_table

# Wire fields of a student record and their columns.
STUDENT_FIELDS = (("id", "id", "int"), ("name", "name", "text"), ("password", "password", "text"),
                  ("age", "age", "int"), ("ts", "ts", "text"))
STUDENT_COLUMNS = ["id", "name", "password", "age", "ts"]
TABLE_COLUMNS = ["partition", "offset", *STUDENT_COLUMNS, "event_time"]
ARRIVAL = ("record_time", "partition", "offset")


def decode_students(records: DataFrame) -> DataFrame:
    """Distinct student records decoded; ``is_object`` marks values that are JSON objects."""
    staged = distinct_records(records, TOPIC_KEY).withColumnRenamed("timestamp", "record_time")
    decoded = decode_json_records(staged, STUDENT_FIELDS)
    return decoded.withColumn("event_time", event_time_from_text(F.col("ts"), "ms"))


def student_rows(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    decoded = decode_students(read_table(spark, data_dir, "student_records")).where("is_object")
    return decoded.select(*TABLE_COLUMNS, *(["record_time"] if with_arrival else []))


def student_topic_table(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The student topic as a typed, append-only table with an event-time column; the rest is set aside."""
    set_aside(student_quarantine(spark, data_dir), "student-records", quarantine)
    return student_rows(spark, data_dir)


def student_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_students(read_table(spark, data_dir, "student_records"))
    return decoded.where(~F.col("is_object")).select("partition", "offset", "record_time", "value")


def student_minute_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Records and distinct students per one-minute event-time window, read as one batch."""
    rows = student_rows(spark, data_dir).where(F.col("event_time").isNotNull())
    return tumbling(rows, "event_time", seconds, [],
                    [F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("students")])


def student_late_records(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Records per event-time hour, and those behind the 10-second watermark in arrival order."""
    rows = student_rows(spark, data_dir, with_arrival=True).where(F.col("event_time").isNotNull())
    order = [F.col(c) for c in ARRIVAL]
    traced = running_aggregate(rows, [], order, time_bucket(F.col("record_time"), 10),
                               F.unix_micros("event_time"), "_seen", how="max", inclusive=False)
    late = F.unix_micros("event_time") < F.col("_seen") - delay_seconds * 1_000_000
    traced = traced.withColumn("_late", F.coalesce(late, F.lit(False)).cast("int"))
    out = tumbling(traced, "event_time", 3600, [],
                   [F.count(F.lit(1)).alias("records"), F.sum("_late").cast("bigint").alias("late_records")])
    return out.select("window_start", "records", "late_records")


def student_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id; each field of the family is its last non-null value in arrival order."""
    rows = student_rows(spark, data_dir, with_arrival=True).where(F.col("id").isNotNull())
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in STUDENT_COLUMNS]
    cells = rows.groupBy(F.col("id").alias("rowkey")).agg(*last)
    return cells.select("rowkey", F.struct(*STUDENT_COLUMNS).alias("cf"))


def student_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id holding its last record in arrival order, nulls included."""
    rows = student_rows(spark, data_dir, with_arrival=True).where(F.col("id").isNotNull())
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*STUDENT_COLUMNS), order).alias("_r"))
    return latest.select("_r.*")


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student record with its account's name, age and status, or nulls."""
    return with_accounts(student_rows(spark, data_dir), read_table(spark, data_dir, "accounts"))


def with_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Student records joined to the accounts of their ids."""
    accounts = accounts.select(
        F.col("id").alias("_account_id"), F.col("name").alias("account_name"),
        F.col("age").alias("account_age"), F.col("status").alias("account_status"))
    joined = rows.join(accounts, F.col("id").cast("bigint") == F.col("_account_id"), "left")
    return joined.select("partition", "offset", "id", "name", "account_name", "account_age", "account_status")
