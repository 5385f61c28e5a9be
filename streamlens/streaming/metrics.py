"""Counters of running streams, stored where they can be read while the stream goes on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (QueryIdleEvent, QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent,
                                            StreamingQueryListener)

from streamlens.operators import clicks as ck
from streamlens.operators.ordered import running_aggregate, time_bucket
from streamlens.sources.stored import stored
from streamlens.streaming.jobs import start
from streamlens.streaming.sinks import read_batches, read_spans, write_batch, write_spans

KEY_SCHEMA = "topic STRING, partition INT, offset BIGINT"
HOURS_SCHEMA = "span BIGINT, rows_read BIGINT, decoded BIGINT, rejected BIGINT, latest BIGINT"
PROGRESS_SCHEMA = "name STRING, rows_read BIGINT, watermark STRING, counters MAP<STRING, STRING>"


class ProgressTable(StreamingQueryListener):
    """Stores each finished batch's row count, watermark and named counters.

    Add it with ``spark.streams.addListener``. Counters are those that the stream
    names with ``DataFrame.observe``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        counters = {f"{name}.{key}": str(value) for name, row in progress.observedMetrics.items() for key, value in row.asDict().items()}
        row = (progress.name, progress.numInputRows, progress.eventTime.get("watermark"), counters)
        write_batch(self.spark.createDataFrame([row], PROGRESS_SCHEMA), f"{self.path}/{progress.id}", progress.batchId)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass

    def read(self, query: StreamingQuery) -> DataFrame:
        """What is known of a query's batches."""
        return read_batches(self.spark, f"{self.path}/{query.id}", PROGRESS_SCHEMA)


def apply_metrics_batch(records: DataFrame, batch_id: int, table: str, span_seconds: int = 3600) -> None:
    """Count a batch's records by hour of arrival; those that an earlier batch has seen are copies."""
    spark = records.sparkSession
    hour = time_bucket(F.col("record_time"), 3600)
    rows = stored(ck.decode_envelopes(records.withColumnRenamed("timestamp", "record_time"))
                  .select(*ck.TOPIC_KEY, "is_valid", F.when(F.col("is_valid"), F.col("timestamp")).alias("timestamp"),
                          hour.alias("hour"), time_bucket(F.col("record_time"), span_seconds).alias("span")), "metrics-batch")
    spans = [r[0] for r in rows.select("span").distinct().collect()]
    known = read_spans(spark, f"{table}/seen", KEY_SCHEMA, spans, batch_id)
    new = stored(rows.dropDuplicates(list(ck.TOPIC_KEY)).join(known, list(ck.TOPIC_KEY), "left_anti"), "metrics-new")
    write_spans(new.select(*ck.TOPIC_KEY, "span"), f"{table}/seen", batch_id)
    decoded = new.groupBy("hour").agg(F.count_if("is_valid").alias("decoded"), F.count_if(~F.col("is_valid")).alias("rejected"),
                                      F.max("timestamp").alias("latest"))
    counts = rows.groupBy("hour").agg(F.count("*").alias("rows_read")).join(decoded, "hour", "left").na.fill(0, ["decoded", "rejected"])
    write_batch(counts.withColumnRenamed("hour", "span"), f"{table}/hours", batch_id)


def start_click_metrics(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, span_seconds: int = 3600) -> StreamingQuery:
    """Keep counters of the click topic; the rows that a batch reads are also counted under the name ``clicks``."""
    named = records.observe("clicks", F.count("*").alias("rows_read"), F.count("value").alias("values"))
    return start(named, lambda batch, batch_id: apply_metrics_batch(batch, batch_id, table, span_seconds), checkpoint, trigger)


def click_metrics(spark: SparkSession, table: str) -> DataFrame:
    """Per hour of arrival: rows, copies, decoded and rejected records, and how far event time has come."""
    hours = read_batches(spark, f"{table}/hours", HOURS_SCHEMA).groupBy("span").agg(
        *[F.sum(c).alias(c) for c in ("rows_read", "decoded", "rejected")], F.max("latest").alias("latest"))
    hours = running_aggregate(hours, [], [F.col("span")], F.floor(F.col("span") / 24), F.col("latest"), "latest_event_time", how="max")
    return hours.select(F.timestamp_seconds(F.col("span") * 3600).alias("hour_start"), "rows_read",
                        (F.col("rows_read") - F.col("decoded") - F.col("rejected")).alias("copies"), "decoded", "rejected", "latest_event_time")
