"""Streaming forms of the windowed, keyed and running jobs.

Each one writes the result of a micro-batch as the commit of its batch id, so a
restart goes on where the checkpoint ends and a replayed batch changes nothing.
The tables that they fill are read with the functions beside them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import clicks as ck
from streamlens.operators.delimited import parse_fact_lines, parse_sensor_lines
from streamlens.operators.joins import asof_enrich
from streamlens.operators.ordered import running_aggregate, time_bucket
from streamlens.operators.upsert import current_rows
from streamlens.operators.windows import global_tumbling_sum, tumbling
from streamlens.plans.students import with_accounts
from streamlens.sources.stored import stored
from streamlens.streaming.sinks import read_batches, summed_table, write_batch

TOTALS_SCHEMA = "channel_id STRING, visited BIGINT"
WINDOWS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, channel_id STRING, period STRING, pv BIGINT, uv BIGINT"
SUMS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, total BIGINT"
FACTS_SCHEMA = "received_at TIMESTAMP, key STRING, amount INT"
UPDATES_SCHEMA = "key STRING, value STRING, updated_at TIMESTAMP, seq BIGINT"


def start(df: DataFrame, apply: Callable[[DataFrame, int], object], checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    """Run ``apply`` on every micro-batch; without a trigger, on all that is there now, and stop."""
    return (df.writeStream.outputMode(mode).foreachBatch(lambda batch, batch_id: apply(batch, batch_id) and None)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def distinct_stream(records: DataFrame, time: str, within: str = "1 day") -> DataFrame:
    """Topic records, each once: copies that land again within the given time are dropped, in later batches too."""
    return records.withWatermark(time, within).dropDuplicatesWithinWatermark(list(ck.TOPIC_KEY))


def start_channel_visits(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the visits of every channel: a batch writes the new total of each channel that it changes."""
    decoded = ck.decode_envelopes(records.withColumnRenamed("timestamp", "record_time")).where("is_valid")
    totals = ck.channel_visits(distinct_stream(decoded.select(*ck.TOPIC_KEY, "record_time", "channel_id", "count"), "record_time"))
    return start(totals, lambda batch, batch_id: write_batch(batch, table, batch_id), checkpoint, trigger, "update")


def channel_totals(spark: SparkSession, table: str) -> DataFrame:
    """The last total of every channel."""
    return current_rows(read_batches(spark, table, TOTALS_SCHEMA), ["channel_id"], ["batch_id"]).drop("batch_id")


def start_windowed_pv_uv(flagged: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                         seconds: int = 10, delay: str = "5 seconds") -> StreamingQuery:
    """Page views and new visitors per window of event time, channel and period.

    ``flagged`` is a stream of wide clicks. A window is written once, when the
    watermark has passed its end; clicks that arrive later are dropped.
    """
    periods = F.array(*[F.struct(F.col(label).alias("period"), F.col(flag).alias("flag"))
                        for label, flag in zip(ck.PERIOD_COLUMNS, ("is_hour_new", "is_day_new", "is_month_new"))])
    rows = (flagged.select(F.timestamp_millis("timestamp").alias("event_time"), "channel_id", periods.alias("periods"))
            .withWatermark("event_time", delay).select("event_time", "channel_id", F.inline("periods")))
    sums = tumbling(rows, "event_time", seconds, ["channel_id", "period"],
                    [F.count("*").alias("pv"), F.sum("flag").cast("bigint").alias("uv")])
    return start(sums, lambda batch, batch_id: write_batch(batch, table, batch_id), checkpoint, trigger)


def windowed_pv_uv_table(spark: SparkSession, table: str) -> DataFrame:
    """The PV/UV table that the closed windows add up to."""
    return summed_table(spark, table, ["channel_id", "period"], ["pv", "uv"], WINDOWS_SCHEMA)


def start_global_windows(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = {"processingTime": "20 seconds"},
                         seconds: int = 20) -> StreamingQuery:
    """Cars of all sensors per window of arrival; fires every 20 seconds and adds what has come since."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        cars = parse_sensor_lines(batch).where("is_valid")
        write_batch(global_tumbling_sum(cars, "cars", "received_at", seconds), table, batch_id)

    return start(lines, apply, checkpoint, trigger)


def global_totals(spark: SparkSession, table: str) -> DataFrame:
    """Every window with the running total of all cars up to its end."""
    sums = summed_table(spark, table, ["window_start", "window_end"], ["total"], SUMS_SCHEMA)
    running = running_aggregate(sums, [], [F.col("window_start")], time_bucket(F.col("window_start"), 86_400), F.col("total"), "running")
    return running.select("window_start", "window_end", F.lit(1).alias("sen"), F.col("running").cast("bigint").alias("total"))


def apply_enrich_batch(facts: DataFrame, updates: DataFrame, batch_id: int, table: str) -> None:
    """Add to each fact of a batch the value of its key in force when it arrived.

    Of earlier batches only each key's last value counts, and it was in force
    before anything in this batch. Facts it cannot be added to go to a table of their own.
    """
    spark = facts.sparkSession
    known = read_batches(spark, f"{table}/values", UPDATES_SCHEMA).where(F.col("batch_id") < batch_id)
    known = current_rows(known, ["key"], ["updated_at", "seq"]).drop("batch_id")
    before = known.withColumn("updated_at", F.timestamp_seconds(F.lit(0)))
    valid = parse_fact_lines(facts).where("is_valid").select("received_at", "key", "amount")
    enriched, rejected = asof_enrich(valid, updates.unionByName(before))
    write_batch(enriched, f"{table}/facts", batch_id)
    write_batch(rejected, f"{table}/rejected", batch_id)
    last = current_rows(updates.unionByName(known), ["key"], ["updated_at", "seq"])
    write_batch(last.join(updates.select("key").distinct(), "key", "left_semi"), f"{table}/values", batch_id)


def start_keyed_enrich(facts: DataFrame, updates: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Enrich a stream of fact lines from a stream of value updates; later updates change no earlier output."""
    def rows(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select(F.struct(*columns).alias(columns[0]))

    columns = ["key", "value", "updated_at", "seq"]
    both = rows(facts, ["received_at", "value"]).unionByName(rows(updates, columns), allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_enrich_batch(batch.where("received_at IS NOT NULL").select("received_at.*"),
                           batch.where("key IS NOT NULL").select("key.*"), batch_id, table)

    return start(both, apply, checkpoint, trigger)


def enriched_facts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, f"{table}/facts", FACTS_SCHEMA).drop("batch_id")


class Lookup:
    """A lookup table for a running stream, loaded again once it is older than ``seconds``."""

    def __init__(self, load: Callable[[], DataFrame], seconds: float = 600, clock: Callable[[], float] = time.monotonic):
        self.load, self.seconds, self.clock = load, seconds, clock
        self.loaded_at, self.rows = 0.0, None

    def current(self) -> DataFrame:
        """The table as it was when last loaded, kept in the shared folder."""
        if self.rows is None or self.clock() - self.loaded_at >= self.seconds:
            self.loaded_at, self.rows = self.clock(), stored(self.load(), "lookup")
        return self.rows


def start_account_lookup(students: DataFrame, accounts: Lookup, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each student record with its account as last loaded."""
    return start(students, lambda batch, batch_id: write_batch(with_accounts(batch, accounts.current()), table, batch_id), checkpoint, trigger)
