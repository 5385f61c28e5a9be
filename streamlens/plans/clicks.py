"""Jobs over the click topic: ingest, wide rows, flags, visits and PV/UV.

All of them start from the distinct, valid clicks of the topic (see
``operators.clicks``) and differ in what they aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.numbers import strict_int
from streamlens.functions.times import MS_PER_DAY, day_label, hour_label, period_labels
from streamlens.operators import clicks as ck
from streamlens.operators.ordered import last_known, millis_bucket, previous_row, running_aggregate, time_bucket
from streamlens.session import run_folder
from streamlens.sources.quarantine import set_aside
from streamlens.sources.stored import stored
from streamlens.sources.tables import read_table

# Arrival-order work is split into buckets of this many seconds of record time.
ARRIVAL_BUCKET_SECONDS = 3600
# Totals over a whole channel or topic take shorter ones, since all its rows of a bucket share a task.
TOTAL_BUCKET_SECONDS = 10

# Decoded columns a job needs: flags in arrival order, and user/channel/time only.
FLAG_INPUT = [*ck.ARRIVAL, "channel_id", "user_id", "timestamp"]
REJECT_COLUMNS = ["topic", "partition", "offset", "record_time", "value"]
USER_TIME = ["channel_id", "user_id", "timestamp"]

WIDE_COLUMNS = ["partition", "offset", *ck.CLICK_COLUMNS, "count", "timestamp", "address",
                "year_month", "year_month_day", "year_month_day_hour", *ck.FLAG_COLUMNS]


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def clicks(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid clicks of the topic, with only ``columns`` if given."""
    return ck.valid_clicks(click_records(spark, data_dir), columns)


def click_topic_ingest(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decoded clicks: one row per distinct (partition, offset) whose value decodes; the rest is set aside."""
    records = stored(ck.sorted_records(click_records(spark, data_dir)), "click-topic")
    set_aside(records.where("NOT is_valid").select(*REJECT_COLUMNS), "clicks", quarantine)
    return records.where("is_valid").select(*ck.DECODED_COLUMNS)


def settled(df: DataFrame) -> DataFrame:
    """Store decoded clicks before order-dependent work.

    The ordered operators read their input in two branches (rows and
    per-bucket summaries); reading files there keeps the JSON decode to one pass.
    """
    return stored(df, "clicks")


def flagged_clicks(spark: SparkSession, data_dir: str, tz: str = "UTC",
                   columns: list[str] | None = None) -> DataFrame:
    """Wide clicks with new-visitor flags in arrival order."""
    wide = ck.widen_clicks(settled(clicks(spark, data_dir, columns)), tz)
    bucket = time_bucket(F.col("record_time"), ARRIVAL_BUCKET_SECONDS)
    return ck.visitor_flags(wide, bucket=bucket)


def click_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-column wide row: click fields, address, labels and flags."""
    return flagged_clicks(spark, data_dir).select(*WIDE_COLUMNS)


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user:channel row key, the event time of the last click to arrive."""
    return ck.last_visit(clicks(spark, data_dir, [*ck.ARRIVAL, "user_id", "channel_id", "timestamp"]))


def channel_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """True total visits per channel."""
    return ck.channel_visits(clicks(spark, data_dir, ["channel_id", "count"]))


def channel_pvuv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: pv and uv per channel and hour/day/month label, flags in arrival order."""
    flagged = flagged_clicks(spark, data_dir, columns=FLAG_INPUT)
    return ck.channel_pv_uv(flagged).select("channel_id", "period", "pv", "uv")


def channel_period_uv_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """pv and exact distinct users per channel and UTC period label."""
    return ck.period_distinct_users(clicks(spark, data_dir, USER_TIME), "UTC").select("channel_id", "period", "pv", "uv")


def channel_pvuv_local_time(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """As ``channel_period_uv_exact`` with labels in a local time zone."""
    return ck.period_distinct_users(clicks(spark, data_dir, USER_TIME), tz).select("channel_id", "period", "pv", "uv")


def visitor_flags_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-visitor flags with each pair's clicks ordered by event time."""
    wide = ck.widen_clicks(settled(clicks(spark, data_dir, FLAG_INPUT)))
    order, bucket = ck.event_time_order(ARRIVAL_BUCKET_SECONDS)
    flagged = ck.visitor_flags(wide, order=order, bucket=bucket)
    return flagged.select("partition", "offset", "user_id", "channel_id", "timestamp", *ck.FLAG_COLUMNS)


def new_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: visitors, first-time visitors and returning visitors.

    One row per visitor and channel holds the days with clicks, the first of
    which is the day of the first visit.
    """
    day = F.floor(F.col("timestamp") / MS_PER_DAY)
    days = clicks(spark, data_dir, USER_TIME).groupBy("channel_id", "user_id").agg(F.collect_set(day).alias("days"))
    seen = days.select("channel_id", F.array_min("days").alias("first"), F.explode("days").alias("seen"))
    daily = seen.groupBy("channel_id", "seen").agg(
        F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("seen") == F.col("first"), 1)).alias("first_visitors"))
    return daily.select("channel_id", day_label(F.col("seen") * MS_PER_DAY).alias("day"), "visitors", "first_visitors",
                        (F.col("visitors") - F.col("first_visitors")).alias("returning_visitors"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many come back so many days later.

    One row per visitor holds the days with clicks, at most one per calendar
    day, so the clicks are shuffled once, already combined.
    """
    day = F.floor(F.col("timestamp") / 86_400_000).cast("int")
    days = clicks(spark, data_dir, USER_TIME).groupBy("user_id").agg(F.collect_set(day).alias("days"))
    first = F.array_min("days")
    later = days.select(first.alias("first"), F.explode(F.transform("days", lambda d: d - first)).alias("days_after"))
    return (later.groupBy("first", "days_after").agg(F.count("*").alias("visitors"))
            .select(F.date_format(F.date_from_unix_date("first"), "yyyyMMdd").alias("cohort_day"), "days_after", "visitors"))


def click_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions of each visitor on each channel: clicks in event time without a gap above ``gap_ms``."""
    pair = ["user_id", "channel_id"]
    order, bucket = ck.event_time_order(ARRIVAL_BUCKET_SECONDS)
    rows = previous_row(settled(clicks(spark, data_dir, FLAG_INPUT)), pair, order, bucket, F.struct("timestamp"), "previous")
    opens = F.col("previous").isNull() | (F.col("timestamp") - F.col("previous.timestamp") > gap_ms)
    rows = last_known(rows, pair, order, bucket, F.when(opens, F.col("timestamp")), "session_start")
    return (rows.groupBy(*pair, "session_start").agg(F.max("timestamp").alias("session_end"), F.count("*").alias("clicks"))
            .withColumn("duration_ms", F.col("session_end") - F.col("session_start")))


def top_channels_daily(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The channels with the most visits on each day, ranked 1..top."""
    daily = (clicks(spark, data_dir, ["channel_id", "count", "timestamp"])
             .select("channel_id", "count", period_labels(F.col("timestamp"))["year_month_day"].alias("day"))
             .groupBy("day", "channel_id").agg(F.sum("count").cast("bigint").alias("visited")))
    ranked = daily.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("visited"), F.asc("channel_id"))))
    return ranked.where(F.col("rank") <= top).select("day", F.col("rank").cast("int"), "channel_id", "visited")


def channel_visits_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every click, its channel's visit total so far in arrival order."""
    order = [F.col(c) for c in ck.ARRIVAL]
    running = running_aggregate(settled(clicks(spark, data_dir, [*ck.ARRIVAL, "channel_id", "count"])),
                                ["channel_id"], order,
                                time_bucket(F.col("record_time"), TOTAL_BUCKET_SECONDS),
                                F.col("count"), "total", how="sum", inclusive=True)
    return running.select("partition", "offset", "channel_id", "count", F.col("total").cast("bigint"))


def _window_start(ms_col: str, size_ms: int):
    ms = F.col(ms_col)
    return ms - F.pmod(ms, F.lit(size_ms))


def channel_pvuv_windowed(spark: SparkSession, data_dir: str, size_seconds: int = 10) -> DataFrame:
    """pv and flag sums per event-time window, channel and period, read as one batch."""
    size_ms = size_seconds * 1000
    flagged = flagged_clicks(spark, data_dir, columns=FLAG_INPUT).withColumn("_w", _window_start("timestamp", size_ms))
    periods = F.array(
        F.struct(F.col("year_month_day_hour").alias("period"), F.col("is_hour_new").alias("flag")),
        F.struct(F.col("year_month_day").alias("period"), F.col("is_day_new").alias("flag")),
        F.struct(F.col("year_month").alias("period"), F.col("is_month_new").alias("flag")),
    )
    rows = flagged.select("_w", "channel_id", F.inline(periods))
    out = rows.groupBy("_w", "channel_id", "period").agg(
        F.count(F.lit(1)).alias("pv"), F.sum("flag").cast("bigint").alias("uv"))
    return out.select(F.timestamp_millis("_w").alias("window_start"),
                      F.timestamp_millis(F.col("_w") + size_ms).alias("window_end"),
                      "channel_id", "period", "pv", "uv")


def channel_visits_per_minute(spark: SparkSession, data_dir: str, size_seconds: int = 60) -> DataFrame:
    """Visits per channel per event-time minute, late clicks kept."""
    size_ms = size_seconds * 1000
    out = (clicks(spark, data_dir, ["channel_id", "count", "timestamp"])
           .withColumn("_w", _window_start("timestamp", size_ms))
           .groupBy("_w", "channel_id").agg(F.sum("count").cast("bigint").alias("visited")))
    return out.select(F.timestamp_millis("_w").alias("window_start"),
                      F.timestamp_millis(F.col("_w") + size_ms).alias("window_end"), "channel_id", "visited")


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(spark, data_dir, ["partition", "record_time", "timestamp"]).select(
        "partition", (F.unix_millis("record_time") - F.col("timestamp")).alias("delay"))


def click_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay (broker time minus event time) per topic partition."""
    return _delays(spark, data_dir).groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("delay").alias("min_ms"),
        F.avg("delay").alias("avg_ms"), F.max("delay").alias("max_ms"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 delivery delay per partition, exact counts.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    summaries, so no partition's delays are gathered in one place. Its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    out = _delays(spark, data_dir).groupBy("partition").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("partition", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                      F.col("q")[2].alias("p99_ms"))


def late_clicks_by_hour(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Clicks per channel and hour, and those behind the event-time watermark.

    A click's watermark is the greatest event time of all clicks before it in
    arrival order, minus the delay. The running maximum over the single
    global order is computed in time buckets (see ``operators.ordered``).
    """
    order = [F.col(c) for c in ck.ARRIVAL]
    traced = running_aggregate(settled(clicks(spark, data_dir, [*ck.ARRIVAL, "channel_id", "timestamp"])), [], order,
                               time_bucket(F.col("record_time"), TOTAL_BUCKET_SECONDS),
                               F.col("timestamp"), "_seen", how="max", inclusive=False)
    late = (F.col("timestamp") < F.col("_seen") - delay_ms)
    return (traced.select("channel_id", hour_label(F.col("timestamp")).alias("hour"),
                          F.coalesce(late, F.lit(False)).cast("int").alias("_late"))
            .groupBy("channel_id", "hour")
            .agg(F.count(F.lit(1)).alias("clicks"), F.sum("_late").cast("bigint").alias("late_clicks")))


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, gaps, re-landed copies and time range per topic partition."""
    per_offset = (click_records(spark, data_dir)
                  .groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("t0"),
                       F.max("timestamp").alias("t1")))
    out = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.sum(F.col("rows") - 1).cast("bigint").alias("copies"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))
    return out.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                      "copies", "first_time", "last_time")


def approx_channel_uv(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Exact pv and approximate distinct users per channel and day.

    A sketch per group bounds memory however many users a busy channel has. It
    is exact for small groups; beyond, its error is about 1% at this size.
    """
    daily = clicks(spark, data_dir, USER_TIME).select(
        "channel_id", "user_id", period_labels(F.col("timestamp"))["year_month_day"].alias("day"))
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets))
    return daily.groupBy("channel_id", "day").agg(F.count(F.lit(1)).alias("pv"), users.cast("double").alias("uv_estimate"))


def click_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks published back in the envelope wire format."""
    return ck.encode_clicks(clicks(spark, data_dir)).select("partition", "offset", "value")


def click_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records, rejected records and null values per partition."""
    records = click_records(spark, data_dir).withColumn("is_empty", F.col("value").isNull())
    decoded = ck.decode_clicks(records, ["partition", "is_empty", "is_valid"])
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("rejected"),
        F.count(F.when(F.col("is_empty"), 1)).alias("null_values"))


def click_retry_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the producer sent more than once, at different offsets.

    Only a 64-bit hash and the record key are shuffled to find candidate
    values; full values travel only for the records that share a hash with
    another record, and the final grouping is by the exact text.
    """
    records = click_records(spark, data_dir).where(F.col("value").isNotNull())
    hashed = records.select("topic", "partition", "offset", F.xxhash64("value").alias("h"))
    candidates = (hashed.dropDuplicates(["topic", "partition", "offset"])
                  .groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h"))
    kept = (records.withColumn("h", F.xxhash64("value")).join(candidates, "h", "left_semi")
            .dropDuplicates(["topic", "partition", "offset"]))
    out = kept.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_offset_time"),
        F.max("timestamp").alias("last_offset_time"))
    return out.where("copies >= 2")


def active_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, distinct users and distinct channels per UTC hour."""
    hourly = clicks(spark, data_dir, USER_TIME).select(hour_label(F.col("timestamp")).alias("hour"), "user_id", "channel_id")
    return hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("channel_id").alias("channels"))


def approx_heavy_visitors(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Visitors who make more than ``share`` of all valid clicks, with their click counts.

    Counts per user are partial aggregates, so the hot visitor is summed on
    every task before the shuffle; the total is a scalar subquery.
    """
    valid = clicks(spark, data_dir, ["user_id"])
    total = valid.select(F.count(F.lit(1))).scalar()
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    return per_user.where(F.col("clicks") > total * F.lit(share))


def clickstream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the streaming click application over the topic table; return its PV/UV table.

    The topic table's folder is read as a file stream from the beginning,
    processed until caught up, and the PV/UV table is read back from the
    committed batches. Running it again with the same ``root`` resumes from
    the checkpoint and changes nothing.
    """
    from streamlens.sources.tables import read_table_stream
    from streamlens.streaming.clickstream import ClickTables, channel_pvuv_table, run_until_caught_up

    root = root or run_folder(spark, "clickstream")
    # One batch holds all that has landed so far, so days are stored together.
    tables = ClickTables(f"{root}/tables", span_seconds=86_400)
    run_until_caught_up(read_table_stream(spark, data_dir, "click_log"), tables, f"{root}/checkpoints")
    return channel_pvuv_table(spark, tables)


def pvuv_compaction(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fold the PV/UV table's delta folders, one per batch, into one snapshot, and read the table from it.

    A delta that a replayed batch wrote again counts once. Batches that commit
    later are read on top of the snapshot.
    """
    from streamlens.streaming.clickstream import PVUV_SCHEMA
    from streamlens.streaming.sinks import commit_batches, compact_batches, summed, summed_table

    path = path or run_folder(spark, "channel-pvuv")
    key, amounts = ["channel_id", "period"], ["pv", "uv"]
    deltas = read_table(spark, data_dir, "pvuv_deltas").dropDuplicates(["batch_id", *key])
    made = commit_batches(deltas.select("batch_id", *key, *amounts), path)
    compact_batches(spark, path, PVUV_SCHEMA, summed(key, amounts), made=made)
    return summed_table(spark, path, key, amounts, PVUV_SCHEMA)


def stream_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the topic as a stream and return the counters that it keeps for each hour of arrival."""
    from streamlens.sources.tables import read_table_stream
    from streamlens.streaming.metrics import click_metrics, start_click_metrics

    root = root or run_folder(spark, "click-metrics")
    start_click_metrics(read_table_stream(spark, data_dir, "click_log"), f"{root}/counters", f"{root}/checkpoint", span_seconds=86_400).awaitTermination()
    return click_metrics(spark, f"{root}/counters")


def peak_concurrent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the most visitors present at the same moment, and when that was first so.

    Of overlapping visits of one visitor, each counts only from where the earlier
    ones end, so a visitor is never counted twice. Arrivals less departures, summed
    up in time, are those present.
    """
    pair = ["user_id", "channel_id"]
    visits = clicks(spark, data_dir, [*pair, "entry_time", "leave_time"]).select(
        *pair, strict_int(F.col("entry_time"), 64).alias("entry"), strict_int(F.col("leave_time"), 64).alias("leave"))
    visits = running_aggregate(settled(visits.where("entry < leave")), pair, [F.col("entry"), F.col("leave")],
                               millis_bucket(F.col("entry"), ARRIVAL_BUCKET_SECONDS), F.col("leave"), "left", how="max", inclusive=False)
    visits = visits.withColumn("entry", F.greatest("entry", "left")).where("entry < leave")
    moves = F.inline(F.array(F.struct(F.col("entry").alias("time"), F.lit(1).alias("change")), F.struct(F.col("leave").alias("time"), F.lit(-1).alias("change"))))
    changes = settled(visits.select("channel_id", moves).groupBy("channel_id", "time").agg(F.sum("change").alias("change")))
    present = running_aggregate(changes, ["channel_id"], [F.col("time")], millis_bucket(F.col("time"), ARRIVAL_BUCKET_SECONDS), F.col("change"), "present")
    peak = present.groupBy("channel_id").agg(F.max(F.struct("present", (-F.col("time")).alias("earlier"))).alias("peak"))
    return peak.select("channel_id", F.col("peak.present").alias("peak_visitors"), (-F.col("peak.earlier")).alias("peak_time"))


def trending_products(spark: SparkSession, data_dir: str, hours: int = 24, top: int = 10) -> DataFrame:
    """The products with the most distinct visitors in the ``hours`` before each full UTC hour.

    A visitor stays in a product's windows until ``hours`` after their last click
    on it, so the number of visitors is that of arrivals less departures. No
    click is copied into each window that covers it.
    """
    hour = F.floor(F.col("timestamp") / 3_600_000)
    seen = (clicks(spark, data_dir, ["produce_id", "user_id", "timestamp"]).where("produce_id IS NOT NULL")
            .select("produce_id", "user_id", hour.alias("hour")).distinct())
    again = F.lead("hour").over(Window.partitionBy("produce_id", "user_id").orderBy("hour"))
    stays = seen.select("produce_id", (F.col("hour") + 1).alias("first"), F.least(F.col("hour") + hours, again).alias("last"))
    moves = F.inline(F.array(F.struct(F.col("first").alias("hour"), F.lit(1).alias("change")),
                             F.struct((F.col("last") + 1).alias("hour"), F.lit(-1).alias("change"))))
    changes = stays.select("produce_id", moves).groupBy("produce_id", "hour").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy("produce_id").orderBy("hour")
    levels = changes.select("produce_id", "hour", F.sum("change").over(in_time).alias("visitors"), F.lead("hour").over(in_time).alias("next"))
    ends = levels.where("visitors > 0").select("produce_id", "visitors", F.explode(F.sequence("hour", F.col("next") - 1)).alias("hour"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("visitors"), "produce_id"))
    return (ends.withColumn("rank", rank).where(F.col("rank") <= top)
            .select((F.col("hour") * 3_600_000).alias("window_end"), "rank", "produce_id", "visitors"))
