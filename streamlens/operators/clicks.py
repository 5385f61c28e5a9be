"""Click records: decode, widen, flag, and aggregate per channel and period.

A click record is a topic record whose value is an envelope
``{"count": N, "timeStamp": MS, "message": ...}``. ``message`` is a JSON
string holding the click object, or the object itself. Decoding is bound to
fixed schemas and never inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.numbers import DIGITS_PATTERN
from streamlens.functions.text import with_object
from streamlens.functions.times import dated, period_labels
from streamlens.operators.ordered import millis_bucket, previous_row, time_bucket

# Wire names of the click object's fields and the column names used here.
CLICK_FIELDS = (
    ("channelID", "channel_id"),
    ("categoryID", "category_id"),
    ("produceID", "produce_id"),
    ("country", "country"),
    ("province", "province"),
    ("city", "city"),
    ("network", "network"),
    ("source", "source"),
    ("browserType", "browser_type"),
    ("entryTime", "entry_time"),
    ("leaveTime", "leave_time"),
    ("userID", "user_id"),
)
CLICK_COLUMNS = [name for _, name in CLICK_FIELDS]

# Every field is read as text: a JSON number reads as its digits, so 12 and
# "12" decode alike, and an object reads as its JSON text.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("count", T.StringType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("message", T.StringType()),
])
CLICK_SCHEMA = T.StructType([T.StructField(wire, T.StringType()) for wire, _ in CLICK_FIELDS])

# Arrival order of topic records.
ARRIVAL = ("record_time", "partition", "offset")
TOPIC_KEY = ("topic", "partition", "offset")

DECODED_COLUMNS = ["partition", "offset", "record_time", "count", "timestamp", *CLICK_COLUMNS]
PERIOD_COLUMNS = ("year_month_day_hour", "year_month_day", "year_month")
FLAG_COLUMNS = ("is_new", "is_hour_new", "is_day_new", "is_month_new")


def json_integer(raw: Column, text: Column, field: str, bits: int = 64) -> Column:
    """An integer field of a JSON object: a JSON integer number or a string of digits.

    ``text`` is the field read as text. Digits are accepted whether quoted or
    not. A leading '-' is accepted only from a JSON number, which a typed
    read of the same field tells apart from a quoted string; that second
    read runs only for the rare negative candidates.
    """
    spark_type = T.LongType() if bits == 64 else T.IntegerType()
    typed = F.from_json(raw, T.StructType([T.StructField(field, spark_type)]))[field]
    return (F.when(text.rlike(DIGITS_PATTERN), text.try_cast(spark_type.simpleString()))
             .when(text.rlike(r"^-[0-9]+\z"), typed))


def decode_envelopes(records: DataFrame, value: str = "value", columns: Sequence[str] = CLICK_COLUMNS) -> DataFrame:
    """Decode every record; adds the click columns and a boolean ``is_valid``.

    Of the click object only the fields for ``columns``, and those that make it valid, are read.

    A record is valid when its value is a JSON object whose ``count`` and
    ``timeStamp`` are integers, the latter a time up to the year 9999, and whose click has non-null ``channelID`` and
    ``userID``. Invalid records keep their row so they can be quarantined.
    """
    raw = F.col(value)
    staged = with_object(records, value, ENVELOPE_SCHEMA, "_env")
    read = {name: wire for wire, name in CLICK_FIELDS if name in {"channel_id", "user_id", *columns}}
    staged = with_object(staged, "_env.message", T.StructType([CLICK_SCHEMA[wire] for wire in read.values()]), "_msg")
    count = json_integer(raw, F.col("_env.count"), "count")
    stamp = json_integer(raw, F.col("_env.timeStamp"), "timeStamp")
    fields = {name: F.col(f"_msg.{wire}") for name, wire in read.items()}
    staged = staged.withColumns({"count": count, "timestamp": stamp, **fields})
    valid = (F.col("count").isNotNull() & dated(F.col("timestamp")).isNotNull()
             & F.col("channel_id").isNotNull() & F.col("user_id").isNotNull())
    staged = staged.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    decoded = ["count", "timestamp", *fields, "is_valid"]
    # A later filter on a decoded column stays above this step. Below it, every condition would read the JSON again.
    return staged.select(*[c for c in records.columns if c not in decoded], F.inline(F.array(F.struct(*decoded))))


def distinct_records(records: DataFrame, key: Sequence[str] = TOPIC_KEY) -> DataFrame:
    """Drop re-landed copies: rows sharing topic, partition and offset count once."""
    return records.dropDuplicates(list(key))


def decode_clicks(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct topic records decoded, with ``columns`` and ``is_valid``.

    Re-landed copies are whole-row repeats, so grouping on the topic key
    and the requested columns removes them. The decode runs first so that
    only those columns travel through the shuffle.
    """
    return _distinct_decoded(records, list(columns or DECODED_COLUMNS))


def _distinct_decoded(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decoded, de-duplicated records with ``columns`` and ``is_valid``.

    Every kept column is a grouping key and ``is_valid`` the only aggregate,
    a boolean: the de-duplication stays a hash aggregate, and a filter on
    ``is_valid`` stays above it instead of being pushed, together with the
    JSON decode it depends on, below an exchange that spreads the input.
    """
    decoded = decode_envelopes(records.withColumnRenamed("timestamp", "record_time"), columns=columns)
    return _distinct_rows(decoded, columns)


def _distinct_rows(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys = list(dict.fromkeys([*TOPIC_KEY, *[c for c in columns if c != "is_valid"]]))
    return decoded.groupBy(*keys).agg(F.max("is_valid").alias("is_valid"))


def valid_clicks(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct valid clicks with ``columns`` (default: the click table's columns)."""
    columns = list(columns or DECODED_COLUMNS)
    return _distinct_decoded(records, columns).where("is_valid").select(*columns)


def rejected_clicks(records: DataFrame) -> DataFrame:
    """Distinct records that do not decode, for the quarantine table."""
    columns = ["topic", "partition", "offset", "record_time", "value"]
    return _distinct_decoded(records, columns).where(~F.col("is_valid")).select(*columns)


def sorted_records(records: DataFrame) -> DataFrame:
    """Distinct records decoded once, valid or not; ``value`` stays only where it does not decode."""
    decoded = decode_envelopes(records.withColumnRenamed("timestamp", "record_time"))
    decoded = decoded.withColumn("value", F.when(~F.col("is_valid"), F.col("value")))
    return _distinct_rows(decoded, ["topic", *DECODED_COLUMNS, "value"])


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Publish clicks in the envelope wire format: one JSON text per click.

    ``count`` and ``timeStamp`` are JSON numbers; ``message`` is a JSON string
    holding the click object with every field as a JSON string. Null fields
    are left out.
    """
    message = F.to_json(F.struct(*[F.col(name).cast("string").alias(wire) for wire, name in CLICK_FIELDS]))
    envelope = F.struct(F.col("count").alias("count"), F.col("timestamp").alias("timeStamp"),
                        message.alias("message"))
    return clicks.withColumn("value", F.to_json(envelope))


def widen_clicks(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add period labels, and ``address`` (country, province, city joined, nulls skipped) when present."""
    labels = period_labels(F.col("timestamp"), tz)
    if {"country", "province", "city"} <= set(clicks.columns):
        labels = {"address": F.concat_ws("", "country", "province", "city"), **labels}
    return clicks.withColumns(labels)


def visitor_flags(wide: DataFrame, order: Sequence[Column] | None = None,
                  bucket: Column | None = None, bucket_seconds: int = 3600, tz: str | None = None) -> DataFrame:
    """Add new-visitor flags per (user_id, channel_id) along ``order``.

    The pair's first click has all four flags 1. A later click has
    ``is_new`` 0 and a period flag 1 only when its label is greater than the
    same label of the pair's previous click. The default order is arrival
    (record_time, partition, offset); the work is split by time buckets of
    the order's first column so that a hot visitor does not land on one task.
    With ``tz``, clicks come without period labels and are widened here, after
    they have moved.
    """
    if order is None:
        order = [F.col(c) for c in ARRIVAL]
        bucket = time_bucket(F.col("record_time"), bucket_seconds) if bucket is None else bucket
    elif bucket is None:
        raise ValueError("a bucket expression that never decreases along the order is required")
    made = period_labels(F.col("timestamp"), tz) if tz else {c: F.col(c) for c in PERIOD_COLUMNS}
    labels = F.struct(*[made[c].alias(c) for c in PERIOD_COLUMNS])
    flagged = previous_row(wide, ["user_id", "channel_id"], order, bucket, labels, "_prev")
    flagged = widen_clicks(flagged, tz) if tz else flagged
    first = F.col("_prev").isNull()

    def later(label: str) -> Column:
        return F.when(first, 1).otherwise((F.col(label) > F.col(f"_prev.{label}")).cast("int"))

    return flagged.withColumns({
        "is_new": F.when(first, 1).otherwise(0),
        "is_hour_new": later("year_month_day_hour"),
        "is_day_new": later("year_month_day"),
        "is_month_new": later("year_month"),
    }).drop("_prev")


def event_time_order(bucket_seconds: int = 3600) -> tuple[list[Column], Column]:
    """Order by event time, ties by arrival; bucketed by event time."""
    order = [F.col("timestamp"), *[F.col(c) for c in ARRIVAL]]
    return order, millis_bucket(F.col("timestamp"), bucket_seconds)


def expand_periods(wide: DataFrame) -> DataFrame:
    """Three rows per click: (hour label, hour flag), (day, day flag), (month, month flag)."""
    periods = F.array(
        F.struct(F.col("year_month_day_hour").alias("period"), F.col("is_hour_new").alias("flag")),
        F.struct(F.col("year_month_day").alias("period"), F.col("is_day_new").alias("flag")),
        F.struct(F.col("year_month").alias("period"), F.col("is_month_new").alias("flag")),
    )
    return wide.select("channel_id", F.inline(periods))


def channel_pv_uv(flagged: DataFrame) -> DataFrame:
    """Page views and new-visitor sums per (channel_id, period).

    ``pv`` counts clicks and ignores ``count``; ``uv`` sums the period's flag.
    Both are partial aggregates before the shuffle, so a busy channel adds
    no skew.
    """
    return (expand_periods(flagged).groupBy("channel_id", "period")
            .agg(F.count(F.lit(1)).alias("pv"), F.sum("flag").cast("bigint").alias("uv")))


def period_distinct_users(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Exact page views and distinct users per (channel_id, period), any order."""
    labels = period_labels(F.col("timestamp"), tz)
    periods = F.array(labels["year_month_day_hour"], labels["year_month_day"], labels["year_month"])
    return (clicks.select("channel_id", "user_id", F.explode(periods).alias("period"))
            .groupBy("channel_id", "period")
            .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")))


def channel_visits(clicks: DataFrame) -> DataFrame:
    """Total visits per channel: the sum of the envelope count."""
    return clicks.groupBy("channel_id").agg(F.sum("count").cast("bigint").alias("visited"))


def last_visit(clicks: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Visit history: per user and channel, the event time of the last click to arrive.

    ``max_by`` is a partial aggregate, so a hot pair is reduced before the
    shuffle.
    """
    return (clicks.groupBy("user_id", "channel_id")
            .agg(F.max_by("timestamp", F.struct(*order)).alias("last_visit_time"))
            .select(F.concat_ws(":", "user_id", "channel_id").alias("row_key"), "last_visit_time"))
