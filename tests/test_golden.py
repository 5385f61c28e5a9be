"""Small hand-built cases with known answers, odd rows included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from streamlens.functions.text import space_array, word_array
from streamlens.functions.times import event_time_from_text, period_labels
from streamlens.operators import clicks as ck
from streamlens.operators.delimited import parse_fact_lines, parse_sensor_lines
from streamlens.operators.joins import asof_enrich, broadcast_enrich, latest_per_key
from streamlens.operators.ordered import running_aggregate, time_bucket
from streamlens.operators.windows import global_tumbling_sum, keyed_tumbling_sum
from streamlens.sources.generators import sequence_users

UTC = dt.timezone.utc


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _record(offset, value, when="2024-01-01 00:00:00", partition=0):
    return ("clickLog", partition, offset, _ts(when), value)


RECORD_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"


def test_envelope_with_message_as_string(spark):
    # A click envelope made up for the test, in the topic's wire format.
    click = {"channelID": 31, "categoryID": 4, "produceID": 88, "country": "Norway", "province": "Vestland",
             "city": "Bergen", "network": "fibre", "source": "søk", "browserType": "Firefox",
             "entryTime": 1735000000000, "leaveTime": 1735000360000, "userID": 502}
    value = json.dumps({"count": 3, "timeStamp": 1735071300123, "message": json.dumps(click, ensure_ascii=False)},
                       ensure_ascii=False)
    records = spark.createDataFrame([_record(0, value)], RECORD_SCHEMA)
    row = ck.widen_clicks(ck.valid_clicks(records)).first()
    assert (row.channel_id, row.user_id, row.address) == ("31", "502", "NorwayVestlandBergen")
    assert row.year_month_day_hour == "2024122420"
    local = ck.widen_clicks(ck.valid_clicks(records), "Asia/Shanghai").first()
    assert local.year_month_day_hour == "2024122504"


def test_decode_rules_on_odd_values(spark):
    # Envelopes made up for the test: quoted numbers, an object message, bad and missing fields.
    good = '{"channelID":"3","userID":4,"city":null}'
    values = [
        '{"count":"2","timeStamp":"1000","message":' + json.dumps(good) + '}',
        '{"count":1,"timeStamp":1000,"message":{"channelID":5,"userID":"u"}}',
        '{"count":-1,"timeStamp":1000,"message":{"channelID":5,"userID":"u"}}',
        '{"count":"-1","timeStamp":1000,"message":{"channelID":5,"userID":"u"}}',
        '{"count":1.5,"timeStamp":1000,"message":{"channelID":5,"userID":"u"}}',
        '{"count":1,"timeStamp":1000,"message":{"channelID":5}}',
        '{"count":1,"message":{"channelID":5,"userID":"u"}}',
        '{"count":1,"timeStamp":1000,"message":"not json"}',
        'ping', '', None,
    ]
    records = spark.createDataFrame([_record(i, v) for i, v in enumerate(values)]
                                    + [_record(0, values[0])], RECORD_SCHEMA)
    valid = {r.offset: r for r in ck.valid_clicks(records).collect()}
    assert sorted(valid) == [0, 1, 2]
    assert (valid[0]["count"], valid[0].timestamp, valid[0].channel_id, valid[0].user_id, valid[0].city) == \
        (2, 1000, "3", "4", None)
    assert valid[2]["count"] == -1
    rejected = ck.rejected_clicks(records).select("offset").collect()
    assert sorted(r.offset for r in rejected) == list(range(3, len(values)))


def test_flags_visits_and_pvuv_in_arrival_order(spark):
    rows = [  # seq, user, channel, time, count
        (1, "1", "1", "2024-01-31 22:10:00", 1), (2, "1", "1", "2024-01-31 22:50:00", 1),
        (3, "1", "1", "2024-01-31 23:05:00", 2), (4, "1", "1", "2024-02-01 00:01:00", 1),
        (5, "1", "1", "2024-01-31 23:30:00", 1), (6, "1", "1", "2024-02-01 00:20:00", 1),
        (7, "1", "2", "2024-02-01 00:25:00", 1), (8, "2", "1", "2024-02-01 00:30:00", 3),
        (9, "2", "1", "2024-02-02 00:30:00", 1),
    ]
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    data = [(0, seq, base + dt.timedelta(seconds=seq), user, channel,
             int(_ts(when).timestamp() * 1000), count) for seq, user, channel, when, count in rows]
    clicks = spark.createDataFrame(
        data, "partition int, offset bigint, record_time timestamp, user_id string, channel_id string, "
              "timestamp bigint, count bigint")
    wide = ck.widen_clicks(clicks)
    flagged = ck.visitor_flags(wide, bucket=time_bucket(F.col("record_time"), 2)).orderBy("offset")
    got = [(r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new) for r in flagged.collect()]
    assert got == [(1, 1, 1, 1), (0, 0, 0, 0), (0, 1, 0, 0), (0, 1, 1, 1), (0, 0, 0, 0),
                   (0, 1, 1, 1), (1, 1, 1, 1), (1, 1, 1, 1), (0, 1, 1, 0)]
    visits = {r.channel_id: r.visited for r in ck.channel_visits(clicks).collect()}
    assert visits == {"1": 11, "2": 1}
    pvuv = {(r.channel_id, r.period): (r.pv, r.uv) for r in ck.channel_pv_uv(flagged).collect()}
    assert pvuv == {
        ("1", "2024013122"): (2, 1), ("1", "2024013123"): (2, 1), ("1", "2024020100"): (3, 3),
        ("1", "2024020200"): (1, 1), ("1", "20240131"): (4, 1), ("1", "20240201"): (3, 3),
        ("1", "20240202"): (1, 1), ("1", "202401"): (4, 1), ("1", "202402"): (4, 3),
        ("2", "2024020100"): (1, 1), ("2", "20240201"): (1, 1), ("2", "202402"): (1, 1),
    }
    running = running_aggregate(clicks.where("channel_id = '1'"), ["channel_id"],
                                [F.col("record_time"), F.col("offset")], time_bucket(F.col("record_time"), 2),
                                F.col("count"), "total")
    assert [r.total for r in running.orderBy("offset").collect()] == [1, 2, 4, 5, 6, 7, 10, 11]


def test_tokenizers(spark):
    df = spark.createDataFrame([("Café 电信 A_b, a_B",), (" a  b  ",), ("",), ("  ",), ("a\tb c",)], "v string")
    out = df.select(word_array(F.col("v")).alias("w"), space_array(F.col("v")).alias("s")).collect()
    assert out[0].w == ["caf", "a_b", "a_b"]
    assert [r.s for r in out[1:]] == [["", "a", "", "b"], [""], [], ["a\tb", "c"]]


def test_delimited_lines(spark):
    df = spark.createDataFrame([(v,) for v in ["1,2,9", "1", "1,x", " 1,2", "-3,4", "1,99999999999", ""]],
                               "value string")
    parsed = parse_sensor_lines(df).collect()
    assert [(r.sensor, r.cars) for r in parsed if r.is_valid] == [(1, 2), (-3, 4)]
    facts = parse_fact_lines(spark.createDataFrame([(v,) for v in ["Bob :1", "x:2:3", "x:2.5", "nocolon"]],
                                                   "value string")).collect()
    assert [(r.key, r.amount) for r in facts if r.is_valid] == [("Bob ", 1), ("x", 2)]


def test_event_time_from_text(spark):
    df = spark.createDataFrame([("1735071300",), ("1735071300999",), ("x",), (None,), ("1735071300999000000",)], "ts string")
    got = [r.t for r in df.select(event_time_from_text(F.col("ts")).alias("t")).collect()]
    assert got[0] == dt.datetime(1970, 1, 21, 1, 57, 51)
    assert got[1] == dt.datetime(2024, 12, 24, 20, 15)
    assert got[2:] == [None, None, None]


def test_labels_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1735071300123,)], "ms bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        labels = df.select(*[c.alias(n) for n, c in period_labels(F.col("ms")).items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert labels.year_month_day_hour == "2024122420"


def test_sequence_users(spark):
    rows = sequence_users(spark, 1, 6, seed=7).orderBy("id").collect()
    assert [(r.id, r.user_id) for r in rows] == [(1, 2), (3, 4), (5, 6)]
    assert all(1 <= r.age <= 100 and r.sex in (0, 1) for r in rows)


def test_enrichment_latest_and_as_of(spark):
    t0 = _ts("2024-01-01 00:00:00")
    updates = spark.createDataFrame(
        [(0, "oak", "40", t0), (1, "elm", "6", t0), (2, "oak", "70", t0 + dt.timedelta(minutes=10)),
         (3, "fir", "n/a", t0)], "seq bigint, key string, value string, updated_at timestamp")
    facts = spark.createDataFrame(
        [(t0 + dt.timedelta(minutes=1), "oak", 1), (t0 + dt.timedelta(minutes=2), "elm", 5),
         (t0 + dt.timedelta(minutes=3), "ash", 7), (t0 + dt.timedelta(minutes=11), "oak", 1),
         (t0 + dt.timedelta(minutes=10), "oak", 1), (t0, "elm", 1), (t0, "fir", 1)],
        "received_at timestamp, key string, amount int")
    enriched, rejected = asof_enrich(facts, updates)
    got = sorted((r.received_at.minute, r.key, r.amount) for r in enriched.collect())
    assert got == [(0, "elm", 7), (1, "oak", 41), (2, "elm", 11), (10, "oak", 71), (11, "oak", 71)]
    assert [r.key for r in rejected.collect()] == ["fir"]
    latest, bad = broadcast_enrich(facts, latest_per_key(updates).select("key", "value"))
    assert sorted((r.key, r.amount) for r in latest.collect()) == \
        [("elm", 7), ("elm", 11), ("oak", 71), ("oak", 71), ("oak", 71)]
    assert bad.count() == 1


def test_tumbling_windows(spark):
    t0 = _ts("2024-01-01 00:00:00")
    rows = [(t0 + dt.timedelta(seconds=s), sensor, cars)
            for s, sensor, cars in [(0, 1, 3), (4, 1, 2), (4, 2, 7), (5, 1, 1), (21, 2, 4), (65, 1, 6)]]
    df = spark.createDataFrame(rows, "received_at timestamp, sensor int, cars int")
    keyed = keyed_tumbling_sum(df, "sensor", "cars", "received_at", 5).collect()
    assert sorted(((r.window_start - t0.replace(tzinfo=None)).seconds, r.sensor, r.total) for r in keyed) == \
        [(0, 1, 5), (0, 2, 7), (5, 1, 1), (20, 2, 4), (65, 1, 6)]
    per_window = global_tumbling_sum(df, "cars", "received_at", 20).orderBy("window_start").collect()
    assert [r.total for r in per_window] == [13, 4, 6]
