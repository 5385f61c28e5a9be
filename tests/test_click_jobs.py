"""Click jobs against reference SQL at sf0.01 and on the odd tables."""

import pytest

from streamlens.plans import clicks, clicks_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    (clicks.click_topic_ingest, clicks_sql.CLICK_TOPIC_INGEST_SQL),
    (clicks.click_wide, clicks_sql.CLICK_WIDE_SQL),
    (clicks.visit_history, clicks_sql.VISIT_HISTORY_SQL),
    (clicks.channel_visits, clicks_sql.CHANNEL_VISITS_SQL),
    (clicks.channel_pvuv, clicks_sql.CHANNEL_PVUV_SQL),
    (clicks.channel_period_uv_exact, clicks_sql.CHANNEL_PERIOD_UV_EXACT_SQL),
    (clicks.channel_pvuv_local_time, clicks_sql.CHANNEL_PVUV_LOCAL_TIME_SQL),
    (clicks.visitor_flags_by_event_time, clicks_sql.VISITOR_FLAGS_BY_EVENT_TIME_SQL),
    (clicks.new_visitors_daily, clicks_sql.NEW_VISITORS_DAILY_SQL),
    (clicks.top_channels_daily, clicks_sql.TOP_CHANNELS_DAILY_SQL),
    (clicks.channel_visits_running, clicks_sql.CHANNEL_VISITS_RUNNING_SQL),
    (clicks.channel_pvuv_windowed, clicks_sql.CHANNEL_PVUV_WINDOWED_SQL),
    (clicks.channel_visits_per_minute, clicks_sql.CHANNEL_VISITS_PER_MINUTE_SQL),
    (clicks.click_latency_stats, clicks_sql.CLICK_LATENCY_STATS_SQL),
    (clicks.late_clicks_by_hour, clicks_sql.LATE_CLICKS_BY_HOUR_SQL),
    (clicks.topic_partition_report, clicks_sql.TOPIC_PARTITION_REPORT_SQL),
    (clicks.click_reject_counts, clicks_sql.CLICK_REJECT_COUNTS_SQL),
    (clicks.click_retry_copies, clicks_sql.CLICK_RETRY_COPIES_SQL),
    (clicks.visitor_retention, clicks_sql.VISITOR_RETENTION_SQL),
    (clicks.click_sessions, clicks_sql.CLICK_SESSIONS_SQL),
    (clicks.pvuv_compaction, clicks_sql.PVUV_COMPACTION_SQL),
    (clicks.stream_metrics, clicks_sql.STREAM_METRICS_SQL),
    (clicks.peak_concurrent_visitors, clicks_sql.PEAK_CONCURRENT_VISITORS_SQL),
    (clicks.trending_products, clicks_sql.TRENDING_PRODUCTS_SQL),
    (clicks.active_users_hourly, clicks_sql.ACTIVE_USERS_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_filters_do_not_read_the_json_again(spark, sf001):
    reads = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
    valid = clicks.clicks(spark, sf001, ["user_id", "produce_id"])
    assert reads(valid.where("produce_id IS NOT NULL AND user_id > '1'")) == reads(valid) > 0


def test_daily_visitors_decode_the_topic_once(spark, sf001):
    plan = clicks.new_visitors_daily(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_reject_counts_do_not_shuffle_the_texts(spark, sf001):
    plan = clicks.click_reject_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and " value#" in line]


def test_trending_products_read_each_json_text_once(spark, sf001):
    reads = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
    assert reads(clicks.trending_products(spark, sf001)) == reads(clicks.clicks(spark, sf001)) > 0


def test_trending_products_read_only_the_fields_they_need(spark, sf001):
    plan = clicks.trending_products(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "produceID" in plan and "browserType" not in plan
