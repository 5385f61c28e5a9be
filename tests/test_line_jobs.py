"""Line, record and table jobs against reference SQL at sf0.01 and on the odd tables."""

import pytest

from streamlens.plans import accounts, actions, cells, facts, lines_sql, logs, people, sensors, students
from tests.helpers import assert_same_rows, duck

CASES = [
    (sensors.sensor_lines_parse, lines_sql.SENSOR_LINES_PARSE_SQL),
    (sensors.sensor_window, lines_sql.SENSOR_WINDOW_SQL),
    (sensors.global_window_sums, lines_sql.GLOBAL_WINDOW_SUMS_SQL),
    (sensors.global_window_running, lines_sql.GLOBAL_WINDOW_RUNNING_SQL),
    (facts.fact_lines_parse, lines_sql.FACT_LINES_PARSE_SQL),
    (facts.dim_snapshot, lines_sql.DIM_SNAPSHOT_SQL),
    (facts.dim_snapshot_as_of, lines_sql.DIM_SNAPSHOT_AS_OF_SQL),
    (facts.broadcast_enrich_facts, lines_sql.BROADCAST_ENRICH_SQL),
    (facts.keyed_broadcast, lines_sql.KEYED_BROADCAST_SQL),
    (facts.unmatched_fact_keys, lines_sql.UNMATCHED_FACT_KEYS_SQL),
    (facts.enriched_amount_daily, lines_sql.ENRICHED_AMOUNT_DAILY_SQL),
    (logs.filter_relay, lines_sql.FILTER_RELAY_SQL),
    (logs.relay_counts_by_host, lines_sql.RELAY_COUNTS_BY_HOST_SQL),
    (logs.socket_word_count, lines_sql.SOCKET_WORD_COUNT_SQL),
    (logs.metrics_word_count, lines_sql.METRICS_WORD_COUNT_SQL),
    (logs.word_running_counts, lines_sql.WORD_RUNNING_COUNTS_SQL),
    (actions.action_lines_decode, lines_sql.ACTION_LINES_DECODE_SQL),
    (actions.action_watermark, lines_sql.ACTION_WATERMARK_SQL),
    (actions.action_minute_counts, lines_sql.ACTION_MINUTE_COUNTS_SQL),
    (students.student_topic_table, lines_sql.STUDENT_TOPIC_TABLE_SQL),
    (students.student_minute_counts, lines_sql.STUDENT_MINUTE_COUNTS_SQL),
    (students.student_late_records, lines_sql.STUDENT_LATE_RECORDS_SQL),
    (students.student_wide_table, lines_sql.STUDENT_WIDE_TABLE_SQL),
    (students.student_table_upsert, lines_sql.STUDENT_TABLE_UPSERT_SQL),
    (students.account_lookup, lines_sql.ACCOUNT_LOOKUP_SQL),
    (accounts.account_mirror, lines_sql.ACCOUNT_MIRROR_SQL),
    (people.person_upsert, lines_sql.PERSON_UPSERT_SQL),
    (cells.wide_counter_totals, lines_sql.WIDE_COUNTER_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
