"""Reference SQL (DuckDB dialect) for the click jobs, used as independent tests.

Each constant states what one job returns, computed a different way: JSON
functions instead of typed parsing, and plain window functions over the
whole table instead of bucketed ones. The tables are views named after the
input tables.
"""

# Distinct valid clicks of the topic, decoded by the envelope rules.
VALID_CLICKS_CTE = r"""
WITH rec AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS record_time, any_value(value) AS value
  FROM click_log GROUP BY topic, "partition", "offset"
), env AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM rec
), parts AS (
  SELECT *,
    json_type(j, '$.count') AS c_type, json_extract_string(j, '$.count') AS c_text,
    json_type(j, '$.timeStamp') AS t_type, json_extract_string(j, '$.timeStamp') AS t_text,
    CASE json_type(j, '$.message')
      WHEN 'OBJECT' THEN CAST(json_extract(j, '$.message') AS VARCHAR)
      WHEN 'VARCHAR' THEN json_extract_string(j, '$.message') END AS m
  FROM env
), msg AS (
  SELECT *, CASE WHEN json_valid(m) AND json_type(m) = 'OBJECT' THEN m END AS c FROM parts
), decoded AS (
  SELECT "partition", "offset", record_time,
    CASE WHEN c_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(c_text AS BIGINT)
         WHEN c_type = 'VARCHAR' AND regexp_full_match(c_text, '[0-9]+') THEN TRY_CAST(c_text AS BIGINT) END AS "count",
    CASE WHEN t_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(t_text AS BIGINT)
         WHEN t_type = 'VARCHAR' AND regexp_full_match(t_text, '[0-9]+') THEN TRY_CAST(t_text AS BIGINT) END AS "timestamp",
    json_extract_string(c, '$.channelID') AS channel_id,
    json_extract_string(c, '$.categoryID') AS category_id,
    json_extract_string(c, '$.produceID') AS produce_id,
    json_extract_string(c, '$.country') AS country,
    json_extract_string(c, '$.province') AS province,
    json_extract_string(c, '$.city') AS city,
    json_extract_string(c, '$.network') AS network,
    json_extract_string(c, '$.source') AS source,
    json_extract_string(c, '$.browserType') AS browser_type,
    json_extract_string(c, '$.entryTime') AS entry_time,
    json_extract_string(c, '$.leaveTime') AS leave_time,
    json_extract_string(c, '$.userID') AS user_id
  FROM msg
), clicks AS (
  SELECT *,
    strftime(make_timestamp("timestamp" * 1000), '%Y%m') AS year_month,
    strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS year_month_day,
    strftime(make_timestamp("timestamp" * 1000), '%Y%m%d%H') AS year_month_day_hour
  FROM decoded
  WHERE "count" IS NOT NULL AND "timestamp" IS NOT NULL AND channel_id IS NOT NULL AND user_id IS NOT NULL
), flagged AS (
  SELECT *,
    lag(year_month_day_hour) OVER w AS prev_hour, lag(year_month_day) OVER w AS prev_day,
    lag(year_month) OVER w AS prev_month, row_number() OVER w AS seq
  FROM clicks
  WINDOW w AS (PARTITION BY user_id, channel_id ORDER BY record_time, "partition", "offset")
), wide AS (
  SELECT *,
    CASE WHEN seq = 1 THEN 1 ELSE 0 END AS is_new,
    CASE WHEN seq = 1 OR year_month_day_hour > prev_hour THEN 1 ELSE 0 END AS is_hour_new,
    CASE WHEN seq = 1 OR year_month_day > prev_day THEN 1 ELSE 0 END AS is_day_new,
    CASE WHEN seq = 1 OR year_month > prev_month THEN 1 ELSE 0 END AS is_month_new
  FROM flagged
)
"""

CLICK_TOPIC_INGEST_SQL = VALID_CLICKS_CTE + r"""
SELECT "partition", "offset", record_time, "count", "timestamp", channel_id, category_id, produce_id,
       country, province, city, network, source, browser_type, entry_time, leave_time, user_id
FROM clicks
"""

CLICK_WIDE_SQL = VALID_CLICKS_CTE + r"""
SELECT "partition", "offset", channel_id, category_id, produce_id, country, province, city, network,
       source, browser_type, entry_time, leave_time, user_id, "count", "timestamp",
       concat_ws('', country, province, city) AS address, year_month, year_month_day, year_month_day_hour,
       is_new, is_hour_new, is_day_new, is_month_new
FROM wide
"""

VISIT_HISTORY_SQL = VALID_CLICKS_CTE + r"""
SELECT user_id || ':' || channel_id AS row_key,
       arg_max("timestamp", (record_time, "partition", "offset")) AS last_visit_time
FROM clicks GROUP BY user_id, channel_id
"""

CHANNEL_VISITS_SQL = VALID_CLICKS_CTE + r"""
SELECT channel_id, CAST(sum("count") AS BIGINT) AS visited FROM clicks GROUP BY channel_id
"""

CHANNEL_PVUV_SQL = VALID_CLICKS_CTE + r"""
SELECT channel_id, period, CAST(count(*) AS BIGINT) AS pv, CAST(sum(flag) AS BIGINT) AS uv FROM (
  SELECT channel_id, year_month_day_hour AS period, is_hour_new AS flag FROM wide
  UNION ALL SELECT channel_id, year_month_day, is_day_new FROM wide
  UNION ALL SELECT channel_id, year_month, is_month_new FROM wide
) GROUP BY channel_id, period
"""

CHANNEL_PERIOD_UV_EXACT_SQL = VALID_CLICKS_CTE + r"""
SELECT channel_id, period, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv FROM (
  SELECT channel_id, user_id, unnest([year_month_day_hour, year_month_day, year_month]) AS period FROM clicks
) GROUP BY channel_id, period
"""

CHANNEL_PVUV_LOCAL_TIME_SQL = VALID_CLICKS_CTE + r"""
SELECT channel_id, period, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv FROM (
  SELECT channel_id, user_id,
         unnest([strftime(make_timestamp("timestamp" * 1000) + INTERVAL 8 HOUR, '%Y%m%d%H'),
                 strftime(make_timestamp("timestamp" * 1000) + INTERVAL 8 HOUR, '%Y%m%d'),
                 strftime(make_timestamp("timestamp" * 1000) + INTERVAL 8 HOUR, '%Y%m')]) AS period
  FROM clicks
) GROUP BY channel_id, period
"""

VISITOR_FLAGS_BY_EVENT_TIME_SQL = VALID_CLICKS_CTE + r"""
, ev AS (
  SELECT *, lag(year_month_day_hour) OVER w AS ph, lag(year_month_day) OVER w AS pd,
         lag(year_month) OVER w AS pm, row_number() OVER w AS s
  FROM clicks WINDOW w AS (PARTITION BY user_id, channel_id ORDER BY "timestamp", record_time, "partition", "offset")
)
SELECT "partition", "offset", user_id, channel_id, "timestamp",
  CASE WHEN s = 1 THEN 1 ELSE 0 END AS is_new,
  CASE WHEN s = 1 OR year_month_day_hour > ph THEN 1 ELSE 0 END AS is_hour_new,
  CASE WHEN s = 1 OR year_month_day > pd THEN 1 ELSE 0 END AS is_day_new,
  CASE WHEN s = 1 OR year_month > pm THEN 1 ELSE 0 END AS is_month_new
FROM ev
"""

NEW_VISITORS_DAILY_SQL = VALID_CLICKS_CTE + r"""
, firsts AS (
  SELECT channel_id, strftime(make_timestamp(min("timestamp") * 1000), '%Y%m%d') AS day, count(*) AS n
  FROM clicks GROUP BY channel_id, user_id
), firsts_per_day AS (
  SELECT channel_id, day, count(*) AS first_visitors FROM firsts GROUP BY channel_id, day
), visitors AS (
  SELECT channel_id, year_month_day AS day, count(DISTINCT user_id) AS visitors FROM clicks GROUP BY 1, 2
)
SELECT v.channel_id, v.day, CAST(v.visitors AS BIGINT) AS visitors,
       CAST(coalesce(f.first_visitors, 0) AS BIGINT) AS first_visitors,
       CAST(v.visitors - coalesce(f.first_visitors, 0) AS BIGINT) AS returning_visitors
FROM visitors v LEFT JOIN firsts_per_day f USING (channel_id, day)
"""

TOP_CHANNELS_DAILY_SQL = VALID_CLICKS_CTE + r"""
, daily AS (
  SELECT year_month_day AS day, channel_id, CAST(sum("count") AS BIGINT) AS visited FROM clicks GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY visited DESC, channel_id) AS rank FROM daily
)
SELECT day, CAST(rank AS INTEGER) AS rank, channel_id, visited FROM ranked WHERE rank <= 5
"""

CHANNEL_VISITS_RUNNING_SQL = VALID_CLICKS_CTE + r"""
SELECT "partition", "offset", channel_id, "count",
  CAST(sum("count") OVER (PARTITION BY channel_id ORDER BY record_time, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM clicks
"""

CHANNEL_PVUV_WINDOWED_SQL = VALID_CLICKS_CTE + r"""
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       channel_id, period, CAST(count(*) AS BIGINT) AS pv, CAST(sum(flag) AS BIGINT) AS uv FROM (
  SELECT "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS w, channel_id,
         unnest([year_month_day_hour, year_month_day, year_month]) AS period,
         unnest([is_hour_new, is_day_new, is_month_new]) AS flag
  FROM wide
) GROUP BY w, channel_id, period
"""

CHANNEL_VISITS_PER_MINUTE_SQL = VALID_CLICKS_CTE + r"""
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 60000) * 1000) AS window_end,
       channel_id, CAST(sum("count") AS BIGINT) AS visited
FROM (SELECT "timestamp" - (("timestamp" % 60000) + 60000) % 60000 AS w, channel_id, "count" FROM clicks)
GROUP BY w, channel_id
"""

CLICK_LATENCY_STATS_SQL = VALID_CLICKS_CTE + r"""
SELECT "partition", CAST(count(*) AS BIGINT) AS n, min(d) AS min_ms, avg(d) AS avg_ms, max(d) AS max_ms
FROM (SELECT "partition", epoch_ms(record_time) - "timestamp" AS d FROM clicks) GROUP BY "partition"
"""

LATE_CLICKS_BY_HOUR_SQL = VALID_CLICKS_CTE + r"""
, traced AS (
  SELECT channel_id, year_month_day_hour AS hour, "timestamp",
         max("timestamp") OVER (ORDER BY record_time, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM clicks
)
SELECT channel_id, hour, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE "timestamp" < seen - 5000) AS BIGINT) AS late_clicks
FROM traced GROUP BY channel_id, hour
"""

TOPIC_PARTITION_REPORT_SQL = r"""
SELECT topic, "partition", CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS gaps,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS copies,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM click_log GROUP BY topic, "partition"
"""

CLICK_REJECT_COUNTS_SQL = VALID_CLICKS_CTE + r"""
, per_partition AS (SELECT "partition", count(*) AS ok FROM clicks GROUP BY "partition")
SELECT r."partition", CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) - coalesce(any_value(p.ok), 0) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE r.value IS NULL) AS BIGINT) AS null_values
FROM rec r LEFT JOIN per_partition p USING ("partition") GROUP BY r."partition"
"""

CLICK_RETRY_COPIES_SQL = r"""
SELECT value, CAST(count(*) AS BIGINT) AS copies, min(t) AS first_offset_time, max(t) AS last_offset_time
FROM (SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS t
      FROM click_log WHERE value IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY value HAVING count(*) >= 2
"""

ACTIVE_USERS_HOURLY_SQL = VALID_CLICKS_CTE + r"""
SELECT year_month_day_hour AS hour, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT channel_id) AS BIGINT) AS channels
FROM clicks GROUP BY 1
"""

VISITOR_RETENTION_SQL = VALID_CLICKS_CTE + r"""
, days AS (SELECT DISTINCT user_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS d FROM clicks),
cohorts AS (SELECT user_id, min(d) AS f FROM days GROUP BY user_id)
SELECT strftime(f, '%Y%m%d') AS cohort_day, CAST(d - f AS INTEGER) AS days_after, count(*) AS visitors
FROM days JOIN cohorts USING (user_id) GROUP BY f, d
"""

CLICK_SESSIONS_SQL = VALID_CLICKS_CTE + r"""
, gaps AS (
  SELECT user_id, channel_id, "timestamp" AS t,
    "timestamp" - lag("timestamp") OVER (PARTITION BY user_id, channel_id ORDER BY "timestamp") AS gap FROM clicks
), numbered AS (
  SELECT *, sum(CASE WHEN gap > 1800000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id, channel_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS n FROM gaps
)
SELECT user_id, channel_id, min(t) AS session_start, max(t) AS session_end, count(*) AS clicks, max(t) - min(t) AS duration_ms
FROM numbered GROUP BY user_id, channel_id, n
"""

PVUV_COMPACTION_SQL = r"""
SELECT channel_id, period, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv
FROM (SELECT DISTINCT batch_id, channel_id, period, pv, uv FROM pvuv_deltas)
GROUP BY 1, 2
"""

STREAM_METRICS_SQL = VALID_CLICKS_CTE + r"""
, read AS (
  SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS rows_read, count(DISTINCT (topic, "partition", "offset")) AS records
  FROM click_log GROUP BY 1
), valid AS (
  SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS decoded, max("timestamp") AS latest FROM clicks GROUP BY 1
)
SELECT hour_start, rows_read, rows_read - records AS copies, coalesce(decoded, 0) AS decoded,
       records - coalesce(decoded, 0) AS rejected, max(latest) OVER (ORDER BY hour_start) AS latest_event_time
FROM read LEFT JOIN valid USING (hour_start)
"""

PEAK_CONCURRENT_VISITORS_SQL = VALID_CLICKS_CTE + r"""
, visits AS (
  SELECT channel_id, user_id, TRY_CAST(entry_time AS BIGINT) AS entry, TRY_CAST(leave_time AS BIGINT) AS leave FROM clicks
  WHERE regexp_full_match(entry_time, '-?[0-9]+') AND regexp_full_match(leave_time, '-?[0-9]+')
), present AS (
  SELECT m.channel_id, m.entry AS peak_time, count(DISTINCT v.user_id) AS peak_visitors
  FROM (SELECT DISTINCT channel_id, entry FROM visits WHERE entry < leave) m
  JOIN visits v ON v.channel_id = m.channel_id AND v.entry <= m.entry AND m.entry < v.leave GROUP BY 1, 2
)
SELECT channel_id, peak_visitors, peak_time FROM present
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY peak_visitors DESC, peak_time) = 1
"""

TRENDING_PRODUCTS_SQL = VALID_CLICKS_CTE + r"""
, counted AS (
  SELECT ("timestamp" // 3600000 + later.hours) * 3600000 AS window_end, produce_id, count(DISTINCT user_id) AS visitors
  FROM clicks CROSS JOIN range(1, 25) AS later(hours) WHERE produce_id IS NOT NULL GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, produce_id) AS rank, produce_id, visitors
FROM counted QUALIFY rank <= 10
"""
