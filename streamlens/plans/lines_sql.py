"""Reference SQL (DuckDB dialect) for the line, record and table jobs.

Each constant states what one job returns, computed independently of the
Spark code, over views named after the input tables.
"""

# Sensor lines: split on ',', first two fields strict 32-bit integers.
_SENSOR_CTE = r"""
WITH parts AS (SELECT received_at, string_split(value, ',') AS f FROM sensor_lines),
valid AS (
  SELECT received_at, TRY_CAST(f[1] AS INTEGER) AS sensor, TRY_CAST(f[2] AS INTEGER) AS cars FROM parts
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
"""

SENSOR_LINES_PARSE_SQL = _SENSOR_CTE + "SELECT received_at, sensor, cars FROM valid"

SENSOR_WINDOW_SQL = _SENSOR_CTE + r"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end, sensor,
       CAST(sum(cars) AS BIGINT) AS total
FROM (SELECT epoch_us(received_at) // 5000000 * 5000000 AS w, sensor, cars FROM valid) GROUP BY w, sensor
"""

GLOBAL_WINDOW_SUMS_SQL = _SENSOR_CTE + r"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 20000000) AS window_end,
       CAST(sum(cars) AS BIGINT) AS total
FROM (SELECT epoch_us(received_at) // 20000000 * 20000000 AS w, cars FROM valid) GROUP BY w
"""

GLOBAL_WINDOW_RUNNING_SQL = _SENSOR_CTE + r"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 20000000) AS window_end, 1 AS sen,
       CAST(sum(sum(cars)) OVER (ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM (SELECT epoch_us(received_at) // 20000000 * 20000000 AS w, cars FROM valid) GROUP BY w
"""

# Fact lines: split on ':', key kept exactly, amount a strict 32-bit integer.
_FACT_CTE = r"""
WITH fparts AS (SELECT received_at, string_split(value, ':') AS f FROM fact_lines),
facts AS (
  SELECT received_at, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS amount FROM fparts
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
),
latest AS (SELECT key, arg_max({'v': value}, seq).v AS value FROM dim_updates GROUP BY key)
"""

FACT_LINES_PARSE_SQL = _FACT_CTE + "SELECT received_at, key, amount FROM facts"

DIM_SNAPSHOT_SQL = r"""
SELECT key, arg_max({'v': value}, seq).v AS value, arg_max(updated_at, seq) AS updated_at,
       CAST(count(*) AS BIGINT) AS updates
FROM dim_updates GROUP BY key
"""

BROADCAST_ENRICH_SQL = _FACT_CTE + r"""
SELECT f.received_at, f.key, CAST(f.amount + TRY_CAST(l.value AS INTEGER) AS INTEGER) AS amount
FROM facts f JOIN latest l ON f.key = l.key
WHERE regexp_full_match(l.value, '-?[0-9]+') AND TRY_CAST(l.value AS INTEGER) IS NOT NULL
"""

_ASOF_CTE = _FACT_CTE + r"""
, ordered_updates AS (SELECT key, updated_at, seq, value FROM dim_updates),
in_force AS (
  SELECT f.received_at, f.key, f.amount,
    (SELECT arg_max({'v': u.value}, (u.updated_at, u.seq)).v FROM ordered_updates u
     WHERE u.key = f.key AND u.updated_at <= f.received_at) AS value,
    (SELECT count(*) FROM ordered_updates u WHERE u.key = f.key AND u.updated_at <= f.received_at) AS n
  FROM facts f
),
enriched AS (
  SELECT received_at, key, CAST(amount + TRY_CAST(value AS INTEGER) AS INTEGER) AS amount FROM in_force
  WHERE n > 0 AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
)
"""

KEYED_BROADCAST_SQL = _ASOF_CTE + "SELECT received_at, key, amount FROM enriched"

ENRICHED_AMOUNT_DAILY_SQL = _ASOF_CTE + r"""
SELECT key, strftime(received_at, '%Y-%m-%d') AS day, CAST(count(*) AS BIGINT) AS facts,
       CAST(sum(amount) AS BIGINT) AS total
FROM enriched GROUP BY 1, 2
"""

UNMATCHED_FACT_KEYS_SQL = _FACT_CTE + r"""
SELECT key, CAST(count(*) AS BIGINT) AS facts, CAST(sum(amount) AS BIGINT) AS total_amount FROM facts
WHERE key NOT IN (SELECT key FROM dim_updates) GROUP BY key
"""

FILTER_RELAY_SQL = "SELECT received_at, host, value FROM log_lines WHERE contains(value, 'success')"

RELAY_COUNTS_BY_HOST_SQL = r"""
SELECT host, make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) AS window_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE contains(value, 'success')) AS BIGINT) AS success_lines
FROM log_lines GROUP BY 1, 2
"""

SOCKET_WORD_COUNT_SQL = r"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end, word,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT epoch_us(received_at) // 5000000 * 5000000 AS w,
             unnest(regexp_split_to_array(lower(value), '[^a-z0-9_]+')) AS word FROM log_lines)
WHERE word <> '' GROUP BY w, word
"""

_SPACE_TOKENS_CTE = r"""
WITH toks AS (
  SELECT received_at, value,
    CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM log_lines
), occ AS (
  SELECT received_at, value, unnest(t) AS word, unnest(range(len(t))) AS pos FROM toks
)
"""

METRICS_WORD_COUNT_SQL = _SPACE_TOKENS_CTE + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY word"

WORD_RUNNING_COUNTS_SQL = _SPACE_TOKENS_CTE + r"""
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY received_at, value, pos) AS BIGINT) AS running
FROM occ
"""

_ACTIONS_CTE = r"""
WITH a AS (
  SELECT file, line, value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM action_lines
), d AS (
  SELECT file, line, json_extract_string(j, '$.userId') AS user_id, json_extract_string(j, '$.opt') AS opt,
    CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT)
         WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM a
), actions AS (SELECT *, make_timestamp(ts * 1000) AS event_time FROM d WHERE ts IS NOT NULL)
"""

ACTION_LINES_DECODE_SQL = _ACTIONS_CTE + "SELECT file, line, user_id, opt, ts, event_time FROM actions"

ACTION_WATERMARK_SQL = _ACTIONS_CTE + r"""
SELECT file, line, user_id, opt, ts, wm AS watermark, coalesce(ts < wm, false) AS is_late FROM (
  SELECT *, max(ts) OVER (ORDER BY file, line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS wm
  FROM actions)
"""

ACTION_MINUTE_COUNTS_SQL = _ACTIONS_CTE + r"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 60000000) AS window_end, opt,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT epoch_us(event_time) // 60000000 * 60000000 AS w, opt FROM actions) GROUP BY w, opt
"""

_STUDENTS_CTE = r"""
WITH rec AS (
  SELECT "partition", "offset", any_value("timestamp") AS record_time, any_value(value) AS value
  FROM student_records GROUP BY topic, "partition", "offset"
), obj AS (SELECT * FROM rec WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
typed AS (
  SELECT "partition", "offset", record_time,
    CASE WHEN json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.id') AS INTEGER)
         WHEN json_type(value, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.id'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(value, '$.id') AS INTEGER) END AS id,
    json_extract_string(value, '$.name') AS name,
    json_extract_string(value, '$.password') AS password,
    CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER)
         WHEN json_type(value, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.age'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER) END AS age,
    json_extract_string(value, '$.ts') AS ts
  FROM obj
), students AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL
                 THEN make_timestamp(TRY_CAST(ts AS BIGINT) // 1000 * 1000000) END AS event_time
  FROM typed
)
"""

STUDENT_TOPIC_TABLE_SQL = _STUDENTS_CTE + r"""
SELECT "partition", "offset", id, name, password, age, ts, event_time FROM students
"""

STUDENT_MINUTE_COUNTS_SQL = _STUDENTS_CTE + r"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 60000000) AS window_end,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT id) AS BIGINT) AS students
FROM (SELECT epoch_us(event_time) // 60000000 * 60000000 AS w, id FROM students WHERE event_time IS NOT NULL)
GROUP BY w
"""

STUDENT_LATE_RECORDS_SQL = _STUDENTS_CTE + r"""
SELECT make_timestamp(w) AS window_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE event_time < wm) AS BIGINT) AS late_records
FROM (
  SELECT epoch_us(event_time) // 3600000000 * 3600000000 AS w, event_time,
         max(event_time) OVER (ORDER BY record_time, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm
  FROM students WHERE event_time IS NOT NULL
) GROUP BY w
"""

STUDENT_WIDE_TABLE_SQL = _STUDENTS_CTE + r"""
SELECT id AS rowkey, struct_pack(
    id := id,
    name := arg_max(name, (record_time, "partition", "offset")) FILTER (WHERE name IS NOT NULL),
    password := arg_max(password, (record_time, "partition", "offset")) FILTER (WHERE password IS NOT NULL),
    age := arg_max(age, (record_time, "partition", "offset")) FILTER (WHERE age IS NOT NULL),
    ts := arg_max(ts, (record_time, "partition", "offset")) FILTER (WHERE ts IS NOT NULL)) AS cf
FROM students WHERE id IS NOT NULL GROUP BY id
"""

STUDENT_TABLE_UPSERT_SQL = _STUDENTS_CTE + r"""
SELECT id, name, password, age, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_time DESC, "partition" DESC, "offset" DESC) AS r
  FROM students WHERE id IS NOT NULL) WHERE r = 1
"""

ACCOUNT_LOOKUP_SQL = _STUDENTS_CTE + r"""
SELECT s."partition", s."offset", s.id, s.name, a.name AS account_name, a.age AS account_age,
       a.status AS account_status
FROM students s LEFT JOIN accounts a ON s.id = a.id
"""

ACCOUNT_MIRROR_SQL = "SELECT id, name, age, status FROM accounts"

PERSON_UPSERT_SQL = r"""
SELECT "partition", uuid, name, age, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", uuid ORDER BY ts DESC, batch_id DESC) AS r
  FROM person_changes) WHERE r = 1
"""

WIDE_COUNTER_TOTALS_SQL = r"""
SELECT table_name, row_key, family, qualifier, CAST(sum(TRY_CAST(value AS BIGINT)) AS BIGINT) AS total
FROM (SELECT seq, any_value(table_name) AS table_name, any_value(row_key) AS row_key, any_value(family) AS family,
             any_value(qualifier) AS qualifier, any_value(value) AS value, any_value(op) AS op
      FROM cell_mutations GROUP BY seq)
WHERE op = 'increment' AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DIM_SNAPSHOT_AS_OF_SQL = r"""
SELECT key, value, updated_at FROM dim_updates WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY updated_at DESC, seq DESC) = 1
"""

PERSON_CHANGE_FEED_SQL = r"""
WITH latest AS (
  SELECT batch_id, "partition", uuid, max_by({'ts': ts, 'name': name, 'age': age}, ts) AS row
  FROM person_changes GROUP BY 1, 2, 3),
ordered AS (
  SELECT *, max(row.ts) OVER (PARTITION BY "partition", uuid ORDER BY batch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM latest)
SELECT batch_id, "partition", uuid, CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update' END AS change,
       row.ts AS ts
FROM ordered WHERE earlier IS NULL OR row.ts >= earlier
"""
