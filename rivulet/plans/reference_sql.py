"""Reference SQL (DuckDB dialect) stating what the order, store, greeting and word jobs return.

Each constant is a complete query over the log tables registered as views
under their table names (order_log, store_log, greeting_log, word_log,
alphabet_log). The tests run them in DuckDB and compare with the Spark jobs.
The shared pieces below are plain SQL text joined into those queries.
"""

# One row per order record, with the top-level fields and their JSON types.
ORDER_FIELDS_SQL = r"""
recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM order_log WHERE topic = 'orders'),
parsed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN payload::JSON END AS j
  FROM recs),
fields AS (
  SELECT part_no, log_offset, log_ts, key, payload, j,
         json_type(j, '$.orderId') AS id_t, json_extract_string(j, '$.orderId') AS id_s,
         json_type(j, '$.finalAmount') AS fa_t, json_extract_string(j, '$.finalAmount') AS fa_s,
         json_type(j, '$.orderType') AS ot_t, json_extract_string(j, '$.orderType') AS order_type,
         json_extract_string(j, '$.locationId') AS location_id,
         json_type(j, '$.orderedDateTime') AS odt_t, json_extract_string(j, '$.orderedDateTime') AS odt,
         json_type(j, '$.orderLineItems') AS li_t,
         list_filter(json_keys(j), lambda k: k NOT IN ('orderId', 'locationId', 'finalAmount', 'orderType',
                                                  'orderLineItems', 'orderedDateTime')) AS unknown
  FROM parsed),
checked AS (
  SELECT *,
    j IS NOT NULL AS is_object,
    coalesce((id_t IN ('BIGINT', 'UBIGINT') OR (id_t = 'VARCHAR' AND regexp_full_match(id_s, '-?[0-9]+')))
             AND try_cast(id_s AS INTEGER) IS NOT NULL, false) AS id_ok,
    coalesce(fa_t IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS fa_ok,
    coalesce(odt_t IS NULL OR odt_t = 'NULL' OR (odt_t = 'VARCHAR'
             AND regexp_full_match(odt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
             AND try_cast(odt AS TIMESTAMP) IS NOT NULL), false) AS time_ok,
    coalesce(li_t IS NULL OR li_t IN ('ARRAY', 'NULL'), false) AS items_ok,
    coalesce(len(unknown) = 0, false) AS known_ok,
    CAST(try_cast(id_s AS INTEGER) AS INTEGER) AS order_id,
    CAST(fa_s AS DECIMAL(18, 2)) AS final_amount,
    CASE WHEN odt_t = 'VARCHAR' THEN try_cast(odt AS TIMESTAMP) END AS ordered_at
  FROM fields)
"""

# Orders valid for the store analytics: lenient fields, exact type, store present.
VALID_ORDERS_SQL = ORDER_FIELDS_SQL + r""",
valid AS (
  SELECT * FROM checked
  WHERE is_object AND id_ok AND fa_ok AND time_ok AND items_ok
    AND order_type IN ('GENERAL', 'RESTAURANT') AND location_id IS NOT NULL)
"""

# Valid orders with event time, partition time and the 30-second window end.
TIMED_ORDERS_SQL = VALID_ORDERS_SQL + r""",
own AS (
  SELECT *, date_trunc('millisecond', ordered_at) + INTERVAL 6 HOUR AS own_time FROM valid),
pt AS (
  SELECT *, max(own_time) OVER (PARTITION BY part_no ORDER BY log_ts, log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS partition_time
  FROM own),
timed AS (
  SELECT *, coalesce(own_time, partition_time) AS event_time,
         make_timestamp(CAST(floor(epoch_ms(coalesce(own_time, partition_time)) / 30000) * 30000000 AS BIGINT)) AS window_start
  FROM pt WHERE coalesce(own_time, partition_time) IS NOT NULL),
win AS (SELECT *, window_start + INTERVAL 30 SECOND AS window_end FROM timed),
graced AS (SELECT * FROM win WHERE partition_time IS NULL OR window_end + INTERVAL 15 SECOND > partition_time)
"""

ORDERS_COUNT_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, order_type, count(*) AS order_count FROM valid GROUP BY ALL"""

ORDERS_REVENUE_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, order_type, count(*) AS running_order_count,
       CAST(sum(final_amount) AS DECIMAL(28, 2)) AS running_revenue
FROM valid GROUP BY ALL"""

QUERY_COUNT_BY_TYPE_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, count(*) AS order_count FROM valid WHERE order_type = 'GENERAL' GROUP BY ALL"""

QUERY_COUNT_BY_LOCATION_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, count(*) AS order_count FROM valid
WHERE order_type = 'GENERAL' AND location_id = 'store_17' GROUP BY ALL"""

QUERY_COUNT_ALL_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, count(*) AS order_count, order_type FROM valid GROUP BY location_id, order_type"""

QUERY_REVENUE_BY_TYPE_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, order_type, count(*) AS running_order_count,
       CAST(sum(final_amount) AS DECIMAL(28, 2)) AS running_revenue
FROM valid WHERE order_type = 'GENERAL' GROUP BY ALL"""

EVENT_TIME_EXTRACT_SQL = "WITH " + ORDER_FIELDS_SQL + r""",
valid AS (SELECT * FROM checked WHERE is_object AND id_ok AND fa_ok AND time_ok AND items_ok
                                      AND ot_t = 'VARCHAR'),
own AS (SELECT *, date_trunc('millisecond', ordered_at) + INTERVAL 6 HOUR AS own_time FROM valid),
pt AS (SELECT *, max(own_time) OVER (PARTITION BY part_no ORDER BY log_ts, log_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS partition_time FROM own)
SELECT part_no, log_offset, coalesce(own_time, partition_time) AS event_time, own_time IS NULL AS from_fallback
FROM pt WHERE coalesce(own_time, partition_time) IS NOT NULL"""

WINDOW_TUMBLING_COUNT_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, order_type, window_start, window_end, count(*) AS order_count FROM win GROUP BY ALL"""

WINDOW_TUMBLING_REVENUE_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, order_type, window_start, window_end, count(*) AS order_count,
       CAST(sum(final_amount) AS DECIMAL(28, 2)) AS revenue FROM win GROUP BY ALL"""

WINDOW_GRACE_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, order_type, window_start, window_end, count(*) AS order_count,
       CAST(sum(final_amount) AS DECIMAL(28, 2)) AS revenue FROM graced GROUP BY ALL"""

WINDOW_BOUNDS_LOCAL_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, order_type,
       timezone('America/Chicago', timezone('UTC', window_start)) AS start_local,
       timezone('America/Chicago', timezone('UTC', window_end)) AS end_local,
       count(*) AS order_count FROM win GROUP BY ALL"""

QUERY_WINDOW_COUNT_ALL_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, count(*) AS order_count, order_type, window_start AS start_window, window_end AS end_window
FROM graced GROUP BY location_id, order_type, window_start, window_end"""

QUERY_WINDOW_COUNT_BY_TYPE_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, count(*) AS order_count, order_type, window_start AS start_window, window_end AS end_window
FROM graced WHERE order_type = 'GENERAL' GROUP BY location_id, order_type, window_start, window_end"""

QUERY_WINDOW_REVENUE_BY_TYPE_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, count(*) AS running_order_count, CAST(sum(final_amount) AS DECIMAL(28, 2)) AS running_revenue,
       order_type, window_start AS start_window, window_end AS end_window
FROM graced WHERE order_type = 'GENERAL' GROUP BY location_id, order_type, window_start, window_end"""

# Orders of a log in two tables, the first read before the second, with its rows taken where both hold a record.
_BOTH_LOGS = TIMED_ORDERS_SQL.replace("DISTINCT ON (topic, part_no, log_offset) * FROM order_log WHERE topic = 'orders'", """DISTINCT ON (topic, part_no, log_offset) *
         FROM (SELECT *, 1 AS log_no FROM order_log UNION ALL SELECT *, 2 FROM order_log_next)
         WHERE topic = 'orders' ORDER BY topic, part_no, log_offset, log_no""").replace(
    "SELECT part_no, log_offset, log_ts,", "SELECT log_no, part_no, log_offset, log_ts,").replace("ORDER BY log_ts, log_offset", "ORDER BY log_no, log_ts, log_offset")

LATE_ORDERS_BACKFILL_SQL = "WITH " + _BOTH_LOGS + """,
judged AS (SELECT *, partition_time IS NULL OR window_end + INTERVAL 15 SECOND > partition_time AS kept FROM win)
SELECT location_id, order_type, window_start, window_end, count(*) FILTER (kept) AS kept_count,
       CAST(coalesce(sum(final_amount) FILTER (kept), 0) AS DECIMAL(28, 2)) AS kept_revenue,
       count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(28, 2)) AS revenue
FROM judged GROUP BY ALL HAVING count(*) FILTER (NOT kept) > 0"""

LATE_ORDERS_BY_STORE_SQL = "WITH " + TIMED_ORDERS_SQL + """
SELECT location_id, order_type,
       count(*) FILTER (WHERE partition_time IS NULL OR window_end > partition_time) AS on_time,
       count(*) FILTER (WHERE window_end <= partition_time AND window_end + INTERVAL 15 SECOND > partition_time)
         AS late_kept,
       count(*) FILTER (WHERE window_end + INTERVAL 15 SECOND <= partition_time) AS dropped
FROM win WHERE own_time IS NOT NULL GROUP BY ALL"""

ORDER_LINE_ITEM_SALES_SQL = "WITH " + VALID_ORDERS_SQL + r""",
lines AS (
  SELECT v.location_id, v.order_type, v.part_no, v.log_offset, u.li
  FROM valid v, unnest(CAST(json_extract(v.j, '$.orderLineItems') AS JSON[])) AS u(li)),
typed AS (
  SELECT location_id, order_type, part_no, log_offset, json_extract_string(li, '$.item') AS item,
         CAST(json_extract_string(li, '$.count') AS INTEGER) AS cnt,
         CAST(json_extract_string(li, '$.amount') AS DECIMAL(18, 2)) AS amount
  FROM lines)
SELECT location_id, order_type, item, CAST(sum(cnt) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS line_amount, count(*) AS lines,
       count(DISTINCT (part_no, log_offset)) AS orders
FROM typed WHERE item IS NOT NULL GROUP BY ALL"""

DECODE_ERROR_SUMMARY_SQL = "WITH " + ORDER_FIELDS_SQL + r"""
SELECT part_no,
  CASE WHEN payload IS NULL THEN 'null'
       WHEN trim(payload) = '' THEN 'empty'
       WHEN NOT is_object THEN 'malformed'
       WHEN id_ok AND fa_ok AND time_ok AND items_ok AND known_ok AND order_type IN ('GENERAL', 'RESTAURANT')
         THEN 'ok'
       ELSE 'invalid' END AS outcome,
  count(*) AS record_count
FROM checked GROUP BY ALL"""

_SKIP_OK = ("is_object AND id_ok AND fa_ok AND time_ok AND items_ok "
            "AND (ot_t IS NULL OR ot_t = 'NULL' OR order_type IN ('GENERAL', 'RESTAURANT'))")

DECODE_SKIP_SQL = "WITH " + ORDER_FIELDS_SQL + f"""
SELECT part_no, log_offset, order_id, location_id, order_type, final_amount FROM checked WHERE {_SKIP_OK}"""

DEAD_LETTER_SQL = "WITH " + ORDER_FIELDS_SQL + f"""
SELECT part_no, log_offset, key, payload FROM checked WHERE payload IS NOT NULL AND NOT ({_SKIP_OK})"""

_STRICT_OK = "is_object AND id_ok AND fa_ok AND time_ok AND items_ok AND known_ok"

SPLIT_BRANCH_SQL = "WITH " + ORDER_FIELDS_SQL + f"""
SELECT part_no, log_offset, CASE order_type WHEN 'GENERAL' THEN 'general' ELSE 'restaurant' END AS branch
FROM checked WHERE {_STRICT_OK} AND ot_t = 'VARCHAR' AND order_type IN ('GENERAL', 'RESTAURANT')"""

PROJECT_REVENUE_SQL = "WITH " + ORDER_FIELDS_SQL + f"""
SELECT part_no, log_offset, key, location_id, final_amount
FROM checked WHERE {_STRICT_OK} AND order_type IN ('GENERAL', 'RESTAURANT')"""

ORDER_ROUTING_SQL = "WITH " + ORDER_FIELDS_SQL + f"""
SELECT part_no, log_offset,
       CASE order_type WHEN 'GENERAL' THEN 'general_orders' ELSE 'restaurant_orders' END AS out_topic,
       key, location_id, final_amount
FROM checked WHERE {_STRICT_OK} AND order_type IN ('GENERAL', 'RESTAURANT')"""

_ANY_TYPE_OK = "is_object AND id_ok AND fa_ok AND time_ok AND items_ok AND ot_t = 'VARCHAR'"

SELECT_KEY_SQL = "WITH " + ORDER_FIELDS_SQL + f"""
SELECT part_no, log_offset, key AS old_key, location_id AS key, order_id FROM checked WHERE {_ANY_TYPE_OK}"""

FLAT_MAP_VALUES_SQL = "WITH " + ORDER_FIELDS_SQL + f""",
valid AS (SELECT * FROM checked WHERE {_ANY_TYPE_OK}),
lines AS (
  SELECT v.part_no, v.log_offset, v.key, v.order_id, u.li, u.pos
  FROM valid v, unnest(CAST(json_extract(v.j, '$.orderLineItems') AS JSON[])) WITH ORDINALITY AS u(li, pos))
SELECT part_no, log_offset, CAST(pos - 1 AS INTEGER) AS pos, key, order_id,
       json_extract_string(li, '$.item') AS item, CAST(json_extract_string(li, '$.count') AS INTEGER) AS item_count,
       CAST(json_extract_string(li, '$.amount') AS DECIMAL(18, 2)) AS amount
FROM lines"""

ORDER_INGEST_SQL = "WITH " + ORDER_FIELDS_SQL + r""",
valid AS (SELECT * FROM checked WHERE is_object AND id_ok AND fa_ok AND time_ok AND items_ok),
own AS (SELECT *, date_trunc('millisecond', ordered_at) + INTERVAL 6 HOUR AS own_time FROM valid),
pt AS (SELECT *, max(own_time) OVER (PARTITION BY part_no ORDER BY log_ts, log_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS partition_time FROM own)
SELECT part_no, log_offset, location_id AS key, order_id, order_type, final_amount,
       coalesce(own_time, partition_time) AS event_time
FROM pt WHERE coalesce(own_time, partition_time) IS NOT NULL"""

# ---------------------------------------------------------------- stores

STORE_DIRECTORY_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM store_log WHERE topic = 'stores'),
decided AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN payload::JSON END AS j
  FROM recs WHERE key IS NOT NULL),
kept AS (SELECT * FROM decided WHERE payload IS NULL OR j IS NOT NULL),
last AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY key ORDER BY log_ts DESC, part_no DESC,
                                                                     log_offset DESC) = 1)
SELECT key AS location_id,
       json_extract_string(j, '$.address.addressLine1') AS address_line1,
       json_extract_string(j, '$.address.addressLine2') AS address_line2,
       json_extract_string(j, '$.address.city') AS city, json_extract_string(j, '$.address.state') AS state,
       json_extract_string(j, '$.address.zip') AS zip, json_extract_string(j, '$.contactNum') AS contact_num,
       log_ts AS updated_at
FROM last WHERE payload IS NOT NULL"""

TABLE_LATEST_SQL = r"""
WITH recs AS (SELECT * FROM store_log WHERE topic = 'stores' AND key IS NOT NULL),
last AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY key ORDER BY log_ts DESC, part_no DESC,
                                                                     log_offset DESC) = 1)
SELECT key, payload FROM last WHERE payload IS NOT NULL"""

JOIN_REVENUE_STORE_SQL = "WITH " + VALID_ORDERS_SQL + r""",
rev AS (SELECT location_id, order_type, count(*) AS order_count,
               CAST(sum(final_amount) AS DECIMAL(28, 2)) AS revenue FROM valid GROUP BY ALL),
st AS (""" + STORE_DIRECTORY_SQL.replace("WITH recs", "WITH srecs").replace("FROM recs", "FROM srecs") + r""")
SELECT r.location_id, r.order_type, r.order_count, r.revenue, s.address_line1, s.address_line2, s.city, s.state,
       s.zip, s.contact_num
FROM rev r JOIN st s ON r.location_id = s.location_id"""

SINK_PRINT_SQL = r"""
SELECT DISTINCT part_no, log_offset,
       '[stores]: ' || coalesce(key, 'null') || ', ' || coalesce(payload, 'null') AS line
FROM store_log WHERE topic = 'stores'"""

# The producer writes stores in the compact layout the topic sink uses, so a
# decodable store record is written back byte for byte.
SINK_TOPIC_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM store_log WHERE topic = 'stores')
SELECT part_no, log_offset, key, payload AS value FROM recs
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_type(payload, '$.locationId') = 'VARCHAR'"""

# ---------------------------------------------------------------- words

_WORDS = r"""
recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM word_log WHERE topic = 'TOPIC')"""

_LATEST_WORDS = "WITH " + _WORDS.replace("TOPIC", "words") + r""",
last AS (SELECT * FROM recs WHERE key IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY log_ts DESC, part_no DESC, log_offset DESC) = 1)
"""

TABLE_GLOBAL_SQL = _LATEST_WORDS + "SELECT key, value FROM last WHERE value IS NOT NULL"

WORDS_PER_VALUE_SQL = _LATEST_WORDS + "SELECT value, count(*) AS key_count FROM last WHERE value IS NOT NULL GROUP BY value"

TABLE_FILTER_SQL = _LATEST_WORDS + "SELECT key, value FROM last WHERE value IS NOT NULL AND length(value) >= 2"

# DuckDB upper-cases 'ß' to 'ẞ'; full Unicode rules give 'SS', so spell that out.
TABLE_MAP_VALUES_SQL = _LATEST_WORDS + \
    "SELECT key, upper(replace(value, 'ß', 'ss')) AS value FROM last WHERE value IS NOT NULL"

WORDS_LATEST_TABLE_SQL = _LATEST_WORDS + """
SELECT key, upper(replace(value, 'ß', 'ss')) AS value FROM last WHERE value IS NOT NULL AND length(value) >= 2"""

TABLE_CHANGELOG_SQL = "WITH " + _WORDS.replace("TOPIC", "words") + r"""
SELECT part_no, log_offset, key, value,
       row_number() OVER (PARTITION BY key ORDER BY log_ts, part_no, log_offset) AS seq
FROM recs WHERE key IS NOT NULL"""

_AGG_WORDS = "WITH " + _WORDS.replace("TOPIC", "aggregate") + r""",
kv AS (SELECT * FROM recs WHERE key IS NOT NULL AND value IS NOT NULL)
"""

AGG_COUNT_SQL = _AGG_WORDS + "SELECT key, count(*) AS record_count FROM kv GROUP BY key"

GROUP_BY_SQL = "WITH " + _WORDS.replace("TOPIC", "aggregate") + """
SELECT value AS word, count(*) AS record_count FROM recs WHERE value IS NOT NULL GROUP BY value"""

GROUP_BY_KEY_SQL = _AGG_WORDS + """
SELECT key, list(value ORDER BY log_ts, part_no, log_offset) AS "values" FROM kv GROUP BY key"""

AGG_REDUCE_SQL = _AGG_WORDS + """
SELECT key, CASE WHEN count(*) = 1 THEN min(value)
                 ELSE string_agg(upper(replace(value, 'ß', 'ss')), '' ORDER BY log_ts, part_no, log_offset) END
            AS reduced
FROM kv GROUP BY key"""

AGG_AGGREGATE_SQL = _AGG_WORDS + """
SELECT key, list_sort(list(DISTINCT value)) AS words, count(*) AS running_count FROM kv GROUP BY key"""

WORD_AGGREGATES_SQL = _AGG_WORDS + """
SELECT key, count(*) AS record_count,
       CASE WHEN count(*) = 1 THEN min(value)
            ELSE string_agg(upper(replace(value, 'ß', 'ss')), '' ORDER BY log_ts, part_no, log_offset) END
         AS reduced,
       list_sort(list(DISTINCT value)) AS words, count(*) AS running_count
FROM kv GROUP BY key"""

WORD_WINDOW_COUNTS_SQL = "WITH " + _WORDS.replace("TOPIC", "windows-words") + r"""
SELECT key, make_timestamp(CAST(floor(epoch_ms(log_ts) / 5000) * 5000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(epoch_ms(log_ts) / 5000) * 5000000 + 5000000 AS BIGINT)) AS window_end, count(*) AS record_count
FROM recs WHERE key IS NOT NULL GROUP BY ALL"""

WINDOW_SLIDING_COUNT_SQL = "WITH " + _WORDS.replace("TOPIC", "windows-words") + r""",
starts AS (SELECT key, floor(epoch_ms(log_ts) / 5000) * 5 AS s0 FROM recs WHERE key IS NOT NULL),
both_ AS (SELECT key, s0 AS s FROM starts UNION ALL SELECT key, s0 - 5 AS s FROM starts)
SELECT key, make_timestamp(CAST(s * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((s + 10) * 1000000 AS BIGINT)) AS window_end,
       count(*) AS record_count
FROM both_ GROUP BY ALL"""

# ---------------------------------------------------------------- alphabets

JOIN_STREAM_TABLE_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM alphabet_log WHERE key IS NOT NULL),
u AS (
  SELECT key, value, log_ts, part_no, log_offset, CASE WHEN topic = 'alphabets' THEN 0 ELSE 1 END AS side
  FROM recs WHERE topic = 'alphabets' OR (topic = 'alphabets_abbreviations' AND value IS NOT NULL)),
looked AS (
  SELECT *, last(CASE WHEN side = 0 THEN {'v': value} END IGNORE NULLS) OVER (
              PARTITION BY key ORDER BY log_ts, side, part_no, log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t
  FROM u)
SELECT part_no, log_offset, key, value AS abbreviation, t.v AS description
FROM looked WHERE side = 1 AND t.v IS NOT NULL"""

ABBREVIATION_LOOKUP_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM alphabet_log WHERE key IS NOT NULL),
now AS (
  SELECT DISTINCT ON (key) key, value FROM recs WHERE topic = 'alphabets' ORDER BY key, log_ts DESC, part_no DESC, log_offset DESC)
SELECT r.part_no, r.log_offset, r.key, r.value AS abbreviation, now.value AS description
FROM recs r JOIN now USING (key)
WHERE r.topic = 'alphabets_abbreviations' AND r.value IS NOT NULL AND now.value IS NOT NULL"""

JOIN_STREAM_STREAM_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM alphabet_log
              WHERE key IS NOT NULL AND value IS NOT NULL),
l AS (SELECT * FROM recs WHERE topic = 'alphabets_abbreviations'),
r AS (SELECT * FROM recs WHERE topic = 'alphabets')
SELECT l.part_no AS left_part_no, l.log_offset AS left_offset, r.part_no AS right_part_no,
       r.log_offset AS right_offset, l.key, l.value AS abbreviation, r.value AS description
FROM l JOIN r ON l.key = r.key AND abs(epoch_ms(r.log_ts) - epoch_ms(l.log_ts)) < 5000"""

# ---------------------------------------------------------------- greetings

_GREETINGS = r"""
recs AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM greeting_log
         WHERE topic IN ('greetings', 'greetings_spanish')),
parsed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN payload::JSON END AS j
  FROM recs),
g AS (
  SELECT topic, part_no, log_offset, key, j, j IS NOT NULL AS is_object,
         coalesce(json_type(j, '$.message') = 'VARCHAR', false) AS message_ok,
         json_extract_string(j, '$.message') AS message,
         json_type(j, '$.timeStamp') AS ts_t, json_extract_string(j, '$.timeStamp') AS ts_s,
         coalesce(len(list_filter(json_keys(j), lambda k: k NOT IN ('message', 'timeStamp'))) = 0, false) AS known_ok
  FROM parsed),
gm AS (SELECT *, length(message) + length(regexp_replace(message, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS len16,
              CASE WHEN ts_t = 'VARCHAR' THEN try_cast(ts_s AS TIMESTAMP) END AS time_stamp
       FROM g)
"""

MERGE_SQL = "WITH " + _GREETINGS + "SELECT topic, part_no, log_offset, key, message FROM gm WHERE message_ok"

FILTER_SQL = "WITH " + _GREETINGS + \
    "SELECT topic, part_no, log_offset, message FROM gm WHERE message_ok AND len16 > 1"

FILTER_NOT_SQL = "WITH " + _GREETINGS + \
    "SELECT topic, part_no, log_offset, message FROM gm WHERE is_object AND NOT coalesce(len16 < 5, false)"

MAP_VALUES_SQL = "WITH " + _GREETINGS + """
SELECT topic, part_no, log_offset, key, upper(replace(message, 'ß', 'ss')) AS message, time_stamp
FROM gm WHERE message_ok"""

POISON_GUARD_SQL = "WITH " + _GREETINGS + \
    "SELECT topic, part_no, log_offset, message FROM gm WHERE message_ok AND len16 > 1"

SINK_ERROR_BUDGET_SQL = "WITH " + _GREETINGS + r"""
SELECT topic, part_no, log_offset, upper(replace(message, 'ß', 'ss')) AS message,
       CAST(strlen(upper(replace(message, 'ß', 'ss'))) AS INTEGER) AS message_bytes
FROM gm WHERE is_object AND message_ok AND known_ok AND (ts_t IS NULL OR ts_t = 'NULL' OR time_stamp IS NOT NULL)
  AND len16 > 1"""

PEEK_SQL = "WITH " + _GREETINGS + r""",
d AS (SELECT *, is_object AND message_ok AND known_ok
                AND (ts_t IS NULL OR ts_t = 'NULL' OR time_stamp IS NOT NULL) AS decoded FROM gm)
SELECT 'read' AS stage, count(*) AS record_count FROM d
UNION ALL SELECT 'decoded', count(*) FILTER (WHERE decoded) FROM d
UNION ALL SELECT 'filtered', count(*) FILTER (WHERE decoded AND len16 > 1) FROM d
UNION ALL SELECT 'mapped', count(*) FILTER (WHERE decoded AND len16 > 1) FROM d"""

# ---------------------------------------------------------------- streaming jobs' final results

ORDER_RESULTS_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT location_id, order_type, count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(28, 2)) AS revenue
FROM valid GROUP BY ALL"""

SOURCE_STREAM_SQL = """
SELECT DISTINCT topic, part_no, log_offset, log_ts, key, payload FROM order_log WHERE topic = 'orders'"""

SOURCE_MULTI_TOPIC_SQL = """
SELECT DISTINCT topic, part_no, log_offset, log_ts, key, payload FROM greeting_log
WHERE topic IN ('greetings', 'greetings_spanish')"""

# Strict decoding of every order record; all columns of json_decode except the
# error text, whose wording is free.
JSON_DECODE_FIELDS_SQL = "WITH " + ORDER_FIELDS_SQL + r""",
v AS (SELECT *, is_object AND id_ok AND fa_ok AND time_ok AND items_ok AND known_ok
                AND order_type IN ('GENERAL', 'RESTAURANT') AS is_valid FROM checked)
SELECT part_no, log_offset, is_valid,
       CASE WHEN is_valid THEN order_id END AS order_id,
       CASE WHEN is_valid THEN location_id END AS location_id,
       CASE WHEN is_valid THEN final_amount END AS final_amount,
       CASE WHEN is_valid THEN order_type END AS order_type,
       CASE WHEN is_valid THEN from_json(json_extract(j, '$.orderLineItems'),
            '[{"item": "VARCHAR", "count": "INTEGER", "amount": "DECIMAL(18,2)"}]') END AS line_items,
       CASE WHEN is_valid THEN ordered_at END AS ordered_at
FROM v"""

# ---------------------------------------------------------------- logs, streaks, peaks, baskets

LOG_COMPLETENESS_SQL = r"""
WITH recs AS (
""" + "\n  UNION ALL ".join(f"SELECT topic, part_no, log_offset, log_ts FROM {t}" for t in (
    "order_log", "order_log_next", "store_log", "greeting_log", "word_log", "alphabet_log")) + r"""),
offsets AS (SELECT topic, part_no, log_offset, count(*) AS n, min(log_ts) AS a, max(log_ts) AS b FROM recs GROUP BY ALL),
runs AS (SELECT *, log_offset - row_number() OVER (PARTITION BY topic, part_no ORDER BY log_offset) AS run FROM offsets)
SELECT topic, part_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(n - 1) AS BIGINT) AS repeat_count, min(a) AS first_ts, max(b) AS last_ts
FROM runs GROUP BY topic, part_no, run"""

WORD_STREAKS_SQL = _AGG_WORDS.rstrip() + r""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_ts, part_no, log_offset)
          - row_number() OVER (PARTITION BY key, value ORDER BY log_ts, part_no, log_offset) AS run FROM kv),
streaks AS (SELECT key, value, count(*) AS n, min((log_ts, part_no, log_offset)) AS began, min(log_ts) AS ts FROM numbered GROUP BY key, value, run)
SELECT key, value AS word, n AS streak_length, ts AS started_at FROM streaks
QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, began) = 1"""

STORE_PEAK_LOAD_SQL = "WITH " + TIMED_ORDERS_SQL + r""",
windows AS (
  SELECT location_id, event_time AS t, count(*) OVER w AS n, sum(final_amount) OVER w AS amount FROM timed
  WINDOW w AS (PARTITION BY location_id ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL 29999 MILLISECOND FOLLOWING))
SELECT location_id, t AS peak_start, n AS peak_orders, CAST(amount AS DECIMAL(28, 2)) AS peak_revenue FROM windows
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY n DESC, t) = 1"""

ITEMS_BOUGHT_TOGETHER_SQL = "WITH " + VALID_ORDERS_SQL + r""",
lines AS (SELECT part_no, log_offset, order_type, unnest(json_extract(j, '$.orderLineItems[*].item')) AS item FROM valid),
items AS (SELECT DISTINCT part_no, log_offset, order_type, item->>'$' AS item FROM lines WHERE json_type(item) = 'VARCHAR'),
totals AS (SELECT order_type, count(*) AS n FROM valid GROUP BY ALL),
single AS (SELECT order_type, item, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.order_type, a.item AS item_a, b.item AS item_b, count(*) AS n
  FROM items a JOIN items b ON a.part_no = b.part_no AND a.log_offset = b.log_offset AND a.item < b.item GROUP BY ALL)
SELECT p.order_type, item_a, item_b, p.n AS orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(p.n * t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.order_type = p.order_type AND a.item = item_a
JOIN single b ON b.order_type = p.order_type AND b.item = item_b JOIN totals t ON t.order_type = p.order_type"""

# ---------------------------------------------------------------- orders won back, matches, orders with stores

DEAD_LETTER_REPLAY_SQL = "WITH " + ORDER_FIELDS_SQL + r""",
typed AS (
  SELECT *, translate(regexp_replace(order_type, '^\s+|\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant
  FROM checked WHERE is_object AND id_ok AND fa_ok AND time_ok AND ot_t = 'VARCHAR' AND json_type(j, '$.locationId') = 'VARCHAR'),
good AS (SELECT *, order_type <> meant AS won FROM typed WHERE meant IN ('GENERAL', 'RESTAURANT'))
SELECT location_id, meant AS order_type, count(*) FILTER (won) AS recovered_count,
       CAST(sum(final_amount) FILTER (won) AS DECIMAL(28, 2)) AS recovered_revenue,
       count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(28, 2)) AS revenue
FROM good GROUP BY ALL HAVING count(*) FILTER (won) > 0"""

ABBREVIATION_MATCHES_SQL = JOIN_STREAM_STREAM_SQL.replace("FROM l JOIN r", "FROM l LEFT JOIN r")

# The orders of both order tables as one log, and the stores' records.
_ALL_ORDERS_SQL = VALID_ORDERS_SQL.replace("FROM order_log WHERE", "FROM (FROM order_log UNION ALL FROM order_log_next) WHERE")
_STORE_VERSIONS_SQL = r""",
versions AS (
  SELECT DISTINCT ON (part_no, log_offset) key AS store, log_ts AS ts, part_no AS p, log_offset AS o, payload IS NULL AS deleted, payload::JSON AS s
  FROM store_log WHERE topic = 'stores' AND key IS NOT NULL AND (payload IS NULL OR (json_valid(payload) AND json_type(payload) = 'OBJECT')))
"""
ORDER_STORE_HISTORY_SQL = "WITH " + _ALL_ORDERS_SQL + _STORE_VERSIONS_SQL + r"""
SELECT v.part_no, v.log_offset, order_id, location_id, order_type, final_amount,
       s->>'$.address.addressLine1' AS address_line1, s->>'$.address.addressLine2' AS address_line2, s->>'$.address.city' AS city,
       s->>'$.address.state' AS state, s->>'$.address.zip' AS zip, s->>'$.contactNum' AS contact_num
FROM valid v LEFT JOIN versions ON store = location_id AND ts <= log_ts
QUALIFY row_number() OVER (PARTITION BY v.part_no, v.log_offset ORDER BY ts DESC NULLS LAST, p DESC, o DESC) = 1"""

STATE_SALES_SQL = "WITH " + _ALL_ORDERS_SQL + _STORE_VERSIONS_SQL + r""",
current_ AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY store ORDER BY ts DESC, p DESC, o DESC) = 1),
sales AS (SELECT location_id, count(*) AS n, sum(final_amount) AS amount FROM valid GROUP BY ALL)
SELECT s->>'$.address.state' AS state, count(*) AS store_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM current_ LEFT JOIN sales ON location_id = store WHERE NOT deleted GROUP BY ALL"""
