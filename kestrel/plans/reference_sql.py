"""DuckDB SQL stating what several jobs return, used by the tests as an
independent check.  Each query reads views named after the input tables."""

# Valid click records: distinct by record key; the payload splits on single
# spaces (trailing empty fields dropped) into five fields, the first, fourth
# and fifth being 64-bit integers.
VALID_CLICKS_CTE = """
rec AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM click_log),
p AS (
  SELECT kafka_partition, kafka_offset, value,
         CASE WHEN value IS NULL THEN NULL
              WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM rec),
clicks AS (
  SELECT kafka_partition, kafka_offset,
         CAST(f[1] AS BIGINT) AS ms, f[2] AS area, f[3] AS city,
         CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
         DATE '1970-01-01' + CAST(floor(CAST(f[1] AS BIGINT) / 86400000.0) AS INTEGER) AS day
  FROM p
  WHERE len(f) = 5
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)
"""

AD_CLICK_DAILY_COUNTS_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT day, user_id, ad_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY day, user_id, ad_id
"""

AD_BLACKLIST_SQL = "WITH " + VALID_CLICKS_CTE + """,
counts AS (SELECT day, user_id, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT user_id, min(day) AS first_day FROM counts WHERE clicks >= 30 GROUP BY user_id
"""

BLOCKED_CLICK_FILTER_SQL = "WITH " + VALID_CLICKS_CTE + """,
counts AS (SELECT day, user_id, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL),
listed AS (SELECT DISTINCT user_id FROM counts WHERE clicks >= 30)
SELECT kafka_partition, kafka_offset, epoch_ms(ms) AS click_ts, day, area, city, user_id, ad_id
FROM clicks WHERE user_id NOT IN (SELECT user_id FROM listed)
"""

TOP_ADS_BY_CLICKS_SQL = "WITH " + VALID_CLICKS_CTE + """,
c AS (SELECT ad_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY ad_id)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank, ad_id, clicks
FROM c ORDER BY clicks DESC, ad_id LIMIT 10
"""

USER_AD_LISTS_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT user_id, list_sort(list(DISTINCT ad_id)) AS ads, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY user_id
"""

FOLD_BY_KEY_ZERO_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT ad_id, CAST(count(*) + 10 * count(DISTINCT kafka_partition) AS BIGINT) AS folded FROM clicks GROUP BY ad_id
"""

AGGREGATE_GLOBAL_ZERO_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT CAST(coalesce((SELECT sum(ad_id) FROM clicks), 0)
            + 10 * ((SELECT count(DISTINCT kafka_partition) FROM click_log) + 1) AS BIGINT) AS total
"""

BUCKET_SCALED_VALUES_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT kafka_partition, kafka_offset, CASE WHEN kafka_partition = 1 THEN 3 * ad_id ELSE ad_id END AS value
FROM clicks
"""

DISTINCT_CLICK_VALUES_SQL = """
WITH rec AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM click_log)
SELECT value, CAST(count(*) AS BIGINT) AS records FROM rec GROUP BY value
"""

CLICK_USER_ENRICH_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT c.kafka_partition, c.kafka_offset, c.day, c.user_id, c.ad_id, u.gender, u.user_level
FROM clicks c LEFT JOIN user_info u ON c.user_id = u.id
"""

# Words of each distinct word-log record, split on single spaces with
# trailing empty words dropped.
WORD_COUNT_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM word_log),
w AS (
  SELECT unnest(CASE WHEN value IS NULL THEN []::VARCHAR[]
                     WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM rec)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM w GROUP BY word
"""

LINE_SEARCH_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM word_log)
SELECT kafka_partition, kafka_offset, value FROM rec WHERE strpos(value, 'hello') > 0
"""

OFFSET_RANGES_SQL = """
WITH logs AS (
  SELECT * FROM click_log UNION ALL SELECT * FROM order_log
  UNION ALL SELECT * FROM order_detail_log UNION ALL SELECT * FROM word_log),
rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM logs)
SELECT topic, kafka_partition, min(kafka_offset) AS from_offset, max(kafka_offset) + 1 AS until_offset,
       CAST(count(*) AS BIGINT) AS records,
       max(kafka_offset) + 1 - min(kafka_offset) - count(*) AS gaps
FROM rec GROUP BY topic, kafka_partition
"""

OFFSET_RESUME_SQL = """
SELECT app_id, group_id, topic, kafka_partition, max(until_offset) AS start_offset
FROM offset_store GROUP BY ALL
"""

BUCKET_GLOM_SQL = """
SELECT app_id, group_id, topic, kafka_partition, list_sort(list(until_offset)) AS offsets,
       max(until_offset) AS max_offset
FROM offset_store GROUP BY ALL
"""

MESSAGE_LOG_UNION_SQL = """
SELECT * FROM click_log UNION ALL SELECT * FROM order_log
UNION ALL SELECT * FROM order_detail_log UNION ALL SELECT * FROM word_log
"""

USER_AGE_PROFILE_SQL = """
SELECT id,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(birthday, '%Y-%m-%d') IS NOT NULL
            THEN CAST(trunc((DATE '2026-03-16' - CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE)) / 365) AS INTEGER)
       END AS age
FROM user_info
"""

COLUMN_VALUE_COUNTS_SQL = """
SELECT 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS rows FROM user_info GROUP BY gender
UNION ALL
SELECT 'user_level', user_level, count(*) FROM user_info GROUP BY user_level
"""

SMALL_CROSS_JOIN_SQL = """
SELECT d.device_type, r.r_regionkey, r.r_name FROM device_catalog d CROSS JOIN region r
"""

PRUNED_PARTITION_JOIN_SQL = """
SELECT c.c_custkey, c.c_name, c.c_nationkey, n.n_name
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey WHERE n.n_regionkey = 1
"""

# Valid sensor lines: four space-separated fields, a finite decimal signal and
# an integer epoch-seconds time.
VALID_READINGS_CTE = """
p AS (
  SELECT arrived_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM device_lines),
readings AS (
  SELECT arrived_at, f[1] AS device, f[2] AS device_type, CAST(f[3] AS DOUBLE) AS signal,
         CAST(f[4] AS BIGINT) AS secs, make_timestamp(CAST(f[4] AS BIGINT) * 1000000) AS event_ts
  FROM p
  WHERE len(f) = 4
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[3] AS DOUBLE))
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
"""

DEVICE_SIGNAL_FILTER_COUNT_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT device_type, CAST(count(*) AS BIGINT) AS readings FROM readings WHERE signal > 10 GROUP BY device_type
"""

DEVICE_WINDOW_SIGNAL_SUMS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT make_timestamp((secs - ((secs % 6) + 6) % 6) * 1000000) AS window_start, device, sum(signal) AS signal_sum
FROM readings GROUP BY ALL
"""

CELLS_DELETE_SQL = """
WITH store AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_store),
d AS (SELECT * FROM cell_ops WHERE op = 'delete')
SELECT * FROM store s
WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.row_key = s.row_key
    AND (d.family IS NULL OR d.family = s.family)
    AND (d.qualifier IS NULL OR d.qualifier = s.qualifier)
    AND (d.version IS NULL OR s.version <= d.version))
"""

CELLS_SCAN_SQL = """
WITH store AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_store),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value ASC NULLS FIRST) AS rn FROM store)
  WHERE rn = 1)
SELECT o.op_id, n.row_key, n.family, n.qualifier, n.version, n.value
FROM cell_ops o JOIN newest n
  ON o.op = 'scan' AND n.row_key >= o.row_key AND (o.stop_key IS NULL OR n.row_key < o.stop_key)
"""

CELLS_GET_SQL = """
WITH store AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_store),
g AS (SELECT * FROM cell_ops WHERE op = 'get'),
m AS (
  SELECT g.op_id, s.*, coalesce(g.max_versions, 1) AS lim,
         row_number() OVER (PARTITION BY g.op_id, s.row_key, s.family, s.qualifier
                            ORDER BY s.version DESC, s.value ASC NULLS FIRST) AS rank
  FROM g JOIN store s ON s.row_key = g.row_key AND s.family = g.family
                      AND (g.qualifier IS NULL OR s.qualifier = g.qualifier))
SELECT op_id, row_key, family, qualifier, version, value, CAST(rank AS INTEGER) AS rank FROM m WHERE rank <= lim
"""

# Valid order records: one complete JSON object whose id is a string of digits.
VALID_ORDERS_CTE = """
orec AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM order_log),
oj AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js FROM orec),
orders AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         json_extract_string(js, '$.id') AS id,
         json_extract_string(js, '$.user_id') AS user_id,
         json_extract_string(js, '$.province_id') AS province_id,
         json_extract_string(js, '$.order_status') AS order_status,
         json_extract_string(js, '$.payment_way') AS payment_way,
         json_extract_string(js, '$.consignee_tel') AS consignee_tel,
         json_extract_string(js, '$.create_time') AS create_time,
         json_extract_string(js, '$.operate_time') AS operate_time,
         json_extract_string(js, '$.tracking_no') AS tracking_no,
         CASE WHEN json_type(js, '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(js, '$.total_amount') AS DOUBLE) END AS total_amount
  FROM oj
  WHERE js IS NOT NULL AND regexp_full_match(json_extract_string(js, '$.id'), '[0-9]+'))
"""

# Valid detail records: a complete JSON object with non-null id and order_id.
VALID_DETAILS_CTE = """
drec AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM order_detail_log),
dj AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js FROM drec),
details AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         json_extract_string(js, '$.id') AS detail_id,
         json_extract_string(js, '$.order_id') AS order_id,
         json_extract_string(js, '$.sku_id') AS sku_id,
         json_extract_string(js, '$.sku_name') AS sku_name,
         json_extract_string(js, '$.order_price') AS order_price,
         json_extract_string(js, '$.sku_num') AS sku_num
  FROM dj
  WHERE js IS NOT NULL AND json_extract_string(js, '$.id') IS NOT NULL
    AND json_extract_string(js, '$.order_id') IS NOT NULL)
"""

LATEST_ORDERS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_ts DESC, kafka_partition DESC,
                                 kafka_offset DESC) AS rn FROM orders)
  WHERE rn = 1)
"""

ORDER_JSON_PARSE_SQL = "WITH " + VALID_ORDERS_CTE + "SELECT * FROM orders"

ORDERS_PER_STATUS_SQL = "WITH " + VALID_ORDERS_CTE + """
SELECT order_status, CAST(count(*) AS BIGINT) AS records FROM orders GROUP BY order_status
"""

CLEAN_ORDERS_SQL = "WITH " + VALID_ORDERS_CTE + """,
c AS (SELECT *, CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS create_ts FROM orders)
SELECT kafka_partition, kafka_offset, id, user_id, order_status, total_amount,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS masked_tel,
       create_ts, strftime(create_ts, '%Y-%m-%d') AS create_date, strftime(create_ts, '%H') AS create_hour
FROM c
"""

ORDER_UPSERT_LATEST_SQL = "WITH " + VALID_ORDERS_CTE + "," + LATEST_ORDERS_CTE + """
SELECT id, user_id, province_id, order_status, operate_time, tracking_no, total_amount, kafka_ts AS updated_at
FROM latest
"""

ORDER_AMOUNT_AVERAGE_SQL = "WITH " + VALID_ORDERS_CTE + "," + LATEST_ORDERS_CTE + """
SELECT province_id, CAST(count(*) AS BIGINT) AS orders, coalesce(avg(total_amount), 'NaN'::DOUBLE) AS avg_amount
FROM latest GROUP BY province_id
"""

SKU_PRICE_MEAN_SQL = "WITH " + VALID_DETAILS_CTE + """,
p AS (SELECT sku_id, TRY_CAST(order_price AS DOUBLE) AS price FROM details)
SELECT sku_id, sum(price) AS price_sum, CAST(count(price) AS BIGINT) AS price_count,
       CASE WHEN count(price) > 0 THEN sum(price) / count(price) END AS mean_price
FROM p GROUP BY sku_id
"""

SKU_QUANTITY_INT_MEAN_SQL = "WITH " + VALID_DETAILS_CTE + """,
q AS (SELECT sku_id, CAST(sku_num AS BIGINT) AS qty FROM details
      WHERE regexp_full_match(sku_num, '-?[0-9]+') AND TRY_CAST(sku_num AS BIGINT) IS NOT NULL)
SELECT sku_id, CAST(trunc(sum(qty) / count(*)) AS BIGINT) AS mean_qty FROM q GROUP BY sku_id
"""

ORDER_DETAIL_FULL_JOIN_SQL = "WITH " + VALID_ORDERS_CTE + "," + LATEST_ORDERS_CTE + "," + VALID_DETAILS_CTE + """
SELECT coalesce(l.id, d.order_id) AS order_id, l.order_status, d.detail_id, d.sku_id
FROM latest l FULL OUTER JOIN details d ON l.id = d.order_id
"""

ORDER_DETAIL_COGROUP_SQL = "WITH " + VALID_ORDERS_CTE + "," + VALID_DETAILS_CTE + """,
ids AS (SELECT id AS order_id FROM orders UNION SELECT order_id FROM details),
s AS (SELECT id AS order_id, list_sort(list(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL)) AS statuses
      FROM orders GROUP BY id),
d AS (SELECT order_id, list_sort(list(detail_id)) AS detail_ids FROM details GROUP BY order_id)
SELECT ids.order_id, coalesce(s.statuses, []::VARCHAR[]) AS statuses, coalesce(d.detail_ids, []::VARCHAR[]) AS detail_ids
FROM ids LEFT JOIN s USING (order_id) LEFT JOIN d USING (order_id)
"""

SALE_DETAIL_SQL = "WITH " + VALID_ORDERS_CTE + "," + LATEST_ORDERS_CTE + "," + VALID_DETAILS_CTE + """
SELECT d.detail_id AS order_detail_id, d.order_id, l.order_status, l.create_time, l.user_id, d.sku_id,
       u.gender AS user_gender,
       coalesce(CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_strptime(u.birthday, '%Y-%m-%d') IS NOT NULL
                     THEN CAST(trunc((DATE '2026-03-16' - CAST(try_strptime(u.birthday, '%Y-%m-%d') AS DATE)) / 365)
                               AS INTEGER) END, 0) AS user_age,
       u.user_level,
       coalesce(CASE WHEN isnan(TRY_CAST(d.order_price AS DOUBLE)) THEN NULL ELSE TRY_CAST(d.order_price AS DOUBLE) END,
                0.0) AS sku_price,
       d.sku_name,
       strftime(CAST(try_strptime(l.create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), '%Y-%m-%d') AS dt
FROM details d JOIN latest l ON l.id = d.order_id
LEFT JOIN user_info u ON u.id = TRY_CAST(l.user_id AS BIGINT)
"""

USERS_CLICK_AND_ORDER_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + """
SELECT DISTINCT c.user_id FROM clicks c
WHERE c.user_id IN (SELECT TRY_CAST(user_id AS BIGINT) FROM orders WHERE regexp_full_match(user_id, '[0-9]+'))
"""

USERS_CLICK_WITHOUT_ORDER_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + """
SELECT c.user_id FROM clicks c
WHERE c.user_id NOT IN (SELECT TRY_CAST(user_id AS BIGINT) FROM orders
                        WHERE regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL)
"""

CREATIONS_CTE = """
created AS (
  SELECT id AS order_id, CAST(user_id AS BIGINT) AS o_user,
         CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS create_ts
  FROM orders
  WHERE order_status = '1001' AND regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

CLICK_ORDER_ATTRIBUTION_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + "," + CREATIONS_CTE + """
SELECT o.order_id, c.user_id, c.kafka_partition AS click_partition, c.kafka_offset AS click_offset,
       make_timestamp(c.ms * 1000) AS click_ts, o.create_ts
FROM clicks c JOIN created o ON c.user_id = o.o_user
 AND make_timestamp(c.ms * 1000) <= o.create_ts AND o.create_ts <= make_timestamp(c.ms * 1000) + INTERVAL 1 HOUR
"""

CLICK_ORDER_WINDOW_JOIN_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + "," + CREATIONS_CTE + """,
cw AS (SELECT user_id, make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS window_start,
              CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY ALL),
ow AS (SELECT o_user AS user_id, time_bucket(INTERVAL 1 HOUR, create_ts) AS window_start,
              CAST(count(*) AS BIGINT) AS orders FROM created GROUP BY ALL)
SELECT cw.user_id, cw.window_start, cw.clicks, ow.orders FROM cw JOIN ow USING (user_id, window_start)
"""

DEVICE_LINE_PARSE_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT arrived_at, device, device_type, signal, event_ts FROM readings
"""

DEVICE_TUMBLING_COUNTS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT make_timestamp((secs - ((secs % 5) + 5) % 5) * 1000000) AS window_start,
       make_timestamp((secs - ((secs % 5) + 5) % 5 + 5) * 1000000) AS window_end,
       strftime(make_timestamp((secs - ((secs % 5) + 5) % 5) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_text,
       device_type, CAST(count(*) AS BIGINT) AS readings
FROM readings GROUP BY ALL
"""


DEVICE_STATIC_JOIN_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT r.arrived_at, r.device, r.device_type, r.signal, r.event_ts, c.type_name, c.category, c.rated_signal
FROM readings r LEFT JOIN device_catalog c ON r.device_type = c.device_type
"""

DEVICE_READING_DEDUP_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT device, event_ts, device_type, signal, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY device, event_ts ORDER BY arrived_at, signal) AS rn FROM readings)
WHERE rn = 1
"""

DEVICE_SLIDING_LINE_COUNTS_SQL = """
WITH t AS (SELECT line, epoch_us(arrived_at) AS us FROM device_lines),
w AS (SELECT line, us - ((us % 3000000) + 3000000) % 3000000 - k * 3000000 AS start_us
      FROM t, (SELECT unnest([0, 1, 2]) AS k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 9000000) AS window_end,
       line, CAST(count(*) AS BIGINT) AS lines
FROM w GROUP BY ALL
"""

BUCKET_MAX_SUM_BY_KEY_SQL = "WITH " + VALID_READINGS_CTE + """,
b AS (SELECT device_type, (secs - ((secs % 86400) + 86400) % 86400) AS day_s, greatest(0.0, max(signal)) AS m
      FROM readings GROUP BY ALL)
SELECT device_type, sum(m) AS total FROM b GROUP BY device_type
"""

STREAM_BATCH_WORD_COUNT_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM word_log),
w AS (
  SELECT make_timestamp(epoch_us(kafka_ts) - ((epoch_us(kafka_ts) % 2000000) + 2000000) % 2000000) AS batch_start,
         unnest(CASE WHEN value IS NULL THEN []::VARCHAR[]
                     WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM rec)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS occurrences FROM w GROUP BY ALL
"""

RAW_LOG_LANDING_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM click_log UNION ALL SELECT * FROM order_log
  UNION ALL SELECT * FROM order_detail_log UNION ALL SELECT * FROM word_log)
"""

CLICK_LOG_INGEST_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT kafka_partition, kafka_offset, make_timestamp(ms * 1000) AS click_ts, day, area, city, user_id, ad_id
FROM clicks
"""

AD_CLICK_PUBLISH_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, 'ad_click_clean' AS topic,
       CAST(NULL AS VARCHAR) AS key,
       CAST(ms AS VARCHAR) || ' ' || area || ' ' || city || ' ' || CAST(user_id AS VARCHAR) || ' '
         || CAST(ad_id AS VARCHAR) AS value
FROM clicks
"""

AD_RUNNING_CLICK_TOTALS_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT ad_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY ad_id
"""

AD_CLICK_BLACKLIST_STREAM_SQL = "WITH " + VALID_CLICKS_CTE + """,
counts AS (SELECT day, user_id, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT DISTINCT user_id FROM counts WHERE clicks >= 30
"""

PROFILE_DELIMITED_SCAN_SQL = """
SELECT source_file, line_no, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4
FROM (SELECT source_file, line_no, string_split(line, ',') AS f FROM profile_lines)
"""

COLUMN_CATEGORIES_SQL = """
WITH p AS (
  SELECT 'device_type' AS column_name, device_type AS value FROM device_catalog
  UNION ALL SELECT 'type_name', type_name FROM device_catalog
  UNION ALL SELECT 'category', category FROM device_catalog)
SELECT column_name, coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []::VARCHAR[]) AS values,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls
FROM p GROUP BY column_name
"""

ZIP_BY_POSITION_SQL = """
WITH a AS (SELECT id, row_number() OVER (ORDER BY id) AS pos FROM user_info),
b AS (SELECT id, row_number() OVER (ORDER BY create_time DESC NULLS LAST, id) AS pos FROM user_info)
SELECT a.pos, a.id AS left_id, b.id AS right_id FROM a JOIN b USING (pos)
"""

ORDERS_SORTED_BY_AMOUNT_SQL = "WITH " + VALID_ORDERS_CTE + "," + LATEST_ORDERS_CTE + """
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, CAST(id AS HUGEINT)) AS pos, id, total_amount
FROM latest
"""

LOG_QUALITY_REPORT_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + """,
logs AS (
  SELECT * FROM click_log UNION ALL SELECT * FROM order_log
  UNION ALL SELECT * FROM order_detail_log UNION ALL SELECT * FROM word_log),
r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM logs),
n AS (SELECT topic, count(*) AS rows FROM logs GROUP BY topic),
click_log_rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM click_log),
order_log_rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM order_log),
bad AS (
  SELECT 'ad_click' AS topic, (SELECT count(*) FROM click_log_rec) - (SELECT count(*) FROM clicks) AS b
  UNION ALL SELECT 'order_info', (SELECT count(*) FROM order_log_rec) - (SELECT count(*) FROM orders))
SELECT r.topic, CAST(n.rows AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       CAST(n.rows - count(*) AS BIGINT) AS replays,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty_values,
       CAST(any_value(bad.b) AS BIGINT) AS bad_values
FROM r JOIN n USING (topic) LEFT JOIN bad USING (topic)
GROUP BY r.topic, n.rows
"""

WORD_TEXT_EXPORT_SQL = """
SELECT value AS line FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM word_log)
WHERE value IS NOT NULL
"""

CELLS_PUT_SQL = """
WITH store AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_store),
puts AS (
  SELECT op_id, row_key, family, qualifier, coalesce(version, 1773619200000) AS version, value FROM cell_ops
  WHERE op = 'put' AND family IN (SELECT family FROM store)),
win AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY op_id DESC) AS rn
    FROM puts)
  WHERE rn = 1)
SELECT * FROM store s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.row_key = s.row_key AND w.family = s.family
                  AND w.qualifier = s.qualifier AND w.version = s.version)
UNION ALL SELECT * FROM win
"""

CELLS_DELETE_LATEST_SQL = """
WITH store AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_store),
cells AS (SELECT DISTINCT row_key, family, qualifier FROM store),
req AS (
  SELECT c.row_key, c.family, c.qualifier, count(*) AS m
  FROM cell_ops o JOIN cells c ON o.op = 'delete_latest' AND c.row_key = o.row_key AND c.family = o.family
                                  AND (o.qualifier IS NULL OR c.qualifier = o.qualifier)
  GROUP BY ALL),
vers AS (SELECT DISTINCT row_key, family, qualifier, version FROM store),
ranked AS (
  SELECT v.*, r.m, dense_rank() OVER (PARTITION BY v.row_key, v.family, v.qualifier ORDER BY v.version DESC) AS d
  FROM vers v JOIN req r USING (row_key, family, qualifier)),
doomed AS (SELECT row_key, family, qualifier, version FROM ranked WHERE d <= m)
SELECT * FROM store s
WHERE NOT EXISTS (SELECT 1 FROM doomed x WHERE x.row_key = s.row_key AND x.family = s.family
                  AND x.qualifier = s.qualifier AND x.version = s.version)
"""

EXACTLY_ONCE_WORD_COUNTS_SQL = """
WITH start AS (
  SELECT topic, kafka_partition, max(until_offset) AS s FROM offset_store
  WHERE app_id = 'word-totals' AND group_id = 'wc-group' GROUP BY ALL),
rec AS (
  SELECT DISTINCT ON (w.topic, w.kafka_partition, w.kafka_offset) w.*
  FROM word_log w LEFT JOIN start USING (topic, kafka_partition)
  WHERE w.kafka_offset >= coalesce(start.s, 0)),
w AS (
  SELECT unnest(CASE WHEN value IS NULL THEN []::VARCHAR[]
                     WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM rec)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM w GROUP BY word
"""

CELL_TABLE_SETUP_SQL = """
SELECT DISTINCT 'cells' AS namespace, 'profile_cells' AS table_name, family FROM cell_store WHERE family IS NOT NULL
"""

DISTINCT_CLICK_RECORDS_SQL = """
SELECT DISTINCT * FROM click_log
"""

AD_CLICKS_BY_AREA_SQL = "WITH " + VALID_CLICKS_CTE + """
SELECT day, area, city, ad_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY ALL
"""

AD_CONVERSION_HOURLY_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + "," + CREATIONS_CTE + """,
clicked AS (SELECT DISTINCT make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS window_start, ad_id, user_id FROM clicks),
bought AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, create_ts) AS window_start, o_user AS user_id, 1 AS buyer FROM created)
SELECT window_start, ad_id, count(*) AS users, count(buyer) AS buyers, count(buyer) / count(*) AS conversion
FROM clicked LEFT JOIN bought USING (window_start, user_id) GROUP BY window_start, ad_id
"""

UNMATCHED_ORDER_DETAILS_SQL = "WITH " + VALID_ORDERS_CTE + "," + VALID_DETAILS_CTE + """,
gaps AS (SELECT d.kafka_partition AS detail_partition, d.kafka_offset AS detail_offset, d.detail_id AS order_detail_id, d.order_id,
                min(abs(epoch_us(d.kafka_ts) - epoch_us(o.kafka_ts))) AS gap_us
         FROM details d LEFT JOIN orders o ON o.id = d.order_id GROUP BY ALL)
SELECT detail_partition, detail_offset, order_detail_id, order_id,
       CASE WHEN gap_us IS NULL THEN 'no_order' ELSE 'out_of_time' END AS reason, gap_us
FROM gaps WHERE gap_us IS NULL OR gap_us > 300000000
"""

ORDER_STATUS_HISTORY_SQL = "WITH " + VALID_ORDERS_CTE + """,
marked AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND order_status IS NOT DISTINCT FROM lag(order_status) OVER w THEN 0 ELSE 1 END AS opens
           FROM orders WINDOW w AS (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS run FROM marked),
periods AS (SELECT id, run, order_status, min(kafka_ts) AS valid_from, count(*) AS records FROM runs GROUP BY ALL)
SELECT id, CAST(run AS INTEGER) AS period_no, order_status, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, records FROM periods
"""

ORDER_DOCUMENTS_PUBLISH_SQL = "WITH " + VALID_ORDERS_CTE + "," + LATEST_ORDERS_CTE + "," + VALID_DETAILS_CTE + """,
lists AS (SELECT order_id, list({'id': detail_id, 'sku_id': sku_id, 'sku_name': sku_name, 'order_price': order_price, 'sku_num': sku_num}
                                ORDER BY detail_id, kafka_partition, kafka_offset) AS details FROM details GROUP BY order_id)
SELECT l.id, l.user_id, l.order_status, l.total_amount, coalesce(x.details, []) AS details
FROM latest l LEFT JOIN lists x ON x.order_id = l.id
"""

DAILY_SALES_BY_BUYER_GROUP_SQL = f"""WITH sales AS ({SALE_DETAIL_SQL.replace("d.sku_name,", "d.sku_name, d.sku_num,")}),
counted AS (SELECT *, coalesce(CASE WHEN regexp_full_match(sku_num, '-?[0-9]+') THEN TRY_CAST(sku_num AS BIGINT) END, 0) AS n FROM sales)
SELECT dt, user_gender, user_level, count(*) AS details, count(DISTINCT user_id) AS buyers,
       CAST(sum(n) AS BIGINT) AS units, sum(sku_price * n) AS amount
FROM counted GROUP BY dt, user_gender, user_level
"""

CONSUMER_BACKLOG_SQL = """
WITH records AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM (
       SELECT topic, kafka_partition, kafka_offset FROM click_log UNION ALL SELECT topic, kafka_partition, kafka_offset FROM order_log
       UNION ALL SELECT topic, kafka_partition, kafka_offset FROM order_detail_log UNION ALL SELECT topic, kafka_partition, kafka_offset FROM word_log)),
ends AS (SELECT topic, kafka_partition, min(kafka_offset) AS first, max(kafka_offset) + 1 AS end_offset FROM records GROUP BY ALL),
stored AS (SELECT app_id, group_id, topic, kafka_partition, max(until_offset) AS start_offset FROM offset_store GROUP BY ALL),
places AS (SELECT app_id, group_id, topic, kafka_partition FROM stored
           UNION SELECT app_id, group_id, topic, kafka_partition FROM (SELECT DISTINCT app_id, group_id, topic FROM stored) JOIN ends USING (topic)),
starts AS (SELECT p.*, coalesce(s.start_offset, e.first) AS start_offset, e.end_offset
           FROM places p LEFT JOIN stored s USING (app_id, group_id, topic, kafka_partition) LEFT JOIN ends e USING (topic, kafka_partition))
SELECT s.*, (SELECT count(*) FROM records r WHERE r.topic = s.topic AND r.kafka_partition = s.kafka_partition
             AND r.kafka_offset >= s.start_offset) AS pending
FROM starts s
"""

ORDER_TURNOVER_HOURLY_SQL = "WITH " + VALID_ORDERS_CTE + """,
timed AS (SELECT *, CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS create_ts FROM orders),
last AS (SELECT DISTINCT ON (id) * FROM timed WHERE create_ts IS NOT NULL ORDER BY id, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC),
hours AS (SELECT date_trunc('hour', create_ts) AS h, count(*) AS orders, sum(coalesce(total_amount, 0)) AS amount FROM last GROUP BY 1)
SELECT strftime(a.h, '%Y-%m-%d') AS create_date, strftime(a.h, '%H') AS create_hour, a.orders, a.amount,
       (SELECT sum(x.amount) FROM hours x WHERE x.h <= a.h AND x.h >= date_trunc('day', a.h)) AS amount_so_far,
       coalesce(b.orders, 0) AS orders_day_before, coalesce(b.amount, 0) AS amount_day_before
FROM hours a LEFT JOIN hours b ON b.h = a.h - INTERVAL 1 DAY
"""

AD_REVENUE_DAILY_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + """,
timed AS (SELECT *, CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS create_ts FROM orders
          WHERE order_status = '1001' AND regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL),
last AS (SELECT DISTINCT ON (id) * FROM timed WHERE create_ts IS NOT NULL ORDER BY id, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC),
credited AS (SELECT DISTINCT ON (o.id) o.id, o.create_ts, o.total_amount, c.ad_id
             FROM last o LEFT JOIN clicks c ON c.user_id = CAST(o.user_id AS BIGINT)
              AND make_timestamp(c.ms * 1000) BETWEEN o.create_ts - INTERVAL 1 HOUR AND o.create_ts
             ORDER BY o.id, c.ms DESC, c.kafka_partition DESC, c.kafka_offset DESC)
SELECT CAST(create_ts AS DATE) AS day, ad_id, count(*) AS orders, sum(coalesce(total_amount, 0)) AS amount FROM credited GROUP BY 1, 2
"""

AD_CLICK_COUNT_REVISIONS_SQL = "WITH " + VALID_CLICKS_CTE + """,
added AS (SELECT c.day, c.ad_id, greatest(CAST(r.kafka_ts AS DATE), c.day) AS published_on, count(*) AS added
          FROM clicks c JOIN rec r USING (kafka_partition, kafka_offset) GROUP BY ALL)
SELECT day, ad_id, published_on, CAST(row_number() OVER w AS INTEGER) AS revision, added, CAST(sum(added) OVER w AS BIGINT) AS clicks
FROM added WINDOW w AS (PARTITION BY day, ad_id ORDER BY published_on)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + VALID_DETAILS_CTE + """,
held AS (SELECT DISTINCT order_id, sku_id FROM details WHERE sku_id IS NOT NULL),
pairs AS (SELECT a.sku_id, b.sku_id AS partner_sku_id, count(*) AS shared
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id != b.sku_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY shared DESC, partner_sku_id) AS INTEGER) AS rank FROM pairs)
SELECT sku_id, rank, partner_sku_id, shared, shared / (SELECT count(*) FROM held h WHERE h.sku_id = ranked.sku_id) AS share
FROM ranked WHERE rank <= 10
"""

USER_VISITS_SQL = "WITH " + VALID_CLICKS_CTE + "," + VALID_ORDERS_CTE + "," + CREATIONS_CTE + """,
timed AS (SELECT user_id, ad_id, make_timestamp(ms * 1000) AS seen_at FROM clicks),
marked AS (SELECT *, CASE WHEN seen_at < lag(seen_at) OVER (PARTITION BY user_id ORDER BY seen_at) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM timed),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY seen_at ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
visits AS (SELECT user_id, min(seen_at) AS visit_start, max(seen_at) AS visit_end, count(*) AS clicks, count(DISTINCT ad_id) AS ads
           FROM numbered GROUP BY user_id, visit)
SELECT v.*, (SELECT count(DISTINCT order_id) FROM created o WHERE o.o_user = v.user_id
             AND o.create_ts >= v.visit_start AND o.create_ts < v.visit_end + INTERVAL 30 MINUTE) AS orders
FROM visits v
"""
