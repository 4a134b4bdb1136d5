"""DuckDB SQL reference implementations of the topic and schema queries."""

from millrace.plans.sql_parts import (
    extract_json_boolean,
    extract_json_integer,
    json_object_or_null,
    extract_json_string,
    decode_utf8,
    split_words,
)

VALUE_TEXT_SQL = decode_utf8("msg_value")

GREETINGS_CTE = f"""
greetings AS (
    SELECT partition_no, msg_offset, {VALUE_TEXT_SQL} AS text FROM topic_messages
    WHERE topic = 'greetings' AND text IS NOT NULL)
"""

# Result of validating the JSON object `doc` against `json_schema`.
VERDICT_SQL = """
CASE WHEN doc IS NULL THEN 'not_object'
     WHEN NOT list_has_all(json_keys(doc), json_extract_string(json_schema, '$.required[*]'))
         THEN 'missing_member'
     WHEN list_bool_or(list_transform(json_keys(doc), lambda name: NOT regexp_matches(
              json_extract(json_schema, '/properties/' || name || '/type')::VARCHAR,
              CASE json_type(doc, '/' || name)
                  WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                  WHEN 'BIGINT' THEN 'integer|number' WHEN 'UBIGINT' THEN 'integer|number'
                  ELSE lower(json_type(doc, '/' || name)) END)))
         THEN 'wrong_type'
     ELSE 'ok' END
"""

DECODED_PAYLOADS = f"""
SELECT topic, partition_no, msg_offset, octet_length(msg_value) AS n_bytes,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN {VALUE_TEXT_SQL} IS NULL THEN 'invalid'
            ELSE 'ok' END AS verdict,
       {VALUE_TEXT_SQL} AS decoded
FROM topic_messages
"""

GREETING_LINES = rf"""
WITH {GREETINGS_CTE}
SELECT partition_no, msg_offset,
       replace(replace(replace(text, '\', '\\'), chr(10), '\n'), chr(13), '\r') AS line
FROM greetings
"""

STAGE_RESULTS = f"""
WITH {GREETINGS_CTE}
SELECT partition_no, msg_offset, unnest([1, 2]) AS stage, unnest([text, text || 'YOLO']) AS result
FROM greetings
"""

REQUEST_OUTCOMES = f"""
SELECT partition_no, msg_offset, 'http://search.example/?q=' || number AS url,
       if(number < 0, NULL, 200) AS status_code,
       if(number < 0, 'ConnectionError: the endpoint closed the connection', NULL) AS error
FROM (SELECT *, {extract_json_integer(json_object_or_null(VALUE_TEXT_SQL), "value")} AS number FROM topic_messages)
WHERE topic = 'numbers' AND number IS NOT NULL
"""

REPLAYED_MESSAGES = """
SELECT topic, partition_no, msg_offset, msg_time, lower(hex(msg_key)) AS key_hex,
       lower(hex(msg_value)) AS value_hex
FROM topic_messages
QUALIFY max(msg_time) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
        >= TIMESTAMP '2022-01-01'
"""

DEDUPLICATED_MESSAGES = """
SELECT partition_no, msg_offset, msg_time, lower(hex(msg_value)) AS value_hex FROM quake_messages
QUALIFY row_number() OVER (
    PARTITION BY partition_no, msg_time, msg_key, msg_value ORDER BY msg_offset) = 1
"""

OFFSET_AUDIT = """
WITH scanned AS (
    SELECT topic, partition_no, msg_offset, msg_offset - lag(msg_offset) OVER w - 1 AS skipped,
           epoch_us(max(msg_time) OVER w) - epoch_us(msg_time) AS delay_us
    FROM topic_messages WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset))
SELECT topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS holes,
       count(*) FILTER (delay_us > 60000000) AS late_messages, max(delay_us) // 1000 AS max_delay_ms
FROM scanned GROUP BY ALL
"""

USER_VERDICTS = f"""
WITH newest AS (
    SELECT * FROM subject_schemas WHERE subject = 'users'
    ORDER BY version_no DESC, schema_id DESC LIMIT 1),
judged AS (
    SELECT *, {VERDICT_SQL} AS verdict
    FROM (SELECT *, {json_object_or_null(VALUE_TEXT_SQL)} AS doc FROM topic_messages WHERE msg_value IS NOT NULL)
    JOIN newest ON topic = subject)
SELECT partition_no, msg_offset, verdict, if(verdict = 'ok', schema_id, NULL) AS schema_id
FROM judged
"""

FRAMED_MESSAGES_CTE = f"""
opened AS (
    SELECT partition_no, msg_offset, msg_time, hex(msg_value) AS digits,
           CASE WHEN length(digits) >= 10 AND digits[1:2] = '00'
                THEN ('0x' || digits[3:10])::BIGINT END AS schema_id,
           {json_object_or_null(decode_utf8("unhex(digits[11:])"))} AS doc
    FROM topic_messages WHERE topic = 'users_framed'),
judged AS (
    SELECT *, CASE WHEN schema_id IS NULL THEN 'bad_frame'
                   WHEN json_schema IS NULL THEN 'unknown_schema' ELSE {VERDICT_SQL} END AS verdict
    FROM opened LEFT JOIN (SELECT * FROM subject_schemas WHERE subject = 'users') USING (schema_id))
"""

FRAMED_RECORDS = f"""
WITH {FRAMED_MESSAGES_CTE}
SELECT partition_no, msg_offset, schema_id, verdict,
       if(verdict = 'ok', {extract_json_string("doc", "first_name")}, NULL) AS first_name,
       if(verdict = 'ok', {extract_json_string("doc", "last_name")}, NULL) AS last_name
FROM judged
"""


def _select_if_declared(field_name: str, value_sql: str) -> str:
    return f"if(json_exists(json_schema, '$.properties.{field_name}'), {value_sql}, NULL) AS {field_name}"


LANDED_RECORDS = f"""
WITH {FRAMED_MESSAGES_CTE}
SELECT partition_no, msg_offset, msg_time, schema_id, version_no, doc AS payload,
       {_select_if_declared("first_name", extract_json_string("doc", "first_name"))},
       {_select_if_declared("last_name", extract_json_string("doc", "last_name"))},
       {_select_if_declared("nickname", extract_json_string("doc", "nickname"))},
       {_select_if_declared("age", extract_json_integer("doc", "age"))},
       {_select_if_declared("active", extract_json_boolean("doc", "active"))}
FROM judged WHERE verdict = 'ok'
"""

VERDICTS_PER_VERSION = f"""
WITH stored AS (
    SELECT topic AS subject, msg_value FROM topic_messages
    UNION ALL SELECT 'page_views', msg_value FROM page_views),
judged AS (
    SELECT schema_id, {VERDICT_SQL} AS verdict
    FROM (SELECT subject, {json_object_or_null(VALUE_TEXT_SQL)} AS doc FROM stored WHERE msg_value IS NOT NULL)
    JOIN subject_schemas USING (subject))
SELECT schema_id, subject, version_no, count(*) FILTER (verdict = 'not_object') AS not_object,
       count(*) FILTER (verdict = 'missing_member') AS missing_member,
       count(*) FILTER (verdict = 'wrong_type') AS wrong_type,
       count(*) FILTER (verdict = 'ok') AS ok
FROM subject_schemas LEFT JOIN judged USING (schema_id) GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH stored AS (
    SELECT topic, msg_time, msg_value FROM topic_messages
    UNION ALL SELECT 'page_views', msg_time, msg_value FROM page_views)
SELECT topic, m.key AS member,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type LIKE '%BIGINT' AND try_cast(m.value AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN m.type IN ('UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT *, {json_object_or_null(VALUE_TEXT_SQL)} AS doc FROM stored), json_each(doc) m GROUP BY ALL
"""

CURRENT_USERS = f"""
WITH changes AS (
    SELECT *, {decode_utf8("msg_key")} AS user_key,
           {extract_json_string(json_object_or_null(VALUE_TEXT_SQL), "first_name")} AS first_name,
           {extract_json_string(json_object_or_null(VALUE_TEXT_SQL), "last_name")} AS last_name
    FROM topic_messages WHERE topic = 'users')
SELECT user_key, first_name, last_name, msg_time AS updated_at FROM changes
WHERE user_key IS NOT NULL AND (msg_value IS NULL OR first_name || last_name IS NOT NULL)
QUALIFY msg_value IS NOT NULL AND row_number() OVER (
    PARTITION BY user_key ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC) = 1
"""

KEYED_ORDERS_CTE = f"""
keyed AS (
    SELECT *, {decode_utf8("msg_key")} AS symbol, {VALUE_TEXT_SQL} AS action FROM stock_orders
    WHERE symbol IS NOT NULL)
"""

ORDERS_PER_KEY = f"""
WITH {KEYED_ORDERS_CTE} SELECT symbol AS state_key, count(*) AS n FROM keyed GROUP BY ALL
"""

HASHTAGS = f"""
SELECT partition_no, msg_offset, generate_subscripts(tags, 1)::INT - 1 AS result_no,
       substr(unnest(tags), 2) AS result
FROM (SELECT *, list_filter({split_words(VALUE_TEXT_SQL)}, lambda w: w LIKE '#_%') AS tags FROM posts)
"""

# Each rejected sell leaves the holding one higher than the running balance, so the number of
# rejections is the magnitude of the most negative balance (zero if it never goes negative).
HOLDINGS = f"""
WITH {KEYED_ORDERS_CTE},
balances AS (
    SELECT *, sum(CASE action WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END)
                  OVER (PARTITION BY partition_no, symbol ORDER BY msg_offset) AS balance
    FROM keyed)
SELECT partition_no, symbol,
       (arg_max(balance, msg_offset) - least(min(balance), 0))::BIGINT AS holding,
       (-least(min(balance), 0))::BIGINT AS refused
FROM balances GROUP BY ALL
"""
