"""DuckDB reference SQL for the page view queries."""

from millrace.plans.sql_parts import (
    json_object_or_null,
    extract_json_string,
    decode_utf8,
    tumbling_window_start,
)

VIEWS_CTE = f"""
viewed AS (
    SELECT partition_no, msg_offset, msg_time, doc,
           {extract_json_string("doc", "id")} AS page_id, {extract_json_string("doc", "user")} AS user_name
    FROM (SELECT *, {json_object_or_null(decode_utf8("msg_value"))} AS doc FROM page_views)
    WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_type(doc, '$.user') IN ('VARCHAR', 'NULL'))
"""

VIEW_COUNTS = (
    f"WITH {VIEWS_CTE} SELECT page_id, count(*) AS views FROM viewed GROUP BY page_id"
)

COUNT_CHANGELOG = f"""
WITH {VIEWS_CTE}
SELECT partition_no, msg_offset, page_id, msg_time,
       row_number() OVER (PARTITION BY page_id ORDER BY msg_time, partition_no, msg_offset) AS views
FROM viewed
"""

SESSIONS = f"""
WITH {VIEWS_CTE},
paused AS (
    SELECT *, row_number() OVER w AS place,
           msg_time > lag(msg_time) OVER w + INTERVAL 30 MINUTE AS is_new
    FROM viewed WHERE user_name IS NOT NULL
    WINDOW w AS (PARTITION BY user_name ORDER BY msg_time, partition_no, msg_offset)),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_name ORDER BY place) AS session_no
    FROM paused)
SELECT user_name, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS views,
       arg_min(page_id, place) AS entry_page, arg_max(page_id, place) AS exit_page
FROM numbered GROUP BY user_name, session_no
"""

SLIDING_COUNTS = f"""
WITH {VIEWS_CTE}
SELECT page_id, {tumbling_window_start("msg_time", "15 MINUTE")} - to_minutes(shift) AS window_start,
       count(*) AS views
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM viewed) GROUP BY ALL
"""
