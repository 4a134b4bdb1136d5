"""DuckDB reference SQL for the earthquake queries."""

from millrace.plans.sql_parts import (
    extract_json_integer,
    extract_json_number,
    json_object_or_null,
    extract_json_string,
    decode_utf8,
)

RESPONSES_CTE = f"""
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_type(doc, '$.features') = 'ARRAY'
                   THEN json_extract(doc, '$.features[*]') END AS items
    FROM (SELECT *, {json_object_or_null("body")} AS doc FROM quake_polls))
"""

FEATURES_CTE = f"""
{RESPONSES_CTE},
features AS (
    SELECT poll_id, (place_no - 1)::INT AS feature_no, place_no = size AS is_last,
           {extract_json_string("f", "id")} AS event_id,
           {extract_json_string("f", "properties.title")} AS title,
           {extract_json_string("f", "properties.place")} AS place,
           {extract_json_string("f", "properties.type")} AS event_type,
           {extract_json_number("f", "properties.mag")} AS mag,
           {extract_json_string("f", "properties.magType")} AS mag_type,
           {extract_json_integer("f", "properties.time")} AS time_ms,
           {extract_json_integer("f", "properties.updated")} AS updated_ms,
           {extract_json_string("f", "properties.alert")} AS alert,
           {extract_json_number("f", "properties.cdi")} AS cdi,
           {extract_json_integer("f", "properties.tsunami")} AS tsunami,
           {extract_json_number("f", "geometry.coordinates[0]")} AS longitude,
           {extract_json_number("f", "geometry.coordinates[1]")} AS latitude,
           {extract_json_number("f", "geometry.coordinates[2]")} AS depth_km
    FROM (SELECT poll_id, len(items) AS size, unnest(items) AS f,
                 generate_subscripts(items, 1) AS place_no
          FROM responses))
"""

EVENTS_CTE = f"""
{FEATURES_CTE},
latest AS (
    SELECT *, min(poll_id) OVER (PARTITION BY event_id) AS first_poll_id
    FROM features WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY updated_ms DESC NULLS LAST, poll_id DESC, feature_no DESC
    ) = 1)
"""

RECORD_COLUMNS = "title, place, event_type, mag, mag_type, time_ms, latitude, longitude"

RECORDS_CTE = f"""
typed AS (
    SELECT partition_no, msg_offset, msg_time, doc,
           {extract_json_string("doc", "title")} AS title, {extract_json_string("doc", "place")} AS place,
           {extract_json_string("doc", "type")} AS event_type, {extract_json_number("doc", "mag")} AS mag,
           {extract_json_string("doc", "magType")} AS mag_type, {extract_json_integer("doc", "time")} AS time_ms,
           if(json_exists(doc, '$.latitude'), {extract_json_number("doc", "latitude")}, 0) AS latitude,
           if(json_exists(doc, '$.longitude'), {extract_json_number("doc", "longitude")}, 0) AS longitude
    FROM (SELECT *, {json_object_or_null(decode_utf8("msg_value"))} AS doc FROM quake_messages)),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT list_has_all(json_keys(doc), ['title', 'place', 'type', 'mag', 'magType', 'time'])
            THEN 'missing_member'
        WHEN (title IS NULL AND json_type(doc, '$.title') <> 'NULL')
          OR (place IS NULL AND json_type(doc, '$.place') <> 'NULL')
          OR (event_type IS NULL AND json_type(doc, '$.type') <> 'NULL')
          OR (mag IS NULL AND json_type(doc, '$.mag') <> 'NULL')
          OR (mag_type IS NULL AND json_type(doc, '$.magType') <> 'NULL')
          OR (time_ms IS NULL AND json_type(doc, '$.time') <> 'NULL')
          OR (latitude IS NULL AND json_type(doc, '$.latitude') <> 'NULL')
          OR (longitude IS NULL AND json_type(doc, '$.longitude') <> 'NULL') THEN 'wrong_type'
        ELSE 'ok' END AS verdict
    FROM typed),
records AS (SELECT * FROM judged WHERE verdict = 'ok')
"""

FLAT_FEATURES = f"""
WITH {FEATURES_CTE} SELECT poll_id, feature_no, event_id, {RECORD_COLUMNS} FROM features
"""

LAST_FEATURES = (
    f"WITH {FEATURES_CTE} SELECT poll_id, {RECORD_COLUMNS} FROM features WHERE is_last"
)

POLL_OUTCOMES = f"""
WITH {RESPONSES_CTE}
SELECT poll_id,
       CASE WHEN items IS NOT NULL THEN 'ok' WHEN http_status = 200 THEN 'unreadable'
            ELSE 'failed' END AS outcome,
       len(items) AS records
FROM responses
"""

POLL_START_TIMES = """
SELECT poll_id, CASE WHEN zone_name IN (SELECT name FROM pg_timezone_names()) THEN
           strftime(timezone('UTC', timezone(zone_name, local_start)), '%Y-%m-%dT%H:%M:%S')
       END AS start_time
FROM (SELECT poll_id, coalesce(host_zone, 'Asia/Shanghai') AS zone_name,
             host_time - to_seconds(coalesce(lookback_s, 5)) AS local_start
      FROM quake_polls)
"""

REPOLLED_FEEDS = f"""
WITH {RESPONSES_CTE},
timed AS (
    SELECT *, CASE WHEN start_time IS NOT NULL THEN
                  timezone('UTC', timezone(coalesce(host_zone, 'Asia/Shanghai'), host_time))
              END AS now
    FROM responses JOIN ({POLL_START_TIMES}) USING (poll_id))
SELECT poll_id, poller_id,
       'http://quakes.example/event/1/query?format=geojson' || replace(coalesce(
           '&starttime=' || start_time || '&endtime='
               || strftime(now - INTERVAL 1 SECOND, '%Y-%m-%dT%H:%M:%S.999'), ''), ':', '%3A')
           AS url,
       http_status, len(items) AS records
FROM timed
"""

COVERAGE_GAPS = f"""
WITH {RESPONSES_CTE},
covered AS (
    SELECT poller_id, poll_id, host_time,
           date_trunc('second', host_time - to_seconds(coalesce(lookback_s, 5))) AS since
    FROM responses WHERE items IS NOT NULL AND coalesce(lookback_s, 5) >= 0)
SELECT poller_id,
       max(host_time) OVER (PARTITION BY poller_id ORDER BY since, poll_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       since AS gap_end
FROM covered QUALIFY gap_start < gap_end
"""

MISPUBLISHED_EVENTS = f"""
WITH {FEATURES_CTE}
SELECT event_id, count(DISTINCT poll_id) AS polls_seen,
       count(*) FILTER (is_last) AS times_published, max(mag) AS max_mag,
       if(times_published = 0, 'missed', 'repeated') AS verdict
FROM features WHERE event_id IS NOT NULL GROUP BY event_id HAVING times_published <> 1
"""

DECODED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT partition_no, msg_offset, verdict, {RECORD_COLUMNS} FROM records
UNION ALL BY NAME
SELECT partition_no, msg_offset, verdict FROM judged WHERE verdict <> 'ok'
"""

ALERT_TEXTS = f"""
WITH {RECORDS_CTE} SELECT partition_no, msg_offset, coalesce(title, 'None') AS alert_text FROM records
"""

LOCATION_KEYS = f"""
WITH {RECORDS_CTE}
SELECT partition_no, msg_offset,
       coalesce(latitude::VARCHAR, 'None') || ',' || coalesce(longitude::VARCHAR, 'None')
           AS location_key,
       latitude, longitude
FROM records
"""

LOCATION_COUNTS = f"""
WITH {RECORDS_CTE}
SELECT if(latitude = 0, 0, latitude) AS latitude, if(longitude = 0, 0, longitude) AS longitude,
       count(*) AS occurrence
FROM records GROUP BY ALL
"""

FINAL_SNAPSHOT = (
    f"SELECT * FROM ({LOCATION_COUNTS}) WHERE latitude + longitude IS NOT NULL"
)

WATCHED_LOCATION_COUNTS = f"""
SELECT if(latitude = 0, 0, latitude) AS latitude, if(longitude = 0, 0, longitude) AS longitude,
       count(*) AS occurrence
FROM ({LAST_FEATURES}) WHERE latitude + longitude IS NOT NULL GROUP BY ALL
"""

DAILY_SNAPSHOTS = f"""
WITH {RECORDS_CTE},
located AS (
    SELECT msg_time::DATE AS day, if(latitude = 0, 0, latitude) AS latitude,
           if(longitude = 0, 0, longitude) AS longitude
    FROM records WHERE latitude + longitude IS NOT NULL)
SELECT snapshot_date, latitude, longitude, count(*) AS occurrence
FROM (SELECT DISTINCT day AS snapshot_date FROM located) JOIN located ON day <= snapshot_date
GROUP BY ALL
"""

EVENT_CATALOG = f"""
WITH {EVENTS_CTE}
SELECT event_id, updated_ms, time_ms, event_type, mag, place, alert, longitude, latitude, depth_km,
       first_poll_id
FROM latest
"""

ORANGE_ALERTS = f"""
WITH {EVENTS_CTE}
SELECT event_id, time_ms, place, cdi, tsunami::INT AS tsunami FROM latest
WHERE alert = 'orange'
  AND time_ms BETWEEN epoch_ms(TIMESTAMP '2022-01-01') AND epoch_ms(TIMESTAMP '2022-01-07')
"""

GRID_SUMMARY = f"""
WITH {EVENTS_CTE}
SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(*) AS events,
       max(mag) AS max_mag, median(mag) AS median_mag,
       count(*) FILTER (alert IN ('orange', 'red')) AS severe,
       count(*) FILTER (tsunami = 1) AS tsunamis
FROM latest WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
"""

SEQUENCES = f"""
WITH RECURSIVE {EVENTS_CTE},
quakes AS MATERIALIZED (
    SELECT event_id, time_ms, radians(latitude) AS lat, radians(longitude) AS lon FROM latest
    WHERE event_type = 'earthquake' AND time_ms IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180),
links AS MATERIALIZED (
    SELECT a.event_id AS one, b.event_id AS other
    FROM quakes a JOIN quakes b ON b.time_ms BETWEEN a.time_ms - 3600000 AND a.time_ms + 3600000
    WHERE sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
          <= sin(10 / (2 * 6371)) ** 2),
reached(event_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = event_id WHERE origin < other)
SELECT event_id, sequence_id, count(*) OVER (PARTITION BY sequence_id) AS sequence_size
FROM (SELECT event_id, min(origin) AS sequence_id FROM reached GROUP BY event_id)
"""
