"""DuckDB reference SQL for the telemetry queries."""

from millrace.plans.sql_parts import tumbling_window_start

CALLBACKS_CTE = "calls AS (SELECT DISTINCT * FROM telemetry)"

STREAM_LABEL_SQL = r"""
'stream.' || lower(trim(regexp_replace(regexp_replace(item_name, '^Stream:', ''),
                                       '[\x09-\x0D <>:]+', '_', 'g'), '_')) || '.events'
"""

OFFSET_REPORTS_CTE = """
reports AS (
    SELECT DISTINCT * FROM telemetry
    WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND msg_offset IS NOT NULL)
"""

WORKER_COUNTERS = f"""
WITH {CALLBACKS_CTE},
moves AS (
    SELECT worker_id, unnest(CASE kind
        WHEN 'message_in'
            THEN [['messages_received', '', ''], ['messages_received_per_topic', topic, '']]
        WHEN 'event_in'
            THEN [['total_events', '', ''], ['total_events_per_stream', {STREAM_LABEL_SQL}, '']]
        WHEN 'send_completed' THEN [['total_sent_messages', '', '']]
        WHEN 'send_error' THEN [['total_error_messages_sent', '', '']]
        WHEN 'customer_hit' THEN [['kpi', '', '']]
        WHEN 'send_initiated' THEN [['topic_messages_sent', 'topic.' || topic, '']]
        WHEN 'web_request_end' THEN [['http_status_codes', status_code::VARCHAR, '']]
        WHEN 'assignment_completed' THEN [['assignment_operations', 'completed', '']]
        WHEN 'assignment_error' THEN [['assignment_operations', 'error', '']]
        WHEN 'table_get' THEN [['table_operations', 'table.' || item_name, 'keys_retrieved']]
        WHEN 'table_set' THEN [['table_operations', 'table.' || item_name, 'keys_updated']]
        WHEN 'table_del' THEN [['table_operations', 'table.' || item_name, 'keys_deleted']]
        END) AS series
    FROM calls)
SELECT worker_id, series[1] AS metric, series[2] AS label1, series[3] AS label2, count(*) AS total
FROM moves WHERE series[2] IS NOT NULL GROUP BY ALL
"""

WORKER_GAUGES = f"""
WITH {CALLBACKS_CTE}, {OFFSET_REPORTS_CTE},
changes(kind, metric, change) AS (VALUES
    ('message_in', 'active_messages', 1), ('message_out', 'active_messages', -1),
    ('event_in', 'total_active_events', 1), ('event_out', 'total_active_events', -1),
    ('rebalance_start', 'total_rebalances', 1), ('rebalance_return', 'total_rebalances', -1),
    ('rebalance_return', 'total_rebalances_recovering', 1),
    ('rebalance_end', 'total_rebalances_recovering', -1)),
offsets(kind, metric) AS (VALUES
    ('message_in', 'messages_received_per_topics_partition'),
    ('tp_commit', 'topic_partition_offset_commited'),
    ('tp_end_offset', 'topic_partition_end_offset'))
SELECT worker_id, metric, '' AS label1, '' AS label2, sum(change)::BIGINT AS reading
FROM calls JOIN changes USING (kind) GROUP BY ALL
UNION ALL
SELECT worker_id, 'metrics_by_name', item_name, '', sum(coalesce(n, 1))::BIGINT
FROM calls WHERE kind = 'count' AND item_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT worker_id, metric, topic, partition_no::VARCHAR, arg_max(msg_offset, seq)
FROM reports JOIN offsets USING (kind) GROUP BY ALL
"""

WORKER_HISTOGRAMS = f"""
WITH {CALLBACKS_CTE},
latencies(kind, metric) AS (VALUES
    ('event_out', 'events_runtime_ms'), ('send_completed', 'producer_send_latency'),
    ('send_error', 'producer_error_send_latency'), ('assignment_completed', 'assign_latency'),
    ('assignment_error', 'assign_latency'), ('rebalance_return', 'revalance_done_consumer_latency'),
    ('rebalance_end', 'revalance_done_latency'), ('web_request_end', 'http_latency'),
    ('commit_completed', 'consumer_commit_latency')),
observed AS (
    SELECT worker_id, metric, duration_ms,
           unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
                   '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
    FROM calls JOIN latencies USING (kind) WHERE isfinite(duration_ms))
SELECT worker_id, metric, le, count(*) FILTER (duration_ms <= le::DOUBLE) AS bucket_count,
       count(*) AS total_count, sum(duration_ms) AS sum_ms
FROM observed GROUP BY ALL
"""


def _escape_label(label: str) -> str:
    return (
        rf"""replace(replace(replace({label}, '\', '\\'), '"', '\"'), chr(10), '\n')"""
    )


FLEET_GAUGE_LINES = f"""
WITH {CALLBACKS_CTE}, {OFFSET_REPORTS_CTE}
SELECT 'metrics_by_name' AS metric,
       'metrics_by_name{{metric="' || {_escape_label("item_name")} || '"}} ' || sum(coalesce(n, 1))
           AS line
FROM calls WHERE kind = 'count' AND item_name IS NOT NULL GROUP BY item_name
UNION ALL
SELECT 'topic_partition_end_offset',
       'topic_partition_end_offset{{partition="' || partition_no || '",topic="'
           || {_escape_label("topic")} || '"}} ' || arg_max(msg_offset, seq)
FROM reports WHERE kind = 'tp_end_offset' GROUP BY topic, partition_no
"""

MESSAGE_COUNTS = f"""
WITH {CALLBACKS_CTE}
SELECT CASE grouping(topic, minute_start) WHEN 0 THEN 'minute' WHEN 1 THEN 'topic' ELSE 'all' END
           AS level,
       topic, minute_start, count(*) AS messages
FROM (SELECT topic, date_trunc('minute', ts) AS minute_start FROM calls WHERE kind = 'message_in')
GROUP BY ROLLUP (topic, minute_start)
"""

STREAM_EVENT_COUNTS = f"""
WITH {CALLBACKS_CTE}
SELECT {STREAM_LABEL_SQL} AS stream_label, count(*) FILTER (kind = 'event_in') AS events,
       events - count(*) FILTER (kind = 'event_out') AS active,
       avg(duration_ms) FILTER (kind = 'event_out' AND isfinite(duration_ms)) AS mean_runtime_ms
FROM calls WHERE kind IN ('event_in', 'event_out') AND item_name IS NOT NULL GROUP BY stream_label
"""

TABLE_OPERATION_COUNTS = f"""
WITH {CALLBACKS_CTE}
SELECT 'table.' || item_name AS table_label, count(*) FILTER (kind = 'table_get') AS keys_retrieved,
       count(*) FILTER (kind = 'table_set') AS keys_updated,
       count(*) FILTER (kind = 'table_del') AS keys_deleted
FROM calls WHERE kind IN ('table_get', 'table_set', 'table_del') AND item_name IS NOT NULL
GROUP BY ALL
"""

SEND_OUTCOMES = f"""
WITH {CALLBACKS_CTE}
SELECT 'topic.' || topic AS topic_label, count(*) FILTER (kind = 'send_initiated') AS attempts,
       count(*) FILTER (kind = 'send_completed') AS completed,
       count(*) FILTER (kind = 'send_error') AS errors,
       attempts - completed - errors AS unresolved,
       errors / nullif(completed + errors, 0) AS error_rate
FROM calls WHERE kind IN ('send_initiated', 'send_completed', 'send_error') AND topic IS NOT NULL
GROUP BY topic
"""

STATUS_COUNTS = f"""
WITH {CALLBACKS_CTE}
SELECT window_start, status_code, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM (SELECT *, {tumbling_window_start("ts", "5 MINUTE")} AS window_start FROM calls)
WHERE kind = 'web_request_end' AND status_code IS NOT NULL GROUP BY window_start, status_code
"""

IN_FLIGHT_PEAKS = f"""
WITH {CALLBACKS_CTE},
levels AS (
    SELECT worker_id, seq,
           if(kind LIKE 'message%', 'active_messages', 'total_active_events') AS gauge,
           (sum(if(kind LIKE '%in', 1, -1)) OVER (PARTITION BY worker_id, gauge ORDER BY seq))
               ::BIGINT AS level
    FROM calls WHERE kind IN ('message_in', 'message_out', 'event_in', 'event_out'))
SELECT worker_id, gauge, max(level) AS peak, first(seq ORDER BY level DESC, seq) AS peak_seq,
       arg_max(level, seq) AS final_value
FROM levels GROUP BY ALL
"""

NAMED_COUNTERS = f"""
WITH {CALLBACKS_CTE}
SELECT 'metrics_by_name' AS metric, item_name AS name, sum(coalesce(n, 1))::BIGINT AS total
FROM calls WHERE kind = 'count' AND item_name IS NOT NULL GROUP BY item_name
UNION ALL
SELECT 'kpi', NULL, count(*) FROM calls WHERE kind = 'customer_hit' GROUP BY kind
"""

REBALANCE_STATUS = f"""
WITH {CALLBACKS_CTE}
SELECT worker_id, count(*) FILTER (kind = 'assignment_completed') AS assignments_completed,
       count(*) FILTER (kind = 'assignment_error') AS assignment_errors,
       count(*) FILTER (kind = 'rebalance_start') - count(*) FILTER (kind = 'rebalance_return')
           AS rebalancing,
       count(*) FILTER (kind = 'rebalance_return') - count(*) FILTER (kind = 'rebalance_end')
           AS recovering
FROM calls WHERE kind SIMILAR TO 'rebalance_(start|return|end)|assignment_(completed|error)'
GROUP BY worker_id
"""

REBALANCE_EPISODES = f"""
WITH {CALLBACKS_CTE},
starts AS (
    SELECT seq AS start_seq, worker_id, ts AS started_at FROM calls WHERE kind = 'rebalance_start')
SELECT start_seq, s.worker_id, started_at,
       epoch_us(arg_min(ts, seq) FILTER (kind = 'rebalance_return')) - epoch_us(started_at)
           AS return_us,
       epoch_us(arg_min(ts, seq) FILTER (kind = 'rebalance_end')) - epoch_us(started_at) AS end_us,
       count(*) FILTER (kind = 'assignment_error') AS assignment_errors,
       CASE WHEN end_us IS NOT NULL THEN 'done' WHEN return_us IS NOT NULL THEN 'recovering'
            ELSE 'started' END AS status
FROM calls c ASOF JOIN starts s ON c.worker_id = s.worker_id AND c.seq >= s.start_seq
GROUP BY start_seq, s.worker_id, started_at
"""

CURRENT_LAG = f"""
WITH {OFFSET_REPORTS_CTE}
SELECT topic, partition_no, arg_max(msg_offset, seq) FILTER (kind = 'tp_end_offset') AS end_offset,
       arg_max(msg_offset, seq) FILTER (kind = 'tp_commit') AS committed_offset,
       arg_max(msg_offset, seq) FILTER (kind = 'message_in') AS read_offset,
       end_offset - committed_offset AS offset_lag
FROM reports GROUP BY topic, partition_no HAVING end_offset IS NOT NULL
"""

LAG_HISTORY = f"""
WITH {OFFSET_REPORTS_CTE},
used AS (SELECT * FROM reports WHERE kind IN ('tp_end_offset', 'tp_commit')),
marks AS (SELECT DISTINCT {tumbling_window_start("ts", "5 MINUTE")} + INTERVAL 5 MINUTE AS mark_time FROM used),
lags AS (
    SELECT topic, mark_time,
           arg_max(msg_offset, seq) FILTER (kind = 'tp_end_offset')
               - arg_max(msg_offset, seq) FILTER (kind = 'tp_commit') AS lag
    FROM marks JOIN used ON ts < mark_time GROUP BY topic, partition_no, mark_time)
SELECT topic, mark_time, count(*) AS partition_count, sum(lag)::BIGINT AS total_lag,
       max(lag) AS max_lag
FROM lags WHERE lag IS NOT NULL GROUP BY ALL
"""

REDELIVERIES = f"""
WITH {OFFSET_REPORTS_CTE},
judged AS (
    SELECT topic, partition_no, msg_offset <= lag(msg_offset) OVER w AS is_rewind,
           worker_id <> lag(worker_id) OVER w AS is_handover,
           msg_offset <= max(msg_offset) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS is_reread
    FROM reports WHERE kind = 'message_in'
    WINDOW w AS (PARTITION BY topic, partition_no ORDER BY seq))
SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (is_reread) AS reread_messages,
       count(*) FILTER (is_rewind) AS rewinds, count(*) FILTER (is_handover) AS handovers
FROM judged GROUP BY ALL
"""

ACKNOWLEDGEMENT_LATENCIES = f"""
WITH {OFFSET_REPORTS_CTE}
SELECT i.seq, i.worker_id, i.topic, i.partition_no, i.msg_offset,
       min(epoch_us(o.ts) - epoch_us(i.ts)) AS latency_us
FROM reports i LEFT JOIN (SELECT * FROM reports WHERE kind = 'message_out') o
  ON i.worker_id = o.worker_id AND i.topic = o.topic AND i.partition_no = o.partition_no
 AND i.msg_offset = o.msg_offset AND o.ts BETWEEN i.ts AND i.ts + INTERVAL 60 SECOND
WHERE i.kind = 'message_in' GROUP BY ALL
"""

WORKER_ACTIVITY_GAPS = """
SELECT worker_id, ts AS silent_from,
       lead(ts) OVER (PARTITION BY worker_id ORDER BY ts) AS resumed_at
FROM (SELECT DISTINCT worker_id, ts FROM telemetry)
QUALIFY coalesce(resumed_at, (SELECT max(ts) FROM telemetry)) > ts + INTERVAL 10 MINUTE
"""

CUSTOM_METRIC_SAMPLES = rf"""
WITH {CALLBACKS_CTE},
runtimes AS (
    SELECT worker_id, duration_ms,
           'topic="' || replace(replace(replace(topic, '\', '\\'), '"', '\"'), chr(10), '\n')
               || '"}}' AS label
    FROM calls WHERE kind = 'event_out' AND topic IS NOT NULL AND isfinite(duration_ms)),
observed AS (
    SELECT worker_id, label,
           unnest(['_bucket{{le="1.0",', '_bucket{{le="10.0",', '_bucket{{le="100.0",',
                   '_bucket{{le="+Inf",', '_count{{', '_sum{{']) AS opening,
           unnest([(duration_ms <= 1)::INT, (duration_ms <= 10)::INT, (duration_ms <= 100)::INT,
                   1, 1, duration_ms]) AS amount
    FROM runtimes)
SELECT worker_id, 'heartbeats' AS metric, 'heartbeats_total' AS head,
       (count(*) FILTER (kind = 'heartbeat'))::DOUBLE AS reading
FROM calls GROUP BY worker_id
UNION ALL
SELECT worker_id, 'last_http_status', 'last_http_status',
       coalesce(arg_max(status_code, seq) FILTER (kind = 'web_request_end'), 0)
FROM calls GROUP BY worker_id
UNION ALL
SELECT worker_id, 'topic_runtime_ms', 'topic_runtime_ms' || opening || label, sum(amount)
FROM observed GROUP BY worker_id, opening, label
"""
