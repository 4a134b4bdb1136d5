"""Map each deterministic plan to the reference SQL that defines its expected result."""

from millrace.plans import (
    market,
    market_sql,
    messaging,
    messaging_sql,
    pages,
    pages_sql,
    quakes,
    quakes_sql,
    telemetry,
    telemetry_sql,
    words,
    words_sql,
)

SQL_BY_PLAN = {
    words.word_count: words_sql.DOCUMENT_WORD_COUNTS,
    words.split_words: words_sql.NUMBERED_WORDS,
    words.word_count_app: words_sql.POST_WORD_COUNTS,
    words.word_count_lookup: words_sql.REQUEST_RESPONSES,
    words.word_lookup_asof: words_sql.REQUEST_RESPONSES_AS_OF,
    words.trending_words: words_sql.TRENDING_WORDS,
    pages.page_view_count: pages_sql.VIEW_COUNTS,
    pages.page_view_count_app: pages_sql.VIEW_COUNTS,
    pages.page_view_changelog: pages_sql.COUNT_CHANGELOG,
    pages.page_view_sessions: pages_sql.SESSIONS,
    pages.page_view_sliding_counts: pages_sql.SLIDING_COUNTS,
    quakes.feed_poll: quakes_sql.REPOLLED_FEEDS,
    quakes.geojson_flatten: quakes_sql.FLAT_FEATURES,
    quakes.last_per_poll: quakes_sql.LAST_FEATURES,
    quakes.poll_record_count: quakes_sql.POLL_OUTCOMES,
    quakes.poll_start_utc: quakes_sql.POLL_START_TIMES,
    quakes.quake_poll_gaps: quakes_sql.COVERAGE_GAPS,
    quakes.quake_missed_events: quakes_sql.MISPUBLISHED_EVENTS,
    quakes.quake_record_decode: quakes_sql.DECODED_RECORDS,
    quakes.geo_key: quakes_sql.LOCATION_KEYS,
    quakes.location_count: quakes_sql.LOCATION_COUNTS,
    quakes.quake_snapshot_backfill: quakes_sql.DAILY_SNAPSHOTS,
    quakes.quake_alert_notify: quakes_sql.ALERT_TEXTS,
    quakes.quake_snapshot_sync: quakes_sql.FINAL_SNAPSHOT,
    quakes.quake_watch_app: quakes_sql.WATCHED_LOCATION_COUNTS,
    quakes.quake_catalog_upsert: quakes_sql.EVENT_CATALOG,
    quakes.quake_alert_report: quakes_sql.ORANGE_ALERTS,
    quakes.quake_grid_summary: quakes_sql.GRID_SUMMARY,
    quakes.quake_sequences: quakes_sql.SEQUENCES,
    market.bars_poll: market_sql.REPOLLED_BARS,
    market.bars_normalize: market_sql.POLLED_BARS,
    market.bar_feed_health: market_sql.FEED_HEALTH,
    market.latest_bar: market_sql.LATEST_BARS,
    market.bar_tumbling_window: market_sql.TEN_SECOND_BARS,
    market.bar_window_expiry: market_sql.EXPIRING_WINDOWS,
    market.market_signal_app: market_sql.LIVE_ORDERS,
    market.order_dispatch_log: market_sql.DISPATCH_LINES,
    market.window_expiry: market_sql.EXPIRED_ORDER_FLOW,
    market.order_price_asof: market_sql.PRICED_ORDERS,
    market.bar_history_merge: market_sql.CLEAN_HISTORY,
    market.bar_quality_audit: market_sql.HISTORY_AUDIT,
    market.bars_resample: market_sql.WEEKLY_BARS,
    market.sma: market_sql.MOVING_AVERAGES,
    market.sma_cross_signals: market_sql.CROSSOVER_SIGNALS,
    market.trade_ledger: market_sql.TRADES,
    market.crossover_backtest: market_sql.BACKTEST_SUMMARY,
    market.backtest_mark_to_market: market_sql.MARKED_EQUITY,
    market.crossover_trade_stats: market_sql.TRADE_STATISTICS,
    market.crossover_parameter_sweep: market_sql.SWEEP_OUTCOMES,
    market.crossover_walk_forward: market_sql.WALK_FORWARD_OUTCOMES,
    market.portfolio_equity_curve: market_sql.EQUITY_CURVE,
    telemetry.monitor_counters: telemetry_sql.WORKER_COUNTERS,
    telemetry.monitor_gauges: telemetry_sql.WORKER_GAUGES,
    telemetry.monitor_histograms: telemetry_sql.WORKER_HISTOGRAMS,
    telemetry.monitor_custom_metrics: telemetry_sql.CUSTOM_METRIC_SAMPLES,
    telemetry.metrics_text: telemetry_sql.FLEET_GAUGE_LINES,
    telemetry.message_counts: telemetry_sql.MESSAGE_COUNTS,
    telemetry.stream_event_counts: telemetry_sql.STREAM_EVENT_COUNTS,
    telemetry.table_op_counts: telemetry_sql.TABLE_OPERATION_COUNTS,
    telemetry.send_outcomes: telemetry_sql.SEND_OUTCOMES,
    telemetry.http_status_counts: telemetry_sql.STATUS_COUNTS,
    telemetry.in_flight_peaks: telemetry_sql.IN_FLIGHT_PEAKS,
    telemetry.named_counters: telemetry_sql.NAMED_COUNTERS,
    telemetry.rebalance_status: telemetry_sql.REBALANCE_STATUS,
    telemetry.rebalance_episodes: telemetry_sql.REBALANCE_EPISODES,
    telemetry.consumer_lag: telemetry_sql.CURRENT_LAG,
    telemetry.consumer_lag_history: telemetry_sql.LAG_HISTORY,
    telemetry.partition_rereads: telemetry_sql.REDELIVERIES,
    telemetry.message_ack_latency: telemetry_sql.ACKNOWLEDGEMENT_LATENCIES,
    telemetry.worker_silence_alerts: telemetry_sql.WORKER_ACTIVITY_GAPS,
    messaging.raw_decode: messaging_sql.DECODED_PAYLOADS,
    messaging.greeting_log: messaging_sql.GREETING_LINES,
    messaging.forward_and_suffix: messaging_sql.STAGE_RESULTS,
    messaging.http_fanout: messaging_sql.REQUEST_OUTCOMES,
    messaging.topic_replay: messaging_sql.REPLAYED_MESSAGES,
    messaging.topic_retry_dedup: messaging_sql.DEDUPLICATED_MESSAGES,
    messaging.topic_offset_audit: messaging_sql.OFFSET_AUDIT,
    messaging.user_schema_publish: messaging_sql.USER_VERDICTS,
    messaging.framed_record_decode: messaging_sql.FRAMED_RECORDS,
    messaging.framed_topic_ingest: messaging_sql.LANDED_RECORDS,
    messaging.schema_version_audit: messaging_sql.VERDICTS_PER_VERSION,
    messaging.topic_schema_profile: messaging_sql.FIELD_PROFILE,
    messaging.user_table_upsert: messaging_sql.CURRENT_USERS,
    messaging.state_scan: messaging_sql.ORDERS_PER_KEY,
    messaging.custom_flat_map: messaging_sql.HASHTAGS,
    messaging.custom_keyed_state: messaging_sql.HOLDINGS,
}
