"""DuckDB batch SQL that reproduces the final results of ``playloom.queries.streams``."""

from playloom.queries.common_sql import (
    LATEST_EVENTS,
    SERVING_VOCABULARY,
    encode_prefixes_sql,
)
from playloom.queries.dataset_sql import PARSED_SESSIONS, build_dataset_ctes
from playloom.queries.feedback_sql import ACCEPTED_EVENTS
from playloom.queries.monitoring_sql import PRODUCTION_METRICS, build_drift_scores_sql

_RESPONSE_SQL = f"""
    coalesce(top_n, 20) AS top_n, user_id, prefix_track_ids, playratios, prefix_item_idxs,
    prefix_item_playratios, prefix_item_idxs AS exclude_item_idxs,
    CASE WHEN arrival_seq IS NOT NULL THEN 'gru4rec_input_ready' END AS mode,
    CASE WHEN arrival_seq IS NULL THEN 'session not found in buffer' END AS error
FROM rec_requests LEFT JOIN {encode_prefixes_sql("latest", "session_id")} USING (session_id)
"""

SERVE_MODEL_INPUTS = f"WITH {LATEST_EVENTS}, {SERVING_VOCABULARY} SELECT request_id, session_id, {_RESPONSE_SQL}"

SERVE_DATASET_VOCAB = f"""
WITH {build_dataset_ctes()}, {LATEST_EVENTS}, serving AS (FROM items)
SELECT request_id, session_id, 'v20260315-001' AS vocab_version, {_RESPONSE_SQL}
"""

STREAM_SESSION_STATE = f"""
WITH {LATEST_EVENTS}
SELECT session_id, arrival_seq, user_id, prefix_track_ids, playratios, event_time, event_count
FROM latest JOIN (SELECT session_id, count(*) AS event_count FROM feedback_log GROUP BY 1) USING (session_id)
"""

STREAM_ONLINE_FEATURES = f"""
WITH {ACCEPTED_EVENTS}, {SERVING_VOCABULARY}, newest AS (
    FROM events QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY session_id)
)
SELECT session_id, arrival_seq, user_id, prefix_track_ids, playratios, prefix_item_idxs,
    (SELECT max(artifact_key) FROM serving) AS vocab_version
FROM {encode_prefixes_sql("newest", "session_id")}
"""

STREAM_FEEDBACK_STATS = """
SELECT count(DISTINCT batch_file) AS flush_count, count(*) AS total_sessions,
    coalesce(sum(len(prefix_track_ids)), 0)::BIGINT AS total_tracks, max(ingested_at) AS last_ingested_at
FROM feedback_log
"""

STREAM_HOURLY_DRIFT = f"""
SELECT period AS hour_start, {PRODUCTION_METRICS}, session_length_drift, new_user_rate, drift_alert
FROM {build_drift_scores_sql("to_timestamp(floor(epoch(ingested_at) / 3600) * 3600)")}
"""

STREAM_IDLE_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(ingested_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY session_id ORDER BY micros) AS gap
    FROM feedback_log
), visits AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY session_id ORDER BY ingested_at) AS visit FROM gaps
)
SELECT session_id, min(ingested_at) AS visit_start, max(ingested_at) AS visit_end, count(*) AS event_count,
    max(arrival_seq) AS arrival_seq, arg_max(user_id, arrival_seq) AS user_id,
    arg_max(prefix_track_ids, arrival_seq) AS prefix_track_ids
FROM visits GROUP BY session_id, visit
"""

STREAM_SESSION_INTAKE = f"""
WITH {PARSED_SESSIONS}
SELECT CASE WHEN ts BETWEEN 0 AND 253402300799 THEN strftime(make_timestamp(ts * 1000000), '%Y-%m') ELSE 'unknown' END
        AS session_month,
    count(*) FILTER (accepted) AS accepted, count(*) FILTER (NOT accepted) AS rejected,
    count(skipped) AS play_count, count(*) FILTER (skipped) AS skip_count
FROM (SELECT ts, accepted FROM parsed UNION ALL BY NAME SELECT ts, skipped FROM interactions)
GROUP BY session_month
"""
