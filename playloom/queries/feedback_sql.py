"""DuckDB SQL equivalents of the queries in ``playloom.queries.feedback``."""

from playloom.queries.common_sql import (
    LATEST_EVENTS,
    LOG_DATE,
    SERVING_VOCABULARY,
    encode_prefixes_sql,
    integer,
    number,
)

ACCEPTED_EVENTS = f"""posts AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS doc,
        list_transform(doc ->> '$.prefix_track_ids[*]', lambda x: {integer("x")}) AS tracks,
        list_transform(doc ->> '$.playratios[*]', lambda x: {number("x")}) AS sent_ratios
    FROM feedback_posts
), events AS (
    SELECT arrival_seq, doc ->> 'session_id' AS session_id, {integer("(doc ->> 'user_id')")} AS user_id,
        tracks AS prefix_track_ids,
        CASE WHEN len(sent_ratios) = len(tracks) THEN sent_ratios ELSE list_transform(tracks, lambda x: 1::DOUBLE) END
            AS playratios,
        len(tracks) AS session_len,
        coalesce(
            nullif(doc ->> 'timestamp', ''),
            strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00')
        ) AS event_time,
        CASE WHEN json_exists(doc, 'source') THEN doc ->> 'source' ELSE 'live' END AS source_tag,
        received_at AS ingested_at
    FROM posts
    WHERE json_type(doc, 'session_id') = 'VARCHAR' AND user_id IS NOT NULL
        AND json_type(doc, 'prefix_track_ids') = 'ARRAY' AND list_count(tracks) = len(tracks)
        AND coalesce(json_type(doc, 'playratios'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_count(sent_ratios) = len(sent_ratios)
        AND coalesce(json_type(doc, 'timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, 'source'), 'NULL') IN ('NULL', 'VARCHAR')
)"""

_DISTINCT_EVENTS = "events AS (SELECT DISTINCT ON (arrival_seq) * FROM feedback_log)"

_CLIENT_TIME_PATTERN = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?)"
    "(?:Z|([+-])((?:[01][0-9]|2[0-3]):[0-5][0-9]))?"
)

RELOAD_SERVING_VOCAB = f"""
WITH {SERVING_VOCABULARY}
SELECT track_id::VARCHAR AS vocab_key, item_idx::VARCHAR AS vocab_value, artifact_key AS version FROM serving
"""

VOCAB_CHANGES = f"""
WITH {SERVING_VOCABULARY}
SELECT track_id, max(item_idx) FILTER (age = 2) AS old_idx, max(item_idx) FILTER (age = 1) AS new_idx,
    CASE WHEN old_idx = new_idx THEN 'same' WHEN old_idx <> new_idx THEN 'moved'
        WHEN old_idx IS NULL THEN 'added' ELSE 'removed' END AS change_kind
FROM model_vocabs JOIN artifacts USING (artifact_key) WHERE age <= 2 GROUP BY track_id
"""

VOCAB_COVERAGE = f"""
WITH {SERVING_VOCABULARY}, numbered AS MATERIALIZED (
    SELECT *, {LOG_DATE} AS log_date, row_number() OVER () AS row_no FROM feedback_log
), mentions AS (
    FROM (SELECT row_no, unnest(prefix_track_ids) AS track_id FROM numbered) LEFT JOIN serving USING (track_id)
)
SELECT log_date, count(DISTINCT row_no) AS event_count, count(track_id) AS track_mentions,
    count(item_idx) AS known_mentions, known_mentions / nullif(track_mentions, 0) AS coverage,
    count(DISTINCT track_id) FILTER (item_idx IS NULL) AS unknown_tracks,
    event_count - count(DISTINCT row_no) FILTER (item_idx IS NOT NULL) AS cold_events
FROM numbered LEFT JOIN mentions USING (row_no) GROUP BY log_date
"""

RECENT_FEEDBACK_BATCHES = """
SELECT batch_file, (dense_rank() OVER (ORDER BY batch_file DESC))::INT AS recency, arrival_seq, session_id, user_id,
    len(prefix_track_ids) AS session_len
FROM feedback_log QUALIFY recency <= 10
"""

LATEST_SESSION_EVENT = f"""
WITH {LATEST_EVENTS}
SELECT session_id, arrival_seq, user_id, prefix_track_ids, playratios, len(prefix_track_ids) AS session_len,
    event_time, source_tag
FROM latest
"""

UPSERT_SESSION_STATE = f"""
WITH {LATEST_EVENTS}
SELECT session_id, arrival_seq, user_id, prefix_track_ids, playratios, first_seen, last_seen
FROM latest JOIN (
    SELECT session_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen FROM feedback_log GROUP BY 1
) USING (session_id)
"""

ENCODE_PREFIXES = f"""
WITH {SERVING_VOCABULARY}, {_DISTINCT_EVENTS}
SELECT arrival_seq, session_id, prefix_item_idxs, prefix_item_playratios,
    len(prefix_track_ids) - len(prefix_item_idxs) AS unknown_tracks
FROM {encode_prefixes_sql("events", "arrival_seq")}
"""

REPLAY_MODEL_INPUTS = f"""
WITH {SERVING_VOCABULARY}, {_DISTINCT_EVENTS}, matched AS (
    SELECT *, (
        SELECT max(arrival_seq) FROM events AS e WHERE e.session_id = r.session_id AND ingested_at <= requested_at
    ) AS arrival_seq
    FROM rec_requests AS r
)
SELECT request_id, matched.session_id, coalesce(top_n, 20) AS top_n, arrival_seq IS NOT NULL AS found, arrival_seq,
    user_id, prefix_item_idxs
FROM matched LEFT JOIN {encode_prefixes_sql("events", "arrival_seq")} USING (arrival_seq)
"""

FEEDBACK_LATENESS = f"""
WITH {_DISTINCT_EVENTS}, timed AS (
    SELECT *, regexp_extract(event_time, '^{_CLIENT_TIME_PATTERN}$', ['clock', 'sign', 'shift']) AS part,
        epoch_us(TRY_CAST(part['clock'] AS TIMESTAMP))
            - coalesce(epoch_us(TRY_CAST(part['shift'] AS TIME)), 0) * if(part['sign'] = '-', -1, 1) AS sent,
        (epoch_us(ingested_at) - sent) / 1e6 AS delay
    FROM events
)
SELECT {LOG_DATE} AS log_date, count(*) AS event_count, count(*) - count(sent) AS unreadable,
    count(*) FILTER (delay > 3600) AS late, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (EXISTS (
        FROM timed AS b WHERE b.session_id = a.session_id AND b.arrival_seq < a.arrival_seq AND b.sent > a.sent
    )) AS out_of_order,
    max(delay) AS max_delay_seconds
FROM timed AS a GROUP BY log_date
"""
