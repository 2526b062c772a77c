"""DuckDB SQL equivalents of the queries in ``playloom.queries.dataset``, using window functions over flat plays."""

from playloom.queries.common_sql import (
    LATEST_EVENTS,
    SERVING_VOCABULARY,
    SKIPPED,
    decode_relations_sql,
    integer,
    nan_to_null,
    number,
)

_KNOWN_RATIO = nan_to_null("playratio")
_CLEAN_RATIO = f"least(greatest(coalesce({_KNOWN_RATIO}, 1), 0), 1)"
_COUNTS = """count(*) AS play_count, count(DISTINCT session_id) AS session_count,
    count(DISTINCT track_id) AS track_count, count(DISTINCT user_id) AS user_count"""
_PLAYTIME = "coalesce(nullif(o ->> 'playtime', ''), '0')"
_STAGES = [("input", "plays"), ("engaged", "engaged"), ("length", "pass_0")]
_STAGES += [(f"round_{n}", f"pass_{n}") for n in range(1, 6)]


def build_dataset_ctes(source: str = "plays", min_item_support: int = 5) -> str:
    """Build the CTEs that derive ``kept``, ``items``, ``users``, ``sequences`` and ``splits`` from ``source``."""
    pass_ctes = "".join(f"""pass_{n + 1} AS MATERIALIZED (
            FROM (
                FROM (FROM pass_{n} QUALIFY count(*) OVER (PARTITION BY track_id) >= {min_item_support})
                QUALIFY count(*) OVER (PARTITION BY session_id) >= 3
            ) QUALIFY count(DISTINCT session_id) OVER (PARTITION BY user_id) >= 3
        ), """ for n in range(5))
    return f"""engaged AS (
    SELECT session_id, user_id, ts, pos, track_id, {_KNOWN_RATIO} AS playratio
    FROM {source} WHERE NOT {SKIPPED}
), pass_0 AS (FROM engaged QUALIFY count(*) OVER (PARTITION BY session_id) BETWEEN 3 AND 100),
{pass_ctes} kept AS (FROM pass_5),
items AS (SELECT track_id, row_number() OVER (ORDER BY track_id) AS item_idx FROM kept GROUP BY track_id),
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_idx FROM kept GROUP BY user_id),
sequences AS (
    SELECT session_id, min(user_idx) AS user_idx,
        list(item_idx ORDER BY pos, track_id) AS item_idxs, list(ratio ORDER BY pos, track_id, ratio) AS playratios
    FROM (SELECT *, {_CLEAN_RATIO} AS ratio FROM kept) JOIN items USING (track_id) JOIN users USING (user_id)
    GROUP BY session_id HAVING count(*) >= 2
), sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(ts) AS ts, count(*) AS kept_length FROM kept GROUP BY session_id
),
holdout AS (
    SELECT user_id, count(*) AS session_count,
        row_number() OVER (ORDER BY md5('42:' || user_id), user_id) <= 15 * count(*) OVER () // 100 AS held_out
    FROM sessions GROUP BY user_id
), splits AS (
    SELECT session_id, user_id, ts, CASE
        WHEN held_out THEN 'test_holdout'
        WHEN row_number() OVER (PARTITION BY held_out ORDER BY ts, session_id)
            <= 4 * count(*) OVER (PARTITION BY held_out) // 5 THEN 'train'
        ELSE 'test_recent' END AS split
    FROM sessions JOIN holdout USING (user_id)
), train AS (FROM splits WHERE split = 'train')"""


PARSED_SESSIONS = f"""parsed AS (
    SELECT id::VARCHAR AS session_id, user_id, ts, tracks,
        coalesce(
            user_id IS NOT NULL AND ts IS NOT NULL AND len(tracks) >= 2
            AND list_distinct(json_type(doc, '$.subjects[*]') || json_type(doc, '$.objects[*]')) = ['OBJECT']
            AND len(tracks) = list_count(
                list_transform(tracks, lambda o: {integer("(o ->> 'id')")} + {number(_PLAYTIME)})
            ),
        false) AS accepted
    FROM (
        SELECT *, list_filter(track_records, lambda o: (o ->> 'id') NOT IN ('', '0')) AS tracks
        FROM {decode_relations_sql("raw_sessions")}
    )
), interactions AS (
    SELECT session_id, user_id, ts, pos, (o ->> 'id')::BIGINT AS track_id, {_PLAYTIME}::DOUBLE AS playtime,
        CASE WHEN json_exists(o, 'playratio') THEN {number("(o ->> 'playratio')")} ELSE 1 END AS playratio,
        {SKIPPED} AS skipped
    FROM (SELECT *, generate_subscripts(tracks, 1) - 1 AS pos, unnest(tracks) AS o FROM parsed WHERE accepted)
)"""

_MERGED_PLAYS = f"""{LATEST_EVENTS}, live AS (
    SELECT session_id, user_id, ts, place - 1 AS pos, track_id, NULL::DOUBLE AS playtime,
        playratios[place] AS playratio, source_tag
    FROM (SELECT *, unnest(prefix_track_ids) AS track_id, generate_subscripts(prefix_track_ids, 1) AS place FROM latest)
    JOIN (
        SELECT session_id, floor(epoch(min(ingested_at)))::BIGINT AS ts FROM feedback_log GROUP BY session_id
    ) USING (session_id)
    WHERE track_id IS NOT NULL
), merged AS (
    SELECT * REPLACE ({nan_to_null("playtime")} AS playtime, {_KNOWN_RATIO} AS playratio)
    FROM (FROM live UNION ALL BY NAME SELECT *, 'history' AS source_tag FROM plays ANTI JOIN live USING (session_id))
)"""

BUILD_SESSION_DATASET = f"""
WITH {PARSED_SESSIONS}, {build_dataset_ctes("interactions")}
SELECT sequences.*, split FROM sequences JOIN splits USING (session_id)
"""

EXPLODE_INTERACTIONS = f"WITH {PARSED_SESSIONS} FROM interactions"

ENGAGED_SESSION_LENGTHS = f"""
SELECT session_id, min(user_id) AS user_id, min(ts) AS ts, count(*) AS num_tracks,
    count(*) FILTER (NOT {SKIPPED}) AS engaged_length,
    CASE WHEN engaged_length < 3 THEN 'short' WHEN engaged_length > 100 THEN 'long' ELSE 'kept' END AS verdict
FROM plays GROUP BY session_id
"""

_PLAYS_WITH_USABLE_FLAG = f"""(
    SELECT *, count(*) FILTER (NOT {SKIPPED}) OVER (PARTITION BY session_id) AS engaged_length,
        NOT {SKIPPED} AND engaged_length BETWEEN 3 AND 100 AS usable
    FROM plays
)"""

TRACK_SUPPORT = f"""
SELECT track_id, count(*) AS play_count, count(*) FILTER ({SKIPPED}) AS skip_count, count(*) FILTER (usable) AS support,
    count(DISTINCT session_id) FILTER (usable) AS support_sessions,
    count(DISTINCT user_id) FILTER (usable) AS support_users, support >= 5 AS supported
FROM {_PLAYS_WITH_USABLE_FLAG} GROUP BY track_id
"""

USER_SUPPORT = f"""
SELECT user_id, count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (usable) AS usable_sessions,
    count(*) FILTER (usable) AS usable_plays, usable_sessions >= 3 AS supported
FROM {_PLAYS_WITH_USABLE_FLAG} GROUP BY user_id
"""

SUPPORT_FILTER = f"WITH {build_dataset_ctes()} FROM kept"

FILTER_FUNNEL = f"""
WITH {build_dataset_ctes()}
SELECT *, coalesce(lag(play_count) OVER (ORDER BY stage_no) - play_count, 0) AS removed_plays
FROM (%s)
""" % " UNION ALL ".join(
    f"SELECT {n} AS stage_no, '{stage}' AS stage, {_COUNTS} FROM {table}"
    for n, (stage, table) in enumerate(_STAGES)
)

PRUNED_SESSIONS = f"""
WITH {build_dataset_ctes()}
SELECT session_id, s.user_id, s.ts, num_tracks, engaged_length, kept_length
FROM sessions AS s JOIN ({ENGAGED_SESSION_LENGTHS}) USING (session_id)
"""

SUPPORT_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"(WITH {build_dataset_ctes('plays', support)} SELECT {support} AS min_item_support, {_COUNTS} FROM kept)"
    for support in (2, 5, 10, 20)
)

BUILD_VOCABS = f"""
WITH {build_dataset_ctes()}
SELECT 'item' AS kind, track_id AS raw_id, item_idx AS idx FROM items UNION ALL SELECT 'user', * FROM users
"""

ENCODE_PLAYS = f"""
WITH {build_dataset_ctes()}, {SERVING_VOCABULARY}
SELECT session_id, pos, coalesce(user_idx, 0) AS user_idx, item_idx, {_CLEAN_RATIO} AS playratio
FROM engaged JOIN serving USING (track_id) LEFT JOIN users USING (user_id)
"""

BUILD_SEQUENCES = f"WITH {build_dataset_ctes()} FROM sequences"

HOLDOUT_USERS = f"WITH {build_dataset_ctes()} FROM holdout"

CHRONOLOGICAL_SPLIT = f"WITH {build_dataset_ctes()} FROM splits"

SPLIT_WITH_GAP = f"""
WITH {build_dataset_ctes()}
SELECT session_id, user_id, ts,
    CASE WHEN split = 'test_recent' AND ts < (SELECT max(ts) FROM train) + 86400 THEN 'gap' ELSE split END AS split
FROM splits
"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH {build_dataset_ctes()}
SELECT split, count(DISTINCT session_id) AS session_count, count(DISTINCT s.user_id) AS user_count,
    count(DISTINCT track_id) AS track_count, min(s.ts) AS first_ts, max(s.ts) AS last_ts,
    count(DISTINCT s.user_id) FILTER (s.user_id IN (SELECT user_id FROM train)) AS users_in_train,
    count(DISTINCT track_id) FILTER (track_id NOT IN (SELECT track_id FROM kept SEMI JOIN train USING (session_id)))
        AS cold_tracks,
    count(DISTINCT session_id) FILTER (s.ts < (SELECT max(ts) FROM train)) AS early_sessions
FROM splits AS s JOIN kept USING (session_id) GROUP BY split
"""

PUBLISH_DATASET_VERSION = f"""
WITH {build_dataset_ctes()}
SELECT 'v20260315-001' AS version_id, '20260315-063000' AS run_id, 3 AS min_session_length, 100 AS max_session_length,
    5 AS min_item_support, 3 AS min_user_sessions, 0.25::DOUBLE AS skip_ratio_threshold, 0.2::DOUBLE AS test_fraction,
    0.15::DOUBLE AS holdout_fraction,
    (SELECT count(*) FROM sequences SEMI JOIN train USING (session_id)) AS train_sequences,
    (SELECT count(*) FROM sequences ANTI JOIN train USING (session_id)) AS test_sequences,
    (SELECT count(*) FROM items) AS num_items, (SELECT count(*) FROM users) AS num_users,
    (SELECT count(*) FROM kept) AS raw_interactions, (SELECT count(*) FROM sessions) AS raw_sessions
"""

MERGE_FEEDBACK_INTO_PLAYS = f"WITH {_MERGED_PLAYS} FROM merged"

REBUILD_DATASET_WITH_FEEDBACK = f"""
WITH {_MERGED_PLAYS}, {build_dataset_ctes("merged")}
SELECT sequences.*, split, session_id IN (SELECT session_id FROM live) AS from_feedback
FROM sequences JOIN splits USING (session_id)
"""

EXPORT_DATASET_VOCABS = f"""
WITH files AS (
    SELECT 'v20260315-001' AS version, kind, count(idx) AS entry_count,
        '{{' || coalesce(string_agg('"' || raw_id || '": ' || idx, ', ' ORDER BY idx), '') || '}}' AS body
    FROM (VALUES ('item'), ('user')) AS kinds (kind) LEFT JOIN ({BUILD_VOCABS}) USING (kind) GROUP BY kind
)
SELECT version, kind, 'datasets/' || version || '/' || kind || '2idx.json' AS object_key, entry_count,
    strlen(body) AS size_bytes, sha256(body) AS sha256
FROM files
"""
