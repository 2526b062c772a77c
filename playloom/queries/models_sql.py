"""DuckDB SQL equivalents of the ``playloom.queries.models`` queries that have exact, deterministic results."""

from playloom.queries.catalog_sql import DECODE_PLAYLIST_TRACKS
from playloom.queries.common_sql import LATEST_EVENTS, SKIPPED
from playloom.queries.dataset_sql import CHRONOLOGICAL_SPLIT, build_dataset_ctes

_TRAINING_SET_CTES = f"""{build_dataset_ctes()},
held AS (SELECT DISTINCT session_id, train.ts, track_id FROM kept JOIN train USING (session_id))"""

INTERACTION_SCORES = f"""
WITH interactions AS (
    SELECT user_id, track_id, CASE
        WHEN {SKIPPED} THEN 'skip'
        WHEN row_number() OVER (PARTITION BY user_id, session_id, track_id, {SKIPPED}) = 1 THEN 'play'
        ELSE 'repeat' END AS kind
    FROM plays
    UNION ALL SELECT user_id, track_id, 'add' FROM ({DECODE_PLAYLIST_TRACKS}) WHERE user_id IS NOT NULL
)
SELECT user_id, track_id,
    count(*) FILTER (kind = 'play') AS play_count, count(*) FILTER (kind = 'repeat') AS repeat_count,
    count(*) FILTER (kind = 'skip') AS skip_count, count(*) FILTER (kind = 'add') AS playlist_adds,
    (play_count + 2 * repeat_count - skip_count + 1.5 * playlist_adds)::DOUBLE AS score
FROM (FROM interactions QUALIFY count(*) OVER (PARTITION BY user_id) >= 5) GROUP BY user_id, track_id
"""

TRACK_NEIGHBORS = f"""
WITH {_TRAINING_SET_CTES}, sized AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS n FROM held), pairs AS (
    SELECT a.track_id, b.track_id AS neighbor_id, count(*) AS shared_sessions, count(*) / sqrt(a.n * b.n) AS similarity
    FROM sized AS a JOIN sized AS b ON a.session_id = b.session_id AND a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.n, b.n
)
SELECT track_id,
    (row_number() OVER (PARTITION BY track_id ORDER BY round(similarity, 9) DESC, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, shared_sessions, similarity
FROM pairs QUALIFY neighbor_rank <= 20
"""

SESSION_KNN_RECOMMEND = f"""
WITH {_TRAINING_SET_CTES}, {LATEST_EVENTS},
live AS (
    SELECT session_id AS live_id, list_distinct(prefix_track_ids) AS heard
    FROM latest SEMI JOIN rec_requests USING (session_id)
),
past AS (SELECT session_id, ts, list(track_id) AS tracks FROM held GROUP BY ALL),
candidates AS (
    SELECT DISTINCT live_id, session_id
    FROM (SELECT live_id, unnest(heard) AS track_id FROM live)
    JOIN (
        FROM held QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ts DESC, session_id DESC) <= 100
    ) USING (track_id)
), nearest AS (
    SELECT live_id, heard, tracks,
        len(list_intersect(heard, tracks)) / len(list_distinct(heard || tracks)) AS similarity
    FROM candidates JOIN live USING (live_id) JOIN past USING (session_id)
    QUALIFY row_number() OVER (PARTITION BY live_id ORDER BY similarity DESC, ts DESC, session_id DESC) <= 50
), scores AS (
    SELECT live_id, track_id, sum(similarity) AS score,
        (row_number() OVER (PARTITION BY live_id ORDER BY round(score, 9) DESC, track_id))::INT AS rec_rank
    FROM (SELECT *, unnest(tracks) AS track_id FROM nearest) WHERE NOT list_contains(heard, track_id)
    GROUP BY live_id, track_id
)
SELECT request_id, rec_rank, track_id, score
FROM rec_requests JOIN scores ON session_id = live_id AND rec_rank <= coalesce(top_n, 20)
"""

EVALUATE_RECOMMENDERS = f"""
WITH {build_dataset_ctes()}, {LATEST_EVENTS}, tested AS (
    SELECT split AS cohort, list(track_id ORDER BY pos, track_id) AS tracks
    FROM kept JOIN ({CHRONOLOGICAL_SPLIT}) USING (session_id) WHERE split <> 'train' GROUP BY session_id, split
    UNION ALL SELECT 'live', [track FOR track IN prefix_track_ids IF track IS NOT NULL] FROM latest
), popular AS (
    SELECT list(track_id ORDER BY n DESC, track_id)[:20] AS listed
    FROM (SELECT track_id, count(*) AS n FROM kept SEMI JOIN train USING (session_id) GROUP BY track_id)
), neighbors AS (
    SELECT track_id, list(neighbor_id ORDER BY neighbor_rank) AS listed FROM ({TRACK_NEIGHBORS}) GROUP BY track_id
), targets AS (
    SELECT cohort, unnest(tracks[:len(tracks) - 1]) AS track_id, unnest(tracks[2:]) AS target FROM tested
), answers AS (
    SELECT 'popular' AS recommender, cohort, target, (FROM popular) AS listed FROM targets
    UNION ALL SELECT 'neighbors', cohort, target, listed FROM targets LEFT JOIN neighbors USING (track_id)
)
SELECT recommender, cohort, count(target) AS target_count, count(list_position(listed, target)) AS hit_count,
    len(list_distinct(flatten(list(coalesce(listed, []))))) AS listed_tracks,
    hit_count / nullif(target_count, 0) AS hit_rate,
    coalesce(sum(1 / list_position(listed, target)), 0) / nullif(target_count, 0) AS mrr
FROM (SELECT recommender, unnest(['test_recent', 'test_holdout', 'live']) AS cohort
      FROM (VALUES ('popular'), ('neighbors')) AS recommenders (recommender))
LEFT JOIN answers USING (recommender, cohort) GROUP BY recommender, cohort
"""
