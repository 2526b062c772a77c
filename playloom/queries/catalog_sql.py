"""DuckDB SQL equivalents of the queries in ``playloom.queries.catalog``."""

from playloom.queries.common_sql import (
    FEATURE_LIST,
    decode_relations_sql,
    integer,
    nan_to_null,
    number,
)
from playloom.sources.tables import AUDIO_FEATURES, SONG_MEASUREMENTS

_KEYWORD_COLUMNS = [
    name
    for name in SONG_MEASUREMENTS
    if name.startswith(("analysis", "chroma", "mfcc", "spectral"))
][:20]
_UNSCALED_FEATURE_LIST = ", ".join(name for name in AUDIO_FEATURES if name != "tempo")

_RULES = {
    "songs": {
        "track_id not null": "track_id IS NULL",
        "artist_name not null": "artist_name IS NULL",
        "track_listens >= 0": "track_listens < 0",
        "track_title not null": "track_title IS NULL",
    },
    "audio_features": {
        "no all-null rows": f"list_count([{FEATURE_LIST}]) = 0",
        "no all-zero feature vectors": f"len(list_filter([{FEATURE_LIST}], lambda x: x = 0)) = 8",
        "features in valid range": f"least({_UNSCALED_FEATURE_LIST}) < 0 OR greatest({_UNSCALED_FEATURE_LIST}) > 1",
        "tempo in valid range": "tempo < 0 OR tempo > 1",
    },
    "catalog_tracks": {
        "id not null": "id IS NULL",
        "name not null": "track_name IS NULL",
        "playcount >= 0": "playcount < 0",
    },
    "listeners": {"id not null": "id IS NULL", "playcount > 0": "playcount <= 0"},
    "playlists": {
        "id not null": "id IS NULL",
        "numtracks > 0": f"{number('numtracks')} <= 0",
        "relations not null": "relations IS NULL",
    },
}
_NUMERIC_CASTS = {
    "songs": f"{number('track_listens')} AS track_listens",
    "audio_features": ", ".join(
        f"{nan_to_null(name)} AS {name}" for name in AUDIO_FEATURES
    ),
    "catalog_tracks": f"{number('playcount')} AS playcount",
    "listeners": f"{number('playcount')} AS playcount",
    "playlists": "id AS id",
}


def _failed_rules_sql(table: str) -> str:
    cases = ", ".join(
        f"CASE WHEN {violation} THEN '{rule}' END"
        for rule, violation in _RULES[table].items()
    )
    return f"list_filter([{cases}], lambda rule: rule IS NOT NULL)"


def _validation_sql(table: str) -> str:
    return f"""(
    SELECT *, {_failed_rules_sql(table)} AS failed_rules, len(failed_rules) = 0 AS accepted
    FROM (SELECT * REPLACE ({_NUMERIC_CASTS[table]}) FROM {table})
)"""


def _min_max_scale_sql(name: str, fallback: str) -> str:
    low = f"min({name}) OVER ()"
    high = f"max({name}) OVER ()"
    return f"CASE WHEN {high} > {low} THEN ({name} - {low}) / ({high} - {low}) ELSE {fallback} END AS {name}"


_NAMED_FEATURES = f"""(
    SELECT * REPLACE ({_min_max_scale_sql("tempo", "NULL")})
    FROM (
        SELECT track_id, artist_name, track_title, {_NUMERIC_CASTS["songs"]},
            {", ".join(f"{number(column)} AS {name}" for column, name in zip(SONG_MEASUREMENTS, AUDIO_FEATURES))}
        FROM songs
    ) WHERE list_count([{FEATURE_LIST}]) >= 6
)"""

BUILD_KEYWORD_FEATURES = f"""
SELECT track_id, {", ".join(_min_max_scale_sql(name, "0.0") for name in _KEYWORD_COLUMNS)}
FROM (SELECT track_id, {", ".join(f"{number(name)} AS {name}" for name in _KEYWORD_COLUMNS)} FROM songs)
WHERE list_count([{", ".join(_KEYWORD_COLUMNS)}]) >= 10
"""

BUILD_NAMED_FEATURES = f"SELECT track_id, {FEATURE_LIST} FROM {_NAMED_FEATURES}"

VALIDATED_SONG_FEATURES = f"""
SELECT track_id, artist_name, track_title, {FEATURE_LIST} FROM {_NAMED_FEATURES}
WHERE len({_failed_rules_sql("songs")}) + len({_failed_rules_sql("audio_features")}) = 0
"""

PROFILE_SONG_MEASUREMENTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (cell IS NULL) AS null_cells,
        count(cell) FILTER (x IS NULL) AS unreadable_cells, count(x) AS number_cells,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
        CASE count(DISTINCT x) WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'usable' END AS verdict
    FROM (SELECT {name} AS cell, {number(name)} AS x FROM songs)
    """ for name in SONG_MEASUREMENTS)

VALIDATE_SONGS = f"""
SELECT track_id, artist_name, track_title, track_listens, failed_rules, accepted FROM {_validation_sql("songs")}
"""
VALIDATE_AUDIO_FEATURES = f"SELECT track_id, {FEATURE_LIST}, failed_rules, accepted FROM {_validation_sql('audio_features')}"
VALIDATE_CATALOG_TRACKS = f"SELECT id, track_name, playcount, failed_rules, accepted FROM {_validation_sql('catalog_tracks')}"
VALIDATE_LISTENERS = f"SELECT id, nickname, playcount, failed_rules, accepted FROM {_validation_sql('listeners')}"
VALIDATE_PLAYLISTS = f"SELECT id, title, numtracks, failed_rules, accepted FROM {_validation_sql('playlists')}"

VALIDATE_ALL_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, '{rule}' AS rule_name,
        count(*) FILTER (list_contains(failed_rules, '{rule}')) AS rule_rejected,
        round_even(10000 * rule_rejected / greatest(count(*), 1), 0) / 100 AS pct, count(*) AS total_rows,
        count(*) FILTER (accepted) AS accepted, count(*) FILTER (NOT accepted) AS rejected
    FROM {_validation_sql(table)}
    """ for table, rules in _RULES.items() for rule in rules)

DECODE_PLAYLIST_TRACKS = f"""
SELECT id AS playlist_id, user_id, generate_subscripts(ids, 1) - 1 AS pos, unnest(ids) AS track_id
FROM (
    SELECT *, list_filter(list_transform(track_records, lambda o: {integer("(o ->> 'id')")}), lambda x: x <> 0) AS ids
    FROM {decode_relations_sql(_validation_sql("playlists"))} WHERE accepted
)
"""

CATALOG_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, '{status}' AS status, count(DISTINCT {foreign_key}) AS distinct_ids, count(*) AS play_count
    FROM plays
    WHERE '{status}' = CASE
        WHEN {foreign_key} IN (SELECT {catalog_key} FROM {_validation_sql(table)} WHERE accepted) THEN 'valid'
        WHEN {foreign_key} IN (SELECT {catalog_key} FROM {table}) THEN 'rejected' ELSE 'missing' END
    """
    for table, foreign_key, catalog_key in (
        ("catalog_tracks", "track_id", "id"),
        ("audio_features", "track_id", "track_id"),
        ("listeners", "user_id", "id"),
    )
    for status in ("valid", "rejected", "missing")
)
