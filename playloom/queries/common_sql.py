"""Shared DuckDB SQL fragments."""

from playloom.sources.tables import AUDIO_FEATURES

SKIPPED = "coalesce(playratio <= 0.25, false)"
LOG_DATE = "make_timestamp(epoch_us(ingested_at))::DATE"
FEATURE_LIST = ", ".join(AUDIO_FEATURES)

LATEST_EVENTS = """latest AS (
    FROM feedback_log QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrival_seq DESC) = 1
)"""

SERVING_VOCABULARY = """artifacts AS (
    SELECT artifact_key, row_number() OVER (ORDER BY max(modified_at) DESC, artifact_key) AS age
    FROM model_vocabs
    WHERE starts_with(artifact_key, 'pretrain/') AND ends_with(artifact_key, 'vocab.pkl')
    GROUP BY artifact_key
), serving AS (FROM model_vocabs JOIN artifacts USING (artifact_key) WHERE age = 1)"""


def number(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def decode_relations_sql(table: str) -> str:
    """Build a subquery that parses ``relations`` into ``doc``, the owner's ``user_id`` and ``track_records``."""
    return rf"""(
    WITH respelled AS (
        SELECT *, replace(replace(replace(
            regexp_replace(relations, '"([^"]*)"|''([^'']*)''', '"\1\2"', 'g'),
            'None', 'null'), 'True', 'true'), 'False', 'false') AS json_text
        FROM {table}
    ), parsed AS (SELECT *, CASE WHEN json_valid(json_text) THEN json_text ELSE 'null' END::JSON AS doc FROM respelled)
    SELECT *,
        list_filter(json_extract(doc, '$.subjects[*]'), lambda s: (s ->> 'type') = 'user')[1] ->> 'id' AS owner_text,
        {integer("owner_text")} AS user_id,
        list_filter(json_extract(doc, '$.objects[*]'), lambda o: (o ->> 'type') = 'track') AS track_records
    FROM parsed
)"""


def encode_prefixes_sql(events: str, join_key: str) -> str:
    """Build a subquery that adds ``prefix_item_idxs`` and ``prefix_item_playratios`` to ``events``.

    Requires the ``SERVING_VOCABULARY`` CTEs to be in scope.
    """
    return f"""(
    WITH steps AS (
        SELECT {join_key}, playratios, unnest(prefix_track_ids) AS track_id,
            generate_subscripts(prefix_track_ids, 1) AS place
        FROM {events}
    ), known AS (
        SELECT {join_key}, list(item_idx ORDER BY place) AS idxs, list(playratios[place] ORDER BY place) AS ratios
        FROM steps JOIN serving USING (track_id) GROUP BY {join_key}
    )
    SELECT e.*, coalesce(idxs, []) AS prefix_item_idxs, coalesce(ratios, []) AS prefix_item_playratios
    FROM {events} AS e LEFT JOIN known USING ({join_key})
)"""
