"""DuckDB equivalents of the ``playloom.queries.ingest`` queries that can be expressed in SQL."""

from playloom.queries.common_sql import integer

FILE_PROVENANCE = """
SELECT object_key, split_part(object_key, '/', 2) AS source_name, octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256,
    count(*) OVER (PARTITION BY source_name) AS source_files,
    (sum(size_bytes) OVER (PARTITION BY source_name))::BIGINT AS source_bytes
FROM bucket_objects WHERE starts_with(object_key, 'raw/')
"""

AUDIO_DOWNLOAD_MANIFEST = """
WITH chunks AS (
    SELECT split_part(object_key, '/', 3) AS download, object_key[-9:-5]::BIGINT AS number, file_bytes,
        row_number() OVER (PARTITION BY download ORDER BY number) - 1 AS place
    FROM bucket_objects WHERE regexp_full_match(object_key, 'raw/audio/[^/]+/chunk_[0-9]{5}[.]bin')
)
SELECT download, count(*) AS total_chunks, sum(octet_length(file_bytes))::BIGINT AS total_bytes,
    coalesce(min(place) FILTER (place <> number), count(*)) AS resume_chunk,
    max(number) + 1 - count(*) AS missing_chunks
FROM chunks GROUP BY download
"""

READ_VOCAB_JSON = f"""
WITH files AS (
    SELECT split_part(object_key, '/', 2) AS version, split_part(object_key, '/', 3)[:4] AS kind,
        try(decode(file_bytes)) AS body, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS doc
    FROM bucket_objects WHERE regexp_full_match(object_key, 'datasets/[^/]+/(item|user)2idx[.]json')
), entries AS (
    SELECT version, kind, e.id AS place, {integer("e.key")} AS raw_id, {integer("(e.value ->> '$')")} AS idx
    FROM files, json_each(doc) AS e WHERE json_type(doc) = 'OBJECT'
)
SELECT version, kind, raw_id, idx FROM entries WHERE raw_id IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY version, kind, raw_id) AND idx IS NOT NULL
"""
