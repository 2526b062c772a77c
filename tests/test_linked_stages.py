"""End-to-end tests from raw input files to persisted output. The corrupt files are synthetic test data."""

import math
import re
from collections import Counter, defaultdict

import pytest

from playloom.config import Run
from playloom.operators.features import FEATURE_KEYWORDS
from playloom.plans import entities
from playloom.plans.feedback_batches import (
    BATCH_PREFIX,
    compact_batches,
    read_daily_log,
)
from playloom.queries import dataset, dataset_sql, ingest
from playloom.sources.objects import read_objects
from tests.helpers import (
    assert_rows,
    at,
    data_dir,
    failing,
    run_sql,
    read_stored_rows,
    write_tables,
)
from tests.raw_files import (
    entity_lines,
    parquet,
    parquet_rows,
    sheet_columns,
    sheet_rows,
    read_stored_files,
    make_tar,
    unpack_archives,
)

RUN = Run(at(0))


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request):
    return data_dir(request.param)


def sheet_tables(folder):
    """Return each sheet's columns in first-seen order and its (archive key, row key, non-empty cells) records."""
    columns = defaultdict(dict)
    records = defaultdict(list)
    for key, member, data in sorted(
        unpack_archives(read_stored_files(folder, "sheet_archives"))
    ):
        sheet = member.rsplit("/", 1)[-1]
        if rows := sheet_rows(
            data, num_headers := 1 if sheet in ("raw_tracks.csv", "genres.csv") else 2
        ):
            names = sheet_columns(rows[:num_headers])[1:]
            columns[sheet] |= dict.fromkeys(names)
            for row_key, *cells in (row for row in rows[num_headers:] if any(row[1:])):
                records[sheet].append(
                    (
                        key,
                        row_key or None,
                        {name: cell for name, cell in zip(names, cells) if cell},
                    )
                )
    return columns, records


def number(cell):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
    )
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def integer(cell):
    return (
        int(cell)
        if re.fullmatch("[+-]?[0-9]+", cell or "") and -(2**63) <= int(cell) < 2**63
        else None
    )


def filter_dense_records(records, columns, min_non_null):
    numeric_records = [
        (key, row_key, [number(cells.get(name)) for name in columns])
        for key, row_key, cells in records
    ]
    return [
        record
        for record in numeric_records
        if len(columns) - record[2].count(None) >= min_non_null
    ]


def scaled(values, default_if_constant):
    if len(distinct_values := set(values) - {None}) < 2:
        return [default_if_constant] * len(values)
    min_value = min(distinct_values)
    max_value = max(distinct_values)
    return [
        None if value is None else (value - min_value) / (max_value - min_value)
        for value in values
    ]


def test_sheet_tables_match_python_reference(spark, folder):
    (columns, records), expected = sheet_tables(folder), []
    for sheet, name in ((sheet, name) for sheet in columns for name in columns[sheet]):
        values = [cells[name] for *_, cells in records[sheet] if name in cells]
        counts = len(records[sheet]), len(values), len(set(values))
        expected.append(
            (sheet, name, *counts, min(values, default=None), max(values, default=None))
        )
    assert_rows(ingest.ingest_sheet_tables(spark, folder), expected)


def test_sheet_keyword_features_match_python_reference(spark, folder):
    columns, records = (
        by_sheet["measurements.csv"] for by_sheet in sheet_tables(folder)
    )
    feature_columns = [
        name
        for name in columns
        if any(keyword in name.lower() for keyword in FEATURE_KEYWORDS)
    ][:20]
    dense_rows = filter_dense_records(
        records, feature_columns, max(1, len(feature_columns) // 2)
    )
    expected = [
        (key, row_key, name, value)
        for index, name in enumerate(feature_columns)
        for (key, row_key, _), value in zip(
            dense_rows, scaled([values[index] for *_, values in dense_rows], 0.0)
        )
    ]
    assert_rows(ingest.sheet_keyword_features(spark, folder), expected)


def test_validated_sheet_features_match_python_reference(spark, folder):
    feature_columns = [
        "analysis_audio_features",
        *(f"analysis_audio_features.{n}" for n in range(1, 8)),
    ]
    dense_rows = filter_dense_records(
        sheet_tables(folder)[1]["measurements.csv"], feature_columns, 6
    )
    expected = []
    for (key, row_key, values), tempo in zip(
        dense_rows, scaled([values[6] for *_, values in dense_rows], None)
    ):
        values[6] = tempo
        failed_rules = ["no all-zero feature vectors"] * (values == [0] * 8)
        failed_rules += ["features in valid range"] * any(
            not 0 <= (value or 0) <= 1 for value in values
        )
        track_id = int(row_key) if re.fullmatch("[+-]?[0-9]+", row_key or "") else None
        expected.append((key, track_id, *values, failed_rules, not failed_rules))
    assert_rows(ingest.validate_sheet_features(spark, folder), expected)


def test_validated_sheet_tracks_match_python_reference(spark, folder):
    expected = []
    for key, row_key, cells in sheet_tables(folder)[1]["raw_tracks.csv"]:
        artist = cells.get("artist_name")
        title = cells.get("track_title")
        listens = number(cells.get("track_listens"))
        violations = {
            "track_id not null": integer(row_key) is None,
            "artist_name not null": artist is None,
            "track_listens >= 0": (listens or 0) < 0,
            "track_title not null": title is None,
        }
        failed_rules = [rule for rule, is_violated in violations.items() if is_violated]
        expected.append(
            (
                key,
                integer(row_key),
                artist,
                title,
                listens,
                failed_rules,
                not failed_rules,
            )
        )
    assert_rows(ingest.validate_sheet_tracks(spark, folder), expected)


def test_dataset_from_chunks_matches_dataset_from_raw_sessions(spark, folder, tmp_path):
    rows = [
        row
        for data in read_stored_files(folder, "session_chunks").values()
        for row in parquet_rows(data)
    ]
    records = (
        (row.get("id"), row.get("timestamp"), row.get("relations")) for row in rows
    )
    raw = [
        (int(key), int(ts), text)
        for key, ts, text in records
        if None not in (key, ts) and key % 1 == ts % 1 == 0
    ]
    expected = run_sql(
        dataset_sql.BUILD_SESSION_DATASET, write_tables(tmp_path, raw_sessions=raw)
    )
    assert_rows(dataset.build_dataset_from_chunks(spark, folder), expected)


def test_compacted_log_matches_python_reference(spark, folder):
    log_df = ingest.compact_feedback_batches(spark, folder)
    files = read_stored_files(folder, "feedback_batches")
    keys_by_recency = sorted(
        (key for key in files if key.startswith(BATCH_PREFIX)), reverse=True
    )
    expected = [
        (
            key,
            recency,
            row.get("ingested_at") and row["ingested_at"].date(),
            *map(row.get, log_df.columns[3:]),
        )
        for recency, key in enumerate(keys_by_recency, start=1)
        for row in parquet_rows(files[key])
    ]
    assert_rows(log_df, expected)


def test_compaction_is_incremental_and_idempotent(spark, root, deliver):
    files = {
        f"{BATCH_PREFIX}b": parquet(arrival_seq=[1, 1], ingested_at=[at(0), None]),
        f"{BATCH_PREFIX}c": b"",
    }
    assert compact_batches(read_objects(spark, deliver(files)), root, RUN) == 2
    objects = read_objects(
        spark,
        deliver({**files, f"{BATCH_PREFIX}a": parquet(arrival_seq=[2], extra=[0])}),
    )
    with failing("playloom.sources.keyed_table.LoadLog.record"):
        compact_batches(objects, root, RUN)
    assert [compact_batches(objects, root, RUN) for _ in range(2)] == [1, 0]
    log_df = read_daily_log(root).select("arrival_seq", "recency", "log_date")
    assert_rows(log_df, [(1, 2, at(0).date()), (1, 2, None), (2, 3, None)])


def test_entity_catalog_matches_python_reference(spark, folder):
    mtimes = {
        row["object_key"]: row["modified_at"]
        for row in read_stored_rows(folder, "bucket_objects")
    }
    members = (
        member
        for member in unpack_archives(read_stored_files(folder, "bucket_objects"))
        if member[0].endswith(".tar.gz")
    )
    latest, counts = {}, Counter()
    for key, name, data in sorted(
        members, key=lambda member: (mtimes[member[0]], *member[:2])
    ):
        for entity, _, entity_id, *line in (
            line for line in entity_lines(name, data) if line[1]
        ):
            latest[entity, entity_id] = key, *line
            counts[entity, entity_id] += 1
    assert_rows(
        ingest.refresh_entity_catalog(spark, folder),
        [(*key, *latest[key], counts[key]) for key in latest],
    )


def test_retried_catalog_refresh_loads_each_line_exactly_once(spark, root, deliver):
    files = {
        "b.tar.gz": make_tar(
            [("users.idomaar", b'user\t1\t5\t{"v":1}\nuser\t1\t4\t{"v":2}')]
        )
    }
    entities.refresh_catalog(read_objects(spark, deliver(files)), root)
    objects = read_objects(
        spark,
        deliver(
            {**files, "c.tar.gz": make_tar([("users.idomaar", b"user\t1\t-1\t{}")])}
        ),
    )
    with failing("playloom.sources.keyed_table.LoadLog.record"):
        entities.refresh_catalog(objects, root)
    columns = ("object_key", "ts", "properties", "line_count")
    assert_rows(
        entities.entity_catalog(root).read().select(*columns),
        [("b.tar.gz", 4, '{"v":2}', 2)],
    )
    entities.refresh_catalog(objects, root)
    assert_rows(
        entities.entity_catalog(root).read().select(*columns),
        [("c.tar.gz", None, "{}", 3)],
    )
