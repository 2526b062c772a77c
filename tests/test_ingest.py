"""Tests for raw file ingestion. The corrupt archives, CSV sheets and lines are synthetic test data."""

import hashlib
import json
import random
import zipfile
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playloom.config import Run
from playloom.plans import entities, raw_files
from playloom.plans.features import SHEET_KEYWORD_FEATURES, read_songs_from_sheet
from playloom.plans.ingest import run_ingest
from playloom.plans.stages import StageFailed, run_stages
from playloom.queries import catalog_sql, dataset_sql, ingest
from playloom.sources import parquet_files
from playloom.sources.objects import read_objects
from tests.helpers import (
    assert_rows,
    at,
    data_dir,
    collect_dicts,
    failing,
    get_file_mtimes,
    run_sql,
    collect_sorted_tuples,
)
from tests.raw_files import (
    entity_lines,
    parquet,
    parquet_rows,
    sheet_columns,
    sheet_rows,
    read_stored_files,
    make_tar,
    make_corrupt_parquet,
    unpack_archives,
    make_zip,
)

RUN = Run(at(0))
SHEET = b',a,a,b\r\n,x,x,y \r\n1,"q,""r""\ns",\\, \r\n\r\n2,,,\r\n,only\r\n'


def test_two_header_csv_parses_cells_and_skips_malformed_files(spark, deliver):
    malformed_files = {
        "open.csv": b',a\n,b\n1,"x\n',
        "long.csv": b",a\n,b\n1,2\n1,2,3\n",
        "bare.csv": b",a\n",
        "latin.csv": b",a\n,b\n1,\xe9",
    }
    cells_df = ingest.read_two_header_csv(
        spark, deliver({"good.csv": SHEET, "other.CSV": SHEET, **malformed_files})
    )
    first_row_cells = [
        ("1", "a_x", 'q,"r"\ns'),
        ("1", "a_x.1", "\\"),
        ("1", "b_y", " "),
    ]
    null_key_cells = [(None, "a_x", "only"), (None, "a_x.1", None), (None, "b_y", None)]
    assert_rows(
        cells_df, [("good.csv", *cell) for cell in first_row_cells + null_key_cells]
    )


def test_extraction_prevents_path_traversal_and_leaves_no_files_from_corrupt_archives(
    spark, deliver
):
    tar = make_tar(
        [
            ("/etc/a.idomaar", b"old"),
            ("/etc/a.idomaar", b"new"),
            ("empty.idomaar", b""),
            ("a.txt", b"x"),
        ]
    )
    sheets = make_zip({"../../a.csv": b"1", "empty.csv": b""})
    files = {
        "one.zip": sheets,
        "two.zip": sheets,
        "cut.zip": sheets[:-9],
        "a.tar.gz": tar,
        "cut.tar.gz": tar[:-4],
    }
    rows = collect_dicts(ingest.extract_archive_members(spark, deliver(files)))
    paths = {
        (row["object_key"], row["member"]): Path(
            row["stored_path"].removeprefix("file:")
        )
        for row in rows
    }
    assert {key: path.read_bytes() for key, path in paths.items()} == {
        **{(key, "../../a.csv"): b"1" for key in ("one.zip", "two.zip")},
        **{(key, "empty.csv"): b"" for key in ("one.zip", "two.zip")},
        ("a.tar.gz", "/etc/a.idomaar"): b"new",
    }
    (folder,) = {path.parent for path in paths.values()}
    assert len(list(folder.iterdir())) == len(set(paths.values())) == 5


def test_csv_cells_preserve_bare_carriage_return_and_text_after_closing_quote(
    spark, deliver
):
    cells_df = ingest.read_two_header_csv(
        spark, deliver({"a.csv": b',a\n,b\n1,x\ry\n2,"12" single\n'})
    )
    assert_rows(cells_df.select("row_key", "cell"), [("1", "x\ry"), ("2", "12 single")])


TRACK_LINES = (
    b'track\t1\t-1\t{"id":9,"timestamp":"x","name":"[a]","Name":"b\xff",'
    b'"n":1,"gone":null,"tags":[1],"a.b":true}\t{bad\r\n'
    b' \ttrack\t2\t5\t{"name":null,"n":0,"n":2.5,"tags":"none"}\t{"x": 1}\t\n'
    b" \t\r\ntrack\tx\t1\t{}\ntrack\t3\t1\t{} {}\ntrack\t3\t1\t[1]\ntrack\t3\t1"
)


def test_entity_tables_have_one_typed_column_per_property(spark, root, deliver):
    members = [
        ("Playlist_Tracks.idomaar", TRACK_LINES),
        ("users.idomaar", b"\n \n"),
        ("albums.idomaar", TRACK_LINES),
    ]
    objects = read_objects(
        spark,
        deliver({"a.tar.gz": make_tar(members), "cut.tar.gz": make_tar(members)[:-20]}),
    )
    entities.ingest_entities(objects, root, RUN, rows_per_file=1)

    columns = ["id", "Name", "a.b", "n", "name_", "relations", "tags", "timestamp"]
    first_row = dict(zip(columns, [1, "b�", True, 1.0, "[a]", None, "[1]", None]))
    second_row = dict(zip(columns, [2, None, None, 2.5, None, '{"x": 1}', "none", 5]))
    tracks_df = entities.read_entity(root, "tracks")
    assert_rows(tracks_df, [first_row, second_row])
    files = Path(root.path).glob("processed/entities/tracks/load=0/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) == 1
    sources = [
        ("a.tar.gz", "Playlist_Tracks.idomaar", "tracks", 2, 4),
        ("a.tar.gz", "users.idomaar", "users", 0, 0),
    ]
    assert_rows(entities.read_sources(root), sources)
    mtimes_before = get_file_mtimes(root)
    entities.ingest_entities(objects, root, RUN)
    assert get_file_mtimes(root) == mtimes_before


@pytest.mark.parametrize("deliver", ["table"], indirect=True)
def test_wide_entity_tables_have_one_typed_column_per_property(spark, root, deliver):
    properties = {f"p{n:03d}": n for n in range(905)}
    line = f"user\t1\t-1\t{json.dumps(properties)}".encode()
    entities.ingest_entities(
        read_objects(spark, deliver({"a.tar.gz": make_tar([("users.idomaar", line)])})),
        root,
        RUN,
    )
    assert_rows(entities.read_entity(root, "users"), [{"id": 1, **properties}])


def test_incremental_ingest_appends_rows_adds_columns_and_widens_types(
    spark, root, deliver
):
    files = {"a.tar.gz": make_tar([("tracks.idomaar", b'track\t1\t-1\t{"n":1}')])}
    entities.ingest_entities(read_objects(spark, deliver(files)), root, RUN)
    new_members = [
        ("tracks.idomaar", b'track\t2\t-1\t{"n":0.5,"name":"b"}'),
        ("users.idomaar", b"user\t7\t-1\t{}"),
    ]
    objects = read_objects(spark, deliver({**files, "b.tar.gz": make_tar(new_members)}))
    with failing("playloom.sources.keyed_table.LoadLog.record"):
        entities.ingest_entities(objects, root, RUN)
    entities.ingest_entities(objects, root, RUN)
    assert_rows(entities.read_entity(root, "tracks"), [(1, 1.0, None), (2, 0.5, "b")])
    assert_rows(entities.read_entity(root, "users"), [(7,)])


def test_parses_unpacked_entity_files(spark, deliver):
    key = "a+b %20/Tracks.idomaar"
    parsed_df = ingest.parse_entity_lines(
        spark, deliver({key: TRACK_LINES, "albums.idomaar": TRACK_LINES})
    )
    assert_rows(
        parsed_df.drop("reject_reason"),
        [(key, *line) for line in entity_lines(key, TRACK_LINES)],
    )


def test_ingested_entities_are_validated_against_catalog_rules(spark, deliver):
    members = [
        (
            "tracks.idomaar",
            b'track\t1\t-1\t{"name":"a","playcount":-1}\ntrack\t2\t-1\t{"playcount":"n/a"}',
        ),
        ("users.idomaar", b'user\t1\t1\t{"playcount":0}\nuser\t2\t1\t{"playcount":3}'),
    ]
    report_df = ingest.validate_ingested_entities(
        spark, deliver({"a.tar.gz": make_tar(members)})
    )
    violations_df = report_df.filter("rule_rejected > 0").select(
        "dataset", "rule_name", "rule_rejected", "accepted"
    )
    track_violations = [
        ("catalog_tracks", rule, 1, 0) for rule in ("name not null", "playcount >= 0")
    ]
    assert_rows(
        violations_df, [*track_violations, ("listeners", "playcount > 0", 1, 1)]
    )


def test_all_null_column_violates_not_null_rule(spark, deliver):
    members = [
        ("tracks.idomaar", b'track\t1\t-1\t{"name":null}'),
        ("playlist.idomaar", b"playlist\t1\t1\t{}\t{bad"),
    ]
    report_df = ingest.validate_ingested_entities(
        spark, deliver({"a.tar.gz": make_tar(members)})
    )
    violations_df = report_df.filter("rule_rejected > 0").select(
        "rule_name", "accepted"
    )
    assert_rows(violations_df, [("name not null", 0), ("relations not null", 0)])


def test_session_chunk_yield_reports_reject_reasons(spark, deliver):
    relations = json.dumps(
        {
            "subjects": [{"type": "user", "id": 1}],
            "objects": [{"type": "track", "id": 5}] * 3,
        }
    )
    chunks = {
        "processed/chunks/sessions/a": parquet(
            id=[1, 2, 3], timestamp=[5, 6, 7], relations=[relations, relations, ""]
        ),
        "processed/chunks/sessions/b": parquet(id=[4], relations=[relations]),
    }
    key_a, key_b = chunks
    expected = [
        (key_a, "accepted", 2, 6),
        (key_a, "unreadable relations", 1, 0),
        (key_b, "no timestamp", 1, 0),
    ]
    assert_rows(ingest.session_chunk_yield(spark, deliver(chunks)), expected)


def test_multi_block_entity_file_preserves_all_lines(spark, root, deliver):
    lines = b"".join(
        b'user\t%d\t1\t{"bio":"%s"}\n' % (n, "é".encode() * 200) for n in range(8000)
    )
    entities.ingest_entities(
        read_objects(
            spark, deliver({"a.tar.gz": make_tar([("users.idomaar", lines)])})
        ),
        root,
        RUN,
    )
    assert_rows(
        entities.read_entity(root, "users").select("id", "bio"),
        [(n, "é" * 200) for n in range(8000)],
    )


def test_loads_chunks_with_mixed_schemas_and_reports_unreadable_chunks(
    spark, root, deliver
):
    chunks = {
        "a": parquet(id=[2**62 + 1, None], timestamp=[5.0, float("nan")], extra=[1, 2]),
        "b": parquet(device=["tv"], relations=[None], timestamp=[6]),
        "c": parquet(id=[1])[:-6],
    }
    folder = deliver(
        {f"processed/chunks/sessions/{name}": data for name, data in chunks.items()}
    )
    loaded_df = raw_files.load_session_chunks(
        read_objects(spark, folder), root, RUN
    ).drop("object_key")
    assert_rows(
        loaded_df,
        [
            (2**62 + 1, 5, None, None, None, None),
            (None,) * 6,
            (None, 6, None, None, None, "tv"),
        ],
    )
    report_df = (root / "processed/unreadable_chunks" / RUN.id).read(
        "object_key string", "json"
    )
    assert_rows(report_df, [("processed/chunks/sessions/c",)])


def test_invalid_chunk_values_become_null_without_dropping_rows(spark, deliver):
    folder = deliver(
        {
            "processed/chunks/sessions/a": parquet(
                id=[1.0, 2.0, 3.5], numtracks=["2", "n/a", "3"]
            )
        }
    )
    assert_rows(
        ingest.load_session_chunks(spark, folder).select("id", "numtracks"),
        [(1, 2), (2, None), (None, 3)],
    )


def test_values_not_convertible_to_python_become_null_without_failing_the_read(
    spark, deliver
):
    files = {
        "text.parquet": parquet(
            id=[1, 2, 3], n=pa.array([b"2", b"\xff", b"3"]).view(pa.string())
        ),
        "time.parquet": parquet(id=[4], n=pa.array([2**62], pa.timestamp("us"))),
    }
    df, unreadable = parquet_files.read_parquet_files(
        read_objects(spark, deliver(files)), "id bigint, n bigint"
    )
    assert_rows(df.select("id", "n"), [(1, 2), (2, None), (3, 3), (4, None)])
    assert unreadable.rows == 0


def test_reads_parquet_files_with_special_names_and_mixed_types(spark, deliver):
    regular = {
        "day=1/a b é": parquet(id=[1, None], ID2=[0, 0]),
        "floats": parquet(id=[2.0, 2.5, float("nan"), float("inf"), 2.0**63]),
        "texts": parquet(id=["+3", " 3", "9" * 20]),
    }
    special = {name: parquet(id=[4]) for name in ("_hidden", "a[1]", "a%20+", "12:30")}
    special |= {"flags": parquet(id=[True]), "other": parquet(x=[1]), "empty": b""}
    objects = read_objects(
        spark,
        deliver(regular | special | {"torn": make_corrupt_parquet(id=range(20_000))}),
    )
    df, unreadable = parquet_files.read_parquet_files(objects, "id bigint")
    ids = dict(
        zip(
            [*regular, *special],
            ([1, None], [2, *[None] * 4], [3, None, None], *[[4]] * 4, [None], [None]),
        )
    )
    assert_rows(df, [(key, value) for key, values in ids.items() for value in values])
    assert_rows(unreadable.frame.select("object_key"), [("empty",), ("torn",)])


def test_read_vocab_json_skips_invalid_files_and_entries(spark, deliver):
    files = {
        "datasets/v1/item2idx.json": b'{"7": 1, "x": 2, "8": "3", "9": 1.5, "07": 4, "10": null}',
        "datasets/v1/user2idx.json": b'{"1": 1, "2"',
        "datasets/v2/user2idx.json": b'{"1": 1} {"2": 2}',
        "datasets/v3/user2idx.json": b'{"1": 5, "1": "x"}',
        "datasets/v1/old/item2idx.json": b'{"1": 1}',
    }
    assert_rows(
        ingest.read_vocab_json(spark, deliver(files)),
        [("v1", "item", 7, 4), ("v1", "item", 8, 3)],
    )


def test_download_manifest_and_file_provenance(spark, deliver):
    keys = [
        f"raw/audio/{name}.bin"
        for name in ("a/chunk_00000", "a/chunk_00003", "b/chunk_00001", "b/chunk_2")
    ]
    folder = deliver({**dict.fromkeys(keys, b"xy"), "Raw/other": b"z"})
    assert_rows(
        ingest.audio_download_manifest(spark, folder),
        [("a", 2, 4, 1, 2), ("b", 1, 2, 0, 1)],
    )
    checksum = hashlib.sha256(b"xy").hexdigest()
    assert_rows(
        ingest.file_provenance(spark, folder),
        [(key, "audio", 2, checksum, 4, 8) for key in keys],
    )


def test_empty_and_hidden_files_are_not_skipped(spark, deliver):
    files = {
        "raw/audio/a/chunk_00000.bin": b"",
        "raw/x/empty.zip": b"",
        "raw/x/_users.idomaar": b"user\t1\t1\t{}",
    }
    folder = deliver(files)
    sizes_df = ingest.file_provenance(spark, folder).select("object_key", "size_bytes")
    assert_rows(sizes_df, [(key, len(data)) for key, data in files.items()])
    assert_rows(ingest.audio_download_manifest(spark, folder), [("a", 1, 0, 1, 0)])
    assert_rows(
        ingest.ingest_metadata_archives(spark, folder),
        [("raw/x/empty.zip", "", "failed", None, None)],
    )
    assert_rows(
        ingest.parse_entity_lines(spark, folder).select("entity", "id"), [("users", 1)]
    )


@pytest.fixture(scope="module")
def supplied():
    return read_stored_files(data_dir("sf0.1"), "bucket_objects")


def test_sample_archives_match_python_reference(spark, supplied):
    members = list(unpack_archives(supplied))
    members_df = ingest.extract_archive_members(spark, data_dir("sf0.1")).drop(
        "stored_path"
    )
    assert_rows(
        members_df,
        [
            (key, name, len(data), hashlib.sha256(data).hexdigest())
            for key, name, data in members
        ],
    )

    readable_keys = {key for key, _, _ in members}
    sheets = [
        (key, "", "failed", None, None)
        for key in supplied
        if key.endswith(".zip") and key not in readable_keys
    ]
    files = []
    for key, name, data in members:
        num_headers = 1 if name.endswith("/genres.csv") else 2
        if key.endswith(".zip") and (rows := sheet_rows(data, num_headers)):
            sheets.append(
                (
                    key,
                    name,
                    "ok",
                    len(rows) - num_headers,
                    sum(any(row[1:]) for row in rows[num_headers:]),
                )
            )
        elif key.endswith(".zip"):
            sheets.append((key, name, "failed", None, None))
        elif lines := list(entity_lines(name, data)):
            files.append(
                (
                    key,
                    name,
                    lines[0][0],
                    sum(line[1] for line in lines),
                    sum(not line[1] for line in lines),
                )
            )
    assert_rows(ingest.ingest_metadata_archives(spark, data_dir("sf0.1")), sheets)
    assert_rows(ingest.ingest_entity_archives(spark, data_dir("sf0.1")), files)


def test_sample_entity_files_match_python_reference(spark, supplied):
    files = {key: data for key, data in supplied.items() if key.endswith(".idomaar")}
    lines = [
        (key, *line) for key, data in files.items() for line in entity_lines(key, data)
    ]
    assert_rows(
        ingest.parse_entity_lines(spark, data_dir("sf0.1")).drop("reject_reason"), lines
    )

    totals, is_nested = Counter(), defaultdict(list)
    for _, entity, _, entity_id, ts, properties, relations in (
        line for line in lines if line[2]
    ):
        totals[entity] += 1
        envelope = {
            "id": entity_id,
            "timestamp": ts,
            **({"relations": json.loads(relations)} if relations else {}),
        }
        for name, value in {**json.loads(properties), **envelope}.items():
            if value is not None:
                is_nested[entity, name].append(isinstance(value, (dict, list)))
    expected = [
        (entity, name, len(flags), totals[entity], any(flags))
        for (entity, name), flags in is_nested.items()
    ]
    assert_rows(ingest.discover_entity_columns(spark, data_dir("sf0.1")), expected)


def test_sample_sheets_and_chunks_match_python_reference(spark, supplied):
    cells, sessions = [], []
    for key, data in supplied.items():
        if key.endswith(".csv") and (rows := sheet_rows(data)):
            columns = sheet_columns(rows[:2])
            for row in (row + [""] * len(columns) for row in rows[2:] if any(row[1:])):
                cells += [
                    (key, row[0] or None, name, cell or None)
                    for name, cell in zip(columns[1:], row[1:])
                ]
        elif key.startswith("processed/chunks/sessions/"):
            for row in parquet_rows(data):
                raw_values = (
                    row.get(name)
                    for name in ("id", "timestamp", "numtracks", "playtime")
                )
                int_values = (
                    None if value is None or value != value else int(value)
                    for value in raw_values
                )
                sessions.append(
                    (key, *int_values, row.get("relations"), row.get("device"))
                )
    assert_rows(ingest.read_two_header_csv(spark, data_dir("sf0.1")), cells)
    assert_rows(ingest.load_session_chunks(spark, data_dir("sf0.1")), sessions)


def test_resumed_ingest_completes_each_step_once(spark):
    rows = collect_sorted_tuples(ingest.resume_ingest_run(spark, data_dir("sf0.001")))
    completed_steps = [
        (run_no, step) for run_no, step, action, _ in rows if action == "done"
    ]
    assert (len(rows), completed_steps) == (
        7,
        [(1, "metadata"), (2, "audio"), (2, "features")],
    )
    assert len({(step, count) for _, step, _, count in rows if count}) == 3


def test_ingest_reruns_partial_step_and_skips_completed_steps_on_later_days(root):
    folder = data_dir("sf0.001")
    with failing("playloom.plans.features.FeatureTable.publish"):
        run_ingest(folder, root, RUN)
    assert not list(Path(root.path).glob("raw/run_manifest*"))
    mtimes_before = get_file_mtimes(root)
    resumed = run_ingest(folder, root, RUN)
    next_day = run_ingest(folder, root, Run(at(24 * 60)))
    assert [outcome.action for outcome in resumed + next_day] == [
        "skipped",
        "skipped",
        "done",
    ] + ["skipped"] * 3
    assert [outcome.output_rows for outcome in resumed] == [
        outcome.output_rows for outcome in next_day
    ]
    assert mtimes_before.items() <= get_file_mtimes(root).items()
    assert (root / f"raw/run_manifest_{RUN.id}.json").read_json()["status"] == "success"


def test_run_stages_stops_on_failure_and_reports_same_counts_after_restart(root):
    folder = data_dir("sf0.001")
    with failing("playloom.plans.stages.validate_catalog", StageFailed):
        run_stages(folder, root, RUN)
    failed_run = (root / f"runs/{RUN.id}.json").read_json()
    assert (
        failed_run["status"],
        failed_run["stage"],
        (root / "datasets").exists(),
    ) == ("failed", "validate", False)

    counts = run_stages(folder, root, RUN)
    assert counts["ingest"] == failed_run["outputs"]["ingest"]
    report = run_sql(catalog_sql.VALIDATE_ALL_TABLES, folder)
    assert counts["validate"] == {row["dataset"]: row["accepted"] for row in report}
    sequences = run_sql(dataset_sql.BUILD_SESSION_DATASET, folder)
    assert counts["dataset"]["train"] + counts["dataset"]["test"] == len(sequences)
    assert root.names() == [
        "datasets",
        "features",
        "processed",
        "raw",
        "runs",
        "validated",
    ]
