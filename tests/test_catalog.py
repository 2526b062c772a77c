from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playloom.config import Run
from playloom.operators.features import keyword_features, min_max_scale
from playloom.operators.rules import CATALOG_RULES, Rule, RuleSet
from playloom.plans.features import NAMED_FEATURES
from playloom.plans.validation import read_validated, validate_catalog, validate_table
from playloom.sources.tables import read_table, create_small_table
from tests.helpers import (
    assert_rows,
    at,
    failing,
    get_file_mtimes,
    table,
    collect_sorted_tuples,
)

RUN = Run(at(0))


@pytest.mark.parametrize(
    ("values", "when_constant", "scaled"),
    [
        ([1.0, 3.0, None], 0.0, [0.0, 1.0, None]),
        ([2.0, 2.0, None], 0.0, [0.0, 0.0, 0.0]),
        ([2.0, 2.0, None], None, [None, None, None]),
        ([-1.5e308, 0.0, 1.5e308], None, [0.0, 0.5, 1.0]),
    ],
)
def test_min_max_scale(spark, values, when_constant, scaled):
    assert_rows(
        min_max_scale(
            create_small_table(spark, zip(values), "x double"), ["x"], when_constant
        ),
        zip(scaled),
    )


def test_scaling_bounds_exclude_sparse_rows(spark):
    rows = [
        (1, "x", "1", "1", "1", "1"),
        (2, "x", "3", "2", None, None),
        (3, "x", "100", "junk", None, None),
    ]
    schema = "track_id bigint, title string, `Tempo.1` string, key string, mode string, mfcc string"
    songs = create_small_table(spark, rows, schema)
    assert_rows(
        keyword_features(songs), [(1, 0.0, 0.0, 0.0, 0.0), (2, 1.0, 1.0, 0.0, 0.0)]
    )


def test_manifest_write_commits_feature_version(spark, root, odd_dir):
    songs = read_table(spark, odd_dir, "songs")
    with failing("playloom.sources.location.Location.write_json"):
        NAMED_FEATURES.publish(songs, root, RUN)
    with pytest.raises(FileNotFoundError):
        NAMED_FEATURES.read(root, "20260301")
    version = NAMED_FEATURES.publish(songs, root, RUN)
    mtimes_before = get_file_mtimes(root)
    assert NAMED_FEATURES.publish(songs.limit(1), root, RUN) == version == "20260301"
    assert get_file_mtimes(root) == mtimes_before
    manifest = (root / "features/v20260301/named_features_manifest.json").read_json()
    assert (manifest["n_songs"], manifest["n_features"]) == (
        NAMED_FEATURES.read(root, version).count(),
        8,
    )


def test_audio_feature_validation_rules(spark):
    rows = [
        (1, *[0.0] * 8),
        (2, *[0.0] * 7, None),
        (3, *[float("nan")] * 8),
        (4, 1.01, *[1.0] * 5, 120.0, 0.0),
    ]
    checked_df = CATALOG_RULES["audio_features"].check(
        table(spark, "audio_features", rows)
    )
    assert_rows(
        checked_df.select("track_id", "failed_rules"),
        [
            (1, ["no all-zero feature vectors"]),
            (2, []),
            (3, ["no all-null rows"]),
            (4, ["features in valid range", "tempo in valid range"]),
        ],
    )


def test_custom_rules_can_overlap_and_percentages_round_half_even(spark, root):
    rule_set = RuleSet(
        [
            Rule("not first", "", ["id"], lambda n: n < 1),
            Rule("not early", "", ["id"], lambda n: n < 3),
        ]
    )
    report = validate_table(spark.range(32), "numbers", rule_set, root)
    assert [(check["rejected"], check["pct"]) for check in report["checks"]] == [
        (1, 3.12),
        (3, 9.38),
    ]
    assert (report["accepted"], report["rejected"]) == (29, 3)


def test_validation_skips_missing_tables_and_columns_and_preserves_extra_columns(
    root, tmp_path
):
    pq.write_table(
        pa.table({"id": [1, None], "label": ["x", "y"]}),
        tmp_path / "catalog_tracks.parquet",
    )
    pq.write_table(
        pa.table({"track_id": [1, 2], "energy": [0.5, 2.0]}),
        tmp_path / "audio_features.parquet",
    )
    report = validate_catalog(str(tmp_path), root, RUN)
    assert set(report["datasets"]) == {"catalog_tracks", "audio_features"}
    assert (root / f"validated/validation_report_{RUN.id}.json").read_json() == report
    assert_rows(read_validated(root, "catalog_tracks"), [{"id": 1, "label": "x"}])
    assert_rows(
        read_validated(root, "audio_features"), [{"track_id": 1, "energy": 0.5}]
    )


def test_validates_column_added_in_later_file(root, tmp_path):
    (folder := tmp_path / "catalog_tracks.parquet").mkdir()
    pq.write_table(
        pa.table({"id": [1], "track_name": ["a"]}), folder / "part-0.parquet"
    )
    pq.write_table(
        pa.table({"id": [2], "track_name": ["b"], "playcount": ["-5"]}),
        folder / "part-1.parquet",
    )
    validate_catalog(str(tmp_path), root, RUN)
    assert_rows(
        read_validated(root, "catalog_tracks"),
        [{"id": 1, "track_name": "a", "playcount": None}],
    )


@pytest.mark.parametrize("files_per_wave", [2, 100])
def test_validates_files_with_conflicting_column_types_without_losing_rows(
    root, tmp_path, monkeypatch, files_per_wave
):
    monkeypatch.setattr(
        "playloom.sources.catalog_tables._FILES_PER_WAVE", files_per_wave
    )
    input_files = {
        "day=1/a[1]": {
            "id": [2**62 + 1],
            "playcount": ["5"],
            "rank": pa.array([1], pa.int32()),
            "note": [7],
        },
        "day=1/b": {
            "id": [2.0, 2.5, float("nan")],
            "playcount": [3, 3, 3],
            "rank": [2**40] * 3,
            "score": [1] * 3,
        },
        "day=2/c": {
            "ID": ["3", "4"],
            "playcount": [float("nan"), -1.0],
            "note": ["x", "y"],
            "score": [0.5, 0.5],
        },
        "day=2/d": {
            "id": [5],
            "playcount": [None],
            "note": [[1, 2]],
            "score": [None],
            "tags": [["a"]],
        },
        "day=2/_attempt": {"id": [6]},
    }
    for name, columns in input_files.items():
        (path := tmp_path / "listeners.parquet" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(pa.table(columns), path)
    report = validate_catalog(str(tmp_path), root, RUN)["datasets"]["listeners"]
    assert (
        report["total_rows"],
        [check["rejected"] for check in report["checks"]],
    ) == (7, [2, 1])
    assert_rows(
        read_validated(root, "listeners").select(
            "id", "playcount", "rank", "note", "score", "tags", "day"
        ),
        [
            (2**62 + 1, 5.0, 1, "7", None, None, 1),
            (2, 3.0, 2**40, None, 1.0, None, 1),
            (3, None, None, "x", 0.5, None, 2),
            (5, None, None, "[1,2]", None, ["a"], 2),
        ],
    )


def test_validation_handles_temporal_binary_and_boolean_values_in_integer_columns(
    root, tmp_path
):
    # This wall-clock time falls in a DST gap in the Spark session time zone.
    timestamp = datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc)
    input_files = [
        {"id": [1], "ts": [timestamp]},
        {"id": [2], "ts": [timestamp.replace(tzinfo=None)]},
        {"id": [b"3", b"\xff"], "ts": [date(1970, 1, 2)] * 2},
        {"id": [True], "ts": [5]},
    ]
    (folder := tmp_path / "listeners.parquet").mkdir()
    for index, columns in enumerate(input_files):
        pq.write_table(pa.table(columns), folder / f"part-{index}.parquet")
    report = validate_catalog(str(tmp_path), root, RUN)["datasets"]["listeners"]
    assert (report["total_rows"], report["rejected"]) == (5, 2)
    epoch_seconds = int(timestamp.timestamp())
    assert_rows(
        read_validated(root, "listeners"),
        [(1, epoch_seconds), (2, epoch_seconds), (3, 86_400)],
    )


def test_validated_tables_match_accepted_rows(spark, root, odd_dir):
    validate_catalog(odd_dir, root, RUN)
    for name, rule_set in CATALOG_RULES.items():
        assert_rows(
            read_validated(root, name),
            collect_sorted_tuples(rule_set.clean(read_table(spark, odd_dir, name))),
        )
