import json
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from playloom.config import DatasetParams, Run
from playloom.operators import splits, support
from playloom.operators.relations import (
    parse_sessions,
    explode_playlist_tracks,
    explode_session_plays,
)
from playloom.operators.support import flatten, build_filtered_sessions
from playloom.operators.support_reports import sweep_support_thresholds
from playloom.plans.dataset import (
    TABLE_COUNT_KEYS,
    DatasetVersion,
    build_dataset,
    publish_dataset,
)
from playloom.plans.history import history_table, merge_feedback, rebuild_with_feedback
from playloom.queries import dataset
from playloom.queries.dataset_sql import CHRONOLOGICAL_SPLIT, PARSED_SESSIONS
from playloom.sources.tables import read_table, create_small_table
from tests.helpers import (
    assert_rows,
    at,
    data_dir,
    collect_dicts,
    make_event,
    failing,
    get_file_mtimes,
    run_sql,
    session,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)

RUN = Run(at(0))
LENIENT_PARAMS = DatasetParams(
    min_session_length=2, min_item_support=1, min_user_sessions=1
)
USER_SUBJECTS = [{"type": "user", "id": 0}]


def track(track_id, **fields):
    return {"type": "track", "id": track_id, **fields}


def brute_force_filter(plays, params):
    def filter_by_count(rows, key_index, keys, min_count, max_count=float("inf")):
        counts = Counter(keys)
        return [row for row in rows if min_count <= counts[row[key_index]] <= max_count]

    rows = [
        row
        for row in plays
        if row[6] is None or not row[6] <= params.skip_ratio_threshold
    ]
    rows = filter_by_count(
        rows,
        0,
        (row[0] for row in rows),
        params.min_session_length,
        params.max_session_length,
    )
    for _ in range(len(rows) if params.max_passes is None else params.max_passes):
        previous_count = len(rows)
        rows = filter_by_count(
            rows, 4, (row[4] for row in rows), params.min_item_support
        )
        rows = filter_by_count(
            rows, 0, (row[0] for row in rows), params.min_session_length
        )
        rows = filter_by_count(
            rows,
            1,
            (user for _, user in {row[:2] for row in rows}),
            params.min_user_sessions,
        )
        if len(rows) == previous_count:
            break
    return [row[:5] for row in rows]


@pytest.mark.parametrize("notation", [json.dumps, repr])
def test_reject_reasons(spark, notation):
    cases = [
        (None, 0, USER_SUBJECTS, [track(1), track("2")]),
        ("no timestamp", None, USER_SUBJECTS, [track(1), track(2)]),
        (
            "no user",
            1,
            [{"type": "user", "id": None}, *USER_SUBJECTS],
            [track(1), track(2)],
        ),
        ("no user", 1, [{"type": "User", "id": 1}], [track(1), track(2)]),
        (
            "too few tracks",
            1,
            USER_SUBJECTS,
            [track(1), track(0), track("0"), track(""), track(None, playtime="x")],
        ),
        ("unreadable track id", 1, USER_SUBJECTS, [track(1), track(2), track(2.5)]),
        (
            "unreadable playtime",
            1,
            USER_SUBJECTS,
            [track(1), track(2, playtime="3:20")],
        ),
        ("unreadable relations", 1, USER_SUBJECTS, [track(1), track(2), None]),
        ("unreadable relations", 1, USER_SUBJECTS, [track(1), [track(3)], track(2)]),
        ("unreadable relations", 1, USER_SUBJECTS, [track(1), "", track(2)]),
        ("unreadable relations", 1, USER_SUBJECTS[0], [track(1), track(2)]),
        ("unreadable relations", 1, [*USER_SUBJECTS, 5], [track(1), track(2)]),
    ]
    rows = [
        (n, ts, notation({"subjects": subjects, "objects": objects}))
        for n, (_, ts, subjects, objects) in enumerate(cases)
    ]
    parsed_df = parse_sessions(table(spark, "raw_sessions", rows)).select(
        "session_id", "reject_reason"
    )
    assert_rows(parsed_df, [(str(n), case[0]) for n, case in enumerate(cases)])


def test_missing_playratio_defaults_to_one_and_explicit_null_is_preserved(spark):
    album = {"type": "album", "id": 9}
    objects = [
        track(0),
        track(1),
        track(2, playratio=None),
        album,
        track(3, playratio="0.25", playtime="7"),
    ]
    raw_df = table(
        spark,
        "raw_sessions",
        [
            (
                1,
                5,
                repr(
                    {"subjects": USER_SUBJECTS, "objects": objects, "note": "it's \x07"}
                ),
            )
        ],
    )
    plays = explode_session_plays(parse_sessions(raw_df)).drop(
        "session_id", "user_id", "ts"
    )
    assert_rows(
        plays,
        [(0, 1, 0.0, 1.0, False), (1, 2, 0.0, None, False), (2, 3, 7.0, 0.25, True)],
    )


def test_duplicate_json_key_uses_last_value(spark):
    text = json.dumps(
        {"subjects": USER_SUBJECTS, "objects": [track(1), track(2)]}
    ).replace('"id": 2', '"id": 2, "id": 3')
    plays = explode_session_plays(
        parse_sessions(table(spark, "raw_sessions", [(1, 5, text)]))
    )
    assert_rows(plays.select("track_id"), [(1,), (3,)])


@pytest.mark.parametrize("notation", [json.dumps, repr])
def test_explode_playlist_tracks_skips_invalid_entries(spark, notation):
    objects = [
        track(7),
        5,
        None,
        "x",
        [track(8)],
        track(1.0),
        track("00"),
        track(None),
        track("7"),
    ]
    playlists = [
        (
            1,
            0,
            "",
            "1",
            notation({"subjects": ["x", *USER_SUBJECTS], "objects": objects}),
        )
    ]
    playlists += [(2, 0, "", "1", notation({"objects": [track(9)]}))]
    assert_rows(
        explode_playlist_tracks(table(spark, "playlists", playlists)),
        [(1, 0, 0, 7), (1, 0, 1, 7), (2, None, 0, 9)],
    )


def test_parsed_sessions_match_reference_sql(spark, odd_dir):
    parsed_df = dataset.parse_sessions(spark, odd_dir)
    select_exprs = ", ".join(
        f"CASE WHEN accepted THEN {expr} END"
        for expr in ("user_id", "ts", "len(tracks)")
    )
    expected = run_sql(
        f"WITH {PARSED_SESSIONS} SELECT session_id, accepted, {select_exprs} FROM parsed",
        odd_dir,
    )
    assert_rows(
        parsed_df.drop("reject_reason"), [tuple(row.values()) for row in expected]
    )
    assert parsed_df.filter(col("accepted") != col("reject_reason").isNull()).isEmpty()


@pytest.mark.parametrize(
    ("seed", "max_passes"), [(0, 0), (1, 1), (2, 2), (3, 3), (4, None)]
)
def test_support_filter_matches_brute_force_with_shared_sessions(
    spark, seed, max_passes
):
    rng = random.Random(seed)
    params = DatasetParams(
        max_session_length=8, min_item_support=3, max_passes=max_passes
    )
    plays = [
        (str(rng.randrange(90)), rng.randrange(80), 0, n, rng.randrange(80), 1.0, 1.0)
        for n in range(480)
    ]
    expected = brute_force_filter(plays, params)
    assert 0 < len(expected) < len(plays)
    assert_rows(
        flatten(build_filtered_sessions(table(spark, "plays", plays), params, ["pos"])),
        expected,
    )


@pytest.mark.parametrize(
    ("seed", "max_passes", "broadcasts"), [(2, 2, None), (4, None, None), (3, 3, 3)]
)
def test_later_filter_passes_update_sessions_incrementally(
    spark, monkeypatch, seed, max_passes, broadcasts
):
    def checkpoint_spy(df, checkpoint=support.checkpoint_partitioned):
        checkpoint_calls.append(df)
        return checkpoint(df)

    checkpoint_calls = []
    broadcast_decisions = iter([True] * (broadcasts or 1000))
    monkeypatch.setattr(support, "checkpoint_partitioned", checkpoint_spy)
    monkeypatch.setattr(support, "AMEND_FROM_PLAYS", 0, raising=False)
    monkeypatch.setattr(
        support,
        "fits_broadcast",
        lambda table, wide: next(broadcast_decisions, False),
        raising=False,
    )
    rng = random.Random(seed)
    params = DatasetParams(
        max_session_length=8, min_item_support=3, max_passes=max_passes
    )
    plays = [
        (str(rng.randrange(90)), rng.randrange(80), 0, n, rng.randrange(80), 1.0, 1.0)
        for n in range(480)
    ]
    filtered_df = build_filtered_sessions(table(spark, "plays", plays), params, ["pos"])
    expected = brute_force_filter(plays, params)
    assert_rows(flatten(filtered_df), expected)
    assert_rows(filtered_df.select("session_id"), {row[:1] for row in expected})
    assert len(checkpoint_calls) == (3 if broadcasts else 2)


def test_support_filter_runs_beyond_five_passes_to_converge(spark):
    plays = [
        tuple(row.values()) for row in read_stored_rows(data_dir("sf0.001"), "plays")
    ]
    expected = brute_force_filter(plays, DatasetParams(max_passes=None))
    assert len(expected) < len(brute_force_filter(plays, DatasetParams()))
    assert_rows(
        dataset.support_filter_converged(spark, data_dir("sf0.001")).drop("playratio"),
        expected,
    )


def test_session_length_bounds_count_engaged_plays_and_are_inclusive(spark):
    plays = [
        play for length in (2, 3, 100, 101) for play in session(length, 1, [7] * length)
    ]
    plays += session(100, 1, [7] * 50, ratio=0.1)
    filtered_df = build_filtered_sessions(
        table(spark, "plays", plays), DatasetParams(min_user_sessions=1)
    )
    assert_rows(
        filtered_df.select("session_id", "num_tracks", "engaged_length"),
        [("3", 3, 3), ("100", 150, 100)],
    )


@pytest.mark.parametrize(
    ("users", "fraction", "held_out"), [(6, 0.15, 0), (7, 0.15, 1), (100, 0.29, 29)]
)
def test_holdout_size_is_exact(spark, users, fraction, held_out):
    sessions = spark.range(users).toDF("user_id")
    assert (
        sessions.filter(
            splits.is_held_out(sessions, DatasetParams(holdout_fraction=fraction))
        ).count()
        == held_out
    )


def test_split_breaks_timestamp_ties_by_lexicographic_session_id(spark):
    keys = create_small_table(
        spark,
        [("9", 1, 5), ("10", 1, 5)],
        "session_id string, user_id bigint, ts bigint",
    )
    assert_rows(
        keys.select("session_id", splits.build_split_column(keys)),
        [("10", "train"), ("9", "test_recent")],
    )


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_time_split_cutoff_is_near_80th_percentile(spark, odd_dir, tables):
    folder = odd_dir if tables == "odd" else data_dir(tables)
    rows = collect_dicts(dataset.approx_time_split(spark, folder))
    exact_rows = run_sql(CHRONOLOGICAL_SPLIT, folder)
    non_holdout = [row for row in rows if row["split"] != "test_holdout"]
    (cutoff_ts,) = {row["cut_ts"] for row in rows}
    assert len(rows) == len(exact_rows)
    assert {row["session_id"] for row in non_holdout} == {
        row["session_id"] for row in exact_rows if row["split"] != "test_holdout"
    }
    assert all(
        (row["split"] == "train") == (row["ts"] < cutoff_ts) for row in non_holdout
    )
    assert cutoff_ts in {row["ts"] for row in non_holdout}
    assert (
        sum(row["ts"] < cutoff_ts for row in non_holdout)
        <= 0.805 * len(non_holdout) + 1
    )
    assert (
        sum(row["ts"] <= cutoff_ts for row in non_holdout)
        >= 0.795 * len(non_holdout) - 1
    )


@pytest.fixture
def plays(spark):
    return table(
        spark,
        "plays",
        [play for n in range(20) for play in session(n, n % 10, [1, 2, 3 + n], ts=n)],
    )


def test_manifest_row_counts_match_written_tables(spark, root, odd_dir):
    version = build_dataset(read_table(spark, odd_dir, "raw_sessions"), root, RUN)
    (rejected,) = run_sql(
        f"WITH {PARSED_SESSIONS} SELECT count(*) AS n FROM parsed WHERE NOT accepted",
        odd_dir,
    )
    assert version.version == "v20260301-001"
    assert version.manifest["stats"] == {
        key: version.table(name).count() for name, key in TABLE_COUNT_KEYS.items()
    }
    assert sum(version.manifest["rejected_sessions"].values()) == rejected["n"]
    assert_rows(
        flatten(version.split_sessions()),
        collect_sorted_tuples(version.table("interactions")),
    )


def test_republish_overwrites_only_target_version_without_stale_rows(root, plays):
    other_version = publish_dataset(plays, root, Run(at(1)), LENIENT_PARAMS, "other")
    mtimes_before = get_file_mtimes(other_version.folder)
    assert (
        publish_dataset(plays, root, RUN, LENIENT_PARAMS).table("item2idx").count()
        == 22
    )
    republished_version = publish_dataset(
        plays, root, RUN, replace(LENIENT_PARAMS, min_item_support=2)
    )
    assert_rows(republished_version.table("item2idx"), [(1, 1), (2, 2)])
    assert get_file_mtimes(other_version.folder) == mtimes_before
    assert DatasetVersion.newest(root).version == "other"


def test_partially_overwritten_version_cannot_be_opened(root, plays):
    publish_dataset(plays, root, RUN, LENIENT_PARAMS, "v1")
    original_manifest = publish_dataset(plays, root, RUN, LENIENT_PARAMS, "v2").manifest
    with failing("playloom.plans.dataset.write_vocabulary"):
        publish_dataset(plays, root, RUN, LENIENT_PARAMS, "v2")
    with pytest.raises(FileNotFoundError):
        DatasetVersion.open(root, "v2")
    assert DatasetVersion.newest(root).version == "v1"
    assert (
        publish_dataset(plays, root, RUN, LENIENT_PARAMS, "v2").manifest
        == original_manifest
    )


def test_rejects_path_traversal_in_version_name(root, plays):
    with pytest.raises(ValueError):
        publish_dataset(plays, root, RUN, LENIENT_PARAMS, "../raw")
    assert not Path(root.path).exists()


def test_merge_upserts_whole_sessions_and_recovers_from_failure(spark, root):
    history = table(
        spark, "plays", session("a", 1, [1, 2, 3]) + session("b", 1, [4]) * 2
    )
    log = table(
        spark,
        "feedback_log",
        [
            make_event(1, "a", [8, None, 9]),
            make_event(2, "b", []),
            make_event(3, "c", [5]),
        ],
    )
    merge_feedback(history, log.limit(0), root)
    with failing("playloom.sources.keyed_table.LoadLog.record"):
        merge_feedback(history, log, root)
    assert history_table(root).read().count() == 5
    for _ in range(2):
        merged_df = merge_feedback(history, log, root).select(
            "session_id", "pos", "track_id"
        )
        assert_rows(
            merged_df, [("a", 0, 8), ("a", 2, 9), ("b", 0, 4), ("b", 0, 4), ("c", 0, 5)]
        )


def test_later_merge_ingests_new_plays_and_preserves_live_sessions(spark, root):
    log = table(spark, "feedback_log", [make_event(1, "a", [9])])
    merge_feedback(
        table(spark, "plays", session("a", 1, [1]) + session("b", 1, [2])), log, root
    )
    updated_plays = table(
        spark,
        "plays",
        session("a", 1, [1, 1]) + session("b", 1, [2, 3]) + session("c", 1, [4]),
    )
    merged_df = merge_feedback(updated_plays, log.limit(0), root).select(
        "session_id", "track_id"
    )
    assert_rows(merged_df, [("a", 9), ("b", 2), ("b", 3), ("c", 4)])


def test_rebuild_increments_version(spark, root, plays):
    first = publish_dataset(plays, root, RUN, LENIENT_PARAMS)
    mtimes_before = get_file_mtimes(first.folder)
    second = rebuild_with_feedback(
        plays,
        table(spark, "feedback_log", [make_event(1, "new", [1, 2])]),
        root,
        RUN,
        LENIENT_PARAMS,
    )
    assert (second.version, second.manifest["stats"]["raw_sessions"]) == (
        "v20260301-002",
        21,
    )
    assert get_file_mtimes(first.folder) == mtimes_before


def test_incremental_threshold_sweep_matches_brute_force_without_ranking(
    spark, monkeypatch
):
    monkeypatch.setattr(support, "AMEND_FROM_PLAYS", 0)
    monkeypatch.setattr(support, "top_per_group", None)
    rng = random.Random(5)
    params = DatasetParams(max_session_length=8, max_passes=3)
    plays = [
        (str(rng.randrange(90)), rng.randrange(80), 0, n, rng.randrange(80), 1.0, 1.0)
        for n in range(480)
    ]
    expected = []
    for min_support in (2, 3, 1000):
        filtered = brute_force_filter(
            plays, replace(params, min_item_support=min_support)
        )
        expected.append(
            (
                min_support,
                len(filtered),
                *(len({play[field] for play in filtered}) for field in (0, 4, 1)),
            )
        )
    assert_rows(
        sweep_support_thresholds(table(spark, "plays", plays), (2, 3, 1000), params),
        expected,
    )
