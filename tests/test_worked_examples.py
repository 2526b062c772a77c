"""Test reports and neighborhood models against hand-computed results on small inputs."""

from datetime import date
from math import sqrt

from playloom.models.interactions import score_interactions
from playloom.operators import drift, model_inputs, splits, support_reports
from playloom.operators.features import profile_measurements
from playloom.operators.feedback import compute_lateness
from playloom.operators.rules import compute_catalog_coverage
from playloom.sources.tables import create_small_table
from tests.helpers import assert_rows, at, make_event, session, table

NAN = float("nan")
FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))

# Artifacts a and b tie on timestamp, so the smaller key is served. Artifact d is newer but has the wrong prefix.
VOCABS = [
    *(
        ("pretrain/a/vocab.pkl", at(5), track, idx)
        for track, idx in {1: 1, 2: 2, 4: 3}.items()
    ),
    *(
        ("pretrain/b/vocab.pkl", at(5), track, idx)
        for track, idx in {1: 1, 2: 3, 3: 2}.items()
    ),
    ("pretrain/c/vocab.pkl", at(0), 8, 1),
    ("Pretrain/d/vocab.pkl", at(9), 9, 1),
]

# Dropping low-support track 9 makes session f too short, so user 2 falls below minimum support, then track 2 in pass 2.
CASCADE_PLAYS = [
    *(play for session_id in "abc" for play in session(session_id, 1, [1, 1, 1, 2])),
    *session("d", 2, [2, 2, 1]),
    *session("e", 2, [1, 1, 1]),
    *session("f", 2, [1, 1, 9]),
    *session("skipped", 3, [5, 5, 5], ratio=0.25),
    *session("short", 4, [6, 6]),
]


def split_table(spark, rows):
    """Build a DataFrame of filtered sessions from (session ID, user ID, timestamp, split, track IDs) rows."""
    nested_rows = [
        (str(session_id), *fields, [(track,) for track in tracks])
        for session_id, *fields, tracks in rows
    ]
    schema = "session_id string, user_id bigint, ts bigint, split string, plays array<struct<track_id: bigint>>"
    return create_small_table(spark, nested_rows, schema)


def test_user_with_exactly_five_interactions_is_scored(spark):
    plays = [
        *session("a", 1, [7]),
        *session("a", 1, [7], ratio=None),
        *session("a", 1, [7], ratio=0.25),
    ]
    plays += [*session("b", 1, [7], ratio=NAN), *session("c", 2, [7, 7, 7, 7])]
    added_tracks = create_small_table(
        spark, [(1, 8), (None, 8)], "user_id bigint, track_id bigint"
    )
    scores = score_interactions(table(spark, "plays", plays), added_tracks)
    assert_rows(scores, [(1, 7, 2, 1, 1, 0, 3.0), (1, 8, 0, 0, 0, 1, 1.5)])


def test_exact_one_hour_delay_is_not_late_and_equal_timestamps_are_in_order(spark):
    events = [
        make_event(1, minute=120, sent="2026-03-01T01:00:00"),
        make_event(2, minute=120, sent="2026-03-01T00:59:59.999Z"),
        make_event(3, minute=120, sent="2026-03-01T03:00:00.5+01:00"),
        *[make_event(4, minute=120, sent="junk")] * 2,
        make_event(5, minute=1440, sent="2026-03-01T02:00:00.5"),
        make_event(6, minute=2880, sent="2026-03-03 00:00:00"),
    ]
    expected = [
        (FIRST, 4, 1, 1, 1, 1, 3600.001),
        (SECOND, 1, 0, 1, 0, 0, 79199.5),
        (THIRD, 1, 1, 0, 0, 0, None),
    ]
    assert_rows(compute_lateness(table(spark, "feedback_log", events)), expected)


def test_vocabulary_changes(spark):
    changes = model_inputs.diff_latest_vocabularies(
        table(spark, "model_vocabs", VOCABS)
    )
    assert_rows(
        changes,
        [
            (1, 1, 1, "same"),
            (2, 3, 2, "moved"),
            (3, 2, None, "removed"),
            (4, None, 3, "added"),
        ],
    )


def test_vocabulary_coverage(spark):
    events = [
        *[make_event(1, tracks=[1, 1, 9, None])] * 2,
        make_event(2, tracks=[9, 8]),
        make_event(3, minute=1440),
    ]
    vocabulary = model_inputs.load_latest_vocabulary(
        table(spark, "model_vocabs", VOCABS)
    )
    coverage = model_inputs.compute_vocabulary_coverage(
        table(spark, "feedback_log", events), vocabulary
    )
    assert_rows(coverage, [(FIRST, 3, 8, 4, 0.5, 2, 1), (SECOND, 1, 0, 0, None, 0, 1)])


def test_session_exactly_one_day_after_train_split_is_outside_gap(spark):
    rows = [
        (100, "train"),
        (101, "test_holdout"),
        (86_499, "test_recent"),
        (86_500, "test_recent"),
    ]
    sessions = create_small_table(spark, rows, "ts bigint, split string")
    assert_rows(splits.with_gap(sessions), [*rows[:2], (86_499, "gap"), rows[3]])
    assert_rows(splits.with_gap(sessions.filter("split != 'train'")), rows[1:])


def test_leakage_audit(spark):
    rows = [("a", 1, 10, "train", [1, 2]), ("b", 2, 20, "train", [2])]
    rows += [("c", 1, 20, "test_recent", [2, 3]), ("d", 3, 30, "test_recent", [3])]
    rows += [("e", 4, 19, "test_holdout", [1, 4, 4]), ("f", 4, 20, "test_holdout", [5])]
    assert_rows(
        splits.audit_leakage(split_table(spark, rows)),
        [
            ("train", 2, 2, 2, 10, 20, 2, 0, 1),
            ("test_recent", 2, 2, 2, 20, 30, 1, 1, 0),
            ("test_holdout", 2, 1, 3, 19, 20, 0, 2, 1),
        ],
    )


def test_id_with_any_accepted_row_is_valid_and_duplicates_do_not_inflate_play_counts(
    spark,
):
    catalog = {
        "catalog_tracks": [
            (1, None, "a", "5", 1),
            (1, None, None, "5", 1),
            (2, None, "b", "-1", 1),
        ],
        "audio_features": [(1, *[0.5] * 8)] * 2,
        "listeners": [(1, 0, "n", "c", 30, "0")],
    }
    expected = {
        "catalog_tracks": {"valid": (1, 2), "rejected": (1, 1), "missing": (1, 1)},
        "audio_features": {"valid": (1, 2), "rejected": (0, 0), "missing": (2, 2)},
        "listeners": {"valid": (0, 0), "rejected": (1, 3), "missing": (1, 1)},
    }
    plays = table(
        spark, "plays", session("a", 1, [1, 1, 2]) + session("b", 2, [3], ratio=0.0)
    )
    coverage = compute_catalog_coverage(
        plays, {name: table(spark, name, rows) for name, rows in catalog.items()}
    )
    assert_rows(
        coverage,
        [
            (name, status, *counts)
            for name in expected
            for status, counts in expected[name].items()
        ],
    )


def test_new_user_still_counts_as_new_on_next_day(spark):
    plays = table(
        spark,
        "plays",
        [play for user in (0, 2, 3) for play in session(user, user, [1])],
    )
    sessions = split_table(
        spark, [(0, 0, 0, "train", [1]), (2, 2, 0, "test_holdout", [1])]
    )
    visits = [(0, 0), (0, 1), (2, 2), (9, 1439), (9, 1440), (3, 1441)]
    log = table(
        spark,
        "feedback_log",
        [make_event(minute, minute=minute, user=user) for user, minute in visits],
    )
    assert_rows(
        drift.count_unseen_users(log, plays, sessions),
        [(FIRST, 3, 1, 1, 1, 2 / 3), (SECOND, 2, 0, 1, 1, 1.0)],
    )


def test_popularity_drift_deduplicates_to_latest_event_per_session(spark):
    log = table(
        spark,
        "feedback_log",
        [make_event(1, tracks=[2]), *[make_event(2, tracks=[1, 3, None, 3, 3])] * 2],
    )
    popularity_drift = drift.compute_popularity_drift(
        log, table(spark, "plays", session("a", 1, [1, 1, 1, 2]))
    )
    assert_rows(
        popularity_drift,
        [
            (1, 3, 1, 0.75, 0.25, 1 / 3),
            (2, 1, 0, 0.25, 0.0, 0.0),
            (3, 0, 3, 0.0, 0.75, None),
        ],
    )


def test_boundary_value_falls_into_lower_bin(spark):
    plays = table(
        spark, "plays", session("a", 1, [1, 2], ratio=0.25) + session("b", 1, [1, 2, 3])
    )
    log = table(
        spark,
        "feedback_log",
        [make_event(1, tracks=range(5), ratios=[0.26, 1.01, None, NAN, -1.0])],
    )
    empty_bin = 0, 0, 0.0, 0.0
    length_bins = [(1, 0, 0.5, 0.0), (1, 1, 0.5, 1.0), *[empty_bin] * 5]
    ratio_bins = [
        (2, 1, 0.4, 1 / 3),
        (0, 1, 0.0, 1 / 3),
        empty_bin,
        (3, 0, 0.6, 0.0),
        (0, 1, 0.0, 1 / 3),
    ]
    expected = [("session_length", n, *row, 0.5) for n, row in enumerate(length_bins)]
    expected += [("playratio", n, *row, 2 / 3) for n, row in enumerate(ratio_bins)]
    assert_rows(drift.compute_distribution_drift(log, plays), expected)


def test_metrics_by_source(spark):
    events = [
        *[make_event(1, "a", [1, 2], ratios=[0.25, 1.25])] * 2,
        make_event(2, "b", [1, 2], user=2, ratios=[None, 0.5]),
    ]
    events += [
        make_event(3, "a", source=None),
        make_event(4, "c", [1], ratios=[NAN], source="unknown"),
    ]
    events += [make_event(5, "a", [1], source="Live")]
    assert_rows(
        drift.metrics_by_source(table(spark, "feedback_log", events)),
        [
            ("live", 3, 2, 2.0, 0.7, 0.4, 2, 5),
            ("unknown", 2, 1, 0.5, None, None, 2, 0),
            ("Live", 1, 1, 1.0, 1.0, 0.0, 1, 1),
        ],
    )


def test_filter_funnel(spark):
    assert_rows(
        support_reports.compute_filter_funnel(table(spark, "plays", CASCADE_PLAYS)),
        [
            (0, "input", 26, 8, 5, 4, 0),
            (1, "engaged", 23, 7, 4, 3, 3),
            (2, "length", 21, 6, 3, 2, 2),
            (3, "round_1", 12, 3, 2, 1, 9),
            (4, "round_2", 9, 3, 1, 1, 3),
            *((2 + n, f"round_{n}", 9, 3, 1, 1, 0) for n in (3, 4, 5)),
        ],
    )


def test_threshold_sweep(spark):
    sweep = support_reports.sweep_support_thresholds(
        table(spark, "plays", CASCADE_PLAYS), [3, 9, 10]
    )
    assert_rows(sweep, [(3, 12, 3, 2, 1), (9, 9, 3, 1, 1), (10, 0, 0, 0, 0)])


def test_measurement_profile(spark):
    columns = [
        [None, " 1e1 ", "-2", "nan", "1,204"],
        ["2", "2.0", "", None, None],
        [None, None, None, None, "inf"],
    ]
    assert_rows(
        profile_measurements(
            create_small_table(spark, zip(*columns), "a string, b string, c string"),
            "abc",
        ),
        [
            ("a", 1, 2, 2, -2.0, 10.0, 4.0, "usable"),
            ("b", 2, 1, 2, 2.0, 2.0, 2.0, "constant"),
            ("c", 4, 1, 0, None, None, None, "empty"),
        ],
    )
