from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from playloom.config import DatasetParams, Run
from playloom.models import next_track
from playloom.models.baselines import score_baselines
from playloom.models.interactions import build_ranking_triplets
from playloom.operators.splits import split_sessions
from playloom.operators.staging import stage
from playloom.sources.tables import AUDIO_FEATURES, read_table, create_small_table
from tests.helpers import (
    assert_rows,
    at,
    data_dir,
    collect_dicts,
    make_event,
    session,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)

RUN = Run(at(0))


class History:
    """Train/test session splits for a data directory, held in Spark and as Python collections."""

    def __init__(self, spark, folder):
        self.sessions = split_sessions(
            read_table(spark, folder, "plays"), details=["pos"]
        ).checkpoint()
        self.rows = collect_dicts(self.sessions)
        self.heard = defaultdict(set)
        for row in self.rows:
            row["tracks"] = [
                track
                for _, track in sorted(
                    (play["pos"], play["track_id"]) for play in row["plays"]
                )
            ]
            self.heard[row["split"], row["user_id"]].update(row["tracks"])
        play_counts = Counter(
            track
            for row in self.rows
            if row["split"] == "train"
            for track in row["tracks"]
        )
        self.by_popularity = sorted(
            play_counts, key=lambda track: (-play_counts[track], track)
        )
        self.test_rows = [
            row
            for row in self.rows
            if row["split"] != "train" and len(row["tracks"]) > 1
        ]
        self.popular_hits = sum(
            row["tracks"][-1] in self.by_popularity[:20] for row in self.test_rows
        )


@pytest.fixture(scope="module")
def history(spark):
    return History(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd_history(spark, odd_dir):
    return History(spark, odd_dir)


def load_audio_vectors(folder):
    vectors_by_track = defaultdict(list)
    for row in read_stored_rows(folder, "audio_features"):
        values = [row[name] for name in AUDIO_FEATURES]
        in_range = all(value is not None and 0 <= value <= 1 for value in values)
        if row["track_id"] is not None and in_range and any(values):
            vectors_by_track[row["track_id"]].append(values)
    return {
        track: np.mean(vectors, axis=0) for track, vectors in vectors_by_track.items()
    }


def collect_rankings(df, key_col, rank_col, item_col, value_col):
    """Return each key's items and values in rank order, asserting unique items and consecutive ranks from 1."""
    groups = defaultdict(list)
    for group, *entry in collect_sorted_tuples(
        df.select(key_col, rank_col, item_col, value_col)
    ):
        groups[group].append(entry)
    for entries in groups.values():
        assert [entry[0] for entry in entries] == list(
            range(1, len({entry[1] for entry in entries}) + 1)
        )
    return {
        group: ([entry[1] for entry in entries], [entry[2] for entry in entries])
        for group, entries in groups.items()
    }


def distances(query_vector, tracks, vectors):
    return np.linalg.norm(
        np.reshape([vectors[track] for track in tracks], (-1, 8)) - query_vector, axis=1
    )


def test_negative_sampling_is_uniform_with_few_candidates(spark):
    unplayed = [1, 700, 701, 1500]
    plays = session("all", 1, range(1, 1501)) + session(
        "most", 2, [t for t in range(1, 1501) if t not in unplayed]
    )
    plays = table(
        spark,
        "plays",
        plays + session("half", 3, range(1, 1501, 2)) + session("fan", 4, [1] * 900),
    )
    train_only_params = DatasetParams(
        1, 2000, 1, 1, test_fraction=0, holdout_fraction=0
    )
    negative_counts = defaultdict(Counter)
    for row in collect_dicts(
        build_ranking_triplets(split_sessions(plays, train_only_params), plays)
    ):
        negative_counts[row["user_id"]][row["negative_id"]] += 1
    assert negative_counts[1] == {None: 1500}
    assert sorted(negative_counts[2]) == unplayed and all(
        300 < count < 450 for count in negative_counts[2].values()
    )
    assert (
        all(track % 2 == 0 for track in negative_counts[3])
        and len(negative_counts[3]) > 420
    )


def test_predictions_have_no_target_leakage(spark):
    plays = session("t1", 1, [1, 2, 3]) + session("t2", 1, [4, 5, 4])
    plays += session("a", 1, [1, 2, 4], ts=9) + session("b", 1, [1, 2, 99], ts=9)
    split_params = DatasetParams(
        min_item_support=1, min_user_sessions=1, test_fraction=0.5, holdout_fraction=0
    )
    sessions_df = split_sessions(table(spark, "plays", plays), split_params, ["pos"])
    predictions_df = next_track.predict_last_track(
        next_track.fit(sessions_df), sessions_df
    )
    assert_rows(
        predictions_df.select("predicted_ids", "hit_rank"),
        [([3, 2, 4, 1, 5], 3), ([3, 2, 4, 1, 5], None)],
    )


def test_baseline_scores_match_hand_computed_values(spark):
    histories = [
        ("train", [1, 2]),
        ("train", [1, 2]),
        ("train", [1, 3]),
        ("test_recent", [1, 3, 3, 9, 1]),
    ]
    rows = [
        (str(n), 0, split, list(enumerate(tracks))[::-1])
        for n, (split, tracks) in enumerate(histories)
    ]
    schema = "session_id string, ts bigint, split string, plays array<struct<pos: bigint, track_id: bigint>>"
    log_df = table(
        spark,
        "feedback_log",
        [make_event(2, tracks=[2, None, 1]), make_event(1, tracks=[5, 5, 5])],
    )
    assert_rows(
        score_baselines(create_small_table(spark, rows, schema), log_df, length=2),
        [
            ("popular", "test_recent", 4, 1, 2, 0.25, 0.25),
            ("popular", "test_holdout", 0, 0, 0, None, None),
            ("popular", "live", 1, 1, 2, 1.0, 1.0),
            ("neighbors", "test_recent", 4, 1, 3, 0.25, 0.125),
            ("neighbors", "test_holdout", 0, 0, 0, None, None),
            ("neighbors", "live", 1, 1, 1, 1.0, 1.0),
        ],
    )
