"""Check that listening history jobs limit shuffle volume and stay correct with edge-case rows and hot keys."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, transform, xxhash64

from playloom.models.baselines import score_baselines
from playloom.models.interactions import build_ranking_triplets
from playloom.operators.joins import split_hot_keys
from playloom.operators.sequences import (
    build_sequences,
    build_vocabularies,
    build_vocabulary,
)
from playloom.operators.staging import checkpoint_partitioned
from playloom.sources.tables import create_small_table
from tests.helpers import (
    assert_rows,
    settings,
    get_shuffle_write_bytes,
    table,
    collect_sorted_tuples,
)

SESSIONS = (
    "session_id string, user_id bigint, ts bigint, split string, "
    "plays array<struct<pos: bigint, track_id: bigint, playratio: double>>"
)


def generate_sessions(num_sessions, num_tracks, length):
    """Generate synthetic (session ID, user ID, split, track IDs) rows."""
    rng = random.Random(0)
    splits = ["train", "train", "train", "test_recent", "test_holdout"]
    return [
        (
            f"session {n}",
            rng.randrange(num_sessions // 5),
            rng.choice(splits),
            rng.choices(range(num_tracks), k=length),
        )
        for n in range(num_sessions)
    ]


def session_table(spark, rows):
    def make_plays(tracks):
        return [(pos, track, 1 / (pos + 1)) for pos, track in enumerate(tracks)][::-1]

    return create_small_table(
        spark,
        [
            (session_id, user, 0, split, make_plays(tracks))
            for session_id, user, split, tracks in rows
        ],
        SESSIONS,
    )


def play_table(spark, rows):
    interactions = [(user, track) for _, user, _, tracks in rows for track in tracks]
    return create_small_table(spark, interactions, "user_id bigint, track_id bigint")


def expected_triplets(sessions, plays):
    """Build reference triplets, using each positive's seeded hash to pick from the user's sorted negative candidates."""
    positives = sessions.select(
        "split", "user_id", explode("plays.track_id")
    ).distinct()
    positives = collect_sorted_tuples(
        positives.withColumn("lot", xxhash64(lit(42), *positives.columns))
    )
    train_tracks = {track for split, _, track, _ in positives if split == "train"}
    seen_by_user = defaultdict(set)
    for user, track in collect_sorted_tuples(plays) + [row[1:3] for row in positives]:
        seen_by_user[user].add(track)
    candidates = {
        user: sorted(train_tracks - tracks) or [None]
        for user, tracks in seen_by_user.items()
    }
    return [
        (split, user, track, candidates[user][row_hash % len(candidates[user])])
        for split, user, track, row_hash in positives
    ]


def test_hot_keys_are_split_from_every_table(spark, as_if_huge):
    facts = spark.range(4000).selectExpr(
        "case when id < 5 then id when id % 2 = 0 then 7 end as key"
    )
    keys = create_small_table(spark, [(1,), (7,), (None,)], "key bigint")
    (regular_facts, regular_keys), (hot_facts, hot_keys) = split_hot_keys(
        [facts, keys], "key", keys_from=facts
    )
    assert (
        regular_facts.count(),
        hot_facts.count(),
        collect_sorted_tuples(regular_keys),
        collect_sorted_tuples(hot_keys),
    ) == (5, 3995, [(1,)], [(None,), (7,)])
    assert split_hot_keys([facts], "key", keys_from=keys)[1] == []


def test_negative_sampling_stays_within_shuffle_limit(spark, as_if_huge):
    rows = generate_sessions(1000, 2000, 20)
    sessions = session_table(spark, rows)
    plays = play_table(spark, rows)
    expected = expected_triplets(sessions, plays)
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.playloom.hotKeyRows": 100_000}):
        assert_rows(build_ranking_triplets(sessions, plays), expected)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1_500_000


@pytest.mark.parametrize("hot_key_rows", [500, 100_000])
def test_negative_sampling_handles_skewed_users_and_edge_case_rows(
    spark, as_if_huge, hot_key_rows
):
    rows = generate_sessions(100, 300, 5)
    rows += [
        *rows[:5],
        ("heavy", 1, "train", [*range(250)] * 12),
        ("all", 2, "train", range(300)),
    ]
    rows += [
        ("empty", 3, "train", []),
        (None, 4, "test_recent", [None, 5, 5]),
        ("nobody", None, "gap", [900, None]),
    ]
    skipped = [
        ("skips", 5, None, [*range(100), None]),
        ("unknown user", -1, None, [1, 2]),
    ]
    sessions = session_table(spark, rows)
    plays = play_table(spark, rows[20:] + skipped)
    with settings(spark, {"spark.playloom.hotKeyRows": hot_key_rows}):
        assert_rows(
            build_ranking_triplets(sessions, plays), expected_triplets(sessions, plays)
        )


def test_neighbor_scoring_stays_within_shuffle_limit(spark, as_if_huge):
    sessions = session_table(spark, generate_sessions(2000, 3000, 10))
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.playloom.hotKeyRows": 100_000}):
        assert (
            len(
                collect_sorted_tuples(
                    score_baselines(sessions, table(spark, "feedback_log", []))
                )
            )
            == 6
        )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 2_200_000


def test_build_vocabulary_reads_shuffle_output_once(spark, many_partitions):
    def get_shuffle_reread_bytes():
        bytes_written = get_shuffle_write_bytes(spark)
        return (
            spark.sparkContext._jsc.sc()
            .statusStore()
            .executorSummary("driver")
            .totalShuffleRead()
            - bytes_written
        )

    rows = [
        ("a", 1, "train", [9, 3, 9]),
        ("a", 1, "train", [None, 3]),
        (None, None, "train", []),
    ]
    sessions = session_table(spark, rows)
    bytes_before = get_shuffle_reread_bytes()
    assert_rows(
        build_vocabulary(sessions, "track_id", "item_idx").frame,
        [(None, 1), (3, 2), (9, 3)],
    )
    assert get_shuffle_reread_bytes() == bytes_before


def build_session_vocabularies(sessions):
    plays_with_user = transform(
        "plays", lambda play: play.withField("user_id", col("user_id"))
    )
    return build_vocabularies(sessions.withColumn("plays", plays_with_user))


def test_large_vocabulary_lookup_avoids_shuffling_plays(spark):
    sessions = session_table(spark, generate_sessions(1000, 3000, 20))
    sessions = checkpoint_partitioned(sessions.repartition(7, "session_id"))
    vocabularies = build_session_vocabularies(sessions)
    expected = collect_sorted_tuples(build_sequences(sessions, vocabularies))
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(
        spark,
        {
            "spark.playloom.broadcastBytes": 20_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert_rows(build_sequences(sessions, vocabularies), expected)
    assert (
        len(expected) == 1000
        and 0 < get_shuffle_write_bytes(spark) - bytes_before < 600_000
    )


@pytest.mark.parametrize("last_id", ["z", None])
def test_large_vocabulary_encodes_edge_case_sessions(spark, as_if_huge, last_id):
    vocabularies = build_session_vocabularies(
        session_table(spark, [("known", 1, "train", [10, 20, 30])])
    )
    rows = [("twice", 1, "train", [30, 10])] * 2 + [
        ("empty", 1, "train", []),
        ("unknown", 1, "train", [8, 9, 10]),
    ]
    sessions = session_table(spark, [*rows, (last_id, None, None, [20, None, 9, 20])])
    assert_rows(
        build_sequences(sessions, vocabularies),
        [
            ("twice", 1, [3, 3, 1, 1], [1.0, 1.0, 0.5, 0.5], "train"),
            (last_id, 0, [2, 2], [1.0, 0.25], None),
        ],
    )
