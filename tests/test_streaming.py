import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playloom.config import Run
from playloom.operators.drift import Baseline
from playloom.plans.monitoring import check_drift
from playloom.plans.serving import VocabularyStore, merge_events, session_table
from playloom.queries import streams
from playloom.queries.feedback_sql import ACCEPTED_EVENTS
from playloom.sources.location import Location
from playloom.sources.log_files import read_recent_batch_files
from playloom.sources.tables import SCHEMAS, read_table, create_small_table
from playloom.streaming import runtime
from playloom.streaming.feedback_log import FeedbackLogJob
from playloom.streaming.intake import SessionIntakeJob
from playloom.streaming.model_inputs import ModelInputsJob
from playloom.streaming.monitoring import FeedbackStatsJob, HourlyDriftJob
from playloom.streaming.replay import replay
from playloom.streaming.session_state import OnlineFeaturesJob, SessionStateJob
from playloom.streaming.visits import IdleSessionsJob
from tests.helpers import (
    assert_rows,
    at,
    make_event,
    run_sql,
    table,
    collect_sorted_tuples,
)

JOBS = {
    "feedback log": ("feedback_posts", FeedbackLogJob),
    "online features": ("feedback_posts", OnlineFeaturesJob),
    "session state": ("feedback_log", SessionStateJob),
    "feedback stats": ("feedback_log", FeedbackStatsJob),
    "hourly drift": (
        "feedback_log",
        lambda root: HourlyDriftJob(root, Baseline(3.0, 2)),
    ),
    "idle sessions": ("feedback_log", IdleSessionsJob),
    "model inputs": (
        "rec_requests",
        lambda root: ModelInputsJob(root, session_table(root)),
    ),
    "session intake": ("raw_sessions", SessionIntakeJob),
}


def deliver(input_dir: Location, table_name, rows):
    table(input_dir.spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        input_dir.path
    )
    return runtime.read_parquet_stream(input_dir, SCHEMAS[table_name])


@pytest.mark.parametrize("name", JOBS)
def test_batch_retry_is_idempotent_after_crash_between_write_and_commit(
    spark, root, odd_dir, monkeypatch, name
):
    source_table, make_job = JOBS[name]
    source_df = read_table(spark, odd_dir, source_table)
    reference_job = make_job(root / "calm")
    crashing_job = make_job(root / "crashed")
    replay(source_df, reference_job.start, deliveries=1)
    processed_batch_ids = []

    def start_batches_with_crash(stream, process_batch, *args):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("simulated crash")

        return runtime.start_batches(stream, process_then_crash, *args)

    def start_with_retry(stream):
        query = crashing_job.start(stream)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return make_job(root / "crashed").start(stream)
        return query

    monkeypatch.setattr(
        f"{type(crashing_job).__module__}.start_batches", start_batches_with_crash
    )
    replay(
        source_df,
        start_with_retry,
        deliveries=2,
        in_order_of="ingested_at" if name == "idle sessions" else None,
    )
    assert processed_batch_ids[:3] == [0, 1, 1]
    ignored_cols = ("batch_id", "computed_at")
    assert_rows(
        crashing_job.result().drop(*ignored_cols),
        collect_sorted_tuples(reference_job.result().drop(*ignored_cols)),
    )


def test_log_contains_each_accepted_post_exactly_once(spark, odd_dir):
    log = streams.stream_feedback_log(spark, odd_dir)
    assert_rows(
        log.drop("batch_id"), run_sql(f"WITH {ACCEPTED_EVENTS} FROM events", odd_dir)
    )
    assert_rows(log.select("batch_id").distinct(), zip(range(3)))


def test_log_files_respect_row_limit_and_feed_drift_check_and_stats(spark, root):
    job = FeedbackLogJob(root, events_per_file=2)
    for first_seq, prefix_length in ((0, 1), (100, 4)):
        payload = json.dumps(
            {"session_id": "s", "user_id": 1, "prefix_track_ids": [7] * prefix_length}
        )
        posts = [(first_seq + n, at(n), payload) for n in range(25)]
        job.start(deliver(root / "inbox", "feedback_posts", posts)).awaitTermination()
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(job.log.folder.path).glob("*/*.parquet")
    ]
    assert (sum(row_counts), max(row_counts)) == (50, 2)
    drift_result = check_drift(job.log.folder, root, "v1", Run(at(0)), Baseline(4.0, 1))
    assert_rows(
        drift_result.metrics.select("prod_avg_session_length", "drift_alert"),
        [(4.0, 0)],
    )
    stats_job = FeedbackStatsJob(root)
    stats_job.start(
        runtime.read_parquet_stream(job.log.folder, SCHEMAS["feedback_log"])
    ).awaitTermination()
    assert_rows(stats_job.result(), [(len(row_counts), 50, 125, at(24))])


def test_latest_files_of_large_batch_contain_latest_events(spark, root):
    job = FeedbackLogJob(root, 10)
    payload = json.dumps({"session_id": "s", "user_id": 1, "prefix_track_ids": []})
    arrival_seqs = random.Random(0).sample(range(300), 300)
    for part in range(3):
        posts = deliver(
            root / "inbox",
            "feedback_posts",
            [(seq, at(0), payload) for seq in arrival_seqs[part::3]],
        )
    job.start(posts).awaitTermination()
    latest_seqs = [
        seq
        for (seq,) in collect_sorted_tuples(
            read_recent_batch_files(job.log.folder).select("arrival_seq")
        )
    ]
    assert len(latest_seqs) > 70 and latest_seqs == list(
        range(300 - len(latest_seqs), 300)
    )


def test_late_event_recomputes_its_hour_without_reading_other_day_partitions(
    spark, root
):
    job = HourlyDriftJob(root, Baseline(3.0, 2))
    job.start(
        deliver(
            root / "inbox", "feedback_log", [make_event(1), make_event(2, minute=1440)]
        )
    ).awaitTermination()
    # Corrupt the second day's aggregates so that the batch fails if it reads that partition.
    (aggregates_file,) = Path(root.path).glob(
        "monitoring/hourly/tallies/day=2026-03-02/*/*.parquet"
    )
    aggregates_file.write_bytes(b"unreadable")
    job.start(
        deliver(root / "inbox", "feedback_log", [make_event(3, minute=59, user=2)])
    ).awaitTermination()
    assert_rows(
        job.result().select("hour_start", "prod_unique_users"),
        [(at(0), 2), (at(1440), 1)],
    )
    assert not (root / "monitoring/hourly/checkpoint/state").exists()


def test_new_vocabulary_is_served_without_restart(spark, root):
    sessions = session_table(root)
    store = VocabularyStore(root)
    input_dir = root / "inbox"
    merge_events(
        table(spark, "feedback_log", [make_event(1, "s", [10, 99, 10])]), sessions
    )
    job = ModelInputsJob(root, sessions)
    query = job.start(deliver(input_dir, "rec_requests", []), every="100 milliseconds")
    try:
        for idx in (1, 2):
            store.publish(
                create_small_table(
                    spark, [(10, idx)], "track_id bigint, item_idx bigint"
                ),
                f"v{idx}",
                Run(),
            )
            deliver(input_dir, "rec_requests", [(idx, "s", None, at(0))])
            query.processAllAvailable()
    finally:
        query.stop()
    model_inputs = (
        job.result()
        .filter("computed_at IS NOT NULL")
        .select("request_id", "prefix_item_idxs")
    )
    assert_rows(model_inputs, [(1, [1, 1]), (2, [2, 2])])


def test_visit_closes_only_when_inactivity_exceeds_thirty_minutes(spark, root):
    job = IdleSessionsJob(root)
    for events in (
        [make_event(1, "a", minute=0), make_event(2, "b", minute=30)],
        [
            make_event(3, "a", minute=30),
            make_event(4, "b", minute=60.001),
            make_event(5, "c", minute=200),
        ],
    ):
        job.start(deliver(root / "inbox", "feedback_log", events)).awaitTermination()
    columns = ("session_id", "event_count", "arrival_seq")
    assert_rows(
        job.closed.read().select(*columns), [("a", 2, 3), ("b", 1, 2), ("b", 1, 4)]
    )
    assert_rows(job.open_visits().select(*columns), [("c", 1, 5)])
