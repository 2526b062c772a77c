from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import dayofmonth

from playloom.config import Run
from playloom.operators import sketches
from playloom.operators.drift import Baseline, score_drift
from playloom.plans.monitoring import (
    backfill_drift,
    check_drift,
    check_history_table,
    daily_history_table,
)
from playloom.queries import monitoring
from playloom.sources import log_files
from playloom.sources.location import Location
from playloom.sources.log_files import read_recent_batch_files, filter_recent_batches
from playloom.sources.tables import read_table, create_small_table
from playloom.streaming.runtime import BatchTable
from tests.helpers import (
    assert_rows,
    at,
    data_dir,
    collect_dicts,
    make_event,
    get_executed_plan,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)
from tests.raw_files import parquet, make_parquet_with_bad_index, make_corrupt_parquet

BASELINE = Baseline(length=2.0, users=10)


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def test_drift_alert_fires_only_above_threshold(spark):
    schema = "prod_avg_session_length double, prod_unique_users bigint"
    metrics = create_small_table(spark, [(13.0, 150), (14.0, 150), (13.0, 151)], schema)
    scored = score_drift(metrics, Baseline(10.0, 100)).select(
        "session_length_drift", "new_user_rate", "drift_alert"
    )
    assert_rows(scored, [(0.3, 0.5, 0), (0.4, 0.5, 1), (0.3, 0.51, 1)])


def test_unreadable_file_counts_toward_recent_file_limit(spark, tmp_path):
    for n in range(11):
        pq.write_table(
            table(spark, "feedback_log", [make_event(n)]).toArrow(),
            tmp_path / f"batch[{n:02d}].parquet",
        )
    # Simulate corruption: the latest file is not valid Parquet.
    (tmp_path / "batch[11].parquet").write_bytes(b"cut off in transit")
    recent_df = read_recent_batch_files(Location(spark, str(tmp_path))).select(
        "arrival_seq", "recency"
    )
    assert_rows(recent_df, [(n, 12 - n) for n in range(2, 11)])


def test_file_with_corrupt_page_is_skipped_but_counts_toward_limit(
    spark, root, tmp_path, caplog
):
    # Simulate corruption: the two middle files have valid footers but corrupt pages.
    corrupt_files = make_corrupt_parquet(
        arrival_seq=range(100)
    ), make_parquet_with_bad_index("arrival_seq")
    valid_files = [
        parquet(arrival_seq=[n], user_id=[1.0], prefix_track_ids=[[1, 2]])
        for n in range(3)
    ]
    (folder := tmp_path / "log").mkdir()
    for n, content in enumerate([*valid_files[:2], *corrupt_files, valid_files[2]]):
        (folder / f"batch{n}").write_bytes(content)
    log_location = Location(spark, str(folder))
    assert_rows(
        read_recent_batch_files(log_location, 4).select("arrival_seq", "recency"),
        [(2, 1), (1, 4)],
    )
    assert "batch2 is left out" in caplog.text and "batch3 is left out" in caplog.text
    metrics_df = check_drift(log_location, root, "v1", Run(at(0)), BASELINE).metrics
    assert_rows(metrics_df.select("prod_total_sessions", "drift_alert"), [(3, 0)])


def test_finds_latest_batches_without_full_directory_listing(spark, root, watch_tasks):
    def read_latest_arrival_seqs(num_files):
        return [
            seq
            for (seq,) in collect_sorted_tuples(
                read_recent_batch_files(root, num_files).select("arrival_seq")
            )
        ]

    log_table = BatchTable(root, "arrival_seq bigint")
    listings = watch_tasks(log_files, "folder_entries")
    for batch_id in (1, 2, 9, 10, 11, 10):
        log_table.write(
            create_small_table(spark, [(batch_id,)], log_table.schema), batch_id
        )
    assert (root / log_files.NEWEST_BATCH).read_json() == {"batch_id": 11}
    assert (read_latest_arrival_seqs(2), listings()) == ([10, 11], [2])
    (root / log_files.NEWEST_BATCH).write_json({"batch_id": 9})
    assert read_latest_arrival_seqs(4) == [2, 9, 10, 11]


def test_batch_task_and_file_counters_sort_numerically(spark, tmp_path):
    counters = [
        (9, 100_001, 0),
        (10, 99_999, 5000),
        (10, 100_000, 999),
        (10, 100_000, 1000),
    ]
    for n, (batch_id, task_id, file_index) in enumerate(counters):
        (folder := tmp_path / f"batch_id={batch_id}").mkdir(exist_ok=True)
        events = table(spark, "feedback_log", [make_event(n)]).toArrow()
        pq.write_table(
            events, folder / f"part-{task_id:05d}-5a1c-c{file_index:03d}.snappy.parquet"
        )
    recent_df = read_recent_batch_files(Location(spark, str(tmp_path)), 3).select(
        "arrival_seq", "recency"
    )
    assert_rows(recent_df, [(3, 1), (2, 2), (1, 3)])


def test_recent_batch_filter_is_pushed_down(spark, odd_dir):
    assert "PushedFilters: [In(batch_file" in get_executed_plan(
        filter_recent_batches(read_table(spark, odd_dir, "feedback_log"))
    )


def test_check_drift_records_tagged_history_and_returns_alert_flag(spark, root):
    alerts = [
        check_drift(
            table(spark, "feedback_log", events), root, "v1", Run(at(minute)), BASELINE
        ).alert
        for minute, events in enumerate(
            [[], [make_event(1, tracks=[1, 2])], [make_event(2, tracks=[])]]
        )
    ]
    assert alerts == [False, False, True]
    history_df = check_history_table(root).read()
    runs = history_df.groupBy(
        "run_id", "measured_at", "dataset_version", "drift_alert", "alert_tag"
    ).count()
    assert_rows(
        runs,
        [
            ("20260301-000100", at(1), "v1", 0, None, 9),
            ("20260301-000200", at(2), "v1", 1, "DRIFT_DETECTED", 7),
        ],
    )


def test_backfill_rerun_overwrites_all_rows_for_the_day(spark, root):
    for events in (
        [make_event(1, tracks=[1]), make_event(2, tracks=[1], minute=1440)],
        [make_event(2, tracks=[], minute=1440)],
    ):
        backfill_drift(
            table(spark, "feedback_log", events), root, "v1", Run(at(0)), BASELINE
        )
    assert_rows(
        daily_history_table(root).read().groupBy(dayofmonth("log_date")).count(),
        [(1, 7), (2, 5)],
    )


def test_reach_is_within_five_percent(spark, folder):
    log_rows = read_stored_rows(folder, "feedback_log")
    rows = collect_dicts(monitoring.approx_production_reach(spark, folder))
    assert {row["log_date"]: row["event_count"] for row in rows} == Counter(
        row["ingested_at"].date() for row in log_rows
    )
    for row in rows:
        cumulative_events = [
            event
            for event in log_rows
            if event["ingested_at"].date() <= row["log_date"]
        ]
        daily_events = [
            event
            for event in cumulative_events
            if event["ingested_at"].date() == row["log_date"]
        ]
        for period, events in (("day", daily_events), ("total", cumulative_events)):
            exact = {
                "users": {event["user_id"] for event in events},
                "sessions": {event["session_id"] for event in events},
                "tracks": {
                    track for event in events for track in event["prefix_track_ids"]
                }
                - {None},
            }
            assert all(
                row[f"{period}_{kind}"] == pytest.approx(len(ids), rel=0.05)
                for kind, ids in exact.items()
            )


def test_cumulative_reach_carries_forward_on_days_without_tracks(spark):
    log_df = table(
        spark,
        "feedback_log",
        [
            make_event(1, ""),
            make_event(2, "a", [5, None], minute=1440),
            make_event(3, "", minute=2880),
        ],
    )
    day = dayofmonth("log_date")
    reach_df = sketches.estimate_production_reach(log_df).select(
        day, "day_tracks", "total_tracks", "total_sessions"
    )
    assert_rows(reach_df, [(1, 0, 0, 1), (2, 1, 1, 2), (3, 0, 1, 2)])


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    plays = read_stored_rows(folder, "plays")
    values = {
        "session_length": Counter(play["session_id"] for play in plays).values(),
        "track_plays": Counter(play["track_id"] for play in plays).values(),
        "user_sessions": Counter(
            user for user, _ in {(row["user_id"], row["session_id"]) for row in plays}
        ).values(),
        "playratio": [
            ratio
            for play in plays
            if (ratio := play["playratio"]) is not None and ratio == ratio
        ],
    }
    estimates = defaultdict(list)
    for measure, pct, count, estimate in collect_sorted_tuples(
        monitoring.approx_listening_quantiles(spark, folder)
    ):
        estimates[measure].append(estimate)
        assert count == len(values[measure]) and estimate in values[measure]
        assert (
            sum(value < estimate for value in values[measure])
            <= (pct / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values[measure])
            >= (pct / 100 - 0.005) * count - 1
        )
    assert all(
        len(estimates[measure]) == 7
        and estimates[measure] == sorted(estimates[measure])
        for measure in values
    )


def test_heavy_hitters_are_exact(spark):
    plays_df = read_table(spark, data_dir("sf0.1"), "plays").repartition(3)
    rows = collect_dicts(sketches.find_heavy_hitters(plays_df))
    total_plays = plays_df.count()
    for kind in ("track", "user"):
        exact_counts = dict(
            collect_sorted_tuples(plays_df.groupBy(f"{kind}_id").count())
        )
        estimated_counts = {
            row["raw_id"]: row["estimated_plays"] for row in rows if row["kind"] == kind
        }
        assert estimated_counts == {
            key: count
            for key, count in exact_counts.items()
            if count >= 0.002 * total_plays
        }
    assert {row["total_plays"] for row in rows} == {total_plays}
