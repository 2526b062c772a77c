"""Tests for jobs on large listening histories. Thresholds are lowered so small inputs take the same code paths."""

import random

import pytest
from playloom.operators import support
from playloom.operators.staging import checkpoint
from playloom.sources.keyed_table import KeyedTable
from tests.helpers import (
    QUERIES,
    QUERY_SQL,
    assert_rows,
    make_event,
    get_executed_plan,
    run_sql,
    session,
    settings,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def history(tmp_path):
    rng = random.Random(0)
    plays = [
        play
        for n in range(600)
        for play in session(n, rng.randrange(120), rng.choices(range(350), k=4), n)
    ]
    events = [
        make_event(n, f"live {n}", rng.choices(range(350), k=5)) for n in range(30)
    ]
    return write_tables(tmp_path, plays=plays, feedback_log=events)


def record_checkpoint_partitions(monkeypatch, module):
    """Set TASK_ROWS to 200 and return a list that collects the partition count of each checkpoint in the module."""

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    partition_counts = []
    monkeypatch.setattr("playloom.operators.staging.TASK_ROWS", 200)
    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return partition_counts


def test_read_after_upserting_new_keys_avoids_shuffle(spark, root):
    keyed_table = KeyedTable(root, "id bigint, value bigint", ["id"])
    keyed_table.upsert(spark.range(1000).selectExpr("id", "0L as value"))
    keyed_table.upsert(spark.range(998, 1500).selectExpr("id", "1L as value"))
    with settings(
        spark,
        {
            "spark.playloom.broadcastBytes": 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert "hashpartitioning" not in get_executed_plan(
            current_df := keyed_table.read()
        )
        assert_rows(current_df, [(n, int(n >= 998)) for n in range(1500)])


def test_build_sequences_repartitions_large_input(
    spark, history, monkeypatch, as_if_huge
):
    monkeypatch.setattr("playloom.operators.staging.TASK_ROWS", 200)
    with settings(spark, {"spark.playloom.hotKeyRows": 100_000}):
        sequences_df = QUERIES["build_sequences"](spark, history)
        assert "REPARTITION_BY_NUM" in get_executed_plan(sequences_df)
        assert_rows(sequences_df, run_sql(QUERY_SQL["build_sequences"], history))


def test_incremental_counts_give_same_split_regardless_of_compaction_frequency(
    spark, history, monkeypatch
):
    expected = collect_sorted_tuples(QUERIES["approx_time_split"](spark, history))
    monkeypatch.setattr(support, "AMEND_FROM_PLAYS", 0)
    monkeypatch.setattr(support, "_MAX_AMENDMENTS", 2, raising=False)
    monkeypatch.setattr(support, "top_per_group", None)
    assert expected
    assert_rows(QUERIES["approx_time_split"](spark, history), expected)


def test_incremental_counts_are_aggregated_once_across_iterations(
    spark, tmp_path, monkeypatch
):
    def stage_spy(df, original_stage=support.stage):
        plans.append(get_executed_plan(df))
        return original_stage(df)

    rng, plans = random.Random(1), []
    # Every tenth session is shared by two users.
    session_users = [
        (n, rng.randrange(150)) for n in range(600) for _ in range(1 + (n % 10 == 0))
    ]
    plays = [
        play
        for n, user in session_users
        for play in session(n, user, rng.choices(range(380), k=4), n + user)
    ]
    folder = write_tables(tmp_path, plays=plays)
    query_name = "support_filter"
    monkeypatch.setattr(support, "AMEND_FROM_PLAYS", 0)
    monkeypatch.setattr(support, "stage", stage_spy)
    assert_rows(
        QUERIES[query_name](spark, folder),
        expected := run_sql(QUERY_SQL[query_name], folder),
    )
    assert (
        expected
        and len(plans) > 12
        and sum("partial_sum(count" in plan for plan in plans) == 1
    )
