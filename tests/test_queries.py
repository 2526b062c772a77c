"""Compare query results with reference SQL on regular, edge-case and empty tables, and check their physical plans."""

import re

import pytest

from playloom.sources.location import Location
from tests.helpers import (
    QUERIES,
    QUERY_SQL,
    assert_rows,
    data_dir,
    get_executed_plan,
    run_sql,
)

REPORT_ROW_COUNTS = {
    "resume_ingest_run": 7,
    "run_all_stages": 17,
    "validate_ingested_entities": 8,
}

UNSCALABLE_PLAN_PATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "window over a whole table": r"Window \[.*\n.*Sort \[.*\n.*Exchange SinglePartition",
}


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every intermediate DataFrame that a query checkpoints or writes."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = Location.write

    def recording_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def recording_write(location, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_write(location, df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    monkeypatch.setattr(Location, "write", recording_write)
    return plans


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_results_and_plans_on_supplied_tables(spark, name, tables, stored_plans):
    result = QUERIES[name](spark, data_dir(tables))
    if name in QUERY_SQL:
        assert_rows(result, run_sql(QUERY_SQL[name], data_dir(tables)))
    assert not result.isEmpty()
    for plan in [*stored_plans, get_executed_plan(result)]:
        assert [
            issue
            for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
            if re.search(pattern, plan)
        ] == []


@pytest.mark.parametrize("name", QUERY_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, name, odd_dir):
    assert_rows(QUERIES[name](spark, odd_dir), run_sql(QUERY_SQL[name], odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, name, empty_dir):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERY_SQL:
        assert_rows(result, run_sql(QUERY_SQL[name], empty_dir))
    else:
        assert result.count() == REPORT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "rebuild_dataset_with_feedback",
        "track_support",
        "encode_prefixes",
        "replay_model_inputs",
    ],
)
def test_large_table_code_paths_match_sql(spark, name, odd_dir, as_if_huge):
    assert_rows(QUERIES[name](spark, odd_dir), run_sql(QUERY_SQL[name], odd_dir))


def test_chained_large_lookups_scan_plays_once(spark, odd_dir, as_if_huge):
    plan = get_executed_plan(QUERIES["encode_plays"](spark, odd_dir))
    assert plan.count("FileScan parquet") == 1 and "_lane" in plan


def test_dataset_build_stays_within_spark_job_limit(spark):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    jobs_before = get_job_count()
    QUERIES["build_session_dataset"](spark, data_dir("sf0.001"))
    assert get_job_count() - jobs_before <= 45
