import numpy as np
import pytest

from playloom.models.audio import find_nearest_tracks, prune_duplicate_vectors
from playloom.models.search import find_nearest_neighbors
from playloom.sources.tables import create_small_table
from tests.helpers import assert_rows, collect_dicts


def vector_table(spark, matrix, id_col="id"):
    return create_small_table(
        spark, enumerate(matrix.tolist()), f"{id_col} bigint, vector array<double>"
    )


@pytest.fixture
def tiny_cells(monkeypatch, many_partitions):
    for name, value in {
        "cells.BoxCells.POINTS": 16,
        "search.PART_POINTS": 24,
        "search.LANE_QUERIES": 20,
    }.items():
        monkeypatch.setattr(f"playloom.models.{name}", value)


def test_search_matches_brute_force_with_duplicates_and_exclusions(spark, tiny_cells):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 4))
    queries = rng.normal(size=(90, 4))
    points[:100], queries[:30], queries[30], points[100] = points[0], points[0], 0, 0
    excluded = rng.random((90, 300)) < 0.1
    excluded[40], excluded[41, 3:] = True, True
    exclusions = create_small_table(
        spark, np.argwhere(excluded).tolist(), "query bigint, point bigint"
    )
    matches = find_nearest_neighbors(
        vector_table(spark, queries), vector_table(spark, points), 5, exclusions
    ).checkpoint()

    costs = ((queries[:, None] - points) ** 2).sum(axis=2)
    lowest_costs = [
        np.sort(costs[query, ~excluded[query]])[:5].tolist() for query in range(90)
    ]
    expected = [
        (query, rank, cost)
        for query in range(90)
        for rank, cost in enumerate(lowest_costs[query], start=1)
    ]
    assert_rows(matches.select("query_id", "rank", "cost"), expected)
    cost_by_pair = {
        (row["query_id"], row["point_id"]): row["cost"]
        for row in collect_dicts(matches)
    }
    assert len(cost_by_pair) == len(expected)
    assert all(
        not excluded[pair] and cost == pytest.approx(costs[pair])
        for pair, cost in cost_by_pair.items()
    )


def test_search_keeps_enough_duplicates_to_replace_excluded_tracks(spark):
    duplicates = vector_table(spark, np.ones((50, 2)), "track_id")
    exclusions = create_small_table(
        spark, [(0, track) for track in range(10)], "query bigint, track_id bigint"
    )
    nearest = find_nearest_tracks(
        vector_table(spark, np.ones((1, 2))), duplicates, 3, exclusions
    )
    assert_rows(
        nearest.select("track_id", "distance"), [(10, 0.0), (11, 0.0), (12, 0.0)]
    )


def test_unrelated_exclusions_do_not_retain_extra_duplicates(spark):
    tracks = vector_table(
        spark,
        np.vstack([np.ones((50, 2)), np.random.default_rng(0).random((100, 2))]),
        "track_id",
    )
    exclusions = create_small_table(
        spark, [(0, track) for track in range(49, 150)], "query bigint, track_id bigint"
    )
    assert_rows(
        prune_duplicate_vectors(tracks, 3, exclusions).select("track_id"),
        zip([0, 1, 2, 3, *range(50, 150)]),
    )
