import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size

from playloom.llm import graph_search, nn_descent
from playloom.llm.graph_search import Search, find_nearest_neighbours
from playloom.llm.nn_descent import Descent, build_graph
from playloom.llm.queries import embedding_neighbours
from tests.helpers import assert_rows, data_dir, read_stored_rows, collect_sorted_tuples
from tests.llm.samples import (
    embeddings,
    inner,
    random_vectors,
    invalid_embeddings,
    with_conflicting_columns,
)


def make_embedding_rows(vectors, start_id=0):
    return [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(vectors.astype(np.float32), start_id)
    ]


def brute_force(rows, queries, k):
    for query_id, query, _ in queries:
        ranked = sorted(
            (-inner(query, vector), vec_id)
            for vec_id, vector, _ in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], start=1)
        )


def recall(result_df, rows, queries, k):
    """Assert that scores, ranks and row counts are correct, then return recall@k against brute-force search."""
    actual = collect_sorted_tuples(result_df)
    expected = list(brute_force(rows, queries, k))
    vectors = {row[0]: row[1] for row in (*rows, *queries)}
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [inner(vectors[row[0]], vectors[row[2]]) for row in actual], 1e-12
    )
    pairs = {(row[0], row[2]) for row in actual}
    assert len(pairs) == len(actual)
    return len(pairs & {(row[0], row[2]) for row in expected}) / len(expected)


def test_embedding_neighbours_query_recall_on_sample_data(spark):
    rows = [
        tuple(row.values()) for row in read_stored_rows(data_dir("sf0.1"), "embeddings")
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    assert (
        recall(embedding_neighbours(spark, data_dir("sf0.1")), rows, queries, 20)
        >= 0.98
    )


def test_nn_descent_finds_neighbours_regardless_of_sharding(spark, monkeypatch):
    rows = make_embedding_rows(random_vectors(0, 1500, 8))
    params = Descent(degree=10, min_change=0.02)
    edges = collect_sorted_tuples(
        build_graph(embeddings(spark, rows), params).nodes.select(
            "node", explode("links")
        )
    )
    expected_edges = {
        (query_id + 1, vec_id + 1)
        for query_id, _, vec_id, _ in brute_force(rows, rows[::10], 10)
    }
    assert len(expected_edges & set(edges)) >= 0.95 * len(expected_edges) and len(
        edges
    ) <= 25 * len(rows)

    monkeypatch.setattr(nn_descent, "_LINKS_AT_ONCE", 2000)
    assert_rows(
        build_graph(embeddings(spark, rows[::-1]), params).nodes.select(
            "node", explode("links")
        ),
        edges,
    )


def test_beam_widens_until_min_recall_is_reached(spark):
    rows = make_embedding_rows(random_vectors(1, 1200, 48))
    graph = build_graph(embeddings(spark, rows), Descent(degree=12, min_change=0.5))
    result = find_nearest_neighbours(
        graph, embeddings(spark, rows[::30]), Search(k=10, beam=20, min_recall=0.92)
    )
    assert (
        result.beam > 20
        and result.recall == recall(result.rows, rows, rows[::30], 10) >= 0.92
    )


def test_recall_for_unindexed_queries_on_clustered_data(spark):
    points = random_vectors(2, 12, 16).repeat(62, axis=0) + 0.1 * random_vectors(
        3, 744, 16
    )
    rows = make_embedding_rows(np.delete(points, np.s_[::31], axis=0))
    queries = make_embedding_rows(points[::31], 5000)
    graph = build_graph(embeddings(spark, rows), Descent(degree=12, min_change=0.3))
    result = find_nearest_neighbours(
        graph, embeddings(spark, queries), Search(k=5, beam=40, min_recall=0)
    )
    assert recall(result.rows, rows, queries, 5) >= 0.95


def test_handles_duplicate_vectors_and_high_norm_hubs(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(graph_search, "_VISITS_PER_TASK", 15)
    vectors = np.abs(random_vectors(4, 900, 12))
    vectors[::3] = vectors[0] * 1.5
    vectors[1:30:3] *= 5
    rows = make_embedding_rows(vectors)
    graph = build_graph(embeddings(spark, rows), Descent(degree=16, min_change=0.3))
    assert (graph.size, graph.members.count()) == (601, 900)
    assert graph.nodes.agg(F.max(size("links"))).first()[0] <= 2 * 16 + 5
    monkeypatch.setattr(graph_search, "_RESIDENT_BYTES", -1)
    result = find_nearest_neighbours(
        graph, embeddings(spark, rows[::20]), Search(beam=40, min_recall=0)
    )
    assert recall(result.rows, rows, rows[::20], 20) >= 0.98


def test_sharded_graph_matches_replicated_graph_even_with_imperfect_recall(
    spark, monkeypatch
):
    rows = make_embedding_rows(random_vectors(5, 800, 48))
    params = Search(k=5, beam=60, min_recall=0)
    graph = build_graph(embeddings(spark, rows), Descent(4, 0.6, 1))
    queries_df = embeddings(spark, rows[::40])
    replicated = find_nearest_neighbours(graph, queries_df, params)
    monkeypatch.setattr(graph_search, "_RESIDENT_BYTES", -1)
    assert (
        collect_sorted_tuples(find_nearest_neighbours(graph, queries_df, params).rows)
        == collect_sorted_tuples(replicated.rows)
        and replicated.recall < 1
    )


def test_vectors_are_shuffled_in_batches_and_memory_limit_uses_packed_size(
    spark, monkeypatch
):
    def record_row_counts(probe_df, streamed_df, *args, original_join=nn_descent.meet):
        shuffled_row_counts.extend([probe_df.count(), streamed_df.count()])
        return original_join(probe_df, streamed_df, *args)

    shuffled_row_counts = []
    rows = make_embedding_rows(random_vectors(6, 300, 32))
    monkeypatch.setattr(nn_descent, "meet", record_row_counts)
    monkeypatch.setattr(graph_search, "meet", record_row_counts)
    monkeypatch.setattr(graph_search, "_RESIDENT_BYTES", 300 * len(rows))
    monkeypatch.delattr(graph_search, "_walked_across_shards")
    graph = build_graph(embeddings(spark, rows), Descent(degree=16, min_change=0.9))
    assert (
        recall(
            find_nearest_neighbours(graph, embeddings(spark, rows[::20])).rows,
            rows,
            rows[::20],
            20,
        )
        >= 0.98
    )
    assert max(shuffled_row_counts) <= len(rows)


def test_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (-(2**63), [1.0, 0.0], 0),
        (2**63 - 1, [1.0, -0.0], None),
        (1, [1.0], 0),
        (2, [0.0, 1.0], 0),
        (3, [0.25] * 3000, 0),
        (4, [2.0**100, -(2.0**100)], 0),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [0.5], 0),
        (5, [0.0, -0.0], 0),
        (6, [], 0),
        *invalid_embeddings(),
    ]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows)).withColumns(
        {"node": lit(1), "vector": lit(1)}
    )
    assert_rows(
        find_nearest_neighbours(build_graph(embeddings_df), embeddings_df).rows,
        brute_force(valid_rows, valid_rows, 20),
    )


@pytest.mark.parametrize("resident_bytes", [-1, 1000])
@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, [2.0], 0)], [(7, 1, 1, 6.0)])]
)
def test_handles_empty_and_single_node_graphs(
    spark, monkeypatch, rows, expected, resident_bytes
):
    monkeypatch.setattr(graph_search, "_RESIDENT_BYTES", resident_bytes)
    queries_df = embeddings(spark, [(1, [2.0], 0), (7, [3.0, 1.0], 0)], "double")
    assert_rows(
        find_nearest_neighbours(build_graph(embeddings(spark, rows)), queries_df).rows,
        expected,
    )
