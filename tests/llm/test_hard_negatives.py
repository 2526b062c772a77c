import math

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, expr, lit

from playloom.llm import blocks
from playloom.llm.hard_negatives import Mining, hard_negatives
from playloom.llm.residues import PRIMES, exact_inner_products, select_primes
from playloom.operators.staging import stage
from tests.helpers import assert_rows, get_executed_plan, collect_sorted_tuples
from tests.llm.samples import (
    embeddings,
    inner,
    random_vectors,
    invalid_embeddings,
    with_conflicting_columns,
)

MATCH_ALL_FILTER = "true"


def brute_force(rows, anchor_ids, mining=Mining()):
    rows = {
        vec_id: ([math.floor(mining.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    for anchor_id in anchor_ids:
        anchor_vector, anchor_label = rows[anchor_id]
        ranked = sorted(
            (-inner(anchor_vector, vector), vec_id, label == anchor_label)
            for vec_id, (vector, label) in rows.items()
        )
        positives = [
            (vec_id, -distance)
            for distance, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[: mining.positives]:
            low, high = (
                mining.min_percent * positive_score,
                mining.max_percent * positive_score,
            )
            candidates = [
                (vec_id, -distance)
                for distance, vec_id, same_label in ranked
                if not same_label and low <= -100 * distance <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                candidates[: mining.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.parametrize(
    ("largest", "dimensions"),
    [(1, 3), (256, 64), (125, 3000), (10**6, 700), (2**29, 16)],
)
def test_inner_products_match_python_integer_arithmetic(largest, dimensions):
    left, right = np.random.default_rng(0).integers(
        -largest, largest + 1, (2, 12, dimensions)
    )
    left[0], right[0], right[1] = largest, largest, -largest
    assert (
        exact_inner_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


@pytest.mark.parametrize("count", range(1, len(PRIMES)))
def test_inner_products_are_exact_at_modulus_boundaries(count):
    boundary = math.prod(PRIMES[:count]) // 2
    assert (len(select_primes(boundary)), len(select_primes(boundary + 1))) == (
        count,
        count + 1,
    )
    for value in (boundary - 1, boundary, boundary + 1, 2**63 - 2**30):
        assert exact_inner_products(
            np.array([[value]]), np.array([[1], [-1]])
        ).tolist() == [[value, -value]]


def test_inner_product_raises_on_int64_overflow():
    with pytest.raises(OverflowError):
        exact_inner_products(np.array([[2.0**32]]), np.array([[2.0**31]]))


@pytest.mark.parametrize("probe_bytes", [1 << 20, 9000])
def test_matches_brute_force_with_skewed_labels_and_duplicate_vectors(
    spark, monkeypatch, probe_bytes
):
    monkeypatch.setattr(blocks, "_PROBE_BYTES", probe_bytes)
    monkeypatch.setattr("playloom.llm.hard_negatives._ROWS_AT_ONCE", 50)
    vectors = random_vectors(1, 900, 12)
    vectors[::3] = vectors[0]
    rows = [
        (n - 300, vector.tolist(), n % 11 % 7 % 4) for n, vector in enumerate(vectors)
    ]
    result_df = hard_negatives(embeddings(spark, rows), col("vec_id") % 5 == 0)
    assert_rows(result_df, brute_force(rows, range(-300, 600, 5)))
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    negative_rows = [(n, [float(n), 1.0], 1) for n in (0, 29, 30, 90, 91)]
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [100.0], 0),
        (3, [0.0], 0),
        (4, [-100.0], 0),
        (5, [-50.0], 1),
        *negative_rows,
    ]
    result_df = hard_negatives(
        embeddings(spark, rows), col("vec_id") == 1, Mining(scale=1)
    )
    assert_rows(
        result_df, [(1, 2, 1, 90, 100, 90), (1, 2, 2, 30, 100, 30), (1, 3, 1, 0, 0, 0)]
    )


def test_handles_scores_beyond_float_precision_and_string_labels(spark):
    rows = [
        (n, (vector.astype(float) * 2**23).tolist(), n % 3)
        for n, vector in enumerate(random_vectors(2, 40, 4))
    ]
    embeddings_df = embeddings(spark, rows, "double").withColumn(
        "label", concat(lit("kind "), "label")
    )
    expected = list(brute_force(rows, range(40)))
    assert max(row[-1] for row in expected) > 2**60
    assert_rows(hard_negatives(embeddings_df, expr(MATCH_ALL_FILTER)), expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (-(2**63), [0.5, 0.25], 0),
        (2**63 - 1, [0.5], 0),
        (1, [], 0),
        (2, [0.0, 0.0], 1),
        (3, [0.25] * 3000, 1),
        (4, [0.375, -0.001], 2),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [0.125], 0),
        (5, [0.5, 0.5], None),
        *invalid_embeddings(),
    ]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows)).withColumns(
        {"vector": lit(1), "is_anchor": lit(1)}
    )
    assert_rows(
        hard_negatives(embeddings_df, expr(MATCH_ALL_FILTER)),
        brute_force(valid_rows, [row[0] for row in valid_rows]),
    )


@pytest.mark.parametrize(
    "rows", [[], invalid_embeddings(), [(1, [1.0], 0), (2, [1.0], 0)]]
)
def test_returns_no_rows_without_negative_candidates(spark, rows):
    assert hard_negatives(embeddings(spark, rows), expr(MATCH_ALL_FILTER)).count() == 0


def test_block_nested_loop_join_covers_each_pair_once_with_bounded_task_size(
    spark, monkeypatch
):
    def count_block_rows(probe_block, streamed_batches):
        yield [len(probe_block)], [sum(map(len, streamed_batches))]

    monkeypatch.setattr(blocks, "_PROBE_BYTES", 4000)
    monkeypatch.setattr(blocks, "_PAIRS_PER_TASK", 500_000)
    task_sizes = collect_sorted_tuples(
        blocks.block_nested_loop_join(
            stage(spark.range(1000)),
            spark.range(9000),
            9000,
            count_block_rows,
            "probes int, rows int",
        )
    )
    assert (
        sum(num_probes * num_rows for num_probes, num_rows in task_sizes) == 9_000_000
    )
    assert max(num_probes * num_rows for num_probes, num_rows in task_sizes) < 600_000
