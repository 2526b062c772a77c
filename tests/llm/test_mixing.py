import math
import random
from collections import Counter, defaultdict

import pytest

from playloom.llm.mixing import Mix, assign_cyclic_weights, mix_sources, plan_mix
from playloom.llm.queries import source_mix
from playloom.sources.tables import create_small_table
from tests.helpers import (
    assert_rows,
    data_dir,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)


def allocate_targets(sizes, weights, total):
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in remaining_sources
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining_sources
        }
    return targets


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def weights_table(spark, weights):
    return create_small_table(spark, weights.items(), "source string, weight double")


def test_source_mix_query_meets_per_source_targets(spark):
    docs_by_id = {
        row["doc_id"]: row for row in read_stored_rows(data_dir("sf0.01"), "documents")
    }
    rows = [
        docs_by_id[row["doc_id"]] | row
        for row in collect_dicts(source_mix(spark, data_dir("sf0.01")))
    ]
    assert len(rows) == len(docs_by_id) and all(
        row["size"] == len(words_of(row["text"])) for row in rows
    )
    rows_by_source = group_by_source(rows)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in sorted(rows_by_source.items())
    }
    targets = allocate_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sizes)},
        1.5 * sum(sizes.values()),
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert all(
            row["source_size"] == sizes[source] and row["taken"] <= 2 * row["size"]
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], rel=0.02
        )


def test_sampling_rates_use_exponential_tilting_and_determine_copy_counts(
    spark, as_if_huge
):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1) + 1), "en", "abc"[n % 3])
        for n in range(600)
    ]
    rows += [(1000 + n, "one hot group of copies", "en", None) for n in range(300)]
    docs_df = documents(spark, rows)
    weights_df = weights_table(spark, {"a": 10.0, "b": 1.0, "c": 6.0, None: 2.0})
    plan_df = plan_mix(docs_df, weights_df)
    for source_rows in group_by_source(collect_dicts(plan_df)).values():
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if row["rate"] < 2
        ]
        assert min(tilts) == pytest.approx(max(tilts))
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=1e-4
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], abs=25
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
            for row in source_rows
        )
    copy_counts = Counter(
        doc_id
        for doc_id, *_ in collect_sorted_tuples(
            mix_sources(docs_df.repartition(3), weights_df)
        )
    )
    assert copy_counts == {
        row["doc_id"]: row["copies"] for row in collect_dicts(plan_df) if row["copies"]
    }


def test_handles_edge_case_rows_at_max_rate_and_drops_unweighted_sources(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*edge_case_rows(), (8, "a b", "en", "unweighted"), (9, "", "en", "void")],
        )
    )
    mixed_df = mix_sources(
        docs_df,
        weights_table(spark, {"web": 1.0, None: 1.0, "void": 1.0}),
        Mix(total_share=3),
    )
    weighted_rows = [
        row for row in collect_dicts(docs_df) if row["source"] in ("web", None)
    ]
    assert_rows(
        mixed_df,
        [
            row
            for row in weighted_rows
            for _ in range(2 if words_of(row["text"]) else 1)
        ],
    )


def test_rounds_copy_counts_separately_for_duplicate_rows(spark):
    docs_df = documents(spark, [(1, "a b c")] * 40)
    assert (
        mix_sources(
            docs_df, weights_table(spark, {"web": 1.0}), Mix(total_share=1.25)
        ).count()
        == 50
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "a", "en", source) for source in ("é", None, "b", "B", "", "b")]
    )
    assert_rows(
        assign_cyclic_weights(docs_df, (3, 1, 2)),
        [("", 3.0), ("B", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)],
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).count() == 0
