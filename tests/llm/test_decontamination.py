import random
import re

import pytest
from pyspark.sql.functions import col, udf

from playloom.llm.automaton import SuffixAutomaton
from playloom.llm.corpus import SCHEMAS
from playloom.llm.decontamination import Limits, decontaminate, find_contamination
from playloom.llm.queries import benchmark_contamination
from playloom.llm.queries_sql import BENCHMARK_CONTAMINATION
from playloom.sources.tables import create_small_table
from tests.helpers import (
    assert_rows,
    data_dir,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.samples import (
    make_document,
    documents,
    edge_case_rows,
    random_words,
    text_from,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return create_small_table(spark, rows, SCHEMAS["benchmark"])


def brute_force(text, items, window):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    covered = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + length])
            for n in range(len(item_words) - length + 1)
            if item_words
        }
        for start in (
            n for n in range(len(words)) if tuple(words[n : n + length]) in ngrams
        ):
            covered.update(range(start, start + length))
            matched_ids.add(item_id)
    return (
        len(words),
        len(covered),
        sorted(map(str, matched_ids - {None})),
        bool(covered) and 20 * len(covered) >= len(words),
    )


@pytest.mark.parametrize("seed", range(30))
def test_suffix_automaton_finds_all_ngrams_and_longest_matches(seed):
    rng = random.Random(seed)
    items = [(n, rng.choices(range(3), k=rng.randint(0, 12))) for n in range(6)] + [
        (9, [0, 1, 2])
    ]
    substrings = {
        tuple(tokens[a:b]) for _, tokens in items for a in range(13) for b in range(13)
    }
    text = rng.choices(range(3), k=80)
    expected = set()
    for end in range(1, 81):
        longest = max(
            n for n in range(end + 1) if tuple(text[end - n : end]) in substrings
        )
        for item_id, tokens in items:
            if 0 < (n := min(5, len(tokens))) <= end and any(
                tokens[a : a + n] == text[end - n : end] for a in range(13)
            ):
                expected.add((end, n, longest, item_id))
    matches = SuffixAutomaton.of(items, 5).occurrences(text)
    assert {
        (end, n, longest, item_id)
        for end, n, longest, item_ids in matches
        for item_id in item_ids
    } == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_matches_brute_force_on_random_and_edge_case_rows(spark, block_bytes):
    rng = random.Random(1)

    def random_text(max_words):
        count = rng.randint(2, max_words)
        return "".join(
            rng.choice("aAbcdéÉ1") + rng.choice([" ", "-", ".\n", "_"])
            for _ in range(count)
        )

    items = [(n % 11, random_text(9)) for n in range(14)] + [
        (None, "d d"),
        (20, None),
        (21, "?!"),
        (22, random_words("long", 9)[8]),
    ]
    rows = [(n, random_text(150)) for n in range(100, 200)] + edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = find_contamination(
        docs_df, benchmark(spark, items), Limits(window=4, block_bytes=block_bytes)
    )
    assert_rows(
        result_df.drop("spans", "longest_match"),
        [(row[0], *brute_force(row[1], items, 4)) for row in rows],
    )


def test_multi_block_matches_single_block_with_saturated_filter_and_skew(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("playloom.llm.screening.MAX_FILTER_CELLS", 1)
    items = [(n, text_from(random_words(n, 30))) for n in range(40)] + [
        (40, "yes"),
        (41, text_from(random_words(0, 10)[-2:])),
    ]
    rows = [
        (
            n,
            text_from(
                random_words(-n, 300 * (n % 2)),
                random_words(n % 50, 10 + n % 20),
                ["Yes!"],
            ),
        )
        for n in range(1, 400)
    ]
    rows += [
        (n, text_from(random_words("copied", 400), random_words(7, 15)))
        for n in range(400, 900)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items * 2)
    for operator in (find_contamination, decontaminate):
        assert_rows(
            operator(docs_df, benchmark_df, Limits(block_bytes=100)),
            collect_sorted_tuples(operator(docs_df, benchmark_df)),
        )


def test_document_scan_count_does_not_grow_with_benchmark_size(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def generate_text_and_count(doc_id):
        rows_read.add(1)
        return text_from(random_words(doc_id, 20))

    docs_df = spark.range(8).select(
        col("id").alias("doc_id"), udf(generate_text_and_count)("id").alias("text")
    )
    benchmark_df = benchmark(
        spark, [(n, text_from(random_words(n, 20))) for n in range(5, 100)]
    )
    result_rows = collect_dicts(
        find_contamination(docs_df, benchmark_df, Limits(block_bytes=150))
    )
    assert {row["doc_id"] for row in result_rows if row["contaminated"]} == {5, 6, 7}
    assert rows_read.value <= 3 * 8


def test_drops_documents_at_coverage_threshold_and_removes_spans_below_it(spark):
    item_words = random_words("item", 30)
    rows = [
        (1, text_from(random_words(1, 247), item_words[:13])),
        (
            2,
            text_from(
                random_words(2, 124),
                map(str.upper, item_words[5:18]),
                random_words(3, 124),
            ),
        ),
        (3, text_from(item_words[:12], ["gap"], item_words[12:24])),
        (4, None),
        (5, text_from(item_words)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, [(1, text_from(item_words))])
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    cleaned_row = (
        2,
        f"{text_from(random_words(2, 124))}  {text_from(random_words(3, 124))}",
    )
    assert [row[:5] for row in collect_sorted_tuples(cleaned_df)] == [
        make_document(*row) for row in (cleaned_row, *rows[2:4])
    ]
    longest_matches = {
        row["doc_id"]: row["longest_match"]
        for row in collect_dicts(find_contamination(docs_df, benchmark_df))
    }
    assert longest_matches == {1: 13, 2: 13, 3: 0, 4: 0, 5: 30}


@pytest.mark.parametrize("limits", [Limits(), Limits(block_bytes=10)])
def test_handles_empty_inputs(spark, limits):
    assert (
        decontaminate(
            documents(spark, []), benchmark(spark, [(1, "a")]), limits
        ).count()
        == 0
    )
    for empty_items in ([], [(1, "?"), (2, None)]):
        assert_rows(
            decontaminate(
                documents(spark, [(1, "a")]), benchmark(spark, empty_items), limits
            ),
            [make_document(1, "a")],
        )


def test_benchmark_contamination_query_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_rows(
        benchmark_contamination(spark, input_dir),
        run_sql(BENCHMARK_CONTAMINATION, input_dir),
    )
