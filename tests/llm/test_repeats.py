"""Tests for repeated passage detection: suffix array deduplication, seed chaining and their shared helpers."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playloom.llm import chain_dedup, contexts, dense_seeds, seed_holders
from playloom.llm.alignment import align, compute_chain_scores, edit_distance
from playloom.llm.chain_dedup import Chaining, fuzzy_repeats
from playloom.llm.dense_seeds import RUN, find_shared_runs, hash_words
from playloom.llm.minimisers import compute_minimisers
from playloom.llm.passages import remove_passages
from playloom.llm.queries import exact_repeated_passages, fuzzy_repeated_passages
from playloom.llm.queries_sql import EXACT_REPEATED_PASSAGES
from playloom.llm.suffix_dedup import exact_repeats
from playloom.llm.words import ngram_hashes, merged, split_words
from playloom.operators.staging import stage
from tests.helpers import (
    assert_rows,
    data_dir,
    collect_dicts,
    get_executed_plan,
    run_sql,
    settings,
    read_stored_rows,
)
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    text_from,
    with_conflicting_columns,
    words_of,
)


def brute_force(rows, length):
    ngram_index = defaultdict(list)
    spans = defaultdict(list)
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in rows):
        for start in range(len(words) - length + 1):
            ngram_index[tuple(words[start : start + length])].append((doc_id, start))
    for occurrences in ngram_index.values():
        if (first_doc_id := min(occurrences)[0]) < max(occurrences)[0]:
            for doc_id, start in occurrences:
                spans[doc_id, doc_id == first_doc_id].append((start, start + length))
    return [
        (*key, *span) for key, doc_spans in spans.items() for span in merged(doc_spans)
    ]


def removed_words(passages):
    return {
        (p["doc_id"], n)
        for p in passages
        if not p["kept"]
        for n in range(p["start_word"], p["end_word"])
    }


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(words, count, rng):
    """Return a same-length copy with ``count`` substitutions, insertions or deletions at interior positions."""
    copy = list(words)
    indel_pairs = rng.randrange(count // 2 + 1)
    edit_types = rng.sample(
        [0, 2] * indel_pairs + [1] * (count - 2 * indel_pairs), count
    )
    for position, edit_type in zip(
        sorted(rng.sample(range(1, len(words) - 1), count), reverse=True), edit_types
    ):
        copy[position : position + 1] = [f"x{position}", words[position]][:edit_type]
    return copy


def make_padded_row(doc_id, *parts):
    """Build a row padded on each side with 20 words unique to the document."""
    return doc_id, text_from(
        (f"a{doc_id}.{n}" for n in range(20)),
        *parts,
        (f"z{doc_id}.{n}" for n in range(20)),
    )


@pytest.mark.parametrize("k, w", [(1, 1), (3, 5), (2, 8), (16, 35)])
def test_minimisers_match_brute_force(k, w):
    rng = random.Random(k)
    words = split_words(
        [
            " ".join(rng.choices("abc", k=count)).encode()
            for count in (0, 200, 3, k + w - 1, 90, 0)
        ]
    )
    sort_keys = (ngram_hashes(words.hashes(), k) >> 31).tolist()
    starts = [
        n
        for first, last in zip(words.bounds, words.bounds[1:])
        for n in range(first, last - k - w + 2)
    ]
    expected = sorted(
        {min(range(start, start + w), key=sort_keys.__getitem__) for start in starts}
    )
    assert compute_minimisers(words, k, w).places.tolist() == expected
    assert not len(compute_minimisers(split_words([b""]), k, w).places)


@pytest.mark.parametrize("block_rows", [23, 10_000])
def test_exact_repeats_match_brute_force_at_any_block_size(
    spark, as_if_huge, block_rows
):
    rng = random.Random(0)
    hot_phrase = random_words("hot", 14)
    rows = [
        (
            n,
            " \n".join(
                rng.choices(["a", "a\x01", "é"], [5, 2, 1], k=rng.randrange(60))
            ),
        )
        for n in range(80)
    ]
    rows += [
        (
            100 + n,
            text_from(
                random_words(n % 7, n % 4),
                hot_phrase[n % 3 :],
                random_words(n % 5, n % 6),
            ),
        )
        for n in range(120)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block_rows}):
        assert_rows(
            exact_repeats(documents(spark, rows), min_words=12, seed_words=4),
            brute_force(rows, 12),
        )


def test_exact_query_matches_sql_and_is_subset_of_fuzzy_query(spark):
    input_dir = data_dir("sf0.01")
    expected = run_sql(EXACT_REPEATED_PASSAGES, input_dir)
    assert_rows(exact_repeated_passages(spark, input_dir), expected)
    fuzzy = collect_dicts(fuzzy_repeated_passages(spark, input_dir))
    assert removed_words(expected) < removed_words(fuzzy)

    words = {
        row["doc_id"]: words_of(row["text"])
        for row in read_stored_rows(input_dir, "documents")
    }
    ngrams = {
        doc_id: list(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))
        for doc_id, tokens in words.items()
    }
    first_doc_ids = {
        ngram: doc_id
        for doc_id in sorted(ngrams, reverse=True)
        for ngram in ngrams[doc_id]
    }
    for passage in (passage for passage in fuzzy if not passage["kept"]):
        doc_id, start, end = (
            passage["doc_id"],
            passage["start_word"],
            passage["end_word"],
        )
        # One word in five may be edited, and each edit changes at most four 4-grams.
        assert (
            sum(
                first_doc_ids[ngram] == doc_id
                for ngram in ngrams[doc_id][start : end - 3]
            )
            <= 4 * (end - start) / 5
        )


@pytest.mark.parametrize("seed", range(20))
def test_chain_scores_match_quadratic_recurrence(seed):
    rng, scores = random.Random(seed), []
    anchors = sorted(
        {(rng.randrange(60), rng.randrange(60)) for _ in range(50)},
        key=lambda a: (a[0], -a[1]),
    )
    for x, y in anchors:
        candidates = (
            score - (x - a) - (y - b)
            for (a, b), score in zip(anchors, scores)
            if a < x and b < y
        )
        scores.append(15 + max([0, *candidates]))
    assert compute_chain_scores(anchors, 15)[0] == scores


def test_edit_distances_and_alignments_agree_with_levenshtein():
    rng = random.Random(0)
    for _ in range(500):
        a, b = (rng.choices("abc", k=rng.randrange(1, 25)) for _ in range(2))
        assert edit_distance(a, b, 8) == (
            distance if (distance := levenshtein(a, b)) <= 8 else None
        )
        count = min(len(a), len(b), 3)
        chain = list(
            zip(
                *(
                    sorted(rng.sample(range(len(sequence)), count))
                    for sequence in (a, b)
                )
            )
        )
        for hit in align(a, b, chain, penalty=3, patience=4):
            assert (
                levenshtein(
                    a[hit.start : hit.end], b[hit.source_start : hit.source_end]
                )
                <= hit.edits
            )
            assert 3 * hit.edits <= hit.end - hit.start


def test_detects_near_duplicates_without_false_positives(spark, as_if_huge):
    passage = random_words("passage", 200)
    shortest = random_words("shortest", 50)
    edited = [
        *replace_words(passage[:90], {20, 45, 70}),
        "new",
        "words",
        *passage[90:140],
        *passage[144:],
    ]
    rows = [
        *(
            (
                n,
                text_from(
                    random_words(n, 40),
                    shortest[n * 10 : n * 10 + 30],
                    random_words(-n - 1, 40),
                ),
            )
            for n in range(3)
        ),
        (10, text_from(random_words(10, 30), passage, random_words(11, 30))),
        (11, text_from(random_words(12, 55), edited, random_words(13, 20))),
        (12, text_from(random_words(14, 30), passage[:49], random_words(15, 30))),
        (13, text_from(reversed(passage))),
        (14, text_from(replace_words(passage, range(0, 200, 3)))),
        *((20 + n, "tick tock " * 300) for n in range(2)),
        *(
            (
                100 + n,
                text_from(random_words(100 + n, n), shortest, random_words(300 + n, 9)),
            )
            for n in range(60)
        ),
    ]
    result = collect_dicts(fuzzy_repeats(documents(spark, rows)))
    spans = sorted(
        (p["doc_id"], p["start_word"], p["end_word"]) for p in result if not p["kept"]
    )
    # Documents 115 and 145 also share the word before the passage.
    assert random_words(115, 15)[-1] == random_words(145, 45)[-1]
    assert spans == [
        (11, 55, 253),
        (21, 0, 600),
        *((100 + n, 44 if n == 45 else n, n + 50) for n in range(1, 60)),
    ]
    copy, source = (
        next(p for p in result if p["doc_id"] == doc_id) for doc_id in (11, 10)
    )
    assert (copy["source_doc_id"], copy["identity"]) == (10, pytest.approx(1 - 9 / 198))
    assert (source["kept"], source["start_word"], source["end_word"]) == (True, 30, 230)


def test_detects_short_duplicates_only_at_or_above_min_identity(spark):
    # The passages and their edits are synthetic.
    rng, rows, expected = random.Random(0), [], set()
    cases = [
        (length, length * percent // 100)
        for length in (50, 60, 75, 100)
        for percent in (5, 10, 15, 20)
    ] * 5
    pairs = [
        (words := random_words(n, length), apply_random_edits(words, edits, rng))
        for n, (length, edits) in enumerate(cases)
    ]
    pairs += [
        (
            words := random_words(500 + last, 50),
            replace_words(words, range(4, last + 1, 4)),
        )
        for last in (40, 44)
    ]
    for n, (source, copy) in enumerate(pairs):
        rows += [make_padded_row(n, source), make_padded_row(1000 + n, copy)]
        if 5 * levenshtein(source, copy) <= len(copy):
            expected.add(1000 + n)
    duplicates = collect_dicts(fuzzy_repeats(documents(spark, rows)).filter("not kept"))
    assert {p["doc_id"] for p in duplicates} == expected and len(expected) == len(
        pairs
    ) - 1
    for p in duplicates:
        assert 20 <= p["start_word"] <= p["end_word"] - 50 and p["identity"] >= 0.8
        assert p["end_word"] <= 20 + len(pairs[p["source_doc_id"]][1])


def contains_fuzzy_passage(text, source, min_words):
    """Return whether any span that starts and ends on a matching word needs at most one edit per five words."""
    matches = np.array(text)[:, None] == np.array(source)
    columns = np.arange(len(source))
    for start in range(len(text) - min_words + 1):
        edits = np.where(matches[start], 0, len(text))
        for length, row in enumerate(matches[start + 1 :], start=2):
            edits = np.minimum.accumulate(edits - columns) + columns
            diagonal = np.r_[len(text), edits[:-1]]
            if length >= min_words and (5 * diagonal[row] <= length).any():
                return True
            edits = np.minimum(diagonal + ~row, edits + 1)
    return False


@pytest.mark.parametrize("seed", range(2))
def test_flagged_documents_match_all_pairs_search(spark, seed):
    # Synthetic edits: each text copies a span of an earlier one, with up to three edits per ten words.
    rng = random.Random(seed)
    texts = [random_words(seed, 70)]
    for n in range(1, 36):
        span = rng.choice(texts)[rng.randrange(20) :][: rng.randrange(22, 50)]
        edited = apply_random_edits(span, rng.randrange(len(span) * 3 // 10 + 1), rng)
        texts.append(
            [
                *random_words(f"{seed} before {n}", 14),
                *edited,
                *random_words(f"{seed} after {n}", 14),
            ]
        )
    expected = {
        n
        for n, text in enumerate(texts)
        if any(contains_fuzzy_passage(text, source, 25) for source in texts[:n])
    }
    result = fuzzy_repeats(
        documents(spark, enumerate(map(text_from, texts))), Chaining(min_words=25)
    )
    assert {
        passage["doc_id"] for passage in collect_dicts(result.filter("not kept"))
    } == expected and 10 < len(expected) < 34


def test_detects_passage_composed_of_frequent_shorter_blocks(spark, monkeypatch):
    monkeypatch.setattr("playloom.llm.seed_holders.TILE_ROWS", 8)
    monkeypatch.setattr("playloom.llm.seed_holders._HOLDERS_AT_ONCE", 5)
    first = random_words("first", 45)
    second = random_words("second", 45)
    # The edits in document 70 are synthetic.
    overrides = {
        50: first + second,
        70: replace_words(first + second, range(4, 88, 5)),
        90: first + second,
    }
    rows = [
        make_padded_row(n, overrides.get(n, first if n % 2 else second))
        for n in range(100)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 230}):
        duplicates = collect_dicts(
            fuzzy_repeats(documents(spark, rows)).filter("not kept")
        )
    assert sorted(
        (p["doc_id"], p["start_word"], p["end_word"]) for p in duplicates
    ) == [(70, 20, 110), (90, 20, 110)]
    assert removed_words(
        collect_dicts(exact_repeats(documents(spark, rows)))
    ) < removed_words(duplicates)


def test_frequent_seed_is_shuffled_once_per_panel_in_separate_waves(spark, monkeypatch):
    def deal_out_spy(rows, key, original=seed_holders.deal_out):
        shuffle_sizes.append(rows.count())
        return original(rows, key)

    def find_candidate_pairs():
        shuffle_sizes.clear()
        anchors = seed_holders.promising_anchors(
            runs, runs, hashed_docs, tolerance, stage, exact=False
        )
        return sorted(
            (row["doc_id"], row["source_doc_id"]) for row in collect_dicts(anchors)
        )

    shuffle_sizes = []
    tolerance = Chaining().tolerance
    monkeypatch.setattr(seed_holders, "TILE_ROWS", 8)
    monkeypatch.setattr(seed_holders, "deal_out", deal_out_spy)
    rows = [
        (n, " ".join(random_words("stock", 4) + random_words(n // 2, 60)))
        for n in range(64)
    ]
    hashed_docs = stage(hash_words(documents(spark, rows), tolerance))
    seed_exprs = (
        "id as doc_id",
        "7L as seed",
        "0 as position",
        "64L as holders",
        "4 as words",
        "false as inner",
    )
    runs = stage(spark.range(64).selectExpr(*seed_exprs))
    duplicate_pairs = [(n + 1, n) for n in range(0, 64, 2)]
    assert find_candidate_pairs() == duplicate_pairs and shuffle_sizes == [64]

    monkeypatch.setattr(seed_holders, "_PANEL_BYTES", 20_000)
    monkeypatch.setattr(seed_holders, "_LEAST_WAVE_BYTES", 1)
    assert find_candidate_pairs() == duplicate_pairs and sum(
        shuffle_sizes
    ) == 3 * 64 > max(shuffle_sizes)


@pytest.fixture
def shuffled_contexts(monkeypatch):
    """Capture the rows shuffled by each comparison of documents that share a seed."""

    def deal_out_spy(rows, key, original=seed_holders.deal_out):
        shuffled_rows.append(collect_dicts(rows.select("doc_id", "position")))
        return original(rows, key)

    shuffled_rows = []
    monkeypatch.setattr(seed_holders, "deal_out", deal_out_spy)
    return shuffled_rows


def test_candidates_that_cannot_be_sources_are_pruned_before_shuffle(
    spark, shuffled_contexts
):
    # Each 4-gram of the passage first appears alone in an earlier document, so the first pass finds no alignment.
    passage = random_words("passage", 50)
    rows = [make_padded_row(n, passage[n % 47 :][:4]) for n in range(94)] + [
        make_padded_row(n, passage) for n in (100, 101)
    ]
    duplicates = collect_dicts(fuzzy_repeats(documents(spark, rows)).filter("not kept"))
    assert [
        (p["doc_id"], p["start_word"], p["end_word"], p["source_doc_id"])
        for p in duplicates
    ] == [(101, 20, 70, 100)]
    assert {row["doc_id"] for rows in shuffled_contexts for row in rows} == {100, 101}


def test_recurring_seed_is_shuffled_once_per_span_and_compared_at_every_position(
    spark, shuffled_contexts
):
    # The repeated-word runs are synthetic. They share a suffix, so the best match depends on the position in each run.
    tolerance = Chaining().tolerance
    suffix = random_words("ending", 40)
    rows = [
        make_padded_row(1, ["la"] * 70, suffix),
        make_padded_row(2, ["la"] * 20, suffix),
    ]
    hashed_docs = stage(hash_words(documents(spark, rows), tolerance))
    seeds = [
        (doc_id, 7, 20 + n, 84, 4, False)
        for doc_id, count in ((1, 67), (2, 17))
        for n in range(count)
    ]
    runs = spark.createDataFrame(
        seeds,
        "doc_id long, seed long, position int, holders long, words int, inner boolean",
    )
    query_runs = stage(runs.filter("doc_id = 2"))
    anchors = collect_dicts(
        seed_holders.promising_anchors(
            query_runs, stage(runs), hashed_docs, tolerance, stage, exact=True
        )
    )
    assert sorted(row["position"] for row in anchors if row["cost"] <= 0) == list(
        range(20, 37)
    )
    assert sorted(tuple(row.values()) for row in shuffled_contexts[0]) == [
        (1, 20),
        (1, 64),
        (2, 20),
    ]


def test_word_lookups_shuffle_requests_but_not_documents(
    spark, monkeypatch, as_if_huge
):
    def lookup_spy(*args, original=seed_holders.lookup, **kwargs):
        if "codes" in (joined := original(*args, **kwargs)).columns:
            shuffle_counts.append(
                get_executed_plan(joined).count("Exchange hashpartitioning")
            )
        return joined

    shuffle_counts = []
    passage = random_words("passage", 50)
    for module in (chain_dedup, seed_holders):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    # Each half of the passage first appears in a document that contains only that half.
    rows = [
        make_padded_row(1, passage[:26]),
        make_padded_row(2, passage[23:]),
        make_padded_row(3, passage),
        make_padded_row(4, passage),
    ]
    duplicates = collect_dicts(fuzzy_repeats(documents(spark, rows)).filter("not kept"))
    assert [(p["doc_id"], p["start_word"], p["end_word"]) for p in duplicates] == [
        (4, 20, 70)
    ]
    assert len(shuffle_counts) >= 3 and set(shuffle_counts) == {1}


def test_rebatching_keeps_one_copy_of_each_panel_in_memory():
    def generate_batches():
        for tile in (1, 2):
            yield from (
                pa.record_batch({"tile": pa.repeat(tile, 10_000)}) for _ in range(50)
            )

    def get_memory_ratio(panel):
        return (pa.total_allocated_bytes() - baseline_bytes) / panel.nbytes

    baseline_bytes = pa.total_allocated_bytes()
    assert list(
        map(
            get_memory_ratio,
            seed_holders._rebatch_at_tile_boundaries(generate_batches()),
        )
    ) == pytest.approx([1, 1], abs=0.1)


@pytest.mark.parametrize("pairs", [False, True])
def test_prefiltering_full_tile_of_similar_contexts_uses_bounded_memory(pairs):
    # Synthetic contexts: groups of near-duplicates in which every row but the first repeats an earlier one.
    rng = np.random.default_rng(0)
    rows = np.arange(2 * seed_holders.TILE_ROWS)
    context_hashes = rng.integers(
        2, 1 << 32, (len(rows) // 1024, 2, 70), np.uint32
    ).repeat(1024, axis=0)
    context_hashes[:, :, 30] = rng.integers(2, 1 << 32, (len(rows), 2))
    query_rows = rows[::4]
    tracemalloc.start()
    try:
        is_candidate = contexts.may_repeat(
            np.full_like(rows, 7),
            rows,
            context_hashes,
            query_rows,
            Chaining().tolerance,
            pairs,
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        is_candidate.tolist() == (query_rows % 1024 > 0).tolist() and peak_bytes < 60e6
    )


def test_hot_ngrams_are_distributed_across_tasks_without_changing_seeds(
    spark, monkeypatch, tmp_path
):
    def shared_spy(*args, original=dense_seeds._shared):
        (
            tmp_path / str(np.unique(args[-1]["key"], return_counts=True)[1].max())
        ).touch()
        return original(*args)

    monkeypatch.setattr(dense_seeds, "_HOT_SAMPLE", 1.0)
    monkeypatch.setattr(dense_seeds, "_shared", shared_spy)
    rows = [
        make_padded_row(
            n,
            random_words("hot", 7),
            [f"own{n}"],
            ["la"] * (n % 7),
            random_words(n // 2, 5),
        )
        for n in range(80)
    ]
    hashed_docs = stage(
        hash_words(documents(spark, rows), tolerance := Chaining().tolerance)
    )

    def collect_seed_occurrences(hot_key_rows):
        occurrences = defaultdict(list)
        with settings(spark, {"spark.playloom.hotKeyRows": hot_key_rows}):
            for doc_id, runs in sorted(
                find_shared_runs(hashed_docs, tolerance).collect()
            ):
                for position, seed, count, source, _, length in np.frombuffer(
                    runs, RUN
                ).tolist():
                    occurrences[seed].append((doc_id, position, length, count, source))
        return sorted(occurrences.values()), max(
            int(path.name) for path in tmp_path.iterdir()
        )

    (split, split_max_rows), (unsplit, unsplit_max_rows) = collect_seed_occurrences(
        20
    ), collect_seed_occurrences(1000)
    assert split == unsplit and split_max_rows <= 20 and unsplit_max_rows == 80
    assert split[0] == [(n, 20, 4, 80, 0) for n in range(80)]


def test_periodic_hot_seeds_are_aligned_without_comparing_all_occurrences(
    spark, monkeypatch
):
    def anchor_search_spy(
        runs, *args, original=chain_dedup.promising_anchors, **kwargs
    ):
        query_counts.append(runs.rows)
        return original(runs, *args, **kwargs)

    monkeypatch.setattr(dense_seeds, "_HOT_SAMPLE", 1.0)
    monkeypatch.setattr(chain_dedup, "promising_anchors", anchor_search_spy)
    # The periodic texts are synthetic. The first is too short to be a passage, and the others differ in length.
    query_counts = []
    repeats = [3, *(70 + 13 * n % 55 for n in range(30))]
    rows = [
        make_padded_row(n, ["tick", "tock"] * count) for n, count in enumerate(repeats)
    ]
    with settings(spark, {"spark.playloom.hotKeyRows": 1000}):
        duplicates = collect_dicts(
            fuzzy_repeats(documents(spark, rows)).filter("not kept")
        )
    spans = sorted((p["doc_id"], p["start_word"], p["end_word"]) for p in duplicates)
    assert spans == [
        (n, 20, 20 + 2 * count) for n, count in enumerate(repeats) if n > 1
    ]
    assert sum(query_counts) <= 2 * repeats[1]


def compute_edit_distances(matches, max_words):
    """Return edit distance tables indexed by ``[n, x, y]``.

    Each entry is the minimum number of edits to align the ``n`` words before text position ``x``,
    starting on a matching word and ending just before source position ``y``.
    """
    tables = [np.zeros(np.add(matches.shape, 1), int)]
    columns = np.arange(matches.shape[1] + 1)
    for n_words in range(max_words):
        edit_cost = 1 if n_words else 1000
        table = np.full_like(tables[0], 1000)
        table[1:] = tables[-1][:-1] + edit_cost
        table[1:, 1:] = np.minimum(
            table[1:, 1:], tables[-1][:-1, :-1] + edit_cost * ~matches
        )
        tables.append(np.minimum.accumulate(table - columns, axis=1) + columns)
    return np.array(tables)


def seeded_words(text, source, min_words, k):
    """Return the word positions of every k-mer left unedited in some passage of up to ``2 * min_words`` words."""
    matches = np.array(text)[:, None] == np.array(source)
    max_flank = 2 * min_words - k
    xs, ys = np.nonzero(
        np.all(
            [
                matches[n : len(text) - k + n + 1, n : len(source) - k + n + 1]
                for n in range(k)
            ],
            0,
        )
    )
    left_edits = compute_edit_distances(matches, max_flank)[:, xs, ys]
    right_edits = compute_edit_distances(matches[::-1, ::-1], max_flank)[
        :, len(text) - xs - k, len(source) - ys - k
    ]
    lengths = np.add.outer(range(max_flank + 1), range(max_flank + 1))[:, :, None] + k
    is_valid = (
        (5 * (left_edits[:, None] + right_edits) <= lengths)
        & (min_words <= lengths)
        & (lengths <= 2 * min_words)
    )
    return {x + n for x in xs[is_valid.any(axis=(0, 1))].tolist() for n in range(k)}


@pytest.mark.parametrize(
    "words, repeats", [("abcdef", (1, 1, 2, 5, 9, 14, 21, 40)), ("abc", (1, 1, 2))]
)
def test_removes_every_seed_found_by_all_pairs_search_in_repetitive_text(
    spark, words, repeats
):
    # The repeated-word runs are synthetic.
    rng = random.Random(words)
    params = Chaining(min_words=25)
    texts = [
        [word for word in rng.choices(words, k=70) for _ in range(rng.choice(repeats))][
            :90
        ]
        for _ in range(16)
    ]
    pairs = ((n, text, source) for n, text in enumerate(texts) for source in texts[:n])
    expected = {
        (n, x)
        for n, *pair in pairs
        for x in seeded_words(*pair, 25, params.tolerance.seed_words)
    }
    result = collect_dicts(
        fuzzy_repeats(documents(spark, enumerate(map(text_from, texts))), params)
    )
    assert (
        not expected - removed_words(result)
        and 0.1 < len(expected) / sum(map(len, texts)) < 0.9
    )
    assert {doc_id for doc_id, _ in removed_words(result)} == {
        doc_id for doc_id, _ in expected
    }


def test_alignment_extends_far_beyond_last_seed(spark):
    # Synthetic edits: two in seven words are replaced, so the flanks contain no six-word seed.
    source = random_words("far", 6060)
    copy = replace_words(
        source, {n for n in range(5, 6055) if n % 7 > 4 and not 3000 <= n < 3060}
    )
    result = fuzzy_repeats(
        documents(spark, [make_padded_row(1, source), make_padded_row(2, copy)]),
        Chaining(min_identity=0.7),
    )
    identity = pytest.approx(sum(a == b for a, b in zip(source, copy)) / 6060)
    spans = sorted(
        (p["doc_id"], p["start_word"], p["end_word"], p["identity"])
        for p in collect_dicts(result)
    )
    assert spans == [(1, 20, 6080, identity), (2, 20, 6080, identity)]


def test_common_passage_is_kept_only_in_first_document_regardless_of_seed_partitioning(
    spark,
):
    rows = [
        (
            n,
            text_from(
                random_words(n, n), random_words("common", 60), random_words(500 + n, 5)
            ),
        )
        for n in range(150)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 24}):
        duplicates = fuzzy_repeats(documents(spark, rows)).filter("not kept")
    # A few documents also share a word next to the passage.
    expected = [
        (doc_id, start, end)
        for doc_id, is_kept, start, end in brute_force(rows, 50)
        if not is_kept
    ]
    assert sorted(
        n for n, start, end in expected if start <= n and n + 60 <= end
    ) == list(range(1, 150))
    assert_rows(duplicates.select("doc_id", "start_word", "end_word"), expected)


@pytest.mark.parametrize("repeats", [exact_repeats, fuzzy_repeats])
def test_removes_only_duplicate_passages_from_edge_case_rows(spark, repeats):
    tail_copy = text_from(
        ["Begin\n"], random_words("long", 120_000)[-5000:], ["\tend."]
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *edge_case_rows(),
                (8, tail_copy),
                (9, text_from(random_words(9, 60) * 3)),
            ],
        )
    )
    rows = sorted(collect_dicts(docs), key=lambda row: row["text"] or "")
    expected = {row["doc_id"]: row for row in rows if row["doc_id"] is not None}
    expected[8] |= {"text": "Begin\n  \tend.", "n_chars": 13}
    expected[2**63 - 1] |= {"text": "", "n_chars": 0}
    assert_rows(
        remove_passages(docs, repeats(docs)),
        [*expected.values(), *(r for r in rows if r["doc_id"] is None)],
    )


@pytest.mark.parametrize("repeats", [exact_repeats, fuzzy_repeats])
def test_handles_empty_input(spark, repeats):
    assert repeats(documents(spark, [])).count() == 0
