import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from playloom.llm.quality import (
    QualityRules,
    Signal,
    assess_quality,
    filter_quality,
    sketch_signals,
    text_counts,
)
from playloom.llm.queries import quality_verdicts
from playloom.sources.tables import create_small_table
from tests.helpers import (
    assert_rows,
    data_dir,
    collect_dicts,
    get_executed_plan,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_words,
    text_from,
    with_conflicting_columns,
    words_of,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * repeats > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def make_text_with_symbols(seed, interval):
    return text_from(
        word + "#" * (n % interval == 0)
        for n, word in enumerate(random_words(seed, 100))
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    repeated_words = random_words("repeat", 15)
    parts = ["a ", "a ", "b ", "a\n", "b\r\n", " \n", "<é>\t"]
    rows = (
        [(n, "".join(rng.choices(parts, k=n))) for n in range(150)]
        + edge_case_rows()
        + [(8, "a " * 50_000)]
    )
    rows += [
        (9, text_from(repeated_words, random_words(0, gap), repeated_words))
        for gap in (69, 70)
    ]
    verdicts = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows(verdicts.select(*BASE_COLUMNS), [brute_force(*row[:2]) for row in rows])
    assert not verdicts.where("base_failed and kept").count()


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, as_if_huge):
    rows = [(n, text_from(random_words(n, 100)), "en", "news") for n in range(60)]
    rows += [
        (100 + n, make_text_with_symbols(n, 2 + n % 2), "code", "forum")
        for n in range(60)
    ]
    rows += [
        (200 + n, make_text_with_symbols("copied", 2), "en", "news") for n in range(90)
    ]
    rows += [
        (300, make_text_with_symbols(0, 2), "code", "tiny"),
        (301, make_text_with_symbols(0, 2), "en", None),
        (302, make_text_with_symbols(0, 99), None, None),
    ]
    rejected = (
        assess_quality(documents(spark, rows))
        .where("not kept")
        .select("doc_id", "failed_signals")
    )
    assert_rows(rejected, [(doc_id, ["symbols"]) for doc_id in (*range(200, 290), 301)])


def test_verdicts_match_exact_quartile_reference(spark):
    rules = QualityRules(sketch_error=1e-9)
    rows = read_stored_rows(data_dir("sf0.01"), "documents")
    signals, expected = {}, []
    for row in rows:
        _, n_words, chars, symbols, dup_lines, _, failed = brute_force(
            None, text := row["text"]
        )
        if not failed:
            words, lines = words_of(text), sum(
                bool(words_of(line)) for line in text.split("\n")
            )
            adjacent_dups = sum(a == b for a, b in zip(words, words[1:]))
            uppercase = sum(map(str.isupper, text))
            ratios = (
                chars / n_words,
                symbols / n_words,
                uppercase / chars,
                dup_lines / lines,
                adjacent_dups / n_words,
            )
            signals[row["lang"], row["source"], text] = ratios
    for row in rows:
        passed = (key := (row["lang"], row["source"], row["text"])) in signals
        groups = (
            [
                values
                for other_key, values in signals.items()
                if other_key[:n] == key[:n]
            ]
            for n in (2, 1, 0)
        )
        reference_group = next(
            group for group in groups if len(group) >= rules.min_group_texts
        )
        quartiles = np.quantile(
            reference_group, [0.25, 0.75], axis=0, method="inverted_cdf"
        ).T
        for signal, value, (q1, q3) in zip(
            rules.signals, signals.get(key, ()), quartiles
        ):
            margin = rules.fence * max(q3 - q1, signal.least_spread)
            passed &= bool(
                value <= q3 + margin and (not signal.two_sided or value >= q1 - margin)
            )
        expected.append((row["doc_id"], passed))
    docs = documents(
        spark,
        [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in rows],
    )
    assert_rows(assess_quality(docs, rules).select("doc_id", "kept"), expected)


def test_sketches_merge_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(size=2000)
    rules = QualityRules(signals=(Signal("s", "v", "one", 0),))
    df = create_small_table(
        spark,
        ((n % 2, value, 1) for n, value in enumerate(values)),
        "group int, v double, one int",
    )
    merged = collect_sorted_tuples(
        sketch_signals(df, rules).groupBy("level").sum("count")
    )
    assert merged == collect_sorted_tuples(
        sketch_signals(df.withColumn("group", lit(0)), rules).select("level", "count")
    )
    assert np.allclose(
        np.repeat(*zip(*merged)), np.sort(values), rtol=rules.sketch_error, atol=0
    )


def test_filter_preserves_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    assert_rows(
        filter_quality(docs),
        [row for row in collect_dicts(docs) if len(words_of(row["text"])) >= 20],
    )
    assert filter_quality(docs.limit(0)).count() == 0


def test_text_counts_uses_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(spark.range(1).select(text_counts(col("id").cast("string")))),
    )


def test_query_agrees_with_labels(spark):
    input_dir = data_dir("sf0.01")
    verdicts = quality_verdicts(spark, input_dir)
    assert_rows(
        verdicts.select(*BASE_COLUMNS),
        [
            brute_force(r["doc_id"], r["text"])
            for r in read_stored_rows(input_dir, "documents")
        ],
    )
    predictions = dict(
        collect_sorted_tuples(
            verdicts.where("not base_failed").select("doc_id", "kept")
        )
    )
    labelled = [
        (predictions[row["doc_id"]], row["quality"])
        for row in read_stored_rows(input_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert np.mean([verdict for verdict, is_good in labelled if is_good]) > 0.99
    assert np.mean([verdict for verdict, is_good in labelled if not is_good]) < 0.05
