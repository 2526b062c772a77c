"""Quality filtering with adaptive thresholds per language and source. Uses only Spark SQL, with no Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_entries,
    md5,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from playloom.functions.columns import bind_once, record
from playloom.llm.corpus import (
    WORD_PATTERN,
    repartition_if_small,
    text_or_empty,
    row_struct,
)
from playloom.operators.joins import lookup
from playloom.operators.staging import checkpoint, with_pushdown_barrier, stage

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two counts. ``least_spread`` is a floor on the interquartile range,
    so that small deviations aren't rejected in groups where nearly all documents have the same value.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.05),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.2),
    Signal("stutters", "n_stutters", "n_words", 0.06),
)


@dataclass(frozen=True)
class QualityRules:
    # The two base rules apply to every language and source.
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    # A signal may lie up to ``fence`` interquartile ranges beyond its group's quartiles.
    signals: tuple[Signal, ...] = SIGNALS
    fence: float = 3.0
    # Groups with fewer distinct texts fall back to language-level thresholds, then to corpus-level thresholds.
    min_group_texts: int = 50
    sketch_error: float = 0.01


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``failed_signals`` and ``kept`` for each input row.

    Texts are scanned once. Distinct texts that pass the base rules feed a quantile sketch per signal, ``lang`` and
    ``source``. Thresholds derived from the sketches are joined back, and a document is kept if it passes the base
    rules and all thresholds. There is no fixed rejection rate.

    Null or empty texts have no words and fail the base rules. A null language or source forms its own group. Rows
    with null IDs and duplicate rows are each evaluated. Thresholds are inclusive, and long texts are not truncated.
    Extra columns are ignored, and empty input produces empty output.
    """
    return _evaluate_rules(docs, rules).drop("content")


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    results = stage(_evaluate_rules(docs, rules).select("content", "kept"))
    rejected = results.frame.filter(~col("kept")).select("content").distinct()
    hashed_docs = docs.select(row_struct(docs), _content_hash())
    return lookup(
        hashed_docs, rejected, "content", "left_anti", keys_from=results, wide=True
    ).select("row.*")


def text_counts(text: Column, repeat_window: int = 8) -> Column:
    """Compute a struct of the ``COUNT_COLUMNS`` for a text, in O(n log n) time in the text length."""

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return record(**{name: values[name].cast("bigint") for name in COUNT_COLUMNS})

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by repeated n-grams. The exact comparison is skipped if all n-gram hashes differ."""
    starts = sequence(lit(1), size(words) - n + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, n)))
    ngrams = transform(
        starts,
        lambda start: record(text=array_join(F.slice(words, start, n), " "), at=start),
    )

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        span_lengths = transform(
            positions, lambda start, i: least(lit(n), get(positions, i + 1) - start)
        )
        return aggregate(span_lengths, lit(0), lambda total, count: total + count)

    return (
        when(size(words) <= n, 0)
        .when(size(array_distinct(hashes)) == size(words) - n + 1, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_positions),
                count_covered_words,
            )
        )
    )


def sketch_signals(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch for each ``group`` and ``signal``, as rows of ``level`` and ``count``.

    Values are assigned to logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019), so each quantile has a relative
    error of at most ``sketch_error``, and a sketch has at most a few thousand rows. Sketches are merged by summing
    their counts, so the result is independent of merge order.
    """
    values = array(
        *(
            record(signal=lit(signal.name), value=signal.value)
            for signal in rules.signals
        )
    )
    gamma = (1 + rules.sketch_error) ** 2
    value = col("value")
    level = when(value > 0, F.pow(gamma, floor(log(gamma, value) + 0.5))).otherwise(0.0)
    return (
        counts.select("group", inline(values))
        .groupBy("group", "signal", level.alias("level"))
        .count()
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each ``group`` with ``limits``, a map from signal name to its ``low`` and ``high`` thresholds."""
    scopes = {
        "group": col("group"),
        "language": struct("group.lang"),
        "corpus": col("group").isNotNull(),
    }
    scoped_sketches = checkpoint(sketches.withColumns(scopes))
    groups = stage(scoped_sketches.select(*scopes).distinct())

    def join_limits(df: DataFrame, scope: str) -> DataFrame:
        limits = _compute_iqr_fences(
            scoped_sketches,
            scope,
            1 if scope == "corpus" else rules.min_group_texts,
            rules,
        )
        return lookup(
            df, limits.toDF(scope, f"{scope}_limits"), scope, "left", keys_from=groups
        )

    most_specific_limits = coalesce(*(f"{scope}_limits" for scope in scopes))
    return reduce(join_limits, scopes, groups.frame).select(
        "group", most_specific_limits.alias("limits")
    )


def _compute_iqr_fences(
    sketches: DataFrame, scope: str, min_texts: int, rules: QualityRules
) -> DataFrame:
    """Merge the sketches for each value of ``scope`` and compute interquartile range (IQR) fences."""
    sketch_window = Window.partitionBy(scope, "signal")
    ranked = (
        sketches.groupBy(scope, "signal", "level")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "rank": F.sum("count").over(sketch_window.orderBy("level")),
                "total": F.sum("count").over(sketch_window),
            }
        )
        .filter(col("total") >= min_texts)
    )
    q1, q3 = (
        F.min(when(4 * col("rank") >= n * col("total"), col("level"))) for n in (1, 3)
    )
    min_iqr = coalesce(
        *(when(col("signal") == s.name, s.least_spread) for s in rules.signals)
    )
    margin = rules.fence * greatest(q3 - q1, min_iqr)
    limits = ranked.groupBy(scope, "signal").agg(
        record(low=q1 - margin, high=q3 + margin).alias("limit")
    )
    return limits.groupBy(scope).agg(
        map_from_entries(collect_list(struct("signal", "limit")))
    )


def _content_hash() -> Column:
    """Hash the columns that determine a document's quality result: language, source and text."""
    return unhex(md5(concat(to_json(struct("lang", "source")), text_or_empty()))).alias(
        "content"
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    counts = with_pushdown_barrier(
        counts=text_counts(text_or_empty(), rules.repeat_window)
    )
    doc_metrics = stage(
        repartition_if_small(docs)
        .select(
            "doc_id", struct("lang", "source").alias("group"), _content_hash(), counts
        )
        .select("doc_id", "group", "content", "counts.*")
        .withColumn("base_failed", base_failed)
    )
    distinct_texts = (
        doc_metrics.frame.filter(~col("base_failed")).drop("doc_id").distinct()
    )
    limits = compute_adaptive_thresholds(sketch_signals(distinct_texts, rules), rules)

    def flag_failed_signal(signal: Signal) -> Column:
        limit = col("limits")[signal.name]
        too_low = lit(signal.two_sided) & (signal.value < limit["low"])
        return when(
            ~col("base_failed") & (too_low | (signal.value > limit["high"])),
            signal.name,
        )

    return (
        lookup(doc_metrics, limits, "group", "left")
        .withColumn(
            "failed_signals",
            array_compact(array(*map(flag_failed_signal, rules.signals))),
        )
        .select("doc_id", "content", *COUNT_COLUMNS, "base_failed", "failed_signals")
        .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
    )
