"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

The sampling rates meet each source's target word count while minimising the relative entropy to a baseline of sampling
every document once. They are ``min(max_rate, exp(tilt * size))``, where ``tilt`` is the Lagrange multiplier of the
source's constraint. Downsampling therefore drops long documents first and upsampling repeats them first, which affects
as few documents as the target allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from playloom.llm.batches import Batches, map_records
from playloom.llm.corpus import WORD_PATTERN, text_or_empty, with_random_draws
from playloom.operators.joins import lookup
from playloom.operators.ordering import with_row_number, running_count
from playloom.operators.staging import Staged, checkpoint, stage

_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Mix:
    """The mix has ``total_share`` times the corpus word count, with at most ``max_rate`` copies of any document."""

    total_share: float = 1.0
    max_rate: int = 2
    seed: int = 0
    # Newton's method stops once each source is within this relative error of its target; rounding absorbs the residual.
    tolerance: float = 1e-5


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    weight = lit([float(value) for value in weights])[
        (col("number") - 1) % len(weights)
    ]
    return with_row_number(sources, ["unnamed", "source"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(docs: DataFrame, weights: DataFrame, params: Mix = Mix()) -> DataFrame:
    """Compute the number of copies of each row in the mix, given a table of ``source`` and ``weight``.

    Returns ``doc_id``, ``source``, ``size`` in words, the ``source_size`` and ``target`` of its source, its sampling
    ``rate``, and ``copies``, which is the rate rounded up or down. The total is allocated to sources by weight; each
    target is capped at ``max_rate`` times the source's size, and the excess is redistributed to the others. A source's
    sampled word count differs from its target by at most half its longest document, and usually by less than a short
    one.

    The result doesn't depend on partitioning. Null is treated as its own source, and a source without a positive weight
    gets no copies. A null or empty text has size 0 and is sampled once if its source has a nonzero target. Null ids and
    duplicate rows are treated as ordinary documents, and ties in size are broken by a seeded hash. Long texts are never
    split or truncated. Extra columns are ignored, and empty input returns no rows.
    """
    doc_sizes = stage(
        _with_sizes(docs, params).select(
            "row.doc_id", "row.source", "key", "size", "draw"
        )
    )
    plan = _with_copy_counts(doc_sizes.frame, doc_sizes, weights, params)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, weights: DataFrame, params: Mix = Mix()) -> DataFrame:
    """Resample rows according to the copy counts from ``plan_mix``, preserving all columns."""
    rows = _with_sizes(docs, params)
    plan = _with_copy_counts(rows, stage(rows.drop("row")), weights, params)
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _source_key(source_col: str) -> Column:
    """Build a non-null join key from the source column."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit("")).alias(
        "key"
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and rounding is reproducible across runs."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _with_sizes(docs: DataFrame, params: Mix) -> DataFrame:
    size = regexp_count(text_or_empty("row.text"), lit(WORD_PATTERN)).cast("bigint")
    return with_random_draws(docs, params.seed).select(
        "row", _source_key("row.source"), size.alias("size"), "draw"
    )


def _with_copy_counts(
    rows: DataFrame, doc_sizes: Staged, weights: DataFrame, params: Mix
) -> DataFrame:
    """Add ``copies``. Documents in a (source, size) stratum share a rate, so the solver uses one row per stratum."""
    strata = stage(doc_sizes.frame.groupBy("key", "size").count())
    sources = _solve_tilts(
        strata, _compute_source_targets(strata.frame, weights, params), params
    )
    rates = lookup(strata, sources, "key").withColumn("rate", _sampling_rate(params))
    copy_counts = stage(_round_copy_counts(rates))

    # Within a stratum, the documents with the smallest random draws get the extra copies.
    extra_copies = copy_counts.frame.filter(col("extra") > 0).select(
        "key", "size", "extra"
    )
    members = lookup(
        doc_sizes.frame.select("key", "size", "draw"),
        extra_copies,
        ["key", "size"],
        keys_from=doc_sizes,
    )
    ranked = running_count(
        members.withColumn("class", struct("key", "size")), "class", ["draw"], "rank"
    )
    cutoffs = ranked.filter(col("rank") == col("extra")).select(
        "key", "size", col("draw").alias("cutoff")
    )
    stratum_plan = copy_counts.frame.join(cutoffs, ["key", "size"], "left")
    joined = lookup(rows, stratum_plan, ["key", "size"], keys_from=doc_sizes, wide=True)
    return joined.withColumn(
        "copies", col("each") + when(col("draw") <= col("cutoff"), 1).otherwise(0)
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, params: Mix
) -> DataFrame:
    """Compute each source's size stats and ``target``, raising words per unit weight until the total is allocated."""
    size = col("size")
    word_count = col("size") * col("count")
    sources = checkpoint(
        strata.groupBy("key")
        .agg(
            F.sum(word_count).alias("source_size"),
            F.min(when(size > 0, size)).alias("shortest"),
            try_divide(
                _exact_sum(word_count.cast("double") * size), F.sum(word_count)
            ).alias("typical"),
            F.max(size).alias("longest"),
        )
        .join(
            weights.groupBy(_source_key("source")).agg(F.max("weight").alias("weight")),
            "key",
            "left",
        )
        .withColumn(
            "weight", greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
        )
    )
    weight = col("weight")
    max_target = col("source_size") * params.max_rate
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (max_target <= scale * weight)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, max_target)),
            _exact_sum(when(~is_capped, weight)),
        )
        corpus_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        if (
            not uncapped_weight
            or (
                next_scale := (params.total_share * corpus_words - capped_words)
                / uncapped_weight
            )
            <= scale
        ):
            return sources.withColumn(
                "target", least(scale * weight, max_target.cast("double"))
            )
        scale = next_scale


def _sampling_rate(params: Mix) -> Column:
    target = col("target")
    exponent = col("tilt") * col("size")
    is_capped = (target >= col("source_size") * params.max_rate) | (
        exponent >= math.log(params.max_rate)
    )
    return (
        when(target == 0, 0.0)
        .when(col("size") == 0, 1.0)
        .when(is_capped, float(params.max_rate))
        .otherwise(exp(exponent))
    )


def _solve_tilts(strata: Staged, sources: DataFrame, params: Mix) -> Staged:
    """Minimise the convex dual by Newton's method, for all sources at once.

    Each step is one aggregation: the gradient is the expected word count minus the target, and the Hessian is diagonal.
    Falls back to bisection when a Newton step would leave the interval that brackets the solution.
    """
    tilt, target, low, high, shortfall = map(
        col, ("tilt", "target", "low", "high", "shortfall")
    )
    log_ratio = log(try_divide(target, "source_size"))
    bounds = try_divide(log_ratio, "shortest"), try_divide(log_ratio, "longest")
    initial_values = {
        "tilt": try_divide(log_ratio, "typical"),
        "low": least(*bounds),
        "high": greatest(*bounds),
    }
    state_cols = ["key", "source_size", "target", *initial_values]
    state = stage(sources.withColumns(initial_values).select(state_cols))

    expected_words = _sampling_rate(params) * col("size") * col("count")
    slope = when(_sampling_rate(params) < params.max_rate, expected_words * col("size"))
    converged = F.abs(shortfall) <= greatest(params.tolerance * target, lit(0.01))
    newton_tilt = tilt + try_divide(shortfall, "slope")
    next_tilt = when(converged, tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    for _ in range(_MAX_NEWTON_STEPS):
        observation = Observation()
        state = stage(
            lookup(strata, state, "key")
            .groupBy(state_cols)
            .agg(
                (target - _exact_sum(expected_words)).alias("shortfall"),
                _exact_sum(slope).alias("slope"),
            )
            .withColumn("low", when(shortfall > 0, tilt).otherwise(low))
            .withColumn("high", when(shortfall < 0, tilt).otherwise(high))
            .withColumn("tilt", next_tilt.otherwise(signum(low) * sqrt(low * high)))
            .observe(observation, count_if(~converged).alias("open"))
        )
        if not observation.get["open"]:
            return state
    raise ArithmeticError(
        f"the rates of {observation.get['open']} sources did not converge"
    )


def _round_copy_counts(rates: DataFrame) -> DataFrame:
    """Compute each stratum's base copies per document (``each``) and how many documents get one more (``extra``).

    Uses error diffusion: a source's strata are rounded in descending order of document size, and the rounding error,
    in words, is carried over to the next stratum.
    """
    passthrough_cols = ["key", "size", "source_size", "target", "rate"]

    def diffuse_rounding_error(batches: Batches) -> Iterator[tuple]:
        current_source, residual = None, 0.0
        for row in (row for batch in batches for row in batch.to_pylist()):
            size = row["size"]
            rate = row["rate"]
            count = row["count"]
            if row["key"] != current_source:
                current_source = row["key"]
                residual = row["shortfall"]
            desired_copies = round(count * rate + residual / max(size, 1))
            copies = min(
                max(desired_copies, count * math.floor(rate)), count * math.ceil(rate)
            )
            residual += (count * rate - copies) * size
            yield *(row[name] for name in passthrough_cols), *divmod(copies, count)

    sorted_rates = (
        rates.select(*passthrough_cols, "count", "shortfall")
        .repartition("key")
        .sortWithinPartitions("key", desc("size"))
    )
    schema = "key string, size bigint, source_size bigint, target double, rate double, each int, extra bigint"
    return map_records(sorted_rates, diffuse_rounding_error, schema)
