"""Hard negative mining for embedding training: find rows with a different label that score somewhat below a positive."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc, struct

from playloom.llm.batches import Batches
from playloom.llm.blocks import block_nested_loop_join, slice_batches
from playloom.llm.embeddings import (
    TopKAccumulator,
    to_padded_matrix,
    select_valid_vectors,
)
from playloom.llm.residues import exact_inner_products
from playloom.operators.ordering import top_per_group
from playloom.operators.staging import stage

_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 128, 2048


@dataclass(frozen=True)
class Mining:
    """Parameters for hard negative mining.

    Each anchor gets up to ``positives`` positives. Each positive gets up to ``negatives`` negatives from its score
    window, which spans ``min_percent`` to ``max_percent`` of the positive's score.
    """

    positives: int = 5
    negatives: int = 10
    # Rows below the window are too easy to help training, and rows above it may be mislabelled positives.
    min_percent: int = 30
    max_percent: int = 90
    # Each component ``x`` is quantized to ``floor(scale * x)``, so scores are integers and identical across machines.
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be positive, and 0 <= min_percent <= max_percent <= 100"
            )


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: Mining = Mining()
) -> DataFrame:
    """Mine training triplets from ``vec_id``, ``embedding`` and ``label`` for the rows matching ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. A row's score is its exact integer inner product with the anchor. Positives are the top-scoring
    other rows with the anchor's label. Negatives are the top-scoring rows with a different label within each positive's
    score window. Ties are broken by ascending id. A positive scoring below zero has an empty window and yields no rows.

    Runs two block nested loop joins of the anchors against all rows, first for positives and then for negatives. Scores
    are computed with float32 matrix products modulo small primes, and only each task's top-k rows per window are
    shuffled.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector and then label. Extra columns are ignored, and
    empty input returns an empty result. Vectors large enough that a score could overflow 64 bits raise an error rather
    than produce an incorrect score.
    """
    labelled_df = embeddings.filter(col("label").isNotNull())
    vectors = select_valid_vectors(labelled_df, label=col("label"), is_anchor=is_anchor)
    candidates_df = vectors.frame.drop("is_anchor")
    anchors = stage(vectors.frame.filter("is_anchor").drop("is_anchor"))

    pair_schema = "anchor_id bigint, positive_id bigint, positive_score bigint"
    pairs_df = block_nested_loop_join(
        anchors,
        candidates_df,
        vectors.rows,
        partial(_mine_positives, mining, vectors.dimensions),
        pair_schema,
    )
    sort_keys = [desc("positive_score"), col("positive_id")]
    positives_df = (
        top_per_group(pairs_df, ["anchor_id"], sort_keys, mining.positives, "rank")
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(struct("positive_id", "positive_score")).alias("positives"))
        .select("vec_id", "positives.positive_id", "positives.positive_score")
    )

    triplet_schema = f"{pair_schema}, negative_id bigint, negative_score bigint"
    windows = stage(anchors.frame.join(positives_df, "vec_id"))
    triplets_df = block_nested_loop_join(
        windows,
        candidates_df,
        vectors.rows,
        partial(_mine_negatives, mining, vectors.dimensions),
        triplet_schema,
    )
    sort_keys = [desc("negative_score"), col("negative_id")]
    ranked_df = top_per_group(
        triplets_df, ["anchor_id", "positive_id"], sort_keys, mining.negatives, "rank"
    )
    return ranked_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


@dataclass(frozen=True)
class _LabelledVectors:
    """A batch of quantized vectors. Labels are encoded as indices into the anchors' labels, or -1 if absent."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, labels: pa.Array, mining: Mining, dimensions: int
    ) -> _LabelledVectors:
        components = np.floor(
            mining.scale
            * to_padded_matrix(batch["vector"], dimensions).astype(np.float64)
        )
        return cls(
            batch["vec_id"].to_numpy(),
            pc.index_in(batch["label"], labels).fill_null(-1).to_numpy(),
            components,
        )


def _mine_positives(
    mining: Mining, dimensions: int, held: pa.RecordBatch, streamed: Batches
) -> Iterator[tuple]:
    """Yield this task's top-k positives for each anchor.

    Anchors are grouped by label, so each group is only scored against the few candidates that share one of its labels.
    """
    to_vectors = partial(
        _LabelledVectors.of,
        labels=pc.unique(held["label"]),
        mining=mining,
        dimensions=dimensions,
    )
    anchor_groups = list(
        map(to_vectors, slice_batches([held.sort_by("label")], _ANCHORS_AT_ONCE))
    )
    accumulators = [
        TopKAccumulator(
            np.full(len(anchors.ids), np.iinfo(np.int64).min), mining.positives
        )
        for anchors in anchor_groups
    ]
    for candidates in map(to_vectors, slice_batches(streamed, _ROWS_AT_ONCE)):
        for anchors, top_k in zip(anchor_groups, accumulators):
            label_mask = np.isin(candidates.labels, anchors.labels)
            is_positive = (anchors.labels[:, None] == candidates.labels[label_mask]) & (
                anchors.ids[:, None] != candidates.ids[label_mask]
            )
            top_k.offer(
                candidates.ids[label_mask],
                exact_inner_products(
                    anchors.components, candidates.components[label_mask]
                ),
                is_positive,
            )
    for anchors, top_k in zip(anchor_groups, accumulators):
        yield anchors.ids[top_k.probes], top_k.ids, top_k.scores


class _ScoreWindow:
    """Score bounds and running top-k negatives for one positive of each anchor in a group."""

    def __init__(self, ids: np.ndarray, scores: np.ndarray, mining: Mining) -> None:
        quotient, remainder = np.divmod(scores, 100)
        self.ids, self.scores = ids, scores
        self.ceilings = (
            mining.max_percent * quotient + mining.max_percent * remainder // 100
        )
        self.best = TopKAccumulator(
            mining.min_percent * quotient
            + (mining.min_percent * remainder + 99) // 100,
            mining.negatives,
        )


def _mine_negatives(
    mining: Mining, dimensions: int, held: pa.RecordBatch, streamed: Batches
) -> Iterator[tuple]:
    """Yield this task's top-k negatives for each anchor-positive pair.

    Missing positives are padded with a score below zero, which makes their windows empty.
    """
    to_vectors = partial(
        _LabelledVectors.of,
        labels=pc.unique(held["label"]),
        mining=mining,
        dimensions=dimensions,
    )
    anchor_groups = []
    for batch in slice_batches([held], _ANCHORS_AT_ONCE):
        ids, scores = (
            to_padded_matrix(batch[column], mining.positives, -100).T
            for column in ("positive_id", "positive_score")
        )
        anchor_groups.append(
            (
                to_vectors(batch),
                [_ScoreWindow(*positive, mining) for positive in zip(ids, scores)],
            )
        )
    for candidates in map(to_vectors, slice_batches(streamed, _ROWS_AT_ONCE)):
        for anchors, windows in anchor_groups:
            scores = exact_inner_products(anchors.components, candidates.components)
            label_differs = anchors.labels[:, None] != candidates.labels
            for window in windows:
                window.best.offer(
                    candidates.ids,
                    scores,
                    label_differs & (scores <= window.ceilings[:, None]),
                )
    for anchors, windows in anchor_groups:
        for window in windows:
            anchor_idx = window.best.probes
            yield anchors.ids[anchor_idx], window.ids[anchor_idx], window.scores[
                anchor_idx
            ], window.best.ids, window.best.scores
