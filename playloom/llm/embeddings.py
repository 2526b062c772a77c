"""Helpers for embedding tables and top-k selection within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, forall, size, struct
from pyspark.sql.pandas.types import to_arrow_type


@dataclass(frozen=True)
class Vectors:
    """A DataFrame with one ``vector`` per ``vec_id``, along with its row count and maximum vector length."""

    frame: DataFrame
    rows: int
    dimensions: int


def select_valid_vectors(embeddings: DataFrame, **carried: Column) -> Vectors:
    """Select rows with a non-null ``vec_id`` and an all-finite ``embedding``, passing ``carried`` columns through.

    Rows are deduplicated by id, keeping the greatest vector. If the ids are already unique, the vectors are not
    shuffled.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"),
        col("embedding").alias("vector"),
        *(column.alias(name) for name, column in carried.items()),
    )
    id_stats = valid.groupBy("vec_id").agg(
        count("*").alias("copies"), F.max(size("vector")).alias("length")
    )
    num_ids, max_rows_per_id, dimensions = id_stats.agg(
        count("*"), F.max("copies"), F.max("length")
    ).first()
    if num_ids and max_rows_per_id > 1:
        valid = (
            valid.groupBy("vec_id")
            .agg(F.max(struct("vector", *carried)).alias("row"))
            .select("vec_id", "row.*")
        )
    return Vectors(valid, num_ids, dimensions or 1)


def to_padded_matrix(
    lists: pa.ListArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Return a matrix with one row per list, padded to ``width``. No list may be longer than ``width``."""
    values = lists.flatten().to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.full((len(lists), width), fill_value, values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def vector_field(df: DataFrame, width: int) -> tuple:
    """Return the NumPy structured dtype field for the ``vector`` column, preserving its precision."""
    return (
        "vector",
        to_arrow_type(df.schema["vector"].dataType.elementType).to_pandas_dtype(),
        (width,),
    )


def to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 0-based ranks of each group's top ``k`` entries, by descending score then ascending id."""
    sort_keys = groups * len(scores) - np.unique(scores, return_inverse=True)[1]
    order = np.argsort(sort_keys)
    if not np.diff(sort_keys[order]).all():
        order = np.lexsort((ids, sort_keys))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    ranks = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return order[ranks < k], ranks[ranks < k]


class TopKAccumulator:
    """Tracks the running top ``k`` entries for each query, among those that meet its score threshold."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self._floors, self._k = thresholds.copy(), k
        self.probes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = thresholds[:0]

    def offer(
        self, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray | bool = True
    ) -> None:
        """Merge candidates into the top ``k``. ``scores`` has a row per query and a column per id.

        A query's threshold rises once it has ``k`` entries, so few candidates need sorting.
        """
        thresholds, k = self._floors, self._k
        is_candidate = eligible & (scores >= thresholds[:, None])
        if len(
            overflow_rows := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
        ):
            masked_scores = np.where(
                is_candidate[overflow_rows],
                scores[overflow_rows],
                thresholds[overflow_rows, None],
            )
            thresholds[overflow_rows] = np.partition(masked_scores, -k, axis=1)[:, -k]
            is_candidate[overflow_rows] &= (
                masked_scores >= thresholds[overflow_rows, None]
            )
        rows, columns = np.nonzero(is_candidate)
        entries = (
            np.r_[self.probes, rows],
            np.r_[self.ids, ids[columns]],
            np.r_[self.scores, scores[rows, columns]],
        )
        top_idx, ranks = top_k_per_group(*entries, k)
        self.probes, self.ids, self.scores = (values[top_idx] for values in entries)
        thresholds[self.probes[ranks == k - 1]] = self.scores[ranks == k - 1]
