"""Column expressions for play ratios, the fraction of a track that was played."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    greatest,
    least,
    lit,
    size,
    when,
)

from playloom.config import SKIP_RATIO
from playloom.functions.numbers import nan_to_null


def is_skip(ratio: Column, threshold: float = SKIP_RATIO) -> Column:
    """Check whether a play was skipped. A null or NaN ratio does not count as a skip."""
    return coalesce(ratio <= threshold, lit(False))


def clean_ratio(ratio: Column) -> Column:
    """Prepare a ratio for model input by clipping it to [0, 1] and imputing 1 for null or NaN."""
    return least(greatest(coalesce(nan_to_null(ratio), lit(1.0)), lit(0.0)), lit(1.0))


def repair_ratios(track_ids: Column, ratios: Column) -> Column:
    """Return the ratios if there is one per track; otherwise default every track to 1.0 (fully played)."""
    num_tracks = size(track_ids)
    return when(size(ratios) == num_tracks, ratios).otherwise(
        array_repeat(lit(1.0), num_tracks)
    )


def drop_missing_ratios(ratios: Column) -> Column:
    """Remove null and NaN elements from an array of ratios."""
    return F.filter(ratios, lambda ratio: nan_to_null(ratio).isNotNull())
