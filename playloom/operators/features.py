"""Song feature preparation: column selection, numeric casting and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, when

from playloom.functions.columns import named, record
from playloom.functions.numbers import coerce_numbers, to_number
from playloom.operators.staging import with_pushdown_barrier
from playloom.sources.tables import AUDIO_FEATURES, create_small_table

# A measurement column is a feature if its name contains one of these keywords.
FEATURE_KEYWORDS = (
    "tempo",
    "loudness",
    "key",
    "mode",
    "energy",
    "danceability",
    "chroma",
    "mfcc",
    "spectral",
)
MAX_KEYWORD_FEATURES = 20
MIN_NAMED_FEATURES = 6


def find_keyword_columns(
    columns: Sequence[str],
    keywords: Sequence[str] = FEATURE_KEYWORDS,
    limit: int = MAX_KEYWORD_FEATURES,
) -> list[str]:
    return [
        name for name in columns if any(keyword in name.lower() for keyword in keywords)
    ][:limit]


def drop_sparse_rows(
    df: DataFrame, features: Sequence[str], min_non_null: int
) -> DataFrame:
    """Coerce the features to numbers and keep rows with at least ``min_non_null`` non-null features."""
    other_cols = [named(name) for name in df.columns if name not in features]
    numeric_df = coerce_numbers(df, list(features)).select(
        *other_cols, with_pushdown_barrier(**{n: named(n) for n in features})
    )
    return numeric_df.filter(
        sum(named(name).isNotNull().cast("int") for name in features) >= min_non_null
    )


def min_max_scale(
    df: DataFrame, features: Sequence[str], when_constant: float | None
) -> DataFrame:
    """Scale features to [0, 1]. Constant or all-null features are set to ``when_constant`` in every row.

    All bounds are computed in a single aggregation and inlined into the query plan as literals.
    """
    bounds = df.agg(
        *(array(F.min(named(name)), F.max(named(name))) for name in features)
    ).first()

    def scale(value: Column, low: float | None, high: float | None) -> Column:
        if low == high:
            return lit(when_constant).cast("double")
        if math.isinf(high - low):
            return scale(value / 2, low / 2, high / 2)
        return (value - low) / (high - low)

    scaled = {
        name: scale(named(name), *min_max).alias(name)
        for name, min_max in zip(features, bounds)
    }
    return df.select(
        *(scaled[name] if name in scaled else named(name) for name in df.columns)
    )


def keyword_features(
    songs: DataFrame, carried: Sequence[str] = ("track_id",)
) -> DataFrame:
    """Return the ``carried`` columns and scaled keyword features for songs with at least half of those features."""
    features = find_keyword_columns(
        [name for name in songs.columns if name not in carried]
    )
    if not features:
        raise ValueError("no column of the song sheet is named after an audio feature")
    filtered = drop_sparse_rows(
        songs.select(*carried, *map(named, features)),
        features,
        max(1, len(features) // 2),
    )
    return min_max_scale(filtered, features, when_constant=0.0)


def named_features(
    songs: DataFrame, carried: Sequence[str] = ("track_id",)
) -> DataFrame:
    """Select the eight columns whose names contain ``audio_features`` and map them to ``AUDIO_FEATURES`` by position.

    Only tempo is scaled; the other features are expected to be in [0, 1] already.
    """
    source_cols = find_keyword_columns(
        songs.columns, ["audio_features"], len(AUDIO_FEATURES)
    )
    if len(source_cols) < len(AUDIO_FEATURES):
        raise ValueError(
            f"the song sheet has only {len(source_cols)} of the {len(AUDIO_FEATURES)} audio features"
        )
    renamed = songs.select(
        *carried,
        *(
            named(column).alias(name)
            for column, name in zip(source_cols, AUDIO_FEATURES)
        ),
    )
    return min_max_scale(
        drop_sparse_rows(renamed, AUDIO_FEATURES, MIN_NAMED_FEATURES),
        ["tempo"],
        when_constant=None,
    )


def profile_measurements(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each text column: null, unparseable and numeric counts, min, max, mean and whether it can be scaled."""
    fields = array(
        *(
            record(column_name=lit(name), text=named(name).cast("string"))
            for name in columns
        )
    )
    column_stats = (
        df.select(inline(fields))
        .withColumn("value", to_number(col("text")))
        .groupBy("column_name")
        .agg(
            (count("*") - count("text")).alias("null_cells"),
            (count("text") - count("value")).alias("unreadable_cells"),
            count("value").alias("number_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )
    status = when(col("number_cells") == 0, "empty").when(
        col("min_value") == col("max_value"), "constant"
    )
    return (
        create_small_table(df.sparkSession, zip(columns), "column_name string")
        .join(column_stats, "column_name", "left")
        .fillna(0, ["null_cells", "unreadable_cells", "number_cells"])
        .withColumn("verdict", status.otherwise("usable"))
    )
