"""Parse numbers from strings. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import StringType

from playloom.functions.columns import named

_NUMBER_PATTERN = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def to_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and surrounding spaces.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and hexadecimal strings.
    """
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def to_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, returning null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply before comparing or aggregating, since Spark orders NaN above every number."""
    return when(~isnan(value), value)


def coerce_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert the given string or numeric columns to doubles. Missing columns are ignored."""
    dtypes = {field.name: field.dataType for field in df.schema}

    def coerce(name: str) -> Column:
        is_string = isinstance(dtypes[name], StringType)
        return (
            to_number(named(name))
            if is_string
            else nan_to_null(named(name).cast("double"))
        )

    return df.select(
        *(
            coerce(name).alias(name) if name in columns else named(name)
            for name in dtypes
        )
    )
