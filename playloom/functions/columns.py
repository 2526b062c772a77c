"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, struct, transform, when


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def record(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def first_failure_reason(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return the reason for the first failing ``(reason, failed)`` check, or null if none fails."""
    return coalesce(*(when(failed, reason) for reason, failed in checks))
