"""Declarative row validation and the rule sets for the five catalog tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    when,
)

from playloom.functions.columns import named, record
from playloom.functions.numbers import coerce_numbers, to_number
from playloom.sources.tables import AUDIO_FEATURES


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``broken`` receives the rule's ``columns`` present in the table and flags invalid rows.

    A row passes if the predicate evaluates to null or none of the rule's columns exist.
    """

    name: str
    description: str
    columns: Sequence[str]
    broken: Callable[..., Column]

    def condition(self, available_cols: Sequence[str]) -> Column:
        present_cols = [named(name) for name in self.columns if name in available_cols]
        return (
            coalesce(self.broken(*present_cols), lit(False))
            if present_cols
            else lit(False)
        )


@dataclass(frozen=True)
class RuleSet:
    """A table's validation rules, the columns to coerce to numbers first, and the file format of its cleaned output."""

    rules: Sequence[Rule]
    numbers: Sequence[str] = ()
    file_format: str = "parquet"

    def check(self, df: DataFrame) -> DataFrame:
        """Add ``failed_rules`` (the names of violated rules, in rule order) and an ``accepted`` flag to each row."""
        violations = [(rule.name, rule.condition(df.columns)) for rule in self.rules]
        failed_rules = array(*(when(failed, name) for name, failed in violations)).cast(
            "array<string>"
        )
        any_failed = reduce(
            operator.or_, (failed for _, failed in violations), lit(False)
        )
        return coerce_numbers(df, list(self.numbers)).withColumns(
            {"failed_rules": array_compact(failed_rules), "accepted": ~any_failed}
        )

    def clean(self, df: DataFrame) -> DataFrame:
        return accepted_rows(self.check(df))


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("accepted").drop("failed_rules", "accepted")


def _all_null(*values: Column) -> Column:
    return coalesce(*values).isNull()


def _all_zero(*values: Column) -> Column:
    return reduce(operator.and_, (value == 0 for value in values))


def _any_outside_unit_range(*values: Column) -> Column:
    return reduce(operator.or_, (~value.between(0, 1) for value in values))


def _is_negative(count: Column) -> Column:
    return count < 0


def _is_non_positive(count: Column) -> Column:
    return count <= 0


def _parses_as_non_positive(count: Column) -> Column:
    return _is_non_positive(to_number(count.cast("string")))


_UNSCALED_FEATURES = [name for name in AUDIO_FEATURES if name != "tempo"]

CATALOG_RULES: Mapping[str, RuleSet] = {
    "songs": RuleSet(
        [
            Rule(
                "track_id not null",
                "A song without an id can't be matched to plays",
                ["track_id"],
                _all_null,
            ),
            Rule(
                "artist_name not null",
                "A song is shown with its artist",
                ["artist_name"],
                _all_null,
            ),
            Rule(
                "track_listens >= 0",
                "A count below zero is a recording error",
                ["track_listens"],
                _is_negative,
            ),
            Rule(
                "track_title not null",
                "A song is shown with its title",
                ["track_title"],
                _all_null,
            ),
        ],
        numbers=["track_listens"],
    ),
    "audio_features": RuleSet(
        [
            Rule(
                "no all-null rows",
                "A vector needs at least one measurement",
                AUDIO_FEATURES,
                _all_null,
            ),
            Rule(
                "no all-zero feature vectors",
                "Only a failed analysis gives all zeros",
                AUDIO_FEATURES,
                _all_zero,
            ),
            Rule(
                "features in valid range",
                "Features are shares from 0 to 1",
                _UNSCALED_FEATURES,
                _any_outside_unit_range,
            ),
            Rule(
                "tempo in valid range",
                "Tempo must have been scaled to 0..1",
                ["tempo"],
                _any_outside_unit_range,
            ),
        ],
        numbers=AUDIO_FEATURES,
        file_format="csv",
    ),
    "catalog_tracks": RuleSet(
        [
            Rule(
                "id not null",
                "A track without an id can't be matched to plays",
                ["id"],
                _all_null,
            ),
            Rule(
                "name not null",
                "A track is shown with its name",
                ["track_name"],
                _all_null,
            ),
            Rule(
                "playcount >= 0",
                "A count below zero is a recording error",
                ["playcount"],
                _is_negative,
            ),
        ],
        numbers=["playcount"],
    ),
    "listeners": RuleSet(
        [
            Rule(
                "id not null",
                "A user without an id can't be matched to plays",
                ["id"],
                _all_null,
            ),
            Rule(
                "playcount > 0",
                "Nothing can be learned from a user without plays",
                ["playcount"],
                _is_non_positive,
            ),
        ],
        numbers=["playcount"],
    ),
    "playlists": RuleSet(
        [
            Rule(
                "id not null",
                "A playlist without an id can't be told from others",
                ["id"],
                _all_null,
            ),
            Rule(
                "numtracks > 0",
                "Nothing can be learned from an empty playlist",
                ["numtracks"],
                _parses_as_non_positive,
            ),
            Rule(
                "relations not null",
                "The relations hold a playlist's owner and tracks",
                ["relations"],
                _all_null,
            ),
        ]
    ),
}

# Maps each table referenced by plays to (foreign key in plays, id column in the table).
COVERAGE_JOIN_KEYS = {
    "catalog_tracks": ("track_id", "id"),
    "audio_features": ("track_id", "track_id"),
    "listeners": ("user_id", "id"),
}


def compute_catalog_coverage(
    plays: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the distinct played ids and plays that are ``valid``, ``rejected`` or ``missing`` in each catalog table.

    Both sides are aggregated to one row per id first, so popular ids and duplicate rows cannot skew the join.
    """
    is_valid = col("valid")
    status_conditions = {
        "valid": is_valid,
        "rejected": ~is_valid,
        "missing": is_valid.isNull(),
    }

    def compute_table_coverage(table_name: str) -> DataFrame:
        foreign_key, id_col = COVERAGE_JOIN_KEYS[table_name]
        play_counts = plays.groupBy(col(foreign_key).alias("id")).count()
        validated_df = CATALOG_RULES[table_name].check(tables[table_name])
        catalog_ids = validated_df.groupBy(col(id_col).alias("id")).agg(
            F.max("accepted").alias("valid")
        )
        totals = (
            record(
                dataset=lit(table_name),
                status=lit(status),
                distinct_ids=count_if(condition),
                play_count=coalesce(F.sum(when(condition, col("count"))), lit(0)),
            )
            for status, condition in status_conditions.items()
        )
        return (
            play_counts.join(catalog_ids, "id", "left")
            .agg(array(*totals).alias("totals"))
            .select(inline("totals"))
        )

    return reduce(
        lambda left, right: left.unionByName(right), map(compute_table_coverage, tables)
    )
