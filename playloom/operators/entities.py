"""Parse entity files: tab-separated lines of type, ID, timestamp, JSON properties and optional JSON relations."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    forall,
    get,
    inline,
    lit,
    lower,
    make_valid_utf8,
    map_entries,
    map_from_arrays,
    posexplode,
    size,
    split,
    transform,
    trim,
    when,
)

from playloom.functions.columns import first_failure_reason, record
from playloom.functions.json_text import is_json, is_json_string, parse_json_object
from playloom.functions.numbers import to_integer, to_number
from playloom.operators.staging import with_pushdown_barrier

# Order matters: a file's entity type is the first entry that its name contains.
ENTITIES = ("tracks", "users", "playlist", "sessions")

UNKNOWN_TIME = "-1"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_NESTED = "nested"


def entity_from_filename(filename: Column) -> Column:
    """Infer the entity type from a filename, returning null if none matches."""
    return coalesce(
        *(when(lower(filename).contains(entity), entity) for entity in ENTITIES)
    )


def strip_lines(lines: DataFrame) -> DataFrame:
    """Trim whitespace from each ``line`` and drop blank lines. Invalid UTF-8 is replaced with U+FFFD."""
    return lines.withColumn(
        "line", btrim(make_valid_utf8("line"), lit(_WHITE_SPACE))
    ).filter(col("line") != "")


def split_lines(files: DataFrame, index_col: str | None = None) -> DataFrame:
    """Explode ``file_bytes`` into one trimmed ``line`` per row, with its zero-based index in ``index_col`` if given."""
    text = make_valid_utf8(col("file_bytes").cast("string"))
    lines = files.select(
        "*", posexplode(split(text, "\n")).alias(index_col or "_number", "line")
    )
    return strip_lines(lines.drop("file_bytes", "_number"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line``, replacing it with ``accepted, id, ts, properties, relations, reject_reason``.

    Properties and relations are kept as raw JSON. Malformed relations are set to null without rejecting the line.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    raw_id, raw_ts, properties, relations = (get("fields", i) for i in range(1, 5))
    reason = first_failure_reason(
        [
            ("fewer than four fields", size("fields") < 4),
            ("id is no integer", to_integer(raw_id).isNull()),
            ("time is no integer", to_integer(raw_ts).isNull()),
            (
                "properties are not one JSON object",
                parse_json_object(properties).isNull(),
            ),
        ]
    )
    is_valid = col("reject_reason").isNull()
    return (
        lines.select(*passthrough_cols, split("line", "\t").alias("fields"))
        .select("*", with_pushdown_barrier(reject_reason=reason))
        .select(
            *passthrough_cols,
            is_valid.alias("accepted"),
            when(is_valid, raw_id.try_cast("bigint")).alias("id"),
            when(is_valid & (raw_ts != UNKNOWN_TIME), raw_ts.try_cast("bigint")).alias(
                "ts"
            ),
            when(is_valid, properties).alias("properties"),
            when(is_valid & is_json(relations), relations).alias("relations"),
            "reject_reason",
        )
    )


def _typed_field(name: Column, text: Column, is_string: Column) -> Column:
    """Build a struct of a field's name, its text value and the narrowest data type that can represent it."""
    data_type = (
        when(is_string, "string")
        .when(text.startswith("{") | text.startswith("["), _NESTED)
        .when(text.isin("true", "false"), "boolean")
        .when(to_integer(text).isNotNull(), "bigint")
        .when(text.contains(".") & to_number(text).isNotNull(), "double")
        .otherwise("string")
    )
    return record(name=name, text=text, kind=data_type)


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["name"]
    deduped = F.filter(
        fields,
        lambda field, i: ~array_contains(
            F.slice(names, i + 2, size(names)), field["name"]
        ),
    )
    return when(size(array_distinct(names)) == size(names), fields).otherwise(deduped)


def with_fields(parsed: DataFrame) -> DataFrame:
    """Add each accepted line's non-null fields as ``cells``. ID, timestamp and relations override same-named properties."""
    properties = transform(
        map_entries(parse_json_object(col("properties"))),
        lambda entry: _typed_field(
            entry["key"], entry["value"], is_json_string(col("_typed")[entry["key"]])
        ),
    )
    relations = trim("relations")
    envelope = array(
        _typed_field(lit("id"), col("id").cast("string"), lit(False)),
        _typed_field(lit("timestamp"), col("ts").cast("string"), lit(False)),
        when(
            relations.isNotNull(),
            _typed_field(
                lit("relations"), when(relations != "null", relations), lit(False)
            ),
        ),
    )
    return (
        parsed.select(
            "*",
            with_pushdown_barrier(
                _typed=parse_json_object(col("properties"), "map<string,variant>")
            ),
        )
        .withColumn("cells", concat(properties, array_compact(envelope)))
        .withColumn(
            "cells",
            F.filter(
                _deduplicate_fields(col("cells")),
                lambda field: field["text"].isNotNull(),
            ),
        )
        .drop("_typed")
    )


def discover_columns(records: DataFrame) -> DataFrame:
    """Infer each entity's columns from the output of ``with_fields``. All-null columns are omitted.

    Each column gets the common type of its values, widening integers to doubles if needed and falling back to string.
    """
    observed_types = col("kinds")
    data_type = (
        when(
            (size(observed_types) == 1) & (observed_types[0] != _NESTED),
            observed_types[0],
        )
        .when(
            forall(observed_types, lambda dtype: dtype.isin("bigint", "double")),
            "double",
        )
        .otherwise("string")
    )
    column_stats = (
        records.select("entity", inline("cells"))
        .groupBy("entity", col("name").alias("column_name"))
        .agg(count("*").alias("filled_rows"), collect_set("kind").alias("kinds"))
    )
    entity_counts = records.groupBy("entity").agg(
        count_if("accepted").alias("total_rows")
    )
    return column_stats.join(broadcast(entity_counts), "entity").select(
        "entity",
        "column_name",
        "filled_rows",
        "total_rows",
        array_contains(observed_types, _NESTED).alias("nested"),
        data_type.alias("data_type"),
    )


def common_type(types: Collection[str]) -> str:
    """Return the widened type for a column whose type differs between loads."""
    return "double" if set(types) <= {"bigint", "double"} else "string"


def infer_entity_schemas(records: DataFrame) -> dict[str, dict[str, str]]:
    """Return a column-to-type mapping per entity, with ``id`` first and the other columns sorted by name."""
    schemas = {entity: {"id": "bigint"} for entity in ENTITIES}
    for column in sorted(discover_columns(records).collect()):
        schemas[column["entity"]][column["column_name"]] = column["data_type"]
    return schemas


def pivot_fields(
    records: DataFrame, schema: Mapping[str, str], output_names: Mapping[str, str]
) -> DataFrame:
    """Pivot ``cells`` into one typed column per ``schema`` field, named according to ``output_names``."""
    values = records.select(map_from_arrays("cells.name", "cells.text").alias("values"))
    return values.select(
        *(
            col("values")[name].cast(dtype).alias(output_names[name])
            for name, dtype in schema.items()
        )
    )
