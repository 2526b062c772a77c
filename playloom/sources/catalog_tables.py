"""Read catalog tables with schema drift across files: added or dropped columns and conflicting column types."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Set
from functools import reduce
from itertools import groupby

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from playloom.functions.columns import named
from playloom.functions.numbers import nan_to_null
from playloom.operators.ordering import stage_with_row_number
from playloom.operators.staging import checkpoint
from playloom.session import new_temp_location
from playloom.sources.location import Location
from playloom.sources.objects import list_files, map_objects
from playloom.sources.storage import open_source
from playloom.sources.tables import SCHEMAS, read_folders, table_location

# Maximum number of file paths collected to the driver per batch.
_FILES_PER_WAVE = 20_000
# Matches hidden files, which Spark's reader ignores.
_HIDDEN_PATH_PATTERN = r"(^|/)([.]|_[^/=]*(/|$))"
# Arrow type name for a column written without any non-null values.
_NULL_TYPE = "null"


def read_catalog_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the merged schema of its files, casting known columns to their declared types.

    Undeclared columns pass through with a common type across files. Columns absent from every file are omitted
    rather than filled with nulls, which validation would flag as bad data. Values that can't be cast become null,
    and no rows are dropped. Timestamps and dates in numeric columns are converted to epoch seconds, assuming UTC if
    they have no time zone.
    """
    table = table_location(spark, data_dir, name)
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])
    }
    try:
        raw_df = spark.read.parquet(table.path, mergeSchema=True)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        return _read_with_merged_schema(table, declared_types)
    return _cast_columns(raw_df, declared_types)


def find_common_type(types: Set[DataType]) -> DataType:
    """Return a common type, widening mixed integers to long, mixed numerics to double and any other mix to string."""
    if len(types) == 1:
        return next(iter(types))
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if all(isinstance(dtype, base_type) for dtype in types):
            return widest_type
    return StringType()


def _cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    def cast_value(
        value: Column, source_type: DataType, target_type: DataType
    ) -> Column:
        if isinstance(source_type, FractionalType):
            value = (
                when(value % 1 == 0, value)
                if isinstance(target_type, IntegralType)
                else nan_to_null(value)
            )
        elif isinstance(source_type, (ArrayType, MapType, StructType)):
            value = to_json(value)
        elif isinstance(source_type, (DateType, TimestampNTZType)) and isinstance(
            target_type, NumericType
        ):
            value = (
                value.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
            ).cast("bigint")
        elif isinstance(source_type, (BinaryType, BooleanType)):
            value = value.cast("string")
        return value.try_cast(target_type)

    fields_to_cast = [
        field
        for field in df.schema
        if types.get(field.name, field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            f.name: cast_value(named(f.name), f.dataType, types[f.name])
            for f in fields_to_cast
        }
    )


def _read_footer(uri: str, object_key: str) -> Iterator[dict]:
    """Yield a Parquet file's column types, keyed by lowercase name to match Spark's case-insensitive resolution."""
    with open_source(uri) as stream:
        yield {
            "types": [
                {
                    column.name.lower(): str(column.type)
                    for column in pq.read_schema(stream)
                }
            ]
        }


def _read_with_merged_schema(
    table: Location, declared_types: Mapping[str, DataType]
) -> DataFrame:
    """Read a table whose files have conflicting column types.

    Spark's reader accepts one type per column, so files are grouped by their types for the conflicting columns, and
    each group is read and cast. Executors read the footers; the driver inspects one sample file per column and type.
    Tables with more than ``_FILES_PER_WAVE`` files are converted in batches and staged in the checkpoint directory.
    """

    def escape_path(key: str) -> str:
        return (table / re.sub(r"([*?\[\]{}\\])", r"\\\1", key)).path

    spark, key_col = table.spark, col("object_key")
    files = list_files(table).filter(
        ~key_col.rlike(_HIDDEN_PATH_PATTERN) & (col("size_bytes") > 0)
    )
    footers = checkpoint(
        map_objects(files, ["object_key"], _read_footer, "types map<string, string>")
    )
    samples = (
        footers.select(key_col, explode("types"))
        .groupBy("key", "value")
        .agg(F.min(key_col))
        .collect()
    )
    canonical_names = {}
    source_types = defaultdict(dict)
    for sample_key, sample_rows in groupby(
        sorted(samples, key=lambda row: row[2]), key=lambda row: row[2]
    ):
        arrow_types = {column: dtype for column, dtype, _ in sample_rows}
        for field in (
            f
            for f in spark.read.parquet(escape_path(sample_key)).schema
            if f.name.lower() in arrow_types
        ):
            name = canonical_names.setdefault(field.name.lower(), field.name)
            source_types[name] |= (
                {}
                if (dtype := arrow_types[name.lower()]) == _NULL_TYPE
                else {dtype: field.dataType}
            )
    target_types = {
        name: declared_types.get(name) or find_common_type(set(dtypes.values()))
        for name, dtypes in source_types.items()
    }
    untyped_cols = {
        canonical_names[column] for column, dtype, _ in samples if dtype == _NULL_TYPE
    }
    conflicting_cols = [
        name
        for name, dtypes in source_types.items()
        if name in untyped_cols or set(dtypes.values()) != {target_types[name]}
    ]

    def read_file_group(type_signature: list[str | None], keys: list[str]) -> DataFrame:
        arrow_types = dict(zip(conflicting_cols, type_signature))
        null_cols = {
            name: lit(None).cast(target_types[name])
            for name in conflicting_cols
            if arrow_types[name] == _NULL_TYPE
        }
        read_types = {
            name: source_types[name].get(arrow_types.get(name), target_types[name])
            for name in target_types
            if name not in null_cols
        }
        reader = spark.read.schema(
            StructType([StructField(*field) for field in read_types.items()])
        )
        df = _cast_columns(
            reader.option("basePath", table.path).parquet(*map(escape_path, keys)),
            target_types,
        ).withColumns(null_cols)
        return df.select(*map(named, dict.fromkeys([*target_types, *df.columns])))

    signature_col = array(
        *(col("types")[name.lower()] for name in conflicting_cols)
    ).alias("layout")
    numbered_files = stage_with_row_number(
        footers.select(signature_col, key_col), ["layout", "object_key"], "number"
    )

    def read_batch(offset: int) -> DataFrame:
        batch_files = numbered_files.frame.filter(
            col("number").between(offset + 1, offset + _FILES_PER_WAVE)
        )
        groups = batch_files.groupBy("layout").agg(collect_list(key_col)).collect()
        return reduce(
            DataFrame.unionByName, (read_file_group(*group) for group in groups)
        )

    if numbered_files.rows <= _FILES_PER_WAVE:
        return read_batch(0)
    staging_dir = new_temp_location(spark, "reconciled")
    for offset in range(0, numbered_files.rows, _FILES_PER_WAVE):
        (staging_dir / f"from-{offset}").write(batch_df := read_batch(offset))
    return read_folders(spark, [staging_dir], batch_df.schema)
