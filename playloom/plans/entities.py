"""Ingest tar archives of entity files into one table per entity, and upsert the latest record per id into a catalog.

Each run loads the unprocessed archives in groups, so an interruption loses at most one group's work.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.types import DataType, StructField, StructType

from playloom.config import Run
from playloom.functions.columns import named
from playloom.operators.entities import (
    ENTITIES,
    common_type,
    entity_from_filename,
    parse_lines,
    split_lines,
    infer_entity_schemas,
    pivot_fields,
    with_fields,
)
from playloom.operators.joins import lookup
from playloom.operators.staging import checkpoint, stage
from playloom.session import run_in_parallel
from playloom.sources.archives import TAR_SUFFIX, entity_file_blocks
from playloom.sources.deliveries import (
    LOADED_OBJECTS_TABLE,
    read_completed_loads,
    group_new_objects,
    iter_pending_groups,
    resolve_column_names,
)
from playloom.sources.keyed_table import KeyedTable, LoadLog
from playloom.sources.location import Location
from playloom.sources.objects import filter_by_suffix
from playloom.sources.tables import read_folders

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000

_FILE_KEYS = ["object_key", "member", "entity"]
_SOURCES_SCHEMA = (
    "object_key string, member string, entity string, accepted bigint, rejected bigint"
)
_CATALOG_SCHEMA = (
    "entity string, id bigint, modified_at timestamp, object_key string, ts bigint, properties string, "
    "relations string, line_count bigint"
)


def _loads(root: Location) -> LoadLog:
    return LoadLog(root / "processed/entities")


def _table(root: Location, entity: str) -> Location:
    return _loads(root).folder / entity


def _extract_entity_files(archives: DataFrame, report_location: Location) -> DataFrame:
    """Return the file blocks of known entities. Unreadable archives are reported at ``report_location``."""
    blocks, unreadable = entity_file_blocks(archives)
    if unreadable is not None:
        logger.warning(
            "%d archives are unreadable; see %s",
            report_location.write(unreadable, "json"),
            report_location,
        )
    return blocks.withColumn("entity", entity_from_filename(col("member"))).filter(
        col("entity").isNotNull()
    )


def _load(
    archives: DataFrame,
    object_keys: DataFrame,
    root: Location,
    run: Run,
    rows_per_file: int,
) -> None:
    load_log = _loads(root)
    observation = Observation()
    load_id = load_log.next_number()
    previous_stats = (load_log.latest() or {}).get("entities", {})
    files = _extract_entity_files(
        archives, load_log.location(load_id) / "unreadable_archives"
    )
    parsed = with_fields(
        parse_lines(split_lines(files.select(*_FILE_KEYS, "file_bytes")))
    )
    reject_counts = (
        count_if((col("entity") == entity) & ~col("accepted")).alias(entity)
        for entity in ENTITIES
    )
    records = checkpoint(
        parsed.select(*_FILE_KEYS, "accepted", "cells").observe(
            observation, *reject_counts
        )
    )
    schemas = infer_entity_schemas(records)
    # Union with the file keys so that files containing only blank lines are still listed.
    source_counts = (
        records.unionByName(files.select(_FILE_KEYS), allowMissingColumns=True)
        .groupBy(_FILE_KEYS)
        .agg(
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("rejected"),
        )
    )

    def write_entity(entity: str) -> dict:
        """Write the entity's partition for this load. Return its column types and the cumulative names and counts."""
        previous = previous_stats.get(
            entity, {"stored": {}, "accepted": 0, "rejected": 0}
        )
        column_map = resolve_column_names(schemas[entity], previous["stored"], ["load"])
        df = pivot_fields(
            records.filter((col("entity") == entity) & col("accepted")),
            schemas[entity],
            column_map,
        )
        accepted = (_table(root, entity) / f"load={load_id}").write(
            df, maxRecordsPerFile=rows_per_file
        )
        counts = {
            "accepted": previous["accepted"] + accepted,
            "rejected": previous["rejected"] + observation.get[entity],
        }
        return {
            "table": _table(root, entity).path,
            **counts,
            "stored": column_map,
            "types": schemas[entity],
        }

    *entity_stats, source_file_count, _ = run_in_parallel(
        root.spark,
        [
            *(partial(write_entity, entity) for entity in ENTITIES),
            lambda: (load_log.location(load_id) / "sources").write(
                source_counts, "json"
            ),
            lambda: (load_log.location(load_id) / LOADED_OBJECTS_TABLE).write(
                object_keys
            ),
        ],
    )
    lineage = {
        "source_files": source_file_count,
        "sources": (load_log.location(load_id) / "sources").path,
    }
    load_log.record(
        load_id, **run.stamp(), **lineage, entities=dict(zip(ENTITIES, entity_stats))
    )


def ingest_entities(
    objects: DataFrame, root: Location, run: Run, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Append records from archives not yet loaded into ``root`` to the entity tables, then write the manifest."""
    load_log = _loads(root)
    for archives, object_keys in iter_pending_groups(
        filter_by_suffix(objects, TAR_SUFFIX), load_log
    ):
        _load(archives, object_keys.frame, root, run, rows_per_file)
    if not load_log.next_number():
        empty_df = filter_by_suffix(objects, TAR_SUFFIX)
        _load(empty_df, empty_df.select("object_key"), root, run, rows_per_file)
    if (
        manifest_location := load_log.folder / "manifest.json"
    ).read_json() != load_log.latest():
        manifest_location.write_json(load_log.latest())


def read_entity(root: Location, entity: str) -> DataFrame:
    """Read an entity's records from all loads, widening each property column to a type common to every load."""
    load_log = _loads(root)
    partitions_by_schema = defaultdict(list)
    dtypes = defaultdict(set)
    if (latest := load_log.latest()) is None:
        raise FileNotFoundError(f"entity {entity!r} has not been ingested into {root}")
    column_map = latest["entities"][entity]["stored"]
    for load_id in range(latest["load"] + 1):
        fields = tuple(
            (column_map[name], dtype)
            for name, dtype in load_log.facts(load_id)["entities"][entity][
                "types"
            ].items()
        )
        partitions_by_schema[fields].append(_table(root, entity) / f"load={load_id}")
        for name, dtype in fields:
            dtypes[name].add(dtype)

    def read_partitions(fields: tuple) -> DataFrame:
        schema = StructType(
            [StructField(name, DataType.fromDDL(dtype)) for name, dtype in fields]
        )
        casts = {
            name: named(name).cast(common_type(dtypes[name]))
            for name in schema.names
            if len(dtypes[name]) > 1
        }
        return read_folders(
            root.spark, partitions_by_schema[fields], schema
        ).withColumns(casts)

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(read_partitions, partitions_by_schema),
    )


def read_sources(root: Location) -> DataFrame:
    """Read the accepted and rejected line counts for each entity source file."""
    return read_completed_loads(_loads(root), "sources", _SOURCES_SCHEMA, "json")


def entity_catalog(root: Location) -> KeyedTable:
    return KeyedTable(root / "processed/catalog", _CATALOG_SCHEMA, ["entity", "id"])


def refresh_catalog(objects: DataFrame, root: Location) -> None:
    """Update each id's latest record and line count from archives not yet loaded into the catalog.

    The latest record is the id's last line in the most recently modified archive, so archives may arrive in any order.
    The same upsert marks the archives as processed, so an interrupted load neither loses nor double-counts a line.
    """
    catalog = entity_catalog(root)
    loaded_key_tables = [
        catalog.folder / f"deliveries/{delivery_id}" / LOADED_OBJECTS_TABLE
        for delivery_id in range(catalog.notes().get("deliveries", 0))
    ]
    for delivery_id, (archives, object_keys) in enumerate(
        group_new_objects(filter_by_suffix(objects, TAR_SUFFIX), loaded_key_tables),
        len(loaded_key_tables),
    ):
        _upsert_catalog(catalog, archives, object_keys.frame, delivery_id)


def _upsert_catalog(
    catalog: KeyedTable, archives: DataFrame, object_keys: DataFrame, delivery_id: int
) -> None:
    def get_latest_records(df: DataFrame, *position_columns: str) -> DataFrame:
        latest_line = F.max(
            struct(
                "modified_at",
                "object_key",
                *position_columns,
                "ts",
                "properties",
                "relations",
            )
        ).alias("line")
        latest_records = df.groupBy(*catalog.keys).agg(
            latest_line, F.sum("line_count").alias("line_count")
        )
        return latest_records.select(*catalog.keys, "line.*", "line_count").drop(
            *position_columns
        )

    folder = catalog.folder / f"deliveries/{delivery_id}"
    files = _extract_entity_files(archives, folder / "unreadable_archives")
    files_with_mtime = lookup(
        files, archives.select("object_key", "modified_at"), "object_key"
    )
    accepted = (
        parse_lines(split_lines(files_with_mtime, "line_no"))
        .filter("accepted")
        .withColumn("line_count", lit(1))
    )
    incoming = checkpoint(get_latest_records(accepted, "member", "block_no", "line_no"))
    existing = catalog.rows_of(stage(incoming.select(*catalog.keys)))
    (folder / LOADED_OBJECTS_TABLE).write(object_keys)
    catalog.upsert(
        get_latest_records(incoming.unionByName(existing)), deliveries=delivery_id + 1
    )
