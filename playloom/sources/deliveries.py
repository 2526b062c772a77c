"""Incremental loading of raw files: restarts skip completed loads and later runs pick up new files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playloom.operators.joins import lookup
from playloom.operators.packing import estimate_file_cost, pack
from playloom.operators.staging import Staged, checkpoint, stage
from playloom.sources.keyed_table import LoadLog
from playloom.sources.location import Location
from playloom.sources.tables import read_folders

# Manifest table that lists the files ingested by a load.
LOADED_OBJECTS_TABLE = "objects"

# Spark config key for the raw input bytes per load, which bounds the work redone after an interruption. The default
# keeps every core busy for a few minutes.
LOAD_BYTES_CONF = "spark.playloom.loadBytes"
_LOAD_BYTES_PER_CORE = 1 << 30

LoadGroup = tuple[DataFrame, Staged]
"""The objects in one load, paired with their staged keys."""


def read_completed_loads(
    load_log: LoadLog, table_name: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the given table across all completed loads."""
    folders = [
        load_log.location(number) / table_name
        for number in range(load_log.next_number())
    ]
    return read_folders(load_log.folder.spark, folders, schema, file_format)


def group_new_objects(
    objects: DataFrame, manifests: Sequence[Location]
) -> Iterator[LoadGroup]:
    """Yield objects whose keys are not in any manifest, in groups of roughly equal byte size, one group per load."""
    spark = objects.sparkSession
    keys = objects.select("object_key", "size_bytes")
    observation = Observation()
    if manifests:
        keys = keys.join(
            read_folders(spark, manifests, "object_key string"),
            "object_key",
            "left_anti",
        )
    pending = stage(
        keys.observe(observation, F.sum(estimate_file_cost()).alias("bytes"))
    )
    max_bytes = int(
        spark.conf.get(LOAD_BYTES_CONF, None)
        or _LOAD_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if pending.rows and observation.get["bytes"] <= max_bytes:
        yield _filter_by_keys(objects, pending) if manifests else (objects, pending)
    elif pending.rows:
        packed_df, num_groups = pack(pending.frame, max_bytes)
        packed_df = checkpoint(packed_df)
        for group_id in range(num_groups):
            if (
                group_keys := stage(
                    packed_df.filter(col("group") == group_id).drop("group")
                )
            ).rows:
                yield _filter_by_keys(objects, group_keys)


def iter_pending_groups(objects: DataFrame, load_log: LoadLog) -> Iterator[LoadGroup]:
    """Yield the groups that have not been loaded yet, first retrying any interrupted load with its original files.

    The caller must record each load before requesting the next group.
    """
    pending_manifest = load_log.location(load_log.next_number()) / LOADED_OBJECTS_TABLE
    if (pending_manifest / "_SUCCESS").exists():
        keys = objects.select("object_key", "size_bytes").join(
            pending_manifest.read("object_key string"), "object_key", "semi"
        )
        if (retry_keys := stage(keys)).rows:
            yield _filter_by_keys(objects, retry_keys)
    yield from group_new_objects(
        objects,
        [
            load_log.location(number) / LOADED_OBJECTS_TABLE
            for number in range(load_log.next_number())
        ],
    )


def _filter_by_keys(objects: DataFrame, keys: Staged) -> LoadGroup:
    return (
        lookup(objects, keys, "object_key", "left_semi", skewed=False, wide=True),
        keys,
    )


def resolve_column_names(
    names: Iterable[str], existing: Mapping[str, str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Map source column names to unique stored names, preserving the ``existing`` mappings from previous loads.

    Spark can't store empty names or names that differ only in case, so ``_`` is appended until a new name is unique.
    """
    resolved = dict(existing)
    used_names = {name.lower() for name in ("", *reserved, *existing.values())}
    for name in (name for name in names if name not in resolved):
        resolved[name] = name
        while resolved[name].lower() in used_names:
            resolved[name] += "_"
        used_names.add(resolved[name].lower())
    return resolved
