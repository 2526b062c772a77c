"""Helpers for Spark session setup, the shared checkpoint directory and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from playloom.sources.location import Location

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The next two settings allow generated code to be reused across loop iterations and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The settings don't affect results, so any session works."""
    builder = SparkSession.builder.appName("playloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


_overrides: dict[tuple[int, str], list[str]] = {}
_overrides_lock = threading.Lock()


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting until the last thread overriding it exits. The setting must not affect results."""
    with _overrides_lock:
        previous_values = _overrides.setdefault((id(spark), setting), [])
        previous_values.append(spark.conf.get(setting))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            spark.conf.set(setting, previous_values.pop())


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return this application's directory under ``spark.checkpoint.dir``, which is shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that all tasks can access.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (
        current_dir and current_dir.startswith(Location(spark, configured_dir).uri)
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="playloom-"))
    return Location(spark, context.getCheckpointDir())


def new_temp_location(spark: SparkSession, label: str) -> Location:
    """Return a unique location under the shared checkpoint directory."""
    return get_checkpoint_folder(spark) / f"{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, inside: Location | None = None
) -> Iterator[Location]:
    """Create a temporary directory under ``inside`` (default: the checkpoint directory) and delete it on exit."""
    folder = (
        inside / f"_{label}-{uuid.uuid4().hex}"
        if inside
        else new_temp_location(spark, label)
    )
    file_system, path = folder.hadoop_path()
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that none is blocked by another's straggler tasks."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
