"""Incrementally loaded Parquet tables that remain readable if a load is interrupted."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playloom.operators.joins import fits_broadcast, lookup
from playloom.operators.staging import Staged, stage
from playloom.sources.location import Location
from playloom.sources.tables import read_folders

_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class LoadLog:
    """Sequential commit log of the completed loads in a directory. Supports one writer at a time.

    A load writes its data to ``load=N`` before committing. Readers follow the log, so they never see a partial
    load, and an interrupted load is retried under the same number.
    """

    folder: Location

    def _record(self, number: int) -> Location:
        return self.folder / "_loads" / f"{number:012d}.json"

    def facts(self, number: int) -> dict[str, Any] | None:
        """Return a load's commit metadata, or ``None`` if it wasn't committed."""
        return self._record(number).read_json()

    def next_number(self) -> int:
        """Return the next load number. Commits are numbered consecutively, so a binary search avoids listing them."""

        def is_missing(number: int) -> bool:
            return self.facts(number) is None

        end = 1
        while not is_missing(end - 1):
            end *= 2
        return bisect_left(range(end), True, lo=end // 2, hi=end - 1, key=is_missing)

    def latest(self) -> dict[str, Any] | None:
        number = self.next_number()
        return self.facts(number - 1) if number else None

    def location(self, number: int) -> Location:
        return self.folder / f"load={number}"

    def record(self, number: int, **metadata: Any) -> None:
        self._record(number).write_json({"load": number, **metadata})


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table in which an upsert replaces all rows for the incoming keys.

    An upsert writes only the incoming rows, so its cost doesn't grow with the table. Readers resolve each key to the
    latest load that contains it. Loads are compacted once there are more than ``max_loads``, excluding the oldest
    while it is much larger than the rest. Large loads are bucketed by key, so looking up a few keys scans only the
    matching buckets. Directories that the latest commit no longer references may still have active readers, so
    cleanup is left to the storage retention policy.
    """

    folder: Location
    schema: str
    keys: Sequence[str]
    max_loads: int = 16
    bucket_rows: int = 1_000_000

    @property
    def _log(self) -> LoadLog:
        return LoadLog(self.folder)

    def live_loads(self) -> list[int]:
        latest_commit = self._log.latest()
        return latest_commit["live"] if latest_commit else []

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata accumulated across upserts."""
        return (self._log.latest() or {}).get("notes", {})

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows. ``where`` is a predicate on the key columns, pushed down to the scan."""
        live_loads = self.live_loads()
        df = self._scan([self._log.location(number) for number in live_loads])
        return self._newest(df if where is None else df.filter(where), live_loads)

    def rows_of(self, keys: Staged) -> DataFrame:
        """Return the current rows for the given distinct keys."""
        bucket_counts, folders, bucket_ids = (
            {n: self._log.facts(n)["buckets"] for n in self.live_loads()},
            [],
            [],
        )
        if (max_buckets := max(bucket_counts.values(), default=1)) > 1:
            typed_keys_df = keys.frame.to(
                StructType([self._fields[key] for key in self.keys])
            )
            bucket_ids = [
                row[0]
                for row in typed_keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        for number, num_buckets in bucket_counts.items():
            load_dir, names = self._log.location(number), {
                f"bucket={bucket % num_buckets}" for bucket in bucket_ids
            }
            folders += (
                [load_dir / name for name in names if (load_dir / name).exists()]
                if num_buckets > 1
                else [load_dir]
            )
        return self._newest(
            lookup(self._scan(folders), keys, self.keys, "left_semi"),
            list(bucket_counts),
        )

    def upsert(self, df: DataFrame, **notes: Any) -> None:
        """Replace the rows for the incoming keys and commit ``notes`` as metadata. Atomic and idempotent."""
        live_loads = self._load(df, self.live_loads(), notes)
        row_counts = [self._log.facts(number)["rows"] for number in live_loads]
        if len(live_loads) > self.max_loads:
            num_retained = (
                1
                if sum(row_counts[1:]) < row_counts[0] / 4 and self.max_loads > 1
                else 0
            )
        elif row_counts[-1] >= 2 * self.bucket_rows:
            num_retained = len(live_loads) - 1
        else:
            return
        compacted_df = self._newest(
            self._scan(
                [self._log.location(number) for number in live_loads[num_retained:]]
            ),
            live_loads[num_retained:],
        )
        # Use a power of two so a key's bucket for a smaller bucket count can be derived from that for a larger one.
        num_buckets = min(
            1
            << max(sum(row_counts[num_retained:]) // self.bucket_rows, 1).bit_length()
            - 1,
            _MAX_BUCKETS,
        )
        self._load(compacted_df, live_loads[:num_retained], {}, num_buckets)

    @property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets))

    def _scan(self, folders: list[Location]) -> DataFrame:
        return read_folders(self.folder.spark, folders, f"{self.schema}, _load bigint")

    def _newest(self, df: DataFrame, loads: list[int]) -> DataFrame:
        if len(loads) > 1:
            latest_load = F.max("_load").alias("_newest")
            updated_keys = stage(
                df.filter(col("_load") > loads[0]).groupBy(*self.keys).agg(latest_load)
            )
            if not fits_broadcast(updated_keys, wide=True):
                # Only keys present in multiple loads have stale rows. Finding them shuffles keys rather than full rows.
                load_ranges_df = df.groupBy(*self.keys).agg(
                    latest_load, F.min("_load").alias("_oldest")
                )
                updated_keys = stage(
                    load_ranges_df.filter(col("_oldest") < col("_newest")).drop(
                        "_oldest"
                    )
                )
            df = lookup(df, updated_keys, self.keys, "left", wide=True)
            df = df.filter(col("_load") == coalesce("_newest", "_load"))
        return df.select(self._fields.names)

    def _load(
        self,
        df: DataFrame,
        base_loads: list[int],
        notes: dict[str, Any],
        num_buckets: int = 1,
    ) -> list[int]:
        number = self._log.next_number()
        df = df.to(self._fields).withColumn("_load", lit(number).cast("bigint"))
        live_loads = [*base_loads, number]
        if num_buckets > 1:
            df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
        row_count = self._log.location(number).write(
            df, partition_by=["bucket"] if num_buckets > 1 else []
        )
        self._log.record(
            number,
            rows=row_count,
            buckets=num_buckets,
            live=live_loads,
            notes=self.notes() | notes,
        )
        return live_loads
