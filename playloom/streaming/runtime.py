"""Shared streaming utilities: the Parquet source, trigger setup and a sink partitioned by batch ID."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playloom.sources.location import Location
from playloom.sources.log_files import NEWEST_BATCH
from playloom.sources.tables import create_small_table


def read_parquet_stream(input_dir: Location, schema: StructType | str) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories.

    If the schema has a ``batch_file`` column, nulls in it are filled with the source file path.
    """
    stream = (
        input_dir.spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir.path)
    )
    if "batch_file" in stream.columns:
        return stream.withColumn(
            "batch_file", coalesce("batch_file", "_metadata.file_path")
        )
    return stream


def start_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    job_dir: Location,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints under ``job_dir``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running; otherwise it processes the available
    data and stops. After a failure the last batch is retried with the same ID, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", (job_dir / "checkpoint").path).start()


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one ``batch_id=N`` partition per micro-batch.

    A retried batch is rewritten only if the earlier attempt didn't complete, so downstream streams never receive a
    completed batch twice. The latest batch ID is recorded so that readers can find it without listing all partitions.
    """

    folder: Location
    schema: str

    def write(self, rows: DataFrame, batch_id: int, **options) -> None:
        batch_dir = self.folder / f"batch_id={batch_id}"
        if not (batch_dir / "_SUCCESS").exists():
            batch_dir.write(rows.to(StructType.fromDDL(self.schema)), **options)
        if ((pointer_file := self.folder / NEWEST_BATCH).read_json() or {}).get(
            "batch_id", -1
        ) < batch_id:
            pointer_file.write_json({"batch_id": batch_id})

    def batch_ids(self) -> list[int]:
        return [int(name.removeprefix("batch_id=")) for name in self.folder.names()]

    def read(self) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        return (
            self.folder.read(schema)
            if self.folder.exists()
            else create_small_table(self.folder.spark, [], schema)
        )
