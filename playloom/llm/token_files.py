"""Write a corpus as token id files in ``doc_id`` order, and read them back."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, spark_partition_id, xxhash64

from playloom.llm.batches import (
    MAX_CHUNK_BYTES,
    Batches,
    to_bytes_list,
    map_records,
    iter_chunks,
    limit_batch_size,
)
from playloom.llm.corpus import MAX_TASKS, text_or_empty
from playloom.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from playloom.llm.tokenizing import Encoder
from playloom.operators.staging import estimate_row_bytes
from playloom.sources.location import Location
from playloom.sources.storage import open_source, resolve_file_system

MANIFEST_FILE = "manifest.json"


def write_token_files(
    docs: DataFrame,
    target: Location,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    plane_bits: int = 8,
    block_ids: int = 65_536,
    text_bytes_per_file: int = 80 << 20,
) -> dict:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each task streams one ``doc_id`` range into a single file in the format defined by ``plane_format``, using byte
    planes, or bit planes if ``plane_bits=1``. See ``Encoder`` for ``by_word``. Each task attempt writes to a unique
    file name. The manifest, which is written last and returned, lists only files from the attempts that Spark
    accepted, so partial output from a lost executor is never read.

    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates. Null ids sort
    first. Rows with the same id are ordered by text prefix and then by text hash, and may span several files.
    Other columns are ignored. Empty input produces a manifest with no files. ``target`` must not already exist.
    """
    if target.exists():
        raise FileExistsError(f"{target} exists already")
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    layout = PlaneLayout(
        block_ids,
        max(Encoder(tokenizer_json, by_word).greatest_id, end_id, 1).bit_length(),
        plane_bits,
    )
    tokenizer_broadcast = sc.broadcast(tokenizer_json)
    folder = target.make_folder()

    def write_file(batches: Batches) -> Iterator[tuple[str, int]]:
        chunks = iter_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = Encoder(tokenizer_broadcast.value, by_word)
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.planes"
        file_system, path = resolve_file_system(f"{folder}/{name}")
        with file_system.open_output_stream(path) as stream:
            writer = PlaneWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                ids, ends = encoder.encode(to_bytes_list(chunk["text"]))
                writer.add(
                    chunk["doc_id"].to_pylist(),
                    np.diff(ends, prepend=0) + 1,
                    np.insert(ids, ends, end_id),
                )
            writer.finish()
        yield name, writer.n_tokens

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(estimate_row_bytes(texts))).first()[0] or 1
    num_tasks = max(
        math.ceil(total_bytes / text_bytes_per_file),
        min(sc.defaultParallelism, math.ceil(total_bytes / MAX_CHUNK_BYTES)),
    )
    sorted_texts = _range_partition_and_sort(texts, min(num_tasks, MAX_TASKS))
    with limit_batch_size(docs.sparkSession):
        written_files = sorted(
            map_records(
                sorted_texts, write_file, "name string, n_tokens bigint"
            ).collect()
        )
    starts = list(accumulate((file.n_tokens for file in written_files), initial=0))
    manifest = {
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "end_id": end_id,
        **asdict(layout),
        "n_tokens": starts[-1],
        "files": [
            {**file.asDict(), "start": start}
            for file, start in zip(written_files, starts)
        ],
    }
    (target / MANIFEST_FILE).write_json(manifest)
    return manifest


def _range_partition_and_sort(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort by ``doc_id``, with tiebreakers that let a single id span partitions.

    Identical rows are distinguished by their input partition, since their relative order does not matter.
    The keys are kept short because Spark collects a sample of them to compute the range boundaries.
    """
    tiebreakers = {
        "opening": left("text", lit(16)),
        "text_hash": xxhash64("text"),
        "split": spark_partition_id(),
    }
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        num_partitions, "doc_id", *tiebreakers
    )
    return partitioned.sortWithinPartitions("doc_id", *tiebreakers).drop(*tiebreakers)


def read_token_files(source: Location) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    manifest = (source / MANIFEST_FILE).read_json()
    if manifest is None:
        raise FileNotFoundError(f"{source} holds no finished token files")
    folder = source.real_uri
    files = [(file["name"], file["start"]) for file in manifest["files"]]

    def read_files(batches: Batches) -> Iterator[tuple]:
        for name, token_offset in (
            files[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            with open_source(f"{folder}/{name}") as stream:
                for doc_id, start, ids in PlaneReader(stream).documents():
                    yield doc_id, token_offset + start, len(ids), ids.tobytes()

    file_indices = source.spark.range(len(files), numPartitions=max(len(files), 1))
    return map_records(
        file_indices,
        read_files,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
