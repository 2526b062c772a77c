"""Prefilter a corpus against a large benchmark and route candidate excerpts to the benchmark blocks they may match.

A size-bounded Bloom filter drops nearly all non-matching n-grams map-side, and a join on the hash drops the rest.
Neither step has false negatives, so they affect how much data is shuffled but never which matches are found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    collect_set,
    inline,
    size,
    struct,
)

from playloom.llm.batches import (
    Batches,
    to_bytes_list,
    map_columns,
    map_records,
    iter_chunks,
)
from playloom.llm.words import Words, ngram_hashes, merged, split_words
from playloom.operators.joins import lookup
from playloom.operators.staging import Staged

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Maximum number of 64-bit cells in the Bloom filter, which caps it at 32 MiB regardless of benchmark size.
MAX_FILTER_CELLS = 1 << 22


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into words of ASCII letters, digits and any non-ASCII characters, lowercasing only A-Z."""
    return split_words(to_bytes_list(texts), SEPARATORS, fold_case=True)


def hash_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct n-gram hash (``window``) in the items, its ``length`` and the ``blocks`` containing it."""

    def hash_windows(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            words = split_normalised_words(chunk["text"])
            word_hashes = words.hashes()
            positions = np.arange(len(words.tokens))
            item_indices = words.text_of(positions)
            lengths = np.minimum(np.diff(words.bounds), window_size)[item_indices]
            in_bounds = positions + lengths <= words.bounds[item_indices + 1]
            for length in np.unique(lengths).tolist():
                starts = np.flatnonzero(in_bounds & (lengths == length))
                window_hashes = ngram_hashes(word_hashes, length)[starts]
                yield window_hashes.view(np.int64), lengths[starts], chunk[
                    "block"
                ].take(item_indices[starts])

    windows = map_columns(
        items.select("block", "text"),
        hash_windows,
        "window bigint, length int, block bigint",
    )
    return windows.groupBy("window", "length").agg(collect_set("block").alias("blocks"))


def screen_texts(texts: DataFrame, windows: Staged) -> DataFrame:
    """Return each row's ``text_hash`` and ``runs``, the n-grams that pass a Bloom filter built from ``windows``."""
    lengths = [
        row.length for row in windows.frame.select("length").distinct().collect()
    ]
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows)
    )

    def probe_bloom_filter(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            words = split_normalised_words(chunk["text"])
            word_hashes = words.hashes()
            candidates = [[] for _ in range(len(chunk))]
            for length in lengths:
                window_hashes = ngram_hashes(word_hashes, length)
                cells, masks = _bloom_filter_positions(
                    window_hashes, len(broadcast_filter.value)
                )
                starts = np.flatnonzero(broadcast_filter.value[cells] & masks == masks)
                text_indices = words.text_of(starts)
                hit_columns = (
                    text_indices,
                    window_hashes[starts].view(np.int64),
                    starts - words.bounds[text_indices],
                )
                for text_index, window_hash, start in zip(
                    *(column.tolist() for column in hit_columns)
                ):
                    candidates[text_index].append((window_hash, length, start))
            yield chunk["text_hash"], candidates

    return map_columns(
        texts,
        probe_bloom_filter,
        "text_hash string, runs array<struct<window: bigint, length: int, start: int>>",
    )


def extract_candidate_excerpts(
    texts: DataFrame, screened: Staged, windows: Staged
) -> DataFrame:
    """For each distinct text and ``block``, extract the spans of ``text`` covered by the block's n-grams.

    ``offset`` is the number of words before the excerpt. Using excerpts means that a short, common benchmark item
    shuffles only a few words per match instead of every full text that contains it.
    """

    def extract_excerpts(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            words = split_normalised_words(chunk["text"])
            for row, text_start, text_end in zip(
                chunk.drop_columns("text").to_pylist(), words.bounds, words.bounds[1:]
            ):
                spans_by_block = defaultdict(list)
                for ngram in row["runs"]:
                    for block in ngram["blocks"]:
                        spans_by_block[block].append(
                            (ngram["start"], ngram["start"] + ngram["length"])
                        )
                for block, spans in spans_by_block.items():
                    for start, end in merged(spans):
                        yield block, row["text_hash"], start, words.excerpt(
                            text_start + start, min(text_start + end, text_end)
                        )

    candidates = screened.frame.filter(size("runs") > 0).dropDuplicates(["text_hash"])
    matches = lookup(
        candidates.select("text_hash", inline("runs")), windows, ["window", "length"]
    )
    matches_by_text = matches.groupBy("text_hash").agg(
        collect_list(struct("start", "length", "blocks")).alias("runs")
    )
    matched_texts = lookup(
        texts, matches_by_text, "text_hash", keys_from=screened, wide=True
    ).dropDuplicates(["text_hash"])
    return map_records(
        matched_texts,
        extract_excerpts,
        "block bigint, text_hash string, offset int, text binary",
    )


def _build_bloom_filter(windows: Staged) -> np.ndarray:
    bloom_filter = np.zeros(min(windows.rows + 1, MAX_FILTER_CELLS), np.int64)
    n_cells = len(bloom_filter)

    def compute_positions(batches: Batches) -> Iterator[tuple]:
        return (
            _bloom_filter_positions(batch["window"].to_numpy().view(np.uint64), n_cells)
            for batch in batches
        )

    positions = map_columns(
        windows.frame.select("window"), compute_positions, "cell bigint, bits bigint"
    )
    cell_masks = positions.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_filter_positions(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cell index and bitmask per hash. The low half selects the cell, and the high half five bit positions."""
    masks = (
        np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in range(34, 64, 6)
    )
    return hashes.astype(np.uint32).astype(np.int64) % n_cells, reduce(
        np.bitwise_or, masks
    ).view(np.int64)
