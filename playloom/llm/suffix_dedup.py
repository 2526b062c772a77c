"""Find exact duplicate passages across documents using a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from playloom.llm.batches import (
    Batches,
    to_bytes_list,
    map_columns,
    map_records,
    iter_chunks,
)
from playloom.llm.corpus import select_id_and_text, deduplicate_by_id
from playloom.llm.minimisers import compute_minimisers, find_repeated_minimisers
from playloom.llm.passages import merge_passages
from playloom.llm.words import split_words
from playloom.operators.joins import lookup
from playloom.operators.staging import (
    Staged,
    checkpoint,
    get_shuffle_partitions,
    workspace,
)

_FRAGMENTS_SCHEMA = (
    "doc_id bigint, start_word int, end_word int, kept boolean, fingerprint binary"
)


def exact_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Find the passages covered by sequences of at least ``min_words`` words that occur in multiple documents.

    Returns ``doc_id``, ``kept``, ``start_word`` and ``end_word``, for ``remove_passages``. A sequence is kept in the
    lowest-id document that contains it. The result is exact, and identical for any ``seed_words`` up to ``min_words``.

    Only suffixes that start at a minimiser are indexed. Every window of ``min_words`` has a minimiser, at the same
    offset in all its occurrences. Suffixes with a unique prefix cannot match and are filtered out before any text is
    shuffled. The rest are globally sorted to a depth of ``min_words``. Comparing adjacent suffixes extends matches to
    the right, and comparing their preceding words extends them to the left. A passage shared by many documents is just
    a long range of the array, split into blocks like any other.

    Null, empty and short texts produce no passages, nor do repeats within a single document. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the maximum text value. Long texts are not truncated.
    Other columns are ignored, and empty input produces no rows.
    """
    k = min(seed_words, min_words)
    w = min_words - k + 1
    texts = select_id_and_text(deduplicate_by_id(docs))

    def iter_suffixes(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            yield from _extract_suffixes(chunk, k, w)

    def match_partition(batches: Batches) -> Iterator[tuple]:
        for block in filter(len, batches):
            yield from _find_repeated_windows(block, min_words, w)

    with workspace(docs.sparkSession, "exact-repeats") as store:
        suffix_starts = (
            find_repeated_minimisers(texts, k, w, store)
            .groupBy("doc_id")
            .agg(collect_list("position").alias("at"))
        )
        schema = "suffix binary, doc_id bigint, position int, before binary"
        suffixes = store(
            map_records(
                texts.join(store(suffix_starts).frame, "doc_id"), iter_suffixes, schema
            )
        ).frame
        sort_keys = ("suffix", "doc_id", "position")
        suffix_array = suffixes.repartitionByRange(
            get_shuffle_partitions(docs), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return checkpoint(
            merge_passages(
                _resolve_block_boundaries(
                    store(map_columns(suffix_array, match_partition, _FRAGMENTS_SCHEMA))
                )
            )
        )


def _extract_suffixes(chunk: pa.RecordBatch, k: int, w: int) -> Iterator[tuple]:
    """Yield each indexed suffix and its left context, truncated to the windows that selected its minimiser.

    Every word is followed by one space, so that suffixes that begin with the same words sort together.
    """
    words = split_words(to_bytes_list(chunk["text"]))
    minimisers = compute_minimisers(words, k, w)
    doc_idx = np.repeat(np.arange(len(chunk)), pc.list_value_length(chunk["at"]))
    positions = chunk["at"].flatten().to_numpy()
    word_idx = words.bounds[doc_idx] + positions
    minimiser_idx = np.searchsorted(minimisers.places, word_idx)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    _, offsets, data = pc.binary_join_element_wise(words.tokens, empty, space).buffers()
    bounds = np.stack(
        [
            minimisers.first_windows[minimiser_idx],
            word_idx,
            minimisers.last_windows[minimiser_idx] + k + w - 1,
        ]
    )
    joined_text = data.to_pybytes()
    doc_ids = chunk["doc_id"].take(doc_idx).to_pylist()
    for doc_id, position, context_start, start, end in zip(
        doc_ids, positions, *np.frombuffer(offsets, np.int64)[bounds].tolist()
    ):
        yield joined_text[start:end], doc_id, position, joined_text[context_start:start]


def _build_word_matrix(
    texts: list[bytes], width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary codes for each text's first or last ``width`` words, padded with -1, and its word count."""
    words = split_words(texts)
    codes = np.append(words.tokens.dictionary_encode().indices, np.int32(-1))
    lengths = np.diff(words.bounds)
    offsets = np.arange(width)
    word_idx = (
        words.bounds[1:, None] - 1 - offsets
        if backwards
        else words.bounds[:-1, None] + offsets
    )
    return codes[np.where(offsets < lengths[:, None], word_idx, -1)], lengths


def _adjacent_lcp_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the length in words of the longest common prefix (LCP) of each row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1).sum(axis=1)
    )


def _find_repeated_windows(
    block: pa.RecordBatch, length: int, w: int
) -> Iterator[tuple]:
    """Yield the repeated windows around a block of sorted suffixes, as columns of ``_FRAGMENTS_SCHEMA``.

    Suffixes share the window starting ``offset`` words before them if they match on that many words to the left and on
    the remainder to the right. A window at a block boundary may also occur in adjacent blocks, so its earliest and
    latest occurrences in this block are emitted with a fingerprint and a null ``kept``, to be resolved later.
    """
    doc_ids = block["doc_id"].to_numpy()
    positions = block["position"].to_numpy()
    suffixes = to_bytes_list(block["suffix"])
    left_contexts = to_bytes_list(block["before"])
    num_rows = len(block)
    right, right_lengths = _build_word_matrix(suffixes, length, backwards=False)
    left, left_lengths = _build_word_matrix(left_contexts, w, backwards=True)
    left_order = np.lexsort(left.T[::-1])
    left_rank = np.argsort(left_order)
    right_lcp = _adjacent_lcp_lengths(right)
    left_lcp = _adjacent_lcp_lengths(left[left_order])

    masks_by_kept = {
        kept: np.zeros((num_rows, w + 2), np.int8) for kept in (False, True)
    }
    for offset in range(w):
        interval_ids = np.cumsum(right_lcp < length - offset)
        valid_rows = np.flatnonzero(
            (left_lengths >= offset) & (right_lengths >= length - offset)
        )
        keys = (
            interval_ids[valid_rows] * (num_rows + 1)
            + np.cumsum(left_lcp < offset)[left_rank[valid_rows]]
        )
        _, first_idx, window_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        earliest = doc_ids[valid_rows[first_idx]]
        latest = doc_ids[valid_rows[first_idx]]
        np.minimum.at(earliest, window_ids, doc_ids[valid_rows])
        np.maximum.at(latest, window_ids, doc_ids[valid_rows])
        is_first = doc_ids[valid_rows] == earliest[window_ids]
        is_last = doc_ids[valid_rows] == latest[window_ids]
        at_boundary = np.isin(interval_ids[valid_rows], interval_ids[[0, -1]])
        masks_by_kept[False][valid_rows, offset + 1] = ~is_first
        masks_by_kept[True][valid_rows, offset + 1] = is_first & ~is_last & ~at_boundary
        if len(unresolved := valid_rows[(is_first | is_last) & at_boundary]):
            windows = (
                (left_contexts[row] + suffixes[row]).split()[
                    left_lengths[row] - offset :
                ][:length]
                for row in unresolved
            )
            fingerprints = [
                xxhash.xxh3_128_digest(b" ".join(words)) for words in windows
            ]
            starts = positions[unresolved] - offset
            yield doc_ids[unresolved], starts, starts + length, [None] * len(
                fingerprints
            ), fingerprints

    for kept, mask in masks_by_kept.items():
        (row, offset_start), (_, offset_end) = np.nonzero(
            np.diff(mask) > 0
        ), np.nonzero(np.diff(mask) < 0)
        starts = positions[row] - offset_end + 1
        ends = positions[row] - offset_start + length
        yield doc_ids[row], starts, ends, np.full(len(row), kept), pa.nulls(
            len(row), pa.binary()
        )


def _resolve_block_boundaries(fragments: Staged) -> DataFrame:
    """Resolve ``kept`` for windows at block boundaries, and union them with the already resolved fragments."""
    unresolved = fragments.frame.filter("fingerprint is not null")
    doc_id_ranges = unresolved.groupBy("fingerprint").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    resolved = lookup(
        unresolved, doc_id_ranges.filter("earliest < latest"), "fingerprint"
    )
    resolved = resolved.select(
        "doc_id",
        "start_word",
        "end_word",
        (col("doc_id") == col("earliest")).alias("kept"),
    )
    return (
        fragments.frame.filter("fingerprint is null")
        .drop("fingerprint")
        .union(resolved)
    )
