"""Match seed run occurrences (probes) against all earlier occurrences (candidates), in tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playloom.llm.batches import Batches, map_columns, iter_chunks
from playloom.llm.blocks import slice_batches
from playloom.llm.contexts import score_context_pairs, match_upper_bound, may_repeat
from playloom.llm.dense_seeds import LEAST_CODE, MatchTolerance
from playloom.llm.packs import to_blobs, from_blobs, group_starts
from playloom.llm.words import ngram_hashes
from playloom.operators.joins import lookup
from playloom.operators.staging import Staged, StageFn, deal_out, workspace

TILE_ROWS = 16_384
# Maximum context bytes per panel, and minimum context byte budget per shuffle pass. Neither affects the result.
_PANEL_BYTES = 128 << 20
_LEAST_WAVE_BYTES = 512 << 20
_ROWS_AT_ONCE = 4096
_FEW_PAIRS, _FEW_RIVALS = 200, 32
_ASKERS_AT_ONCE, _HOLDERS_AT_ONCE = 128, 1024
_PAIRS_AT_ONCE = 8192
# Words per segment. A seed's occurrences in a segment are shuffled as one row, in the ``asks`` and ``holds`` bitmasks.
_STRETCH_WORDS = 64
_WANTED = "seed bigint, position int, words int, asks bigint, holds bigint, rows int, columns int"


def promising_anchors(
    asked: Staged,
    holders: Staged,
    coded: Staged,
    tolerance: MatchTolerance,
    store: StageFn,
    exact: bool,
    rivals: bool = False,
) -> DataFrame:
    """Pair each probe in ``asked`` with up to a few earlier candidates in ``holders`` that may share a passage with it.

    Returns ``doc_id``, ``position``, ``words``, ``source_doc_id`` and ``source_position``, plus the ``cost`` and
    ``edits`` of the best passage. Pairs are scored on their contexts, the words around the seed. With ``exact``,
    contexts use full-width codes and span the maximum passage length, so every anchor has a matching passage. Otherwise
    they use less than a third of the bytes, and false positives are possible. Neither mode has false negatives. With
    ``rivals``, every candidate that could be the source of an anchor also gets a row, with ``words`` set to 0.

    The tiles of a frequent seed are grouped into square panels, so a context is shuffled once per panel rather than per
    tile. Panels are processed in passes about the size of the encoded texts, and each pass releases its shuffle data
    before the next. When a seed recurs every few words, its overlapping contexts are shuffled as a single excerpt.
    """
    kind, width = (
        (np.uint32, tolerance.lengths[-1])
        if exact
        else (np.uint16, tolerance.min_words)
    )
    context_bytes = 2 * (width + tolerance.most_edits) * np.dtype(kind).itemsize
    tiles_per_side = max(_PANEL_BYTES // (2 * TILE_ROWS * context_bytes), 1)

    def count_tiles(count: Column) -> Column:
        return ceil(count / TILE_ROWS).cast("int")

    def get_tile_index(count_col: str) -> Column:
        return pmod(F.hash("doc_id", "position", lit(count_col)), count_col)

    def get_panel_index(tile_index: Column) -> Column:
        return floor(tile_index / tiles_per_side).cast("int")

    def match_partition(
        batches: Batches, batch_size: int = _HOLDERS_AT_ONCE
    ) -> Iterator[tuple]:
        stream = _explode_occurrences(
            batches, kind, width + tolerance.most_edits, tolerance.seed_words
        )
        stream = chain.from_iterable(
            map(_split_panels_into_tiles, _rebatch_at_tile_boundaries(stream))
        )
        stream = (
            _prune_probes(tiles, kind, tolerance, pairs=True)
            for tiles in _rebatch_at_tile_boundaries(stream)
        )
        stream = (
            _prune_probes(tiles, kind, tolerance, pairs=False)
            for tiles in _rebatch_at_tile_boundaries(stream)
        )
        for tiles in _rebatch_at_tile_boundaries(stream):
            yield from _find_candidate_matches(
                tiles, kind, tolerance, batch_size, rivals
            )

    def build_bitmask(condition: Column) -> Column:
        return bit_or(call_function("shiftleft", condition.cast("bigint"), offset))

    key_cols, is_probe, offset = (
        ("seed", "doc_id", "position"),
        col("words") > 0,
        col("position") % _STRETCH_WORDS,
    )
    grid_aggs = (
        count_tiles(F.count("*")).alias("rows"),
        count_tiles(F.max("holders")).alias("columns"),
        F.max("doc_id").alias("last"),
    )
    # Inner runs of tandem repeats only match the leading runs, using the seed's bitwise complement as the join key.
    probes = asked.frame.withColumn(
        "seed", when(col("inner"), bitwise_not("seed")).otherwise(col("seed"))
    )
    leading_runs = holders.frame.filter(~col("inner")).withColumn(
        "seed", bitwise_not("seed")
    )
    occurrences = probes.select(*key_cols, "words").union(
        holders.frame.union(leading_runs).select(*key_cols, lit(0))
    )
    with_grid = lookup(
        occurrences,
        store(probes.groupBy("seed").agg(*grid_aggs)),
        "seed",
        keys_from=holders,
        wide=True,
    )
    segments = (
        with_grid.filter(is_probe | (col("doc_id") < col("last")))
        .repartition("doc_id")
        .groupBy(
            "seed",
            "doc_id",
            (col("position") - offset).alias("position"),
            "rows",
            "columns",
        )
        .agg(
            F.min(when(is_probe, col("words"))).alias("words"),
            build_bitmask(is_probe).alias("asks"),
            build_bitmask(~is_probe).alias("holds"),
        )
        .groupBy("doc_id")
        .agg(collect_list(struct(*StructType.fromDDL(_WANTED).names)).alias("wanted"))
    )
    segments, is_probe = store(segments), col("asks") != 0
    panel_row = get_panel_index(col("row"))
    panel_column = get_panel_index(col("column"))
    last_row = get_panel_index(col("rows") - 1)
    last_column = get_panel_index(col("columns") - 1)
    num_copies = F.sum(1 + last_row + when(is_probe, last_column).otherwise(0))
    shuffle_bytes = context_bytes * (
        segments.frame.select(inline("wanted")).agg(num_copies).first()[0] or 1
    )
    num_passes = math.ceil(shuffle_bytes / max(coded.size_bytes, _LEAST_WAVE_BYTES))

    def find_anchors(docs: DataFrame, pass_index: int) -> DataFrame:
        """Find one pass's anchors. Single-panel seeds are filtered before context extraction, other panels after."""

        def is_in_pass(key: Column) -> Column:
            return pmod(xxhash64(key), lit(num_passes)) == pass_index

        pass_segments = F.filter(
            "wanted",
            lambda seg: (greatest(seg["rows"], seg["columns"]) > tiles_per_side)
            | is_in_pass(seg["seed"]),
        )
        target_columns = when(is_probe, sequence(lit(0), last_column)).otherwise(
            array(panel_column)
        )
        # Replicate candidates to every panel in their column, and probes to every panel in their row.
        panels = (
            _extract_excerpts(
                docs.withColumn("wanted", pass_segments).filter(size("wanted") > 0),
                kind,
                width,
                tolerance,
            )
            .withColumns(
                {"row": get_tile_index("rows"), "column": get_tile_index("columns")}
            )
            .withColumn("down", explode(sequence(lit(0), last_row)))
            .withColumn(
                "asks", when(col("down") == panel_row, col("asks")).otherwise(0)
            )
            .withColumn("across", explode(target_columns))
            .withColumn(
                "holds", when(col("across") == panel_column, col("holds")).otherwise(0)
            )
            .withColumn("tile", xxhash64("seed", "down", "across"))
            .filter((last_row + last_column == 0) | is_in_pass(col("tile")))
            .select(
                "tile",
                "doc_id",
                "position",
                "words",
                "asks",
                "holds",
                "excerpt",
                "row",
                "column",
            )
        )
        sorted_panels = deal_out(panels, "tile").sortWithinPartitions(
            "tile", "doc_id", "position"
        )
        match_schema = (
            "source_doc_id bigint, source_position int, cost double, edits int"
        )
        return map_columns(
            sorted_panels,
            match_partition,
            f"doc_id bigint, position int, words int, {match_schema}",
        )

    docs = lookup(coded, segments, "doc_id", skewed=False, wide=True)
    if num_passes == 1:
        return find_anchors(docs, 0)
    with workspace(docs.sparkSession, "waves") as store_temp:
        docs = store_temp(docs).frame
        return reduce(
            DataFrame.union,
            [
                store(find_anchors(docs, pass_index)).frame
                for pass_index in range(num_passes)
            ],
        )


def _extract_excerpts(
    coded: DataFrame, kind: type, words: int, tolerance: MatchTolerance
) -> DataFrame:
    """Return each ``wanted`` segment, starting at its first occurrence, with an ``excerpt`` covering all its contexts.

    Seeds are rehashed to separate distinct k-mers that collided on the same seed.
    """
    k = tolerance.seed_words
    width = words + tolerance.most_edits

    def extract_partition(batches: Batches) -> Iterator[tuple]:
        for docs in iter_chunks(batches, "codes"):
            (codes, bounds), segments = (
                from_blobs(docs["codes"], np.uint32),
                docs["wanted"].flatten(),
            )
            segment_docs = np.repeat(
                np.arange(len(docs)), docs["wanted"].value_lengths()
            )
            padded, shifts = np.zeros(
                len(codes) + width * len(bounds), kind
            ), width * np.arange(1, len(bounds))
            padded_idx = np.arange(len(codes)) + np.repeat(shifts, np.diff(bounds))
            padded[padded_idx] = np.maximum(codes.astype(kind), LEAST_CODE)
            for batch_start in range(0, len(segments), _ROWS_AT_ONCE):
                seeds, positions, lengths, *masks, rows, columns = segments.slice(
                    batch_start, _ROWS_AT_ONCE
                ).flatten()
                masks = [mask.to_numpy().view(np.uint64) for mask in masks]
                segment_idx, offsets = _find_set_bits(masks[0] | masks[1])
                doc_idx = segment_docs[batch_start + segment_idx]
                positions = positions.to_numpy()[segment_idx] + offsets.astype(np.int32)
                seed_starts = padded_idx[bounds[doc_idx] + positions]
                kmers = (
                    sliding_window_view(padded, k)[seed_starts]
                    .ravel()
                    .astype(np.uint64)
                )
                seeds = seeds.to_numpy()[segment_idx] ^ ngram_hashes(kmers, k)[
                    ::k
                ].view(np.int64)
                first_idx = group_starts(segment_idx, seeds)
                masks = (
                    np.bitwise_or.reduceat(mask[segment_idx] & 1 << offsets, first_idx)
                    for mask in masks
                )
                masks = [(mask >> offsets[first_idx]).view(np.int64) for mask in masks]
                starts, ends = (
                    seed_starts[first_idx] - width,
                    np.maximum.reduceat(seed_starts, first_idx) + k + width,
                )
                words = np.concatenate(
                    [
                        padded[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ]
                )
                key_cols, segment_idx = (
                    docs["doc_id"].take(doc_idx[first_idx]),
                    seeds[first_idx],
                    positions[first_idx],
                ), segment_idx[first_idx]
                excerpts = to_blobs(words, np.r_[0, np.cumsum(ends - starts)])
                yield *key_cols, lengths.take(segment_idx), *masks, rows.take(
                    segment_idx
                ), columns.take(segment_idx), excerpts

    return map_columns(
        coded, extract_partition, f"doc_id bigint, {_WANTED}, excerpt binary"
    )


def _find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit offset of every set bit, in order."""
    bits = np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little").view(
        np.bool_
    )
    rows, offsets = np.divmod(np.flatnonzero(bits), _STRETCH_WORDS)
    return rows, offsets.astype(np.uint64)


def _explode_occurrences(
    batches: Batches, kind: type, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Explode segments into one row per occurrence, with its ``context``. ``words`` is nonzero only for probes."""
    for batch in slice_batches(batches, _ROWS_AT_ONCE):
        probe_masks, candidate_masks = (
            batch[mask_col].to_numpy().view(np.uint64) for mask_col in ("asks", "holds")
        )
        (codes, bounds), (all_rows, all_offsets) = from_blobs(
            batch["excerpt"], kind
        ), _find_set_bits(probe_masks | candidate_masks)
        positions = batch["position"].to_numpy()
        words = batch["words"].fill_null(0).to_numpy()
        for start in range(0, len(all_rows), _ROWS_AT_ONCE):
            rows, offsets = (
                all_rows[start : start + _ROWS_AT_ONCE],
                all_offsets[start : start + _ROWS_AT_ONCE],
            )
            windows = sliding_window_view(codes, width)
            window_starts = bounds[rows] + offsets.view(np.int64)
            contexts = np.hstack(
                [windows[window_starts, ::-1], windows[window_starts + width + k]]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in ("tile", "doc_id")},
                    "position": positions[rows] + offsets.astype(np.int32),
                    "words": words[rows] * (probe_masks[rows] >> offsets & 1 > 0),
                    "holds": candidate_masks[rows] >> offsets & 1 > 0,
                    "context": to_blobs(
                        contexts.ravel(), 2 * width * np.arange(len(rows) + 1)
                    ),
                    **{name: batch[name].take(rows) for name in ("row", "column")},
                }
            )


def _rebatch_at_tile_boundaries(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows at the first tile boundary after every ``_ROWS_AT_ONCE``, without retaining yielded batches."""

    def flush(*tail: pa.RecordBatch) -> pa.RecordBatch:
        combined = pa.concat_batches([*buffer, *tail])
        buffer.clear()
        return combined

    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        starts = group_starts(batch["tile"].to_numpy())
        starts = (
            starts[1:]
            if buffer and buffer[-1]["tile"][-1] == batch["tile"][0]
            else starts
        )
        while len(starts := starts[buffered_rows + starts >= _ROWS_AT_ONCE]):
            boundary = int(starts[0])
            yield flush(batch[:boundary])
            buffered_rows = 0
            batch = batch[boundary:]
            starts = starts - boundary
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield flush()


def _split_panels_into_tiles(panels: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split complete panels into tiles, each with the probes of one ``row`` and the candidates of one ``column``."""
    names = ("tile", "words", "holds", "row", "column")
    panel_ids, words, is_candidate, rows, columns = (
        panels[name].to_numpy(zero_copy_only=False) for name in names
    )
    tiles = panels.drop_columns(["row", "column"])
    multi_tile_ids = np.unique(panel_ids[rows + columns > 0])
    yield (
        tiles.filter(~np.isin(panel_ids, multi_tile_ids))
        if len(multi_tile_ids)
        else tiles
    )
    for panel_id in multi_tile_ids:
        is_probe = (panel_ids == panel_id) & (words > 0)
        in_panel = panel_ids == panel_id
        for tile_index, (row, column) in enumerate(
            product(
                np.unique(rows[is_probe]), np.unique(columns[in_panel & is_candidate])
            )
        ):
            in_row = is_probe & (rows == row)
            in_column = in_panel & (columns == column)
            tile = tiles.take(indices := np.flatnonzero(in_row | in_column))
            key_cols = (
                np.full(len(tile), panel_id ^ tile_index),
                tile["doc_id"],
                tile["position"],
            )
            role_cols = (
                words[indices] * in_row[indices],
                is_candidate[indices] & in_column[indices],
            )
            yield pa.record_batch(
                [*key_cols, *role_cols, tile["context"]], schema=tiles.schema
            )


def _to_numpy_columns(tiles: pa.RecordBatch, kind: type) -> tuple[np.ndarray, ...]:
    contexts = from_blobs(tiles["context"], kind)[0].reshape(len(tiles), 2, -1)
    return (
        *(column.to_numpy(zero_copy_only=False) for column in tiles.columns[:-1]),
        contexts,
    )


def _prune_probes(
    tiles: pa.RecordBatch, kind: type, tolerance: MatchTolerance, pairs: bool
) -> pa.RecordBatch:
    """Set ``words`` to 0 for probes that cannot match, then truncate each tile after its last remaining probe."""
    tile_ids, doc_ids, _, words, _, contexts = _to_numpy_columns(tiles, kind)
    probes = np.flatnonzero(words)
    pruned_words = np.zeros_like(words)
    if not len(
        probes := probes[
            may_repeat(tile_ids, doc_ids, contexts, probes, tolerance, pairs)
        ]
    ):
        return tiles[:0]
    pruned_words[probes], rows = words[probes], np.arange(probes[-1] + 1)
    next_probe = probes[probes.searchsorted(rows)]
    return tiles.set_column(3, "words", pa.array(pruned_words)).take(
        rows[tile_ids[next_probe] == tile_ids[rows]]
    )


def _find_candidate_matches(
    tiles: pa.RecordBatch,
    kind: type,
    tolerance: MatchTolerance,
    batch_size: int,
    rivals: bool,
) -> Iterator[tuple]:
    """Score each probe against growing batches of its tile's candidates until one matches.

    Candidates are deduplicated by context, keeping the earliest.
    """
    tile_ids, doc_ids, positions, words, is_candidate, contexts = _to_numpy_columns(
        tiles, kind
    )
    context_ids = tiles["context"].dictionary_encode().indices.to_numpy()
    order, (is_earliest, is_matched) = np.lexsort(
        (~is_candidate, context_ids, tile_ids)
    ), np.zeros((2, len(tiles)), np.bool_)
    is_earliest[order[group_starts(tile_ids[order], context_ids[order])]] = True

    def iter_probe_candidates() -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unmatched probe with its tile's candidates, ``batch_size`` at a time, earliest batch first."""
        for rows in np.split(
            np.arange(len(tile_ids), dtype=np.int32), group_starts(tile_ids)[1:]
        ):
            probes = rows[words[rows] > 0]
            candidates = rows[is_candidate[rows] & is_earliest[rows]]
            for start in range(0, len(candidates), batch_size):
                probes = probes[
                    ~is_matched[probes] & (doc_ids[probes] > doc_ids[candidates[start]])
                ]
                yield from _iter_candidate_pairs(
                    probes,
                    candidates[start : start + batch_size],
                    doc_ids,
                    contexts,
                    tolerance,
                )

    probe_candidates = iter_probe_candidates()
    while pending := list(islice(probe_candidates, _PAIRS_AT_ONCE)):
        step = 1
        while pending:
            probes = np.repeat(
                [probe for probe, _ in pending],
                [min(len(remaining), step) for _, remaining in pending],
            )
            candidates = np.concatenate([remaining[:step] for _, remaining in pending])
            for start in range(0, len(probes), _PAIRS_AT_ONCE):
                probe, candidate = (
                    probes[start : start + _PAIRS_AT_ONCE],
                    candidates[start : start + _PAIRS_AT_ONCE],
                )
                within_tolerance, *scores = score_context_pairs(
                    contexts[probe], contexts[candidate], tolerance
                )
                best = np.flatnonzero(within_tolerance)[
                    group_starts(probe[within_tolerance])
                ]
                probe, candidate = probe[best], candidate[best]
                is_matched[probe] = True
                probe_cols = (doc_ids[probe], positions[probe], words[probe])
                source_cols = (doc_ids[candidate], positions[candidate])
                yield *probe_cols, *source_cols, *(score[best] for score in scores)
            pending = [
                (probe, remaining[step:])
                for probe, remaining in pending
                if len(remaining) > step and not is_matched[probe]
            ]
            step *= 8

    if rivals and len(
        matched_tile_rows := np.flatnonzero(np.isin(tile_ids, tile_ids[is_matched]))
    ):
        rows_by_tile = np.split(
            matched_tile_rows, group_starts(tile_ids[matched_tile_rows])[1:]
        )
        sources = [
            _find_candidate_sources(
                rows[is_matched[rows]],
                rows[is_candidate[rows]],
                doc_ids,
                contexts,
                tolerance,
            )
            for rows in rows_by_tile
        ]
        sources = np.concatenate(sources)
        key_cols = (doc_ids[sources], positions[sources])
        zeros = np.zeros_like(sources)
        yield *key_cols, zeros, *key_cols, zeros, zeros


def _find_candidate_sources(
    probes: np.ndarray,
    holders: np.ndarray,
    doc_ids: np.ndarray,
    contexts: np.ndarray,
    tolerance: MatchTolerance,
) -> np.ndarray:
    """Return all candidates in ``holders`` that may share a passage with a later probe.

    Each is scored against its most likely probe first. Small candidate sets are returned without scoring.
    """

    def iter_matching_sources(
        probe_rows: np.ndarray, source_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start in range(0, len(probe_rows), _PAIRS_AT_ONCE):
            probe = probe_rows[start : start + _PAIRS_AT_ONCE]
            source = source_rows[start : start + _PAIRS_AT_ONCE]
            yield source[
                score_context_pairs(contexts[probe], contexts[source], tolerance)[0]
            ]

    holders = holders[doc_ids[holders] < doc_ids[probes[-1]]]
    if len(holders) <= _FEW_RIVALS:
        return holders
    is_source = np.zeros(len(doc_ids), np.bool_)
    for pending in np.split(
        holders, range(_HOLDERS_AT_ONCE, len(holders), _HOLDERS_AT_ONCE)
    ):
        for probe_batch in np.split(
            probes[::-1], range(_ASKERS_AT_ONCE, len(probes), _ASKERS_AT_ONCE)
        ):
            if not len(
                pending := pending[
                    ~is_source[pending] & (doc_ids[pending] < doc_ids[probe_batch[0]])
                ]
            ):
                break
            bounds = match_upper_bound(
                contexts[probe_batch], contexts[pending], tolerance
            ) * (doc_ids[probe_batch, None] > doc_ids[pending])
            may_match = bounds.any(axis=0)
            for matched in iter_matching_sources(
                probe_batch[bounds.argmax(axis=0)[may_match]], pending[may_match]
            ):
                is_source[matched] = True
            rows, columns = np.nonzero(
                bounds * ((np.count_nonzero(bounds, axis=0) > 1) & ~is_source[pending])
            )
            for matched in iter_matching_sources(probe_batch[rows], pending[columns]):
                is_source[matched] = True
    return np.flatnonzero(is_source)


def _iter_candidate_pairs(
    all_probes: np.ndarray,
    holders: np.ndarray,
    doc_ids: np.ndarray,
    contexts: np.ndarray,
    tolerance: MatchTolerance,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's row index with those of the earlier candidates that share enough words with it, best first.

    Batches with few pairs skip the filtering and ranking.
    """
    for start in range(0, len(all_probes), _ASKERS_AT_ONCE):
        probes = all_probes[start : start + _ASKERS_AT_ONCE]
        earlier_counts = np.searchsorted(doc_ids[holders], doc_ids[probes]).tolist()
        if sum(earlier_counts) <= _FEW_PAIRS:
            yield from (
                (probe, holders[:count]) for probe, count in zip(probes, earlier_counts)
            )
            continue
        bounds = match_upper_bound(
            contexts[probes], contexts[holders[: earlier_counts[-1]]], tolerance
        )
        for row in np.flatnonzero(bounds.any(axis=1)):
            if len(eligible := np.flatnonzero(bounds[row, : earlier_counts[row]])):
                yield probes[row], holders[
                    eligible[np.argsort(-bounds[row, eligible], kind="stable")]
                ]
