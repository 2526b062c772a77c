"""Dense seeding: a k-mer seed at every word, short enough that every passage within the edit tolerance retains one.

Seeds that are consecutive in all their occurrences form a run, and every seed of a run yields the same alignments. A
seed is uncovered if it also occurs in an earlier document and lies in no known passage. A word repeated many times
produces a tandem repeat, in which the same seed occurs at consecutive positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playloom.llm.batches import Batches, to_bytes_list, map_columns, iter_chunks
from playloom.llm.blocks import slice_batches
from playloom.llm.corpus import repartition_if_small
from playloom.llm.packs import (
    PACK_SCHEMA,
    to_blobs,
    from_blobs,
    group_starts,
    map_blocks,
    pack_records,
)
from playloom.llm.words import Words, ngram_hashes, split_words
from playloom.operators.joins import HOT_KEY_ROWS, lookup
from playloom.operators.staging import Staged, stage

# Smaller codes are reserved as sentinels for positions outside a text.
LEAST_CODE = 2

# ``holders`` is a seed's total occurrence count. Its source is an occurrence in the earliest document.
_SEED = [
    ("position", "<i4"),
    ("seed", "<i8"),
    ("holders", "<i8"),
    ("source_doc_id", "<i8"),
    ("source_position", "<i4"),
]
RUN = np.dtype([*_SEED, ("length", "<i4")])
_SHARED = np.dtype([("doc_id", "<i8"), *_SEED])
_OCCURRENCE = np.dtype([("key", "<u4"), ("doc_id", "<i8"), ("position", "<i4")])
_HOLDER = "seed bigint, doc_id bigint, position int, inner boolean"

_BLOCK_CODE_BYTES = 4 << 20
# Small packs compress poorly, so the number of occurrences a task buffers before packing grows with the block count.
_PACK_RECORDS, _MOST_GATHERED = 8192, 1 << 20
_DOCUMENTS_AT_ONCE = 1000
_WINDOWS_AT_ONCE = 10_000
# Fraction of texts sampled to detect hot k-mers, and the maximum number of hot k-mers.
_HOT_SAMPLE, _MAX_HOT_GRAMS = 0.01, 100_000
# A text with at least this many occurrences of a hot k-mer is matched to an earlier text with a similar count.
_PERIODIC_REPEATS = 8


@dataclass(frozen=True)
class MatchTolerance:
    """Bounds for passages of ``min_words`` to ``2 * min_words`` words with at most one edit per ``penalty`` words."""

    min_words: int
    penalty: float

    @property
    def lengths(self) -> range:
        return range(self.min_words, 2 * self.min_words + 1)

    def edits(self, words: int) -> int:
        return int(words / self.penalty)

    @property
    def most_edits(self) -> int:
        return self.edits(self.lengths[-1])

    @property
    def least_matches(self) -> int:
        return self.min_words - self.edits(self.min_words)

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest word sequence guaranteed to remain unedited."""
        return min(n // (self.edits(n) + 1) for n in self.lengths)

    @property
    def densities(self) -> dict[int, int]:
        """Map of minimum shared seeds to window size. Every passage meets an entry; an edit breaks ``k`` seeds."""
        k = self.seed_words
        return {n - k + 1 - k * self.edits(n): n - k + 1 for n in self.lengths}


def hash_words(texts: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return ``codes``, a 32-bit hash per word, for each text that is long enough to be a source."""

    def encode(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            words = split_words(to_bytes_list(chunk["text"]))
            if len(
                long_enough := np.flatnonzero(
                    np.diff(words.bounds) >= tolerance.least_matches
                )
            ):
                yield chunk["doc_id"].take(long_enough), to_blobs(
                    _codes(words), words.bounds
                ).take(long_enough)

    return map_columns(
        repartition_if_small(texts), encode, "doc_id bigint, codes binary"
    )


def _codes(words: Words) -> np.ndarray:
    """Hash all words in one vectorised pass, mixing each 8-byte chunk with the number of bytes left in its word."""
    uint64_view = np.ndarray(
        len(words.data), "<u8", words.data + bytes(7), strides=(1,)
    )
    counts = (words.ends - words.starts + 7) // 8
    offsets = np.repeat(words.starts, counts) + 8 * _concat_ranges(counts)
    remaining = (np.repeat(words.ends, counts) - offsets).view(np.uint64)
    hashes = splitmix64_finalize(
        splitmix64_finalize(uint64_view[offsets] << 64 - 8 * np.minimum(remaining, 8))
        + remaining
    ).astype(np.uint32)
    prefix_sums = np.cumsum(hashes, dtype=np.uint32)[np.cumsum(counts) - 1]
    return np.maximum(np.diff(prefix_sums, prepend=np.uint32(0)), LEAST_CODE)


def find_shared_runs(encoded: Staged, tolerance: MatchTolerance) -> DataFrame:
    """Return each document's ``runs`` of k-mers shared with another document, as ``RUN`` records in text order.

    Occurrences are shuffled into blocks by k-mer, and the shared ones are shuffled again by document. Hot k-mers
    would skew their blocks, so they bypass the first shuffle and only their aggregates are shuffled. Hash collisions
    only add spurious occurrences.
    """
    k = tolerance.seed_words
    cores = encoded.frame.sparkSession.sparkContext.defaultParallelism
    blocks, (hot, hot_rows) = max(
        cores, encoded.size_bytes // _BLOCK_CODE_BYTES
    ), _find_hot_kmers(encoded.frame, k)

    def partition_by_kmer(batches: Batches) -> Iterator[tuple]:
        occurrences = _iter_kmer_occurrences(batches, k, hot, are_hot=False)
        for kmers, doc_ids, positions in _coalesce_batches(
            occurrences, min(blocks * _PACK_RECORDS, _MOST_GATHERED)
        ):
            yield pack_records(
                _OCCURRENCE,
                kmers,
                blocks,
                (kmers >> 32).astype(np.uint32),
                doc_ids,
                positions,
            )

    def partition_by_document(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield _pack_by_document(
                blocks, *(batch[name].to_numpy() for name in _SHARED.names)
            )

    packs = map_columns(encoded.frame, partition_by_kmer, PACK_SCHEMA)
    shared = map_blocks(
        packs,
        blocks,
        _OCCURRENCE,
        partial(_shared, blocks, tolerance.min_words - k + 1),
        PACK_SCHEMA,
    )
    if len(hot):
        shared = shared.union(
            map_columns(
                _aggregate_hot_seeds(hot_rows), partition_by_document, PACK_SCHEMA
            )
        )
    return map_blocks(
        shared,
        blocks,
        _SHARED,
        partial(_build_runs, tolerance.min_words),
        "doc_id bigint, runs binary",
    )


def _iter_kmer_occurrences(
    batches: Batches, k: int, hot: np.ndarray, are_hot: bool
) -> Iterator[list[np.ndarray]]:
    for chunk in iter_chunks(batches, "codes"):
        occurrences = _extract_kmers(chunk, k)
        selected = np.isin(occurrences[0], hot) == are_hot if len(hot) else slice(None)
        yield [column[selected] for column in occurrences]


def _coalesce_batches(
    chunks: Iterator[list[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks into batches of at least ``min_rows`` rows. The last batch may be smaller."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(columns[0]) for columns in buffer) >= min_rows:
            merged, buffer = list(map(np.concatenate, zip(*buffer))), []
            yield merged
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _extract_kmers(
    docs: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document id and position of every k-mer."""
    codes, bounds = from_blobs(docs["codes"], np.uint32)
    counts = np.maximum(np.diff(bounds) - k + 1, 0)
    kmers = ngram_hashes(codes.astype(np.uint64), k)[
        np.repeat(bounds[:-1], counts) + (positions := _concat_ranges(counts))
    ]
    return (
        splitmix64_finalize(kmers).view(np.int64),
        np.repeat(docs["doc_id"].to_numpy(), counts),
        positions.astype(np.int32),
    )


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _pack_by_document(blocks: int, doc_ids: np.ndarray, *columns: np.ndarray) -> tuple:
    return pack_records(
        _SHARED,
        splitmix64_finalize(doc_ids.astype(np.uint64)),
        blocks,
        doc_ids,
        *columns,
    )


def _shared(blocks: int, passage_seeds: int, found: np.ndarray) -> Iterator[tuple]:
    """Yield the occurrences of k-mers that appear in more than one document.

    Seed ids are derived from occurrence positions, so a seed that always follows another by one word gets the next id.
    The source of its n-th occurrence in a document is the n-th in the earliest one, keeping periodic copies aligned.
    """
    indexed_keys = np.sort(
        found["key"].astype(np.uint64) << 32 | np.arange(len(found), dtype=np.uint64)
    )
    if not (is_duplicate := np.diff(indexed_keys >> 32) == 0).any():
        return
    repeated = indexed_keys[
        np.r_[False, is_duplicate] | np.r_[is_duplicate, False]
    ].astype(np.uint32)
    keys, doc_ids, positions = (found[name][repeated] for name in _OCCURRENCE.names)
    order = np.lexsort((positions, doc_ids, keys))
    doc_ids = doc_ids[order]
    positions = positions[order]

    starts = group_starts(keys)
    per_doc_counts = np.diff(group_starts(keys, doc_ids), append=len(keys))
    sizes = np.diff(starts, append=len(keys))
    first = np.repeat(starts, sizes)
    total_counts = np.repeat(sizes, sizes)
    first_doc_counts = np.repeat(per_doc_counts, per_doc_counts)[first]
    sources = first + np.minimum(_concat_ranges(per_doc_counts), first_doc_counts - 1)
    np.put(
        sources, *_find_tandem_repeat_sources(keys, doc_ids, positions, passage_seeds)
    )
    hashes = splitmix64_finalize(
        splitmix64_finalize(doc_ids.astype(np.uint64))
        + (positions - positions[first]).astype(np.uint64)
    )
    seed_ids = np.repeat(
        np.add.reduceat(hashes.view(np.int64), starts) + positions[starts], sizes
    )
    columns = (
        doc_ids,
        positions,
        seed_ids,
        total_counts,
        doc_ids[sources],
        positions[sources],
    )
    yield _pack_by_document(
        blocks, *(column[total_counts > first_doc_counts] for column in columns)
    )


def _find_tandem_repeat_sources(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, min_seeds: int
) -> tuple:
    """Return the indices of sorted occurrences in tandem repeats of at least ``min_seeds`` seeds, and their sources.

    Sources lie in the longest earlier repeat. A repeat longer than its source is split into equal segments, each
    positioned so that its alignment can be extended over the whole source.
    """
    starts = group_starts(keys, doc_ids, positions - np.arange(len(keys)))
    lengths = np.diff(starts, append=len(keys))
    starts = starts[lengths >= min_seeds]
    lengths = lengths[lengths >= min_seeds]
    order = np.lexsort((-starts, lengths, keys[starts]))
    doc_starts = group_starts(keys[starts], doc_ids[starts])
    previous = np.repeat(doc_starts - 1, np.diff(doc_starts, append=len(starts)))
    longest = order[np.maximum.accumulate(np.argsort(order))[previous]]
    matched = np.flatnonzero((previous >= 0) & (keys[starts[longest]] == keys[starts]))
    offsets = _concat_ranges(lengths[matched])
    matched = np.repeat(matched, lengths[matched])
    source_start = starts[longest[matched]]
    source_len = lengths[longest[matched]]
    seg_len = -(lengths[matched] // (-lengths[matched] // source_len))
    return starts[matched] + offsets, source_start + offsets % seg_len + (
        offsets >= seg_len
    ) * (source_len - seg_len)


def _build_runs(longest: int, found: np.ndarray) -> Iterator[tuple]:
    """Yield each document's runs, keyed by first seed. Every occurrence of a run is split after ``longest`` seeds."""
    order = np.lexsort((found["position"], found["doc_id"]))
    doc_ids = found["doc_id"][order]
    indices = np.arange(len(order))
    contiguous_starts = group_starts(
        doc_ids, found["position"][order] - indices, found["seed"][order] - indices
    )
    starts = np.flatnonzero(
        _concat_ranges(np.diff(contiguous_starts, append=len(order))) % longest == 0
    )
    runs = np.empty(len(starts), RUN)
    first_seeds = order[starts]
    doc_starts = group_starts(doc_ids[starts])
    for name, _ in _SEED:
        runs[name] = found[name][first_seeds]
    runs["length"] = np.diff(starts, append=len(order))
    yield doc_ids[starts[doc_starts]], to_blobs(runs, np.r_[doc_starts, len(runs)])


def _find_hot_kmers(encoded: DataFrame, k: int) -> tuple[np.ndarray, Staged | None]:
    """Return the hashes and occurrences of k-mers whose frequency exceeds the hot-key threshold.

    Candidates come from a sample and are then counted exactly, because a few repetitive texts can bias the sample.
    """

    def count_kmers(batches: Batches) -> Iterator[tuple]:
        return (
            np.unique(_extract_kmers(chunk, k)[0], return_counts=True)
            for chunk in iter_chunks(batches, "codes")
        )

    def collect_frequent(threshold: float, counts: DataFrame) -> np.ndarray:
        totals = (
            counts.groupBy("gram")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > threshold)
            .orderBy(desc("n"))
        )
        return np.array([row.gram for row in totals.take(_MAX_HOT_GRAMS)], np.int64)

    hot_threshold = int(encoded.sparkSession.conf.get(*HOT_KEY_ROWS))
    sample_counts = map_columns(
        encoded.sample(_HOT_SAMPLE, seed=0), count_kmers, "gram bigint, n bigint"
    )
    if not len(
        candidates := collect_frequent(hot_threshold * _HOT_SAMPLE, sample_counts)
    ):
        return candidates, None
    extract_occurrences = partial(
        _iter_kmer_occurrences, k=k, hot=candidates, are_hot=True
    )
    occurrences = stage(
        map_columns(
            encoded, extract_occurrences, "gram bigint, doc_id bigint, position int"
        )
    )
    hot = collect_frequent(hot_threshold, occurrences.frame.withColumn("n", lit(1)))
    return hot, replace(
        occurrences, frame=occurrences.frame.filter(col("gram").isin(hot.tolist()))
    )


def _aggregate_hot_seeds(occurrences: Staged) -> DataFrame:
    """Compute the equivalent of ``_shared`` for hot k-mers, using map-side partial aggregation."""
    doc_id, position, earliest = map(col, ("doc_id", "position", "earliest"))
    first_occurrences = occurrences.frame.groupBy("gram").agg(
        F.min(struct(doc_id, position)).alias("earliest")
    )
    seed_id = shiftright(
        bit_xor(xxhash64(doc_id, position - earliest.position)), 1
    ) + F.min(earliest.position)
    seeds = (
        lookup(occurrences, first_occurrences, "gram")
        .groupBy(
            "gram",
            earliest.doc_id.alias("source_doc_id"),
            earliest.position.alias("source_position"),
        )
        .agg(
            seed_id.alias("seed"),
            F.count("*").alias("holders"),
            F.max(doc_id).alias("last"),
        )
    )
    sources = {
        f"source_{name}": coalesce(f"model_{name}", f"source_{name}")
        for name in ("doc_id", "position")
    }
    shared = lookup(
        _match_periodic_occurrences(occurrences),
        seeds.filter("last > source_doc_id"),
        "gram",
        keys_from=occurrences,
    )
    return shared.withColumns(sources).select(*_SHARED.names)


def _match_periodic_occurrences(occurrences: Staged) -> DataFrame:
    """Return all occurrences, matching those in periodic text to a reference: the earliest text with a similar count.

    Occurrences are paired in order, so the periodic region is aligned in one step instead of comparing each seed with
    all the others. A text has fewer than twice as many occurrences as its reference (``model``). If it has more than
    the reference, its second half is aligned to the reference's end.
    """
    count = size("positions")
    ref_count = size("model.positions")
    ref_positions = col("model.positions")
    texts = occurrences.frame.groupBy("gram", "doc_id").agg(
        sort_array(collect_list("position")).alias("positions")
    )
    texts = stage(texts.withColumn("digits", length(F.bin(count))))
    periodic = texts.frame.filter(count >= _PERIODIC_REPEATS)
    references = periodic.groupBy("gram", "digits").agg(
        F.min(struct("doc_id", "positions")).alias("model")
    )

    tail_len = when(count > ref_count, shiftright(count, 1)).otherwise(0)
    has_ref = col("model.doc_id") < col("doc_id")
    matched = concat(
        F.slice(ref_positions, 1, count - tail_len),
        F.slice(ref_positions, ref_count - tail_len + 1, tail_len),
    )
    matched = when(has_ref, matched).otherwise(array()).alias("model_position")
    return lookup(texts, references, ["gram", "digits"], "left").select(
        "gram",
        "doc_id",
        when(has_ref, col("model.doc_id")).alias("model_doc_id"),
        inline(arrays_zip(col("positions").alias("position"), matched)),
    )


def decode_runs(
    docs: pa.RecordBatch, later_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's runs and their row indices. ``later_only`` keeps only runs found in an earlier document too."""
    runs, bounds = from_blobs(docs["runs"], RUN)
    rows = np.repeat(np.arange(len(docs)), np.diff(bounds))
    selected = (
        runs["source_doc_id"] < docs["doc_id"].to_numpy()[rows]
        if later_only
        else slice(None)
    )
    return runs[selected], rows[selected]


def build_run_postings(shared: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return a posting for every run occurrence that may lie in a source.

    A source has the same seed density and the same rarest seed as its passage. ``telling`` flags occurrences that may
    be that seed, and ``inner`` flags all but the first in a tandem repeat. A repeat is evaluated as a whole, because
    its first run represents the rest.
    """

    def emit_postings(batches: Batches) -> Iterator[list]:
        for docs in slice_batches(iter_chunks(batches, "runs"), _DOCUMENTS_AT_ONCE):
            runs, rows = decode_runs(docs, later_only=False)
            bounds, run_idx, positions = _to_global_positions(
                runs, rows, np.zeros(len(docs), np.int64), tolerance
            )
            frequency = np.zeros(bounds[-1], np.float32)
            is_inner = _is_inner_run(runs, rows)
            frequency[positions], run_groups = (
                runs["holders"][run_idx],
                np.cumsum(~is_inner) - 1,
            )
            seed_groups = run_groups[run_idx]
            is_dense = _is_dense(positions, tolerance)
            may_be_rarest = np.bincount(seed_groups) >= min(tolerance.densities)
            candidates = np.flatnonzero(is_dense & ~may_be_rarest[seed_groups])
            may_be_rarest[
                seed_groups[
                    candidates[
                        _may_be_rarest(frequency, positions[candidates], tolerance)
                    ]
                ]
            ] = True
            yield _build_posting_columns(
                docs,
                runs,
                rows,
                is_inner,
                seed_groups[is_dense],
                may_be_rarest[run_groups],
            )

    return map_columns(shared, emit_postings, f"{_HOLDER}, telling boolean")


def build_postings_in_regions(
    shared: Staged, regions: Staged, tolerance: MatchTolerance
) -> DataFrame:
    """Return postings, with their ``inner`` flag, for runs that may lie in a source within the document's ``areas``."""

    def emit_postings(batches: Batches) -> Iterator[list]:
        for docs in slice_batches(iter_chunks(batches, "runs"), _DOCUMENTS_AT_ONCE):
            runs, rows = decode_runs(docs, later_only=False)
            bounds, run_idx, positions = _to_global_positions(
                runs, rows, np.zeros(len(docs), np.int64), tolerance
            )
            mask = (
                _is_dense(positions, tolerance)
                & _is_within_spans(docs["areas"], bounds, tolerance.seed_words)[
                    positions
                ]
            )
            is_inner = _is_inner_run(runs, rows)
            yield _build_posting_columns(
                docs, runs, rows, is_inner, (np.cumsum(~is_inner) - 1)[run_idx[mask]]
            )

    return map_columns(
        lookup(shared, regions, "doc_id", skewed=False, wide=True),
        emit_postings,
        _HOLDER,
    )


def _build_posting_columns(
    docs: pa.RecordBatch,
    runs: np.ndarray,
    rows: np.ndarray,
    is_inner: np.ndarray,
    groups: np.ndarray,
    *extra: np.ndarray,
) -> list[np.ndarray]:
    """Return the ``_HOLDER`` columns for the runs in ``groups``. A group is a non-inner run plus its tandem repeat."""
    selected = np.flatnonzero(
        np.bincount(groups, minlength=len(runs))[np.cumsum(~is_inner) - 1]
    )
    return [
        column[selected]
        for column in (
            runs["seed"],
            docs["doc_id"].to_numpy()[rows],
            runs["position"],
            is_inner,
            *extra,
        )
    ]


def _to_global_positions(
    runs: np.ndarray, rows: np.ndarray, ends: np.ndarray, tolerance: MatchTolerance
) -> tuple[np.ndarray, ...]:
    """Return the document bounds, and each seed's run index and position, in the concatenated documents.

    Each document extends at least to its entry in ``ends``, and documents are separated by a passage length of padding.
    """
    np.maximum.at(ends, rows, runs["position"].astype(np.int64) + runs["length"])
    bounds = np.cumsum(np.r_[0, ends] + tolerance.lengths[-1])
    run_idx = np.repeat(np.arange(len(runs)), runs["length"])
    return (
        bounds,
        run_idx,
        (bounds[rows] + runs["position"])[run_idx] + _concat_ranges(runs["length"]),
    )


def _is_dense(positions: np.ndarray, tolerance: MatchTolerance) -> np.ndarray:
    """Return whether each seed lies in a window dense enough for a passage. ``positions`` must be ascending."""
    deltas = np.zeros(len(positions) + 1, np.int32)
    for min_seeds, n in tolerance.densities.items():
        is_dense = (
            positions[min_seeds - 1 :]
            - positions[: max(len(positions) - min_seeds + 1, 0)]
            < n
        )
        deltas[: len(is_dense)] += is_dense
        deltas[min_seeds:] -= is_dense
    return np.cumsum(deltas[:-1]) > 0


def _may_be_rarest(
    frequency: np.ndarray, positions: np.ndarray, tolerance: MatchTolerance
) -> np.ndarray:
    """Return whether the seed at each position may be the rarest in a passage, with ties going to the first."""
    densities = tolerance.densities
    radius = max(densities.values()) - 1

    def meets_density(windows: np.ndarray) -> np.ndarray:
        centre = windows[:, radius, None]
        mask = np.hstack(
            [
                np.zeros_like(centre, np.bool_),
                windows[:, :radius] > centre,
                windows[:, radius:] >= centre,
            ]
        )
        is_dense = np.count_nonzero(mask, axis=1) >= min(densities)
        sums = mask[is_dense].T.astype(np.min_scalar_type(2 * radius + 1), order="C")
        np.cumsum(sums, axis=0, dtype=sums.dtype, out=sums)
        before = sums[: radius + 1]
        after = sums[radius + 1 :]
        is_dense[is_dense] = np.any(
            [
                (after[:n] - before[-n:]).max(0) >= min_seeds
                for min_seeds, n in densities.items()
            ],
            0,
        )
        return is_dense

    windows = sliding_window_view(frequency, 2 * radius + 1)
    chunks = np.split(
        positions, range(_WINDOWS_AT_ONCE, len(positions), _WINDOWS_AT_ONCE)
    )
    return np.concatenate([meets_density(windows[chunk - radius]) for chunk in chunks])


def _is_inner_run(runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    is_inner = np.ones(len(runs), np.bool_)
    is_inner[
        group_starts(rows, runs["seed"], runs["position"] - np.arange(len(runs)))
    ] = False
    return is_inner


def select_probe_runs(
    shared: Staged, covered: Staged, tolerance: MatchTolerance
) -> DataFrame:
    """Select runs with an uncovered seed, such that every passage with an uncovered seed contains at least one.

    A passage's rarest uncovered seed has enough covered or more frequent seeds nearby to meet the density threshold.
    """

    def is_probe(
        docs: pa.RecordBatch,
        bounds: np.ndarray,
        frequency: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        return _may_be_rarest(frequency, positions, tolerance)

    return _select_uncovered_runs(shared.frame, covered, tolerance, is_probe)


def select_runs_in_regions(
    shared: Staged, covered: Staged, regions: Staged, tolerance: MatchTolerance
) -> DataFrame:
    """Select all runs with an uncovered seed in one of their document's ``areas``."""

    def in_region(
        docs: pa.RecordBatch,
        bounds: np.ndarray,
        frequency: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        return _is_within_spans(docs["areas"], bounds, tolerance.seed_words)[positions]

    return _select_uncovered_runs(
        lookup(shared, regions, "doc_id", skewed=False, wide=True),
        covered,
        tolerance,
        in_region,
    )


def _select_uncovered_runs(
    shared: DataFrame, covered: Staged, tolerance: MatchTolerance, predicate: Callable
) -> DataFrame:
    """Return the runs with an uncovered seed that satisfies ``predicate``, and their lengths in ``words``.

    ``predicate`` receives a batch of documents, their bounds when concatenated with a passage length of padding, the
    seed frequency at each position (infinite where covered), and the positions of the uncovered seeds.

    A run is ``inner`` if the same seed is selected at the previous word, in which case only the starts of other tandem
    repeats can yield new alignments. It is ``bordering`` if a passage through it or its tandem repeat could also
    contain a covered seed.
    """
    k = tolerance.seed_words
    radius = tolerance.lengths[-1] - tolerance.seed_words

    def select_runs(batches: Batches) -> Iterator[tuple]:
        for docs in slice_batches(iter_chunks(batches, "runs"), _DOCUMENTS_AT_ONCE):
            runs, rows = decode_runs(docs, later_only=True)
            bounds, run_idx, positions = _to_global_positions(
                runs, rows, docs["last"].to_numpy().astype(np.int64), tolerance
            )
            frequency = np.zeros(bounds[-1], np.float32)
            is_covered = _is_within_spans(docs["spans"], bounds, k)
            frequency[positions], frequency[is_covered] = (
                runs["holders"][run_idx],
                np.inf,
            )
            is_uncovered = ~is_covered[positions]
            selected = np.unique(
                run_idx[is_uncovered][
                    predicate(docs, bounds, frequency, positions[is_uncovered])
                ]
            )
            *columns, lengths = (
                runs[name][selected]
                for name in ("seed", "position", "holders", "length")
            )
            starts = bounds[rows[selected]] + runs["position"][selected]
            covered_pos = np.flatnonzero(is_covered)
            near_covered = covered_pos.searchsorted(
                starts - radius
            ) < covered_pos.searchsorted(starts + lengths + radius)
            is_inner = _is_inner_run(runs[selected], rows[selected])
            run_groups = np.cumsum(~is_inner) - 1
            near_covered = np.bincount(run_groups, near_covered)[run_groups] > 0
            yield docs["doc_id"].take(
                rows[selected]
            ), *columns, lengths + k - 1, is_inner, near_covered

    with_spans = lookup(shared, covered, "doc_id", "left", skewed=False, wide=True)
    with_spans = with_spans.withColumn(
        "last", coalesce(array_max("spans.end_word"), lit(0))
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    schema = "doc_id bigint, seed bigint, position int, holders bigint, words int, inner boolean, bordering boolean"
    return map_columns(with_spans, select_runs, schema)


def _is_within_spans(spans: pa.Array, bounds: np.ndarray, k: int) -> np.ndarray:
    """Return whether each k-mer of the texts concatenated at ``bounds`` lies within one of its text's spans."""
    in_span = np.zeros(bounds[-1], np.bool_)
    for doc_start, doc_end, doc_spans in zip(
        bounds.tolist(), bounds[1:].tolist(), spans.to_pylist()
    ):
        for span in doc_spans:
            in_span[
                doc_start
                + span["start_word"] : min(
                    doc_start + span["end_word"] - k + 1, doc_end
                )
            ] = True
    return in_span


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
