"""Near-duplicate passage detection across documents, using collinear chaining of k-mer seeds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, islice
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from playloom.functions.columns import record
from playloom.llm.alignment import Alignment, align, chains, align_through_anchor
from playloom.llm.batches import Batches, map_records, iter_chunks
from playloom.llm.corpus import select_id_and_text, deduplicate_by_id
from playloom.llm.dense_seeds import (
    MatchTolerance,
    build_postings_in_regions,
    build_run_postings,
    decode_runs,
    select_runs_in_regions,
    find_shared_runs,
    select_probe_runs,
    hash_words,
)
from playloom.llm.packs import group_starts
from playloom.llm.passages import merge_passages
from playloom.llm.seed_holders import promising_anchors
from playloom.operators.joins import lookup
from playloom.operators.ordering import top_per_group
from playloom.operators.staging import Staged, StageFn, checkpoint, stage_by, workspace
from playloom.session import overriding

# Round excerpt bounds to multiples of this many words, so that copies of a passage reuse the same few excerpts.
_EXCERPT_GRID = 32

_RANGE = "struct<doc_id: bigint, start: int, end: int>"
_CHAIN = f"copy {_RANGE}, source {_RANGE}, x array<int>, y array<int>, words array<int>, edits array<int>"


@dataclass(frozen=True)
class Chaining:
    """Match thresholds: a passage needs at least ``min_words`` and an edit rate of at most ``1 - min_identity``."""

    min_words: int = 50
    min_identity: float = 0.8
    # Maximum words a chain may skip between two seeds, and maximum consecutive edits in an alignment.
    max_gap: int = 100
    max_gap_edits: int = 12

    def __post_init__(self) -> None:
        if not 0.5 <= self.min_identity < 1 or self.min_words < 1:
            raise ValueError(
                "min_identity must be at least 0.5 and below 1, and min_words must be positive"
            )

    @cached_property
    def tolerance(self) -> MatchTolerance:
        # Subtract an epsilon so that rounding doesn't reject a passage at exactly ``min_identity``.
        return MatchTolerance(self.min_words, (1 - 1e-12) / (1 - self.min_identity))


class _Match(NamedTuple):
    """An exact match of length ``words`` at text offset ``x`` and source offset ``y``; its passage allows ``edits``."""

    x: int
    y: int
    words: int
    edits: int = 0


_Aligner = Callable[[list, list, list[_Match], Chaining], list[Alignment]]


def fuzzy_repeats(docs: DataFrame, chaining: Chaining = Chaining()) -> DataFrame:
    """Find exact and near duplicates of passages from documents with a smaller id, along with their sources.

    Returns ``doc_id``, ``kept``, ``start_word`` and ``end_word`` for ``remove_passages``, plus the minimum
    ``source_doc_id`` and ``identity`` over each passage's alignments. A kept passage is its own source.

    Seeds are k-mers starting at every word, short enough that at least one survives a passage's edits. They are joined
    across all documents once. Matches are then chained and aligned in three passes, each over what is still uncovered:

    1. Match every seed to its earliest occurrence, so a passage with ``n`` copies takes ``n`` alignments.
    2. In regions with enough seed density for a passage, screen the rarest seeds against all their earlier postings
       that are also in such regions.
    3. Around the seeds that passed, compare all other seeds exactly against all earlier postings that passed.

    For a passage of up to twice ``min_words``, this reports every unedited run of at least k words; a longer passage
    is found in parts. Every result is verified by word-level alignment on 32-bit word hashes, and starts and ends
    with a word that matches its source.

    Null, empty and short texts yield no passages, nor does repetition within a single text. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Long texts are not truncated.
    Extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    with overriding(spark, "spark.sql.parquet.compression.codec", "zstd"), workspace(
        spark, "fuzzy-repeats"
    ) as store:
        with workspace(spark, "codes") as store_hashes:
            hashed_docs = store_hashes(
                hash_words(
                    select_id_and_text(deduplicate_by_id(docs)), chaining.tolerance
                )
            )
            shared_runs = store(find_shared_runs(hashed_docs, chaining.tolerance))
            # Every later step extracts excerpts, so partition the documents once and shuffle only the requested ranges.
            hashed_docs = stage_by(hashed_docs.frame, "doc_id")
        aligned = _verify_chains(
            _chain_to_earliest_sources(shared_runs, chaining),
            hashed_docs,
            _align_along_chain,
            chaining,
            store,
        )
        aligned = _align_uncovered_seeds(
            aligned.frame, shared_runs, hashed_docs, chaining, store
        )
        aggregations = F.min("source_doc_id").alias("source_doc_id"), F.min(
            "identity"
        ).alias("identity")
        return checkpoint(merge_passages(aligned, *aggregations))


def _align_uncovered_seeds(
    aligned: DataFrame,
    shared_runs: Staged,
    hashed_docs: Staged,
    chaining: Chaining,
    store: StageFn,
) -> DataFrame:
    """Extend ``aligned`` with alignments through the seeds it doesn't cover yet.

    Every passage with an uncovered seed has one that passes screening, so all its seeds are near a passing seed.
    Aligning the best anchor per half-passage window covers most of them, and the rest then get one anchor each.
    """

    def align_best_anchors(anchors: DataFrame, bucket: Column) -> Staged:
        sort_cols = list(
            map(col, ("cost", "source_doc_id", "position", "source_position"))
        )
        best_anchors = top_per_group(
            anchors.withColumn("place", bucket),
            ["doc_id", "place"],
            sort_cols,
            1,
            "rank",
        )
        return _verify_chains(
            _chain_anchors(best_anchors, chaining),
            hashed_docs,
            _align_through_matches,
            chaining,
            store,
        )

    tolerance = chaining.tolerance
    position = col("position")
    if not (
        probes := store(
            select_probe_runs(
                shared_runs, store(_get_covered_spans(aligned)), tolerance
            )
        )
    ).rows:
        return aligned
    postings = store(
        _find_candidate_postings(
            probes.frame, build_run_postings(shared_runs.frame, tolerance), store
        )
    )
    probes = store(_filter_runs_with_earlier_postings(probes, postings, store))
    if not (
        screened := store(
            promising_anchors(
                probes, postings, hashed_docs, tolerance, store, False, rivals=True
            )
        )
    ).rows:
        return aligned
    anchors = replace(screened, frame=screened.frame.filter("words > 0"))
    half_passage_bucket = floor(position / (tolerance.min_words / 2))
    aligned = aligned.union(
        align_best_anchors(anchors.frame.filter("cost <= 0"), half_passage_bucket).frame
    )

    # Any source also passed screening, so all its seeds are near its own occurrence of a passing seed.
    join_keys = ["doc_id", "position"]
    passed_probes = lookup(
        probes,
        store(anchors.frame.select(join_keys).distinct()),
        join_keys,
        "left_semi",
        skewed=False,
        wide=True,
    )
    candidate_doc_ids = store(
        screened.frame.filter("words = 0").select("doc_id").distinct()
    )
    sources = lookup(
        _find_candidate_postings(passed_probes, postings, store),
        candidate_doc_ids,
        "doc_id",
        "left_semi",
        skewed=False,
        wide=True,
    )
    postings = store(
        build_postings_in_regions(
            shared_runs, store(_get_source_regions(sources, tolerance)), tolerance
        )
    )

    # An anchor in a tandem repeat also probes for the following words, which its own passage may not cover. Any that
    # remain uncovered are probed individually in a second pass.
    margin = tolerance.lengths[-1]
    for start, inner in (
        (greatest(position - margin, lit(0)), col("inner")),
        (position, lit(False)),
    ):
        region = record(start_word=start, end_word=position + col("words") + margin)
        regions = store(
            anchors.frame.groupBy("doc_id").agg(collect_list(region).alias("areas"))
        )
        uncovered_runs = select_runs_in_regions(
            shared_runs, store(_get_covered_spans(aligned)), regions, tolerance
        )
        if not (probes := store(uncovered_runs.withColumn("inner", inner))).rows:
            break
        if not (
            anchors := store(
                promising_anchors(
                    probes, postings, hashed_docs, tolerance, store, exact=True
                )
            )
        ).rows:
            break
        aligned = aligned.union(align_best_anchors(anchors.frame, position).frame)
        predecessors = probes.frame.filter(col("inner")).select(
            "doc_id", (position - 1).alias("position")
        )
        if not (
            anchors := store(
                anchors.frame.join(predecessors, predecessors.columns, "left_semi")
            )
        ).rows:
            break
    return aligned


def _find_candidate_postings(
    probes: DataFrame, postings: Staged | DataFrame, store: StageFn
) -> DataFrame:
    """Return the postings that could be the source of a passage whose rarest uncovered seed is in a later probe run.

    Unless the passage also has covered seeds, that seed is the rarest overall, so the source flags it ``telling`` too.
    """
    doc_id = col("doc_id")
    max_doc_ids = F.max(doc_id).alias("last"), F.max(
        when(col("bordering"), doc_id)
    ).alias("last_bordering")
    seed_stats = probes.groupBy("seed").agg(*max_doc_ids)
    is_earlier = doc_id < when(col("telling"), col("last")).otherwise(
        col("last_bordering")
    )
    return (
        lookup(postings, store(seed_stats), "seed", wide=True)
        .filter(is_earlier)
        .drop("last", "last_bordering")
    )


def _filter_runs_with_earlier_postings(
    probes: Staged, postings: Staged, store: StageFn
) -> DataFrame:
    """Keep the probe runs that have an earlier posting, and set ``holders`` to their seed's count in ``postings``."""
    doc_id = col("doc_id")
    min_doc_ids = F.min(doc_id).alias("first"), F.min(
        when(col("telling"), doc_id)
    ).alias("first_telling")
    seed_stats = postings.frame.groupBy("seed").agg(
        *min_doc_ids, F.count("*").alias("left")
    )
    is_later = doc_id > when(col("bordering"), col("first")).otherwise(
        col("first_telling")
    )
    matched_probes = lookup(probes, store(seed_stats), "seed", wide=True).filter(
        is_later
    )
    return matched_probes.withColumn("holders", col("left")).drop(
        "first", "first_telling", "left"
    )


def _get_source_regions(postings: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return each document's regions (``areas``) that contain any source passage through one of these postings."""
    position = col("position")
    margin = tolerance.lengths[-1] + tolerance.most_edits
    # Runs in the same ``min_words`` window share a region, and each run has at most ``min_words`` seeds.
    start = position - position % tolerance.min_words
    region = record(
        start_word=greatest(start - margin, lit(0)),
        end_word=start + 2 * tolerance.min_words + margin,
    )
    return postings.groupBy("doc_id").agg(collect_set(region).alias("areas"))


def _get_covered_spans(aligned: DataFrame) -> DataFrame:
    """Return each document's ``spans`` that are already known to be duplicates."""
    spans = collect_list(struct("start_word", "end_word")).alias("spans")
    return (
        merge_passages(aligned.filter(~col("kept")).repartition("doc_id"))
        .groupBy("doc_id")
        .agg(spans)
    )


def _chain_to_earliest_sources(shared_runs: Staged, chaining: Chaining) -> DataFrame:
    """Chain each document's seeds to their earliest occurrences, keeping chains of at least half of ``min_words``.

    This filters out common phrases and chains contained in a longer one. Skipped seeds are left for later passes.
    """
    k = chaining.tolerance.seed_words
    min_chain_words = chaining.min_words // 2

    def chain_documents(batches: Batches) -> Iterator[tuple]:
        matches = (
            match
            for docs in iter_chunks(batches, "runs")
            for match in _find_earliest_matches(docs, k, min_chain_words)
        )
        for doc_id, doc_matches in groupby(matches, itemgetter(0)):
            doc_chains = _iter_document_chains(
                (match[1:] for match in doc_matches), chaining
            )
            spans = [
                (chain[0].x, chain[-1].x + chain[-1].words, source, chain)
                for source, chain in doc_chains
            ]
            max_end = 0
            for start, end, source, chain in sorted(
                spans, key=lambda span: (span[0], -span[1])
            ):
                if end - start >= min_chain_words and end > max_end:
                    max_end = end
                    yield _build_chain_row(doc_id, source, chain, chaining.min_words)

    return map_records(shared_runs.frame, chain_documents, _CHAIN)


def _find_earliest_matches(
    docs: pa.RecordBatch, k: int, min_shared_words: int
) -> Iterator[tuple]:
    """Yield exact matches as ``doc_id, source, x, y, words`` for document pairs with at least ``min_shared_words``."""
    runs, row_indices = decode_runs(docs, later_only=True)
    if len(runs):
        offsets = np.cumsum(runs["length"]) - runs["length"]
        x = runs["position"]
        y = runs["source_position"]
        starts = group_starts(
            row_indices, runs["source_doc_id"], x - offsets, y - offsets
        )
        order = np.lexsort((runs["source_doc_id"][starts], row_indices[starts]))
        lengths = np.add.reduceat(runs["length"], starts)[order] + k - 1
        sorted_starts = starts[order]
        columns = (
            docs["doc_id"].to_numpy()[row_indices[sorted_starts]],
            runs["source_doc_id"][sorted_starts],
            x[sorted_starts],
            y[sorted_starts],
            lengths,
        )
        pair_starts = group_starts(*columns[:2])
        meets_threshold = np.repeat(
            np.add.reduceat(lengths, pair_starts) >= min_shared_words,
            np.diff(pair_starts, append=len(lengths)),
        )
        yield from zip(*(column[meets_threshold].tolist() for column in columns))


def _chain_anchors(anchors: DataFrame, chaining: Chaining) -> DataFrame:
    """Build chains that cover all the anchors."""

    def chain_documents(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            matches = zip(
                *(
                    column.to_numpy().tolist()
                    for column in batch["matches"].flatten().flatten()
                )
            )
            for doc_id, count in zip(
                batch["doc_id"].to_pylist(),
                batch["matches"].value_lengths().to_pylist(),
            ):
                for source, chain in _iter_document_chains(
                    islice(matches, count), chaining
                ):
                    yield _build_chain_row(
                        doc_id, source, chain, 4 * chaining.min_words
                    )

    match = struct("source_doc_id", "position", "source_position", "words", "edits")
    return map_records(
        anchors.groupBy("doc_id").agg(collect_list(match).alias("matches")),
        chain_documents,
        _CHAIN,
    )


def _iter_document_chains(
    matches: Iterable[tuple], chaining: Chaining
) -> Iterator[tuple[int, list[_Match]]]:
    """Yield ``(source, chain)`` pairs for one document. Each match tuple must start with its source id."""
    matches_by_source: dict[int, dict] = defaultdict(dict)
    for source, x, y, *sizes in matches:
        matches_by_source[source][x, y] = _Match(x, y, *sizes)
    for source, source_matches in matches_by_source.items():
        lengths = {anchor: match.words for anchor, match in source_matches.items()}
        for chain in chains(lengths, reward=chaining.max_gap, max_gap=chaining.max_gap):
            yield source, [source_matches[anchor] for anchor in chain]


def _build_chain_row(
    doc_id: int, source: int, chain: list[_Match], margin: int
) -> tuple:
    """Build a ``_CHAIN`` row, including the word range needed from each document."""
    xs, ys, words, edits = zip(*chain)

    def get_excerpt_bounds(positions: tuple[int, ...]) -> tuple[int, int]:
        start = max(positions[0] - margin, 0)
        end = max(map(add, positions, words)) + margin
        return start - start % _EXCERPT_GRID, end + -end % _EXCERPT_GRID

    return (
        (doc_id, *get_excerpt_bounds(xs)),
        (source, *get_excerpt_bounds(ys)),
        xs,
        ys,
        words,
        edits,
    )


def _align_along_chain(
    text: list, source: list, chain: list[_Match], chaining: Chaining
) -> list[Alignment]:
    """Align along a chain. In periodic text this can miss the last match, which is then aligned separately."""
    scoring = (chaining.tolerance.penalty, chaining.max_gap_edits)
    last_match = chain[-1]
    alignments = align(text, source, [match[:2] for match in chain], *scoring)
    return (
        alignments
        if last_match.x + last_match.words <= alignments[-1].end
        else alignments + align(text, source, [last_match[:2]], *scoring)
    )


def _align_through_matches(
    text: list, source: list, chain: list[_Match], chaining: Chaining
) -> list[Alignment]:
    """Return the best alignment through each match not covered by the previous alignment."""
    alignments: list[Alignment] = []
    scoring = chaining.tolerance.penalty, chaining.max_gap_edits
    for x, y, words, edits in chain:
        if (not alignments or x + words > alignments[-1].end) and text[
            x : x + words
        ] == source[y : y + words]:
            if alignment := align_through_anchor(
                text, source, (x, y), chaining.min_words, edits, *scoring
            ):
                alignments.append(alignment)
    return alignments


def _verify_chains(
    candidate_chains: DataFrame,
    hashed_docs: Staged,
    aligner: _Aligner,
    chaining: Chaining,
    store_result: StageFn,
) -> Staged:
    """Align the chains and return the copy and source spans of every alignment of at least ``min_words``."""

    def align_chains(batches: Batches) -> Iterator[tuple]:
        for row in (
            row
            for chunk in iter_chunks(batches, "copy_codes")
            for row in chunk.to_pylist()
        ):
            (doc_id, x0, _), (source, y0, _) = (
                row["copy"].values(),
                row["source"].values(),
            )
            word_hashes = (
                np.frombuffer(row[f"{side}_codes"], np.uint32).tolist()
                for side in ("copy", "source")
            )
            chain = [
                _Match(x - x0, y - y0, *sizes)
                for x, y, *sizes in zip(*map(row.get, _Match._fields))
            ]
            for alignment in aligner(*word_hashes, chain, chaining):
                if alignment.end - alignment.start >= chaining.min_words:
                    yield doc_id, False, x0 + alignment.start, x0 + alignment.end, source, alignment.identity
                    yield source, True, y0 + alignment.source_start, y0 + alignment.source_end, source, alignment.identity

    schema = "doc_id bigint, kept boolean, start_word int, end_word int, source_doc_id bigint, identity double"
    with workspace(candidate_chains.sparkSession, "chains") as store:
        joined = staged_chains = store(candidate_chains)
        excerpts = store(_extract_excerpts(staged_chains.frame, hashed_docs, store))
        for side in ("source", "copy"):
            side_excerpts = Staged(
                excerpts.frame.toDF(side, f"{side}_codes"),
                excerpts.rows,
                excerpts.size_bytes,
            )
            joined = lookup(joined, side_excerpts, side, keys_from=staged_chains)
        spans = map_records(joined, align_chains, schema)
        return store_result(
            spans.groupBy(spans.columns[:-1]).agg(F.min("identity").alias("identity"))
        )


def _extract_excerpts(
    candidate_chains: DataFrame, hashed_docs: Staged, store: StageFn
) -> DataFrame:
    """Extract the word hashes (``codes``) for each distinct ``range`` referenced by a chain."""

    def slice_excerpts(batches: Batches) -> Iterator[tuple]:
        for docs in iter_chunks(batches, "codes"):
            for word_hashes, ranges in zip(
                docs["codes"].to_pylist(), docs["ranges"].to_pylist()
            ):
                for word_range in ranges:
                    yield word_range, np.frombuffer(word_hashes, np.uint32)[
                        word_range["start"] : word_range["end"]
                    ].tobytes()

    requested_ranges = candidate_chains.select(
        explode(array("copy", "source")).alias("range")
    )
    ranges = store(
        requested_ranges.distinct()
        .groupBy("range.doc_id")
        .agg(collect_list("range").alias("ranges"))
    )
    return map_records(
        lookup(hashed_docs, ranges, "doc_id", skewed=False, wide=True),
        slice_excerpts,
        f"range {_RANGE}, codes binary",
    )
