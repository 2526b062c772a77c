"""Find and remove benchmark text in training documents.

Texts are normalised to words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A
window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter. A word in a document
is a hit if it lies inside any occurrence of a window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    md5,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playloom.llm.automaton import SuffixAutomaton
from playloom.llm.batches import (
    Batches,
    iter_chunk_slices,
    groups,
    map_records,
    iter_chunks,
    release_memory,
)
from playloom.llm.corpus import (
    repartition_if_small,
    text_or_empty,
    row_struct,
    unpack_with_text,
)
from playloom.llm.screening import (
    extract_candidate_excerpts,
    hash_item_windows,
    split_normalised_words,
    screen_texts,
)
from playloom.llm.words import Words, merged
from playloom.operators.joins import lookup
from playloom.operators.staging import (
    Staged,
    with_pushdown_barrier,
    deal_out,
    estimate_row_bytes,
    stage,
    workspace,
)

# Excerpt volume per lane (salt bucket), in multiples of the block size. Each lane rebuilds its block's automaton.
_LANE_BLOCKS = 32

_HITS_SCHEMA = "spans array<array<int>>, item_ids array<string>, longest_match bigint"
_SCAN_SCHEMA = f"{_HITS_SCHEMA}, n_words bigint, n_hit bigint, clean_text string"


@dataclass(frozen=True)
class Limits:
    """Match thresholds and block size for decontamination.

    ``window`` is the minimum match length in words. A document is contaminated if its fraction of hit words is at
    least ``coverage``.

    A benchmark estimated at ``block_bytes`` or less is broadcast as one automaton. A larger one is hash-partitioned
    into blocks of about that size. Each block's automaton is built in a task and searches the candidate excerpts
    routed to it. This takes three scans of the documents regardless of the block count, and gives the same result.
    """

    window: int = 13
    coverage: float = 0.05
    block_bytes: int = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of hit words as ``[start, end)``, the distinct
    ``item_ids`` with a window in the text (sorted as strings), the ``longest_match`` in words against any item with
    a matching window, and ``contaminated``. If the benchmark fits in one block, the search needs no shuffle.

    A null or empty document or item has no words. Items with a null id produce hits but are not listed. Documents are
    evaluated independently, so null ids and duplicate rows get no special handling. Extra columns are ignored, and long
    texts are not truncated. An empty benchmark produces no hits, and empty ``docs`` produces no rows.
    """
    metric_columns = (
        f"scan.{name}"
        for name in ("n_words", "n_hit", "spans", "item_ids", "longest_match")
    )
    return _scan_documents(docs.select("doc_id", "text"), benchmark, limits).select(
        "row.doc_id", *metric_columns, "contaminated"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Drop contaminated documents and remove hit words from the rest. Rows without hits are unchanged."""
    return unpack_with_text(
        _scan_documents(docs, benchmark, limits).where(~col("contaminated")),
        col("scan.clean_text"),
    )


def _scan_documents(docs: DataFrame, benchmark: DataFrame, limits: Limits) -> DataFrame:
    """Return each ``row`` with its ``scan`` result, including hits from items that were not broadcast."""
    rows = repartition_if_small(docs).select(row_struct(docs))
    hits = lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(estimate_row_bytes(items))).first()[0] or 0)
        / limits.block_bytes
    )
    if n_blocks > 1:
        rows = _with_routed_hits(rows, items, n_blocks, limits)
        hits = col("hits")
        items = items.limit(0)
    index = docs.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), limits.window)
    )
    scanned = rows.select(
        "row", with_pushdown_barrier(scan=_scan(index, text_or_empty("row.text"), hits))
    )
    threshold = Fraction(str(limits.coverage))
    n_hit = col("scan.n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= col("scan.n_words") * threshold.numerator
    )
    return scanned.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def _with_routed_hits(
    rows: DataFrame, items: DataFrame, n_blocks: int, limits: Limits
) -> DataFrame:
    """Join each ``row`` to its ``hits`` in a multi-block benchmark. Duplicate texts are searched only once."""
    text = text_or_empty("row.text")
    rows = rows.withColumn("text_hash", md5(text))
    texts = rows.select("text_hash", text.alias("text"))
    with workspace(rows.sparkSession, "decontamination") as store:
        item_blocks = store(
            items.distinct().withColumn(
                "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
            )
        )
        windows = store(hash_item_windows(item_blocks.frame, limits.window))
        screened = store(screen_texts(texts, windows))
        excerpt_hits = _search_blocks(
            store(extract_candidate_excerpts(texts, screened, windows)),
            item_blocks,
            limits,
        )
        hits = collect_list(struct("spans", "item_ids", "longest_match")).alias("hits")
        return lookup(
            rows,
            excerpt_hits.groupBy("text_hash").agg(hits),
            "text_hash",
            "left",
            keys_from=screened,
            wide=True,
        )


def _search_blocks(excerpts: Staged, items: Staged, limits: Limits) -> DataFrame:
    """Find the hits in each excerpt. To handle skew, each block is replicated to lanes (salt buckets) by excerpt volume."""

    def search(batches: Batches) -> Iterator[tuple]:
        for group in groups(batches, "block", "lane"):
            index = _build_index(
                group.filter(group["text_hash"].is_null()), limits.window
            )
            for chunk in iter_chunks([group.filter(group["text_hash"].is_valid())]):
                text_hashes, offsets = (
                    chunk["text_hash"].to_pylist(),
                    chunk["offset"].to_pylist(),
                )
                for text_index, hits in _stream(
                    index, split_normalised_words(chunk["text"])
                ).items():
                    spans = [
                        [offsets[text_index] + bound for bound in span]
                        for span in merged(hits.spans)
                    ]
                    yield text_hashes[text_index], spans, list(
                        hits.item_ids
                    ), hits.longest_match

    n_salts = ceil(
        F.sum(estimate_row_bytes(excerpts.frame)) / (_LANE_BLOCKS * limits.block_bytes)
    )
    salt_counts = stage(excerpts.frame.groupBy("block").agg(n_salts.alias("lanes")))
    salted_excerpts = lookup(excerpts, salt_counts, "block").withColumn(
        "lane", pmod(xxhash64("text_hash", "offset"), "lanes")
    )
    replicated_items = lookup(items, salt_counts, "block").withColumn(
        "lane", explode(F.sequence(lit(0), col("lanes") - 1))
    )
    partitioned = deal_out(
        salted_excerpts.unionByName(replicated_items, allowMissingColumns=True),
        "block",
        "lane",
    )
    return map_records(
        partitioned.sortWithinPartitions("block", "lane"),
        search,
        f"text_hash string, {_HITS_SCHEMA}",
    )


def _build_index(items: pa.Table | pa.RecordBatch, window: int) -> dict:
    """Build the items' suffix automaton and the lookup tables that prefilter non-matching text, all as plain data."""
    words = split_normalised_words(items["text"])
    encoded = words.tokens.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    sequences = [codes[start:end] for start, end in pairwise(words.bounds)]
    shortest_window = np.full(vocab_size + 1, window)
    for sequence in filter(len, sequences):
        shortest_window[sequence[-1]] = min(
            shortest_window[sequence[-1]], len(sequence)
        )
    item_sequences = zip(items["item_id"].to_pylist(), sequences)
    automaton = SuffixAutomaton.of(
        [(item_id, item_codes.tolist()) for item_id, item_codes in item_sequences],
        window,
    )
    return {
        "automaton": vars(automaton),
        "vocabulary": encoded.dictionary,
        "word_pairs": pa.array(np.unique(codes[:-1] * (vocab_size + 1) + codes[1:])),
        "shortest_window": shortest_window,
    }


@dataclass
class _Hits:
    spans: list = field(default_factory=list)
    item_ids: set = field(default_factory=set)
    longest_match: int = 0


def _scan(index: Broadcast, text: Column, routed_hits: Column) -> Column:
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan(texts: pa.Array, routed: pa.Array) -> pa.Array:
        results = []
        for chunk_slice in iter_chunk_slices(texts):
            words = split_normalised_words(texts[chunk_slice])
            hits_by_text = _stream(index.value, words)
            for text_index, (n_words, prior_hits) in enumerate(
                zip(np.diff(words.bounds).tolist(), routed[chunk_slice].to_pylist())
            ):
                all_hits = [
                    hits_by_text[text_index],
                    *(_Hits(**hits) for hits in prior_hits or ()),
                ]
                spans = merged(span for hits in all_hits for span in hits.spans)
                item_ids = sorted(
                    {item_id for hits in all_hits for item_id in hits.item_ids} - {None}
                )
                longest_match = max(hits.longest_match for hits in all_hits)
                n_hit = sum(end - start for start, end in spans)
                clean_text = words.without(text_index, spans) if spans else None
                results.append(
                    (spans, item_ids, longest_match, n_words, n_hit, clean_text)
                )
        release_memory()
        return pa.array(results, arrow_type)

    return arrow_udf(scan, _SCAN_SCHEMA)(text, routed_hits)


def _stream(index: dict, words: Words) -> dict[int, _Hits]:
    """Run the automaton over a batch of tokenised texts and return the hits keyed by text index.

    The automaton restarts at each bigram that occurs in no item. Restart positions are found in one vectorised pass,
    and segments between them that are too short to contain a window are skipped.
    """
    automaton = SuffixAutomaton(**index["automaton"])
    vocab_size = len(index["vocabulary"])
    codes = (
        pc.index_in(words.tokens, index["vocabulary"])
        .fill_null(vocab_size)
        .to_numpy()
        .astype(np.int64)
    )
    restarts = np.ones(len(codes) + 1, np.bool_)
    restarts[1:-1] = ~pc.is_in(
        codes[:-1] * (vocab_size + 1) + codes[1:], index["word_pairs"]
    ).to_numpy(zero_copy_only=False)
    restarts[words.bounds] = True
    segment_bounds = np.flatnonzero(restarts)
    segment_ids = np.cumsum(restarts[:-1]) - 1
    long_enough = (
        np.arange(1, len(codes) + 1) - segment_bounds[segment_ids]
        >= index["shortest_window"][codes]
    ) & (codes < vocab_size)
    candidates = np.unique(segment_ids[long_enough])

    hits_by_text: dict[int, _Hits] = defaultdict(_Hits)
    for start, stop, text_index in zip(
        segment_bounds[candidates],
        segment_bounds[candidates + 1],
        words.text_of(segment_bounds[candidates]).tolist(),
    ):
        hits = hits_by_text[text_index]
        offset = int(start - words.bounds[text_index])
        for end, length, match_length, item_ids in automaton.occurrences(
            codes[start:stop].tolist()
        ):
            hits.spans.append((offset + end - length, offset + end))
            hits.item_ids |= item_ids
            hits.longest_match = max(
                hits.longest_match,
                match_length if length == automaton.window else length,
            )
    return hits_by_text
