"""Filter seed occurrences by context to find documents that may share a passage. No filter has false negatives.

A context has two rows of word codes, ordered outward from the seed to the left and to the right and padded with 0
past the ends of the text. The filters are ordered from cheap to exact, and each is vectorised over many contexts.
"""

from __future__ import annotations

import numpy as np

from playloom.llm.dense_seeds import MatchTolerance, splitmix64_finalize
from playloom.llm.packs import group_starts

# One side's extension length up to a matching word for 0, 1, 2... edits, and whether it may continue past the context.
_Side = tuple[np.ndarray, np.ndarray]

_KEY_BATCH_SIZE = 1 << 16


def may_repeat(
    seeds: np.ndarray,
    doc_ids: np.ndarray,
    contexts: np.ndarray,
    query_rows: np.ndarray,
    tolerance: MatchTolerance,
    use_bigrams: bool,
) -> np.ndarray:
    """Return whether each query row could match a passage in the pooled contexts of earlier documents with its seed.

    Rows must be sorted by seed and document. A word (a bigram with ``use_bigrams``) that no earlier document has on
    that side of the seed costs an edit against each of them. The check takes one sort regardless of seed frequency,
    and filters out common phrases in otherwise unrelated texts.
    """

    def estimate_extension(side: int) -> _Side:
        words = contexts[:, side, : tolerance.min_words + tolerance.most_edits]
        in_bounds = words[query_rows] > 0
        unseen = ~(
            _seen_before(seeds, doc_ids, words, use_bigrams)[query_rows] & in_bounds
        )
        return _extension_upper_bound(
            unseen, in_bounds, tolerance.most_edits, use_bigrams
        )

    return _score_extensions(estimate_extension(0), estimate_extension(1), tolerance)[0]


def _seen_before(
    seeds: np.ndarray, doc_ids: np.ndarray, words: np.ndarray, use_bigrams: bool
) -> np.ndarray:
    """Return a mask of the words or bigrams that occur with the same seed in an earlier document.

    Each sort key is a word's hash with its position in the low bits, so equal words sort together, earliest first.
    Consecutive duplicates reuse the previous result, so each run needs only one sort key.
    """
    is_run_start = np.ones(words.shape, np.bool_)
    position_mask = np.uint64((1 << words.size.bit_length()) - 1)
    is_run_start[:, 1:] = words[:, 1:] != words[:, :-1]
    keys = words.astype(np.uint64, order="C")
    if use_bigrams:
        keys[:, 1:] |= keys[:, :-1] << 32
        is_run_start[:, 1:] |= is_run_start[:, :-1].copy()
    keys *= splitmix64_finalize(seeds.view(np.uint64)[:, None]) | 1
    keys = keys.ravel()
    keys &= ~position_mask
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys = keys[is_run_start.ravel()]
    keys.sort()
    starts = group_starts(seeds, doc_ids)
    width = words.shape[1]
    seen = np.zeros(words.size, np.bool_)
    doc_offsets = np.repeat(starts * width, np.diff(starts, append=len(seeds)))
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        # Prepend the earliest occurrence of the batch's first word, which may be in a previous batch.
        batch = np.r_[
            keys[keys.searchsorted(keys[start] & ~position_mask)],
            keys[start : start + _KEY_BATCH_SIZE],
        ]
        duplicate_indices = (
            np.flatnonzero((batch[1:] ^ batch[:-1]) <= position_mask) + 1
        )
        first_indices = np.maximum.accumulate(
            np.where(
                np.diff(duplicate_indices, prepend=-1) > 1, duplicate_indices - 1, 0
            )
        )
        positions, first_positions = (
            (batch[indices] & position_mask).astype(np.uint32)
            for indices in (duplicate_indices, first_indices)
        )
        seen[positions] = first_positions < doc_offsets[positions // width]
    seen = seen.reshape(words.shape).T.copy()
    is_run_start = is_run_start.T.copy()
    for position in range(1, width):
        seen[position] |= seen[position - 1] & ~is_run_start[position]
    return seen.T


def _extension_upper_bound(
    unseen: np.ndarray, in_bounds: np.ndarray, max_edits: int, use_bigrams: bool
) -> _Side:
    """Compute an upper bound on one side's extension length for each edit count.

    One edit breaks two consecutive bigrams, and the second word of an unseen bigram may still match.
    """
    lengths = np.zeros((max_edits + 2, len(unseen)), np.int32)
    edits = np.zeros(len(unseen), np.int64)
    edited = np.zeros(len(unseen), np.bool_)
    for length, (is_unseen, may_match) in enumerate(
        zip(unseen.T.copy(), (in_bounds if use_bigrams else ~unseen).T.copy()), start=1
    ):
        edited = is_unseen & ~edited if use_bigrams else is_unseen
        edits = np.minimum(edits + edited, max_edits + 1)
        matching_rows = np.flatnonzero(may_match)
        lengths[edits[matching_rows], matching_rows] = length
    return np.maximum.accumulate(lengths[:-1]), (edits <= max_edits) & in_bounds[:, -1]


def match_upper_bound(
    texts: np.ndarray, sources: np.ndarray, tolerance: MatchTolerance
) -> np.ndarray:
    """Return an upper bound on matching words per context pair, ignoring order, or 0 if that rules out a passage."""
    texts = np.maximum(texts, 1).astype(np.uint16)
    sources = sources.astype(np.uint16)
    k = tolerance.seed_words
    matches, lengths = _count_max_matches(texts, sources, tolerance.most_edits)
    matches *= (matches + k >= tolerance.least_matches) & (
        lengths + k >= tolerance.min_words
    )
    if len(rows := np.flatnonzero(matches.any(axis=1))):
        candidates = np.ix_(rows, columns := np.flatnonzero(matches.any(axis=0)))
        reverse_matches, _ = _count_max_matches(
            sources[columns], texts[rows], tolerance.most_edits
        )
        matches[candidates] = np.minimum(matches[candidates], reverse_matches.T)
    return np.where(matches + k >= tolerance.least_matches, matches + k, 0)


def _count_max_matches(
    texts: np.ndarray, sources: np.ndarray, max_edits: int
) -> np.ndarray:
    """Count each text's possible word matches within ``max_edits`` edits per side, and the length up to the last match.

    A word missing from the source costs one edit. A side that extends to the end of its context counts as a whole
    passage.
    """
    shape = (len(texts), len(sources))
    width = texts.shape[2]
    totals = np.zeros((2, *shape), np.int32)
    dtype = np.min_scalar_type(width).type
    for side in (0, 1):
        vocabulary = np.unique(min(texts, sources, key=len)[:, side])
        code_to_index = np.full(1 << 16, len(vocabulary), np.int32)
        code_to_index[vocabulary] = np.arange(len(vocabulary))
        in_source = np.zeros((len(vocabulary) + 1, len(sources)), np.uint8)
        in_source[code_to_index[sources[:, side]], np.arange(len(sources))[:, None]] = 1
        matches, lengths = counts = np.zeros((2, *shape), dtype)
        for position, vocab_indices in enumerate(code_to_index[texts[:, side]].T):
            hits = in_source.take(vocab_indices, axis=0)
            if position > max_edits:
                if not (within_budget := matches >= position - max_edits).any():
                    break
                hits &= within_budget.view(np.uint8)
            matches += hits
            np.maximum(lengths, hits * dtype(position + 1), out=lengths)
        totals += counts
    return totals


def score_context_pairs(
    texts: np.ndarray, sources: np.ndarray, tolerance: MatchTolerance
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each context pair may share a passage, and the cost and edit count of its best passage.

    Lower costs are better. The cost is positive if no passage lies entirely within the contexts.
    """
    texts = np.maximum(texts, 1)
    return _score_extensions(
        *(
            _compute_banded_extension(
                texts[:, side], sources[:, side], tolerance.most_edits
            )
            for side in (0, 1)
        ),
        tolerance,
    )


def _score_extensions(
    left: _Side, right: _Side, tolerance: MatchTolerance
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (left_lengths, can_extend_left), (right_lengths, can_extend_right), max_edits = (
        left,
        right,
        tolerance.most_edits,
    )
    lengths = left_lengths[0] + right_lengths
    for edits in range(1, max_edits + 1):
        np.maximum(
            lengths[edits:],
            left_lengths[edits] + right_lengths[:-edits],
            out=lengths[edits:],
        )
    lengths += tolerance.seed_words
    penalties = np.arange(max_edits + 1)[:, None] * tolerance.penalty
    costs = np.where(lengths < tolerance.min_words, np.inf, penalties - lengths)
    return (
        ((min_cost := costs.min(axis=0)) <= 0) | can_extend_left | can_extend_right,
        min_cost,
        costs.argmin(axis=0),
    )


def _compute_banded_extension(
    texts: np.ndarray, sources: np.ndarray, max_edits: int
) -> _Side:
    """Compute how far each text aligns with its source, using banded edit distance vectorised over row pairs.

    Unknown words past the end of a source are treated as wildcards.
    """
    (n_pairs, width), band_width = texts.shape, 2 * max_edits + 1
    dtype = np.min_scalar_type(width + 2 * band_width)
    texts, sources = texts.T.copy(), np.pad(
        sources.T.copy(), ((max_edits, max_edits), (0, 0))
    )
    first_row = np.r_[
        np.full(max_edits, max_edits + 1), np.arange(max_edits + 1)
    ].astype(dtype)
    distance, active_pairs = first_row[:, None].repeat(n_pairs, axis=1), np.arange(
        n_pairs
    )
    lengths = np.zeros((max_edits + 1, n_pairs), np.int32)
    for position in range(width):
        mismatches = (sources[:band_width] != texts[0]).view(np.uint8)
        mismatches[width - position + max_edits :] = 0
        next_distance = distance + mismatches
        match_distance = (distance + mismatches * dtype.type(max_edits + 1)).min(axis=0)
        hits = np.flatnonzero(match_distance <= max_edits)
        lengths[match_distance[hits], active_pairs[hits]] = position + 1
        np.minimum(next_distance[:-1], distance[1:] + 1, out=next_distance[:-1])
        for step in (1 << bit for bit in range(max_edits.bit_length())):
            np.minimum(
                next_distance[step:],
                next_distance[:-step] + step,
                out=next_distance[step:],
            )
        distance, texts, sources = next_distance, texts[1:], sources[1:]
        if position >= max_edits and 4 * len(
            remaining := np.flatnonzero(distance.min(axis=0) <= max_edits)
        ) <= len(active_pairs):
            distance, texts, sources, active_pairs = (
                array.take(remaining, axis=-1)
                for array in (distance, texts, sources, active_pairs)
            )
            if not len(active_pairs):
                break
    can_extend = np.zeros(n_pairs, np.bool_)
    can_extend[active_pairs] = distance.min(axis=0) <= max_edits
    return np.maximum.accumulate(lengths), can_extend
