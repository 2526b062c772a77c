"""Seed-chain-extend alignment: chain the seed matches between two texts, then align the texts along a chain."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, product, repeat

Anchor = tuple[int, int]
"""Start positions of a shared k-mer in the later text and in the earlier text."""


class FenwickMax:
    """Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, empty: tuple):
        self._empty = empty
        self._tree = [empty] * (size + 1)

    def raise_to(self, index: int, entry: tuple) -> None:
        tree, node = self._tree, index + 1
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    def best_of_first(self, prefix_len: int) -> tuple:
        best = self._empty
        while prefix_len:
            best = max(best, self._tree[prefix_len])
            prefix_len = prefix_len & (prefix_len - 1)
        return best


def compute_chain_scores(
    anchors: Sequence[Anchor], reward: int, lengths: Sequence[int] = ()
) -> tuple[list[int], list[int]]:
    """Return, for each anchor, the score of the best chain ending there and its predecessor's index (-1 if none).

    A chain advances in both texts. It scores ``reward`` per anchor, minus 1 for every word it advances in either text,
    excluding the anchors' own ``lengths``. This gap cost splits into one term per endpoint, so finding the best
    predecessor is a prefix maximum query. Anchors must be distinct and sorted by first position ascending, then by
    second position descending.
    """
    rank_by_pos = {
        pos: rank for rank, pos in enumerate(sorted({y for _, y in anchors}))
    }
    tree = FenwickMax(len(rank_by_pos), (-1, -1))
    scores = []
    predecessors = []
    for index, ((x, y), length) in enumerate(zip(anchors, lengths or repeat(0))):
        prefix_max, predecessor = tree.best_of_first(rank_by_pos[y])
        scores.append(reward + 2 * length + max(prefix_max - x - y, 0))
        predecessors.append(predecessor if prefix_max > x + y else -1)
        tree.raise_to(rank_by_pos[y], (scores[-1] + x + y, index))
    return scores, predecessors


def chains(
    lengths: Mapping[Anchor, int], reward: int, max_gap: int
) -> Iterator[list[Anchor]]:
    """Yield disjoint chains covering all anchors, highest score first. Chains are split at gaps above ``max_gap``."""
    anchors = sorted(lengths, key=lambda anchor: (anchor[0], -anchor[1]))
    scores, predecessors = compute_chain_scores(
        anchors, reward, [lengths[anchor] for anchor in anchors]
    )
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda i: (-scores[i], i)):
        chain: list[Anchor] = []
        while index in unused:
            x, y = anchors[index]
            if (
                chain
                and max(chain[-1][0] - x, chain[-1][1] - y) - lengths[x, y] > max_gap
            ):
                break
            unused.remove(index)
            chain.append((x, y))
            index = predecessors[index]
        if chain:
            yield chain[::-1]


@dataclass
class Alignment:
    """Alignment of words ``start:end`` in a text to ``source_start:source_end`` in its source, with the edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(self.end - self.start, 1)


def align(
    text: Sequence,
    source: Sequence,
    chain: Sequence[Anchor],
    penalty: float,
    patience: int,
) -> list[Alignment]:
    """Align two texts along a chain, filling gaps by edit distance and extending both ends while the score improves.

    Each word of the text scores 1 and each edit costs ``penalty``. Scores are never negative, so an alignment has at
    most one edit per ``penalty`` words. An alignment ends at a gap that would make its score negative or that needs
    more than ``patience`` edits, and the next anchor beyond it starts a new one.
    """
    alignments: list[Alignment] = []
    current = None

    def finalize(alignment: Alignment) -> None:
        alignment.end, alignment.source_end, edits = _extend(
            text, source, alignment.end, alignment.source_end, penalty, patience
        )
        alignment.edits += edits
        alignments.append(alignment)

    reversed_texts = text[::-1], source[::-1]
    for x, y in chain:
        if current:
            max_edits = min(
                int((x - current.start) / penalty) - current.edits, patience
            )
            edits = edit_distance(
                text[current.end : x], source[current.source_end : y], max_edits
            )
            if edits is not None:
                current.end, current.source_end, current.edits = (
                    x,
                    y,
                    current.edits + edits,
                )
                continue
            finalize(current)
            current = None
        if not alignments or x >= alignments[-1].end or y >= alignments[-1].source_end:
            rev_x, rev_y, edits = _extend(
                *reversed_texts, len(text) - x, len(source) - y, penalty, patience
            )
            current = Alignment(len(text) - rev_x, x, len(source) - rev_y, y, edits)
    if current:
        finalize(current)
    return alignments


def align_through_anchor(
    text: Sequence,
    source: Sequence,
    anchor: Anchor,
    min_words: int,
    max_edits: int,
    penalty: float,
    patience: int,
) -> Alignment | None:
    """Return the best alignment of at least ``min_words`` through an anchor that starts and ends with matching words.

    Scoring is the same as in ``align``, but all endpoints within ``max_edits`` on either side are tried. Matches on one
    side can therefore offset edits on the other, and an extension that doesn't improve the score is accepted if it is
    needed to reach the minimum length.
    """
    (x, y), reversed_texts = anchor, (text[::-1], source[::-1])
    left_endpoints = _iter_match_endpoints(
        *reversed_texts, len(text) - x, len(source) - y, max_edits
    )
    candidates = [
        (length - penalty * (left[2] + right[2]), left, right)
        for left, right in product(
            left_endpoints, _iter_match_endpoints(text, source, x, y, max_edits)
        )
        if (length := left[0] + right[0] - len(text))
        >= max(min_words, penalty * (left[2] + right[2]))
    ]
    if not candidates:
        return None
    _, left, right = max(candidates)
    rev_x, rev_y, rev_edits = _extend(*reversed_texts, *left[:2], penalty, patience)
    end, source_end, edits = _extend(text, source, *right[:2], penalty, patience)
    return Alignment(
        len(text) - rev_x,
        end,
        len(source) - rev_y,
        source_end,
        rev_edits + left[2] + right[2] + edits,
    )


def edit_distance(a: Sequence, b: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or ``None`` if it exceeds ``max_edits``."""
    if a == b:
        return 0
    for edits, wavefront in zip(range(max_edits + 1), _iter_wavefronts(a, b, 0, 0)):
        if wavefront.get(len(b) - len(a)) == len(a):
            return edits
    return None


def _extend(
    a: Sequence, b: Sequence, x: int, y: int, penalty: float, patience: int
) -> tuple[int, int, int]:
    """Extend an alignment to the right of ``(x, y)``, and return its end positions and edit count.

    Stops after ``patience`` edits without a score improvement.
    """
    total_edits = 0
    while True:
        for edits, wavefront in zip(range(patience + 1), _iter_wavefronts(a, b, x, y)):
            diagonal = max(wavefront, key=lambda d: (wavefront[d], -abs(d - y + x)))
            if wavefront[diagonal] - x > edits * penalty:
                x, y, total_edits = (
                    wavefront[diagonal],
                    wavefront[diagonal] + diagonal,
                    total_edits + edits,
                )
                break
            if len(a) - x <= edits * penalty or not (
                edits or _may_share_run(a, b, x, y, int(penalty), patience)
            ):
                return x, y, total_edits
        else:
            return x, y, total_edits


def _may_share_run(
    a: Sequence, b: Sequence, x: int, y: int, run_length: int, max_edits: int
) -> bool:
    """Check whether ``run_length`` consecutive words could match within ``max_edits`` edits of ``(x, y)``.

    Shorter runs can't offset the cost of an edit.
    """
    a, b = (
        a[x : x + (max_edits + 1) * run_length],
        b[y : y + (max_edits + 1) * run_length],
    )
    return not set(zip(*(a[i:] for i in range(run_length)))).isdisjoint(
        zip(*(b[i:] for i in range(run_length)))
    )


def _iter_match_endpoints(
    a: Sequence, b: Sequence, x: int, y: int, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the farthest match endpoint to the right of ``(x, y)`` for each edit count that reaches farther."""
    best, prev_wavefront = (x, y, 0), {}
    for edits, wavefront in zip(range(max_edits + 1), _iter_wavefronts(a, b, x, y)):
        for diagonal, pos in wavefront.items():
            for end in range(
                pos, max(best[0], y - diagonal, prev_wavefront.get(diagonal, x)), -1
            ):
                if a[end - 1] == b[end - 1 + diagonal]:
                    best = end, end + diagonal, edits
                    break
        prev_wavefront = wavefront
        if best[2] == edits:
            yield best


def _iter_wavefronts(
    a: Sequence, b: Sequence, x: int, y: int
) -> Iterator[dict[int, int]]:
    """Yield the farthest position in ``a`` on each diagonal after 0, 1, 2... edits from ``(x, y)`` (Ukkonen, 1985)."""
    wavefront = {y - x: x}
    a_end = len(a)
    b_end = len(b)
    for edits in count(1):
        for diagonal, pos in wavefront.items():
            while (
                pos < a_end and pos + diagonal < b_end and a[pos] == b[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        get_pos = wavefront.get
        diagonals = range(
            max(y - x - edits, y - a_end), min(y - x + edits, b_end - x) + 1
        )
        wavefront = {
            d: min(
                max(get_pos(d, -2) + 1, get_pos(d + 1, -2) + 1, get_pos(d - 1, -1)),
                a_end,
                b_end - d,
            )
            for d in diagonals
        }
