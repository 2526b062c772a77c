"""Vectorized node feature extraction and tree-constrained decoding for batches of pages."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

import numpy as np

from playloom.llm.html_tree import (
    BLOCK_TAGS,
    CONTENT_TOKENS,
    BOILERPLATE_GROUPS,
    BOILERPLATE_TOKENS,
    NAMING_ATTRIBUTES,
    TEXT_TAG,
    Node,
    tokens_of,
)

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table tbody tr td th",
    "blockquote pre",
    TEXT_TAG,
)
_HEADING_CHARS = 200
# Keywords typical of notices and other boilerplate. Only matched against short blocks.
_NOTICE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookie|privacy|subscri|newsletter|advertis|sponsor|comments|reply"
)
_NOTICE_CHARS = 300


class Forest:
    """The nodes of multiple pages, flattened into one index space. The subtree of node ``n`` is ``n:ends[n]``."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.bounds = np.cumsum([0, *map(len, pages)])
        self.root = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.index = np.arange(len(self.nodes))
        self.parent = self.root + np.maximum(
            self.values(node.parent for node in self.nodes), 0
        )
        self.is_child = self.parent != self.index
        ends = (self.index + 1).tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(ends))):
            if ends[node] > ends[parents[node]]:
                ends[parents[node]] = ends[node]
        self.ends = np.array(ends)
        self.texts = ["".join(node.parts) for node in self.nodes]
        self.own_chars = self.values(len(text.strip()) for text in self.texts)
        self.chars = self.below(self.own_chars)
        self._tag_codes: dict[str, int] = {}
        self.tags = self.values(
            self._tag_codes.setdefault(node.tag, len(self._tag_codes))
            for node in self.nodes
        )

    def values(self, node_values) -> np.ndarray:
        return np.fromiter(node_values, np.int64, len(self.nodes))

    def tagged(self, tags: Collection[str]) -> np.ndarray:
        return np.array([tag in tags for tag in self._tag_codes])[self.tags]

    def named(self, tokens: frozenset[str]) -> np.ndarray:
        return (
            self.values(
                bool(node.names and tokens & node.tokens) for node in self.nodes
            )
            > 0
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, where ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest_above(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor, including itself, where ``mask`` is true, falling back to its root."""
        nearest = np.where(mask, self.index, self.parent)
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        return nearest

    def among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * self.is_child, len(self.nodes))

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page, taking the first on ties."""
        return np.lexsort((-scores.astype(np.float64), self.root))[self.root]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the node mask that maximizes the total score, such that no node is selected without its parent.

        A bottom-up pass scores each subtree as its root's score plus any positive child subtree scores. A top-down pass
        selects a node if its subtree score is positive and its parent is selected. As a result, a borderline line in
        the article's container is decided by its own score, while even a high-scoring line in a rejected sidebar is
        dropped.
        """
        subtree_scores = scores.tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(subtree_scores))):
            if subtree_scores[node] > 0 and parents[node] != node:
                subtree_scores[parents[node]] += subtree_scores[node]
        return self.above(np.array(subtree_scores) <= 0) == 0


def _token_features(names: tuple[tuple[str, str], ...]) -> list[float]:
    """Return the highest boilerplate token ratio of any name, overall and per attribute, plus token category flags."""
    attrs = dict(names)
    ratios = []
    has_boilerplate_prefix = False
    all_tokens = set()
    for attribute in NAMING_ATTRIBUTES:
        value = attrs.get(attribute, "")
        token_lists = list(
            filter(
                None, map(tokens_of, value.split() if attribute == "class" else [value])
            )
        )
        ratios.append(
            max(
                (
                    sum(token in BOILERPLATE_TOKENS for token in tokens) / len(tokens)
                    for tokens in token_lists
                ),
                default=0,
            )
        )
        has_boilerplate_prefix |= any(
            tokens[0] in BOILERPLATE_TOKENS for tokens in token_lists[:1]
        )
        all_tokens.update(*token_lists)
    group_flags = (
        not all_tokens.isdisjoint(group.split())
        for group in BOILERPLATE_GROUPS.values()
    )
    return [
        max(ratios),
        not all_tokens.isdisjoint(CONTENT_TOKENS),
        has_boilerplate_prefix,
        *ratios,
        *group_flags,
    ]


def _markup_features(
    forest: Forest, structural_features: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute tag and attribute features for each node and its nearest ancestors that may be boilerplate.

    A token such as "related" or "social" can identify either a sidebar or an article section. To disambiguate, each
    node inherits all features of such an ancestor, including its ``structural_features`` and the overlap between its
    attribute tokens and its own heading.
    """

    def compute_heading_overlap(node: int) -> float:
        tokens = forest.nodes[node].tokens
        return len(
            tokens & set(tokens_of(forest.texts[first_text_idx[node]][:_HEADING_CHARS]))
        ) / len(tokens)

    attrs_to_code: dict[tuple, int] = {}
    attr_codes = forest.values(
        attrs_to_code.setdefault(node.names, len(attrs_to_code))
        for node in forest.nodes
    )
    token_features = np.array(list(map(_token_features, attrs_to_code)), np.float32)[
        attr_codes
    ].T
    has_boilerplate_token = token_features[0] > 0
    heading_overlap = np.zeros(len(attr_codes))
    last_idx = len(attr_codes) - 1
    first_text_idx = np.minimum.accumulate(
        np.where(forest.own_chars > 0, forest.index, last_idx)[::-1]
    )[::-1]
    heading_overlap[has_boilerplate_token] = list(
        map(compute_heading_overlap, np.flatnonzero(has_boilerplate_token))
    )

    is_article = forest.tagged({"article"})
    is_main = forest.tagged({"main"})
    has_boilerplate_tag = forest.tagged(BOILERPLATE_TAGS)
    has_content_markup = is_article | is_main | (token_features[1] > 0)
    is_inline = ~forest.tagged({*BLOCK_TAGS, TEXT_TAG, "body"})
    token_ancestor, tag_ancestor, content_ancestor = (
        forest.nearest_above(mask)
        for mask in (has_boilerplate_token, has_boilerplate_tag, has_content_markup)
    )
    tag_features = [is_inline, *(forest.tagged(group.split()) for group in _TAG_GROUPS)]
    content_depth = forest.above(has_content_markup)
    token_ancestor_features = [
        *token_features,
        heading_overlap,
        *structural_features,
        content_depth,
        is_article,
        forest.tagged({"div"}),
        is_inline,
        tag_features[3],
        tag_features[6],
    ]
    tag_ancestor_features = [
        has_boilerplate_tag,
        *structural_features,
        content_depth,
        forest.tagged({"header"}),
        forest.tagged({"form"}),
    ]
    return [
        *tag_features,
        *(
            np.where(has_boilerplate_token[token_ancestor], values[token_ancestor], -1)
            for values in token_ancestor_features
        ),
        *(
            np.where(has_boilerplate_tag[tag_ancestor], values[tag_ancestor], -1)
            for values in tag_ancestor_features
        ),
        *(
            np.where(has_content_markup[content_ancestor], values[content_ancestor], -1)
            for values in structural_features
        ),
        *map(
            forest.above,
            (is_article, is_main, has_boilerplate_token, token_features[0] == 1),
        ),
        *(forest.below(mask)[forest.root] for mask in (is_article, has_content_markup)),
    ]


def node_features(forest: Forest) -> np.ndarray:
    """Build a matrix with one row per node of subtree, density, position, sibling and markup features."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def in_subtree(ancestor: np.ndarray) -> np.ndarray:
        return (ancestor <= index) & (index < ends[ancestor])

    index = forest.index
    parent = forest.parent
    root = forest.root
    ends = forest.ends
    chars = forest.chars
    link_chars = forest.values(node.link_chars for node in forest.nodes)
    is_notice = forest.values(
        len(text) < _NOTICE_CHARS and bool(_NOTICE_PATTERN.search(text.lower()))
        for text in forest.texts
    )
    is_h1 = forest.tagged({"h1"})
    block_counts = forest.below(forest.own_chars > 0)
    subtree_features = [
        safe_divide(chars, chars[root]),
        safe_divide(forest.below(link_chars), chars),
        safe_divide(chars, block_counts),
        safe_divide(forest.below(is_notice), block_counts),
        forest.below(forest.values(node.controls for node in forest.nodes)),
        forest.below(is_h1),
        block_counts,
    ]
    punctuation_counts = forest.below(
        forest.values(text.count(".") + text.count(",") for text in forest.texts)
    )
    density_features = [
        chars,
        safe_divide(chars, ends - index),
        safe_divide(punctuation_counts, chars),
        safe_divide(chars, chars[parent]),
    ]

    # Per-page reference nodes: ``core`` has the most prose in its direct children, ``section`` is the headline's nearest
    # ancestor with other prose, and ``body`` is the first node after the headline with a significant share of prose.
    prose_chars = (
        np.maximum(forest.own_chars - link_chars, 0) * ~is_h1 * (1 - is_notice)
    )
    child_prose_chars = forest.among_children(prose_chars)
    depth = forest.above(forest.is_child)
    cumulative_chars = np.cumsum(forest.own_chars)
    core = forest.best_of_page(child_prose_chars)
    headline = forest.best_of_page(is_h1 * (1 + forest.own_chars - link_chars))
    contains_headline = is_h1[headline] & (index <= headline) & (headline < ends)
    section = forest.best_of_page(
        contains_headline * (forest.below(prose_chars) > 40) * (depth + 1)
    )
    body = forest.best_of_page(
        (ends > headline)
        & in_subtree(section)
        & (4 * child_prose_chars >= child_prose_chars[core])
    )
    position_features = [
        depth,
        safe_divide(
            cumulative_chars
            - forest.own_chars
            - (cumulative_chars - forest.own_chars)[root],
            chars[root],
        ),
    ]
    position_features += [
        np.sign(index - headline) * is_h1[headline],
        depth - depth[core],
        depth - depth[section],
    ]
    position_features += [
        in_subtree(core),
        in_subtree(section),
        in_subtree(body),
        safe_divide(chars[section], chars[root]),
    ]
    position_features += [
        safe_divide(child_prose_chars, child_prose_chars[core]),
        safe_divide(child_prose_chars[parent], child_prose_chars[core]),
    ]

    by_parent = np.argsort(np.where(forest.is_child, parent, -1 - index), kind="stable")
    is_sibling_pair = (
        parent[by_parent[1:]] == parent[by_parent[:-1]]
    ) & forest.is_child[by_parent[:-1]]
    prev_sibling = by_parent[:-1][is_sibling_pair]
    next_sibling = by_parent[1:][is_sibling_pair]
    sibling_counts = forest.among_children(np.ones(len(index)))[parent]
    _, group_idx, same_tag_counts = np.unique(
        parent * len(index) + forest.tags, return_inverse=True, return_counts=True
    )
    sibling_features = [
        sibling_counts,
        safe_divide(same_tag_counts[group_idx], sibling_counts),
        safe_divide(chars * sibling_counts, chars[parent]),
    ]
    for values in (chars, subtree_features[1]):
        for node_idx, sibling_idx in (
            (next_sibling, prev_sibling),
            (prev_sibling, next_sibling),
        ):
            sibling_features.append(np.full(len(index), -1.0))
            sibling_features[-1][node_idx] = values[sibling_idx]

    markup_features = _markup_features(
        forest,
        [*subtree_features[:2], contains_headline, (index <= core) & (core < ends)],
    )
    columns = [
        *subtree_features,
        *(values[parent] for values in subtree_features),
        *density_features,
        *position_features,
        *sibling_features,
        *markup_features,
    ]
    return np.stack(columns, axis=1, dtype=np.float32)
