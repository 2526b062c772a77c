"""Main text extraction for web pages: score nodes with gradient-boosted trees, then decode over the DOM tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from playloom.llm.batches import Batches, iter_chunk_slices, map_columns
from playloom.llm.boosting import BoostedTrees, fit_trees
from playloom.llm.corpus import repartition_if_small, text_or_empty
from playloom.llm.html_features import BOILERPLATE_TAGS, Forest, node_features
from playloom.llm.html_layouts import LABEL_TOKEN, generate_synthetic_page
from playloom.llm.html_tree import BOILERPLATE_TOKENS, Node, parse_page, text_of
from playloom.operators.ordering import top_n_predicate

_SEMANTIC_TAGS = (BOILERPLATE_TAGS | {"article", "main"}) - {"form"}
_EXAMPLES_SCHEMA = "features array<float>, label double"


@dataclass(frozen=True)
class Training:
    """Training parameters for the node classifier.

    Training uses at most ``nodes_per_page`` nodes from each of ``sample_pages`` corpus pages (each used twice) and
    ``composed_pages`` synthetic pages from ``html_layouts``. This caps the data collected to the driver, at 25 MB by
    default.
    """

    sample_pages: int = 400
    composed_pages: int = 1_600
    nodes_per_page: int = 40
    trees: int = 60
    depth: int = 6
    learning_rate: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Extractor:
    """Boosted-tree model that predicts the log odds that a node contains main text."""

    trees: BoostedTrees

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        forest = Forest([parse_page(html) for html in htmls])
        scores = np.where(
            forest.chars > 0, self.trees.log_odds(node_features(forest)), 0
        )
        is_content = forest.decode(scores)
        return [
            text_of(compress(forest.nodes[start:end], is_content[start:end]))
            for start, end in pairwise(forest.bounds)
        ]


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``: the article's blocks in order, joined by spaces.

    Character references are decoded and consecutive whitespace is collapsed to one space. Pages are scored and decoded
    independently, without a shuffle, so null ids and duplicate rows get no special handling. A node is dropped if
    keeping and dropping it score equally. Null or empty pages, and pages without an article, yield an empty string.
    Long pages are parsed in full, and pages truncated inside a tag or comment are parsed up to that point. An existing
    ``text`` column is overwritten; all other columns are preserved. Empty input returns an empty result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = (
            text
            for chunk in iter_chunk_slices(htmls)
            for text in extractor.main_texts(_decode_html(htmls[chunk]))
        )
        return pa.array(texts, pa.string())

    main_text = arrow_udf(extract_batch, "string")(text_or_empty("html").cast("binary"))
    return repartition_if_small(pages).withColumn("text", main_text)


def fit_extractor(
    pages: DataFrame, training: Training = Training(), answers: str | None = None
) -> Extractor:
    """Train an extractor on a bounded, seeded sample of the pages plus synthetic pages.

    ``answers`` optionally names a column with the ground-truth main text. Without it, labels are inferred for pages
    whose markup clearly separates the article from boilerplate. Each sampled page is augmented with a copy stripped of
    semantic tags and attributes, so the model learns to recognise an article from its structure alone.
    """
    spark = pages.sparkSession
    sample_key = xxhash64(lit(training.seed), "page_id")
    ground_truth_col = col(answers) if answers else lit(None).cast("string")
    sample_df = pages.filter(
        top_n_predicate(pages, [sample_key], training.sample_pages)
    )
    sample_df = sample_df.select(
        text_or_empty("html").cast("binary").alias("html"),
        ground_truth_col.alias("answer"),
    )

    def iter_corpus_examples(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for html, ground_truth in zip(
                _decode_html(batch["html"]), batch["answer"].to_pylist()
            ):
                forest = Forest([nodes := parse_page(html)])
                if (labels := _infer_labels(forest, ground_truth)) is not None:
                    yield _sample_examples(forest, labels, training)
                    yield _sample_examples(
                        Forest([list(map(_strip_semantic_markup, nodes))]),
                        labels,
                        training,
                    )

    def iter_synthetic_examples(batches: Batches) -> Iterator[tuple]:
        for page_id in (
            page_id for batch in batches for page_id in batch["id"].to_pylist()
        ):
            nodes = parse_page(
                generate_synthetic_page(
                    training.seed * training.composed_pages + page_id
                )
            )
            in_main_text = (forest := Forest([nodes])).above(
                forest.named(frozenset({LABEL_TOKEN}))
            ) > 0
            yield _sample_examples(
                Forest([list(map(_strip_label_token, nodes))]),
                forest.below(in_main_text) > 0,
                training,
            )

    corpus_examples_df = map_columns(
        sample_df.orderBy("html", "answer").limit(training.sample_pages),
        iter_corpus_examples,
        _EXAMPLES_SCHEMA,
    )
    synthetic_examples_df = map_columns(
        spark.range(training.composed_pages), iter_synthetic_examples, _EXAMPLES_SCHEMA
    )
    examples = corpus_examples_df.union(synthetic_examples_df).toArrow()
    if not len(examples):
        raise ValueError("there is no labelled page to learn from")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    labels = examples["label"].to_numpy()
    return Extractor(
        fit_trees(
            features, labels, training.trees, training.depth, training.learning_rate
        )
    )


def _decode_html(htmls: pa.Array) -> list[str]:
    return [html.decode(errors="replace") for html in htmls.to_pylist()]


def _infer_labels(forest: Forest, ground_truth: str | None) -> np.ndarray | None:
    """Return a mask of one page's main text nodes, or ``None`` if there is no ground truth and the markup is ambiguous.

    Markup is unambiguous only when a single ``article`` contains over a quarter of the text, and neither it nor any of
    its ancestors or text-bearing descendants has a boilerplate tag or attribute token.
    """
    if ground_truth is None:
        is_article = forest.tagged({"article"})
        labels = forest.below(forest.above(is_article) * forest.own_chars) > 0
        is_ambiguous = labels & (
            forest.tagged(BOILERPLATE_TAGS) | forest.named(BOILERPLATE_TOKENS)
        )
        is_reliable = (
            is_article.sum() == 1
            and 4 * forest.chars[is_article].sum() > forest.chars[0]
            and not is_ambiguous.any()
        )
        return labels if is_reliable else None
    ground_truth = f" {' '.join(ground_truth.split())} "
    in_ground_truth = forest.values(
        bool(words := text.split()) and f" {' '.join(words)} " in ground_truth
        for text in forest.texts
    )
    return forest.below(in_ground_truth) > 0


def _strip_label_token(node: Node) -> Node:
    return replace(
        node, names=tuple(attr for attr in node.names if attr[1] != LABEL_TOKEN)
    )


def _strip_semantic_markup(node: Node) -> Node:
    return replace(
        node, tag="div" if node.tag in _SEMANTIC_TAGS else node.tag, names=()
    )


def _sample_examples(
    forest: Forest, labels: np.ndarray, training: Training
) -> tuple[list, np.ndarray]:
    rng = np.random.default_rng([training.seed, forest.chars[0]])
    sample_idx = rng.permutation(np.flatnonzero(forest.chars))[
        : training.nodes_per_page
    ]
    return list(node_features(forest)[sample_idx]), labels[sample_idx].astype(
        np.float64
    )
