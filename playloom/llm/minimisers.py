"""Content-defined sampling with minimisers, so that identical passages are sampled at the same words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playloom.llm.batches import Batches, to_bytes_list, map_columns, iter_chunks
from playloom.llm.corpus import repartition_if_small
from playloom.llm.words import Words, ngram_hashes, split_words
from playloom.operators.joins import lookup
from playloom.operators.staging import StageFn

_POSITION_MASK = np.uint64(2**31 - 1)


@dataclass(frozen=True)
class Minimisers:
    """Each minimiser's word position, k-mer hash, and start offsets of the first and last window that selected it."""

    places: np.ndarray
    seeds: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def compute_minimisers(words: Words, k: int, w: int) -> Minimisers:
    """Select the k-mer with the smallest hash from each window of ``k + w - 1`` words within a text.

    Ties go to the leftmost k-mer. This samples about ``2 / (w + 1)`` of the words (Roberts et al., "Reducing storage
    requirements for biological sequence comparison", 2004).
    """
    kmer_hashes = ngram_hashes(words.hashes(), k)
    minima = kmer_hashes & ~_POSITION_MASK | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    width = 1
    while width < w:
        step = min(width, w - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[: len(minima)]
    windows = np.flatnonzero(np.arange(len(minima)) + k + w - 1 <= text_ends)
    positions = (minima[windows] & _POSITION_MASK).astype(np.int64)
    first = np.flatnonzero(np.diff(positions, prepend=-1))
    last = np.flatnonzero(np.diff(positions, append=-1))
    return Minimisers(
        positions[first],
        kmer_hashes[positions[first]].view(np.int64),
        windows[first],
        windows[last],
    )


def find_repeated_minimisers(
    texts: DataFrame, k: int, w: int, stage_fn: StageFn
) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of minimisers whose hash (``seed``) is sampled more than once."""

    def extract_minimisers(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            words = split_words(to_bytes_list(chunk["text"]))
            minimisers = compute_minimisers(words, k, w)
            text_indices = words.text_of(minimisers.places)
            yield minimisers.seeds, chunk["doc_id"].take(
                text_indices
            ), minimisers.places - words.bounds[text_indices]

    sampled = stage_fn(
        map_columns(
            repartition_if_small(texts),
            extract_minimisers,
            "seed bigint, doc_id bigint, position int",
        )
    )
    return lookup(
        sampled,
        stage_fn(
            sampled.frame.groupBy("seed").count().filter("count > 1").drop("count")
        ),
        "seed",
    )
