"""MinHash sketching and similarity verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from playloom.llm.batches import to_bytes_list
from playloom.llm.words import ngram_hashes, split_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Similarity:
    """Documents are similar if their sets of word shingles have a Jaccard similarity of ``threshold`` or more.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Banding and pruning each have a false negative rate of at most ``miss_probability`` for a pair
    exactly at the threshold, and a much lower one for more similar pairs. There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_hashes: int = 6
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_hashes))
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def pruning_bounds(self) -> list[tuple[int, int]]:
        """Return, for each batch, the cumulative hashes compared and the minimum matches needed to keep a pair.

        With a uniform prior, the posterior probability of a similarity of ``t`` or more, after ``m`` matches in ``n``
        hashes, is that of at most ``m`` successes in ``n + 1`` trials at ``t`` (Satuluri and Parthasarathy, "Bayesian
        locality sensitive hashing", 2012). A pair is pruned when its posterior falls below the batch's share of the
        miss probability. The factor ``1 - t`` makes the bound hold for each individual pair, regardless of the prior.
        """
        t = self.threshold
        hash_counts = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        cutoff = self.miss_probability * (1 - t) / len(hash_counts)

        def get_min_matches(n: int) -> int:
            log_pmf = (
                math.log(math.comb(n + 1, m))
                + m * math.log(t)
                + (n + 1 - m) * math.log1p(-t)
                for m in range(n)
            )
            return sum(
                posterior < cutoff for posterior in accumulate(map(math.exp, log_pmf))
            )

        return [(n, get_min_matches(n)) for n in hash_counts]


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def shingle_hashes(texts: Sequence[bytes], length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, fold_case=True)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, length)
    for start, end in pairwise(words.bounds.tolist()):
        is_short = end - start < length
        hashes = np.sort(
            ngram_hashes(word_hashes[start:end], max(end - start, 1))
            if is_short
            else ngrams[start : end - length + 1]
        )
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def compute_sketches(texts: Sequence[bytes], params: Similarity) -> Iterator[tuple]:
    """Yield each text's shingle count, shingle set fingerprint, LSH band keys and MinHash signature.

    The signature stores one byte of each MinHash value. Collisions only send extra pairs to exact verification.
    """
    multipliers = np.random.default_rng(params.seed).integers(
        2**32, size=(params.hashes, 1), dtype=np.uint32
    )
    multipliers |= 1
    band_weights = np.random.default_rng(params.seed + 1).integers(
        2**64, size=params.hashes, dtype=np.uint64
    )
    for shingles in shingle_hashes(texts, params.shingle_words):
        if not len(shingles):
            yield 0, None, None, None
            continue
        hashes32 = shingles.astype(np.uint32)
        minima = (multipliers * hashes32[:_SHINGLE_BATCH_SIZE]).min(axis=1)
        for start in range(_SHINGLE_BATCH_SIZE, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=minima,
            )
        bands = (
            (minima * band_weights)
            .reshape(-1, params.band_hashes)
            .sum(axis=1)
            .view(np.int64)
        )
        yield len(shingles), xxhash.xxh3_128_digest(shingles), bands, minima.astype(
            np.uint8
        ).tobytes()


def prune_candidates(
    signatures: np.ndarray, probe: int, candidates: np.ndarray, bounds: Sequence[tuple]
) -> np.ndarray:
    """Compare candidate signatures with the probe's in batches, and return the candidates that meet every bound."""
    matches = np.zeros(len(candidates), np.int64)
    start = 0
    for end, min_matches in bounds:
        if not len(candidates):
            break
        matches += (
            signatures[candidates, start:end] == signatures[probe, start:end]
        ).sum(axis=1)
        meets_bound = matches >= min_matches
        candidates = candidates[meets_bound]
        matches = matches[meets_bound]
        start = end
    return candidates


def parities(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap with two to four bits per shingle. A bit is set if an odd number of shingles hash to it.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise
    operations", 2020).
    """
    n_bits = max(2 << len(shingles).bit_length(), 64)
    return np.packbits(
        np.bincount(shingles.view(np.int64) >> 32 & n_bits - 1, minlength=n_bits) & 1
    ).tobytes()


class Tile:
    """A block of ``probe`` and ``target`` documents to compare. A pair is a candidate if its documents are still in
    different components, pass the size filter and share an LSH band."""

    def __init__(
        self, rows: pa.RecordBatch, params: Similarity, bounds: Sequence[tuple]
    ) -> None:
        self._rows = rows
        self._similarity = params
        self._bounds = bounds
        self._component = rows["component_id"].to_numpy().copy()
        self._sizes = rows["n_shingles"].to_numpy()
        self._signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint8
        ).reshape(len(rows), -1)

    def hopeful(self) -> np.ndarray:
        """Return a mask of rows with a candidate that passes the bitmap filter and pruning. Does not read ``text``."""
        bitmaps = [
            np.frombuffer(bitmap, np.uint64)
            for bitmap in self._rows["parities"].to_pylist()
        ]
        widths = np.array(list(map(len, bitmaps)))
        has_candidate = np.zeros(len(bitmaps), np.bool_)
        max_diff_ratio = (1 - self._similarity.threshold) / (
            1 + self._similarity.threshold
        )

        @cache
        def xor_fold_bitmaps(width: int) -> tuple[np.ndarray, np.ndarray]:
            matrix = [
                np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                for bitmap in bitmaps
                if len(bitmap) >= width
            ]
            return np.cumsum(widths >= width) - 1, np.array(matrix)

        for probe, candidates in self._candidates():
            row_indices, matrix = xor_fold_bitmaps(
                int(widths[candidates].min(initial=widths[probe]))
            )
            distances = np.bitwise_count(
                matrix[row_indices[candidates]] ^ matrix[row_indices[probe]]
            ).sum(axis=1)
            filtered = candidates[
                distances
                <= max_diff_ratio * (self._sizes[candidates] + self._sizes[probe])
                + 0.01
            ]
            if len(
                remaining := prune_candidates(
                    self._signatures, probe, filtered, self._bounds
                )
            ):
                has_candidate[probe] = has_candidate[remaining] = True
        return has_candidate

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield edges that connect the components of all similar candidates. There are fewer edges than rows.

        Candidates that pass pruning are verified on the full shingle sets of their ``text``, using words, not hashes.
        """
        component_ids = self._component
        texts = to_bytes_list(self._rows["text"])
        numerator, denominator = Fraction(
            str(self._similarity.threshold)
        ).as_integer_ratio()
        shingle_ids: dict[tuple, int] = {}

        @cache
        def encode_shingles(row: int) -> np.ndarray:
            shingles = shingle_set(texts[row], self._similarity.shingle_words)
            return np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )

        # Maps each shingle id to the most recent probe that contains it.
        last_probe = np.full(sum(map(len, texts)) // 2 + len(texts), -1, np.int32)
        for probe, candidates in self._candidates():
            if remaining := prune_candidates(
                self._signatures, probe, candidates, self._bounds
            ).tolist():
                last_probe[encode_shingles(probe)] = probe
            for target in remaining:
                if component_ids[target] != component_ids[probe]:
                    overlap = int(
                        np.count_nonzero(last_probe[encode_shingles(target)] == probe)
                    )
                    if (
                        overlap * denominator
                        >= (
                            len(encode_shingles(probe))
                            + len(encode_shingles(target))
                            - overlap
                        )
                        * numerator
                    ):
                        yield int(component_ids[probe]), int(component_ids[target])
                        component_ids[component_ids == component_ids[target]] = (
                            component_ids[probe]
                        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        rows = self._rows
        component_ids = self._component
        sizes = self._sizes
        threshold = self._similarity.threshold
        is_probe, is_target, is_outsider = (
            np.asarray(rows[name]) for name in ("probe", "target", "outsider")
        )
        doc_ids = rows["doc_id"].to_numpy()
        bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
        for probe in np.flatnonzero(is_probe).tolist():
            # A pair of ``outsider`` rows occurs in both orders; compare it only when the probe has the smaller id.
            eligible = (
                is_target
                & (component_ids != component_ids[probe])
                & (~is_outsider | (doc_ids > doc_ids[probe]))
            )
            eligible &= (
                np.minimum(sizes, sizes[probe]) + 1
                >= np.maximum(sizes, sizes[probe]) * threshold
            )
            candidates = np.flatnonzero(eligible)
            if len(
                candidates := candidates[
                    (bands[candidates] == bands[probe]).any(axis=1)
                ]
            ):
                yield probe, candidates
