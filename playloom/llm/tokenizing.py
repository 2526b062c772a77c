"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from playloom.llm.words import split_words

_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 16
_SPACING_PROBE = " One two,  three\tfour's\n\n5 6 .\r\né\x0b́x\x0c".encode()


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    With ``by_word``, each distinct word is tokenized once and its ids are cached. This is several times faster, and
    produces the same ids for tokenizers that drop whitespace and never merge across it.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        if by_word:
            if (
                self._ids([_SPACING_PROBE])[0].tolist()
                != self._ids(_SPACING_PROBE.split())[0].tolist()
            ):
                raise ValueError(
                    "this tokenizer encodes white space, so it can't be applied word by word"
                )
            # Words never contain a newline, so a newline token can delimit the words batched into one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._by_word:
            return self._ids(texts)
        words = split_words(texts)
        dict_encoded = words.tokens.dictionary_encode()
        id_lists = self._looked_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[words.bounds[1:]],
        )

    def _ids(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize one text per call, so that the tokenizer only uses this task's core."""
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text.decode(errors="replace")], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.cumsum(
            list(map(len, id_lists)), dtype=np.int64
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, tokenizing any cache misses.

        The hash table is built on the small input and probed with the larger set of cached words.
        """
        match_idx = pc.index_in(self._known_words, words)
        hits = match_idx.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_words = words.take(misses)
        new_ids = self._encoded(new_words.to_numpy(zero_copy_only=False).tolist())
        id_lists = pa.concat_arrays(
            [self._known_ids.filter(match_idx.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= _CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words], pa.system_memory_pool()
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids], pa.system_memory_pool()
            )
        return id_lists.take(np.argsort(np.append(hits, misses)))

    def _encoded(self, words: list[bytes]) -> pa.Array:
        batches = (
            b"\n".join([*words[n : n + _WORDS_PER_CALL], b""])
            for n in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._ids(batches)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~is_delimiter])
