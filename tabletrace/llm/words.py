"""Dictionary-encode texts as word ids, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabletrace.llm.batches import unpack_numbers

# Memory overhead of a Python dict entry, excluding its text.
_ENTRY_BYTES = 150


@dataclass(frozen=True)
class TokenizedTexts:
    """Text `i` consists of the words `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def where(self, vocabulary_mask: np.ndarray) -> TokenizedTexts:
        """Keep only the words whose vocabulary entry is selected by `vocabulary_mask`."""
        word_mask = vocabulary_mask[self.ids]
        n_dropped_before = np.searchsorted(np.flatnonzero(~word_mask), self.bounds)
        return TokenizedTexts(
            self.vocabulary, self.ids[word_mask], self.bounds - n_dropped_before
        )

    def spelled_with(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, given each word's packed ids."""
        ids, offsets = unpack_numbers(
            encoded.cast(pa.large_binary()).take(self.ids), "<u4"
        )
        return ids, offsets[self.bounds]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.where(pc.binary_length(words.vocabulary).to_numpy() > 0)


def as_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Caches the token ids of words, using at most `max_bytes`.

    When full, it evicts the newest half of its entries, since frequent words tend to appear first.
    """

    def __init__(
        self, encode: Callable[[list], list[bytes]], max_bytes: int = 64 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[str | bytes, bytes] = {}
        self._n_bytes = 0

    def token_ids(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and the per-text offsets into them."""
        vocabulary = as_list(words.vocabulary)
        encoded = list(map(self._known.get, vocabulary))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode([vocabulary[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[index] = self._known[vocabulary[index]] = ids
            self._n_bytes += _ENTRY_BYTES + len(vocabulary[index]) + len(ids)
        while self._n_bytes > self._max_bytes:
            self._forget_newer_half()
        return words.spelled_with(pa.array(encoded, pa.large_binary()))

    def _forget_newer_half(self) -> None:
        for _ in range((len(self._known) + 1) // 2):
            word, ids = self._known.popitem()
            self._n_bytes -= _ENTRY_BYTES + len(word) + len(ids)
