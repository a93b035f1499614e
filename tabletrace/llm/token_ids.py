"""Encode whole documents as token ids, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabletrace.llm.batches import (
    pack_numbers,
    unpack_numbers,
    sanitize_text,
    with_computed_columns,
)
from tabletrace.llm.words import WordCache, TokenizedTexts, split_words

# Token ids are passed between operators as byte strings of little-endian uint32 values.
ID_TYPE = "<u4"
ID_BYTES = 4

_ENCODE_BATCH_SIZE = 128
# Letters that remain letters after normalisation; `İ`, for example, leaves a combining dot.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"
_PUNCTUATION = ".,;:!?*#$%&)"
_PROBE_TEXT = " It's  One,\n\tTWO?! \x0b3.\x0cfour).\r\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as packed token ids, appending `end_id` to each but no other special tokens.

    Only the driver needs the vocabulary file; its contents (a few megabytes) are broadcast.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        cache, can_encode_by_word = _load_tokenizer(self._definition.value)
        indices = np.arange(len(texts) + 1)
        unsplit_texts = TokenizedTexts(texts, indices[:-1], indices)
        ids, offsets = (
            _encode_with_word_cache(cache, texts)
            if can_encode_by_word
            else cache.token_ids(unsplit_texts)
        )
        return pack_numbers(
            np.insert(ids, offsets[1:], self._end_id), offsets + indices
        )


def with_token_ids(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add `ids`, the packed token ids of the full `text`. Null or empty text gets only the end id."""
    text_col = sanitize_text("text")
    return with_computed_columns(
        documents, text_col, lambda texts: {"ids": encoder(texts)}, "ids BINARY"
    )


def _encode_with_word_cache(
    cache: WordCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word once.

    Alphabetic words are first ASCII-lowercased and split from their trailing punctuation.
    """
    words = split_words(texts)
    stripped = pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)
    is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD_PATTERN)
    lowercased = pc.if_else(
        is_plain, pc.ascii_lower(words.vocabulary), words.vocabulary
    )
    data, word_offsets = unpack_numbers(lowercased, "u1")
    part_offsets = np.repeat(word_offsets, 2)[:-1]
    part_offsets[1::2] += pc.if_else(is_plain, pc.binary_length(stripped), 0).to_numpy()
    parts = pack_numbers(data, part_offsets).cast(pa.string()).dictionary_encode()
    parts_by_word = TokenizedTexts(
        parts.dictionary, parts.indices.to_numpy(), 2 * np.arange(len(word_offsets))
    )
    return words.spelled_with(pack_numbers(*cache.token_ids(parts_by_word)))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[WordCache, bool]:
    """Return the tokenizer wrapped in a cache, and whether it can encode text word by word.

    Word-by-word encoding requires a tokenizer that ignores whitespace and case, and it avoids
    nearly all tokenisation work on prose.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        is_word_end[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]
    cache = WordCache(partial(_encode_words, tokenizer, is_word_end))
    if _encode_texts(tokenizer, [_PROBE_TEXT]) == [
        _encode_with_word_cache(cache, pa.array([_PROBE_TEXT]))[0].tobytes()
    ]:
        return cache, True
    return WordCache(partial(_encode_texts, tokenizer)), False


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    return [
        struct.pack(f"<{len(encoding)}I", *encoding.ids)
        for batch in batched(texts, _ENCODE_BATCH_SIZE)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _encode_words(
    tokenizer: Tokenizer, is_word_end: np.ndarray, words: list[str]
) -> list[bytes]:
    """Encode words, batching alphabetic ones into one text and splitting at end-of-word tokens."""
    batches = list(batched(filter(str.isalpha, words), _ENCODE_BATCH_SIZE))
    ids_by_word: dict[str, bytes] = {}
    for batch, ids in zip(
        batches, _encode_texts(tokenizer, list(map(" ".join, batches))), strict=True
    ):
        end_offsets = ID_BYTES * (
            1 + np.flatnonzero(is_word_end[np.frombuffer(ids, ID_TYPE)])
        )
        if len(end_offsets) == len(batch):
            encoded_words = (
                ids[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])
            )
            ids_by_word.update(zip(batch, encoded_words, strict=True))
    remaining_words = [word for word in words if word not in ids_by_word]
    ids_by_word.update(
        zip(remaining_words, _encode_texts(tokenizer, remaining_words), strict=True)
    )
    return [ids_by_word[word] for word in words]
