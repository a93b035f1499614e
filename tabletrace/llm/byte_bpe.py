"""Byte-level BPE encoding and decoding of documents, using a rank file in tiktoken's format."""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.llm.batches import (
    pack_numbers,
    unpack_numbers,
    sanitize_text,
    with_computed_columns,
)
from tabletrace.llm.transducer import Transducer
from tabletrace.llm.utf8_stream import Utf8StreamDecoder
from tabletrace.llm.words import WordCache, TokenizedTexts

# Pre-tokenisation regex for the rank files; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ID_BATCH_SIZE = 4096


class ByteBpe:
    """Encoder and decoder for one rank file, with a base64 token and its rank on each line."""

    def __init__(self, rank_file: bytes) -> None:
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = {rank: token for token, rank in ranks.items()}
        unknown_token = "�".encode()
        self._tokens = pa.array(
            [tokens.get(rank, unknown_token) for rank in range(max(tokens) + 2)]
        )
        self._transducer = Transducer(ranks)
        self._pieces = _compile_split_pattern().findall
        self._cache = WordCache(self._encode_phrases, max_bytes=32 << 20)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        ids, offsets = self._cache.token_ids(_split_phrases(texts))
        return pa.ListArray.from_arrays(offsets, ids.view("<i4"))

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token IDs, flushing any buffered bytes at the end."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            tokens = self._tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            yield decoder.feed(unpack_numbers(tokens, "u1")[0].tobytes())
        yield decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        texts = []
        for ids in id_lists.to_numpy(zero_copy_only=False):
            chunks = (
                ids[start : start + _ID_BATCH_SIZE]
                for start in range(0, len(ids), _ID_BATCH_SIZE)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return pa.array(texts, pa.string())

    def _encode_phrases(self, phrases: list[bytes]) -> list[bytes]:
        encode = self._transducer.encode
        return [
            b"".join(
                [encode(piece.encode()) for piece in self._pieces(phrase.decode())]
            )
            for phrase in phrases
        ]


def encode_documents(
    documents: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Add an `ids` column with the token IDs of each `text`, without a shuffle.

    With `round_trip`, the IDs are also decoded into a `decoded` column in the same pass. Special
    token strings are encoded as ordinary text.

    Null or empty text produces an empty list, and long text is never truncated. Rows are encoded
    independently, so duplicate rows and null IDs have no effect, and empty input produces empty
    output. Output columns replace input columns with the same names.
    """
    encode = partial(_encode, _broadcast_ranks(documents, ranks_path), round_trip)
    schema = "ids ARRAY<INT>, decoded STRING" if round_trip else "ids ARRAY<INT>"
    return with_computed_columns(documents, sanitize_text("text"), encode, schema)


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`.

    A null list decodes to an empty string. Null or unknown IDs and invalid UTF-8 decode to U+FFFD.
    """
    ids = F.expr(
        "transform(coalesce(ids, array()), id -> coalesce(try_cast(id AS INT), -1))"
    )
    decode = partial(_decode, _broadcast_ranks(encoded_df, ranks_path))
    return with_computed_columns(encoded_df, ids, decode, "decoded STRING")


def _compile_split_pattern() -> re.Pattern[str]:
    """Compile `SPLIT_PATTERN` with Arrow's character classes to match tiktoken's Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(code_points.astype("<u4").view("<U1"))

    def build_char_ranges(is_member: pa.Array) -> str:
        mask = is_member.to_numpy(zero_copy_only=False)
        run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            f"{chr(code_points[start])}-{chr(code_points[stop - 1])}"
            for start, stop in run_bounds
        )

    letters = build_char_ranges(pc.utf8_is_alpha(characters))
    numbers = build_char_ranges(pc.utf8_is_numeric(characters))
    char_classes = {
        r"[^\s\p{L}\p{N}]": f"[^{_WHITESPACE_CHARS}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{_WHITESPACE_CHARS}]",
        r"\S": f"[^{_WHITESPACE_CHARS}]",
    }
    class_pattern = "|".join(map(re.escape, char_classes))
    return re.compile(
        re.sub(class_pattern, lambda match: char_classes[match[0]], SPLIT_PATTERN)
    )


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast[bytes]:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> ByteBpe:
    """Return the worker's cached codec, so that later tasks reuse its transducer states."""
    return ByteBpe(rank_file)


def _encode(
    ranks: Broadcast[bytes], round_trip: bool, texts: pa.Array
) -> dict[str, pa.Array]:
    ids = _get_codec(ranks.value).encode(texts)
    return {"ids": ids} | (_decode(ranks, ids) if round_trip else {})


def _decode(ranks: Broadcast[bytes], id_lists: pa.ListArray) -> dict[str, pa.Array]:
    return {"decoded": _get_codec(ranks.value).decode(id_lists)}


def _split_phrases(texts: pa.Array) -> TokenizedTexts:
    """Split texts where two adjacent ASCII characters guarantee a `SPLIT_PATTERN` match boundary.

    Splits occur at either end of a whitespace run, and after a letter followed by a digit or
    symbol. Most resulting phrases are single words, and each distinct one is encoded only once.
    """
    data, offsets = unpack_numbers(texts, "u1")
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_control_space = (data >= ord("\t")) & (data <= ord("\r"))
    is_whitespace = is_control_space | (data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace[:-1] & is_visible[1:]
    # Ignore the lookahead at the last byte of each text, since it reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_visible[:-1] & is_whitespace[1:]
    is_boundary[1:-1] |= is_visible[1:] & (
        is_control_space[:-1] | is_letter[:-1] & ~is_letter[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    phrases = pack_numbers(data, boundaries).dictionary_encode()
    return TokenizedTexts(
        phrases.dictionary,
        phrases.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
