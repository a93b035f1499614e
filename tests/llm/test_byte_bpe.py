"""Test byte-level BPE against tiktoken, and streaming decoding against Python's UTF-8 decoder."""

from __future__ import annotations

import base64
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletrace.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from tabletrace.llm.token_ids import vocabulary_path
from tabletrace.llm.transducer import Transducer
from tabletrace.llm.utf8_stream import Utf8StreamDecoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    add_conflicting_columns,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


@cache
def codecs(name: str) -> tuple[ByteBpe, tiktoken.Encoding, dict[bytes, int]]:
    content = Path(vocabulary_path(name)).read_bytes()
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(content), reference, ranks


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.text() | st.text("ab's t.-0 \n\t\xa0\x1c\x85é漢", max_size=60), min_size=1
    )
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference, _ = codecs(name)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_unicode_letter_and_number_classes_match_tiktoken():
    codec, reference, _ = codecs(RANKS_FILE)
    code_points = [
        *range(0x1000),
        *range(0x2000, 0x2200),
        *range(0x11D00, 0x11E00),
        0x2EBF0,
        0x323B0,
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert codec.encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


@pytest.mark.parametrize("max_arcs", [50, 100_000])
def test_lookahead_stays_bounded_on_long_pieces(max_arcs):
    _, reference, ranks = codecs(RANKS_FILE)
    transducer = Transducer(ranks, max_arcs)
    random_piece = "".join(
        random.Random(0).choices(["in", "g", "the", "re", "a", "tion"], k=1500)
    )
    for piece in ("a" * 3001, "-" * 301, "0" * 999, "ab" * 700, random_piece):
        ids = np.frombuffer(transducer.encode(piece.encode()), "<u4")
        assert ids.tolist() == reference.encode_ordinary(piece)
        assert transducer.lookahead <= 2 * max(map(len, ranks))


def test_pretokenization_matches_tiktoken_on_short_character_combinations():
    codec, reference, _ = codecs(RANKS_FILE)
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("sé1'. \n\xa0", repeat=length)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_stream_decoding_is_independent_of_chunk_boundaries():
    rng = random.Random(0)
    alphabet = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5"
    for _ in range(3000):
        chunks = [bytes(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(5)]
        decoder = Utf8StreamDecoder()
        text = "".join(map(decoder.feed, chunks)) + decoder.finish()
        assert text == b"".join(chunks).decode("utf-8", "replace")


def test_multibyte_character_is_buffered_until_its_last_token():
    codec, reference, _ = codecs(RANKS_FILE)
    ids = reference.encode_ordinary("a🙂")
    assert list(codec.decode_stream([token] for token in ids)) == ["a", "", "🙂", ""]
    assert list(codec.decode_stream([ids[:-1]])) == ["a", "�"]


def test_handles_edge_case_texts_duplicates_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 30_000, "east")]
    df = add_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    path = vocabulary_path(RANKS_FILE)
    reference = codecs(RANKS_FILE)[1]
    for row in decode_documents(encode_documents(df, path), path).collect():
        assert (row.ids, row.decoded) == (
            reference.encode_ordinary(row.text or ""),
            row.text or "",
        )
    assert encode_documents(df.limit(0), path, round_trip=True).count() == 0


def test_unknown_and_null_ids_decode_to_replacement_character(spark):
    df = table(
        spark, [(None,), ([],), ([64, None, -5, 50256, 1 << 40],)], "ids ARRAY<BIGINT>"
    )
    decoded_df = decode_documents(df, vocabulary_path(RANKS_FILE))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "a" + "�" * 4]
