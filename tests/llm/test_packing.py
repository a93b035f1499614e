"""Sequence packing tests: plans against sequential packing, and token IDs against the tokenizer."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabletrace.llm.packing import assemble_sequences, pack_documents, plan_packing
from tabletrace.llm.token_ids import TextEncoder, vocabulary_path, with_token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows

TOKENISED_SCHEMA = "doc_id BIGINT, ids BINARY"


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted token counts of the sequences."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if candidates := [length for length in large if loads[-1] + length <= capacity]:
            loads[-1] += candidates[-1]
            large.remove(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def test_plan_matches_sequential_packing():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(8)], k=rng.randrange(90)
        )
        loads = Counter()
        for placement in plan_packing(Counter(lengths), capacity):
            for rank in range(placement.end_rank - placement.first_rank):
                sequence, position = divmod(rank, placement.per_sequence)
                sequence += placement.first_sequence
                assert (
                    loads[sequence]
                    == placement.first_offset + position * placement.length
                )
                loads[sequence] += placement.length
        assert sorted(loads.values()) == pack_sequentially(lengths, capacity)


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, 4097)
    }
    assert len(plan_packing(histogram, 4096)) < 10 * 4096


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, vocabulary):
    path = vocabulary_path(vocabulary)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aJsT'İé\u030c\xa0.!) \n0漢", k=200)) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(1, 300, "east"),
        generate_prose(2, 3000),
    ]
    tokenised_df = with_token_ids(
        documents(spark, texts), TextEncoder(spark, path, end_id=1)
    )
    encode = Tokenizer.from_file(path).encode
    for row in tokenised_df.collect():
        expected = encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 1]


def test_sequences_contain_every_token_exactly_once(spark, either_size):
    rng = np.random.default_rng(0)
    sizes = [1, 63, 64, 65, 128, 3000, *[20] * 90, *rng.integers(1, 100, 150)]
    rows = [
        (n, rng.integers(1 << 32, size=size, dtype="<u4").tobytes())
        for n, size in enumerate(sizes)
    ]
    packed_df = pack_documents(table(spark, rows, TOKENISED_SCHEMA), 64, keep_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    pieces = packed_df.orderBy("doc_id", "piece").collect()
    restored = defaultdict(bytes)
    for piece in pieces:
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(ids) == piece.ids_crc32
        assert piece.start == 64 * piece.piece == len(restored[piece.doc_id]) // 4
        restored[piece.doc_id] += ids
    assert restored == dict(rows)
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == pack_sequentially([piece.length for piece in pieces], 64)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    df = table(
        spark,
        [(1, bytes(8)), (1, bytes(8)), (None, bytes(4)), (2, None), (3, b"")],
        TOKENISED_SCHEMA,
    )
    packed_df = pack_documents(
        add_conflicting_columns(df, "length", "rank", "offset", "piece"), 5
    )
    assert_rows(
        packed_df.select("doc_id", "length", "sequence_id", "offset"),
        [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)],
    )
    assert pack_documents(df.limit(0), 5).count() == 0
