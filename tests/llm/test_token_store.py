"""Round-trip tests for plane files and token stores."""

from __future__ import annotations

import io

import numpy as np
import pytest
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdError

from tabletrace.llm.plane_format import (
    BIT_PLANES,
    BYTE_PLANES,
    PlaneReader,
    PlaneWriter,
)
from tabletrace.llm.queries import WORD_VOCABULARY, get_training_encoder
from tabletrace.llm.token_ids import vocabulary_path
from tabletrace.llm.token_store import (
    FileSettings,
    list_token_files,
    read_token_store,
    write_token_store,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    add_conflicting_columns,
)


def encode_plane_file(
    ids: np.ndarray, plane_bits: int = BYTE_PLANES, chunk_ids: int = 100
) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, plane_bits, chunk_ids)
    writer.add(7, ids.astype("<u4").tobytes())
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
@pytest.mark.parametrize("limit", [1, 256, 257, 50_000, 1 << 32])
def test_range_reads_return_written_ids(plane_bits, limit):
    ids = np.random.default_rng(0).integers(limit, size=1003)
    reader = PlaneReader(io.BytesIO(encode_plane_file(ids, plane_bits)))
    for start, stop in [
        (0, 1003),
        (99, 101),
        (100, 200),
        (1002, 1003),
        (1003, 1003),
        (300, 300),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_plane_encoding_compresses_better_than_raw_ids():
    ids = np.random.default_rng(0).geometric(0.002, size=100_000).astype("<u4")
    assert len(encode_plane_file(ids, chunk_ids=1 << 16)) < 0.9 * len(
        ZstdCompressor().compress(ids)
    )


def test_corruption_is_detected_and_isolated_to_its_chunk():
    ids = np.random.default_rng(0).integers(50_000, size=300)
    # Deliberately corrupt the file by flipping a bit in its first chunk.
    content = bytearray(encode_plane_file(ids))
    content[60] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.read(100, 300).tolist() == ids[100:].tolist()
    with pytest.raises(ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(content[:-1]))


def test_store_round_trips_all_documents_in_id_order(spark, tmp_path, as_if_large):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, 10 * seed) for seed in range(40))]
    rows = [(20 - 3 * n, text) for n, text in enumerate(texts)] + [
        (None, "z"),
        *[(99, "twice")] * 2,
    ]
    input_df = add_conflicting_columns(table(spark, rows), "tie", "ids", "start")
    settings = FileSettings(BIT_PLANES, chunk_ids=500, file_ids=3000)
    write_token_store(input_df, get_training_encoder(spark), str(tmp_path), settings)
    (tmp_path / "ids" / "part-of-a-lost-task.planes").write_bytes(b"")

    encode = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY)).encode
    start = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_store(spark, str(tmp_path)).orderBy("start").collect() == expected
    assert list_token_files(spark, str(tmp_path)).count() > 4


def test_empty_store_round_trips(spark, tmp_path):
    write_token_store(table(spark, []), get_training_encoder(spark), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).count() == 0
