"""Sparse incidence matrix of documents by word n-grams, pruned to the entries that can match.

The matrix is partitioned into row blocks (slices of the input) and column blocks (ranges of the
n-gram hash). Its cells are shuffled as packed arrays: first by column block, to compute each
column's document frequency, then back by row block without the columns unique to one document.

An entry is 64 bits: 48 for the column id and 16 for the row index within its block. A column that
occurs more than once in a row block is pre-aggregated into one entry with a count, so a phrase
that appears in every document does not become a hot key.
"""

from __future__ import annotations

from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tabletrace.llm.batches import (
    sizes_to_offsets,
    pack_numbers,
    iter_slices,
    unpack_numbers,
    sanitize_text,
)
from tabletrace.llm.words import split_words
from tabletrace.operators.parallelism import shuffle_partitions
from tabletrace.workers import Batches, map_batches

COLUMN_DTYPE = "<u8"

_ROW_BITS = 16
_ROW_MASK = np.uint64((1 << _ROW_BITS) - 1)
_COUNT_FLAG = np.uint64(1 << (_ROW_BITS - 1))
_BLOCKS_PER_TASK = 1 << 22
_TEXT_BYTES_PER_COLUMN_BLOCK = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOCUMENT_FIELDS = dict.fromkeys(("doc_id", "text_hash", "size"), pa.int64()) | {
    "digest": pa.binary()
}
# Each row block also emits one pass-through metadata cell with its documents and repeated entries.
_CELL_SCHEMA = pa.schema(
    {
        "row_block": pa.int64(),
        "column_block": pa.int64(),
        "entries": pa.binary(),
        "levels": pa.binary(),
        "documents": pa.list_(pa.struct(_DOCUMENT_FIELDS)),
    }
)
_ROW_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | {
        "item": pa.int64(),
        "family": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


def build_incidence_rows(
    documents: DataFrame, n_words: int, threshold_percent: int
) -> DataFrame:
    """Return one row per document, with the `size` and `digest` of its n-gram set.

    A document that shares less than `threshold_percent` of its set with the rest of the corpus
    cannot match and has a null `family`. The others list their `shared` columns and, for prefix
    filtering, a `prefix` with enough of the rarest ones that any two matching documents have one in
    common. Near-duplicates usually get the same `family`.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_column_blocks = (
        2 * shuffle_partitions(texts_df) + n_bytes // _TEXT_BYTES_PER_COLUMN_BLOCK
    )
    cell_schema = from_arrow_schema(_CELL_SCHEMA).toDDL()
    # Sort so that a retried task produces the same row blocks regardless of input order.
    sorted_df = texts_df.withColumn(
        "text_hash", F.xxhash64("text")
    ).sortWithinPartitions("doc_id", "text_hash")
    return (
        map_batches(
            sorted_df, partial(_build_cells, n_words, n_column_blocks), cell_schema
        )
        .groupBy("column_block")
        .applyInArrow(_count_columns, cell_schema)
        .groupBy("row_block")
        .applyInArrow(
            lambda cells: _rows(threshold_percent, cells),
            from_arrow_schema(_ROW_SCHEMA),
        )
    )


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit n-gram hashes of each text, after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = ngram_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64
    )[words.ids]
    for offset in range(1, n_words):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER
        ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 29)) + word_hashes[offset:]

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= n_words:
            sorted_hashes = np.sort(ngram_hashes[start : stop - n_words + 1])
            return sorted_hashes[_run_start_mask(sorted_hashes)]
        return np.array(
            [xxh3_64_intdigest(word_hashes[start:stop])] * (stop > start), np.uint64
        )

    return [
        get_shingles(start, stop) for start, stop in pairwise(words.bounds.tolist())
    ]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(_run_start_mask(sorted_values))
    return starts, np.diff(starts, append=len(sorted_values))


def _build_cells(n_words: int, n_column_blocks: int, batches: Batches) -> Batches:
    row_block_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
    block_width = np.uint64(-(-(1 << (64 - _ROW_BITS)) // n_column_blocks))
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            row_block, shingle_sets = next(row_block_ids), build_shingle_sets(
                batch["text"][row_slice], n_words
            )
            sizes = [len(shingles) for shingles in shingle_sets]
            rows = np.repeat(np.arange(len(shingle_sets), dtype=np.uint64), sizes)
            entries = np.sort(np.concatenate(shingle_sets) & ~_ROW_MASK | rows)
            starts, n_rows = _find_runs(entries >> _ROW_BITS)

            keys = [
                batch[name][row_slice].to_pylist() for name in ("doc_id", "text_hash")
            ]
            metadata_cell = {
                "row_block": row_block,
                "column_block": -1 - row_block,
                "entries": entries[np.repeat(n_rows > 1, n_rows)].tobytes(),
                "documents": list(
                    zip(*keys, sizes, map(xxh3_128_digest, shingle_sets), strict=True)
                ),
            }
            yield pa.RecordBatch.from_pylist([metadata_cell], _CELL_SCHEMA)

            count_entries = (
                entries[starts] & ~_ROW_MASK | _COUNT_FLAG | n_rows.astype(np.uint64)
            )
            aggregated = np.where(n_rows > 1, count_entries, entries[starts])
            column_blocks = ((aggregated >> _ROW_BITS) // block_width).astype(np.int64)
            block_starts = np.flatnonzero(_run_start_mask(column_blocks))
            block_ids, packed = column_blocks[block_starts], pack_numbers(
                aggregated, np.append(block_starts, len(aggregated))
            )
            null_columns = [
                pa.nulls(len(block_ids), _CELL_SCHEMA.field(name).type)
                for name in _CELL_SCHEMA.names[3:]
            ]
            yield pa.record_batch(
                [np.full(len(block_ids), row_block), block_ids, packed, *null_columns],
                _CELL_SCHEMA,
            )


def _count_columns(cells: pa.Table) -> pa.Table:
    """Drop single-document columns and assign the rest a level: floor(log2(document frequency))."""
    if cells["column_block"][0].as_py() < 0:
        return cells
    entries, offsets = unpack_numbers(cells["entries"].combine_chunks(), COLUMN_DTYPE)
    order = entries.argsort()
    sorted_entries = entries[order]
    starts, n_entries = _find_runs(sorted_entries >> _ROW_BITS)
    n_documents = np.add.reduceat(
        np.where(sorted_entries & _COUNT_FLAG, sorted_entries % _COUNT_FLAG, 1), starts
    )
    levels = np.empty(len(entries), np.uint8)
    levels[order] = np.repeat(np.log2(n_documents).astype(np.uint8), n_entries)
    shared_indices = np.flatnonzero(levels)
    offsets = np.searchsorted(shared_indices, offsets)
    for name, values in (("entries", entries), ("levels", levels)):
        cells = cells.set_column(
            _CELL_SCHEMA.get_field_index(name),
            name,
            pack_numbers(values[shared_indices], offsets),
        )
    return cells.filter(np.diff(offsets) > 0)


def _shared_entries(
    cells: pa.Table, repeated_entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row block's entries in shared columns, and their frequency levels."""
    entries, _ = unpack_numbers(cells["entries"].combine_chunks(), COLUMN_DTYPE)
    levels, _ = unpack_numbers(cells["levels"].combine_chunks(), "u1")
    is_count = entries & _COUNT_FLAG != 0
    count_levels = levels[is_count][entries[is_count].argsort()]
    repeated_levels = np.repeat(
        count_levels, _find_runs(repeated_entries >> _ROW_BITS)[1]
    )
    return np.append(entries[~is_count], repeated_entries), np.append(
        levels[~is_count], repeated_levels
    )


def _rows(threshold_percent: int, cells: pa.Table) -> pa.Table:
    is_metadata = pc.field("column_block") < 0
    metadata_cell = cells.filter(is_metadata)
    documents = metadata_cell["documents"][0].values
    repeated_entries = np.frombuffer(
        metadata_cell["entries"][0].as_buffer(), COLUMN_DTYPE
    )
    entries, levels = _shared_entries(cells.filter(~is_metadata), repeated_entries)

    rows = (entries & _ROW_MASK).astype(np.intp)
    n_shared = np.bincount(rows, minlength=len(documents))
    min_overlap = np.maximum(
        -(-threshold_percent * documents.field("size").to_numpy() // 100), 1
    )
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    can_match = n_prefix > 0

    indices = np.flatnonzero(can_match[rows])
    indices = indices[entries[indices].argsort()]
    indices = indices[np.lexsort((levels[indices], rows[indices].astype(np.uint16)))]
    rows = rows[indices]
    levels = levels[indices]
    columns = (entries[indices] >> _ROW_BITS).astype(np.int64)
    offsets = sizes_to_offsets(n_shared * can_match)
    prefix_ends = offsets[:-1] + n_prefix
    prefixes = columns[np.arange(len(columns)) < prefix_ends[rows]]

    # The family id is the first column at the highest frequency level in the prefix.
    row_levels = rows << 8 | levels
    family_ids = np.zeros(len(documents), np.int64)
    last_levels = row_levels[prefix_ends[can_match] - 1]
    family_ids[can_match] = columns[np.searchsorted(row_levels, last_levels)]
    match_fields = [
        (metadata_cell["row_block"][0].as_py() << _ROW_BITS)
        + np.arange(len(documents)),
        pa.array(family_ids, mask=~can_match),
        pa.ListArray.from_arrays(sizes_to_offsets(n_prefix), prefixes),
        pack_numbers(columns, offsets),
    ]
    return pa.table([*documents.flatten(), *match_fields], _ROW_SCHEMA)
