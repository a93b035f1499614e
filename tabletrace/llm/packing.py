"""Pack tokenised documents into as few fixed-size training sequences as possible.

Pieces longer than a third of the sequence capacity fit at most two per sequence, so they are
paired by greedy matching. The remaining pieces use best-fit decreasing bin packing.

Both steps depend only on the number of pieces of each length, so they are planned on a length
histogram whose size is bounded by the capacity. This yields a single global packing regardless of
how the corpus is partitioned. Each piece is then joined to the plan by its length and its rank
within that length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.functions.arrays import let
from tabletrace.llm.token_ids import ID_BYTES
from tabletrace.operators.columns import grouped
from tabletrace.scratch import reliable_checkpoint

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


class Placement(NamedTuple):
    """Assignment of a rank range of equal-length pieces to consecutive sequences at an offset."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    tokenised_df: DataFrame, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Pack `(doc_id, ids)` documents into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder.
    Returns one `(doc_id, piece, start, length, ids_crc32, sequence_id, offset)` row per piece.
    Pieces in a sequence are contiguous from offset 0. Set `keep_ids` to include the `ids` column
    required by `assemble_sequences`.

    A document containing only the end token yields a piece of length 1; null or empty `ids` yield
    no pieces. Duplicate rows and rows with a null `doc_id` are all packed. Length ties are broken
    by hash, so the result is deterministic. Empty input produces empty output, and extra columns
    are ignored.
    """
    columns = [*_PIECE_COLUMNS, *(["ids"] if keep_ids else [])]
    pieces_df = reliable_checkpoint(
        _split_documents(tokenised_df, capacity).select(*columns)
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    placements_df = _create_broadcast_table(
        pieces_df, plan_packing(histogram, capacity), Placement._fields
    )
    return (
        _rank_within_length(pieces_df, histogram)
        .join(placements_df, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build `(sequence_id, ids, doc_ids, offsets)` rows from pieces packed with `keep_ids`."""
    parts_sql = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    return grouped(packed_df, ["sequence_id"], parts=parts_sql).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Sequences with the same piece lengths are handled as one run, and each length creates or splits
    only a few runs. Runtime and plan size therefore depend on `capacity`, not on the piece count.
    """
    plan = _PackingPlan(capacity)
    pending = Counter({size: n for size, n in histogram.items() if 3 * size > capacity})
    large_lengths = sorted(pending)
    while large_lengths:
        longest = large_lengths[-1]
        n_candidates = bisect_right(large_lengths, capacity - longest)
        if n_candidates == len(large_lengths) and pending[longest] == 1:
            n_candidates -= 1
        length_counts = Counter([longest, *large_lengths[:n_candidates][-1:]])
        n_sequences = min(pending[length] // n for length, n in length_counts.items())
        run = plan.new_run(n_sequences)
        for length, n in length_counts.items():
            run = plan.fill(run, length, n)
            pending[length] -= n * n_sequences
            if not pending[length]:
                large_lengths.remove(length)
        plan.leave_open(run)

    for length in sorted(
        (size for size in histogram if 3 * size <= capacity), reverse=True
    ):
        n_remaining = histogram[length]
        while n_remaining:
            run = plan.take_tightest(length) or plan.new_run(
                -(-n_remaining // (capacity // length))
            )
            per_sequence = min(run.gap // length, n_remaining)
            n_used = min(run.n_sequences, n_remaining // per_sequence)
            plan.leave_open(
                plan.fill(run._replace(n_sequences=n_used), length, per_sequence)
            )
            plan.leave_open(
                _SequenceRun(run.gap, run.first + n_used, run.n_sequences - n_used)
            )
            n_remaining -= n_used * per_sequence
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    n_sequences: int


class _PackingPlan:
    """Accumulated placements and open runs, with runs sorted by ascending remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity, self._n_sequences = capacity, 0
        self._n_placed: Counter[int] = Counter()
        self._open: list[_SequenceRun] = []

    def new_run(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def take_tightest(self, length: int) -> _SequenceRun | None:
        index = bisect_left(self._open, (length,))
        return self._open.pop(index) if index < len(self._open) else None

    def fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._n_placed[length]
        offset = self._capacity - run.gap
        self._n_placed[length] += per_sequence * run.n_sequences
        self.placements.append(
            Placement(
                length,
                first_rank,
                self._n_placed[length],
                run.first,
                per_sequence,
                offset,
            )
        )
        return run._replace(gap=run.gap - per_sequence * length)

    def leave_open(self, run: _SequenceRun) -> None:
        if run.gap and run.n_sequences:
            insort(self._open, run)


def _split_documents(tokenised_df: DataFrame, capacity: int) -> DataFrame:
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    n_bytes = capacity * ID_BYTES
    indices_sql = f"sequence(0, (length(whole) - 1) DIV {n_bytes})"
    # Bind the ids once to avoid copying an entire long document for each of its pieces.
    pieces_sql = let(
        "whole",
        "ids",
        f"transform({indices_sql}, n -> substring(whole, 1 + n * {n_bytes}, {n_bytes}))",
    )
    return (
        tokenised_df.where("length(ids) > 0")
        .selectExpr("doc_id", f"posexplode({pieces_sql}) AS (piece, ids)")
        .selectExpr(
            "*",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "crc32(ids) AS ids_crc32",
        )
    )


def _rank_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based `rank` per length, hashing its n pieces into about sqrt(n) buckets."""
    bucket_counts = [(length, round(n**0.5)) for length, n in histogram.items()]
    bucket_counts_df = _create_broadcast_table(
        pieces_df, bucket_counts, ("length", "n_lots")
    )
    bucketed_df = pieces_df.join(bucket_counts_df, "length").selectExpr(
        "*", "pmod(xxhash64(doc_id, piece, ids_crc32), n_lots) AS lot"
    )
    offsets_df = grouped(bucketed_df, ["length", "lot"], n="count(1)").selectExpr(
        "length",
        "lot",
        "sum(n) OVER (PARTITION BY length ORDER BY lot) - n AS n_before",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY length, lot ORDER BY doc_id, piece, ids_crc32)"
    )
    return bucketed_df.join(offsets_df, ["length", "lot"]).selectExpr(
        "*", f"n_before + {rank_sql} - 1 AS rank"
    )


def _create_broadcast_table(
    df: DataFrame, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    """Create a broadcast DataFrame of integers. The row count is bounded by the capacity."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(
        df.sparkSession.createDataFrame(pa.table(list(columns), list(names)))
    )
