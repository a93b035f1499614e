"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the BPE output if and only if every adjacent pair re-encodes to itself
(Berglund and van der Merwe, 2023). A transducer can therefore read bytes while guessing where the
current token starts, validating each candidate against the previous token. Tracking all candidates
at once makes it deterministic: a state is the pending bytes on which they still disagree, and a
token is emitted as soon as all candidates contain it. The vocabulary bounds this lookahead.

The full transducer would be huge, so states and arcs are built lazily.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

_NO_MERGE = 1 << 62


class Transducer:
    """BPE encoder defined by `ranks`, where a token's rank is both its id and its merge order.

    Caches at most `max_arcs` arcs; beyond that, the transducer is cleared and rebuilt lazily.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks, self._max_arcs = ranks, max_arcs
        self._packed = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._stay_apart = lru_cache(maxsize=max_arcs // 4)(self._survive_merging)
        # State ids are multiples of 256, so `state + byte` is a unique arc key.
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._numbers: dict[bytes, int] = {}
        self._states: list[tuple[bytes, tuple[int, ...], bytes]] = []
        self._restart()

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._numbers))

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as little-endian uint32 ids. A piece in the vocabulary is never split."""
        if packed_id := self._packed.get(piece):
            return packed_id
        state, ids, get_cached_arc = 0, [], self._arcs.get
        for byte in piece:
            state, emitted = get_cached_arc(state + byte) or self._add_arc(state, byte)
            ids.append(emitted)
        ids.append(self._states[state >> 8][2])
        return b"".join(ids)

    def _restart(self) -> None:
        for table in (self._arcs, self._numbers, self._states):
            table.clear()
        self._state(b"", (0,))

    def _state(self, pending: bytes, starts: tuple[int, ...]) -> int:
        """Return the state id for `pending`, creating the state if needed.

        `starts[n]` is the offset of the last token if the piece ended after n pending bytes.
        """
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) << 8
            self._states.append(
                (pending, starts, self._ids_before(len(pending), pending, starts))
            )
        return self._numbers[pending]

    def _add_arc(self, state: int, byte: int) -> tuple[int, bytes]:
        pending, starts, _ = self._states[state >> 8]
        pending += bytes([byte])
        *earlier_starts, last_start = (
            start for start in range(len(pending)) if pending[start:] in self._ranks
        )
        valid_starts = (
            pos
            for pos in earlier_starts
            if self._stay_apart(pending[starts[pos] : pos], pending[pos:])
        )
        starts += (next(valid_starts, last_start),)

        candidates = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(candidates) > 1:
            rightmost = max(candidates)
            candidates.remove(rightmost)
            candidates.add(starts[rightmost])
        (common_boundary,) = candidates

        is_full = len(self._arcs) >= self._max_arcs
        if is_full:
            self._restart()
        next_starts = tuple(
            max(start - common_boundary, 0) for start in starts[common_boundary:]
        )
        arc = self._state(pending[common_boundary:], next_starts), self._ids_before(
            common_boundary, pending, starts
        )
        if not is_full:
            self._arcs[state + byte] = arc
        return arc

    def _ids_before(self, end: int, pending: bytes, starts: Sequence[int]) -> bytes:
        ids = b""
        while end:
            ids = self._packed[pending[starts[end] : end]] + ids
            end = starts[end]
        return ids

    def _survive_merging(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE encodes `left + right` as exactly these tokens.

        `left` is empty at the start.
        """
        text, get_rank = left + right, self._ranks.get
        boundaries = list(range(len(text) + 1))
        merge_ranks = [get_rank(bytes(pair), _NO_MERGE) for pair in pairwise(text)]
        while merge_ranks and (min_rank := min(merge_ranks)) != _NO_MERGE:
            index = merge_ranks.index(min_rank)
            if boundaries[index + 1] == len(left):
                return False
            del boundaries[index + 1], merge_ranks[index]
            for adjacent in range(max(index - 1, 0), min(index + 1, len(merge_ranks))):
                merge_ranks[adjacent] = get_rank(
                    text[boundaries[adjacent] : boundaries[adjacent + 2]], _NO_MERGE
                )
        return len(merge_ranks) == bool(left)
