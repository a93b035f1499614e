"""Incremental UTF-8 decoding for chunked input, such as a stream of token bytes."""

from __future__ import annotations

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Valid continuation byte ranges for each lead byte (The Unicode Standard, table 3-7).
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE0, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF0, 0xF5),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, replacing invalid sequences with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by `data`, buffering any incomplete trailing sequence.

        The decoder state is the continuation bytes it still expects. Any lead byte resets it, so
        only the last three bytes need inspecting, and earlier bytes are decoded in bulk.
        """
        data = self._held + data
        expected: tuple[range, ...] = ()
        n_pending = 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        end = len(data) - n_pending if expected else len(data)
        self._held = data[end:]
        return data[:end].decode("utf-8", "replace")

    def finish(self) -> str:
        """End the stream, returning U+FFFD if an incomplete character is still buffered."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
