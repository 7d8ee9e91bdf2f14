"""Incremental UTF-8 decoding for chunks that may end in the middle of a character."""

# A state holds the valid range for each remaining byte of the current character.
State = tuple[range, ...]

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed byte sequences from the Unicode Standard: lead bytes and their continuation ranges.
_SEQUENCES: dict[range, State] = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_STATE_BY_LEAD_BYTE = {
    byte: state for leads, state in _SEQUENCES.items() for byte in leads
}

_MAX_INCOMPLETE_BYTES = 3


def _count_incomplete_bytes(data: bytes) -> int:
    """Return the number of trailing bytes that form an incomplete UTF-8 sequence.

    A lead byte resets the state machine from any state, so only the last few bytes matter.
    """
    state: State = ()
    num_consumed = 0
    for byte in data[-_MAX_INCOMPLETE_BYTES:]:
        if state and byte in state[0]:
            state, num_consumed = state[1:], num_consumed + 1
        else:
            state = _STATE_BY_LEAD_BYTE.get(byte, ())
            num_consumed = 1
    return num_consumed if state else 0


class Utf8StreamDecoder:
    """Decodes UTF-8 independently of chunk boundaries, replacing invalid bytes with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing sequence for the next call."""
        data = self._held + chunk
        complete_length = len(data) - _count_incomplete_bytes(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. A truncated character becomes U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
