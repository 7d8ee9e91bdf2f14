"""Byte-pair encoding (BPE) as a finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged
when re-encoded in isolation (Berglund and van der Merwe, 2023). The merges therefore define a
nondeterministic transducer that proposes token boundaries and validates adjacent pairs. It is
determinised lazily, one arc at a time. A state holds the bytes that have been read but not yet
emitted. A token is emitted as soon as all remaining candidate tokenizations agree on it, which
requires a lookahead bounded by the vocabulary. Encoding then costs one lookup per byte,
regardless of word length.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrove.llm.texts import sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Sentinel symbol that marks the end of a piece of text.
_END_SYMBOL = 256
_NUM_SYMBOLS = _END_SYMBOL + 1

# Pieces up to _LOCKSTEP_BYTES long use the vectorised path. Longer pieces also use it if more than
# _LOCKSTEP_PIECES pieces in the batch are at least as long.
_LOCKSTEP_BYTES = 48
_LOCKSTEP_PIECES = 512


def concat_byte_runs(parts: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive byte strings in groups of the given sizes."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(group_sizes), parts), b""
    )


class _BoundedCache(dict):
    """A cache that computes missing entries on demand and evicts all entries when full."""

    def __init__(self, compute: Callable, limit: int):
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class _ByteStringInterner(dict):
    """Assigns sequential ids to byte strings on first lookup. The empty string has id 0."""

    def __init__(self) -> None:
        self[b""], self.by_number = 0, [b""]

    def __missing__(self, key: bytes) -> int:
        self.by_number.append(key)
        return self.setdefault(key, len(self))


class _ArcTable:
    """A lazily populated transition table, stored as arrays sorted by state id and symbol."""

    def __init__(self, compute_arc: Callable[[bytes, int], tuple[bytes, bytes]]):
        self._arc = compute_arc
        self._states = _ByteStringInterner()
        self.outputs = _ByteStringInterner()
        self._keys = np.array([np.iinfo(np.int64).max])
        self._ends = np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def _determine(self, key: int) -> int:
        state, output = self._arc(
            self._states.by_number[key // _NUM_SYMBOLS], key % _NUM_SYMBOLS
        )
        return self._states[state] << 32 | self.outputs[output]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state id and the output id for each (state, symbol) pair."""
        keys, inverse = np.unique(states * _NUM_SYMBOLS + symbols, return_inverse=True)
        indices = np.searchsorted(self._keys, keys)
        packed_arcs = self._ends[indices]
        is_miss = self._keys[indices] != keys
        if is_miss.any():
            packed_arcs[is_miss] = list(map(self._determine, keys[is_miss].tolist()))
            self._keys = np.insert(self._keys, indices[is_miss], keys[is_miss])
            self._ends = np.insert(self._ends, indices[is_miss], packed_arcs[is_miss])
        return np.divmod(packed_arcs[inverse], 1 << 32)


class Transducer:
    """Encodes pieces of text as packed token ids. The arc table resets above ``limit`` arcs."""

    def __init__(self, ranks: Mapping[bytes, int], limit: int = 690_000):
        self._ranks = ranks
        self._limit = limit
        self._longest = max(map(len, ranks))
        self._tokens = pa.array(ranks, pa.binary())
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._first_lengths = _BoundedCache(self._first_length, limit // 4)
        self._last_lengths = _BoundedCache(self._last_length, limit // 4)
        self._table = _ArcTable(self.arc)
        self._single_arcs = _BoundedCache(lambda key: self.arc(*key), limit // 8)

    def _first_length(self, data: bytes) -> int:
        """Return the length of the first token if BPE yields at most two tokens, otherwise 0."""
        parts = [data[start : start + 1] for start in range(len(data))]
        get_rank = self._ranks.get
        while True:
            ranks = map(get_rank, map(bytes.__add__, parts, parts[1:]))
            merges = [
                (rank, index) for index, rank in enumerate(ranks) if rank is not None
            ]
            if not merges:
                return len(parts[0]) if len(parts) <= 2 else 0
            _, index = min(merges)
            parts[index] += parts.pop(index + 1)

    def _last_length(self, data: bytes) -> int:
        """Return the length of the only valid last token, treating ``data`` as a complete piece."""
        for start in range(max(0, len(data) - self._longest), len(data) - 1):
            if data[start:] in self._ranks:
                prev_length = self._last_lengths[data[:start]] if start else 0
                if self._first_lengths[data[start - prev_length :]] == (
                    prev_length or len(data)
                ):
                    return len(data) - start
        return 1

    def _settled(self, pending: bytes) -> int:
        """Return the byte length of the prefix on which all candidate tokenizations agree."""
        starts = range(max(0, len(pending) - self._longest), len(pending) + 1)
        candidates = {start for start in starts if pending[start:] in self._unfinished}
        while len(candidates) > 1 and 0 not in candidates:
            candidates.remove(rightmost := max(candidates))
            candidates.add(rightmost - self._last_lengths[pending[:rightmost]])
        return min(candidates)

    def _packed(self, token: bytes) -> bytes:
        return self._ranks[token].to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def arc(self, state: bytes, symbol: int) -> tuple[bytes, bytes]:
        """Return the next state and the output for an input byte or the end symbol."""
        pending = state if symbol == _END_SYMBOL else state + symbol.to_bytes()
        end = emit_length = (
            len(pending) if symbol == _END_SYMBOL else self._settled(pending)
        )
        output = b""
        while end:
            start = end - self._last_lengths[pending[:end]]
            output = self._packed(pending[start:end]) + output
            end = start
        return pending[emit_length:], output

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of any length. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return self._packed(piece)
        arcs = self._single_arcs
        state = b""
        ids = bytearray()
        for byte in piece:
            state, output = arcs[state, byte]
            ids += output
        return bytes(ids + self.arc(state, _END_SYMBOL)[1])

    def encode_all(self, pieces: pa.BinaryArray) -> pa.Array:
        """Encode a batch with the same results as ``encode``, vectorising all but the longest."""
        if len(self._table) > self._limit:
            self._table = _ArcTable(self.arc)
        lengths = pc.binary_length(pieces).to_numpy()
        length_cutoff = np.sort(lengths)[:-_LOCKSTEP_PIECES].max(
            initial=_LOCKSTEP_BYTES
        )
        use_scalar = (lengths > length_cutoff) | np.asarray(
            pc.is_in(pieces, self._tokens)
        )
        data = np.frombuffer(
            concat_byte_runs(pieces, [len(pieces)])[0].as_buffer(), np.uint8
        )
        symbols = np.insert(data.astype(np.int16), np.cumsum(lengths), _END_SYMBOL)
        outputs = np.zeros(len(symbols), np.int32)
        positions = sizes_to_offsets(lengths + 1)[:-1][~use_scalar]
        states = np.zeros_like(positions)
        while len(positions):
            states, outputs[positions] = self._table.step(states, symbols[positions])
            is_active = symbols[positions] != _END_SYMBOL
            states = states[is_active]
            positions = positions[is_active] + 1
        emitted = pa.array(self._table.outputs.by_number, pa.binary()).take(outputs)
        scalar_ids = pa.array(
            list(map(self.encode, pieces.filter(use_scalar).to_pylist())), pa.binary()
        )
        return pc.replace_with_mask(
            concat_byte_runs(emitted, lengths + 1), use_scalar, scalar_ids
        )
