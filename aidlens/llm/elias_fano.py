"""Elias-Fano encoding: stores ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, block count, number of low bits.
_HEADER = "<QQB"
_BLOCK_BYTES = 64

# Lookup table from byte value to the positions of its set bits, least significant first.
_SET_BITS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence that supports random access without full decoding.

    The ``low_bits`` of each value are packed in ``lower``. The high bits of the ``i``-th value, plus ``i``,
    give the position of the ``i``-th set bit in ``upper``. To locate that bit, ``ranks`` stores a 32-bit
    count of the set bits before each 512-bit block.
    """

    count: int
    low_bits: int
    ranks: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must be in ascending order")
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        bitmap = np.zeros(
            (
                ((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        bitmap.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        block_popcounts = bitmap.sum(axis=1)
        ranks = (block_popcounts.cumsum() - block_popcounts).astype("<u4")
        return cls(
            count,
            low_bits,
            ranks,
            np.packbits(bitmap, 1, "little"),
            np.packbits(lows, bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, num_blocks, low_bits = struct.unpack_from(_HEADER, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        ranks, upper, lower = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            low_bits,
            ranks.view("<u4"),
            upper.reshape(num_blocks, _BLOCK_BYTES),
            lower,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, len(self.ranks), self.low_bits)
        return (
            header + self.ranks.tobytes() + self.upper.tobytes() + self.lower.tobytes()
        )

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes``. Each lookup is a binary search of ``ranks`` and a scan of one block."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        block = np.searchsorted(self.ranks, indexes.astype(np.uint32), "right") - 1
        block_data = self.upper[block]
        local_rank = indexes - self.ranks[block]
        rows = np.arange(len(indexes))
        popcounts = np.bitwise_count(block_data)
        byte_ranks = popcounts.cumsum(axis=1, dtype=np.int16) - popcounts
        byte = (byte_ranks <= local_rank[:, None]).sum(axis=1) - 1
        pos = (
            8 * (block * _BLOCK_BYTES + byte)
            + _SET_BITS[block_data[rows, byte], local_rank - byte_ranks[rows, byte]]
        )

        bit_offsets = indexes[:, None] * self.low_bits + np.arange(self.low_bits)
        lows = (self.lower[bit_offsets >> 3] >> (bit_offsets & 7) & 1) << np.arange(
            self.low_bits
        )
        return (pos - indexes).astype(np.uint64) << self.low_bits | lows.sum(
            axis=1
        ).astype(np.uint64)
