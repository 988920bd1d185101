"""A wavelet matrix: a sequence of integers as bit planes that answer questions.

Plane by plane from the highest bit, the sequence is stably split into numbers with bit
0 and numbers with bit 1. Counts of ones before each block of a plane then suffice to
find any element, count a value in any prefix, and find a value's occurrences, without
unpacking the sequence.
"""

from __future__ import annotations

import struct

import numpy as np

#: Bits of a plane between two stored counts.
BLOCK = 512
HEAD = struct.Struct("<4sIQ")
MAGIC = b"WVM1"


def pack(values: np.ndarray) -> bytes:
    """The file form: a head with levels and length, then per plane its number of zeros,
    the counts of ones before each block, and the bits (all little-endian)."""
    levels = max(1, int(values.max()).bit_length()) if len(values) else 1
    rest = values.astype(np.uint16 if levels <= 16 else np.uint32)
    out = [HEAD.pack(MAGIC, levels, len(values))]
    for level in reversed(range(levels)):
        ones = (rest & rest.dtype.type(1 << level)) != 0
        bits = np.packbits(ones, bitorder="little")
        bits = np.concatenate((bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8)))
        counts = np.bitwise_count(bits.view("<u8")).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint32)
        low = rest[~ones]
        out += [struct.pack("<Q", len(low)), (np.cumsum(counts, dtype=np.uint32) - counts).tobytes(), bits.tobytes()]
        rest = np.concatenate((low, rest[ones]))
    return b"".join(out)


class WaveletMatrix:
    """Reads what :func:`pack` wrote."""

    def __init__(self, data: bytes):
        magic, self.levels, self.size = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("no wavelet matrix")
        blocks, at, self.planes = -(-self.size // BLOCK), HEAD.size, []
        for _ in range(self.levels):
            (zeros,) = struct.unpack_from("<Q", data, at)
            before = np.frombuffer(data, "<u4", blocks, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 8 + 4 * blocks)
            self.planes.append((zeros, before, bits))
            at += 8 + blocks * (4 + BLOCK // 8)

    def __len__(self) -> int:
        return self.size

    def ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        _, before, bits = self.planes[level]
        if end >= self.size:
            return self.size - self.planes[level][0]
        block = end // BLOCK
        part = bits[block * BLOCK // 8 : end // 8 + 1]
        return int(before[block]) + int(np.bitwise_count(part[:-1]).sum()) + (int(part[-1]) & ((1 << end % 8) - 1)).bit_count()

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (zeros, _, bits) in enumerate(self.planes):
            bit = int(bits[i // 8]) >> i % 8 & 1
            before = self.ones(level, i)
            i = zeros + before if bit else i - before
            value = value << 1 | bit
        return value

    def range_of(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` lie below the last plane."""
        if value >> self.levels:
            return 0, 0
        start = 0
        for level, (zeros, _, _) in enumerate(self.planes):
            a, b = self.ones(level, start), self.ones(level, end)
            one = value >> (self.levels - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs, among the first ``end`` if given."""
        start, stop = self.range_of(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``value``, counted from 0."""
        start, stop = self.range_of(value, self.size)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(self.levels)):
            zeros, one = self.planes[level][0], value >> (self.levels - 1 - level) & 1
            nth, low, high = at - zeros if one else at, 0, self.size - 1
            while low < high:
                middle = (low + high) // 2
                before = self.ones(level, middle + 1)
                if (before if one else middle + 1 - before) > nth:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        rest = np.zeros(self.size, kind)
        for level in reversed(range(self.levels)):
            zeros, _, bits = self.planes[level]
            ones = np.unpackbits(bits, count=self.size, bitorder="little").view(bool)
            above = np.empty(self.size, kind)
            above[~ones] = rest[:zeros]
            above[ones] = rest[zeros:] | kind(1 << (self.levels - 1 - level))
            rest = above
        return rest
