"""Wavelet matrix: an integer sequence stored as bit planes that can be queried without unpacking.

Plane 0 holds the most significant bit of every symbol. The symbols are then stably sorted by that bit, plane 1
holds their next bit, and so on (Claude, Navarro and Ordonez, "The wavelet matrix"). Access, rank and select each
take one step per plane.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BLOCK_WORDS = 8


class BitPlane:
    """A packed bit vector with rank and select, backed by a cumulative popcount before each 512-bit block."""

    def __init__(self, packed: bytes, length: int):
        n_blocks = length // (64 * _BLOCK_WORDS) + 1
        self._blocks = np.frombuffer(
            packed.ljust(8 * _BLOCK_WORDS * n_blocks, b"\0"), "<u8"
        ).reshape(n_blocks, -1)
        cumulative_ones = np.cumsum(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self._ones_before = np.concatenate([[0], cumulative_ones[:-1]])
        self.length = length
        self.n_zeros = length - int(cumulative_ones[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in ``ends``."""
        block, bit_offset = np.divmod(ends, 64 * _BLOCK_WORDS)
        n_prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_words = np.where(
            n_prefix_bits > 0, self._blocks[block] << (64 - n_prefix_bits) % 64, 0
        )
        return self._ones_before[block] + np.bitwise_count(prefix_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        width = 64 * _BLOCK_WORDS
        block_ranks = (
            self._ones_before
            if bit
            else width * np.arange(len(self._blocks)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        return (
            block * width
            + matches[
                np.searchsorted(matches, inverse * width) + ranks - block_ranks[block]
            ]
            % width
        )

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the ``positions`` of symbols with the given ``bit`` to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bit, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    def __init__(self, planes: Sequence[bytes], length: int):
        self.length = length
        self._planes = [
            (len(planes) - 1 - level, BitPlane(packed, length))
            for level, packed in enumerate(planes)
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for shift, plane in self._planes:
            bits = plane.at(positions)
            symbols |= bits << shift
            positions = plane.descend(bits, positions)
        return symbols

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``symbol`` in ``[start, stop)``."""
        return len(
            self._final_run(symbol, start, self.length if stop is None else stop)
        )

    def positions(self, symbol: int) -> np.ndarray:
        """Return the positions of ``symbol`` in ascending order."""
        run = self._final_run(symbol, 0, self.length)
        positions = np.arange(run.start, run.stop)
        for shift, plane in reversed(self._planes):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def to_array(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort in reverse order."""
        symbols = np.zeros(self.length, _symbol_dtype(len(self._planes)))
        for shift, plane in reversed(self._planes):
            symbols[plane.n_zeros :] |= 1 << shift
            unsorted = np.empty_like(symbols)
            for indices, run in _iter_sorted_runs(plane.bits()):
                unsorted[indices] = symbols[run]
            symbols = unsorted
        return symbols

    def _final_run(self, symbol: int, start: int, stop: int) -> range:
        """Map the occurrences of ``symbol`` in ``[start, stop)`` to their contiguous range after the last sort."""
        if not 0 <= symbol < 1 << len(self._planes):
            return range(0)
        bounds = np.array([start, stop])
        for shift, plane in self._planes:
            bounds = plane.descend(symbol >> shift & 1, bounds)
        return range(*bounds)


def build_bit_planes(symbols: np.ndarray, n_bits: int) -> list[bytes]:
    """Build the wavelet matrix planes for ``symbols``, which must all be less than 2 ** ``n_bits``."""
    symbols = symbols.astype(_symbol_dtype(n_bits))
    planes = []
    for shift in reversed(range(n_bits)):
        bits = symbols & (1 << shift) != 0
        planes.append(np.packbits(bits, bitorder="little").tobytes())
        sorted_symbols = np.empty_like(symbols)
        for indices, run in _iter_sorted_runs(bits):
            sorted_symbols[run] = symbols[indices]
        symbols = sorted_symbols
    return planes


def _iter_sorted_runs(bits: np.ndarray, stride: int = 2**16):
    """Yield (source indices, destination slice) pairs for a stable sort by ``bits``, in cache-sized chunks."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), stride):
        for bit in (False, True):
            indices = start + np.flatnonzero(bits[start : start + stride] == bit)
            yield indices, slice(write_offsets[bit], write_offsets[bit] + len(indices))
            write_offsets[bit] += len(indices)


def _symbol_dtype(n_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << n_bits) - 1)
