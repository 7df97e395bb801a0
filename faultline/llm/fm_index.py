"""An FM-index over one shard's words (Ferragina and Manzini, 2000), with batched phrase search."""

from __future__ import annotations

import numpy as np

from faultline.llm.arrays import sizes_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Each pass sorts only the suffixes that are still tied; in natural-language text, few remain after the first pass.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    suffix_order = np.empty(size, dtype=np.int64)
    rank = np.empty(size, dtype=np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_indices = np.argsort(keys)
        suffix_order[rows] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            (self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & mask
        )


class WaveletTree:
    """A rank index for large alphabets, with one bit vector per level (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._levels: list[tuple[int, RankBitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((1 << shift, RankBitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(alphabet_size, dtype=np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Each symbol must exist in the index."""
        for mask, level in self._levels:
            positions = self._descend(level, positions, (symbols & mask) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), dtype=np.int64)
        for mask, level in self._levels:
            bits = level.is_set(positions)
            symbols |= bits * mask
            positions = self._descend(level, positions, bits)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(bits, level.n_zeros + ones_before, positions - ones_before)


class FMIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, plus every `SUFFIX_SAMPLE_INTERVAL`-th suffix position.

    The text must contain every symbol from 0 to its maximum and end with a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        suffix_order = suffix_array(symbols)
        self._first_row = sizes_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffix_order - 1])
        is_sampled = suffix_order % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_order[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for the phrases ``symbols[end - length:end]``; -1 marks an out-of-vocabulary symbol.

        Returns each phrase's first suffix array row and its occurrence count.
        """
        low = np.zeros(len(ends), dtype=np.int64)
        high = np.full(len(ends), self._first_row[-1])
        active, match_length = np.arange(len(ends)), 0
        while len(active):
            match_length += 1
            symbol = symbols[ends[active] - match_length]
            unmatched = active[symbol < 0]
            high[unmatched] = low[unmatched]
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.is_set(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_row[symbols] + ranks
        return positions
