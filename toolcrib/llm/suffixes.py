"""Build suffix arrays by prefix doubling (Manber and Myers, 1993) for one batch of texts within a task."""

import numpy as np


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and also return their original indices. A plain sort is much faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _pack_prefix_keys(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into a sort key. Return the keys and the prefix length."""
    symbol_bits = max(1, int(symbols.max()).bit_length())
    depth = max(1, (63 - len(symbols).bit_length()) // symbol_bits)
    keys = symbols.astype(np.int64)
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys[:-offset] |= symbols[offset:]
    return keys, depth


class SuffixArray:
    """Suffix array of non-negative ``symbols``, stored in ``order``. Each text must end with a unique terminator."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        keys, depth = _pack_prefix_keys(symbols)
        self._ranks_by_depth = [(1, symbols)] * (depth - 1)
        ranks = np.empty(size, np.int32)
        tied = rows = np.arange(size)
        while len(tied):
            keys, order = _sort_with_indices(keys)
            tied = tied[order]
            is_boundary = np.ones(len(keys) + 1, bool)
            is_boundary[1:-1] = keys[1:] != keys[:-1]
            group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
            ranks[tied] = group_starts
            self._ranks_by_depth.append((depth, ranks.copy()))
            unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            tied, rows = tied[unresolved], rows[unresolved]
            keys = group_starts[unresolved] * size + ranks[tied + depth]
            depth *= 2
        self.order = np.empty(size, np.int64)
        self.order[ranks] = np.arange(size)

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffix positions."""
        lcp = np.zeros(len(left), np.int64)
        for depth, ranks in reversed(self._ranks_by_depth[:-1]):
            lcp += depth * (ranks[left + lcp] == ranks[right + lcp])
        return lcp
