"""A run-length BWT index (r-index) over a set of texts, used to compute their matching statistics.

The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at run
boundaries (Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space", 2018). More repetitive
texts produce fewer runs.
"""

from collections.abc import Iterator

import numpy as np

from toolcrib.llm.ragged import sizes_to_bounds, run_bounds
from toolcrib.llm.suffixes import SuffixArray


class RunIndex:
    """Run-length index of the texts ``data[bounds[i]:bounds[i + 1]]``. Stores neither the texts nor the suffix array.

    Positions include one terminator after each text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        terminators = np.arange(len(bounds) - 1)
        symbols = np.insert(
            data.astype(np.int32) + len(terminators), bounds[1:], terminators
        )
        suffixes = SuffixArray(symbols)
        bwt = symbols[suffixes.order - 1]
        runs = run_bounds(bwt)
        run_symbols = bwt[runs[:-1]]
        symbol_order = np.argsort(
            run_symbols.astype(np.min_scalar_type(run_symbols.max())), kind="stable"
        )

        self.size = len(symbols)
        self._text_sizes = np.diff(bounds)
        self._text_ends = bounds[1:] + terminators
        self.run_starts = runs[:-1]
        is_run_start = np.zeros(-(-self.size // 64) * 64, bool)
        is_run_start[self.run_starts] = True
        self._run_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = sizes_to_bounds(np.bitwise_count(self._run_bits)) - 1
        self._landing_rows = np.empty(len(run_symbols), np.int64)
        self._landing_rows[symbol_order] = sizes_to_bounds(np.diff(runs)[symbol_order])[
            :-1
        ]

        # Under the LF mapping, the first row of a run directly follows the last row of the preceding run in symbol
        # order.
        first_samples, last_samples = (
            (suffixes.order[rows] - 1) % self.size for rows in (runs[:-1], runs[1:] - 1)
        )
        self._sampled_partners = np.empty(len(run_symbols), np.int64)
        self._sampled_partners[symbol_order] = np.roll(last_samples[symbol_order], 1)
        self._sampled_lengths = suffixes.common_prefix(
            first_samples, self._sampled_partners
        )

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return self._runs_before[word_idx] + np.bitwise_count(
            self._run_bits[word_idx] << (~rows & 63).view(np.uint64)
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all texts backwards through the index in lockstep, one symbol per text per step.

        Yields ``(positions, match_positions, match_lengths)``. Each match position is the start of the longest match
        among the lexicographically smaller suffixes. Within a run the match is extended by one symbol; at the start
        of a run it is read from the samples.
        """
        rows = np.argsort(-self._text_sizes)
        positions = self._text_ends[rows]
        match_positions = self._text_ends[rows - 1]
        lengths = np.zeros_like(rows)
        for n_active in np.searchsorted(
            -self._text_sizes[rows], -np.arange(self._text_sizes.max())
        ).tolist():
            run_ids = self._run_of(rows[:n_active])
            run_offsets = rows[:n_active] - self.run_starts[run_ids]
            extends_match = run_offsets > 0
            rows = self._landing_rows[run_ids] + run_offsets
            positions = positions[:n_active] - 1
            match_positions = np.where(
                extends_match,
                match_positions[:n_active] - 1,
                self._sampled_partners[run_ids],
            )
            lengths = np.where(
                extends_match, lengths[:n_active] + 1, self._sampled_lengths[run_ids]
            )
            yield positions, match_positions, lengths


def find_repeat_starts(
    data: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the sorted offsets in ``data`` where a ``min_length``-byte substring of a text repeats an earlier one."""
    index = RunIndex(data, bounds)
    parent = np.arange(index.size)
    for positions, match_positions, lengths in index.matching_statistics():
        long_matches = np.flatnonzero(lengths >= min_length)
        parent[positions[long_matches]] = match_positions[long_matches]
    # Long matches link all occurrences of a substring into a chain. All but the earliest occurrence are repeats.
    matched = np.flatnonzero(parent != np.arange(index.size))
    while not np.array_equal(grandparent := parent[parent[matched]], parent[matched]):
        parent[matched] = grandparent
    earliest = np.arange(index.size)
    np.minimum.at(earliest, parent[matched], matched)
    is_repeat = earliest[parent] < np.arange(index.size)
    return np.flatnonzero(np.delete(is_repeat, bounds[1:] + np.arange(len(bounds) - 1)))
