"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window is a fixed-length string, and its anchor (minimizer) is the minimum hash of its shorter substrings (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows usually share an
anchor, and each such run of windows forms one segment.

Windows whose anchor comes from the same text position are all distinct, since it has a different offset in each. A run
that extends past that position, as in periodic text, is split there. A window can therefore have a duplicate only if
its anchor appears in more than one segment.
"""

from collections.abc import Callable

import numpy as np

from toolcrib.llm.ragged import sizes_to_bounds, segment_ids, concat_ranges, mix64

WORD_BYTES = 8


def _expand_windows(
    values: np.ndarray, width: int, wanted: int, combine: Callable
) -> np.ndarray:
    """Combine values for sliding windows of size ``width`` into values for windows of size ``wanted``."""
    while width < wanted:
        step = min(width, wanted - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
    return _expand_windows(
        mix64(words), WORD_BYTES, size, lambda left, right: mix64(left) + right
    )


def compute_anchor_segments(
    data: np.ndarray, bounds: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, offset in ``data`` and size. Texts must be at least one window long.

    Every window starts in exactly one segment. Segments are always shorter than two windows, even in periodic text.
    """
    hashes = _hash_substrings(data, anchor_bytes)
    anchors = _expand_windows(hashes, 1, window_bytes - anchor_bytes + 1, np.minimum)
    after_last_window = bounds[1:] - window_bytes + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[bounds[:-1]] = is_boundary[after_last_window] = True
    after_anchor_offsets = np.append(
        np.flatnonzero(anchors == hashes[: len(anchors)]) + 1, len(anchors)
    )
    is_boundary[
        after_anchor_offsets[
            np.searchsorted(
                after_anchor_offsets, np.flatnonzero(is_boundary[:-1]), "right"
            )
        ]
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    within_text = (
        run_bounds[:-1]
        < after_last_window[np.searchsorted(bounds, run_bounds[:-1], "right") - 1]
    )
    run_starts = run_bounds[:-1][within_text]
    run_ends = run_bounds[1:][within_text]
    segment_counts = -((run_starts - run_ends) // window_bytes)
    run_ids = segment_ids(sizes_to_bounds(segment_counts))
    starts = run_starts[run_ids] + concat_ranges(0, segment_counts) * window_bytes
    window_counts = np.minimum(run_ends[run_ids] - starts, window_bytes)
    return anchors[starts].view(np.int64), starts, window_counts + window_bytes - 1
