"""Exact top-k inner product search over one range of vectors, with block-max pruning.

Each component is a term, and a block is a small group of consecutive vectors. Summing the query's weights times the
block's term maxima (minima for negative weights) gives an upper bound on its scores. A query visits blocks in
descending bound order and stops at the first whose bound is below its k-th score (Mallia, Suel and Tonellotto, "Faster
Learned Sparse Retrieval with Block-Max Pruning", 2024). Each step is vectorized across queries.
"""

from typing import NamedTuple

import numpy as np

from toolcrib.llm.ragged import concat_ranges, run_bounds

_BLOCKS_PER_BATCH = 16


class Hits(NamedTuple):
    """The current top matches, sorted by query (row index in the query matrix) and then by descending score."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def cast_for_exact_matmul(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Cast two integer-valued matrices to the fastest dtype that keeps all their inner products exact."""
    score_bound = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(vectors).max(initial=0))
        * queries.shape[1]
    )
    if score_bound >= 2**53:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in (queries, vectors)]
    return [
        matrix.astype(np.float32 if 0 < score_bound < 2**24 else np.float64)
        for matrix in (queries, vectors)
    ]


class BlockIndex:
    """A forward index with per-block term maxima and minima. ``blocks_scored`` counts block evaluations."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        slots = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        self._occupied = slots < len(ids)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def _scores(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Score each query against the vectors in the corresponding row of ``blocks``."""
        self.blocks_scored += blocks.size
        vectors = self._forward[blocks].reshape(len(blocks), -1, queries.shape[1])
        return (vectors @ queries[:, :, None]).reshape(*blocks.shape, -1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Hits:
        """Return the top ``k`` vectors per query, breaking ties by smaller id. ``skip_own`` excludes the query's id."""
        upper_bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-upper_bounds, axis=1)
        active = np.arange(len(queries))
        kth_scores = np.full(len(queries), -np.inf, queries.dtype)
        top_hits = Hits(active[:0], query_ids[:0], kth_scores[:0])
        for offset in range(0, block_order.shape[1], _BLOCKS_PER_BATCH):
            active = active[
                upper_bounds[active, block_order[active, offset]] >= kth_scores[active]
            ]
            if not len(active):
                break
            blocks = block_order[active, offset : offset + _BLOCKS_PER_BATCH]
            scores = self._scores(queries[active], blocks)
            row, block_pos, slot = np.nonzero(
                (scores >= kth_scores[active, None, None]) & self._occupied[blocks]
            )
            candidates = Hits(
                active[row],
                self._ids[blocks[row, block_pos], slot],
                scores[row, block_pos, slot],
            )
            allowed = ~(skip_own & (candidates.vec_id == query_ids[candidates.query]))
            hits = Hits(
                *[
                    np.concatenate([old, new[allowed]])
                    for old, new in zip(top_hits, candidates)
                ]
            )
            hit_order = np.lexsort((hits.vec_id, -hits.score, hits.query))
            ranks = concat_ranges(1, np.diff(run_bounds(hits.query[hit_order])))
            top_hits = Hits(*[column[hit_order[ranks <= k]] for column in hits])
            kth_scores[hits.query[hit_order[ranks == k]]] = hits.score[
                hit_order[ranks == k]
            ]
        return top_hits
