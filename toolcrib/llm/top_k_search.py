"""Exact top-k search by the integer inner product of quantized vectors.

Vectors are partitioned into ranges of consecutive ids and queries into groups, both of bounded size. A task searches
one range for one group (``block_index``) and emits at most k rows per query. Pruning is most effective when
neighbouring ids have similar or sparse vectors; the result is exact either way.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.llm.block_index import BlockIndex, cast_for_exact_matmul
from toolcrib.llm.corpus import deduplicate_by_key, save
from toolcrib.llm.tasks import Batches, group_bounds, rebatch_by_group, map_batches
from toolcrib.operators.numbering import add_sequential_ids
from toolcrib.operators.ranking import top_k
from toolcrib.session import get_shuffle_partitions

SCALE = 256
BLOCK_SIZE = 8
VECTORS_PER_RANGE = 8192
QUERIES_PER_GROUP = 8192

_QUERIES_PER_BATCH = 64
_TILE_KEYS = ["range", "group"]
_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return a scratch table of ``vec_id`` and ``vector``, mapping each x in ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the vector
    that sorts last, and other columns are ignored. Components are clamped to the int64 range.
    """
    valid_embeddings = embeddings.filter(
        F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    quantized = valid_embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return deduplicate_by_key(save(quantized, "vectors"), "vec_id", prefer="vector")


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.maximum(matrix, -_INT64_INFO.max)


def _search_tiles(
    batches: Batches, k: int, block_size: int, skip_own: bool
) -> Iterator[list]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        bounds = group_bounds(batch, _TILE_KEYS)
        for tile in map(batch.slice, bounds[:-1], np.diff(bounds)):
            ids = tile["vec_id"].to_numpy()
            matrix = _to_padded_matrix(tile["vector"])
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            queries, vectors = cast_for_exact_matmul(
                matrix[is_query], matrix[~is_query]
            )
            index = BlockIndex(ids[~is_query], vectors, block_size)
            for start in range(0, len(queries), _QUERIES_PER_BATCH):
                query_slice = slice(start, start + _QUERIES_PER_BATCH)
                hits = index.search(
                    ids[is_query][query_slice], queries[query_slice], k, skip_own
                )
                yield [
                    ids[is_query][query_slice][hits.query],
                    hits.vec_id,
                    hits.score.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
                ]


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_size: int = BLOCK_SIZE,
    range_vectors: int = VECTORS_PER_RANGE,
    group_queries: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top vectors per query.

    Both inputs must be in the format returned by ``quantize_embeddings``. Ties go to the smaller id, and ``skip_own``
    excludes the vector with the same id as the query. Shorter vectors are zero-padded, and reported scores are
    clamped to the int64 range. The result is empty if either input is empty.
    """
    if k < 1:
        raise InvalidOptionError("k must be at least 1")
    n_ranges = max(1, ceil(vectors.count() / range_vectors))
    n_groups = max(1, ceil(queries.count() / group_queries))

    def explode_indices(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    range_id = F.floor((F.col("number") - 1) / range_vectors)
    numbered = add_sequential_ids(vectors, "vec_id", "number")
    vector_rows = numbered.select(
        range_id, explode_indices(n_groups), F.lit(False), "vec_id", "vector"
    )
    group_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_groups))
    query_rows = queries.select(
        explode_indices(n_ranges), group_id, F.lit(True), "vec_id", "vector"
    )
    rows = vector_rows.union(query_rows).toDF(
        *_TILE_KEYS, "is_query", "vec_id", "vector"
    )
    tiles = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)
    search = partial(_search_tiles, k=k, block_size=block_size, skip_own=skip_own)
    hits = map_batches(tiles, search, "query_id bigint, vec_id bigint, score bigint")
    ranked = top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
