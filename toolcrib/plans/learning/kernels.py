"""NumPy kernels that process Arrow batches on executors. This module is pickled by value with each task."""

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from toolcrib.operators.kernels import (
    QUERY_CHUNK,
    cell_searcher,
    cosine_matches,
    list_column,
    top_per_row,
    unit_rows,
)

Batches = Iterator[pa.RecordBatch]

HASHED_WIDTH = 1024
TEXT_CHUNK = 1024
TERM_CHUNK = 128
PROBING_CHUNK = 10_000

# Number of most frequent terms that get a dedicated axis, alongside the hashed coordinates, when summing products.
TERM_AXES = 1024

# Above this many nonzero axes per text, a dense matrix product is faster than sparse pairwise accumulation.
SPARSE_TEXT_AXES = 100

WEIGHTED_COLUMNS = ("common_terms", "rare_terms")

# Dtypes for packing common-term indices and vector components into binary columns.
PLACE = np.dtype("<u2")
COMPONENT = np.dtype("<f4")

# Unit vectors quantized at this scale have exact float32 dot products, so scores do not depend on batching.
GRID_STEPS = 2048


def _slice_batches(batches: Batches, size: int) -> Batches:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, batch.num_rows, size)
    )


def _compute_row_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the ``num_rows + 1`` offsets that delimit each row in the sorted ``row_indices``."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between consecutive ``offsets`` into one binary value per row.

    Spark serializes binary as a single value, but arrays element by element.
    """
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_binary(packed: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), kind)


def _pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on spaces and return ``(row_indices, tokens)``, dropping empty tokens."""
    token_lists = pc.split_pattern(texts, " ")
    tokens = pc.list_flatten(token_lists)
    is_nonempty = np.asarray(pc.binary_length(tokens)) > 0
    return np.asarray(pc.list_parent_indices(token_lists))[is_nonempty], tokens.filter(
        is_nonempty
    )


def find_terms(batches: Batches, separators: str, skeleton: str) -> Batches:
    """Replace the lowercased ``text`` with ``terms``: its distinct words and consonant skeletons, space-delimited.

    Texts share most of their words, so the regexes run only on the distinct tokens of each batch.
    """
    for batch in batches:
        rows, tokens = _pieces(batch["text"])
        tokens = pc.dictionary_encode(tokens)
        cleaned = pc.replace_substring_regex(
            tokens.dictionary, separators, " "
        ).to_numpy(zero_copy_only=False)
        skeletons = re.sub(skeleton, r"\1\2\3\4", "\n".join(cleaned)).split("\n")
        token_ids, terms = _pieces(
            pa.array(
                [" ".join(forms) for forms in zip(cleaned, skeletons)], pa.string()
            )
        )
        terms = pc.dictionary_encode(terms)
        term_ids = pa.ListArray.from_arrays(
            _compute_row_offsets(token_ids, len(cleaned)), terms.indices
        ).take(tokens.indices)
        pairs = np.sort(
            rows[np.asarray(pc.list_parent_indices(term_ids))] << 32
            | np.asarray(pc.list_flatten(term_ids))
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        row_terms = pa.ListArray.from_arrays(
            _compute_row_offsets(pairs >> 32, len(batch)),
            terms.dictionary.take(pairs & 0xFFFFFFFF),
        )
        yield batch.append_column("terms", pc.binary_join(row_terms, " ")).drop_columns(
            ["text"]
        )


def count_terms(batches: Batches) -> Batches:
    """Yield per-batch document frequencies: each ``term`` and the number of ``texts`` containing it."""
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(_pieces(batch["terms"])[1]).flatten(), ["term", "texts"]
        )


def code_terms(batches: Batches, common: pa.Array) -> Batches:
    """Encode ``terms`` as ``common_terms`` (packed indices into ``common``) and ``rare_terms`` (all other terms)."""
    for batch in batches:
        rows, terms = _pieces(batch["terms"])
        term_indices = np.asarray(pc.index_in(terms, common).fill_null(-1))
        is_rare = term_indices < 0
        common_pairs = np.sort((rows << 32 | term_indices)[~is_rare])
        packed = _pack_binary(
            common_pairs.astype(PLACE),
            _compute_row_offsets(common_pairs >> 32, len(batch)),
        )
        rare = pa.ListArray.from_arrays(
            _compute_row_offsets(rows[is_rare], len(batch)), terms.filter(is_rare)
        )
        yield batch.drop_columns(["terms"]).append_column(
            "common_terms", packed
        ).append_column("rare_terms", rare)


def _decode_term_occurrences(
    batch: pa.RecordBatch, common: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Return the row and term index of each occurrence, sorted by row, and the weighted terms they index.

    The term array holds ``common`` followed by the batch's rare terms.
    """
    terms = pa.concat_arrays(
        [common, pc.list_flatten(batch["rare_terms"]).cast(common.type)]
    )
    common_indices = np.frombuffer(
        b"".join(batch["common_terms"].to_numpy(zero_copy_only=False)), PLACE
    )
    common_rows = np.arange(len(batch)).repeat(
        np.asarray(pc.binary_length(batch["common_terms"])) // PLACE.itemsize
    )
    rows = np.concatenate([common_rows, pc.list_parent_indices(batch["rare_terms"])])
    term_indices = np.concatenate([common_indices, np.arange(len(common), len(terms))])
    row_order = np.argsort(rows, kind="stable")
    return rows[row_order], term_indices[row_order], terms


def _get_hash_coordinates(terms: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return four coordinates and signed values per weighted term, one from each 16-bit segment of its hash."""
    hash_parts = np.asarray(terms.field("hash")).view(np.int16).reshape(-1, 4)
    return (
        hash_parts % HASHED_WIDTH,
        np.where(hash_parts < 0, -0.5, 0.5)
        * np.asarray(terms.field("weight"))[:, None],
    )


def _fill_hashed_vectors(
    out: np.ndarray, rows: np.ndarray, coordinates: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Overwrite each row of ``out`` with the sum of its hashed term vectors."""
    out.fill(0)
    np.add.at(
        out.ravel(),
        (rows[:, None] * HASHED_WIDTH + coordinates).ravel(),
        values.ravel(),
    )
    return out


def _build_jagged_indices(lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build jagged-diagonal indices for contiguous segments of the given ``lengths``.

    Returns the segment order, longest first, and a list whose i-th array indexes the i-th element of every
    segment that has one, in that order.
    """
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return longest_first, [
        starts[:num_active] + step for step, num_active in enumerate(active_counts)
    ]


def _accumulate_outer_products(
    pairs: np.ndarray, rows: np.ndarray, axes: np.ndarray, values: np.ndarray
) -> None:
    """Accumulate half of each sparse row's outer product in place, so ``pairs + pairs.T`` gives the full sum."""
    row_order = np.argsort(rows, kind="stable")
    segment_order, diagonals = _build_jagged_indices(np.bincount(rows))
    seen_axes, seen_values = (
        np.empty((len(diagonals), len(segment_order)), dtype)
        for dtype in (np.int64, np.float64)
    )
    for step, indices in enumerate(diagonals):
        axis = axes[row_order[indices]]
        value = values[row_order[indices]]
        seen = np.s_[: step + 1, : len(indices)]
        seen_axes[step, : len(indices)], seen_values[step, : len(indices)] = axis, value
        products = value * seen_values[seen]
        products[step] /= 2
        np.add.at(
            pairs.ravel(),
            (axis * len(pairs) + seen_axes[seen]).ravel(),
            products.ravel(),
        )


def coordinate_products(batches: Batches, common: pa.StructArray) -> Batches:
    """Yield the nonzero lower-triangular Gram matrix entries for a partition's L2-normalized hashed text vectors.

    Short texts are accumulated sparsely; their most frequent terms are mapped to hashed coordinates at the end.
    """
    top_terms = common[:TERM_AXES]
    pairs = np.zeros((HASHED_WIDTH + len(top_terms),) * 2)
    buffer = np.empty((TEXT_CHUNK, HASHED_WIDTH))
    dense_rows = []

    def flush_dense_rows() -> None:
        dense = np.vstack([buffer[:0], *dense_rows])
        pairs[:HASHED_WIDTH, :HASHED_WIDTH] += dense.T @ dense / 2
        dense_rows.clear()

    for chunk in _slice_batches(batches, TEXT_CHUNK):
        rows, term_indices, terms = _decode_term_occurrences(chunk, common)
        coordinates, values = (
            part.take(term_indices, axis=0) for part in _get_hash_coordinates(terms)
        )
        vectors = _fill_hashed_vectors(
            buffer[: chunk.num_rows], rows, coordinates, values
        )
        norms = np.sqrt(np.vecdot(vectors, vectors))
        scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        has_axis = term_indices < len(top_terms)
        is_dense = (
            np.bincount(rows, np.where(has_axis, 1, 4), chunk.num_rows)
            > SPARSE_TEXT_AXES
        )
        dense_rows.extend(vectors[is_dense] * scales[is_dense, None])
        if len(dense_rows) >= TEXT_CHUNK:
            flush_dense_rows()
        axis_mask = has_axis & ~is_dense[rows]
        hash_mask = ~has_axis & ~is_dense[rows]
        _accumulate_outer_products(
            pairs,
            np.concatenate([rows[axis_mask], rows[hash_mask].repeat(4)]),
            np.concatenate(
                [HASHED_WIDTH + term_indices[axis_mask], coordinates[hash_mask].ravel()]
            ),
            np.concatenate(
                [
                    scales[rows[axis_mask]],
                    (values[hash_mask] * scales[rows[hash_mask], None]).ravel(),
                ]
            ),
        )
    flush_dense_rows()
    term_vectors = _fill_hashed_vectors(
        np.empty((len(top_terms), HASHED_WIDTH)),
        np.arange(len(top_terms)),
        *_get_hash_coordinates(top_terms),
    )
    pairs = pairs[:HASHED_WIDTH] + term_vectors.T @ pairs[HASHED_WIDTH:]
    pairs = pairs[:, :HASHED_WIDTH] + pairs[:, HASHED_WIDTH:] @ term_vectors
    gram_matrix = np.tril(pairs + pairs.T)
    flat_indices = np.flatnonzero(gram_matrix)
    yield pa.record_batch(
        {"cell": flat_indices, "product": gram_matrix.ravel()[flat_indices]}
    )


def _segment_sum(
    vectors: np.ndarray, vector_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``vectors[vector_indices]`` over contiguous segments of the given ``lengths``.

    Elements are added in order so that identical segments give identical floating-point sums.
    """
    segment_order, diagonals = _build_jagged_indices(lengths)
    sums = np.zeros((len(lengths), vectors.shape[1]))
    for indices in diagonals:
        sums[: len(indices)] += vectors.take(vector_indices[indices], axis=0)
    return sums[np.argsort(segment_order)]


def packed_column(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to a binary column with one packed vector per row."""
    return _pack_binary(
        matrix.astype(COMPONENT).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def packed_cosine_matches(queries: pa.ChunkedArray, items: pa.ChunkedArray, k: int):
    """Unpack binary query and item vectors and return their ``cosine_matches``."""
    unpacked = [
        list_column(_unpack_binary(column, COMPONENT).reshape(len(column), -1))
        for column in (queries, items)
    ]
    return cosine_matches(*unpacked, k)


def make_text_embedder(
    directions: np.ndarray,
    common: pa.StructArray,
    to_column: Callable[[np.ndarray], pa.Array],
):
    """Return a kernel that replaces each text's weighted terms with ``vector``, the sum of their projections."""

    def project(terms: pa.StructArray) -> np.ndarray:
        coordinates, values = _get_hash_coordinates(terms)
        projected = np.zeros((len(terms), directions.shape[1]))
        for start in range(0, len(terms), TERM_CHUNK):
            term_slice = slice(start, start + TERM_CHUNK)
            for coordinate, value in zip(
                coordinates[term_slice].T, values[term_slice].T
            ):
                projected[term_slice] += directions[coordinate] * value[:, None]
        return projected

    def embed(batches: Batches) -> Batches:
        for chunk in _slice_batches(batches, TEXT_CHUNK):
            rows, term_indices, terms = _decode_term_occurrences(chunk, common)
            encoded = pc.dictionary_encode(term_indices)
            term_counts = np.bincount(rows, minlength=chunk.num_rows)
            vectors = _segment_sum(
                project(terms.take(encoded.dictionary)),
                np.asarray(encoded.indices),
                term_counts,
            )
            yield chunk.drop_columns(WEIGHTED_COLUMNS).append_column(
                "vector", to_column(vectors.astype(np.float32))
            )

    return embed


def score_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each vector against each centroid. A higher score means a smaller Euclidean distance to that vector."""
    return vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2


def make_region_assigner(
    centroids: np.ndarray, region_labels: np.ndarray, regions_per_row: int, name: str
):
    """Return a kernel that assigns each row to the regions nearest to its ``features``.

    The row is emitted once per distinct label of those regions, with the label in column ``name``.
    """

    def assign_regions(batches: Batches) -> Batches:
        stride = region_labels.max(initial=0) + 1
        for chunk in _slice_batches(batches, QUERY_CHUNK):
            rows, nearest, _ = top_per_row(
                score_centroids(unit_rows(chunk["features"]), centroids),
                regions_per_row,
            )
            rows, labels = np.divmod(
                np.unique(rows * stride + region_labels[nearest]), stride
            )
            yield chunk.take(rows).append_column(name, pa.array(labels, pa.int32()))

    return assign_regions


def _quantize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.rint(unit_rows(vectors) * GRID_STEPS).astype(np.float32)


def stocked(batches: Batches, serve: Callable[[pa.Table, Batches], Batches]) -> Batches:
    """Buffer the leading index rows into a table, then call ``serve`` with it and the stream of query batches.

    The input must be sorted by ``is_query``.
    """
    index_batches = []
    for batch in batches:
        first_query = batch["is_query"].false_count
        index_batches.append(batch[:first_query])
        if first_query < batch.num_rows:
            yield from serve(
                pa.Table.from_batches(index_batches),
                chain([batch[first_query:]], batches),
            )


def route_queries(cells: pa.Table, queries: Batches, probes: int) -> Batches:
    """Emit each query once per ``shard`` that holds one of its ``probes`` nearest cells.

    The ``reach`` column is the minimum centroid score a cell needs in order to be probed.
    """
    cells = cells.sort_by("shard")
    centroids = _quantize(cells["features"]).T
    probes = min(probes, cells.num_rows)
    shards, starts = np.unique(cells["shard"], return_index=True)
    for chunk in _slice_batches(queries, QUERY_CHUNK):
        scores = _quantize(chunk["features"]) @ centroids
        shard_max_scores = np.maximum.reduceat(scores, starts, axis=1)
        scores.partition(-probes, axis=1)
        rows, shard_indices = np.nonzero(shard_max_scores >= scores[:, [-probes]])
        routed = (
            chunk.select(["query_id", "features"])
            .take(rows)
            .append_column("shard", pa.array(shards[shard_indices]))
        )
        yield routed.append_column("reach", pa.array(scores[rows, -probes]))


def search_shard(shard: pa.Table, queries: Batches, k: int) -> Batches:
    """Yield each query's top ``k`` ``matches`` from the cells whose centroid score is at least its ``reach``.

    Shard rows with a null ``item_id`` are the cell centroids.
    """
    cells = shard.filter(pc.is_null(shard["item_id"])).sort_by("cell")
    id_order = pc.sort_indices(shard["item_id"])[: shard.num_rows - cells.num_rows]
    ids, vectors, cell_ids = (
        shard[name].take(id_order).combine_chunks()
        for name in ("item_id", "features", "cell")
    )
    search = cell_searcher(vectors, np.searchsorted(cells["cell"], cell_ids), k)
    centroid_blocks = np.split(
        _quantize(cells["features"]), range(QUERY_CHUNK, cells.num_rows, QUERY_CHUNK)
    )
    for chunk in _slice_batches(queries, PROBING_CHUNK):
        query_vectors, thresholds = _quantize(chunk["features"]).T, np.asarray(
            chunk["reach"]
        )
        rows, columns, scores = search(
            chunk["features"],
            np.vstack(
                [block @ query_vectors >= thresholds for block in centroid_blocks]
            ),
        )
        matches = pa.StructArray.from_arrays(
            [-scores, ids.take(columns)], ["negated_score", "item_id"]
        )
        offsets = pa.array(
            np.searchsorted(rows, np.arange(chunk.num_rows + 1)), pa.int32()
        )
        yield chunk.select(["query_id"]).append_column(
            "matches", pa.ListArray.from_arrays(offsets, matches)
        )


def make_cell_splitter(cell_size: int):
    """Return a kernel that clusters a size-bounded table of vectors into cells by running k-means to convergence.

    Each ``cell`` is identified by its minimum ``item_id``.
    """

    def split(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("item_id")
        points = unit_rows(entries["features"]).astype(np.float32)
        centroids = points[::cell_size]
        objective = -np.inf
        while True:
            scores = score_centroids(points, centroids)
            _, first_indices, labels = np.unique(
                scores.argmax(axis=1), return_index=True, return_inverse=True
            )
            previous_objective = objective
            objective = scores.max(axis=1).mean()
            if objective - previous_objective < 1e-5:
                return entries.append_column(
                    "cell", entries["item_id"].take(first_indices[labels])
                )
            sums = np.column_stack([np.bincount(labels, values) for values in points.T])
            centroids = (sums / np.bincount(labels)[:, None]).astype(np.float32)

    return split
