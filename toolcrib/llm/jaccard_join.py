"""Self-join a corpus on the Jaccard similarity of word shingles, with results reported per document.

1. Texts with identical shingle sets are deduplicated to one representative and a count.
2. Representatives that match on a signature band share an LSH bucket. Large buckets are hash-partitioned into blocks,
   and each pair of blocks forms a tile of bounded size, so a bucket of any size is distributed across the cluster.
3. Each tile prunes its candidate pairs on signatures alone (``minhash``). Text is joined only for the remaining pairs.
4. Each tile verifies those pairs exactly, and emits a link count and one connecting edge per linked document.

Pairs therefore exist only inside tasks and are never materialized as rows. Counting the links within a group of n
distinct, mutually similar texts still takes n * n / 2 comparisons, computed as matrix products.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.llm.corpus import (
    transform_preserving_columns,
    deduplicate_by_key,
    save,
    texts_by_id,
)
from toolcrib.llm.minhash import (
    SIGNATURE_DTYPE,
    JaccardSettings,
    find_component_roots,
    prune_candidate_pairs,
    intersection_sizes,
    shingle_sets,
    compute_signature,
)
from toolcrib.llm.ragged import (
    to_byte_buffer,
    slice_by_size,
    concat_ranges,
    segment_sum,
)
from toolcrib.llm.tasks import (
    SUB_BATCH_BYTES,
    Batches,
    group_bounds,
    rebatch_by_group,
    map_batches,
    with_computed_columns,
)
from toolcrib.operators.graph import connected_components
from toolcrib.operators.joins import skew_join
from toolcrib.session import get_shuffle_partitions

# Target number of shingles per block. Each text counts as at least ``_MIN_WEIGHT`` shingles.
BLOCK_SHINGLES = 500_000
_MIN_WEIGHT = 1000
_PAIRS_PER_BATCH = 200_000
_FLOAT_TOLERANCE = 1e-9

_TILE_KEYS = ["bucket", "band", "low_block", "high_block"]
_ASSIGNMENT_KEYS = [*_TILE_KEYS, "block"]


def _sketch_texts(texts: pa.Array, settings: JaccardSettings) -> list[list]:
    doc_shingles = shingle_sets(texts, settings.shingle_words)
    return [
        [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
        [len(shingles) for shingles in doc_shingles],
        [
            compute_signature(shingles, settings.signature_values)
            for shingles in doc_shingles
        ],
    ]


def _assign_tiles(
    representatives: DataFrame, settings: JaccardSettings, block_shingles: int
) -> DataFrame:
    """Assign texts to the tiles where they are compared, returning one row per text and tile."""
    band_bytes = settings.band_values * SIGNATURE_DTYPE.itemsize
    bands = (
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(settings.bands)
    )
    bucket_keys = [
        F.xxhash64(F.lit(band_index), values) for band_index, values in enumerate(bands)
    ]
    members = representatives.select(
        "doc_id", "size", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    num_blocks = F.least(
        F.count("*"),
        F.ceil(F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / block_shingles),
    )
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"), num_blocks.alias("blocks"))
        .filter("members > 1")
    )
    assignments = skew_join(members.drop("size"), buckets, "bucket").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    return assignments.selectExpr(
        "doc_id",
        "bucket",
        "band",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "block",
    )


def _build_tiles(assignments: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
    """Join tile assignments to ``lookup_dfs`` and partition by tile. Each text is joined once for all its tiles."""
    assignments_by_doc = assignments.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_ASSIGNMENT_KEYS)).alias("seats")
    )
    for lookup_df in lookup_dfs:
        assignments_by_doc = assignments_by_doc.join(lookup_df, "doc_id")
    tiles = assignments_by_doc.select("*", F.inline("seats")).drop("seats")
    return tiles.repartition(
        get_shuffle_partitions(assignments.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_ASSIGNMENT_KEYS, "doc_id")


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, settings: JaccardSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that remain after pruning, in ascending order and in batches of bounded size."""
    tile_bounds = group_bounds(tiles, _TILE_KEYS)
    block_bounds = group_bounds(tiles, _ASSIGNMENT_KEYS)
    rows = np.arange(len(tiles))
    band = tiles["band"].to_numpy()
    is_same_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    candidate_starts = np.where(
        is_same_block, rows + 1, np.repeat(block_bounds[1:], np.diff(block_bounds))
    )
    candidate_counts = (
        np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - candidate_starts
    )
    signatures = (
        to_byte_buffer(tiles["signature"])[0]
        .view(SIGNATURE_DTYPE)
        .reshape(len(tiles), -1)
    )
    for chunk in slice_by_size(candidate_counts, _PAIRS_PER_BATCH):
        span = slice(chunk.start, (candidate_starts + candidate_counts)[chunk.stop - 1])
        left = np.repeat(rows[chunk], candidate_counts[chunk])
        right = concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        left, right = prune_candidate_pairs(
            signatures[span],
            band[span],
            left - span.start,
            right - span.start,
            settings,
        )
        yield left + span.start, right + span.start


def _prune_tiles(batches: Batches, settings: JaccardSettings) -> Iterator[list]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(tiles, settings):
            has_candidate[left] = has_candidate[right] = True
        yield tiles.select(["doc_id", *_ASSIGNMENT_KEYS]).filter(has_candidate).columns


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, settings: JaccardSettings
) -> list[np.ndarray]:
    left, right = map(np.concatenate, zip(*_iter_candidate_pairs(tiles, settings)))
    doc_shingles = shingle_sets(tiles["text"], settings.shingle_words)
    bounds = group_bounds(tiles, _TILE_KEYS)
    overlaps = np.zeros(len(left), np.int64)
    for (start, end), pair_bounds in zip(
        pairwise(bounds), pairwise(np.searchsorted(left, bounds))
    ):
        pair_slice = slice(*pair_bounds)
        overlaps[pair_slice] = intersection_sizes(
            doc_shingles[start:end], left[pair_slice] - start, right[pair_slice] - start
        )
    doc_ids, sizes, copies = (
        tiles[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    is_similar = overlaps + _FLOAT_TOLERANCE >= settings.threshold * (
        sizes[left] + sizes[right] - overlaps
    )
    left, right = left[is_similar], right[is_similar]
    link_counts = np.bincount(left, copies[right], len(tiles)) + np.bincount(
        right, copies[left], len(tiles)
    )
    linked = np.flatnonzero(link_counts)
    return [
        doc_ids[linked],
        doc_ids[find_component_roots(len(tiles), left, right)[linked]],
        link_counts[linked].astype(np.int64),
    ]


def _verify_tiles(batches: Batches, settings: JaccardSettings) -> Iterator[list]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        bounds = group_bounds(batch, _TILE_KEYS)
        estimated_bytes = (
            8 * segment_sum(batch["size"].to_numpy(), bounds) + np.diff(bounds) ** 2
        )
        for chunk in slice_by_size(estimated_bytes, SUB_BATCH_BYTES):
            yield _verify_candidate_pairs(
                batch[bounds[chunk.start] : bounds[chunk.stop]], settings
            )


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``copy_of`` and ``n_links`` for each document.

    ``n_links`` counts the other documents similar to it, ``class_id`` is the lowest id in its connected component,
    and ``copy_of`` is the lowest id with an identical shingle set. Words are compared without normalization. A text
    with fewer words than a shingle is similar only to texts with the same words, so null, empty and blank texts form
    one cluster. Texts are never truncated. Rows with a null ``doc_id`` are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input yields empty output.
    """
    texts = texts_by_id(docs)
    sketch = partial(_sketch_texts, settings=settings)
    sketches = save(
        with_computed_columns(
            texts, "text", sketch, "digest binary, size bigint, signature binary"
        ),
        "sketches",
    )
    agg_exprs = [
        "min(doc_id) AS doc_id",
        "count(*) AS copies",
        "first(size) AS size",
        "first(signature) AS signature",
    ]
    representatives = save(
        sketches.groupBy("digest").agg(*map(F.expr, agg_exprs)), "distinct-texts"
    )

    tiles = _build_tiles(
        _assign_tiles(representatives, settings, block_shingles),
        representatives.select("doc_id", "signature"),
    )
    assignment_schema = tiles.select("doc_id", *_ASSIGNMENT_KEYS).schema
    candidates = save(
        map_batches(tiles, partial(_prune_tiles, settings=settings), assignment_schema),
        "paired-seats",
    )
    tiles_with_text = _build_tiles(candidates, representatives.drop("digest"), texts)
    verify = partial(_verify_tiles, settings=settings)
    links = save(
        map_batches(tiles_with_text, verify, "src bigint, dst bigint, links bigint"),
        "links",
    )

    link_counts = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = link_counts.join(
        connected_components(links), "node"
    ).withColumnRenamed("node", "doc_id")
    clusters = representatives.join(components, "doc_id", "left").selectExpr(
        "digest",
        "coalesce(component, doc_id) AS class_id",
        "doc_id AS copy_of",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return skew_join(sketches.select("doc_id", "digest"), clusters, "digest").drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each ``cluster_near_duplicates`` cluster, with all columns unchanged."""

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicates = (
            cluster_near_duplicates(df, settings)
            .filter("doc_id <> class_id")
            .select("doc_id")
        )
        return deduplicate_by_key(df, "doc_id").join(duplicates, "doc_id", "left_anti")

    return transform_preserving_columns(docs, deduplicate)
