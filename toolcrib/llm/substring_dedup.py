"""Exact substring deduplication: use run-length indexes to remove long substrings seen earlier in the corpus.

An index of the whole corpus is too large for one task, so it is built in shards:

1. Split passages (initially the documents) into anchored segments (``anchors``). Identical substrings have identical
   anchors, so a segment with a unique anchor is not a duplicate and its bytes need no further processing.
2. Shuffle the remaining segments by anchor. Index each shard and stream it through its index (``run_index``) to find
   long matches. Hashes are used only for sharding; matching compares the actual bytes.
3. Treat anchors with too much text for one shard as hot keys (``crowded``). Their segments become the passages of
   another pass, which uses longer anchors to reduce the skew.

Passages are deduplicated before each pass, keeping the first occurrence, so any number of copies is processed once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.llm.anchors import WORD_BYTES, compute_anchor_segments
from toolcrib.llm.corpus import (
    freeing_shuffles,
    transform_preserving_columns,
    deduplicate_by_key,
    save,
    texts_by_id,
    update_text,
)
from toolcrib.llm.ragged import (
    to_byte_buffer,
    list_array,
    segment_ids,
    slice_by_size,
    run_bounds,
)
from toolcrib.llm.run_index import find_repeat_starts
from toolcrib.llm.spans import (
    empty_spans,
    replace_spans,
    span,
    union_of,
    align_to_utf8_boundaries,
)
from toolcrib.llm.tasks import (
    Batches,
    group_bounds,
    rebatch_by_group,
    map_batches,
    with_computed_columns,
)
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import union_all
from toolcrib.session import get_shuffle_partitions
from toolcrib.sources.scratch import scratch_table

MIN_LENGTH = 100
HOT_ANCHOR_BYTES = 16 << 10
PASSAGE_BYTES = 1 << 20
# Small enough for one shard's arrays to fit in the CPU cache.
SHARD_BYTES = 96 << 10
BUCKETS_PER_PARTITION = 4

_POSITION_KEYS = ["doc_id", "start"]
_SEGMENTS_SCHEMA = "segments array<struct<anchor: bigint, offset: int, size: int>>"


def _split_passages(texts: DataFrame, min_length: int, passage_bytes: int) -> DataFrame:
    """Split texts into overlapping, size-bounded passages so each ``min_length``-byte substring is in exactly one."""
    eligible = texts.selectExpr("doc_id", "binary(text) AS content").filter(
        f"length(content) >= {min_length}"
    )
    starts = F.sequence(
        F.lit(0), F.length("content") - min_length, F.lit(passage_bytes)
    )
    content = F.substring("content", F.col("start") + 1, passage_bytes + min_length - 1)
    exploded = eligible.withColumn("start", F.explode(starts))
    return exploded.select(
        "doc_id", F.col("start").cast("bigint"), content.alias("content")
    )


def _anchor_passages(
    contents: pa.Array, min_length: int, anchor_bytes: int
) -> list[pa.Array]:
    data, bounds = to_byte_buffer(contents)
    anchors, starts, sizes = compute_anchor_segments(
        data, bounds, min_length, anchor_bytes
    )
    segment_bounds = np.searchsorted(starts, bounds)
    offsets = starts - bounds[segment_ids(segment_bounds)]
    fields = [anchors, offsets.astype(np.int32), sizes.astype(np.int32)]
    return [
        list_array(
            pa.StructArray.from_arrays(fields, ["anchor", "offset", "size"]),
            segment_bounds,
        )
    ]


def _find_duplicate_passages(passages: DataFrame) -> DataFrame:
    """Return the spans of duplicate passages, excluding the first occurrence of each.

    Duplicates are salted into buckets, and only the first row of each bucket is ranked across buckets. This avoids a
    join and keeps a large duplicate group from being shuffled to a single task.
    """
    digests = passages.selectExpr(
        *_POSITION_KEYS,
        "start + length(content) AS end",
        "unhex(sha2(content, 256)) AS digest",
    )
    salt = F.pmod(
        F.xxhash64(*_POSITION_KEYS),
        F.lit(BUCKETS_PER_PARTITION * get_shuffle_partitions(passages.sparkSession)),
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("digest", "lot").orderBy(*_POSITION_KEYS)
        )
        > 1
    )
    salted = save(
        digests.withColumn("lot", salt)
        .withColumn("is_later", is_duplicate)
        .drop("lot"),
        "digests",
    )
    is_duplicate = (
        F.row_number().over(Window.partitionBy("digest").orderBy(*_POSITION_KEYS)) > 1
    )
    first_per_bucket = salted.filter("NOT is_later").withColumn(
        "is_later", is_duplicate
    )
    return save(
        salted.union(first_per_bucket)
        .filter("is_later")
        .select(*_POSITION_KEYS, "end"),
        "copies",
    )


def _find_shared_segments(
    anchored_passages: DataFrame, crowded_bytes: int
) -> DataFrame:
    """Return each passage's ``segments`` whose anchor occurs more than once, flagging hot anchors as ``crowded``.

    Shared anchors are materialized first so the aggregation and join shuffles never use disk at the same time.
    They grow with the corpus, so they are not broadcast.
    """
    with freeing_shuffles(anchored_passages.sparkSession), scratch_table(
        anchored_passages, "anchors"
    ) as staged:
        segments = staged.select(*_POSITION_KEYS, F.inline("segments"))
        anchor_stats = segments.groupBy("anchor").agg(
            F.count("*").alias("uses"), F.sum("size").alias("bytes")
        )
        shared = anchor_stats.filter("uses > 1").select(
            "anchor", (F.col("bytes") > crowded_bytes).alias("crowded")
        )
        shared = save(shared, "shared-anchors").hint("merge")
        segment_list = F.collect_list(
            F.struct("anchor", "crowded", "offset", "size")
        ).alias("segments")
        return save(
            skew_join(segments, shared, "anchor")
            .groupBy(_POSITION_KEYS)
            .agg(segment_list),
            "shared-segments",
        )


def _extract_segments(passages: DataFrame, shared_segments: DataFrame) -> DataFrame:
    """Return one row per shared segment, with its position and ``content``."""
    exploded = passages.join(shared_segments, _POSITION_KEYS).select(
        *_POSITION_KEYS, "content", F.inline("segments")
    )
    content = "substring(content, offset + 1, size) AS content"
    return save(
        exploded.selectExpr(
            "anchor", "crowded", "doc_id", "start + offset AS start", content
        ),
        "segments",
    )


def _mark_matches(batches: Batches, min_length: int) -> Iterator[list]:
    """Yield the repeated spans in batches of segments, which must be sorted by anchor and then corpus position."""
    for batch in rebatch_by_group(batches, ["anchor"]):
        anchor_bounds = group_bounds(batch, ["anchor"])
        for anchor_slice in slice_by_size(
            np.diff(to_byte_buffer(batch["content"])[1][anchor_bounds]), SHARD_BYTES
        ):
            shard = batch[
                anchor_bounds[anchor_slice.start] : anchor_bounds[anchor_slice.stop]
            ]
            data, bounds = to_byte_buffer(shard["content"])
            repeat_starts = find_repeat_starts(data, bounds, min_length)
            runs = run_bounds(repeat_starts - np.arange(len(repeat_starts)))
            segment_idx = np.searchsorted(bounds, repeat_starts[runs[:-1]], "right") - 1
            starts = (
                shard["start"].to_numpy()[segment_idx]
                + repeat_starts[runs[:-1]]
                - bounds[segment_idx]
            )
            yield [
                shard["doc_id"].take(segment_idx),
                starts,
                starts + np.diff(runs) + min_length - 1,
            ]


def _find_long_matches(segments: DataFrame, min_length: int) -> DataFrame:
    partitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    )
    sorted_segments = partitioned.sortWithinPartitions("anchor", *_POSITION_KEYS)
    match_fn = partial(_mark_matches, min_length=min_length)
    return map_batches(
        sorted_segments, match_fn, "doc_id bigint, start bigint, end bigint"
    )


def find_repeated_spans(
    texts: DataFrame,
    min_length: int = MIN_LENGTH,
    crowded_bytes: int = HOT_ANCHOR_BYTES,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the sorted, merged byte ``spans`` of repeated text for each document that has any.

    ``doc_id`` must be unique in ``texts``. A byte is in a span if it is covered by a ``min_length``-byte substring that
    also occurs in a document with a smaller id or earlier in the same document. Occurrences may overlap but never cross
    documents. ``crowded_bytes`` and ``passage_bytes`` limit the work per task and do not affect the result.
    """
    if min_length < WORD_BYTES:
        raise InvalidOptionError(f"repeats must be at least {WORD_BYTES} bytes long")
    passages = _split_passages(texts, min_length, passage_bytes)
    span_dfs = []
    for anchor_bytes in (max(WORD_BYTES, min(32, min_length // 3)), min_length):
        anchor_fn = partial(
            _anchor_passages, min_length=min_length, anchor_bytes=anchor_bytes
        )
        anchored = with_computed_columns(
            passages, "content", anchor_fn, _SEGMENTS_SCHEMA, budget=SHARD_BYTES
        )
        duplicates = _find_duplicate_passages(passages)
        segments = _extract_segments(
            passages,
            _find_shared_segments(
                anchored.join(duplicates, _POSITION_KEYS, "left_anti"), crowded_bytes
            ),
        )
        span_dfs += [
            duplicates,
            _find_long_matches(
                segments.filter("NOT crowded").drop("crowded"), min_length
            ),
        ]
        passages = segments.filter("crowded").select(*_POSITION_KEYS, "content")
        if passages.isEmpty():
            break
    else:
        # Anchors now cover entire substrings, so any remaining skew comes from exact duplicates.
        duplicates = _find_duplicate_passages(passages)
        deduplicated = (
            segments.filter("crowded")
            .drop("crowded")
            .join(duplicates, _POSITION_KEYS, "left_anti")
        )
        span_dfs += [duplicates, _find_long_matches(deduplicated, min_length)]
    doc_spans = (
        union_all(span_dfs)
        .groupBy("doc_id")
        .agg(F.collect_list(span("start", "end")).alias("marked"))
    )
    return save(
        doc_spans.select("doc_id", union_of(F.col("marked")).alias("spans")),
        "repeated-spans",
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, **limits: int
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` (see ``find_repeated_spans``) and ``kept`` bytes per document.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Texts are searched in full,
    regardless of length. Rows with a null ``doc_id`` are dropped, duplicate ids keep the greatest text, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = texts_by_id(docs)
    content = F.col("text").cast("binary")
    spans = F.coalesce("spans", empty_spans())
    return texts.join(
        find_repeated_spans(texts, min_length, **limits), "doc_id", "left"
    ).select(
        "doc_id",
        F.length(content).cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        replace_spans(content, spans).alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving input columns and updating ``n_chars`` if present.

    Partially covered characters are removed entirely. Documents emptied by deduplication are dropped, while those
    without repeats are unchanged, even if null or empty. Ids are handled as in ``remove_repeats``.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        df = deduplicate_by_key(df, "doc_id")
        content = F.col("text").cast("binary")
        doc_spans = find_repeated_spans(
            df.select(F.col("doc_id").cast("bigint"), "text"), min_length
        )
        aligned = df.join(doc_spans, "doc_id", "left").withColumn(
            "spans", align_to_utf8_boundaries(content, F.col("spans"))
        )
        deduplicated_text = replace_spans(content, F.col("spans")).cast("string")
        return update_text(
            aligned, F.col("spans").isNotNull(), deduplicated_text
        ).filter("spans IS NULL OR text <> ''")

    return transform_preserving_columns(docs, deduplicate, "n_chars")
