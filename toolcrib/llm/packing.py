"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Only the histogram of piece lengths is collected to the driver. ``packing_plan`` turns it into patterns, whose slots
are numbered per length, and the n-th piece of a given length is assigned to the n-th slot of that length.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.llm.corpus import save, texts_by_id
from toolcrib.llm.packing_plan import Pattern, plan_sequences
from toolcrib.llm.ragged import (
    binary_array,
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
)
from toolcrib.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    with_computed_columns,
)
from toolcrib.llm.tokenizing import ENCODING_SUB_BATCH_BYTES, library_encoder
from toolcrib.operators.numbering import add_group_row_numbers
from toolcrib.operators.ranking import collect_ordered_list
from toolcrib.session import get_shuffle_partitions

CAPACITY = 2048


def _chunk_documents(
    batches: Batches, tokenizer_path: str, end_id: int, capacity: int
) -> Iterator[list]:
    for batch in split_batches(batches, "text", ENCODING_SUB_BATCH_BYTES):
        ids, bounds = library_encoder(tokenizer_path)(batch["text"], end_id)
        sizes = np.diff(bounds)
        piece_counts = -(-sizes // capacity)
        doc_indices = segment_ids(sizes_to_bounds(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            sizes[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        token_bytes = binary_array(
            ids.astype("<u4", copy=False), sizes_to_bounds(lengths)
        )
        yield [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            token_bytes,
        ]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and the ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing the end id. Rows with a
    null ``doc_id`` are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    if capacity < 1:
        raise InvalidOptionError("a sequence must hold at least one token")
    chunk = partial(
        _chunk_documents,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        capacity=capacity,
    )
    return map_batches(
        texts_by_id(docs),
        chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _build_slot_runs(plan: Mapping[Pattern, int]) -> np.ndarray:
    """Return one row per run of equal lengths in a pattern: length, first sequence id, offset, copies, total slots."""
    runs, sequence_id = [], 0
    for pattern, count in plan.items():
        offset = 0
        for length, group in groupby(pattern):
            copies = len(list(group))
            runs.append((length, sequence_id, offset, copies, copies * count))
            offset += copies * length
        sequence_id += count
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _find_slots(claims: pa.StructArray, runs: np.ndarray) -> list[np.ndarray]:
    lengths, first_sequence_ids, offsets, copies, slot_counts = runs.T
    slot_bounds = sizes_to_bounds(slot_counts)
    length = claims.field("length").to_numpy()
    slot = (
        slot_bounds[np.searchsorted(lengths, length)]
        + claims.field("_number").to_numpy()
        - 1
    )
    run = np.searchsorted(slot_bounds, slot, "right") - 1
    sequence_index, copy_index = np.divmod(slot - slot_bounds[run], copies[run])
    return [
        first_sequence_ids[run] + sequence_index,
        offsets[run] + copy_index * length,
    ]


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to the output of ``tokenize_into_pieces``.

    Only ``doc_id``, ``piece`` and ``length`` are required; other columns pass through. Ties between pieces of equal
    length are broken by their ids, so the assignment is deterministic. Row numbering within a length is spread across
    tasks to avoid skew on common lengths. Empty input produces no sequences.
    """
    pieces = save(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise InvalidOptionError(
                f"{count} pieces are not 1 to {capacity} tokens long"
            )
        histogram[length] = count
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(get_shuffle_partitions(pieces.sparkSession)),
    )
    numbered = add_group_row_numbers(
        pieces, "length", bucket, ["doc_id", "piece"], "_number"
    )
    keyed_pieces = numbered.select(
        *pieces.columns, F.struct("length", "_number").alias("_claim")
    )
    find_slots = partial(_find_slots, runs=_build_slot_runs(plan_sequences(histogram)))
    return with_computed_columns(
        keyed_pieces,
        "_claim",
        find_slots,
        "sequence_id bigint, offset bigint",
        budget=None,
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    return assigned_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            collect_ordered_list("offset", "ids"),
            F.lit(b""),
            lambda acc, ids: F.concat(acc, ids),
        ).alias("ids"),
        collect_ordered_list("offset", "doc_id").alias("doc_ids"),
        collect_ordered_list("offset", "offset").alias("offsets"),
    )
