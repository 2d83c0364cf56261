"""Gapless sequence numbers and running totals, without sorting a whole table or group in one task.

Rows are bucketed into blocks by the value of their sort key. Each block is numbered independently and
offset by the total of the preceding blocks. A row's block depends only on the row, not on sampling or
partitioning, so a retried task assigns the same numbers.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.session import get_shuffle_partitions
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.scratch import materialize

BLOCK_BITS = 12
MAX_COLLECTED_BLOCKS = 20_000

# A span covers 64 consecutive keys, so a bitmask of the keys present fits in one long.
SPAN_BITS = 6
MAX_BROADCAST_SPANS = 1_000_000


def get_block_id(key: Column | str) -> Column:
    """Return the block id of an integer key; a block holds at most ``2 ** BLOCK_BITS`` distinct keys."""
    return F.shiftright(key, BLOCK_BITS)


def get_span_id(key: str) -> Column:
    """Return the span id of an integer key."""
    return F.shiftright(key, SPAN_BITS)


def shift_to_span_offset(key: str, pattern: int = 1) -> Column:
    """Left-shift ``pattern`` by the key's offset within its span."""
    return F.expr(f"shiftleft({pattern}L, INT({key} & {2**SPAN_BITS - 1}))")


def add_running_totals(
    df: DataFrame, order_col: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``weights`` with its cumulative sum up to and including the current row.

    ``order_col`` must be a unique integer column. ``df`` is evaluated twice, once eagerly.
    """
    weighted = df.withColumns({**weights, "_block": get_block_id(order_col)})
    totals = weighted.groupBy("_block").agg(
        *[F.sum(name).alias(f"_total_{name}") for name in weights]
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        weighted.join(_compute_block_offsets(totals, list(weights)), "_block")
        .withColumns(
            {
                name: F.col(f"_offset_{name}") + F.sum(name).over(window)
                for name in weights
            }
        )
        .drop("_block", *[f"_offset_{name}" for name in weights])
    )


def _compute_block_offsets(totals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each block's exclusive prefix sums: on the driver if there are few blocks, otherwise recursively."""
    collected = totals.orderBy("_block").limit(MAX_COLLECTED_BLOCKS + 1).collect()
    if len(collected) <= MAX_COLLECTED_BLOCKS:
        offsets = [
            accumulate([row[f"_total_{name}"] for row in collected], initial=0)
            for name in names
        ]
        schema = ", ".join(
            ["_block bigint", *[f"_offset_{name} bigint" for name in names]]
        )
        return F.broadcast(
            create_local_dataframe(
                totals.sparkSession,
                zip([row[0] for row in collected], *offsets),
                schema,
            )
        )
    blocks = materialize(
        totals.toDF("_key", *[f"_size_{name}" for name in names]), "block-totals"
    )
    cumulative = add_running_totals(
        blocks, "_key", {name: F.col(f"_size_{name}") for name in names}
    )
    return cumulative.selectExpr(
        "_key AS _block",
        *[f"{name} - _size_{name} AS _offset_{name}" for name in names],
    )


def add_running_counts(
    df: DataFrame, order_col: str, weights: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add running totals of small counts, each paired with its maximum value, without shuffling the rows.

    Each bit of a count has one bitmask per span. A row's total is the running total at the end of its span minus the
    counts of the later rows in that span. Falls back to ``add_running_totals`` if there are too many spans to
    broadcast or there are duplicate keys.
    """
    mask_cols = {
        name: [f"_{name}_{bit}" for bit in range(max_value.bit_length())]
        for name, (_, max_value) in weights.items()
    }
    masks = [
        F.bit_or(F.getbit(weight, F.lit(bit)) * shift_to_span_offset(order_col)).alias(
            mask
        )
        for name, (weight, _) in weights.items()
        for bit, mask in enumerate(mask_cols[name])
    ]
    sums = [F.sum(weight).alias(name) for name, (weight, _) in weights.items()]
    duplicate_flag = (
        F.count("*") > F.bit_count(F.bit_or(shift_to_span_offset(order_col)))
    ).alias("_repeats")
    with_span = df.withColumn("_span", get_span_id(order_col))
    spans = materialize(
        with_span.groupBy("_span").agg(duplicate_flag, *sums, *masks), "spans"
    )
    span_count, has_duplicates = spans.agg(F.count("*"), F.bool_or("_repeats")).first()
    if has_duplicates or span_count > MAX_BROADCAST_SPANS:
        return add_running_totals(
            df, order_col, {name: weight for name, (weight, _) in weights.items()}
        )

    def sum_following_rows(name: str) -> Column:
        higher_bits = shift_to_span_offset(order_col, -2)
        return sum(
            F.bit_count(higher_bits.bitwiseAND(F.col(mask))) * 2**bit
            for bit, mask in enumerate(mask_cols[name])
        )

    span_end_totals = add_running_totals(
        spans, "_span", {name: F.col(name) for name in weights}
    )
    totals = [(F.col(name) - sum_following_rows(name)).alias(name) for name in weights]
    return with_span.join(F.broadcast(span_end_totals), "_span").select(
        *df.columns, *totals
    )


def add_sequential_ids(
    df: DataFrame, order_col: str, name: str, after: int = 0
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, ordered by the unique integer column ``order_col``."""
    return add_running_totals(df, order_col, {name: F.lit(1)}).withColumn(
        name, F.col(name) + after
    )


def highest_id(df: DataFrame, name: str) -> int:
    """Return the maximum id in column ``name``, or 0 for an empty table."""
    return df.agg(F.max(name)).first()[0] or 0


def add_group_row_numbers(
    df: DataFrame, group_col: str, block_id: Column, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group; ``block_id`` must be non-decreasing when sorted by ``order_by``.

    The only window over a whole group processes one count per block rather than the group's rows.
    """
    df = df.withColumn("_block", block_id)
    block_size = F.count("*")
    preceding_count = (
        F.sum(block_size).over(Window.partitionBy(group_col).orderBy("_block"))
        - block_size
    )
    offsets = df.groupBy(group_col, "_block").agg(preceding_count.alias("_offset"))
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_block").orderBy(*order_by)
    )
    with_offsets = df.repartition(
        get_shuffle_partitions(df.sparkSession), group_col, "_block"
    ).join(offsets, [group_col, "_block"], "left")
    return with_offsets.withColumn(name, F.col("_offset") + row_number).drop(
        "_block", "_offset"
    )
