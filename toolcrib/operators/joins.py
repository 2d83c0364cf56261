"""Joins for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.session import get_shuffle_partitions
from toolcrib.sources.scratch import materialize

ROWS_PER_SHARD = 500


def _as_column_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the hot keys of ``df`` across tasks.

    Spark splits a skewed partition only if both sides come straight from the join's own shuffle. A side
    that was just grouped or joined by the same key skips that shuffle, and the hot key then stays in one
    task. Adding one bit of the key's hash as an extra join key forces a shuffle on both sides, and makes
    a downstream aggregation partially aggregate before it shuffles. Spark still broadcasts a side that it
    measures to be small.
    """
    keys = _as_column_list(on)
    hash_bit = F.xxhash64(*keys) > 0
    return (
        df.withColumn("_bit", hash_bit)
        .join(lookup.withColumn("_bit", hash_bit), [*keys, "_bit"], how)
        .drop("_bit")
    )


def _salt_keys(
    df: DataFrame, other: DataFrame, keys: list[str], shard_size: int, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt each key of ``df`` into shards of about ``shard_size`` rows and replicate ``other`` to every shard."""
    shard_counts = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / shard_size).alias("_pieces"))
        .filter("_pieces > 1")
    )
    num_shards = F.coalesce("_pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            skew_join(side, shard_counts, keys, "left")
            .withColumn(salt_col, salt)
            .drop("_pieces")
        )

    row_salt = F.pmod(F.xxhash64(*df.columns), num_shards)
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
    return add_salt(df, row_salt), add_salt(other, all_salts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    shard_size: int = ROWS_PER_SHARD,
    unbounded: bool = False,
) -> DataFrame:
    """Join ``df``, whose rows should be distinct, to all matching ``lookup`` rows, salting the hot keys.

    This join fans out, so its input size says little about the work and AQE would not split it. A key gets
    one shard per ``shard_size`` rows of ``df``; its lookup rows are replicated only if it has several shards.
    If the number of lookup rows per key is ``unbounded``, that side is salted in the same way.
    """
    keys = _as_column_list(on)
    salt_cols = ["_shard"]
    if unbounded:
        lookup, df = _salt_keys(
            materialize(lookup, "answers"), df, keys, shard_size, "_slice"
        )
        keys, salt_cols = [*keys, "_slice"], [*salt_cols, "_slice"]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salted_sides = _salt_keys(df, lookup, keys, shard_size, "_shard")
    left, right = (
        side.repartition(num_partitions, *keys, "_shard") for side in salted_sides
    )
    return left.join(right.hint("merge"), [*keys, "_shard"]).drop(*salt_cols)
