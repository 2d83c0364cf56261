"""Top-k rows per group, without shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.session import get_shuffle_partitions


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "result_rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank_col``. ``order_by`` must break all ties.

    Spark limits each group to ``k`` rows in every input partition before the shuffle, so a huge group
    costs no more than a small one. That optimization is disabled when ``k`` exceeds
    ``windowGroupLimitThreshold``, in which case a salted top-k pass runs first.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {int(k)}"
        )

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df,
            *group_cols,
            F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark))),
        )
    return limit_per_group(df, *group_cols)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``."""
    return top_k(df, group_cols, order_by, 1, "_rank").drop("_rank")


def collect_ordered_list(order_by: Column | str, value: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by``. Use only on groups of bounded size."""
    entries = F.collect_list(
        F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    )
    return F.sort_array(entries)["value"]
