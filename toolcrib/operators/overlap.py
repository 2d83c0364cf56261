"""Exact top-k matching by word overlap, using prefix filtering to prune candidate pairs in very large groups.

Each query is first scored against the items with the lowest ids (the head). These win ties, so any other item (the
tail) must share more words than the current k-th best score, n. It must then contain a query word outside the query's
n most frequent ones, so only tail items containing one of those rarer words are scored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.text import null_if_empty
from toolcrib.operators.joins import skew_join
from toolcrib.operators.kernels import text_overlap_matches
from toolcrib.operators.tiles import (
    BLOCK_ROWS,
    best_of_tiles,
    cut_into_tiles,
    rank_matches,
    stage_sides,
    tile_matches,
)
from toolcrib.sources.scratch import materialize

# Below this size, scoring all tiles of a group is cheaper than indexing its items by word.
LARGE_GROUP_ROWS = 32 * BLOCK_ROWS
HEAD_SHARE = 1 / 32

# Rare words are hashed into shared buckets to avoid one tile per word. A group has one bucket per this many items.
ITEMS_PER_BUCKET = 256


def _assign_buckets(
    queries: DataFrame, tail_items: DataFrame, thresholds: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and items to each bucket (the ``shelf`` column) in which they must be compared."""
    word_keys = [group_col, "word"]
    postings = tail_items.select(
        group_col, "group_rows", "item_id", F.explode("features").alias("word")
    )
    bucket = F.expr(
        f"struct({group_col}, pmod(xxhash64(word), max(group_rows) DIV {ITEMS_PER_BUCKET} + 1) AS number)"
    )
    word_counts = postings.groupBy(word_keys).agg(
        F.count("*").alias("holders"), bucket.alias("shelf")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("holders"), "word")
    )
    probes = (
        skew_join(
            queries.select(group_col, "query_id", F.explode("features").alias("word")),
            word_counts,
            word_keys,
        )
        .join(thresholds, "query_id", "left")
        .withColumn("commonness", frequency_rank)
        .filter("commonness > coalesce(score, 0)")
    )
    probes = materialize(probes.select(*word_keys, "query_id", "shelf"), "probes")
    matched_postings = skew_join(
        postings, probes.drop("query_id").distinct(), word_keys
    )
    return stage_sides(
        probes.select("query_id", "shelf").distinct().join(queries, "query_id"),
        matched_postings.select("item_id", "shelf")
        .distinct()
        .join(tail_items, "item_id"),
    )


def _build_text_tiles(
    queries: DataFrame, items: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Tile both sides, packing each row's words into one string since an array takes at least 16 bytes per word."""
    text = null_if_empty(F.array_join("features", "\n"))
    return cut_into_tiles(
        queries.withColumn("features", text),
        items.withColumn("features", text),
        group_col,
    )


def top_k_by_overlap(
    queries: DataFrame,
    items: DataFrame,
    group_col: str,
    k: int,
    large_group_rows: int = LARGE_GROUP_ROWS,
    distinct_queries: bool = False,
) -> DataFrame:
    """Return the top ``k`` items per query, like ``best_matches``, with the number of shared words as ``score``.

    ``features`` must be an array of distinct, non-empty words without line breaks.
    """
    queries, items = stage_sides(queries, items)
    large_groups = (
        items.groupBy(group_col)
        .agg(F.count("*").alias("group_rows"))
        .filter(F.col("group_rows") > large_group_rows)
    )
    if large_groups.isEmpty():
        return best_of_tiles(
            *_build_text_tiles(queries, items, group_col),
            group_col,
            text_overlap_matches,
            k,
            distinct_queries,
        )

    cutoffs = skew_join(items, large_groups, group_col).groupBy(group_col, "group_rows")
    cutoffs = materialize(
        cutoffs.agg(F.percentile_approx("item_id", HEAD_SHARE).alias("last_head_id")),
        "cuts",
    )
    items = skew_join(items, cutoffs, group_col, "left")
    head_tiles = _build_text_tiles(
        queries, items.filter("(item_id > last_head_id) IS NOT TRUE"), group_col
    )
    head_matches = materialize(
        best_of_tiles(
            *head_tiles, group_col, text_overlap_matches, k, distinct_queries
        ),
        "head-matches",
    )
    thresholds = head_matches.filter(F.col("result_rank") == k).select(
        "query_id", "score"
    )
    bucketed = _assign_buckets(
        queries, items.filter("item_id > last_head_id"), thresholds, group_col
    )
    tail_matches = tile_matches(
        *_build_text_tiles(*bucketed, "shelf"), "shelf", text_overlap_matches, k
    )
    return rank_matches(
        head_matches.unionByName(tail_matches).drop("result_rank").distinct(), k
    )
