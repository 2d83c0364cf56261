"""Tests for the generic operators against pure Python reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from toolcrib.operators import graph, numbering
from toolcrib.operators.joins import salted_join, skew_join
from toolcrib.operators.ranking import top_k
from toolcrib.operators.string_joins import contains_join, one_edit_join
from toolcrib.sources.constants import create_local_dataframe

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_partition_fraction(df) -> float:
    sizes = df.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("collected_blocks", [1000, 3])
def test_running_totals_with_dense_and_sparse_keys(
    spark, monkeypatch, collected_blocks
):
    monkeypatch.setattr(numbering, "MAX_COLLECTED_BLOCKS", collected_blocks)
    rng = random.Random(0)
    keys = sorted({*range(-5000, 5000, 7), *(rng.randrange(2**34) for _ in range(50))})
    df = create_local_dataframe(
        spark,
        [(key, key % 5) for key in rng.sample(keys, len(keys))],
        "key bigint, weight bigint",
    )
    totals_df = numbering.add_running_totals(
        df, "key", {"position": F.lit(1), "total": F.col("weight")}
    )
    expected = zip(keys, range(1, len(keys) + 1), accumulate(key % 5 for key in keys))
    assert values(totals_df, "key", "position", "total") == list(expected)


def test_group_row_numbering_distributes_large_group_across_partitions(spark):
    df = spark.range(0, 400_000, 4).withColumn("book", F.lit(1))
    numbered_df = numbering.add_group_row_numbers(
        df, "book", numbering.get_block_id("id"), ["id"], "position"
    )
    assert numbered_df.filter("position <> id / 4 + 1").count() == 0
    assert max_partition_fraction(numbered_df) < 0.5


def test_skew_join_splits_hot_key_when_joining_unmaterialized_aggregate(
    spark, settings
):
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "IF(id % 10 < 9, 0, id) AS key", "xxhash64(id) AS load"
    )
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings({**NO_BROADCAST, **small_thresholds}):
        counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
        assert (
            max_partition_fraction(df.join(counts_df, "key").filter("load <> size"))
            > 0.85
        )
        assert (
            max_partition_fraction(
                skew_join(df, counts_df, "key").filter("load <> size")
            )
            < 0.25
        )


def test_salted_join_distributes_left_hot_key_without_dropping_rows(spark):
    left_df = spark.range(3000).selectExpr("id AS line", "IF(id < 2900, 0, id) AS key")
    right_df = create_local_dataframe(
        spark,
        [(0, "a"), (0, "b"), (2950, "c"), (7, "unasked")],
        "key bigint, answer string",
    )
    joined_df = salted_join(left_df, right_df, "key", shard_size=50)
    assert values(joined_df, "line", "answer") == [
        *product(range(2900), "ab"),
        (2950, "c"),
    ]
    assert max_partition_fraction(joined_df) < 0.5


def test_salted_join_distributes_right_hot_key(spark):
    left_df = create_local_dataframe(
        spark, [(1, 0), (2, 0), (3, 9)], "line int, key int"
    )
    joined_df = salted_join(
        left_df,
        spark.range(3000).withColumn("key", F.lit(0)),
        "key",
        shard_size=50,
        unbounded=True,
    )
    assert values(joined_df, "line", "id") == list(product([1, 2], range(3000)))
    assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_below_and_above_spark_threshold(spark, k):
    ranked_df = top_k(
        spark.range(5000).withColumn("half", F.col("id") % 2),
        ["half"],
        [F.desc("id")],
        k,
    )
    assert values(ranked_df, "id") == list(range(5000 - 2 * k, 5000))


def test_contains_join(spark):
    rng = random.Random(1)
    haystacks = {
        "".join(rng.choices("ab\N{WRENCH}", k=rng.choice([0, 1, 2, 5, 30, 80])))
        for _ in range(40)
    }
    needles = {
        text[start : start + length]
        for text in haystacks
        for start, length in ((0, 2), (1, 11), (3, 70), (9, 17))
    }
    needles |= {needle + "a" for needle in needles}
    joined_df = contains_join(
        create_local_dataframe(spark, zip(needles), "needle string"),
        "needle",
        create_local_dataframe(spark, zip(haystacks), "hay string"),
        "hay",
        2,
    )
    assert values(joined_df, "needle", "hay") == sorted(
        (n, h) for n, h in product(needles, haystacks) if len(n) >= 2 and n in h
    )


def test_one_edit_join(spark):
    alphabet = "ab\N{WRENCH}"
    texts = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product(alphabet, repeat=length)
    ]

    def generate_single_edits(text: str) -> set[str]:
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        variants = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }
        return (
            variants | {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
        ) - {text}

    df = create_local_dataframe(spark, zip(texts), "typed string")
    joined_df = one_edit_join(df, "typed", df.toDF("known"), "known")
    assert values(joined_df, "typed", "known") == sorted(
        (text, other)
        for text in texts
        for other in generate_single_edits(text) & set(texts)
    )


def run_tiled_search(spark, queries, items, feature_type, search_fn):
    def make_features_df(rows, side):
        schema = f"family int, {side}_id bigint, features array<{feature_type}>"
        return create_local_dataframe(
            spark,
            [(i % 7 // 5, i, features) for i, features in enumerate(rows)],
            schema,
        )

    matches_df = search_fn(
        make_features_df(queries, "query"),
        make_features_df(items, "item"),
        "family",
        k=4,
    )
    return values(matches_df, "query_id", "result_rank", "item_id", "score")


def brute_force_matches(queries, items, score_fn):
    expected = []
    for query_id, query in enumerate(queries):
        scored = [
            (score_fn(query, item), item_id)
            for item_id, item in enumerate(items)
            if item_id % 7 // 5 == query_id % 7 // 5
        ]
        top_matches = sorted(
            (pair for pair in scored if pair[0] is not None),
            key=lambda pair: (-pair[0], pair[1]),
        )[:4]
        expected += [
            (query_id, rank, item_id, score)
            for rank, (score, item_id) in enumerate(top_matches, 1)
        ]
    return expected


def make_edge_case_graph() -> list[tuple[int, int]]:
    """Build a graph containing a long shuffled cycle with a tail, a hub, short cycles, duplicate edges and a self-loop."""
    rng = random.Random(4)
    nodes = rng.sample(range(100, 120), 20)
    random_edges = [(rng.randrange(14), rng.randrange(14)) for _ in range(20)]
    return [
        *zip(nodes, nodes[1:] + [nodes[5]]),
        *random_edges,
        *random_edges[:2],
        (50, 50),
        *[(n, 60) for n in range(61, 70)],
    ]


def distances(edges) -> dict[tuple[int, int], int]:
    adjacency, path_lengths = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
    for start in list(adjacency):
        frontier, visited, depth = {start}, {start}, 0
        while frontier:
            frontier, depth = {
                dst for node in frontier for dst in adjacency[node]
            } - visited, depth + 1
            visited |= frontier
            path_lengths.update({(start, node): depth for node in frontier})
    return path_lengths


@pytest.fixture
def edge_table(spark):
    return create_local_dataframe(
        spark,
        [(1, *edge) for edge in make_edge_case_graph()],
        "graph bigint, src bigint, dst bigint",
    )


def test_shortest_paths(edge_table):
    expected = sorted(
        (*pair, depth) for pair, depth in distances(make_edge_case_graph()).items()
    )
    assert (
        values(graph.shortest_paths(edge_table, ["graph"]), "src", "dst", "depth")
        == expected
    )


def test_connected_components(edge_table):
    reachable = distances(
        make_edge_case_graph() + [edge[::-1] for edge in make_edge_case_graph()]
    )
    expected = {
        node: min(node, *(dst for src, dst in reachable if src == node))
        for node, _ in reachable
    }
    assert values(
        graph.connected_components(edge_table), "node", "component"
    ) == sorted(expected.items())


def test_strong_components_on_edge_case_and_random_graphs(spark):
    rng = random.Random(5)
    graphs = [
        make_edge_case_graph(),
        *(
            [(rng.randrange(12), rng.randrange(12)) for _ in range(n % 25)]
            for n in range(60)
        ),
    ]
    expected = {
        (
            graph_id,
            src,
            dst,
            min(
                src,
                *(
                    other
                    for node, other in reachable
                    if node == src and (other, src) in reachable
                ),
            ),
        )
        for graph_id, reachable in enumerate(map(distances, graphs))
        for src, dst in graphs[graph_id]
        if (dst, src) in reachable
    }
    rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    result_df = graph.strong_components(
        create_local_dataframe(spark, rows, "graph bigint, src bigint, dst bigint"),
        "graph",
    )
    assert values(result_df, "graph", "src", "dst", "component") == sorted(expected)


def test_nearest_sources_on_long_chain_and_edge_case_graph(spark):
    rng = random.Random(6)
    sources = [3, 8, 61, 1000, 1301]
    edges = [
        (*edge, rng.random() < 0.97)
        for edge in [*make_edge_case_graph(), *((n, n + 1) for n in range(1000, 1400))]
    ]
    arcs = [
        arc
        for src, dst, is_verified in edges
        for arc in ((src, dst, is_verified), (dst, src, is_verified))
    ]
    depths, verified_depths = (
        distances(arc[:2] for arc in arcs if arc[2] >= verified_only)
        for verified_only in (False, True)
    )
    paths = sorted(
        (
            (node, depth, source)
            for (source, node), depth in depths.items()
            if source in sources
        ),
        reverse=True,
    )
    expected = {
        node: (node, source, depth, verified_depths.get((source, node)) == depth)
        for node, depth, source in paths
    }
    edges_df = create_local_dataframe(
        spark, edges, "src bigint, dst bigint, is_verified boolean"
    )
    result_df = graph.find_nearest_sources(
        edges_df, create_local_dataframe(spark, zip(sources), "node bigint")
    )
    assert values(result_df, *result_df.columns) == sorted(
        path for node, path in expected.items() if node not in sources
    )
