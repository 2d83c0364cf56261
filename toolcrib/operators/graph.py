"""Graph reachability algorithms on edge tables with ``src`` and ``dst`` columns.

Where possible, the number of iterations is logarithmic rather than linear in the graph's depth. Every iteration is
checkpointed to shared storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.operators.joins import skew_join
from toolcrib.sources.scratch import IterationCheckpointer, materialize

# Keep pruning dangling edges while an iteration retains at most this fraction of the edges.
PRUNING_RATIO_THRESHOLD = 0.9
# Stops shortcuts around a cycle from doubling indefinitely. Longer chains just take more iterations.
MAX_SHORTCUT_LENGTH = 1 << 24


def shortest_paths(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    """Return the shortest path length (``depth``) for every reachable pair of distinct nodes.

    ``graph_cols`` identifies the graph each edge belongs to. A shortest path longer than n hops starts with a
    shortest path of exactly n hops. Extending only those with the known paths doubles the covered depth in each
    iteration and produces few duplicate pairs. Each iteration materializes only its new pairs.
    """
    pair_cols = [*graph_cols, "src", "dst"]
    direct_edges = edges.select(pair_cols).filter("src <> dst").distinct()
    paths = new_paths = materialize(direct_edges.withColumn("depth", F.lit(1)), "paths")
    covered_depth = 1
    while not (frontier := new_paths.filter(F.col("depth") == covered_depth)).isEmpty():
        prefixes = frontier.selectExpr(*graph_cols, "src", "dst AS via")
        suffixes = paths.selectExpr(
            *graph_cols, "src AS via", "dst", f"depth + {covered_depth} AS depth"
        )
        extended = (
            skew_join(prefixes, suffixes, [*graph_cols, "via"])
            .filter("src <> dst")
            .groupBy(pair_cols)
        )
        new_paths = materialize(
            extended.agg(F.min("depth").alias("depth")).join(
                paths, pair_cols, "left_anti"
            ),
            "paths",
        )
        paths = paths.union(new_paths)
        covered_depth = 2 * covered_depth
    return paths


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest of ``sources`` for each reachable non-source ``node``, treating edges as undirected.

    Returns the ``source`` (lowest id on ties), its ``depth``, and ``is_verified``, which is true if some shortest path
    to it uses only verified edges. The search expands outward from all sources. Each iteration also doubles the
    shortcuts along unbranched chains (pointer jumping), so only branch points cost one iteration each.
    """
    undirected = edges.filter("src <> dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "is_verified"
    )
    arcs = undirected.groupBy("src", "dst").agg(
        F.expr("NOT bool_or(is_verified) AS doubted")
    )
    arcs = materialize(
        arcs.selectExpr("src", "dst", "src AS before", "1 AS steps", "doubted"), "arcs"
    )
    chain_nodes = (
        arcs.groupBy("src")
        .count()
        .filter("count = 2")
        .join(sources.toDF("src"), "src", "left_anti")
    )
    # In a shortcut, ``after`` is the node following ``src`` and ``before`` is the node preceding ``dst``.
    shortcuts = arcs.join(chain_nodes, "src", "left_semi").withColumn(
        "after", F.col("dst")
    )
    shortcut_checkpointer = IterationCheckpointer("shortcuts")
    checkpointer = IterationCheckpointer("nearest")
    path_sql = "named_struct('depth', 0, 'source', node, 'doubted', false) AS way"
    visited = checkpointer.save(
        sources.toDF("node").selectExpr("node", path_sql, "true AS improved")
    )
    while not (
        frontier := visited.filter("improved").withColumnRenamed("node", "src")
    ).isEmpty():
        path_sql = "named_struct('depth', way.depth + steps, 'source', way.source, 'doubted', way.doubted OR doubted)"
        reached = skew_join(arcs.unionByName(shortcuts.drop("after")), frontier, "src")
        candidates = reached.selectExpr(
            "dst AS node", f"{path_sql} AS way", "true AS improved"
        )
        best = candidates.union(visited.withColumn("improved", F.lit(False))).groupBy(
            "node"
        )
        best = best.agg(F.min(F.struct("way", "improved")).alias("best")).select(
            "node", "best.*"
        )
        visited = checkpointer.save(best)
        shortcuts = shortcut_checkpointer.save(_double_shortcuts(shortcuts))
    return visited.filter("way.depth > 0").selectExpr(
        "node", "way.source", "way.depth", "NOT way.doubted AS is_verified"
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with the next one along its chain, dropping any that cannot go on without backtracking."""
    next_shortcuts = shortcuts.selectExpr(
        "src AS dst", "struct(after, dst, before, steps, doubted) AS next"
    )
    return (
        shortcuts.filter(f"steps < {MAX_SHORTCUT_LENGTH}")
        .join(next_shortcuts, "dst")
        .filter("next.after <> before")
        .selectExpr(
            "src",
            "next.dst",
            "next.before",
            "steps + next.steps AS steps",
            "doubted OR next.doubted AS doubted",
            "after",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the lowest node id in its ``component``, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star around its lowest node. The edge count never increases.
    """

    def add_min_neighbour(arcs: DataFrame) -> DataFrame:
        min_neighbours = arcs.groupBy("node").agg(
            F.least("node", F.min("other")).alias("lowest")
        )
        return skew_join(arcs, min_neighbours, "node")

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")

    def is_star_forest(links: DataFrame) -> bool:
        degrees = (
            symmetrize(links)
            .groupBy("node")
            .agg(F.expr("count(*) AS degree"), F.expr("min(other) AS lowest"))
        )
        return degrees.filter("lowest < node AND degree > 1").isEmpty()

    links = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS other"
    )
    checkpointer = IterationCheckpointer("links")
    links = checkpointer.save(links.distinct())
    while not is_star_forest(links):
        large_star = (
            add_min_neighbour(symmetrize(links))
            .filter("other > node")
            .selectExpr("other AS node", "lowest AS other")
        )
        small_star = add_min_neighbour(large_star).selectExpr(
            "IF(other = lowest, node, other) AS node", "lowest AS other"
        )
        links = checkpointer.save(small_star.distinct())
    return links.selectExpr(
        "explode(array(node, other)) AS node", "other AS component"
    ).distinct()


def _label_by_min_ancestor(
    edges: DataFrame, graph_cols: Sequence[str], seed: int
) -> DataFrame:
    """Set each ``node``'s ``label`` to the minimum of itself and its ancestors, ordered by a seeded hash.

    Labels propagate to a node from its predecessors and from the node named by its current label. The latter is a
    shortcut that speeds up convergence on long chains.
    """
    labels = (
        edges.selectExpr(*graph_cols, "explode(array(src, dst)) AS node")
        .distinct()
        .withColumn("label", F.col("node"))
    )
    checkpointer = IterationCheckpointer("labels")
    while True:
        propagation_edges = edges.select(*graph_cols, "src", "dst").union(
            labels.select(*graph_cols, "label", "node")
        )
        messages = skew_join(
            propagation_edges,
            labels.withColumnRenamed("node", "src"),
            [*graph_cols, "src"],
        )
        candidates = messages.selectExpr(
            *graph_cols, "dst AS node", "label", "NULL AS held"
        ).union(labels.selectExpr("*", "label"))
        updated = candidates.groupBy(*graph_cols, "node").agg(
            F.expr(f"min_by(label, struct(xxhash64(label, {seed}), label)) AS label"),
            F.expr("max(held) AS held"),
        )
        updated = checkpointer.save(updated)
        labels = updated.drop("held")
        if updated.filter("label <> held").isEmpty():
            return labels


def _split_subgraphs(edges: DataFrame, graph_col: str, seed: int) -> DataFrame:
    """Split subgraphs further without breaking any cycle; ``is_strong`` flags those found to be strongly connected.

    Nodes on a common cycle share their ancestors and descendants, so an edge whose endpoints differ in minimum
    ancestor or minimum descendant is on no cycle. If both labels are the same node, the subgraph is strongly connected.
    """
    subgraph_cols = [graph_col, "piece"]
    directed = edges.selectExpr(
        *subgraph_cols,
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)",
    )
    labels = (
        _label_by_min_ancestor(directed, [*subgraph_cols, "forward"], seed)
        .groupBy(*subgraph_cols, "node")
        .agg(
            F.expr(
                "struct(max(IF(forward, label, NULL)) AS above, max(IF(forward, NULL, label)) AS below) AS mark"
            )
        )
    )
    for end in ("src", "dst"):
        edges = skew_join(
            edges,
            labels.selectExpr(*subgraph_cols, f"node AS {end}", f"mark AS {end}_mark"),
            [*subgraph_cols, end],
        )
    return edges.filter("src_mark = dst_mark").selectExpr(
        graph_col,
        "CAST(src_mark AS STRING) AS piece",
        "src",
        "dst",
        "src_mark.above = src_mark.below AS is_strong",
    )


def _prune_dangling_edges(edges: DataFrame, graph_col: str) -> DataFrame:
    """Drop edges whose source has no parent or whose target has no child, until an iteration removes too few."""
    checkpointer = IterationCheckpointer("core")
    previous_count = edges.count()
    while previous_count:
        non_roots = edges.selectExpr(graph_col, "dst AS src").distinct()
        non_leaves = edges.selectExpr(graph_col, "src AS dst").distinct()
        edges = checkpointer.save(
            skew_join(
                skew_join(edges, non_roots, [graph_col, "src"], "semi"),
                non_leaves,
                [graph_col, "dst"],
                "semi",
            )
        )
        edge_count = edges.count()
        previous_count = (
            edge_count if edge_count <= PRUNING_RATIO_THRESHOLD * previous_count else 0
        )
    return edges


def strong_components(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return the distinct edges on a cycle, each with the lowest node id in its strongly connected ``component``.

    ``graph_col`` is an integer column identifying the graph. Pruning dangling edges removes most of a nearly acyclic
    graph. The rest is split into subgraphs until each is strongly connected.
    """
    unique_edges = (
        edges.filter("src <> dst")
        .selectExpr(graph_col, "'' AS piece", "src", "dst", "false AS is_strong")
        .distinct()
    )
    subgraphs = materialize(unique_edges, "pieces")
    scc_edges = subgraphs.limit(0)
    for seed in count():
        pending = _prune_dangling_edges(subgraphs.filter("NOT is_strong"), graph_col)
        if pending.isEmpty():
            break
        subgraphs = materialize(_split_subgraphs(pending, graph_col, seed), "pieces")
        scc_edges = scc_edges.union(subgraphs.filter("is_strong"))
    component_ids = scc_edges.groupBy(graph_col, "piece").agg(
        F.min("src").alias("component")
    )
    return skew_join(scc_edges, component_ids, [graph_col, "piece"]).select(
        graph_col, "src", "dst", "component"
    )
