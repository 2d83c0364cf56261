"""A two-level inverted-file (IVF) index for approximate nearest neighbor search over the whole catalog.

Vectors are clustered into regions, and each region into cells of about ``CELL_VECTORS`` vectors. A query is scored
against the region centroids, then the cell centroids in its nearest regions, and then exactly against the vectors in
its nearest cells. The number of probes depends only on the index, so a line gets the same results in any batch.

At search time, cell centroids are grouped by region into directories, and their vectors into shards, both sized to fit
in a task's memory. A query is shuffled once to each directory or shard it needs, however many cells it probes there.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from toolcrib.operators import kernels as tile_kernels
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import union_all
from toolcrib.plans.learning import clusters, kernels
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Publication
from toolcrib.sources.scratch import materialize

cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(tile_kernels)

CELL_VECTORS = 128
# A region with more vectors than this is hash-partitioned into buckets, each clustered into cells by one task.
LOT_VECTORS = 65_536
# A query probes BREADTH * sqrt(n) out of n regions or cells.
BREADTH = 3.0

# Approximate per-task targets for cells and vectors held in memory, and for queries processed.
DIRECTORY_CELLS = 1 << 17
SHARD_VECTORS = 1 << 19
TASK_QUERIES = 1 << 20


def _assign_regions(
    df: DataFrame,
    centroids: list[list[float]],
    region_labels: list[int],
    regions_per_row: int,
    name: str,
) -> DataFrame:
    assign = kernels.make_region_assigner(
        np.array(centroids), np.array(region_labels), regions_per_row, name
    )
    return df.mapInArrow(
        assign, StructType([*df.schema, StructField(name, IntegerType())])
    )


def _probe_partitions(
    index_df: DataFrame,
    queries: DataFrame,
    place: str,
    num_partitions: int,
    query_count: int,
    serve: Callable,
    schema: str,
) -> DataFrame:
    """Co-partition index rows and queries by the partition ID column ``place``, and apply ``serve`` in each task.

    Each task holds one replica of exactly one index partition and streams its share of the queries against it.
    """
    parallel_replicas = (
        2 * index_df.sparkSession.sparkContext.defaultParallelism // num_partitions
    )
    num_replicas = max(
        math.ceil(query_count / TASK_QUERIES),
        min(parallel_replicas, query_count // kernels.QUERY_CHUNK),
    )
    inputs = [
        index_df.selectExpr(
            "*",
            f"explode(sequence(0, {num_replicas - 1})) AS lane",
            "false AS is_query",
        ),
        queries.selectExpr(
            "*",
            f"INT(pmod(xxhash64(query_id), {num_replicas})) AS lane",
            "true AS is_query",
        ),
    ]
    partitioned = union_all(inputs, allow_missing=True).repartitionById(
        num_partitions * num_replicas, F.col(place) * num_replicas + F.col("lane")
    )
    return partitioned.sortWithinPartitions("is_query").mapInArrow(
        partial(kernels.stocked, serve=serve), schema
    )


def _merge_top_k(shard_matches: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-shard ``matches`` and return the top ``k``, one row per match."""
    top_k = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list("matches")))), 1, k
    )
    merged = (
        shard_matches.repartition("query_id")
        .groupBy("query_id")
        .agg(top_k.alias("best"))
    )
    return merged.select(
        "query_id", F.posexplode("best").alias("at", "match")
    ).selectExpr(
        "query_id",
        "match.item_id",
        "-match.negated_score AS score",
        "at + 1 AS result_rank",
    )


def _assign_cells(vectors: DataFrame, cell_vectors: int) -> DataFrame:
    bucket_counts = vectors.groupBy("region").agg(
        F.ceil(F.count("*") / LOT_VECTORS).alias("lots")
    )
    bucketed = skew_join(vectors, bucket_counts, "region").selectExpr(
        *vectors.columns, "pmod(xxhash64(item_id), lots) AS lot"
    )
    schema = StructType([*bucketed.schema, StructField("cell", LongType())])
    return bucketed.groupBy("region", "lot").applyInArrow(
        kernels.make_cell_splitter(cell_vectors), schema
    )


class VectorIndex(NamedTuple):
    """Centroids of the ``regions`` and ``cells``, and the indexed ``entries`` (``item_id``, ``features``, ``cell``)."""

    regions: DataFrame
    cells: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        target: Publication,
        max_passes: int,
        cell_vectors: int = CELL_VECTORS,
    ) -> "VectorIndex":
        """Index rows of ``item_id`` and usable ``features``, and publish the index for reuse."""
        vectors = materialize(vectors, "vectors")
        region_count = math.ceil(math.sqrt(vectors.count() / cell_vectors))
        centroids = {}
        if region_count:
            model = clusters.fit(
                clusters.with_unit_vector(vectors, "features"), region_count, max_passes
            )
            centroids = dict(enumerate(np.array(model.clusterCenters()).tolist()))
        assigned = materialize(
            _assign_regions(
                vectors, list(centroids.values()), list(centroids), 1, "region"
            ),
            "placed",
        )
        entries = materialize(_assign_cells(assigned, cell_vectors), "entries")
        cells = (
            clusters.with_unit_vector(entries, "features")
            .groupBy("region", "cell")
            .agg(clusters.mean_vector())
        )
        regions = create_local_dataframe(
            target.spark, centroids.items(), "region int, centre array<double>"
        )
        with target.draft() as draft:
            draft.write("vector_index", entries.select("item_id", "features", "cell"))
            cells = draft.write("vector_index_cells", cells)
            draft.write(
                "vector_index_regions", regions.join(cells, "region", "left_semi")
            )
        return cls.load(target)

    @classmethod
    def load(cls, publication: Publication) -> "VectorIndex":
        return cls(
            *map(
                publication.read,
                ("vector_index_regions", "vector_index_cells", "vector_index"),
            )
        )

    def _packed_cells(self) -> tuple[DataFrame, dict[int, int], int]:
        """Return the cells with their ``directory`` and ``shard``, a region-to-directory map, and the shard count.

        Regions are laid out contiguously. A region larger than a shard has its cells hash-distributed across several.
        """
        cell_sizes = self.cells.join(
            self.entries.groupBy("cell").agg(F.count("*").alias("size")), "cell"
        )
        region_sizes = (
            cell_sizes.groupBy("region").agg(F.count("*"), F.sum("size")).collect()
        )
        regions, cell_counts, vector_counts = zip(*sorted(region_sizes))
        directories = [
            offset // DIRECTORY_CELLS for offset in accumulate(cell_counts, initial=0)
        ]
        num_shards = math.ceil(sum(vector_counts) / SHARD_VECTORS)
        layout = create_local_dataframe(
            self.cells.sparkSession,
            zip(
                regions,
                directories,
                accumulate(vector_counts, initial=0),
                vector_counts,
            ),
            "region int, directory int, start bigint, size bigint",
        )
        shard_expr = f"INT((start + pmod(xxhash64(cell), size)) DIV {math.ceil(sum(vector_counts) / num_shards)}) AS shard"
        cells = self.cells.join(F.broadcast(layout), "region")
        sharded_cells = cells.selectExpr(
            "cell", "CAST(centre AS ARRAY<FLOAT>) AS features", "directory", shard_expr
        )
        return sharded_cells, dict(zip(regions, directories)), num_shards

    def search(self, queries: DataFrame, k: int, breadth: float = BREADTH) -> DataFrame:
        """Return the approximate ``k`` nearest entries for each query, with exact cosine similarities.

        ``queries`` must have ``query_id`` and usable ``features``. Region centroids are serialized with each task;
        their count is the square root of the cell count, about 28,000 for 10^11 vectors.
        """
        regions = dict(self.regions.orderBy("region").collect())
        query_count = queries.count()
        if not regions or not query_count:
            result_schema = (
                "query_id bigint, item_id bigint, score double, result_rank int"
            )
            return create_local_dataframe(queries.sparkSession, [], result_schema)
        region_probes, cell_probes = (
            max(1, math.ceil(breadth * n**0.5))
            for n in (len(regions), self.cells.count())
        )
        cells, directory_by_region, num_shards = self._packed_cells()
        directories = [directory_by_region[region] for region in regions]
        directory_queries = _assign_regions(
            queries, list(regions.values()), directories, region_probes, "directory"
        )
        route = partial(kernels.route_queries, probes=cell_probes)
        routed_schema = f"query_id bigint, features {dict(queries.dtypes)['features']}, shard int, reach float"
        shard_queries = _probe_partitions(
            cells.drop("cell"),
            directory_queries,
            "directory",
            max(directories) + 1,
            query_count,
            route,
            routed_schema,
        )

        entries = skew_join(self.entries, cells.select("cell", "shard"), "cell", "left")
        index_df = union_all([entries, cells.drop("directory")], allow_missing=True)
        matches_schema = "query_id bigint, matches array<struct<negated_score: double, item_id: bigint>>"
        shard_matches = _probe_partitions(
            index_df,
            shard_queries,
            "shard",
            num_shards,
            query_count,
            partial(kernels.search_shard, k=k),
            matches_schema,
        )
        return _merge_top_k(shard_matches, k)
