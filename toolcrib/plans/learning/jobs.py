"""Entry points that train a model, save it to ``output`` and apply it.

Pass the output location of a previous run as ``model`` to reuse its model instead of training a new one.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from toolcrib.functions.text import is_blank
from toolcrib.functions.vectors import is_usable
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.tiles import best_matches
from toolcrib.plans.learning import clusters, ranker, text_vectors, tool_family
from toolcrib.plans.learning.kernels import WEIGHTED_COLUMNS, packed_cosine_matches
from toolcrib.plans.learning.text_vectors import Projection, Vocabulary
from toolcrib.plans.learning.vector_index import BREADTH, VectorIndex
from toolcrib.plans.search.answers import validate_limit
from toolcrib.plans.search.similarity import (
    FAMILY,
    SIMILAR_ITEMS,
    indexed,
    named_matches,
    with_details,
)
from toolcrib.session import run_concurrently, get_shuffle_partitions
from toolcrib.sources.catalog import Catalog, deduplicate_search_index
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Location, Publication, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables


def learn_tool_family(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    model: Location | None = None,
) -> DataFrame:
    """Train a tool family classifier on labelled requests and predict the tool family of every line.

    Writes ``tool_family_model``, ``tool_family_predictions`` and ``tool_family_accuracy`` (JSON).
    """
    lines = Tables(spark, source).read_distinct("request_lines")
    if model is None:
        classifier = tool_family.fit(lines)
    else:
        classifier = PipelineModel.load(
            Publication(spark, model).paths("tool_family_model")[0]
        )
    with open_output(spark, output, "learn_tool_family").draft() as draft:

        def predict_and_evaluate() -> DataFrame:
            predictions = draft.write(
                "tool_family_predictions", tool_family.predict(classifier, lines)
            )
            draft.write(
                "tool_family_accuracy",
                tool_family.held_out_accuracy(lines, predictions),
                "json",
            )
            return predictions

        def save_model() -> None:
            if classifier is not None:
                classifier.save(draft.reserve("tool_family_model", "mllib"))

        return run_concurrently(spark, predict_and_evaluate, save_model)[0]


def learn_candidate_ranker(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    model: Location | None = None,
) -> DataFrame:
    """Train a ranker on labelled requests and rerank each line's candidate parts to put the correct one first.

    Writes ``ranker_weights`` and ``ranker_accuracy`` (JSON), the holdout accuracy before and after reranking.
    """
    tables = Tables(spark, source)
    candidates = materialize(
        ranker.options(tables.read_distinct("request_lines"), Catalog(tables.read)),
        "options",
    )
    weights = (
        ranker.fit(candidates)
        if model is None
        else dict(Publication(spark, model).read("ranker_weights").collect())
    )
    ranked = ranker.rank_options(candidates, weights)
    with open_output(spark, output, "learn_candidate_ranker").draft() as draft:
        draft.write(
            "ranker_weights",
            create_local_dataframe(
                spark, weights.items(), "feature string, weight double"
            ).coalesce(1),
        )
        draft.write("ranker_accuracy", ranker.compute_holdout_accuracy(ranked), "json")
    return ranked.select("line_id", "part_id", "score", "result_rank")


def embed_search_text(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    model: Location | None = None,
    limit: int = 5,
) -> DataFrame:
    """Train embeddings on search texts and requests, then find each line's nearest items within its family.

    Writes the model as ``term_weights`` and ``text_projection``. Also writes ``item_vectors``, with one vector per
    search index row.
    """
    tables = Tables(spark, source)
    catalog = Catalog(tables.read)
    lines = (
        tables.read_distinct("request_lines")
        .filter(~is_blank("line_text"))
        .select("line_id", FAMILY, "line_text")
    )
    search_texts = tables.read("item_search_index").select(
        "item_search_index_id", ITEM_ID, "search_text"
    )
    line_terms, item_terms = run_concurrently(
        spark,
        lambda: materialize(text_vectors.with_terms(lines, "line_text"), "line-terms"),
        lambda: materialize(
            text_vectors.with_terms(search_texts, "search_text"), "item-terms"
        ),
    )
    saved_model = None if model is None else Publication(spark, model)
    doc_freqs = materialize(
        text_vectors.compute_document_frequencies(item_terms, line_terms), "term-counts"
    )
    weights = (
        saved_model.read("term_weights")
        if saved_model
        else text_vectors.compute_term_weights(doc_freqs, item_terms.count())
    )
    with open_output(spark, output, "embed_search_text").draft() as draft:
        vocabulary = Vocabulary.of(draft.write("term_weights", weights), doc_freqs)
        weighted_lines, weighted_items = run_concurrently(
            spark,
            lambda: materialize(vocabulary.weighted(line_terms), "weighted-lines"),
            lambda: materialize(vocabulary.weighted(item_terms), "weighted-items"),
        )
        corpus = weighted_lines.select(*WEIGHTED_COLUMNS).union(
            weighted_items.select(*WEIGHTED_COLUMNS)
        )
        projection = (
            Projection.load(saved_model)
            if saved_model
            else Projection.fit(corpus, vocabulary)
        )
        projection.save(draft)
        draft.write("item_vectors", projection.embed(weighted_items, vocabulary))
    # Embed candidates after the join to reduce shuffle size: a text's terms are much smaller than its vector.
    candidates = catalog.candidates.join(
        deduplicate_search_index(weighted_items), ITEM_ID
    ).select(FAMILY, ITEM_ID, *WEIGHTED_COLUMNS)
    item_vectors, line_vectors = (
        projection.embed(df, vocabulary, packed=True)
        for df in (candidates, weighted_lines)
    )
    items = item_vectors.selectExpr(
        FAMILY, f"{ITEM_ID} AS item_id", "vector AS features"
    )
    queries = line_vectors.selectExpr(
        FAMILY, "line_id AS query_id", "vector AS features"
    )
    return named_matches(
        best_matches(
            queries, items, FAMILY, packed_cosine_matches, validate_limit(limit)
        )
    )


def cluster_item_vectors(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    cluster_count: int = clusters.NUM_CLUSTERS,
    max_passes: int = clusters.MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the item embeddings with k-means.

    Writes ``cluster_centres``, ``cluster_members`` and ``cluster_fit`` (JSON), which records whether k-means
    converged within ``max_passes`` iterations.
    """
    index = (
        Tables(spark, source)
        .read("item_search_index")
        .repartition(get_shuffle_partitions(spark), ITEM_ID)
    )
    embeddings = (
        deduplicate_search_index(index)
        .filter(is_usable("embedding"))
        .select(ITEM_ID, "embedding")
    )
    points = materialize(clusters.with_unit_vector(embeddings, "embedding"), "points")
    assignments, iterations = clusters.assign_clusters(
        points, cluster_count, max_passes
    )
    with open_output(spark, output, "cluster_item_vectors").draft() as draft:
        summary = create_local_dataframe(
            spark,
            [(iterations, iterations < max_passes)],
            "passes int, converged boolean",
        )
        draft.write("cluster_fit", summary, "json")
        members = clusters.with_distances(
            assignments,
            draft.write("cluster_centres", clusters.compute_centroids(assignments)),
        )
        return draft.write(
            "cluster_members",
            members.select(ITEM_ID, "cluster_id", "cluster_size", "distance"),
        )


def semantic_ann(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    model: Location | None = None,
    limit: int = SIMILAR_ITEMS,
    breadth: float = BREADTH,
    max_passes: int = clusters.MAX_ITERATIONS,
) -> DataFrame:
    """Run a catalog-wide approximate nearest neighbour search, useful when a line's family is unknown or wrong.

    A larger ``breadth`` improves recall but takes longer. Writes ``vector_index``, ``vector_index_regions`` and
    ``vector_index_cells``. Item details always come from the current catalog, so items removed since a reused index
    was built are not returned.
    """
    tables = Tables(spark, source)
    catalog = Catalog(tables.read)
    has_usable_embedding = is_usable("embedding")

    def load_or_build_index() -> VectorIndex:
        if model is not None:
            return VectorIndex.load(Publication(spark, model))
        vectors = indexed(catalog.candidates, catalog.search_rows).filter(
            has_usable_embedding
        )
        target = open_output(spark, output, "semantic_ann")
        return VectorIndex.build(
            vectors.selectExpr("item_id", "embedding AS features"), target, max_passes
        )

    lines = tables.read_distinct("request_lines").filter(has_usable_embedding)
    query_vectors = lines.selectExpr("line_id AS query_id", "embedding AS features")
    index, queries = run_concurrently(
        spark, load_or_build_index, lambda: materialize(query_vectors, "queries")
    )
    matches = named_matches(index.search(queries, validate_limit(limit), breadth))
    return with_details(matches, catalog.candidates, "part_number")
