"""Entry points that match ``request_lines`` against the catalog, then validate and evaluate the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.plans.assemblies import neighbours, structure
from toolcrib.plans.matching import evaluation, recommendations, tracing, validation
from toolcrib.plans.matching.evidence import retrieve
from toolcrib.plans.requests.meaning import interpret_entries, learn_lexicon
from toolcrib.session import run_concurrently
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.publication import Location, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables


def _read_inputs(
    spark: SparkSession, source: Source, requests: Location | None = None
) -> tuple[DataFrame, Catalog]:
    tables = Tables(spark, source, request_lines=requests)
    return tables.read_distinct("request_lines"), Catalog(tables.read_if_kept)


def candidate_evidence(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Record which retrieval methods found each item for each line, and each method's rank contribution.

    Writes ``candidate_evidence``, which also includes the ``score`` of keyword and semantic matches.
    """
    with open_output(spark, output, "candidate_evidence").draft() as draft:
        draft.clear("candidate_evidence")
        retrieval = retrieve(
            *_read_inputs(spark, source),
            partial(draft.write, "candidate_evidence", append=True)
        )
    return retrieval.evidence.drop("score")


def trace_matched_values(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Trace each retrieved item to the query terms, stored values and source records that produced the match.

    Writes ``matched_values``.
    """
    lines, catalog = _read_inputs(spark, source)
    traces = tracing.trace_evidence(retrieve(lines, catalog), lines, catalog)
    return open_output(spark, output, "trace_matched_values").publish(
        "matched_values", traces
    )


def answer_relationship_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each line's text to a part and list that part's direct components and parent assemblies.

    The text only identifies the part. Relationships are read from the matched item's version, never inferred.
    """
    lines, catalog = _read_inputs(spark, source)
    retrieval = retrieve(lines, catalog, methods=("keyword", "semantic"))
    top_matches = skew_join(
        retrieval.ranking(1), retrieval.candidates.select(ITEM_ID, VERSION_ID), ITEM_ID
    )
    top_matches = materialize(
        top_matches.select("line_id", ITEM_ID, VERSION_ID, "part_id"), "subjects"
    )
    links = structure.get_containment_links(catalog.read("part_relationships"))
    return neighbours.find_direct_relationships(top_matches, links, catalog).select(
        "line_id",
        "relation",
        "related_part_id",
        "related_part_number",
        "is_verified",
        ITEM_ID,
        "part_id",
    )


def candidate_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the evidence from all retrieval methods into one ranking of the top ten items per line."""
    return retrieve(*_read_inputs(spark, source), details=()).ranking()


def validate_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each ranked candidate against its request and explain the result. No candidate is added or removed.

    The ``verdict`` is ``fits``, ``doubtful``, ``does_not_fit``, or ``undecided`` if nothing can be compared.
    """
    lines, catalog = _read_inputs(spark, source)
    synonyms = catalog.read("domain_synonyms")
    ranking, parsed_entries, item_features = run_concurrently(
        spark,
        lambda: retrieve(lines, catalog).ranking(),
        lambda: interpret_entries(
            lines,
            synonyms,
            materialize(learn_lexicon(synonyms, catalog.items), "lexicon"),
        ),
        lambda: materialize(validation.build_item_features(catalog), "item-facts"),
    )
    return validation.verdicts(
        ranking,
        validation.build_entry_requirements(lines, parsed_entries, catalog.parts),
        item_features,
    )


def match_requests(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    requests: Location | None = None
) -> DataFrame:
    """Build a review table of approved, traceable recommendations, with up to five parts per request line.

    Reads the catalog from ``source``, and the lines from ``requests`` if given, otherwise from ``source``.
    Publishes ``candidate_evidence``, ``candidate_ranking`` and ``review_table`` together. Nothing is published
    if a recommended part number was not retrieved for its line.
    """
    lines, catalog = _read_inputs(spark, source, requests)
    with open_output(spark, output, "match_requests").draft() as draft:
        draft.clear("candidate_evidence")
        write_evidence = partial(draft.write, "candidate_evidence", append=True)
        retrieval = retrieve(
            lines, catalog, write_evidence, details=recommendations.ITEM_DETAILS
        )
        ranking = draft.write("candidate_ranking", retrieval.ranking())
        review = draft.write(
            "review_table",
            recommendations.review_table(lines, ranking, retrieval.candidates),
        )
        recommendations.require_retrieved(review, ranking)
    return review


def output_guardrail(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Check that each part number proposed by the matching service was retrieved and is approved.

    Writes ``accepted_proposals`` for display and ``rejected_proposals`` for auditing.
    """
    lines, catalog = _read_inputs(spark, source)
    verdicts = materialize(
        recommendations.validate_proposals(lines, catalog.candidates), "verdicts"
    )
    is_accepted = F.col("verdict") == recommendations.ACCEPTED
    with open_output(spark, output, "output_guardrail").draft() as draft:
        draft.write_all(
            {
                "accepted_proposals": verdicts.filter(is_accepted),
                "rejected_proposals": verdicts.filter(~is_accepted),
            }
        )
    return verdicts


def retrieval_metrics(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Score the service's logged proposals against the golden set.

    Writes ``retrieval_metrics`` as JSON. The output contains only aggregate metrics, never request text.
    """
    metrics = evaluation.compute_logged_metrics(
        Tables(spark, source).read_distinct("request_lines")
    )
    return open_output(spark, output, "retrieval_metrics").publish(
        "retrieval_metrics", metrics, "json"
    )


def evaluate_retrieval_methods(spark: SparkSession, source: Source) -> DataFrame:
    """Rerun retrieval on the golden set and score each method and the combined ranking."""
    lines, catalog = _read_inputs(spark, source)
    golden_lines = evaluation.get_golden_lines(lines)
    return evaluation.compute_method_metrics(
        golden_lines, retrieve(golden_lines, catalog, details=())
    )
