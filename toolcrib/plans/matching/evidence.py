"""Collect evidence from each retrieval method and combine it with weighted reciprocal rank fusion."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import top_k
from toolcrib.operators.reshape import union_all
from toolcrib.plans.search import attributes, numbers, similarity
from toolcrib.session import run_concurrently, get_shuffle_partitions
from toolcrib.sources.catalog import Catalog, deduplicate_search_index
from toolcrib.sources.scratch import materialize

MAX_RANKED_ITEMS = 10

# Candidate columns required for search and ranking.
SEARCHED_COLUMNS = (
    ITEM_ID,
    "part_id",
    "part_number",
    "part_number_normalized",
    "complete_assembly_number",
    "product_family",
    "is_valid_candidate",
    "version_created_at",
)


class RetrievalMethod(NamedTuple):
    """Evidence settings for a search. ``finding`` is a format string filled from the column named by ``matched``."""

    matched_field: str
    weight: int
    finding: str
    matched: str = "part_number"
    score: str = "NULL"


METHODS = {
    "exact": RetrievalMethod("part_number", 10, "has the requested part number, %s"),
    "assembly": RetrievalMethod(
        "assembly_number", 1, "belongs to the assembly %s", "complete_assembly_number"
    ),
    "alias": RetrievalMethod(
        "alias_text", 1, "is part %s, which is known under the requested name"
    ),
    "attribute": RetrievalMethod(
        "attribute_value", 1, "is part %s with every requested attribute value"
    ),
    "keyword": RetrievalMethod(
        "search_text", 1, "shares %s of the words in the request", "score", "score"
    ),
    "semantic": RetrievalMethod(
        "embedding", 1, "is close to the request in meaning", "similarity", "similarity"
    ),
}


class RetrievalResult(NamedTuple):
    """The ``evidence`` rows for a batch of lines, the ``candidates`` they reference, and their ``search_rows``."""

    evidence: DataFrame
    candidates: DataFrame
    search_rows: DataFrame

    def ranking(
        self, limit: int = MAX_RANKED_ITEMS, with_part: bool = True
    ) -> DataFrame:
        """Return the top items per line by total rank contribution, with the methods that retrieved them.

        Each method limits its results, so one shuffle by line serves both the aggregation and the ranking. Methods are
        encoded as a bitmask for the shuffle. ``with_part`` adds ``part_id`` and ``part_number`` at the cost of a join.
        """
        method_bits = {name: 1 << index for index, name in enumerate(sorted(METHODS))}
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {bit}" for name, bit in method_bits.items()
        )
        name_exprs = ", ".join(
            f"IF(found_by & {bit} > 0, '{name}', NULL)"
            for name, bit in method_bits.items()
        )
        totals = (
            self.evidence.withColumn(
                "bit", F.expr(f"CASE retrieval_method {when_clauses} END")
            )
            .repartition("line_id")
            .groupBy("line_id", ITEM_ID)
            .agg(
                F.expr("CAST(sum(rank_contribution) AS DECIMAL(10, 4)) AS total_score"),
                F.expr("bit_or(bit) AS found_by"),
            )
        )
        ranked = top_k(totals, ["line_id"], [F.desc("total_score"), ITEM_ID], limit)
        columns = [
            "line_id",
            ITEM_ID,
            "result_rank",
            "total_score",
            f"array_compact(array({name_exprs})) AS methods",
        ]
        if not with_part:
            return ranked.selectExpr(*columns)
        return skew_join(ranked, self.candidates.hint("merge"), ITEM_ID).selectExpr(
            *columns, "part_id", "part_number"
        )


def _to_evidence(method_name: str, results: DataFrame) -> DataFrame:
    method = METHODS[method_name]
    explanation_template = (
        f"The item {method.finding}, and is result %2$s of the {method_name} search."
    )
    return results.selectExpr(
        "line_id",
        ITEM_ID,
        f"'{method_name}' AS retrieval_method",
        f"'{method.matched_field}' AS matched_field",
        "result_rank AS method_rank",
        f"CAST(CAST({method.weight} AS DECIMAL(10, 4)) / result_rank AS DECIMAL(10, 4)) AS rank_contribution",
        f"format_string('{explanation_template}', {method.matched}, result_rank) AS explanation",
        f"DOUBLE({method.score}) AS score",
    )


def retrieve(
    distinct_lines: DataFrame,
    catalog: Catalog,
    write_evidence: Callable[[DataFrame], DataFrame] | None = None,
    methods: Sequence[str] = tuple(METHODS),
    details: Sequence[str] | None = None,
) -> RetrievalResult:
    """Run the searches concurrently against one materialized copy of the candidates and their search rows.

    ``write_evidence`` writes one method's evidence and returns the written rows; by default it writes to scratch.
    ``details`` lists the candidate columns to keep in addition to ``SEARCHED_COLUMNS``; by default all are kept.
    """
    spark = distinct_lines.sparkSession
    write_evidence = write_evidence or partial(materialize, label="evidence")
    line_columns = (
        "line_id",
        "product_family",
        "scope_key",
        "line_text",
        "part_query",
        "assembly_query",
    )
    candidate_columns = (
        catalog.candidates.columns if details is None else (*SEARCHED_COLUMNS, *details)
    )
    lines, candidates = run_concurrently(
        spark,
        lambda: materialize(
            distinct_lines.select(*line_columns, "wanted_attributes", "embedding"),
            "lines",
        ),
        lambda: materialize(
            catalog.candidates.select(*candidate_columns), "candidates"
        ),
    )
    items = candidates.select(*SEARCHED_COLUMNS)
    # Synonym replacement explodes and regroups each line's words. Repartition first to avoid shuffling exploded rows.
    partitioned_lines = lines.repartition(get_shuffle_partitions(spark), "line_id")
    # One shuffle and sort by item serves both the deduplication and the join that adds the product family.
    deduplicated_index = deduplicate_search_index(
        catalog.search_index.repartition(ITEM_ID)
    )
    indexed_items = materialize(
        similarity.indexed(items, deduplicated_index, "item_search_index_id"),
        "search-rows",
    )
    search_rows = deduplicate_search_index(
        indexed_items.withColumnRenamed("item_id", ITEM_ID)
    )
    hit_columns = (ITEM_ID, "result_rank", "part_number")
    searches = {
        "exact": lambda: numbers.search_by_part_number(lines, items).per_line(
            *hit_columns
        ),
        "assembly": lambda: numbers.search_by_assembly_number(lines, items).per_line(
            *hit_columns, "complete_assembly_number"
        ),
        "alias": lambda: numbers.search_by_alias(
            lines, items, catalog.read("item_aliases")
        ).per_line(*hit_columns),
        "attribute": lambda: attributes.search_by_attribute_values(
            lines, items, catalog.attributes
        ).per_line(*hit_columns),
        "keyword": lambda: similarity.by_keywords(
            partitioned_lines, indexed_items, catalog.read("domain_synonyms")
        ),
        "semantic": lambda: similarity.by_meaning(lines, indexed_items),
    }

    def run_search(method_name: str) -> DataFrame:
        return write_evidence(_to_evidence(method_name, searches[method_name]()))

    evidence = union_all(
        run_concurrently(spark, *[partial(run_search, name) for name in methods])
    )
    return RetrievalResult(evidence, candidates, search_rows)
