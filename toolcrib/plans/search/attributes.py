"""Find the items in a product family that meet all conditions of a request, exactly or within a tolerance.

Joining on each condition separately would pair a request with every item that meets even one of them. Instead,
each item's value combinations are generated for every set of attribute names requested for its family, and
requests are joined on the full combination.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.dimensions import TICKS_PER_INCH, ticks
from toolcrib.functions.text import null_if_empty, text_key
from toolcrib.model.fields import ATTRIBUTES
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import top_k
from toolcrib.plans.search.answers import (
    DEFAULT_LIMIT,
    SearchResults,
    filter_by_queries,
    tiebreak_order,
)
from toolcrib.sources.scratch import materialize

TOLERANCE_TICKS = TICKS_PER_INCH // 16

_ITEM_COLUMNS = (
    ITEM_ID,
    "product_family",
    "part_number",
    "is_valid_candidate",
    "version_created_at",
)


def _parse_conditions(
    lines: DataFrame, parse_value: Callable[[Column], Column]
) -> DataFrame:
    """Build each line's ``query`` from its family and its valid ``(name, value)`` conditions, deduplicated and sorted."""

    def parse_condition(attribute: Column) -> Column:
        return F.struct(
            text_key(attribute["name"]).alias("name"),
            parse_value(attribute["value"]).alias("value"),
        )

    valid_conditions = F.filter(
        F.transform("wanted_attributes", parse_condition),
        lambda cond: (cond["name"] != "") & cond["value"].isNotNull(),
    )
    query = F.struct(
        "product_family",
        F.sort_array(F.array_distinct(valid_conditions)).alias("conditions"),
    )
    valid_lines = lines.filter(
        "product_family IS NOT NULL AND size(wanted_attributes) > 0"
    ).dropDuplicates(["line_id"])
    return materialize(
        valid_lines.select("line_id", query.alias("query")), "asked"
    ).filter("size(query.conditions) > 0")


def _build_value_combinations(
    items: DataFrame, values: DataFrame, line_queries: DataFrame, value_type: str
) -> DataFrame:
    """Return one row per item, set of ``names`` requested for its family, and ``selection`` of one value per name.

    ``pairs`` holds all the item's values for those names, so it equals ``selection`` unless an attribute is multi-valued.
    """
    item_values = (
        skew_join(
            values.filter("value IS NOT NULL"), items.select(*_ITEM_COLUMNS), ITEM_ID
        )
        .groupBy(*_ITEM_COLUMNS)
        .agg(F.expr("sort_array(collect_set(struct(name, value))) AS pairs"))
    )
    item_values = materialize(
        item_values.withColumn("held_names", F.array_distinct("pairs.name")),
        "held-values",
    )
    requested = line_queries.selectExpr(
        "query.product_family", "array_distinct(query.conditions.name) AS names"
    ).distinct()
    name_sets = skew_join(
        requested,
        item_values.select("product_family", "held_names").distinct(),
        "product_family",
    )
    combinations_expr = f"""aggregate(names, array(CAST(array() AS ARRAY<STRUCT<name: STRING, value: {value_type}>>)),
        (found, name) -> flatten(transform(filter(pairs, pair -> pair.name = name),
                                           pair -> transform(found, earlier -> array_append(earlier, pair)))))"""
    return (
        skew_join(
            item_values,
            name_sets.filter("size(array_except(names, held_names)) = 0"),
            ["product_family", "held_names"],
        )
        .withColumn(
            "pairs", F.expr("filter(pairs, pair -> array_contains(names, pair.name))")
        )
        .selectExpr(
            *_ITEM_COLUMNS,
            "names",
            "pairs",
            f"explode({combinations_expr}) AS selection",
        )
    )


def parse_text_conditions(lines: DataFrame) -> DataFrame:
    """Build each line's ``query`` with condition values normalized to cleaned, lowercase text."""
    return _parse_conditions(lines, lambda value: null_if_empty(text_key(value)))


def search_by_attribute_values(
    lines: DataFrame,
    items: DataFrame,
    attributes: DataFrame,
    limit: int = DEFAULT_LIMIT,
) -> SearchResults:
    """Find items that have every requested attribute value, compared as text. Unknown attribute names match nothing."""
    line_queries = parse_text_conditions(lines)
    values = attributes.selectExpr(
        ITEM_ID, "attribute_name AS name", "attribute_value_normalized AS value"
    )
    conditions = (
        line_queries.selectExpr("inline(query.conditions)")
        .filter(F.col("name").isin(*ATTRIBUTES))
        .distinct()
    )
    combinations = _build_value_combinations(
        items,
        skew_join(values, conditions, ["name", "value"], "left_semi"),
        line_queries,
        "STRING",
    )
    matches = filter_by_queries(
        combinations,
        F.expr("struct(product_family, selection AS conditions)"),
        line_queries,
    )
    return SearchResults(
        line_queries, top_k(matches, ["query"], tiebreak_order(), limit)
    )


def _candidate_grid_cells(tolerance: int, cell_width: int) -> Column:
    """Return every combination of grid cells, one per queried attribute, that could contain a matching item.

    Conditions are sorted, so the first one for an attribute holds its minimum value. Any match must have a value
    within ``tolerance`` of that minimum.
    """
    min_value = "query.conditions.value[CAST(array_position(query.conditions.name, name) AS INT) - 1]"
    cell_range = f"sequence(greatest({min_value} - {tolerance}, 0) DIV {cell_width}, ({min_value} + {tolerance}) DIV {cell_width})"
    return F.expr(
        f"""aggregate(names, array(CAST(array() AS ARRAY<BIGINT>)), (found, name) ->
                flatten(transform({cell_range}, cell -> transform(found, earlier -> array_append(earlier, cell)))))"""
    )


def search_by_dimensions(
    lines: DataFrame,
    items: DataFrame,
    attributes: DataFrame,
    limit: int = DEFAULT_LIMIT,
    tolerance: int = TOLERANCE_TICKS,
) -> SearchResults:
    """Find items within ``tolerance`` ticks of every requested dimension, ranked by total ``deviation``.

    Dimensions are binned into grid cells as wide as the accepted range, so a request probes at most two
    cells per attribute. Items with identical dimensions are pruned to ``limit`` before the join.
    """
    cell_width = 2 * tolerance + 1
    join_keys = ["product_family", "names"]
    line_queries = _parse_conditions(lines, ticks)
    queries = line_queries.select("query").distinct()
    queries = queries.selectExpr(
        "query",
        "query.product_family",
        "array_distinct(query.conditions.name) AS names",
    )

    values = attributes.withColumns(
        {"name": F.col("attribute_name"), "value": ticks("attribute_value_text")}
    )
    values = skew_join(
        values,
        queries.selectExpr("explode(names) AS name").distinct(),
        "name",
        "left_semi",
    )
    combinations = _build_value_combinations(items, values, line_queries, "BIGINT")
    top_items = top_k(
        combinations, ["product_family", "pairs", "selection"], [ITEM_ID], limit
    )
    item_cells = F.expr(f"transform(selection.value, value -> value DIV {cell_width})")
    binned_items = materialize(
        top_items.withColumn("cells", item_cells), "placed-items"
    )

    matchable_queries = skew_join(
        queries, binned_items.select(join_keys).distinct(), join_keys, "left_semi"
    )
    probes = matchable_queries.withColumn(
        "cells", F.explode(_candidate_grid_cells(tolerance, cell_width))
    )
    deviations_expr = """transform(query.conditions, wanted -> array_min(
        transform(filter(pairs, pair -> pair.name = wanted.name), pair -> abs(pair.value - wanted.value))))"""
    matches = (
        skew_join(binned_items, probes, [*join_keys, "cells"])
        .withColumn("gaps", F.expr(deviations_expr))
        .filter(F.array_max("gaps") <= tolerance)
        .groupBy("query", ITEM_ID, "part_number")
        .agg(
            F.expr("min(aggregate(gaps, 0L, (total, gap) -> total + gap)) AS deviation")
        )
    )
    return SearchResults(
        line_queries, top_k(matches, ["query"], ["deviation", ITEM_ID], limit)
    )
