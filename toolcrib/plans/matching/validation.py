"""Validate retrieved items against the request on each match criterion, with a human-readable explanation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.dimensions import TICKS_PER_INCH, inches
from toolcrib.functions.numbers import normalize_number
from toolcrib.functions.text import words
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import first_row_per_group
from toolcrib.plans.requests.sizes import parse_form_sizes
from toolcrib.plans.search.attributes import TOLERANCE_TICKS
from toolcrib.sources.catalog import Catalog

# Match criterion -> SQL predicate for whether the request and item agree; null if either side has no value.
POINTS = {
    "part number": "IF(part_number_normalized IN (typed, part_ref), true, NOT coalesce(typed_is_real, ref_is_real))",
    "component": "contains(described, ' ' || component || ' ')",
    "tool": "IF(contains(described, ' ' || tool_family || ' '), true, contains(titled, ' ' || tool_family || ' '))",
    "qualities": "IF(size(qualities) > 0, forall(qualities, word -> contains(described, ' ' || word || ' ')), NULL)",
    "size": "array_min(size_outcomes)",
}

# For each requested size, whether an applicable item dimension is within tolerance; null if the item has none.
_SIZE_MATCH_RESULTS = f"""transform(wanted_sizes, wanted -> array_max(transform(
    filter(dimensions, held -> wanted.names IS NULL OR array_contains(wanted.names, held.name)),
    held -> abs(held.inches - wanted.inches) <= {TOLERANCE_TICKS / TICKS_PER_INCH})))"""

_VERDICT = """CASE
    WHEN size(agreements) = 0 AND size(conflicts) = 0 THEN 'undecided'
    WHEN size(conflicts) = 0 AND arrays_overlap(agreements, array('part number', 'component')) THEN 'fits'
    WHEN size(conflicts) = 0 OR array_contains(agreements, 'part number') THEN 'doubtful'
    WHEN array_contains(agreements, 'component') AND conflicts IN (array('tool'), array('qualities')) THEN 'doubtful'
    ELSE 'does_not_fit' END"""

_EXPLANATION = """coalesce(nullif(concat_ws(' ',
        'Agrees on ' || nullif(array_join(agreements, ', '), '') || '.',
        'Differs in ' || nullif(array_join(conflicts, ', '), '') || '.'), ''),
    'The request says nothing that can be compared.') || coalesce(' The catalog says: ' || description, '')"""


def _pad_tokenized_text(text: Column | str) -> Column:
    return F.concat(F.lit(" "), F.array_join(words(text), " "), F.lit(" "))


def build_item_features(catalog: Catalog) -> DataFrame:
    """Build the catalog features used to compare each candidate item with a request."""
    dimension = F.struct(
        F.col("attribute_name").alias("name"),
        inches("attribute_value_text").alias("inches"),
    )
    dimensions = catalog.attributes.groupBy(ITEM_ID).agg(
        F.collect_set(dimension).alias("dimensions")
    )
    padded_title = F.when(
        ~F.col("section_title").startswith("UNKNOWN"),
        _pad_tokenized_text("section_title"),
    )
    return (
        catalog.with_section(catalog.candidates)
        .select(
            ITEM_ID,
            "part_number_normalized",
            "description",
            padded_title.alias("titled"),
        )
        .join(dimensions.hint("merge"), ITEM_ID, "left")
    )


def build_entry_requirements(
    distinct_lines: DataFrame, parsed_entries: DataFrame, parts: DataFrame
) -> DataFrame:
    """Build each entry's requirements, including ``wanted_sizes`` and flags for whether its part numbers exist.

    A line's search form is assigned to the first entry with a component, falling back to the line's first entry.
    """
    normalized_query = normalize_number("part_query").alias("typed")
    requirements = distinct_lines.select(
        "line_id", normalized_query, parse_form_sizes().alias("form")
    ).join(parsed_entries, "line_id", "left")
    has_form = (
        F.row_number().over(
            Window.partitionBy("line_id").orderBy(F.isnull("component"), "entry_no")
        )
        == 1
    )
    wanted_sizes_sql = """concat(
        coalesce(transform(sizes, size -> named_struct('inches', size.inches, 'names', size.dimensions)), array()),
        transform(filter(form, field -> has_form),
                  field -> named_struct('inches', field.inches, 'names', array(field.name))))"""
    requirements = requirements.withColumn("has_form", has_form).withColumn(
        "wanted_sizes", F.expr(wanted_sizes_sql)
    )
    requirements = requirements.withColumn(
        "typed", F.when(F.col("has_form"), F.col("typed"))
    )
    known_part_numbers = (
        parts.filter("NOT is_placeholder")
        .selectExpr("nullif(part_number_normalized, '')")
        .distinct()
    )
    for number_col, flag_col in (
        ("typed", "typed_is_real"),
        ("part_ref", "ref_is_real"),
    ):
        requirements = skew_join(
            requirements,
            known_part_numbers.toDF(number_col).withColumn(flag_col, F.lit(True)),
            number_col,
            "left",
        )
    return requirements


def verdicts(
    ranking: DataFrame, requirements: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Return exactly one verdict per row of ``ranking``, based on the best-matching entry of its line.

    An item's features are shuffled once per line that retrieved it, so descriptions are tokenized after the joins.
    """

    def filter_criteria_sql(outcome: str) -> str:
        return f"map_keys(map_filter(points, (point, agrees) -> agrees IS {outcome}))"

    criteria_sql = ", ".join(
        f"'{criterion}', {predicate}" for criterion, predicate in POINTS.items()
    )
    comparisons = (
        skew_join(ranking, item_features.hint("merge"), ITEM_ID)
        .join(requirements.hint("merge"), "line_id")
        .withColumn("described", _pad_tokenized_text("description"))
        .withColumn("size_outcomes", F.expr(_SIZE_MATCH_RESULTS))
        .withColumn("points", F.expr(f"map({criteria_sql})"))
        .selectExpr(
            "*",
            f"{filter_criteria_sql('TRUE')} AS agreements",
            f"{filter_criteria_sql('FALSE')} AS conflicts",
        )
    )
    is_undecided = F.expr("size(conflicts) + size(agreements) = 0")
    mismatch_score = F.expr("size(conflicts) - size(agreements)")
    best_matches = first_row_per_group(
        comparisons, ["line_id", ITEM_ID], [is_undecided, mismatch_score, "entry_no"]
    )
    return best_matches.selectExpr(
        "line_id",
        ITEM_ID,
        "result_rank",
        "part_number",
        "entry_no",
        f"{_VERDICT} AS verdict",
        "agreements",
        "conflicts",
        f"{_EXPLANATION} AS explanation",
    )
