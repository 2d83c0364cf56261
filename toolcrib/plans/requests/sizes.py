"""Parse sizes from request entries and resolve each size to a catalog attribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.dimensions import inches
from toolcrib.functions.text import null_if_empty, string_array, text_key
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.plans.requests.entries import SIZE_PATTERN
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

# Maps a keyword directly following a size to its candidate attributes, most likely first.
DIMENSION_WORDS = {
    "OD": ("overshot_od", "shoe_od"),
    "ID": ("inside_diameter",),
    "CATCH": ("catch_size", "nominal_size_or_catch_size"),
    "HOLE": ("hole_size",),
    "LONG": ("total_length",),
}

# A size in the text matches a search form value if they differ by less than this many inches.
SIZE_TOLERANCE_INCHES = 0.005
# Sizes are rounded to the nearest 1/STEPS_PER_INCH of an inch for catalog lookups.
STEPS_PER_INCH = 64

_SIZE_WITH_UNIT_PATTERN = SIZE_PATTERN + '(?:"| ?(?:IN|MM)(?![A-Z]))'
_SIZE_PHRASE_PATTERN = (
    f"({_SIZE_WITH_UNIT_PATTERN})(?: ({'|'.join(DIMENSION_WORDS)})(?![A-Z]))?"
)


def parse_form_sizes() -> Column:
    """Return a line's search form fields that have a ``name`` and a parseable size in ``inches``."""

    def parse_field(field: Column) -> Column:
        return F.struct(
            null_if_empty(text_key(field["name"])).alias("name"),
            inches(field["value"]).alias("inches"),
        )

    fields = F.transform(F.coalesce("wanted_attributes", F.array()), parse_field)
    return F.filter(
        fields, lambda field: field["name"].isNotNull() & field["inches"].isNotNull()
    )


def parse_entry_sizes() -> Column:
    """Parse an entry's sizes and their candidate ``dimensions``, using only the entry text and the line's ``form``.

    A keyword after a size restricts the candidate attributes. Among those, prefer attributes with a matching form
    value, then attributes whose name starts with a word in the entry (e.g. ``shoe_od`` for "shoe").
    """
    keyword_map = F.create_map(
        *[
            col
            for word, names in DIMENSION_WORDS.items()
            for col in (F.lit(word), string_array(names))
        ]
    )

    def parse_size(text: Column, keyword: Column) -> Column:
        return F.struct(
            text.alias("text"),
            inches(text).alias("inches"),
            keyword_map[keyword].alias("stated"),
        )

    def is_mentioned(name: Column) -> Column:
        return F.array_contains(
            F.split(F.lower("entry_text"), "[^a-z]+"), F.substring_index(name, "_", 1)
        )

    def resolve_dimensions(size: Column) -> Column:
        matches = F.filter(
            "form",
            lambda field: F.abs(field["inches"] - size["inches"])
            < SIZE_TOLERANCE_INCHES,
        )["name"]
        form_dimensions = F.array_intersect(
            matches, F.coalesce(size["stated"], matches)
        )
        mentioned = F.filter(size["stated"], is_mentioned)
        text_dimensions = F.when(F.size(mentioned) > 0, mentioned).otherwise(
            size["stated"]
        )
        dimensions = F.when(F.size(form_dimensions) > 0, form_dimensions).otherwise(
            text_dimensions
        )
        basis = F.when(size["stated"].isNotNull(), "stated").when(
            F.size(form_dimensions) > 0, "search_form"
        )
        return (
            size.withField("dimensions", dimensions)
            .withField("basis", basis)
            .dropFields("stated")
        )

    size_texts, keywords = (
        F.regexp_extract_all("entry_text", F.lit(_SIZE_PHRASE_PATTERN), group)
        for group in (1, 3)
    )
    return F.transform(F.zip_with(size_texts, keywords, parse_size), resolve_dimensions)


def explode_sizes(parsed_entries: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per entry and size; an entry without sizes has ``size_no`` 0.

    If a size's dimension cannot be resolved from its line, use the most frequent attribute for that size in the
    line's product family, falling back to the family's most frequent attribute overall.
    """
    attributes = catalog.attributes.join(
        catalog.candidates.select(ITEM_ID, "product_family"), ITEM_ID
    )
    steps = F.round(inches("attribute_value_text") * STEPS_PER_INCH).alias("steps")
    size_counts = materialize(
        attributes.groupBy("product_family", steps, "attribute_name").count().dropna(),
        "listed-sizes",
    )

    def get_most_frequent_attribute(output_column: str, *keys: str) -> DataFrame:
        totals = size_counts.groupBy(*keys, "attribute_name").agg(
            F.sum("count").alias("count")
        )
        return totals.groupBy(*keys).agg(
            F.expr(
                f"min_by(attribute_name, struct(-count, attribute_name)) AS {output_column}"
            )
        )

    size_rows = parsed_entries.selectExpr("*", "posexplode_outer(sizes) AS (at, size)")
    size_rows = size_rows.withColumn(
        "steps", F.round(F.col("size.inches") * STEPS_PER_INCH)
    )
    for output_column, *keys in (
        ("listed", "product_family", "steps"),
        ("usual", "product_family"),
    ):
        size_rows = skew_join(
            size_rows, get_most_frequent_attribute(output_column, *keys), keys, "left"
        )
    fallback_basis = "CASE WHEN listed IS NOT NULL THEN 'listed_in_family' WHEN usual IS NOT NULL THEN 'usual_for_family' END"
    return size_rows.selectExpr(
        "line_id",
        "entry_no",
        "coalesce(at + 1, 0) AS size_no",
        *parsed_entries.drop("line_id", "entry_no", "product_family", "sizes").columns,
        "size.text AS size_text",
        "size.inches",
        "IF(at IS NULL, NULL, coalesce(size.dimensions[0], listed, usual)) AS dimension",
        f"IF(at IS NULL, NULL, coalesce(size.basis, {fallback_basis})) AS dimension_basis",
    )
