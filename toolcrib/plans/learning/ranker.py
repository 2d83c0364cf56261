"""Rerank the part numbers retrieved for each line with an interpretable linear model."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.numbers import (
    normalize_assembly_query,
    normalize_number,
    normalize_numbers,
)
from toolcrib.functions.text import null_if_empty, terms, words
from toolcrib.functions.vectors import cosine, is_usable
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.string_joins import is_one_edit
from toolcrib.plans.learning.clusters import mean_vector
from toolcrib.session import run_concurrently
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

FEATURES = (
    "logged_order",
    "typed_number",
    "mistyped_number",
    "quoted_number",
    "typed_cross_reference",
    "typed_assembly",
    "in_family",
    "shared_words",
    "similarity",
)

# Fallback weights that preserve the logged order when there is no usable training data.
LOGGED_ORDER_WEIGHTS = {name: float(name == "logged_order") for name in FEATURES}

_LISTING_KEY = ["part_id", "product_family"]

# Each match token starts with a one-letter prefix that identifies its kind.
_TOKEN_PREFIXES = {"term": "t", "number": "n", "assembly": "a"}


def _build_match_tokens(text_col: str, number_col: str, assembly_col: str) -> Column:
    """Build the array of prefixed tokens used to match lines to items."""

    def add_prefix(kind: str, value: Column) -> Column:
        return F.concat(F.lit(_TOKEN_PREFIXES[kind]), value)

    numbers = F.array(
        add_prefix("number", normalize_number(number_col)),
        add_prefix("assembly", normalize_assembly_query(assembly_col)),
    )
    tokens = F.concat(
        numbers, F.transform(terms(text_col), lambda term: add_prefix("term", term))
    )
    return F.filter(tokens, lambda token: F.length(token) > 1)


def _count_tokens_of_kind(kind: str) -> Column:
    return F.count_if(F.col("clue").startswith(_TOKEN_PREFIXES[kind]))


def _build_part_profiles(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Aggregate candidate items by part and product family, so joins yield one row per option instead of per item.

    Each ``listing`` is identified by its minimum item ID. Returns the listings and their distinct match tokens.
    """
    vectors = catalog.search_rows.filter(is_usable("embedding")).selectExpr(
        ITEM_ID, "embedding AS features"
    )
    items = catalog.candidates.join(vectors, ITEM_ID, "left")
    listings = materialize(
        items.groupBy(_LISTING_KEY).agg(F.min(ITEM_ID).alias("listing"), mean_vector()),
        "listings",
    )
    listing_items = skew_join(
        catalog.candidates, listings.drop("centre").hint("merge"), _LISTING_KEY
    )
    token = F.explode(
        _build_match_tokens(
            "description", "logan_part_number", "complete_assembly_number"
        )
    ).alias("clue")
    return listings, materialize(
        listing_items.select("listing", token).distinct(), "part-clues"
    )


def _count_shared_tokens(
    options_df: DataFrame, lines: DataFrame, part_tokens: DataFrame
) -> DataFrame:
    """Count the match tokens of each kind that a line shares with each option in its product family."""
    line_listings = (
        options_df.select("line_id", "listing")
        .dropna()
        .join(lines.hint("merge"), "line_id")
    )
    line_tokens = line_listings.select(
        "line_id", "listing", F.explode("clues").alias("clue")
    )
    counts = [
        _count_tokens_of_kind(kind).alias(f"shared_{kind}_count")
        for kind in _TOKEN_PREFIXES
    ]
    return (
        skew_join(line_tokens, part_tokens.hint("merge"), ["listing", "clue"])
        .groupBy("line_id", "listing")
        .agg(*counts)
    )


def options(distinct_lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return features and a label for each line and each candidate part among its retrieved numbers.

    Options are shuffled as IDs. A line's match tokens and embedding are shuffled once per line, not once per option.
    """
    prepared_lines = distinct_lines.select(
        "line_id",
        "product_family",
        "golden_set",
        F.when(is_usable("embedding"), F.col("embedding")).alias("embedding"),
        _build_match_tokens("line_text", "part_query", "assembly_query").alias("clues"),
        words("line_text").alias("quoted"),
        null_if_empty(normalize_number("part_query")).alias("typed"),
        normalize_number("expected_part_number").alias("expected"),
        F.array_distinct(normalize_numbers("retrieved_numbers")).alias("numbers"),
    )
    lines, (listings, part_tokens) = run_concurrently(
        distinct_lines.sparkSession,
        lambda: materialize(prepared_lines, "lines"),
        lambda: _build_part_profiles(catalog),
    )
    retrieved = lines.selectExpr(
        "line_id",
        "product_family",
        "quoted",
        "posexplode(numbers) AS (logged_position, number)",
    ).withColumn("quoted", F.expr("array_contains(quoted, lower(number))"))
    candidate_parts = catalog.candidates.selectExpr(
        "part_id", "part_number_normalized AS number"
    ).distinct()
    df = skew_join(
        retrieved, candidate_parts.filter("number <> ''").hint("merge"), "number"
    )
    df = skew_join(df, listings.drop("centre").hint("merge"), _LISTING_KEY, "left")
    df = materialize(df.drop("product_family"), "retrieved")
    term_counts = part_tokens.groupBy("listing").agg(
        _count_tokens_of_kind("term").alias("term_count")
    )
    profiles = listings.select("listing", "centre").join(
        term_counts.hint("merge"), "listing", "left"
    )
    df = df.join(
        _count_shared_tokens(df, lines, part_tokens).hint("merge"),
        ["line_id", "listing"],
        "left",
    )
    df = skew_join(df, profiles.hint("merge"), "listing", "left")
    df = df.join(
        lines.select("line_id", "golden_set", "embedding", "typed", "expected").hint(
            "merge"
        ),
        "line_id",
    )
    feature_exprs = {
        "logged_order": F.expr("1 / (logged_position + 1)"),
        "typed_number": F.expr("typed = number"),
        "mistyped_number": is_one_edit("number", "typed"),
        "quoted_number": F.col("quoted"),
        "typed_cross_reference": F.expr("shared_number_count > 0"),
        "typed_assembly": F.expr("shared_assembly_count > 0"),
        "in_family": F.expr("centre IS NOT NULL"),
        "shared_words": F.expr("try_divide(shared_term_count, term_count)"),
        "similarity": cosine("embedding", "centre"),
    }
    features = [
        F.coalesce(feature_exprs[name].cast("double"), F.lit(0.0)).alias(name)
        for name in FEATURES
    ]
    return df.select(
        "line_id",
        "part_id",
        "logged_position",
        "golden_set",
        F.expr("number = expected AS is_right"),
        *features,
    )


def _filter_answerable_lines(options_df: DataFrame, split: str) -> DataFrame:
    """Keep the options of lines in ``split`` (``train`` or ``test``) whose options include the correct part."""
    split_df = options_df.filter(F.col("golden_set") == split)
    return split_df.join(
        split_df.filter("is_right").select("line_id"), "line_id", "left_semi"
    )


def fit(options_df: DataFrame) -> dict[str, float]:
    """Fit one weight per feature on the training split only, using closed-form least squares to avoid iteration."""
    train_df = _filter_answerable_lines(options_df, "train")
    if train_df.filter("NOT is_right").isEmpty():
        return LOGGED_ORDER_WEIGHTS
    examples = train_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("DOUBLE(is_right) AS label"),
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(examples)
    return dict(zip(FEATURES, map(float, model.coefficients)))


def rank_options(options_df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add each option's ``score``, the weighted sum of its features, and its ``result_rank`` within the line."""
    scored = options_df.withColumn(
        "score", sum(F.col(name) * weights[name] for name in FEATURES)
    )
    rank_window = Window.partitionBy("line_id").orderBy(F.desc("score"), "part_id")
    return scored.withColumn("result_rank", F.row_number().over(rank_window))


def compute_holdout_accuracy(ranked: DataFrame) -> DataFrame:
    """Return one row with the top-1 accuracy on answerable test lines, before and after reranking."""
    return (
        _filter_answerable_lines(ranked, "test")
        .groupBy("line_id")
        .agg(
            F.expr("min_by(is_right, logged_position) AS before"),
            F.expr("min_by(is_right, result_rank) AS after"),
        )
        .selectExpr(
            "count(*) AS test_line_count",
            "avg(DOUBLE(before)) AS accuracy_before",
            "avg(DOUBLE(after)) AS accuracy_after",
        )
    )
