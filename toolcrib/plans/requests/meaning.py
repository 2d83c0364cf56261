"""Extract the requested component, its tool family, qualities and sizes from each request entry.

The vocabulary comes from the synonym rules, so domain experts maintain both in one place. Words are resolved
through those rules, falling back to single-edit spelling correction. Nothing is learned from other requests,
so the result for a line is independent of the rest of the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import null_if_empty, text_key, words
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import collect_ordered_list
from toolcrib.operators.string_joins import one_edit_join
from toolcrib.plans.requests.entries import entries
from toolcrib.plans.requests.sizes import parse_entry_sizes, parse_form_sizes
from toolcrib.plans.requests.synonyms import with_replacement
from toolcrib.sources.scratch import materialize

ENTRY_KEY = ["line_id", "entry_no"]
MIN_SPELLCHECK_LENGTH = 4

# Words that denote a complete tool rather than a quality, and stop words excluded from the lexicon.
WHOLE_TOOL_WORDS = ("unit", "assembly", "kit")
CONNECTING_WORDS = ("for", "with")

# To be reclassified as a component, a phrase needs enough catalog mentions and must rarely co-occur with a component.
MIN_MENTIONS = 3
MAX_COMPONENT_COOCCURRENCE_RATIO = 0.2


def _derive_phrase_roles(synonyms: DataFrame) -> DataFrame:
    """Return each known ``phrase`` with its ``role`` and, if it belongs to exactly one tool family, its ``home_tool``.

    A rule's tool family is classified as a tool. Tool-specific terms and domain terms are classified as components.
    """
    rules = synonyms.select(
        text_key("canonical_term_normalized").alias("term"),
        null_if_empty(text_key("applies_to_tool_family")).alias("tool"),
        "synonym_type",
    )
    mentions = rules.selectExpr(
        "stack(2, tool, true, NULL, term, false, tool) AS (phrase, is_tool, tool)",
        "synonym_type = 'domain_term' AS is_trade",
    )
    is_component = F.expr("count(tool) > 0 OR bool_or(is_trade)") | F.col(
        "phrase"
    ).isin(*WHOLE_TOOL_WORDS)
    return (
        mentions.filter(~F.col("phrase").isin("", *CONNECTING_WORDS))
        .groupBy("phrase")
        .agg(
            F.when(F.bool_or("is_tool"), "tool")
            .when(is_component, "component")
            .otherwise("quality")
            .alias("role"),
            F.expr("IF(min(tool) = max(tool), min(tool), NULL) AS home_tool"),
        )
    )


def _find_phrase_mentions(
    texts: DataFrame, key_cols: Sequence[str], phrases: DataFrame
) -> DataFrame:
    """Collect the phrases in each ``resolved`` token array as ``found``, dropping matches nested in a longer one."""
    max_ngram_size = phrases.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 1
    ngrams_sql = f"""flatten(transform(resolved, (word, at) -> transform(
        sequence(1, least({max_ngram_size}, size(resolved) - at)),
        n -> named_struct('start', at, 'stop', at + n, 'phrase', array_join(slice(resolved, at + 1, n), ' ')))))"""
    outermost_matches_sql = """filter(found, inner -> NOT exists(found,
        outer -> outer.start <= inner.start AND inner.stop <= outer.stop AND outer.phrase <> inner.phrase))"""
    return (
        skew_join(
            texts.selectExpr(*key_cols, f"inline({ngrams_sql})"), phrases, "phrase"
        )
        .groupBy(*key_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, stop, phrase, role, home_tool))) AS found"
            )
        )
        .withColumn("found", F.expr(outermost_matches_sql))
    )


def learn_lexicon(synonyms: DataFrame, items: DataFrame) -> DataFrame:
    """Build a lexicon of phrases and roles from the synonym rules, refined using catalog item descriptions.

    A description names one component, so a quality that rarely co-occurs with one is reclassified as a component.
    """
    declared_roles = materialize(_derive_phrase_roles(synonyms), "declared-roles")
    descriptions = (
        items.select("description")
        .distinct()
        .withColumn("resolved", words("description"))
    )
    is_standalone_sql = f"count(*) >= {MIN_MENTIONS} AND count_if(has_component) < {MAX_COMPONENT_COOCCURRENCE_RATIO} * count(*)"
    phrase_usage = (
        _find_phrase_mentions(descriptions, ["description"], declared_roles)
        .selectExpr(
            "array_contains(found.role, 'component') AS has_component",
            "explode(found.phrase) AS phrase",
        )
        .groupBy("phrase")
        .agg(F.expr(is_standalone_sql).alias("stands_alone"))
    )
    role_sql = "IF(role = 'quality' AND stands_alone, 'component', role) AS role"
    return declared_roles.join(phrase_usage, "phrase", "left").selectExpr(
        "phrase", role_sql, "home_tool"
    )


def _resolve_words(
    entry_rows: DataFrame, synonyms: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Apply synonyms and spelling corrections, returning each entry's ``resolved`` tokens in order."""
    tokens = entry_rows.select(
        *ENTRY_KEY, "scope_key", F.posexplode(words("entry_text")).alias("at", "word")
    )
    vocabulary = phrases.selectExpr("explode(split(phrase, ' ')) AS known").distinct()
    spellcheck_candidates = (
        tokens.select("word")
        .distinct()
        .filter(F.col("word").rlike(rf"^[a-z-]{{{MIN_SPELLCHECK_LENGTH},}}\z"))
    )
    corrections = (
        one_edit_join(
            spellcheck_candidates.join(vocabulary.toDF("word"), "word", "left_anti"),
            "word",
            vocabulary,
            "known",
        )
        .groupBy("word")
        .agg(F.expr("IF(count(*) = 1, min(known), NULL) AS correction"))
    )
    resolved_tokens = collect_ordered_list(
        "at", F.coalesce("replacement", "correction", "word")
    )
    return (
        skew_join(with_replacement(tokens, synonyms), corrections, "word", "left")
        .groupBy(ENTRY_KEY)
        .agg(words(F.array_join(resolved_tokens, " ")).alias("resolved"))
    )


def _extract_product_intent(
    resolved_entries: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Extract each entry's component, tool family and qualities."""
    return (
        _find_phrase_mentions(resolved_entries, ENTRY_KEY, phrases)
        .withColumn(
            "component",
            F.expr("get(filter(found, mention -> mention.role = 'component'), 0)"),
        )
        .withColumn(
            "tool", F.expr("get(filter(found, mention -> mention.role = 'tool'), 0)")
        )
        .selectExpr(
            *ENTRY_KEY,
            "component.phrase AS component",
            "coalesce(tool.phrase, component.home_tool) AS tool_family",
            "array_distinct(filter(found, mention -> mention.role = 'quality').phrase) AS qualities",
        )
    )


def interpret_entries(
    distinct_lines: DataFrame, synonyms: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return one row per entry with all fields extracted using a persisted ``lexicon``; ``sizes`` is an array."""
    raw_entries = entries(
        distinct_lines.withColumn("form", parse_form_sizes()),
        ["scope_key", "product_family", "form"],
    )
    entry_rows = materialize(
        raw_entries.withColumn("sizes", parse_entry_sizes()).drop("form"), "entries"
    )
    intent = _extract_product_intent(
        _resolve_words(entry_rows, synonyms, lexicon), lexicon
    )
    parsed_entries = entry_rows.join(intent, ENTRY_KEY, "left").selectExpr(
        *ENTRY_KEY,
        "product_family",
        "entry_text",
        "component",
        "tool_family",
        "coalesce(qualities, array()) AS qualities",
        "coalesce(quantity, nullif(regexp_extract(entry_text, '^NEED ([0-9]+) ', 1), '')) AS quantity",
        "part_ref",
        "assembly_ref",
        "sizes",
    )
    return materialize(parsed_entries, "meanings")
