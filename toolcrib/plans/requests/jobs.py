"""Entry points for processing the text of ``request_lines``."""

from pyspark.sql import DataFrame, SparkSession

from toolcrib.plans.requests import meaning, mining, sizes
from toolcrib.plans.requests.entries import entries
from toolcrib.plans.requests.synonyms import with_normalized_text
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.publication import Location, Publication, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables


def parse_request_text(spark: SparkSession, source: Source) -> DataFrame:
    """Split request text into entries and extract quantities, inch sizes and reference numbers."""
    return entries(Tables(spark, source).read_distinct("request_lines"))


def apply_synonyms(spark: SparkSession, source: Source) -> DataFrame:
    """Replace each line's abbreviations and local terms with canonical catalog terms."""
    tables = Tables(spark, source)
    return with_normalized_text(
        tables.read_distinct("request_lines"), tables.read("domain_synonyms")
    )


def extract_request_meaning(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    model: Location | None = None,
) -> DataFrame:
    """Extract the component, tool, qualities, quantity, reference numbers and sizes from each request entry.

    Returns one row per entry and size. ``dimension`` is the attribute a size refers to, and ``dimension_basis`` records
    how it was resolved: ``stated`` in the text, matched to a ``search_form`` value, or inferred from the catalog
    (``listed_in_family``, ``usual_for_family``). Writes the ``lexicon`` of phrases and roles, unless ``model`` points
    to an output that already contains one.
    """
    tables = Tables(spark, source)
    catalog = Catalog(tables.read)
    synonyms = tables.read("domain_synonyms")
    if model is None:
        learned_lexicon = meaning.learn_lexicon(synonyms, catalog.items)
        lexicon = open_output(spark, output, "extract_request_meaning").publish(
            "lexicon", learned_lexicon
        )
    else:
        lexicon = Publication(spark, model).read("lexicon")
    parsed_entries = meaning.interpret_entries(
        tables.read_distinct("request_lines"), synonyms, lexicon
    )
    return sizes.explode_sizes(parsed_entries, catalog)


def mine_synonyms(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    min_support: int = mining.MIN_SYNONYM_SUPPORT,
    min_alias_support: int = mining.MIN_ALIAS_SUPPORT,
    min_confidence: float = mining.MIN_CONFIDENCE,
) -> DataFrame:
    """Propose new synonyms and customer aliases from confirmed matches, with the evidence for each.

    A synonym requires ``min_support`` supporting lines, and an alias requires ``min_alias_support``.
    Writes ``term_proposals``; updating the synonym and alias tables is left to a domain expert.
    """
    tables = Tables(spark, source)
    catalog = Catalog(tables.read)
    confirmed_lines = materialize(
        mining.get_confirmed_lines(tables.read_distinct("request_lines"), catalog),
        "confirmed",
    )
    synonym_proposals = mining.mine_synonym_proposals(
        confirmed_lines,
        catalog,
        tables.read("domain_synonyms"),
        min_support,
        min_confidence,
    )
    alias_proposals = mining.mine_alias_proposals(
        confirmed_lines,
        catalog,
        tables.read("item_aliases"),
        min_alias_support,
        min_confidence,
    )
    return open_output(spark, output, "mine_synonyms").publish(
        "term_proposals", synonym_proposals.unionByName(alias_proposals)
    )
