"""Tests for the compact intermediate representations of text terms and vectors."""

from collections import Counter

from pyspark.sql.types import ArrayType

from tests import builders as make
from tests.builders import values
from toolcrib.functions.text import terms
from toolcrib.plans.learning import jobs, text_vectors
from toolcrib.sources import scratch
from toolcrib.sources.constants import create_local_dataframe

# Synthetic inputs: blank text, unusual separators and non-English text.
TEXTS = [
    None,
    "",
    " ( ) ",
    "Washer wshr WASHER",
    'Size: 5 7/8"|Left-Hand,nut',
    "İğne ΟΔΟΣ für Öl 🔧",
    "a​b\0c",
]
TEXTS += [
    f"top{chr(code)}sub"
    for code in (*range(256), 0x1680, 0x180E, *range(0x2000, 0x2070), 0x3000, 0xFEFF)
]


def test_batch_tokenization_matches_per_row_tokenization(spark, settings):
    df = create_local_dataframe(spark, enumerate(TEXTS), "id bigint, wording string")
    expected = {
        key: sorted(row_terms)
        for key, row_terms in df.select("id", terms("wording")).collect()
    }
    expected_frequencies = Counter(
        term for row_terms in expected.values() for term in row_terms
    )
    for batch_size in ("1", "100"):
        with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
            terms_df = text_vectors.with_terms(df, "wording")
            assert {
                key: sorted(text.split(" ")) if text else []
                for key, text in terms_df.collect()
            } == expected
            frequencies = text_vectors.compute_document_frequencies(
                terms_df, terms_df.filter("id = 3")
            ).collect()
        assert sorted(frequencies) == sorted(
            (term, count, int(term in expected[3]))
            for term, count in expected_frequencies.items()
        )


def test_only_rare_terms_are_materialized_as_arrays(spark, make_source, monkeypatch):
    source = make_source(
        pricebook_versions=[make.version(1)],
        catalog_parts=[make.part(1, "4711")],
        pricebook_items=[make.item(i, 1) for i in range(3)],
        item_search_index=[
            make.search_row(i, text)
            for i, text in enumerate(["Top Sub", "Steel Washer", ""])
        ],
        request_lines=[
            make.request_line(1, line_text="wshr"),
            make.request_line(2, line_text="sub, top"),
        ],
    )
    written_fields = []
    original_write = scratch._written

    def spy_on_write(df, *args):
        written_fields.extend(df.schema)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_written", spy_on_write)
    assert values(
        jobs.embed_search_text(spark, source, limit=1), "line_id", "pricebook_item_id"
    ) == [(1, 1), (2, 0)]
    assert {
        field.name for field in written_fields if isinstance(field.dataType, ArrayType)
    } == {"rare_terms"}
