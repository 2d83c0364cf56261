"""Integration tests for the corpus pipeline. The documents and the credential in them are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_near_duplicate,
    reference_token_ids,
    generate_text,
    make_dirty_rows,
)
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = generate_text(60, 50)
    texts = {
        1: generate_text(200, 1),
        2: "too short",
        3: "the same few words " * 40,
        4: generate_text(200, 1),
        5: make_near_duplicate(generate_text(200, 1), 1, 0),
        6: f"{generate_text(80, 2)}<{passage}>",
        7: f"[{passage}]{generate_text(80, 3)}",
        8: f"{generate_text(3000, 4)} password=x7k2m9q4w8z1",
    }
    docs = create_local_dataframe(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert (
            result_df.dtypes == docs.dtypes
            and result_df.filter("n_chars <> length(text)").isEmpty()
        )
        stage_outputs.append(dict(result_df.select("doc_id", "text").collect()))
        docs = result_df
    assert stage_outputs[0] == {doc_id: texts[doc_id] for doc_id in (1, 4, 5, 6, 7, 8)}
    assert stage_outputs[1] == {doc_id: texts[doc_id] for doc_id in (1, 6, 7, 8)}
    assert stage_outputs[2] == stage_outputs[1] | {7: f"[]{generate_text(80, 3)}"}
    assert stage_outputs[3] == stage_outputs[2] | {
        8: f"{generate_text(3000, 4)} password=[SECRET]"
    }
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(reference_token_ids(text)) + 1
        for doc_id, text in stage_outputs[3].items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_dirty_rows_and_empty_input(spark, stage):
    rows, texts = make_dirty_rows([generate_text(100, 1), generate_text(20_000, 2)])
    schema = f"{DOCUMENT_SCHEMA}, spans string, kept string, class_id string, _rank string, `a.b` string"
    docs = create_local_dataframe(
        spark, [(*row, None, None, None, *["mine"] * 5) for row in rows], schema
    )
    result_df = stage(spark, docs, "")
    actual_rows = result_df.collect()
    assert {-20, -13} <= {row.doc_id for row in actual_rows}
    if stage is not corpus_pipeline.packing:
        assert result_df.dtypes == docs.dtypes
        assert {tuple(row) for row in actual_rows if row.doc_id == -13} == {
            (-13, texts[-13], *[None] * 3, *["mine"] * 5)
        }
    assert stage(spark, docs.limit(0), "").collect() == []
