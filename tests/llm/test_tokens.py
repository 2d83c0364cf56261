"""Tests for encoding, decoding and the token store, using the tokenizers and tiktoken libraries as references."""

import hashlib
import io
import time
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    make_dirty_rows,
)
from toolcrib.llm import byte_pairs, jobs
from toolcrib.llm.token_shards import ShardReader, ShardWriter, train_dictionary
from toolcrib.llm.token_store import (
    FILES,
    SHARDS,
    StoreLayout,
    read_token_store,
    write_token_store,
)
from toolcrib.llm.tokenizing import library_encoder, vocabulary_path
from toolcrib.sources.publication import Publication

TRICKY_TEXT = st.text(" \n\t\r'stdlA1.é\xa0 \x1c\x85語👧@`[{", max_size=30)


@cache
def tiktoken_encoding(name: str = jobs.RANKS_FILE) -> tiktoken.Encoding:
    ranks = byte_pairs.read_ranks(vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def backtracking(name: str = jobs.RANKS_FILE) -> byte_pairs.BacktrackingEncoder:
    return byte_pairs.BacktrackingEncoder(byte_pairs.read_ranks(vocabulary_path(name)))


def encode_as_batch(texts: list, name: str) -> list[list[int]]:
    ids, bounds = library_encoder(vocabulary_path(name))(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]


@settings(deadline=None, max_examples=500)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_chunked_encoding_matches_whole_text_encoding(texts):
    assert encode_as_batch(texts, jobs.TOKENIZER_FILE) == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizer_types_encode_without_chunking():
    name = "word_bpe_49k.json"
    assert encode_as_batch(EDGE_CASE_TEXTS, name) == [
        reference_token_ids(text or "", name) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("name", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.one_of(
        TRICKY_TEXT,
        st.text(max_size=40),
        st.text("aeinrst", max_size=80),
        st.text("-=.0 ", max_size=120),
    )
)
def test_backtracking_encoder_matches_tiktoken(name, text):
    assert backtracking(name).encode(text) == tiktoken_encoding(name).encode_ordinary(
        text
    )


def test_long_word_encodes_in_linear_time():
    def measure_cpu_seconds(n_repeats: int) -> float:
        start_time = time.process_time()
        backtracking().encode("inerna" * n_repeats)
        return time.process_time() - start_time

    assert backtracking().encode(
        "inerna" * 2000
    ) == tiktoken_encoding().encode_ordinary("inerna" * 2000)
    assert measure_cpu_seconds(64_000) < 64 * measure_cpu_seconds(4000)


def test_encode_decode_round_trips_every_row(spark):
    rows, _ = make_dirty_rows([generate_text(40, 1), generate_text(30_000, 2)])
    ranks_path = vocabulary_path(jobs.RANKS_FILE)
    docs_df = create_documents_df(spark, rows).withColumns(
        {"original": F.col("text"), "ids": F.lit("x"), "decoded": F.lit(1)}
    )
    actual = byte_pairs.decode(
        byte_pairs.encode(docs_df, ranks_path).withColumn("tokens", F.col("ids")),
        ranks_path,
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.tokens == tiktoken_encoding().encode_ordinary(row.original or "")
        assert row.decoded == (row.original or "").encode()
    assert (
        byte_pairs.decode(
            byte_pairs.encode(docs_df.limit(0), ranks_path), ranks_path
        ).collect()
        == []
    )


def test_decode_skips_unknown_token_ids(spark):
    ids_df = spark.sql(
        "VALUES (array(15496, 50256, NULL, -1, 995)), (NULL), (array())"
    ).toDF("ids")
    actual = byte_pairs.decode(ids_df, vocabulary_path(jobs.RANKS_FILE)).collect()
    assert [row.decoded for row in actual] == [b"Hello world", b"", b""]


def test_token_store_contains_all_documents_in_order(spark, tmp_path):
    rows, texts = make_dirty_rows(
        [generate_text(20 + seed, seed) for seed in range(150)]
        + [generate_text(20_000, 999)]
    )
    store = Publication(spark, tmp_path / "a store")
    layout = StoreLayout(shard_bytes=8000, dictionary_bytes=4096)
    docs_df = create_documents_df(spark, rows).withColumns(
        {"start": F.lit("x"), "ids": F.lit(None)}
    )
    write_token_store(docs_df, store, vocabulary_path(jobs.TOKENIZER_FILE), 2, layout)

    stored_rows = read_token_store(store).orderBy("doc_id").collect()
    offset = 0
    assert [row.doc_id for row in stored_rows] == sorted(texts)
    for row in stored_rows:
        ids = [*reference_token_ids(texts[row.doc_id]), 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (
            offset,
            len(ids),
            ids,
        )
        offset += len(ids)

    shards = store.read(SHARDS).orderBy("file").collect()
    assert len(shards) > 4
    assert all(
        shard.last_doc_id < next_shard.first_doc_id
        for shard, next_shard in zip(shards, shards[1:])
    )
    Path(store.paths(FILES)[0], "shard-0000000-00000-attempt-999.tokens").write_bytes(
        b"left by a lost executor"
    )
    expected = [stored_rows[3], stored_rows[100]]
    assert (
        read_token_store(store, [row.doc_id for row in expected] + [10**9])
        .orderBy("doc_id")
        .collect()
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(5, "a lone text")]])
def test_small_store_supports_token_ids_above_16_bits(spark, tmp_path, rows):
    store = Publication(spark, tmp_path)
    write_token_store(
        create_documents_df(spark, rows),
        store,
        vocabulary_path(jobs.TOKENIZER_FILE),
        end_id=70_000,
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in read_token_store(store).collect()
    ]
    assert actual == [[*reference_token_ids(text), 70_000] for _, text in rows]


def test_dictionary_improves_short_document_compression_and_reader_validates_shards():
    token_arrays = [
        np.array(reference_token_ids(generate_text(40, seed)), "<u2")
        for seed in range(600)
    ]
    dictionary = train_dictionary([ids.tobytes() for ids in token_arrays[:500]], 8192)
    stream = io.BytesIO()
    writer = ShardWriter(stream, dictionary, 2)
    for doc_id, ids in enumerate(token_arrays[500:]):
        writer.add(doc_id, ids)
    assert writer.finish()["size"].sum() < 0.75 * sum(
        len(zstandard.compress(ids.tobytes())) for ids in token_arrays[500:]
    )
    reader = ShardReader(pa.BufferReader(stream.getvalue()), dictionary)
    assert reader.read(slice(7, 8)).tolist() == token_arrays[507].tolist()
    with pytest.raises(ValueError, match="another dictionary"):
        ShardReader(pa.BufferReader(stream.getvalue()), dictionary[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(stream.getvalue()[:-3]), dictionary)


def test_dictionary_trains_on_duplicate_samples():
    assert train_dictionary([b"\x02\x00" * 300] * 2000, 4096)


def test_jobs_match_reference_tokenizers_on_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    texts = [
        row["text"] or ""
        for row in pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ]
    stored_rows = jobs.store_token_ids(spark, str(data_dir)).orderBy("doc_id").collect()
    assert [row.ids_crc32 for row in stored_rows] == [
        zlib.crc32(np.array([*reference_token_ids(text), 2], "<u4")) for text in texts
    ]
    for text, row in zip(
        texts,
        jobs.byte_pair_round_trip(spark, str(data_dir)).orderBy("doc_id").collect(),
        strict=True,
    ):
        ids = tiktoken_encoding().encode_ordinary(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        assert list(row)[1:] == [len(ids), *digests]
