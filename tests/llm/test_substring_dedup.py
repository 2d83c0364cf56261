"""Tests for suffix arrays, the run-length index and substring deduplication against brute-force references."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    generate_text,
    make_dirty_rows,
)
from toolcrib.llm import jobs
from toolcrib.llm.anchors import compute_anchor_segments
from toolcrib.llm.ragged import to_byte_buffer
from toolcrib.llm.run_index import RunIndex, find_repeat_starts
from toolcrib.llm.substring_dedup import (
    _find_duplicate_passages,
    deduplicate_substrings,
    remove_repeats,
)
from toolcrib.llm.suffixes import SuffixArray

REPETITIVE_TEXTS = st.lists(
    st.text("ab\x00é", min_size=8, max_size=60).map(str.encode), min_size=1, max_size=5
)


def brute_force_dedup(
    texts: dict[int, str], window_size: int = 100
) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - window_size + 1):
            if content[offset : offset + window_size] in seen:
                duplicate_mask[offset : offset + window_size] = b"\x01" * window_size
            seen.add(content[offset : offset + window_size])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        expected[doc_id] = (
            len(content),
            [run.span() for run in re.finditer(b"\x01+", duplicate_mask)],
            deduplicated,
        )
    return expected


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=200),
    st.sampled_from([1, 1 << 20, 1 << 60]),
)
def test_suffix_array_order_and_common_prefix_lengths(symbols, scale):
    text = [symbol * scale for symbol in symbols] + [0]
    suffixes = SuffixArray(np.array(text))
    expected_order = sorted(range(len(text)), key=lambda offset: text[offset:])
    assert suffixes.order.tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert (
        suffixes.common_prefix(suffixes.order[:-1], suffixes.order[1:]).tolist()
        == expected_lcp
    )


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_TEXTS, st.integers(1, 9))
def test_repeat_starts_match_brute_force(texts, window_size):
    data, bounds = to_byte_buffer(pa.array(texts))
    seen, expected = set(), []
    for text, start in zip(texts, bounds):
        for offset in range(len(text) - window_size + 1):
            if text[offset : offset + window_size] in seen:
                expected.append(start + offset)
            seen.add(text[offset : offset + window_size])
    assert find_repeat_starts(data, bounds, window_size).tolist() == expected


def test_index_grows_by_one_run_per_duplicate_document():
    single_index, duplicated_index = (
        RunIndex(*to_byte_buffer(pa.array([generate_text(200, 1)] * n_copies)))
        for n_copies in (1, 50)
    )
    assert len(duplicated_index.run_starts) == len(single_index.run_starts) + 49


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=20), st.integers(16, 60)), min_size=1
    ),
    st.integers(8, 16),
)
def test_segments_cover_each_window_once_and_duplicate_windows_share_an_anchor(
    patterns, anchor_bytes
):
    data, bounds = to_byte_buffer(
        pa.array([(pattern * length)[:length] for pattern, length in patterns])
    )
    segments = compute_anchor_segments(data, bounds, 16, anchor_bytes)
    anchor_by_window = {}
    anchor_counts = Counter(segments[0])
    starts = []
    for anchor, start, size in zip(*segments):
        assert 16 <= size < 32
        for offset in range(start, start + size - 15):
            window = data[offset : offset + 16].tobytes()
            assert window not in anchor_by_window or (
                anchor_by_window[window] == anchor and anchor_counts[anchor] > 1
            )
            anchor_by_window[window] = anchor
            starts.append(offset)
    assert starts == [
        offset
        for start, end in zip(bounds, bounds[1:])
        for offset in range(start, end - 15)
    ]


def test_adjacent_windows_mostly_share_a_segment():
    data, bounds = to_byte_buffer(pa.array([generate_text(20_000, 1)]))
    assert len(compute_anchor_segments(data, bounds, 100, 32)[0]) < len(data) / 30


@pytest.mark.parametrize("limits", [{}, {"crowded_bytes": 500, "passage_bytes": 333}])
def test_remove_repeats_matches_brute_force(spark, limits):
    base_text = generate_text(120, 1)
    passage = generate_text(40, 2)
    line = generate_text(10, 3)
    near_duplicates = [
        make_near_duplicate(base_text, seed % 3, seed) for seed in range(20)
    ]
    overlapping = [
        f"{generate_text(20, 10 + n)} {common} {generate_text(20, 500 + n)}"
        for n, common in enumerate([passage, line] * 30)
    ]
    digits = "".join(map(str, range(1000, 1100)))
    boundary_cases = [
        digits,
        f"<{digits[:99]}>",
        f"[{digits[200:300]}]",
        digits[100:160],
        digits[160:220],
    ]
    periodic = [
        "ab" * 400,
        "z" * 100,
        "z" * 101,
        "y" * 101,
        "again " * 25,
        f"{generate_text(30, 4)} " * 3,
    ]
    rows, texts = make_dirty_rows(
        [
            *near_duplicates,
            *overlapping,
            *boundary_cases,
            *periodic,
            generate_text(20_000, 5) + passage,
        ]
    )
    docs_df = create_documents_df(spark, rows).withColumns(
        {"spans": F.lit("x"), "start": F.lit(None)}
    )
    actual = remove_repeats(docs_df, **limits).collect()
    assert len(actual) == len(texts)
    assert {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    } == brute_force_dedup(texts)


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_dedup_respects_character_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    shared_text = generate_text(30, 1)
    texts = [
        f"first é{shared_text}é",
        f"then ©{shared_text}è end",
        f"first é{shared_text}é",
        None,
        "",
    ]
    docs_df = create_documents_df(spark, enumerate(texts)).withColumns(
        {"n_chars": F.lit(-1), "spans": F.lit("mine")}
    )
    assert sorted(map(tuple, deduplicate_substrings(docs_df).collect())) == [
        (0, texts[0], -1, "mine"),
        (1, "then  end", 9, "mine"),
        (3, None, -1, "mine"),
        (4, "", -1, "mine"),
    ]


def test_job_matches_brute_force_on_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
    assert sorted(
        map(tuple, jobs.remove_repeated_passages(spark, str(data_dir)).collect())
    ) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force_dedup(texts).items()
    ]


def test_large_duplicate_group_flags_all_but_first_without_a_join(spark, plans):
    content_expr = "binary(IF(id < 3000, 'same', string(id))) AS content"
    passages_df = spark.range(3010).selectExpr(
        "id DIV 2 AS doc_id", "id % 2 * 10 AS start", content_expr
    )
    duplicates = sorted(map(tuple, _find_duplicate_passages(passages_df).collect()))
    assert (
        duplicates
        == [(doc_id, start, start + 4) for doc_id in range(1500) for start in (0, 10)][
            1:
        ]
    )
    assert not any("Join" in plan for plan in plans)
