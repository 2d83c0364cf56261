"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter

import pytest

from tests import builders as make
from toolcrib.plans.estimates import jobs


@pytest.fixture
def numbers() -> list[str]:
    rng = random.Random(0)
    return [str(int(rng.paretovariate(0.25))) for _ in range(60_000)] + [
        f"R{i}" for i in range(30_000)
    ]


@pytest.fixture
def source(spark, make_source, numbers):
    records = [
        make.record(i, f" {part_number}", 1 + i % 2)
        for i, part_number in enumerate(numbers)
    ]
    records += [make.record(-1, "nan"), make.record(-2, None)]
    return make_source(
        item_records=records,
        pricebook_versions=[make.version(1), make.version(2, product_family="")],
    )


def test_approx_distinct_parts_within_error_bounds(spark, source, numbers):
    numbers_by_group = {
        ("Tools", False): numbers[::2],
        ("", False): numbers[1::2],
        ("", True): numbers,
    }
    rows = jobs.approx_distinct_parts(spark, source).collect()
    assert {row[:2]: row.record_count for row in rows} == {
        key: len(part_numbers) for key, part_numbers in numbers_by_group.items()
    }
    assert all(
        row.distinct_estimate
        == pytest.approx(len(set(numbers_by_group[row[:2]])), rel=0.03)
        for row in rows
    )


def test_approx_frequent_parts_within_error_bounds(spark, source, numbers):
    exact_counts = Counter(numbers)
    total = len(numbers)
    rows = jobs.approx_frequent_parts(spark, source).collect()
    assert {
        part_number
        for part_number, count in exact_counts.items()
        if count >= 0.002 * total
    } <= {row[0] for row in rows}
    for part_number, estimate, total_count in rows:
        assert (
            exact_counts[part_number] >= 0.001 * total
            and abs(estimate - exact_counts[part_number]) <= 0.001 * total
            and total_count == total
        )


def test_approx_latency_percentiles_within_error_bounds(spark, make_source):
    rng = random.Random(1)
    latencies = {
        "many": [int(rng.lognormvariate(6, 1)) for _ in range(30_000)],
        "few": [5, 1, 9, 7],
        "one": [3],
    }
    requests = [
        (version, latency)
        for version, observed in latencies.items()
        for latency in (*observed, None)
    ]
    lines = [
        make.request_line(i, retrieval_version=version, latency_ms=latency)
        for i, (version, latency) in enumerate(requests)
    ]
    rows = jobs.approx_latency_percentiles(
        spark, make_source(request_lines=lines + lines[-500:])
    ).collect()
    assert len(rows) == 9
    for version, percentile, count, latency in rows:
        observed = latencies[version]
        assert count == len(observed) and latency in observed
        assert (
            sum(value < latency for value in observed)
            <= (percentile / 100 + 0.001) * count
        )
        assert (
            sum(value <= latency for value in observed)
            >= (percentile / 100 - 0.001) * count
        )


def test_estimates_handle_empty_input(spark, make_source):
    source = make_source()
    assert jobs.approx_distinct_parts(spark, source).collect() == [("", True, 0, 0)]
    assert jobs.approx_frequent_parts(spark, source).collect() == []
