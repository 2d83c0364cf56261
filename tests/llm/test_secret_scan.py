"""Tests for secret scanning, using Python regexes as the reference. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, generate_text, make_dirty_rows
from toolcrib.llm import jobs
from toolcrib.llm.secret_scan import find_secrets, redact_secrets
from toolcrib.sources.constants import create_local_dataframe

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *("PassWord", "token", "api_key", "to\N{KELVIN SIGN}en", "=", " : ", '"', "'"),
    *("AKIA", "Q7" * 4, "0a1b2c3d", "é👧", " ", "\n"),
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [label for _, _, label in sorted(matches)]


def create_docs_with_source(spark, rows: list[tuple]):
    return create_local_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, source string, text string",
    )


def test_base_pattern_counts_and_code_point_offsets_match_reference(spark, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, [1] * 9 + [3, 5, 1, 1, 1], k=80))
        for _ in range(300)
    ]
    rows, texts = make_dirty_rows(
        [
            *random_texts,
            "secret: token = abcdefg",
            generate_text(30_000, 1) + " passwd=x1y2z3 " * 3000,
        ]
    )
    docs_df = create_documents_df(spark, rows).withColumns(
        {"source": F.lit("somewhere"), "kind": F.lit(1), "spans": F.lit(2)}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    report = jobs.scan_secrets(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    assert (
        min(sum(row[f"n_{kind}"] for row in report) for kind in REFERENCE_PATTERNS) > 10
    )
    for row in report:
        expected = reference_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            label
            for label in row.spans.split(",")
            if label.startswith(tuple(REFERENCE_PATTERNS))
        ] == expected
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            ",".join(expected).count(kind) for kind in REFERENCE_PATTERNS
        ]


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    tutorial = "token=k3Jx9Qw2Lm8Zp4 and Zq8vN2xK7mB4wL9tR5cY1h"
    key = "p7Gd2Xs9Kf4Vb1Nm6Qz3Tw"
    docs_df = create_docs_with_source(
        spark,
        [
            *[(f"{owner}/docs", tutorial) for owner in ("ada", "ben", "cy", "cy")],
            ("ada/app", f"é {key}"),
            ("ada/site", f"secret: '{key}'"),
            ("ben/app", "password=hunter2 internationalisation_of_things"),
            ("ben/app", "api_key=w5Rt8Yu3Io6Pa2"),
            (None, "apikey=w5Rt8Yu3Io6Pa2"),
        ],
    )
    secrets_df = find_secrets(docs_df).select(
        "doc_id", "kind", "start", "end", "n_repositories", "n_owners", "verdict"
    )
    assert sorted(map(tuple, secrets_df.collect())) == [
        *[(doc_id, "assign", 0, 20, 3, 3, "example") for doc_id in range(4)],
        (4, "opaque", 2, 24, 2, 1, "live"),
        (5, "assign", 0, 31, 2, 1, "live"),
        (6, "assign", 0, 16, 1, 1, "weak"),
        (7, "assign", 0, 22, 2, 2, "shared"),
        (8, "assign", 0, 21, 2, 2, "shared"),
    ]


def test_redaction_replaces_only_secret_values(spark):
    digest = "9f" * 16
    texts = [
        f'é👧 token = "{digest}" ñ AKIA{"Q7" * 8}',
        "nothing to see",
        None,
        *["password=swordfish"] * 3,
    ]
    docs_df = create_docs_with_source(
        spark, [(f"owner{i}", text) for i, text in enumerate(texts)]
    )
    docs_df = docs_df.withColumns({"n_chars": F.lit(-1), "spans": F.lit("mine")})
    redacted_df = redact_secrets(docs_df).orderBy("doc_id")
    assert redacted_df.columns == docs_df.columns
    assert [tuple(row)[2:] for row in redacted_df.collect()] == [
        ('é👧 token = "[SECRET]" ñ [SECRET]', 32, "mine"),
        ("nothing to see", -1, "mine"),
        (None, -1, "mine"),
        *[("password=[SECRET]", 17, "mine")] * 3,
    ]
    assert (
        redact_secrets(docs_df, keep_examples=True)
        .filter("text = 'password=swordfish'")
        .count()
        == 3
    )
    assert redact_secrets(docs_df.limit(0)).collect() == []
