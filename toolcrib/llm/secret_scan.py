"""Detect credentials in text and use corpus-wide ownership to classify which are likely to be live.

A value shared by many owners is treated as a copied example. A random-looking value with a single owner is probably a
real secret, regardless of how many repositories contain it. Values are hashed before being shuffled, and only Spark
built-in functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.binding import let
from toolcrib.llm.corpus import (
    transform_preserving_columns,
    deduplicate_by_key,
    save,
    update_text,
)
from toolcrib.llm.spans import replace_spans, span, union_of
from toolcrib.operators.joins import skew_join


class Detector(NamedTuple):
    """A regex ending in a secret value, which ``value_group`` captures and needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


# Patterns whose matches are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Catch-all for other long, key-like tokens. Matches are reported only when classified as live.
OPAQUE_TOKEN_DETECTOR = Detector("opaque", r"[A-Za-z0-9+_-]{20,}")
DETECTORS = (*BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR)

# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|your|redacted|123456|abcdef|(.)\1{5}"

EXAMPLE_OWNER_THRESHOLD = 3
MIN_LIVE_LENGTH = 12
REDACTION_MARKER = "[SECRET]"


def _is_likely_live(value: Column) -> Column:
    """Check whether a value looks generated: long, not a placeholder, with frequent character class transitions."""
    n_transitions = F.regexp_count(
        value, F.lit(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")
    )
    looks_generated = value.startswith("AKIA") | (
        value.rlike("[0-9]") & (5 * n_transitions >= F.length(value))
    )
    return (
        (F.length(value) >= MIN_LIVE_LENGTH)
        & looks_generated
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return a detector's matches, with character and byte end offsets relative to the previous match's end."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, detector.pattern, detector.value_group)
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.when(F.length(value) >= detector.min_length, value).alias("value"),
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("chars_on"),
            (F.octet_length(gap) + F.octet_length(match)).alias("bytes_on"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split(text, detector.pattern), 1, F.size(matches)),
        )
        return F.zip_with(matches, gaps.otherwise(matches), build_match_struct)

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), zip_with_gaps)


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match that contains a value, with its offsets and the value's hash."""
    all_matches = F.concat(
        *[_find_matches(F.col("text"), detector) for detector in DETECTORS]
    )
    matches = docs.select(
        "doc_id",
        "repository",
        "owner",
        F.posexplode(all_matches).alias("number", "match"),
    )
    value = F.col("match.value")
    hashed = matches.select(
        *(
            "doc_id",
            "repository",
            "owner",
            "number",
            "match.kind",
            "match.length",
            "match.chars_on",
            "match.bytes_on",
        ),
        F.octet_length(value).alias("value_bytes"),
        F.sha2(value, 256).alias("value_sha256"),
        _is_likely_live(value).alias("looks_live"),
    )
    running_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum("chars_on").over(running_window)
    end_byte = F.sum("bytes_on").over(running_window)
    with_offsets = hashed.select(
        *("doc_id", "repository", "owner", "kind", "value_sha256", "looks_live"),
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        span(end_byte - F.col("value_bytes"), end_byte).alias("value_span"),
    )
    return with_offsets.filter("value_sha256 IS NOT NULL")


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value. Every step partially aggregates before its shuffle."""
    repositories = candidates.select("value_sha256", "owner", "repository").distinct()
    owners = repositories.groupBy("value_sha256", "owner").count()
    return owners.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def find_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Scan each document's full text and return one row per finding, without the secret value itself.

    Each finding has ``doc_id``, ``kind``, the match's ``start`` and exclusive ``end`` in code points, ``value_span``
    in bytes, ``value_sha256``, the value's corpus-wide ``n_repositories`` and ``n_owners``, and a ``verdict``. The
    verdict is the first that applies: ``example`` (at least ``example_owners`` owners), ``weak`` (does not look
    generated), ``live`` (one owner) or ``shared`` (several owners). All base detector matches are reported. An opaque
    token is reported only if it is live and overlaps no base match.

    ``owner`` defaults to the part of ``repository`` before the first slash. Nulls count as a single owner or
    repository. Null or empty text has no findings. Rows with a null ``doc_id`` are dropped, duplicate ids keep the
    greatest text, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    df = docs.select("doc_id", "text", repository, owner).toDF(
        "doc_id", "text", "repository", "owner"
    )
    candidates = save(
        _extract_candidates(deduplicate_by_key(df, "doc_id")), "secret-candidates"
    )
    verdict = (
        F.when(F.col("n_owners") >= example_owners, "example")
        .when(~F.col("looks_live"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = skew_join(
        candidates, _aggregate_ownership(candidates), "value_sha256"
    ).withColumn("verdict", verdict)
    is_base = F.col("kind") != OPAQUE_TOKEN_DETECTOR.kind
    doc_window = Window.partitionBy("doc_id")
    overlaps_prev = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    return (
        classified.withColumn(
            "overlaps", F.coalesce(overlaps_prev | overlaps_next, F.lit(False))
        )
        .filter(is_base | F.expr("verdict = 'live' AND NOT overlaps"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "value_span",
            "value_sha256",
            "n_repositories",
            "n_owners",
            "verdict",
        )
    )


def redact_secrets(
    docs: DataFrame, repository: str = "source", keep_examples: bool = False
) -> DataFrame:
    """Replace detected values with ``REDACTION_MARKER``, preserving input columns and updating ``n_chars`` if present.

    Widely copied examples are also redacted unless ``keep_examples`` is set, since a leaked key can be widely copied
    too. Documents without findings are unchanged. Nulls and duplicate ids are handled as in ``find_secrets``.
    """

    def redact(df: DataFrame) -> DataFrame:
        findings = find_secrets(df, repository).filter(
            F.lit(not keep_examples) | (F.col("verdict") != "example")
        )
        value_spans = findings.groupBy("doc_id").agg(
            F.collect_list("value_span").alias("values")
        )
        merged_spans = value_spans.select(
            "doc_id", union_of(F.col("values")).alias("spans")
        )
        redacted = replace_spans(
            F.col("text").cast("binary"), F.col("spans"), REDACTION_MARKER
        ).cast("string")
        return update_text(
            deduplicate_by_key(df, "doc_id").join(merged_spans, "doc_id", "left"),
            F.isnotnull("spans"),
            redacted,
        )

    return transform_preserving_columns(docs, redact, repository, "n_chars")
