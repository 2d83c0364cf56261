"""Substring and single-edit fuzzy joins, both implemented as equi-joins to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.operators.joins import skew_join

# A pattern's join key (its anchor) is its longest prefix with one of these lengths.
ANCHOR_LENGTHS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 16, 24, 32, 64)


def contains_join(
    patterns: DataFrame,
    pattern_col: str,
    texts: DataFrame,
    text_col: str,
    min_length: int = 1,
) -> DataFrame:
    """Join rows where ``pattern_col`` is a substring of ``text_col`` and has at least ``min_length`` characters.

    Each text is exploded into n-grams of the anchor lengths in use, which is linear in its length. A short pattern
    is its own anchor, so it joins only to true matches; a longer one is verified in full after the join.
    """
    allowed_lengths = sorted(
        {min_length, *(n for n in ANCHOR_LENGTHS if n > min_length)}
    )
    pattern_lengths = (
        patterns.select(F.least(F.length(pattern_col), F.lit(allowed_lengths[-1])))
        .distinct()
        .collect()
    )
    used_lengths = {
        max(n for n in allowed_lengths if n <= length)
        for (length,) in pattern_lengths
        if length >= min_length
    }
    lengths_sql = f"array({', '.join(map(str, sorted(used_lengths) or [min_length]))})"
    anchor = F.expr(
        f"left({pattern_col}, array_max(filter({lengths_sql}, n -> n <= length({pattern_col}))))"
    )
    ngrams = F.expr(
        f"""array_distinct(flatten(transform(filter({lengths_sql}, n -> n <= length({text_col})),
                n -> transform(sequence(1, length({text_col}) - n + 1), at -> substring({text_col}, at, n)))))"""
    )
    pairs = skew_join(
        texts.withColumn("_anchor", F.explode(ngrams)),
        patterns.filter(F.length(pattern_col) >= min_length).withColumn(
            "_anchor", anchor
        ),
        "_anchor",
    )
    return pairs.filter(F.contains(text_col, pattern_col)).drop("_anchor")


def _gap_keys_sql(text_col: str, width: int) -> str:
    """Build SQL for one hash key per wildcard position, replacing a character (``width`` 1) or inserting one (0)."""
    return f"""transform(sequence(0, length({text_col}) - {width}),
                   at -> xxhash64(at, left({text_col}, at) || substring({text_col}, at + 1 + {width})))"""


def _exact_key_sql(text_sql: str) -> str:
    return f"xxhash64(-1, {text_sql})"


def is_one_edit(left: str, right: str) -> Column:
    """Check whether two strings differ by exactly one insertion, deletion, substitution or adjacent transposition."""
    return F.expr(
        f"""levenshtein({left}, {right}, 1) = 1
            OR {left} <> {right} AND exists(sequence(0, length({left}) - 1), at -> {_transposition_sql(left)} = {right})"""
    )


def _transposition_sql(text_col: str) -> str:
    return f"left({text_col}, at) || reverse(substring({text_col}, at + 1, 2)) || substring({text_col}, at + 3)"


def one_edit_join(
    queries: DataFrame, query_col: str, lookup: DataFrame, lookup_col: str
) -> DataFrame:
    """Return the distinct row pairs whose non-empty strings are exactly one edit apart.

    A lookup string is keyed by its exact value and with each character replaced by a wildcard. A query probes with
    every wildcard substitution, wildcard insertion, deletion and adjacent transposition. A key includes the wildcard's
    position, so it matches at most one string per letter of the alphabet, regardless of table size.

    Neither side is broadcast: Spark would estimate its size from the strings, not the dozens of keys each explodes to.
    """
    positions = f"sequence(0, length({query_col}) - 1)"
    deletion = f"left({query_col}, at) || substring({query_col}, at + 2)"
    probe_keys = f"""array_distinct(concat({_gap_keys_sql(query_col, 1)}, {_gap_keys_sql(query_col, 0)},
                     transform({positions}, at -> {_exact_key_sql(deletion)}),
                     transform({positions}, at -> {_exact_key_sql(_transposition_sql(query_col))})))"""
    lookup_keys = (
        f"array_append({_gap_keys_sql(lookup_col, 1)}, {_exact_key_sql(lookup_col)})"
    )
    pairs = queries.withColumn("_key", F.explode(F.expr(probe_keys))).join(
        lookup.withColumn("_key", F.explode(F.expr(lookup_keys))).hint("merge"), "_key"
    )
    return pairs.drop("_key").filter(is_one_edit(query_col, lookup_col)).distinct()
