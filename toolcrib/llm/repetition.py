"""Quality rules that filter out short or repetitive documents using a word-level suffix array.

Adjacent suffixes with a common prefix form an LCP interval of the suffix array, and each interval is a repeated
substring. The deepest interval containing a suffix is the longest repeat that starts there. Those that cannot be
extended to the left either are the maximal repeats, and the rules limit their total coverage and the longest one.
Each row is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.llm.corpus import transform_preserving_columns
from toolcrib.llm.ragged import (
    sizes_to_bounds,
    to_byte_buffer,
    counts,
    segment_max,
    segment_ids,
    segment_sum,
)
from toolcrib.llm.suffixes import SuffixArray
from toolcrib.llm.tasks import with_computed_columns
from toolcrib.llm.words import Words, line_counts, split_words

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_chars",
    "longest_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds for a document. Fractions are relative to the total number of characters in its words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in a
    repeated trigram. In addition, maximal repeats of ``min_repeat_words`` or more words may together cover at most
    ``max_covered_fraction``, and one occurrence of the longest may cover at most ``max_longest_fraction``.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.35
    max_longest_fraction: float = 0.15


def maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length, in words, of every repeat within a text that no other repeat contains."""
    text_ids = segment_ids(words.bounds)
    num_texts = len(words.bounds) - 1
    alphabet_size = len(words.vocabulary) + 1
    # Give each text a disjoint symbol range so that repeats never match across texts.
    symbols = np.insert(
        text_ids * alphabet_size + words.codes + 1,
        words.bounds[1:],
        np.arange(num_texts) * alphabet_size,
    )
    suffixes = SuffixArray(symbols)
    lcp = np.pad(suffixes.common_prefix(suffixes.order[:-1], suffixes.order[1:]), 1)
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[suffixes.order] = np.maximum(lcp[:-1], lcp[1:])
    lengths = max_lcp[np.arange(len(text_ids)) + text_ids]
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]


def _coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, min_length: int, num_words: int
) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least ``min_length`` words."""
    ends = np.zeros(num_words, np.int64)
    ends[starts] = (starts + lengths) * (lengths >= min_length)
    return np.maximum.accumulate(ends) > np.arange(num_words)


def _measure_repetition(texts: pa.Array, min_repeat_words: int) -> list[np.ndarray]:
    data, byte_bounds = to_byte_buffer(texts)
    words = split_words(texts)
    word_lengths = words.lengths()
    char_offsets = sizes_to_bounds(word_lengths)
    starts, lengths = maximal_repeats(words)
    repeat_chars = (char_offsets[starts + lengths] - char_offsets[starts]) * (
        lengths >= min_repeat_words
    )
    return [
        np.diff(words.bounds),
        np.diff(char_offsets[words.bounds]),
        counts(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), byte_bounds
        ),
        line_counts(texts)[1],
        counts(
            _coverage_mask(starts, lengths, WINDOW_WORDS, len(word_lengths)),
            words.bounds,
        ),
        segment_sum(
            word_lengths
            * _coverage_mask(starts, lengths, min_repeat_words, len(word_lengths)),
            words.bounds,
        ),
        segment_max(repeat_chars, segment_ids(words.bounds)[starts], len(texts)),
    ]


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), keep_text: bool = False
) -> DataFrame:
    """Add the ``MEASURES`` of each row's full ``text``, two fractions, and the ``base_failed`` and ``kept`` flags.

    A null or empty text has no words and fails the base rules. Other columns pass through, including nulls, unless
    overwritten by an output column of the same name. Rows are not deduplicated, and empty input produces empty output.
    A task's memory usage is proportional to its longest text.
    """
    measure = partial(_measure_repetition, min_repeat_words=rules.min_repeat_words)
    metrics = with_computed_columns(
        docs,
        "text",
        measure,
        ", ".join(f"{name} bigint" for name in MEASURES),
        keep_text,
    )
    num_words = F.col("n_words")
    num_chars = F.greatest("word_chars", F.lit(1))
    covered = F.col("covered_chars") / num_chars
    longest = F.col("longest_chars") / num_chars
    base_failed = (num_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * num_words
    )
    passes_rules = (
        ~base_failed
        & (covered <= rules.max_covered_fraction)
        & (longest <= rules.max_longest_fraction)
    )
    return metrics.withColumns(
        {
            "covered_fraction": covered,
            "longest_fraction": longest,
            "base_failed": base_failed,
            "kept": passes_rules,
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition``, preserving all input columns regardless of their names."""
    return transform_preserving_columns(
        docs, lambda df: evaluate_repetition(df, rules, keep_text=True).filter("kept")
    )
