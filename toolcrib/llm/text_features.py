"""Document-level text quality features for any language with space-delimited words."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from toolcrib.llm.ragged import (
    sizes_to_bounds,
    counts,
    segment_max,
    segment_ids,
    to_python_list,
    run_bounds,
    segment_sum,
)
from toolcrib.llm.words import Words, line_counts, split_words

# Character classes, defined by Unicode category prefix. Each character is assigned to the first matching class.
CHARACTER_CLASSES = {
    "upper_case_share": ("Lu", "Lt"),
    "other_letter_share": ("L", "M"),
    "digit_share": ("N",),
    "punctuation_share": ("P",),
    "symbol_share": ("S",),
    "blank_share": ("Z", "C"),
}
WORD_FEATURES = (
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "words_per_line",
    "repeated_line_share",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)

SHORT_WORD_LENGTH = 3


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""

    @cache
    def get_class_index(category: str) -> int:
        return next(
            i
            for i, prefixes in enumerate(CHARACTER_CLASSES.values())
            if category.startswith(prefixes)
        )

    return np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )


def _compute_character_shares(texts: pa.Array) -> np.ndarray:
    decoded = [
        text.decode(errors="replace")
        for text in to_python_list(texts.cast(pa.binary()).fill_null(b""))
    ]
    lengths = np.array([len(text) for text in decoded])
    n_classes = len(CHARACTER_CLASSES)
    classes = _build_char_class_table().take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    histogram = np.bincount(
        segment_ids(sizes_to_bounds(lengths)) * n_classes + classes,
        minlength=len(texts) * n_classes,
    )
    return histogram.reshape(-1, n_classes) / np.maximum(lengths, 1)[:, None]


def _compute_word_stats(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word count, highest word frequency and distinct bigram count for each text."""
    n_texts = len(words.bounds) - 1
    radix = len(words.vocabulary) + 1
    word_keys = segment_ids(words.bounds) * radix + words.codes
    prev_codes = np.roll(words.codes + 1, 1)
    prev_codes[words.bounds[words.bounds < len(prev_codes)]] = 0
    bigram_keys = np.sort(word_keys * radix + prev_codes)
    sorted_word_keys = bigram_keys // radix
    runs = run_bounds(sorted_word_keys)
    max_word_freq = segment_max(
        np.diff(runs), sorted_word_keys[runs[:-1]] // radix, n_texts
    )
    distinct_words = np.diff(np.searchsorted(runs, words.bounds))
    distinct_bigrams = np.diff(np.searchsorted(run_bounds(bigram_keys), words.bounds))
    return distinct_words, max_word_freq, distinct_bigrams


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and ``FEATURES`` as columns. Null or empty texts get all zeros."""
    words = split_words(texts)
    text_ids = segment_ids(words.bounds)
    lengths = words.lengths()
    n_words = np.diff(words.bounds)
    distinct_words, max_word_freq, distinct_bigrams = _compute_word_stats(words)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    n_lines, n_repeated_lines = line_counts(texts)
    per_word = 1 / np.maximum(n_words, 1)
    per_line = 1 / np.maximum(n_lines, 1)
    columns = {
        "n_words": n_words,
        "mean_word_length": segment_sum(lengths, words.bounds) * per_word,
        "longest_word": segment_max(lengths.astype(np.int64), text_ids, len(texts)),
        "short_word_share": counts(lengths <= SHORT_WORD_LENGTH, words.bounds)
        * per_word,
        "distinct_word_share": distinct_words * per_word,
        "commonest_word_share": max_word_freq * per_word,
        "doubled_word_share": counts(repeats_previous, words.bounds) * per_word,
        "distinct_pair_share": distinct_bigrams * per_word,
        "words_per_line": n_words * per_line,
        "repeated_line_share": n_repeated_lines * per_line,
    }
    return np.column_stack(
        [_compute_character_shares(texts), *[columns[name] for name in WORD_FEATURES]]
    )
