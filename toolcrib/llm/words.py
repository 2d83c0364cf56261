"""Split batches of texts into words. A word is a run of characters other than space and U+0009 to U+000D."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from toolcrib.llm.ragged import (
    binary_array,
    sizes_to_bounds,
    to_byte_buffer,
    to_python_list,
)


class Words(NamedTuple):
    """Dictionary-encoded words: each text is a sequence of ``codes`` that index into the batch's ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary.view(pa.string())).to_numpy()[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. A null text has no words."""
    data, bounds = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = binary_array(
        data[in_word], sizes_to_bounds(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy().astype(np.int64),
        np.searchsorted(starts, bounds),
        encoded.dictionary,
    )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    text_lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in to_python_list(binary_array(*to_byte_buffer(texts)))
    ]
    n_lines = np.array([len(lines) for lines in text_lines], np.int64)
    return n_lines, n_lines - np.array(
        [len(set(lines)) for lines in text_lines], np.int64
    )
