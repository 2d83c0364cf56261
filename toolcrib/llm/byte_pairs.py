"""Byte-level BPE encoding and decoding. Encoding runs in linear time by backtracking over Aho-Corasick matches.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: encoding just the
pair's bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore takes the longest token compatible with the previous one, and backtracks when there is none. Each prefix has
only one such sequence, so no position is reached twice and no match is tried twice.
"""

import base64
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from toolcrib.llm.ragged import (
    binary_array,
    sizes_to_bounds,
    to_byte_buffer,
    list_array,
)
from toolcrib.llm.tasks import with_computed_columns
from toolcrib.llm.tokenizing import ENCODING_SUB_BATCH_BYTES, BatchEncoder

# Pre-tokenization pattern used to train the 50k byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PAIR_CACHE_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


class BacktrackingEncoder:
    """BPE encoder based on ``ranks``. Bytes are stored as Latin-1 characters because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._merges_into)

    def _merges_into(self, left: str, right: str) -> bool:
        """Return whether merging the bytes of two tokens, lowest rank and leftmost first, reproduces those tokens."""
        parts, ranks = list(left + right), self._ranks
        while merges := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, pos = min(merges)
            parts[pos] += parts.pop(pos + 1)
        return parts == [left, right]

    def _tokens(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        candidates: list[list[str]] = [[] for _ in piece]
        for end_pos, token in self._automaton.iter(piece):
            candidates[end_pos + 1 - len(token)].append(token)
        tokens, pos = [], 0
        while pos < len(piece):
            if not candidates[pos]:
                pos -= len(tokens.pop())
                continue
            longest = candidates[pos].pop()
            if not tokens or self._compatible(tokens[-1], longest):
                tokens.append(longest)
                pos += len(longest)
        return tokens

    def encode(self, text: str) -> list[int]:
        """Encode text into token ids, without special tokens."""
        pieces = (
            match[0].encode().decode("latin-1")
            for match in self._pattern.finditer(text)
        )
        return [self._ranks[token] for piece in pieces for token in self._tokens(piece)]


@lru_cache(maxsize=1)
def _load_encoder(path: str, pattern: str) -> BatchEncoder:
    encoder = BacktrackingEncoder(read_ranks(path), pattern)
    return BatchEncoder(
        partial(map, encoder.encode), by_chunks=pattern == SPLIT_PATTERN
    )


@lru_cache(maxsize=1)
def _load_tokens_by_id(path: str) -> pa.Array:
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _encode_texts(texts: pa.Array, path: str, pattern: str) -> list[pa.Array]:
    ids, bounds = _load_encoder(path, pattern)(texts)
    return [list_array(ids.view(np.int32), bounds)]


def _decode_ids(lists: pa.Array, path: str) -> list[pa.Array]:
    tokens = _load_tokens_by_id(path)
    ids = lists.flatten().fill_null(-1).to_numpy()
    data, bounds = to_byte_buffer(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    return [
        binary_array(
            data, bounds[sizes_to_bounds(lists.value_lengths().fill_null(0).to_numpy())]
        )
    ]


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``, without truncation. Requires no shuffle.

    Null or empty text yields an empty array. Other columns pass through, including nulls, but an existing ``ids``
    column is overwritten. Duplicate rows are each encoded, and empty input yields empty output. Runtime is linear
    even for a single very long word. Letter classification follows the Unicode version of the installed ``regex``
    package, so recently assigned characters may split differently than in an older tokenizer.
    """
    encode_batch = partial(_encode_texts, path=ranks_path, pattern=pattern)
    return with_computed_columns(
        docs, "text", encode_batch, "ids array<int>", budget=ENCODING_SUB_BATCH_BYTES
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the ``ids`` column with its ``decoded`` bytes, overwriting any existing ``decoded`` column.

    A null array is treated as empty. Null and out-of-vocabulary ids, such as special tokens, are skipped.
    """
    return with_computed_columns(
        df, "ids", partial(_decode_ids, path=ranks_path), "decoded binary"
    )
