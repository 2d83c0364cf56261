"""Token ids for batches of texts, with each distinct word encoded only once per worker.

The split pattern of byte-level BPE always starts a new piece after the last letter of a word and at the last blank
before one, and what lies on either side splits the same without the other. Texts can therefore be cut there into
chunks whose ids, put end to end, are exactly the ids of the whole text.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from toolcrib.errors import InvalidOptionError
from toolcrib.llm.ragged import binary_array, to_byte_buffer, to_python_list

CHUNK_CACHE_SIZE = 600_000
MAX_CACHED_CHUNK_LENGTH = 32
CHUNKS_PER_CALL = 512
ENCODING_SUB_BATCH_BYTES = 3 << 20

# The bytes with which a white space character can begin in UTF-8.
_MAY_BEGIN_WHITE_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, which every executor must have. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidOptionError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bounds of the chunks of texts: between texts, and wherever a few bytes prove that a piece ends."""
    cuts = np.zeros(len(data) + 1, bool)
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    cuts[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    blank = (data == 0x20) | (data == 0x0A)
    blank[bounds[bounds > 0] - 1] = False
    blanks = np.flatnonzero(blank)
    last_blanks = blanks[~_MAY_BEGIN_WHITE_SPACE[data[blanks + 1]]]
    cuts[last_blanks] = cuts[last_blanks[data[last_blanks] == 0x0A] + 1] = cuts[
        bounds
    ] = True
    return np.flatnonzero(cuts)


class BatchEncoder:
    """Applies ``encode`` to batches of texts: by remembered chunks if ``by_chunks``, else to each text as a whole."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[Sequence[int]]], by_chunks: bool
    ):
        self._encode = encode
        self._by_chunks = by_chunks
        self._known: dict[bytes, bytes] = {}

    def _serialized_ids(self, chunks: list[bytes]) -> list[bytes]:
        found = list(map(self._known.get, chunks))
        for unknown in batched(
            [at for at, ids in enumerate(found) if ids is None], CHUNKS_PER_CALL
        ):
            for at, ids in zip(
                unknown,
                self._encode([chunks[at].decode(errors="replace") for at in unknown]),
            ):
                found[at] = array("I", ids).tobytes()
                if len(chunks[at]) <= MAX_CACHED_CHUNK_LENGTH:
                    self._known[chunks[at]] = found[at]
        if len(self._known) > CHUNK_CACHE_SIZE:
            # Common words turn up first, so the latest entries are the ones to forget.
            for _ in range(len(self._known) - CHUNK_CACHE_SIZE * 3 // 4):
                self._known.popitem()
        return found

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The unsigned 32-bit ids of the texts, each followed by ``end_id`` if given, and their bounds."""
        data, bounds = to_byte_buffer(texts)
        cuts = chunk_bounds(data, bounds) if self._by_chunks else np.unique(bounds)
        chunks = binary_array(data, cuts).dictionary_encode()
        distinct = pa.array(
            self._serialized_ids(to_python_list(chunks.dictionary)), pa.large_binary()
        )
        encoded, encoded_bounds = to_byte_buffer(distinct.take(chunks.indices))
        ids = encoded.view(np.uint32)
        id_bounds = encoded_bounds[np.searchsorted(cuts, bounds)] // 4
        if end_id is None:
            return ids, id_bounds
        return np.insert(ids, id_bounds[1:], end_id), id_bounds + np.arange(
            len(id_bounds)
        )


@lru_cache(maxsize=1)
def library_encoder(path: str) -> BatchEncoder:
    """The encoder for a file of the ``tokenizers`` library. A special token's string in a text is ordinary text."""
    # A task owns one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = tokenizer.pre_tokenizer
    by_chunks = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def encode(texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    return BatchEncoder(encode, by_chunks)


def max_token_id(path: str) -> int:
    """The greatest id that a file of the ``tokenizers`` library can produce."""
    return max(Tokenizer.from_file(path).get_vocab().values())
