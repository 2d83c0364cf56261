"""Read and write token id shards. The file layout is as follows, with all numbers little-endian::

    frames   one zstandard frame per document: its token ids (2 or 4 bytes each), compressed with the shared dictionary
    index    one entry per document, by ascending id: doc_id, frame offset, frame size, token count (8 bytes each)
    footer   SHA-256 of the dictionary (32 bytes), document count (8), bytes per id (1), magic bytes "TOKZST1"

Once the index is loaded, any document can be read with a single seek and decompressed independently.
"""

import hashlib
import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"TOKZST1"
FOOTER = struct.Struct("<32sQB7s")
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")]
)

# Minimum ratio of total sample size to dictionary size. Below this there is too little data to train on.
_MIN_SAMPLE_RATIO = 2
_MIN_SAMPLES = 16


def train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes on serialized token ids. Very small samples are used as is."""
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) < _MIN_SAMPLE_RATIO * size:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(size, list(samples), k=256, d=6).as_bytes()


class ShardWriter:
    """Writes a shard to a stream. Add documents in ascending id order, then call ``finish``."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, id_bytes: int):
        self._stream = stream
        self._digest = hashlib.sha256(dictionary).digest()
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        self._index = bytearray()
        self._offset = 0

    @property
    def size(self) -> int:
        """Current size of the frames and index, in bytes."""
        return self._offset + len(self._index)

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        frame = self._compressor.compress(token_ids.astype(self._id_type).tobytes())
        self._stream.write(frame)
        self._index += struct.pack(
            "<4q", doc_id, self._offset, len(frame), len(token_ids)
        )
        self._offset += len(frame)

    def finish(self) -> np.ndarray:
        """Write the index and the footer, and return the index."""
        index = np.frombuffer(self._index, INDEX_ENTRY)
        self._stream.write(
            self._index
            + FOOTER.pack(self._digest, len(index), self._id_type.itemsize, MAGIC)
        )
        return index


class ShardReader:
    """An open shard with its ``index``. A file that is cut off or belongs to another dictionary is refused."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes):
        footer_offset = file.size() - FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(FOOTER.size, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("the file is not a complete token shard")
        digest, n_docs, id_bytes, _ = FOOTER.unpack(footer)
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the shard was written with another dictionary")
        index_size = n_docs * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), INDEX_ENTRY
        )
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, doc_slice: slice) -> np.ndarray:
        """Return the concatenated token ids for a contiguous slice of the index, using a single read."""
        offsets = self.index["offset"][doc_slice]
        sizes = self.index["size"][doc_slice]
        frames = memoryview(self._file.read_at(int(sizes.sum()), int(offsets[0])))
        spans = zip((offsets - offsets[0]).tolist(), sizes.tolist())
        content = b"".join(
            self._decompressor.decompress(frames[offset : offset + size])
            for offset, size in spans
        )
        return np.frombuffer(content, self._id_type)
