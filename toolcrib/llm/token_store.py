"""Store a corpus as compressed token ids with random access to individual documents.

Short documents compress poorly on their own, so all share one zstandard dictionary. A store is a publication with
the directory ``token_files`` (the dictionary and the shards, see ``token_shards``) and the table ``token_shards``,
an ordered shard manifest. Each task attempt writes its own files, and the manifest lists only those of the attempt
that Spark accepts, so partial output from a lost executor is never visible to readers.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.llm.corpus import deterministic_sample, save, texts_by_id
from toolcrib.llm.ragged import binary_array, sizes_to_bounds, slice_by_size
from toolcrib.llm.tasks import (
    SUB_BATCH_BYTES,
    Batches,
    split_batches,
    map_batches,
    with_computed_columns,
)
from toolcrib.llm.token_shards import ShardReader, ShardWriter, train_dictionary
from toolcrib.llm.tokenizing import (
    ENCODING_SUB_BATCH_BYTES,
    max_token_id,
    library_encoder,
)
from toolcrib.operators.numbering import add_running_totals
from toolcrib.session import get_shuffle_partitions
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.publication import Publication

FILES = "token_files"
SHARDS = "token_shards"
DICTIONARY = "dictionary.zstd"

_SHARD_SCHEMA = "shard bigint, file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, stored_bytes bigint, ids binary"
)


@dataclass(frozen=True)
class StoreLayout:
    """Size settings for a token store. They affect storage size, never the stored token ids.

    The dictionary is trained on at most ``sample_documents`` whole texts of up to ``sample_text_bytes`` each.
    """

    shard_bytes: int = 256 << 20
    dictionary_bytes: int = 64 << 10
    sample_documents: int = 2000
    sample_text_bytes: int = 8 << 10


def _serialize_ids(
    texts: pa.Array, tokenizer_path: str, end_id: int, id_bytes: int
) -> list[pa.Array]:
    ids, bounds = library_encoder(tokenizer_path)(texts, end_id)
    return [binary_array(ids.astype(f"<u{id_bytes}"), bounds)]


def _open_store(uri: str) -> tuple[FileSystem, str, bytes]:
    fs, directory = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{directory}/{DICTIONARY}") as file:
        return fs, directory, file.read()


def _encode_documents(
    batches: Batches, tokenizer_path: str, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in split_batches(batches, "text", ENCODING_SUB_BATCH_BYTES):
        ids, bounds = library_encoder(tokenizer_path)(batch["text"], end_id)
        yield from zip(batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))


def _write_shards(
    batches: Batches,
    uri: str,
    tokenizer_path: str,
    end_id: int,
    id_bytes: int,
    shard_bytes: int,
) -> Iterator[list]:
    """Write one partition's sorted documents to shards and yield a manifest row for each shard."""
    task = TaskContext.get()
    fs, directory, dictionary = _open_store(uri)
    documents = _encode_documents(batches, tokenizer_path, end_id)
    for shard_number, first_doc in zip(count(), documents):
        file_name = f"shard-{task.partitionId():07d}-{shard_number:05d}-attempt-{task.taskAttemptId()}.tokens"
        with fs.open_output_stream(
            f"{directory}/{file_name}", buffer_size=SUB_BATCH_BYTES
        ) as stream:
            writer = ShardWriter(stream, dictionary, id_bytes)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                if writer.size >= shard_bytes:
                    break
            index = writer.finish()
        shard_id = (task.partitionId() << 32) + shard_number
        yield [
            [shard_id],
            [file_name],
            [index["doc_id"][0]],
            [index["doc_id"][-1]],
            [index["n_tokens"].sum()],
        ]


def write_token_store(
    docs: DataFrame,
    target: Publication,
    tokenizer_path: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenize each full text, append ``end_id``, and publish the token ids in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``, and a document is never split across shards. Rows with a null
    ``doc_id`` are dropped, duplicate ids keep the text that sorts last, and other columns are ignored. Empty input
    produces a store with no shards. PyArrow must be able to access the target's file system.
    """
    texts = texts_by_id(docs)
    fs = HadoopFileSystem(docs.sparkSession)
    id_bytes = 2 if max(max_token_id(tokenizer_path), end_id) < 1 << 16 else 4
    encoding_options = {
        "tokenizer_path": tokenizer_path,
        "end_id": end_id,
        "id_bytes": id_bytes,
    }
    sample = deterministic_sample(
        texts.filter(F.octet_length("text") <= layout.sample_text_bytes),
        layout.sample_documents,
    )
    serialized = with_computed_columns(
        sample, "text", partial(_serialize_ids, **encoding_options), "ids binary"
    )
    dictionary = train_dictionary(
        [bytes(row.ids) for row in serialized.collect()], layout.dictionary_bytes
    )
    with target.draft() as draft:
        directory = draft.reserve(FILES, "tokens")
        fs.write_bytes(f"{directory}/{DICTIONARY}", dictionary)
        write = partial(
            _write_shards,
            uri=fs.uri(directory),
            shard_bytes=layout.shard_bytes,
            **encoding_options,
        )
        shards = save(
            map_batches(texts.orderBy("doc_id"), write, _SHARD_SCHEMA), "shards"
        )
        with_totals = add_running_totals(shards, "shard", {"start": F.col("n_tokens")})
        draft.write(
            SHARDS, with_totals.withColumn("start", F.col("start") - F.col("n_tokens"))
        )


def _read_shards(
    batches: Batches, uri: str, wanted: np.ndarray | None
) -> Iterator[list]:
    fs, directory, dictionary = _open_store(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not np.any(
            (wanted >= shard["first_doc_id"]) & (wanted <= shard["last_doc_id"])
        ):
            continue
        with fs.open_input_file(f"{directory}/{shard['file']}") as file:
            reader = ShardReader(file, dictionary)
            doc_ids, lengths, sizes = (
                reader.index[name] for name in ("doc_id", "n_tokens", "size")
            )
            starts = shard["start"] + sizes_to_bounds(lengths)
            if wanted is None:
                doc_slices = slice_by_size(lengths, SUB_BATCH_BYTES)
            else:
                doc_slices = (
                    slice(i, i + 1) for i in np.flatnonzero(np.isin(doc_ids, wanted))
                )
            for doc_slice in doc_slices:
                ids = binary_array(
                    reader.read(doc_slice).astype("<u4"),
                    sizes_to_bounds(lengths[doc_slice]),
                )
                yield [
                    doc_ids[doc_slice],
                    starts[doc_slice],
                    lengths[doc_slice],
                    sizes[doc_slice],
                    ids,
                ]


def read_token_store(
    store: Publication, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents. If ``doc_ids`` is given, only those documents' frames are read.

    Each row has ``doc_id``, ``start`` (its token offset in the store), ``n_tokens``, ``stored_bytes`` and
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    requested_ids = None if doc_ids is None else np.array(list(doc_ids), np.int64)
    read = partial(
        _read_shards,
        uri=HadoopFileSystem(store.spark).uri(store.paths(FILES)[0]),
        wanted=requested_ids,
    )
    shards = store.read(SHARDS).repartitionByRange(
        get_shuffle_partitions(store.spark), "shard"
    )
    return map_batches(shards, read, _DOCUMENT_SCHEMA)
