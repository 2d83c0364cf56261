"""Atomic publishing of output tables.

Each table is staged in its own folder, which is not yet visible to readers. Renaming a small manifest
into place then commits all of a job's tables at once::

    <location>/_manifests/00000002.json        the highest number is the current snapshot
    <location>/<table>/<run>/part-*.parquet

A failed job commits no manifest, so readers never see its files. A rerun replaces previous output
by referencing new folders; nothing is overwritten or deleted, so concurrent readers are unaffected.
"""

import json
import logging
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from toolcrib.errors import ConcurrentPublishError, MissingInputError
from toolcrib.session import run_concurrently
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.formats import read_files, write_files
from toolcrib.sources.scratch import get_shared_folder, unique_name

log = logging.getLogger(__name__)

Location = str | PathLike

_PARTITION_COLUMN = "partition"


def _parse_partition(folder: str) -> int | None:
    _, separator, partition_id = folder.rpartition(f"/{_PARTITION_COLUMN}=")
    return int(partition_id) if separator else None


def _is_in_partitions(folder: str, partitions: Collection[int]) -> bool:
    return _parse_partition(folder) in partitions


@dataclass
class StoredTable:
    """A table's file format, schema and data folders, relative to the publication root."""

    file_format: str
    folders: list[str]
    schema: dict


@dataclass
class Manifest:
    """One snapshot of a publication. ``progress`` holds checkpoint state for writers that need to resume."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, int | str] = field(default_factory=dict)


class Publication:
    """A snapshot of the tables published at one location, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._files = HadoopFileSystem(spark)
        self.manifest = self._current_manifest()

    def __contains__(self, table: str) -> bool:
        return table in self.manifest.tables

    def paths(self, table: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return a table's current data folders, optionally pruned to the given partitions."""
        if table not in self:
            raise MissingInputError(
                f"{table} has not been published at {self.location}"
            )
        folders = self.manifest.tables[table].folders
        return [
            f"{self.location}/{folder}"
            for folder in folders
            if partitions is None or _is_in_partitions(folder, partitions)
        ]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        paths = self.paths(table, partitions)
        metadata = self.manifest.tables[table]
        return read_files(
            self.spark,
            paths,
            metadata.file_format,
            StructType.fromJson(metadata.schema),
        )

    @contextmanager
    def draft(self, **progress: int) -> Iterator["Draft"]:
        """Stage writes and commit them atomically when the block exits. Nothing is committed if it raises."""
        draft = Draft(self)
        yield draft
        self._commit(
            Manifest(self.manifest.number + 1, draft.tables, draft.progress | progress)
        )

    def publish(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Publish a single table, replacing its previous contents, and read it back."""
        with self.draft() as draft:
            return draft.write(table, df, file_format)

    def compact(self, table: str) -> None:
        """Compact a table's appended folders into one folder of well-sized files, without changing its rows.

        Single-folder and partitioned tables are skipped. Writer ``progress`` is preserved, so a stream that was
        stopped for compaction resumes where it left off.
        """
        paths = self.paths(table)
        if (
            len(paths) > 1
            and _parse_partition(self.manifest.tables[table].folders[0]) is None
        ):
            self.publish(
                table,
                self.read(table).hint("rebalance"),
                self.manifest.tables[table].file_format,
            )

    def _manifest_path(self, number: int) -> str:
        return f"{self.location}/_manifests/{number:08d}.json"

    def _current_manifest(self) -> Manifest:
        """Load the latest manifest. Numbers are contiguous, so exponential search avoids a full listing."""
        number, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return Manifest()
        payload = json.loads(self._files.read_text(self._manifest_path(number)))
        tables = {
            name: StoredTable(**table) for name, table in payload["tables"].items()
        }
        return Manifest(number, tables, payload["progress"])

    def _commit(self, manifest: Manifest) -> None:
        temp_path = f"{self.location}/_manifests/{unique_name('pending')}"
        self._files.write_text(temp_path, json.dumps(asdict(manifest)))
        if not self._files.rename_if_free(
            temp_path, self._manifest_path(manifest.number)
        ):
            raise ConcurrentPublishError(
                f"{self.location} changed while this job ran; nothing was published"
            )
        self.manifest = manifest
        log.info("published state %d of %s", manifest.number, self.location)


class Draft:
    """The next, uncommitted snapshot of a publication. Tables that are not written carry over unchanged."""

    def __init__(self, target: Publication):
        self.target = target
        self.tables = dict(target.manifest.tables)
        self.progress = dict(target.manifest.progress)
        self._lock = threading.Lock()

    def clear(self, table: str) -> None:
        """Drop a table from the draft, so the next append replaces its previous contents."""
        self.tables.pop(table, None)

    def store(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        append: bool = False,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Replace or append to a table, and return the new folder's path without listing its files."""
        folder = f"{table}/{unique_name('run')}"
        path = f"{self.target.location}/{folder}"
        write_files(df, path, file_format, partition_by)
        with self._lock:
            existing_folders = (
                self.tables[table].folders if append and table in self.tables else []
            )
            self.tables[table] = StoredTable(
                file_format, [*existing_folders, folder], df.schema.jsonValue()
            )
        return path

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        append: bool = False,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``store``, but read back and return the newly written rows."""
        path = self.store(table, df, file_format, append, partition_by)
        return read_files(self.target.spark, [path], file_format, df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
    ) -> None:
        """Replace the given ``partitions`` of a Parquet table with ``df``. Other partitions keep their files."""
        run_folder = f"{table}/{unique_name('run')}"
        location = self.target.location
        partitioned = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        write_files(
            partitioned, f"{location}/{run_folder}", partition_by=[_PARTITION_COLUMN]
        )
        folders = [
            f"{run_folder}/{_PARTITION_COLUMN}={partition_id}"
            for partition_id in sorted(partitions)
        ]
        fs = HadoopFileSystem(self.target.spark)
        written_folders = [
            folder for folder in folders if fs.exists(f"{location}/{folder}")
        ]
        with self._lock:
            existing_folders = (
                self.tables[table].folders if table in self.tables else []
            )
            unchanged_folders = [
                folder
                for folder in existing_folders
                if not _is_in_partitions(folder, partitions)
            ]
            self.tables[table] = StoredTable(
                "parquet", unchanged_folders + written_folders, df.schema.jsonValue()
            )

    def write_all(
        self, tables: Mapping[str, DataFrame], append: bool = False
    ) -> dict[str, DataFrame]:
        """Write multiple Parquet tables concurrently."""
        writes = [
            partial(self.write, table, df, append=append)
            for table, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.target.spark, *writes)))

    def reserve(self, name: str, file_format: str) -> str:
        """Register and return a new path for an artifact with its own writer, such as a fitted model."""
        folder = f"{name}/{unique_name('run')}"
        self.tables[name] = StoredTable(file_format, [folder], {})
        return f"{self.target.location}/{folder}"


def open_output(
    spark: SparkSession, location: Location | None, job_name: str
) -> Publication:
    """Open a job's output at ``location``, defaulting to a new folder named after the job in the shared folder."""
    return Publication(
        spark, location or f"{get_shared_folder(spark)}/{unique_name(job_name)}"
    )
