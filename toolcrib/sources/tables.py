"""Locate a job's input tables and read them with their declared schemas."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from toolcrib.errors import MissingInputError
from toolcrib.model.schemas import CURATED_TABLES, VERSION_ID, get_schema_ddl
from toolcrib.session import apply_defaults
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.formats import FORMATS, read_files
from toolcrib.sources.publication import Location, Publication

log = logging.getLogger(__name__)

Source = Location | Sequence[Location]

# Key columns of the tables whose rows may be delivered more than once.
DEDUPLICATION_KEYS = {
    "sheet_rows": [VERSION_ID, "sheet_name", "row_idx"],
    "request_lines": ["line_id"],
}


class TableFiles(NamedTuple):
    paths: list[str]
    file_format: str
    publication: Publication | None = None


class Tables:
    """Resolves tables across one or more locations. The first location containing a table takes precedence.

    A location is either the output of another job or a folder of ``<table>.parquet`` (or ``.json``,
    ``.csv``) entries. Keyword arguments override the file, folder or location of individual tables.
    """

    def __init__(
        self, spark: SparkSession, source: Source, **overrides: Location | None
    ):
        apply_defaults(spark)
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        locations = [source] if isinstance(source, Location) else source
        self._locations = [Publication(spark, location) for location in locations]
        self._overrides = {
            table: Publication(spark, path) for table, path in overrides.items() if path
        }

    def __contains__(self, table: str) -> bool:
        return self._find(table) is not None

    def locate(self, table: str) -> TableFiles:
        """Return a table's files, or raise ``MissingInputError`` if the table is not found."""
        table_files = self._find(table)
        if table_files is None:
            raise MissingInputError(
                f"no {table} at {', '.join(publication.location for publication in self._places(table))}"
            )
        return table_files

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        paths, file_format, _ = self.locate(table)
        return read_files(self.spark, paths, file_format, get_schema_ddl(table))

    def read_if_kept(self, table: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame for a manually curated table that does not exist yet."""
        if table in CURATED_TABLES and table not in self:
            log.warning("found no %s; going on without it", table)
            return create_local_dataframe(self.spark, [], get_schema_ddl(table))
        return self.read(table)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with its published schema, falling back to the schema inferred from its files."""
        paths, file_format, publication = self.locate(table)
        return (
            publication.read(table)
            if publication
            else read_files(self.spark, paths, file_format)
        )

    def read_distinct(self, table: str) -> DataFrame:
        """Read a table and deduplicate redelivered rows by key."""
        return self.read(table).dropDuplicates(DEDUPLICATION_KEYS[table])

    def _places(self, table: str) -> list[Publication]:
        return [self._overrides[table]] if table in self._overrides else self._locations

    def _find(self, table: str) -> TableFiles | None:
        for publication in self._places(table):
            if table in publication:
                return TableFiles(
                    publication.paths(table),
                    publication.manifest.tables[table].file_format,
                    publication,
                )
            for file_format in FORMATS:
                path = f"{publication.location}/{table}.{file_format}"
                if self._files.exists(path):
                    return TableFiles([path], file_format)
        return (
            self._files_at(self._overrides[table].location)
            if table in self._overrides
            else None
        )

    def _files_at(self, path: str) -> TableFiles | None:
        for file_format in FORMATS:
            is_direct_match = path.endswith(f".{file_format}") and self._files.exists(
                path
            )
            if is_direct_match or self._files.matches(f"{path}/*.{file_format}"):
                return TableFiles([path], file_format)
        return None
