"""Read, checksum and decode workbook files. Each file is unzipped by a single task and decoded in parallel."""

from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.errors import MissingInputError
from toolcrib.functions.text import base_name
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.session import get_shuffle_partitions
from toolcrib.sources import xlsx
from toolcrib.sources.cells import decode_rows
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.publication import Location
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Tables

cloudpickle.register_pickle_by_value(xlsx)

NAME = "source_workbook_name"
HASH = "source_file_hash"
WORKBOOK_NAME_PATTERN = r"(?i)\.xls[xm]\z"


def _with_name_and_hash(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {NAME: base_name("workbook_path"), HASH: F.sha2("content", 256)}
    )


def _files_at(spark: SparkSession, location: Location) -> DataFrame:
    files = spark.read.load(str(location), "binaryFile").selectExpr(
        "xxhash64(path) AS file_id",
        "path AS workbook_path",
        "convert_timezone('UTC', modificationTime) AS received_at",
        "content",
    )
    return _with_name_and_hash(conform_to_schema(files, "workbook_files"))


def read_workbook_files(tables: Tables, location: Location | None = None) -> DataFrame:
    """Read ``workbook_files``, or the file or folder at ``location`` in that schema, adding names and SHA-256."""
    if location is None:
        return _with_name_and_hash(tables.read("workbook_files"))
    if not HadoopFileSystem(tables.spark).exists(str(location)):
        raise MissingInputError(f"no workbooks at {location}")
    return _files_at(tables.spark, location)


def compute_file_hashes(spark: SparkSession, folder: Location | None) -> DataFrame:
    """Return the name and SHA-256 of each workbook in ``folder``, or no rows if it is unset or missing."""
    if folder is None or not HadoopFileSystem(spark).exists(str(folder)):
        return create_local_dataframe(spark, [], f"{NAME} string, {HASH} string")
    return (
        _files_at(spark, folder)
        .filter(F.col(NAME).rlike(WORKBOOK_NAME_PATTERN))
        .select(NAME, HASH)
    )


class DecodeResult(NamedTuple):
    """The ``sheet_rows`` of files that decoded without errors, and each failed file's ``file_id`` and ``problem``."""

    sheet_rows: DataFrame
    problems: DataFrame


def decode_for_versions(files: DataFrame, versions: DataFrame) -> DecodeResult:
    """Decode the files that ``versions`` reference by ``file_id``. A file shared by versions is decoded only once."""
    referenced_files = files.join(
        versions.select("file_id").distinct(), "file_id", "left_semi"
    )
    is_workbook = F.col(NAME).rlike(WORKBOOK_NAME_PATTERN)
    contents = referenced_files.filter(is_workbook).select("file_id", "content")
    repartitioned = contents.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id"
    )
    fragments = materialize(
        repartitioned.mapInArrow(xlsx.unzip_workbooks, xlsx.FRAGMENT_SCHEMA),
        "workbook-fragments",
    )
    decoded = materialize(decode_rows(fragments), "decoded-rows")
    errors = fragments.select("file_id", "problem").union(
        decoded.select("file_id", "problem")
    )
    corrupt_files = (
        errors.filter("problem IS NOT NULL")
        .groupBy("file_id")
        .agg(F.min("problem").alias("problem"))
    )
    valid_versions = versions.select(VERSION_ID, "file_id", "workbook_path").join(
        corrupt_files, "file_id", "left_anti"
    )
    unsupported_files = referenced_files.filter(~is_workbook).select(
        "file_id", F.lit("the name ends in neither .xlsx nor .xlsm")
    )
    return DecodeResult(
        conform_to_schema(skew_join(decoded, valid_versions, "file_id"), "sheet_rows"),
        corrupt_files.union(unsupported_files),
    )
