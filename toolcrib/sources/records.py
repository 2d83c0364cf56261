"""Read item records from a record table or from CSV files that may have been edited manually."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import MissingColumnsError
from toolcrib.functions.text import clean
from toolcrib.model.fields import RECORD_COLUMNS, RECORD_KEYS
from toolcrib.model.schemas import VERSION_ID, find_schema_mismatches
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Tables

# Sentinel version ID for records whose label matches no registered version, or more than one.
UNREGISTERED_VERSION = -1

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_LINE_BITS = 33

_VERSION_FOLDER = re.compile(rf"/{VERSION_ID}=(-?[0-9]+)/")


class InputRecords(NamedTuple):
    """Records with both keys and all 27 columns, plus the names of the columns missing from the input."""

    rows: DataFrame
    missing_columns: list[str]
    column_count: int

    def complete(self) -> DataFrame:
        """Return the rows, or raise ``MissingColumnsError`` if the input was missing any column."""
        if self.missing_columns:
            raise MissingColumnsError("item_records", self.missing_columns)
        return self.rows


def read_records(tables: Tables) -> InputRecords:
    """Read ``item_records`` with every record column as a string, filling missing columns with nulls."""
    raw_df = tables.read_as_stored("item_records")
    columns = [column for column in raw_df.columns if column not in RECORD_KEYS]
    missing = [column for column in RECORD_COLUMNS if column not in columns]
    if set(find_schema_mismatches("item_records", raw_df.dtypes)) == set(missing):
        return InputRecords(tables.read("item_records"), missing, len(columns))
    if "record_id" not in raw_df.columns:
        raw_df = _with_ordered_record_ids(raw_df)
    if VERSION_ID not in raw_df.columns:
        raw_df = _with_version_ids(raw_df, tables)
    return InputRecords(
        materialize(conform_to_schema(raw_df, "item_records"), "records"),
        missing,
        len(columns),
    )


def _with_ordered_record_ids(records: DataFrame) -> DataFrame:
    """Add IDs ordered by version, file name and line. Files are never split, so one task reads each file in order."""
    paths = sorted(
        records.inputFiles(),
        key=lambda path: (list(map(int, _VERSION_FOLDER.findall(path))), path),
    )
    file_numbers = create_local_dataframe(
        records.sparkSession, enumerate(paths), "_file_no bigint, _file string"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_LINE_BITS - 1)
    indexed = skew_join(
        records.withColumns({"_file": F.input_file_name(), "_line": row_index}),
        file_numbers,
        "_file",
        "left",
    )
    return indexed.withColumn(
        "record_id", F.shiftleft("_file_no", _LINE_BITS) + F.col("_line") + 1
    )


def _with_version_ids(records: DataFrame, tables: Tables) -> DataFrame:
    """Look up each record's version ID by its label, for files outside a version partition folder."""
    if "pricebook_versions" not in tables or "pricebook_version" not in records.columns:
        return records.withColumn(VERSION_ID, F.lit(UNREGISTERED_VERSION))
    label = clean("pricebook_version")
    version_lookup = (
        tables.read("pricebook_versions")
        .groupBy(clean("version_name").alias("_label"))
        .agg(F.min(VERSION_ID).alias(VERSION_ID), F.count("*").alias("_namesakes"))
        .filter("_namesakes = 1 AND _label <> ''")
    )
    return skew_join(
        records.withColumn("_label", label), version_lookup, "_label", "left"
    ).fillna({VERSION_ID: UNREGISTERED_VERSION})
