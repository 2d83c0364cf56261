"""Readers and writers for table and report file formats, with options that preserve text values."""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from toolcrib.sources import line_files
from toolcrib.sources.files import HadoopFileSystem

cloudpickle.register_pickle_by_value(line_files)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Multiline CSV files are not splittable, so limit the number of rows per file.
CSV_ROWS_PER_FILE = 250_000

# Inch marks are quote characters. Escape them by doubling, as spreadsheets do, and treat backslashes as literals.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# On a local or mounted disk, Hadoop writes a hidden checksum file next to each file. That doubles the file count and
# makes a CSV file unreadable after a manual edit.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**_CSV_DIALECT, "multiLine": True},
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "csv": {
        **_CSV_DIALECT,
        **_NO_CHECKSUM_FILES,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    },
}
FORMATS = tuple(_READ_OPTIONS)

# Spark's placeholder for null in a partition folder name.
_NULL_IN_NAME = "__HIVE_DEFAULT_PARTITION__"


def _encode_csv_line(values: Sequence[Column]) -> Column:
    return F.concat(
        F.to_csv(F.struct(*values), _WRITE_OPTIONS["csv"]), F.lit("\n")
    ).cast("binary")


def _write_csv_subfolders(
    df: DataFrame, folder: Path, partition_by: Sequence[str]
) -> None:
    """Write partitioned CSV to a local or mounted disk in Spark's layout, without its per-partition overhead.

    On such disks Hadoop may spawn a ``chmod`` process for every file and folder, and then renames the folders
    sequentially. With many small partitions, that takes longer than writing the data.
    """
    data_columns = [name for name in df.columns if name not in partition_by]
    path_segments = [
        F.concat(F.lit(f"{key}="), F.nvl(df[key].cast("string"), F.lit(_NULL_IN_NAME)))
        for key in partition_by
    ]
    lines = df.select(
        F.concat_ws("/", *path_segments),
        _encode_csv_line([df[name] for name in data_columns]),
    ).toDF("subfolder", "line")
    header = (
        df.sparkSession.range(1, numPartitions=1)
        .select(_encode_csv_line([F.lit(name) for name in data_columns]))
        .first()[0]
    )
    write_partition = partial(
        line_files.write_lines,
        folder=str(folder),
        header=header,
        lines_per_file=CSV_ROWS_PER_FILE,
    )
    folder.mkdir(parents=True)
    lines.mapInArrow(write_partition, "nothing int").collect()
    (folder / "_SUCCESS").touch()


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame to a new folder. JSON output is newline-delimited; CSV output is spreadsheet-compatible.

    The ``partition_by`` columns must come last, and are stored in partition folder names instead of in the files.
    For partitioned CSV, rows must be sorted by those columns and then by a key.
    """
    if file_format == "csv":
        # Every file starts with the header, so prefix the first column name with the byte-order mark.
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        has_integer_partitions = partition_by and all(
            isinstance(df.schema[key].dataType, IntegralType) for key in partition_by
        )
        if has_integer_partitions and (
            folder := HadoopFileSystem(df.sparkSession).local_path(path)
        ):
            return _write_csv_subfolders(df, Path(folder), partition_by)
    df.write.save(
        path,
        file_format,
        partitionBy=list(partition_by) or None,
        **_WRITE_OPTIONS[file_format],
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read files with ``schema``, or infer it if omitted. CSV headers must match the schema.

    In external CSV files with CRLF line endings, a CRLF inside a value is read as LF.
    """
    reader = spark.read.options(
        **_READ_OPTIONS[file_format], enforceSchema=False
    ).format(file_format)
    return (reader if schema is None else reader.schema(schema)).load(list(paths))


def stream_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Read existing and newly arriving files in a folder as a stream."""
    reader = spark.readStream.options(
        **_READ_OPTIONS[file_format], enforceSchema=False
    ).format(file_format)
    return (
        reader.schema(schema).option("maxFilesPerTrigger", files_per_batch).load(folder)
    )
