"""Parse sheet cells into a table: detect the header, name the columns, and filter and number the data rows.

Sheet layouts are stored as data rather than as schema, so one query plan handles workbooks with any column
order. A large sheet is never collected into a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.text import (
    clean,
    collapse,
    has_text,
    is_blank,
    null_if_empty,
    string_array,
)
from toolcrib.model.fields import (
    DATA_SHEET,
    OPTIONAL_IMPORTANT_FIELDS,
    REQUIRED_FIELDS,
    SHEET_HEADERS,
)
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import get_block_id, add_group_row_numbers

SHEET_KEY = [VERSION_ID, "sheet_name"]

# Header detection scans this many rows, scoring one point per non-empty cell plus a bonus per known header name.
HEADER_SCAN_ROWS = 25
REQUIRED_NAME_BONUS = 13
IMPORTANT_NAME_BONUS = 3


def header_names(fields: Sequence[str]) -> Column:
    """Return the sheet headers for the given record fields as an array literal."""
    return string_array(SHEET_HEADERS[field] for field in fields)


def sheet_width() -> Column:
    """Return an aggregate expression for the length of a sheet's longest row."""
    return F.coalesce(F.max(F.array_size("cells")), F.lit(0))


def filter_data_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Keep only rows from Data sheets, which contain the prices."""
    return sheet_rows.filter(F.col("sheet_name") == DATA_SHEET)


def extract_cleaned_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its whitespace-collapsed and fully cleaned values."""
    cells = sheet_rows.select(
        *SHEET_KEY, "row_idx", F.posexplode("cells").alias("position", "cell")
    )
    return cells.filter(has_text("cell")).select(
        *SHEET_KEY,
        "row_idx",
        F.expr("position + 1 AS col_idx"),
        collapse("cell").alias("collapsed"),
        clean("cell").alias("cleaned"),
    )


def detect_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's best-scoring header row and its cleaned cells, omitting sheets whose scanned rows are blank."""

    def count_matches(fields: Sequence[str]) -> Column:
        return F.array_size(F.array_intersect("header", header_names(fields)))

    score = (
        F.array_size(F.array_remove("header", ""))
        + REQUIRED_NAME_BONUS * count_matches(REQUIRED_FIELDS)
        + IMPORTANT_NAME_BONUS * count_matches(OPTIONAL_IMPORTANT_FIELDS)
    )
    return (
        sheet_rows.filter(F.col("row_idx") < HEADER_SCAN_ROWS)
        .withColumn("header", F.transform("cells", clean))
        .withColumn("score", score)
        .groupBy(*SHEET_KEY)
        .agg(F.expr("max(struct(score, -row_idx AS earliness, header)) AS best"))
        .filter("best.score > 0")
        .selectExpr(
            *SHEET_KEY, "-best.earliness AS header_row_idx", "best.score", "best.header"
        )
    )


def detect_sheet_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's width and header, defaulting to an empty header in the first row if none is detected."""
    widths = sheet_rows.groupBy(*SHEET_KEY).agg(sheet_width().alias("width"))
    return widths.join(detect_headers(sheet_rows), SHEET_KEY, "left").selectExpr(
        *SHEET_KEY,
        "coalesce(header_row_idx, 0) AS header_row_idx",
        "coalesce(score, 0) AS score",
        "coalesce(header, array()) AS header",
        "width",
    )


def column_names(layouts: DataFrame) -> DataFrame:
    """Name each column after its header, using ``Unnamed Column n`` for blanks and a ``__n`` suffix for duplicates."""
    columns = layouts.filter("width > 0").select(
        *SHEET_KEY, "header", F.expr("explode(sequence(1, width)) AS col_idx")
    )
    base_column_name = F.coalesce(
        null_if_empty(F.expr("get(header, col_idx - 1)")),
        F.expr("'Unnamed Column ' || col_idx"),
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy(*SHEET_KEY, "base").orderBy("col_idx"))
        - 1
    )
    return (
        columns.withColumn("base", base_column_name)
        .withColumn("repeats", duplicate_index)
        .selectExpr(
            *SHEET_KEY,
            "col_idx",
            "IF(repeats = 0, base, base || '__' || repeats) AS column_name",
        )
    )


def extract_data_rows(distinct_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank rows below each Data sheet's header, joined with ``headers``."""
    non_blank_rows = filter_data_sheets(distinct_rows).filter(
        F.exists("cells", lambda cell: ~is_blank(cell))
    )
    rows_with_headers = skew_join(
        non_blank_rows, headers.drop("sheet_name"), VERSION_ID, "left"
    ).fillna({"header_row_idx": 0})
    return rows_with_headers.filter("row_idx > header_row_idx")


def with_source_row_numbers(data_rows: DataFrame) -> DataFrame:
    """Add ``source_row_number``, which skips blank rows below the header, and the 1-based index ``data_row``."""
    numbered_rows = add_group_row_numbers(
        data_rows, VERSION_ID, get_block_id("row_idx"), ["row_idx"], "data_row"
    )
    return numbered_rows.withColumn(
        "source_row_number", F.expr("header_row_idx + 1 + data_row")
    )


def compute_data_extents(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each workbook's number of data rows (``row_count``) and last source row number (``last_row``).

    Duplicate rows are counted once, and no cell is cleaned or shuffled.
    """
    row_count = F.count_distinct("row_idx")
    rows_by_workbook = extract_data_rows(sheet_rows, headers).groupBy(VERSION_ID)
    return rows_by_workbook.agg(
        row_count.alias("row_count"),
        (F.max("header_row_idx") + 1 + row_count).alias("last_row"),
    )


def parse_data_rows(distinct_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return numbered data rows with their cells cleaned and padded to the sheet width."""
    return with_source_row_numbers(extract_data_rows(distinct_rows, layouts)).select(
        VERSION_ID,
        "row_idx",
        "source_row_number",
        F.expr("row_idx + 1 AS physical_row_number"),
        F.transform(
            F.expr("sequence(0, width - 1)"),
            lambda position: clean(F.get("cells", position)),
        ).alias("cells"),
    )


def resolve_field_positions(headers: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Resolve each header to ``positions``: the 0-based index of each field's leftmost column, or -1 if missing."""
    positions = F.transform(
        header_names(fields),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return headers.select(VERSION_ID, "header_row_idx", positions.alias("positions"))


def extract_field_cells(
    field_count: int, transform_cell: Callable[[Column], Column] = clean
) -> Column:
    """Extract a row's cells at its sheet's ``field_count`` field positions, applying ``transform_cell`` to each."""
    return F.transform(
        F.coalesce("positions", F.array_repeat(F.lit(-1), field_count)),
        lambda position: transform_cell(F.get("cells", position)),
    )


def extract_field_rows(
    distinct_rows: DataFrame,
    headers: DataFrame,
    fields: Sequence[str] = tuple(SHEET_HEADERS),
) -> DataFrame:
    """Return data rows with one cleaned column per field. Fields missing from the sheet default to ``''``."""
    data_rows = extract_data_rows(
        distinct_rows, resolve_field_positions(headers, fields)
    )
    return data_rows.withColumn("fields", extract_field_cells(len(fields))).selectExpr(
        VERSION_ID,
        "row_idx",
        "header_row_idx",
        "workbook_path",
        *[f"fields[{position}] AS {field}" for position, field in enumerate(fields)],
    )
