"""Decode the cells of unzipped workbooks to strings. Rows are decoded independently to parallelize large workbooks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.binding import let
from toolcrib.operators.joins import skew_join
from toolcrib.session import get_shuffle_partitions

MAX_COLUMNS = 16_384
MAX_DOUBLE_DIGITS = 309

# Excel's built-in date and time format IDs, and the maximum date it can display.
DATE_FORMAT_IDS = [*range(14, 23), *range(45, 48)]
MAX_DATE = "9999-12-31"
FORMAT_LITERAL_PATTERN = r'".*?"|[\\_*].|\[.*?]'

_TEXT_SCHEMA = "t array<string>, r array<struct<t array<string>>>"
_ROW_SCHEMA = f"c array<struct<_r string, _t string, _s string, v string, `is` struct<{_TEXT_SCHEMA}>>>"
_ROW_KEY = ["file_id", "serial"]
_ROW_LOCATION_COLUMNS = ["sheet_name", "sheet_state", "row_idx"]


def _parse_fragments(fragments: DataFrame, kind: str, schema: str) -> DataFrame:
    """Parse the ``xml`` column of fragments of the given ``kind``. Parse failures populate ``xml._corrupt``."""
    options = {
        "ignoreNamespace": "true",
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "_corrupt",
    }
    repartitioned = fragments.filter(F.col("kind") == kind).repartition(
        get_shuffle_partitions(fragments.sparkSession), *_ROW_KEY
    )
    return repartitioned.withColumn(
        "xml", F.from_xml("xml", f"{schema}, _corrupt string", options)
    )


def _extract_text(element: Column) -> Column:
    """Extract plain or rich text, excluding phonetic hints."""
    return F.concat_ws(
        "",
        element["t"],
        F.transform(element["r"], lambda run: F.concat_ws("", run["t"])),
    )


def _parse_styles(fragments: DataFrame) -> DataFrame:
    """Flag each ``style`` whose format has a date or time token outside literals. The flag is null if malformed."""
    format_codes = _parse_fragments(
        fragments, "numFmt", "_numFmtId string, _formatCode string"
    )
    format_codes = format_codes.groupBy(
        "file_id", F.expr("try_cast(xml._numFmtId AS bigint) AS format_id")
    ).agg(F.expr("max_by(coalesce(xml._formatCode, ''), position) AS code"))
    styles = _parse_fragments(fragments, "xf", "_numFmtId string").selectExpr(
        "file_id",
        "position AS style",
        "try_cast(coalesce(xml._numFmtId, '0') AS bigint) AS format_id",
    )
    has_date_token = F.regexp_replace("code", FORMAT_LITERAL_PATTERN, "").rlike(
        "(?i)[dmyhs]"
    )
    is_date = F.coalesce(has_date_token, F.col("format_id").isin(DATE_FORMAT_IDS))
    return styles.join(format_codes, ["file_id", "format_id"], "left").select(
        "file_id", "style", is_date.alias("is_date")
    )


def _format_large_integer(magnitude: Column) -> Column:
    """Format a double that overflows bigint exactly, by doubling its leading bits' digits once per remaining bit."""

    def double_digits(digits: Column, _bit: Column) -> Column:
        return F.transform(
            digits,
            lambda digit, i: digit * 2 % 10
            + F.when(F.get(digits, i + 1) > 4, 1).otherwise(0),
        )

    shift = F.floor(F.log2(magnitude)) - 60
    leading = F.lpad(
        (magnitude / F.pow(2.0, shift)).cast("bigint").cast("string"),
        MAX_DOUBLE_DIGITS,
        "0",
    )
    digits = F.aggregate(
        F.sequence(F.lit(1), shift),
        F.split(leading, "").cast("array<int>"),
        double_digits,
    )
    return F.regexp_replace(F.array_join(digits.cast("array<string>"), ""), "^0+", "")


def _format_decimal(magnitude: Column) -> Column:
    """Format ``magnitude`` as the shortest round-trip decimal with no exponent, which a cast does not guarantee."""

    def keep_shortest(acc: Column, precision: Column) -> Column:
        rounded = F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), magnitude
        )
        return F.coalesce(
            acc,
            let(rounded, lambda text: F.when(text.cast("double") == magnitude, text)),
        )

    def to_plain_notation(scientific: Column) -> Column:
        digits = F.regexp_replace(scientific, r"\.|e.*", "")
        exponent = F.substring_index(scientific, "e", -1).cast("int")
        below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        return F.when(exponent < 0, below_one).otherwise(
            F.overlay(digits, F.lit("."), exponent + 2, 0)
        )

    return let(
        F.aggregate(
            F.sequence(F.lit(0), F.lit(16)), F.lit(None).cast("string"), keep_shortest
        ),
        to_plain_notation,
    )


def _format_numeric_cell(value: Column) -> Column:
    # Excel treats 1900 as a leap year, so serial day 60 is the nonexistent 29 February 1900.
    epoch = (
        F.when(F.col("from_1904"), "1904-01-01")
        .when(value < 60, "1899-12-31")
        .otherwise("1899-12-30")
    )
    timestamp = epoch.cast("timestamp_ntz") + F.rint(value * 86_400).cast(
        "bigint"
    ) * F.expr("INTERVAL 1 SECOND")
    magnitude = F.abs(value)
    sign = F.when(value < 0, "-").otherwise("")
    return (
        F.when(
            F.col("is_date") & value.between(0, F.datediff(F.lit(MAX_DATE), epoch)),
            timestamp.cast("string"),
        )
        .when(F.isnan(value) | (magnitude == float("inf")), value.cast("string"))
        .when(
            magnitude != F.rint(magnitude), F.concat(sign, _format_decimal(magnitude))
        )
        .when(magnitude < 2.0**63, value.cast("bigint").cast("string"))
        .when(value.isNotNull(), F.concat(sign, _format_large_integer(magnitude)))
    )


def _extract_cells(fragments: DataFrame) -> DataFrame:
    """Explode rows into each ``cell`` and its 1-based ``column``. A cell with no reference follows the previous one."""
    rows = _parse_fragments(fragments, "row", _ROW_SCHEMA).withColumnRenamed(
        "position", "row_idx"
    )
    cells = rows.selectExpr(
        *_ROW_KEY,
        *_ROW_LOCATION_COLUMNS,
        "from_1904",
        "xml._corrupt",
        "posexplode_outer(xml.c) AS (at, cell)",
    )
    letters = F.upper(F.regexp_replace("cell._r", "[0-9]+$", ""))
    column_number = F.aggregate(
        F.split(letters, ""),
        F.lit(0),
        lambda acc, letter: acc * 26 + F.ascii(letter) - 64,
    )
    explicit_column = F.when(letters.rlike(r"^[A-Z]{1,3}\z"), column_number).when(
        letters != "", MAX_COLUMNS + 1
    )
    offset = F.last(explicit_column - F.col("at"), ignorenulls=True).over(
        Window.partitionBy(*_ROW_KEY).orderBy("at")
    )
    return cells.withColumn("column", F.col("at") + F.coalesce(offset, F.lit(1)))


def _with_cell_values(cells: DataFrame, fragments: DataFrame) -> DataFrame:
    """Add each cell's ``value``, which is '' for an empty cell and null for one that cannot be decoded."""
    raw_value = F.col("cell.v")
    cell_type = F.coalesce("cell._t", F.lit("n"))
    text = F.when(F.isnull("xml._corrupt"), _extract_text(F.col("xml")))
    shared_strings = _parse_fragments(fragments, "si", _TEXT_SCHEMA).select(
        "file_id", F.col("position").alias("text_id"), text.alias("text")
    )
    text_id = F.when(cell_type == "s", raw_value.try_cast("bigint"))
    style = F.coalesce("cell._s", F.lit("0")).try_cast("bigint")
    cells = skew_join(
        cells.withColumns({"text_id": text_id, "style": style}),
        shared_strings,
        ["file_id", "text_id"],
        "left",
    )
    styles = (
        _parse_styles(fragments)
        .filter("is_date IS NOT false")
        .withColumn("is_malformed", F.isnull("is_date"))
    )
    value = (
        F.when(F.col("cell.is").isNotNull(), _extract_text(F.col("cell.is")))
        .when(raw_value.isNull() | (raw_value == "") | (cell_type == "e"), "")
        .when(cell_type == "s", F.col("text"))
        .when(
            cell_type == "b",
            F.when(raw_value.isin("1", "true"), "True").otherwise("False"),
        )
        .when(
            cell_type == "d",
            F.substring_index(
                raw_value.try_cast("timestamp_ntz").cast("string"), ".", 1
            ),
        )
        .when(cell_type != "n", raw_value)
        .when(
            F.expr("style IS NOT NULL AND is_malformed IS NOT true"),
            let(raw_value.try_cast("double"), _format_numeric_cell),
        )
    )
    return skew_join(cells, styles, ["file_id", "style"], "left").withColumn(
        "value", value
    )


def _to_dense_array(sorted_cells: Column) -> Column:
    """Convert sorted cells to a value array from column A, with nulls in gaps. Duplicate columns keep the last cell."""

    def fill_gaps(cells: Column) -> Column:
        def pad_with_nulls(cell: Column, i: Column) -> Column:
            gap = (
                cell["column"] - F.coalesce(F.get(cells, i - 1)["column"], F.lit(0)) - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("string"), gap), F.array(cell["value"])
            )

        return F.flatten(F.transform(cells, pad_with_nulls))

    deduplicated = F.filter(
        sorted_cells,
        lambda cell, i: ~cell["column"].eqNullSafe(
            F.get(sorted_cells, i + 1)["column"]
        ),
    )
    return let(deduplicated, fill_gaps)


def decode_rows(fragments: DataFrame) -> DataFrame:
    """Decode the non-empty rows in ``fragments`` (see ``xlsx.unzip_workbooks``) to ``cells`` or a ``problem``."""
    error = F.expr(
        f"""CASE WHEN _corrupt IS NOT NULL THEN 'malformed XML'
                 WHEN `column` > {MAX_COLUMNS} THEN concat_ws(' ', 'no such cell', cell._r)
                 WHEN value IS NULL THEN concat_ws(' ', 'unreadable value', cell.v) END"""
    )
    non_empty_cell = F.when(F.col("value") != "", F.struct("column", "at", "value"))
    cells = _with_cell_values(_extract_cells(fragments), fragments)
    rows = cells.groupBy(*_ROW_KEY, *_ROW_LOCATION_COLUMNS).agg(
        F.min(error).alias("problem"),
        F.sort_array(F.collect_list(non_empty_cell)).alias("filled"),
    )
    error_with_location = F.expr(
        "concat(problem, ' in row ', row_idx + 1, ' of ', sheet_name) AS problem"
    )
    return rows.filter("problem IS NOT NULL OR size(filled) > 0").select(
        "file_id",
        error_with_location,
        *_ROW_LOCATION_COLUMNS,
        _to_dense_array(F.col("filled")).alias("cells"),
    )
