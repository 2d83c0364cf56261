"""Tests for decoding workbook cells on Spark. All files, including the corrupt ones, are synthetic."""

import random
from decimal import Decimal
from io import BytesIO

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.excel import build_rows_xml, build_workbook
from toolcrib.sources import cells, xlsx
from toolcrib.sources.scratch import materialize


def create_fragments_df(spark, *sheets: str):
    files = [
        {"file_id": file_id, "content": build_workbook({"Data": rows_xml})}
        for file_id, rows_xml in enumerate(sheets)
    ]
    fragments_table = pa.Table.from_batches(
        xlsx.unzip_workbooks([pa.RecordBatch.from_pylist(files)])
    )
    return materialize(spark.createDataFrame(fragments_table), "fragments")


def decoded(spark, *sheets: str) -> list:
    return (
        cells.decode_rows(create_fragments_df(spark, *sheets))
        .orderBy("file_id", "row_idx")
        .collect()
    )


def test_workbook_is_unzipped_to_raw_xml_and_decoded_across_partitions(spark):
    row_xml = '<row><c t="s"><v>1</v></c><c r="C1" s="1"><v>45361.1</v></c></row>'
    fragments_df = create_fragments_df(spark, row_xml * 3000)
    assert [
        fragment.xml for fragment in fragments_df.filter("kind = 'row'").collect()
    ] == [row_xml] * 3000
    assert (
        cells._extract_cells(fragments_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    actual = cells.decode_rows(fragments_df).select("row_idx", "cells").collect()
    assert sorted(actual) == [
        (row_idx, ["007", None, "2024-03-10 02:24:00"]) for row_idx in range(3000)
    ]


def test_numbers_decode_to_integer_or_shortest_decimal_strings(spark):
    rng = random.Random(0)
    numbers = [
        -0.0,
        0.1 + 0.2,
        1e23,
        -2e23,
        1.7976931348623157e308,
        *(2.0**power for power in range(-70, 70)),
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-20, 25) for _ in range(3000)]
    actual = decoded(
        spark, "".join(f"<row><c><v>{number:.17E}</v></c></row>" for number in numbers)
    )
    expected = [
        str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")
        for number in numbers
    ]
    assert [row.cells[0] for row in actual] == expected


def test_text_cells_are_preserved_verbatim(spark):
    expected_by_xml = {
        " ": " ",
        " a\n": " a\n",
        "&lt;b&gt; &amp;&#13;": "<b> &\r",
        "a<![CDATA[</row>]]>": "a</row>",
        "": None,
    }
    rich_text_xml = '<c><is> <r><t>a</t></r> <r><rPr><b/></rPr><t xml:space="preserve"> </t></r><r><t/></r> </is></c>'
    other_cells_xml = '<c t="str"><v> null </v></c> <c t="d"><v>2024-03-10T02:30:00.5Z</v></c><c><v>1</v></c>'
    rows_xml = f'{build_rows_xml([*expected_by_xml, "007"])}<row/><!-- <row> --><row>{rich_text_xml}{other_cells_xml}<c r="d3"><v>2</v></c></row>'
    assert [row.cells for row in decoded(spark, rows_xml)] == [
        [*expected_by_xml.values(), "007"],
        ["a ", " null ", "2024-03-10 02:30:00", "2"],
    ]


def test_malformed_cell_error_is_isolated_to_its_file(spark):
    malformed_cells = [
        't="s"><v>9',
        "><v>four",
        't="d"><v>soon',
        's="x"><v>1',
        'r="XFE1"><v>1',
        'r="AAAAAAAAAAAA1"><v>1',
    ]
    actual = decoded(
        spark,
        *[
            f"<row><c {cell}</v></c></row>"
            for cell in [*malformed_cells, 'r="XFD1"><v>1']
        ],
    )
    assert [row.problem is None for row in actual] == [False] * len(malformed_cells) + [
        True
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "iso-8859-1"])
def test_xml_fragments_are_extracted_across_encodings(encoding):
    entries = ["<x:si><x:t>é</x:t></x:si>", "<x:si/>"]
    shared_strings_xml = f'<?xml version="1.0" encoding="{encoding}"?><x:sst xmlns:x="main">{"".join(entries)}</x:sst>'
    assert [
        xml
        for _, xml in xlsx._iter_xml_elements(
            BytesIO(shared_strings_xml.encode(encoding)), "sst", "si"
        )
    ] == entries
