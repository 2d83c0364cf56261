"""Tests for partitioned CSV output, with one subdirectory per partition value."""

from toolcrib.sources import formats
from toolcrib.sources.constants import create_local_dataframe

# Synthetic edge cases for CSV serialization.
TEXTS = [
    None,
    "",
    " padded ",
    "#7",
    '5 7/8"',
    '"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "für Öl 🔧",
    "007",
]


def read_output_files(folder):
    return [
        (path.parent.name, path.read_bytes()) for path in sorted(folder.glob("*/*"))
    ]


def test_partitioned_csv_matches_spark_output_without_using_dataframe_writer(
    spark, tmp_path, monkeypatch
):
    rows = [
        (text, text, i, book)
        for book in (None, -1, 2, 10)
        for i, text in enumerate(TEXTS)
    ]
    df = (
        create_local_dataframe(
            spark, rows, "first string, last string, at int, book bigint"
        )
        .orderBy("book", "at")
        .drop("at")
    )
    options = {**formats._WRITE_OPTIONS["csv"], "maxRecordsPerFile": 5}
    bom_df = df.withColumnRenamed("first", f"{formats.BYTE_ORDER_MARK}first")
    bom_df.write.save(str(tmp_path / "expected"), "csv", partitionBy="book", **options)

    monkeypatch.setattr(formats, "CSV_ROWS_PER_FILE", 5)
    monkeypatch.setattr(type(df), "write", None)
    formats.write_files(df, f"file://{tmp_path}/price books", "csv", ["book"])
    assert len(read_output_files(tmp_path / "expected")) == 12
    assert read_output_files(tmp_path / "price books") == read_output_files(
        tmp_path / "expected"
    )

    formats.write_files(df.filter("book = 3"), str(tmp_path / "empty"), "csv", ["book"])
    assert (
        formats.read_files(spark, [str(tmp_path / "empty")], "csv", df.schema).count()
        == 0
    )
